"""Substring deduplication by iteratively doubling the window length.

A window of words can occur in two documents only if both of its halves do. The first pass counts
all short windows. Each later pass combines pairs of repeated windows into windows of twice the
length and counts only those, until no candidates remain. A window's hash is derived from the hashes
of its halves (Karp, Miller and Rosenberg, 1972), so only the first pass reads the text. The step up
to the target length, which determines what is removed, may be smaller and use overlapping halves.

Below the target length, hash collisions can cause false positives but never false negatives. The
pass at the target length extends each hash with 32 bits of the first half's hash, which makes
collisions negligible in practice.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchfloor.llm import arrays, census, columns
from watchfloor.sources import scratch

# In a large corpus most shorter windows repeat by chance, so counting them would prune little.
_INITIAL_WINDOW_LENGTH = 8

_KEY_COLUMNS = ("doc_id", "content")
_SPANS_TYPE = "array<struct<start: int, end: int>>"
_STATE_SCHEMA = (
    "doc_id long, content long, starts binary, names binary, checks binary,"
    f" spans {_SPANS_TYPE}, longest_repeat long"
)


@dataclass
class _CandidateWindows(census.WindowOccurrences):
    """Window occurrences whose ``owners`` are row indices into ``table``."""

    table: pa.Table
    starts: np.ndarray

    def ids(self, row_indices: np.ndarray) -> np.ndarray:
        return self.table["doc_id"].to_numpy()[row_indices]


@dataclass(frozen=True)
class _WindowPass:
    """The per-block processing steps for windows of one length."""

    length: int
    window: int
    exhaustive: bool

    @property
    def decides(self) -> bool:
        return self.length == self.window

    @property
    def next_length(self) -> int:
        doubled = 2 * self.length
        return min(doubled, self.window) if self.length < self.window else doubled

    def read(self, table: pa.Table) -> _CandidateWindows:
        """Extract all windows from a block of texts, or decode the previous pass's candidates."""
        table = table.sort_by([(name, "ascending") for name in _KEY_COLUMNS])
        if "text" in table.column_names:
            table = table.filter(
                arrays.changes(*(table[name].to_numpy() for name in _KEY_COLUMNS))
            )
            word_hashes, offsets = arrays.hash_words(table["text"])
            rows, starts, window_hashes = arrays.hash_windows(
                word_hashes, offsets, self.length
            )
            checksums = (
                word_hashes[offsets[rows] + starts].astype(np.uint32)
                if self.decides
                else None
            )
        else:
            starts, offsets = arrays.delta_decode(table["starts"])
            rows = arrays.offsets_to_row_indices(offsets)
            window_hashes = arrays.unpack(table["names"], np.uint64)[0]
            checksums = (
                arrays.unpack(table["checks"], np.uint32)[0] if self.decides else None
            )
        return _CandidateWindows(rows, window_hashes, checksums, table, starts)

    def conclude(
        self, windows: _CandidateWindows, frequencies: census.DocumentFrequencies
    ) -> pa.Table:
        """Return the state of each document that has repeats or candidates for the next pass."""
        table = windows.table
        repeated = np.flatnonzero(frequencies.documents > 1)
        spans = table["spans"]
        longest_repeat = table["longest_repeat"].to_numpy().copy()
        if self.decides:
            is_duplicate = frequencies.first < windows.ids(windows.owners)
            spans = _merge_covered_spans(
                windows.owners[is_duplicate],
                windows.starts[is_duplicate],
                self.length,
                len(table),
            )
        if self.length >= self.window:
            longest_repeat[windows.owners[repeated]] = self.length

        left, right = self._halves(windows, repeated)
        offsets = arrays.row_indices_to_offsets(windows.owners[left], len(table))
        checksum_offsets = (
            offsets if self.next_length == self.window else np.zeros_like(offsets)
        )
        state = {
            "doc_id": table["doc_id"],
            "content": table["content"],
            "starts": arrays.delta_encode(windows.starts[left], offsets),
            "names": arrays.pack(
                arrays.mix_hashes(windows.names[left]) + windows.names[right], offsets
            ),
            "checks": arrays.pack(
                windows.names[left].astype(np.uint32), checksum_offsets
            ),
            "spans": spans,
            "longest_repeat": longest_repeat,
        }
        return pa.table(state).filter((np.diff(offsets) > 0) | (longest_repeat > 0))

    def _halves(
        self, windows: _CandidateWindows, repeated: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return index pairs of repeated windows that start and end a window of the next length."""
        if self.decides and not self.exhaustive:
            repeated = repeated[:0]
        positions = (windows.owners[repeated] << 32) + windows.starts[repeated]
        right_positions = positions + (self.next_length - self.length)
        right_indices = np.minimum(
            np.searchsorted(positions, right_positions), len(positions) - 1
        )
        has_match = positions[right_indices] == right_positions
        return repeated[has_match], repeated[right_indices[has_match]]


def _merge_covered_spans(
    rows: np.ndarray, starts: np.ndarray, window_length: int, num_rows: int
) -> pa.Array:
    """Merge each row's overlapping or adjacent windows into maximal word spans."""
    is_span_start = arrays.changes(rows)
    is_span_start[1:] |= np.diff(starts) > window_length
    bounds = [starts[is_span_start], starts[np.roll(is_span_start, -1)] + window_length]
    spans = pa.StructArray.from_arrays(
        [bound.astype(np.int32) for bound in bounds], ["start", "end"]
    )
    return pa.ListArray.from_arrays(
        arrays.row_indices_to_offsets(rows[is_span_start], num_rows), spans
    )


@scratch.spooled
def _find_repeated_spans(
    docs: DataFrame, window: int, exhaustive: bool, windows_per_task: int
) -> DataFrame:
    """Return ``key``, ``spans`` and ``longest_repeat`` for each document that shares a window."""
    if window < 1:
        raise ValueError("A window has at least one word")
    valid_docs = census.deduplicate_hot_ids(docs.filter(F.col("doc_id").isNotNull()))
    initial_cols = F.lit(None).cast(_SPANS_TYPE).alias("spans"), F.lit(0).cast(
        "long"
    ).alias("longest_repeat")
    current_df = valid_docs.select(columns.row_key(), "text").select(
        "key.*", "text", *initial_cols
    )
    total_bytes = current_df.agg(F.sum(F.octet_length("text"))).first()[0]
    num_candidates = (total_bytes or 0) // census.BYTES_PER_WORD + 1

    window_pass = _WindowPass(min(_INITIAL_WINDOW_LENGTH, window), window, exhaustive)
    state_df = None
    while num_candidates:
        block_col = census.assign_block(
            docs.sparkSession, F.struct(*_KEY_COLUMNS), num_candidates, windows_per_task
        )
        next_state_df = census.map_with_document_frequencies(
            current_df.select(block_col, "*"),
            window_pass.read,
            window_pass.conclude,
            _STATE_SCHEMA,
            windows=num_candidates,
            windows_per_task=windows_per_task,
            name_bytes=4 if window_pass.length < window else 6,
        )
        current_df, metrics = scratch.measure(
            next_state_df, scratch.spool, size=F.sum(F.octet_length("names"))
        )
        if state_df is not None:
            scratch.delete_spooled_table(state_df)
        state_df = current_df
        num_candidates = (metrics["size"] or 0) // 8
        window_pass = _WindowPass(window_pass.next_length, window, exhaustive)
    return state_df.select(
        F.struct(*_KEY_COLUMNS).alias("key"), "spans", "longest_repeat"
    )


def _remove_spans(text: Column, spans: Column) -> Column:
    """Remove word spans from a text, preserving the whitespace before each remaining word.

    Leading whitespace is stripped from the result.
    """

    def join_remaining_words(words: Column) -> Column:
        starts = F.concat(F.array(F.lit(0)), spans["end"])
        ends = F.concat(spans["start"], F.array(F.size(words)))
        segments = F.zip_with(
            starts, ends, lambda start, end: F.slice(words, start + 1, end - start)
        )
        return F.regexp_replace(
            F.array_join(F.flatten(segments), ""),
            rf"\A{columns.WHITESPACE_PATTERN}+",
            "",
        )

    return columns.let(
        columns.matches(
            text, rf"\G{columns.WHITESPACE_PATTERN}*+{columns.WORD_PATTERN}"
        ),
        join_remaining_words,
    )


def find_repeats(
    docs: DataFrame,
    window: int = 13,
    *,
    windows_per_task: int = census.WINDOWS_PER_TASK,
) -> DataFrame:
    """Find each document's spans that duplicate an earlier document, and the text without them.

    A word is removed if it is part of ``window`` consecutive words that also occur in a document
    with a smaller ``doc_id``. Words are split on ASCII whitespace and compared exactly. Repeats
    within a document, or between rows with the same id, are ignored. Documents with a null id or
    fewer than ``window`` words are left unchanged.

    Returns ``doc_id``, ``n_words``, ``n_removed``, the removed ``spans`` (0-based word offsets, end
    exclusive), the remaining ``text`` and ``longest_repeat``. The latter is the largest length among
    ``window``, ``2 * window``, ``4 * window`` and so on at which the document shares a passage with
    a row that has a different id or text, or 0 if there is none.
    """
    repeats_df = _find_repeated_spans(docs, window, True, windows_per_task)
    texts_df = docs.select("doc_id", columns.text().alias("text"))
    text = F.col("row.text")
    spans = F.coalesce("spans", F.array().cast(_SPANS_TYPE))
    num_removed = F.aggregate(
        spans, F.lit(0), lambda acc, span: acc + span["end"] - span["start"]
    )
    return columns.join_findings(
        texts_df, columns.row_key(), repeats_df, "left"
    ).select(
        "row.doc_id",
        F.regexp_count(text, F.lit(columns.WORD_PATTERN)).cast("long").alias("n_words"),
        num_removed.cast("long").alias("n_removed"),
        spans.alias("spans"),
        F.when(F.size(spans) > 0, _remove_spans(text, spans))
        .otherwise(text)
        .alias("text"),
        F.coalesce("longest_repeat", F.lit(0)).alias("longest_repeat"),
    )


def remove_repeats(
    docs: DataFrame,
    window: int = 13,
    *,
    windows_per_task: int = census.WINDOWS_PER_TASK,
) -> DataFrame:
    """Remove the spans reported by ``find_repeats`` and drop documents that become empty.

    Doubling stops at ``window``, since longer windows can't cover any additional words.
    """
    repeats_df = _find_repeated_spans(docs, window, False, windows_per_task).filter(
        F.size("spans") > 0
    )
    joined_df = columns.join_findings(docs, columns.row_key(), repeats_df, "left")
    remaining_text = F.when(
        F.col("spans").isNotNull(), _remove_spans(F.col("row.text"), F.col("spans"))
    )
    deduplicated_df = joined_df.select(
        "row", F.explode(F.array(remaining_text)).alias("rest")
    )
    return columns.replace_text(
        deduplicated_df.filter(~F.col("rest").eqNullSafe("")), F.col("rest")
    )
