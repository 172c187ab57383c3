"""Align two tokenizations of the same texts, for example for cross-tokenizer distillation.

Each tokenization is a sparse token-by-byte matrix. The product ``A @ B.T`` has an entry for every
pair of overlapping tokens. It is block diagonal, with a new block wherever both tokenizations end
a token at the same byte, and these shared boundaries split a text into *groups*. A *link* is a pair
of an A token and a B token in the same group. Links come from a second product: a document's
A-id-by-group matrix times its group-by-B-id matrix. This aggregates identical tokens before pairing
them, so the cost of a long span with no shared boundary depends on its distinct ids rather than on
the square of its length.

The B id most often linked to each A id is computed over the whole corpus. The most frequent id
pairs, up to a fixed limit, are broadcast. Only rare pairs are shuffled, which avoids hot keys.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from watchfloor.llm import arrays, sparse, tokens
from watchfloor.llm.token_pairs import PairEncoder, TokenBatch
from watchfloor.sources import scratch

MAX_BROADCAST_PAIRS = 2**18

# The matrices have one entry per text byte; this batch size keeps them in the CPU cache.
_ID_BYTES_PER_PRODUCT = 2**16
_PAIR_BYTES_PER_AGGREGATION = 2**24

_ALIGNMENT_SCHEMA = (
    "doc_id long, n_a long, n_b long, n_groups long, n_overlaps long, n_links long, groups string,"
    " pairs binary, links binary"
)
_OVERLAP_SCHEMA = "doc_id long, group long, a_token long, b_token long, a_id long, b_id long, shared_bytes long"
_PARTIAL_SCORE_SCHEMA = (
    "n_best long, count_sum long, rare array<struct<pair: long, links: long>>"
)


class _Alignment:
    """Overlaps, groups and links for a batch of texts, concatenated in the matrices."""

    def __init__(self, a: TokenBatch, b: TokenBatch) -> None:
        self.a, self.b = a, b
        a_bytes = sparse.runs(a.byte_offsets)
        b_bytes = sparse.runs(b.byte_offsets)
        self.overlaps = sparse.product(a_bytes, b_bytes.transposed())
        self.a_tokens, self.b_tokens = self.overlaps.rows(), self.overlaps.columns
        self.opens_group = arrays.changes(self.a_tokens) & arrays.changes(self.b_tokens)
        group_starts = np.flatnonzero(self.opens_group)
        self.a_by_group = np.append(self.a_tokens[group_starts], len(a.ids))
        self.b_by_group = np.append(self.b_tokens[group_starts], len(b.ids))
        self.a_groups = arrays.offsets_to_row_indices(self.a_by_group)
        self.b_groups = arrays.offsets_to_row_indices(self.b_by_group)
        self.groups_by_text = np.searchsorted(self.a_by_group, a.offsets)

    def links(self) -> sparse.CsrMatrix:
        """Count links per text and id pair, encoding pairs as A id * B vocabulary size + B id."""
        a = self.a
        b = self.b
        num_groups = len(self.a_by_group) - 1
        keys = arrays.offsets_to_row_indices(a.offsets) * a.vocabulary_size + a.ids
        order = sparse.order_of(keys, len(a.offsets) * a.vocabulary_size)
        is_new_key = arrays.changes(keys[order])
        text_indices, a_ids = np.divmod(keys[order[is_new_key]], a.vocabulary_size)
        a_group_counts = sparse.from_entries(
            np.cumsum(is_new_key) - 1,
            self.a_groups[order],
            np.ones_like(a.ids),
            (len(a_ids), num_groups),
        )
        group_b_counts = sparse.from_entries(
            self.b_groups, b.ids, np.ones_like(b.ids), (num_groups, b.vocabulary_size)
        )
        link_counts = sparse.product(a_group_counts, group_b_counts)
        return sparse.CsrMatrix(
            link_counts.offsets[
                arrays.row_indices_to_offsets(text_indices, len(a.offsets) - 1)
            ],
            a_ids[link_counts.rows()] * b.vocabulary_size + link_counts.columns,
            link_counts.values,
            a.vocabulary_size * b.vocabulary_size,
        )

    def written(self, id_strings: pa.Array) -> pa.Array:
        """Serialize each text's groups, given every id formatted with each of the four suffixes."""
        pipe_suffix = 1
        semicolon_suffix = 2
        empty_suffix = 3
        a, b = self.a.ids, self.b.ids
        indices = np.empty(len(a) + len(b), np.int64)
        indices[np.arange(len(a)) + self.b_by_group[self.a_groups]] = 4 * a
        indices[np.arange(len(b)) + self.a_by_group[self.b_groups + 1]] = 4 * b
        indices[self.a_by_group[1:] + self.b_by_group[:-1] - 1] += pipe_suffix
        indices[self.a_by_group[1:] + self.b_by_group[1:] - 1] += semicolon_suffix
        text_offsets = self.a.offsets + self.b.offsets
        indices[text_offsets[text_offsets > 0] - 1] |= empty_suffix
        data, byte_offsets = arrays.unpack(id_strings.take(indices), np.uint8)
        return arrays.pack(data, byte_offsets[text_offsets]).view(pa.string())


class _WorkerState:
    """State cached by a Python worker across tasks."""

    def __init__(self, tokenizer_data: tuple[str, bytes]) -> None:
        self.encoder = PairEncoder(*tokenizer_data)
        ids = range(max(self.encoder.sizes))
        self.numerals = pa.array(
            [
                f"{token_id}{suffix}"
                for token_id in ids
                for suffix in (",", "|", ";", "")
            ]
        )


def _sum_by_row(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(arrays.lengths_to_offsets(values)[offsets])


class Aligner:
    """Aligns a byte-level BPE tokenizer, A, with a SentencePiece model, B.

    Both encode the full text with a leading space and no special tokens. A text has no tokens if
    it is null or empty, or if either tokenization fails to round-trip its bytes. Every row counts
    as a document, including duplicates and rows with a null id. Empty input produces empty output.
    """

    def __init__(
        self, spark: SparkSession, bpe_path: str, sentencepiece_path: str
    ) -> None:
        tokenizer_data = (
            Path(bpe_path).read_text("utf-8"),
            Path(sentencepiece_path).read_bytes(),
        )
        encoder = PairEncoder(*tokenizer_data)
        encoder.require_separate_words()
        a_size, self._b_size = encoder.sizes
        self._pair_type = np.min_scalar_type(a_size * self._b_size)
        self._worker = tokens.broadcast_with_worker_cache(
            spark, tokenizer_data, _WorkerState
        )

    def overlaps(self, docs: DataFrame) -> DataFrame:
        """Return one row per pair of overlapping A and B tokens, with their ``shared_bytes``.

        ``group``, ``a_token`` and ``b_token`` are zero-based indices within document ``doc_id``.
        """

        def build_columns(
            doc_ids: pa.Array, alignment: _Alignment, _: _WorkerState
        ) -> dict:
            a, b = alignment.a_tokens, alignment.b_tokens
            text_indices = arrays.offsets_to_row_indices(
                alignment.overlaps.offsets[alignment.a.offsets]
            )
            return {
                "doc_id": doc_ids.take(text_indices),
                "group": np.cumsum(alignment.opens_group)
                - 1
                - alignment.groups_by_text[text_indices],
                "a_token": a - alignment.a.offsets[text_indices],
                "b_token": b - alignment.b.offsets[text_indices],
                "a_id": alignment.a.ids[a],
                "b_id": alignment.b.ids[b],
                "shared_bytes": alignment.overlaps.values,
            }

        return self._map(docs, build_columns, _OVERLAP_SCHEMA)

    def align(self, docs: DataFrame) -> DataFrame:
        """Return one row per document, with ``groups`` serialized as ids: ``a1,a2|b1;a3|b2,b3``.

        ``n_a``, ``n_b``, ``n_groups``, ``n_overlaps`` and ``n_links`` are per-document counts.
        ``pairs`` and ``links`` are packed arrays of the distinct id pairs and their link counts,
        used by ``pair_counts`` and ``score``.
        """
        pair_type = self._pair_type

        def build_columns(
            doc_ids: pa.Array, alignment: _Alignment, worker: _WorkerState
        ) -> dict:
            links = alignment.links()
            return {
                "doc_id": doc_ids,
                "n_a": np.diff(alignment.a.offsets),
                "n_b": np.diff(alignment.b.offsets),
                "n_groups": np.diff(alignment.groups_by_text),
                "n_overlaps": np.diff(alignment.overlaps.offsets[alignment.a.offsets]),
                "n_links": _sum_by_row(links.values, links.offsets),
                "groups": alignment.written(worker.numerals),
                "pairs": arrays.pack(links.columns.astype(pair_type), links.offsets),
                "links": arrays.pack(links.values, links.offsets),
            }

        return self._map(docs, build_columns, _ALIGNMENT_SCHEMA)

    def pair_counts(self, aligned_df: DataFrame) -> DataFrame:
        """Count the ``documents`` in which each pair of A and B ids is linked.

        A ``pair`` of ``a_id`` and ``b_id`` is ``best`` if it has the highest document count for
        that A id, including ties.
        """
        pair_type = self._pair_type

        def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in arrays.slices(batches, "pairs", _PAIR_BYTES_PER_AGGREGATION):
                batch_pairs, _ = arrays.unpack(batch["pairs"], pair_type)
                pairs, doc_counts = np.unique(batch_pairs, return_counts=True)
                yield pa.record_batch(
                    {"pair": pairs.astype(np.int64), "documents": doc_counts}
                )

        partial_counts_df = aligned_df.select("pairs").mapInArrow(
            count_pairs, "pair long, documents long"
        )
        counts_df = partial_counts_df.groupBy("pair").agg(
            F.sum("documents").alias("documents")
        )
        id_exprs = f"pair div {self._b_size} AS a_id", f"pair % {self._b_size} AS b_id"
        # Each window partition is bounded by the size of B's vocabulary.
        max_doc_count = F.max("documents").over(Window.partitionBy("a_id"))
        return counts_df.selectExpr("*", *id_exprs).withColumn(
            "best", F.col("documents") == max_doc_count
        )

    def score(
        self, aligned_df: DataFrame, max_broadcast_pairs: int = MAX_BROADCAST_PAIRS
    ) -> DataFrame:
        """Replace the ``pairs`` and ``links`` of aligned documents with link frequency scores.

        ``n_best`` counts the links whose pair is ``best`` in the input's ``pair_counts``, and
        ``count_sum`` sums the ``documents`` count of every link's pair. Existing columns with those
        two names are overwritten and all others are preserved. The result does not depend on
        ``max_broadcast_pairs``.
        """
        return scratch.spooled(self._score)(aligned_df, max_broadcast_pairs)

    def _score(self, aligned_df: DataFrame, max_broadcast_pairs: int) -> DataFrame:
        row = (
            F.struct("*")
            .dropFields("pairs", "links", "n_best", "count_sum")
            .alias("row")
        )
        spooled_df = scratch.spool(aligned_df.select(row, "pairs", "links"))
        counts_df = scratch.spool(
            self.pair_counts(spooled_df).select("pair", "documents", "best")
        )
        partial_df = scratch.spool(
            self._score_common(
                spooled_df, _get_most_frequent_pairs(counts_df, max_broadcast_pairs)
            )
        )
        scratch.delete_spooled_table(spooled_df)

        # Use the file name and row index as the join key, since doc_id may not be unique.
        row_key = F.struct("_metadata.file_name", "_metadata.row_index")
        partial_df = partial_df.withColumn("place", row_key)
        rare_pairs_df = partial_df.select("place", F.inline("rare")).join(
            counts_df, "pair"
        )
        rare_scores_df = rare_pairs_df.groupBy("place").agg(
            F.sum(F.when(F.col("best"), F.col("links"))).alias("rare_n_best"),
            F.sum(F.col("documents") * F.col("links")).alias("rare_count_sum"),
        )
        total_exprs = (
            f"{name} + ifnull(rare_{name}, 0) AS {name}"
            for name in ("n_best", "count_sum")
        )
        return partial_df.join(rare_scores_df, "place", "left").selectExpr(
            "row.*", *total_exprs
        )

    def _score_common(
        self, spooled_df: DataFrame, frequent_pairs: pa.Table
    ) -> DataFrame:
        """Score each document against ``frequent_pairs`` and list unmatched pairs in ``rare``."""
        pair_type = self._pair_type
        # Append a sentinel larger than any pair so binary search always returns a valid index.
        sentinel = {"pair": np.iinfo(np.int64).max, "documents": 0, "best": False}
        broadcast_lookup = spooled_df.sparkSession.sparkContext.broadcast(
            [
                np.append(frequent_pairs[name].to_numpy(), value)
                for name, value in sentinel.items()
            ]
        )

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            lookup_pairs, doc_counts, is_best = broadcast_lookup.value
            for batch in arrays.slices(batches, "links"):
                pairs = arrays.unpack(batch["pairs"], pair_type)[0].astype(np.int64)
                links, offsets = arrays.unpack(batch["links"], np.int64)
                indices = np.searchsorted(lookup_pairs, pairs)
                unmatched = np.flatnonzero(lookup_pairs[indices] != pairs)
                indices[unmatched] = -1
                rare_pairs = pa.StructArray.from_arrays(
                    [pairs[unmatched], links[unmatched]], ["pair", "links"]
                )
                yield pa.record_batch(
                    {
                        "row": batch["row"],
                        "n_best": _sum_by_row(links * is_best[indices], offsets),
                        "count_sum": _sum_by_row(links * doc_counts[indices], offsets),
                        "rare": pa.ListArray.from_arrays(
                            np.searchsorted(unmatched, offsets), rare_pairs
                        ),
                    }
                )

        schema = StructType(
            [spooled_df.schema["row"], *StructType.fromDDL(_PARTIAL_SCORE_SCHEMA)]
        )
        return spooled_df.mapInArrow(score_batches, schema)

    def _map(
        self,
        docs: DataFrame,
        build_columns: Callable[[pa.Array, _Alignment, _WorkerState], dict],
        schema: str,
    ) -> DataFrame:
        get_worker = self._worker

        def align_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in arrays.slices(batches, "text"):
                worker = get_worker()
                encoder = worker.encoder
                encoded = pa.record_batch(
                    [batch[0], *encoder(batch["text"])], ["doc_id", "a", "b"]
                )
                for chunk in arrays.slices([encoded], "a", _ID_BYTES_PER_PRODUCT):
                    alignment = _Alignment(
                        encoder.a.place(chunk["a"]), encoder.b.place(chunk["b"])
                    )
                    yield pa.record_batch(
                        build_columns(chunk["doc_id"], alignment, worker)
                    )

        return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
            align_batches, schema
        )


def _get_most_frequent_pairs(counts_df: DataFrame, limit: int) -> pa.Table:
    """Collect all pairs whose ``documents`` count meets a power-of-two threshold, sorted by pair.

    The threshold is chosen so that at most ``limit`` pairs are returned.
    """
    log2_bucket = F.floor(F.log2("documents"))
    min_bucket, total_pairs = 64, 0
    for bucket, num_pairs in sorted(
        counts_df.groupBy(log2_bucket).count().collect(), reverse=True
    ):
        total_pairs += num_pairs
        if total_pairs <= limit:
            min_bucket = bucket
    return counts_df.filter(log2_bucket >= min_bucket).toArrow().sort_by("pair")
