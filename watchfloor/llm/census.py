"""Compute the document frequency of every word window (n-gram) in a corpus.

One row per window would shuffle many times the size of the corpus. Instead, documents are
partitioned into blocks and window hashes (``names``) into buckets. Each block sends each bucket one
packed row of distinct hashes, and the bucket responds only for hashes that also occur in another
block. Block and bucket sizes stay constant as the corpus grows, and even a passage found in a third
of all documents adds only one entry per block to its bucket. Every step is deterministic and
independent of row order within its group, so task retries produce the same result.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from watchfloor.llm import arrays
from watchfloor.operators import joins

WINDOWS_PER_TASK = 750_000

# Average size of a word plus its trailing space in prose, used to size the first pass over a text.
BYTES_PER_WORD = 6

# Tolerating this many duplicates of a row in a block is cheaper than shuffling text to deduplicate.
_MAX_ROWS_PER_ID = 16

_COUNT_REQUEST_SCHEMA = "block int, bucket int, start int, names binary, checks binary, documents binary, first binary"
_COUNT_RESPONSE_SCHEMA = "block int, places binary, documents binary, first binary"


@dataclass
class WindowOccurrences:
    """The window hashes (``names``) in a block, in ascending order of document (``owners``).

    If ``checks`` is set, two windows are equal only if these 32-bit checksums also match.
    """

    owners: np.ndarray
    names: np.ndarray
    checks: np.ndarray | None

    def ids(self, owners: np.ndarray) -> np.ndarray:
        """Map ``owners`` to the ids used across blocks. The mapping must be non-decreasing."""
        return owners


class DocumentFrequencies(NamedTuple):
    """Each window's document count and, if checksums are used, its minimum document id."""

    documents: np.ndarray
    first: np.ndarray | None

    def at(self, indices: np.ndarray) -> DocumentFrequencies:
        return DocumentFrequencies(
            self.documents[indices], None if self.first is None else self.first[indices]
        )


Found = TypeVar("Found", bound=WindowOccurrences)


def deduplicate_hot_ids(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``text``, deduplicating ids frequent enough to skew a block.

    Only rows with hot ids are compared, and detecting those ids does not read the text column.
    """
    hashed_df = docs.select(F.xxhash64("doc_id").alias("name"), "doc_id", "text")
    hot_keys_df = joins.find_hot_keys(hashed_df, ["name"], _MAX_ROWS_PER_ID)
    if hot_keys_df is not None:
        cold_df, hot_df = (
            hashed_df.join(hot_keys_df, "name", how)
            for how in ("left_anti", "left_semi")
        )
        hashed_df = cold_df.union(hot_df.distinct())
    return hashed_df.drop("name")


def assign_block(
    spark: SparkSession, key: Column | str, windows: int, windows_per_task: int
) -> Column:
    """Return a ``block`` column that hash-partitions by ``key``, sized for ``windows`` in total."""
    num_blocks = _get_num_partitions(spark, windows, windows_per_task)
    return F.pmod(F.xxhash64(key), F.lit(num_blocks)).cast("int").alias("block")


def map_with_document_frequencies(
    blocks_df: DataFrame,
    extract_windows: Callable[[pa.Table], Found],
    build_result: Callable[[Found, DocumentFrequencies], pa.Table],
    schema: str,
    *,
    windows: int,
    windows_per_task: int = WINDOWS_PER_TASK,
    name_bytes: int = 6,
) -> DataFrame:
    """Apply ``build_result`` to each ``block``'s windows and their global document frequencies.

    ``extract_windows`` returns a block's windows, and ``windows`` is the estimated total across
    all blocks. Only ``name_bytes`` bytes of each hash are shuffled. Collisions matter only within a
    bucket, so the probability of overcounting is ``windows_per_task / 256 ** name_bytes`` at any
    corpus size. Frequencies are never undercounted.
    """
    num_buckets = _get_num_partitions(blocks_df.sparkSession, windows, windows_per_task)

    def build_requests(rows: pa.Table) -> pa.Table:
        occurrences = extract_windows(rows)
        unique_indices, _, counts = _count_within_block(occurrences)
        hashes = occurrences.names[unique_indices]
        # Bucket by the high bits so that each bucket's hashes are contiguous once sorted.
        bucket_ids = ((hashes >> 32) * np.uint64(num_buckets) >> 32).astype(np.int32)
        starts = np.flatnonzero(arrays.changes(bucket_ids))
        offsets = np.append(starts, len(hashes))
        low_bytes = hashes.view(np.uint8).reshape(-1, 8)[:, :name_bytes].ravel()
        return pa.table(
            {
                "block": pa.repeat(rows["block"][0], len(starts)),
                "bucket": bucket_ids[starts],
                "start": starts.astype(np.int32),
                "names": arrays.pack(low_bytes, offsets * name_bytes),
                "checks": _pack_column(
                    (
                        None
                        if occurrences.checks is None
                        else occurrences.checks[unique_indices]
                    ),
                    offsets,
                ),
                "documents": _pack_column(counts.documents.astype(np.int32), offsets),
                "first": _pack_column(counts.first, offsets),
            }
        )

    def aggregate_bucket(requests: pa.Table) -> pa.Table:
        local_counts, offsets = arrays.unpack(requests["documents"], np.int32)
        hash_bytes = np.zeros((len(local_counts), 8), np.uint8)
        hash_bytes[:, -name_bytes:] = _unpack_column(
            requests["names"], np.uint8
        ).reshape(-1, name_bytes)
        checksums = _unpack_column(requests["checks"], np.uint32)
        order, group_starts, group_ids = _group_windows(
            hash_bytes.view(np.uint64).ravel(), checksums
        )
        min_doc_ids = _unpack_column(requests["first"], np.int64)
        totals = DocumentFrequencies(
            np.add.reduceat(local_counts[order], group_starts, dtype=np.int64),
            (
                None
                if min_doc_ids is None
                else np.minimum.reduceat(min_doc_ids[order], group_starts)
            ),
        )
        shared_indices = np.flatnonzero(totals.documents[group_ids] > local_counts)
        response_offsets = np.searchsorted(shared_indices, offsets)
        index_shift = (requests["start"].to_numpy() - offsets[:-1])[
            arrays.offsets_to_row_indices(response_offsets)
        ]
        totals = totals.at(group_ids[shared_indices])
        responses = {
            "block": requests["block"],
            "places": arrays.delta_encode(
                shared_indices + index_shift, response_offsets
            ),
            "documents": _pack_column(totals.documents, response_offsets),
            "first": _pack_column(totals.first, response_offsets),
        }
        return pa.table(responses).filter(np.diff(response_offsets) > 0)

    def apply_responses(rows: pa.Table, responses: pa.Table) -> pa.Table:
        occurrences = extract_windows(rows)
        _, group_ids, counts = _count_within_block(occurrences)
        shared_indices, _ = arrays.delta_decode(responses["places"])
        counts.documents[shared_indices] = _unpack_column(
            responses["documents"], np.int64
        )
        if counts.first is not None:
            counts.first[shared_indices] = _unpack_column(responses["first"], np.int64)
        return build_result(occurrences, counts.at(group_ids))

    requests_df = blocks_df.groupBy("block").applyInArrow(
        build_requests, _COUNT_REQUEST_SCHEMA
    )
    responses_df = requests_df.groupBy("bucket").applyInArrow(
        aggregate_bucket, _COUNT_RESPONSE_SCHEMA
    )
    # Spark reuses the first shuffle of the blocks here.
    grouped_blocks = blocks_df.select(*blocks_df.columns).groupBy("block")
    return grouped_blocks.cogroup(responses_df.groupBy("block")).applyInArrow(
        apply_responses, schema
    )


def _get_num_partitions(
    spark: SparkSession, windows: int, windows_per_task: int
) -> int:
    return max(
        math.ceil(windows / windows_per_task), spark.sparkContext.defaultParallelism
    )


def _group_windows(
    names: np.ndarray, checksums: np.ndarray | None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Group identical windows by hash and optional checksum.

    Return the stable sort order, each group's start index in that order and each window's group id.
    """
    order = arrays.stable_argsort(names)
    is_group_start = arrays.changes(names[order])
    if (
        checksums is not None
        and (arrays.changes(checksums[order]) & ~is_group_start).any()
    ):
        order = np.lexsort((checksums, names))
        is_group_start |= arrays.changes(checksums[order])
    group_ids = np.empty_like(order)
    group_ids[order] = np.cumsum(is_group_start) - 1
    return order, np.flatnonzero(is_group_start), group_ids


def _count_within_block(
    occurrences: WindowOccurrences,
) -> tuple[np.ndarray, np.ndarray, DocumentFrequencies]:
    """Compute document frequencies within a single block.

    Return the index of each distinct window's first occurrence, each occurrence's group id and
    the frequencies.
    """
    order, group_starts, group_ids = _group_windows(
        occurrences.names, occurrences.checks
    )
    sorted_docs = occurrences.owners[order]
    is_new_doc = arrays.changes(sorted_docs)
    is_new_doc[group_starts] = True
    doc_counts = np.diff(
        arrays.lengths_to_offsets(is_new_doc)[np.append(group_starts, len(order))]
    )
    min_doc_ids = (
        None
        if occurrences.checks is None
        else occurrences.ids(sorted_docs[group_starts])
    )
    return order[group_starts], group_ids, DocumentFrequencies(doc_counts, min_doc_ids)


def _pack_column(values: np.ndarray | None, offsets: np.ndarray) -> pa.Array:
    if values is None:
        return pa.nulls(len(offsets) - 1, pa.binary())
    return arrays.pack(values, offsets)


def _unpack_column(column: pa.ChunkedArray, dtype: type) -> np.ndarray | None:
    return None if column.null_count else arrays.unpack(column, dtype)[0]
