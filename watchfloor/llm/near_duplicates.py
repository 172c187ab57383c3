"""Near-duplicate detection by weighted MinHash over TF-IDF shingles.

1. Deduplicate exact copies, so that a heavily copied text neither adds cost nor loses weight.
2. Compute each shingle's document frequency. A text's similarity to any other is bounded by the
   fraction of its weight in shared shingles, which prunes most texts up front.
3. Hash the remaining texts by improved consistent weighted sampling, and band them into LSH buckets.
4. Verify each bucket's texts against its most central text by weighted Jaccard similarity. This
   connects a cluster of near duplicates in linear time, regardless of its size.
5. Verify texts still not connected to their bucket's centre against the rest of the bucket, in
   tiles of bounded size. Every similar pair that shares a bucket thus ends up in one component.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from watchfloor.llm import arrays, census, columns
from watchfloor.llm.weighted_minhash import WeightedMinHashSampler
from watchfloor.operators import joins
from watchfloor.operators.components import connected_components
from watchfloor.sources import scratch

_VECTOR_SCHEMA = (
    "node binary, total double, shared double, size long, buckets array<long>,"
    " shingles binary, weights binary"
)
# Lets a similarity equal to the threshold pass despite floating-point rounding in its sums.
_ROUNDING_TOLERANCE = 1e-9
_TEXTS_PER_CHUNK = 256


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold, shingling and LSH parameters for near-duplicate detection.

    Shingles are n-grams of ``shingle_words`` lower-cased words, or all words of a shorter text. A
    shingle that occurs tf times in a text and in df of n distinct texts has the weight
    ``(1 + ln tf) * (1 + ln(n / df) / ln(1 + n))``, so the most common shingle keeps half the weight
    of the rarest. With plain IDF, near duplicates would become less similar as their number grew.

    A pair with similarity s shares no bucket with probability ``(1 - s ** rows) ** bands``: by
    default 4e-4 at 0.8 and 2e-8 at 0.9.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 20
    rows: int = 5
    seed: int = 1

    def __post_init__(self) -> None:
        counts = self.shingle_words, self.bands, self.rows
        if not _ROUNDING_TOLERANCE < self.threshold <= 1 or min(counts) < 1:
            raise ValueError(
                "The threshold must be above 0 and at most 1, and the counts positive"
            )


@dataclass
class _Shingles(census.WindowOccurrences):
    nodes: pa.ChunkedArray


@dataclass(frozen=True)
class _ShingleVectorizer:
    """Computes weighted shingles and LSH buckets for the candidate texts in a block."""

    similarity: SimilarityConfig
    texts: int

    def read(self, table: pa.Table) -> _Shingles:
        """Extract the shingles of the texts requested by this block's marker rows (null text)."""
        texts = table.filter(table["text"].is_valid())
        requested_nodes = table["node"].filter(table["text"].is_null())
        texts = texts.take(pc.index_in(requested_nodes, arrays.whole(texts["node"])))
        word_hashes, offsets = arrays.hash_words(pc.utf8_lower(texts["text"]))

        shingle_size = self.similarity.shingle_words
        pad_lengths = np.maximum(shingle_size - np.diff(offsets), 0)
        padded = np.insert(word_hashes, np.repeat(offsets[1:], pad_lengths), 0)
        rows, _, shingle_hashes = arrays.hash_windows(
            padded, offsets + arrays.lengths_to_offsets(pad_lengths), shingle_size
        )
        return _Shingles(rows, shingle_hashes, None, texts["node"])

    def conclude(
        self, shingles: _Shingles, frequencies: census.DocumentFrequencies
    ) -> pa.Table:
        sampler = WeightedMinHashSampler(
            self.similarity.bands, self.similarity.rows, self.similarity.seed
        )
        rows, hashes, weights, is_shared = self._weights(
            shingles, frequencies.documents
        )
        num_texts = len(shingles.nodes)
        total_weight = np.bincount(rows, weights, num_texts).astype(float)
        shared_weight = np.bincount(
            rows[is_shared], weights[is_shared], num_texts
        ).astype(float)
        is_candidate = (
            shared_weight
            >= (self.similarity.threshold - _ROUNDING_TOLERANCE) * total_weight
        )

        bounds = list(pairwise(arrays.row_indices_to_offsets(rows, num_texts)))
        candidate_slices = [slice(*bounds[row]) for row in np.flatnonzero(is_candidate)]
        buckets = [
            sampler.buckets(hashes[span], weights[span]) for span in candidate_slices
        ]
        # A shingle unique to one text contributes only to that text's total weight.
        offsets = arrays.row_indices_to_offsets(rows[is_shared], num_texts)
        vectors = {
            "node": shingles.nodes,
            "total": total_weight,
            "shared": shared_weight,
            "size": np.diff(offsets),
            "shingles": arrays.pack(hashes[is_shared], offsets),
            "weights": arrays.pack(weights[is_shared], offsets),
        }
        bucket_array = pa.array(buckets, pa.list_(pa.int64()))
        return (
            pa.table(vectors)
            .filter(is_candidate)
            .add_column(4, "buckets", [bucket_array])
        )

    def _weights(
        self, shingles: _Shingles, doc_freqs: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the row, hash, TF-IDF weight and shared flag of each text's distinct shingles."""
        order = arrays.stable_argsort(shingles.names)
        run_starts = np.flatnonzero(
            arrays.changes(shingles.names[order], shingles.owners[order])
        )
        term_freqs = np.zeros(len(order), np.float32)
        term_freqs[order[run_starts]] = np.diff(run_starts, append=len(order))
        first_idx = np.flatnonzero(term_freqs)
        idf = np.log(self.texts / doc_freqs[first_idx], dtype=np.float32) / math.log1p(
            self.texts
        )
        weights = (1 + np.log(term_freqs[first_idx])) * (1 + idf)
        return (
            shingles.owners[first_idx],
            shingles.names[first_idx],
            weights,
            doc_freqs[first_idx] > 1,
        )


def _link_tile(tile: pa.Table, threshold: float) -> pa.Table:
    """Return edges connecting each probe's component to the components of similar members."""
    hashes, offsets = arrays.unpack(tile["shingles"], np.uint64)
    weights = arrays.unpack(tile["weights"], np.float32)[0]
    unique_hashes, shingle_ids = np.unique(hashes, return_inverse=True)
    total_weight, shared_weight, is_probe = (
        tile[name].to_numpy() for name in ("total", "shared", "probe")
    )
    labels = np.unique(tile["component"].to_numpy(), return_inverse=True)[1]

    def meets_threshold(probe: int, overlap: np.ndarray) -> np.ndarray:
        return overlap >= (threshold - _ROUNDING_TOLERANCE) * (
            total_weight[probe] + total_weight - overlap
        )

    edges = []
    probe_vector = np.zeros(len(unique_hashes), np.float32)
    for probe in np.flatnonzero(is_probe):
        is_candidate = ~is_probe & (labels != labels[probe])
        if not (
            is_candidate
            & meets_threshold(probe, np.minimum(shared_weight[probe], shared_weight))
        ).any():
            continue
        probe_slice = slice(offsets[probe], offsets[probe + 1])
        probe_vector[shingle_ids[probe_slice]] = weights[probe_slice]
        overlap = np.add.reduceat(
            np.minimum(probe_vector[shingle_ids], weights), offsets[:-1], dtype=float
        )
        probe_vector[shingle_ids[probe_slice]] = 0

        matched = np.flatnonzero(is_candidate & meets_threshold(probe, overlap))
        matched_labels, first_per_label = np.unique(labels[matched], return_index=True)
        edges += [(probe, member) for member in matched[first_per_label]]
        labels[np.isin(labels, matched_labels)] = labels[probe]
    left, right = np.array(edges, int).reshape(-1, 2).T
    return pa.table(
        {"left": tile["component"].take(left), "right": tile["component"].take(right)}
    )


def _verify_candidates(
    candidates: DataFrame, vectors: DataFrame, threshold: float, tile_size: int
) -> DataFrame:
    """Compare each ``group``'s probes with its members and return edges for the similar ones.

    Both sides are hash-partitioned into chunks of about ``tile_size`` shingles, and a tile pairs
    one chunk from each. Short texts count as a minimum size, which also bounds the texts per chunk.
    """
    effective_size = F.greatest("size", F.lit(tile_size // _TEXTS_PER_CHUNK))
    candidates = scratch.spool(candidates.withColumn("size", effective_size))
    is_probe = F.col("probe")
    chunk_counts = candidates.groupBy("group").agg(
        F.ceil(F.sum(F.when(is_probe, F.col("size"))) / tile_size).alias(
            "probe_shares"
        ),
        F.ceil(F.sum(F.when(~is_probe, F.col("size"))) / tile_size).alias(
            "member_shares"
        ),
    )

    def explode_chunk_ids(count_col: str, is_own_side: Column) -> Column:
        own_chunk = F.array(F.pmod(F.xxhash64("node"), count_col))
        return F.explode(
            F.when(is_own_side, own_chunk).otherwise(
                F.sequence(F.lit(0), F.col(count_col) - 1)
            )
        )

    def find_edges(tile: pa.Table) -> pa.Table:
        return _link_tile(tile, threshold)

    return (
        joins.join_aggregate(candidates, chunk_counts, ["group"], "inner")
        .withColumn("probe_share", explode_chunk_ids("probe_shares", is_probe))
        .withColumn("member_share", explode_chunk_ids("member_shares", ~is_probe))
        .join(joins.disable_broadcast(vectors.drop("size", "buckets")), "node")
        .drop("node", "size", "probe_shares", "member_shares")
        .groupBy("group", "probe_share", "member_share")
        .applyInArrow(find_edges, "left binary, right binary")
    )


def _find_connected_components(
    vectors: DataFrame, threshold: float, tile_size: int
) -> DataFrame:
    """Return the component ``root`` of each ``node`` that has a match in one of its buckets."""

    def select_candidates(
        df: DataFrame, group_col: str, text_col: str, component_col: str, is_probe: bool
    ) -> DataFrame:
        selected = df.select(
            group_col,
            f"{text_col}.node",
            f"{text_col}.size",
            component_col,
            F.lit(is_probe),
        )
        return selected.toDF("group", "node", "size", "component", "probe")

    # A bucket's centre is the text with the highest fraction of its weight in shared shingles.
    text_struct = F.struct(
        (F.col("shared") / F.col("total")).alias("centrality"), "node", "size"
    )
    bucketed = vectors.select(
        F.explode("buckets").alias("bucket"), text_struct.alias("text")
    )
    centres = bucketed.groupBy("bucket").agg(
        F.max("text").alias("centre"), F.count("*").alias("n")
    )
    non_centres = scratch.spool(
        joins.join_aggregate(
            bucketed, centres.filter("n > 1"), ["bucket"], "inner"
        ).filter("text != centre")
    )
    centre_candidates = select_candidates(
        non_centres, "centre.node", "centre", "centre.node", True
    ).union(select_candidates(non_centres, "centre.node", "text", "text.node", False))
    roots = connected_components(
        _verify_candidates(centre_candidates.distinct(), vectors, threshold, tile_size)
    )

    large_buckets = non_centres.filter("n > 2")
    for name in ("text", "centre"):
        with_roots = large_buckets.join(
            roots, F.col(f"{name}.node") == F.col("node"), "left"
        )
        large_buckets = with_roots.withColumn(
            f"{name}_root", F.coalesce("root", f"{name}.node")
        )
        large_buckets = large_buckets.drop("node", "root")
    is_disconnected = F.col("text_root") != F.col("centre_root")
    large_buckets, metrics = scratch.measure(
        large_buckets, scratch.spool, apart=F.count_if(is_disconnected)
    )
    if not metrics["apart"]:
        return roots

    disconnected = large_buckets.filter(is_disconnected)
    remaining_candidates = select_candidates(
        disconnected, "bucket", "text", "text_root", True
    ).union(
        select_candidates(
            joins.filter_by_keys(large_buckets, disconnected, ["bucket"]),
            "bucket",
            "text",
            "text_root",
            False,
        )
    )
    edges = _verify_candidates(remaining_candidates, vectors, threshold, tile_size)
    return connected_components(edges.union(roots.select("node", "root")))


def _node_id() -> Column:
    return F.substring(F.unhex(F.sha2(columns.text(), 256)), 1, 16).alias("node")


def _survivor_sort_key() -> Column:
    """Build the sort key that picks each class's survivor: smallest id first, null ids last."""
    doc_id = F.col("doc_id").cast("long")
    return F.struct(
        doc_id.isNull().alias("unnamed"), doc_id.alias("doc_id"), _node_id()
    ).alias("key")


@scratch.spooled
def _assign_classes(
    docs: DataFrame, similarity: SimilarityConfig, windows_per_task: int
) -> DataFrame:
    """Return each document's ``key``, its class's smallest key (``first``) and ``class_size``."""
    doc_keys, corpus_metrics = scratch.measure(
        docs.select(_survivor_sort_key(), F.octet_length("text").alias("size")),
        scratch.spool,
        size=F.sum("size"),
    )
    estimated_windows = (corpus_metrics["size"] or 0) // census.BYTES_PER_WORD
    block = census.assign_block(
        docs.sparkSession, "key", estimated_windows, windows_per_task
    )
    node = F.col("key.node").alias("node")
    distinct_texts, text_metrics = scratch.measure(
        doc_keys.groupBy(node).agg(
            F.min("key").alias("key"), F.count("*").alias("copies")
        ),
        scratch.spool,
        texts=F.count("*"),
    )

    # Exact copies are spread over all blocks. Only the first copy's block gets a marker row, so
    # each distinct text is shingled once.
    keyed = census.deduplicate_hot_ids(docs).select(
        _survivor_sort_key(), columns.text().alias("text")
    )
    text_rows = keyed.select(block, node, "text")
    vectorizer = _ShingleVectorizer(similarity, text_metrics["texts"])
    vectors = census.map_with_document_frequencies(
        text_rows.unionByName(
            distinct_texts.select(block, "node"), allowMissingColumns=True
        ),
        vectorizer.read,
        vectorizer.conclude,
        _VECTOR_SCHEMA,
        windows=estimated_windows,
        windows_per_task=windows_per_task,
    )
    roots = _find_connected_components(
        scratch.spool(vectors), similarity.threshold, windows_per_task // 4 + 1
    )

    with_roots = distinct_texts.join(roots, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )
    with_roots = scratch.spool(with_roots)
    classes = with_roots.groupBy("root").agg(
        F.min("key").alias("first"), F.sum("copies").alias("class_size")
    )
    node_classes = joins.join_aggregate(
        with_roots.select("node", "root"), classes, ["root"], "inner"
    )
    doc_classes = doc_keys.select(node, "key").join(node_classes, "node")
    return doc_classes.select("key", "first", "class_size")


def near_duplicate_classes(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    windows_per_task: int = census.WINDOWS_PER_TASK,
) -> DataFrame:
    """Return one row per document with its ``doc_id``, ``class_id`` and ``class_size``.

    A class is a connected component of the similarity graph, identified by its smallest
    ``doc_id``. Texts without words, including null texts, form one class. Each row is classified by
    its own text, even if its id is duplicated or null; a class with only null ids has a null
    ``class_id``.
    """
    return _assign_classes(docs, similarity, windows_per_task).select(
        "key.doc_id", F.col("first.doc_id").alias("class_id"), "class_size"
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    windows_per_task: int = census.WINDOWS_PER_TASK,
) -> DataFrame:
    """Keep one row with the smallest id from each class of ``near_duplicate_classes``."""
    survivor_keys = (
        _assign_classes(docs, similarity, windows_per_task)
        .filter("key = first")
        .select("key")
    )
    survivors = columns.join_findings(
        docs, _survivor_sort_key(), survivor_keys, "left_semi"
    )
    row_number = F.row_number().over(Window.partitionBy("key").orderBy("key"))
    return survivors.withColumn("place", row_number).filter("place = 1").select("row.*")
