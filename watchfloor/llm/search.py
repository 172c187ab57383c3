"""Exact top-k vector search, pruned by segment statistics at several resolutions.

If two vectors are split into the same segments, their squared distance is at least the sum over
segments of length * ((difference of means)^2 + (difference of standard deviations)^2), and finer
segments give a tighter bound (Hwang, Han and Ahn, 2012). The statistics preserve a vector's norm,
so a lower bound on distance gives an upper bound on the inner product. Candidates are filtered by
these bounds from coarse to fine, and only those that could still make the top k are scored exactly.

The coarsest bound covers a whole region of similar candidates, which is partitioned into blocks of
bounded size. A query first searches one block of its own region. Its k-th best score there becomes
its pruning threshold (the ``floor`` column), and it is then routed only to regions whose upper
bound meets that threshold. If the vectors have no cluster structure, no region is pruned and the
shuffle grows with the number of queries times the number of blocks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import count
from typing import Literal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from watchfloor.llm import regions
from watchfloor.sources import scratch

Metric = Literal["inner_product", "squared_distance"]

COMPONENTS_PER_BLOCK = 2**20

# The segment count grows by this factor at each level, down to two components per segment.
_REFINEMENT_FACTOR = 4
_SKETCH_SEGMENTS = 16
# The fraction of the squared norms by which rounding error might underestimate a bound.
_ROUNDING_TOLERANCE = 1e-9
_MAX_COMPONENT_MAGNITUDE = 1e150
_QUERIES_PER_BATCH = 16
_TILES_PER_CORE = 2


def segment_statistics(vectors: np.ndarray, num_segments: int) -> np.ndarray:
    """Return per-segment means and standard deviations, scaled so row distances are lower bounds."""
    segments = np.array_split(vectors, num_segments, axis=1)
    scaled = [
        np.sqrt(segment.shape[1]) * np.stack([segment.mean(1), segment.std(1)], 1)
        for segment in segments
    ]
    return np.hstack(scaled)


def _to_matrix(embeddings: pa.Array, width: int) -> np.ndarray:
    values = pc.list_flatten(embeddings).to_numpy()
    if np.abs(values).max(initial=0) > _MAX_COMPONENT_MAGNITUDE:
        raise ValueError("A vector has a component too large to square")
    vectors = np.zeros((len(embeddings), width), values.dtype)
    vectors[np.arange(width) < pc.list_value_length(embeddings).to_numpy()[:, None]] = (
        values
    )
    return vectors


class VectorBlock:
    """Vectors zero-padded to a common width, with their segment statistics from coarse to fine."""

    def __init__(self, table: pa.Table, width: int) -> None:
        self.ids = table["vec_id"].to_numpy()
        self.vectors = _to_matrix(table["embedding"], width)
        self.norms = np.square(self.vectors, dtype=float).sum(axis=1)
        self.levels = []
        num_segments = 1
        max_segments = max(width // 2, 1)
        while num_segments < max_segments:
            self.levels.append(segment_statistics(self.vectors, num_segments))
            num_segments *= _REFINEMENT_FACTOR
        self.levels.append(segment_statistics(self.vectors, max_segments))
        self.score_type = self.vectors.dtype
        if self.score_type.kind == "i":
            # Unpruned rows are scattered in memory, so a narrower dtype makes gathering them faster.
            signed_bound = min(
                self.vectors.min(initial=0), ~self.vectors.max(initial=0)
            )
            self.vectors = self.vectors.astype(np.min_scalar_type(signed_bound))


class SearchTile:
    """A batch of queries paired with one candidate block. Fastest when queries run in order."""

    def __init__(
        self, queries: VectorBlock, block: VectorBlock, by_distance: bool
    ) -> None:
        self.queries = queries
        self.block = block
        self.by_distance = by_distance
        max_norm_sum = sum(
            np.sqrt(side.norms.max(initial=0)) for side in (queries, block)
        )
        # Fall back to Python integers if a score could overflow int64.
        may_overflow = block.score_type.kind == "i" and max_norm_sum**2 >= 2**63
        self._exact_type = object if may_overflow else block.score_type
        self._passes: dict[int, tuple[int, np.ndarray]] = {}

    def survivors(
        self, query_idx: int, k: int, threshold: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the rows that were scored exactly for a query, and their signed scores.

        Every other row has the query's own id, scores below ``threshold``, or scores below at least
        k of the returned rows.
        """
        remaining = np.flatnonzero(self.block.ids != self.queries.ids[query_idx])
        rows = remaining[:0]
        scores = np.empty(0, self._exact_type)
        num_levels = len(self.block.levels)
        for step in count():
            if step < num_levels:
                bounds = self._bounds(query_idx, remaining, step)
            # Any k exact scores give a valid threshold, and the rows with the highest bounds tend to
            # give a tight one. After the finest level, the number scored per step grows geometrically.
            batch_size = k * _REFINEMENT_FACTOR ** max(step + 1 - num_levels, 0)
            cutoff = (
                np.partition(bounds, -batch_size)[-batch_size]
                if len(remaining) > batch_size
                else threshold
            )
            selected = np.flatnonzero(bounds >= max(cutoff, threshold))
            rows = np.append(rows, remaining[selected])
            scores = np.append(scores, self._merits(query_idx, remaining[selected]))
            if len(scores) >= k:
                threshold = max(threshold, float(np.partition(scores, -k)[-k]))
            keep_mask = bounds >= threshold
            keep_mask[selected] = False
            remaining = remaining.compress(keep_mask)
            bounds = bounds.compress(keep_mask)
            if not len(remaining):
                return rows, scores

    def _bounds(self, query_idx: int, rows: np.ndarray, level: int) -> np.ndarray:
        """Return upper bounds on the signed scores of ``rows``, using one level's statistics."""
        if len(rows) * _QUERIES_PER_BATCH < len(self.block.ids):
            return self._ceilings(slice(query_idx, query_idx + 1), rows, level)[0]
        # Gathering more than a few rows costs more than a full scan shared by a batch of queries.
        batch_start = query_idx - query_idx % _QUERIES_PER_BATCH
        if level not in self._passes or self._passes[level][0] != batch_start:
            query_slice = slice(batch_start, batch_start + _QUERIES_PER_BATCH)
            self._passes[level] = batch_start, self._ceilings(
                query_slice, slice(None), level
            )
        return self._passes[level][1][query_idx - batch_start].take(rows)

    def _ceilings(
        self, query_slice: slice, rows: np.ndarray | slice, level: int
    ) -> np.ndarray:
        scale, norm_weight = (
            (2, _ROUNDING_TOLERANCE - 1)
            if self.by_distance
            else (1, _ROUNDING_TOLERANCE)
        )
        bounds = (
            scale
            * self.queries.levels[level][query_slice]
            @ self.block.levels[level][rows].T
        )
        bounds += norm_weight * self.block.norms[rows]
        bounds += norm_weight * self.queries.norms[query_slice, None]
        return bounds

    def _merits(self, query_idx: int, rows: np.ndarray) -> np.ndarray:
        """Return the exact scores of ``rows`` for a query, signed so that higher is better."""
        vectors = self.block.vectors.take(rows, axis=0)
        query_vector = self.queries.vectors[query_idx].astype(self._exact_type)
        # Avoid matmul: its rounding depends on row position, so equal vectors might not tie.
        if self.by_distance:
            return -np.square(vectors - query_vector).sum(axis=1)
        return np.einsum("ij,j->i", vectors, query_vector)


@dataclass(frozen=True)
class _TopKSearch:
    """The configuration of a top-k search and the steps that its tasks run."""

    k: int
    by_distance: bool
    kind: str
    width: int
    rows_per_block: int

    @property
    def vector_schema(self) -> str:
        return f"vec_id long, embedding array<{self.kind}>"

    @property
    def outline_segments(self) -> int:
        return min(max(self.width // 2, 1), _SKETCH_SEGMENTS)

    def outline(self, batch: pa.RecordBatch) -> np.ndarray:
        return segment_statistics(
            _to_matrix(batch["embedding"], self.width), self.outline_segments
        )

    def placed(
        self, vectors: DataFrame, centroids: np.ndarray, names: np.ndarray
    ) -> DataFrame:
        """Assign each vector the ``region`` of its nearest centroid and materialize the result.

        ``names`` maps centroid indices to region ids. At most k duplicates of a row are kept, since
        more can't change a top-k ranking.
        """

        def add_region(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                region_ids = names[
                    regions.assign_regions(self.outline(batch), centroids)
                ]
                yield batch.append_column("region", pa.array(region_ids, pa.int32()))

        duplicate_rank = F.row_number().over(
            Window.partitionBy("vec_id", "embedding").orderBy("vec_id")
        )
        capped_df = vectors.withColumn("repeat", duplicate_rank).filter(
            F.col("repeat") <= self.k
        )
        schema = f"{self.vector_schema}, region int"
        return scratch.spool(capped_df.drop("repeat").mapInArrow(add_region, schema))

    def in_reach(
        self, first_pass_df: DataFrame, boxes: regions.BoundingBoxes
    ) -> DataFrame:
        """Materialize each query with ``reach``, the regions whose upper bound meets its ``floor``."""

        def add_candidate_regions(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                candidate_regions = [
                    boxes.regions[
                        boxes.ceilings(sketch, self.by_distance, _ROUNDING_TOLERANCE)
                        >= threshold
                    ]
                    for sketch, threshold in zip(
                        self.outline(batch), batch["floor"].to_numpy()
                    )
                ]
                yield batch.append_column(
                    "reach", pa.array(candidate_regions, pa.list_(pa.int64()))
                )

        queries_df = first_pass_df.selectExpr(
            "vec_id", "embedding", "floor", "array(region, block) AS home"
        )
        schema = (
            f"{self.vector_schema}, floor double, home array<int>, reach array<long>"
        )
        return scratch.spool(queries_df.mapInArrow(add_candidate_regions, schema))

    def visit(
        self,
        queries_df: DataFrame,
        candidates_df: DataFrame,
        block_counts: Mapping[int, int],
    ) -> DataFrame:
        """Run each query against the candidate block given by its ``region`` and ``block``.

        Each block is replicated once per shard of its queries, and skipped if its region has none.
        """
        query_counts = dict(queries_df.groupBy("region").count().collect())
        target_tiles = (
            _TILES_PER_CORE * queries_df.sparkSession.sparkContext.defaultParallelism
        )
        queries_per_tile = min(
            self.rows_per_block, math.ceil(sum(query_counts.values()) / target_tiles)
        )
        num_shards = _lookup_by_region(
            {
                region: math.ceil(
                    query_counts[region] / block_counts[region] / queries_per_tile
                )
                for region in query_counts
            }
        )
        queries_df = queries_df.withColumn("share", _hash_bucket(num_shards, "share"))
        candidates_df = candidates_df.filter(num_shards > 0).withColumn(
            "share", F.explode(F.sequence(F.lit(0), num_shards - 1))
        )
        schema = (
            f"{self.vector_schema}, region int, block int, floor double, scored long,"
            f" ids array<long>, scores array<{self.kind}>"
        )
        tile_keys = "region", "block", "share"
        cogrouped = queries_df.groupBy(*tile_keys).cogroup(
            candidates_df.groupBy(*tile_keys)
        )
        return cogrouped.applyInArrow(
            lambda left, right: self._search_tile(left, right), schema
        )

    def _search_tile(
        self, query_table: pa.Table, candidate_table: pa.Table
    ) -> pa.Table:
        block = VectorBlock(candidate_table, self.width)
        tile = SearchTile(VectorBlock(query_table, self.width), block, self.by_distance)
        k, score_dtype = self.k, block.score_type
        thresholds = query_table["floor"].to_pylist()
        scored_counts = []
        ids = []
        scores = []
        for query_idx, threshold in enumerate(thresholds):
            rows, signed_scores = tile.survivors(query_idx, k, threshold)
            scored_counts.append(len(rows))
            if len(rows) >= k:
                kth_score = np.partition(signed_scores, -k)[-k]
                rows = rows[signed_scores >= kth_score]
                signed_scores = signed_scores[signed_scores >= kth_score]
                thresholds[query_idx] = max(threshold, float(kth_score))
            id_order = np.argsort(block.ids[rows])
            top_indices = id_order[
                np.argsort(-signed_scores[id_order], kind="stable")[:k]
            ]
            ids.append(block.ids[rows[top_indices]])
            scores.append(
                (
                    0 - signed_scores[top_indices]
                    if self.by_distance
                    else signed_scores[top_indices]
                ).astype(score_dtype)
            )
        return pa.table(
            {
                **{
                    name: query_table[name]
                    for name in ("vec_id", "embedding", "region", "block")
                },
                "floor": pa.array(thresholds, pa.float64()),
                "scored": pa.array(scored_counts, pa.int64()),
                "ids": pa.array(ids, pa.list_(pa.int64())),
                "scores": pa.array(scores, pa.list_(pa.from_numpy_dtype(score_dtype))),
            }
        )


def _lookup_by_region(values_by_region: Mapping[int, int]) -> Column:
    """Look up the value for each row's ``region``, defaulting to 0."""
    values_sql = ", ".join(
        str(values_by_region.get(region, 0))
        for region in range(max(values_by_region, default=0) + 1)
    )
    return F.expr(f"ifnull(get(array({values_sql}), region), 0)")


def _hash_bucket(num_buckets: Column, salt: str) -> Column:
    """Hash a vector into a bucket. The id is included so that identical embeddings spread out."""
    return F.pmod(F.xxhash64("vec_id", "embedding", F.lit(salt)), num_buckets).cast(
        "int"
    )


def _filter_valid_vectors(vectors: DataFrame, element_type: str) -> DataFrame:
    embedding = F.col("embedding").cast(f"array<{element_type}>")
    is_finite = F.forall(
        embedding, lambda value: F.abs(value.cast("double")) < math.inf
    )
    valid_df = vectors.filter(F.col("vec_id").isNotNull() & is_finite)
    return valid_df.select(F.col("vec_id").cast("long"), embedding.alias("embedding"))


def search_blocks(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 20,
    metric: Metric = "inner_product",
    *,
    components_per_block: int = COMPONENTS_PER_BLOCK,
) -> DataFrame:
    """Return the partial results for ``top_k``: one row per ``query_id`` and block searched.

    ``region`` and ``block`` identify the block, ``scored`` counts its rows that were not pruned, and
    ``ids`` and ``scores`` hold the top k of those. Useful for measuring how well a dataset prunes.
    """
    if k < 1 or metric not in ("inner_product", "squared_distance"):
        raise ValueError(
            "k must be positive and the metric inner_product or squared_distance"
        )
    input_types = [
        df.schema["embedding"].dataType.elementType for df in (queries, candidates)
    ]
    element_type = (
        "long"
        if all(isinstance(dtype, IntegralType) for dtype in input_types)
        else "double"
    )
    queries, candidates = _filter_valid_vectors(
        queries, element_type
    ), _filter_valid_vectors(candidates, element_type)

    flagged_df = candidates.withColumn("offered", F.lit(True))
    all_vectors_df = flagged_df.unionByName(queries, allowMissingColumns=True)
    num_candidates, width = all_vectors_df.selectExpr(
        "count(offered)", "greatest(max(size(embedding)), 1)"
    ).first()
    rows_per_block = math.ceil(components_per_block / width)
    search = _TopKSearch(
        k, metric == "squared_distance", element_type, width, rows_per_block
    )

    centroids = regions.fit_centroids(
        candidates, num_candidates, num_candidates // rows_per_block + 1, search.outline
    )
    assigned_candidates = search.placed(
        candidates, centroids, np.arange(regions.MAX_REGIONS)
    )
    boxes = regions.BoundingBoxes.around(
        assigned_candidates, search.outline, 2 * search.outline_segments
    )
    block_counts = {
        int(region): math.ceil(size / rows_per_block)
        for region, size in zip(boxes.regions, boxes.rows)
    }
    block_col = _hash_bucket(_lookup_by_region(block_counts), "block")
    assigned_candidates = assigned_candidates.withColumn("block", block_col)

    assigned_queries = search.placed(
        queries.filter(F.lit(num_candidates > 0)),
        centroids[list(block_counts)],
        boxes.regions,
    )
    first_pass_queries = assigned_queries.withColumns(
        {"block": block_col, "floor": F.lit(-math.inf)}
    )
    first_pass_df = scratch.spool(
        search.visit(first_pass_queries, assigned_candidates, block_counts)
    )
    second_pass_queries = (
        search.in_reach(first_pass_df, boxes)
        .withColumn("region", F.explode(F.col("reach").cast("array<int>")))
        .withColumn(
            "block",
            F.explode(F.sequence(F.lit(0), _lookup_by_region(block_counts) - 1)),
        )
        .filter(F.array("region", "block") != F.col("home"))
        .drop("reach", "home")
    )
    return first_pass_df.unionByName(
        search.visit(second_pass_queries, assigned_candidates, block_counts)
    ).select(
        F.col("vec_id").alias("query_id"), "region", "block", "scored", "ids", "scores"
    )


@scratch.spooled
def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 20,
    metric: Metric = "inner_product",
    *,
    components_per_block: int = COMPONENTS_PER_BLOCK,
) -> DataFrame:
    """Return each query's top k candidates: ``query_id``, 1-based ``rank``, ``vec_id``, ``score``.

    Both inputs must have ``vec_id`` and ``embedding`` columns. Candidates are ranked by highest inner
    product or smallest squared distance, with ties broken by the smaller id. A query never matches
    its own id. Integer vectors get exact integer scores, and a score that overflows 64 bits raises
    an error.

    Rows with a null id, a null embedding, or a null or non-finite component are ignored. A finite
    component too large to square raises an error. Shorter vectors, including empty ones, are
    zero-padded. Duplicate candidates can appear more than once in the results, and queries with the
    same id share one ranking.
    """
    pairs_df = search_blocks(
        queries, candidates, k, metric, components_per_block=components_per_block
    ).select(
        "query_id", F.inline(F.arrays_zip("ids", "scores")).alias("vec_id", "score")
    )
    score_order = F.asc("score") if metric == "squared_distance" else F.desc("score")
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(score_order, "vec_id")
    )
    return pairs_df.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )
