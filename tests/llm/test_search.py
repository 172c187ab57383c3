from __future__ import annotations

import math
from itertools import zip_longest

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import PySparkException

from tests.compare import assert_matches_sql, assert_rows_equal
from tests.llm import corpus
from watchfloor.llm import queries
from watchfloor.llm.regions import BoundingBoxes
from watchfloor.llm.search import (
    VectorBlock,
    SearchTile,
    search_blocks,
    segment_statistics,
    top_k,
)


def brute_force_top_k(query_rows, candidate_rows, k, metric):
    for query_id, query in query_rows:
        scores = []
        for vec_id, vector in candidate_rows:
            pairs = list(zip_longest(query, vector, fillvalue=0))
            if vec_id != query_id and metric == "inner_product":
                scores.append((-sum(a * b for a, b in pairs), vec_id, -1))
            elif vec_id != query_id:
                scores.append((sum((a - b) ** 2 for a, b in pairs), vec_id, 1))
        for rank, (cost, vec_id, sign) in enumerate(sorted(scores)[:k], 1):
            yield query_id, rank, vec_id, sign * cost


def table(spark, rows, element_type="long"):
    return spark.createDataFrame(
        rows, f"vec_id long, embedding array<{element_type}>"
    ).coalesce(2)


def count_scored_rows(tile, num_queries):
    return [
        len(tile.survivors(query, 10, -math.inf)[0]) for query in range(num_queries)
    ]


def test_lower_bounds_tighten_and_never_exceed_distance():
    left, right = np.random.default_rng(0).normal(size=(2, 200, 50))
    bounds = [
        np.square(segment_statistics(left, n) - segment_statistics(right, n)).sum(
            axis=1
        )
        for n in (1, 5, 25)
    ]
    assert (
        np.diff([*bounds, np.square(left - right).sum(axis=1)], axis=0) >= -1e-9
    ).all()


def test_bounds_prune_most_smooth_vectors():
    random_walks = np.random.default_rng(0).normal(size=(2000, 64)).cumsum(axis=1)
    block = VectorBlock(
        pa.table({"vec_id": range(2000), "embedding": random_walks.tolist()}), 64
    )
    for by_distance in (False, True):
        scored_counts = count_scored_rows(SearchTile(block, block, by_distance), 200)
        assert scored_counts[0] < 100 and np.mean(scored_counts) < 50


def test_finest_bound_prunes_random_vectors():
    noise = np.random.default_rng(0).normal(size=(8000, 64))
    block = VectorBlock(
        pa.table({"vec_id": range(8000), "embedding": noise.tolist()}), 64
    )
    assert np.mean(count_scored_rows(SearchTile(block, block, False), 50)) < 3000


@pytest.mark.parametrize("by_distance", [False, True])
def test_scores_never_exceed_region_upper_bound(by_distance):
    vectors, query_vectors = (
        np.random.default_rng(3).normal(size=(2, 50, 24)).cumsum(axis=2)
    )
    segment_stats = segment_statistics(vectors, 6).reshape(10, 5, -1)
    boxes = BoundingBoxes(
        np.arange(10),
        np.full(10, 5),
        segment_stats.min(axis=1),
        segment_stats.max(axis=1),
    )
    for query, query_stats in zip(query_vectors, segment_statistics(query_vectors, 6)):
        scores = (
            -np.square(vectors - query).sum(axis=1) if by_distance else vectors @ query
        )
        assert (
            boxes.ceilings(query_stats, by_distance, 1e-9)
            >= scores.reshape(10, 5).max(1)
        ).all()


@pytest.mark.parametrize("metric", ["inner_product", "squared_distance"])
def test_clustered_queries_probe_few_blocks_and_match_brute_force(spark, metric):
    rng = np.random.default_rng(4)
    centres = rng.choice([-100, 100], (12, 32))
    vectors = centres[rng.integers(12, size=1200)] + rng.integers(-3, 4, (1200, 32))
    rows = list(enumerate(vectors.tolist()))
    input_dfs = table(spark, rows[::30]), table(spark, rows)
    searches = search_blocks(
        *input_dfs, 5, metric, components_per_block=32 * 40
    ).collect()
    # With 40 rows per block, there are at least 30 blocks.
    assert len(searches) < 0.2 * 40 * 30
    assert sum(row.scored for row in searches) < 0.1 * 40 * 1200
    result = top_k(*input_dfs, 5, metric, components_per_block=32 * 40)
    assert_rows_equal(result, brute_force_top_k(rows[::30], rows, 5, metric))


def test_no_pruning_when_first_block_has_fewer_than_k_rows(spark):
    rows = [(n, [n * n, -n, 3]) for n in range(30)]
    result = top_k(
        table(spark, rows[::7]), table(spark, rows), 25, components_per_block=6
    )
    assert_rows_equal(result, brute_force_top_k(rows[::7], rows, 25, "inner_product"))


@pytest.mark.parametrize("metric", ["inner_product", "squared_distance"])
def test_ties_and_hot_vector_across_many_blocks_match_brute_force(spark, metric):
    vectors = (
        np.random.default_rng(1).integers(-2, 3, (300, 40)).cumsum(axis=1).tolist()
    )
    rows = [(n, vectors[n if n % 3 else 0]) for n in range(300)]
    query_df = table(spark, rows[::10])
    candidate_df = table(spark, rows)
    result = top_k(query_df, candidate_df, 7, metric, components_per_block=3000)
    assert_rows_equal(result, brute_force_top_k(rows[::10], rows, 7, metric))


def test_duplicate_rows_and_hot_id_match_brute_force(spark):
    vectors = np.random.default_rng(2).integers(-9, 10, (200, 12)).tolist()
    rows = [(min(n, 100), vector) for n, vector in enumerate(vectors)] + [
        (7, vectors[7])
    ] * 100
    result = top_k(
        table(spark, rows[:40]), table(spark, rows), 5, components_per_block=600
    )
    assert_rows_equal(result, brute_force_top_k(rows[:40], rows, 5, "inner_product"))


def test_handles_ragged_vectors_and_skips_invalid_rows(spark):
    valid_rows = [
        (1, [1.0, 2.0]),
        (2, [0.5]),
        (3, []),
        (4, [2.0, 1.0, 9.0]),
        (4, [2.0, 1.0, 9.0]),
    ]
    invalid_rows = [
        (5, None),
        (6, [1.0, None]),
        (7, [math.nan]),
        (8, [-math.inf]),
        (None, [1.0]),
    ]
    vectors = corpus.with_conflicting_columns(
        table(spark, valid_rows + invalid_rows, "double")
    )
    result = top_k(vectors.filter("vec_id NOT IN (2, 3, 4) OR vec_id IS NULL"), vectors)
    assert_rows_equal(
        result, [(1, 1, 4, 4.0), (1, 2, 4, 4.0), (1, 3, 2, 0.5), (1, 4, 3, 0.0)]
    )


def test_integer_scores_are_exact_beyond_double_precision(spark):
    rows = [(0, [2**31, 1, 0]), (1, [2**31, 1, 0]), (2, [2**31, 2, 0])]
    assert_rows_equal(
        top_k(table(spark, rows[:1]), table(spark, rows), 1), [(0, 1, 2, 2**62 + 2)]
    )


@pytest.mark.parametrize("by_distance", [False, True])
@pytest.mark.parametrize("largest", [127, 128, 2**15, 2**31, 2**62])
def test_narrow_dtypes_do_not_overflow_scores(largest, by_distance):
    vectors = [[largest, -largest], [-largest, largest], [largest, largest - 1]]
    block = VectorBlock(pa.table({"vec_id": range(3), "embedding": vectors}), 2)
    rows, scores = SearchTile(block, block, by_distance).survivors(0, 2, -math.inf)
    negated_distances = [-8 * largest**2, -((2 * largest - 1) ** 2)]
    expected = negated_distances if by_distance else [-2 * largest**2, largest]
    assert dict(zip(rows.tolist(), scores.tolist())) == dict(zip([1, 2], expected))


def test_raises_when_squaring_finite_vector_overflows(spark):
    vectors = table(spark, [(1, [1.0]), (2, [1e200])], "double")
    with pytest.raises(PySparkException, match="too large to square"):
        top_k(vectors, vectors).collect()


def test_returns_no_rows_when_either_input_is_empty(spark):
    non_empty_df = table(spark, [(1, [1, 2, 3])])
    empty_df = table(spark, [])
    assert (
        top_k(non_empty_df, empty_df).count()
        == top_k(empty_df, non_empty_df).count()
        == 0
    )


def test_report_matches_sql_and_brute_force(spark, sample_dir):
    result = queries.similar_vectors(spark, sample_dir)
    assert_matches_sql(result, queries.SIMILAR_VECTORS_SQL, sample_dir)
    embeddings = queries.read_table(spark, sample_dir, "embeddings").collect()
    rows = [
        (row.vec_id, [math.floor(64 * x) for x in row.embedding]) for row in embeddings
    ]
    query_rows = [row for row in rows if row[0] % 20 == 0]
    assert_rows_equal(result, brute_force_top_k(query_rows, rows, 20, "inner_product"))
