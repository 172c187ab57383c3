from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.errors import PySparkException

from tests.compare import collect_by_key, collect_sorted_rows
from tests.llm import corpus
from watchfloor.llm import queries, whitening


def table(spark, rows, element_type="long"):
    return spark.createDataFrame(
        rows, f"vec_id long, embedding array<{element_type}>"
    ).coalesce(2)


@pytest.mark.parametrize("rows", [1, 63, 64, 130])
@pytest.mark.parametrize("bounds", [(5, 6), (999_960, 1_000_040), (-(2**63), 2**63)])
def test_popcount_cross_products_are_exact(rows, bounds):
    vectors = np.random.default_rng(rows).integers(*bounds, (rows, 5))
    augmented = np.insert(vectors, 0, 1, axis=1).astype(object)
    assert (whitening.compute_moments(vectors) == augmented.T @ augmented).all()


@pytest.mark.parametrize("planes", [12, 13, 24, 25, 37, 62])
def test_dense_bit_planes_stay_exact_across_accumulator_boundaries(planes):
    vectors = np.full((5000, 3), 2**planes - 1)
    vectors[0] = 0
    augmented = np.insert(vectors, 0, 1, axis=1).astype(object)
    assert (whitening.compute_moments(vectors) == augmented.T @ augmented).all()


def test_report_matches_brute_force_on_sample_and_edge_case_rows(
    spark, corpus_dir, tmp_path
):
    valid_rows = [
        row[:2] for row in queries.read_table(spark, corpus_dir, "embeddings").collect()
    ]
    valid_rows += [(-n, valid_rows[0][1]) for n in range(1, 200)]
    invalid_rows = [
        (9001, None),
        (9002, [None] * 64),
        (9003, [math.nan] * 64),
        (9004, [math.inf]),
    ]
    embeddings_df = corpus.with_conflicting_columns(
        table(spark, valid_rows + invalid_rows, "float")
    )
    embeddings_df.write.parquet(str(tmp_path / "embeddings.parquet"))
    report = queries.whitened_vectors(spark, str(tmp_path)).toPandas()

    valid_rows.sort()
    quantised = (
        np.floor(64 * np.array([vector for _, vector in valid_rows])).astype(int)
        + 1_000_000
    )
    distinct = np.unique(quantised, axis=0)
    scaled = len(distinct) * quantised - distinct.sum(axis=0)
    _, singular_values, components = np.linalg.svd(
        distinct - distinct.mean(axis=0), full_matrices=False
    )
    variances = singular_values**2 / len(distinct)
    expected = scaled / len(distinct) @ components[:16].T / np.sqrt(variances[:16])

    actual = report.pivot(index="vec_id", columns="component")
    assert actual.index.tolist() == [vec_id for vec_id, _ in valid_rows]
    assert actual["n"].columns.tolist() == list(range(1, 17))
    whitened = actual["whitened"].to_numpy()
    assert whitened * np.sign(whitened[0] * expected[0]) == pytest.approx(
        expected, abs=1e-7
    )
    assert (actual["deviation"].to_numpy().T == (scaled**2).sum(axis=1)).all()
    assert actual["explained"].iloc[0].to_numpy() == pytest.approx(
        variances[:16] / variances.sum()
    )
    assert set(report.n) == {len(distinct)}
    assert report.identity_error.nunique() == 1 and report.identity_error[0] < 1e-12


def test_fit_is_invariant_to_large_offset_and_partitioning(spark):
    vectors = np.random.default_rng(0).integers(-50, 50, (300, 6)).cumsum(axis=1)
    base_model = whitening.fit(table(spark, list(enumerate(vectors.tolist()))))
    shifted_model = whitening.fit(
        table(spark, list(enumerate((vectors + 2**62).tolist()))).repartition(5)
    )
    assert (
        np.array_equal(base_model.components, shifted_model.components)
        and len(base_model.eigenvalues) == 6
    )
    assert np.array_equal(
        base_model.project(vectors), shifted_model.project(vectors + 2**62)
    )


def test_collinear_ragged_and_duplicate_rows_have_one_component(spark):
    magnitude = 2**40
    rows = [
        (1, []),
        (2, [magnitude, magnitude]),
        (2, [magnitude, magnitude]),
        (None, [-magnitude, -magnitude, 0]),
        (4, [1, None]),
    ]
    model = whitening.fit(table(spark, rows))
    assert model.n == 3 and model.explained == pytest.approx([1])
    whitened = whitening.whiten(table(spark, rows), model)
    deviation = 18 * magnitude**2
    assert collect_sorted_rows(whitened, "vec_id", "deviation") == [
        (1, 0),
        (2, deviation),
        (2, deviation),
        (None, deviation),
    ]
    assert collect_by_key(whitened.distinct(), "vec_id", "whitened")[
        2
    ] == pytest.approx([1.5**0.5])


@pytest.mark.parametrize("rows", [[], [(1, [0.5, 0.25]), (2, [0.5, 0.25])]])
def test_fewer_than_two_distinct_vectors_have_no_components(spark, tmp_path, rows):
    table(spark, rows, "float").write.parquet(str(tmp_path / "embeddings.parquet"))
    assert queries.whitened_vectors(spark, str(tmp_path)).collect() == []


def test_raises_when_finite_value_is_too_large_to_quantise(spark):
    with pytest.raises(PySparkException, match="too large"):
        spark.sql("SELECT array(1e30) AS v").select(
            whitening.quantise("v", 64)
        ).collect()
