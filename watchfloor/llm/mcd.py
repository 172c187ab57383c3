"""Per-group minimum covariance determinant (MCD) estimation using DataFrame operations.

A group's estimate is the mean and covariance of the fixed-size subset of its points with the
smallest covariance determinant, so outliers cannot mask themselves by biasing the estimate. It is
computed with concentration steps (Rousseeuw and Van Driessen, 1999) from two deterministic starts,
then reweighted. A variance floor keeps the covariance invertible when most points share a value
(Boudt et al., 2020).

Concentration steps never sort points. They pre-aggregate moments into narrow distance bands before
the shuffle and select the nearest bands. This handles arbitrarily skewed groups, and the estimates
stay in a table regardless of the number of groups.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from watchfloor.sources import scratch

# Points are rounded to multiples of 1 / _GRID_RESOLUTION. This makes their sums exact and
# independent of row order, and bounds the distinct values that the median aggregate must buffer.
_GRID_RESOLUTION = 1024
_BANDS_PER_DOUBLING = 32
_REWEIGHTING_QUANTILE = 0.975


def chi_square_cdf(value: float, dof: int) -> float:
    """Return the chi-square CDF at a positive ``value``, with ``dof`` degrees of freedom.

    This is the probability mass of a normal distribution within that squared Mahalanobis distance.
    """
    half_value, order, total = value / 2, dof / 2, 0.0
    while True:
        term = math.exp(
            order * math.log(half_value) - half_value - math.lgamma(order + 1)
        )
        if order > half_value and total + term == total:
            return total
        total, order = total + term, order + 1


def chi_square_quantile(probability: float, dof: int) -> float:
    low, high = 0.0, 100.0 + 10 * dof
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if chi_square_cdf(middle, dof) < probability
            else (low, middle)
        )
    return high


def _upper_triangle_indices(dimensions: int) -> list[tuple[int, int]]:
    return list(combinations_with_replacement(range(dimensions), 2))


def squared_distance(dimensions: int) -> Column:
    """Return the squared Mahalanobis distance of ``point`` given ``centre`` and ``precision``."""
    terms = (
        f"{1 if i == j else 2} * precision[{i * dimensions + j}]"
        f" * (point[{i}] - centre[{i}]) * (point[{j}] - centre[{j}])"
        for i, j in _upper_triangle_indices(dimensions)
    )
    return F.expr(" + ".join(terms))


def _build_moment_terms(dimensions: int) -> dict[str, str]:
    """Build the SQL terms whose sums give the count, mean and covariance of the points."""
    linear = {f"s{i}": f"point[{i}]" for i in range(dimensions)}
    quadratic = {
        f"s{i}_{j}": f"point[{i}] * point[{j}]"
        for i, j in _upper_triangle_indices(dimensions)
    }
    return {"n": "1", **linear, **quadratic}


def _build_sum_aggregates(terms: dict[str, str]) -> list[Column]:
    return [F.expr(f"sum({term}) AS {name}") for name, term in terms.items()]


def _wrap_group_keys(*keys: str) -> Column:
    """Wrap the grouping keys in a struct, ``of``, so Spark can still split a skewed join."""
    return F.struct(*keys).alias("of")


def _build_inverse_sql(matrix: str, dimensions: int) -> str:
    """Build Gauss-Jordan SQL for the ``precision`` and ``log_det`` of a flattened covariance."""
    row = f"at div {dimensions}"
    column = f"at % {dimensions}"
    pivot = f"m.precision[k * {dimensions} + k]"
    pivot_column_cell = f"m.precision[int({row}) * {dimensions} + k]"
    pivot_row_cell = f"m.precision[k * {dimensions} + {column}]"
    return f"""aggregate(
        sequence(0, {dimensions - 1}),
        named_struct('precision', {matrix}, 'log_det', 0D),
        (m, k) -> named_struct(
            'precision', transform(m.precision, (cell, at) -> CASE
                WHEN {row} = k AND {column} = k THEN 1 / {pivot}
                WHEN {row} = k THEN cell / {pivot}
                WHEN {column} = k THEN -cell / {pivot}
                ELSE cell - {pivot_column_cell} * {pivot_row_cell} / {pivot} END),
            'log_det', m.log_det + ln({pivot})))"""


def _estimate_from_moments(
    sums: DataFrame, floors: Sequence[float], fraction: float
) -> DataFrame:
    """Estimate each group's mean and covariance from the moments of its innermost ``fraction``."""
    dimensions = len(floors)
    cutoff = chi_square_quantile(fraction, dimensions)
    consistency_factor = fraction / chi_square_cdf(cutoff, dimensions + 2)
    cells = (
        f"{consistency_factor:e} * (s{min(i, j)}_{max(i, j)} - s{i} * s{j} / n) / n"
        f" + {floors[i] ** 2 if i == j else 0:e}"
        for i in range(dimensions)
        for j in range(dimensions)
    )
    covariance = f"array({', '.join(cells)})"
    return sums.selectExpr(
        *(
            f"`{name}`"
            for name in sums.columns
            if name not in _build_moment_terms(dimensions)
        ),
        f"array({', '.join(f's{i} / n' for i in range(dimensions))}) AS centre",
        f"{covariance} AS covariance",
        f"inline(array({_build_inverse_sql(covariance, dimensions)}))",
    )


def _compute_initial_estimates(points: DataFrame, floors: Sequence[float]) -> DataFrame:
    """Compute two initial estimates per group: classical, and diagonal around the medians."""
    dimensions = len(floors)
    medians = F.array(*(F.median(F.col("point")[i]) for i in range(dimensions))).alias(
        "medians"
    )
    sums = points.groupBy("group").agg(
        medians, *_build_sum_aggregates(_build_moment_terms(dimensions))
    )
    sums = sums.withColumn("points", F.col("n"))
    diagonal_precision = F.lit(
        [
            floors[i] ** -2.0 if i == j else 0.0
            for i in range(dimensions)
            for j in range(dimensions)
        ]
    )
    median_estimate = F.col("medians").alias("centre"), diagonal_precision.alias(
        "precision"
    )
    initial_estimates = F.array(
        F.struct(F.lit(0).alias("start"), "centre", "precision"),
        F.struct(F.lit(1).alias("start"), *median_estimate),
    )
    convergence_cols = F.lit(math.inf).alias("log_det"), F.lit(False).alias("settled")
    return _estimate_from_moments(sums, floors, 1.0).select(
        "group", "points", F.inline(initial_estimates), *convergence_cols
    )


def _run_concentration_step(
    points: DataFrame, estimates: DataFrame, floors: Sequence[float], support: float
) -> DataFrame:
    """Refit each estimate on its nearest points, keeping the previous ``log_det`` as ``earlier``."""
    moments = _build_moment_terms(len(floors))
    keys = ["group", "start", "points", "earlier"]
    band = F.floor(
        F.log2(squared_distance(len(floors)) + 1 / _GRID_RESOLUTION)
        * _BANDS_PER_DOUBLING
    )
    bands = (
        points.join(estimates.withColumnRenamed("log_det", "earlier"), "group")
        .groupBy(_wrap_group_keys(*keys), band.alias("band"))
        .agg(*_build_sum_aggregates(moments))
        .select("of.*", "band", *moments)
    )
    preceding_count = F.sum("n").over(
        Window.partitionBy("group", "start").orderBy("band")
    ) - F.col("n")
    # The band that crosses the target point count gets a fractional weight.
    band_weight = F.least(
        (F.ceil(F.col("points") * support) - preceding_count) / F.col("n"), F.lit(1.0)
    )
    selected_bands = bands.withColumn("part", band_weight).filter("part > 0")
    sums = selected_bands.groupBy(*keys).agg(
        *_build_sum_aggregates({name: f"part * {name}" for name in moments})
    )
    return _estimate_from_moments(sums, floors, support).drop("covariance")


@scratch.spooled
def fit(
    points: DataFrame,
    floors: Sequence[float],
    *,
    support: float = 0.75,
    tolerance: float = 0.01,
) -> DataFrame:
    """Fit a reweighted MCD estimate for each ``group``.

    Each ``point`` is an array of finite numbers, and ``floors`` gives the minimum standard
    deviation of each dimension. Up to ``1 - support`` of a group can be outliers. Each start is
    iterated until a step reduces its log-determinant by less than ``tolerance``.

    Returns ``group``, its number of ``points``, the robust ``centre``, and the flattened
    ``covariance`` and ``precision`` matrices.
    """
    if min(*floors, tolerance) <= 0 or not 0.5 <= support <= 1:
        raise ValueError(
            "Floors and tolerance must be positive, and the support from 0.5 to 1"
        )
    dimensions = len(floors)
    rounded = (
        F.rint(F.col("point")[i] * _GRID_RESOLUTION) / _GRID_RESOLUTION
        for i in range(dimensions)
    )
    points = scratch.spool(points.select("group", F.array(*rounded).alias("point")))

    unconverged_count = F.count_if(~F.col("settled"))
    initial_estimates = _compute_initial_estimates(points, floors)
    estimates, metrics = scratch.measure(
        initial_estimates, scratch.spool, moving=unconverged_count
    )
    while metrics["moving"]:
        updated = _run_concentration_step(
            points, estimates.filter("NOT settled"), floors, support
        )
        has_converged = F.col("earlier") - F.col("log_det") < tolerance
        updated = updated.withColumn("settled", has_converged).drop("earlier")
        estimates, metrics = scratch.measure(
            updated.unionByName(estimates.filter("settled")),
            scratch.spool,
            moving=unconverged_count,
        )

    min_det_estimate = F.min(
        F.struct("log_det", "start", "centre", "precision", "points")
    ).alias("best")
    best_estimates = scratch.spool(
        estimates.groupBy("group").agg(min_det_estimate).select("group", "best.*")
    )
    is_inlier = squared_distance(dimensions) <= chi_square_quantile(
        _REWEIGHTING_QUANTILE, dimensions
    )
    grouped_inliers = (
        points.join(best_estimates, "group")
        .filter(is_inlier)
        .groupBy(_wrap_group_keys("group", "points"))
    )
    reweighted = _estimate_from_moments(
        grouped_inliers.agg(*_build_sum_aggregates(_build_moment_terms(dimensions))),
        floors,
        _REWEIGHTING_QUANTILE,
    )
    return reweighted.select("of.*", "centre", "covariance", "precision")


def compute_mixture(estimates: DataFrame, dimensions: int) -> DataFrame:
    """Mix each ``group``'s estimates by ``weight`` into a single ``centre`` and ``precision``.

    The mixture has a larger variance in the directions where the component centres differ.
    """
    terms = {
        "n": "weight",
        **{f"s{i}": f"weight * centre[{i}]" for i in range(dimensions)},
    }
    for i, j in _upper_triangle_indices(dimensions):
        second_moment = f"covariance[{i * dimensions + j}] + centre[{i}] * centre[{j}]"
        terms[f"s{i}_{j}"] = f"weight * ({second_moment})"
    mixture = _estimate_from_moments(
        estimates.groupBy("group").agg(*_build_sum_aggregates(terms)),
        [0] * dimensions,
        1.0,
    )
    return mixture.select("group", "centre", "precision")
