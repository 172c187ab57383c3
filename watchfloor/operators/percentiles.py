"""Exact percentiles for groups of any size.

Spark's ``percentile`` collects all values of a group in one task's memory. This module instead
uses a histogram to find the few narrow buckets containing the target ranks, and sorts only those.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from watchfloor.sources import scratch

# Log-scale buckets have a relative width of 0.1%, giving fewer than 90,000 per group.
_BUCKETS_PER_LOG_UNIT = 1_000


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_column: str,
    percentiles: Mapping[str, int],
) -> DataFrame:
    """Compute the ``count`` and named percentiles of an integer column per group of non-null keys.

    Percentile ``p`` is at 0-based rank ``(count - 1) * p / 100``, linearly interpolated between
    the adjacent values. Null values are ignored.
    """
    bucket = F.signum(value_column) * F.floor(
        F.log1p(F.abs(value_column)) * _BUCKETS_PER_LOG_UNIT
    )
    value_counts = scratch.checkpoint(
        df.filter(F.col(value_column).isNotNull())
        .groupBy(*keys, value_column)
        .agg(F.count("*").alias("copies"))
        .withColumn("bucket", bucket.cast("int"))
    )

    def get_rank_bounds(percentile: int) -> tuple[Column, Column, Column]:
        """Return a percentile's lower and upper 0-based ranks, and the upper rank's weight."""
        scaled_rank = (F.col("count") - 1) * percentile
        return (
            F.floor(scaled_rank / 100),
            F.ceil(scaled_rank / 100),
            scaled_rank % 100 / 100,
        )

    def contains_rank(rank: Column) -> Column:
        return (F.col("first_rank") <= rank) & (
            rank < F.col("first_rank") + F.col("copies")
        )

    def count_preceding(order_by: str, *partition_by: str) -> Column:
        return F.sum("copies").over(
            Window.partitionBy(*partition_by).orderBy(order_by)
        ) - F.col("copies")

    target_ranks = [
        rank
        for percentile in percentiles.values()
        for rank in get_rank_bounds(percentile)[:2]
    ]
    target_buckets = (
        value_counts.groupBy(*keys, "bucket")
        .agg(F.sum("copies").alias("copies"))
        .withColumn("first_rank", count_preceding("bucket", *keys))
        .withColumn("count", F.sum("copies").over(Window.partitionBy(*keys)))
        .filter(F.exists(F.array(*target_ranks), contains_rank))
        .drop("copies")
    )
    ranked_values = value_counts.join(target_buckets, [*keys, "bucket"]).withColumn(
        "first_rank",
        F.col("first_rank") + count_preceding(value_column, *keys, "bucket"),
    )

    def interpolate(percentile: int) -> Column:
        *ranks, weight = get_rank_bounds(percentile)
        lower, upper = (
            F.max(F.when(contains_rank(rank), F.col(value_column))) for rank in ranks
        )
        return lower + (upper - lower) * weight

    return ranked_values.groupBy(*keys, "count").agg(
        *(
            interpolate(percentile).alias(name)
            for name, percentile in percentiles.items()
        )
    )
