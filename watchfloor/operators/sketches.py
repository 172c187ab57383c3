"""Approximate aggregations using fixed-size sketches that are built per task and then merged."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from watchfloor.functions import utc
from watchfloor.operators import facts
from watchfloor.operators.inventory import HOST_KEY

# 2^14 registers give distinct counts a standard error of 0.8%.
_HLL_BITS = 14

# Percentiles have a relative rank error of at most 1 / _QUANTILES.
_QUANTILES = 500

# Per-task top-k sketches are merged into this many groups before the final merge.
_MERGE_GROUPS = 64


def host_summaries(alerts: DataFrame) -> DataFrame:
    """Return the alert count and a HyperLogLog sketch of alerting hosts per tenant and month."""
    # Hash the hostname because the sketch would skip an empty string.
    host_hash = F.xxhash64("hostname")
    return (
        alerts.dropna(subset=["hostname", "event_at"])
        .groupBy("tenant_id", utc.month_of("event_at").alias("metric_month"))
        .agg(
            F.count("*").alias("alert_count"),
            F.hll_sketch_agg(host_hash, _HLL_BITS).alias("summary"),
        )
    )


def approx_alerting_hosts(sketches: DataFrame) -> DataFrame:
    """Estimate each tenant's distinct alerting hosts by month and trailing quarter from sketches."""
    is_current_month = F.col("months_later") == 0
    return (
        sketches.withColumn("months_later", F.explode(F.lit([0, 1, 2])))
        .groupBy(
            "tenant_id",
            F.add_months("metric_month", "months_later").alias("metric_month"),
        )
        .agg(
            F.max(F.when(is_current_month, F.col("alert_count"))).alias("alert_count"),
            F.max(F.when(is_current_month, F.hll_sketch_estimate("summary"))).alias(
                "hosts"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("summary")).alias(
                "hosts_three_months"
            ),
        )
        .filter(F.col("alert_count").isNotNull())
    )


def approx_review_delay_percentiles(alerts: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 minutes from alert to review, per product and shift.

    Spark's sketch doesn't support weights, so the alert facts of each weight are reduced to evenly
    spaced quantiles, and the percentiles are computed from their weighted distribution.
    """
    keys = ("source_product", "review_shift_name")
    delay = utc.minutes_between("event_at", "reviewed_at")
    probabilities = ", ".join(f"{(i + 0.5) / _QUANTILES}D" for i in range(_QUANTILES))
    quantiles = F.percentile_approx(
        delay, F.expr(f"array({probabilities})"), 2 * _QUANTILES
    )
    window = Window.partitionBy(*keys)
    weight_sum = F.sum("facts")
    cdf = (
        alerts.groupBy(*keys, facts.row_weight(alerts).alias("weight"))
        .agg(
            facts.count_alerts(alerts, delay.isNotNull()).alias("facts"),
            quantiles.alias("delays"),
        )
        .withColumn("delay", F.explode("delays"))
        .withColumn("total", weight_sum.over(window))
        .withColumn("share", weight_sum.over(window.orderBy("delay")) / F.col("total"))
    )

    def percentile(percent: int) -> Column:
        candidate_delay = F.when(F.col("share") >= percent / 100, F.col("delay"))
        return F.min(candidate_delay).alias(f"p{percent}_minutes")

    reviewed_count = F.expr(f"max(total) DIV {_QUANTILES}").alias("reviewed_count")
    return cdf.groupBy(*keys).agg(reviewed_count, *map(percentile, (50, 90, 99)))


def approx_noisiest_hosts(alerts: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return every host with at least ``min_share`` of all alerts, and none with under half that.

    Only frequent-item sketches are shuffled, never the host rows. A sketch that tracks k hosts has
    an error of at most 3.5 / k of all alerts; k is chosen to keep that below ``min_share / 4``.
    """
    max_items_tracked = F.lit(math.ceil(16 / min_share))

    def top_k(phase: str, column: Column) -> Column:
        return F.call_function(f"approx_top_k_{phase}", column, max_items_tracked)

    host = F.when(F.col("hostname").isNotNull(), F.to_json(F.struct(*HOST_KEY))).alias(
        "host"
    )
    partial_sketches = (
        alerts.select(host, (F.spark_partition_id() % _MERGE_GROUPS).alias("group"))
        .groupBy("group")
        .agg(
            top_k("accumulate", F.col("host")).alias("summary"),
            F.count("host").alias("alerts"),
        )
    )
    # Group by a constant: a global aggregate runs even on empty input, which combine can't handle.
    merged = partial_sketches.groupBy(F.lit("all")).agg(
        top_k("estimate", top_k("combine", F.col("summary"))).alias("top"),
        F.sum("alerts").alias("total_alerts"),
    )
    return (
        merged.select(F.inline("top"), "total_alerts")
        .filter(
            F.col("item").isNotNull()
            & (F.col("count") >= 0.75 * min_share * F.col("total_alerts"))
        )
        .withColumn("host", F.from_json("item", "tenant_id string, hostname string"))
        .select("host.*", F.col("count").alias("alert_estimate"), "total_alerts")
    )
