"""Test approximate aggregations against exact results."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.compare import collect_sorted_rows, run_sql
from watchfloor.operators import sketches
from watchfloor.queries import detections, sql


@pytest.fixture(params=["sample", "awkward"])
def folder(request, data_root, awkward_dir):
    return awkward_dir if request.param == "awkward" else str(data_root / "sf0.1")


def run_exact_sql(query, data_dir):
    return run_sql(sql.prepend_ctes(query), data_dir)[1]


def test_approx_distinct_host_counts_are_within_five_percent(spark, folder, tmp_path):
    hosts = defaultdict(list)
    for tenant, time, host in run_exact_sql(
        "SELECT tenant_id, event_at, hostname FROM stg_alerts", folder
    ):
        if time is not None and host is not None:
            hosts[tenant, time.year * 12 + time.month].append(host)

    estimates = collect_sorted_rows(
        detections.approx_alerting_hosts(spark, folder, str(tmp_path))
    )
    assert (
        len(estimates)
        == len(hosts)
        == spark.read.parquet(f"{tmp_path}/host_summaries").count()
    )
    for tenant, month_start, alert_count, month_estimate, quarter_estimate in estimates:
        month = month_start.year * 12 + month_start.month
        quarter_hosts = {
            host for lag in range(3) for host in hosts.get((tenant, month - lag), [])
        }
        assert alert_count == len(hosts[tenant, month])
        assert month_estimate == pytest.approx(len(set(hosts[tenant, month])), rel=0.05)
        assert quarter_estimate == pytest.approx(len(quarter_hosts), rel=0.05)


def test_host_sketches_are_accurate_at_high_cardinality(spark):
    alerts = spark.range(300_000).select(
        F.lit("a").alias("tenant_id"),
        (F.col("id") % 250_000).cast("string").alias("hostname"),
        F.timestamp_seconds(F.floor(F.col("id") / 100_000) * 32 * 86_400).alias(
            "event_at"
        ),
    )
    estimates = sorted(
        collect_sorted_rows(
            sketches.approx_alerting_hosts(sketches.host_summaries(alerts))
        )
    )
    assert [row[3] for row in estimates] == pytest.approx([100_000] * 3, rel=0.05)
    assert [row[4] for row in estimates] == pytest.approx(
        [100_000, 200_000, 250_000], rel=0.05
    )


def test_review_delay_percentile_rank_error_is_within_half_a_percent(spark, folder):
    delays = defaultdict(list)
    query = """SELECT source_product, review_shift_name,
                          date_diff('microsecond', event_at, reviewed_at) / 6e7 FROM fact_alerts"""
    for product, shift, delay in run_exact_sql(query, folder):
        if delay is not None:
            delays[product, shift].append(delay)

    estimates = collect_sorted_rows(
        detections.approx_review_delay_percentiles(spark, folder)
    )
    assert len(estimates) == len(delays)
    for product, shift, count, *percentiles in estimates:
        sorted_delays = sorted(delays[product, shift])
        assert count == len(sorted_delays) and percentiles == sorted(percentiles)
        for quantile, estimate in zip((0.5, 0.9, 0.99), percentiles):
            min_rank = max(math.floor((quantile - 0.005) * count), 1)
            max_rank = min(math.ceil((quantile + 0.005) * count), count)
            assert (
                sorted_delays[min_rank - 1] <= estimate <= sorted_delays[max_rank - 1]
            )


def assert_reports_heavy_hitters(result, counts):
    total = counts.total()
    reported = {
        (tenant, host): metrics
        for tenant, host, *metrics in collect_sorted_rows(result)
    }
    assert reported and {
        host for host in counts if counts[host] >= 0.002 * total
    } <= set(reported)
    for host, (estimate, total_alerts) in reported.items():
        assert counts[host] >= 0.001 * total
        assert abs(estimate - counts[host]) <= 0.001 * total
        assert total_alerts == total


def test_noisiest_hosts_reports_heavy_hitters(spark, folder):
    hosts = run_exact_sql(
        "SELECT tenant_id, hostname FROM stg_alerts WHERE hostname IS NOT NULL", folder
    )
    assert_reports_heavy_hitters(
        detections.approx_noisiest_hosts(spark, folder), Counter(hosts)
    )


def test_noisiest_hosts_when_cardinality_exceeds_sketch_capacity(spark):
    row_id = F.col("id")
    host = (
        F.when(row_id % 499 == 0, "just heavy")
        .when(row_id % 1100 == 1, "just light")
        .when(row_id % 3 == 0, "gateway")
        .otherwise(row_id.cast("string"))
    )
    alerts = spark.range(300_000, numPartitions=5).select(
        F.lit("a").alias("tenant_id"), host.alias("hostname")
    )
    counts = Counter(zip(*alerts.toArrow().to_pydict().values()))
    assert_reports_heavy_hitters(sketches.approx_noisiest_hosts(alerts), counts)


def test_review_delay_percentiles_are_weighted_by_fact_rows(spark):
    alerts = spark.range(1, 101).select(
        F.lit("X").alias("source_product"),
        F.lit("day").alias("review_shift_name"),
        F.timestamp_seconds(F.lit(0)).alias("event_at"),
        F.timestamp_seconds(F.col("id") * 60).alias("reviewed_at"),
        F.when(F.col("id") == 7, 900).otherwise(1).alias("fact_rows"),
    )
    approx_percentiles = sketches.approx_review_delay_percentiles
    assert collect_sorted_rows(approx_percentiles(alerts)) == [
        ("X", "day", 999, 7, 7, 91)
    ]
    assert collect_sorted_rows(approx_percentiles(alerts.drop("fact_rows"))) == [
        ("X", "day", 100, 50, 90, 99)
    ]
