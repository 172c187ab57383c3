"""Test data skipping and partition pruning for lookups, drill-downs and merges."""

from __future__ import annotations

from datetime import datetime

import pytest

from tests.compare import assert_rows_equal, collect_sorted_rows
from tests.records import (
    LOADED_AT,
    at,
    case,
    delivery,
    make_audit_trail,
    write_deliveries,
)
from tests.samples import OPENED
from watchfloor.feeds import ALERTS, CASES, RUNS, SYSTEMS
from watchfloor.operators import joins
from watchfloor.plans import ingest
from watchfloor.plans.build import build_analytics
from watchfloor.plans.incremental import refresh_analytics
from watchfloor.plans.warehouse import Warehouse
from watchfloor.queries import dashboard, quality
from watchfloor.sources import layout, readers
from watchfloor.sources.store import partition_of

ALERT_ROWS, ROWS, TENANTS = 8_000, 36_000, 25
FEBRUARY = {"start": datetime(2024, 2, 1), "end": datetime(2024, 3, 1)}


def measure_rows_read(df):
    """Collect a simple scan and return its rows and the number of Parquet rows decoded."""
    rows = df.collect()
    scans = df._jdf.queryExecution().executedPlan().collectLeaves()
    rows_per_scan = (
        scans.apply(n).metrics().apply("numOutputRows").value()
        for n in range(scans.size())
    )
    return rows, sum(rows_per_scan)


@pytest.fixture(scope="module")
def warehouse(spark):
    """Load unsorted synthetic data: a day of alerts in 40 files, three months of cases and runs."""

    def make_export(feed, num_rows, num_files, time_expr, payload_expr="'{}'"):
        base_df = spark.range(num_rows, numPartitions=num_files).selectExpr(
            "id", f"{time_expr} AS at"
        )
        return base_df.selectExpr(
            f"'id-' || (id * 7919 % {num_rows}) AS {feed.id_column}",
            f"'tn-' || (id % {TENANTS}) AS tenant_id",
            "'FortiEDR' AS source_product",
            "timestamp_seconds(at) AS source_event_time",
            f"{payload_expr} AS payload",
        )

    three_month_expr = "1705000000 + id % 3 * 2600000 + id"
    history_expr = f"map(string(at), map('action', '{OPENED}'))"
    feed_specs = {
        ALERTS: (ALERT_ROWS, 40, "1705000000"),
        CASES: (
            ROWS,
            4,
            three_month_expr,
            f"to_json(map('modification_history', {history_expr}))",
        ),
        RUNS: (ROWS, 4, three_month_expr, "to_json(map('started_at', at))"),
        SYSTEMS: (1, 1, "1705000000"),
    }
    test_warehouse = Warehouse(spark)
    ingest.reload_raw(
        test_warehouse,
        {feed.name: make_export(feed, *feed_specs[feed]) for feed in feed_specs},
        LOADED_AT,
    )
    build_analytics(test_warehouse)
    return test_warehouse


def test_lookup_reads_only_file_containing_id(spark, warehouse):
    assert len(warehouse.tables()[ALERTS.name].inputFiles()) == 40
    lookup_df = quality.lookup_payloads(spark, warehouse.root, [], ["id-4321", "id-4x"])
    rows, num_rows_read = measure_rows_read(lookup_df)
    assert [row.record_id for row in rows] == [
        "id-4321"
    ] and num_rows_read < ALERT_ROWS / 10


@pytest.mark.parametrize("count", [0, 3, layout.MAX_PUSHDOWN_IDS + 1])
def test_fetch_by_keys_handles_any_number_of_ids(spark, warehouse, count):
    ids_df = spark.range(count).selectExpr("'id-' || nullif(id, 1) AS source_alert_id")
    fetched_df = joins.fetch_by_keys(
        warehouse.tables()[ALERTS.name], ALERTS.id_column, ids_df.union(ids_df)
    )
    assert_rows_equal(
        fetched_df.select(ALERTS.id_column), collect_sorted_rows(ids_df.dropna())
    )
    if count == 3:
        assert measure_rows_read(fetched_df)[1] < ALERT_ROWS / 10


@pytest.mark.parametrize(
    ("drill", "lifted"),
    [
        (
            dashboard.drill_incidents,
            ["severities", "statuses", "outcomes", "closure_modes"],
        ),
        (dashboard.drill_runs, ["workflows", "results"]),
    ],
)
def test_drill_down_prunes_to_one_month_and_skips_most_rows(
    spark, warehouse, drill, lifted
):
    drill_df = drill(
        spark, warehouse.root, tenants=["tn-13"], **FEBRUARY, **dict.fromkeys(lifted)
    )
    rows, num_rows_read = measure_rows_read(drill_df)
    assert len(rows) == ROWS / 3 / TENANTS and num_rows_read < ROWS / 10
    assert all("/stored_month=202402/" in file for file in drill_df.inputFiles())


def test_merge_rewrites_only_affected_month_partition(spark, warehouse, tmp_path):
    raw_before = warehouse.raw.published()
    analytics_before = warehouse.analytics.published()
    updated_case = case(
        "id-0",
        "tn-0",
        modification_history=make_audit_trail(("2024-01-20", "ana", OPENED)),
    )
    case_delivery = delivery(
        1, "2025-01-02", updated_case, source_event_time=at("2024-01-20")
    )
    path = write_deliveries([case_delivery], tmp_path / "poll.parquet")
    raw_after = ingest.merge_deliveries(warehouse, readers.read_deliveries(spark, path))
    analytics_after = refresh_analytics(warehouse)

    def get_rewritten_partitions(before, after, table_name):
        changed_dirs = set(before.tables[table_name].folders) ^ set(
            after.tables[table_name].folders
        )
        return {partition_of(directory) for directory in changed_dirs}

    assert get_rewritten_partitions(raw_before, raw_after, CASES.name) == {
        "stored_month=202401"
    }
    assert raw_after.rows_written(CASES.name) == ROWS
    for table_name in ("stg_cases", "fact_incidents"):
        assert get_rewritten_partitions(
            analytics_before, analytics_after, table_name
        ) == {"stored_month=202401"}
    assert not get_rewritten_partitions(
        raw_before, raw_after, RUNS.name
    ) | get_rewritten_partitions(analytics_before, analytics_after, "fact_alerts")


def test_time_range_is_end_exclusive_and_skips_null_partition():
    months = ["202401", "202402", "202403", "__HIVE_DEFAULT_PARTITION__"]

    def get_overlapping_months(start, end):
        return [
            month
            for month in months
            if layout.partition_overlaps_range(
                f"write/stored_month={month}", start, end
            )
        ]

    assert get_overlapping_months(*FEBRUARY.values()) == ["202402"]
    assert (
        get_overlapping_months(None, datetime(2024, 3, 1, microsecond=1)) == months[:3]
    )
    assert get_overlapping_months(None, None) == months
