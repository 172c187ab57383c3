"""Tests that bound the shuffle size of builds, merges and exports with broadcast joins disabled."""

from __future__ import annotations

from datetime import date, datetime
from pathlib import Path

import pytest

from tests.compare import assert_rows_equal, collect_by_key, collect_sorted_rows
from tests.records import LOADED_AT, delivery, make_generic_alert, write_deliveries
from watchfloor.feeds import ALERTS
from watchfloor.operators import changes, joins, records
from watchfloor.parallel import map_parallel
from watchfloor.plans import ingest
from watchfloor.plans.backfill import Months, backfill_months
from watchfloor.plans.build import build_analytics
from watchfloor.plans.incremental import refresh_analytics
from watchfloor.plans.warehouse import Warehouse
from watchfloor.sources import readers, scratch
from watchfloor.sources.layout import TableLayout
from watchfloor.sources.store import TableStore

ROWS = 6_000
# 1,024 pseudo-random characters per ID, so shuffle compression can't hide the row size.
RANDOM_PADDING_SQL = (
    "array_join(transform(sequence(1, 16), part -> sha2(id || ':' || part, 256)), '')"
)
TOTAL_PADDING_BYTES = ROWS * 1024


def measure_shuffle_bytes(spark, action):
    """Run an action and return its result and the total size of the shuffle files it wrote."""
    disk_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )

    def list_shuffle_files():
        return {
            file
            for local_dir in disk_manager.localDirsString()
            for file in Path(local_dir).rglob("*.data")
        }

    files_before = list_shuffle_files()
    result = action()
    return result, sum(
        spark._jvm.java.io.File(str(file)).length()
        for file in list_shuffle_files() - files_before
    )


@pytest.fixture(scope="module")
def large(spark):
    """Return a session with automatic broadcast joins disabled, as if every table were large."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(scope="module")
def raw(large, worked_dir):
    """Return the example dataset's raw tables plus padded alerts in March 2024."""
    padded_df = large.range(ROWS, numPartitions=2).selectExpr(
        "'id-' || id AS source_alert_id",
        "'bulky' AS tenant_id",
        "'SentinelOne' AS source_product",
        "timestamp_seconds(1710000000) AS source_event_time",
        f"struct('2024-03-09T16:00:00Z' createdAt, struct({RANDOM_PADDING_SQL} threatName) threatInfo) payload",
    )
    tables = dict(readers.RawTableDirectory(large, worked_dir))
    alerts_df = tables[ALERTS.name].unionByName(
        records.wrap_in_raw_envelope(padded_df, ALERTS, LOADED_AT)
    )
    return tables | {ALERTS.name: scratch.spool(alerts_df)}


@pytest.fixture(scope="module")
def built(large, raw):
    """Return a warehouse loaded from the raw tables and its analytics build's shuffle bytes."""
    warehouse = Warehouse(large)
    ingest.import_raw_tables(warehouse, raw)
    return (
        warehouse,
        measure_shuffle_bytes(large, lambda: build_analytics(warehouse))[1],
    )


def test_build_shuffles_unreferenced_alerts_only_by_host_and_month(built):
    warehouse, shuffle_bytes = built
    alerts_df = warehouse.analytics.release(1)["fact_alerts"]
    assert alerts_df.filter("length(detection_name) = 1024").count() == ROWS
    assert shuffle_bytes < 2.5 * TOTAL_PADDING_BYTES


def test_diff_rows_shuffles_only_changed_rows(large):
    def make_snapshot(start_id, swapped):
        df = large.range(start_id, start_id + ROWS).selectExpr(
            "id",
            f"{RANDOM_PADDING_SQL} AS text",
            f"if(id = 5 AND {swapped}, NULL, 'x') AS one",
            f"if(id = 5 AND {swapped}, 'x', NULL) AS other",
            f"if(id = 6 AND {swapped}, array(1, NULL), array(NULL, 1)) AS items",
        )
        return scratch.spool(df)

    def diff_snapshots():
        diff_df = changes.diff_rows(
            make_snapshot(0, False), make_snapshot(1, True), ["id"]
        )
        return collect_by_key(diff_df, "key.id", "change", "changed_columns")

    changes_by_id, shuffle_bytes = measure_shuffle_bytes(large, diff_snapshots)
    assert changes_by_id == {
        0: ("deleted", ()),
        5: ("updated", ("one", "other")),
        6: ("updated", ("items",)),
        ROWS: ("inserted", ()),
    }
    assert shuffle_bytes < TOTAL_PADDING_BYTES / 5


@pytest.mark.parametrize(("chosen", "used"), [(None, "zstd"), ("gzip", "gz")])
def test_compression_defaults_to_zstd_unless_session_overrides(
    spark, tmp_path, chosen, used
):
    session = spark.newSession()
    if chosen:
        session.conf.set("spark.sql.parquet.compression.codec", chosen)
    draft = TableStore(session, str(tmp_path)).replacement()
    files = draft.write("table", session.range(9)).inputFiles()
    assert files and all(file.endswith(f".{used}.parquet") for file in files)


def make_alert_update_poll(spark, alert_id, output_dir):
    """Return a DataFrame with a single delivery that updates one of the padded alerts."""
    update = delivery(
        1, "2025-03-02", make_generic_alert(alert_id, "2024-03-09", tenant="revised")
    )
    return readers.read_deliveries(
        spark, write_deliveries([update], output_dir / "poll.parquet")
    )


def test_merge_and_refresh_do_not_shuffle_unchanged_rows(large, built, tmp_path):
    warehouse = built[0]
    deliveries_df = make_alert_update_poll(large, "id-7", tmp_path)
    initial_count = warehouse.analytics.published().rows_written("fact_alerts")
    _, merge_bytes = measure_shuffle_bytes(
        large, lambda: ingest.merge_deliveries(warehouse, deliveries_df)
    )
    release, refresh_bytes = measure_shuffle_bytes(
        large, lambda: refresh_analytics(warehouse)
    )

    updated_df = release["fact_alerts"].filter("source_alert_id = 'id-7'")
    assert collect_sorted_rows(updated_df, "tenant_id") == [("revised",)]
    assert release["fact_alerts"].count() == initial_count
    assert max(merge_bytes, refresh_bytes) < TOTAL_PADDING_BYTES / 20


@pytest.mark.parametrize("how", ["left", "left_semi", "left_anti"])
def test_sparse_join_matches_regular_join_with_null_duplicate_and_narrower_type_keys(
    large, how
):
    large_df = large.range(3000).selectExpr(
        "nullif(id % 1000, 0) one", "string(id % 2) two", "id"
    )
    small_df = large.range(90).selectExpr(
        "int(nullif(id % 30, 0)) one", "'1' two", "id AS mark"
    )
    join_keys = ["one", "two"]
    assert_rows_equal(
        joins.sparse_join(large_df, small_df, join_keys, how),
        collect_sorted_rows(large_df.join(small_df, join_keys, how)),
    )


def test_backfill_and_refresh_do_not_shuffle_unchanged_rows(large, built):
    warehouse = built[0]
    march = Months(date(2024, 3, 1), date(2024, 3, 1))
    initial_count = warehouse.analytics.published().rows_written("fact_alerts")
    export_df = warehouse.raw.published()[ALERTS.name].filter(
        "source_alert_id != 'id-8'"
    )

    def backfill_and_refresh():
        backfill_months(
            warehouse, {ALERTS.name: export_df}, march, datetime(2025, 2, 1)
        )
        return refresh_analytics(warehouse)["fact_alerts"]

    alerts_df, shuffle_bytes = measure_shuffle_bytes(large, backfill_and_refresh)
    assert (
        alerts_df.filter("source_alert_id = 'id-8'").isEmpty()
        and alerts_df.count() == initial_count - 1
    )
    assert shuffle_bytes < TOTAL_PADDING_BYTES / 4


def test_sorted_write_limits_task_input_to_row_group_size(spark, tmp_path):
    session = spark.newSession()
    # Simulate a large table, where the core count no longer limits a task's input size.
    session.conf.set("spark.sql.files.minPartitionNum", "1")
    source_df = session.range(3 * 17_000, numPartitions=3).selectExpr(
        "id", f"{RANDOM_PADDING_SQL} AS text"
    )
    source_df.write.parquet(str(tmp_path / "source"), compression="none")
    input_df = session.read.parquet(str(tmp_path / "source"))
    original_conf = session.conf.getAll

    draft = TableStore(session, str(tmp_path / "store")).replacement()
    tables = map_parallel(
        session,
        lambda name: draft.write(name, input_df, TableLayout(sort_by=["id"])),
        "ab",
    )
    assert [len(table.inputFiles()) for table in tables] == [3, 3]
    assert session.conf.getAll == original_conf


def test_get_merge_outcomes_does_not_shuffle_unchanged_records(large, raw, tmp_path):
    warehouse = Warehouse(large)
    initial_count = records.union_raw_tables(
        ingest.import_raw_tables(warehouse, raw)
    ).count()
    release = ingest.merge_deliveries(
        warehouse, make_alert_update_poll(large, "id-9", tmp_path)
    )

    outcomes, shuffle_bytes = measure_shuffle_bytes(
        large, lambda: collect_sorted_rows(ingest.get_merge_outcomes(release))
    )
    assert [(row[1], row[-1]) for row in outcomes if row[-1] != "kept"] == [
        ("id-9", "updated")
    ]
    assert len(outcomes) == initial_count and shuffle_bytes < ROWS
