"""Tests for backfilling months and propagating deletes to the analytics tables incrementally."""

from __future__ import annotations

from datetime import UTC, date, datetime

import pytest

from tests import samples
from tests.compare import collect_by_key, collect_sorted_rows
from tests.records import (
    LOADED_AT,
    DataSet,
    at,
    delivery,
    make_generic_alert,
    write_deliveries,
)
from tests.test_incremental import assert_equals_rebuild
from watchfloor import cli
from watchfloor.feeds import ALERTS, CASES, FEEDS
from watchfloor.plans import incremental, ingest, retention
from watchfloor.plans.backfill import Months, backfill_months, backfill_outcomes
from watchfloor.plans.build import build_analytics
from watchfloor.plans.warehouse import Warehouse
from watchfloor.rules import DEFAULT_RULES, Rules
from watchfloor.sources import readers
from watchfloor.sources.layout import MAX_PUSHDOWN_IDS
from watchfloor.sources.store import partition_of

MARCH = Months(date(2024, 3, 1), date(2024, 3, 1))
RELOADED_AT = datetime(2025, 2, 1)


def make_alert_with_event_time(name, event_time, **kwargs):
    """Return an alert whose source_event_time matches the timestamp in its payload."""
    return make_generic_alert(name, event_time, **kwargs) | {
        "source_event_time": at(event_time)
    }


def get_shared_partitions(before, after, name):
    folders = set(before.tables[name].folders) & set(after.tables[name].folders)
    return sorted(partition_of(folder).partition("=")[2] for folder in folders)


@pytest.fixture
def loaded(spark, write):
    def load_warehouse(stored_records):
        warehouse = Warehouse(spark)
        ingest.import_raw_tables(
            warehouse, readers.RawTableDirectory(spark, write(DataSet(stored_records)))
        )
        return warehouse

    return load_warehouse


@pytest.fixture
def backfill(spark, write):
    def run_backfill(warehouse, exported_records, months=MARCH, feeds=(ALERTS,)):
        export_dir = write(DataSet(exported_records))
        exports = {
            feed.name: readers.read_export(spark, export_dir, feed) for feed in feeds
        }
        return backfill_months(warehouse, exports, months, RELOADED_AT)

    return run_backfill


@pytest.fixture
def refresh(monkeypatch):
    """Return refresh_analytics, patched to fail the test if it falls back to a full rebuild."""
    monkeypatch.setattr(
        incremental, "build_analytics", lambda *_, **__: pytest.fail("Rebuilt")
    )
    return incremental.refresh_analytics


def test_month_range_covers_whole_months_and_rejects_reversed_bounds():
    months = Months(date(2024, 11, 30), date(2024, 12, 2))
    assert months.start == datetime(2024, 11, 1, tzinfo=UTC)
    assert months.end == datetime(2025, 1, 1, tzinfo=UTC)
    with pytest.raises(ValueError, match="before the first"):
        Months(date(2024, 3, 1), date(2024, 2, 29))


def test_backfill_syncs_months_to_export_and_reuses_unaffected_partitions(
    loaded, backfill
):
    unchanged_alert = make_alert_with_event_time("same", "2024-03-01")
    month_end = "2024-03-31 23:59:59.999999"
    warehouse = loaded(
        [
            unchanged_alert,
            make_alert_with_event_time("revised", "2024-03-05"),
            make_alert_with_event_time("reassigned", "2024-03-05"),
            make_alert_with_event_time("retimed", "2024-03-05"),
            make_alert_with_event_time("purged", month_end),
            make_alert_with_event_time("moves out", "2024-03-09"),
            make_alert_with_event_time("moves in", "2024-01-09"),
            make_alert_with_event_time("its neighbour", "2024-01-10"),
            make_alert_with_event_time("just before", "2024-02-29 23:59:59.999999"),
            make_alert_with_event_time("just after", "2024-04-01"),
        ]
    )
    exported_records = [
        unchanged_alert,
        make_alert_with_event_time("revised", "2024-03-05", verdict="false_positive"),
        make_alert_with_event_time("reassigned", "2024-03-05", tenant="b"),
        make_alert_with_event_time("retimed", "2024-03-05")
        | {"source_event_time": at("2024-03-05 00:00:00.000001")},
        make_alert_with_event_time("missed", month_end),
        make_alert_with_event_time("moves out", "2024-05-09"),
        make_alert_with_event_time("moves in", "2024-03-09"),
        make_alert_with_event_time(
            "just after", "2024-04-01", verdict="false_positive"
        ),
        make_alert_with_event_time("of another month", "2024-04-02"),
    ]
    before = warehouse.raw.published()
    after = backfill(warehouse, exported_records)

    updated_ids = ("revised", "reassigned", "retimed", "moves out", "moves in")
    assert collect_by_key(
        backfill_outcomes(after), "record_id", "outcome", "extracted_at"
    ) == {
        "same": ("kept", RELOADED_AT),
        "missed": ("inserted", RELOADED_AT),
        "purged": ("deleted", LOADED_AT),
        **dict.fromkeys(updated_ids, ("updated", RELOADED_AT)),
        **dict.fromkeys(
            ["its neighbour", "just before", "just after"], ("kept", LOADED_AT)
        ),
    }
    assert after.rows_written(ALERTS.name) == 10
    assert get_shared_partitions(before, after, ALERTS.name) == ["202402", "202404"]
    assert after.tables[CASES.name] == before.tables[CASES.name]
    assert backfill(warehouse, exported_records)[ingest.CHANGES_TABLE].count() == 0


def test_backfill_handles_more_changes_than_pushdown_limit(
    loaded, backfill, without_broadcast
):
    def make_alerts(prefix, event_time):
        return [
            make_alert_with_event_time(f"{prefix} {number}", event_time)
            for number in range(MAX_PUSHDOWN_IDS + 1)
        ]

    march, may = "2024-03-02", "2024-05-02"
    warehouse = loaded(
        make_alerts("purged", march)
        + make_alerts("leaves", march)
        + make_alerts("comes", may)
    )
    after = backfill(
        warehouse,
        make_alerts("new", march)
        + make_alerts("leaves", may)
        + make_alerts("comes", march),
    )
    outcomes = collect_by_key(backfill_outcomes(after), "record_id", "outcome")
    expected_by_prefix = {
        "purged": "deleted",
        "leaves": "updated",
        "comes": "updated",
        "new": "inserted",
    }
    assert len(outcomes) == 4 * (MAX_PUSHDOWN_IDS + 1)
    assert outcomes == {
        record_id: expected_by_prefix[record_id.split()[0]] for record_id in outcomes
    }


def test_invalid_export_is_rejected_atomically(loaded, backfill):
    warehouse = loaded([make_alert_with_event_time("stored", "2024-03-01")])
    # Deliberately invalid records. The last is outside the backfilled month, so it isn't counted.
    exported_records = [
        *[make_alert_with_event_time("twice", "2024-03-02")] * 2,
        make_alert_with_event_time("undated", "2024-03-02")
        | {"source_event_time": None},
        make_alert_with_event_time("cut off", "2024-03-02") | {"payload": "{"},
        make_alert_with_event_time("elsewhere", "2024-04-02") | {"payload": "{"},
    ]
    with pytest.raises(ingest.LoadRejected) as exc_info:
        backfill(warehouse, exported_records)
    violated_rules = ("duplicate_id", "null_event_time", "invalid_json")
    assert exc_info.value.violations == {
        (ALERTS.name, rule): 1 for rule in violated_rules
    }
    with pytest.raises(ValueError, match="one or more feeds"):
        backfill(warehouse, [], feeds=())
    assert collect_sorted_rows(
        warehouse.raw.published()[ALERTS.name], ALERTS.id_column
    ) == [("stored",)]


@pytest.mark.parametrize(
    "rules", [DEFAULT_RULES, Rules(tenant_scoped=True)], ids=["plain", "scoped"]
)
def test_refresh_matches_rebuild_after_deletes_in_every_feed(
    loaded, backfill, refresh, rules
):
    records = samples.awkward(seed=4 + rules.tenant_scoped).stored
    warehouse = loaded([row for index, row in enumerate(records) if index % 7])
    build_analytics(warehouse, rules=rules)
    exported_records = [row for index, row in enumerate(records) if index % 3]
    release = backfill(
        warehouse, exported_records, Months(date(2020, 1, 1), date(2029, 1, 1)), FEEDS
    )
    assert release[ingest.CHANGES_TABLE].select(
        "feed", "outcome"
    ).distinct().count() == 2 * len(FEEDS)
    refresh(warehouse)
    assert_equals_rebuild(warehouse, rules)


def test_refresh_applies_latest_pending_change_per_record(
    spark, loaded, backfill, refresh, tmp_path
):
    def merge_alert(delivery_id, polled_at, alert):
        path = write_deliveries(
            [delivery(delivery_id, polled_at, alert)],
            tmp_path / f"{delivery_id}.parquet",
        )
        ingest.merge_deliveries(warehouse, readers.read_deliveries(spark, path))

    warehouse = loaded([make_alert_with_event_time("returns", "2024-03-01")])
    build_analytics(warehouse)
    merge_alert(
        1, "2025-01-05", make_alert_with_event_time("short-lived", "2024-03-02")
    )
    backfill(warehouse, [])
    merge_alert(2, "2024-12-01", make_alert_with_event_time("returns", "2024-03-01"))
    assert collect_sorted_rows(refresh(warehouse)["fact_alerts"], ALERTS.id_column) == [
        ("returns",)
    ]


def test_archiving_rewrites_and_refreshes_only_partitions_with_expired_rows(
    loaded, refresh
):
    event_times = ("2024-01-05", "2024-02-05", "2024-02-25", "2024-06-05")
    warehouse = loaded([make_alert_with_event_time(time, time) for time in event_times])
    raw_before = warehouse.raw.published()
    analytics_before = build_analytics(warehouse)
    retention.archive_expired(warehouse, datetime(2024, 2, 15))
    refreshed = refresh(warehouse)

    assert collect_sorted_rows(refreshed["fact_alerts"], ALERTS.id_column) == [
        (time,) for time in event_times[2:]
    ]
    assert get_shared_partitions(
        raw_before, warehouse.raw.published(), ALERTS.name
    ) == ["202406"]
    assert get_shared_partitions(analytics_before, refreshed, "fact_alerts") == [
        "2024-06-01"
    ]


def test_backfill_command_reports_restated_metrics(spark, loaded, write, tmp_path):
    retained_alert = make_alert_with_event_time("stays", "2024-03-01")
    warehouse = loaded(
        [retained_alert, make_alert_with_event_time("purged", "2024-03-02")]
    )
    output_path = str(tmp_path / "restated")
    build_analytics(warehouse)
    command = [
        "backfill",
        "2024-03",
        "--feed",
        ALERTS.name,
        "--exports",
        write(DataSet([retained_alert])),
    ]
    assert (
        cli.main([*command, "--warehouse", warehouse.root, "--output", output_path])
        == 0
    )
    restated_rows = collect_sorted_rows(spark.read.parquet(output_path))
    assert (date(2024, 3, 1), "a", "total_alert_volume", 2, 1, -1) in restated_rows
