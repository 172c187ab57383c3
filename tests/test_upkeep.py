"""Test maintenance jobs and queries against an existing warehouse."""

from __future__ import annotations

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.compare import assert_rows_equal, collect_by_key, collect_sorted_rows
from tests.records import at
from tests.samples import make_example_dataset
from watchfloor.cli import main
from watchfloor.operators import records
from watchfloor.operators.dashboard import Filters
from watchfloor.plans import audit, build, ingest, retention
from watchfloor.plans.build import refresh_warehouse
from watchfloor.plans.warehouse import Warehouse
from watchfloor.queries import detections, tables, warehouse
from watchfloor.rules import Rules
from watchfloor.sources.readers import RawTableDirectory


@pytest.fixture(scope="module")
def scoped(spark, write):
    """Build a tenant-scoped warehouse where case1's alert and closing run are in another tenant."""
    dataset = make_example_dataset()
    dataset["case1"]["tenant_id"] = "b"
    test_warehouse = Warehouse(spark)
    refresh_warehouse(
        spark, write(dataset), test_warehouse.root, rules=Rules(tenant_scoped=True)
    )
    return test_warehouse


def test_queries_use_business_rules_from_warehouse_build(spark, scoped):
    stored_tables = scoped.tables()
    funnel = detections.alert_funnel(spark, scoped.root).filter("level = 'total'")
    assert collect_sorted_rows(funnel, "escalated") == [(1,)]
    assert stored_tables["fact_alerts"].filter("escalated_to_incident").count() == 1
    assert tables.first_alerts(spark, scoped.root).isEmpty()
    assert collect_sorted_rows(tables.auto_close_runs(spark, scoped.root)) == [
        ("case1", "a", "run2")
    ]
    is_linked = "first_alert_at IS NOT NULL OR auto_closed_by_run_id IS NOT NULL"
    assert stored_tables["fact_incidents"].filter(is_linked).isEmpty()


def test_row_counts_and_quality_checks_read_stored_tables(spark, scoped):
    counts = warehouse.table_row_counts(spark, scoped.root)
    for result in (counts, warehouse.quality_summary(spark, scoped.root)):
        assert all(
            scoped.root.removeprefix("file:") in file for file in result.inputFiles()
        )
    report = audit.audit_warehouse(scoped)
    audit_counts = collect_by_key(report.filter("kind = 'table'"), "name", "value")
    assert (
        audit_counts == collect_by_key(counts, "table_name", "row_count")
        and audit_counts["siem_alerts"] == 4
    )
    assert report.filter("failed").isEmpty()


def get_stored_tenants(root, apart_from=()):
    excluded_dirs = tuple(folder.removeprefix("file:") for folder in apart_from)
    files = [
        path
        for path in Path(root).rglob("*.parquet")
        if not str(path).startswith(excluded_dirs)
    ]
    file_contents = [pq.ParquetFile(file).read().to_pydict() for file in files]
    return {
        tenant for columns in file_contents for tenant in columns.get("tenant_id", [])
    }


def test_offboarding_is_atomic_and_idempotent_and_deletes_its_own_files(
    spark, worked_dir, tmp_path, monkeypatch
):
    test_warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    export_dir = str(tmp_path / "handover")
    raw_tables = RawTableDirectory(spark, worked_dir)
    build.build_analytics(
        test_warehouse, ingest.import_raw_tables(test_warehouse, raw_tables)
    )

    def fail(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(retention, "draft_analytics", fail)
        retention.offboard_tenant(test_warehouse, "b", export_dir)
    assert (
        test_warehouse.raw.current().number,
        test_warehouse.analytics.current().number,
    ) == (1, 1)

    result = retention.offboard_tenant(test_warehouse, "b", export_dir)
    assert result.rows_removed["siem_alerts"] == result.rows_removed["fact_alerts"] == 1
    assert len(result.rows_removed) == 16 and not result.left_to_delete
    assert get_stored_tenants(test_warehouse.root) == {"a"}

    files_before = set(tmp_path.rglob("*"))
    for tenant in ("b", "unknown"):
        assert not any(
            retention.offboard_tenant(
                test_warehouse, tenant, export_dir
            ).rows_removed.values()
        )
    assert set(tmp_path.rglob("*")) == files_before
    tenant_df = records.union_raw_tables(raw_tables).filter("tenant_id = 'b'")
    assert_rows_equal(
        records.union_raw_tables(RawTableDirectory(spark, export_dir)),
        collect_sorted_rows(tenant_df),
    )


def test_offboarding_lists_folders_from_earlier_runs_without_deleting_them(
    spark, worked_dir, tmp_path, capsys
):
    root = str(tmp_path / "warehouse")
    refresh_warehouse(spark, worked_dir, root)
    files_before = set(tmp_path.rglob("*"))
    assert (
        main(["offboard", "b", "--warehouse", root, "--handover", f"{root}-handover"])
        == 0
    )
    assert files_before <= set(tmp_path.rglob("*"))
    assert get_stored_tenants(root, apart_from=capsys.readouterr().out.split()) == {"a"}


def test_archiving_retains_records_linked_to_open_cases_and_is_idempotent(spark, write):
    dataset = make_example_dataset()
    test_warehouse = Warehouse(spark)
    dataset["al4"]["source_event_time"] = at("2024-08-01")
    ingest.import_raw_tables(test_warehouse, RawTableDirectory(spark, write(dataset)))

    def archive_and_get_ids(cutoff):
        retention.archive_expired(test_warehouse, at(cutoff))
        outcomes = collect_by_key(
            retention.get_retention_outcomes(test_warehouse, at(cutoff)),
            "record_id",
            "outcome",
        )
        assert len(outcomes) == 12
        return {
            record_id
            for record_id, outcome in outcomes.items()
            if outcome == "archived"
        }

    expired_ids = {"case1", "al1", "al3", "run1", "run2", "run3"}
    assert (
        archive_and_get_ids("2024-07-01")
        == archive_and_get_ids("2024-07-01")
        == expired_ids
    )
    assert test_warehouse.raw.published().number == 2
    assert archive_and_get_ids("2024-09-01") == expired_ids | {"al4"}


def test_published_cards_are_filtered_by_month_range_and_tenant(spark, scoped):
    filters = Filters(first_month=date(2024, 1, 1), last_month=date(2024, 2, 1))
    cards = warehouse.publish_dashboard(spark, scoped.root, filters=filters)

    def get_values_by_tenant(card, measure):
        measure_df = cards.filter(f"card = '{card}' AND measure = '{measure}'")
        return collect_by_key(measure_df, "tenant_id", "value")

    assert get_values_by_tenant("scorecard_totals", "total_alert_volume") == {
        "a": 3,
        "b": 0,
        None: 3,
    }
    assert get_values_by_tenant("scorecard_totals", "systems_under_monitoring") == {
        "a": 3,
        "b": 1,
        None: 4,
    }
    assert get_values_by_tenant("scorecard_rates", "false_positive_rate") == {
        "a": 2 / 3,
        "b": None,
        None: 2 / 3,
    }
