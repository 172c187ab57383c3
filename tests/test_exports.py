"""Test evidence and change exports from a persisted warehouse."""

from __future__ import annotations

import json
import math

import pytest

from tests.compare import assert_rows_equal, collect_by_key, collect_sorted_rows
from tests.records import (
    at,
    delivery,
    run,
    make_generic_alert,
    system,
    write_deliveries,
)
from tests.samples import make_example_dataset
from watchfloor.cli import main
from watchfloor.operators import changes, records
from watchfloor.parallel import map_parallel
from watchfloor.plans import exports, ingest
from watchfloor.plans.build import refresh_warehouse
from watchfloor.plans.incremental import refresh_analytics
from watchfloor.plans.warehouse import SERVED_TABLES, Warehouse
from watchfloor.sources import readers
from watchfloor.sources.store import NothingPublished, TableStore


@pytest.fixture(scope="module")
def warehouse(spark, write, tmp_path_factory):
    """Build a warehouse with two releases. The second links case2 to case1's alert and adds an alert."""
    dataset = make_example_dataset()
    dataset["al1"]["source_event_time"] = at("2024-01-15")
    dataset.stored += [
        system("foreign", "b", hostname="h1"),
        run(
            "both",
            execution_argument=json.dumps({"alert_id": "al1", "case_id": "case1"}),
        ),
    ]
    wh = Warehouse(spark)
    refresh_warehouse(spark, write(dataset), wh.root, extracted_at=at("2025-01-01"))

    dataset["case2"]["payload"]["case_soc_id"] = "al1"
    deliveries = [
        delivery(1, "2025-01-02", dataset["case2"], tenant_id="b"),
        delivery(2, "2025-01-02", make_generic_alert("late", "2024-01-03", "h2")),
    ]
    path = write_deliveries(
        deliveries, tmp_path_factory.mktemp("polls") / "polls.parquet"
    )
    ingest.merge_deliveries(wh, readers.read_deliveries(spark, path))
    refresh_analytics(wh)
    return wh


def test_evidence_export_is_numbered_unmodified_and_tenant_isolated(
    spark, warehouse, tmp_path
):
    case_ids = [("case1",), ("case2",), ("case1",), ("CASE1",), (None,)]
    report = exports.export_evidence(
        warehouse,
        spark.createDataFrame(case_ids, "source_case_id string"),
        str(tmp_path),
    )
    assert report == exports.EvidenceReport(
        exported_records=9, withheld_records=4, unknown_ids=1
    )

    exported = exports.read_evidence(spark, str(tmp_path))
    expected_order = {
        "case1": ["al1", "sys1", "case1", "both", "run1", "run2", "run3"],
        "case2": ["foreign", "case2"],
    }
    assert_rows_equal(
        exported.select("source_case_id", "item_number", "record_id"),
        [
            (case_id, *item)
            for case_id, items in expected_order.items()
            for item in enumerate(items, 1)
        ],
    )
    raw_rows = collect_sorted_rows(records.union_raw_tables(warehouse.tables()))
    assert set(collect_sorted_rows(exported, *records.RECORD_COLUMNS)) <= set(raw_rows)

    partition_df = spark.read.parquet(str(next(tmp_path.rglob("scope=tenant-b"))))
    for tenant_df in (partition_df, exports.read_evidence(spark, str(tmp_path), "b")):
        assert collect_sorted_rows(tenant_df, "record_id", "tenant_id") == [
            ("case2", "b"),
            ("foreign", "b"),
        ]


def test_applying_exported_changes_to_previous_release_reproduces_current_release(
    spark, warehouse, tmp_path, capsys
):
    assert main(["changes", "--warehouse", warehouse.root, "--to", str(tmp_path)]) == 0
    summaries = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert summaries["fact_alerts"] == "4 inserted, 0 updated, 1 deleted"
    assert summaries["fact_incidents"] == "0 inserted, 1 updated, 0 deleted"

    exported = TableStore(spark, str(tmp_path)).published()
    before = warehouse.analytics.release(1)
    after = warehouse.analytics.published()

    def assert_table_matches(name):
        applied = changes.apply_changes(before[name], exported[name])
        assert_rows_equal(
            changes.apply_changes(applied, exported[name]),
            collect_sorted_rows(after[name]),
        )

    map_parallel(spark, assert_table_matches, SERVED_TABLES)
    scanned_files = after.apart_from(before, "fact_alerts").inputFiles()
    assert scanned_files and all(
        "/metric_month=2024-01-01/" in file for file in scanned_files
    )


def test_failed_export_publishes_no_tables(spark, warehouse, tmp_path, monkeypatch):
    row_keys = {"fact_incidents": ["source_case_id"], "kpi_monthly": ["missing"]}
    monkeypatch.setattr(exports, "ROW_KEYS", row_keys)
    assert main(["changes", "--warehouse", warehouse.root, "--to", str(tmp_path)]) == 1
    assert not TableStore(spark, str(tmp_path)).current()
    with pytest.raises(NothingPublished, match="releases 1 to 2"):
        exports.export_changes(warehouse, str(tmp_path), since=3)


def test_diff_is_null_safe_and_ignores_floating_point_rounding(spark):
    versions = {
        None: ((None, None), (None, None)),
        "rounded": (("a", 1.0), ("a", 1 + 1e-12)),
        "undefined": (("a", math.nan), ("a", math.nan)),
        "moved": (("a", 1.0), ("A", 1 + 1e-8)),
        "endless": (("a", 1.0), ("a", math.inf)),
        "emptied": (("", 0.0), (None, None)),
    }
    schema = "key string, old string, new double"
    before, after = (
        spark.createDataFrame(
            [(key, *pair[side]) for key, pair in versions.items()], schema
        )
        for side in (0, 1)
    )
    assert collect_by_key(
        changes.diff_rows(before, after, ["key"]), "key.key", "changed_columns"
    ) == {
        "moved": ("new", "old"),
        "endless": ("new",),
        "emptied": ("new", "old"),
    }


def test_cli_lookup_extract_and_evidence_commands(warehouse, tmp_path, capsys):
    warehouse_args = ["--warehouse", warehouse.root]
    assert main(["lookup", "siem_alerts", "al2", "unknown", *warehouse_args]) == 0
    assert "backup.exe" in capsys.readouterr().out
    assert (
        main(["extract", "siem_alerts", "threatInfo.threatName", *warehouse_args]) == 0
    )
    assert "Test.File" in capsys.readouterr().out
    (tmp_path / "ids").write_text("unknown\n")
    path_args = ["--cases", str(tmp_path / "ids"), "--to", str(tmp_path / "evidence")]
    assert main(["evidence", *path_args, *warehouse_args]) == 0
    assert capsys.readouterr().out.split()[1::2] == ["0", "0", "1"]
