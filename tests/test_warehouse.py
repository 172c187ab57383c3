"""Tests for warehouse loads, builds, failure handling and resuming interrupted runs."""

from __future__ import annotations

import json
from datetime import datetime

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import functions as F

from tests.compare import (
    assert_matches_sql,
    assert_rows_equal,
    collect_by_key,
    collect_sorted_rows,
)
from tests.records import DataSet, at, make_generic_alert
from tests.samples import make_example_dataset
from watchfloor.feeds import ALERTS, FEEDS, RUNS
from watchfloor.layers import STAGING_TABLES
from watchfloor.operators import records
from watchfloor.plans.build import build_analytics, refresh_warehouse
from watchfloor.plans.ingest import LoadRejected, reload_raw
from watchfloor.plans.warehouse import SERVED_TABLES, Warehouse
from watchfloor.queries import sql
from watchfloor.rules import Rules
from watchfloor.sources import readers
from watchfloor.sources.store import NothingPublished

EXTRACTED_AT = datetime(2025, 2, 1, 12, 30)


class SimulatedInterruptError(Exception):
    pass


def interrupt_after(last_layer):
    def after_layer(layer):
        if layer == last_layer:
            raise SimulatedInterruptError

    return after_layer


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


def load(warehouse, exports_dir):
    return reload_raw(
        warehouse, readers.read_exports(warehouse.spark, exports_dir), EXTRACTED_AT
    )


def test_refresh_overwrites_existing_data(spark, warehouse, worked_dir, write):
    refresh_warehouse(spark, worked_dir, warehouse.root)
    report = refresh_warehouse(
        spark,
        write(DataSet([make_generic_alert("only", "2024-07-01")])),
        warehouse.root,
    )
    assert report.tables_built["fact_incidents"] == 0
    assert collect_sorted_rows(
        warehouse.analytics.published()["fact_alerts"], "source_alert_id"
    ) == [("only",)]


def test_jsonl_load_preserves_timestamps_and_payload_text(warehouse, tmp_path):
    payload = '{ "deviceName":"h\\u00f8",  "handled": true, "score": 1.50 }'
    envelope = '"tenant_id": "a", "source_product": "FortiEDR", "source_event_time"'
    for feed in FEEDS:
        (tmp_path / f"{feed.name}.jsonl").write_text("")
    (tmp_path / f"{ALERTS.name}.jsonl").write_text(
        f'{{"source_alert_id": "embedded", {envelope}: "2024-01-02T03:04:05.000006", '
        f'"payload": {payload}}}\n'
        f'{{"source_alert_id": "quoted", {envelope}: "2024-01-02T04:04:05.000006+01:00", '
        f'"payload": {json.dumps(payload)}}}\n'
    )
    alerts_df = load(warehouse, str(tmp_path))[ALERTS.name]
    expected = (at("2024-01-02 03:04:05.000006"), EXTRACTED_AT, payload)
    assert (
        collect_sorted_rows(alerts_df, "source_event_time", "extracted_at", "payload")
        == [expected] * 2
    )


def test_struct_payload_is_serialized_as_json(spark):
    export_df = spark.range(1).select(
        F.lit(7).alias("source_run_id"),
        F.lit("a").alias("tenant_id"),
        F.current_timestamp().alias("source_event_time"),
        F.expr("named_struct('status', 'FAILED', 'started_at', int(NULL))").alias(
            "payload"
        ),
    )
    raw_df = records.wrap_in_raw_envelope(export_df, RUNS, EXTRACTED_AT)
    assert collect_by_key(raw_df, "source_run_id", "payload") == {
        "7": '{"status":"FAILED","started_at":null}'
    }


def test_missing_export_raises_file_not_found(warehouse, tmp_path):
    with pytest.raises(FileNotFoundError, match=ALERTS.name):
        load(warehouse, str(tmp_path))


def test_rejected_load_reports_violations_and_leaves_tables_unchanged(
    spark, warehouse, worked_dir, write
):
    refresh_warehouse(spark, worked_dir, warehouse.root)
    original_rows = collect_sorted_rows(
        records.union_raw_tables(warehouse.raw.published())
    )

    # Each of these records is corrupted on purpose.
    data = make_example_dataset()
    data.stored += [data["al1"], data["al1"] | {"tenant_id": "b"}]
    data["sys1"]["source_product"] = None
    data["case1"]["payload"] = '{"state_id": 9'
    with pytest.raises(LoadRejected) as exc_info:
        refresh_warehouse(spark, write(data), warehouse.root)

    assert exc_info.value.violations == {
        ("siem_alerts", "duplicate_id"): 2,
        ("dfir_iris_cases", "invalid_json"): 1,
        ("customer_systems", "null_product"): 1,
    }
    assert_rows_equal(
        records.union_raw_tables(warehouse.raw.published()), original_rows
    )
    assert warehouse.analytics.published().number == 1


def test_failed_rebuild_preserves_published_tables(spark, warehouse, worked_dir, write):
    first_snapshot = build_analytics(warehouse, load(warehouse, worked_dir))
    data = make_example_dataset()
    data["run1"]["payload"]["execution_argument"] = ""
    load(warehouse, write(data))

    with pytest.raises(
        (PySparkException, Py4JJavaError), match="execution_argument .* run1"
    ):
        build_analytics(warehouse)
    assert warehouse.analytics.published().number == first_snapshot.number
    assert warehouse.analytics.published()["fact_automation_runs"].count() == 3


@pytest.mark.parametrize("layer", ["staging", "rollup"])
def test_resumed_refresh_reuses_completed_layers(spark, warehouse, worked_dir, layer):
    run_kwargs = {
        "exports": worked_dir,
        "root": warehouse.root,
        "run_id": "nightly/2025-02-01T00:00",
    }
    with pytest.raises(SimulatedInterruptError):
        refresh_warehouse(spark, **run_kwargs, after_layer=interrupt_after(layer))
    with pytest.raises(NothingPublished):
        warehouse.analytics.published()

    refresh_warehouse(spark, **run_kwargs)
    assert warehouse.raw.published().number == 1
    assert warehouse.analytics.unused_folders() == []
    kpi_df = warehouse.analytics.published()["kpi_monthly"]
    assert_matches_sql(kpi_df, sql.statement("kpi_monthly"), worked_dir)


def test_new_run_ignores_partial_output_of_interrupted_run(
    spark, warehouse, worked_dir, awkward_dir
):
    interrupt = interrupt_after("staging")
    with pytest.raises(SimulatedInterruptError):
        refresh_warehouse(
            spark, awkward_dir, warehouse.root, run_id="first", after_layer=interrupt
        )
    with pytest.raises(ValueError, match="other inputs"):
        build_analytics(warehouse, run_id="first", rules=Rules(tenant_scoped=True))

    refresh_warehouse(spark, worked_dir, warehouse.root)
    kpi_df = warehouse.analytics.published()["kpi_monthly"]
    assert_matches_sql(kpi_df, sql.statement("kpi_monthly"), worked_dir)


def test_views_expose_only_facts_and_rollups(spark, tmp_path, worked_dir):
    session = spark.newSession()
    warehouse = Warehouse(session, str(tmp_path))
    build_analytics(warehouse, readers.RawTableDirectory(session, worked_dir))
    warehouse.register_views()

    assert {view.name for view in session.catalog.listTables()} == set(SERVED_TABLES)
    assert session.table("kpi_monthly").agg(F.sum("total_alert_volume")).first()[0] == 4
    for internal_table in (STAGING_TABLES[0], ALERTS.name):
        with pytest.raises(AnalysisException):
            session.table(internal_table)
