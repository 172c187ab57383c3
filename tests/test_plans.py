"""Test the physical plan properties that determine how the queries scale."""

from __future__ import annotations

from datetime import datetime

import pytest

from tests.compare import assert_rows_equal, collect_sorted_rows
from tests.records import DataSet, make_generic_alert, system
from watchfloor.operators import dashboard as cards
from watchfloor.plans.build import build_analytics
from watchfloor.plans.warehouse import Warehouse
from watchfloor.queries import (
    dashboard,
    detections,
    incidents,
    inventory,
    quality,
    tables,
)
from watchfloor.sources import scratch
from watchfloor.sources.readers import RawTableDirectory

PARSE_PLAN_FRAGMENT = "Generate inline(transform(array(transform(array(from_json"


@pytest.fixture
def plan(capsys, configure):
    configure(
        {
            "spark.sql.maxMetadataStringLength": "10000",
            "spark.sql.debug.maxToStringFields": "999",
        }
    )

    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.fixture
def all_plans(plan, monkeypatch):
    """Return a function that explains a DataFrame and every intermediate materialized for it."""
    original_spool, spooled_dfs = scratch.spool, []

    def spy_spool(df):
        spooled_dfs.append(df)
        return original_spool(df)

    monkeypatch.setattr(scratch, "spool", spy_spool)
    return lambda df: "".join(map(plan, [*spooled_dfs, df]))


@pytest.mark.parametrize(
    "query",
    [
        tables.stg_alerts,
        tables.stg_cases,
        tables.stg_runs,
        tables.stg_systems,
        incidents.case_history_entries,
        incidents.case_rework,
        quality.extract_payload_values,
    ],
)
def test_parsing_uses_no_shuffle_or_python_udf(spark, worked_dir, plan, query):
    plan_text = plan(query(spark, worked_dir))
    assert "Exchange" not in plan_text and "Python" not in plan_text


@pytest.mark.parametrize(
    ("query", "tables_read"),
    [
        (dashboard.drill_alerts, 3),
        (dashboard.drill_incidents, 2),
        (tables.fact_incidents, 3),
        (detections.alert_bursts, 1),
        (detections.alert_funnel, 2),
        (inventory.hostname_conflicts, 2),
    ],
)
def test_each_payload_is_parsed_once(spark, worked_dir, all_plans, query, tables_read):
    plan_text = all_plans(query(spark, worked_dir))
    assert (
        plan_text.count("payload:string")
        == plan_text.count(PARSE_PLAN_FRAGMENT)
        == tables_read
    )
    assert not any(
        "from_json" in line for line in plan_text.splitlines() if "- Filter" in line
    )
    assert "Cartesian" not in plan_text and "NestedLoop" not in plan_text


def test_parsing_larger_table_does_not_shuffle(spark, data_root, plan):
    assert "Exchange" not in plan(tables.stg_alerts(spark, str(data_root / "sf0.1")))


@pytest.mark.parametrize("query", [tables.first_alerts, quality.dangling_references])
def test_only_bloom_filter_is_broadcast(spark, worked_dir, plan, query):
    lines = plan(query(spark, worked_dir)).splitlines()
    assert any("SortMergeJoin" in line for line in lines)
    assert all(
        "bloom_word" in line for line in lines if "Broadcast" in line and "Join" in line
    )


@pytest.mark.parametrize("query", [tables.first_alerts, dashboard.drill_incidents])
def test_unreferenced_alerts_are_filtered_before_parsing(
    spark, worked_dir, plan, query
):
    pre_parse_plan = (
        plan(query(spark, worked_dir))
        .split(PARSE_PLAN_FRAGMENT)[1]
        .split("siem_alerts.parquet")[0]
    )
    assert "LeftSemi" in pre_parse_plan and "Exchange" not in pre_parse_plan


def test_dashboard_filters_by_tenant_before_materializing_alerts(
    spark, worked_dir, all_plans
):
    assert "In(tenant_id, [tn-001," in all_plans(
        dashboard.filtered_dashboard(spark, worked_dir)
    )


def test_typical_payloads_are_profiled_without_python_udf(spark, worked_dir, plan):
    assert "Python" not in plan(quality.payload_field_profile(spark, worked_dir))


def test_envelope_filters_are_pushed_down_to_scan(spark, worked_dir, plan):
    assert "In(tenant_id, [tn-001," in plan(dashboard.drill_alerts(spark, worked_dir))
    assert "In(source_alert_id, [AL-0," in plan(
        quality.lookup_payloads(spark, worked_dir)
    )


def test_skewed_hostname_does_not_materialize_alerts_or_block_filter_pushdown(
    spark, write, plan, all_plans
):
    systems = [system(f"sys{n}", hostname="crowded") for n in range(33)]
    alerts = [
        make_generic_alert(host, "2024-03-01", host, tenant="tn-001")
        for host in ("crowded", "quiet")
    ]
    data_dir = write(DataSet([*systems, *alerts]))
    disabled_filters = dict.fromkeys(["products", "triage_statuses", "resolutions"])
    drill_df = dashboard.drill_alerts(spark, data_dir, **disabled_filters)
    scans = [
        line
        for line in all_plans(drill_df).splitlines()
        if "siem_alerts.parquet" in line
    ]
    assert scans and all("In(tenant_id, [tn-001," in line for line in scans)
    assert "siem_alerts.parquet" in plan(drill_df) and drill_df.count() == 34
    filtered_facts_df = tables.fact_alerts(spark, data_dir).filter(
        "tenant_id = 'tn-001'"
    )
    assert (
        "EqualTo(tenant_id,tn-001)"
        in plan(filtered_facts_df).split("siem_alerts.parquet")[1]
    )


def test_fact_alerts_materializes_inventory_only_when_too_large_to_broadcast(
    spark, worked_dir, plan, configure
):
    with_broadcast_df = tables.fact_alerts(spark, worked_dir)
    assert "customer_systems.parquet" in plan(
        with_broadcast_df
    ) and "spool-" not in plan(with_broadcast_df)
    expected = collect_sorted_rows(with_broadcast_df)
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    without_broadcast_df = tables.fact_alerts(spark, worked_dir)
    assert "customer_systems.parquet" not in plan(without_broadcast_df)
    assert_rows_equal(without_broadcast_df, expected)


def test_id_lookup_prunes_payload_column(spark, worked_dir, plan):
    plan_text = plan(quality.dangling_references(spark, worked_dir))
    assert "ReadSchema: struct<source_alert_id:string,tenant_id:string>" in plan_text


def test_top_n_limit_is_applied_before_shuffle(spark, worked_dir, plan):
    assert "row_number(), 10, Partial" in plan(
        detections.noisy_detections(spark, worked_dir)
    )
    assert "TakeOrderedAndProject(limit=12" in plan(
        dashboard.shift_report(spark, worked_dir)
    )


def test_drill_down_prunes_fact_table_partitions_by_month(spark, worked_dir, plan):
    facts_df = build_analytics(Warehouse(spark), RawTableDirectory(spark, worked_dir))[
        "fact_alerts"
    ]
    plan_text = plan(cards.drill_alerts(facts_df, start=datetime(2024, 3, 2)))
    assert (
        ">= 2024-03-01"
        in plan_text.split("PartitionFilters:")[1].split("PushedFilters:")[0]
    )
