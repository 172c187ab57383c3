"""Test fact tables and KPIs against hand-calculated results for the example dataset and its variants."""

from __future__ import annotations

from datetime import date, timedelta

import pytest

from tests.compare import assert_rows_equal, collect_by_key, collect_sorted_rows
from tests.records import at, to_iso, make_generic_alert, system, make_audit_trail
from tests.samples import CLOSED, OPENED, make_auto_close_run, make_example_dataset
from watchfloor.operators import kpis
from watchfloor.queries import tables
from watchfloor.rules import Rules

DEC = date(2023, 12, 1)
JAN = date(2024, 1, 1)
FEB = date(2024, 2, 1)
MAR = date(2024, 3, 1)
CLOSURE_COLUMNS = ("closure_mode", "auto_closed_by_run_id")


@pytest.fixture
def data():
    return make_example_dataset()


def test_incident_facts(spark, worked_dir):
    incidents = tables.fact_incidents(spark, worked_dir)
    columns = (
        "severity",
        "status",
        "case_outcome",
        *CLOSURE_COLUMNS,
        "mttd_minutes",
        "mttr_minutes",
    )
    assert collect_by_key(incidents, "source_case_id", *columns) == {
        "case1": ("critical", "closed", "true_positive", "automation", "run2", 20, 90),
        "case2": ("medium", "open", None, "open", None, None, None),
    }


def test_alert_facts(spark, worked_dir):
    alerts = tables.fact_alerts(spark, worked_dir)
    review_columns = ("reviewed_at", "reviewed_by_analyst", "review_shift_name")
    assert collect_by_key(
        alerts,
        "source_alert_id",
        "system_id",
        "linked_case_id",
        "triage_status",
        *review_columns,
    ) == {
        "al1": ("sys1", "case1", "escalated", at("2024-01-15 13:59"), "ana", "day"),
        "al2": ("sys2", "case2", "escalated", at("2024-02-01 00:10"), "ben", "night"),
        "al3": ("sys3", None, "in_progress", at("2024-03-05 14:00"), "ben", "evening"),
        "al4": (None, None, "new", None, None, None),
    }


def test_auto_close_is_attributed_to_smallest_successful_run_id_not_earliest_run(
    spark, worked_dir
):
    runs = tables.fact_automation_runs(spark, worked_dir)
    assert collect_by_key(
        runs, "source_run_id", "runtime_seconds", "auto_closed_incident"
    ) == {
        "run1": (10, False),
        "run2": (60, True),
        "run3": (30, False),
    }


def test_runtime_across_dst_transition_is_elapsed_time(analyse):
    run = make_auto_close_run("r", "FINISHED", "2024-03-10 05:00", 3600, "c")
    runs = analyse(run)["fact_automation_runs"]
    assert collect_sorted_rows(runs, "runtime_interval", "runtime_seconds") == [
        (timedelta(hours=1), 3600)
    ]


def test_monthly_kpis(spark, worked_dir):
    default_kpis = dict.fromkeys(kpis.MEASURES, 0) | dict.fromkeys(kpis.RATIOS)
    monitored_counts = {"a": (1, 2, 1, 1), "b": (0, 0, 1, 1)}
    expected = {
        (month, tenant): default_kpis | {"systems_under_monitoring": count}
        for tenant, counts in monitored_counts.items()
        for month, count in zip((DEC, JAN, FEB, MAR), counts)
    }
    expected[FEB, "a"] |= {"incidents_per_month": 1}
    expected[MAR, "b"] |= {"total_alert_volume": 1, "incident_escalation_rate": 0}
    expected[JAN, "a"] |= {
        "incidents_per_month": 1,
        "true_positive_incidents": 1,
        "automatically_closed_incidents": 1,
        "total_alert_volume": 3,
        "false_positives": 2,
        "true_positive_alerts": 1,
        "resolved_tp_fp_alerts": 3,
        "escalated_alerts": 2,
        "false_positive_rate": 2 / 3,
        "true_positive_rate": 1 / 3,
        "incident_escalation_rate": 2 / 3,
        "mttd_incident_count": 1,
        "total_mttd_minutes": 20,
        "mean_mttd_minutes": 20,
        "mttr_incident_count": 1,
        "total_mttr_minutes": 90,
        "mean_mttr_minutes": 90,
    }
    fact_queries = (
        tables.fact_incidents,
        tables.fact_alerts,
        tables.fact_customer_systems,
    )
    kpi_df = kpis.kpi_monthly(*(query(spark, worked_dir) for query in fact_queries))
    rows = [row.asDict() for row in kpi_df.collect()]
    assert {
        (row.pop("metric_month"), row.pop("tenant_id")): row for row in rows
    } == expected
    assert len(rows) == 8


def test_alert_rollups(spark, worked_dir):
    assert_rows_equal(
        tables.alert_volume_by_source_monthly(spark, worked_dir),
        [
            (JAN, "a", "FortiSIEM", 2),
            (JAN, "a", "FortiEDR", 1),
            (MAR, "b", "SentinelOne", 1),
        ],
    )
    assert_rows_equal(
        tables.alert_reviews_by_shift(spark, worked_dir),
        [
            (date(2024, 1, 15), "day", "a", "ana", 1),
            (date(2024, 2, 1), "night", "a", "ben", 1),
            (date(2024, 3, 5), "evening", "b", "ben", 1),
        ],
    )


def test_analyst_closure_can_override_automation_closure(analyse, data):
    data["case1"]["payload"]["modification_history"] |= make_audit_trail(
        ("2024-01-15 11:00", "Zed", CLOSED)
    )
    closures = collect_by_key(
        analyse(*data.stored)["fact_incidents"], "source_case_id", *CLOSURE_COLUMNS
    )
    assert closures["case1"] == ("analyst", None)


def test_reopened_case_has_negative_mttr(analyse, data):
    data["case1"]["payload"]["modification_history"] |= make_audit_trail(
        ("2024-01-15 13:00", "ana", OPENED)
    )
    incidents = analyse(*data.stored)["fact_incidents"]
    assert collect_by_key(incidents, "source_case_id", "mttr_minutes")["case1"] == -60


@pytest.mark.parametrize("scoped", [False, True])
def test_joins_match_across_tenants_unless_tenant_scoped(analyse, data, scoped):
    data["case1"]["tenant_id"] = "b"
    facts = analyse(
        *data.stored,
        system("twin", "b", hostname="h1"),
        rules=Rules(tenant_scoped=scoped),
    )

    matches = collect_sorted_rows(
        facts["fact_alerts"].filter("source_alert_id = 'al1'"),
        "system_id",
        "linked_case_id",
    )
    assert matches == (
        [("sys1", None)] if scoped else [("sys1", "case1"), ("twin", "case1")]
    )
    incidents_by_id = collect_by_key(
        facts["fact_incidents"],
        "source_case_id",
        "mttd_minutes",
        "auto_closed_by_run_id",
    )
    assert incidents_by_id["case1"] == ((None, None) if scoped else (20, "run2"))


@pytest.mark.parametrize(
    ("rules", "shifts"),
    [
        (Rules(), ["night", "day", "day", "evening", "evening", "night"]),
        (
            Rules(day_starts=0, evening_starts=8, night_starts=16),
            ["day"] * 2 + ["evening"] * 2 + ["night"] * 2,
        ),
    ],
)
def test_shift_boundaries(analyse, rules, shifts):
    times = ["05:59:59.999999", "06:00", "13:59:59", "14:00", "21:59:59", "22:00"]
    alerts = [make_generic_alert(time, None) for time in times]
    for time, alert in zip(times, alerts):
        alert["payload"]["threatTimeline"] = {"updatedAt": to_iso(f"2024-03-05 {time}")}
    facts = analyse(*alerts, rules=rules)["fact_alerts"]
    assert collect_by_key(
        facts, "source_alert_id", "review_shift_name", "review_shift_date"
    ) == {time: (shift, date(2024, 3, 5)) for time, shift in zip(times, shifts)}


def test_rejects_out_of_order_shifts():
    with pytest.raises(ValueError, match="order"):
        Rules(day_starts=15)


def test_month_end_system_count_uses_inclusive_interval_bounds(analyse):
    intervals = {
        "starts at month end": ("2024-01-31 23:59:59", None),
        "starts just after": ("2024-01-31 23:59:59.000001", None),
        "ends at month end": ("2024-01-01", "2024-01-31 23:59:59"),
        "ends just before": ("2024-01-01", "2024-01-31 23:59:58.999999"),
        "inside the last second": ("2024-01-31 23:59:59.2", "2024-01-31 23:59:59.7"),
        "backwards": ("2024-02-10", "2024-01-10"),
        "no start": (None, "2024-02-10"),
    }
    systems = [
        system(name, name, enrolled_at=to_iso(start), retired_at=to_iso(end))
        for name, (start, end) in intervals.items()
    ]
    counts = analyse(*systems).monthly("systems_under_monitoring")
    assert counts.count() == 2 * len(intervals)
    assert_rows_equal(
        counts.filter("systems_under_monitoring != 0"),
        [
            (JAN, "starts at month end", 1),
            (FEB, "starts at month end", 1),
            (FEB, "starts just after", 1),
            (JAN, "ends at month end", 1),
        ],
    )


def test_monthly_kpis_exclude_undated_alert_but_include_its_tenant(analyse):
    facts = analyse(
        make_generic_alert("dated", "2024-01-05"),
        make_generic_alert("undated", None, tenant="b"),
    )
    assert_rows_equal(
        facts.monthly("total_alert_volume"), [(JAN, "a", 1), (JAN, "b", 0)]
    )
    assert (None, "b", "SentinelOne", 1) in collect_sorted_rows(
        facts["alert_volume_by_source_monthly"]
    )


def test_monthly_kpis_are_empty_when_all_dates_are_null(analyse):
    assert (
        analyse(make_generic_alert("undated", None), system("bare"))[
            "kpi_monthly"
        ].count()
        == 0
    )
