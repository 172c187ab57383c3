from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_rows_equal, collect_by_key, collect_sorted_rows
from tests.records import at, make_generic_alert
from watchfloor.layers import ROLLUP_TABLES
from watchfloor.operators import dashboard, detections, quality
from watchfloor.operators.dashboard import Filters
from watchfloor.plans import audit
from watchfloor.plans.build import build_analytics
from watchfloor.plans.warehouse import Warehouse
from watchfloor.queries import dashboard as cards
from watchfloor.sources.readers import RawTableDirectory


@pytest.fixture(scope="module")
def tables(spark, worked_dir):
    raw_tables = RawTableDirectory(spark, worked_dir)
    return {**raw_tables, **build_analytics(Warehouse(spark), raw_tables)}


@pytest.mark.parametrize(
    ("filters", "totals"),
    [
        (Filters(), {"alert_volume": 4, "source_mix": 4, "workload": 3}),
        (
            Filters(products=["FortiEDR"]),
            {"alert_volume": 4, "source_mix": 1, "workload": 3},
        ),
        (
            Filters(analysts=["ben"], shifts=["night"]),
            {"alert_volume": 4, "source_mix": 4, "workload": 1},
        ),
        (Filters(tenants=["b"]), {"alert_volume": 1, "source_mix": 1, "workload": 1}),
        (
            Filters(date(2024, 2, 20), date(2024, 2, 21)),
            {"alert_volume": 0, "workload": 1},
        ),
        (Filters(tenants=[]), {}),
    ],
)
def test_filters_apply_only_to_relevant_cards(tables, filters, totals):
    cards_df = dashboard.filtered_dashboard(
        *(tables[name] for name in ROLLUP_TABLES), filters
    )
    assert (
        collect_by_key(
            cards_df.groupBy("card").agg(F.sum("total").alias("sum")), "card", "sum"
        )
        == totals
    )


def test_scorecards_use_ratio_of_sums_and_count_system_months(tables):
    kpi_df = tables["kpi_monthly"]
    assert_rows_equal(dashboard.scorecard_totals(kpi_df), [(1, 2, 1, 4, 7)])
    assert_rows_equal(dashboard.scorecard_rates(kpi_df), [(2 / 3, 1 / 3, 2 / 4)])
    tenant_b_df = dashboard.apply_filters(kpi_df, Filters(tenants=["b"]))
    assert_rows_equal(dashboard.scorecard_rates(tenant_b_df), [(None, None, 0.0)])


def test_tenant_filtered_card_keeps_month_range_of_all_tenants(spark, worked_dir):
    trend_df = cards.trend_alert_volume(
        spark, worked_dir, Filters(date(2024, 1, 1), tenants=["a"])
    )
    assert_rows_equal(
        trend_df, [(date(2024, 1, 1), 3), (date(2024, 2, 1), 0), (date(2024, 3, 1), 0)]
    )


@pytest.mark.parametrize(
    ("table", "rows"),
    [("fact_incidents", 1), ("fact_automation_runs", 3), ("fact_customer_systems", 2)],
)
def test_every_fact_table_can_be_filtered_by_month(tables, table, rows):
    january_filter = Filters(date(2024, 1, 1), date(2024, 1, 1))
    assert dashboard.apply_filters(tables[table], january_filter).count() == rows


def test_reports_match_hand_computed_values(tables):
    december, january, february, march = date(2023, 12, 1), *(
        date(2024, n, 1) for n in (1, 2, 3)
    )
    assert_rows_equal(
        dashboard.kpi_report(tables["kpi_monthly"]),
        [
            (1, "a", december, 0, 0, None, None, 1),
            (2, "a", january, 1, 1, 2 / 3, 2 / 3, 2),
            (3, "a", february, 1, 0, None, None, 1),
            (4, "a", march, 0, 0, None, None, 1),
            (5, "b", december, 0, 0, None, None, 0),
            (6, "b", january, 0, 0, None, None, 0),
            (7, "b", february, 0, 0, None, None, 1),
            (8, "b", march, 0, 0, None, 0.0, 1),
        ],
    )
    assert_rows_equal(
        dashboard.shift_report(tables["alert_reviews_by_shift"], rows=2),
        [
            (1, date(2024, 1, 15), "day", "a", "ana", 1),
            (2, february, "night", "a", "ben", 1),
        ],
    )
    assert_rows_equal(
        dashboard.kpi_rolling_quarter(tables["kpi_monthly"]).filter("tenant_id = 'a'"),
        [
            (december, "a", 1, 0, None, None, None),
            (january, "a", 2, 3, 2 / 3, 90.0, 3),
            (february, "a", 3, 3, 2 / 3, 90.0, -3),
            (march, "a", 3, 3, 2 / 3, 90.0, 0),
        ],
    )


def test_workload_can_aggregate_across_shifts(tables):
    workload_df = dashboard.analyst_workload(
        tables["alert_reviews_by_shift"], by_shift=False
    )
    assert_rows_equal(workload_df, [("ana", "all", 1), ("ben", "all", 2)])


def test_drilldown_includes_start_and_excludes_end(tables):
    start = datetime(2024, 1, 15, 11, tzinfo=timezone(timedelta(hours=1)))
    alerts_df = dashboard.drill_alerts(
        tables["fact_alerts"], start=start, end=at("2024-01-31 23:30")
    )
    assert collect_sorted_rows(alerts_df, "source_alert_id") == [("al1",), ("al4",)]


def test_drilldown_filters_are_optional(tables):
    assert dashboard.drill_alerts(tables["fact_alerts"]).count() == 4
    assert dashboard.drill_incidents(tables["fact_incidents"]).count() == 2
    assert dashboard.drill_runs(tables["fact_automation_runs"]).count() == 3
    assert (
        dashboard.drill_systems(
            tables["fact_customer_systems"], still_monitored=False
        ).count()
        == 1
    )
    with pytest.raises(TypeError, match="collection"):
        dashboard.drill_runs(tables["fact_automation_runs"], tenants="a")


def get_failed_checks(tables):
    failed_df = audit.quality_summary(tables).filter("must_be_zero AND findings > 0")
    return collect_by_key(failed_df, "check_name", "findings")


def test_valid_build_passes_reconciliation(tables):
    assert get_failed_checks(tables) == {}


@pytest.mark.parametrize(
    ("table", "lost", "findings"),
    [
        (
            "alert_volume_by_source_monthly",
            "tenant_id = 'b'",
            {"reconcile_alert_volume": 1},
        ),
        ("alert_reviews_by_shift", "analyst = 'ben'", {"reconcile_shift_reviews": 2}),
        ("fact_customer_systems", "system_id = 'sys2'", {"reconcile_systems": 2}),
        (
            "fact_alerts",
            "source_alert_id = 'al1'",
            {"reconcile_shift_reviews": 1, "reconcile_kpis_to_raw": 1},
        ),
        ("dfir_iris_cases", "source_case_id = 'case2'", {"reconcile_kpis_to_raw": 1}),
    ],
)
def test_reconciliation_detects_missing_rows(tables, table, lost, findings):
    assert (
        get_failed_checks(tables | {table: tables[table].filter(f"NOT {lost}")})
        == findings
    )


def test_negative_mttd_fails_quality_check(tables):
    incidents_df = tables["fact_incidents"]
    negative_mttd_df = incidents_df.withColumn(
        "mttd_minutes", -incidents_df["mttd_minutes"]
    )
    assert get_failed_checks(tables | {"fact_incidents": negative_mttd_df}) == {
        "check_mttd": 1
    }


def test_reviews_with_null_analyst_reconcile_and_are_flagged_incomplete(analyse):
    alert_without_analyst = make_generic_alert("al", None)
    alert_without_analyst["payload"]["threatTimeline"] = {
        "updatedAt": "2024-03-05T07:00:00Z"
    }
    analytics = analyse(alert_without_analyst)
    reconciliation_df = quality.reconcile_shift_reviews(
        analytics["alert_reviews_by_shift"], analytics["fact_alerts"]
    )
    assert_rows_equal(
        reconciliation_df, [(date(2024, 3, 5), "day", "a", None, 1, 1, False)]
    )
    incomplete_df = quality.check_review_completeness(analytics["fact_alerts"])
    assert collect_sorted_rows(incomplete_df, "missing") == [("reviewer",)]


def test_daily_volume_at_threshold_is_not_a_spike(analyse):
    def make_daily_alerts(tenant, daily_counts):
        return [
            make_generic_alert(
                f"{tenant}-{day}-{number}",
                at("2024-01-01") + timedelta(day),
                tenant=tenant,
            )
            for day, count in enumerate(daily_counts)
            for number in range(count)
        ]

    # Alternating 2 and 0 gives a mean of 1 and a standard deviation of 1, so the threshold is 4.
    baseline = [2, 0] * 14
    alerts = [
        *make_daily_alerts("at", [*baseline, 4]),
        *make_daily_alerts("above", [*baseline, 5]),
        *make_daily_alerts("early", [0, 99]),
    ]
    spikes_df = detections.alert_volume_spikes(
        analyse(*alerts)["stg_alerts"], min_alerts=1
    )
    assert_rows_equal(spikes_df, [("above", date(2024, 1, 29), 5, 1.0, 1.0)])


def test_duplicate_alerts_match_on_tenant_product_and_payload(analyse):
    raw_df = analyse(
        *(
            make_generic_alert(alert_id, "2024-01-01")
            for alert_id in ("AL-9", "AL-10", "AL-11")
        ),
        make_generic_alert("other tenant", "2024-01-01", tenant="b"),
        make_generic_alert("other time", "2024-01-02"),
    )["siem_alerts"]
    duplicates = collect_by_key(
        quality.duplicate_alerts(raw_df),
        "source_alert_id",
        "original_alert_id",
        "copies",
    )
    assert duplicates == {"AL-9": ("AL-10", 3), "AL-11": ("AL-10", 3)}
