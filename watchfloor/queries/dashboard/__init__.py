"""The dashboard's cards, reports and drill-through lists, with its saved filters as defaults."""

from __future__ import annotations

from datetime import UTC, date, datetime
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from watchfloor.feeds import FORTI_EDR, FORTI_SIEM, SENTINEL_ONE
from watchfloor.functions.labels import TRUE_POSITIVE
from watchfloor.operators import dashboard, kpis
from watchfloor.operators.dashboard import Filters, apply_filters
from watchfloor.plans.analytics import (
    ALERT_KPI_COLUMNS,
    ALERT_REVIEW_COLUMNS,
    AnalyticsTables,
)

SAVED_FILTERS = Filters(
    first_month=date(2024, 4, 1),
    last_month=date(2024, 9, 1),
    tenants=("tn-001", "tn-002", "tn-003"),
    products=(FORTI_SIEM, SENTINEL_ONE),
    analysts=("Avorlin", "Ambrix", "caldrow"),
    shifts=("day", "night"),
)
_DRILLDOWN_FILTERS = {
    "tenants": tuple(f"tn-{number:03d}" for number in range(1, 13)),
    "start": datetime(2024, 2, 1, tzinfo=UTC),
    "end": datetime(2024, 12, 1, tzinfo=UTC),
}
_SEVERITIES_ABOVE_LOW = ("medium", "high", "critical")


def _load_tenant_analytics(
    spark: SparkSession, data_dir: str, filters: Filters
) -> AnalyticsTables:
    return AnalyticsTables.over(spark, data_dir).for_tenants(filters.tenants)


def _monthly(
    spark: SparkSession, data_dir: str, filters: Filters, *measures: str
) -> DataFrame:
    return apply_filters(
        _load_tenant_analytics(spark, data_dir, filters).monthly(*measures), filters
    )


def scorecard_totals(
    spark: SparkSession, data_dir: str, filters: Filters = Filters()
) -> DataFrame:
    """Return the additive KPIs summed over all tenants and months."""
    monthly_kpis = _monthly(spark, data_dir, filters, *dashboard.HEADLINE_TOTALS)
    return dashboard.scorecard_totals(monthly_kpis)


def scorecard_rates(
    spark: SparkSession, data_dir: str, filters: Filters = Filters()
) -> DataFrame:
    """Return the overall false-positive, true-positive and escalation rates."""
    monthly_alerts = _load_tenant_analytics(spark, data_dir, filters).alert_months()
    return dashboard.scorecard_rates(apply_filters(monthly_alerts, filters))


def scorecard_response_times(
    spark: SparkSession, data_dir: str, filters: Filters = Filters()
) -> DataFrame:
    """Return the overall mean time to detect (MTTD) and to resolve (MTTR), in minutes."""
    monthly_incidents = _load_tenant_analytics(
        spark, data_dir, filters
    ).incident_months()
    return dashboard.scorecard_response_times(apply_filters(monthly_incidents, filters))


def _build_trend_card(
    spark: SparkSession, data_dir: str, filters: Filters, card: str
) -> DataFrame:
    measure = dashboard.TRENDS[card]
    return dashboard.monthly_trend(_monthly(spark, data_dir, filters, measure), measure)


def trend_alert_volume(
    spark: SparkSession, data_dir: str, filters: Filters = Filters()
) -> DataFrame:
    """Count alerts per month."""
    return _build_trend_card(spark, data_dir, filters, "trend_alert_volume")


def trend_incidents(
    spark: SparkSession, data_dir: str, filters: Filters = Filters()
) -> DataFrame:
    """Count incidents by the month they were last opened."""
    return _build_trend_card(spark, data_dir, filters, "trend_incidents")


def trend_systems(
    spark: SparkSession, data_dir: str, filters: Filters = Filters()
) -> DataFrame:
    """Count monitored systems at the end of each month."""
    return _build_trend_card(spark, data_dir, filters, "trend_systems")


def trend_auto_closed(
    spark: SparkSession, data_dir: str, filters: Filters = Filters()
) -> DataFrame:
    """Count incidents closed by automation, by the month they were opened."""
    return _build_trend_card(spark, data_dir, filters, "trend_auto_closed")


def trend_rates(
    spark: SparkSession, data_dir: str, filters: Filters = Filters()
) -> DataFrame:
    """Return the false-positive, true-positive and escalation rates per month."""
    return dashboard.trend_rates(
        _monthly(spark, data_dir, filters, *kpis.ALERT_MEASURES)
    )


def source_mix(
    spark: SparkSession, data_dir: str, filters: Filters = Filters()
) -> DataFrame:
    """Count alerts per month and product."""
    volume = _load_tenant_analytics(spark, data_dir, filters)[
        "alert_volume_by_source_monthly"
    ]
    return dashboard.source_mix(apply_filters(volume, filters))


def analyst_workload(
    spark: SparkSession,
    data_dir: str,
    first: date | None = date(2024, 4, 1),
    last: date | None = date(2024, 12, 31),
    filters: Filters = Filters(),
) -> DataFrame:
    """Count each analyst's reviews in a date range, per shift and in total.

    A month bound in ``filters`` overrides the corresponding end of the range.
    """
    reviews = apply_filters(
        _load_tenant_analytics(spark, data_dir, filters)["alert_reviews_by_shift"],
        filters,
    )
    first = None if filters.first_month else first
    last = None if filters.last_month else last
    return dashboard.analyst_workload(reviews, first, last)


def filtered_dashboard(
    spark: SparkSession, data_dir: str, filters: Filters = SAVED_FILTERS
) -> DataFrame:
    """Return the volume, source-mix and workload cards, each with its relevant filters applied."""
    tables = _load_tenant_analytics(spark, data_dir, filters).counted_once(
        *ALERT_KPI_COLUMNS, *ALERT_REVIEW_COLUMNS
    )
    return dashboard.filtered_dashboard(
        tables.monthly("total_alert_volume"),
        tables["alert_volume_by_source_monthly"],
        tables["alert_reviews_by_shift"],
        filters,
    )


def kpi_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the headline KPIs, with row numbers ordered by tenant and month."""
    measures = (*kpis.ALERT_MEASURES, "incidents_per_month", "true_positive_incidents")
    monthly_kpis = AnalyticsTables.over(spark, data_dir).monthly(
        *measures, kpis.SYSTEMS_MEASURE
    )
    return dashboard.kpi_report(monthly_kpis)


def shift_report(spark: SparkSession, data_dir: str, rows: int = 12) -> DataFrame:
    """Return the first rows of the shift rollup."""
    return dashboard.shift_report(
        AnalyticsTables.over(spark, data_dir)["alert_reviews_by_shift"], rows
    )


def kpi_rolling_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tenant's trailing three-month KPIs and month-over-month alert volume change."""
    measures = (*kpis.ALERT_MEASURES, *kpis.RATIOS["mean_mttr_minutes"])
    return dashboard.kpi_rolling_quarter(
        AnalyticsTables.over(spark, data_dir).monthly(*measures)
    )


def _load_drilldown_analytics(
    spark: SparkSession, data_dir: str, table: str, filters: dict[str, Any]
) -> AnalyticsTables:
    return AnalyticsTables.over(
        spark, data_dir, **{table: (filters["start"], filters["end"])}
    )


def drill_incidents(spark: SparkSession, data_dir: str, **filters: Any) -> DataFrame:
    """List closed true-positive incidents. ``filters`` override defaults; ``None`` disables one."""
    defaults = _DRILLDOWN_FILTERS | {
        "severities": _SEVERITIES_ABOVE_LOW,
        "statuses": ["closed"],
        "outcomes": [TRUE_POSITIVE],
        "closure_modes": ["analyst", "automation"],
    }
    filter_fn = partial(dashboard.matching_incidents, **defaults | filters)
    tables = _load_drilldown_analytics(
        spark, data_dir, "fact_incidents", defaults | filters
    )
    return dashboard.drill_incidents(
        tables.incident_facts(detection=True, choose=filter_fn)
    )


def drill_alerts(spark: SparkSession, data_dir: str, **filters: Any) -> DataFrame:
    """List triaged true-positive alerts. ``filters`` override defaults; ``None`` disables one."""
    defaults = _DRILLDOWN_FILTERS | {
        "products": [FORTI_SIEM, FORTI_EDR],
        "severities": _SEVERITIES_ABOVE_LOW,
        "triage_statuses": ["closed", "escalated"],
        "resolutions": [TRUE_POSITIVE],
    }
    filters = defaults | filters
    # A linked case changes an alert's triage status, so only that filter is applied after the join.
    statuses = filters.pop("triage_statuses")
    filter_fn = partial(dashboard.matching_alerts, **filters)
    alerts = AnalyticsTables.over(spark, data_dir).alert_facts(choose=filter_fn)
    return dashboard.drill_alerts(alerts, triage_statuses=statuses)


def drill_runs(spark: SparkSession, data_dir: str, **filters: Any) -> DataFrame:
    """List successful response runs. ``filters`` override defaults; ``None`` disables one."""
    defaults = _DRILLDOWN_FILTERS | {
        "workflows": ["auto-close-incident", "isolate-endpoint"],
        "results": ["success"],
    }
    tables = _load_drilldown_analytics(
        spark, data_dir, "fact_automation_runs", defaults | filters
    )
    return dashboard.drill_runs(tables["fact_automation_runs"], **defaults | filters)


def drill_systems(spark: SparkSession, data_dir: str, **filters: Any) -> DataFrame:
    """List currently monitored endpoints. ``filters`` override defaults; ``None`` disables one."""
    defaults = _DRILLDOWN_FILTERS | {
        "products": [FORTI_EDR, SENTINEL_ONE],
        "still_monitored": True,
        "start": datetime(2023, 9, 1, tzinfo=UTC),
    }
    tables = _load_drilldown_analytics(
        spark, data_dir, "fact_customer_systems", defaults | filters
    )
    return dashboard.drill_systems(
        tables["fact_customer_systems"], **defaults | filters
    )
