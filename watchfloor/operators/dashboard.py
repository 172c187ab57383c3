"""Dashboard queries: scorecards, trends, reports and drill-through lists.

Cards read the rollups and lists read the fact tables. To filter a card, pass its table through
``apply_filters`` first. To compute it per group, pass the grouping columns as ``by``. Throughout,
a filter set to ``None`` keeps all rows, and a null never matches a filter on its column.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass
from datetime import date, datetime, timedelta
from functools import partial, reduce
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from watchfloor.functions import utc
from watchfloor.operators import series
from watchfloor.operators.kpis import (
    KPI_KEY,
    RATES,
    SHIFT_KEY,
    SYSTEMS_MEASURE,
    compute_ratio,
)

FilterValues = Collection[str] | None

HEADLINE_TOTALS = (
    "true_positive_incidents",
    "false_positives",
    "automatically_closed_incidents",
    "total_alert_volume",
    SYSTEMS_MEASURE,
)
TRENDS = {
    "trend_alert_volume": "total_alert_volume",
    "trend_incidents": "incidents_per_month",
    "trend_systems": SYSTEMS_MEASURE,
    "trend_auto_closed": "automatically_closed_incidents",
}
CARD_DIMENSIONS = ("metric_month", "source_product", "analyst", "shift_name")
RESTATED_MEASURES = (
    "incidents_per_month",
    "true_positive_alerts",
    "escalated_alerts",
    *HEADLINE_TOTALS,
)


@dataclass(frozen=True)
class Filters:
    """Dashboard filter selections. Month bounds are inclusive and accept any day of the month."""

    first_month: date | None = None
    last_month: date | None = None
    tenants: FilterValues = None
    products: FilterValues = None
    analysts: FilterValues = None
    shifts: FilterValues = None


def _filter_by_values(rows: DataFrame, **choices: Collection | None) -> DataFrame:
    for name, allowed in choices.items():
        if isinstance(allowed, str):
            raise TypeError(
                f"The filter on {name} takes a collection of values, not one string"
            )
        if allowed is not None:
            rows = rows.filter(F.col(name).isin(list(allowed)))
    return rows


def _filter_date_range(
    rows: DataFrame,
    date_column: Column,
    first_date: date | None,
    last_date: date | None,
) -> DataFrame:
    if first_date is not None:
        rows = rows.filter(date_column >= first_date)
    return rows if last_date is None else rows.filter(date_column <= last_date)


def _filter_time_range(
    rows: DataFrame, time_column: str, start: datetime | None, end: datetime | None
) -> DataFrame:
    if start is not None:
        rows = rows.filter(F.col(time_column) >= utc.instant(start))
    return rows if end is None else rows.filter(F.col(time_column) < utc.instant(end))


def _truncate_to_month(value: date | None) -> date | None:
    if isinstance(value, datetime):
        value = utc.as_utc(value).date()
    return value and value.replace(day=1)


def apply_filters(df: DataFrame, filters: Filters) -> DataFrame:
    """Filter a rollup or fact table, skipping filters on columns that it does not have."""
    month_extractors = {
        "metric_month": F.col,
        "shift_date": lambda column: F.trunc(column, "month"),
        **dict.fromkeys(["opened_at", "started_at", "monitored_from"], utc.month_of),
    }
    month = next(
        extract_month(name)
        for name, extract_month in month_extractors.items()
        if name in df.columns
    )
    choices = {
        "tenant_id": filters.tenants,
        "source_product": filters.products,
        "analyst": filters.analysts,
        "shift_name": filters.shifts,
    }
    filtered = _filter_by_values(
        df, **{name: choices[name] for name in df.columns if name in choices}
    )
    return _filter_date_range(
        filtered,
        month,
        _truncate_to_month(filters.first_month),
        _truncate_to_month(filters.last_month),
    )


def filtered_dashboard(
    kpi: DataFrame, volume: DataFrame, reviews: DataFrame, filters: Filters
) -> DataFrame:
    """Return filtered totals per month and tenant for the volume, source-mix and workload cards."""
    shift_month = F.trunc("shift_date", "month").alias("metric_month")
    cards = {
        "alert_volume": (kpi, "metric_month", "total_alert_volume"),
        "source_mix": (volume, "metric_month", "alert_count"),
        "workload": (reviews, shift_month, "reviewed_alert_count"),
    }
    card_dfs = [
        apply_filters(df, filters).select(
            F.lit(card).alias("card"),
            month,
            "tenant_id",
            F.col(measure).alias("amount"),
        )
        for card, (df, month, measure) in cards.items()
    ]
    combined = reduce(DataFrame.unionByName, card_dfs)
    return combined.groupBy("card", *KPI_KEY).agg(F.sum("amount").alias("total"))


def scorecard_totals(kpi: DataFrame, *by: str) -> DataFrame:
    """Sum the additive KPIs. Over several months, the systems total is in system-months."""
    return kpi.groupBy(*by).agg(*(F.sum(name).alias(name) for name in HEADLINE_TOTALS))


def scorecard_rates(kpi: DataFrame, *by: str) -> DataFrame:
    """Compute the three KPI rates as ratios of sums."""
    return kpi.groupBy(*by).agg(
        *(compute_ratio(name, F.sum).alias(name) for name in RATES)
    )


def scorecard_response_times(kpi: DataFrame, *by: str) -> DataFrame:
    """Compute mean minutes to detect and to resolve, weighting every incident equally."""
    return kpi.groupBy(*by).agg(
        compute_ratio("mean_mttd_minutes", F.sum).alias("mttd_minutes"),
        compute_ratio("mean_mttr_minutes", F.sum).alias("mttr_minutes"),
    )


def monthly_trend(kpi: DataFrame, measure: str, *by: str) -> DataFrame:
    """Sum one additive KPI per month, across tenants."""
    return kpi.groupBy(*by, "metric_month").agg(F.sum(measure).alias(measure))


def trend_rates(kpi: DataFrame, *by: str) -> DataFrame:
    """Compute the three KPI rates per month, across tenants."""
    return scorecard_rates(kpi, *by, "metric_month")


def source_mix(volume: DataFrame, *by: str) -> DataFrame:
    """Count alerts per month and product, across tenants."""
    by_product = volume.groupBy(*by, "metric_month", "source_product")
    return by_product.agg(F.sum("alert_count").alias("alert_count"))


def analyst_workload(
    reviews: DataFrame,
    first_date: date | None = None,
    last_date: date | None = None,
    by_shift: bool = True,
    by: Collection[str] = (),
) -> DataFrame:
    """Count each analyst's reviews in an inclusive date range, per shift and in total (``all``)."""
    shifts = [F.lit("all"), F.col("shift_name")] if by_shift else [F.lit("all")]
    return (
        _filter_date_range(reviews, F.col("shift_date"), first_date, last_date)
        .withColumn("shift_name", F.explode(F.array(*shifts)))
        .groupBy(*by, "analyst", "shift_name")
        .agg(F.sum("reviewed_alert_count").alias("reviewed_alert_count"))
    )


def build_all_cards(
    kpi: DataFrame, volume: DataFrame, reviews: DataFrame, filters: Filters
) -> DataFrame:
    """Return every ``measure`` of every ``card``, per tenant and overall (null ``tenant_id``).

    A tenant with no rows in the selected months still gets scorecards, with null values.
    """
    tenant_column = "tenant_id"
    null_tenant = F.lit(None).cast("string")

    def filter_and_add_overall(df: DataFrame) -> DataFrame:
        tenant_and_overall = F.explode(F.array(F.col(tenant_column), null_tenant))
        return apply_filters(df, filters).withColumn(tenant_column, tenant_and_overall)

    tenant_ids = _filter_by_values(kpi, tenant_id=filters.tenants).select(tenant_column)
    tenant_ids = tenant_ids.union(
        kpi.sparkSession.range(1, numPartitions=1).select(null_tenant)
    )
    monthly_kpi = filter_and_add_overall(kpi)
    padded_kpi = monthly_kpi.unionByName(tenant_ids, allowMissingColumns=True)
    cards = {
        "scorecard_totals": scorecard_totals(padded_kpi, tenant_column),
        "scorecard_rates": scorecard_rates(padded_kpi, tenant_column),
        "scorecard_response_times": scorecard_response_times(padded_kpi, tenant_column),
        **{
            name: monthly_trend(monthly_kpi, measure, tenant_column)
            for name, measure in TRENDS.items()
        },
        "trend_rates": trend_rates(monthly_kpi, tenant_column),
        "source_mix": source_mix(filter_and_add_overall(volume), tenant_column),
        "analyst_workload": analyst_workload(
            filter_and_add_overall(reviews), by=[tenant_column]
        ),
    }

    def unpivot_card(name: str) -> DataFrame:
        id_columns = [
            tenant_column,
            *(dim for dim in CARD_DIMENSIONS if dim in cards[name].columns),
        ]
        unpivoted = cards[name].unpivot(id_columns, None, "measure", "value")
        return unpivoted.withColumns(
            {"card": F.lit(name), "value": F.col("value").cast("double")}
        )

    union_by_name = partial(DataFrame.unionByName, allowMissingColumns=True)
    return reduce(union_by_name, map(unpivot_card, cards)).select(
        tenant_column, "card", "measure", *CARD_DIMENSIONS, "value"
    )


def kpi_report(kpi: DataFrame) -> DataFrame:
    """Return the headline KPIs with row numbers ordered by tenant and month."""
    headline_kpis = kpi.select(
        "tenant_id",
        "metric_month",
        "incidents_per_month",
        "true_positive_incidents",
        *(
            compute_ratio(name).alias(name)
            for name in ("false_positive_rate", "incident_escalation_rate")
        ),
        SYSTEMS_MEASURE,
    )
    return series.with_row_number(headline_kpis, "tenant_id", "metric_month")


def shift_report(reviews: DataFrame, rows: int = 12) -> DataFrame:
    """Return the first rows of the shift rollup with row numbers, sorting null analysts last."""
    sort_order = [F.asc_nulls_last(name) for name in SHIFT_KEY]
    top_rows = reviews.orderBy(*sort_order).limit(rows)
    position = F.row_number().over(Window.orderBy(*sort_order)).cast("long")
    return top_rows.select(position.alias("position"), "*")


def kpi_rolling_quarter(kpi: DataFrame) -> DataFrame:
    """Compute each tenant's trailing three-month KPIs and month-over-month alert volume change."""
    tenant_window = Window.partitionBy("tenant_id").orderBy("metric_month")
    quarter_window = tenant_window.rowsBetween(-2, Window.currentRow)

    def rolling_sum(name: str) -> Column:
        return F.sum(name).over(quarter_window)

    volume = F.col("total_alert_volume")
    return kpi.select(
        *KPI_KEY,
        F.count("*").over(quarter_window).alias("months_covered"),
        rolling_sum("total_alert_volume").alias("alert_volume"),
        compute_ratio("false_positive_rate", rolling_sum).alias("false_positive_rate"),
        compute_ratio("mean_mttr_minutes", rolling_sum).alias("mttr_minutes"),
        (volume - F.lag(volume).over(tenant_window)).alias("alert_volume_change"),
    )


def kpi_restatements(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the published KPI counts that have since changed, treating deleted rows as 0."""

    def unpivot_measures(kpi: DataFrame, value_column: str) -> DataFrame:
        return kpi.unpivot(
            list(KPI_KEY), list(RESTATED_MEASURES), "measure", value_column
        )

    return (
        unpivot_measures(before, "value_before")
        .join(unpivot_measures(after, "value_after"), [*KPI_KEY, "measure"], "left")
        .fillna({"value_after": 0})
        .withColumn("difference", F.col("value_after") - F.col("value_before"))
        .filter(F.col("difference") != 0)
    )


def matching_incidents(
    incidents: DataFrame,
    *,
    tenants: FilterValues = None,
    severities: FilterValues = None,
    statuses: FilterValues = None,
    outcomes: FilterValues = None,
    closure_modes: FilterValues = None,
    start: datetime | None = None,
    end: datetime | None = None,
) -> DataFrame:
    """Return incidents that match the filters and were opened in ``[start, end)``."""
    return _filter_by_values(
        _filter_time_range(incidents, "opened_at", start, end),
        tenant_id=tenants,
        severity=severities,
        status=statuses,
        case_outcome=outcomes,
        closure_mode=closure_modes,
    )


def drill_incidents(incidents: DataFrame, **filters: Any) -> DataFrame:
    """Return incident drill-through rows, using the filters of ``matching_incidents``."""
    return matching_incidents(incidents, **filters).select(
        "source_case_id",
        "tenant_id",
        "severity",
        "status",
        "case_outcome",
        "closure_mode",
        "opened_at",
        "closed_at",
        "assigned_analyst",
        "closed_by",
        "first_alert_at",
        "mttd_minutes",
        "mttr_minutes",
    )


def matching_alerts(
    alerts: DataFrame,
    *,
    tenants: FilterValues = None,
    products: FilterValues = None,
    severities: FilterValues = None,
    resolutions: FilterValues = None,
    start: datetime | None = None,
    end: datetime | None = None,
) -> DataFrame:
    """Return matching staged alerts or alert facts raised in ``[start, end)``."""
    if "metric_month" in alerts.columns:
        # The fact table is partitioned by month, so filtering on it enables partition pruning.
        inclusive_end = end and end - timedelta(microseconds=1)
        alerts = _filter_date_range(
            alerts,
            F.col("metric_month"),
            _truncate_to_month(start),
            _truncate_to_month(inclusive_end),
        )
    return _filter_by_values(
        _filter_time_range(alerts, "event_at", start, end),
        tenant_id=tenants,
        source_product=products,
        severity=severities,
        resolution=resolutions,
    )


def drill_alerts(
    alerts: DataFrame, *, triage_statuses: FilterValues = None, **filters: Any
) -> DataFrame:
    """Return alert drill-through rows, filtered by triage status and ``matching_alerts``."""
    return _filter_by_values(
        matching_alerts(alerts, **filters), triage_status=triage_statuses
    ).select(
        "source_alert_id",
        "tenant_id",
        "source_product",
        "detection_name",
        "severity",
        "triage_status",
        "resolution",
        "event_at",
        "system_id",
        "linked_case_id",
        "reviewed_at",
        "reviewed_by_analyst",
        "review_shift_name",
    )


def drill_runs(
    runs: DataFrame,
    *,
    tenants: FilterValues = None,
    workflows: FilterValues = None,
    results: FilterValues = None,
    start: datetime | None = None,
    end: datetime | None = None,
) -> DataFrame:
    """Return drill-through rows for matching automation runs started in ``[start, end)``."""
    return _filter_by_values(
        _filter_time_range(runs, "started_at", start, end),
        tenant_id=tenants,
        workflow_name=workflows,
        result_status=results,
    ).select(
        "source_run_id",
        "tenant_id",
        "workflow_name",
        "result_status",
        "started_at",
        "ended_at",
        "runtime_seconds",
        "auto_closed_incident",
        "related_alert_id",
        "related_case_id",
    )


def drill_systems(
    systems: DataFrame,
    *,
    tenants: FilterValues = None,
    products: FilterValues = None,
    still_monitored: bool | None = None,
    start: datetime | None = None,
    end: datetime | None = None,
) -> DataFrame:
    """Return drill-through rows for matching systems enrolled in ``[start, end)``."""
    return _filter_by_values(
        _filter_time_range(systems, "monitored_from", start, end),
        tenant_id=tenants,
        source_product=products,
        still_monitored=None if still_monitored is None else [still_monitored],
    )
