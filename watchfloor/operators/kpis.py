"""Rollups: monthly KPIs per tenant, alert volume per product and reviews per shift.

Facts are aggregated to one row per tenant and month before any other processing, so large tenants
don't cause skew.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchfloor.functions import utc
from watchfloor.functions.labels import FALSE_POSITIVE, TRUE_POSITIVE
from watchfloor.operators import series
from watchfloor.operators.facts import WEIGHT_COLUMN, count_alerts

KPI_KEY = ("metric_month", "tenant_id")
VOLUME_KEY = (*KPI_KEY, "source_product")
SHIFT_KEY = ("shift_date", "shift_name", "tenant_id", "analyst")

INCIDENT_MEASURES = (
    "incidents_per_month",
    "true_positive_incidents",
    "automatically_closed_incidents",
    "mttd_incident_count",
    "total_mttd_minutes",
    "mttr_incident_count",
    "total_mttr_minutes",
)
ALERT_MEASURES = (
    "total_alert_volume",
    "false_positives",
    "true_positive_alerts",
    "resolved_tp_fp_alerts",
    "escalated_alerts",
)
SYSTEMS_MEASURE = "systems_under_monitoring"
MEASURES = (*INCIDENT_MEASURES, *ALERT_MEASURES, SYSTEMS_MEASURE)

# Numerator and denominator of each ratio. Reports divide their sums and never average ratios.
RATIOS = {
    "false_positive_rate": ("false_positives", "resolved_tp_fp_alerts"),
    "true_positive_rate": ("true_positive_alerts", "resolved_tp_fp_alerts"),
    "incident_escalation_rate": ("escalated_alerts", "total_alert_volume"),
    "mean_mttd_minutes": ("total_mttd_minutes", "mttd_incident_count"),
    "mean_mttr_minutes": ("total_mttr_minutes", "mttr_incident_count"),
}
RATES = ("false_positive_rate", "true_positive_rate", "incident_escalation_rate")

# The published table's columns, in order.
KPI_COLUMNS = (
    *KPI_KEY,
    "incidents_per_month",
    "true_positive_incidents",
    "false_positives",
    "true_positive_alerts",
    "resolved_tp_fp_alerts",
    "escalated_alerts",
    *RATES,
    "mttd_incident_count",
    "total_mttd_minutes",
    "mean_mttd_minutes",
    "mttr_incident_count",
    "total_mttr_minutes",
    "mean_mttr_minutes",
    SYSTEMS_MEASURE,
    "automatically_closed_incidents",
    "total_alert_volume",
)


def compute_ratio(name: str, agg_func: Callable[[str], Column] = F.col) -> Column:
    """Compute one of ``RATIOS``, applying ``agg_func`` to both terms; null on division by zero."""
    numerator, denominator = RATIOS[name]
    return F.try_divide(agg_func(numerator), agg_func(denominator))


def monthly_incident_measures(incidents: DataFrame) -> DataFrame:
    """Aggregate incident measures by tenant and the month in which the incident was opened."""
    intervals = {
        "mttd": ("occurred_at", "first_alert_at"),
        "mttr": ("opened_at", "closed_at"),
    }
    duration_aggs = []
    for metric, interval in intervals.items():
        if f"{metric}_minutes" in incidents.columns:
            duration_aggs.append(
                F.count(f"{metric}_minutes").alias(f"{metric}_incident_count")
            )
            duration_aggs.append(
                utc.sum_minutes(*interval).alias(f"total_{metric}_minutes")
            )
    return incidents.groupBy(
        utc.month_of("opened_at").alias("metric_month"), "tenant_id"
    ).agg(
        F.count("*").alias("incidents_per_month"),
        F.count_if(F.col("case_outcome") == TRUE_POSITIVE).alias(
            "true_positive_incidents"
        ),
        F.count_if(F.col("closure_mode") == "automation").alias(
            "automatically_closed_incidents"
        ),
        *duration_aggs,
    )


def alert_monthly(alerts: DataFrame) -> DataFrame:
    """Aggregate alert measures by tenant and event month. An alert counts once per fact row."""
    resolution = F.col("resolution")
    count = partial(count_alerts, alerts)
    return alerts.groupBy(*KPI_KEY).agg(
        count().alias("total_alert_volume"),
        count(resolution == FALSE_POSITIVE).alias("false_positives"),
        count(resolution == TRUE_POSITIVE).alias("true_positive_alerts"),
        count(resolution.isin(TRUE_POSITIVE, FALSE_POSITIVE)).alias(
            "resolved_tp_fp_alerts"
        ),
        count(F.col("escalated_to_incident")).alias("escalated_alerts"),
    )


def monthly_alert_counts(alerts: DataFrame) -> DataFrame:
    """Pre-aggregate alert facts into weighted rows that preserve monthly measures and volumes."""
    grouped = alerts.groupBy(*VOLUME_KEY, "resolution", "escalated_to_incident")
    return grouped.agg(count_alerts(alerts).alias(WEIGHT_COLUMN))


def active_months(df: DataFrame, time_column: str) -> DataFrame:
    """Return the tenant-months of alerts or cases that a grid must cover without counting them."""
    return df.select(
        utc.month_of(time_column).alias("metric_month"), "tenant_id"
    ).distinct()


def monthly_inventory_deltas(systems: DataFrame) -> DataFrame:
    """Emit +1 in each system's enrolment month and -1 in its retirement month.

    A running total of these deltas counts monitored systems, at a cost independent of interval
    length. The count is taken at 23:59:59.000000 on the last day of the month and intervals are
    inclusive at both ends, so ``change_after_month_end`` holds the deltas that take effect after
    that cutoff. An invalid interval contributes zero, but its dates still extend the calendar.
    """
    start = F.col("monitored_from")
    end = F.col("monitored_to")
    valid_flag = F.when(start <= F.coalesce(end, start), 1).otherwise(0)

    def build_delta(timestamp: Column, effective_from: Column, delta: Column) -> Column:
        month = utc.month_of(timestamp)
        return F.struct(
            month.alias("metric_month"),
            delta.alias("system_change"),
            F.when(effective_from > utc.month_end(month), delta).alias(
                "change_after_month_end"
            ),
        )

    deltas = F.array(
        build_delta(start, start, valid_flag),
        build_delta(end, utc.add_micros(end, 1), -valid_flag),
    )
    return systems.select("tenant_id", F.inline(deltas))


def build_monthly_grid(
    incident_months: DataFrame,
    alert_months: DataFrame,
    systems: DataFrame,
    measures: Sequence[str] = MEASURES,
) -> DataFrame:
    """Build a dense grid of measures for every tenant and month from first to last activity.

    The three inputs are unioned and summed, which replaces outer joins with a single shuffle.
    """
    sum_columns = [name for name in measures if name != SYSTEMS_MEASURE]
    sum_columns += ["system_change", "change_after_month_end"]
    monthly_totals = (
        incident_months.unionByName(alert_months, allowMissingColumns=True)
        .unionByName(monthly_inventory_deltas(systems), allowMissingColumns=True)
        .groupBy(*KPI_KEY)
        .agg(*(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in sum_columns))
    )
    monitored_count = series.running_total("system_change", "metric_month")
    return (
        series.fill_calendar(monthly_totals, "metric_month", "month")
        .withColumn(SYSTEMS_MEASURE, monitored_count - F.col("change_after_month_end"))
        .select(*KPI_KEY, *measures)
    )


def with_ratios(grid: DataFrame) -> DataFrame:
    """Add the rates and means to a grid of all measures and select the KPI table's columns."""
    return grid.withColumns({name: compute_ratio(name) for name in RATIOS}).select(
        *KPI_COLUMNS
    )


def kpi_monthly(
    incidents: DataFrame, alerts: DataFrame, systems: DataFrame
) -> DataFrame:
    """Build the dense KPI table. Undated facts aren't counted, but their tenant still appears."""
    return with_ratios(
        build_monthly_grid(
            monthly_incident_measures(incidents), alert_monthly(alerts), systems
        )
    )


def alert_volume_by_source_monthly(alerts: DataFrame) -> DataFrame:
    """Count alert facts by month, tenant and product. Undated alerts keep a null month."""
    return alerts.groupBy(*VOLUME_KEY).agg(count_alerts(alerts).alias("alert_count"))


def alert_reviews_by_shift(alerts: DataFrame) -> DataFrame:
    """Count reviewed alert facts by date, shift, tenant and analyst. Shifts split at midnight."""
    reviews = alerts.filter(F.col("reviewed_at").isNotNull()).withColumnsRenamed(
        {
            "review_shift_date": "shift_date",
            "review_shift_name": "shift_name",
            "reviewed_by_analyst": "analyst",
        }
    )
    return reviews.groupBy(*SHIFT_KEY).agg(
        count_alerts(alerts).alias("reviewed_alert_count")
    )
