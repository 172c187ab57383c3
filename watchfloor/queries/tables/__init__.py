"""Staging, fact and rollup tables, computed directly from the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from watchfloor.feeds import CASES, RUNS
from watchfloor.operators import facts, kpis
from watchfloor.plans.analytics import ALERT_KPI_COLUMNS, AnalyticsTables
from watchfloor.rules import Rules


def stg_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cases and their audit trails parsed into typed columns."""
    return AnalyticsTables.over(spark, data_dir)["stg_cases"]


def stg_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts from all products, normalized to a common typed schema."""
    return AnalyticsTables.over(spark, data_dir)["stg_alerts"]


def stg_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return automation runs with the alert and case that each was triggered for."""
    return AnalyticsTables.over(spark, data_dir)["stg_runs"]


def stg_systems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the system inventory as typed monitoring intervals."""
    return AnalyticsTables.over(spark, data_dir)["stg_systems"]


def stg_case_alert_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the link between each case and the alert it references."""
    return AnalyticsTables.over(spark, data_dir)["stg_case_alert_links"]


def first_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first alert timestamp for each case that has one."""
    tables = AnalyticsTables.over(spark, data_dir)
    cases = tables.staged(CASES, "source_alert_ref", "occurred_at")
    first_alert_df = facts.with_first_alert(
        *tables.with_cited_alerts(cases, "event_at"), tables.rules
    )
    return first_alert_df.select("source_case_id", "first_alert_at").dropna()


def auto_close_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the run that each case's closure would be attributed to if it were auto-closed."""
    tables = AnalyticsTables.over(spark, data_dir)
    runs = tables.staged(RUNS, "workflow_name", "result_status", "case_id")
    return facts.auto_close_runs(runs, tables.rules)


def fact_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return incidents with closure mode, auto-close run and minutes to detect and to resolve."""
    return AnalyticsTables.over(spark, data_dir)["fact_incidents"]


def fact_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts with their system, case, review shift and calendar keys."""
    return AnalyticsTables.over(spark, data_dir)["fact_alerts"]


def fact_alerts_tenant_scoped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alert facts joined only to cases and systems in the same tenant."""
    return AnalyticsTables.over(spark, data_dir, Rules(tenant_scoped=True))[
        "fact_alerts"
    ]


def fact_automation_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return automation runs with runtime in seconds and incident closure attribution."""
    return AnalyticsTables.over(spark, data_dir)["fact_automation_runs"].drop(
        "runtime_interval"
    )


def fact_customer_systems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return systems with a flag for whether each is still monitored."""
    return AnalyticsTables.over(spark, data_dir)["fact_customer_systems"]


def incident_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate incident measures for months with data; never-opened cases get a null month."""
    return kpis.monthly_incident_measures(
        AnalyticsTables.over(spark, data_dir).incident_facts(detection=True)
    )


def alert_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate alert measures for months with data; undated alerts get a null month."""
    return kpis.alert_monthly(
        AnalyticsTables.over(spark, data_dir).countable_alerts(*ALERT_KPI_COLUMNS)
    )


def kpi_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all KPIs per tenant and month, with each ratio's numerator and denominator."""
    return AnalyticsTables.over(spark, data_dir)["kpi_monthly"]


def systems_under_monitoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count monitored systems per tenant at each month end."""
    return AnalyticsTables.over(spark, data_dir).monthly(kpis.SYSTEMS_MEASURE)


def alert_volume_by_source_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count alerts per month, tenant and product."""
    return AnalyticsTables.over(spark, data_dir)["alert_volume_by_source_monthly"]


def alert_reviews_by_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reviewed alerts per date, shift, tenant and analyst."""
    return AnalyticsTables.over(spark, data_dir)["alert_reviews_by_shift"]
