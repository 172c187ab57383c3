"""Analytical queries on incident handling."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from watchfloor.feeds import ALERTS, CASES, RUNS, SYSTEMS
from watchfloor.operators import incidents, recurrence
from watchfloor.plans.analytics import AnalyticsTables
from watchfloor.sources import readers

TARGET_HOURS = {"critical": 4, "high": 12, "medium": 48, "low": 120}


def case_history_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per audit trail entry, numbered chronologically within each case."""
    return incidents.case_history_entries(
        AnalyticsTables.over(spark, data_dir).staged(CASES, "history")
    )


def case_rework(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hand-offs, reopenings and minutes spent open for each case."""
    return incidents.case_rework(
        AnalyticsTables.over(spark, data_dir).staged(CASES, "history")
    )


def response_time_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact percentiles of minutes to detect and to resolve, per tenant and month."""
    incident_facts = AnalyticsTables.over(spark, data_dir).incident_facts(
        detection=True
    )
    return incidents.response_time_percentiles(incident_facts)


def resolution_target_attainment(
    spark: SparkSession,
    data_dir: str,
    target_hours: Mapping[str, int] = TARGET_HOURS,
    as_of: datetime = datetime(2025, 1, 1, tzinfo=UTC),
) -> DataFrame:
    """Count the incidents resolved within the SLA target for their severity."""
    cases = AnalyticsTables.over(spark, data_dir).staged(
        CASES, "severity", "opened_at", "closed_at"
    )
    return incidents.resolution_target_attainment(cases, target_hours, as_of)


def agreed_target_attainment(
    spark: SparkSession,
    data_dir: str,
    targets_dir: str | None = None,
    as_of: datetime = datetime(2025, 1, 1, tzinfo=UTC),
) -> DataFrame:
    """Count the incidents resolved within their tenant's SLA target in effect at the time."""
    cases = AnalyticsTables.over(spark, data_dir).staged(
        CASES, "severity", "opened_at", "closed_at"
    )
    targets = readers.read_resolution_targets(spark, targets_dir or data_dir)
    return incidents.agreed_target_attainment(cases, targets, as_of)


def incident_recurrence(
    spark: SparkSession, data_dir: str, within_days: int = 30
) -> DataFrame:
    """Check whether each closed incident's source detection fired again on the same host."""
    tables = AnalyticsTables.over(spark, data_dir)
    alerts = tables.staged(ALERTS, *recurrence.ALERT_COLUMNS)
    return recurrence.incident_recurrence(
        tables["stg_cases"], alerts, within_days, tables.rules
    )


def open_incident_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count opened, closed and still-open incidents per tenant and day."""
    cases = AnalyticsTables.over(spark, data_dir).staged(
        CASES, "opened_at", "closed_at"
    )
    return incidents.open_incident_backlog(cases)


def incident_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each incident to its source alert, affected systems and automation runs."""
    tables = AnalyticsTables.over(spark, data_dir)
    cases = tables.staged(CASES, "source_alert_ref")
    return incidents.incident_lineage(
        *tables.with_cited_alerts(cases, "source_product", "hostname"),
        tables["stg_runs"],
        tables.staged(SYSTEMS, "hostname"),
    )


def related_incident_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group incidents connected by shared alerts, either directly or through runs."""
    tables = AnalyticsTables.over(spark, data_dir)
    return incidents.related_incident_groups(
        tables["stg_case_alert_links"],
        tables.staged(RUNS, "alert_id", "case_id"),
        tables[CASES.name],
        tables[ALERTS.name],
    )


def workflow_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute success rate, runtime and incidents closed per workflow, tenant and month."""
    return incidents.workflow_reliability(
        AnalyticsTables.over(spark, data_dir)["fact_automation_runs"]
    )
