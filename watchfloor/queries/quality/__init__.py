"""Data quality checks, reconciliations and raw payload inspection."""

from __future__ import annotations

import logging
from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from watchfloor.feeds import ALERTS, CASES, RUNS, SYSTEMS, Feed
from watchfloor.operators import extraction, kpis, profiling, quality, records
from watchfloor.plans.analytics import (
    ALERT_KPI_COLUMNS,
    ALERT_REVIEW_COLUMNS,
    AnalyticsTables,
)
from watchfloor.sources import scratch

log = logging.getLogger(__name__)

EXTRACTED_PATHS = {
    ALERTS: ("count", "handled", "threatDetails", "threatInfo.threatName"),
    CASES: ("case_description", "owner.user_login", "modification_history"),
    RUNS: ("execution_argument", "priority"),
    SYSTEMS: ("monitoring_state", "retired_at"),
}


def check_system_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all alert facts and those whose host is missing from the inventory."""
    return quality.check_system_resolution(
        AnalyticsTables.over(spark, data_dir).countable_alerts()
    )


def check_mttd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the incidents that have a time to detect and report its range."""
    return quality.check_mttd(
        AnalyticsTables.over(spark, data_dir).incident_facts(detection=True)
    )


def check_case_chronology(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check for closed cases whose occurred, opened and closed timestamps are out of order."""
    return quality.check_case_chronology(
        AnalyticsTables.over(spark, data_dir)["stg_cases"]
    )


def check_case_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check for cases whose state is inconsistent with their audit trail."""
    cases = AnalyticsTables.over(spark, data_dir).staged(
        CASES, "status", "opened_at", "closed_at"
    )
    return quality.check_case_state(cases)


def check_review_chronology(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check for alerts whose review time precedes their event time."""
    columns = ("source_product", "event_at", "reviewed_at")
    return quality.check_review_chronology(
        AnalyticsTables.over(spark, data_dir).staged(ALERTS, *columns)
    )


def check_review_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check for alert facts with a review time but no analyst, or vice versa."""
    alerts = AnalyticsTables.over(spark, data_dir).alert_facts(*ALERT_REVIEW_COLUMNS)
    return quality.check_review_completeness(alerts)


def check_auto_close_linkage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check for incidents closed by automation with no matching successful auto-close run."""
    incidents = AnalyticsTables.over(spark, data_dir).incident_facts(closing_run=True)
    return quality.check_auto_close_linkage(incidents)


def check_system_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check for systems with an invalid monitoring interval."""
    return quality.check_system_intervals(
        AnalyticsTables.over(spark, data_dir)["fact_customer_systems"]
    )


def duplicate_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate alerts stored under different IDs."""
    return quality.duplicate_alerts(AnalyticsTables.over(spark, data_dir)[ALERTS.name])


def dangling_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find IDs referenced by cases and runs that don't exist or belong to another tenant."""
    tables = AnalyticsTables.over(spark, data_dir)
    return quality.dangling_references(
        tables.staged(CASES, "source_alert_ref"),
        tables.staged(RUNS, "alert_id", "case_id"),
        tables[ALERTS.name],
        tables[CASES.name],
    )


def _report_comparison(label: str, comparison_df: DataFrame) -> DataFrame:
    comparison_df, metrics = scratch.measure(
        comparison_df, rows=F.count("*"), mismatched=F.count_if("mismatched")
    )
    level = logging.WARNING if metrics["mismatched"] else logging.INFO
    log.log(
        level,
        "%s: %d of %d rows mismatched",
        label,
        metrics["mismatched"],
        metrics["rows"],
    )
    return comparison_df


def reconcile_alert_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile KPI alert volume with the per-product rollup and log the mismatch count."""
    tables = AnalyticsTables.over(spark, data_dir).counted_once(*ALERT_KPI_COLUMNS)
    kpi = tables.monthly("total_alert_volume")
    volume = tables["alert_volume_by_source_monthly"]
    return _report_comparison(
        "Alert volume", quality.reconcile_alert_volume(kpi, volume)
    )


def reconcile_shift_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the shift rollup with a recount of the alert facts and log the mismatch count."""
    tables = AnalyticsTables.over(spark, data_dir).counted_once(*ALERT_REVIEW_COLUMNS)
    reviews = tables["alert_reviews_by_shift"]
    alerts = tables["fact_alerts"]
    return _report_comparison(
        "Shift reviews", quality.reconcile_shift_reviews(reviews, alerts)
    )


def reconcile_systems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the monitored systems KPI with a recount and log the mismatch count."""
    tables = AnalyticsTables.over(spark, data_dir)
    kpi = tables.monthly(kpis.SYSTEMS_MEASURE)
    systems = tables["fact_customer_systems"]
    return _report_comparison(
        "Monitored systems", quality.reconcile_systems(kpi, systems)
    )


def reconcile_kpis_to_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the differences between raw record counts and KPI totals per tenant."""
    tables = AnalyticsTables.over(spark, data_dir).counted_once(*ALERT_KPI_COLUMNS)
    return quality.reconcile_kpis_to_raw(
        tables.monthly("total_alert_volume", "incidents_per_month"),
        tables["fact_alerts"],
        tables.staged(CASES, "opened_at"),
        tables[ALERTS.name],
        tables[CASES.name],
    )


def ingest_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and extraction time of each raw table."""
    return records.ingest_summary(AnalyticsTables.over(spark, data_dir).raw())


def payload_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile payload fields and their JSON types per feed and product."""
    raw_df = records.union_raw_tables(AnalyticsTables.over(spark, data_dir).raw())
    return profiling.profile_payload_fields(raw_df)


def extract_payload_values(
    spark: SparkSession,
    data_dir: str,
    paths: Mapping[Feed, Sequence[str]] = EXTRACTED_PATHS,
) -> DataFrame:
    """Extract payload values and their JSON types by path, including fields that aren't staged."""
    return extraction.extract_payload_values(
        AnalyticsTables.over(spark, data_dir).raw(), paths
    )


def lookup_payloads(
    spark: SparkSession,
    data_dir: str,
    case_ids: Collection[str] = ("CS-4", "CS-41"),
    alert_ids: Collection[str] = ("AL-0", "AL-1", "AL-17", "AL-230"),
) -> DataFrame:
    """Look up raw cases and alerts by ID and return them with their stored payloads."""
    raw_tables = AnalyticsTables.over(spark, data_dir).raw()
    return records.lookup_payloads(raw_tables, {CASES: case_ids, ALERTS: alert_ids})
