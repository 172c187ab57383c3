"""Analytical queries on detections and the hosts that trigger them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from watchfloor.feeds import ALERTS, CASES
from watchfloor.operators import (
    corroboration,
    detections,
    itemsets,
    sketches,
    suppression,
)
from watchfloor.operators.detections import DETECTION_KEY
from watchfloor.plans.analytics import ALERT_REVIEW_COLUMNS, AnalyticsTables
from watchfloor.sources import scratch


def _alerts(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return AnalyticsTables.over(spark, data_dir).staged(ALERTS, *columns)


def alert_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reviewed, escalated, confirmed and auto-closed alerts.

    Counts are per tenant and product, with totals.
    """
    tables = AnalyticsTables.over(spark, data_dir)
    alerts = tables.staged(ALERTS, "source_product", "reviewed_at")
    return detections.alert_funnel(alerts, tables["stg_cases"], tables.rules)


def noisy_detections(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """Return each tenant's top detections by false positive count."""
    return detections.noisy_detections(
        _alerts(spark, data_dir, *DETECTION_KEY, "resolution"), top
    )


def backtest_alert_suppression(
    spark: SparkSession,
    data_dir: str,
    policy: suppression.SuppressionPolicy = suppression.SuppressionPolicy(),
) -> DataFrame:
    """Backtest the savings and misses of suppressing noisy detections.

    Results are per tenant, product and month.
    """
    tables = AnalyticsTables.over(spark, data_dir)
    alerts = tables.staged(
        ALERTS, *DETECTION_KEY, "event_at", "resolution", "reviewed_at"
    )
    cases = tables.staged(CASES, "source_alert_ref")
    return suppression.backtest(alerts, cases, policy, tables.rules)


def alert_bursts(
    spark: SparkSession, data_dir: str, max_gap_minutes: int = 30
) -> DataFrame:
    """Sessionize repeated alerts into bursts per detection and host."""
    alerts = _alerts(
        spark, data_dir, *DETECTION_KEY, "hostname", "event_at", "resolution"
    )
    return detections.alert_bursts(alerts, max_gap_minutes)


def corroborated_alerts(
    spark: SparkSession, data_dir: str, within_minutes: int = 15
) -> DataFrame:
    """Find alerts corroborated by another product on the same host within ``within_minutes``."""
    alerts = _alerts(spark, data_dir, "source_product", "hostname", "event_at")
    return corroboration.find_corroborated_alerts(alerts, within_minutes)


def alert_volume_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days when a tenant's alert volume spikes above its trailing four-week baseline."""
    return detections.alert_volume_spikes(_alerts(spark, data_dir, "event_at"))


def host_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group hostnames that belong to the same machine, based on shared agent IDs."""
    alerts = _alerts(spark, data_dir, "source_product", "hostname", "agent_id")
    return detections.host_identity_groups(alerts)


def frequent_detection_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of two to four detections that fire on the same host and day."""
    alerts = _alerts(spark, data_dir, *DETECTION_KEY, "hostname", "event_at")
    return itemsets.frequent_detection_sets(alerts)


def approx_alerting_hosts(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Save host sketches per tenant and month, then estimate monthly and quarterly host counts."""
    host_sketches = sketches.host_summaries(
        _alerts(spark, data_dir, "hostname", "event_at")
    )
    return sketches.approx_alerting_hosts(
        scratch.save(host_sketches, "host_summaries", root)
    )


def approx_review_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of the alert-to-review delay in minutes, per product and shift."""
    alerts = AnalyticsTables.over(spark, data_dir).countable_alerts(
        "event_at", *ALERT_REVIEW_COLUMNS
    )
    return sketches.approx_review_delay_percentiles(alerts)


def approx_noisiest_hosts(
    spark: SparkSession, data_dir: str, share: float = 0.002
) -> DataFrame:
    """Find the heavy-hitter hosts by share of all alerts, with approximate counts."""
    return sketches.approx_noisiest_hosts(_alerts(spark, data_dir, "hostname"), share)
