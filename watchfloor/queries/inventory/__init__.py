"""Analytical queries on the system inventory and its monitoring coverage."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from watchfloor.feeds import ALERTS, SYSTEMS
from watchfloor.operators import inventory
from watchfloor.plans.analytics import AnalyticsTables


def hostname_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate hostnames in the inventory and measure how much they inflate alert counts."""
    tables = AnalyticsTables.over(spark, data_dir)
    return inventory.hostname_conflicts(
        tables["stg_systems"], tables.staged(ALERTS, "hostname")
    )


def hostname_near_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find alerting hosts that appear in the inventory only under a different spelling."""
    tables = AnalyticsTables.over(spark, data_dir)
    systems, alerts = (tables.staged(feed, "hostname") for feed in (SYSTEMS, ALERTS))
    return inventory.find_hostname_mismatches(systems, alerts)


def alerts_outside_monitoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find alerts on hosts not covered by the tenant's inventory at event time."""
    tables = AnalyticsTables.over(spark, data_dir)
    alerts = tables.staged(ALERTS, "hostname", "event_at")
    return inventory.find_unmonitored_alerts(alerts, tables["stg_systems"])


def silent_systems(
    spark: SparkSession,
    data_dir: str,
    start: datetime = datetime(2024, 12, 2, tzinfo=UTC),
    end: datetime = datetime(2025, 1, 1, tzinfo=UTC),
) -> DataFrame:
    """Find systems monitored for the whole period with no alerts (possible sensor failures)."""
    tables = AnalyticsTables.over(spark, data_dir)
    alerts = tables.staged(ALERTS, "hostname", "event_at")
    return inventory.find_silent_systems(tables["stg_systems"], alerts, start, end)


def monitoring_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the gaps between each host's monitoring intervals."""
    return inventory.find_monitoring_gaps(
        AnalyticsTables.over(spark, data_dir)["stg_systems"]
    )
