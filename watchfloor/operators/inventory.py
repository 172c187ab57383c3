"""Consistency checks on the inventory of monitored systems, internally and against alerts."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchfloor.functions import utc
from watchfloor.operators import joins, timelines

HOST_KEY = ("tenant_id", "hostname")

# Sentinel for unbounded intervals, in epoch microseconds. It is later than any real date.
_MAX_TIMESTAMP = 2**62


def _reach() -> Column:
    """Return a system's inclusive coverage end in microseconds, or null for an invalid interval."""
    end = F.coalesce(F.unix_micros("monitored_to"), F.lit(_MAX_TIMESTAMP))
    return F.when(F.unix_micros("monitored_from") <= end, end)


def hostname_conflicts(systems: DataFrame, alerts: DataFrame) -> DataFrame:
    """Return duplicate inventory hostnames and the number of extra alert facts they cause."""
    system_hosts = systems.select(
        "hostname", "tenant_id", F.lit(True).alias("is_system")
    )
    alert_hosts = alerts.select("hostname", F.lit(False).alias("is_system"))
    return (
        system_hosts.unionByName(alert_hosts, allowMissingColumns=True)
        .groupBy("hostname")
        .agg(
            F.count_if("is_system").alias("system_count"),
            F.count_distinct("tenant_id").alias("tenant_count"),
            F.count_if(~F.col("is_system")).alias("alert_count"),
        )
        .filter(F.col("hostname").isNotNull() & (F.col("system_count") > 1))
        .withColumn("surplus_rows", F.col("alert_count") * (F.col("system_count") - 1))
    )


def find_hostname_mismatches(systems: DataFrame, alerts: DataFrame) -> DataFrame:
    """Find alert hostnames that match their tenant's inventory only after normalization.

    Normalization ignores case, padding and domain. Facts join on the exact hostname, so these
    alerts have no system until the spellings agree. If several inventory hostnames match, the
    first in sort order is suggested.
    """
    short_name = F.lower(F.substring_index(F.trim("hostname"), ".", 1)).alias(
        "short_name"
    )
    # Exclude IP addresses, whose first octet is not a meaningful short name.
    named_systems = systems.filter(F.col("hostname").rlike(r"[^\s\d.]"))
    inventory_names = named_systems.groupBy("tenant_id", short_name).agg(
        F.min("hostname").alias("listed_hostname")
    )
    all_hosts = alerts.select(*HOST_KEY, F.lit(False).alias("is_system")).unionByName(
        systems.select(*HOST_KEY, F.lit(True).alias("is_system"))
    )
    unmatched_hosts = (
        all_hosts.groupBy(*HOST_KEY)
        .agg(
            F.count("*").alias("alert_count"), F.bool_or("is_system").alias("is_listed")
        )
        .filter(~F.col("is_listed"))
        .select("*", short_name)
    )
    near_matches = joins.join_aggregate(
        unmatched_hosts, inventory_names, ["tenant_id", "short_name"], "inner"
    )
    return near_matches.select(*HOST_KEY, "listed_hostname", "alert_count")


def find_silent_systems(
    systems: DataFrame, alerts: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Find systems monitored from ``start`` to ``end`` whose host had no alerts in that period."""
    start_ts = utc.instant(start)
    end_ts = utc.instant(end)
    last_alerts = alerts.groupBy(*HOST_KEY).agg(
        F.max(F.when(F.col("event_at") < end_ts, F.col("event_at"))).alias(
            "last_alert_at"
        )
    )
    monitored_systems = systems.filter(
        (F.col("monitored_from") <= start_ts)
        & (F.coalesce("monitored_to", end_ts) >= end_ts)
    )
    last_alert_at = F.col("last_alert_at")
    return (
        joins.join_aggregate(monitored_systems, last_alerts, HOST_KEY)
        .filter(last_alert_at.isNull() | (last_alert_at < start_ts))
        .select("system_id", "tenant_id", "source_product", "hostname", last_alert_at)
    )


def find_monitoring_gaps(systems: DataFrame) -> DataFrame:
    """Find the gaps between the end of a host's monitoring coverage and its next enrolment."""
    enrolments = (
        systems.filter(F.col("hostname").isNotNull() & _reach().isNotNull())
        .groupBy(*HOST_KEY, "monitored_from")
        .agg(F.max(_reach()).alias("reach"))
    )
    periods = timelines.to_periods(
        enrolments, HOST_KEY, "monitored_from", "gap_to", {"covered_to": F.col("reach")}
    )
    gap_micros = F.unix_micros("gap_to") - F.col("covered_to")
    return periods.filter(F.unix_micros("gap_to") > F.col("covered_to")).select(
        *HOST_KEY,
        F.timestamp_micros("covered_to").alias("gap_from"),
        "gap_to",
        (gap_micros / utc.MICROS_PER_HOUR).alias("gap_hours"),
    )


def coverage_timeline(systems: DataFrame) -> DataFrame:
    """Split each host's full timeline into periods at every enrolment and just after retirement.

    Each period records whether the host was ``covered`` and its most recently retired system.
    """

    def build_event(
        timestamp: Column,
        coverage_end: Column | None = None,
        retired_id: Column | None = None,
    ) -> Column:
        fields = {
            "since": timestamp,
            "reach": F.lit(coverage_end),
            "retired": F.lit(retired_id),
        }
        return F.struct(*(column.alias(name) for name, column in fields.items()))

    system_events = F.array(
        build_event(F.timestamp_micros(F.lit(-_MAX_TIMESTAMP))),
        build_event(F.col("monitored_from"), coverage_end=_reach()),
        build_event(utc.add_micros("monitored_to", 1), retired_id=F.col("system_id")),
    )
    host_events = (
        systems.select(*HOST_KEY, F.inline(system_events))
        .dropna(subset=["hostname", "since"])
        .groupBy(*HOST_KEY, "since")
        .agg(F.max("reach").alias("reach"), F.min("retired").alias("retired"))
    )
    cumulative_columns = {
        "covered_to": F.col("reach"),
        "last": F.when(F.col("retired").isNotNull(), F.struct("since", "retired")),
    }
    return timelines.to_periods(
        host_events, HOST_KEY, "since", "until", cumulative_columns
    ).select(
        *HOST_KEY,
        "since",
        "until",
        (F.col("covered_to") >= F.unix_micros("since"))
        .eqNullSafe(True)
        .alias("covered"),
        F.col("last.retired").alias("last_system_id"),
    )


def find_unmonitored_alerts(alerts: DataFrame, systems: DataFrame) -> DataFrame:
    """Find alerts on hosts not covered by their tenant's inventory at event time, with a reason."""
    host_alerts = alerts.select("source_alert_id", *HOST_KEY, "event_at").dropna()
    reason = (
        F.when(F.col("covered").isNull(), "unknown_host")
        .when(F.col("last_system_id").isNotNull(), "retired")
        .otherwise("not_enrolled")
    )
    return (
        timelines.join_period(
            host_alerts, coverage_timeline(systems), HOST_KEY, "event_at"
        )
        .filter(~F.col("covered").eqNullSafe(True))
        .select(*host_alerts.columns, reason.alias("reason"), "last_system_id")
    )
