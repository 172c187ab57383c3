"""Incident handling analytics: audit trails, response times, backlog, lineage and automation."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchfloor.functions import audit_trail, utc
from watchfloor.functions.audit_trail import CASE_CLOSED, CASE_OPENED
from watchfloor.functions.labels import map_lookup
from watchfloor.operators import components, joins, series, timelines
from watchfloor.operators.percentiles import exact_percentiles
from watchfloor.sources import scratch


def case_history_entries(cases: DataFrame) -> DataFrame:
    """Explode ``history`` into one row per entry; a case with none gets one row of null fields."""
    entries = cases.select("source_case_id", "tenant_id", F.posexplode_outer("history"))
    return entries.select(
        "source_case_id",
        "tenant_id",
        (F.col("pos") + 1).cast("long").alias("entry_number"),
        F.col("col.at").alias("entry_at"),
        F.col("col.user").alias("user_name"),
        "col.action",
    )


def case_rework(cases: DataFrame) -> DataFrame:
    """Compute each case's handoffs, reopenings and minutes spent open from its ``history``."""
    history = F.coalesce("history", F.array().cast(cases.schema["history"].dataType))
    transitions = audit_trail.steps(
        audit_trail.filter_by_action(history, CASE_OPENED, CASE_CLOSED)
    )

    def filter_transitions(from_action: str, to_action: str) -> Column:
        return F.filter(
            transitions,
            lambda step: (step["before"]["action"] == from_action)
            & (step["after"]["action"] == to_action),
        )

    handoffs = F.filter(
        audit_trail.steps(F.array_compact(history["user"])),
        lambda step: step["before"] != step["after"],
    )
    open_micros = F.aggregate(
        filter_transitions(CASE_OPENED, CASE_CLOSED),
        F.lit(0).cast("long"),
        lambda acc, step: acc
        + utc.micros_between(step["before"]["at"], step["after"]["at"]),
    )
    return cases.select(
        "source_case_id",
        "tenant_id",
        F.array_size(history).cast("long").alias("entry_count"),
        F.array_size(handoffs).cast("long").alias("handoffs"),
        F.array_size(filter_transitions(CASE_CLOSED, CASE_OPENED))
        .cast("long")
        .alias("reopenings"),
        (open_micros / utc.MICROS_PER_MINUTE).alias("open_minutes"),
    )


def response_time_percentiles(incidents: DataFrame) -> DataFrame:
    """Compute exact percentiles of minutes to detect and resolve, per tenant and month opened."""
    keys = ["metric_month", "tenant_id", "metric"]
    percentiles = {"p50_minutes": 50, "p90_minutes": 90, "p95_minutes": 95}
    durations = (
        incidents.filter(F.col("opened_at").isNotNull())
        .select(
            utc.month_of("opened_at").alias("metric_month"),
            "tenant_id",
            utc.micros_between("occurred_at", "first_alert_at").alias("mttd"),
            utc.micros_between("opened_at", "closed_at").alias("mttr"),
        )
        .unpivot(keys[:2], ["mttd", "mttr"], "metric", "micros")
    )
    return exact_percentiles(durations, keys, "micros", percentiles).select(
        *keys,
        F.col("count").alias("incident_count"),
        *((F.col(name) / utc.MICROS_PER_MINUTE).alias(name) for name in percentiles),
    )


def resolution_target_attainment(
    cases: DataFrame, target_hours: Mapping[str, int], as_of: datetime
) -> DataFrame:
    """Count incidents that met or missed their resolution target, per month, tenant and severity.

    Unlike mean time to resolve, this accounts for open incidents. An incident still open at
    ``as_of`` counts as missed if its deadline has passed, and as pending otherwise.
    """
    return _compute_attainment(cases, map_lookup("severity", target_hours) * 60, as_of)


def agreed_target_attainment(
    cases: DataFrame, targets: DataFrame, as_of: datetime
) -> DataFrame:
    """Like ``resolution_target_attainment``, using the tenant's target in effect at ``opened_at``.

    Among targets with the same ``valid_from``, the greatest id supersedes the others. Incidents
    opened before the first target for their tenant and severity are excluded.
    """
    keys = ["tenant_id", "severity"]
    effective_targets = targets.groupBy(
        "tenant_id",
        F.lower("severity").alias("severity"),
        F.col("valid_from").alias("since"),
    ).agg(F.max_by("target_minutes", "target_id").alias("target_minutes"))
    periods = timelines.to_periods(effective_targets, keys, "since", "until")
    with_targets = timelines.join_period(cases, periods, keys, "opened_at")
    return _compute_attainment(with_targets, F.col("target_minutes"), as_of)


def _compute_attainment(
    cases: DataFrame, target_minutes: Column, as_of: datetime
) -> DataFrame:
    opened_at = F.col("opened_at")
    closed_at = F.col("closed_at")
    cutoff = utc.instant(as_of)
    resolved_at = F.when(closed_at.between(opened_at, cutoff), closed_at)
    is_overdue = (
        utc.minutes_between(opened_at, F.coalesce(resolved_at, cutoff)) > target_minutes
    )
    met = F.count_if(~is_overdue & resolved_at.isNotNull())
    missed = F.count_if(is_overdue)
    return (
        cases.filter((opened_at <= cutoff) & target_minutes.isNotNull())
        .groupBy(utc.month_of(opened_at).alias("metric_month"), "tenant_id", "severity")
        .agg(
            met.alias("met"),
            missed.alias("missed"),
            F.count_if(~is_overdue & resolved_at.isNull()).alias("pending"),
            F.try_divide(met, met + missed).alias("attainment"),
        )
    )


def open_incident_backlog(cases: DataFrame) -> DataFrame:
    """Count the incidents opened, closed and still open per tenant and day.

    A closure that precedes the latest opening is ignored, because the case was reopened.
    """

    def build_event(timestamp: Column, opened_flag: int) -> Column:
        day = utc.to_utc_date(timestamp).alias("backlog_date")
        return F.struct(
            day,
            F.lit(opened_flag).alias("opened"),
            F.lit(1 - opened_flag).alias("closed"),
        )

    opened_at = F.col("opened_at")
    closed_at = F.col("closed_at")
    events = F.array(
        build_event(opened_at, 1),
        build_event(F.when(closed_at >= opened_at, closed_at), 0),
    )
    daily = (
        cases.select("tenant_id", F.inline(events))
        .filter(F.col("backlog_date").isNotNull())
        .groupBy("tenant_id", "backlog_date")
        .agg(F.sum("opened").alias("opened"), F.sum("closed").alias("closed"))
    )
    open_count = series.running_total(F.col("opened") - F.col("closed"), "backlog_date")
    gap_filled = series.fill_calendar(daily, "backlog_date", "day")
    return gap_filled.select(*daily.columns, open_count.alias("open_at_day_end"))


def _with_run_stats(case_alerts: DataFrame, runs: DataFrame) -> DataFrame:
    """Add the counts and earliest start time of runs that reference each row's case or alert.

    Runs are pre-aggregated per case and per alert, and those that reference both are subtracted to
    avoid double counting. This prevents a many-to-many join when an alert has many cases and runs.
    """
    case_key = "source_case_id"
    alert_key = "source_alert_id"
    run_stats = scratch.checkpoint(
        runs.groupBy(
            F.col("case_id").alias(case_key), F.col("alert_id").alias(alert_key)
        ).agg(
            F.count("*").alias("runs"),
            F.count_if(F.col("result_status") == "failure").alias("failed"),
            F.min("started_at").alias("first"),
        )
    )
    totals = F.struct(
        F.sum("runs").alias("runs"),
        F.sum("failed").alias("failed"),
        F.min("first").alias("first"),
    )

    def aggregate_stats(name: str, *keys: str) -> DataFrame:
        return run_stats.groupBy(*keys).agg(totals.alias(name))

    def get_count(stats_column: str, metric: str) -> Column:
        return F.coalesce(F.col(stats_column)[metric], F.lit(0))

    def count_case_or_alert(metric: str) -> Column:
        return (
            get_count("on_case", metric)
            + get_count("on_alert", metric)
            - get_count("on_both", metric)
        )

    return (
        joins.join_aggregate(
            case_alerts, aggregate_stats("on_alert", alert_key), [alert_key]
        )
        .join(
            aggregate_stats("on_both", case_key, alert_key),
            [case_key, alert_key],
            "left",
        )
        .join(aggregate_stats("on_case", case_key), case_key, "left")
        .select(
            *case_alerts.columns,
            count_case_or_alert("runs").alias("run_count"),
            count_case_or_alert("failed").alias("failed_run_count"),
            F.least("on_case.first", "on_alert.first").alias("first_run_at"),
        )
    )


def incident_lineage(
    cases: DataFrame, alerts: DataFrame, runs: DataFrame, systems: DataFrame
) -> DataFrame:
    """Return each case with its alert, the systems on that alert's host and related run stats."""
    alert_columns = ("source_alert_id", "source_product", "hostname")
    join_condition = F.col("source_alert_ref") == F.col("source_alert_id")
    joined = cases.join(
        joins.disable_broadcast(alerts.select(*alert_columns)), join_condition, "left"
    )
    case_alerts = scratch.spool(
        joined.select("source_case_id", "tenant_id", *alert_columns)
    )
    # Collect system ids only for referenced hosts, and join them last to avoid shuffling a copy
    # of the array for every case.
    host_systems = (
        scratch.spool(
            joins.filter_by_keys(
                systems.select("hostname", "system_id"), case_alerts, ["hostname"]
            )
        )
        .groupBy("hostname")
        .agg(F.sort_array(F.collect_list("system_id")).alias("system_ids"))
    )
    return joins.join_aggregate(
        _with_run_stats(case_alerts, runs), host_systems, ["hostname"]
    ).select(
        *case_alerts.columns,
        F.coalesce("system_ids", F.array().cast("array<string>")).alias("system_ids"),
        "run_count",
        "failed_run_count",
        "first_run_at",
    )


def related_incident_groups(
    links: DataFrame, runs: DataFrame, raw_cases: DataFrame, raw_alerts: DataFrame
) -> DataFrame:
    """Group cases into connected components through shared alerts.

    A case is linked to the alert it references and to any alert that appears with it on a run,
    provided both records exist. The group id is the smallest case id in the component.
    """
    case_ids = raw_cases.select("source_case_id")
    run_links = runs.select(
        F.col("case_id").alias("source_case_id"),
        F.col("alert_id").alias("source_alert_id"),
    ).join(case_ids, "source_case_id", "left_semi")
    alert_ids = joins.disable_broadcast(raw_alerts.select("source_alert_id"))
    edges = links.unionByName(run_links).join(alert_ids, "source_alert_id", "left_semi")
    groups = components.group_by_shared_links(
        edges, member="source_case_id", link="source_alert_id"
    )
    return case_ids.join(groups, "source_case_id", "left").select(
        "source_case_id",
        F.coalesce("group_id", "source_case_id").alias("group_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
    )


def workflow_reliability(runs: DataFrame) -> DataFrame:
    """Summarize success rate, runtime and auto-closed incidents per workflow, tenant and month.

    Negative runtimes come from runs that never reported an end time, and are excluded from the
    runtime statistics.
    """
    runtime = F.when(F.col("runtime_seconds") >= 0, F.col("runtime_seconds"))
    month = utc.month_of("started_at").alias("metric_month")
    return runs.groupBy("tenant_id", "workflow_name", month).agg(
        F.count("*").alias("run_count"),
        (F.count_if(F.col("result_status") == "success") / F.count("*")).alias(
            "success_rate"
        ),
        F.count_if("auto_closed_incident").alias("auto_closed_incidents"),
        F.avg(runtime).alias("mean_runtime_seconds"),
        F.max(runtime).alias("max_runtime_seconds"),
    )
