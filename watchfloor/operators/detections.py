"""Alert analytics for detections and hosts: noise, bursts, volume spikes and identity resolution.

Alerts can be heavily skewed toward a single gateway, so windows never run over a host's individual
alerts. They run over counts pre-aggregated by detection, time bucket or day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from watchfloor.feeds import FORTI_EDR
from watchfloor.functions import utc
from watchfloor.functions.labels import FALSE_POSITIVE, TRUE_POSITIVE
from watchfloor.operators import components, facts
from watchfloor.operators.inventory import HOST_KEY
from watchfloor.rules import DEFAULT_RULES, Rules
from watchfloor.sources import scratch

DETECTION_KEY = ("source_product", "detection_name")


def alert_funnel(
    alerts: DataFrame, cases: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count the alerts that were reviewed, escalated, confirmed and closed by automation.

    The result is a cube over tenant and product, including subtotals and a grand total. Cases are
    aggregated per alert first, so an alert is counted once even if several cases reference it.
    """
    keys = rules.match_on("source_alert_id")
    outcomes = (
        cases.withColumnRenamed("source_alert_ref", "source_alert_id")
        .groupBy(*keys)
        .agg(
            F.bool_or(F.col("opened_at").isNotNull()).alias("any_opened"),
            F.bool_or(F.col("case_outcome") == TRUE_POSITIVE).alias("any_confirmed"),
            F.bool_or(facts.closure_mode(rules) == "automation").alias("any_automated"),
        )
    )
    inherits_review = (F.col("source_product") == FORTI_EDR) & F.col("any_opened")
    stages = {
        "alerts": F.lit(True),
        "reviewed": F.col("reviewed_at").isNotNull() | inherits_review,
        "escalated": F.col("any_opened").isNotNull(),
        "confirmed": F.col("any_confirmed"),
        "auto_closed": F.col("any_automated"),
    }
    levels = F.lit(["tenant_product", "tenant", "product", "total"])
    return (
        alerts.join(outcomes, keys, "left")
        .groupBy("tenant_id", "source_product")
        .agg(
            *(F.count_if(condition).alias(stage) for stage, condition in stages.items())
        )
        .cube("tenant_id", "source_product")
        .agg(
            F.get(levels, F.grouping_id().cast("int")).alias("level"),
            *(F.sum(stage).alias(stage) for stage in stages),
        )
        .select("level", "tenant_id", "source_product", *stages)
    )


def noisy_detections(alerts: DataFrame, top: int = 10) -> DataFrame:
    """Return each tenant's ``top`` detections by false positive count, as tuning candidates."""
    resolution = F.col("resolution")
    false_positives = F.count_if(resolution == FALSE_POSITIVE)
    resolved = F.count_if(resolution.isin(TRUE_POSITIVE, FALSE_POSITIVE))
    rank_window = Window.partitionBy("tenant_id").orderBy(
        F.desc("false_positives"), *DETECTION_KEY
    )
    metrics = {
        "alert_count": F.count("*"),
        "false_positives": false_positives,
        "false_positive_rate": F.try_divide(false_positives, resolved),
    }
    return (
        alerts.groupBy("tenant_id", *DETECTION_KEY)
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
        .filter(F.col("detection_name").isNotNull() & (F.col("false_positives") > 0))
        .withColumn("position", F.row_number().over(rank_window))
        .filter(F.col("position") <= top)
        .select("tenant_id", F.col("position").cast("long"), *DETECTION_KEY, *metrics)
    )


def alert_bursts(alerts: DataFrame, max_gap_minutes: int = 30) -> DataFrame:
    """Sessionize alerts into bursts per host and detection, splitting on gaps over the maximum.

    Alerts in the same ``max_gap_minutes`` time bucket always belong to one burst, so they are
    pre-aggregated per bucket before the shuffle and only the buckets are sorted.
    """
    session_keys = (*HOST_KEY, *DETECTION_KEY)
    buckets = (
        alerts.dropna(subset=["hostname", "detection_name", "event_at"])
        .groupBy(
            *session_keys, utc.slot_of("event_at", max_gap_minutes * 60).alias("slot")
        )
        .agg(
            F.min("event_at").alias("first"),
            F.max("event_at").alias("last"),
            F.count("*").alias("alerts"),
            F.count_if(F.col("resolution") == TRUE_POSITIVE).alias("true_positives"),
        )
    )
    bucket_window = Window.partitionBy(*session_keys).orderBy("slot")
    gap_micros = utc.micros_between(F.lag("last").over(bucket_window), "first")
    return (
        buckets.withColumn(
            "breaks", gap_micros > max_gap_minutes * utc.MICROS_PER_MINUTE
        )
        .withColumn("burst", F.count_if("breaks").over(bucket_window))
        .groupBy(*session_keys, "burst")
        .agg(
            F.min("first").alias("first_event_at"),
            F.max("last").alias("last_event_at"),
            F.sum("alerts").alias("alert_count"),
            F.sum("true_positives").alias("true_positive_alerts"),
        )
        .drop("burst")
    )


def daily_alert_volume(alerts: DataFrame) -> DataFrame:
    """Count alerts per tenant and UTC date, omitting dates with no alerts."""
    return (
        alerts.groupBy("tenant_id", utc.to_utc_date("event_at").alias("event_date"))
        .agg(F.count("event_at").alias("alert_count"))
        .filter(F.col("alert_count") > 0)
    )


def alert_volume_spikes(
    alerts: DataFrame, baseline_days: int = 28, deviations: int = 3, min_alerts: int = 5
) -> DataFrame:
    """Return the days on which the z-score of a tenant's alert count exceeds ``deviations``.

    Days with no alerts count as 0 in the rolling baseline, and days without a full baseline window
    are skipped. The comparison uses integer arithmetic so that rounding can't affect the result.
    """
    day = F.unix_date("event_date")
    daily, stats = scratch.measure(daily_alert_volume(alerts), first_day=F.min(day))
    count = F.col("alert_count").cast("decimal(15,0)")
    baseline_window = (
        Window.partitionBy("tenant_id").orderBy(day).rangeBetween(-baseline_days, -1)
    )
    with_baseline = daily.withColumns(
        {
            "total": F.coalesce(F.sum(count).over(baseline_window), F.lit(0)),
            "squares": F.coalesce(F.sum(count * count).over(baseline_window), F.lit(0)),
        }
    )
    total = F.col("total")
    scaled_deviation = count * baseline_days - total
    scaled_variance = F.col("squares") * baseline_days - total * total
    return with_baseline.filter(
        (day - F.lit(stats["first_day"]) >= baseline_days)
        & (count >= min_alerts)
        & (scaled_deviation > 0)
        & (scaled_deviation * scaled_deviation > scaled_variance * deviations**2)
    ).select(
        *daily.columns,
        (total.cast("double") / baseline_days).alias("baseline_mean"),
        (F.sqrt(scaled_variance) / baseline_days).alias("baseline_stddev"),
    )


def host_identity_groups(alerts: DataFrame) -> DataFrame:
    """Group each tenant's hostnames into machines, linking those reported by the same agent.

    The machine name is the smallest hostname in its group.
    """
    # Length-prefix the tenant id so the composite key is unambiguous and preserves hostname order.
    tenant_prefix = F.concat_ws(":", F.length("tenant_id"), "tenant_id")
    agent_key = F.to_json(F.array("tenant_id", "source_product", "agent_id"))
    host_agents = scratch.spool(
        alerts.select(*HOST_KEY, "source_product", "agent_id").distinct()
    )
    host_agents = host_agents.filter(F.col("hostname").isNotNull()).withColumns(
        {
            "name": F.concat(tenant_prefix, "hostname"),
            "agent": F.when(F.col("agent_id") != "", agent_key),
        }
    )
    machines = components.group_by_shared_links(
        host_agents, member="name", link="agent"
    )
    machine_name = F.substr("group_id", F.length(tenant_prefix) + 1)
    return (
        host_agents.select(*HOST_KEY, "name")
        .distinct()
        .join(machines, "name", "left")
        .select(
            *HOST_KEY,
            F.coalesce(machine_name, "hostname").alias("machine_name"),
            F.coalesce("group_size", F.lit(1)).alias("name_count"),
        )
    )
