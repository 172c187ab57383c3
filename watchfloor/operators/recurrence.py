"""Incident recurrence: whether a closed incident's detection fired again on the same host.

Cases are never joined to all their repeat alerts. Alerts are numbered chronologically per
detection and host, so the repeat count for a period is the difference of two running totals, and
the first repeat is looked up by its sequence number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from watchfloor.functions import utc
from watchfloor.functions.labels import TRUE_POSITIVE
from watchfloor.operators import facts, joins, timelines
from watchfloor.operators.detections import DETECTION_KEY
from watchfloor.rules import DEFAULT_RULES, Rules
from watchfloor.sources import scratch

# Staged alert columns required by this module.
ALERT_COLUMNS = (*DETECTION_KEY, "hostname", "event_at", "resolution")

_SIGNAL_TIME_KEY = ["signal", "at"]


def _closed_cases_with_alert(
    cases: DataFrame, alerts: DataFrame, rules: Rules
) -> DataFrame:
    """Join each closed case to its ``origin`` alert and that alert's ``signal`` key."""
    closed = cases.filter(
        (F.col("status") == "closed") & F.col("closed_at").isNotNull()
    )
    join_keys = rules.match_on("source_alert_ref")
    origin_alerts = alerts.withColumn("source_alert_ref", F.col("alert_id")).select(
        *join_keys, "signal", F.struct("alert_id", "at", "is_true").alias("origin")
    )
    mode = facts.closure_mode(rules).alias("closure_mode")
    joined = closed.join(joins.disable_broadcast(origin_alerts), join_keys)
    return joined.select(
        "source_case_id", "tenant_id", mode, "closed_at", "signal", "origin"
    )


def incident_recurrence(
    cases: DataFrame,
    alerts: DataFrame,
    within_days: int = 30,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """For each closed case, summarize the repeats of its origin alert after the case closed.

    A repeat is another alert with the same tenant, host, product and detection. The next repeat
    is reported however late it occurred, while the counts cover only ``within_days``.
    """
    alerts = scratch.spool(
        alerts.dropna(subset=["hostname", "detection_name"]).select(
            F.col("source_alert_id").alias("alert_id"),
            "tenant_id",
            F.struct("tenant_id", "hostname", *DETECTION_KEY).alias("signal"),
            F.col("event_at").alias("at"),
            (F.col("resolution") == TRUE_POSITIVE).alias("is_true"),
        )
    )
    closed_cases = scratch.spool(_closed_cases_with_alert(cases, alerts, rules))
    related_alerts = scratch.spool(
        joins.filter_by_keys(alerts.dropna(subset="at"), closed_cases, ["signal"])
    )

    start = F.col("closed_at")
    end = utc.add_micros(start, within_days * utc.MICROS_PER_DAY)
    counts_by_time = (
        closed_cases.select("signal", F.explode(F.array(start, end)).alias("at"))
        .unionByName(related_alerts, allowMissingColumns=True)
        .groupBy(*_SIGNAL_TIME_KEY)
        .agg(
            F.count("alert_id").alias("raised"),
            F.count_if("is_true").alias("confirmed"),
        )
    )
    total_cols = {"alerts": "raised", "true_positives": "confirmed"}
    timeline = scratch.spool(
        timelines.with_running_totals(counts_by_time, ["signal"], "at", total_cols)
    )
    for name, boundary in (("before", start), ("through", end)):
        running_totals = timeline.select(
            *_SIGNAL_TIME_KEY, F.struct(*total_cols).alias(name)
        )
        closed_cases = closed_cases.withColumn("at", boundary).join(
            running_totals, _SIGNAL_TIME_KEY
        )

    # The next alert may be the origin itself, so number the first two alerts at each timestamp.
    row_number = F.row_number().over(
        Window.partitionBy(*_SIGNAL_TIME_KEY).orderBy("alert_id")
    )
    sequence_number = (F.col("alerts") - F.col("raised") + F.col("place")).alias(
        "number"
    )
    candidates = (
        related_alerts.withColumn("place", row_number)
        .filter("place <= 2")
        .join(timeline, _SIGNAL_TIME_KEY)
    )
    for offset, name in enumerate(("first", "second"), 1):
        numbered_alerts = candidates.select(
            "signal", sequence_number, F.struct("alert_id", "at").alias(name)
        )
        closed_cases = closed_cases.withColumn(
            "number", F.col("before.alerts") + offset
        )
        closed_cases = closed_cases.join(numbered_alerts, ["signal", "number"], "left")

    def count_repeats(total_col: str, origin_qualifies: Column) -> Column:
        includes_origin = (
            origin_qualifies
            & (F.col("origin.at") > start)
            & (F.col("origin.at") <= end)
        )
        period_count = F.col("through")[total_col] - F.col("before")[total_col]
        return (period_count - includes_origin.eqNullSafe(True).cast("int")).alias(
            f"repeat_{total_col}"
        )

    origin_is_next = F.col("first.alert_id") == F.col("origin.alert_id")
    next_alert = F.when(origin_is_next, F.col("second")).otherwise(F.col("first"))
    return closed_cases.select(
        "source_case_id",
        "tenant_id",
        "closure_mode",
        "closed_at",
        next_alert["alert_id"].alias("next_alert_id"),
        (utc.micros_between(start, next_alert["at"]) / utc.MICROS_PER_HOUR).alias(
            "hours_to_next"
        ),
        count_repeats("alerts", F.lit(True)),
        count_repeats("true_positives", F.col("origin.is_true")),
    )
