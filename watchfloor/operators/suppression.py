"""Backtesting for policies that suppress detections with a history of false positives.

Alerts are never joined to earlier verdicts. Each verdict adds 1 to its detection's running total
when it becomes known and subtracts 1 when it expires, and each alert is evaluated against the
running total at its event time.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchfloor.functions import utc
from watchfloor.functions.labels import FALSE_POSITIVE, TRUE_POSITIVE
from watchfloor.operators import timelines
from watchfloor.operators.detections import DETECTION_KEY
from watchfloor.rules import DEFAULT_RULES, Rules


@dataclass(frozen=True)
class SuppressionPolicy:
    """Thresholds for suppressing an alert, based on verdicts for the same tenant and detection.

    Attributes:
        lookback_days: Number of days a verdict counts after it becomes known.
        min_verdicts: Minimum number of verdicts required to suppress an alert.
        min_false_percent: Minimum percentage of those verdicts that must be false positives.
        unreviewed_hours: Assumed delay from event to verdict when there is no review time.
    """

    lookback_days: int = 90
    min_verdicts: int = 10
    min_false_percent: int = 90
    unreviewed_hours: int = 24


def backtest(
    alerts: DataFrame,
    cases: DataFrame,
    policy: SuppressionPolicy = SuppressionPolicy(),
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Count the staged alerts that a policy would have suppressed, per tenant, product and month.

    Each alert is evaluated only against verdicts known strictly before it, including verdicts on
    suppressed alerts. Alerts without a detection name or event time are excluded.
    """
    group_keys = ["tenant_id", *DETECTION_KEY]
    join_keys = rules.match_on("source_alert_id")
    escalated_ids = (
        cases.withColumnRenamed("source_alert_ref", "source_alert_id")
        .select(*join_keys)
        .distinct()
    )
    is_false_positive, is_true_positive = (
        F.col("resolution") == label for label in (FALSE_POSITIVE, TRUE_POSITIVE)
    )
    outcomes = {
        "alerts": F.lit(True),
        "false_positives": is_false_positive,
        "true_positives": is_true_positive,
        "escalated": F.col("cited"),
    }

    def event_struct(timestamp: Column, delta: int) -> Column:
        return F.struct(timestamp.alias("at"), F.lit(delta).alias("change"))

    default_reviewed_at = utc.add_micros(
        "event_at", policy.unreviewed_hours * utc.MICROS_PER_HOUR
    )
    effective_at = utc.add_micros(
        F.greatest("event_at", F.coalesce("reviewed_at", default_reviewed_at)), 1
    )
    expires_at = utc.add_micros(effective_at, policy.lookback_days * utc.MICROS_PER_DAY)
    events = F.array(
        event_struct(F.col("event_at"), 0),
        event_struct(effective_at, 1),
        event_struct(expires_at, -1),
    )
    is_alert_event = F.col("change") == 0
    counts_by_time = (
        alerts.dropna(subset=["detection_name", "event_at"])
        .join(escalated_ids.withColumn("cited", F.lit(True)), join_keys, "left")
        .select("*", F.inline(events))
        .filter(is_alert_event | is_false_positive | is_true_positive)
        .groupBy(*group_keys, "at")
        .agg(
            F.sum("change").alias("verdict_change"),
            F.sum(F.when(is_false_positive, F.col("change"))).alias("false_change"),
            *(
                F.count_if(is_alert_event & condition).alias(name)
                for name, condition in outcomes.items()
            ),
        )
    )
    total_cols = {"verdicts": "verdict_change", "false_verdicts": "false_change"}
    is_suppressed = (F.col("verdicts") >= policy.min_verdicts) & (
        100 * F.col("false_verdicts") >= policy.min_false_percent * F.col("verdicts")
    )
    return (
        timelines.with_running_totals(counts_by_time, group_keys, "at", total_cols)
        .filter(F.col("alerts") > 0)
        .groupBy(
            "tenant_id", "source_product", utc.month_of("at").alias("metric_month")
        )
        .agg(
            F.sum("alerts").alias("alert_count"),
            *(
                F.sum(F.col(name) * is_suppressed.cast("int")).alias(f"muted_{name}")
                for name in outcomes
            ),
        )
    )
