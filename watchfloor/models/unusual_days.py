"""Anomaly scores for each day on which a host raised alerts, for threat hunting.

Each day is compared with a leave-one-out baseline from the host's other days. Most hosts have
little history, so the baseline is smoothed towards their peers: the tenant's other hosts with the
same inventory status. The score sums four components, each roughly a negative log probability:

- volume: more alerts than usual, adjusted for the host's overdispersion;
- severity and night: a larger share of severe or of night-time alerts than usual;
- detection: a detection that rarely or never fires on the host.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from watchfloor.functions import utc
from watchfloor.functions.labels import HIGH_SEVERITIES, shift_name
from watchfloor.operators import joins
from watchfloor.operators.inventory import HOST_KEY
from watchfloor.sources import scratch

SCORE_COMPONENTS = ("volume", "severity", "night", "detection")

# Strength of the peer-group prior, as pseudo-counts of a host's own days, alerts and detections.
_PEER_PRIOR_DAYS = 30
_PEER_PRIOR_ALERTS = 10
_PEER_PRIOR_DETECTIONS = 5

_COUNT_COLUMNS = ("alert_count", "severe_alerts", "night_alerts", "detections")


def _aggregate_host_days(daily_detections: DataFrame) -> DataFrame:
    """Aggregate to one row per host and day, keeping the detection that is rarest for the host."""
    detection_counts = daily_detections.groupBy("tenant_id", "detection").agg(
        F.count("*").alias("tenant_fired")
    )
    tenant_totals = daily_detections.groupBy("tenant_id").agg(
        F.count("*").alias("tenant_cells")
    )
    tenant_stats = joins.join_aggregate(detection_counts, tenant_totals, ["tenant_id"])
    with_day_counts = daily_detections.withColumn(
        "days", F.count("*").over(Window.partitionBy(*HOST_KEY, "detection"))
    )
    peer_share = F.col("tenant_fired") / F.col("tenant_cells")
    return (
        joins.join_aggregate(with_day_counts, tenant_stats, ["tenant_id", "detection"])
        .withColumn(
            "familiarity", F.col("days") - 1 + _PEER_PRIOR_DETECTIONS * peer_share
        )
        .groupBy(*HOST_KEY, "event_date")
        .agg(
            *(F.sum(name).alias(name) for name in _COUNT_COLUMNS),
            F.min(F.struct("familiarity", "detection")).alias("rarest"),
        )
    )


def _with_baselines(
    host_days: DataFrame, systems: DataFrame, first_date: Column, last_date: Column
) -> DataFrame:
    """Add each host's totals, number of observed days and peer-group rates."""
    enrolments = systems.groupBy(*HOST_KEY).agg(
        F.lit(True).alias("listed"),
        F.min(utc.to_utc_date("monitored_from")).alias("enrolled"),
    )
    host_window = Window.partitionBy(*HOST_KEY)
    observed_from = F.greatest(
        F.least("enrolled", F.min("event_date").over(host_window)), first_date
    )
    host_totals = {
        f"host_{name}": F.sum(name).over(host_window)
        for name in (*_COUNT_COLUMNS, "squares")
    }
    host_days = scratch.checkpoint(
        host_days.withColumn("squares", F.pow("alert_count", 2))
        .join(enrolments, list(HOST_KEY), "left")
        .withColumns(
            host_totals
            | {
                "in_inventory": F.col("listed").isNotNull(),
                "watched_days": F.date_diff(last_date, observed_from) + 1,
                "alerting_days": F.count("*").over(host_window),
            }
        )
    )
    total_alerts = F.sum("alert_count")
    peer_rates = host_days.groupBy("tenant_id", "in_inventory").agg(
        (total_alerts / F.sum(F.col("watched_days") / F.col("alerting_days"))).alias(
            "peer_rate"
        ),
        ((F.sum("severe_alerts") + 1) / (total_alerts + 2)).alias("peer_severe_alerts"),
        ((F.sum("night_alerts") + 1) / (total_alerts + 2)).alias("peer_night_alerts"),
    )
    return joins.join_aggregate(host_days, peer_rates, ["tenant_id", "in_inventory"])


def _leave_one_out_total(name: str) -> Column:
    return F.col(f"host_{name}") - F.col(name)


def _poisson_tail_score(observed: Column, expected: Column) -> Column:
    """Return the negative log Chernoff bound on the Poisson upper tail, or 0 up to the mean."""
    deviance = observed * F.log(observed / expected) - (observed - expected)
    return F.when(observed > expected, deviance).otherwise(0.0)


def score_unusual_host_days(alerts: DataFrame, systems: DataFrame) -> DataFrame:
    """Return the ``score``, its components and ``main_reason`` per host and date with alerts."""
    epoch_day = F.unix_date("event_date")
    daily_detections, day_range = scratch.measure(
        alerts.dropna(subset=["hostname", "event_at"])
        .groupBy(
            *HOST_KEY,
            utc.to_utc_date("event_at").alias("event_date"),
            F.concat_ws(":", "source_product", "detection_name").alias("detection"),
        )
        .agg(
            F.count("*").alias("alert_count"),
            F.count_if(F.col("severity").isin(*HIGH_SEVERITIES)).alias("severe_alerts"),
            F.count_if(shift_name("event_at") == "night").alias("night_alerts"),
            F.lit(1).alias("detections"),
        ),
        first=F.min(epoch_day),
        last=F.max(epoch_day),
    )
    first_date, last_date = (
        F.date_from_unix_date(F.lit(day_range[bound])) for bound in ("first", "last")
    )
    host_days = _with_baselines(
        _aggregate_host_days(daily_detections), systems, first_date, last_date
    )

    alert_count = F.col("alert_count")
    baseline_alerts = _leave_one_out_total("alert_count")
    expected = (baseline_alerts + _PEER_PRIOR_DAYS * F.col("peer_rate")) / (
        F.col("watched_days") - 1 + _PEER_PRIOR_DAYS
    )
    dispersion = F.greatest(
        (_leave_one_out_total("squares") + 1) / (baseline_alerts + 1) - expected,
        F.lit(1.0),
    )

    def score_share(name: str) -> Column:
        prior_count = _PEER_PRIOR_ALERTS * F.col(f"peer_{name}")
        expected_share = (_leave_one_out_total(name) + prior_count) / (
            baseline_alerts + _PEER_PRIOR_ALERTS
        )
        return (
            _poisson_tail_score(F.col(name), alert_count * expected_share) / dispersion
        )

    detection_prob = F.col("rarest.familiarity") / (
        _leave_one_out_total("detections") + _PEER_PRIOR_DETECTIONS
    )
    score_columns = [f"{name}_surprise" for name in SCORE_COMPONENTS]
    component_scores = (
        _poisson_tail_score(alert_count, expected) / dispersion,
        score_share("severe_alerts"),
        score_share("night_alerts"),
        F.log(1 / detection_prob),
    )
    scored_reasons = (
        F.struct(F.col(column).alias("surprise"), F.lit(name).alias("reason"))
        for name, column in zip(SCORE_COMPONENTS, score_columns)
    )
    return host_days.withColumns(dict(zip(score_columns, component_scores))).select(
        *HOST_KEY,
        "event_date",
        "in_inventory",
        "alert_count",
        expected.alias("expected_alerts"),
        F.col("rarest.detection").alias("rarest_detection"),
        *score_columns,
        sum(map(F.col, score_columns)).alias("score"),
        F.greatest(*scored_reasons)["reason"].alias("main_reason"),
    )
