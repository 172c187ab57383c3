"""Forecast each tenant's daily alert volume several weeks ahead for staffing.

A forecast is the tenant's mean daily volume times a day-of-week factor. Most tenants have too few
alerts to estimate their own weekly seasonality, so the factors are pooled across all tenants.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchfloor.operators.detections import daily_alert_volume
from watchfloor.sources import scratch

# Minimum weight given to the observed weekly seasonality, however noisy the history is.
_MIN_SEASONAL_FACTOR = 0.05


def estimate_weekly_seasonality(
    daily_totals: Mapping[int, int], first_day: int, last_day: int
) -> list[float]:
    """Return each weekday's volume relative to the daily mean, indexed by epoch day modulo 7.

    The factors are shrunk towards 1 to the extent that daily noise could explain them, so a single
    alert storm does not skew its weekday.
    """
    days = np.arange(first_day, last_day + 1)
    if len(days) < 2:
        return [1.0] * 7
    counts = np.array([daily_totals.get(day, 0) for day in days], dtype=float)
    means = np.full(7, counts.mean())
    for weekday in np.unique(days % 7):
        means[weekday] = counts[days % 7 == weekday].mean()
    noise_var = (counts - means[days % 7]).var() * 7 / len(days)
    weight = (
        max(1 - noise_var / means.var(), _MIN_SEASONAL_FACTOR) if means.var() else 0.0
    )
    return (1 + weight * (means / counts.mean() - 1)).tolist()


def forecast_alert_volume(
    alerts: DataFrame, cutoff_date: date, horizon_days: int = 28
) -> DataFrame:
    """Return forecast and actual counts after ``cutoff_date``, fitted only on data up to it."""
    epoch_day = F.unix_date("event_date")
    alert_count = F.col("alert_count")
    last_day = (cutoff_date - date(1970, 1, 1)).days
    daily_volume = scratch.checkpoint(daily_alert_volume(alerts))
    history = daily_volume.filter(epoch_day <= last_day)

    # Only one total per calendar day is collected to the driver.
    daily_totals = dict(history.groupBy(epoch_day).agg(F.sum(alert_count)).collect())
    first_day = min(daily_totals, default=last_day)
    factor = F.get(
        F.lit(estimate_weekly_seasonality(daily_totals, first_day, last_day)),
        F.pmod(epoch_day, 7),
    )

    return (
        history.groupBy("tenant_id")
        .agg((F.sum(alert_count) / (last_day - first_day + 1)).alias("level"))
        .withColumn("ahead", F.explode(F.sequence(F.lit(1), F.lit(horizon_days))))
        .withColumn("event_date", F.date_from_unix_date(F.col("ahead") + last_day))
        .join(
            daily_volume.filter(epoch_day > last_day),
            ["tenant_id", "event_date"],
            "left",
        )
        .select(
            "tenant_id",
            F.col("event_date").alias("forecast_date"),
            F.coalesce(alert_count, F.lit(0)).alias("actual_alerts"),
            (F.col("level") * factor).alias("forecast_alerts"),
        )
    )
