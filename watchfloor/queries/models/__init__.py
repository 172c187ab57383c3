"""Jobs that train models on earlier data and score the remaining data."""

from __future__ import annotations

import json
import logging
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from watchfloor.feeds import ALERTS, CASES
from watchfloor.functions import utc
from watchfloor.models import (
    false_positives,
    forecast,
    host_clusters,
    resolution_time,
    unusual_days,
)
from watchfloor.operators.detections import DETECTION_KEY
from watchfloor.plans.analytics import AnalyticsTables
from watchfloor.sources import scratch
from watchfloor.sources.files import StoragePath

log = logging.getLogger(__name__)

TRAINING_CUTOFF = datetime(2024, 10, 1, tzinfo=UTC)


def _log_and_save_metrics(
    spark: SparkSession, model_dir: str, **metrics: float | None
) -> None:
    """Log the evaluation metrics for the scored rows and save them in the model directory."""
    log.info("Model in %s: %s", model_dir, metrics)
    (StoragePath(spark, model_dir) / "quality.json").create_text(json.dumps(metrics))


def predict_false_positives(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    cutoff: datetime = TRAINING_CUTOFF,
) -> DataFrame:
    """Train and save a false positive classifier on alerts before ``cutoff``; score the rest."""
    model_dir = scratch.resolve_output_dir(spark, "false_positive_model", root)
    staged_df = AnalyticsTables.over(spark, data_dir).staged(
        ALERTS, *false_positives.ALERT_COLUMNS
    )
    alerts = scratch.spool(staged_df)
    is_before_cutoff = F.col("event_at") < utc.instant(cutoff)
    model = false_positives.train(alerts.filter(is_before_cutoff), model_dir)
    predictions = scratch.spool(
        false_positives.score(model, alerts.filter(~is_before_cutoff))
    )
    _log_and_save_metrics(
        spark, model_dir, area_under_roc=false_positives.area_under_roc(predictions)
    )
    return predictions


def predict_resolution_time(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    cutoff: datetime = TRAINING_CUTOFF,
) -> DataFrame:
    """Train and save a model on incidents closed before ``cutoff``; score those opened since."""
    model_dir = scratch.resolve_output_dir(spark, "resolution_time_model", root)
    staged_df = AnalyticsTables.over(spark, data_dir).staged(
        CASES, *resolution_time.CASE_COLUMNS
    )
    cases = scratch.spool(staged_df)
    train_df = cases.filter(F.col("closed_at") < utc.instant(cutoff))
    model = resolution_time.train(train_df, model_dir)
    predictions = resolution_time.score(
        model, cases.filter(F.col("opened_at") >= utc.instant(cutoff))
    )
    _log_and_save_metrics(
        spark,
        model_dir,
        mean_log_error=resolution_time.mean_absolute_log_error(predictions),
    )
    return predictions


def forecast_alert_volume(
    spark: SparkSession, data_dir: str, last_known: date = date(2024, 12, 3)
) -> DataFrame:
    """Forecast daily alerts per tenant for four weeks after ``last_known``, alongside actuals."""
    alerts = AnalyticsTables.over(spark, data_dir).staged(ALERTS, "event_at")
    return forecast.forecast_alert_volume(alerts, last_known)


def cluster_host_profiles(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Assign hosts to five clusters and write each cluster's size and mean profile."""
    columns = ("hostname", "event_at", "severity", "resolution")
    alerts = AnalyticsTables.over(spark, data_dir).staged(ALERTS, *columns)
    clustered_df = host_clusters.cluster_hosts(
        host_clusters.build_host_profiles(alerts)
    )
    scratch.save(host_clusters.summarise_clusters(clustered_df), "host_clusters", root)
    return clustered_df


def score_unusual_host_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score per host and day, along with the reason for it."""
    tables = AnalyticsTables.over(spark, data_dir)
    alerts = tables.staged(ALERTS, *DETECTION_KEY, "hostname", "event_at", "severity")
    return unusual_days.score_unusual_host_days(alerts, tables["stg_systems"])
