"""Predict the probability that an alert is a false positive from past analyst resolutions."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchfloor.functions.labels import FALSE_POSITIVE, TRUE_POSITIVE, shift_name
from watchfloor.models import linear
from watchfloor.models.linear import Feature

# Staged alert columns used for training and scoring.
ALERT_COLUMNS = (
    "source_product",
    "detection_name",
    "severity",
    "hostname",
    "event_at",
    "resolution",
)


def _build_features() -> dict[str, Feature]:
    """Build features using only data available when an alert is raised."""
    return {
        "detection": Feature(
            F.concat_ws(":", "source_product", "detection_name"), scale=4
        ),
        "severity": Feature(F.concat_ws(":", "source_product", "severity"), scale=3),
        "tenant": Feature(F.col("tenant_id")),
        "host_role": Feature(F.lower(F.regexp_substr("hostname", F.lit("[A-Za-z]+")))),
        "shift": Feature(shift_name("event_at")),
    }


def _filter_labelled(alerts: DataFrame) -> DataFrame:
    return alerts.filter(F.col("resolution").isin(TRUE_POSITIVE, FALSE_POSITIVE))


def train(
    alerts: DataFrame, folder: str | None = None, hash_slots: int = linear.HASH_SLOTS
) -> PipelineModel:
    """Fit a logistic regression on the labelled staged alerts and save the model."""
    return linear.fit(
        LogisticRegression(family="binomial", maxIter=50, tol=1e-4),
        _filter_labelled(alerts),
        _build_features(),
        F.col("resolution") == FALSE_POSITIVE,
        penalty=12.0,
        prior_labels=(0.0, 1.0),
        folder=folder,
        hash_slots=hash_slots,
    )


def score(model: PipelineModel, alerts: DataFrame) -> DataFrame:
    """Return each alert's false positive probability and its current resolution."""
    return model.transform(linear.with_features(alerts, _build_features())).select(
        "source_alert_id",
        "resolution",
        vector_to_array(F.col("probability"))[1].alias("false_positive_probability"),
    )


def area_under_roc(scored: DataFrame) -> float | None:
    """Return the ROC AUC over labelled alerts, or None unless both classes are present."""
    is_false_positive = (F.col("resolution") == FALSE_POSITIVE).cast("double")
    labelled = _filter_labelled(scored).select(
        "false_positive_probability", is_false_positive.alias("label")
    )
    if labelled.select("label").distinct().count() < 2:
        return None
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="false_positive_probability", numBins=0
    )
    return evaluator.evaluate(labelled)
