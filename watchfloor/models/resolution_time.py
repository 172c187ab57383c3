"""Predict the resolution time of newly opened incidents with a model trained on closed ones.

Resolution times span orders of magnitude, so the model predicts their logarithm. Severity, team
and the other features therefore have multiplicative effects.
"""

from __future__ import annotations

import math

from pyspark.ml import PipelineModel
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchfloor.functions import utc
from watchfloor.functions.labels import shift_name
from watchfloor.models import linear
from watchfloor.models.linear import Feature

# Staged columns used for training and scoring. The incident fact table also has them.
CASE_COLUMNS = ("severity", "assigned_team", "opened_at", "closed_at")

# Without any history, an incident is expected to take between an hour and a day.
_PRIOR_MINUTES = (60, 24 * 60)


def _build_features() -> dict[str, Feature]:
    """Return the model features, limited to those known when an incident is opened."""
    return {
        "severity": Feature(F.col("severity"), scale=4),
        "team": Feature(F.col("assigned_team"), scale=4),
        "tenant": Feature(F.col("tenant_id")),
        "shift": Feature(shift_name("opened_at")),
    }


def train(
    incidents: DataFrame, folder: str | None = None, hash_slots: int = linear.HASH_SLOTS
) -> PipelineModel:
    """Fit and save a ridge regression on the incidents with a positive resolution time."""
    resolution_minutes = utc.minutes_between("opened_at", "closed_at")
    return linear.fit(
        LinearRegression(solver="l-bfgs", maxIter=50, tol=1e-4),
        incidents.filter(resolution_minutes > 0),
        _build_features(),
        F.log(resolution_minutes),
        penalty=20.0,
        prior_labels=[math.log(minutes) for minutes in _PRIOR_MINUTES],
        folder=folder,
        hash_slots=hash_slots,
    )


def score(model: PipelineModel, incidents: DataFrame) -> DataFrame:
    """Return each incident's predicted minutes to resolve, and the actual value if it is closed."""
    return model.transform(linear.with_features(incidents, _build_features())).select(
        "source_case_id",
        utc.minutes_between("opened_at", "closed_at").alias("mttr_minutes"),
        F.exp("prediction").alias("predicted_minutes"),
    )


def mean_absolute_log_error(predictions: DataFrame) -> float | None:
    """Return the mean absolute log error over resolved incidents, or None if there are none."""
    error = F.abs(F.log("predicted_minutes") - F.log("mttr_minutes"))
    return predictions.filter(F.col("mttr_minutes") > 0).agg(F.avg(error)).first()[0]
