"""Linear models over categorical features, shared by the alert and incident predictors.

Feature hashing avoids building a vocabulary, and null or unseen values contribute nothing.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchfloor.sources import scratch

HASH_SLOTS = 2**16


class Feature(NamedTuple):
    """A categorical feature and its expected effect size relative to the weakest feature."""

    value: Column
    scale: int = 1


def with_features(df: DataFrame, features: Mapping[str, Feature]) -> DataFrame:
    return df.withColumns(
        {
            _feature_column_name(name): feature.value.cast("string")
            for name, feature in features.items()
        }
    )


def fit(
    estimator: LogisticRegression | LinearRegression,
    df: DataFrame,
    features: Mapping[str, Feature],
    label: Column,
    *,
    penalty: float,
    prior_labels: Sequence[float],
    folder: str | None,
    hash_slots: int = HASH_SLOTS,
) -> PipelineModel:
    """Fit and save a ridge model, which shrinks the coefficients of rarer categories more.

    Args:
        penalty: L2 regularisation strength, relative to the summed loss of all examples.
        prior_labels: Labels of pseudo-examples that act as a prior. Their total weight is 1,
            which keeps the fit defined when there are no examples or all have the same label.
        folder: Where to save the model. Defaults to a new folder in the shared scratch folder.
        hash_slots: Number of hash buckets, and so of coefficients. Categories that collide share
            a coefficient, so allow about sixteen buckets per category.
    """
    feature_columns = [_feature_column_name(name) for name in features]
    prior_examples = df.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(list(prior_labels))).alias("label"),
        F.lit(1 / len(prior_labels)).alias("weight"),
    )
    examples, metrics = scratch.measure(
        with_features(df, features)
        .select(
            *feature_columns,
            label.cast("double").alias("label"),
            F.lit(1.0).alias("weight"),
        )
        .unionByName(prior_examples, allowMissingColumns=True)
        .groupBy(*feature_columns, "label")
        .agg(F.sum("weight").alias("weight")),
        weight=F.sum("weight"),
    )
    hasher = FeatureHasher(
        # Listing a column n times scales its hashed value by n.
        inputCols=[
            _feature_column_name(name)
            for name in features
            for _ in range(features[name].scale)
        ],
        outputCol="features",
        numFeatures=hash_slots,
    )
    estimator = estimator.copy().setParams(
        weightCol="weight", regParam=penalty / metrics["weight"], standardization=False
    )
    folder = folder or scratch.new_folder(df.sparkSession, "model")
    PipelineModel([hasher, estimator.fit(hasher.transform(examples))]).save(folder)
    # Reload to drop the training summary, whose SparkSession cannot be serialised into tasks.
    return PipelineModel.load(folder)


def _feature_column_name(feature_name: str) -> str:
    return f"feature_{feature_name}"
