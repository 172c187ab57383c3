"""Cluster hosts into peer groups by the type and timing of their alerts."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchfloor.functions.labels import FALSE_POSITIVE, HIGH_SEVERITIES, shift_name
from watchfloor.operators.inventory import HOST_KEY
from watchfloor.sources import scratch

SHARE_COLUMNS = ("severe_share", "false_positive_share", "day_share", "night_share")

# With few profiles, k-means can leave a cluster empty. If so, retry with random initialisation.
_INIT_MODES = ("k-means||", *["random"] * 7)


def build_host_profiles(alerts: DataFrame, min_alerts: int = 5) -> DataFrame:
    """Compute severe, false-positive, day and night alert shares for hosts with enough alerts."""
    shift = shift_name("event_at")
    conditions = (
        F.col("severity").isin(*HIGH_SEVERITIES),
        F.col("resolution") == FALSE_POSITIVE,
        shift == "day",
        shift == "night",
    )
    alert_count = F.count("*")
    return (
        alerts.dropna(subset=["hostname", "event_at"])
        .groupBy(*HOST_KEY)
        .agg(
            alert_count.alias("alert_count"),
            *(
                (F.count_if(condition) / alert_count).alias(name)
                for name, condition in zip(SHARE_COLUMNS, conditions)
            ),
        )
        .filter(F.col("alert_count") >= min_alerts)
    )


def cluster_hosts(profiles: DataFrame, num_clusters: int = 5) -> DataFrame:
    """Add a ``cluster_id`` from k-means fitted on the distinct profiles, weighted by frequency."""
    profiles = scratch.checkpoint(profiles)
    features = array_to_vector(F.array(*SHARE_COLUMNS)).alias("features")
    points, metrics = scratch.measure(
        profiles.groupBy(features).count(), distinct=F.count("*")
    )
    k = min(num_clusters, metrics["distinct"])
    if k < 2:
        return profiles.withColumn("cluster_id", F.lit(0).cast("long"))

    for seed, init_mode in enumerate(_INIT_MODES):
        k_means = KMeans(
            k=k, initMode=init_mode, seed=seed, weightCol="count", maxIter=100, tol=1e-3
        )
        model = k_means.fit(points)
        if sum(map(bool, model.summary.clusterSizes)) == k:
            break
    predictions = model.transform(profiles.select("*", features))
    return predictions.select(
        *profiles.columns, F.col("prediction").cast("long").alias("cluster_id")
    )


def summarise_clusters(clustered_hosts: DataFrame) -> DataFrame:
    """Return the host count and mean profile of each cluster."""
    means = (F.avg(name).alias(name) for name in SHARE_COLUMNS)
    return clustered_hosts.groupBy("cluster_id").agg(
        F.count("*").alias("hosts"), *means
    )
