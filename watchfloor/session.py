"""SparkSession factory with the recommended configuration for the jobs.

Results don't depend on these settings, so the library also works with an externally created
session.
"""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import SparkSession

_DEFAULT_SQL_CONF = {
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Parsing 1 MB of compressed payloads is expensive enough to justify its own task.
    "spark.sql.files.openCostInBytes": str(2**20),
    # Unlike the default encoding, this one has statistics, so timestamp filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.parquet.compression.codec": "zstd",
}


def create_session(
    name: str = "watchfloor", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``settings`` and the cluster config override the SQL defaults."""
    builder_conf = {
        "spark.ui.enabled": "false",
        # Recording the call site of every column expression takes longer than building it.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        # Each application has one session, and a per-session class loader slows code generation.
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        **(settings or {}),
    }
    spark = SparkSession.builder.appName(name).config(map=builder_conf).getOrCreate()
    for key, value in _DEFAULT_SQL_CONF.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def is_local_mode(spark: SparkSession) -> bool:
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None
