"""DataFrame size estimates based on optimizer statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame

# Target row count per task when the library partitions data explicitly.
ROWS_PER_TASK = 1_000_000


def estimate_size_bytes(df: DataFrame) -> int:
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def can_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size is within the session's broadcast threshold."""
    sql_conf = df.sparkSession._jsparkSession.sessionState().conf()
    return estimate_size_bytes(df) <= sql_conf.autoBroadcastJoinThreshold()
