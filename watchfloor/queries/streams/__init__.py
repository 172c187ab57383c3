"""Run each streaming job over all available input, then read back its output.

When rerun with the same ``root``, a job resumes from its checkpoint and reads only new files.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from watchfloor.feeds import SYSTEMS
from watchfloor.plans import landing
from watchfloor.plans.analytics import AnalyticsTables
from watchfloor.sources import readers, scratch
from watchfloor.streaming import jobs

_StreamingJob = Callable[[DataFrame, str], StreamingQuery]


def _run_available_now(
    spark: SparkSession, data_dir: str, root: str | None, name: str, job: _StreamingJob
) -> str:
    output_dir = scratch.resolve_output_dir(spark, name, root)
    query = job(
        readers.stream_deliveries(spark, readers.resolve_deliveries_path(data_dir)),
        output_dir,
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
    return output_dir


def _run_and_read_table(
    spark: SparkSession, data_dir: str, root: str | None, name: str, job: _StreamingJob
) -> DataFrame:
    return jobs.read_table(
        spark, _run_available_now(spark, data_dir, root, name, job), name
    )


def stream_land_records(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Land the deliveries exactly once, and count them per destination and extraction date."""
    output_dir = _run_available_now(spark, data_dir, root, "landing", jobs.land_records)
    return (
        landing.read_landed(spark, output_dir)
        .groupBy("destination", "extracted_date")
        .agg(
            F.count("*").alias("deliveries"),
            F.count_distinct("record_id").alias("records"),
        )
    )


def stream_current_alerts(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Return the latest state of each delivered alert."""
    return _run_and_read_table(
        spark, data_dir, root, jobs.CURRENT_ALERTS, jobs.current_alerts
    )


def stream_alert_volume_hourly(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Count distinct delivered alerts per hour, tenant and product."""
    return _run_and_read_table(
        spark, data_dir, root, jobs.ALERT_VOLUME_HOURLY, jobs.alert_volume_hourly
    )


def stream_escalations(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Compute the escalation latency from delivered alerts to delivered cases."""
    return _run_and_read_table(
        spark, data_dir, root, jobs.ESCALATIONS, jobs.escalations
    )


def stream_unknown_hosts(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Find hosts in delivered alerts that are missing from the inventory."""
    systems = AnalyticsTables.over(spark, data_dir).staged(SYSTEMS, "hostname")
    job = partial(jobs.unknown_hosts, systems=systems)
    return _run_and_read_table(spark, data_dir, root, jobs.UNKNOWN_HOSTS, job)
