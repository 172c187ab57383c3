"""Start streaming queries with checkpoints stored alongside their output."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from watchfloor.session import is_local_mode

BatchWriter = Callable[[DataFrame], None]

# Late data is never dropped, so state is never evicted and must be stored on disk.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_MIN_CLUSTER_PARTITIONS = 200
_QUERY_START_LOCK = threading.Lock()


def start(
    rows: DataFrame,
    root: str,
    write_batch: BatchWriter,
    every: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that passes each micro-batch to ``write_batch``.

    The query resumes from the checkpoint under ``root``. Spark replays the last batch after a
    failure, so ``write_batch`` must be idempotent.

    Args:
        every: Processing-time trigger interval, such as ``"1 minute"``. If omitted, the query
            processes all available files and then stops.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = (
        rows.writeStream.outputMode(output_mode)
        .option("checkpointLocation", f"{root.rstrip('/')}/_checkpoint")
        .foreachBatch(lambda batch, _: write_batch(batch))
        .trigger(**trigger)
    )
    with _apply_state_defaults(rows.sparkSession):
        return writer.start()


@contextmanager
def _apply_state_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state settings. A query retains its startup settings."""
    # The state partition count cannot change after the first run. Each partition is a RocksDB
    # instance, and in local mode they all share one machine.
    num_cores = spark.sparkContext.defaultParallelism
    num_partitions = (
        num_cores if is_local_mode(spark) else max(num_cores, _MIN_CLUSTER_PARTITIONS)
    )
    defaults = _STATE_SETTINGS | {"spark.sql.shuffle.partitions": str(num_partitions)}
    with _QUERY_START_LOCK:
        unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
        for key in unset_keys:
            spark.conf.set(key, defaults[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)
