"""Physical table layouts that enable data skipping in Spark's built-in Parquet reader.

* Monthly partitions let queries and updates prune the months they don't need.
* Sorting narrows the min/max statistics of row groups and pages, so filters can skip them.
* Bloom filters rule out row groups that can't contain an ID, regardless of row order.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime, timedelta
from threading import Lock

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from watchfloor.functions import utc
from watchfloor.sources.files import StoragePath

# At a Bloom filter false positive rate of 0.1%, a longer list would read most row groups anyway.
MAX_PUSHDOWN_IDS = 200

_MONTH_PARTITION_COLUMN = "stored_month"
_CODEC_KEY = "spark.sql.parquet.compression.codec"
_MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
_ROW_GROUP_BYTES = 32 * 2**20
_SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": 2_000}
_BLOOM_FILTER_OPTIONS = {"enabled": "true", "fpp": "0.001", "candidates.number": "11"}

# Reference count: a session appears once per active write that limits its scan partition size.
_ACTIVE_WRITE_SESSIONS: list[SparkSession] = []
_ACTIVE_WRITE_SESSIONS_LOCK = Lock()


@contextmanager
def _limit_scan_partition_size(spark: SparkSession) -> Iterator[None]:
    """Limit scan partitions to the size of one row group, unless the session sets its own limit.

    Each task sorts its output, and rows are ten times larger in memory than on disk. With
    Spark's default of 128 MB, every row of a large table would spill during the write.
    """
    with _ACTIVE_WRITE_SESSIONS_LOCK:
        if (
            limit_applied := spark in _ACTIVE_WRITE_SESSIONS
            or spark.conf.get(_MAX_PARTITION_BYTES_KEY, None) is None
        ):
            spark.conf.set(_MAX_PARTITION_BYTES_KEY, _ROW_GROUP_BYTES)
            _ACTIVE_WRITE_SESSIONS.append(spark)
    try:
        yield
    finally:
        if limit_applied:
            with _ACTIVE_WRITE_SESSIONS_LOCK:
                _ACTIVE_WRITE_SESSIONS.remove(spark)
                if spark not in _ACTIVE_WRITE_SESSIONS:
                    spark.conf.unset(_MAX_PARTITION_BYTES_KEY)


@dataclass(frozen=True)
class TableLayout:
    """The physical layout of a table.

    Attributes:
        key: Key columns used to match rows in an upsert.
        partition_by: Partition columns.
        month_of: Timestamp column to partition by UTC month. The table's schema is unchanged.
        sort_by: Columns to sort by within each file.
        lookup_by: ID column to write Bloom filters for.
        shuffled: Whether to rebalance by the partition columns before writing. This produces
            fewer files, but isn't worth it for wide rows that arrive roughly in time order.
    """

    key: Sequence[str] = ()
    partition_by: Sequence[str] = ()
    month_of: str | None = None
    sort_by: Sequence[str] = ()
    lookup_by: str | None = None
    shuffled: bool = True

    def __post_init__(self) -> None:
        for name in ("key", "partition_by", "sort_by"):
            object.__setattr__(self, name, tuple(getattr(self, name)))

    def write(
        self,
        df: DataFrame,
        target: StoragePath,
        prepartitioned_df: DataFrame | None = None,
    ) -> tuple[list[str], int]:
        """Write a DataFrame to a new directory and return its partitions and row count.

        ``prepartitioned_df`` holds additional rows already in this layout, which need no shuffle.
        """
        partition_cols = list(self.partition_by)
        observation = Observation()
        if self.month_of:
            partition_cols.append(_MONTH_PARTITION_COLUMN)
        df = self._with_month(df)
        if partition_cols and self.shuffled:
            df = df.hint("rebalance", *partition_cols)
        if prepartitioned_df is not None:
            df = df.unionByName(self._with_month(prepartitioned_df))
        df = df.observe(observation, F.count("*").alias("rows"))
        if self.sort_by:
            df = df.sortWithinPartitions(*partition_cols, *self.sort_by)
        writer = df.write.options(**self._options(target.spark)).partitionBy(
            *partition_cols
        )
        with _limit_scan_partition_size(target.spark):
            writer.parquet(target.uri)

        row_count = observation.get["rows"]
        if not partition_cols:
            return [""] if row_count else [], row_count
        partition_paths = target.glob(
            "/".join(f"{column}=*" for column in partition_cols)
        )
        return [
            "/".join(path.split("/")[-len(partition_cols) :])
            for path in partition_paths
        ], row_count

    def with_keys_of(self, stored_df: DataFrame, keys_df: DataFrame) -> DataFrame:
        """Return the rows of ``stored_df`` whose key appears in ``keys_df``."""
        ids = (
            collect_pushdown_ids(keys_df, self.lookup_by)
            if self.lookup_by in self.key
            else None
        )
        if ids is not None:
            stored_df = stored_df.filter(F.col(self.lookup_by).isin(ids))
        return stored_df.join(keys_df, list(self.key), "left_semi")

    def _with_month(self, df: DataFrame) -> DataFrame:
        if not self.month_of:
            return df
        utc_date = utc.to_utc_date(self.month_of)
        return df.withColumn(
            _MONTH_PARTITION_COLUMN, F.year(utc_date) * 100 + F.month(utc_date)
        )

    def _options(self, spark: SparkSession) -> dict[str, object]:
        options: dict[str, object] = {"parquet.block.size": _ROW_GROUP_BYTES}
        if self.sort_by or self.lookup_by:
            options |= _SMALL_PAGE_OPTIONS
        if spark.conf.get(_CODEC_KEY, None) is None:
            # Payloads are twice as large with Spark's default codec.
            options["compression"] = "zstd"
        if self.lookup_by:
            options["parquet.bloom.filter.adaptive.enabled"] = "true"
            for name, value in _BLOOM_FILTER_OPTIONS.items():
                options[f"parquet.bloom.filter.{name}#{self.lookup_by}"] = value
        return options


def collect_pushdown_ids(df: DataFrame, column: str) -> list | None:
    """Collect a column's values for predicate pushdown, or return None if there are too many.

    Nulls are dropped because a null in the predicate prevents Bloom filter pruning.
    """
    id_rows = df.select(column).dropna().take(MAX_PUSHDOWN_IDS + 1)
    return (
        sorted({value for (value,) in id_rows})
        if len(id_rows) <= MAX_PUSHDOWN_IDS
        else None
    )


def partition_overlaps_range(
    partition_path: str, start: datetime | None, end: datetime | None
) -> bool:
    """Return whether a partition can contain rows in the half-open range ``[start, end)``."""

    def to_year_month(timestamp: datetime) -> int:
        timestamp = utc.as_utc(timestamp)
        return timestamp.year * 100 + timestamp.month

    partition_col, _, month = partition_path.rpartition("/")[2].partition("=")
    if partition_col != _MONTH_PARTITION_COLUMN or (start is None and end is None):
        return True
    # The only non-numeric value is the default partition, which holds rows with a null timestamp.
    return (
        month.lstrip("-").isdigit()
        and (start is None or int(month) >= to_year_month(start))
        and (
            end is None or int(month) <= to_year_month(end - timedelta(microseconds=1))
        )
    )
