"""Readers for export files, raw tables and collector deliveries. Schemas are never inferred."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession

from watchfloor.feeds import (
    DELIVERIES_TABLE,
    DELIVERY_SCHEMA,
    FEEDS,
    TARGET_SCHEMA,
    TARGETS_TABLE,
    Feed,
)
from watchfloor.sources.files import StoragePath

_JSON_LINES_SUFFIXES = (".jsonl", ".jsonl.gz", ".json", ".json.gz")

# Process a backlog in micro-batches of this size, so a failure only reprocesses one batch.
_BYTES_PER_BATCH = 256 * 2**30


def resolve_table_path(folder: str, name: str) -> str:
    """Return a table's path under ``folder``, which may be a Parquet file or a directory."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_raw_table(spark: SparkSession, folder: str, feed: Feed) -> DataFrame:
    return spark.read.schema(feed.raw_schema).parquet(
        resolve_table_path(folder, feed.name)
    )


class RawTableDirectory(Mapping[str, DataFrame]):
    """The four raw tables in a directory, keyed by name. Files are listed on first access."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._feeds = {feed.name: feed for feed in FEEDS}
        self._read = cache(partial(read_raw_table, spark, folder))

    def __getitem__(self, name: str) -> DataFrame:
        return self._read(self._feeds[name])

    def __contains__(self, name: object) -> bool:
        return name in self._feeds

    def __iter__(self) -> Iterator[str]:
        return iter(self._feeds)

    def __len__(self) -> int:
        return len(self._feeds)


def read_export(spark: SparkSession, folder: str, feed: Feed) -> DataFrame:
    """Read a feed's export from ``<feed>.parquet``, ``<feed>.jsonl`` or ``<feed>.json``.

    The export may be a file or a directory. In JSON Lines, the payload may be nested JSON or a
    string, and timestamps without a time zone are read as UTC. A malformed line fails the job.
    """
    candidates = (feed.name + suffix for suffix in (".parquet", *_JSON_LINES_SUFFIXES))
    matches = sorted(
        set(candidates).intersection(StoragePath(spark, folder).names(f"{feed.name}.*"))
    )
    if not matches:
        raise FileNotFoundError(f"No export of {feed.name} in {folder}")
    if len(matches) > 1:
        raise ValueError(
            f"Several exports of {feed.name} in {folder}: {', '.join(matches)}"
        )
    path = (StoragePath(spark, folder) / matches[0]).uri
    reader = spark.read.schema(feed.export_schema)
    if path.endswith(".parquet"):
        return reader.parquet(path)
    return reader.options(mode="FAILFAST", timeZone="UTC").json(path)


def read_exports(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Read the exports of all four feeds from a directory, keyed by feed name."""
    return {feed.name: read_export(spark, folder, feed) for feed in FEEDS}


def read_resolution_targets(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(TARGET_SCHEMA).parquet(
        resolve_table_path(folder, TARGETS_TABLE)
    )


def read_deliveries(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(DELIVERY_SCHEMA).parquet(path)


def stream_deliveries(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream collector deliveries from a Parquet landing directory or a single file."""
    # By default, Spark ignores new files that are over a week older than the newest one seen.
    reader = spark.readStream.schema(DELIVERY_SCHEMA).option("maxFileAge", "36500d")
    if files_per_batch is None:
        reader = reader.option("maxBytesPerTrigger", _BYTES_PER_BATCH)
    else:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if StoragePath(spark, path).is_file():
        # The file source requires a directory or a glob, so convert the file path to a glob.
        path = f"{path[:-1]}[{path[-1]}]"
    return reader.parquet(path)


def resolve_deliveries_path(folder: str) -> str:
    """Return the path of the collector deliveries table in a data directory."""
    return resolve_table_path(folder, DELIVERIES_TABLE)
