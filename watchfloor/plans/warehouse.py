"""A warehouse: the raw tables and the analytics built from them, under one root directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from watchfloor.feeds import FEEDS
from watchfloor.layers import FACT_TABLES, ROLLUP_TABLES
from watchfloor.sources import scratch
from watchfloor.sources.store import NothingPublished, Snapshot, TableStore

# Tables exposed to SQL users. Raw payloads and staging tables are excluded.
SERVED_TABLES = (*FACT_TABLES, *ROLLUP_TABLES)


class Warehouse:
    """The raw, analytics and archive table stores, each of which is updated atomically.

    Each store has its own directory, so file permissions can restrict access to the raw payloads.
    Without a ``root``, a new, empty warehouse is created in the session's shared directory.
    """

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = spark
        self.root = (
            scratch.new_folder(spark, "warehouse") if root is None else root.rstrip("/")
        )
        self.raw = TableStore(spark, f"{self.root}/raw")
        self.analytics = TableStore(spark, f"{self.root}/analytics")
        self.archive = TableStore(spark, f"{self.root}/archive")

    def raw_behind(self, analytics: Snapshot) -> Snapshot:
        """Return the raw snapshot that ``analytics`` was built from; empty for external sources."""
        return self.raw.release(analytics.notes["raw_release"] or 0)

    def tables(self) -> dict[str, DataFrame]:
        """Return the twelve published analytics tables and their four source raw tables."""
        analytics = self.analytics.published()
        raw = self.raw_behind(analytics)
        if not raw:
            raise NothingPublished(
                f"The analytics weren't built from raw tables in {self.root}"
            )
        return {**{feed.name: raw[feed.name] for feed in FEEDS}, **analytics}

    def unused_folders(self, keep: int = 2) -> list[str]:
        """List table directories not needed by the last ``keep`` snapshots or a pending refresh."""
        latest = self.raw.current().number
        last_applied = self.analytics.current().notes.get("raw_release") or latest
        unused_raw_paths = self.raw.unused_folders(max(keep, latest - last_applied + 1))
        return (
            unused_raw_paths
            + self.analytics.unused_folders(keep)
            + self.archive.unused_folders(keep)
        )

    def register_views(self) -> None:
        """Register the current snapshot's fact and rollup tables as temporary SQL views.

        The views are session-scoped and stay pinned to that snapshot until registered again.
        """
        snapshot = self.analytics.published()
        for name in SERVED_TABLES:
            snapshot[name].createOrReplaceTempView(name)
