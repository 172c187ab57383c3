"""A versioned store of Parquet tables with atomic multi-table commits.

Every write goes to a new directory. A numbered manifest, created last, lists the directories
that make up each table, and readers use the latest manifest. A failed or interrupted job
therefore makes no visible changes, and nothing is ever overwritten::

    <root>/tables/<table>/<random name>/<partition>/*.parquet
    <root>/releases/0000000001.json

Upserts and deletes are copy-on-write: they rewrite the partitions that contain the affected keys,
and the manifest lists the new directories in place of the old ones. A change to one month
rewrites only that month, and reading a table is always a plain scan.

A store assumes a single writer. If two pending snapshots have the same version number, the
second to publish is rejected.
"""

from __future__ import annotations

import json
import uuid
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from datetime import datetime
from functools import reduce
from typing import Any
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from watchfloor.operators import joins
from watchfloor.operators.sizing import can_broadcast
from watchfloor.sources import scratch
from watchfloor.sources.files import StoragePath
from watchfloor.sources.layout import (
    MAX_PUSHDOWN_IDS,
    TableLayout,
    partition_overlaps_range,
)

# Even an append-only partition is compacted once it spans this many directories.
FOLDERS_PER_PARTITION = 8

_PARTITION_PATH_PATTERN = r".*/tables/[^/]+/[0-9a-f]{32}/?(.*)/"


class NothingPublished(LookupError):
    """Raised when a job requires tables that have not been published yet."""


@dataclass(frozen=True)
class TableMetadata:
    """A table's schema, layout, data directories and row count, if known."""

    schema: dict[str, Any]
    layout: TableLayout
    folders: list[str]
    rows: int | None

    @classmethod
    def from_json(cls, entry: dict[str, Any]) -> TableMetadata:
        return cls(**entry | {"layout": TableLayout(**entry["layout"])})


@dataclass(frozen=True)
class _KeyLookupResult:
    """The matching partitions, matching rows and Bloom filter false positives of a key lookup."""

    partitions: set[str]
    rows: DataFrame | None = None
    false_hits: DataFrame | None = None


def _get_write_dir(folder: str) -> str:
    return "/".join(folder.split("/")[:3])


def partition_of(folder: str) -> str:
    """Return the partition path of a data directory, or an empty string if unpartitioned."""
    return "/".join(folder.split("/")[3:])


def _find_fragmented_partitions(table: TableMetadata) -> set[str]:
    folder_counts = Counter(map(partition_of, table.folders))
    return {
        partition
        for partition in folder_counts
        if folder_counts[partition] >= FOLDERS_PER_PARTITION
    }


class Snapshot(Mapping[str, DataFrame]):
    """A consistent version of a store's tables, keyed by name. Version 0 is the empty store."""

    def __init__(
        self,
        root: StoragePath,
        number: int,
        tables: dict[str, TableMetadata],
        notes: dict[str, Any],
    ) -> None:
        self.root = root
        self.number = number
        self.tables = tables
        self.notes = notes
        self._scans: dict[str, tuple[TableMetadata, DataFrame]] = {}

    def __getitem__(self, name: str) -> DataFrame:
        table = self.tables[name]
        # Reuse the scan: file listing is slow for large tables, and the files are immutable.
        if name not in self._scans or self._scans[name][0] is not table:
            self._scans[name] = table, self._read(table, table.folders)
        return self._scans[name][1]

    def __contains__(self, name: object) -> bool:
        return name in self.tables

    def __iter__(self) -> Iterator[str]:
        return iter(self.tables)

    def __len__(self) -> int:
        return len(self.tables)

    def rows_written(self, name: str) -> int:
        """Return a table's row count, reading at most its Parquet footers."""
        row_count = self.tables[name].rows
        return self[name].count() if row_count is None else row_count

    def during(
        self, name: str, start: datetime | None, end: datetime | None
    ) -> DataFrame:
        """Read a table, pruning the month partitions entirely outside ``[start, end)``."""
        table = self.tables[name]
        return self._read(
            table,
            (
                folder
                for folder in table.folders
                if partition_overlaps_range(folder, start, end)
            ),
        )

    def apart_from(self, other: Snapshot, name: str) -> DataFrame:
        """Read a table, excluding the directories it shares with another snapshot."""
        table = self.tables[name]
        return self._read(
            table, sorted(set(table.folders) - set(other.tables[name].folders))
        )

    def _read(
        self, table: TableMetadata, folders: Iterable[str], *extra_cols: Column
    ) -> DataFrame:
        schema = StructType.fromJson(table.schema)
        # Spark's partition discovery supports only one base path per scan.
        paths_by_base = defaultdict(list)
        for folder in folders:
            base_path = _get_write_dir(folder) if table.layout.partition_by else None
            paths_by_base[base_path].append((self.root / folder).uri)

        def scan(base_path: str | None) -> DataFrame:
            reader = self.root.spark.read.schema(schema)
            if base_path is not None:
                reader = reader.option("basePath", (self.root / base_path).uri)
            return reader.parquet(*paths_by_base[base_path]).select(
                *schema.names, *extra_cols
            )

        return reduce(DataFrame.unionByName, map(scan, list(paths_by_base) or [None]))


class PendingSnapshot(Snapshot):
    """An uncommitted snapshot, visible only to its writer until it is published."""

    def __init__(
        self,
        store: TableStore,
        number: int,
        tables: dict[str, TableMetadata],
        notes: dict[str, Any],
    ) -> None:
        super().__init__(store.root, number, tables, notes)
        self._store = store

    def write(
        self, name: str, rows: DataFrame, layout: TableLayout = TableLayout()
    ) -> DataFrame:
        """Create or replace a table and read it back."""
        self.tables[name] = TableMetadata(
            rows.schema.jsonValue(), layout, *self._write(name, rows, layout)
        )
        return self[name]

    def upsert(
        self,
        name: str,
        rows: DataFrame,
        layout: TableLayout,
        keys: joins.MaterializedKeys | None = None,
        *,
        all_new: bool = False,
    ) -> None:
        """Insert rows, replacing existing rows with the same non-null key.

        An existing table keeps its layout and is searched for matching keys unless ``all_new``
        is set. The lookup rereads ``rows``, so they should be materialized. Passing their
        ``keys`` avoids extracting and counting them again.
        """
        if not layout.key:
            raise ValueError("An upsert needs a layout with a key")
        if name not in self.tables:
            self.write(name, rows, layout)
            return
        key = self.tables[name].layout.key
        if layout.key != key:
            raise ValueError(f"The key of {name} is {key}, not {layout.key}")
        self.amend(name, removing=None if all_new else keys or rows, adding=rows)

    def amend(
        self,
        name: str,
        *,
        removing: DataFrame | joins.MaterializedKeys | None = None,
        adding: DataFrame | None = None,
        returning: Sequence[str] = (),
    ) -> DataFrame | None:
        """Delete rows by key and insert new rows in a single write.

        ``removing`` only needs the key columns. It is read repeatedly, so it should be
        materialized. If ``returning`` is given, return those columns of the deleted rows from a
        spooled table.
        """
        table = self.tables[name]
        key, key_count = table.layout.key, None
        if not key:
            raise ValueError(f"{name} has no key")
        if isinstance(removing, DataFrame) and not can_broadcast(removing.select(*key)):
            removing = joins.materialize_keys(removing.select(*key))
        if isinstance(removing, joins.MaterializedKeys):
            removing, key_count = removing.rows, removing.count
        if table.folders and removing is not None:
            lookup = self._partitions_with_keys_of(
                table, removing, key_count, returning
            )
        else:
            lookup = _KeyLookupResult(set(), self._read(table, []))

        def exclude_deleted(rows: DataFrame) -> DataFrame:
            if removing is None:
                return rows
            return joins.sparse_join(
                rows, removing, key, "left_anti", key_count, lookup.false_hits
            )

        self._rewrite(
            name,
            lookup.partitions | _find_fragmented_partitions(table),
            exclude_deleted,
            adding,
        )
        return lookup.rows.select(*returning) if returning else None

    def amend_and_fetch(
        self,
        name: str,
        *,
        removing: joins.MaterializedKeys,
        adding: DataFrame,
        wanted: DataFrame,
        most: int,
    ) -> DataFrame:
        """Combine ``amend`` and a subsequent ``joins.bloom_prefilter`` using one key lookup.

        The table must have a single-column key. ``wanted`` holds up to ``most`` keys and must
        include every key in ``removing``. Both ``wanted`` and ``adding`` are read twice, so they
        should be materialized. The result is a superset of the updated table's rows whose key is
        in ``wanted``.
        """
        table = self.tables[name]
        (key,), columns = table.layout.key, StructType.fromJson(table.schema).names
        stored_df = self._read(
            table, table.folders, F.col("_metadata.file_path").alias("/file")
        )
        candidates_df = joins.bloom_prefilter(stored_df, key, wanted, key, most)
        candidates_df = candidates_df.select(
            *columns,
            F.regexp_extract("/file", _PARTITION_PATH_PATTERN, 1).alias("/partition"),
        )
        partition_col = F.col("/partition")
        is_deleted = F.col("/removed").isNotNull()
        candidates_df, metrics = scratch.measure(
            candidates_df.join(
                removing.rows.withColumn("/removed", F.lit(True)), key, "left"
            ),
            scratch.spool,
            partitions=F.collect_set(partition_col),
            changed=F.collect_set(F.when(is_deleted, partition_col)),
        )
        stale_partitions = set(
            map(unquote, metrics["changed"])
        ) | _find_fragmented_partitions(table)
        in_stale_partition = partition_col.isin(
            [p for p in metrics["partitions"] if unquote(p) in stale_partitions]
        )
        retained_df = candidates_df.filter(~is_deleted)

        # The rewrite drops all Bloom filter matches; retained rows are reinserted from the spool.
        def exclude_candidates(rows: DataFrame) -> DataFrame:
            return joins.bloom_split(rows, key, wanted, key, most)[1]

        reinserted_df = retained_df.filter(in_stale_partition).select(*columns)
        self._rewrite(
            name,
            stale_partitions,
            exclude_candidates,
            adding.unionByName(reinserted_df),
        )
        return retained_df.select(*columns).unionByName(adding)

    def _rewrite(
        self,
        name: str,
        stale_partitions: set[str],
        row_filter: Callable[[DataFrame], DataFrame],
        adding: DataFrame | None,
    ) -> None:
        """Rewrite stale partitions through ``row_filter`` and append ``adding`` in one write."""
        table = self.tables[name]
        unchanged_folders = [
            folder
            for folder in table.folders
            if partition_of(folder) not in stale_partitions
        ]
        output_df = self._read(table, []) if adding is None else adding
        prepartitioned_df = None
        if stale_partitions:
            stale_df = self._read(
                table, sorted(set(table.folders) - set(unchanged_folders))
            )
            retained_df = row_filter(stale_df)
            if can_broadcast(stale_df):
                # Shuffling this little data is cheap and compacts its small files.
                output_df = output_df.unionByName(retained_df)
            else:
                prepartitioned_df = retained_df
        new_folders, row_count = self._write(
            name, output_df, table.layout, prepartitioned_df
        )
        if unchanged_folders:
            row_count = (
                None
                if stale_partitions or table.rows is None
                else table.rows + row_count
            )
        self.tables[name] = replace(
            table, folders=unchanged_folders + new_folders, rows=row_count
        )

    def _partitions_with_keys_of(
        self,
        table: TableMetadata,
        rows: DataFrame,
        key_count: int | None,
        returning: Sequence[str],
    ) -> _KeyLookupResult:
        """Find the partitions containing the keys, spooling any results that avoid a rescan.

        A key set too large to broadcast must be deduplicated and passed with its ``key_count``.
        """
        layout, key = table.layout, list(table.layout.key)
        stored_df = self._read(
            table, table.folders, F.col("_metadata.file_path").alias("/file")
        )
        stored_df = joins.candidates(stored_df, rows, key, key_count)
        partition_col = F.regexp_extract("/file", _PARTITION_PATH_PATTERN, 1)
        # Pushing down a few IDs skips most rows, so the scan wouldn't see every false positive.
        pushdown_limit = MAX_PUSHDOWN_IDS if layout.lookup_by else 0
        track_false_positives = (
            not can_broadcast(rows.select(*key))
            and pushdown_limit < key_count <= joins.DEFAULT_BLOOM_CAPACITY
        )
        if track_false_positives:
            hits_df = stored_df.join(
                rows.withColumn("/wanted", F.lit(True)), key, "left"
            )
        else:
            hits_df = layout.with_keys_of(stored_df, rows).withColumn(
                "/wanted", F.lit(True)
            )
        if not (track_false_positives or returning):
            partition_rows = hits_df.select(partition_col).distinct().collect()
            return _KeyLookupResult(
                {unquote(partition) for (partition,) in partition_rows}
            )

        is_match = F.col("/wanted").isNotNull()
        columns = dict.fromkeys([*key, *returning, "/wanted"])
        hits_df, metrics = scratch.measure(
            hits_df.select(*columns, partition_col.alias("/partition")),
            scratch.spool,
            partitions=F.collect_set(F.when(is_match, F.col("/partition"))),
            false_hits=F.count_if(~is_match),
        )
        reuse_false_positives = (
            track_false_positives and metrics["false_hits"] <= joins.MOST_FALSE_HITS
        )
        false_positives_df = (
            hits_df.filter(~is_match) if reuse_false_positives else None
        )
        return _KeyLookupResult(
            set(map(unquote, metrics["partitions"])),
            hits_df.filter(is_match),
            false_positives_df,
        )

    def drop_months(self, name: str, start: datetime, end: datetime) -> None:
        """Drop the month partitions that overlap ``[start, end)``. This only changes metadata."""
        table = self.tables[name]
        if not table.layout.month_of:
            raise ValueError(f"{name} isn't kept by month")
        retained_folders = [
            folder
            for folder in table.folders
            if not partition_overlaps_range(folder, start, end)
        ]
        if retained_folders != table.folders:
            self.tables[name] = replace(table, folders=retained_folders, rows=None)

    def drop(self, name: str) -> None:
        """Drop a table from this snapshot if it exists, without deleting its files."""
        self.tables.pop(name, None)

    def save_progress(self, run_id: str) -> None:
        """Record the tables written so far, so that a retry of the same run can resume."""
        progress_dir = _get_progress_dir(self.root, run_id, self.number)
        (progress_dir / _format_manifest_name(len(self.tables))).create_text(
            self._to_json()
        )

    def publish(self) -> Snapshot:
        (self.root / "releases" / _format_manifest_name(self.number)).create_text(
            self._to_json()
        )
        return self.snapshot()

    def snapshot(self) -> Snapshot:
        """Return a snapshot of the current state, isolated from later writes."""
        snapshot = Snapshot(self.root, self.number, dict(self.tables), self.notes)
        snapshot._scans.update(self._scans)
        return snapshot

    def _write(
        self,
        name: str,
        rows: DataFrame,
        layout: TableLayout,
        prepartitioned_df: DataFrame | None = None,
    ) -> tuple[list[str], int]:
        folder = self._store.new_folder(name)
        partitions, row_count = layout.write(
            rows, self.root / folder, prepartitioned_df
        )
        return [
            f"{folder}/{partition}".rstrip("/") for partition in partitions
        ], row_count

    def _to_json(self) -> str:
        tables = {name: asdict(table) for name, table in self.tables.items()}
        return json.dumps({"notes": self.notes, "tables": tables})


class TableStore:
    """Manages the snapshots of a set of tables under a root directory."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.root = StoragePath(spark, root)
        self._own_folders: list[str] = []

    def current(self) -> Snapshot:
        """Return the latest published snapshot, or an empty one if there is none."""
        return self.release(self._latest_number())

    def published(self) -> Snapshot:
        """Like ``current``, but raise ``NothingPublished`` if the store is empty."""
        snapshot = self.current()
        if not snapshot.number:
            raise NothingPublished(f"Nothing has been published in {self.root.uri}")
        return snapshot

    def release(self, number: int) -> Snapshot:
        if number == 0:
            return Snapshot(self.root, 0, {}, {})
        return Snapshot(
            self.root,
            number,
            *_load_manifest(self.root / "releases" / _format_manifest_name(number)),
        )

    def replacement(self, run_id: str | None = None, **notes: Any) -> PendingSnapshot:
        """Start a pending snapshot with no tables.

        If an earlier attempt with the same ``run_id`` and ``notes`` saved its progress and
        nothing has been published since, resume from the tables that attempt wrote.
        """
        number = self._latest_number() + 1
        notes = {**notes, "run_id": run_id}
        tables = {}
        if run_id is not None:
            progress_dir = _get_progress_dir(self.root, run_id, number)
            if manifest_name := progress_dir.last_name("*.json"):
                tables, saved_notes = _load_manifest(progress_dir / manifest_name)
                if saved_notes != notes:
                    raise ValueError(
                        f"Run {run_id} began with other inputs; give a new run id"
                    )
        return PendingSnapshot(self, number, tables, notes)

    def amendment(self, base: Snapshot | None = None, **notes: Any) -> PendingSnapshot:
        """Start a pending snapshot from ``base``, which defaults to the current snapshot."""
        base = self.current() if base is None else base
        return PendingSnapshot(self, base.number + 1, dict(base.tables), notes)

    def new_folder(self, table_name: str) -> str:
        """Allocate a unique directory path for a write to a table."""
        folder = f"tables/{table_name}/{uuid.uuid4().hex}"
        self._own_folders.append(folder)
        return folder

    def unused_folders(self, keep: int = 2) -> list[str]:
        """List the data directories that the last ``keep`` snapshots don't reference.

        A retention job may delete these unless a run is in progress or waiting to be resumed.
        """
        if keep < 1:
            raise ValueError("At least the current release must be kept")
        write_dirs = (
            "/".join(path.split("/")[-3:]) for path in self.root.glob("tables/*/*")
        )
        return [
            f"{self.root.absolute()}/{folder}"
            for folder in self._unused(write_dirs, keep)
        ]

    def erase_own_unused(self) -> None:
        """Delete directories written by this instance that the current snapshot doesn't reference.

        Directories from other runs are never deleted, only listed by ``unused_folders``.
        """
        for folder in self._unused(self._own_folders, keep=1):
            (self.root / folder).delete()

    def _unused(self, write_dirs: Iterable[str], keep: int) -> list[str]:
        """Return the topmost paths at or below ``write_dirs`` unused by the last ``keep`` snapshots."""
        latest_version = self._latest_number()
        retained_snapshots = map(
            self.release, range(max(latest_version - keep, 0) + 1, latest_version + 1)
        )
        tables = [
            table
            for snapshot in retained_snapshots
            for table in snapshot.tables.values()
        ]
        referenced = {folder for table in tables for folder in table.folders}
        ancestors = {
            path.rsplit("/", levels_up)[0]
            for path in referenced
            for levels_up in range(1, path.count("/"))
        }
        unreferenced, pending = [], list(write_dirs)
        while pending:
            folder = pending.pop()
            if folder in ancestors:
                pending += [
                    f"{folder}/{name}" for name in (self.root / folder).names("*=*")
                ]
            elif folder not in referenced:
                unreferenced.append(folder)
        return sorted(unreferenced)

    def _latest_number(self) -> int:
        manifest_name = (self.root / "releases").last_name("*.json")
        return int(manifest_name.removesuffix(".json")) if manifest_name else 0


def _format_manifest_name(number: int) -> str:
    return f"{number:010d}.json"


def _get_progress_dir(root: StoragePath, run_id: str, number: int) -> StoragePath:
    return root / "progress" / f"{number}-{quote(run_id, safe='')}"


def _load_manifest(
    file: StoragePath,
) -> tuple[dict[str, TableMetadata], dict[str, Any]]:
    manifest = json.loads(file.read_text())
    tables = {
        name: TableMetadata.from_json(entry)
        for name, entry in manifest["tables"].items()
    }
    return tables, manifest["notes"]
