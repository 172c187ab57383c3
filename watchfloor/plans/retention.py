"""Data retention: archive expired records and permanently delete an offboarded tenant's data."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchfloor.feeds import ALERTS, CASES, FEEDS, RUNS, Feed
from watchfloor.functions import utc
from watchfloor.layers import STAGING_TABLE_BY_FEED
from watchfloor.operators import records, staging
from watchfloor.parallel import map_parallel
from watchfloor.plans.build import draft_analytics
from watchfloor.plans.ingest import CHANGES_TABLE
from watchfloor.plans.warehouse import Warehouse
from watchfloor.rules import Rules
from watchfloor.sources import scratch
from watchfloor.sources.files import StoragePath, create_append_writer
from watchfloor.sources.layout import TableLayout
from watchfloor.sources.readers import resolve_table_path
from watchfloor.sources.store import PendingSnapshot, Snapshot, TableStore

log = logging.getLogger(__name__)

ARCHIVE_TABLE = "archived_records"
_ARCHIVE_LAYOUT = TableLayout(
    records.RECORD_KEY, ["feed", "event_month"], lookup_by="record_id"
)


@dataclass(frozen=True)
class OffboardingResult:
    """The number of rows removed per table, and the directories that still have to be deleted."""

    rows_removed: dict[str, int]
    left_to_delete: list[str]


def _find_expired_ids(
    raw: Mapping[str, DataFrame], cutoff: datetime
) -> dict[Feed, DataFrame]:
    """Return the ids of pre-cutoff records that no retained case needs. Systems never expire."""
    before_cutoff = F.col("source_event_time") < utc.instant(cutoff)
    closed_before_cutoff = (F.col("status") == "closed") & (
        F.col("closed_at") < utc.instant(cutoff)
    )
    columns = ("status", "closed_at", "source_alert_ref")
    cases = staging.stage(CASES, raw[CASES.name], *columns, keep=["source_event_time"])
    cases = scratch.spool(
        cases.withColumn(
            "expires", (before_cutoff & closed_before_cutoff).eqNullSafe(True)
        )
    )
    retained_cases = cases.filter("NOT expires")
    referenced_alert_ids = retained_cases.select(
        F.col("source_alert_ref").alias(ALERTS.id_column)
    ).distinct()
    runs = staging.stg_runs(raw[RUNS.name].filter(before_cutoff), "case_id")
    expired = {
        CASES: cases.filter("expires"),
        ALERTS: raw[ALERTS.name]
        .filter(before_cutoff)
        .join(referenced_alert_ids, ALERTS.id_column, "left_anti"),
        RUNS: runs.join(
            retained_cases, F.col("case_id") == F.col(CASES.id_column), "left_anti"
        ),
    }
    return {feed: df.select(feed.id_column) for feed, df in expired.items()}


@scratch.tidying_up()
def archive_expired(warehouse: Warehouse, cutoff: datetime) -> None:
    """Move raw records older than the cutoff to the archive, unless they are still needed.

    Systems are retained, as are cases not closed before the cutoff, alerts referenced by a retained
    case and runs that reference one. The archive is published first and keeps one row per record,
    so a job that fails before publishing the raw tables is safe to rerun.

    Only the monthly partitions that lose records are rewritten, and the next ``refresh_analytics``
    removes those records from the analytics without a full rebuild.
    """
    raw = warehouse.raw.published()
    before_cutoff = F.col("source_event_time") < utc.instant(cutoff)
    ids_by_feed = _find_expired_ids(raw, cutoff)
    expired_ids = dict(
        zip(
            ids_by_feed,
            map_parallel(warehouse.spark, scratch.spool, ids_by_feed.values()),
        )
    )

    def get_expired_rows(feed: Feed) -> DataFrame:
        candidates = raw.during(feed.name, None, cutoff).filter(before_cutoff)
        return candidates.join(expired_ids[feed], feed.id_column, "left_semi")

    expired_df = records.union_raw_tables(
        {feed.name: get_expired_rows(feed) for feed in expired_ids}
    )
    archive_df = expired_df.withColumn("event_month", utc.month_of("source_event_time"))
    pending_archive = warehouse.archive.amendment()
    pending_archive.upsert(ARCHIVE_TABLE, archive_df, _ARCHIVE_LAYOUT)
    pending_archive.publish()

    pending_raw = warehouse.raw.amendment(raw)

    def delete_expired(feed: Feed) -> int:
        if feed in expired_ids and not expired_ids[feed].isEmpty():
            pending_raw.amend(feed.name, removing=expired_ids[feed])
        archived_count = raw.rows_written(feed.name) - pending_raw.rows_written(
            feed.name
        )
        log.info(
            "%s: %d archived, %d held",
            feed.name,
            archived_count,
            pending_raw[feed.name].filter(before_cutoff).count(),
        )
        return archived_count

    if sum(map_parallel(warehouse.spark, delete_expired, FEEDS)):
        pending_raw.write(CHANGES_TABLE, records.to_deletions(expired_df))
        pending_raw.publish()


def get_retention_outcomes(warehouse: Warehouse, cutoff: datetime) -> DataFrame:
    """Return every record with its ``outcome``: archived, held (old but retained) or recent."""
    before_cutoff = F.col("source_event_time") < utc.instant(cutoff)
    raw_df = records.union_raw_tables(warehouse.raw.published())
    outcome_dfs = [
        raw_df.withColumn("outcome", F.when(before_cutoff, "held").otherwise("recent"))
    ]
    if archive := warehouse.archive.current():
        outcome_dfs.append(
            archive[ARCHIVE_TABLE].select(
                *raw_df.columns, F.lit("archived").alias("outcome")
            )
        )
    return reduce(DataFrame.unionByName, outcome_dfs)


def _contains_tenant(tenant: str, tables: list[DataFrame]) -> bool:
    tenant_ids = reduce(
        DataFrame.union, (table.select("tenant_id") for table in tables)
    )
    return not tenant_ids.filter(F.col("tenant_id") == tenant).isEmpty()


def _export_missing_rows(rows: DataFrame, path: str) -> None:
    """Append rows to the table at ``path``, skipping any that a previous attempt already wrote."""
    if StoragePath(rows.sparkSession, path).exists():
        rows = rows.exceptAll(rows.sparkSession.read.schema(rows.schema).parquet(path))
    create_append_writer(rows).parquet(path)


def _export_and_remove_tenant(
    store: TableStore, snapshot: Snapshot, tenant: str, handover: str
) -> PendingSnapshot:
    """Export a tenant's rows from each table and write the remaining rows to a pending snapshot."""
    pending = store.amendment(snapshot)
    is_tenant_row = F.col("tenant_id").eqNullSafe(tenant)
    pending.drop(CHANGES_TABLE)

    def export_and_rewrite(name: str) -> None:
        _export_missing_rows(
            snapshot[name].filter(is_tenant_row), resolve_table_path(handover, name)
        )
        pending.write(
            name, snapshot[name].filter(~is_tenant_row), snapshot.tables[name].layout
        )

    map_parallel(store.root.spark, export_and_rewrite, list(pending))
    return pending


def _purge_old_versions(warehouse: Warehouse, tenant: str) -> list[str]:
    """If unused directories contain the tenant, delete those this run wrote and return the rest."""
    unused_paths = warehouse.unused_folders(keep=1)
    reader = warehouse.spark.read.schema("tenant_id string").option(
        "recursiveFileLookup", True
    )
    if not _contains_tenant(tenant, [reader.parquet(*unused_paths)]):
        return []
    # A merge that no refresh has applied yet still needs the preceding raw snapshot.
    if (
        warehouse.analytics.current().notes["raw_release"]
        == warehouse.raw.current().number
    ):
        warehouse.raw.erase_own_unused()
    warehouse.analytics.erase_own_unused()
    warehouse.archive.erase_own_unused()
    return warehouse.unused_folders(keep=1)


def offboard_tenant(
    warehouse: Warehouse, tenant: str, handover: str
) -> OffboardingResult:
    """Export a tenant's records to ``handover`` and remove the tenant from every warehouse table.

    The analytics are rebuilt, since other tenants' facts may have joined to the tenant's records.
    Nothing is published until all writes finish. The analytics snapshot, which references its raw
    snapshot, then switches readers to all sixteen tables atomically. The job is safe to rerun after
    a failure. Removing a tenant that has no rows is a no-op.

    Earlier table versions still contain the tenant. Those written by this ``warehouse`` instance
    are deleted. The library never deletes data written by another run, so the tenant's rows are
    fully erased only once the directories in ``left_to_delete`` have been deleted too.
    """
    raw = warehouse.raw.published()
    analytics = warehouse.analytics.published()
    store_snapshots = [(warehouse.raw, raw)]
    if archive := warehouse.archive.current():
        store_snapshots.append((warehouse.archive, archive))
    rows_removed = dict.fromkeys([*raw, *archive, *analytics], 0)
    rows_removed.pop(CHANGES_TABLE, None)

    staging_tables = [analytics[name] for name in STAGING_TABLE_BY_FEED.values()]
    if _contains_tenant(tenant, [*raw.values(), *archive.values(), *staging_tables]):
        pending_snapshots = [
            _export_and_remove_tenant(*pair, tenant, handover)
            for pair in store_snapshots
        ]
        pending_snapshots.append(
            draft_analytics(
                warehouse, pending_snapshots[0], Rules(**analytics.notes["rules"])
            )
        )
        published = [pending.publish() for pending in pending_snapshots]
        for before, after in zip(
            [*(snapshot for _, snapshot in store_snapshots), analytics], published
        ):
            for name in after:
                rows_removed[name] = before.rows_written(name) - after.rows_written(
                    name
                )
    log.info("Rows removed with tenant %s: %s", tenant, rows_removed)

    remaining_paths = _purge_old_versions(warehouse, tenant)
    if remaining_paths:
        log.warning(
            "%d folders of earlier runs must be deleted to erase %s",
            len(remaining_paths),
            tenant,
        )
    return OffboardingResult(rows_removed, remaining_paths)
