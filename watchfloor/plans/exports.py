"""Export incident evidence and row-level changes between snapshots from a warehouse.

Both exports read only published tables and modify none. Each export is a separate table store, so
it is published atomically, and exporting to the same path again overwrites it.
"""

from __future__ import annotations

import logging
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from watchfloor.feeds import CASES
from watchfloor.operators import changes, evidence, joins
from watchfloor.operators.kpis import KPI_KEY, SHIFT_KEY, VOLUME_KEY
from watchfloor.parallel import map_parallel
from watchfloor.plans.warehouse import Warehouse
from watchfloor.sources import scratch
from watchfloor.sources.layout import TableLayout
from watchfloor.sources.store import NothingPublished, Snapshot, TableStore

log = logging.getLogger(__name__)

EVIDENCE = "evidence"
_EVIDENCE_LAYOUT = TableLayout(
    partition_by=["scope"], sort_by=[CASES.id_column, "item_number"]
)

# The columns that uniquely identify a row in each serving table.
ROW_KEYS = {
    "fact_incidents": ("source_case_id",),
    "fact_alerts": ("source_alert_id", "system_id", "linked_case_id"),
    "fact_automation_runs": ("source_run_id",),
    "fact_customer_systems": ("system_id",),
    "kpi_monthly": KPI_KEY,
    "alert_volume_by_source_monthly": VOLUME_KEY,
    "alert_reviews_by_shift": SHIFT_KEY,
}
# Redundant with ``runtime_seconds``.
_DIFF_IGNORED_COLUMNS = ("runtime_interval",)


@dataclass(frozen=True)
class EvidenceReport:
    """Summary counts for an evidence export. A record is counted once per related case."""

    exported_records: int
    withheld_records: int
    unknown_ids: int


def tenant_scope(tenant: Column | str) -> Column:
    """Return a tenant's partition value, which is path-safe for any id, even an empty one."""
    return F.concat(F.lit("tenant-"), F.url_encode(tenant))


@scratch.tidying_up()
def export_evidence(
    warehouse: Warehouse, case_ids: DataFrame, root: str
) -> EvidenceReport:
    """Export the unmodified raw records related to the given incidents, partitioned by tenant.

    ``case_ids`` holds any number of ``source_case_id`` values; duplicates and nulls are dropped.
    Records that belong to a different tenant than their case are withheld.
    """
    tables = warehouse.tables()
    case_key = CASES.id_column
    row_count = F.count("*")
    requested_ids = case_ids.select(case_key).dropna().distinct()
    requested_ids, request_metrics = scratch.measure(
        requested_ids, scratch.spool, ids=row_count
    )
    cases = joins.fetch_by_keys(tables["stg_cases"], case_key, requested_ids)
    cases, case_metrics = scratch.measure(cases, scratch.spool, ids=row_count)
    related_tables = (
        tables[name] for name in ("stg_alerts", "stg_runs", "stg_systems")
    )
    related_df, related_metrics = scratch.measure(
        evidence.find_related_records(cases, *related_tables),
        scratch.spool,
        withheld=F.count_if("foreign"),
    )
    evidence_df = evidence.fetch_evidence(related_df.filter(~F.col("foreign")), tables)

    pending = TableStore(warehouse.spark, root).replacement()
    pending.write(
        EVIDENCE,
        evidence_df.withColumn("scope", tenant_scope("tenant_id")),
        _EVIDENCE_LAYOUT,
    )
    unknown_count = request_metrics["ids"] - case_metrics["ids"]
    report = EvidenceReport(
        pending.rows_written(EVIDENCE), related_metrics["withheld"], unknown_count
    )
    pending.notes.update(asdict(report))
    pending.publish()
    log.info("Exported evidence to %s: %s", root, asdict(report))
    return report


def read_evidence(
    spark: SparkSession, root: str, tenant: str | None = None
) -> DataFrame:
    """Read exported evidence. If ``tenant`` is given, only that tenant's partition is scanned."""
    evidence_df = TableStore(spark, root).published()[EVIDENCE]
    if tenant is not None:
        evidence_df = evidence_df.filter(F.col("scope") == tenant_scope(F.lit(tenant)))
    return evidence_df.drop("scope")


@scratch.tidying_up()
def export_changes(
    warehouse: Warehouse, root: str, since: int, until: int | None = None
) -> Snapshot:
    """Export the serving tables' inserts, updates and deletes between two analytics snapshots.

    ``until`` defaults to the current snapshot. Directories shared by both snapshots are skipped, so
    after an incremental refresh only the rewritten months are compared. Sync a downstream replica
    with ``changes.apply_changes``. The result's ``notes["counts"]`` holds per-table change counts.
    """
    latest = warehouse.analytics.published().number
    until = latest if until is None else until
    if not 1 <= min(since, until) <= max(since, until) <= latest:
        raise NothingPublished(
            f"The analytics of {warehouse.root} have releases 1 to {latest}"
        )
    before = warehouse.analytics.release(since)
    after = warehouse.analytics.release(until)
    pending = TableStore(warehouse.spark, root).replacement(since=since, until=until)

    def export_table_changes(name: str) -> dict[str, int]:
        old_df = before.apart_from(after, name)
        new_df = after.apart_from(before, name)
        diff_df = changes.diff_rows(
            old_df, new_df, ROW_KEYS[name], _DIFF_IGNORED_COLUMNS
        )
        counts = {
            change_type: F.count_if(F.col("change") == change_type)
            for change_type in changes.CHANGE_TYPES
        }
        return scratch.measure(diff_df, lambda df: pending.write(name, df), **counts)[1]

    pending.notes["counts"] = dict(
        zip(ROW_KEYS, map_parallel(warehouse.spark, export_table_changes, ROW_KEYS))
    )
    snapshot = pending.publish()
    log.info(
        "Changes from release %d to %d: %s", since, until, snapshot.notes["counts"]
    )
    return snapshot
