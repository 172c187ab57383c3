"""Load the raw tables, either by a full reload from exports or by merging collector deliveries."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchfloor.feeds import FEEDS, Feed
from watchfloor.functions import utc
from watchfloor.operators import deliveries as delivery_ops
from watchfloor.operators import joins, records
from watchfloor.parallel import map_parallel
from watchfloor.plans.layouts import LAYOUTS
from watchfloor.plans.warehouse import Warehouse
from watchfloor.sources import scratch
from watchfloor.sources.layout import TableLayout
from watchfloor.sources.store import Snapshot

log = logging.getLogger(__name__)

# Besides the four feeds, the raw store holds all rejected deliveries and the latest change set.
QUARANTINE_TABLE = "quarantine"
CHANGES_TABLE = "changes"

_QUARANTINE_LAYOUT = TableLayout(
    ["delivery_id"], month_of="extracted_at", shuffled=False
)
# Changes are applied per feed, so each feed reads only its own partition.
_CHANGES_LAYOUT = TableLayout(partition_by=["feed"], shuffled=False)


class LoadRejected(ValueError):
    """Raised when a load violates the raw tables' constraints.

    Attributes:
        violations: The number of invalid rows per feed and violated constraint.
        offered_rows: The number of input rows per feed.
    """

    def __init__(
        self, violations: dict[tuple[str, str], int], input_row_counts: dict[str, int]
    ) -> None:
        summary = ", ".join(
            f"{feed} {rule}: {count}" for (feed, rule), count in violations.items()
        )
        super().__init__(f"Load refused, rows that break each rule: {summary}")
        self.violations = violations
        self.offered_rows = input_row_counts


def write_and_count_violations(
    raw_df: DataFrame, feed: Feed, write_fn: Callable[[DataFrame], DataFrame]
) -> tuple[DataFrame, dict[tuple[str, str], int]]:
    """Write a feed's rows with ``write_fn`` and count the violations of each constraint."""
    count_exprs = {
        rule: F.count_if(is_invalid)
        for rule, is_invalid in records.row_constraints(feed).items()
    }
    written_df, metrics = scratch.measure(raw_df, write_fn, **count_exprs)
    duplicate_counts = records.count_duplicate_ids(
        records.union_raw_tables({feed.name: written_df})
    ).collect()
    metrics |= {records.DUPLICATE_ID: count for _, count in duplicate_counts}
    return written_df, {
        (feed.name, rule): count for rule, count in metrics.items() if count
    }


def reload_raw(
    warehouse: Warehouse,
    exports: Mapping[str, DataFrame],
    extracted_at: datetime,
    run_id: str | None = None,
) -> Snapshot:
    """Overwrite all four raw tables with the exported records, using one extraction timestamp.

    Rows are validated during the write, so the payloads are read only once. Nothing is published
    unless all four feeds pass validation.

    Raises:
        LoadRejected: A feed has a duplicate id, a null column or malformed JSON.
    """
    extracted_at = utc.as_utc(extracted_at)
    pending = warehouse.raw.amendment(
        extracted_at=extracted_at.isoformat(), run_id=run_id
    )
    pending.drop(CHANGES_TABLE)

    def write_and_validate(feed: Feed) -> dict[tuple[str, str], int]:
        raw_df = records.wrap_in_raw_envelope(exports[feed.name], feed, extracted_at)
        write_fn = partial(pending.write, feed.name, layout=LAYOUTS[feed.name])
        return write_and_count_violations(raw_df, feed, write_fn)[1]

    violations = {}
    for feed_violations in map_parallel(warehouse.spark, write_and_validate, FEEDS):
        violations |= feed_violations
    row_counts = {feed.name: pending.rows_written(feed.name) for feed in FEEDS}
    if violations:
        raise LoadRejected(violations, row_counts)
    snapshot = pending.publish()
    log.info("Loaded %s, extracted at %s", row_counts, extracted_at.isoformat())
    return snapshot


def import_raw_tables(
    warehouse: Warehouse, tables: Mapping[str, DataFrame]
) -> Snapshot:
    """Import four raw tables that already meet the constraints, keeping their extraction times."""
    pending = warehouse.raw.amendment()
    pending.drop(CHANGES_TABLE)

    def copy_table(feed: Feed) -> None:
        pending.write(feed.name, tables[feed.name], LAYOUTS[feed.name])

    map_parallel(warehouse.spark, copy_table, FEEDS)
    return pending.publish()


@scratch.tidying_up()
def merge_deliveries(warehouse: Warehouse, deliveries: DataFrame) -> Snapshot:
    """Upsert collector deliveries into the raw tables, keeping each record's latest extraction.

    Invalid deliveries go to the ``quarantine`` table without failing the batch. The snapshot also
    contains ``changes``, the inserted and updated records. Only those are written, along with the
    other rows of the monthly partitions that held their previous versions.
    """
    current = warehouse.raw.published()
    pending = warehouse.raw.amendment(current)
    validated_df = delivery_ops.with_quarantine_reason(deliveries)
    is_valid = F.col("reason").isNull()
    validated_df, metrics = scratch.measure(
        validated_df, scratch.spool, loadable=F.count_if(is_valid)
    )
    changes, change_counts = scratch.measure(
        delivery_ops.changes(
            current, validated_df.filter(is_valid), metrics["loadable"]
        ),
        partial(pending.write, CHANGES_TABLE, layout=_CHANGES_LAYOUT),
        **{feed.name: F.count_if(F.col("feed") == feed.name) for feed in FEEDS},
    )

    def build_upsert_args(feed: Feed) -> tuple:
        feed_changes = records.to_raw_table(changes, feed)
        ids = joins.MaterializedKeys(
            feed_changes.select(feed.id_column), change_counts[feed.name]
        )
        return feed.name, feed_changes, LAYOUTS[feed.name], ids

    upserts = list(map(build_upsert_args, FEEDS))
    upserts.append(
        (
            QUARANTINE_TABLE,
            validated_df.filter(~is_valid).distinct(),
            _QUARANTINE_LAYOUT,
        )
    )
    map_parallel(warehouse.spark, lambda args: pending.upsert(*args), upserts)
    snapshot = pending.publish()
    log.info("Merged %d new or changed records", snapshot.rows_written(CHANGES_TABLE))
    return snapshot


def get_merge_outcomes(snapshot: Snapshot) -> DataFrame:
    """Return every record of a merged snapshot with its outcome: inserted, updated or kept."""
    outcomes = snapshot[CHANGES_TABLE].select(*records.RECORD_KEY, "outcome")
    merged = records.with_payload_digest(records.union_raw_tables(snapshot))
    joined = joins.sparse_join(merged, outcomes, records.RECORD_KEY, "left")
    return joined.fillna({"outcome": "kept"})
