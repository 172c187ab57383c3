"""Backfill a range of months in the raw tables from exports, leaving other months unchanged.

Polls can only insert and update records. When a collector was down or delivered bad data, or a
product has purged records, the products' own exports are the source of truth. A full reload would
rewrite every year of history and force a rebuild. A backfill overwrites only its monthly partitions
and records the rows that actually changed, so the next refresh parses only those.

Old and new rows are compared by hash, so unchanged payloads need no shuffle.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import UTC, date, datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchfloor.feeds import FEEDS, Feed
from watchfloor.functions import utc
from watchfloor.operators import joins, records
from watchfloor.parallel import map_parallel
from watchfloor.plans.ingest import (
    CHANGES_TABLE,
    LoadRejected,
    get_merge_outcomes,
    write_and_count_violations,
)
from watchfloor.plans.warehouse import Warehouse
from watchfloor.sources import scratch
from watchfloor.sources.store import PendingSnapshot, Snapshot

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Months:
    """An inclusive range of whole UTC months, from the month of ``first`` to that of ``last``."""

    first: date
    last: date

    def __post_init__(self) -> None:
        if self.end <= self.start:
            raise ValueError("The last month lies before the first")

    @property
    def start(self) -> datetime:
        return datetime(self.first.year, self.first.month, 1, tzinfo=UTC)

    @property
    def end(self) -> datetime:
        """The exclusive upper bound: the start of the month after the last one."""
        year_offset, month = divmod(self.last.month, 12)
        return datetime(self.last.year + year_offset, month + 1, 1, tzinfo=UTC)

    def exclude(self, timestamp: Column) -> Column:
        """Return whether a timestamp is outside the range, or null if the timestamp is null."""
        return (timestamp < utc.instant(self.start)) | (
            timestamp >= utc.instant(self.end)
        )


def _select_incoming_rows(
    export_df: DataFrame, existing_df: DataFrame, feed: Feed, months: Months
) -> DataFrame:
    """Select the exported rows in the range, plus those that moved out of it since being stored.

    Rows with a null event time could belong to any month, so they are included and fail validation.
    """
    key = feed.id_column
    event_time = F.col("source_event_time")
    in_range_df = export_df.filter(event_time.isNull() | ~months.exclude(event_time))
    missing_keys = scratch.spool(
        existing_df.select(key).join(in_range_df.select(key), key, "left_anti")
    )
    return in_range_df.unionByName(
        joins.fetch_by_keys(
            export_df.filter(months.exclude(event_time)), key, missing_keys
        )
    )


def _find_changed_keys(
    existing_df: DataFrame, incoming_df: DataFrame, key: str
) -> DataFrame:
    """Return changed keys, flagged ``was_stored`` if existing and ``is_offered`` if incoming."""

    def hash_rows(df: DataFrame, hash_col: str) -> DataFrame:
        routing_columns = df.drop(
            key, "source_event_time", "extracted_at", "payload"
        ).columns
        envelope = F.to_json(
            F.struct(*routing_columns, F.unix_micros("source_event_time").alias("at"))
        )
        return df.select(
            key, F.unhex(F.sha2(F.concat(envelope, "payload"), 256)).alias(hash_col)
        )

    old_hash, new_hash = F.col("old"), F.col("new")
    return (
        hash_rows(existing_df, "old")
        .join(hash_rows(incoming_df, "new"), key, "full")
        .filter(~old_hash.eqNullSafe(new_hash))
        .select(
            key,
            old_hash.isNotNull().alias("was_stored"),
            new_hash.isNotNull().alias("is_offered"),
        )
    )


def _overwrite_months(
    pending: PendingSnapshot, feed: Feed, incoming_df: DataFrame, months: Months
) -> DataFrame:
    """Overwrite a feed's monthly partitions with the incoming rows and return the change records."""
    key = feed.id_column
    existing_df = pending.during(feed.name, months.start, months.end)
    changed_keys = scratch.spool(_find_changed_keys(existing_df, incoming_df, key))

    pending.drop_months(feed.name, months.start, months.end)
    # Only a record that is new to this range can have an earlier version in another month.
    new_keys = changed_keys.filter("NOT was_stored")
    moved_in_keys = scratch.spool(
        joins.fetch_by_keys(pending[feed.name].select(key), key, new_keys)
    )
    pending.amend(
        feed.name,
        removing=None if moved_in_keys.isEmpty() else moved_in_keys,
        adding=incoming_df,
    )

    def fetch_records(df: DataFrame, keys_df: DataFrame) -> DataFrame:
        return records.union_raw_tables(
            {feed.name: joins.fetch_by_keys(df, key, keys_df)}
        )

    updated_keys = (
        changed_keys.filter("was_stored AND is_offered")
        .select(key)
        .union(moved_in_keys)
    )
    inserted_keys = new_keys.join(moved_in_keys, key, "left_anti")
    return (
        records.to_deletions(
            fetch_records(existing_df, changed_keys.filter("NOT is_offered"))
        )
        .unionByName(
            fetch_records(incoming_df, updated_keys).withColumn(
                "outcome", F.lit("updated")
            )
        )
        .unionByName(
            fetch_records(incoming_df, inserted_keys).withColumn(
                "outcome", F.lit("inserted")
            )
        )
    )


@scratch.tidying_up()
def backfill_months(
    warehouse: Warehouse,
    exports: Mapping[str, DataFrame],
    months: Months,
    extracted_at: datetime,
) -> Snapshot:
    """Overwrite a range of months in the raw tables from exports, and publish all feeds atomically.

    ``exports`` holds the feeds to reload, by name; other feeds are unchanged. A record that is
    stored in these months but missing from its export is deleted, though a later poll can reinsert
    it. A record whose event time has moved into or out of the range is moved, never duplicated.
    All other exported records are ignored, so an export may cover more than the range.

    Every reloaded row gets the new extraction time, so older polls can't undo the backfill. Only
    rows whose content differs count as changes, so a rerun leaves the analytics unchanged.

    Raises:
        LoadRejected: The incoming rows have a duplicate id, a null column or malformed JSON.
    """
    feeds = [feed for feed in FEEDS if feed.name in exports]
    if not feeds or len(feeds) < len(exports):
        raise ValueError(f"Give exports of one or more feeds, not of {sorted(exports)}")
    raw = warehouse.raw.published()

    def load_and_validate(feed: Feed) -> tuple[DataFrame, dict[tuple[str, str], int]]:
        export_df = records.wrap_in_raw_envelope(exports[feed.name], feed, extracted_at)
        existing_df = raw.during(feed.name, months.start, months.end)
        return write_and_count_violations(
            _select_incoming_rows(export_df, existing_df, feed, months),
            feed,
            scratch.spool,
        )

    incoming_by_feed, violations = {}, {}
    for feed, (incoming_df, feed_violations) in zip(
        feeds, map_parallel(warehouse.spark, load_and_validate, feeds)
    ):
        incoming_by_feed[feed] = incoming_df
        violations |= feed_violations
    if violations:
        raise LoadRejected(
            violations, {feed.name: incoming_by_feed[feed].count() for feed in feeds}
        )

    pending = warehouse.raw.amendment(raw)
    changes = map_parallel(
        warehouse.spark,
        lambda feed: _overwrite_months(pending, feed, incoming_by_feed[feed], months),
        feeds,
    )
    pending.write(CHANGES_TABLE, reduce(DataFrame.unionByName, changes))
    snapshot = pending.publish()
    log.info(
        "The backfill inserted, updated or deleted %d records",
        snapshot.rows_written(CHANGES_TABLE),
    )
    return snapshot


def backfill_outcomes(snapshot: Snapshot) -> DataFrame:
    """Return every record from before or after a backfill as inserted, updated, kept or deleted."""
    deleted_df = snapshot[CHANGES_TABLE].filter(F.col("outcome") == records.DELETED)
    return get_merge_outcomes(snapshot).unionByName(
        records.with_payload_digest(deleted_df)
    )
