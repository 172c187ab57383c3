"""Validate collector deliveries and resolve the latest version of each record.

Collectors keep polling between full loads. Deliveries can be duplicated, out of order or
malformed, and a record can have any number of versions. Deduplication uses partial aggregation,
so even a heavily redelivered record shuffles only one row per task.
"""

from __future__ import annotations

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchfloor.feeds import ALERTS, FEEDS, Feed
from watchfloor.functions import utc
from watchfloor.operators import joins, records, staging, timelines
from watchfloor.operators.payloads import unreadable_fields
from watchfloor.operators.records import RECORD_COLUMNS, RECORD_KEY
from watchfloor.parallel import map_parallel
from watchfloor.sources import scratch
from watchfloor.sources.layout import collect_pushdown_ids

# Record versions are ordered by extraction time, with the delivery id as the tiebreaker.
VERSION_COLUMNS = ("extracted_at", "delivery_id")
ALERT_STATE_COLUMNS = ("severity", "triage_status", "resolution", "reviewed_by")


def find_payload_type_errors(deliveries: DataFrame) -> DataFrame:
    """Return one row per delivery and payload ``field`` whose value would make a rebuild fail."""
    checked = deliveries.select("*", unreadable_fields(FEEDS))
    # Nest the conditions so that only the few payloads with errors are parsed a second time.
    invalid_fields = F.when(
        F.array_size("unreadable_fields") > 0,
        F.when(~records.has_invalid_json(), F.col("unreadable_fields")),
    )
    errors = checked.select(
        "delivery_id", *RECORD_KEY, F.explode(invalid_fields).alias("field")
    )
    return errors.distinct()


def with_quarantine_reason(
    deliveries: DataFrame, feeds: Sequence[Feed] = FEEDS
) -> DataFrame:
    """Add each delivery's first matching quarantine ``reason``, or null if it is valid."""
    reason = (
        F.when(~F.col("feed").isin([feed.name for feed in feeds]), "unknown_feed")
        .when(
            reduce(operator.or_, records.record_not_null_constraints().values()),
            "missing_field",
        )
        .when(records.has_invalid_json(), records.INVALID_JSON)
        .when(F.array_size("unreadable_fields") > 0, "unreadable_value")
    )
    checked = deliveries.select("*", unreadable_fields(tuple(feeds)))
    return checked.select(*deliveries.columns, reason.alias("reason"))


def deduplicate_deliveries(deliveries: DataFrame) -> DataFrame:
    """Deduplicate on ``delivery_id`` and add the number of ``copies`` received.

    Rows with the same id are treated as duplicates. The result is partitioned by that id, so a
    subsequent join on it needs no extra shuffle.
    """
    any_row = F.any_value(F.struct(*deliveries.drop("delivery_id").columns)).alias(
        "one"
    )
    deduplicated = deliveries.groupBy("delivery_id").agg(
        any_row, F.count("*").alias("copies")
    )
    return deduplicated.select("delivery_id", "one.*", "copies")


def accepted(deliveries: DataFrame, feeds: Sequence[Feed] = FEEDS) -> DataFrame:
    """Return the deliveries for the given feeds that pass validation."""
    selected = deliveries.filter(F.col("feed").isin([feed.name for feed in feeds]))
    return (
        with_quarantine_reason(selected, feeds)
        .filter(F.col("reason").isNull())
        .drop("reason")
    )


def staged(deliveries: DataFrame, feed: Feed, *columns: str) -> DataFrame:
    """Return a feed's valid deliveries as staging rows, with ``VERSION_COLUMNS`` appended."""
    raw = records.to_raw_table(accepted(deliveries, [feed]), feed, "delivery_id")
    return staging.stage(feed, raw, *columns, keep=VERSION_COLUMNS)


def get_latest_records(
    versions: DataFrame, keys: Sequence[str], order: Column | None = None
) -> DataFrame:
    """Return the row with the greatest ``order`` per key, using ``VERSION_COLUMNS`` by default."""
    order = F.struct(*VERSION_COLUMNS) if order is None else order
    non_key_values = F.struct(*(name for name in versions.columns if name not in keys))
    latest = versions.groupBy(*keys).agg(
        F.max_by(non_key_values, order).alias("chosen")
    )
    return latest.select(*keys, "chosen.*").select(*versions.columns)


def changes(
    raw: Mapping[str, DataFrame],
    valid_deliveries: DataFrame,
    delivery_count: int | None = None,
) -> DataFrame:
    """Return the records to upsert into the raw tables from the valid deliveries.

    Only a record's latest delivery is used. It updates an existing row only if it was extracted
    later, so applying the same deliveries again is idempotent. Small batches push their ids down
    as a filter; larger ones scan the existing ids. Pass ``delivery_count`` to avoid a count.
    """
    existing = records.union_raw_tables(raw).select(
        *RECORD_KEY, F.col("extracted_at").alias("stored_at")
    )
    if (ids := collect_pushdown_ids(valid_deliveries, "record_id")) is not None:
        existing = existing.filter(F.col("record_id").isin(ids))
    latest = get_latest_records(valid_deliveries, RECORD_KEY)
    # A single Bloom filter prunes unmatched ids from all feeds before the shuffle. A semi join
    # would be planned separately for each feed, and each one would rescan the deliveries.
    key_hash = {joins.KEY_HASH_COLUMN: F.xxhash64(*RECORD_KEY)}
    existing = existing.withColumns(key_hash)
    incoming = valid_deliveries.withColumns(key_hash)
    existing = joins.bloom_prefilter(
        existing, joins.KEY_HASH_COLUMN, incoming, joins.KEY_HASH_COLUMN, delivery_count
    )
    outcome = F.when(F.col("stored_at").isNull(), "inserted").when(
        F.col("extracted_at") > F.col("stored_at"), "updated"
    )
    return (
        latest.join(existing, list(RECORD_KEY), "left")
        .select(*RECORD_COLUMNS, outcome.alias("outcome"))
        .filter(F.col("outcome").isNotNull())
    )


def collection_lag(
    raw: Mapping[str, DataFrame],
    deliveries: DataFrame,
    late_after_minutes: int = 24 * 60,
) -> DataFrame:
    """Summarize the lag from event time to first extraction of new records, per feed and tenant."""
    lag_fields = F.struct("tenant_id", "source_event_time", "extracted_at")
    first_seen = (
        accepted(deliveries)
        .groupBy(*RECORD_KEY)
        .agg(F.min_by(lag_fields, F.struct(*VERSION_COLUMNS)).alias("first"))
        .join(
            joins.disable_broadcast(records.union_raw_tables(raw)),
            list(RECORD_KEY),
            "left_anti",
        )
        .select("feed", "first.*")
    )
    lag = utc.minutes_between("source_event_time", "extracted_at")
    total_lag = utc.sum_minutes("source_event_time", "extracted_at")
    return first_seen.groupBy("feed", "tenant_id").agg(
        F.count("*").alias("new_records"),
        F.count_if(lag > late_after_minutes).alias("late_records"),
        (total_lag / F.count("*")).alias("mean_lag_minutes"),
        F.max(lag).alias("max_lag_minutes"),
    )


def alert_state_history(raw_alerts: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each alert's triage state.

    Versions are ordered by extraction time, not arrival time. On a tie, the existing raw row takes
    precedence, followed by the latest delivery.
    """
    key = ["source_alert_id"]
    history_columns = (
        *key,
        F.col("extracted_at").alias("valid_from"),
        *ALERT_STATE_COLUMNS,
    )
    parsed = staging.stage(
        ALERTS, raw_alerts, *ALERT_STATE_COLUMNS, keep=["extracted_at"]
    )
    incoming = staged(deliveries, ALERTS, *ALERT_STATE_COLUMNS).select(
        *history_columns, "delivery_id"
    )
    existing, incoming = map_parallel(
        raw_alerts.sparkSession,
        scratch.spool,
        [parsed.select(*history_columns), incoming],
    )

    # Most alerts are never polled again. They have a single state and skip the sort below.
    incoming_ids = incoming.select(*key).distinct()
    unchanged = existing.join(incoming_ids, key, "left_anti")
    versions = incoming.unionByName(
        existing.join(incoming_ids, key, "left_semi"), allowMissingColumns=True
    )

    precedence = F.struct(F.col("delivery_id").isNull(), "delivery_id")
    snapshots = get_latest_records(versions, [*key, "valid_from"], precedence).drop(
        "delivery_id"
    )
    states = timelines.filter_state_changes(
        snapshots, key, "valid_from", F.struct(*ALERT_STATE_COLUMNS)
    )
    periods = timelines.to_periods(states, key, "valid_from", "valid_to")
    return periods.unionByName(unchanged, allowMissingColumns=True).select(
        *key,
        "valid_from",
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
        *ALERT_STATE_COLUMNS,
    )
