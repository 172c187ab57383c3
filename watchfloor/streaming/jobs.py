"""Streaming jobs that incrementally update tables from collector deliveries.

Each job takes the input stream, a root directory for its tables and, to run continuously, a
trigger interval. Deliveries can arrive months late, so there are no watermarks and no late data is
dropped. Every write is an idempotent upsert, so arrival order, duplicates, batch boundaries and
restarts don't affect the result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from watchfloor.feeds import ALERTS, CASES
from watchfloor.functions import utc
from watchfloor.operators import joins
from watchfloor.operators.deliveries import VERSION_COLUMNS, get_latest_records, staged
from watchfloor.operators.inventory import HOST_KEY
from watchfloor.plans import landing
from watchfloor.sources import scratch
from watchfloor.sources.layout import TableLayout
from watchfloor.sources.store import PendingSnapshot, TableStore
from watchfloor.streaming import runner

CURRENT_ALERTS = "current_alerts"
ALERT_VOLUME_HOURLY = "alert_volume_hourly"
ESCALATIONS = "escalations"
UNKNOWN_HOSTS = "unknown_hosts"
_UNKNOWN_HOST_ALERTS = "unknown_host_alerts"

_ESCALATION_KEY = ["source_case_id", "source_alert_id"]
_HOURLY_VOLUME_KEY = ["hour_start", "tenant_id", "source_product"]

# Internal timestamp column, stored only to partition a table by month.
_PARTITION_TIME_COLUMN = "filed_at"
_LAYOUTS = {
    CURRENT_ALERTS: TableLayout(
        ["source_alert_id"], month_of="event_at", lookup_by="source_alert_id"
    ),
    ALERT_VOLUME_HOURLY: TableLayout(_HOURLY_VOLUME_KEY, month_of="hour_start"),
    ESCALATIONS: TableLayout(
        _ESCALATION_KEY, month_of=_PARTITION_TIME_COLUMN, lookup_by="source_case_id"
    ),
    UNKNOWN_HOSTS: TableLayout(HOST_KEY),
    _UNKNOWN_HOST_ALERTS: TableLayout(
        [*HOST_KEY, "source_alert_id"],
        month_of=_PARTITION_TIME_COLUMN,
        lookup_by="source_alert_id",
    ),
}


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a job's output table as of its last completed micro-batch."""
    return TableStore(spark, root).published()[name].drop(_PARTITION_TIME_COLUMN)


def _create_batch_writer(
    root: str, update_fn: Callable[[PendingSnapshot, DataFrame], object]
) -> runner.BatchWriter:
    """Create a batch writer that publishes all changes made by ``update_fn`` as one snapshot."""
    last_published = None

    @scratch.tidying_up()
    def write_batch(batch: DataFrame) -> None:
        nonlocal last_published
        draft = TableStore(batch.sparkSession, root).amendment(last_published)
        update_fn(draft, batch)
        last_published = draft.publish()

    return write_batch


def _upsert(draft: PendingSnapshot, name: str, rows: DataFrame) -> None:
    draft.upsert(name, scratch.spool(rows) if name in draft else rows, _LAYOUTS[name])


def _upsert_max_by_key(
    draft: PendingSnapshot, batch: DataFrame, *, name: str, order: Sequence[Column]
) -> None:
    """Upsert the top row per key by ``order`` if the key is new or the stored row ranks lower."""
    layout = _LAYOUTS[name]
    key = list(layout.key)
    rank = F.struct(
        *(column.alias(f"rank_{index}") for index, column in enumerate(order))
    )
    incoming_df = get_latest_records(batch, key, rank)
    if name not in draft:
        draft.write(name, incoming_df, layout)
        return
    # Materialise the batch so that its size is known and, if it is small, its keys are broadcast
    # to the table scan. The scan also skips files in which no row can outrank an incoming one.
    incoming_df = scratch.spool(incoming_df)
    existing_df = draft[name].filter(
        order[0] >= incoming_df.agg(F.min(order[0])).scalar()
    )
    existing_ranks_df = layout.with_keys_of(existing_df, incoming_df).select(
        *key, rank.alias("rival")
    )
    should_upsert = F.col("rival").isNull() | (rank > F.col("rival"))
    _upsert(
        draft,
        name,
        incoming_df.join(existing_ranks_df, key, "left")
        .filter(should_upsert)
        .select(*batch.columns),
    )


def _deduplicate_stream(rows: DataFrame) -> DataFrame:
    """Drop rows containing nulls and deduplicate the rest across all micro-batches.

    A streaming ``distinct`` has no map-side aggregation, so all duplicates of a record would be
    shuffled to one task. Each task therefore deduplicates its Arrow batches before the shuffle.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(batch.schema.names, use_threads=False)
            yield from groups.aggregate([]).to_batches()

    return rows.dropna().mapInArrow(deduplicate_batches, rows.schema).distinct()


def land_records(
    deliveries: DataFrame, root: str, every: str | None = None
) -> StreamingQuery:
    """Write each delivery exactly once, to its feed's landing directory or to quarantine."""
    return runner.start(
        deliveries, root, partial(landing.land_deliveries, root=root), every
    )


def current_alerts(
    deliveries: DataFrame, root: str, every: str | None = None
) -> StreamingQuery:
    """Maintain the latest normalised version of each alert. Older versions never overwrite it."""
    version_cols = [F.col(name) for name in VERSION_COLUMNS]
    update_fn = partial(_upsert_max_by_key, name=CURRENT_ALERTS, order=version_cols)
    return runner.start(
        staged(deliveries, ALERTS), root, _create_batch_writer(root, update_fn), every
    )


def alert_volume_hourly(
    deliveries: DataFrame, root: str, every: str | None = None
) -> StreamingQuery:
    """Maintain distinct alert counts by event hour, tenant and product.

    Spark's state store tracks the alerts already counted, so the cost of a micro-batch is
    proportional to its size, and only the hours that changed are written.
    """
    alerts_df = staged(deliveries, ALERTS, "source_product", "event_at")
    alerts_with_hour_df = alerts_df.withColumn("hour_start", utc.hour_start("event_at"))
    deduplicated_df = _deduplicate_stream(
        alerts_with_hour_df.select(*_HOURLY_VOLUME_KEY, "source_alert_id")
    )
    counts_df = deduplicated_df.groupBy(*_HOURLY_VOLUME_KEY).agg(
        F.count("*").alias("alert_count")
    )
    write_batch = _create_batch_writer(
        root, lambda draft, batch: _upsert(draft, ALERT_VOLUME_HOURLY, batch)
    )
    return runner.start(counts_df, root, write_batch, every, output_mode="update")


def match_escalations(
    deliveries: DataFrame, within_hours: int, salts: int
) -> DataFrame:
    """Join cases to their referenced alerts and compute the minutes from alert to case opening.

    Both streams are deduplicated before the join, so polls that repeat a known timestamp are
    dropped. The remaining versions are joined within time buckets of twice the window length. To
    reduce skew in the join state, an alert's cases in each bucket are spread over ``salts`` salted
    keys, and the alert is replicated once per salt.
    """
    alerts_df = staged(deliveries, ALERTS, "event_at").select(
        "source_alert_id", "event_at"
    )
    cases_df = staged(deliveries, CASES, "source_alert_ref", "opened_at").select(
        "source_case_id",
        F.col("source_alert_ref").alias("source_alert_id"),
        "opened_at",
    )
    delay_micros = utc.micros_between("event_at", "opened_at")
    window_micros = within_hours * utc.MICROS_PER_HOUR
    to_time_bucket = partial(
        utc.slot_of, seconds=2 * within_hours * utc.SECONDS_PER_HOUR
    )
    window_buckets = F.sequence(
        to_time_bucket("event_at"),
        to_time_bucket(utc.add_micros("event_at", window_micros)),
    )
    salted_alerts_df = (
        _deduplicate_stream(alerts_df)
        .withColumn("slot", F.explode(window_buckets))
        .withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    )
    salt = F.pmod(F.hash("source_case_id"), F.lit(salts))
    return (
        _deduplicate_stream(cases_df)
        .withColumns({"slot": to_time_bucket("opened_at"), "salt": salt})
        .join(salted_alerts_df, ["source_alert_id", "slot", "salt"])
        .filter(delay_micros.between(0, window_micros))
        .select(*_ESCALATION_KEY, delay_micros / utc.MICROS_PER_MINUTE, "opened_at")
        .toDF(*_ESCALATION_KEY, "minutes_to_escalate", _PARTITION_TIME_COLUMN)
    )


def escalations(
    deliveries: DataFrame,
    root: str,
    every: str | None = None,
    within_hours: int = 24,
    salts: int = 4,
) -> StreamingQuery:
    """Maintain the minimum minutes from alert to case opening for each case and referenced alert.

    The case and alert may arrive in either order, with any delay between them. Increasing ``salts``
    reduces skew from frequently referenced alerts but multiplies the state size. Neither
    ``within_hours`` nor ``salts`` can change after the first run.
    """
    matches_df = match_escalations(deliveries, within_hours, salts)
    negated_minutes = -F.col("minutes_to_escalate")
    update_fn = partial(_upsert_max_by_key, name=ESCALATIONS, order=[negated_minutes])
    return runner.start(matches_df, root, _create_batch_writer(root, update_fn), every)


def unknown_hosts(
    deliveries: DataFrame, root: str, systems: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain a table of alerting hosts whose hostname is not in the staged ``systems`` inventory.

    The inventory is read once, at job start. Each micro-batch adds its new alerts to the stored
    counts. Alert IDs are published in the same snapshot as the counts, so a replayed batch is not
    double-counted.
    """
    alerts_layout = _LAYOUTS[_UNKNOWN_HOST_ALERTS]
    alert_key = list(alerts_layout.key)
    known_hosts_df = scratch.spool(systems.select("hostname").distinct())

    def build_time_range_aggs(
        first_col: str = "first_event_at", last_col: str = "last_event_at"
    ) -> list[Column]:
        return [
            F.min(first_col).alias("first_event_at"),
            F.max(last_col).alias("last_event_at"),
        ]

    def update_unknown_hosts(draft: PendingSnapshot, alerts_df: DataFrame) -> None:
        unmatched_df = (
            alerts_df.dropna(subset="hostname")
            .groupBy(*alert_key)
            .agg(*build_time_range_aggs("event_at", "event_at"))
            .join(known_hosts_df, "hostname", "left_anti")
        )
        unmatched_df = scratch.spool(unmatched_df)
        new_alerts_df = unmatched_df.select(
            *alert_key, F.col("first_event_at").alias(_PARTITION_TIME_COLUMN)
        )
        stats_df = unmatched_df.drop("source_alert_id").withColumn(
            "alert_count", F.lit(0)
        )
        if UNKNOWN_HOSTS in draft:
            existing_alerts_df = alerts_layout.with_keys_of(
                draft[_UNKNOWN_HOST_ALERTS], unmatched_df
            )
            new_alerts_df = scratch.spool(
                new_alerts_df.join(existing_alerts_df, alert_key, "left_anti")
            )
            stats_df = stats_df.unionByName(
                joins.filter_by_keys(draft[UNKNOWN_HOSTS], unmatched_df, HOST_KEY)
            )
        draft.upsert(_UNKNOWN_HOST_ALERTS, new_alerts_df, alerts_layout, all_new=True)
        increments_df = new_alerts_df.withColumn("alert_count", F.lit(1))
        hosts_df = (
            stats_df.unionByName(increments_df, allowMissingColumns=True)
            .groupBy(*HOST_KEY)
            .agg(F.sum("alert_count").alias("alert_count"), *build_time_range_aggs())
        )
        _upsert(draft, UNKNOWN_HOSTS, hosts_df)

    alerts_df = staged(deliveries, ALERTS, "hostname", "event_at")
    return runner.start(
        alerts_df, root, _create_batch_writer(root, update_unknown_hosts), every
    )
