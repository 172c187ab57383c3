"""Find the raw records related to incidents and fetch them with a per-case sequence number."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchfloor.feeds import ALERTS, CASES, FEEDS, RUNS, SYSTEMS, Feed
from watchfloor.operators import joins, records, series
from watchfloor.parallel import run_parallel, map_parallel
from watchfloor.sources import scratch

_CASE, _ALERT = CASES.id_column, ALERTS.id_column


def find_related_records(
    cases: DataFrame, alerts: DataFrame, runs: DataFrame, systems: DataFrame
) -> DataFrame:
    """Return the ``feed`` and ``record_id`` of every record related to the materialized ``cases``.

    Related records are the case itself, the alert it references, the systems on that alert's host
    and the runs that reference the case or the alert. The joins ignore tenants; ``foreign`` flags
    records that belong to a different tenant than the case.
    """
    cases = cases.select(_CASE, "tenant_id", "source_alert_ref").toDF(
        _CASE, "owner", _ALERT
    )
    alerts = joins.fetch_by_keys(
        alerts.select(_ALERT, "tenant_id", "hostname"), _ALERT, cases
    )
    case_alerts = scratch.spool(cases.join(alerts, _ALERT))
    runs = runs.select(
        RUNS.id_column, "tenant_id", "case_id", F.col("alert_id").alias(_ALERT)
    )
    systems = systems.select("hostname", SYSTEMS.id_column, "tenant_id")
    host_systems, alert_runs = run_parallel(
        cases.sparkSession,
        lambda: joins.skew_left_join(
            case_alerts.drop("tenant_id"), systems, ["hostname"]
        ),
        lambda: joins.skew_left_join(case_alerts.drop("tenant_id"), runs, [_ALERT]),
    )
    references_case = F.col("case_id").eqNullSafe(F.col(_CASE))
    feed_matches = [
        (CASES, cases.withColumn("tenant_id", F.col("owner"))),
        (ALERTS, case_alerts),
        (SYSTEMS, host_systems),
        (RUNS, runs.join(cases, F.col("case_id") == F.col(_CASE))),
        (RUNS, alert_runs.filter(~references_case)),
    ]

    def select_record_keys(feed: Feed, df: DataFrame) -> DataFrame:
        is_cross_tenant = ~F.col("tenant_id").eqNullSafe(F.col("owner"))
        record_keys = df.select(
            _CASE, F.lit(feed.name), feed.id_column, is_cross_tenant
        )
        return record_keys.toDF(_CASE, *records.RECORD_KEY, "foreign").dropna(
            subset="record_id"
        )

    return reduce(
        DataFrame.unionByName, (select_record_keys(*pair) for pair in feed_matches)
    )


def fetch_evidence(related: DataFrame, raw: Mapping[str, DataFrame]) -> DataFrame:
    """Fetch the raw columns for the materialized output of ``find_related_records``.

    ``item_number`` starts at 1 in each case and is ordered by event time, feed and id. A record is
    fetched once even if several cases share it, and only ids and timestamps are sorted.
    """

    def fetch_feed(feed: Feed) -> DataFrame:
        ids = (
            related.filter(F.col("feed") == feed.name)
            .select("record_id")
            .toDF(feed.id_column)
        )
        return joins.fetch_by_keys(raw[feed.name], feed.id_column, ids)

    tables = zip(
        (feed.name for feed in FEEDS),
        map_parallel(related.sparkSession, fetch_feed, FEEDS),
    )
    fetched = scratch.spool(records.union_raw_tables(dict(tables)))
    key = list(records.RECORD_KEY)
    event_times = related.select(_CASE, *key).join(
        fetched.select(*key, "source_event_time"), key
    )
    items = series.with_group_row_number(event_times, _CASE, "source_event_time", *key)
    numbered = items.select(_CASE, F.col("position").alias("item_number"), *key)
    return numbered.join(fetched, key).select(
        _CASE, "item_number", *records.RECORD_COLUMNS
    )
