"""Incremental refresh: apply inserted, updated and deleted records to the published analytics.

Only changed payloads are parsed, only the affected facts are recomputed, and only their monthly
partitions are rewritten. The result equals a full rebuild from the same raw tables.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchfloor.feeds import ALERTS, CASES, FEEDS, RUNS, SYSTEMS, Feed
from watchfloor.layers import STAGING_TABLE_BY_FEED
from watchfloor.operators import deliveries, facts, joins, kpis, records, staging
from watchfloor.operators.inventory import HOST_KEY
from watchfloor.operators.kpis import KPI_KEY, SHIFT_KEY, VOLUME_KEY
from watchfloor.parallel import run_parallel, map_parallel
from watchfloor.plans.build import build_analytics
from watchfloor.plans.ingest import CHANGES_TABLE
from watchfloor.plans.warehouse import Warehouse
from watchfloor.rules import Rules
from watchfloor.sources import scratch
from watchfloor.sources.store import PendingSnapshot, Snapshot

log = logging.getLogger(__name__)

# Staging columns that link a record's previous version to the facts of other records.
_REFERENCE_COLUMNS = {
    CASES: ("source_alert_ref",),
    RUNS: ("case_id",),
    SYSTEMS: ("system_id", *HOST_KEY),
}


@scratch.tidying_up()
def refresh_analytics(warehouse: Warehouse) -> Snapshot:
    """Apply all pending merges, backfills and archive runs to the analytics, then publish.

    Reuses the business rules of the published build. Falls back to a full rebuild if the raw
    tables have been fully reloaded since, or if the analytics weren't built from them.
    """
    raw = warehouse.raw.published()
    previous = warehouse.analytics.current()
    last_applied = previous.notes.get("raw_release")
    if last_applied == raw.number:
        return previous
    rules = Rules(**previous.notes.get("rules", {}))
    changes = (
        None
        if last_applied is None
        else _get_latest_changes_since(warehouse, last_applied, raw.number)
    )
    if changes is None:
        return build_analytics(warehouse, raw, rules=rules)

    pending = warehouse.analytics.amendment(
        previous, raw_release=raw.number, rules=asdict(rules)
    )
    if not changes.isEmpty():
        _IncrementalRefresh(previous, pending, rules).apply(changes)
    snapshot = pending.publish()
    log.info(
        "Brought the analytics from raw release %d up to %d", last_applied, raw.number
    )
    return snapshot


def _get_latest_changes_since(
    warehouse: Warehouse, last_applied: int, latest: int
) -> DataFrame | None:
    """Return each record's latest change since a raw snapshot, or None after a full reload."""
    snapshots = [
        warehouse.raw.release(number) for number in range(last_applied + 1, latest + 1)
    ]
    if not snapshots or not all(CHANGES_TABLE in snapshot for snapshot in snapshots):
        return None
    if len(snapshots) == 1:
        return snapshots[0][CHANGES_TABLE]
    change_dfs = [
        snapshot[CHANGES_TABLE].withColumn("release", F.lit(snapshot.number))
        for snapshot in snapshots
    ]
    changes = reduce(DataFrame.unionByName, change_dfs)
    return scratch.spool(
        deliveries.get_latest_records(changes, records.RECORD_KEY, F.col("release"))
    )


def _filter_by_ids(
    table: DataFrame, column: str, ids: joins.MaterializedKeys
) -> DataFrame:
    """Return the rows of a stored table whose ``column`` matches one of the materialized ids."""
    return joins.sparse_join(
        table, ids.rows.toDF(column), [column], "left_semi", ids.count
    )


def _spool_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    rows, metrics = scratch.measure(rows, scratch.spool, rows=F.count("*"))
    return rows, metrics["rows"]


class _RefreshScope(NamedTuple):
    """The alerts and cases whose facts must be recomputed, and the staging rows needed to do so."""

    alert_ids: joins.MaterializedKeys
    case_ids: joins.MaterializedKeys
    # Includes at least the affected alerts and the alerts referenced by the affected cases.
    alerts: DataFrame
    cases: DataFrame
    # The cases that reference an affected alert, and their row count.
    citing: DataFrame
    citations: int


class _RecomputedAlerts(NamedTuple):
    """The fact rows of the affected alerts, before and after the refresh."""

    old: DataFrame
    new: DataFrame

    def adjust(
        self,
        published_df: DataFrame,
        rollup: Callable[[DataFrame], DataFrame],
        keys: Sequence[str],
    ) -> DataFrame:
        """Update published counts by subtracting the old rows and adding the new ones."""
        added = rollup(self.new)
        count_columns = [name for name in added.columns if name not in keys]
        removed = rollup(self.old).withColumns(
            {name: -F.col(name) for name in count_columns}
        )
        return (
            published_df.select(*added.columns)
            .unionByName(removed)
            .unionByName(added)
            .groupBy(*keys)
            .agg(*(F.sum(name).alias(name) for name in count_columns))
            .filter(sum(map(F.col, count_columns)) > 0)
        )


class _IncrementalRefresh:
    """Applies changes on top of the ``before`` snapshot, writing to the ``pending`` snapshot."""

    def __init__(
        self, before: Snapshot, pending: PendingSnapshot, rules: Rules
    ) -> None:
        self.spark = pending.root.spark
        self.before = before
        self.draft = pending
        self.rules = rules
        # Per feed: the ids of all changed records, the staging rows of those not deleted, and the
        # reference columns of the staging rows they replace.
        self.touched: dict[Feed, joins.MaterializedKeys] = {}
        self.changed: dict[Feed, DataFrame] = {}
        self.replaced: dict[Feed, DataFrame] = {}

    def apply(self, changes: DataFrame) -> None:
        upserts = changes.filter(F.col("outcome") != records.DELETED)

        def stage_changes(feed: Feed) -> None:
            ids = joins.materialize_keys(
                records.to_raw_table(changes, feed).select(feed.id_column)
            )
            staged = scratch.spool(
                staging.stage(feed, records.to_raw_table(upserts, feed))
            )
            self.touched[feed], self.changed[feed] = ids, staged
            # Defer updating stg_alerts until we know which alerts the fact tables need.
            if feed != ALERTS:
                self.replaced[feed] = self.draft.amend(
                    STAGING_TABLE_BY_FEED[feed],
                    removing=ids,
                    adding=staged,
                    returning=_REFERENCE_COLUMNS[feed],
                )

        map_parallel(self.spark, stage_changes, FEEDS)
        scope, *_ = run_parallel(self.spark, self._reach, self._systems, self._links)
        alerts, _ = run_parallel(
            self.spark,
            lambda: self._alerts(scope),
            lambda: self._incidents_and_runs(scope),
        )
        run_parallel(
            self.spark, lambda: self._monthly(alerts), lambda: self._shifts(alerts)
        )

    def _replace(
        self,
        name: str,
        keys: joins.MaterializedKeys,
        rows: DataFrame,
        returning: Sequence[str] = (),
    ) -> tuple[DataFrame | None, DataFrame]:
        """Replace a table's rows for ``keys`` with ``rows``, deleting keys that have no new row.

        Returns the ``returning`` columns of the old rows and the full new rows, both materialized.
        """
        rows = scratch.spool(rows)
        return (
            self.draft.amend(name, removing=keys, adding=rows, returning=returning),
            rows,
        )

    def _both_versions(self, feed: Feed) -> DataFrame:
        """Union the old and new reference columns of a feed's changed records."""
        return self.replaced[feed].unionByName(
            self.changed[feed].select(*_REFERENCE_COLUMNS[feed])
        )

    def _links(self) -> None:
        links = staging.stg_case_alert_links(self.changed[CASES])
        self.draft.amend(
            "stg_case_alert_links", removing=self.touched[CASES], adding=links
        )

    def _systems(self) -> None:
        systems = facts.fact_customer_systems(self.changed[SYSTEMS])
        self.draft.amend(
            "fact_customer_systems", removing=self.touched[SYSTEMS], adding=systems
        )

    def _affected_alerts(self) -> joins.MaterializedKeys:
        """Find alerts that changed, are or were linked to changed cases, or are on changed hosts."""
        # A system whose old and new versions have the same host doesn't affect any alert.
        version_counts = (
            self._both_versions(SYSTEMS).groupBy("system_id", *HOST_KEY).count()
        )
        changed_hosts = joins.materialize_keys(
            version_counts.filter(F.col("count") == 1).select("hostname")
        )
        ids = self.touched[ALERTS].rows.union(self._both_versions(CASES))
        if changed_hosts.count:
            host_alerts = _filter_by_ids(
                self.before["stg_alerts"], "hostname", changed_hosts
            )
            ids = ids.union(host_alerts.select(ALERTS.id_column))
        return joins.materialize_keys(ids)

    def _affected_cases(self, linked_cases: DataFrame) -> joins.MaterializedKeys:
        """Find cases that changed, reference changed alerts, or are or were linked to changed runs."""
        changed_alerts = self.touched[ALERTS].rows.toDF("source_alert_ref")
        matched_cases = linked_cases.join(
            changed_alerts, "source_alert_ref", "left_semi"
        )
        ids = self.touched[CASES].rows.union(matched_cases.select(CASES.id_column))
        return joins.materialize_keys(ids.union(self._both_versions(RUNS)))

    def _reach(self) -> _RefreshScope:
        """Determine which facts the changes affect, and update ``stg_alerts``.

        A single lookup finds both the alerts to replace and those that the two fact tables need.
        """
        alert_id_column = ALERTS.id_column
        staged_cases = self.draft["stg_cases"]
        alert_ids = self._affected_alerts()
        linked_cases, linked_count = _spool_with_count(
            _filter_by_ids(staged_cases, "source_alert_ref", alert_ids)
        )
        case_ids = self._affected_cases(linked_cases)
        cases, case_count = _spool_with_count(
            _filter_by_ids(staged_cases, CASES.id_column, case_ids)
        )
        alerts = self.draft.amend_and_fetch(
            "stg_alerts",
            removing=self.touched[ALERTS],
            adding=self.changed[ALERTS],
            wanted=alert_ids.rows.union(
                staging.stg_case_alert_links(cases).select(alert_id_column)
            ),
            most=alert_ids.count + case_count,
        )
        return _RefreshScope(
            alert_ids, case_ids, alerts, cases, linked_cases, linked_count
        )

    def _alerts(self, reach: _RefreshScope) -> _RecomputedAlerts:
        alert_facts = facts.fact_alerts(
            reach.alerts.join(reach.alert_ids.rows, ALERTS.id_column, "left_semi"),
            reach.citing,
            self.draft["stg_systems"],
            self.rules,
            most_cases=reach.citations,
        )
        return _RecomputedAlerts(
            *self._replace(
                "fact_alerts", reach.alert_ids, alert_facts, alert_facts.columns
            )
        )

    def _incidents_and_runs(self, reach: _RefreshScope) -> None:
        """Recompute the facts of the affected cases, then those of their automation runs."""
        runs = scratch.spool(
            _filter_by_ids(self.draft["stg_runs"], "case_id", reach.case_ids)
        )
        incidents = facts.fact_incidents(reach.cases, reach.alerts, runs, self.rules)
        _, incidents = self._replace("fact_incidents", reach.case_ids, incidents)
        run_ids = joins.materialize_keys(
            self.touched[RUNS].rows.union(runs.select(RUNS.id_column))
        )
        runs = runs.unionByName(self.changed[RUNS].filter(F.col("case_id").isNull()))
        run_facts = facts.fact_automation_runs(runs, incidents)
        self.draft.amend("fact_automation_runs", removing=run_ids, adding=run_facts)

    def _shifts(self, alerts: _RecomputedAlerts) -> None:
        name = "alert_reviews_by_shift"
        reviews = alerts.adjust(
            self.before[name], kpis.alert_reviews_by_shift, SHIFT_KEY
        )
        self.draft.write(name, reviews)

    def _monthly(self, alerts: _RecomputedAlerts) -> None:
        """Apply the delta from the recomputed alerts to the monthly alert counts.

        Updating minute totals incrementally would accumulate floating-point error, so the incident
        and system measures are re-aggregated from their fact tables, which are far smaller.
        """
        name = "alert_volume_by_source_monthly"
        volume = self.draft.write(
            name,
            alerts.adjust(
                self.before[name], kpis.alert_volume_by_source_monthly, VOLUME_KEY
            ),
        )
        alert_counts = alerts.adjust(
            self.before["kpi_monthly"], kpis.alert_monthly, KPI_KEY
        )
        # A tenant whose alerts all have null timestamps has no counts, but still gets KPI rows.
        null_month_keys = volume.filter(F.col("metric_month").isNull()).select(*KPI_KEY)
        grid = kpis.build_monthly_grid(
            kpis.monthly_incident_measures(self.draft["fact_incidents"]),
            alert_counts.unionByName(null_month_keys, allowMissingColumns=True),
            self.draft["fact_customer_systems"],
        )
        self.draft.write("kpi_monthly", kpis.with_ratios(grid))
