"""The twelve analytics tables and how each is derived from its upstream tables."""

from __future__ import annotations

from collections import ChainMap
from collections.abc import Callable, Collection, Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from watchfloor.feeds import ALERTS, CASES, FEEDS, RUNS, SYSTEMS, Feed
from watchfloor.layers import STAGING_TABLES, STAGING_TABLE_BY_FEED
from watchfloor.operators import facts, joins, kpis, staging
from watchfloor.operators.sizing import ROWS_PER_TASK, can_broadcast
from watchfloor.parallel import run_parallel, map_parallel
from watchfloor.plans.warehouse import Warehouse
from watchfloor.rules import DEFAULT_RULES, Rules
from watchfloor.sources import readers, scratch

# Staging columns required for alert joins, KPIs and reviews.
_ALERT_JOIN_COLUMNS = ("source_product", "hostname")
ALERT_KPI_COLUMNS = ("event_at", "resolution")
ALERT_REVIEW_COLUMNS = ("reviewed_at", "reviewed_by")
_CASE_JOIN_COLUMNS = ("source_alert_ref",)
_CASE_REVIEW_COLUMNS = (*_CASE_JOIN_COLUMNS, "opened_at", "assigned_analyst")

# Staging columns required for the full KPI table, which does not depend on runs.
ALL_COLUMNS = ()
KPI_INPUTS = {
    ALERTS: (*_ALERT_JOIN_COLUMNS, *ALERT_KPI_COLUMNS),
    CASES: ALL_COLUMNS,
    SYSTEMS: ALL_COLUMNS,
}

# Table names for the two subsets of staged alerts, when a build has split them by case reference.
_CITED = "cited_alerts"
_UNCITED = "uncited_alerts"


class AnalyticsTables:
    """Look up analytics tables by name, deriving any that were not provided on demand.

    With only raw tables, this supports ad hoc queries without publishing anything, and parses only
    the payload fields that the query needs. A build provides each layer as soon as it is written,
    so that the next layer reads those files instead of parsing the payloads again.
    """

    def __init__(
        self,
        tables: Mapping[str, DataFrame],
        rules: Rules = DEFAULT_RULES,
        tenants: Collection[str] | None = None,
    ) -> None:
        self._given = tables
        self._tenants = tenants
        self.rules = rules

    @classmethod
    def over(
        cls,
        spark: SparkSession,
        folder: str,
        rules: Rules | None = None,
        **spans: tuple[datetime | None, datetime | None],
    ) -> AnalyticsTables:
        """Create an instance from a directory that contains either raw tables or a warehouse.

        A warehouse's published tables are used as is. Its facts and rollups are recomputed only if
        ``rules`` differs from the rules it was built with. ``spans`` maps table names to the
        (start, end) time range needed, so that other monthly partitions are pruned.
        """
        warehouse = Warehouse(spark, folder)
        published = warehouse.analytics.current()
        if not published:
            raw = warehouse.raw.current() or readers.RawTableDirectory(spark, folder)
            return cls(raw, rules or DEFAULT_RULES)
        published_rules = Rules(**published.notes["rules"])
        raw = warehouse.raw_behind(published)
        if rules in (None, published_rules):
            pruned_tables = {
                name: published.during(name, *time_range)
                for name, time_range in spans.items()
            }
            return cls(ChainMap(pruned_tables, published, raw), published_rules)
        return cls(
            ChainMap({name: published[name] for name in STAGING_TABLES}, raw), rules
        )

    def __getitem__(self, name: str) -> DataFrame:
        return self._given[name] if name in self._given else _TABLE_BUILDERS[name](self)

    def raw(self) -> dict[str, DataFrame]:
        """Return the four raw tables by name."""
        return {feed.name: self._given[feed.name] for feed in FEEDS}

    def given(self, **tables: DataFrame) -> AnalyticsTables:
        """Return a copy that uses the provided tables, such as one materialized for reuse."""
        return AnalyticsTables(ChainMap(tables, self._given), self.rules, self._tenants)

    def for_tenants(self, tenants: Collection[str] | None) -> AnalyticsTables:
        """Return a copy optimized for a caller that will filter the rollups to these tenants.

        Other tenants' alerts then only extend the monthly grid. They aren't joined or counted.
        """
        return AnalyticsTables(self._given, self.rules, tenants)

    def staged(self, feed: Feed, *columns: str) -> DataFrame:
        """Return a feed's staging table with at least the given columns (all by default)."""
        if STAGING_TABLE_BY_FEED[feed] in self._given:
            staged_df = self._given[STAGING_TABLE_BY_FEED[feed]]
            if set(columns) <= set(staged_df.columns):
                return staged_df
        return staging.stage(feed, self._given[feed.name], *columns)

    def staged_once(
        self, columns_by_feed: Mapping[Feed, Sequence[str]]
    ) -> AnalyticsTables:
        """Return a copy with these feeds staged and materialized, for plans that read them twice."""
        missing_feeds = [
            feed
            for feed in columns_by_feed
            if STAGING_TABLE_BY_FEED[feed] not in self._given
        ]
        if not missing_feeds:
            return self
        staged_dfs = [
            self.staged(feed, *columns_by_feed[feed]) for feed in missing_feeds
        ]
        materialized_dfs = map_parallel(
            staged_dfs[0].sparkSession, scratch.spool, staged_dfs
        )
        return self.given(
            **{
                STAGING_TABLE_BY_FEED[feed]: df
                for feed, df in zip(missing_feeds, materialized_dfs)
            }
        )

    def sieved_once(self, case_count: int) -> AnalyticsTables:
        """Return a copy with the staged alerts that cases may reference split off and materialized.

        The incident facts and alert facts both need them, and would otherwise each scan all alerts.
        """
        # A saturated Bloom filter has too many false positives to make materializing worthwhile.
        if case_count > joins.DEFAULT_BLOOM_CAPACITY:
            return self
        alert_splits = facts.split_alerts_by_case_ref(
            self["stg_alerts"], self["stg_cases"], self.rules, case_count
        )
        if not alert_splits:
            return self
        candidate_alerts, unreferenced_alerts = alert_splits
        return self.given(
            **{_CITED: scratch.spool(candidate_alerts), _UNCITED: unreferenced_alerts}
        )

    def with_cited_alerts(
        self, cases: DataFrame, *columns: str
    ) -> tuple[DataFrame, DataFrame]:
        """Return the staged cases and a superset of the staged alerts that they reference.

        Few alerts are ever referenced, so the rest are filtered out before parsing or shuffling.
        """
        if _CITED in self._given:
            return cases, self._given[_CITED]
        if STAGING_TABLE_BY_FEED[ALERTS] in self._given:
            alerts = self.staged(ALERTS, *columns)
            if STAGING_TABLE_BY_FEED[CASES] in self._given and not can_broadcast(
                alerts
            ):
                alerts = joins.bloom_prefilter(
                    alerts, ALERTS.id_column, cases, "source_alert_ref"
                )
            return cases, alerts
        cases, metrics = scratch.measure(
            cases, scratch.spool, ids=F.count("source_alert_ref")
        )
        raw_alerts = self._given[ALERTS.name]
        candidate_alerts = joins.bloom_prefilter(
            raw_alerts, ALERTS.id_column, cases, "source_alert_ref", metrics["ids"]
        )
        return cases, staging.stage(ALERTS, candidate_alerts, *columns)

    def alert_facts(
        self,
        *columns: str,
        choose: Callable[[DataFrame], DataFrame] = lambda alerts: alerts,
    ) -> DataFrame:
        """Return alert facts derived from at least the given staging columns (all by default).

        ``choose`` filters the alerts before any join, so it must use columns the joins don't alter.
        """
        if "fact_alerts" in self._given:
            return choose(self._given["fact_alerts"])
        hosts = self.staged(SYSTEMS, "hostname")
        (systems, max_systems_per_host), (cases, case_count), alerts = run_parallel(
            hosts.sparkSession,
            lambda: self._counted_hosts(hosts),
            self._reviewing_cases,
            lambda: choose(
                self.staged(
                    ALERTS, *(_ALERT_JOIN_COLUMNS + columns if columns else ALL_COLUMNS)
                )
            ),
        )
        is_materialized = all(
            STAGING_TABLE_BY_FEED[feed] in self._given for feed in (ALERTS, CASES)
        )
        alert_splits = [
            choose(self._given[name])
            for name in (_CITED, _UNCITED)
            if name in self._given
        ]
        fanout_bounds = case_count, max_systems_per_host
        return facts.fact_alerts(
            alerts,
            cases,
            systems,
            self.rules,
            *fanout_bounds,
            stored=is_materialized,
            sieved=alert_splits,
        )

    def _counted_hosts(self, systems: DataFrame) -> tuple[DataFrame, int]:
        """Return the staged systems and the maximum number of systems per host.

        An inventory that is small enough to broadcast is faster to reparse than to materialize.
        """
        is_materialized = STAGING_TABLE_BY_FEED[SYSTEMS] in self._given
        if not is_materialized and not can_broadcast(self._given[SYSTEMS.name]):
            systems = scratch.spool(systems)
        return systems, joins.max_rows_per_key(systems, self.rules.match_on("hostname"))

    def _reviewing_cases(self) -> tuple[DataFrame, int]:
        """Return the cases to join to alerts and their count, which only reads file footers.

        Cases that fit in one task can't skew the join, so they needn't be materialized and grouped.
        """
        cases = self.staged(CASES, *_CASE_REVIEW_COLUMNS)
        if STAGING_TABLE_BY_FEED[CASES] in self._given:
            return cases, cases.count()
        case_count = self._given[CASES.name].count()
        if case_count > ROWS_PER_TASK:
            return scratch.spool(cases), case_count
        # A broadcast join would block alert parsing until the cases were ready.
        return joins.disable_broadcast(cases), case_count

    def countable_alerts(self, *columns: str) -> DataFrame:
        """Like ``alert_facts``, but return weighted rows if the facts have to be derived."""
        if "fact_alerts" in self._given:
            return self._given["fact_alerts"]
        if "reviewed_at" in columns:
            cases, case_count = self._reviewing_cases()
        else:
            cases = self.staged(CASES, *_CASE_JOIN_COLUMNS)
            case_count = None
        alerts = self.staged(ALERTS, *_ALERT_JOIN_COLUMNS, *columns)
        if self._tenants is not None:
            alerts = alerts.filter(F.col("tenant_id").isin(list(self._tenants)))
        systems = self.staged(SYSTEMS, "hostname")
        return facts.weighted_alert_facts(
            alerts, cases, systems, self.rules, case_count
        )

    def counted_once(self, *columns: str) -> AnalyticsTables:
        """Return a copy with ``countable_alerts`` materialized, for reuse across rollups."""
        if "fact_alerts" in self._given:
            return self
        id_columns = ("source_alert_id", "system_id", "linked_case_id")
        return self.given(
            fact_alerts=scratch.spool(self.countable_alerts(*columns).drop(*id_columns))
        )

    def incident_facts(
        self,
        *,
        detection: bool = False,
        closing_run: bool = False,
        choose: Callable[[DataFrame], DataFrame] = lambda cases: cases,
    ) -> DataFrame:
        """Return the incident facts, adding columns that need alerts or runs only on request.

        ``choose`` filters the incidents on their other columns, before the alert lookup.
        """
        if "fact_incidents" in self._given:
            return choose(self._given["fact_incidents"])
        closure_mode = facts.closure_mode(self.rules)
        cases = choose(self.staged(CASES).withColumn("closure_mode", closure_mode))
        alerts = None
        if detection:
            cases, alerts = self.with_cited_alerts(cases, "event_at")
        return facts.fact_incidents(
            cases,
            alerts,
            (
                self.staged(RUNS, "workflow_name", "result_status", "case_id")
                if closing_run
                else None
            ),
            self.rules,
        )

    def _run_facts(self) -> DataFrame:
        tables = self.staged_once({RUNS: ALL_COLUMNS})
        return facts.fact_automation_runs(
            tables["stg_runs"], tables.incident_facts(closing_run=True)
        )

    def alert_months(self) -> DataFrame:
        """Return the alert measures of ``kpi_monthly``. All-zero rows may be omitted."""
        if "kpi_monthly" in self._given:
            return self._given["kpi_monthly"]
        return kpis.alert_monthly(self.countable_alerts(*ALERT_KPI_COLUMNS)).dropna(
            subset="metric_month"
        )

    def incident_months(self) -> DataFrame:
        """Return the incident measures of ``kpi_monthly``. All-zero rows may be omitted."""
        if "kpi_monthly" in self._given:
            return self._given["kpi_monthly"]
        monthly_df = kpis.monthly_incident_measures(self.incident_facts(detection=True))
        return monthly_df.dropna(subset="metric_month")

    def monthly(self, *measures: str) -> DataFrame:
        """Return ``kpi_monthly`` with only the given additive measures, skipping unneeded joins."""
        if "kpi_monthly" in self._given:
            return self._given["kpi_monthly"].select(*kpis.KPI_KEY, *measures)
        requested = set(measures)
        needs_detection = not requested.isdisjoint(kpis.RATIOS["mean_mttd_minutes"])
        tables = self.staged_once(KPI_INPUTS) if needs_detection else self
        if requested.isdisjoint(kpis.ALERT_MEASURES):
            alert_months = kpis.active_months(
                tables.staged(ALERTS, "event_at"), "event_at"
            )
        else:
            alert_months = kpis.alert_monthly(
                tables.countable_alerts(*ALERT_KPI_COLUMNS)
            )
            if self._tenants is not None:
                is_other_tenant = ~F.col("tenant_id").isin(list(self._tenants))
                other_tenant_alerts = tables.staged(ALERTS, "event_at").filter(
                    is_other_tenant
                )
                alert_months = alert_months.unionByName(
                    kpis.active_months(other_tenant_alerts, "event_at"),
                    allowMissingColumns=True,
                )
        if requested.isdisjoint(kpis.INCIDENT_MEASURES):
            incident_months = kpis.active_months(
                tables.staged(CASES, "opened_at"), "opened_at"
            )
        else:
            incident_months = kpis.monthly_incident_measures(
                tables.incident_facts(detection=needs_detection)
            )
        return kpis.build_monthly_grid(
            incident_months, alert_months, tables["stg_systems"], measures
        )


_TABLE_BUILDERS: dict[str, Callable[[AnalyticsTables], DataFrame]] = {
    "stg_cases": lambda tables: tables.staged(CASES),
    "stg_alerts": lambda tables: tables.staged(ALERTS),
    "stg_runs": lambda tables: tables.staged(RUNS),
    "stg_systems": lambda tables: tables.staged(SYSTEMS),
    "stg_case_alert_links": lambda tables: staging.stg_case_alert_links(
        tables.staged(CASES, "source_alert_ref")
    ),
    "fact_incidents": lambda tables: tables.incident_facts(
        detection=True, closing_run=True
    ),
    "fact_alerts": AnalyticsTables.alert_facts,
    "fact_automation_runs": AnalyticsTables._run_facts,
    "fact_customer_systems": lambda tables: facts.fact_customer_systems(
        tables["stg_systems"]
    ),
    "kpi_monthly": lambda tables: kpis.with_ratios(tables.monthly(*kpis.MEASURES)),
    "alert_volume_by_source_monthly": lambda tables: kpis.alert_volume_by_source_monthly(
        tables.countable_alerts("event_at")
    ),
    "alert_reviews_by_shift": lambda tables: kpis.alert_reviews_by_shift(
        tables.countable_alerts(*ALERT_REVIEW_COLUMNS)
    ),
}
