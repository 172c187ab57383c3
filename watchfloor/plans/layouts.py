"""Partitioning and sort order of each warehouse table.

Polls mostly insert and update recent records, and every drill-through filters on a range of months,
so all large tables are partitioned by month. Tenant sizes are too skewed to partition by tenant.
Fact tables are sorted by tenant and time instead, and raw tables support lookups by id.
"""

from __future__ import annotations

from watchfloor.feeds import ALERTS, CASES, FEEDS, RUNS, SYSTEMS, Feed
from watchfloor.layers import ROLLUP_TABLES, STAGING_TABLE_BY_FEED
from watchfloor.sources.layout import TableLayout

# The timestamp column used to partition each feed's staging and fact tables.
_EVENT_TIME_COLUMNS = {
    CASES: "opened_at",
    ALERTS: "event_at",
    RUNS: "started_at",
    SYSTEMS: "monitored_from",
}


def _build_raw_layout(feed: Feed) -> TableLayout:
    key = [feed.id_column]
    return TableLayout(
        key, month_of="source_event_time", sort_by=key, lookup_by=key[0], shuffled=False
    )


def _build_staging_layout(feed: Feed) -> TableLayout:
    # No shuffle needed: these rows come from raw files that are already partitioned by month.
    return TableLayout(
        [feed.id_column], month_of=_EVENT_TIME_COLUMNS[feed], shuffled=False
    )


def _build_fact_layout(feed: Feed) -> TableLayout:
    return TableLayout(
        [feed.id_column],
        month_of=_EVENT_TIME_COLUMNS[feed],
        sort_by=["tenant_id", _EVENT_TIME_COLUMNS[feed]],
    )


LAYOUTS = {
    **{feed.name: _build_raw_layout(feed) for feed in FEEDS},
    **{
        table: _build_staging_layout(feed)
        for feed, table in STAGING_TABLE_BY_FEED.items()
    },
    "stg_case_alert_links": TableLayout([CASES.id_column]),
    "fact_incidents": _build_fact_layout(CASES),
    # Alert facts expose their month as a column, so SQL filters also get partition pruning.
    "fact_alerts": TableLayout(
        [ALERTS.id_column], ["metric_month"], sort_by=["tenant_id", "event_at"]
    ),
    "fact_automation_runs": _build_fact_layout(RUNS),
    "fact_customer_systems": _build_fact_layout(SYSTEMS),
    **dict.fromkeys(ROLLUP_TABLES, TableLayout()),
}
