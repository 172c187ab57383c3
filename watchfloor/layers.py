"""Names of the twelve analytics tables, grouped by layer and listed in build order."""

from __future__ import annotations

from watchfloor.feeds import ALERTS, CASES, RUNS, SYSTEMS

STAGING_TABLE_BY_FEED = {
    CASES: "stg_cases",
    ALERTS: "stg_alerts",
    RUNS: "stg_runs",
    SYSTEMS: "stg_systems",
}
STAGING_TABLES = (*STAGING_TABLE_BY_FEED.values(), "stg_case_alert_links")
FACT_TABLES = (
    "fact_incidents",
    "fact_alerts",
    "fact_automation_runs",
    "fact_customer_systems",
)
ROLLUP_TABLES = (
    "kpi_monthly",
    "alert_volume_by_source_monthly",
    "alert_reviews_by_shift",
)

LAYERS = {"staging": STAGING_TABLES, "fact": FACT_TABLES, "rollup": ROLLUP_TABLES}
TABLES = (*STAGING_TABLES, *FACT_TABLES, *ROLLUP_TABLES)
