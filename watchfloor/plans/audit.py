"""Summarize a build's data quality checks and reconciliations in one table for a quality gate."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchfloor.feeds import ALERTS, CASES
from watchfloor.operators import inventory, quality
from watchfloor.plans.warehouse import Warehouse
from watchfloor.sources import scratch

log = logging.getLogger(__name__)


def quality_summary(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count the rows that fail each check, given the raw and analytics tables.

    Each check is named after the query that returns its details. Checks of kind ``reconciliation``
    or ``invariant`` are flagged ``must_be_zero``, as a correct build has no findings for them.
    Checks of kind ``source`` report issues in the feeds, which a build passes through unchanged.
    """
    kpi = tables["kpi_monthly"]
    alerts = tables["fact_alerts"]
    incidents = tables["fact_incidents"]
    systems = tables["fact_customer_systems"]
    volume = tables["alert_volume_by_source_monthly"]
    reviews = tables["alert_reviews_by_shift"]
    raw_tables = tables[ALERTS.name], tables[CASES.name]

    raw_comparison = quality.reconcile_kpis_to_raw(kpi, alerts, incidents, *raw_tables)
    comparisons = {
        "reconcile_alert_volume": quality.reconcile_alert_volume(kpi, volume),
        "reconcile_shift_reviews": quality.reconcile_shift_reviews(reviews, alerts),
        "reconcile_systems": quality.reconcile_systems(kpi, systems),
        "reconcile_kpis_to_raw": raw_comparison.withColumn(
            "mismatched", ~F.col("balanced")
        ),
    }
    reconciliations = {
        name: df.filter("mismatched") for name, df in comparisons.items()
    }
    invariants = {"check_mttd": incidents.filter(F.col("mttd_minutes") < 0)}
    cases = tables["stg_cases"]
    runs = tables["stg_runs"]
    staged_alerts = tables["stg_alerts"]
    source_checks = {
        "check_system_resolution": alerts.filter(F.col("system_id").isNull()),
        "check_case_chronology": quality.check_case_chronology(incidents),
        "check_case_state": quality.check_case_state(incidents),
        "check_review_chronology": quality.check_review_chronology(staged_alerts),
        "check_review_completeness": quality.check_review_completeness(alerts),
        "check_auto_close_linkage": quality.check_auto_close_linkage(incidents),
        "check_system_intervals": quality.check_system_intervals(systems),
        "dangling_references": quality.dangling_references(cases, runs, *raw_tables),
        "hostname_conflicts": inventory.hostname_conflicts(
            tables["stg_systems"], staged_alerts
        ),
    }
    duplicate_count = quality.duplicate_alert_groups(tables[ALERTS.name]).agg(
        F.lit("duplicate_alerts"), F.coalesce(F.sum(F.col("copies") - 1), F.lit(0))
    )
    counts = quality.table_row_counts(
        reconciliations | invariants | source_checks
    ).union(duplicate_count)
    check_name = F.col("check_name")
    kind = (
        F.when(check_name.isin(list(reconciliations)), "reconciliation")
        .when(check_name.isin(list(invariants)), "invariant")
        .otherwise("source")
    )
    return counts.toDF("check_name", "findings").select(
        kind.alias("kind"), "*", (kind != "source").alias("must_be_zero")
    )


def audit_warehouse(warehouse: Warehouse) -> DataFrame:
    """Report row counts and check results for a warehouse's stored tables, without rebuilding any.

    ``value`` is the row count for rows of kind ``table`` and the number of findings for rows of
    kind ``check``. A ``must_be_zero`` check with findings is marked ``failed`` and logged.
    """
    tables = warehouse.tables()
    row_counts = quality.table_row_counts(tables).select(
        F.lit("table"), "*", F.lit(False)
    )
    failed = F.col("must_be_zero") & (F.col("findings") > 0)
    checks = quality_summary(tables).select(
        F.lit("check"), "check_name", "findings", failed
    )
    report, metrics = scratch.measure(
        row_counts.union(checks).toDF("kind", "name", "value", "failed"),
        failures=F.collect_list(F.when(F.col("failed"), F.col("name"))),
    )
    if metrics["failures"]:
        log.warning(
            "Failed in %s: %s", warehouse.root, ", ".join(sorted(metrics["failures"]))
        )
    return report
