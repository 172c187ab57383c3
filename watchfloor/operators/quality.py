"""Data quality checks and reconciliations.

A ``check_*`` function counts or lists suspect rows. A ``reconcile_*`` function recomputes a rollup
independently and returns both values for comparison.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchfloor.functions import utc
from watchfloor.operators.facts import count_alerts
from watchfloor.operators.joins import disable_broadcast
from watchfloor.operators.kpis import KPI_KEY, SHIFT_KEY, SYSTEMS_MEASURE
from watchfloor.sources import scratch

# Alerts that match on these columns are duplicates.
_ALERT_CONTENT_KEY = ("tenant_id", "source_product", "digest")


def table_row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count of each table, including empty tables."""
    counts = [
        table.agg(F.lit(name).alias("table_name"), F.count("*").alias("row_count"))
        for name, table in tables.items()
    ]
    return reduce(DataFrame.unionByName, counts)


def check_system_resolution(alerts: DataFrame) -> DataFrame:
    """Count all alert facts and those whose host isn't in the inventory."""
    return alerts.agg(
        count_alerts(alerts).alias("alerts"),
        count_alerts(alerts, F.col("system_id").isNull()).alias("unresolved_system_id"),
    )


def check_mttd(incidents: DataFrame) -> DataFrame:
    """Return the non-null count, min and max of time to detect, rounded to 0.1 minutes."""
    return incidents.agg(
        F.count("mttd_minutes").alias("mttd_defined"),
        F.round(F.min("mttd_minutes"), 1).alias("mttd_min"),
        F.round(F.max("mttd_minutes"), 1).alias("mttd_max"),
    )


def check_case_chronology(cases: DataFrame) -> DataFrame:
    """Return closed cases whose occurred, opened and closed timestamps are out of order."""
    timestamp_cols = ("occurred_at", "opened_at", "closed_at")
    occurred, opened, closed = map(F.col, timestamp_cols)
    return (
        cases.filter(
            (F.col("status") == "closed") & ((occurred > opened) | (opened > closed))
        )
        .select("source_case_id", "tenant_id", *timestamp_cols)
        .withColumn("occurred_after_opened", (occurred > opened).eqNullSafe(True))
        .withColumn("opened_after_closed", (opened > closed).eqNullSafe(True))
    )


def check_case_state(cases: DataFrame) -> DataFrame:
    """Return cases whose status conflicts with the audit trail, the source of KPI timestamps."""
    opened = F.col("opened_at")
    closed = F.col("closed_at")
    trail_is_closed = (closed >= F.coalesce(opened, closed)).eqNullSafe(True)
    problem = (
        F.when(trail_is_closed, "open_after_closing")
        .when(closed.isNull(), "closed_without_closing")
        .otherwise("closed_after_reopening")
    )
    return cases.filter((F.col("status") == "closed") != trail_is_closed).select(
        "source_case_id",
        "tenant_id",
        "status",
        opened,
        closed,
        problem.alias("problem"),
    )


def check_review_chronology(alerts: DataFrame) -> DataFrame:
    """Return staged alerts reviewed before their event time, a sign of clock skew in a product."""
    minutes_early = utc.minutes_between("reviewed_at", "event_at")
    return alerts.filter(minutes_early > 0).select(
        "source_alert_id",
        "tenant_id",
        "source_product",
        "event_at",
        "reviewed_at",
        minutes_early.alias("minutes_early"),
    )


def check_review_completeness(alerts: DataFrame) -> DataFrame:
    """Return alert facts that have a reviewer but no review time, or vice versa."""
    reviewer_missing = F.col("reviewed_by_analyst").isNull()
    return alerts.filter(reviewer_missing != F.col("reviewed_at").isNull()).select(
        "source_alert_id",
        "system_id",
        "linked_case_id",
        "tenant_id",
        "source_product",
        "reviewed_at",
        "reviewed_by_analyst",
        F.when(reviewer_missing, "reviewer").otherwise("review_time").alias("missing"),
    )


def check_auto_close_linkage(incidents: DataFrame) -> DataFrame:
    """Return incidents closed by automation that have no successful auto-close run."""
    is_unlinked = (F.col("closure_mode") == "automation") & F.col(
        "auto_closed_by_run_id"
    ).isNull()
    return incidents.filter(is_unlinked).select(
        "source_case_id", "tenant_id", "status", "closed_at"
    )


def check_system_intervals(systems: DataFrame) -> DataFrame:
    """Return systems whose monitoring interval has no start or ends before it starts."""
    start = F.col("monitored_from")
    end = F.col("monitored_to")
    problem = F.when(start.isNull(), "no_start").when(end < start, "ends_before_start")
    return systems.filter(problem.isNotNull()).select(
        "system_id", "tenant_id", "hostname", start, end, problem.alias("problem")
    )


def _alert_digests(raw_alerts: DataFrame) -> DataFrame:
    hashed = raw_alerts.withColumn("digest", F.unhex(F.sha2("payload", 256)))
    return hashed.select("source_alert_id", *_ALERT_CONTENT_KEY)


def _find_duplicate_groups(digests: DataFrame) -> DataFrame:
    return (
        digests.groupBy(*_ALERT_CONTENT_KEY)
        .agg(
            F.min("source_alert_id").alias("original_alert_id"),
            F.count("*").alias("copies"),
        )
        .filter(F.col("copies") > 1)
    )


def duplicate_alert_groups(raw_alerts: DataFrame) -> DataFrame:
    """Return one row per group of ``duplicate_alerts``. ``copies`` includes the original."""
    return _find_duplicate_groups(_alert_digests(raw_alerts)).drop("digest")


def duplicate_alerts(raw_alerts: DataFrame) -> DataFrame:
    """Return alerts that duplicate another's tenant, product and payload under a different id.

    These alerts are double-counted. The smallest id in each group is treated as the original.
    Payloads are hashed first, so only their digests are shuffled.
    """
    digests = scratch.spool(_alert_digests(raw_alerts))
    return (
        digests.join(
            scratch.spool(_find_duplicate_groups(digests)), list(_ALERT_CONTENT_KEY)
        )
        .filter(F.col("source_alert_id") != F.col("original_alert_id"))
        .select(
            "source_alert_id",
            "tenant_id",
            "source_product",
            "original_alert_id",
            "copies",
        )
    )


def dangling_references(
    cases: DataFrame, runs: DataFrame, raw_alerts: DataFrame, raw_cases: DataFrame
) -> DataFrame:
    """Return foreign keys in cases and runs whose target is missing or belongs to another tenant.

    Targets are looked up in the raw tables, reading only the id and tenant columns.
    """

    def reference_struct(kind: str, target_kind: str, column: str) -> Column:
        return F.struct(
            F.lit(kind).alias("reference_kind"),
            F.lit(target_kind).alias("target_kind"),
            F.col(column).alias("target_id"),
        )

    def explode_references(
        df: DataFrame, id_column: str, *references: Column
    ) -> DataFrame:
        source_id = F.col(id_column).alias("source_id")
        return df.select(source_id, "tenant_id", F.inline(F.array(*references)))

    def select_targets(df: DataFrame, id_column: str, target_kind: str) -> DataFrame:
        return df.select(
            F.lit(target_kind).alias("target_kind"),
            F.col(id_column).alias("target_id"),
            F.col("tenant_id").alias("target_tenant_id"),
        )

    case_refs = explode_references(
        cases,
        "source_case_id",
        reference_struct("case_to_alert", "alert", "source_alert_ref"),
    )
    run_refs = explode_references(
        runs,
        "source_run_id",
        reference_struct("run_to_alert", "alert", "alert_id"),
        reference_struct("run_to_case", "case", "case_id"),
    )
    targets = select_targets(raw_alerts, "source_alert_id", "alert").unionByName(
        select_targets(raw_cases, "source_case_id", "case")
    )
    target_tenant = F.col("target_tenant_id")
    problem = F.when(target_tenant.isNull(), "missing").when(
        target_tenant != F.col("tenant_id"), "other_tenant"
    )
    return (
        case_refs.unionByName(run_refs)
        .filter(F.col("target_id").isNotNull())
        .join(disable_broadcast(targets), ["target_kind", "target_id"], "left")
        .select(
            "reference_kind",
            "source_id",
            "tenant_id",
            "target_id",
            problem.alias("problem"),
            target_tenant,
        )
        .filter(F.col("problem").isNotNull())
    )


def _sum_sides_by_key(keys: Sequence[str], *dfs: DataFrame) -> DataFrame:
    """Sum each input's columns by key. Null keys match; an input without the key yields null."""
    unioned = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
    measure_cols = [name for name in unioned.columns if name not in keys]
    return unioned.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in measure_cols)
    )


def _flag_mismatches(df: DataFrame, left_col: str, right_col: str) -> DataFrame:
    return df.fillna(0, [left_col, right_col]).withColumn(
        "mismatched", F.col(left_col) != F.col(right_col)
    )


def reconcile_alert_volume(kpi: DataFrame, volume: DataFrame) -> DataFrame:
    """Compare each KPI row's alert volume with the sum of its per-product volumes."""
    totals = _sum_sides_by_key(
        KPI_KEY,
        kpi.select(*KPI_KEY, F.col("total_alert_volume").alias("kpi_alert_volume")),
        volume.select(*KPI_KEY, F.col("alert_count").alias("source_alert_volume")),
    )
    published = totals.filter(F.col("kpi_alert_volume").isNotNull())
    return _flag_mismatches(published, "kpi_alert_volume", "source_alert_volume")


def reconcile_shift_reviews(reviews: DataFrame, alerts: DataFrame) -> DataFrame:
    """Compare each group of the shift rollup with a count recomputed from the alert facts."""
    fact_counts = (
        alerts.filter(F.col("reviewed_at").isNotNull())
        .groupBy(
            "review_shift_date", "review_shift_name", "tenant_id", "reviewed_by_analyst"
        )
        .agg(count_alerts(alerts))
        .toDF(*SHIFT_KEY, "fact_count")
    )
    rollup = reviews.withColumnRenamed("reviewed_alert_count", "rollup_count")
    return _flag_mismatches(
        _sum_sides_by_key(SHIFT_KEY, rollup, fact_counts), "rollup_count", "fact_count"
    )


def reconcile_systems(kpi: DataFrame, systems: DataFrame) -> DataFrame:
    """Compare each KPI row's monitored systems with a recount, for tenants with an inventory.

    The KPI table uses a running total, so this checks the intervals directly. Systems that start
    and end between the same month ends are grouped into one cohort, so the comparisons per tenant
    are bounded by the number of months rather than the inventory size.
    """
    start = F.col("monitored_from")
    end = F.col("monitored_to")
    start_month = utc.month_of(start)
    end_month = utc.month_of(end)
    cohorts = systems.groupBy(
        "tenant_id",
        start_month.alias("start_month"),
        end_month.alias("end_month"),
        (start <= utc.month_end(start_month)).alias("starts_in_time"),
        (end >= utc.month_end(end_month)).alias("lasts_the_month"),
    ).agg(
        F.count("*").alias("systems"),
        F.max(start).alias("start"),
        F.min(end).alias("end"),
    )

    month_end = utc.month_end("metric_month")
    is_monitored = month_end.between(F.col("start"), F.coalesce("end", month_end))
    totals = (
        cohorts.join(kpi, "tenant_id")
        .groupBy(*KPI_KEY, F.col(SYSTEMS_MEASURE).alias("kpi_systems"))
        .agg(F.sum(F.when(is_monitored, F.col("systems"))).alias("expected_systems"))
    )
    return _flag_mismatches(totals, "kpi_systems", "expected_systems")


def reconcile_kpis_to_raw(
    kpi: DataFrame,
    alerts: DataFrame,
    incidents: DataFrame,
    raw_alerts: DataFrame,
    raw_cases: DataFrame,
) -> DataFrame:
    """Reconcile raw record counts to KPI totals per tenant, showing each adjustment.

    Join fan-out to multiple cases or systems adds alert rows, and facts without a timestamp are
    excluded from the KPIs.
    """

    def agg_by_tenant(df: DataFrame, **aggregates: Column) -> DataFrame:
        return df.groupBy("tenant_id").agg(
            *(aggregates[name].alias(name) for name in aggregates)
        )

    row_count = F.count("*")
    undated_alerts = count_alerts(alerts, F.col("metric_month").isNull())
    totals = _sum_sides_by_key(
        ["tenant_id"],
        agg_by_tenant(raw_alerts, raw_alerts=row_count),
        agg_by_tenant(raw_cases, raw_cases=row_count),
        agg_by_tenant(
            alerts, alert_rows=count_alerts(alerts), undated_alert_rows=undated_alerts
        ),
        agg_by_tenant(incidents, undated_cases=row_count - F.count("opened_at")),
        agg_by_tenant(
            kpi,
            kpi_alerts=F.sum("total_alert_volume"),
            kpi_incidents=F.sum("incidents_per_month"),
        ),
    )
    alerts_match = F.col("kpi_alerts") == F.col("alert_rows") - F.col(
        "undated_alert_rows"
    )
    cases_match = F.col("kpi_incidents") == F.col("raw_cases") - F.col("undated_cases")
    return (
        totals.dropna(how="all", subset=["raw_alerts", "raw_cases"])
        .fillna(0)
        .select(
            "tenant_id",
            "raw_alerts",
            (F.col("alert_rows") - F.col("raw_alerts")).alias("multiplied_rows"),
            "undated_alert_rows",
            "kpi_alerts",
            "raw_cases",
            "undated_cases",
            "kpi_incidents",
            (alerts_match & cases_match).alias("balanced"),
        )
    )
