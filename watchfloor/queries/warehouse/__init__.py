"""Warehouse jobs. Each returns the state visible to readers after it has run."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from contextlib import suppress
from datetime import UTC, date, datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from watchfloor.feeds import FEEDS
from watchfloor.functions.labels import map_lookup
from watchfloor.layers import LAYERS, ROLLUP_TABLES
from watchfloor.operators import dashboard, quality, records
from watchfloor.operators.dashboard import Filters
from watchfloor.plans import audit, build, exports, ingest, retention
from watchfloor.plans.warehouse import SERVED_TABLES, Warehouse
from watchfloor.sources import readers, scratch

log = logging.getLogger(__name__)

EXTRACTED_AT = datetime(2025, 2, 1, tzinfo=UTC)
PUBLISHED_MONTHS = Filters(first_month=date(2024, 2, 1), last_month=date(2024, 11, 1))

# Per fact table, the column that is non-null when the row matched a record from another feed.
_LINK_COLUMNS = {"fact_alerts": "linked_case_id", "fact_incidents": "first_alert_at"}


def refresh_warehouse(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Load the four feeds, rebuild the analytics and return the published KPI table."""
    warehouse = Warehouse(spark, root)
    build.refresh_warehouse(spark, data_dir, warehouse.root)
    return warehouse.analytics.published()["kpi_monthly"]


def ingest_raw(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    extracted_at: datetime = EXTRACTED_AT,
) -> DataFrame:
    """Reload the raw tables and return every stored record with a digest of its payload."""
    raw_release = ingest.reload_raw(
        Warehouse(spark, root), readers.read_exports(spark, data_dir), extracted_at
    )
    return records.with_payload_digest(records.union_raw_tables(raw_release))


def reject_invalid_load(
    spark: SparkSession, data_dir: str, extracted_at: datetime = EXTRACTED_AT
) -> DataFrame:
    """Load the feeds, attempt a next-day reload from the deliveries, and report what is stored."""
    warehouse = Warehouse(spark)
    ingest.reload_raw(warehouse, readers.read_exports(spark, data_dir), extracted_at)

    deliveries = readers.read_deliveries(
        spark, readers.resolve_deliveries_path(data_dir)
    )
    input_tables = {feed.name: records.to_raw_table(deliveries, feed) for feed in FEEDS}
    try:
        release = ingest.reload_raw(
            warehouse, input_tables, extracted_at + timedelta(days=1)
        )
        accepted, input_counts = True, {
            name: release.rows_written(name) for name in input_tables
        }
    except ingest.LoadRejected as exc:
        log.warning("%s", exc)
        accepted, input_counts = False, exc.offered_rows
    return records.ingest_summary(warehouse.raw.published()).select(
        "feed",
        map_lookup("feed", input_counts).cast("long").alias("offered_rows"),
        F.lit(accepted).alias("accepted"),
        "stored_rows",
        "extracted_at",
    )


def build_analytics(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Build and publish the twelve analytics tables, and count their rows per tenant."""
    release = build.build_analytics(
        Warehouse(spark, root), readers.RawTableDirectory(spark, data_dir)
    )
    return _count_rows_per_tenant(release).select(
        "table_name", "tenant_id", "row_count"
    )


def _count_rows_per_tenant(tables: Mapping[str, DataFrame]) -> DataFrame:
    def select_tenant_rows(name: str) -> DataFrame:
        df = tables[name]
        tenant_col = (
            F.col("tenant_id")
            if "tenant_id" in df.columns
            else F.lit(None).cast("string")
        )
        is_linked = (
            F.col(_LINK_COLUMNS[name]).isNotNull()
            if name in _LINK_COLUMNS
            else F.lit(False)
        )
        return df.select(F.lit(name), tenant_col, is_linked).toDF(
            "table_name", "tenant_id", "linked"
        )

    grouped = reduce(DataFrame.unionByName, map(select_tenant_rows, tables)).groupBy(
        "table_name", "tenant_id"
    )
    return grouped.agg(
        F.count("*").alias("row_count"), F.count_if("linked").alias("linked")
    )


def _load_or_build_tables(
    spark: SparkSession, data_dir: str, root: str | None
) -> dict[str, DataFrame]:
    """Load all sixteen tables from a published warehouse, or build them from a raw directory."""
    existing_warehouse = Warehouse(spark, data_dir)
    if existing_warehouse.analytics.current():
        return existing_warehouse.tables()
    raw_tables = readers.RawTableDirectory(spark, data_dir)
    return {**raw_tables, **build.build_analytics(Warehouse(spark, root), raw_tables)}


def table_row_counts(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Count rows per warehouse table, building the warehouse first if given a raw directory."""
    layer_by_table = {name: layer for layer, names in LAYERS.items() for name in names}
    counts = quality.table_row_counts(_load_or_build_tables(spark, data_dir, root))
    return counts.select(
        F.ifnull(map_lookup("table_name", layer_by_table), F.lit("raw")).alias("layer"),
        "*",
    )


def quality_summary(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Count findings per quality check, building the warehouse first if given a raw directory."""
    return audit.quality_summary(_load_or_build_tables(spark, data_dir, root))


def publish_dashboard(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    filters: Filters = PUBLISHED_MONTHS,
) -> DataFrame:
    """Write all dashboard cards from a single build and read them back.

    The output has one partition per tenant, plus one for the all-tenant cards.
    """
    tables = _load_or_build_tables(spark, data_dir, root)
    cards = dashboard.build_all_cards(
        *(tables[name] for name in ROLLUP_TABLES), filters
    )
    scope = F.ifnull(exports.tenant_scope("tenant_id"), F.lit("all"))
    output_dir = scratch.resolve_output_dir(spark, "dashboard", root)
    scoped_cards = cards.withColumn("scope", scope).hint("rebalance", "scope")
    scoped_cards.write.parquet(output_dir, partitionBy="scope")
    return spark.read.schema(scoped_cards.schema).parquet(output_dir).drop("scope")


def archive_expired_records(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    cutoff: datetime = datetime(2024, 7, 1, tzinfo=UTC),
) -> DataFrame:
    """Import the raw tables, archive expired records, and return each record's retention outcome.

    Expired records that a case still depends on are retained.
    """
    warehouse = Warehouse(spark, root)
    ingest.import_raw_tables(warehouse, readers.RawTableDirectory(spark, data_dir))
    retention.archive_expired(warehouse, cutoff)
    outcomes_df = records.with_payload_digest(
        retention.get_retention_outcomes(warehouse, cutoff)
    )
    return outcomes_df.select(
        *records.RECORD_KEY, "tenant_id", "outcome", "payload_sha256"
    )


def offboard_tenant(
    spark: SparkSession, data_dir: str, root: str | None = None, tenant: str = "tn-003"
) -> DataFrame:
    """Publish a warehouse, remove a tenant from it, and count the rows before and after."""
    warehouse = Warehouse(spark, root)
    ingest.reload_raw(
        warehouse, readers.read_exports(spark, data_dir), datetime.now(UTC)
    )
    build.build_analytics(warehouse)

    def count_rows(suffix: str) -> DataFrame:
        column_mapping = {"row_count": f"rows_{suffix}", "linked": f"linked_{suffix}"}
        return _count_rows_per_tenant(warehouse.tables()).withColumnsRenamed(
            column_mapping
        )

    counts_before = scratch.spool(count_rows("before"))
    retention.offboard_tenant(warehouse, tenant, f"{warehouse.root}-handover")
    count_columns = ("rows_before", "rows_after", "linked_before", "linked_after")
    return (
        counts_before.unionByName(count_rows("after"), allowMissingColumns=True)
        .groupBy("table_name", "tenant_id")
        .agg(*(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in count_columns))
    )


def serve_contract_views(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Build the analytics, register their SQL views, and count the rows and tenants per view."""
    warehouse = Warehouse(spark, root)
    build.build_analytics(warehouse, readers.RawTableDirectory(spark, data_dir))
    warehouse.register_views()
    count_queries = (
        f"""SELECT '{view}' AS view_name, count(*) AS row_count,
                   count(DISTINCT tenant_id) AS tenant_count FROM {view}"""
        for view in SERVED_TABLES
    )
    return spark.sql(" UNION ALL ".join(count_queries))


class _SimulatedFailure(Exception):
    pass


def restart_stopped_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a refresh failure after staging, then resume the run to test recovery.

    Returns each table's final row count and whether readers could see it after the failure.
    """
    warehouse = Warehouse(spark)
    refresh_kwargs = {
        "exports": data_dir,
        "root": warehouse.root,
        "run_id": "recovery-drill",
    }

    def inject_failure(layer: str) -> None:
        raise _SimulatedFailure(layer)

    with suppress(_SimulatedFailure):
        build.refresh_warehouse(spark, **refresh_kwargs, after_layer=inject_failure)
    visible_tables = list(warehouse.analytics.current())

    build.refresh_warehouse(spark, **refresh_kwargs)
    return quality.table_row_counts(warehouse.analytics.published()).select(
        "table_name",
        F.col("table_name").isin(visible_tables).alias("visible_after_stop"),
        "row_count",
    )
