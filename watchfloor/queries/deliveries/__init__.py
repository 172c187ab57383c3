"""Batch jobs and checks for the records delivered by collectors since the last full load."""

from __future__ import annotations

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from watchfloor.feeds import ALERTS
from watchfloor.operators import deliveries, records
from watchfloor.parallel import run_parallel
from watchfloor.plans import backfill, build, incremental, ingest, landing, restatements
from watchfloor.plans.warehouse import Warehouse
from watchfloor.sources import readers, scratch
from watchfloor.sources.readers import RawTableDirectory

BACKFILLED_MONTHS = backfill.Months(date(2024, 11, 1), date(2024, 12, 1))
BACKFILLED_AT = datetime(2025, 2, 1, tzinfo=UTC)


def _load_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return readers.read_deliveries(spark, readers.resolve_deliveries_path(data_dir))


def raw_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw table constraint violations in the deliveries, treated as a full load."""
    return records.count_raw_violations(_load_deliveries(spark, data_dir))


def payload_type_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find delivered payload values with type errors that would fail a rebuild."""
    return deliveries.find_payload_type_errors(_load_deliveries(spark, data_dir))


def collection_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the collection lag of new records per feed and tenant."""
    return deliveries.collection_lag(
        RawTableDirectory(spark, data_dir), _load_deliveries(spark, data_dir)
    )


def quarantine_collector_records(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Deduplicate deliveries, land them by feed or in quarantine, and return the stored results."""
    output_dir = scratch.resolve_output_dir(spark, "landing", root)
    landing.land_deliveries(_load_deliveries(spark, data_dir), output_dir)
    is_accepted = F.col("reason").isNull().alias("accepted")
    landed_df = landing.read_landed(spark, output_dir)
    return landed_df.select(
        "delivery_id", *records.RECORD_KEY, "copies", is_accepted, "reason"
    )


def alert_state_history(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write and return each alert's triage states with their validity intervals."""
    raw_alerts = readers.read_raw_table(spark, data_dir, ALERTS)
    history = deliveries.alert_state_history(
        raw_alerts, _load_deliveries(spark, data_dir)
    )
    return scratch.save(history, "alert_state_history", root)


def upsert_raw_tables(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Import the raw tables, upsert the deliveries, and return each record's merge outcome."""
    warehouse = Warehouse(spark, root)
    ingest.import_raw_tables(warehouse, RawTableDirectory(spark, data_dir))
    return ingest.get_merge_outcomes(
        ingest.merge_deliveries(warehouse, _load_deliveries(spark, data_dir))
    )


def incremental_kpi_refresh(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Build the analytics, apply the deliveries incrementally and return the published KPIs."""
    warehouse = Warehouse(spark, root)
    raw_release = ingest.import_raw_tables(
        warehouse, RawTableDirectory(spark, data_dir)
    )
    # The build reads a pinned raw release, so the merge can run concurrently.
    run_parallel(
        spark,
        lambda: build.build_analytics(warehouse, raw_release),
        lambda: ingest.merge_deliveries(warehouse, _load_deliveries(spark, data_dir)),
    )
    return incremental.refresh_analytics(warehouse)["kpi_monthly"]


def _build_merged_warehouse(
    spark: SparkSession, data_dir: str, root: str | None
) -> Warehouse:
    warehouse = Warehouse(spark, root)
    ingest.import_raw_tables(warehouse, RawTableDirectory(spark, data_dir))
    ingest.merge_deliveries(warehouse, _load_deliveries(spark, data_dir))
    return warehouse


def backfill_raw_months(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    months: backfill.Months = BACKFILLED_MONTHS,
    extracted_at: datetime = BACKFILLED_AT,
) -> DataFrame:
    """Merge the deliveries, backfill ``months`` from exports, and return each record's outcome."""
    warehouse = _build_merged_warehouse(spark, data_dir, root)
    exports = readers.read_exports(spark, data_dir)
    release = backfill.backfill_months(warehouse, exports, months, extracted_at)
    return backfill.backfill_outcomes(release)


def backfill_kpi_refresh(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    months: backfill.Months = BACKFILLED_MONTHS,
    extracted_at: datetime = BACKFILLED_AT,
) -> DataFrame:
    """Propagate a backfill, including deletes, to the analytics and return the published KPIs."""
    warehouse = _build_merged_warehouse(spark, data_dir, root)
    merged_release = warehouse.raw.published()
    exports = readers.read_exports(spark, data_dir)
    run_parallel(
        spark,
        lambda: build.build_analytics(warehouse, merged_release),
        lambda: backfill.backfill_months(warehouse, exports, months, extracted_at),
    )
    return incremental.refresh_analytics(warehouse)["kpi_monthly"]


def kpi_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly KPI values that would change if the deliveries were merged."""
    return restatements.preview_restatements(
        RawTableDirectory(spark, data_dir), _load_deliveries(spark, data_dir)
    )
