"""Warehouse export jobs. Each returns the exported data as a consumer would read it."""

from __future__ import annotations

from collections.abc import Collection
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from watchfloor.feeds import CASES
from watchfloor.functions.labels import TRUE_POSITIVE
from watchfloor.operators import records
from watchfloor.parallel import run_parallel
from watchfloor.plans import build, exports, ingest
from watchfloor.plans.warehouse import Warehouse
from watchfloor.sources import readers, scratch

_KEY_COLUMNS = ("key_1", "key_2", "key_3", "key_4")


def export_incident_evidence(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    case_ids: DataFrame | Collection[str] | None = None,
) -> DataFrame:
    """Export and list the raw records for the given incidents (by default, all true positives).

    If ``data_dir`` is not a warehouse, one is first built and published from its feeds.
    """
    warehouse = Warehouse(spark, data_dir)
    if not warehouse.analytics.current():
        warehouse = Warehouse(spark)
        build.refresh_warehouse(spark, data_dir, warehouse.root)
    if case_ids is None:
        incidents = warehouse.analytics.published()["fact_incidents"]
        case_ids = incidents.filter(F.col("case_outcome") == TRUE_POSITIVE)
    elif not isinstance(case_ids, DataFrame):
        case_ids = spark.createDataFrame(
            list(zip(case_ids)), f"{CASES.id_column} string"
        )

    output_dir = scratch.resolve_output_dir(spark, "evidence", root)
    exports.export_evidence(warehouse, case_ids, output_dir)
    return records.with_payload_digest(exports.read_evidence(spark, output_dir)).select(
        CASES.id_column,
        *records.RECORD_KEY,
        "tenant_id",
        "source_event_time",
        "item_number",
        "payload_sha256",
    )


def export_build_changes(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Build before and after merging the deliveries, then export and list the changed rows."""
    warehouse = Warehouse(spark)
    raw_release = ingest.import_raw_tables(
        warehouse, readers.RawTableDirectory(spark, data_dir)
    )
    deliveries = readers.read_deliveries(
        spark, readers.resolve_deliveries_path(data_dir)
    )
    baseline_release, _ = run_parallel(
        spark,
        lambda: build.build_analytics(warehouse, raw_release),
        lambda: ingest.merge_deliveries(warehouse, deliveries),
    )
    build.build_analytics(warehouse)
    output_dir = scratch.resolve_output_dir(spark, "changes", root)
    changes_by_table = exports.export_changes(
        warehouse, output_dir, since=baseline_release.number
    )

    def select_changes(name: str) -> DataFrame:
        key_array = F.array(
            *(F.col("key")[field].cast("string") for field in exports.ROW_KEYS[name])
        )
        key_cols = (
            F.get(key_array, i).alias(col_name)
            for i, col_name in enumerate(_KEY_COLUMNS)
        )
        table_name_col = F.lit(name).alias("table_name")
        return changes_by_table[name].select(
            table_name_col, *key_cols, "change", "changed_columns"
        )

    return reduce(DataFrame.unionByName, map(select_changes, changes_by_table))
