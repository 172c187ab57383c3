"""Test each built-in query against its SQL definition, evaluated independently by DuckDB."""

from __future__ import annotations

import os

import pytest
from tests.records import LOADED_AT
from watchfloor.feeds import TARGETS_TABLE
from watchfloor.plans.build import refresh_warehouse
from watchfloor.plans.warehouse import Warehouse
from watchfloor.queries import sql
from watchfloor.queries.catalog import discover_queries
from watchfloor.sources import readers

QUERIES = discover_queries()
EXACT_QUERIES = [name for name in QUERIES if name in sql.definitions()]
INEXACT_QUERIES = [name for name in QUERIES if name not in EXACT_QUERIES]

# These packages read exports or deliveries, which are not stored in a warehouse.
JOB_PACKAGES = (".warehouse", ".deliveries", ".streams", ".exports")


@pytest.fixture(scope="module")
def awkward_warehouse(spark, awkward_dir):
    root = Warehouse(spark).root
    refresh_warehouse(spark, awkward_dir, root, extracted_at=LOADED_AT)
    targets_df = readers.read_resolution_targets(spark, awkward_dir)
    targets_df.write.parquet(readers.resolve_table_path(root, TARGETS_TABLE))
    return root


@pytest.fixture(scope="module")
def trials(spark, request, awkward_dir, empty_dir):
    """Return the test datasets, each with its own SparkSession so they can run concurrently."""
    no_broadcast_session = spark.newSession()
    no_broadcast_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    synthetic_datasets = {
        "awkward data without broadcasts": (no_broadcast_session, awkward_dir),
        "empty tables": (spark.newSession(), empty_dir),
    }
    if "TEST_DATA_DIR" not in os.environ:
        return synthetic_datasets
    sample_dataset = spark.newSession(), request.getfixturevalue("sample_dir")
    return synthetic_datasets | {"the sample tables": sample_dataset}


@pytest.mark.parametrize(
    "name", ["scorecard_rates", "scorecard_response_times", "trend_systems"]
)
def test_dashboard_cards_read_only_kpi_table_from_warehouse(
    spark, awkward_warehouse, name
):
    files = QUERIES[name](spark, awkward_warehouse).inputFiles()
    assert files and all("/tables/kpi_monthly/" in file for file in files)


@pytest.mark.parametrize("name", INEXACT_QUERIES)
def test_approximate_and_model_queries_return_no_rows_for_empty_tables(
    spark, empty_dir, name
):
    assert QUERIES[name](spark, empty_dir).collect() == []
