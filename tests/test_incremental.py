"""Test delivery merges and incremental refreshes against full rebuilds."""

from __future__ import annotations

from datetime import date
from itertools import count

import pytest

from tests import samples
from tests.compare import assert_rows_equal, collect_by_key, collect_sorted_rows
from tests.records import (
    LOADED_AT,
    DataSet,
    at,
    delivery,
    to_iso,
    make_generic_alert,
    system,
    write_deliveries,
)
from watchfloor.feeds import ALERTS
from watchfloor.layers import TABLES
from watchfloor.operators import records
from watchfloor.parallel import map_parallel
from watchfloor.plans import ingest, restatements
from watchfloor.plans.build import build_analytics
from watchfloor.plans.incremental import refresh_analytics
from watchfloor.plans.warehouse import Warehouse
from watchfloor.queries import deliveries as queries
from watchfloor.rules import DEFAULT_RULES, Rules
from watchfloor.sources import readers


@pytest.fixture
def built(spark, tmp_path):
    def build_warehouse(data_dir, rules=DEFAULT_RULES):
        warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
        ingest.import_raw_tables(warehouse, readers.RawTableDirectory(spark, data_dir))
        build_analytics(warehouse, rules=rules)
        return warehouse

    return build_warehouse


@pytest.fixture
def merge(spark, tmp_path):
    batch_ids = count()

    def merge_batch(warehouse, deliveries):
        path = write_deliveries(
            deliveries, tmp_path / f"batch-{next(batch_ids)}.parquet"
        )
        return ingest.merge_deliveries(warehouse, readers.read_deliveries(spark, path))

    return merge_batch


def assert_equals_rebuild(warehouse, rules=DEFAULT_RULES):
    refreshed = warehouse.analytics.published()
    rebuilt = build_analytics(
        Warehouse(warehouse.spark), warehouse.raw.published(), rules=rules
    )

    def assert_table_matches(name):
        assert refreshed[name].dtypes == rebuilt[name].dtypes
        assert_rows_equal(refreshed[name], collect_sorted_rows(rebuilt[name]))

    map_parallel(warehouse.spark, assert_table_matches, TABLES)


@pytest.mark.parametrize(
    "rules", [DEFAULT_RULES, Rules(tenant_scoped=True)], ids=["plain", "scoped"]
)
def test_incremental_refresh_matches_full_rebuild_for_all_tables(
    built, merge, write, rules
):
    dataset = samples.awkward(seed=2 + rules.tenant_scoped)
    warehouse = built(write(dataset), rules)

    merge(warehouse, dataset.deliveries[:25])
    refresh_analytics(warehouse)
    assert_equals_rebuild(warehouse, rules)

    merge(warehouse, dataset.deliveries[25:150])
    merge(warehouse, dataset.deliveries[150:])
    refresh_analytics(warehouse)
    assert_equals_rebuild(warehouse, rules)


def test_refresh_removes_stale_months_tenants_and_links(
    built, merge, worked_dir, without_broadcast
):
    warehouse = built(worked_dir)
    dataset = samples.make_example_dataset()
    dataset["al3"]["payload"]["createdAt"] = to_iso("2024-01-05")
    dataset["case1"]["payload"]["case_soc_id"] = None
    dataset["run2"]["payload"]["execution_argument"] = "{}"
    changed_ids = ("al3", "sys3", "case1", "run2")
    merge(
        warehouse,
        [
            delivery(n, "2025-01-02", dataset[name], tenant_id="a")
            for n, name in enumerate(changed_ids)
        ],
    )

    release = refresh_analytics(warehouse)
    assert_equals_rebuild(warehouse)
    assert release["kpi_monthly"].count() == 3
    restated_rows = collect_sorted_rows(
        restatements.get_restatements_since(warehouse, 1)
    )
    assert (date(2024, 3, 1), "b", "total_alert_volume", 1, 0, -1) in restated_rows


def test_small_merge_writes_only_affected_rows(built, merge, awkward_dir):
    warehouse = built(awkward_dir)
    raw_before = warehouse.raw.published()
    before = warehouse.analytics.published()
    raw_after = merge(
        warehouse,
        [
            delivery(
                1, "2025-01-02", make_generic_alert("new", "2024-05-01", "unlisted")
            )
        ],
    )
    after = refresh_analytics(warehouse)

    for name in (ALERTS.name, "stg_alerts", "fact_alerts"):
        previous, current = (
            (raw_before, raw_after) if name in raw_after else (before, after)
        )
        assert current.tables[name].folders[:-1] == previous.tables[name].folders
        assert current.apart_from(previous, name).count() == 1
    for name in (
        "stg_cases",
        "stg_case_alert_links",
        "fact_incidents",
        "fact_automation_runs",
    ):
        assert after.tables[name] == before.tables[name]


def test_merge_is_idempotent(built, merge, awkward_dir):
    warehouse = built(awkward_dir)
    deliveries = samples.awkward(seed=1).deliveries
    first = merge(warehouse, deliveries)
    refresh_analytics(warehouse)
    refreshed = warehouse.analytics.published()
    second = merge(warehouse, deliveries[::-1])

    assert second[ingest.CHANGES_TABLE].count() == 0
    assert_rows_equal(
        records.union_raw_tables(second),
        collect_sorted_rows(records.union_raw_tables(first)),
    )
    assert_rows_equal(
        second[ingest.QUARANTINE_TABLE],
        collect_sorted_rows(first[ingest.QUARANTINE_TABLE]),
    )
    assert refresh_analytics(warehouse).tables == refreshed.tables


def test_full_reload_triggers_full_rebuild(
    spark, built, merge, worked_dir, awkward_dir
):
    warehouse = built(awkward_dir)
    ingest.reload_raw(warehouse, readers.read_exports(spark, worked_dir), LOADED_AT)
    merge(warehouse, [delivery(1, "2025-01-02", system("added", hostname="h1"))])
    assert refresh_analytics(warehouse)["fact_alerts"].count() == 5


def test_upsert_takes_latest_poll_and_keeps_existing_row_on_tie(spark, write):
    existing = [
        make_generic_alert(name, None) for name in ("tie", "older", "newer", "broken")
    ]
    deliveries = [
        delivery(1, LOADED_AT, existing[0], tenant_id="x"),
        delivery(2, "2024-12-31", existing[1], tenant_id="x"),
        delivery(5, "2025-01-02", existing[2], tenant_id="earlier poll"),
        delivery(4, "2025-01-03", existing[2], tenant_id="later delivery"),
        delivery(3, "2025-01-03", existing[2], tenant_id="earlier delivery"),
        delivery(
            6, "2025-01-03", existing[3], tenant_id="x", payload="cut off on purpose"
        ),
        delivery(7, "2024-12-31", make_generic_alert("new", None, tenant="x")),
    ]
    merged = queries.upsert_raw_tables(spark, write(DataSet(existing, deliveries)))
    assert collect_by_key(merged, "record_id", "tenant_id", "outcome") == {
        "tie": ("a", "kept"),
        "older": ("a", "kept"),
        "newer": ("later delivery", "updated"),
        "broken": ("a", "kept"),
        "new": ("x", "inserted"),
    }


def test_state_history_orders_late_arriving_deliveries_by_poll_time(spark, write):
    def make_delivery(delivery_id, polled_at, verdict):
        return delivery(
            delivery_id, polled_at, make_generic_alert("al", None, verdict=verdict)
        )

    deliveries = [
        make_delivery(1, "2025-01-05", "false_positive"),
        make_delivery(2, "2025-01-06", None),
        make_delivery(3, "2025-01-03", "false_positive"),
        make_delivery(4, "2024-12-30", None),
        make_delivery(5, LOADED_AT, "true_positive"),
    ]
    history = queries.alert_state_history(
        spark, write(DataSet([make_generic_alert("al", None)], deliveries))
    )
    assert_rows_equal(
        history.select("valid_from", "valid_to", "is_current", "resolution"),
        [
            (at("2024-12-30"), at("2025-01-03"), False, "undetermined"),
            (at("2025-01-03"), at("2025-01-06"), False, "false_positive"),
            (at("2025-01-06"), None, True, "undetermined"),
        ],
    )
