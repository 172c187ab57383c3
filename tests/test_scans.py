"""Test scan counts and edge-case row preservation in upserts, merges, refreshes and builds."""

from __future__ import annotations

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests import samples
from tests.compare import assert_rows_equal, collect_sorted_rows
from tests.records import DataSet, delivery, make_generic_alert, system
from tests.test_incremental import assert_equals_rebuild
from watchfloor.feeds import FEEDS
from watchfloor.layers import ROLLUP_TABLES
from watchfloor.operators import deliveries, joins
from watchfloor.plans import ingest
from watchfloor.plans.analytics import AnalyticsTables
from watchfloor.plans.build import build_analytics
from watchfloor.plans.incremental import refresh_analytics
from watchfloor.plans.warehouse import Warehouse
from watchfloor.sources import readers, scratch
from watchfloor.sources.layout import TableLayout
from watchfloor.sources.store import TableStore, partition_of


@pytest.fixture(scope="module")
def large(spark):
    """Return a session with auto-broadcast joins disabled and full file paths in query plans."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    return session


def count_table_scans(spark, action):
    """Run an action and return its result and the number of scans per table."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    as_java = spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava

    def get_latest_execution_id():
        spark.range(1).collect()
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        return status_store.executionsList().last().executionId()

    start_id = get_latest_execution_id()
    result = action()
    scans = Counter()
    for execution_id in range(start_id, get_latest_execution_id()):
        for node in as_java(status_store.planGraph(execution_id).allNodes()):
            if node.name().startswith("Scan parquet"):
                scans.update(
                    re.findall(r"/(?:tables/|(?=spool-))(\w+)", node.desc())[:1]
                )
    return result, scans


@pytest.fixture(scope="module")
def crowded(large):
    """Return rows with null and duplicate IDs, IDs to delete, and Bloom filter false positives."""
    delete_keys_df = large.range(1_000).selectExpr("'id-' || nullif(id % 500, 0) AS id")
    other_keys_df = large.range(500, 1_000_000).selectExpr("'id-' || id AS id")
    materialized_keys = joins.materialize_keys(delete_keys_df)
    false_positives_df = scratch.spool(
        joins.candidates(
            other_keys_df, materialized_keys.rows, ["id"], materialized_keys.count
        )
    )
    ids_df = (
        delete_keys_df.union(other_keys_df.limit(500))
        .union(false_positives_df)
        .union(false_positives_df)
    )
    df = ids_df.selectExpr(
        "id", "pmod(hash(id), 3) AS part", "monotonically_increasing_id() AS row"
    )
    return scratch.spool(df), delete_keys_df, false_positives_df


@pytest.mark.parametrize(("most_false_hits", "expected_scans"), [(100, 2), (0, 3)])
def test_delete_by_key_searches_and_rewrites_once_and_preserves_other_rows(
    large, crowded, tmp_path, monkeypatch, most_false_hits, expected_scans
):
    monkeypatch.setattr(joins, "MOST_FALSE_HITS", most_false_hits)
    df, delete_keys_df, false_positives_df = crowded
    draft = TableStore(large, str(tmp_path)).replacement()
    draft.write("table", df, TableLayout(["id"], partition_by=["part"]))

    deleted_df, scans = count_table_scans(
        large, lambda: draft.amend("table", removing=delete_keys_df, returning=["row"])
    )
    assert scans["table"] == expected_scans and not false_positives_df.isEmpty()
    assert_rows_equal(
        draft["table"], collect_sorted_rows(df.join(delete_keys_df, "id", "left_anti"))
    )
    assert_rows_equal(
        deleted_df,
        collect_sorted_rows(df.join(delete_keys_df, "id", "left_semi"), "row"),
    )


@pytest.mark.parametrize(
    "most", [3, 2**40], ids=["filtered", "too many keys for a filter"]
)
def test_upsert_and_fetch_share_one_key_lookup(large, tmp_path, most):
    def make_table_df(*rows):
        return large.createDataFrame(rows, "id string, part string")

    def make_ids_df(*ids):
        return large.createDataFrame(list(zip(ids)), "id string")

    rewritten_partition = "a b+%"
    untouched_partition = "quiet"
    retained_rows = [
        ("twice", rewritten_partition),
        ("twice", untouched_partition),
        (None, rewritten_partition),
        ("far", rewritten_partition),
    ]
    inserted_rows = [("gone", "new")]
    draft = TableStore(large, str(tmp_path)).replacement()
    df = make_table_df(*retained_rows, ("gone", rewritten_partition), ("gone", None))
    draft.write("table", df, TableLayout(["id"], partition_by=["part"]))
    original_dirs = set(draft.tables["table"].folders)
    upsert_kwargs = {
        "removing": joins.materialize_keys(make_ids_df("gone")),
        "adding": make_table_df(*inserted_rows),
        "most": most,
    }

    fetched_df, scans = count_table_scans(
        large,
        lambda: draft.amend_and_fetch(
            "table", wanted=make_ids_df("gone", "twice", None), **upsert_kwargs
        ),
    )
    assert scans["table"] <= 2
    assert_rows_equal(draft["table"], retained_rows + inserted_rows)
    assert_rows_equal(
        fetched_df.filter("id IN ('gone', 'twice')"), retained_rows[:2] + inserted_rows
    )
    unchanged_dirs = original_dirs & set(draft.tables["table"].folders)
    assert list(map(partition_of, unchanged_dirs)) == [f"part={untouched_partition}"]


def test_upsert_and_fetch_on_empty_table(large, tmp_path):
    df = large.range(3)
    draft = TableStore(large, str(tmp_path)).replacement()
    draft.write("table", df.limit(0), TableLayout(["id"]))
    keys = joins.materialize_keys(df)
    fetched_df = draft.amend_and_fetch(
        "table", removing=keys, adding=df, wanted=df, most=3
    )
    assert_rows_equal(fetched_df, collect_sorted_rows(df))
    assert_rows_equal(draft["table"], collect_sorted_rows(df))


def test_anti_join_keeps_null_keys_that_are_bloom_false_positives(large):
    left_df = large.range(300).selectExpr(
        "nullif(id % 100, 0) one", "string(id % 2) two", "id"
    )
    right_df = left_df.filter("id < 30")
    join_keys = ["one", "two"]
    false_positives_df = joins.candidates(left_df, right_df, join_keys).join(
        right_df, join_keys, "left_anti"
    )
    assert false_positives_df.filter("one IS NULL").count() == 3
    unmatched_df = joins.sparse_join(
        left_df,
        right_df,
        join_keys,
        "left_anti",
        false_hits=scratch.spool(false_positives_df),
    )
    assert_rows_equal(
        unmatched_df,
        collect_sorted_rows(left_df.join(right_df, join_keys, "left_anti")),
    )


def test_bloom_split_applies_exclusion_predicate_without_bloom_filter(large):
    df = large.range(100)
    candidates_df, excluded_df = joins.bloom_split(
        df, "id", df, "id", most_blocks=1, unless=F.col("id") == 7
    )
    assert candidates_df.count() == 99 and collect_sorted_rows(excluded_df) == [(7,)]


def test_deliveries_are_not_rescanned_per_feed(large, awkward_dir):
    deliveries_df = readers.read_deliveries(
        large, readers.resolve_deliveries_path(awkward_dir)
    )
    accepted_df = scratch.spool(deliveries.accepted(deliveries_df))
    changes_df = deliveries.changes(
        readers.RawTableDirectory(large, awkward_dir), accepted_df
    )
    rows, scans = count_table_scans(large, changes_df.collect)
    assert rows and scans["spool"] == 2


def merged(spark, data_dir):
    """Build a warehouse, merge deliveries, and return it unrefreshed with the merge's scan counts."""
    warehouse = Warehouse(spark)
    build_analytics(
        warehouse,
        ingest.import_raw_tables(warehouse, readers.RawTableDirectory(spark, data_dir)),
    )
    deliveries_df = readers.read_deliveries(
        spark, readers.resolve_deliveries_path(data_dir)
    )
    return (
        warehouse,
        count_table_scans(
            spark, lambda: ingest.merge_deliveries(warehouse, deliveries_df)
        )[1],
    )


def test_merge_and_refresh_avoid_redundant_scans(large, write):
    warehouse, merge_scans = merged(large, write(samples.awkward(seed=2)))
    _, refresh_scans = count_table_scans(large, lambda: refresh_analytics(warehouse))
    changes_table = warehouse.raw.published().tables[ingest.CHANGES_TABLE]
    assert set(map(partition_of, changes_table.folders)) == {
        f"feed={feed.name}" for feed in FEEDS
    }
    assert merge_scans[ingest.CHANGES_TABLE] <= 6 * len(FEEDS)
    assert refresh_scans[ingest.CHANGES_TABLE] == 2 * len(FEEDS) + 1
    assert (refresh_scans["stg_alerts"], refresh_scans["fact_alerts"]) == (3, 2)
    assert_equals_rebuild(warehouse)


def test_refresh_preserves_null_and_duplicate_alert_ids_and_handles_empty_feeds(
    spark, write
):
    alert_hosts = [
        ("twice", "moved"),
        ("twice", "other"),
        (None, "other"),
        ("hostless", None),
    ]
    alerts = [
        make_generic_alert(alert_id, "2024-03-01", host)
        for alert_id, host in alert_hosts
    ]
    system_delivery = delivery(1, "2025-01-02", system("added", hostname="moved"))
    warehouse, _ = merged(spark, write(DataSet(alerts, [system_delivery])))
    assert_rows_equal(
        refresh_analytics(warehouse)["fact_alerts"].select(
            "source_alert_id", "system_id"
        ),
        [("twice", "added"), ("twice", None), (None, None), ("hostless", None)],
    )


def test_build_shares_alert_scans_across_tables(large, awkward_dir):
    raw_tables = readers.RawTableDirectory(large, awkward_dir)
    _, scans = count_table_scans(
        large, lambda: build_analytics(Warehouse(large), raw_tables)
    )
    assert (scans["stg_alerts"], scans["fact_alerts"]) == (2, 2)


@pytest.mark.parametrize("empty", [False, True], ids=["odd rows", "no rows"])
def test_shared_scan_build_matches_independently_derived_tables(
    spark, large, write, empty
):
    base_records = samples.awkward(seed=3).stored
    edge_case_records = [
        *base_records,
        *base_records[::7],
        make_generic_alert(None, "2024-03-01"),
        make_generic_alert("lost", None, tenant=None),
    ]
    data_dir = write(DataSet([] if empty else edge_case_records))
    built_tables = build_analytics(
        Warehouse(large), readers.RawTableDirectory(large, data_dir)
    )
    derived_tables = AnalyticsTables.over(spark, data_dir)
    for table_name in ("fact_alerts", "fact_incidents", *ROLLUP_TABLES):
        expected_df = derived_tables[table_name]
        assert built_tables[table_name].dtypes == expected_df.dtypes
        assert_rows_equal(built_tables[table_name], collect_sorted_rows(expected_df))
