from __future__ import annotations

import random
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.compare import collect_by_key, collect_sorted_rows
from watchfloor.parallel import map_parallel
from watchfloor.sources import scratch
from watchfloor.sources import store as stores
from watchfloor.sources.files import StoragePath
from watchfloor.sources.layout import TableLayout
from watchfloor.sources.store import TableStore, partition_of


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path / "store"))


def values(spark, keys, value):
    ids = F.explode(F.lit(list(keys)).cast("array<int>")).alias("id")
    return spark.range(1, numPartitions=1).select(ids, F.lit(value).alias("value"))


def test_draft_is_not_visible_until_published(spark, store):
    draft = store.replacement()
    draft.write("one", values(spark, [1], "a"))
    draft.write("two", values(spark, [2], "b"))
    assert list(store.current()) == []
    draft.publish()
    assert list(store.current()) == ["one", "two"]


def test_reader_keeps_its_snapshot_after_replacement_is_published(spark, store):
    first_draft = store.replacement()
    first_draft.write("old", values(spark, [1], "a"))
    snapshot_df = first_draft.publish()["old"]
    second_draft = store.replacement()
    second_draft.write("new", values(spark, [2], "b"))
    second_draft.publish()
    assert list(store.current()) == ["new"]
    assert collect_sorted_rows(snapshot_df) == [(1, "a")]


def test_second_concurrent_draft_fails_to_publish(spark, store):
    first_draft = store.amendment()
    second_draft = store.amendment()
    first_draft.write("table", values(spark, [1], "winner"))
    second_draft.write("table", values(spark, [1], "loser"))
    first_draft.publish()
    with pytest.raises(FileExistsError):
        second_draft.publish()
    assert collect_sorted_rows(store.current()["table"]) == [(1, "winner")]


def test_upserts_keep_latest_value_per_key_and_limit_folders_per_partition(
    spark, store, monkeypatch
):
    monkeypatch.setattr(stores, "FOLDERS_PER_PARTITION", 2)
    rng, expected = random.Random(3), {}
    batches = [rng.sample(range(250), size) for size in (200, 30, 3, 1, 0, 60)]
    for batch_id, keys in enumerate([*batches, [300], [303], [306]]):
        draft = store.amendment()
        updates = values(spark, keys, batch_id).withColumn("third", F.col("id") % 3)
        draft.upsert("table", updates, TableLayout(["id"], partition_by=["third"]))
        release = draft.publish()

        expected |= dict.fromkeys(keys, batch_id)
        assert collect_by_key(store.current()["table"], "id", "value") == expected
        partitions = [
            partition_of(folder) for folder in release.tables["table"].folders
        ]
        assert max(map(partitions.count, partitions)) <= 2
        assert release.rows_written("table") == len(expected)


def test_upsert_rewrites_only_affected_partition_and_reads_remain_plain_scans(
    spark, store, without_broadcast, capsys
):
    def with_timestamp(df):
        return df.withColumn(
            "at", F.expr("make_timestamp(2024, id div 100 + 1, 9, 0, 0, 0)")
        )

    draft = store.amendment()
    layout = TableLayout(["id"], month_of="at", lookup_by="id")
    initial_df = spark.range(1000).selectExpr("int(id) AS id", "'old' AS value")
    draft.write("table", with_timestamp(initial_df), layout)
    january_folder, *other_folders = draft.tables["table"].folders
    draft.upsert("table", with_timestamp(values(spark, [1, 1, 1], "new")), layout)
    draft.publish()

    release = store.current()
    assert (
        release.tables["table"].folders[:-1] == other_folders
        and len(other_folders) == 9
    )
    assert [folder.split("/store/")[1] for folder in store.unused_folders(keep=1)] == [
        january_folder
    ]
    assert collect_sorted_rows(release["table"].filter("id < 2").drop("at")) == [
        (0, "old"),
        *[(1, "new")] * 3,
    ]
    assert release["table"].count() == 1002
    release["table"].explain()
    plan = capsys.readouterr().out
    assert (
        plan.count("FileScan") == 1 and "Exchange" not in plan and "Filter " not in plan
    )


@pytest.mark.parametrize("old", ["old", "a/b=c %41+"])
def test_upsert_can_move_row_to_another_partition(spark, store, old):
    draft = store.amendment()
    layout = TableLayout(["id"], partition_by=["value"])
    draft.write("table", values(spark, [1, 1, 2], old), layout)
    draft.upsert("table", values(spark, [1], "new"), layout)
    assert collect_sorted_rows(draft["table"]) == [(1, "new"), (2, old)]


def test_store_deletes_only_its_own_unused_folders(spark, store):
    folders = []
    for writer in (TableStore(spark, store.root.uri), store, store):
        draft = writer.replacement()
        draft.write("table", values(spark, [1], "a"))
        folders += draft.publish().tables["table"].folders
    store.erase_own_unused()
    assert [Path(store.root.uri, folder).exists() for folder in folders] == [
        True,
        False,
        True,
    ]


def test_unused_folders_are_not_referenced_by_any_retained_release(spark, store):
    folders = []
    for should_publish in (True, True, False):
        draft = store.replacement()
        draft.write("table", values(spark, [1], "a"))
        folders.append(draft.tables["table"].folders[0])
        if should_publish:
            draft.publish()

    def get_unused_folders(keep):
        return {folder.split("/store/")[1] for folder in store.unused_folders(keep)}

    assert get_unused_folders(keep=2) == {folders[2]}
    assert get_unused_folders(keep=1) == {folders[0], folders[2]}


def test_intermediate_results_are_written_to_session_scratch_dir(spark):
    files = scratch.spool(values(spark, [1], "a")).inputFiles()
    assert files and all(
        scratch.get_scratch_dir(spark).removeprefix("file:") in file for file in files
    )


def test_scratch_dir_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_scratch_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_cleanup_deletes_only_tables_spooled_by_the_job(spark):
    df = values(spark, [1], "a")
    preexisting = scratch.spool(df)
    with scratch.tidying_up():
        output = scratch.save(df, "output")
        intermediates = map_parallel(spark, scratch.spool, [df, df])

    def exists(table):
        return StoragePath(spark, table.inputFiles()[0]).exists()

    assert [exists(table) for table in (preexisting, output, *intermediates)] == [
        True,
        True,
        False,
        False,
    ]


def test_spooled_job_retains_only_its_result(spark):
    intermediates = []
    original_conf = spark.conf.getAll

    @scratch.spooled
    def job(df):
        intermediates.append(scratch.spool(df))
        return intermediates[0]

    result = job(values(spark, [1], "a"))
    assert (
        collect_sorted_rows(result) == [(1, "a")] and spark.conf.getAll == original_conf
    )
    scratch.delete_spooled_table(result)
    assert not any(
        StoragePath(spark, table.inputFiles()[0]).exists()
        for table in (*intermediates, result)
    )
