"""Test that streaming jobs produce the same tables regardless of batching or restarts."""

from __future__ import annotations

import os
import shutil
import time
from datetime import timedelta
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests import samples
from tests.compare import (
    assert_matches_sql,
    assert_rows_equal,
    collect_by_key,
    collect_sorted_rows,
)
from tests.records import (
    case,
    delivery,
    make_generic_alert,
    make_audit_trail,
    write_deliveries,
)
from watchfloor.feeds import DELIVERY_SCHEMA
from watchfloor.plans import landing
from watchfloor.queries import sql, tables
from watchfloor.sources import readers
from watchfloor.streaming import jobs, runner

DELIVERIES = samples.awkward(seed=1).deliveries


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "inbox").mkdir()
    return tmp_path / "inbox"


@pytest.fixture
def root(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def catch_up(spark, inbox, root):
    def run(job):
        job(
            readers.stream_deliveries(spark, str(inbox), files_per_batch=1), root
        ).awaitTermination()

    return run


@pytest.fixture
def run_with_a_crash(inbox, catch_up, monkeypatch):
    """Run a job on three files, failing once between a batch write and its checkpoint commit."""
    original_start, batch_writes = runner.start, []

    def start_failing_once(stream, root, write_batch, *args, **kwargs):
        def write_then_fail(batch_df):
            write_batch(batch_df)
            batch_writes.append(True)
            if len(batch_writes) == 2:
                raise RuntimeError("simulated crash")

        return original_start(stream, root, write_then_fail, *args, **kwargs)

    def run(job):
        monkeypatch.setattr(runner, "start", start_failing_once)
        write_deliveries(DELIVERIES[:200], inbox / "1.parquet")
        write_deliveries(DELIVERIES[180:280], inbox / "2.parquet")
        with pytest.raises(StreamingQueryException, match="simulated crash"):
            catch_up(job)
        write_deliveries(DELIVERIES[280:] + DELIVERIES[:10], inbox / "3.parquet")
        catch_up(job)
        assert len(batch_writes) == 4

    return run


@pytest.mark.parametrize(
    "name",
    [
        jobs.CURRENT_ALERTS,
        jobs.ALERT_VOLUME_HOURLY,
        jobs.ESCALATIONS,
        jobs.UNKNOWN_HOSTS,
    ],
)
def test_tables_match_sql_despite_batching_duplicates_and_crash(
    spark, run_with_a_crash, root, awkward_dir, name
):
    job = getattr(jobs, name)
    if name == jobs.UNKNOWN_HOSTS:
        job = partial(job, systems=tables.stg_systems(spark, awkward_dir))
    run_with_a_crash(job)
    table = jobs.read_table(spark, root, name)
    assert not table.isEmpty()
    assert_matches_sql(table, sql.statement(f"stream_{name}"), awkward_dir)


def test_each_delivery_lands_exactly_once_and_unchanged(
    spark, run_with_a_crash, root, awkward_dir
):
    run_with_a_crash(jobs.land_records)
    landed = landing.read_landed(spark, root)
    deliveries = readers.read_deliveries(
        spark, readers.resolve_deliveries_path(awkward_dir)
    ).distinct()
    assert_rows_equal(
        landed.select(*DELIVERY_SCHEMA.names), collect_sorted_rows(deliveries)
    )
    assert_matches_sql(
        landed.select("delivery_id", "reason", "destination"),
        sql.prepend_ctes(
            "SELECT delivery_id, reason, if(reason IS NULL, feed, 'quarantine') AS destination"
            " FROM screened_deliveries"
        ),
        awkward_dir,
    )


def test_landing_completes_partially_committed_batch(spark, tmp_path, awkward_dir):
    deliveries = readers.read_deliveries(
        spark, readers.resolve_deliveries_path(awkward_dir)
    )
    complete_dir = tmp_path / "whole"
    partial_dir = tmp_path / "partial"
    landing.land_deliveries(deliveries, str(complete_dir))
    shutil.copytree(
        complete_dir / "destination=siem_alerts",
        partial_dir / "destination=siem_alerts",
    )

    landing.land_deliveries(deliveries, str(partial_dir))
    expected = collect_sorted_rows(landing.read_landed(spark, str(complete_dir)))
    assert_rows_equal(landing.read_landed(spark, str(partial_dir)), expected)


def test_escalations_match_out_of_order_events_and_keep_minimum_delay(
    spark, inbox, catch_up, root
):
    def make_case_delivery(delivery_id, case_id, opened_at):
        history = make_audit_trail((opened_at, "ana", samples.OPENED))
        return delivery(
            delivery_id,
            "2025-01-02",
            case(case_id, case_soc_id="al", modification_history=history),
        )

    batches = [
        [
            make_case_delivery(1, "just in time", "2024-01-02"),
            make_case_delivery(2, "late", "2024-01-02 00:00:00.000001"),
        ],
        [
            delivery(3, "2025-06-01", make_generic_alert("al", "2024-01-01")),
            make_case_delivery(4, "c", "2024-01-01 02:00"),
        ],
        [
            make_case_delivery(5, "c", "2024-01-01 01:00"),
            make_case_delivery(6, "early", "2023-12-31 23:59"),
        ],
        [make_case_delivery(7, "c", "2024-01-01 03:00")],
    ]
    expected = [
        {},
        {"just in time": 1440, "c": 120},
        *[{"just in time": 1440, "c": 60}] * 2,
    ]
    for i, (batch, expected_minutes) in enumerate(zip(batches, expected)):
        write_deliveries(batch, inbox / f"{i}.parquet")
        catch_up(jobs.escalations)
        table = jobs.read_table(spark, root, jobs.ESCALATIONS)
        assert (
            collect_by_key(table, "source_case_id", "minutes_to_escalate")
            == expected_minutes
        )


def test_match_escalations_distributes_cases_of_one_alert_across_partitions(
    inbox, catch_up
):
    history = make_audit_trail(("2024-01-01 01:00", "ana", samples.OPENED))
    records = [
        case(f"c{n}", case_soc_id="al", modification_history=history) for n in range(40)
    ]
    records.append(make_generic_alert("al", "2024-01-01"))
    write_deliveries(
        (delivery(n, "2025-01-02", record) for n, record in enumerate(records)),
        inbox / "1",
    )
    partition_ids = []

    def collect_partition_ids(batch_df):
        partition_ids.extend(batch_df.select(F.spark_partition_id()).collect())

    catch_up(
        lambda stream, root: runner.start(
            jobs.match_escalations(stream, 24, 4), root, collect_partition_ids
        )
    )
    assert len(partition_ids) == 40 and len(set(partition_ids)) > 1


def test_long_running_job_picks_up_new_files(spark, inbox, root):
    original_conf = spark.conf.getAll
    stream = readers.stream_deliveries(spark, str(inbox))
    query = jobs.alert_volume_hourly(stream, root, every="100 milliseconds")
    try:
        for i in (1, 2):
            batch = [
                delivery(
                    i, "2025-01-02", make_generic_alert(f"al{i}", "2024-01-01 10:30")
                )
            ]
            shutil.move(write_deliveries(batch, inbox.parent / f"{i}.parquet"), inbox)
            query.processAllAvailable()
            counts = jobs.read_table(spark, root, jobs.ALERT_VOLUME_HOURLY)
            assert collect_sorted_rows(counts, "alert_count") == [(i,)]
    finally:
        query.stop()
    assert spark.conf.getAll == original_conf


def test_landing_ignores_uncommitted_files_from_killed_job(
    spark, tmp_path, awkward_dir
):
    deliveries = readers.read_deliveries(
        spark, readers.resolve_deliveries_path(awkward_dir)
    )
    complete_dir = tmp_path / "whole"
    killed_dir = tmp_path / "killed"
    landing.land_deliveries(deliveries, str(complete_dir))
    shutil.copytree(
        complete_dir,
        killed_dir / "_temporary" / "0" / "task_202501010000_0001_m_000000",
    )

    landing.land_deliveries(deliveries, str(killed_dir))
    landing.land_deliveries(deliveries.limit(0), str(killed_dir))
    expected = collect_sorted_rows(landing.read_landed(spark, str(complete_dir)))
    assert_rows_equal(landing.read_landed(spark, str(killed_dir)), expected)


def test_file_with_old_modification_time_is_processed(spark, inbox, catch_up, root):
    for i, age_seconds in enumerate([0, 0, timedelta(days=400).total_seconds()]):
        batch = [delivery(i, "2025-01-02", make_generic_alert(f"al{i}", None))]
        path = write_deliveries(batch, inbox / f"{i}.parquet")
        os.utime(path, (time.time() - age_seconds,) * 2)
        catch_up(jobs.current_alerts)
    assert jobs.read_table(spark, root, jobs.CURRENT_ALERTS).count() == 3
