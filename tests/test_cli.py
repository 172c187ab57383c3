from __future__ import annotations

import pytest

from tests.compare import collect_sorted_rows
from tests.records import delivery, make_generic_alert, write_deliveries
from watchfloor.cli import main
from watchfloor.sources import scratch
from watchfloor.sources.files import StoragePath
from watchfloor.streaming import jobs


def test_warehouse_commands_end_to_end(spark, worked_dir, tmp_path, capsys):
    warehouse_args = ["--warehouse", str(tmp_path / "warehouse")]
    late_delivery = delivery(
        1, "2025-02-02", make_generic_alert("late", "2024-01-03", "stranger")
    )
    delivery_args = [
        "--deliveries",
        write_deliveries([late_delivery], tmp_path / "deliveries.parquet"),
    ]

    assert (
        main(
            [
                "refresh",
                "--exports",
                worked_dir,
                "--extracted-at",
                "2025-02-01",
                *warehouse_args,
            ]
        )
        == 0
    )
    assert main(["merge", *delivery_args, *warehouse_args]) == 0
    assert "total_alert_volume" in capsys.readouterr().out

    assert main(["check", *warehouse_args]) == 0
    assert ["source", "check_system_resolution", "2"] in map(
        str.split, capsys.readouterr().out.splitlines()
    )

    statement = "SELECT sum(total_alert_volume) AS alerts FROM kpi_monthly"
    assert (
        main(["sql", statement, *warehouse_args, "--output", str(tmp_path / "answer")])
        == 0
    )
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path / "answer"))) == [(5,)]

    stream_root = str(tmp_path / "hosts")
    assert (
        main(
            [
                "stream",
                "unknown_hosts",
                *delivery_args,
                *warehouse_args,
                "--root",
                stream_root,
            ]
        )
        == 0
    )
    assert collect_sorted_rows(
        jobs.read_table(spark, stream_root, jobs.UNKNOWN_HOSTS), "hostname"
    ) == [("stranger",)]

    assert main(["unused", str(tmp_path / "warehouse"), "--keep", "1"]) == 0
    assert "/analytics/tables/kpi_monthly/" in capsys.readouterr().out


def test_rebuild_requires_prior_load(spark, worked_dir, tmp_path, capsys):
    warehouse_args = ["--warehouse", str(tmp_path)]
    assert main(["rebuild", *warehouse_args]) == 1
    assert "Nothing has been published" in capsys.readouterr().err
    assert main(["load", "--exports", worked_dir, *warehouse_args]) == 0
    assert main(["query", "ingest_summary", "--data", str(tmp_path)]) == 0
    assert main(["rebuild", *warehouse_args, "--tenant-scoped"]) == 0


def test_predefined_queries_can_be_listed_and_run(spark, worked_dir, capsys):
    assert main(["queries"]) == 0
    assert "check_mttd" in capsys.readouterr().out
    assert main(["query", "check_mttd", "--data", worked_dir]) == 0
    assert "20.0" in capsys.readouterr().out


def test_queries_apply_filters_and_clean_up_intermediate_tables(
    spark, worked_dir, tmp_path
):
    def run_query(query_name, *filter_args):
        output_path = str(tmp_path / query_name)
        assert (
            main(
                [
                    "query",
                    query_name,
                    "--data",
                    worked_dir,
                    "--output",
                    output_path,
                    *filter_args,
                ]
            )
            == 0
        )
        return spark.read.parquet(output_path)

    scratch_dir = StoragePath(spark, scratch.get_scratch_dir(spark))
    spools_before = scratch_dir.names("watchfloor/spool-*")
    january_args = [
        "--tenant",
        "a",
        "--first-month",
        "2024-01",
        "--last-month",
        "2024-01",
    ]
    assert collect_sorted_rows(
        run_query("scorecard_response_times", *january_args)
    ) == [(20.0, 90.0)]
    assert collect_sorted_rows(
        run_query("drill_alerts", *january_args), "source_alert_id"
    ) == [("al1",)]
    assert scratch_dir.names("watchfloor/spool-*") == spools_before
    with pytest.raises(SystemExit, match="filtered by tenants"):
        run_query("check_mttd", "--tenant", "a")
