from __future__ import annotations

import pytest
from pyspark.errors import PySparkException

from tests.compare import assert_rows_equal, collect_by_key, collect_sorted_rows
from tests.records import (
    DataSet,
    alert,
    at,
    case,
    delivery,
    record,
    run,
    system,
    make_audit_trail,
)
from tests.samples import CLOSED, OPENED
from watchfloor.feeds import ALERTS, CASES
from watchfloor.operators import incidents
from watchfloor.operators.payloads import TYPED_FIELDS
from watchfloor.plans.analytics import AnalyticsTables
from watchfloor.queries import deliveries, tables


def test_alerts_from_all_products_are_normalized_to_one_schema(spark, worked_dir):
    alerts = tables.stg_alerts(spark, worked_dir)
    columns = ("detection_name", "severity", "triage_status", "resolution", "hostname")
    assert collect_by_key(alerts, "source_alert_id", *columns) == {
        "al1": ("Port sweep", "critical", "closed", "true_positive", "h1"),
        "al2": ("backup.exe", "high", "closed", "false_positive", "h2"),
        "al3": ("Test.File", "high", "in_progress", "undetermined", "h3"),
        "al4": ("Odd login", "low", "new", "false_positive", None),
    }
    assert collect_by_key(
        alerts, "source_alert_id", "event_at", "reviewed_at", "reviewed_by"
    ) == {
        "al1": (at("2024-01-15 10:00"), at("2024-01-15 13:59"), "ana"),
        "al2": (at("2024-01-31 23:30"), None, None),
        "al3": (at("2024-03-05 08:00:00.25"), at("2024-03-05 14:00"), "ben"),
        "al4": (at("2024-01-20"), None, None),
    }


def test_scores_map_to_severity_levels(analyse):
    expected = {
        "3": "low",
        "4": "medium",
        "6": "medium",
        "7": "high",
        "9": "high",
        "10": "critical",
    }
    analytics = analyse(
        *(alert(score, "FortiSIEM", eventSeverity=score) for score in expected)
    )
    assert (
        collect_by_key(analytics["stg_alerts"], "source_alert_id", "severity")
        == expected
    )


def test_default_severity_depends_on_product(analyse):
    expected = {
        "FortiSIEM": "low",
        "FortiEDR": None,
        "SentinelOne": "medium",
        "fortiedr": "medium",
    }
    analytics = analyse(*(alert(product, product) for product in expected))
    assert (
        collect_by_key(analytics["stg_alerts"], "source_product", "severity")
        == expected
    )


def test_non_object_json_payload_has_no_fields(analyse):
    payloads = ('[{"process": "x"}]', "null", '"process"', "3")
    analytics = analyse(
        *(
            record(ALERTS.name, payload, "a", "FortiEDR", payload)
            for payload in payloads
        )
    )
    assert (
        collect_sorted_rows(analytics["stg_alerts"], "detection_name", "triage_status")
        == [(None, "new")] * 4
    )


def test_case_has_outcome_unless_explicitly_open(analyse):
    cases = analyse(
        case("closed", state_id=9, status_id=1),
        case("unexplained", state_id="9", status_id=5),
        case("open", state_id=2, status_id=2),
        case("stateless", status_id=4),
    )["stg_cases"]
    assert collect_by_key(cases, "source_case_id", "status", "case_outcome") == {
        "closed": ("closed", "false_positive"),
        "unexplained": ("closed", "undetermined"),
        "open": ("open", None),
        "stateless": ("open", "true_positive"),
    }


def test_case_uses_alphabetically_last_close_principal_and_latest_timestamps(analyse):
    history = make_audit_trail(
        ("2024-01-04", "bot", CLOSED),
        ("2024-01-01", "zz-opener", OPENED),
        ("2024-01-02", "Zed", CLOSED),
        ("2024-01-02 01:00", "ZED", CLOSED),
        ("2024-01-03 00:00:00.000001", "ana", OPENED),
        ("2024-01-05", None, CLOSED),
    )
    cases = analyse(case("c", modification_history=history))["stg_cases"]
    assert collect_sorted_rows(cases, "opened_at", "closed_at", "close_principal") == [
        (at("2024-01-03 00:00:00.000001"), at("2024-01-05"), "Zed")
    ]


def test_history_entries_are_numbered_by_time_then_key(analyse):
    history = {
        "10.50": {"user": "c"},
        "10.5": {"user": "b"},
        "9": {"user": "a"},
        "11": "no object",
    }
    analytics = analyse(
        case("c", modification_history=history),
        case("none"),
        case("{}", modification_history={}),
    )
    entries = incidents.case_history_entries(analytics.staged(CASES, "history"))
    assert_rows_equal(
        entries.select("source_case_id", "entry_number", "user_name"),
        [
            ("c", 1, "a"),
            ("c", 2, "b"),
            ("c", 3, "c"),
            ("c", 4, None),
            ("none", None, None),
            ("{}", None, None),
        ],
    )


def test_run_targets_and_results(analyse):
    runs = analyse(
        run(
            "done",
            status="FINISHED",
            execution_argument='{"alert_id": " a", "case_id": 12}',
        ),
        run("lower", status="finished", execution_argument='[{"case_id": "c"}]'),
        run("busy", status="EXECUTING", completed_at=0, execution_argument="null"),
    )["stg_runs"]
    assert collect_by_key(
        runs, "source_run_id", "result_status", "ended_at", "alert_id", "case_id"
    ) == {
        "done": ("success", None, " a", "12"),
        "lower": ("failure", None, None, None),
        "busy": ("failure", at("1970-01-01"), None, None),
    }


def test_system_source_product_is_read_from_payload(analyse):
    systems = analyse(system("s", sensor="SentinelOne"), system("t"))["stg_systems"]
    assert collect_by_key(systems, "system_id", "source_product") == {
        "s": "SentinelOne",
        "t": None,
    }


@pytest.mark.parametrize("field", TYPED_FIELDS, ids=lambda field: field.path)
def test_type_errors_reported_by_validation_also_fail_staging(
    spark, write, configure, field
):
    configure({"spark.sql.ansi.enabled": "false"})
    payload = "corrupted on purpose"
    for name in reversed(field.path.split(".")):
        payload = {name: payload}
    invalid_record = record(
        field.feed.name, "r-1", "a", field.alert_format or "FortiSIEM", payload
    )
    data_dir = write(
        DataSet([invalid_record], [delivery(1, "2025-01-02", invalid_record)])
    )

    assert collect_sorted_rows(
        deliveries.payload_type_errors(spark, data_dir), "field"
    ) == [(field.path,)]
    with pytest.raises(
        PySparkException, match=f"Unreadable {field.path} in .* record r-1"
    ):
        AnalyticsTables.over(spark, data_dir).staged(field.feed).count()
