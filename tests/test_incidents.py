from __future__ import annotations

import json
from datetime import date

from tests.compare import assert_rows_equal, collect_by_key
from tests.records import (
    DataSet,
    at,
    case,
    run,
    to_epoch_seconds,
    make_generic_alert,
    system,
    make_audit_trail,
)
from tests.samples import CLOSED, OPENED
from watchfloor.queries import incidents


def make_targeted_run(name, case_id=None, alert_id=None, status="FINISHED", start=None):
    targets = json.dumps({"case_id": case_id, "alert_id": alert_id})
    return run(
        name,
        status=status,
        started_at=to_epoch_seconds(start),
        execution_argument=targets,
    )


def test_rework_tracks_user_and_lifecycle_changes_independently(spark, write):
    history = make_audit_trail(
        ("2024-01-01 09:00", "ana", OPENED),
        ("2024-01-01 09:10", None, OPENED),
        ("2024-01-01 09:20", "ana", "note added"),
        ("2024-01-01 09:40", "Ana", CLOSED),
        ("2024-01-01 09:50", "ben", CLOSED),
        ("2024-01-01 10:00", "ben", OPENED),
    )
    data_dir = write(
        DataSet([case("busy", modification_history=history), case("bare")])
    )
    assert_rows_equal(
        incidents.case_rework(spark, data_dir),
        [("busy", "a", 6, 2, 1, 30.0), ("bare", "a", 0, 0, 0, 0.0)],
    )


def test_backlog_covers_every_day_and_counts_reopened_case_as_open(spark, write):
    def make_case(name, tenant, opened_at, closed_at):
        history = make_audit_trail(
            (opened_at, "ana", OPENED), (closed_at, "ana", CLOSED)
        )
        return case(name, tenant, modification_history=history)

    cases = [
        make_case("done", "a", "2024-01-01 23:59", "2024-01-03"),
        make_case("reopened", "b", "2024-01-02", "2023-12-01"),
        case("never opened", "c"),
    ]
    days = [date(2024, 1, day) for day in (1, 2, 3)]
    daily_counts = {
        "a": [(1, 0, 1), (0, 0, 1), (0, 1, 0)],
        "b": [(0, 0, 0), (1, 0, 1), (0, 0, 1)],
    }
    assert_rows_equal(
        incidents.open_incident_backlog(spark, write(DataSet(cases))),
        [
            (tenant, day, *row)
            for tenant in daily_counts
            for day, row in zip(days, daily_counts[tenant])
        ],
    )


def test_lineage_counts_run_once_when_it_references_both_case_and_alert(spark, write):
    raw_records = [
        make_generic_alert("al", None),
        system("s9", hostname="h1"),
        system("s10", "b", hostname="h1"),
        case("c1", case_soc_id="al"),
        case("c2", case_soc_id="al"),
        case("lost", case_soc_id="missing"),
        make_targeted_run("both", "c1", "al", "FAILED", "2024-01-03"),
        make_targeted_run("case only", "c1", start="2024-01-02"),
        make_targeted_run("alert only", alert_id="al"),
        make_targeted_run("missing alert", alert_id="missing"),
    ]
    lineage = incidents.incident_lineage(spark, write(DataSet(raw_records)))
    columns = (
        "source_alert_id",
        "system_ids",
        "run_count",
        "failed_run_count",
        "first_run_at",
    )
    assert collect_by_key(lineage, "source_case_id", *columns) == {
        "c1": ("al", ("s10", "s9"), 3, 1, at("2024-01-02")),
        "c2": ("al", ("s10", "s9"), 2, 1, at("2024-01-03")),
        "lost": (None, (), 0, 0, None),
    }


def test_incident_groups_ignore_references_to_missing_cases_and_alerts(spark, write):
    alert_by_case = {
        "c9": "x",
        "c10": "y",
        "c11": "y",
        "apart": "z",
        "lost1": "gone",
        "lost2": "gone",
    }
    raw_records = [
        *(make_generic_alert(name, None) for name in "xyz"),
        *(case(name, case_soc_id=alert_id) for name, alert_id in alert_by_case.items()),
        make_targeted_run("bridge", "c9", "y", "FAILED"),
        make_targeted_run("ghost 1", "ghost", "y"),
        make_targeted_run("ghost 2", "ghost", "z"),
    ]
    groups = incidents.related_incident_groups(spark, write(DataSet(raw_records)))
    assert collect_by_key(groups, "source_case_id", "group_id", "group_size") == {
        **dict.fromkeys(["c9", "c10", "c11"], ("c10", 3)),
        **{name: (name, 1) for name in ("apart", "lost1", "lost2")},
    }


def test_open_incident_misses_resolution_target_after_deadline(spark, write):
    intervals = {
        "on the dot": ("01 08:00", "01 10:00"),
        "late": ("01 08:00", "01 10:00:01"),
        "reopened long ago": ("01 08:00", "01 07:00"),
        "closed in time, but later": ("01 23:00", "02 00:30"),
        "not yet opened": ("02 01:00", "02 01:30"),
    }

    def make_case(name, opened_at, closed_at):
        history = make_audit_trail(
            (f"2024-01-{opened_at}", "ana", OPENED),
            (f"2024-01-{closed_at}", "ana", CLOSED),
        )
        return case(name, modification_history=history)

    data_dir = write(
        DataSet([make_case(name, *interval) for name, interval in intervals.items()])
    )
    result = incidents.resolution_target_attainment(
        spark, data_dir, {"medium": 2}, at("2024-01-02")
    )
    assert_rows_equal(result, [(date(2024, 1, 1), "a", "medium", 1, 2, 1, 1 / 3)])


def test_recurrence_window_excludes_close_time_and_includes_thirty_day_boundary(
    spark, write
):
    def make_closed_case(name, alert_id):
        history = make_audit_trail(("2024-01-02", "ana", CLOSED))
        return case(
            name, state_id=9, case_soc_id=alert_id, modification_history=history
        )

    alerts = [
        make_generic_alert("origin", "2024-01-03"),
        make_generic_alert("at the closing", "2024-01-02"),
        make_generic_alert("tie 2", "2024-01-04 12:00", verdict="true_positive"),
        make_generic_alert("tie 10", "2024-01-04 12:00"),
        make_generic_alert("last", "2024-02-01", verdict="true_positive"),
        make_generic_alert(
            "too late", "2024-02-01 00:00:00.000001", verdict="true_positive"
        ),
        make_generic_alert("other tenant", "2024-01-03", tenant="b"),
    ]
    data_dir = write(
        DataSet(
            [
                *alerts,
                make_closed_case("again", "origin"),
                make_closed_case("once", "other tenant"),
            ]
        )
    )
    assert_rows_equal(
        incidents.incident_recurrence(spark, data_dir),
        [
            ("again", "a", "analyst", at("2024-01-02"), "tie 10", 60.0, 3, 2),
            ("once", "a", "analyst", at("2024-01-02"), None, None, 0, 0),
        ],
    )


def test_attainment_uses_target_effective_at_case_open_time(spark, write):
    def make_case(name, opened_at, closed_at=None):
        entries = [
            (opened_at, "ana", OPENED),
            *([(closed_at, "ana", CLOSED)] if closed_at else []),
        ]
        return case(name, modification_history=make_audit_trail(*entries))

    # The medium-severity target is 600 minutes from January and 60 minutes from March.
    cases = [
        make_case("before any target", "2023-12-31 23:59"),
        make_case("old target", "2024-02-29 23:59", "2024-03-01 09:59"),
        make_case("just in time", "2024-03-01", "2024-03-01 01:00"),
        make_case("just late", "2024-03-01", "2024-03-01 01:00:00.000001"),
        make_case("overdue", "2024-12-31 22:59"),
        make_case("due now", "2024-12-31 23:00"),
    ]
    result = incidents.agreed_target_attainment(spark, write(DataSet(cases)))
    assert collect_by_key(result, "metric_month", "met", "missed", "pending") == {
        date(2024, 2, 1): (1, 0, 0),
        date(2024, 3, 1): (1, 1, 0),
        date(2024, 12, 1): (0, 1, 1),
    }
