from __future__ import annotations

from tests.compare import assert_rows_equal, collect_by_key
from tests.records import at, to_iso, make_generic_alert, system
from watchfloor.operators import inventory


def make_monitored_system(name, start, end, host="h1", tenant="a"):
    return system(
        name, tenant, hostname=host, enrolled_at=to_iso(start), retired_at=to_iso(end)
    )


def test_finds_monitoring_gaps_between_merged_intervals(analyse):
    tables = analyse(
        make_monitored_system("long", "2024-01-01", "2024-01-10"),
        make_monitored_system("nested", "2024-01-02", "2024-01-03"),
        make_monitored_system("touching", "2024-01-10", "2024-01-12"),
        make_monitored_system("backwards", "2024-01-12 12:00", "2024-01-01"),
        make_monitored_system("instant", "2024-01-13", "2024-01-13"),
        make_monitored_system("endless", "2024-01-13 00:30", None),
        make_monitored_system("under the endless one", "2024-06-01", "2024-06-02"),
        make_monitored_system("other tenant", "2023-01-01", None, tenant="b"),
    )
    assert_rows_equal(
        inventory.find_monitoring_gaps(tables["stg_systems"]),
        [
            ("a", "h1", at("2024-01-12"), at("2024-01-13"), 24.0),
            ("a", "h1", at("2024-01-13"), at("2024-01-13 00:30"), 0.5),
        ],
    )


def test_unmonitored_alerts_include_reason_and_last_system_id(analyse):
    tables = analyse(
        make_monitored_system("s9", "2024-02-01", "2024-03-01"),
        make_monitored_system("s10", None, "2024-03-01"),
        make_monitored_system("s1", "2024-02-01", "2024-02-02"),
        make_monitored_system("undated", None, None, host="h2"),
        make_generic_alert("before", "2024-01-31 23:59:59.999999"),
        make_generic_alert("at the start", "2024-02-01"),
        make_generic_alert("at the end", "2024-03-01"),
        make_generic_alert("after", "2024-03-01 00:00:00.000001"),
        make_generic_alert("never enrolled", "2024-02-15", "h2"),
        make_generic_alert("other tenant", "2024-02-15", tenant="b"),
        make_generic_alert("no host", "2024-02-15", None),
    )
    unmonitored = inventory.find_unmonitored_alerts(
        tables["stg_alerts"], tables["stg_systems"]
    )
    assert collect_by_key(
        unmonitored, "source_alert_id", "reason", "last_system_id"
    ) == {
        "before": ("not_enrolled", None),
        "after": ("retired", "s10"),
        "never enrolled": ("not_enrolled", None),
        "other tenant": ("unknown_host", None),
    }


def test_silent_systems_are_monitored_for_entire_window_without_alerts(analyse):
    start, end = at("2024-02-01"), at("2024-03-01")
    tables = analyse(
        make_monitored_system("silent", start, end),
        make_generic_alert("earlier", "2024-01-20"),
        make_generic_alert("too late", end),
        make_monitored_system("heard", start, None, host="h2"),
        make_generic_alert("just in time", start, "h2"),
        make_monitored_system("nameless", start, None, host=None),
        make_generic_alert("no host", start, None),
        make_monitored_system("joined later", "2024-02-02", None, host="h3"),
    )
    silent_systems = inventory.find_silent_systems(
        tables["stg_systems"], tables["stg_alerts"], start, end
    )
    expected = {"silent": at("2024-01-20"), "nameless": None}
    assert collect_by_key(silent_systems, "system_id", "last_alert_at") == expected


def test_hostname_conflicts_count_extra_fact_rows_from_join_fanout(analyse):
    inventory_hosts = [
        ("a", "h1"),
        ("a", "h1"),
        ("b", "h1"),
        ("a", "H1"),
        ("a", None),
        ("a", None),
    ]
    tables = analyse(
        *(
            system(str(n), tenant, hostname=host)
            for n, (tenant, host) in enumerate(inventory_hosts)
        ),
        make_generic_alert("one", None),
        make_generic_alert("two", None, tenant="c"),
    )
    conflicts = inventory.hostname_conflicts(
        tables["stg_systems"], tables["stg_alerts"]
    )
    assert_rows_equal(conflicts, [("h1", 3, 2, 2, 4)])
    assert tables["fact_alerts"].count() == 2 + 4


def test_hostname_mismatches_differ_only_in_case_whitespace_or_domain(analyse):
    alert_hosts = [
        "web",
        "WEB",
        "WEB",
        "web ",
        "web.corp.example",
        "db",
        "web2",
        "192.0.2.2",
        "",
        None,
    ]
    inventory_hosts = ["web", "db.corp.example", "192.0.2.1", " "]
    tables = analyse(
        *(make_generic_alert(str(i), None, host) for i, host in enumerate(alert_hosts)),
        *(system(host, hostname=host) for host in inventory_hosts),
        make_generic_alert("other tenant", None, "WEB", tenant="b"),
    )
    mismatches = inventory.find_hostname_mismatches(
        tables["stg_systems"], tables["stg_alerts"]
    )
    assert collect_by_key(mismatches, "hostname", "listed_hostname", "alert_count") == {
        "WEB": ("web", 2),
        "web ": ("web", 1),
        "web.corp.example": ("web", 1),
        "db": ("db.corp.example", 1),
    }
