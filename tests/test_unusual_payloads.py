"""Test payloads that are well-formed JSON but exceed default parser limits."""

from __future__ import annotations

import json

import pytest
from pyspark.errors import PySparkException

from tests.compare import collect_by_key, collect_sorted_rows
from tests.records import DataSet, at, case, delivery, to_epoch_millis, record, run
from watchfloor.feeds import ALERTS, CASES
from watchfloor.queries import (
    deliveries,
    incidents,
    quality,
    streams,
    tables,
    warehouse,
)

LONG_KEY = '"' + 'k\\"é' * 20_000 + '"'
UNUSED_FIELDS = {
    "plain": '"x": 1',
    "long number": '"x": ' + "7" * 1200,
    "long key": f'"before": {LONG_KEY}, {LONG_KEY} : 1',
    "deep": '"x": ' + '{"x": ' * 1100 + "[]" + "}" * 1100,
    "repeated key": '"x": {"gone": 1}, "x": [{"inside": 1}], "y": {"z": null, "t": true}',
}


def make_siem_alert(name, extra_fields, severity="10"):
    base_fields = (
        f'"incidentReso": 2, "incidentFirstSeen": {to_epoch_millis("2024-01-15")}'
    )
    payload = f'{{{extra_fields}, "eventSeverity": {severity}, {base_fields}}}'
    return record(ALERTS.name, name, "a", "FortiSIEM", payload)


@pytest.fixture(scope="module")
def folder(write):
    alerts = [make_siem_alert(*item) for item in UNUSED_FIELDS.items()]
    alerts.append(make_siem_alert("huge code", '"x": 1', severity="9" * 20))
    delivery_rows = [delivery(i, "2025-01-02", alert) for i, alert in enumerate(alerts)]
    return write(DataSet(alerts, delivery_rows))


def test_unusual_payloads_are_staged_validated_and_loaded(spark, folder):
    staged = tables.stg_alerts(spark, folder)
    assert (
        collect_sorted_rows(staged, "severity", "resolution")
        == [("critical", "true_positive")] * 6
    )
    validated = deliveries.quarantine_collector_records(spark, folder)
    assert collect_sorted_rows(validated, "accepted") == [(True,)] * 6
    assert collect_sorted_rows(
        warehouse.refresh_warehouse(spark, folder), "total_alert_volume"
    ) == [(6,)]


def test_unusual_payloads_are_profiled_at_any_nesting_depth(spark, folder):
    profile = quality.payload_field_profile(spark, folder)
    actual = {
        row[:2]: row[2]
        for row in collect_sorted_rows(profile, "path", "json_type", "record_count")
    }
    assert actual == {
        **{
            (name, "number"): 6
            for name in ("eventSeverity", "incidentReso", "incidentFirstSeen")
        },
        **{("x" + ".x" * depth, "object"): 1 for depth in range(1100)},
        **{("x" + ".x" * 1100, "array"): 1, ("x", "number"): 3, ("x", "array"): 1},
        **{("before", "string"): 1, (json.loads(LONG_KEY), "number"): 1},
        **{("y", "object"): 1, ("y.z", "null"): 1, ("y.t", "boolean"): 1},
    }


# Values that Spark's JSON parser would reject, truncate or reformat.
TITLES = {
    "deep": "[" * 1100 + "]" * 1100,
    "long key": f"{{{LONG_KEY}:1}}",
    "decimal": "1.50",
    "decimal inside": '{"a":[1.50,"b c"]}',
}


def test_staging_and_streaming_preserve_raw_json_text(spark, write):
    alerts = [
        make_siem_alert(name, f'"incidentTitle": {title}')
        for name, title in TITLES.items()
    ]
    delivery_rows = [delivery(i, "2025-01-02", alert) for i, alert in enumerate(alerts)]
    data_dir = write(DataSet(alerts, delivery_rows))
    for query in (tables.stg_alerts, streams.stream_current_alerts):
        actual = collect_by_key(
            query(spark, data_dir), "source_alert_id", "detection_name", "severity"
        )
        assert actual == {name: (title, "critical") for name, title in TITLES.items()}


def test_audit_trails_and_run_arguments_can_exceed_parser_limits(analyse):
    def make_closed_case(name):
        entries = f'"60": {{"user": {TITLES[name]}, "action": "case closed"}}, "0": 7'
        return record(
            CASES.name, name, "a", None, f'{{"modification_history": {{{entries}}}}}'
        )

    analytics = analyse(
        *map(make_closed_case, TITLES),
        *(
            run(name, execution_argument=f'{{"case_id": {value}}}')
            for name, value in TITLES.items()
        ),
    )
    closures = collect_by_key(
        analytics["stg_cases"], "source_case_id", "close_principal", "closed_at"
    )
    assert closures == {
        name: (value, at("1970-01-01 00:01")) for name, value in TITLES.items()
    }
    assert collect_by_key(analytics["stg_runs"], "source_run_id", "case_id") == TITLES


def test_multi_megabyte_audit_trail_is_not_truncated(spark, write):
    entries = {
        str(second): {"user": "é" * 20, "action": "note"} for second in range(30_000)
    }
    entries["86400"] = {"user": "last", "action": "case closed"}
    data_dir = write(DataSet([case("long", modification_history=entries)]))
    closures = collect_sorted_rows(
        tables.stg_cases(spark, data_dir), "close_principal", "closed_at"
    )
    assert closures == [("last", at("1970-01-02"))]
    assert incidents.case_history_entries(spark, data_dir).count() == len(entries)


# Intentionally malformed JSON.
MALFORMED_FIELDS = {
    "cut off": '"x": ',
    "bad escape in a long key": LONG_KEY[:-1] + '\\q": 1',
}


@pytest.mark.parametrize("fault", MALFORMED_FIELDS)
def test_malformed_json_fails_staging_with_record_id_in_error(spark, write, fault):
    data_dir = write(DataSet([make_siem_alert("broken", MALFORMED_FIELDS[fault])]))
    with pytest.raises(
        PySparkException, match="Unreadable JSON in siem_alerts record broken"
    ):
        tables.stg_alerts(spark, data_dir).collect()


def test_numeric_ids_are_preserved_verbatim(analyse):
    numeric_ids = ["12345678.0", "1.50", "-1e3", "1E999", "7" * 30]
    analytics = analyse(
        *(
            run(value, execution_argument=f'{{"x": "2.5\\"", "case_id": {value}}}')
            for value in numeric_ids
        ),
        *(
            record(CASES.name, value, "a", None, f'{{"case_soc_id":{value}}}')
            for value in numeric_ids
        ),
    )
    expected = dict(zip(numeric_ids, numeric_ids))
    assert collect_by_key(analytics["stg_runs"], "source_run_id", "case_id") == expected
    assert (
        collect_by_key(analytics["stg_cases"], "source_case_id", "source_alert_ref")
        == expected
    )
