from __future__ import annotations

from tests.compare import assert_rows_equal, collect_by_key, collect_sorted_rows
from tests.records import DataSet, alert, at, case, delivery, record, make_generic_alert
from watchfloor.feeds import CASES
from watchfloor.operators.deliveries import deduplicate_deliveries
from watchfloor.queries import deliveries, quality


def test_quarantine_reason_is_first_failed_check(spark, write):
    # Synthetic errors in increasing order of precedence. Each invalid row also has a
    # lower-precedence error, except the first.
    valid_alert = alert("al", "FortiEDR", handled="true")
    overrides_by_reason = {
        None: {},
        "unreadable_value": {"payload": {"handled": "partly"}},
        "invalid_json": {"payload": '{"handled": "partly"} and more'},
        "missing_field": {"payload": "", "source_product": None},
        "unknown_feed": {"payload": None, "feed": "SIEM_ALERTS"},
    }
    rows = [
        delivery(n, "2025-01-02", valid_alert, **overrides)
        for n, overrides in enumerate(overrides_by_reason.values())
    ]
    data_dir = write(DataSet(deliveries=[*rows, rows[0], rows[0]]))

    validated_df = deliveries.quarantine_collector_records(spark, data_dir)
    assert collect_by_key(validated_df, "delivery_id", "reason") == dict(
        enumerate(overrides_by_reason)
    )
    assert collect_sorted_rows(validated_df.filter("accepted"), "copies") == [(3,)]

    violations_df = deliveries.raw_violations(spark, data_dir)
    assert violations_df.count() == 28
    assert collect_by_key(
        violations_df.filter("violating_rows > 0"), "rule", "violating_rows"
    ) == {
        "duplicate_id": 5,
        "invalid_json": 2,
        "null_product": 1,
    }


def test_collection_lag_uses_first_valid_delivery_of_each_new_record(spark, write):
    def make_delivery(delivery_id, alert_id, polled_at, **overrides):
        event_time_field = {"source_event_time": at("2025-01-02")}
        return delivery(
            delivery_id,
            polled_at,
            make_generic_alert(alert_id, None),
            **event_time_field,
            **overrides,
        )

    rows = [
        make_delivery(1, "on the limit", "2025-01-09"),
        make_delivery(2, "on the limit", "2025-01-03"),
        make_delivery(3, "late", "2025-01-02", tenant_id=None),
        make_delivery(4, "late", "2025-01-03 01:00"),
        make_delivery(5, "early", "2025-01-01 23:00"),
        make_delivery(6, "stored", "2025-01-20"),
    ]
    lag_df = deliveries.collection_lag(
        spark, write(DataSet([make_generic_alert("stored", None)], rows))
    )
    assert_rows_equal(
        lag_df, [("siem_alerts", "a", 3, 1, (1440 + 1500 - 60) / 3, 1500.0)]
    )


def test_payload_profile_counts_each_path_once_per_record_at_any_depth(spark, write):
    nested_payload = 1
    for _ in range(40):
        nested_payload = {"d": nested_payload}
    history = {"1": {"user": "ana"}, "2": {"user": "ben"}, "3": {"user": None}}
    stored_records = [
        case("c1", modification_history=history, tags=[{"hidden": 1}], n="1"),
        case("c2", n=True, **{"a.b": 1.5, "a": {"b": 2}}, **nested_payload),
        record(CASES.name, "c3", "a", None, '[{"n": 1}]'),
    ]
    profile_df = quality.payload_field_profile(spark, write(DataSet(stored_records)))
    expected = [
        ("modification_history", "object"),
        ("modification_history.*", "object"),
        ("modification_history.*.user", "string"),
        ("modification_history.*.user", "null"),
        ("tags", "array"),
        ("n", "string"),
        ("n", "boolean"),
        ("a", "object"),
        ("a.b", "number"),
        *((".".join("d" * depth), "object") for depth in range(1, 40)),
        (".".join("d" * 40), "number"),
    ]
    assert_rows_equal(profile_df, [(CASES.name, None, *field, 1) for field in expected])


def test_deduplication_and_anti_join_shuffle_each_side_once(
    spark, without_broadcast, capsys
):
    incoming_df = spark.range(7).selectExpr(
        "id % 3 AS delivery_id", "string(id % 3) AS payload"
    )
    existing_df = spark.range(2).selectExpr("5 * id + 1 AS delivery_id")
    new_df = deduplicate_deliveries(incoming_df).join(
        existing_df, "delivery_id", "left_anti"
    )
    new_df.explain()
    assert capsys.readouterr().out.count("Exchange") == 2
    assert_rows_equal(new_df, [(0, "0", 3), (2, "2", 2)])
