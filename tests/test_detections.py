from __future__ import annotations

from datetime import timedelta
from itertools import combinations

from tests.compare import assert_rows_equal, collect_by_key, collect_sorted_rows
from tests.records import DataSet, at, case, make_generic_alert
from watchfloor.queries import detections


def test_burst_continues_at_exact_max_gap_and_across_midnight(spark, write):
    times = ["01 23:10", "01 23:10", "01 23:40", "02 00:10", "02 00:40:00.000001"]
    alerts = [
        make_generic_alert(str(n), f"2024-01-{time}") for n, time in enumerate(times)
    ]
    alerts.append(make_generic_alert("other rule", "2024-01-02 00:20", name="Rule"))
    bursts = detections.alert_bursts(spark, write(DataSet(alerts)))
    assert collect_by_key(bursts, "first_event_at", "last_event_at", "alert_count") == {
        at("2024-01-01 23:10"): (at("2024-01-02 00:10"), 4),
        at("2024-01-02 00:20"): (at("2024-01-02 00:20"), 1),
        at("2024-01-02 00:40:00.000001"): (at("2024-01-02 00:40:00.000001"), 1),
    }


def test_funnel_counts_alert_once_when_linked_to_multiple_cases(spark, write):
    raw_records = [
        make_generic_alert("cited", None),
        make_generic_alert("ignored", None, tenant="b"),
        *(
            case(str(n), case_soc_id="cited", state_id=9, status_id=n)
            for n in (1, 2, 4)
        ),
    ]
    funnel = detections.alert_funnel(spark, write(DataSet(raw_records)))
    assert funnel.count() == 2 + 2 + 1 + 1
    assert collect_sorted_rows(funnel.filter("level = 'total'")) == [
        ("total", None, None, 2, 0, 1, 1, 0)
    ]


def test_noisy_detections_break_ties_by_name_and_exclude_unresolved_alerts_from_rate(
    spark, write
):
    fp, tp = "false_positive", "true_positive"
    verdicts = {"b": [fp], "a": [fp, tp, None], "loud": [fp] * 2, None: [fp] * 3}
    alerts = [
        make_generic_alert(f"{name}-{i}", None, name=name, verdict=verdict)
        for name in verdicts
        for i, verdict in enumerate(verdicts[name])
    ]
    result = detections.noisy_detections(spark, write(DataSet(alerts)), top=2)
    assert collect_by_key(
        result, "position", "detection_name", "alert_count", "false_positive_rate"
    ) == {
        1: ("loud", 2, 1.0),
        2: ("a", 3, 0.5),
    }


def test_agent_ids_link_hostnames_only_within_tenant_and_product(spark, write):
    agent_hosts = [
        ("a", "X", "1", "web"),
        ("a", "X", "1", "web.corp"),
        ("a", "Y", "7", "web.corp"),
        ("a", "Y", "7", "WEB"),
        ("a", "Y", "1", "db"),
        ("a", "X", "", "blank"),
        ("a", "X", "", "blank too"),
        ("aw", "X", "1", "eb"),
    ]
    alerts = [
        make_generic_alert(
            str(i), None, host, tenant=tenant, product=product, agent=agent
        )
        for i, (tenant, product, agent, host) in enumerate(agent_hosts)
    ]
    host_groups = detections.host_identity_groups(spark, write(DataSet(alerts)))
    assert collect_by_key(host_groups, "hostname", "machine_name", "name_count") == {
        **dict.fromkeys(["web", "web.corp", "WEB"], ("WEB", 3)),
        **{name: (name, 1) for name in ("db", "blank", "blank too", "eb")},
    }


def test_frequent_itemsets_have_at_most_four_items_and_inclusive_min_support(
    spark, write
):
    # With 800 host-days, the 0.5% minimum support is exactly 4.
    baskets = ["abcdefa"] * 4 + ["xy"] * 3 + ["x", "y"] * 2 + ["z"] * 789
    alerts = [
        make_generic_alert(
            f"{day}-{i}", at("2022-01-01") + timedelta(day), name=name, product="P"
        )
        for day, basket in enumerate(baskets)
        for i, name in enumerate(basket)
    ]
    items = [f"P:{name}" for name in "abcdef"]
    assert_rows_equal(
        detections.frequent_detection_sets(spark, write(DataSet(alerts))),
        [
            (itemset, 4, 0.005)
            for size in (2, 3, 4)
            for itemset in combinations(items, size)
        ],
    )


def test_suppression_requires_ten_prior_verdicts_within_ninety_days(spark, write):
    # These alerts have no review time, so their verdicts become available a day later, on 2 January.
    verdicts = ["true_positive", *["false_positive"] * 9]
    alerts = [
        make_generic_alert(f"old{n}", "2024-01-01", verdict=v)
        for n, v in enumerate(verdicts)
    ]
    alerts += [
        make_generic_alert("too early", "2024-01-02"),
        make_generic_alert("muted", "2024-01-02 00:00:00.000001"),
        make_generic_alert("hidden", "2024-04-01", verdict="true_positive"),
        make_generic_alert("forgotten", "2024-04-01 00:00:00.000001"),
    ]
    cases = [case(name, "b", case_soc_id="hidden") for name in ("one", "two")]
    result = detections.backtest_alert_suppression(
        spark, write(DataSet(alerts + cases))
    )
    assert [row[3:] for row in collect_sorted_rows(result)] == [
        (12, 1, 0, 0, 0),
        (2, 1, 0, 1, 1),
    ]
