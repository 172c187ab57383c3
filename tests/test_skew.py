"""Test the skew-handling operators against brute-force reference results."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import UTC, datetime, timedelta
from itertools import groupby, pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_rows_equal, collect_by_key, collect_sorted_rows
from watchfloor.operators import (
    components,
    corroboration,
    facts,
    joins,
    kpis,
    series,
    timelines,
)
from watchfloor.operators.percentiles import exact_percentiles

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
LOW_SKEW_THRESHOLD_CONF = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


def get_max_partition_fraction(rows):
    sizes = [size for _, size in rows.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def make_skewed_df(spark, rows, name):
    key = F.when(F.col("id") % 3 != 0, F.lit(0)).when(
        F.col("id") % 100 != 0, F.col("id")
    )
    return spark.range(rows, numPartitions=8).select(
        key.alias("key"), F.col("id").alias(name)
    )


def test_skew_left_join_distributes_right_side_hot_key(
    spark, without_broadcast, configure
):
    configure(NO_COALESCE_CONF)
    left = spark.range(-3, 300).select(F.nullif("id", F.lit(-1)).alias("key"))
    right = make_skewed_df(spark, 6000, "match")
    joined = joins.skew_left_join(left, right, ["key"], rows_per_task=100)

    assert_rows_equal(joined, collect_sorted_rows(left.join(right, "key", "left")))
    assert (
        get_max_partition_fraction(joined)
        < 0.3
        < 0.9
        < get_max_partition_fraction(left.join(right, "key", "left"))
    )


def test_skew_left_join_adds_no_rows_for_empty_salt_buckets(spark, without_broadcast):
    left = spark.range(2).toDF("key")
    duplicates = spark.range(50).select(
        F.lit(0).cast("long").alias("key"), F.lit("same").alias("match")
    )
    assert_rows_equal(
        joins.skew_left_join(left, duplicates, ["key"], rows_per_task=5),
        [(0, "same")] * 50 + [(1, None)],
    )


@pytest.mark.parametrize("threshold", ["10m", "-1"])
def test_resolve_systems_distributes_many_to_many_join_of_small_inputs(
    spark, configure, threshold
):
    configure({"spark.sql.autoBroadcastJoinThreshold": threshold})
    hosts = spark.range(4100).withColumn(
        "hostname", F.greatest("id", F.lit(3999)).cast("string")
    )
    joined = facts.resolve_systems(hosts, hosts.withColumnRenamed("id", "system_id"))
    stats = joined.groupBy(F.spark_partition_id()).agg(
        F.count("*"), F.expr("sum(id * system_id)")
    )
    _, sizes, checksums = zip(*stats.collect())
    assert sum(sizes) == 4000**2 + 100 and max(sizes) <= sum(sizes) / 4
    assert sum(checksums) == sum(range(4000)) ** 2 + sum(
        n * n for n in range(4000, 4100)
    )


def test_find_hot_keys_returns_all_hot_keys(spark):
    df = spark.range(4500).select((F.col("id") % 1500).alias("key"))
    assert joins.find_hot_keys(df, ["key"], rows_per_task=2).count() == 1500


def test_bloom_prefilter_keeps_all_matches_with_few_false_positives(spark):
    df = spark.range(100_000).select(F.col("id").cast("string").alias("key"))
    lookup_keys = df.filter("int(key) % 10 = 0").toDF("cited")
    filtered = joins.bloom_prefilter(df, "key", lookup_keys, "cited")
    assert (
        filtered.filter("int(key) % 10 = 0").count()
        == 10_000
        <= filtered.count()
        < 10_010
    )


def test_join_aggregate_lets_aqe_split_left_side_hot_key(
    spark, without_broadcast, configure
):
    configure(LOW_SKEW_THRESHOLD_CONF)
    df = make_skewed_df(spark, 30_000, "row")
    joined = joins.join_aggregate(df, df.groupBy("key").count(), ["key"])
    assert len(joined.collect()) == 30_000
    assert "skew=true" in joined._jdf.queryExecution().executedPlan().toString()


def test_with_row_number_is_consecutive_across_partitions(spark, configure):
    configure(NO_COALESCE_CONF)
    shuffled = spark.range(1000).select((F.col("id") * 7 % 1000).alias("value"))
    numbered = series.with_row_number(shuffled, "value")
    assert [tuple(row) for row in numbered.collect()] == [
        (n + 1, n) for n in range(1000)
    ]
    assert get_max_partition_fraction(numbered) < 0.3


def test_exact_percentiles(spark):
    rng = random.Random(5)
    groups = {
        "single": [7],
        "pair": [-5, 10],
        "copies": [3] * 500 + [4],
        "narrow": [10**12 + rng.randrange(50) for _ in range(401)],
        "wide": [
            int(rng.lognormvariate(15, 4)) * rng.choice([1, 1, -1, 0])
            for _ in range(2000)
        ],
    }
    rows = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ]
    percentiles = {"least": 0, "median": 50, "tail": 95, "most": 100}
    df = spark.createDataFrame([*rows, ("none", None)], "name string, value long")
    result = exact_percentiles(df, ["name"], "value", percentiles)
    assert_rows_equal(
        result,
        [
            (
                name,
                len(values),
                *np.percentile(values, list(percentiles.values())).tolist(),
            )
            for name, values in groups.items()
        ],
    )


def random_timelines(seed, rows):
    """Generate sorted (key, timestamp, value) rows for three keys, unique by key and timestamp.

    Timestamps are clustered so that day and minute buckets contain zero, one or many rows.
    """
    rng = random.Random(seed)
    start = datetime(2024, 1, 1, tzinfo=UTC)

    def random_timestamp():
        day = rng.choice([0, 1, 2, 5, 9, 30])
        hour = rng.choice([0, 0, 0, rng.randrange(24)])
        return start + timedelta(day, hours=hour, seconds=rng.randrange(0, 90, 10))

    keyed_timestamps = {(rng.choice("aaab"), random_timestamp()) for _ in range(rows)}
    keyed_timestamps.add(("c", start))
    return [
        (key, time, rng.choice([None, 1, 1, 2, rng.randrange(99)]))
        for key, time in sorted(keyed_timestamps)
    ]


TIMELINE_SCHEMA = "key string, since timestamp, value int"


def test_filter_state_changes_drops_consecutive_duplicates(spark):
    rows = random_timelines(seed=1, rows=150)
    changes = timelines.filter_state_changes(
        spark.createDataFrame(rows, TIMELINE_SCHEMA),
        ["key"],
        "since",
        F.struct("value"),
    )
    assert_rows_equal(
        changes, [next(run) for _, run in groupby(rows, lambda row: (row[0], row[2]))]
    )


def test_to_periods_carries_running_max_across_days(spark):
    rows = random_timelines(seed=2, rows=80)
    periods = timelines.to_periods(
        spark.createDataFrame(rows, TIMELINE_SCHEMA),
        ["key"],
        "since",
        "until",
        {"peak": F.col("value")},
    )

    def get_expected_end_and_max(key, since):
        later_times = [
            time for row_key, time, _ in rows if row_key == key and time > since
        ]
        seen_values = [
            value for row_key, time, value in rows if row_key == key and time <= since
        ]
        return min(later_times, default=None), max(
            set(seen_values) - {None}, default=None
        )

    assert_rows_equal(
        periods, [(*row, *get_expected_end_and_max(*row[:2])) for row in rows]
    )


def test_running_totals_carry_across_minutes(spark):
    rows = random_timelines(seed=4, rows=150)
    df = spark.createDataFrame(rows, TIMELINE_SCHEMA)

    def get_expected_total(key, since):
        return sum(
            value or 0
            for row_key, time, value in rows
            if row_key == key and time <= since
        )

    totals = timelines.with_running_totals(df, ["key"], "since", {"total": "value"})
    assert_rows_equal(totals, [(*row, get_expected_total(*row[:2])) for row in rows])


@pytest.mark.parametrize("most_compared", [10, 100])
def test_join_period_matches_each_event_to_its_containing_period(spark, most_compared):
    rows = random_timelines(seed=3, rows=25)
    periods = timelines.to_periods(
        spark.createDataFrame(rows, TIMELINE_SCHEMA), ["key"], "since", "until"
    )
    start = datetime(2023, 12, 30, tzinfo=UTC)
    events = [
        (key, start + timedelta(hours=hours))
        for key in "abcd"
        for hours in range(0, 840, 3)
    ]
    events += [
        (key, since + timedelta(seconds=offset))
        for key, since, _ in rows
        for offset in (-1, 0, 0)
    ]
    events_df = spark.createDataFrame(events, "key string, time timestamp")
    joined = timelines.join_period(events_df, periods, ["key"], "time", most_compared)

    def get_period_start(key, time):
        start_times = [
            since for row_key, since, _ in rows if row_key == key and since <= time
        ]
        return max(start_times, default=None)

    assert_rows_equal(
        joined.select("key", "time", "since"),
        [(*event, get_period_start(*event)) for event in events],
    )


def test_join_period_splits_hot_event_key_when_another_key_has_many_periods(
    spark, without_broadcast, configure
):
    configure(LOW_SKEW_THRESHOLD_CONF)
    events = make_skewed_df(spark, 30_000, "row").withColumn(
        "time", F.timestamp_seconds("row")
    )
    starts = spark.range(500).select(
        F.least("id", F.lit(1)).alias("key"), F.timestamp_seconds("id").alias("since")
    )
    periods = timelines.to_periods(starts, ["key"], "since", "until")
    assert (
        get_max_partition_fraction(
            timelines.join_period(events, periods, ["key"], "time")
        )
        < 0.3
    )


def group_by_label(labels):
    groups = defaultdict(set)
    for node, label in labels.items():
        groups[label].add(node)
    return {frozenset(group) for group in groups.values()}


@pytest.mark.parametrize("edges_per_task", [40, 10_000])
def test_connected_components_of_path_star_and_random_graphs(spark, edges_per_task):
    rng = random.Random(7)
    edges = [
        *pairwise(f"chain-{i:04d}" for i in range(500)),
        *(("hub", f"spoke-{i}") for i in range(300)),
        *(
            (f"n{rng.randrange(200)}", f"n{200 + rng.randrange(200)}")
            for _ in range(220)
        ),
    ]
    expected = {node: node for edge in edges for node in edge}
    for left, right in edges:
        old, new = expected[left], expected[right]
        expected = {
            node: new if label == old else label for node, label in expected.items()
        }

    edges_df = spark.createDataFrame(
        [*edges, ("loop", "loop"), ("spoke-1", "hub")], "left string, right string"
    )
    roots = collect_by_key(
        components.connected_components(edges_df, edges_per_task), "node", "root"
    )
    assert group_by_label(roots) == group_by_label(expected)


def test_rollups_count_hot_host_without_materializing_alert_system_pairs(spark):
    def make_large_df(id_column, **columns):
        constants = (value.alias(name) for name, value in columns.items())
        return spark.range(200_000).select(
            F.col("id").cast("string").alias(id_column), *constants
        )

    host_columns = {"tenant_id": F.lit("a"), "hostname": F.lit("localhost")}
    alerts = make_large_df(
        "source_alert_id", source_product=F.lit("X"), event_at=F.now(), **host_columns
    )
    cases = make_large_df("source_case_id", source_alert_ref=F.lit("0"))
    weighted = facts.weighted_alert_facts(
        alerts, cases, make_large_df("system_id", **host_columns)
    )
    volume = kpis.alert_volume_by_source_monthly(weighted)
    assert collect_sorted_rows(volume, "alert_count") == [
        ((199_999 + 200_000) * 200_000,)
    ]


@pytest.mark.parametrize("rows_per_task", [20, 100_000])
def test_corroboration_is_unchanged_when_hot_keys_are_split(spark, rows_per_task):
    rng = random.Random(11)
    start = datetime(1970, 1, 1, tzinfo=UTC)

    def make_alert(alert_id):
        offset = timedelta(
            minutes=rng.randint(-150, 150), microseconds=rng.randint(-1, 1)
        )
        product = rng.choice(
            ["common"] * 12 + ["usual"] * 3 + ["rare", f"lone-{alert_id % 9}"]
        )
        return (
            str(alert_id),
            "a",
            rng.choice(["gateway"] * 15 + ["laptop"]),
            product,
            start + offset,
        )

    alerts = [make_alert(alert_id) for alert_id in range(500)]
    expected = []
    for *ids, host, product, time in alerts:
        other_products = [
            other_product
            for *_, other_host, other_product, other_time in alerts
            if other_host == host
            and other_product != product
            and abs(other_time - time) <= timedelta(minutes=15)
        ]
        if other_products:
            expected.append(
                (
                    *ids,
                    host,
                    product,
                    time,
                    len(other_products),
                    len(set(other_products)),
                )
            )

    columns = ["source_alert_id", "tenant_id", "hostname", "source_product", "event_at"]
    alerts_df = spark.createDataFrame(alerts, columns)
    assert_rows_equal(
        corroboration.find_corroborated_alerts(alerts_df, rows_per_task=rows_per_task),
        expected,
    )


def test_bloom_split_returns_each_row_once_with_no_false_negatives(spark):
    df = spark.range(20_000).select(
        "id", F.nullif(F.col("id") % 5_000, F.lit(1)).alias("key")
    )
    candidates, rejected = joins.bloom_split(df, "key", spark.range(0, 5_000, 50), "id")
    candidates, rejected = (
        [row.id for row in split.collect()] for split in (candidates, rejected)
    )
    assert sorted(candidates + rejected) == list(range(20_000))
    assert set(candidates) >= set(range(0, 20_000, 50)) and len(candidates) < 420


@pytest.mark.parametrize("wanted", [30, 1_000, 6_400, 6_401])
def test_bloom_split_keeps_false_positives_under_5_percent_or_skips_filter(
    spark, capsys, wanted
):
    df = spark.range(-50_000, wanted).toDF("key")
    candidates, rejected = joins.bloom_split(
        df, "key", spark.range(wanted), "id", most_blocks=100
    )
    matches, false_positives = candidates.agg(
        F.count_if(F.col("key") >= 0), F.count_if(F.col("key") < 0)
    ).first()
    candidates.explain()
    filter_built = "Broadcast" in capsys.readouterr().out
    assert matches == wanted and false_positives + rejected.count() == 50_000
    assert filter_built == (wanted <= 6_400) and (
        false_positives < 2_500 or not filter_built
    )


def test_with_group_row_number_distributes_large_group(spark, configure):
    configure(NO_COALESCE_CONF)
    df = spark.range(1000).select(
        F.greatest(F.col("id") - 997, F.lit(0)).alias("key"), "id"
    )
    numbered = series.with_group_row_number(df, "key", F.desc("id"))
    assert_rows_equal(
        numbered, [(998 - n, 0, n) for n in range(998)] + [(1, 1, 998), (1, 2, 999)]
    )
    assert get_max_partition_fraction(numbered) < 0.3
