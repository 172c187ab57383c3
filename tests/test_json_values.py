"""Test JSON path extraction from payloads, using Python's JSON parser as the reference."""

from __future__ import annotations

import json
import random
from decimal import Decimal

import pytest

from tests.compare import collect_by_key, collect_sorted_rows
from tests.records import DataSet, record
from watchfloor.feeds import CASES, RUNS
from watchfloor.functions import json_values
from watchfloor.operators import records
from watchfloor.queries.quality import EXTRACTED_PATHS, extract_payload_values
from watchfloor.sources.readers import RawTableDirectory

JSON_TYPES = {
    str: "string",
    bool: "boolean",
    Decimal: "number",
    dict: "object",
    list: "array",
}
KEYS = ['"a"', '"b"', '"\\u0061"', '"0"', '""', '"é"', '"a\\"b"', '"A"', '"a "']
LEAVES = [
    *"null true false 0 -0 1.50 1e3 -1.50E+1 12e-5 0.001e2 0e3 1E-0 5e000000002 {} []".split(),
    *[
        '""',
        '" a\\n\\u00e9\\ud83d\\ude00\\\\"',
        '"{\\"a\\": [1,"',
        '"]},:"',
        '"[ "',
        "9" * 45,
    ],
]


def parsed(text):
    return json.loads(text, parse_float=Decimal, parse_int=Decimal)


def brute_force_lookup(payload, path):
    value = parsed(payload)
    for segment in path.split("."):
        if isinstance(value, list) and segment.isdigit() and int(segment) < len(value):
            value = value[int(segment)]
        elif isinstance(value, dict) and segment in value:
            value = value[segment]
        else:
            return "absent", None, None
    json_type = JSON_TYPES.get(type(value), "null")
    formatters = {"string": str, "boolean": json.dumps, "number": "{:f}".format}
    return (
        (json_type, formatters[json_type](value), None)
        if json_type in formatters
        else (json_type, None, value)
    )


def assert_matches_brute_force(spark, data_dir, paths):
    raw_rows = collect_sorted_rows(
        records.union_raw_tables(RawTableDirectory(spark, data_dir)),
        "feed",
        "record_id",
        "payload",
    )
    paths_by_feed = {feed.name: feed_paths for feed, feed_paths in paths.items()}
    expected = {
        (feed, record_id, path): brute_force_lookup(payload, path)
        for feed, record_id, payload in raw_rows
        for path in paths_by_feed[feed]
    }
    actual = collect_sorted_rows(extract_payload_values(spark, data_dir, paths))
    assert len(actual) == len(expected)
    for *key, json_type, value_text, value_json in actual:
        assert (json_type, value_text, value_json and parsed(value_json)) == expected[
            tuple(key)
        ], key


def random_json(rng, depth):
    def add_whitespace(text):
        return rng.choice(["", "", " ", "\r\n\t"]) + text + rng.choice(["", "", " \n"])

    if not depth or rng.random() < 0.2:
        return add_whitespace(rng.choice(LEAVES))
    children = [random_json(rng, depth - 1) for _ in range(rng.choice([0, 1, 1, 2, 4]))]
    if rng.random() < 0.4:
        return add_whitespace(f"[{','.join(children) or ' '}]")
    return add_whitespace(
        "{"
        + ",".join(f"{add_whitespace(rng.choice(KEYS))}:{child}" for child in children)
        + "}"
    )


def stored(write, **payloads):
    return write(
        DataSet(
            [
                record(CASES.name, record_id, "a", None, payloads[record_id])
                for record_id in payloads
            ]
        )
    )


def test_random_payloads_with_duplicate_keys_escapes_and_whitespace(spark, write):
    rng, segments = random.Random(0), ["a", "0", "1"]
    payloads = {str(n): random_json(rng, n % 9) for n in range(250)}
    payloads |= {leaf: f'{{"a": {leaf}}}' for leaf in LEAVES}
    paths = [
        *segments,
        *(f"{parent}.{child}" for parent in segments for child in segments),
        "a",
        "0.0.a",
        "a.01",
    ]
    paths += ["", "é", 'a"b', "b.", "-1", "9" * 20]
    assert_matches_brute_force(spark, stored(write, **payloads), {CASES: paths})


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir"])
def test_extracts_configured_paths_for_every_feed(spark, request, data):
    assert_matches_brute_force(spark, request.getfixturevalue(data), EXTRACTED_PATHS)


def test_deep_and_long_payloads_are_not_truncated_or_rejected(spark, write):
    long_key = "k" * 60_000
    nested_values = {
        "deep": '{"a":[' * 2500 + "1e2" + "]}" * 2500,
        "wide": json.dumps([[[[[[n]]]]] for n in range(5000)]),
        "long key": json.dumps({long_key: 1}),
    }
    payloads = {
        name: f'{{"x": {value}, "a": {value}, "{long_key}": 1e40}}'
        for name, value in nested_values.items()
    }
    result_df = extract_payload_values(
        spark, stored(write, **payloads), {CASES: ["a", long_key]}
    )
    assert (
        collect_by_key(result_df.filter("path = 'a'"), "record_id", "value_json")
        == nested_values
    )
    assert (
        collect_sorted_rows(result_df.filter("path != 'a'"), "value_text")
        == [(str(10**40),)] * 3
    )


def test_simple_objects_skip_token_by_token_parsing(spark, write, monkeypatch):
    monkeypatch.setattr(
        json_values, "child", lambda text, _: f"string(raise_error({text}))"
    )
    payloads = {
        "repeated": '{"a": 1.50, "b": {"a": 1, "a": "last"}, "a" : 1e3 }',
        "only inside": '{"c": [{"a": 1}], "d": "{\\"a\\": \\u0031}", "b": {"a": [ ]}}',
    }
    assert_matches_brute_force(
        spark, stored(write, **payloads), {CASES: ["a", "b.a", "d", "x.y"]}
    )


def test_static_extraction_matches_dynamic_extraction_on_malformed_json(spark):
    valid_json = '{"a":1, "b":{"a":"x\\"", "\\u0061":[2]},"a":"é","c":null}'
    # Synthetic inputs: delete, replace or insert one character at each position.
    texts = {
        valid_json[:position] + inserted + valid_json[position + num_deleted :]
        for position in range(len(valid_json) + 1)
        for inserted in ("", *'a,:"\\{}[] \n')
        for num_deleted in (0, 1)
    }
    df = spark.createDataFrame(list(zip([*texts, None, "", "{}"])), "text string")
    for path in ("a", "b", "b.a", "b.a.0", "c", "c.a"):
        static_expr = json_values.extract_static_value("text", path)
        dynamic_expr = json_values.extract_value("text", f"'{path}'")
        rows = collect_sorted_rows(
            df.selectExpr(
                "text", f"{static_expr} AS known", f"{dynamic_expr} AS walked"
            )
        )
        assert [row for row in rows if row[1] != row[2]] == []


def test_feed_paths_share_one_regex_match_per_payload(spark, write, monkeypatch):
    monkeypatch.setattr(
        json_values, "_known_child", lambda text, _: f"string(raise_error({text}))"
    )
    keys = list("abcdefghijkl")
    payloads = {
        "all": json.dumps({key: [key] for key in keys}),
        "some": ' {"l": "$1\\u001f", "a": 1, "z": {"b": 2}, "a" : "" }',
        "none": "{}",
    }
    assert_matches_brute_force(spark, stored(write, **payloads), {CASES: keys})


def test_multi_path_extraction_matches_single_path_extraction_on_malformed_json(spark):
    valid_json = '{"a":1, "b":{"a":"x\\"", "\\u0061":[2]},"a":"é","c":null}'
    # Synthetic inputs: the JSON corrupted at each position, plus strings that mimic match output.
    texts = {
        valid_json[:position] + inserted + valid_json[position + num_deleted :]
        for position in range(len(valid_json) + 1)
        for inserted in ("", *'a,:"\\{}[] \n\x1f')
        for num_deleted in (0, 1)
    }
    texts |= {"\x1f1\x1f2\x1f3", "0\x1f1\x1f2\x1f3", '[{"a":1}]', "{}", "", None}
    paths = ["a", "b", "b.a", "b.a.0", "b.", "c", "c.a", "0.a"]
    multi_path_expr = json_values.extract_static_values("text", paths)
    single_path_exprs = ", ".join(
        json_values.extract_static_value("text", path) for path in paths
    )
    df = spark.createDataFrame(list(zip(texts)), "text string")
    rows = df.selectExpr(
        "text", f"{multi_path_expr} AS together", f"array({single_path_exprs}) AS alone"
    ).collect()
    assert [row for row in rows if row.together != row.alone] == []


def test_sql_and_regex_metacharacters_in_keys_are_matched_literally(spark, write):
    keys = ["it's", "${a}", "a$", "a|b", "\\E", "a/b", "@a-b:c #", "a\n"]
    payload = json.dumps({key: index for index, key in enumerate(keys)}).replace(
        "/", "\\/"
    )
    data_dir = stored(write, escaped=payload, plain='{"a": 1, "a$": 2, "@a-b:c #": 3}')
    assert_matches_brute_force(spark, data_dir, {CASES: keys})


def test_preserves_rows_with_null_ids_duplicate_ids_or_missing_payloads(spark, write):
    # Synthetic inputs: the last payload is invalid JSON because of an unescaped newline.
    payloads = [
        (None, '{"a":""}'),
        ("x", '{"a":1}'),
        ("x", ""),
        ("broken", '{"a":"\n"}'),
    ]
    cases = [
        record(CASES.name, record_id, "a", None, payload)
        for record_id, payload in payloads
    ]
    data_dir = write(DataSet([*cases, cases[1] | {"payload": None}]))
    result_df = extract_payload_values(spark, data_dir, {CASES: ["a"], RUNS: []})
    assert collect_sorted_rows(result_df, "record_id", "json_type", "value_text") == [
        ("broken", "string", None),
        ("x", "absent", None),
        ("x", "absent", None),
        ("x", "number", "1"),
        (None, "string", ""),
    ]


def test_supports_paths_of_arbitrary_depth(spark, write):
    data_dir = stored(write, deep='{"a":' * 150 + "1e2" + "}" * 150)
    paths = [".".join("a" * depth) for depth in (5, 6, 150, 151)]
    assert_matches_brute_force(spark, data_dir, {CASES: paths})
