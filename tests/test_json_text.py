from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from tests.compare import collect_by_key
from tests.records import at
from watchfloor.functions import json_text

# The malformed inputs below are intentional.
EXPECTED_BY_FUNCTION = {
    json_text.is_well_formed: {
        '{"a": [1, {"b": null}]}': True,
        ' \n{"a": 1, "a": 2}\t': True,
        '"text"': True,
        "-1.5e3": True,
        "null": True,
        "[]": True,
        "": False,
        " ": False,
        '{"a": 1': False,
        '{"a": 1} more': False,
        '{"a": 1}]': False,
        '{"a": 1}, {"a": 2}': False,
        '{"a": 1,}': False,
        "{'a': 1}": False,
        '{"a": NaN}': False,
        '{"a": 01}': False,
        '{"a": "line\nbreak"}': False,
        '{"a": "\\q"}': False,
    },
    json_text.read_integer: {
        "7": 7,
        "+7": 7,
        "-007": -7,
        "99999999999": 99999999999,
        "7.0": None,
        "1e2": None,
        " 7": None,
        "7\n": None,
        "٧": None,
        "": None,
    },
    json_text.read_boolean: {
        "true": True,
        "false": False,
        "yes": None,
        "1": None,
        "": None,
    },
    json_text.read_epoch_seconds: {"0": at("1970-01-01"), "9" * 15: None},
    json_text.read_epoch_millis: {"-1": at("1969-12-31 23:59:59.999"), "n/a": None},
    json_text.read_fractional_epoch: {
        "1712071175.833507": at("2024-04-02 15:19:35.833507"),
        "1712071175": at("2024-04-02 15:19:35"),
        "-0.5": at("1969-12-31 23:59:59.5"),
        "9" * 13: None,
        "1e9": None,
        "latest": None,
    },
    json_text.read_iso_time: {
        "2024-03-10T02:30:00.000001Z": at("2024-03-10 02:30:00.000001"),
        "2024-03-10 02:30:00": at("2024-03-10 02:30"),
        "2024-03-10T02:30": at("2024-03-10 02:30"),
        "2024-03-10T02:30+05:30": at("2024-03-09 21:00"),
        "2024-03-10T02:30:00-0800": at("2024-03-10 10:30"),
        "2024-02-30T00:00:00Z": None,
        "2024-03-10T25:00:00Z": None,
        "2024-03-10T02:30:00ZZ": None,
        "2024-03-10": None,
        "now": None,
        "": None,
    },
}


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("read", EXPECTED_BY_FUNCTION, ids=lambda func: func.__name__)
def test_parsers_accept_only_valid_formats(spark, configure, read, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    input_df = spark.range(1).select(
        F.explode(F.lit(list(EXPECTED_BY_FUNCTION[read]))).alias("text")
    )
    result = input_df.withColumn("value", F.expr(read("text")))
    assert collect_by_key(result, "text", "value") == EXPECTED_BY_FUNCTION[read]


def test_embedded_json_parses_if_and_only_if_well_formed(spark):
    valid_json = '{"id": "AL-1","case":120, "tenant":null}'
    # Generate synthetic inputs by deleting, replacing or inserting one character at each position.
    variants = {
        valid_json[:pos] + char + valid_json[pos + num_deleted :]
        for pos in range(len(valid_json) + 1)
        for char in ("", *'0,:"\\{} \n')
        for num_deleted in (0, 1)
    }

    def is_valid_json(text):
        try:
            json.loads(text)
        except ValueError:
            return False
        return True

    is_parsed_expr = f"({json_text.read_json('text', ['id'])}) IS NOT NULL AS read"
    result = spark.createDataFrame(
        [(text,) for text in variants], "text string"
    ).selectExpr("*", is_parsed_expr)
    assert collect_by_key(result, "text", "read") == {
        text: is_valid_json(text) for text in variants
    }


def test_json_with_very_long_string_is_well_formed(spark):
    long_text = F.repeat(F.col("id").cast("string"), 21_000_000)
    payload = F.concat(F.lit('{"description": "'), long_text, F.lit('"}'))
    df = spark.range(1).select(payload.alias("payload"))
    assert df.selectExpr(json_text.is_well_formed("payload")).first()[0]
