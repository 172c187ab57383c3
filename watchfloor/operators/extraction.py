"""Extract payload values by JSON path, for fields that the staging tables don't include."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchfloor.feeds import Feed
from watchfloor.functions import json_values
from watchfloor.operators import records

_VALUE_TEXT_SQL = f"""CASE
    WHEN json_type = 'number' THEN {json_values.expand_exponent("value")}
    WHEN json_type = 'string' AND {json_values.is_plain_string("value")} THEN btrim(value, '"')
    WHEN json_type IN ('string', 'boolean') THEN {json_values.as_text("value")} END"""
_VALUE_JSON_SQL = "CASE WHEN json_type IN ('object', 'array') THEN value END"
_PATH_VALUES_TYPE = "array<struct<path: string, value: string>>"


def _extract_paths(paths: Sequence[str]) -> Column:
    values = F.expr(json_values.extract_static_values("payload", paths))
    return F.arrays_zip(F.array(*map(F.lit, paths)), values).cast(_PATH_VALUES_TYPE)


def extract_payload_values(
    raw: Mapping[str, DataFrame], paths: Mapping[Feed, Sequence[str]]
) -> DataFrame:
    """Return one row per raw record and path requested for its feed, without a shuffle.

    Paths are dot-separated keys, matched exactly after unescaping, with no depth or length limit.
    Duplicate keys resolve to the last occurrence, a numeric segment indexes into an array, and
    JSON embedded in strings is not parsed.

    ``json_type`` is ``absent`` if the path doesn't exist. ``value_text`` holds unquoted strings,
    booleans and numbers in plain notation; ``value_json`` holds objects and arrays.
    """
    path_values = F.lit(None).cast(_PATH_VALUES_TYPE)
    for feed, feed_paths in paths.items():
        feed_values = _extract_paths(list(dict.fromkeys(feed_paths)))
        path_values = F.when(F.col("feed") == feed.name, feed_values).otherwise(
            path_values
        )
    raw_records = records.union_raw_tables(
        {feed.name: raw[feed.name] for feed in paths}
    )
    return (
        raw_records.select(*records.RECORD_KEY, F.inline(path_values))
        .withColumn("json_type", F.expr(json_values.get_json_type("value")))
        .withColumns(
            {
                "value_text": F.expr(_VALUE_TEXT_SQL),
                "value_json": F.expr(_VALUE_JSON_SQL),
            }
        )
        .drop("value")
    )
