"""Profiling of payload fields and JSON types, to detect schema drift in source products.

Each payload is parsed as a variant and traversed breadth-first within its row, so only counts are
shuffled. Variants reject duplicate keys and have depth and size limits. The few payloads that
violate these constraints fall back to a Python UDF.
"""

from __future__ import annotations

import json
import re
import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchfloor.functions.labels import map_lookup
from watchfloor.sources import scratch

# Pickle this module's functions by value, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_SOURCE_KEY = ("feed", "source_product")
_FIELD_KEY = ("path", "json_type")
_FIELDS_TYPE = "array<struct<path: string, json_type: string>>"
_MEMBERS_TYPE = "map<string, variant>"
_TRAVERSAL_STATE_TYPE = f"struct<found: {_FIELDS_TYPE}, open: array<struct<prefix: string, members: {_MEMBERS_TYPE}>>>"

# JSON type lookups by variant type and by first character. Any other leaf value is a number.
_JSON_TYPE_BY_VARIANT_TYPE = {
    "STRING": "string",
    "BOOLEAN": "boolean",
    "VOID": "null",
    "ARRAY": "array",
}
_JSON_TYPE_BY_FIRST_CHAR = {
    '"': "string",
    "t": "boolean",
    "f": "boolean",
    "n": "null",
    "[": "array",
}
_JSON_TOKEN_PATTERN = r'"(?:[^"\\]++|\\.)*+"|[{}\[\]]|[^\s"{}\[\],:]++'

# This top-level object is keyed by timestamp rather than field name, so its keys collapse to *.
_TIMESTAMP_KEYED_PREFIX = "modification_history."


def _get_members(value: Column) -> Column:
    return F.try_variant_get(value, "$", _MEMBERS_TYPE)


def _get_children(parent: Column) -> Column:
    def build_child(member: Column) -> Column:
        key = F.when(parent["prefix"] == _TIMESTAMP_KEYED_PREFIX, "*").otherwise(
            member["key"]
        )
        return F.struct(
            F.concat(parent["prefix"], key).alias("path"),
            member["value"].alias("value"),
            _get_members(member["value"]).alias("members"),
        )

    return F.transform(F.map_entries(parent["members"]), build_child)


def _to_field_struct(child: Column) -> Column:
    variant_type = F.coalesce(F.schema_of_variant(child["value"]), F.lit("VOID"))
    leaf_type = F.coalesce(
        map_lookup(F.substring_index(variant_type, "<", 1), _JSON_TYPE_BY_VARIANT_TYPE),
        F.lit("number"),
    )
    return F.struct(
        child["path"], F.when(child["members"].isNull(), leaf_type).otherwise("object")
    )


def _expand_next_level(walk: Column, _: Column) -> Column:
    """Record the fields at the current traversal level and queue nested objects for the next."""

    def to_queue_entry(child: Column) -> Column:
        return F.struct(F.concat(child["path"], F.lit(".")), child["members"])

    def build_next_state(children: Column) -> Column:
        nested_objects = F.filter(children, lambda child: child["members"].isNotNull())
        fields = F.concat(
            walk["found"], F.transform(children, _to_field_struct).cast(_FIELDS_TYPE)
        )
        return F.struct(fields, F.transform(nested_objects, to_queue_entry)).cast(
            _TRAVERSAL_STATE_TYPE
        )

    next_state = F.transform(
        F.array(F.flatten(F.transform(walk["open"], _get_children))), build_next_state
    )[0]
    return F.when(F.size(walk["open"]) > 0, next_state).otherwise(walk)


def _extract_variant_fields(text: Column) -> Column:
    """Return a payload's distinct paths and types, or null if it can't be parsed as a variant."""

    def traverse(payload: Column) -> Column:
        initial_queue = F.transform(
            F.filter(
                F.array(_get_members(payload)), lambda members: members.isNotNull()
            ),
            lambda members: F.struct(F.lit(""), members),
        )
        initial_state = F.struct(F.array(), initial_queue).cast(_TRAVERSAL_STATE_TYPE)
        # The number of opening braces is an upper bound on the nesting depth.
        levels = F.sequence(F.lit(0), F.regexp_count(text, F.lit(r"\{")))
        fields = F.array_distinct(
            F.aggregate(levels, initial_state, _expand_next_level)["found"]
        )
        return F.when(payload.isNotNull(), fields)

    return F.transform(F.array(F.try_parse_json(text)), traverse)[0]


def _infer_json_schema(text: str) -> dict | str | None:
    """Infer a value's JSON type, or an object's member schemas. The last duplicate key wins."""
    root: dict = {}
    # Arrays are pushed onto the stack as None, since their elements aren't profiled.
    stack, key = [root], "top"
    for token in re.findall(_JSON_TOKEN_PATTERN, text):
        if token in "}]":
            stack.pop()
        elif key is None and stack[-1] is not None:
            # A JSON escape can produce a lone surrogate, which UTF-8 can't encode.
            key = json.loads(token).encode(errors="replace").decode()
        else:
            schema = (
                {} if token == "{" else _JSON_TYPE_BY_FIRST_CHAR.get(token[0], "number")
            )
            if key is not None:
                stack[-1][key], key = schema, None
            if token in "{[":
                stack.append(schema if token == "{" else None)
    return root.get("top")


def _extract_text_fields(text: str) -> Iterator[tuple[str, str]]:
    stack = (
        [("", root_schema)]
        if isinstance(root_schema := _infer_json_schema(text), dict)
        else []
    )
    while stack:
        prefix, members = stack.pop()
        for key, schema in members.items():
            path = prefix + ("*" if prefix == _TIMESTAMP_KEYED_PREFIX else key)
            if isinstance(schema, dict):
                stack.append((path + ".", schema))
            yield path, "object" if isinstance(schema, dict) else schema


def _extract_text_fields_batch(texts: pa.Array) -> pa.Array:
    fields_per_payload = [
        sorted(set(_extract_text_fields(text))) for text in texts.to_pylist()
    ]
    return pa.array(
        fields_per_payload, pa.list_(pa.struct(dict.fromkeys(_FIELD_KEY, pa.string())))
    )


def profile_payload_fields(records: DataFrame) -> DataFrame:
    """Count records by feed, product, field path and JSON type.

    Arrays and JSON embedded in strings aren't traversed.
    """
    parsed_df = records.withColumn(
        "fields", F.explode(F.array(_extract_variant_fields(F.col("payload"))))
    )
    unparsed_payload = F.when(F.col("fields").isNull(), F.col("payload")).alias(
        "unusual"
    )
    exploded_df = parsed_df.select(*_SOURCE_KEY, unparsed_payload, "fields").select(
        "*", F.inline_outer("fields")
    )
    counts, metrics = scratch.measure(
        exploded_df.groupBy(*_SOURCE_KEY, *_FIELD_KEY, "unusual").count(),
        unusual=F.count("unusual"),
    )
    field_counts = counts.dropna(subset="path").drop("unusual")
    if metrics["unusual"]:
        extract_fields_udf = F.arrow_udf(_extract_text_fields_batch, _FIELDS_TYPE)
        fallback_df = counts.dropna(subset="unusual").withColumn(
            "fields", extract_fields_udf("unusual")
        )
        field_counts = field_counts.unionByName(
            fallback_df.select(*_SOURCE_KEY, F.inline("fields"), "count")
        )
    return field_counts.groupBy(*_SOURCE_KEY, *_FIELD_KEY).agg(
        F.sum("count").alias("record_count")
    )
