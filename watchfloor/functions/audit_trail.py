"""Expressions over a case's audit trail, a JSON object that maps epoch seconds to entries.

The trail is kept as an array column on the case row, so no join or shuffle is needed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from watchfloor.functions import json_text, json_values

# The actions that open and close a case, as logged by the case management tool.
CASE_OPENED = "case opened"
CASE_CLOSED = "case closed"

ENTRY_FIELDS = ("user", "action")


def read_trail(text: str) -> str:
    """Build SQL that parses a trail into structs of ``at``, ``key``, ``user`` and ``action``.

    The array is unordered; sorting it gives chronological order. The result is null unless the
    text is a JSON object whose keys are all numeric.
    """
    parsed = json_text.parse(
        text, f"map<string, {json_text.build_string_schema(ENTRY_FIELDS)}>"
    )
    fields = ", ".join(f"member.value.{name}" for name in ENTRY_FIELDS)
    fast_path = (
        f"transform(map_entries({parsed}), member -> array(member.key, {fields}))"
    )

    # Fall back to per-member extraction if the trail exceeds the parser's limits or has a
    # non-object member, which nulls the whole parse.
    field_value = json_values.extract_value(
        json_values.get_member_value("member"), "name", json_values.as_text("value")
    )
    fallback = f"""transform({json_values.members(text)}, member -> concat(
        array({json_values.get_member_key("member")}),
        transform(array({json_text.quoted(ENTRY_FIELDS)}), name -> {field_value})))"""

    is_object = rf"{text} RLIKE r'\A\s*+\{{' AND {json_text.is_well_formed(text)}"
    struct_fields = ", ".join(
        f"'{name}', entry[{index}]" for index, name in enumerate(("key", *ENTRY_FIELDS))
    )
    entries = f"""transform(
        coalesce(
            CASE WHEN {json_text.is_within_parser_limits(text)} THEN {fast_path} END,
            CASE WHEN {is_object} THEN {fallback} END),
        entry -> named_struct('at', {json_text.read_fractional_epoch("entry[0]")}, {struct_fields}))"""
    # Filter a single-element array to validate the entries without parsing them twice.
    return f"get(filter(array({entries}), trail -> forall(trail, it -> it.at IS NOT NULL)), 0)"


def filter_by_action(trail: Column, *actions: str) -> Column:
    return F.filter(trail, lambda entry: entry["action"].isin(*actions))


def latest(trail: Column, action: str) -> Column:
    """Return the latest timestamp at which the action was logged."""
    return F.array_max(filter_by_action(trail, action)["at"])


def close_principal(trail: Column) -> Column:
    """Return the alphabetically last user who closed the case, using case only to break ties."""
    closing_users = F.array_compact(filter_by_action(trail, CASE_CLOSED)["user"])
    sort_keys = F.transform(
        closing_users, lambda user: F.struct(F.lower(user), user.alias("user"))
    )
    return F.array_max(sort_keys)["user"]


def steps(items: Column) -> Column:
    """Return consecutive pairs of array elements as structs of ``before`` and ``after``."""
    pair_count = F.greatest(F.array_size(items) - 1, F.lit(0))
    return F.arrays_zip(
        F.slice(items, 1, pair_count).alias("before"),
        F.slice(items, 2, pair_count).alias("after"),
    )
