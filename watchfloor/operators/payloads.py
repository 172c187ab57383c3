"""Typed access to JSON payloads.

``TYPED_FIELDS`` is the single source of truth for typed payload fields. Staging fails on exactly
the values that ``unreadable_fields`` reports, so a record that passes validation can always be
staged.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from watchfloor.feeds import (
    ALERTS,
    CASES,
    FORTI_EDR,
    FORTI_SIEM,
    RUNS,
    SENTINEL_ONE,
    SYSTEMS,
    Feed,
)
from watchfloor.functions import audit_trail, json_text
from watchfloor.functions.caching import built_once
from watchfloor.functions.json_text import (
    read_boolean,
    read_epoch_millis,
    read_epoch_seconds,
    read_integer,
    read_iso_time,
    read_json,
)


class TypedField(NamedTuple):
    feed: Feed
    path: str
    read: Callable[[str], str]
    alert_format: str | None = None
    inner_texts: Sequence[str] = ()

    def applies_to(self, raw_sql: str) -> str:
        """Return a SQL predicate for whether a record of this field's feed has a value to parse."""
        is_present = f"{raw_sql} IS NOT NULL"
        return (
            f"{is_present} AND {_has_format_sql(self.alert_format)}"
            if self.alert_format
            else is_present
        )


_RUN_TARGET_FIELDS = ("alert_id", "case_id")

TYPED_FIELDS = (
    TypedField(ALERTS, "eventSeverity", read_integer, FORTI_SIEM),
    TypedField(ALERTS, "incidentStatus", read_integer, FORTI_SIEM),
    TypedField(ALERTS, "incidentReso", read_integer, FORTI_SIEM),
    TypedField(ALERTS, "incidentFirstSeen", read_epoch_millis, FORTI_SIEM),
    TypedField(ALERTS, "incidentClearedTime", read_epoch_millis, FORTI_SIEM),
    TypedField(ALERTS, "handled", read_boolean, FORTI_EDR),
    TypedField(ALERTS, "firstSeen", read_iso_time, FORTI_EDR),
    TypedField(ALERTS, "createdAt", read_iso_time, SENTINEL_ONE),
    TypedField(ALERTS, "threatTimeline.updatedAt", read_iso_time, SENTINEL_ONE),
    TypedField(CASES, "severity_id", read_integer),
    TypedField(CASES, "state_id", read_integer),
    TypedField(CASES, "status_id", read_integer),
    TypedField(CASES, "custom_attributes.soc.occurred_at", read_iso_time),
    TypedField(
        CASES,
        "modification_history",
        audit_trail.read_trail,
        None,
        audit_trail.ENTRY_FIELDS,
    ),
    TypedField(RUNS, "started_at", read_epoch_seconds),
    TypedField(RUNS, "completed_at", read_epoch_seconds),
    TypedField(
        RUNS,
        "execution_argument",
        partial(read_json, names=_RUN_TARGET_FIELDS),
        None,
        _RUN_TARGET_FIELDS,
    ),
    TypedField(SYSTEMS, "enrolled_at", read_iso_time),
    TypedField(SYSTEMS, "retired_at", read_iso_time),
)


def _has_format_sql(product: str) -> str:
    if product == SENTINEL_ONE:
        return f"(source_product IN ('{FORTI_SIEM}', '{FORTI_EDR}')) IS NOT TRUE"
    return f"source_product = '{product}'"


def has_format(product: str) -> Column:
    """Check whether an alert uses this product's format. Unknown products parse as SentinelOne."""
    return F.expr(_has_format_sql(product))


class Payload:
    """Exposes a feed's payload fields as columns, indexed by dotted path.

    Index it while building expressions, then select ``fields()`` before those expressions. Only
    the requested fields are parsed, in a single pass over the JSON.
    """

    def __init__(self, feed: Feed) -> None:
        self._feed = feed
        self._typed = {
            field.path: field for field in TYPED_FIELDS if field.feed == feed
        }
        self._names: dict[str, str] = {}

    def __getitem__(self, path: str) -> Column:
        return F.col(self._names.setdefault(path, "/" + path.replace(".", "/")))

    def fields(self) -> list[Column]:
        """Return the columns that extract the requested fields from the raw rows."""
        if not self._names:
            return []
        column_exprs = {
            name: self._value(f"texts[{index}]", path)
            for index, (path, name) in enumerate(self._names.items())
        }
        column_exprs["/malformed"] = (
            f"CASE WHEN texts IS NULL THEN {self._failure('JSON')} END"
        )
        verbatim_paths = {path: () for path in self._names if path not in self._typed}
        typed_fields = (
            self._typed[path] for path in self._names if path in self._typed
        )
        verbatim_paths |= {
            field.path: field.inner_texts for field in typed_fields if field.inner_texts
        }
        return [_generate_from_payload(list(self._names), verbatim_paths, column_exprs)]

    def _value(self, raw_sql: str, path: str) -> str:
        if path not in self._typed:
            return raw_sql
        field = self._typed[path]
        parse_sql = f"coalesce({field.read(raw_sql)}, {self._failure(path)})"
        return f"CASE WHEN {field.applies_to(raw_sql)} THEN {parse_sql} END"

    def _failure(self, subject: str) -> str:
        message = f"Unreadable {subject} in {self._feed.name} record "
        return f"raise_error(concat('{message}', {self._feed.id_column}))"


@built_once
def unreadable_fields(feeds: tuple[Feed, ...]) -> Column:
    """Build the ``unreadable_fields`` column: each record's paths that would fail staging."""
    fields = [field for field in TYPED_FIELDS if field.feed in feeds]

    def build_parse_check(raw_sql: str, field: TypedField) -> str:
        condition = f"{field.applies_to(raw_sql)} AND feed = '{field.feed.name}'"
        return f"CASE WHEN {condition} AND ({field.read(raw_sql)}) IS NULL THEN '{field.path}' END"

    checks_sql = ", ".join(
        build_parse_check(f"texts[{index}]", field)
        for index, field in enumerate(fields)
    )
    column_exprs = {"unreadable_fields": f"array_compact(array({checks_sql}))"}
    return _generate_from_payload([field.path for field in fields], {}, column_exprs)


def _generate_from_payload(
    paths: Sequence[str],
    verbatim_paths: Mapping[str, Sequence[str]],
    column_exprs: Mapping[str, str],
) -> Column:
    """Parse each payload once and generate ``column_exprs``, SQL over the extracted ``texts``.

    In a projection, the parse would be duplicated into every filter that Catalyst pushes down,
    and the field parsers would push the stage's generated method past the JVM's compilation size
    limit. A generator avoids both problems.
    """
    extract_sql = json_text.extract_strings("payload", paths, verbatim_paths)
    struct_args = ", ".join(f"'{name}', {expr}" for name, expr in column_exprs.items())
    return F.inline(
        F.expr(f"transform(array({extract_sql}), texts -> named_struct({struct_args}))")
    )
