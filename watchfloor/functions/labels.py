"""Column expressions that map codes, scores and timestamps to reporting labels."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from watchfloor.functions import utc
from watchfloor.rules import DEFAULT_RULES, Rules

TRUE_POSITIVE = "true_positive"
FALSE_POSITIVE = "false_positive"
UNDETERMINED = "undetermined"
HIGH_SEVERITIES = ("high", "critical")


def decode(code: Column, labels: Mapping[int | str, str], default: str) -> Column:
    """Map a code to its label, using the default for unknown and null codes."""
    return _build_case_when(
        [(code == value, label) for value, label in labels.items()], default
    )


def map_lookup(key: Column | str, mapping: Mapping[str, object]) -> Column:
    """Look up a key in a small literal map, returning null if it is missing."""
    return F.try_element_at(
        F.map_from_arrays(F.lit(list(mapping)), F.lit(list(mapping.values()))), key
    )


def band(score: Column, thresholds: Mapping[int, str], default: str) -> Column:
    """Return the label of the highest threshold that the score meets, or the default if none."""
    thresholds_desc = sorted(thresholds.items(), reverse=True)
    return _build_case_when(
        [(score >= threshold, label) for threshold, label in thresholds_desc], default
    )


def _build_case_when(branches: list[tuple[Column, str]], default: str) -> Column:
    case_expr = F.when(*branches[0])
    for condition, label in branches[1:]:
        case_expr = case_expr.when(condition, label)
    return case_expr.otherwise(default)


def shift_name(timestamp: Column | str, rules: Rules = DEFAULT_RULES) -> Column:
    """Return the shift (day, evening or night) for a timestamp, or null if it is null."""
    hours_since_day_start = F.pmod(utc.to_utc_hour(timestamp) - rules.day_starts, 24)
    return (
        F.when(hours_since_day_start < rules.evening_starts - rules.day_starts, "day")
        .when(hours_since_day_start < rules.night_starts - rules.day_starts, "evening")
        .when(hours_since_day_start < 24, "night")
    )
