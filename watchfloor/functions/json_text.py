"""SQL expression builders for parsing JSON text and casting its values.

Source products quote numbers and booleans inconsistently, so every leaf is parsed as a string and
then converted by one of the ``read_*`` functions. Each returns null for invalid input, regardless
of the session's ANSI setting. Values that the parser can't return verbatim are extracted with
``json_values``. As in that module, these functions take and return SQL expressions.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence

from watchfloor.functions import json_values
from watchfloor.functions.utc import MICROS_PER_SECOND

# A schema field with this name is populated if the text is malformed or doesn't match the schema.
_CORRUPT_RECORD_COLUMN = "/misfit"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
    **dict.fromkeys(["maxStringLen", "maxNumLen", "maxNestingDepth"], str(2**31 - 1)),
}

# The parser's key length limit isn't configurable, so the syntax-only check truncates longer keys.
_PARSER_MAX_KEY_LENGTH = 50_000
_STRING_CHAR_PATTERN = r'(?:[^"\\\x00-\x1F]|\\["\\/bfnrt]|\\u\p{XDigit}{4})'
_KEY_TRUNCATION_PATTERN = rf'\G([^"]*+"{_STRING_CHAR_PATTERN}{{0,10000}}+)(?:{_STRING_CHAR_PATTERN}*+(?="\s*+:))?+({_STRING_CHAR_PATTERN}*+")'

# Matches a line that the parser may have reserialized: an object, an array or a double.
_RESERIALIZED_VALUE_PATTERN = (
    r'(?md)^([\[{].*[\]}]|-?[0-9]+\.[0-9]+(E-?[0-9]+)?|"?-?Infinity"?)$'
)

# An object with only escape-free strings, integers and nulls is guaranteed to be well formed.
_PLAIN_STRING_PATTERN = r'"[^"\\\x00-\x1F]*+"'
_PLAIN_MEMBER_PATTERN = (
    rf"{_PLAIN_STRING_PATTERN}: ?+(?:{_PLAIN_STRING_PATTERN}|null|[1-9][0-9]*+)"
)
_PLAIN_OBJECT_PATTERN = (
    rf"\A\{{{_PLAIN_MEMBER_PATTERN}(?:, ?+{_PLAIN_MEMBER_PATTERN})*+\}}\z"
)

_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
_DECIMAL_PATTERN = r"\A[+-]?[0-9]+(\.[0-9]+)?\z"
_LOCAL_TIME_PATTERN = r"\d{4}-\d\d-\d\d[T ]\d\d:\d\d(?::\d\d(?:\.\d+)?)?"
_ZONE_OFFSET_PATTERN = r"(?:Z|[+-]\d\d(?::?\d\d)?)"


def build_string_schema(paths: Iterable[str]) -> str:
    """Build a DDL struct schema with a string field at each dotted path."""
    children = defaultdict(list)
    for path in paths:
        name, _, rest = path.partition(".")
        children[name] += [rest] if rest else []
    fields = (
        f"`{name}`: {build_string_schema(rest) if rest else 'string'}"
        for name, rest in children.items()
    )
    return f"struct<{', '.join(fields)}>"


def quoted(names: Iterable[str]) -> str:
    """Format names as comma-separated SQL literals. They must not contain quotes or backslashes."""
    return ", ".join(f"'{name}'" for name in names)


def parse(text: str, schema: str) -> str:
    """Parse strict JSON. Missing fields, and all fields of a non-object value, are null."""
    options = ", ".join(map(quoted, _STRICT_JSON_OPTIONS.items()))
    return f"from_json({text}, '{schema}', map({options}))"


def is_within_parser_limits(text: str) -> str:
    """Check that an object or array is small and shallow enough not to hit ``parse`` limits."""
    return f"(octet_length({text}) <= {_PARSER_MAX_KEY_LENGTH} AND {json_values.is_shallow(text)})"


def extract_strings(
    text: str, paths: Sequence[str], verbatim_paths: Mapping[str, Sequence[str]]
) -> str:
    """Extract the values at the given dotted paths as a string array, regardless of size or depth.

    ``verbatim_paths`` maps each path that must keep its original text to the nested keys to
    preserve, or to an empty sequence to preserve the whole value. A single parse handles nearly all
    rows. If it fails, or may have reserialized such a value (e.g. the id ``1.50`` as ``1.5``), the
    row falls back to extracting from the raw text. The array is null if parsing fails because the
    text is malformed.
    """
    fallback_conditions = [f"parsed.`{_CORRUPT_RECORD_COLUMN}` IS NOT NULL"]
    if verbatim_values := ", ".join(
        f"parsed.{path}" for path, keys in verbatim_paths.items() if not keys
    ):
        fallback_conditions.append(
            f"concat_ws('\n', {verbatim_values}) RLIKE r'{_RESERIALIZED_VALUE_PATTERN}'"
        )
    for path in filter(verbatim_paths.get, verbatim_paths):
        non_string_pattern = rf'"({"|".join(verbatim_paths[path])})":[-0-9\[{{]'
        fallback_conditions.append(f"parsed.{path} RLIKE r'{non_string_pattern}'")
    values = ", ".join(f"parsed.{path}" for path in paths)
    fallback_value = json_values.extract_value(
        text, "path", json_values.as_text("value")
    )
    return f"""transform(array({parse(text, build_string_schema([*paths, _CORRUPT_RECORD_COLUMN]))}), parsed -> CASE
        WHEN ({" OR ".join(fallback_conditions)}) IS NOT TRUE THEN array({values})
        WHEN {is_well_formed(text)} THEN transform(array({quoted(paths)}), path -> {fallback_value})
    END)[0]"""


def is_well_formed(text: str) -> str:
    """Check whether the text is exactly one valid JSON value.

    Spark's parsers stop after the first value and ignore trailing content. To detect that, the
    text's hash is appended as a sentinel, which parses in the expected position only if exactly one
    complete value precedes it. An object is validated as an array element. Any other value must be
    valid both as an object member and as an array element.
    """
    sentinel = f"string(xxhash64({text}))"
    sentinel_schema = build_string_schema(["/end"])
    truncated = f"regexp_replace({text}, r'{_KEY_TRUNCATION_PATTERN}', '$1$2')"
    value = f"if(octet_length({text}) > {_PARSER_MAX_KEY_LENGTH}, {truncated}, {text})"
    as_element = f"""concat('[', {value}, ',{{"/end":', {sentinel}, '}}]')"""
    as_member_and_element = f"""concat('{{"a":', {value}, ',"b":[', {value}, '],"/end":', {sentinel}, '}}')"""
    trailing_element = f"get({parse(as_element, f'array<{sentinel_schema}>')}, 1)"
    parsed_sentinel = f"if(startswith({text}, '{{'), {trailing_element}, {parse(as_member_and_element, sentinel_schema)})"
    return f"({parsed_sentinel}.`/end` <=> {sentinel})"


def read_integer(text: str) -> str:
    """Parse an integer for use in comparisons, clamping it to the signed 64-bit range."""
    clamped = f"if(startswith({text}, '-'), {-(2**63)}, {2**63 - 1})"
    return f"if({text} RLIKE r'{_INTEGER_PATTERN}', coalesce(try_cast({text} AS long), {clamped}), NULL)"


def read_boolean(text: str) -> str:
    return f"CASE {text} WHEN 'true' THEN true WHEN 'false' THEN false END"


def read_epoch_seconds(text: str) -> str:
    return f"timestamp_micros(try_multiply({read_integer(text)}, {MICROS_PER_SECOND}L))"


def read_epoch_millis(text: str) -> str:
    return f"timestamp_micros(try_multiply({read_integer(text)}, 1000L))"


def read_fractional_epoch(text: str) -> str:
    """Parse fractional epoch seconds into a timestamp with microsecond precision."""
    micros = (
        f"try_cast(try_cast({text} AS decimal(19, 6)) * {MICROS_PER_SECOND} AS long)"
    )
    return f"CASE WHEN {text} RLIKE r'{_DECIMAL_PATTERN}' THEN timestamp_micros({micros}) END"


def read_iso_time(text: str) -> str:
    """Parse an ISO 8601 timestamp with a ``T`` or space separator. The zone defaults to UTC."""
    # Append Z as the default zone; the regex drops it if the timestamp already has one.
    with_zone = rf"regexp_extract(concat({text}, 'Z'), r'\A({_LOCAL_TIME_PATTERN}{_ZONE_OFFSET_PATTERN})Z?\z')"
    # Pad missing seconds: they are optional in ISO 8601, but Spark requires them before a zone.
    return rf"try_cast(regexp_replace({with_zone}, r'\A(.{{16}})(?!:)', '$1:00') AS timestamp_ltz)"


def read_json(text: str, names: Sequence[str]) -> str:
    """Parse the named top-level fields of a JSON-encoded string into a struct of strings."""
    fields = ", ".join(f"'{name}', held[{index}]" for index, name in enumerate(names))
    values = extract_strings(text, names, dict.fromkeys(names, ()))
    struct_expr = f"transform(array({values}), held -> named_struct({fields}))[0]"
    # The regex short-circuits the well-formedness check, saving one of two parses on most rows.
    return f"CASE WHEN {text} RLIKE r'{_PLAIN_OBJECT_PATTERN}' OR {is_well_formed(text)} THEN {struct_expr} END"
