"""SQL expression builders for extracting values verbatim from well-formed JSON text.

Spark's parser limits key length and nesting depth, and reserializes numbers and objects. This
module bypasses it by splitting containers on their top-level commas and returning values as
substrings. That avoids the limits and preserves number formatting, but is several times slower.

The functions take and return SQL expression strings. Spark parses one in a single JVM call, whereas
building the equivalent with the Column API would take hundreds.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_MEMBER_PREFIX_PATTERN = r"\A\s*+[\[{,]\s*+"
_KEY_PATTERN = rf"(?:{_STRING_PATTERN}\s*+:\s*+)?+"


def _build_container_pattern(max_depth: int, string: str = _STRING_PATTERN) -> str:
    nested_pattern = (
        f"|{_build_container_pattern(max_depth - 1, string)}" if max_depth > 1 else ""
    )
    return rf'[\[{{](?:[^"\[\]{{}}]++|{string}{nested_pattern})*+[\]}}]'


# A member nested up to this depth is a single token. A deeper one needs a token for each bracket
# beyond that depth. Concatenated, the tokens give the container's text minus its closing bracket.
_MAX_SHALLOW_DEPTH = 4
_SHALLOW_CONTAINER_PATTERN = _build_container_pattern(_MAX_SHALLOW_DEPTH)
_VALUE_PATTERN = rf'{_STRING_PATTERN}|{_SHALLOW_CONTAINER_PATTERN}|[\[{{]|[\]}}](?!\s*+\z)|[^\s,"\[\]{{}}]++'
_TOKEN_PATTERN = rf"(?:\A\s*+[\[{{]|\G(?!\A))[\s,]*+{_KEY_PATTERN}(?:{_VALUE_PATTERN})"
_OPENS_CONTAINER_SQL = "right(token, 1) IN ('[', '{')"
_DEPTH_AFTER_TOKEN_SQL = (
    rf"seen.depth + int({_OPENS_CONTAINER_SQL}) - int(token RLIKE r'\A\s*+[\]}}]')"
)

# Java's regex engine only consumes a run of characters in a tight loop when written in this form.
_UNESCAPED_RUN_PATTERN = r'(?>[^"\\]*)'
_UNROLLED_STRING_PATTERN = (
    rf'"{_UNESCAPED_RUN_PATTERN}(?:\\.{_UNESCAPED_RUN_PATTERN})*+"'
)
_COMPLETE_VALUE_PATTERN = rf'{_UNROLLED_STRING_PATTERN}|{_build_container_pattern(_MAX_SHALLOW_DEPTH, _UNROLLED_STRING_PATTERN)}|[^\s,"\[\]{{}}]++'
# Characters in a simple key can only appear in JSON literally or as Unicode escapes.
_SIMPLE_KEY_PATTERN = re.compile(r"[\w @$#:-]+")
# A control character, which never appears unescaped in well-formed JSON.
_SEPARATOR = r"\u001F"

_SCIENTIFIC_NOTATION_PATTERN = r"\A(-?)([0-9]++)\.?([0-9]*+)[eE]([+-]?0*[0-9]{1,7})\z"


def is_shallow(text: str) -> str:
    """Check whether an object or array is nested at most ``_MAX_SHALLOW_DEPTH`` levels deep."""
    return rf"{text} RLIKE r'\A{_SHALLOW_CONTAINER_PATTERN}'"


def members(text: str) -> str:
    """Return an object's members or an array's elements, in order. Scalars give an empty array.

    If no member is deeply nested, each token is a complete member and this runs in linear time.
    """
    member = f"substr({text}, seen.start, seen.next + length(token) - seen.start)"
    merged_tokens = f"""aggregate(
        tokens,
        named_struct('next', 1, 'depth', 0, 'start', 1, 'found', CAST(array() AS array<string>)),
        (seen, token) -> named_struct(
            'next', seen.next + length(token),
            'depth', {_DEPTH_AFTER_TOKEN_SQL},
            'start', if({_DEPTH_AFTER_TOKEN_SQL} = 0, seen.next + length(token), seen.start),
            'found', if({_DEPTH_AFTER_TOKEN_SQL} = 0, concat(seen.found, array({member})), seen.found))
    ).found"""
    return f"""transform(array(regexp_extract_all({text}, r'{_TOKEN_PATTERN}', 0)), tokens ->
        if(exists(tokens, token -> {_OPENS_CONTAINER_SQL}), {merged_tokens}, tokens))[0]"""


def get_member_key(member: str) -> str:
    """Return the unescaped key of an item from ``members``, or null for an array element."""
    plain_key = rf"""regexp_extract_all({member}, r'{_MEMBER_PREFIX_PATTERN}"([^"\\]*+)"\s*+:')"""
    escaped_key = rf"regexp_extract({member}, r'{_MEMBER_PREFIX_PATTERN}({_STRING_PATTERN})\s*+:')"
    return f"coalesce(get({plain_key}, 0), {_decode_string(escaped_key)})"


def get_member_value(member: str) -> str:
    """Return the raw JSON value of an item from ``members``."""
    return f"regexp_replace({member}, r'{_MEMBER_PREFIX_PATTERN}{_KEY_PATTERN}', '')"


def child(text: str, step: str) -> str:
    """Return the value for an object key or zero-based array index. The last duplicate key wins."""
    index = rf"try_cast(regexp_extract({step}, r'\A[0-9]+\z', 0) AS int)"
    matches_step = (
        f"coalesce({get_member_key('token')} = {step}, seen.members = {index})"
    )
    return f"""aggregate(
        regexp_extract_all({text}, r'{_TOKEN_PATTERN}', 0),
        named_struct('next', 1, 'depth', 0, 'members', 0, 'span', CAST(NULL AS array<int>)),
        (seen, token) -> named_struct(
            'next', seen.next + length(token),
            'depth', {_DEPTH_AFTER_TOKEN_SQL},
            'members', seen.members + int(seen.depth = 0),
            'span', CASE
                WHEN seen.depth = 0 AND {matches_step} THEN array(seen.next, length(token))
                WHEN seen.depth > 0 AND seen.span[0] + seen.span[1] = seen.next
                THEN array(seen.span[0], seen.span[1] + length(token))
                ELSE seen.span END),
        seen -> {get_member_value(f"substr({text}, seen.span[0], seen.span[1])")})"""


def extract_value(text: str, path: str, result_expr: str = "value") -> str:
    """Evaluate ``result_expr`` on the JSON ``value`` at a dotted path, which is null if missing."""
    step_lambda = f"(value, step) -> {child('value', 'step')}"
    return f"aggregate(split({path}, '[.]'), {text}, {step_lambda}, value -> {result_expr})"


def extract_static_value(text: str, path: str) -> str:
    """Extract a value like ``extract_value``, but much faster, for a path known at plan time."""
    # Leave the tail of a long path unsplit and traverse it at runtime to bound the plan size.
    first_step, *remaining_steps = path.split(".", _MAX_SHALLOW_DEPTH)
    value = _known_child(text, first_step)
    for step in remaining_steps:
        value = (
            f"transform(array({value}), parent -> {_known_child('parent', step)})[0]"
        )
    return value


def extract_static_values(text: str, paths: Sequence[str]) -> str:
    """Return an array of ``extract_static_value`` results, matching top-level keys in one pass.

    A single regex rewrites the object as the requested values, each prefixed with a separator. Text
    that doesn't match, or that contains conflicting separators, falls back to per-path extraction.
    """
    fallback = f"array({', '.join(extract_static_value(text, path) for path in paths)})"
    first_steps = [path.partition(".")[0] for path in paths]
    keys = list(dict.fromkeys(filter(_is_simple_key, first_steps)))
    if sum(step in keys for step in first_steps) < 2:
        return fallback
    parts_by_key = {key: f"parts[{index}]" for index, key in enumerate(keys, 1)}

    def extract_from_parts(path: str) -> str:
        first_step, dot, subpath = path.partition(".")
        if first_step not in parts_by_key:
            return extract_static_value(text, path)
        value = f"if({parts_by_key[first_step]} = '', NULL, {parts_by_key[first_step]})"
        return extract_static_value(value, subpath) if dot else value

    replacement = "".join(f"{_SEPARATOR}${index}" for index in range(1, len(keys) + 1))
    split_expr = f"split(regexp_replace({text}, r'{_build_object_pattern(keys)}', '{replacement}'), '{_SEPARATOR}')"
    return f"""transform(array({split_expr}), parts -> if(
        size(parts) = {len(keys) + 1} AND parts[0] = '' AND NOT startswith({text}, '{_SEPARATOR}'),
        array({", ".join(map(extract_from_parts, paths))}),
        {fallback}))[0]"""


def _is_simple_key(step: str) -> bool:
    return not step.isdigit() and _SIMPLE_KEY_PATTERN.fullmatch(step) is not None


def _build_object_pattern(keys: Sequence[str]) -> str:
    """Build a regex that matches an object with shallow members and no escapes in its keys.

    Each of the given simple keys gets a capture group that holds the last value for that key.
    """
    capture_pattern = "|".join(
        rf'"\Q{key}\E"\s*+:\s*+({_COMPLETE_VALUE_PATTERN})' for key in keys
    )
    member_pattern = rf'{capture_pattern}|"{_UNESCAPED_RUN_PATTERN}"\s*+:\s*+(?:{_COMPLETE_VALUE_PATTERN})'
    return rf"\A\s*+\{{(?:\s*+(?:{member_pattern})\s*+(?:,|(?=\}})))*+\}}\s*+\z"


def _known_child(text: str, step: str) -> str:
    """Extract the child for a static path step, skipping text that can't contain the key.

    Most other text needs only one regex match. The rest falls back to a token-by-token scan.
    """
    fallback = extract_value(text, f"string(X'{step.encode().hex()}')")
    if not _is_simple_key(step):
        return fallback
    return rf"""CASE WHEN contains({text}, '{step}"') OR contains({text}, r'\u') THEN
        transform(array(get(regexp_extract_all({text}, r'{_build_object_pattern([step])}'), 0)), found ->
            CASE WHEN found IS NULL THEN {fallback} WHEN found != '' THEN found END)[0] END"""


def is_plain_string(value: str) -> str:
    """Check whether a value is a JSON string with no escapes or control characters."""
    return rf"""{value} RLIKE r'\A"[^"\\\x00-\x1F]*+"\z'"""


def get_json_type(value: str) -> str:
    """Return a value's JSON type, or ``absent`` if the value is missing."""
    return f"""CASE left({value}, 1)
        WHEN '"' THEN 'string' WHEN '{{' THEN 'object' WHEN '[' THEN 'array'
        WHEN 't' THEN 'boolean' WHEN 'f' THEN 'boolean' WHEN 'n' THEN 'null'
        ELSE if({value} IS NULL, 'absent', 'number') END"""


def as_text(value: str) -> str:
    """Decode a JSON string, map JSON null to SQL null, and return any other value minified."""
    return rf"""CASE
        WHEN left({value}, 1) = '"' THEN {_decode_string(value)}
        WHEN {value} != 'null' THEN regexp_replace({value}, r'({_STRING_PATTERN})|\s++', '$1') END"""


def expand_exponent(number: str) -> str:
    """Convert scientific notation to plain decimal, keeping all digits: ``1.50e1`` gives ``15.0``.

    Exponents of eight or more digits are left as is, since expanding them takes megabytes of zeros.
    """
    sign, integer_part, fraction, exponent = (
        f"regexp_extract({number}, r'{_SCIENTIFIC_NOTATION_PATTERN}', {group})"
        for group in (1, 2, 3, 4)
    )
    point_position = f"(length({integer_part}) + int({exponent}))"
    leading_zeros = f"1 - {point_position}"
    trailing_zeros = f"int({exponent}) - length({fraction})"
    digits = f"concat(repeat('0', {leading_zeros}), {integer_part}, {fraction}, repeat('0', {trailing_zeros}))"
    with_decimal_point = f"overlay({digits}, '.', greatest({point_position}, 1) + 1, 0)"
    expanded = rf"concat({sign}, regexp_replace({with_decimal_point}, r'\A0+(?=[0-9])|\.\z', ''))"
    return f"if({number} RLIKE r'{_SCIENTIFIC_NOTATION_PATTERN}', {expanded}, {number})"


def _decode_string(string: str) -> str:
    options = f"map('maxStringLen', '{2**31 - 1}')"
    return f"get(from_json(concat('[', {string}, ']'), 'array<string>', {options}), 0)"
