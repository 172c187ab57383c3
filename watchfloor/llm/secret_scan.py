"""Detect and redact credentials, using a trigram index to prefilter the regular expressions.

A rule runs only on documents whose trigrams satisfy its query, so a hundred rules cost little more
than one. A rule with no required trigrams runs on every document. Only the text of candidate
documents is shuffled, and everything runs as native Spark expressions.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchfloor.llm import columns, trigrams
from watchfloor.llm.columns import let

_CHUNK_CHARS = 512
_SPANS_TYPE = "array<struct<start: int, rule: int, end: int, kind: string>>"


@dataclass(frozen=True)
class Rule:
    """A detection rule: matches of ``pattern`` whose capture ``group`` meets ``min_length``."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 0


GENERIC_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=12,
    ),
    Rule("access", r"AKIA[A-Z0-9]{14,}"),
    Rule("hex", r"[0-9a-f]{16,}"),
)

# The published formats of some widely used credentials.
FORMAT_RULES = (
    Rule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("stripe", r"[sr]k_live_[A-Za-z0-9]{20,}"),
    Rule("google", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("jwt", r"(?<![\w-])eyJ[\w-]+\.eyJ[\w-]+\.[\w-]+"),
    Rule("login", r"://[^\s:/@]+:[^\s/@]+@"),
    Rule(
        "pem",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----([A-Za-z0-9+/=\s]*-----END [A-Z ]*PRIVATE KEY-----)?",
    ),
)

RULES = GENERIC_RULES + FORMAT_RULES


def _empty_spans() -> Column:
    return F.array().cast(_SPANS_TYPE)


def _find_match_spans(text: Column, rule: Rule, rule_index: int) -> Column:
    """Return the spans a rule matches, with offsets from prefix sums of gap and match lengths."""

    def build_spans(matches: Column) -> Column:
        gaps = F.slice(F.split(text, rule.pattern), 1, F.size(matches))
        lengths = F.zip_with(
            gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
        )
        hits = F.arrays_zip(
            columns.prefix_sums(lengths),
            matches,
            columns.matches(text, rule.pattern, rule.group),
        ).cast("array<struct<end: int, match: string, group: string>>")
        return F.transform(
            F.filter(hits, lambda hit: F.length(hit["group"]) >= rule.min_length),
            lambda hit: F.struct(
                hit["end"] - F.length(hit["match"]),
                F.lit(rule_index),
                hit["end"],
                F.lit(rule.kind),
            ),
        ).cast(_SPANS_TYPE)

    return let(
        columns.matches(text, rule.pattern),
        lambda matches: F.when(F.size(matches) > 0, build_spans(matches)).otherwise(
            _empty_spans()
        ),
    )


def _scan_documents(
    docs: DataFrame, rules: Sequence[Rule], index: DataFrame | None
) -> DataFrame:
    """Return each document as a ``row`` struct, along with the ``spans`` of its secrets."""
    if len({rule.kind for rule in rules}) < len(rules):
        raise ValueError("Each rule needs a kind of its own")
    queries = {rule.kind: trigrams.build_trigram_query(rule.pattern) for rule in rules}
    queries = {
        kind: query for kind, query in queries.items() if query != trigrams.MATCH_ALL
    }
    if index is None:
        index = trigrams.build_index(
            docs, only=trigrams.collect_trigrams(queries.values())
        )
    candidates_df = trigrams.candidates(index, queries)

    def apply_rules(text: Column) -> Column:
        rule_spans = [_empty_spans()]
        for rule_index, rule in enumerate(rules):
            is_candidate = (
                F.array_contains("meets", rule.kind)
                if rule.kind in queries
                else F.lit(True)
            )
            rule_spans.append(
                F.when(
                    is_candidate, _find_match_spans(text, rule, rule_index)
                ).otherwise(_empty_spans())
            )
        return F.sort_array(F.concat(*rule_spans))

    spans = F.transform(F.array(F.coalesce("row.text", F.lit(""))), apply_rules)
    joined_df = columns.join_sparse_findings(docs, columns.row_key(), candidates_df)
    return joined_df.select("row", F.explode(spans).alias("spans"))


def find_secrets(
    docs: DataFrame, rules: Sequence[Rule] = RULES, index: DataFrame | None = None
) -> DataFrame:
    """Return one row per document with its ``doc_id`` and the ``spans`` of detected secrets.

    Each span has the ``start`` and exclusive ``end`` of the full match in code points, the ``kind``
    and the index of the ``rule``. Spans are sorted by start and then by rule. Spans from one rule
    are leftmost and non-overlapping; spans from different rules may overlap. Null or empty text has
    no spans, and each row is scanned on its own text regardless of its id. ``index`` may be a
    precomputed result of ``trigrams.build_index`` for the same documents.
    """
    return _scan_documents(docs.select("doc_id", "text"), rules, index).select(
        "row.doc_id", "spans"
    )


def _redact_spans(text: Column, spans: Column, placeholder: str) -> Column:
    def build_redacted_text(chunks: Column) -> Column:
        def extract_gap(start: Column, end: Column) -> Column:
            # Slice nearby chunks, as a substring of the full text would rescan it for every gap.
            first_chunk, num_chunks = (
                (num_chars / _CHUNK_CHARS).cast("int")
                for num_chars in (start, end - start)
            )
            chunk_text = F.array_join(
                F.slice(chunks, first_chunk + 1, num_chunks + 2), ""
            )
            return F.when(
                start <= end,
                F.substring(chunk_text, start % _CHUNK_CHARS + 1, end - start),
            )

        # With starts and ends sorted independently, a start at or after the previous end marks a gap.
        ends = F.concat(F.array(F.lit(0)), F.sort_array(spans["end"]))
        starts = F.concat(spans["start"], F.array(F.length(text)))
        return F.array_join(F.zip_with(ends, starts, extract_gap), placeholder)

    return let(
        columns.matches(text, f"(?s).{{1,{_CHUNK_CHARS}}}+"), build_redacted_text
    )


def redact_secrets(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    index: DataFrame | None = None,
    placeholder: str = "[REDACTED]",
) -> DataFrame:
    """Return all documents with each span from ``find_secrets`` replaced by ``placeholder``.

    Overlapping spans share one placeholder. Text of any length is redacted in full, null text stays
    null, and duplicate rows are preserved.
    """
    spans = F.col("spans")
    redacted = F.when(
        F.size(spans) > 0, _redact_spans(F.col("row.text"), spans, placeholder)
    )
    return columns.replace_text(_scan_documents(docs, rules, index), redacted)
