"""Trigram indexes and Boolean trigram queries for prefiltering regular expression searches.

Every match of ``gh[po]_`` contains (``ghp`` and ``hp_``) or (``gho`` and ``ho_``), so only
documents with those trigrams need to be searched (Cox, "Regular expression matching with a trigram
index", 2012). Trigrams are lower-cased ASCII, so one index also serves case-insensitive patterns.
"""

from __future__ import annotations

import operator
import re
from collections.abc import Collection, Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import reduce
from re import _parser as syntax

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchfloor.llm import columns

# A subpattern with more alternatives than this is treated as matching anything. This is safe
# because it only adds candidate documents to the search.
_MAX_EXACT_STRINGS = 12
_CHUNK_BYTES = 1024


@dataclass(frozen=True)
class TrigramQuery:
    """An AND or OR of trigrams and subqueries. An empty AND matches every text."""

    needs_all: bool
    terms: tuple[TrigramQuery | str, ...]

    def trigrams(self) -> set[str]:
        trigram_sets = (
            term.trigrams() if isinstance(term, TrigramQuery) else {term}
            for term in self.terms
        )
        return set().union(*trigram_sets)

    def holds(self, doc_trigrams: Column) -> Column:
        """Return whether an array of trigrams satisfies the query."""
        conditions = (
            (
                term.holds(doc_trigrams)
                if isinstance(term, TrigramQuery)
                else F.array_contains(doc_trigrams, term)
            )
            for term in self.terms
        )
        combine = operator.and_ if self.needs_all else operator.or_
        return reduce(combine, conditions, F.lit(self.needs_all))


MATCH_ALL = TrigramQuery(True, ())

# The result of analyzing a subpattern: the exact set of strings it can match, or else a query.
_MatchInfo = frozenset[str] | TrigramQuery


def _all_of(terms: Iterable[TrigramQuery | str]) -> TrigramQuery:
    return TrigramQuery(
        True, tuple(dict.fromkeys(term for term in terms if term != MATCH_ALL))
    )


def _any_of(terms: Iterable[TrigramQuery]) -> TrigramQuery:
    terms = tuple(dict.fromkeys(terms))
    return MATCH_ALL if MATCH_ALL in terms else TrigramQuery(False, terms)


def _to_query(known: _MatchInfo) -> TrigramQuery:
    if isinstance(known, TrigramQuery):
        return known
    return _any_of(
        _all_of(text[i : i + 3] for i in range(len(text) - 2)) for text in sorted(known)
    )


def _analyze_alternation(alternatives: list[_MatchInfo]) -> _MatchInfo:
    if all(isinstance(alternative, frozenset) for alternative in alternatives):
        exact_strings = frozenset().union(*alternatives)
        if len(exact_strings) <= _MAX_EXACT_STRINGS:
            return exact_strings
    return _any_of(map(_to_query, alternatives))


def _analyze_concatenation(parts: Iterable[_MatchInfo]) -> _MatchInfo:
    """Cross-multiply the exact strings of adjacent parts, up to ``_MAX_EXACT_STRINGS`` strings."""
    required, exact_strings = [], frozenset([""])
    for part in parts:
        if isinstance(part, TrigramQuery):
            required += [_to_query(exact_strings), part]
            exact_strings = frozenset([""])
            continue
        if len(exact_strings) * len(part) > _MAX_EXACT_STRINGS:
            required.append(_to_query(exact_strings))
            exact_strings = frozenset([""])
        exact_strings = frozenset(
            prefix + suffix for prefix in exact_strings for suffix in part
        )
    return _all_of([*required, _to_query(exact_strings)]) if required else exact_strings


def _analyze_items(items: Iterable[tuple]) -> Iterator[_MatchInfo]:
    """Yield match info for the items of a parsed pattern."""
    for opcode, value in items:
        if opcode is syntax.LITERAL and value < 128:
            yield frozenset([chr(value).lower()])
        elif opcode is syntax.RANGE and value[1] < 128:
            yield frozenset(chr(code).lower() for code in range(value[0], value[1] + 1))
        elif opcode is syntax.IN:
            yield _analyze_alternation(list(_analyze_items(value)))
        elif opcode is syntax.BRANCH:
            yield _analyze_alternation(
                [_analyze_concatenation(_analyze_items(branch)) for branch in value[1]]
            )
        elif opcode is syntax.SUBPATTERN:
            yield from _analyze_items(value[3])
        elif opcode in (syntax.MAX_REPEAT, syntax.MIN_REPEAT, syntax.POSSESSIVE_REPEAT):
            min_count = value[0]
            max_count = value[1]
            body = _analyze_concatenation(_analyze_items(value[2]))
            # Unroll at most three repetitions, since further ones add no new trigrams.
            unroll_count = min(min_count, 3)
            yield from [body] * unroll_count
            if max_count > unroll_count:
                yield (
                    _analyze_alternation([body, frozenset([""])])
                    if max_count == unroll_count + 1
                    else MATCH_ALL
                )
        elif opcode not in (syntax.AT, syntax.ASSERT, syntax.ASSERT_NOT):
            yield MATCH_ALL


def build_trigram_query(pattern: str) -> TrigramQuery:
    """Build a query that every matching text satisfies, or ``MATCH_ALL`` if no trigram is required.

    The pattern must have the same semantics in Python and Java, and must not match an empty string.
    """
    parsed = syntax.parse(pattern, re.ASCII)
    if parsed.getwidth()[0] == 0:
        raise ValueError(f"{pattern} can match an empty string")
    return _to_query(_analyze_concatenation(_analyze_items(parsed)))


def build_index(docs: DataFrame, only: Collection[str] | None = None) -> DataFrame:
    """Build an inverted index with one row per distinct ``trigram`` and document ``key``.

    For a single scan, pass the trigrams its queries use as ``only``. For repeated scans, store the
    full index sorted by trigram so that ``candidates`` reads just the postings it needs.
    """

    def split_into_chunks(text_bytes: Column) -> Column:
        starts = F.sequence(F.lit(1), F.length(text_bytes) + 1, F.lit(_CHUNK_BYTES))
        return F.transform(
            starts, lambda start: F.substring(text_bytes, start, _CHUNK_BYTES + 2)
        )

    # Unlike a string, binary can be read at any offset in constant time.
    text_bytes = F.lower(columns.text()).cast("binary")
    postings = (
        docs.select(F.explode(F.array(columns.row_key())).alias("key"), "text")
        .select(
            "key", F.explode(columns.let(text_bytes, split_into_chunks)).alias("chunk")
        )
        .filter(F.length("chunk") > 2)
        .withColumn("at", F.explode(F.sequence(F.lit(1), F.length("chunk") - 2)))
        .select(
            F.substring("chunk", F.col("at"), 3).cast("string").alias("trigram"), "key"
        )
    )
    trigram = F.col("trigram")
    should_index = (
        trigram.rlike(r"\A\p{ASCII}{3}\z")
        if only is None
        else trigram.isin(sorted(only))
    )
    return postings.filter(should_index).distinct()


def collect_trigrams(queries: Iterable[TrigramQuery]) -> list[str]:
    return sorted(_all_of(queries).trigrams())


def candidates(index: DataFrame, queries: Mapping[str, TrigramQuery]) -> DataFrame:
    """Return each ``key`` whose postings satisfy a query, with the query names in ``meets``."""
    postings = index.filter(F.col("trigram").isin(collect_trigrams(queries.values())))
    trigrams_by_key = postings.groupBy("key").agg(
        F.collect_set("trigram").alias("present")
    )
    query_matches = [
        F.when(query.holds(F.col("present")), name) for name, query in queries.items()
    ]
    matched_names = F.array_compact(F.array(*query_matches).cast("array<string>"))
    return trigrams_by_key.select("key", matched_names.alias("meets")).filter(
        F.size("meets") > 0
    )
