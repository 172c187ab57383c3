"""License detection using an exact set-similarity join between text blocks and notice templates.

A block matches a template if it contains enough of the template's distinct words, in any order, so
rewrapped or lightly edited notices are also detected. Candidates are pruned as in PPJoin (Xiao et
al., 2008), with words sorted by ascending document frequency. A pair that requires an overlap of
n words must

* have at least n template words in the block (length filter),
* share a word that precedes the last n - 1 on both sides (prefix filter), and
* have n - 1 more words on both sides after the first shared one (positional filter).

Notices of different licenses share most of their words, so a match is labeled only if the block
also contains the license's name. Only the templates are broadcast, and no text is shuffled.
Only native Spark expressions are used.
"""

from __future__ import annotations

import json
import math
import re
import string
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchfloor.llm import columns
from watchfloor.llm.notices import NOTICES, LicenseNotice
from watchfloor.sources import scratch

# Matches a word after ASCII lowercasing: digits, lowercase letters and any non-ASCII characters.
_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Maps license names to labels.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

_INDEX_SCHEMA = (
    "array<struct<word: string, place: int, template: string, label: string,"
    " wanted: array<string>, needed: int>>"
)


def _split_words(text: str) -> list[str]:
    return re.findall(_WORD_PATTERN, text.encode().lower().decode())


def _extract_words() -> Column:
    text = columns.text()
    # ``lower`` is much faster than ``translate`` and gives the same result for ASCII text.
    lowercased = F.when(
        F.length(text) == F.octet_length(text), F.lower(text)
    ).otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase))
    return columns.matches(lowercased, _WORD_PATTERN)


def _json_literal(value: object, schema: str) -> Column:
    return F.from_json(F.lit(json.dumps(value)), schema)


def _build_vocabulary(templates: Mapping[str, str]) -> list[str]:
    return sorted({word for template in templates for word in _split_words(template)})


def _intersect_vocabulary(words: Column, vocabulary: Sequence[str]) -> Column:
    """Return the vocabulary words that occur in ``words``, in vocabulary order."""
    return F.array_intersect(_json_literal(vocabulary, "array<string>"), words)


def _sort_by_document_frequency(
    vocab_hits: DataFrame, vocabulary: Sequence[str]
) -> list[str]:
    """Sort the vocabulary by ascending document frequency in ``held``, collecting one row per word."""
    doc_frequency = dict(
        vocab_hits.select(F.explode("held").alias("word"))
        .groupBy("word")
        .count()
        .collect()
    )
    return sorted(vocabulary, key=lambda word: (doc_frequency.get(word, 0), word))


def _split_into_blocks(docs: DataFrame, order: Sequence[str], stride: int) -> DataFrame:
    """Split documents into blocks of ``2 * stride`` words with 50% overlap.

    Each block keeps only its distinct template words, sorted according to ``order``.
    """

    def build_blocks(words: Column) -> Column:
        max_start = F.greatest(F.size(words) - stride - 1, F.lit(0))
        starts = F.sequence(F.lit(0), max_start, F.lit(stride))
        return F.transform(
            starts,
            lambda start: _intersect_vocabulary(
                F.slice(words, start + 1, 2 * stride), order
            ),
        )

    keyed = docs.select(F.explode(F.array(columns.row_key())).alias("key"), "text")
    blocks = keyed.select(
        "key",
        F.posexplode(columns.let(_extract_words(), build_blocks)).alias(
            "block", "held"
        ),
    )
    return blocks.select(
        "key", (F.col("block") * stride).cast("long").alias("first_word"), "held"
    )


def _get_stride(templates: Mapping[str, str]) -> int:
    return max(len(_split_words(template)) for template in templates)


def _matches(
    docs: DataFrame,
    vocab_hits: DataFrame,
    templates: Mapping[str, str],
    threshold: float,
) -> DataFrame:
    words_by_template = {template: _split_words(template) for template in templates}
    if not (
        0 < threshold <= 1 and words_by_template and all(words_by_template.values())
    ):
        raise ValueError(
            "The threshold must be above 0 and at most 1, and templates have words"
        )
    order = _sort_by_document_frequency(vocab_hits, _build_vocabulary(templates))

    index_entries, min_overlaps = [], []
    for template, label in templates.items():
        template_words = [word for word in order if word in words_by_template[template]]
        min_overlap = max(1, math.ceil(round(threshold * len(template_words), 9)))
        min_overlaps.append(min_overlap)
        for position, word in enumerate(
            template_words[: len(template_words) - min_overlap + 1]
        ):
            template_fields = {
                "template": template,
                "label": label,
                "wanted": template_words,
                "needed": min_overlap,
            }
            index_entries.append({"word": word, "place": position, **template_fields})
    single_row = docs.sparkSession.range(1, numPartitions=1)
    prefix_index = single_row.select(
        F.inline(_json_literal(index_entries, _INDEX_SCHEMA))
    )

    vocab_hits = F.size("held")
    template_words = F.size("wanted")
    min_overlap = F.col("needed")
    prefix = F.slice("held", 1, vocab_hits - min(min_overlaps) + 1)
    shared_words = F.array_intersect("held", "wanted")
    return (
        _split_into_blocks(docs, order, _get_stride(templates))
        .filter(vocab_hits >= min(min_overlaps))
        .select("*", F.posexplode(prefix).alias("at", "word"))
        .join(F.broadcast(prefix_index), "word")
        .filter(vocab_hits >= min_overlap)
        .filter(
            F.least(vocab_hits - F.col("at"), template_words - F.col("place"))
            >= min_overlap
        )
        # Verify each pair only at its first shared word to deduplicate without a shuffle.
        .filter(
            (shared_words[0] == F.col("word")) & (F.size(shared_words) >= min_overlap)
        )
        .select(
            "key",
            "first_word",
            "label",
            "template",
            (F.size(shared_words) / template_words).alias("score"),
        )
    )


def match_templates(
    docs: DataFrame, templates: Mapping[str, str], threshold: float = 0.85
) -> DataFrame:
    """Find block-template pairs where the block has at least ``threshold`` of the template's words.

    ``templates`` maps template texts to labels. Blocks are twice the length of the longest template
    and overlap by half, so every notice is fully contained in at least one block.

    Returns ``doc_id``, the block's zero-based ``first_word``, the ``label``, the
    ``template`` and the fraction of its distinct words that matched as ``score``.
    """
    vocab_hits = docs.select(
        _intersect_vocabulary(_extract_words(), _build_vocabulary(templates)).alias(
            "held"
        )
    )
    return (
        _matches(docs, vocab_hits, templates, threshold)
        .select("key.doc_id", "*")
        .drop("key")
    )


def _find_mentions(words: Column, phrases: Mapping[str, str]) -> Column:
    """Return each position (``word``) where a phrase starts, with the longest match's ``label``."""
    tokenized = [
        {"words": _split_words(phrase), "label": label}
        for phrase, label in phrases.items()
    ]
    longest_first = _json_literal(
        sorted(tokenized, key=lambda phrase: -len(phrase["words"])),
        "array<struct<words: array<string>, label: string>>",
    )

    def match_at(position: Column) -> Column:
        matches = F.filter(
            longest_first,
            lambda phrase: F.slice(words, position + 1, F.size(phrase["words"]))
            == phrase["words"],
        )
        return F.struct(
            position.cast("long").alias("word"),
            F.get(matches, 0)["label"].alias("label"),
        )

    first_words = sorted({phrase["words"][0] for phrase in tokenized})
    candidates = F.transform(
        words, lambda word, i: F.when(word.isin(first_words), match_at(i))
    )
    return F.filter(candidates, lambda candidate: candidate["label"].isNotNull())


def scan_licenses(
    docs: DataFrame,
    notices: Sequence[LicenseNotice] = NOTICES,
    threshold: float = 0.85,
    phrases: Mapping[str, str] = PHRASES,
) -> DataFrame:
    """Detect license mentions and notices, returning one row per document.

    A notice is detected if ``match_templates`` matches it to a block in which a name of the same
    license starts. A name is ignored where it is only the prefix of a longer matching name.

    Returns ``doc_id``, ``n_words``, the ``mentions`` of ``phrases`` (start position ``word`` and
    ``label``), the sorted ``labels`` of all mentions and notices, and the highest notice ``score``
    (0 if there is none). A null or empty text has no words. Each row is evaluated on its own text,
    even if its id is duplicated or null.
    """
    templates = {notice.text: notice.label for notice in notices}

    def extract_features(words: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            _find_mentions(words, phrases).alias("mentions"),
            _find_mentions(
                words, {notice.name: notice.label for notice in notices}
            ).alias("names"),
            _intersect_vocabulary(words, _build_vocabulary(templates)).alias("held"),
        )

    def has_license_name(match: Column) -> Column:
        block_bounds = (
            match["first_word"],
            match["first_word"] + 2 * _get_stride(templates) - 1,
        )
        return F.exists(
            "names",
            lambda mention: (mention.label == match.label)
            & mention.word.between(*block_bounds),
        )

    features = scratch.spool(
        docs.select(
            columns.row_key(),
            F.inline(F.transform(F.array(_extract_words()), extract_features)),
        )
    )
    matches_agg = F.collect_set(F.struct("first_word", "label", "score")).alias(
        "matches"
    )
    matches = (
        _matches(docs, features, templates, threshold).groupBy("key").agg(matches_agg)
    )
    labels = F.array_union("mentions.label", F.coalesce("carried.label", F.array()))
    return (
        features.join(matches, "key", "left")
        .withColumn("carried", F.filter("matches", has_license_name))
        .select(
            "key.doc_id",
            "n_words",
            "mentions",
            F.sort_array(labels).alias("labels"),
            F.coalesce(F.array_max("carried.score"), F.lit(0.0)).alias("score"),
        )
    )
