"""Document quality filtering with two fixed rules and peer-group outlier detection.

Each document gets a feature vector of text statistics, transformed so that good documents have
roughly uniform variance. Its peers are the documents with the same language and source. Their
centre and covariance are estimated robustly, and documents with too large a Mahalanobis distance
are rejected. The smaller the peer group, the more its estimate is shrunk towards the language and
corpus estimates. Everything runs as native Spark expressions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from watchfloor.llm import columns, mcd
from watchfloor.llm.columns import let
from watchfloor.sources import scratch

_SYMBOLS = "#*$%&|<>"
_REPEAT_NGRAM_SIZE = 3
_SOURCE, _LANGUAGE, _CORPUS = range(3)
_GROUP_LEVELS = _SOURCE, _LANGUAGE, _CORPUS

# Ratio features, as (numerator, denominator, floor). The floor is the deviation on the arcsine
# scale that is tolerated however similar the peers are, since a ratio may be exactly 0 for most of
# them. Repetition has a higher floor, because refrains and headings repeat in good prose.
_RATIO_FEATURES = (
    ("n_symbols", "word_chars", 0.04),
    ("n_capitals", "word_chars", 0.05),
    ("n_non_letters", "word_chars", 0.06),
    ("n_repeat_words", "n_words", 0.2),
    ("n_dup_lines", "n_lines", 0.3),
)
_WORD_LENGTH_FLOOR = 0.08
_FEATURE_FLOORS = (_WORD_LENGTH_FLOOR, *(floor for _, _, floor in _RATIO_FEATURES))


@dataclass(frozen=True)
class QualityRules:
    """Thresholds that a document must meet to be kept.

    ``outlier_chance`` is the fraction of normally distributed peers that would be rejected. Up to
    ``1 - support`` of the peers can be outliers without biasing the estimate.

    An estimate from n peers has the weight ``n / (n + prior_peers)``. The remaining weight is split
    in the same way between the language estimate, based on its documents from other sources, and
    the corpus estimate. This stops one or two outliers from defining their own baseline, while a
    larger source relies mostly on its own.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    outlier_chance: float = 1e-6
    prior_peers: int = 100
    support: float = 0.75


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a trigram that occurs more than once in the text."""
    last_start = F.size(words) - _REPEAT_NGRAM_SIZE

    def build_ngram(start: Column) -> Column:
        phrase = F.concat_ws(
            " ", *(words[start + offset] for offset in range(_REPEAT_NGRAM_SIZE))
        )
        return F.struct(phrase.alias("phrase"), start.alias("at"))

    def find_repeated_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, index: Column) -> Column:
            prev_phrase, next_phrase = (
                F.get(sorted_ngrams, index + offset)["phrase"] for offset in (-1, 1)
            )
            return (ngram["phrase"] == prev_phrase) | (ngram["phrase"] == next_phrase)

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["at"])

    def count_covered_words(starts: Column) -> Column:
        increments = F.transform(
            starts,
            lambda start, index: F.least(
                start - F.get(starts, index - 1), F.lit(_REPEAT_NGRAM_SIZE)
            ),
        )
        return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)

    ngrams = F.sort_array(F.transform(F.sequence(F.lit(0), last_start), build_ngram))
    return F.when(
        last_start > 0, let(let(ngrams, find_repeated_starts), count_covered_words)
    ).otherwise(0)


def text_statistics(text: Column) -> Column:
    """Return a generator expression that yields one row of the counts used by the quality rules.

    ``n_words`` counts words delimited by ASCII whitespace and ``word_chars`` their code points,
    which include ``n_symbols``, ``n_capitals`` and ``n_non_letters``. ``n_lines`` counts lines
    containing a word and ``n_dup_lines`` those that duplicate an earlier line. ``n_repeat_words``
    counts the words in trigrams that occur at least twice.
    """

    def compute_counts(parsed: Column) -> Column:
        words = parsed["words"]
        lines = parsed["lines"]
        non_lowercase = parsed["marks"]
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.length(
                F.regexp_replace(non_lowercase, f"[^{_SYMBOLS}]+", "")
            ),
            "n_capitals": F.length(F.regexp_replace(non_lowercase, r"\P{L}+", "")),
            "n_non_letters": F.length(F.regexp_replace(non_lowercase, r"\p{L}+", "")),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    parsed = F.struct(
        columns.matches(text, columns.WORD_PATTERN).alias("words"),
        F.filter(
            F.split(text, "\n"), lambda line: line.rlike(columns.WORD_PATTERN)
        ).alias("lines"),
        # Prose is mostly lowercase, so strip that first and count character classes in the rest.
        F.regexp_replace(text, r"[a-z\s\p{Ll}\p{Lm}\p{Lo}\p{M}]+", "").alias("marks"),
    )
    return F.inline(F.transform(F.array(parsed), compute_counts))


def _build_feature_vector() -> Column:
    """Build the features: log mean word length and variance-stabilised (arcsine) ratios."""
    log_word_length = F.ln(F.try_divide("word_chars", "n_words"))
    ratios = (
        F.asin(F.sqrt(F.try_divide(numerator, denominator)))
        for numerator, denominator, _ in _RATIO_FEATURES
    )
    return F.array(log_word_length, *ratios).alias("point")


def _build_group_key(level: int, prefix: str = "") -> Column:
    """Build the group key at one of the ``_GROUP_LEVELS``; ``prefix`` selects a struct's fields."""
    lang = F.when(F.lit(level <= _LANGUAGE), F.col(f"{prefix}lang")).alias("lang")
    source = F.when(F.lit(level == _SOURCE), F.col(f"{prefix}source")).alias("source")
    return F.struct(lang, source, F.lit(level).alias("level"))


def _explode_group_keys(prefix: str = "") -> Column:
    return F.explode(
        F.array(*(_build_group_key(level, prefix) for level in _GROUP_LEVELS))
    ).alias("group")


def _shrink_estimates(estimates: DataFrame, prior_peers: int) -> DataFrame:
    """Shrink each source's estimate towards the language and corpus estimates."""
    level = F.col("group.level")
    source_count = F.col("own_points")
    sources = (
        estimates.filter(level == _SOURCE)
        .select("group", "points")
        .toDF("own", "own_points")
    )
    hierarchy = sources.select("*", _explode_group_keys("own.")).join(
        estimates, "group"
    )
    language_count = F.max(F.when(level == _LANGUAGE, F.col("points"))).over(
        Window.partitionBy("own")
    )
    prior_weight = prior_peers / (source_count + prior_peers)
    corpus_weight = (
        prior_weight * prior_peers / (language_count - source_count + prior_peers)
    )
    weights = F.array(1 - prior_weight, prior_weight - corpus_weight, corpus_weight)
    weighted = hierarchy.withColumns({"group": F.col("own"), "weight": weights[level]})
    return mcd.compute_mixture(weighted, len(_FEATURE_FLOORS))


@scratch.spooled
def _evaluate_rules(docs: DataFrame, rules: QualityRules) -> DataFrame:
    n_words = F.col("n_words")
    group_cols = [F.col(name).cast("string") for name in ("lang", "source")]
    base_failed = (n_words < max(rules.min_words, 1)) | (
        100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    key = columns.row_key("lang", "source")
    stats = docs.select(key, *group_cols, text_statistics(columns.text()))
    flagged = scratch.spool(stats.withColumn("base_failed", base_failed))

    points = flagged.filter("NOT base_failed").select(
        _explode_group_keys(), _build_feature_vector()
    )
    estimates = _shrink_estimates(
        mcd.fit(points, _FEATURE_FLOORS, support=rules.support), rules.prior_peers
    )

    with_features = flagged.select(
        "*", _build_feature_vector(), _build_group_key(_SOURCE).alias("group")
    )
    distance = F.when(
        ~F.col("base_failed"), F.sqrt(F.abs(mcd.squared_distance(len(_FEATURE_FLOORS))))
    )
    cutoff = (
        mcd.chi_square_quantile(1 - rules.outlier_chance, len(_FEATURE_FLOORS)) ** 0.5
    )
    return (
        with_features.join(scratch.spool(estimates), "group", "left")
        .select(*flagged.columns, distance.alias("distance"))
        .withColumn("kept", ~F.col("base_failed") & (F.col("distance") <= cutoff))
    )


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Evaluate the quality rules for each document. Requires ``lang`` and ``source`` columns.

    Returns those two, ``doc_id``, the ``text_statistics`` counts, ``base_failed`` (too few words or
    too many repeated words), the ``distance`` from the peer group and ``kept``. A null or empty
    text fails the fixed rules. Documents that fail them are excluded from peer groups and have a
    null distance. A null language or source forms its own group, and duplicate rows each count as
    a peer.
    """
    return _evaluate_rules(docs, rules).select("key.doc_id", "*").drop("key")


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the documents that pass ``evaluate_quality``, unchanged."""
    passing_keys = _evaluate_rules(docs, rules).filter("kept").select("key")
    passing_docs = columns.join_findings(
        docs, columns.row_key("lang", "source"), passing_keys, "left_semi"
    )
    return passing_docs.select("row.*")
