from __future__ import annotations

import math
import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from tests.compare import assert_rows_equal, collect_sorted_rows
from tests.llm import corpus
from watchfloor.llm import queries
from watchfloor.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_classes,
)
from watchfloor.llm.weighted_minhash import WeightedMinHashSampler


def brute_force_classes(rows):
    """Yield ``(doc_id, class_id, class size)`` per document using all-pairs weighted Jaccard."""
    counts = {}
    for text in {row[1] or "" for row in rows}:
        words = re.findall(r"[^\x20\x09-\x0D]+", text.lower())
        counts[text] = Counter(
            tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))
        )
    doc_freqs = Counter(shingle for shingles in counts.values() for shingle in shingles)
    idf = {
        shingle: math.log(len(counts) / freq) / math.log1p(len(counts))
        for shingle, freq in doc_freqs.items()
    }
    weights = {
        text: {
            shingle: (1 + math.log(tf)) * (1 + idf[shingle])
            for shingle, tf in shingles.items()
        }
        for text, shingles in counts.items()
    }
    totals = {
        text: sum(shingle_weights.values()) for text, shingle_weights in weights.items()
    }
    labels = {text: i for i, text in enumerate(counts)}
    for a, b in combinations(counts, 2):
        intersection = sum(
            min(weights[a][x], weights[b][x])
            for x in weights[a].keys() & weights[b].keys()
        )
        if intersection >= 0.8 * (totals[a] + totals[b] - intersection):
            labels = {
                text: labels[a] if label == labels[b] else label
                for text, label in labels.items()
            }
    for doc_id, text, *_ in rows:
        member_ids = [
            row[0] for row in rows if labels[row[1] or ""] == labels[text or ""]
        ]
        yield doc_id, min((n for n in member_ids if n is not None), default=None), len(
            member_ids
        )


def apply_random_edits(words, seed, n_edits):
    rng, words = random.Random(seed), list(words)
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"edit{seed}x{i}"
    return " ".join(words)


def test_minhash_match_rate_approximates_weighted_jaccard():
    rng = np.random.default_rng(0)
    hashes = rng.integers(2**63, size=700).astype(np.uint64)
    weights = rng.uniform(1, 20, 700).astype(np.float32)
    sampler = WeightedMinHashSampler(bands=1000, rows=4, seed=3)
    for noise in (0.1, 0.5, 1.5):
        noisy_weights = weights * np.exp(rng.normal(0, noise, 700)).astype(np.float32)
        noisy_weights[650:] = 0
        similarity = (
            np.minimum(weights, noisy_weights).sum()
            / np.maximum(weights, noisy_weights).sum()
        )
        matches = sampler.samples(hashes, weights) == sampler.samples(
            hashes[649::-1], noisy_weights[649::-1]
        )
        assert matches.mean() == pytest.approx(similarity, abs=0.03)


def test_classes_match_brute_force_near_threshold_and_on_edge_cases(spark):
    rows = corpus.make_edge_case_rows(3000)
    rows += [
        (100 + n, apply_random_edits(corpus.words(n // 6, 200), n, n % 6))
        for n in range(36)
    ]
    rows += [(200 + n, corpus.generate_text("much copied", 80)) for n in range(40)]
    rows += [
        (300, corpus.generate_text("much copied", 80).upper()),
        (301, "ONE"),
        (302, "one two"),
    ]
    docs = corpus.with_conflicting_columns(corpus.documents(spark, rows))
    assert_rows_equal(near_duplicate_classes(docs), brute_force_classes(rows))


def test_finds_similar_pairs_not_involving_centre_of_large_bucket(
    spark, without_broadcast
):
    """Sliding windows form similarity chains, and single-row LSH bands put many in each bucket."""
    words = corpus.words("book", 600)
    starts = [*range(0, 100, 5), *range(140, 240, 5)]
    rows = [(start, " ".join(words[start : start + 100])) for start in starts]
    result_df = near_duplicate_classes(
        corpus.documents(spark, rows),
        SimilarityConfig(bands=6, rows=1),
        windows_per_task=1500,
    )
    expected = list(brute_force_classes(rows))
    assert {class_id for _, class_id, _ in expected} == {0, 140}
    assert_rows_equal(result_df, expected)


def test_keeps_one_document_per_class_when_most_rows_are_near_duplicates(spark):
    words = corpus.words("kept", 120)
    rows = [
        (5, apply_random_edits(words, 1, 1)),
        (3, apply_random_edits(words, 2, 1)),
        (None, " ".join(words)),
    ]
    rows += [(7, "other"), (7, "other"), (8, None), (9, ""), (None, "alone")]
    rows += [(n, apply_random_edits(words, n, 1)) for n in range(10, 300)] + rows[
        1:3
    ] * 50
    docs = corpus.with_conflicting_columns(corpus.documents(spark, rows))
    result_df = drop_near_duplicates(docs)
    assert result_df.dtypes == docs.dtypes
    assert collect_sorted_rows(result_df, "doc_id", "text") == [
        rows[1],
        (7, "other"),
        (8, None),
        (None, "alone"),
    ]


def test_duplicate_classes_query_matches_brute_force_on_sample(spark, sample_dir):
    rows = collect_sorted_rows(
        queries.read_table(spark, sample_dir, "documents"), "doc_id", "text"
    )
    expected = [(doc_id, class_id) for doc_id, class_id, _ in brute_force_classes(rows)]
    texts = dict(rows)
    assert any(texts[doc_id] != texts[class_id] for doc_id, class_id in expected)
    assert_rows_equal(queries.duplicate_classes(spark, sample_dir), expected)


def test_empty_input_returns_no_classes(spark):
    assert near_duplicate_classes(corpus.documents(spark, [])).count() == 0
