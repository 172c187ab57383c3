from __future__ import annotations

from itertools import count

import numpy as np
import pyarrow as pa
import pytest

from tests.compare import assert_rows_equal, collect_sorted_rows
from tests.llm import corpus
from watchfloor.llm import fingerprints, queries
from watchfloor.llm.fingerprints import (
    FingerprintScheme,
    fingerprint_documents,
    compute_fingerprints,
    estimate_jaccard,
)


def jaccard(left_text, right_text):
    left_shingles, right_shingles = (
        {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))}
        for words in (left_text.split(), right_text.split())
    )
    return len(left_shingles & right_shingles) / len(left_shingles | right_shingles)


def test_densification_fills_empty_bin_from_first_non_empty_probe():
    scheme = FingerprintScheme(bins=32, bits=2)
    minima, filled = scheme.minima(
        pa.array([corpus.generate_text(n, n) for n in (0, 5, 9, 30, 500)])
    )
    assert filled.sum(axis=1)[[0, 1, -1]].tolist() == [1, 1, 32]
    dense = scheme.densified(minima, filled)
    for row, bin_index in np.ndindex(minima.shape):
        probes = (scheme.probes(attempt)[bin_index] for attempt in count())
        source_bin = (
            bin_index
            if filled[row, bin_index]
            else next(probe for probe in probes if filled[row, probe])
        )
        assert dense[row, bin_index] == minima[row, source_bin]


@pytest.mark.parametrize(
    "scheme", [FingerprintScheme(), FingerprintScheme(bins=64, seed=9)]
)
def test_lookup_table_matches_probing_for_short_texts(monkeypatch, scheme):
    texts = pa.array([None, *(corpus.generate_text(n, n) for n in range(0, 120, 3))])
    lookup_fingerprints = scheme.of_texts(texts)
    monkeypatch.setattr(fingerprints, "_MOST_TABLED_BINS", 0)
    assert scheme.of_texts(texts) == lookup_fingerprints


@pytest.mark.parametrize(
    "scheme",
    [
        FingerprintScheme(),
        FingerprintScheme(bins=1024, bits=1),
        FingerprintScheme(bits=16, seed=7),
    ],
)
def test_jaccard_estimate_is_unbiased(spark, scheme):
    pairs = []
    for seed in range(300):
        size = (12, 60, 900)[seed % 3]
        words = corpus.words(seed, size)
        n_shared = size * (seed % 5 + 6) // 10
        pairs.append(
            (
                " ".join(words),
                " ".join(words[:n_shared] + corpus.words(~seed, size - n_shared)),
            )
        )
    df = spark.createDataFrame(pairs, "one string, other string").coalesce(1)
    df = df.withColumn("made", compute_fingerprints("one", "other", scheme=scheme))
    actual = df.select(
        "one", "other", estimate_jaccard(df.made[0], df.made[1], scheme)
    ).collect()
    errors = np.array(
        [estimate - jaccard(left, right) for left, right, estimate in actual]
    )
    assert abs(errors.mean()) < 0.006 and errors.std() < 0.04

    # Shingles can collide in a bin, so check each estimate against the match rate of non-empty bins.
    (left, left_filled), (right, right_filled) = (
        scheme.minima(pa.array(texts)) for texts in zip(*pairs)
    )
    match_rate = (left_filled & (left == right)).sum(axis=1) / (
        left_filled | right_filled
    ).sum(axis=1)
    no_collision_prob = 1 - 2.0**-scheme.bits
    mismatch_prob = (1 - match_rate) * no_collision_prob
    standard_error = (
        np.sqrt(mismatch_prob * (1 - mismatch_prob) / scheme.bins) / no_collision_prob
    )
    assert (
        np.abs([row[2] for row in actual] - match_rate) <= 4.5 * standard_error
    ).all()


def test_unrelated_single_shingle_texts_do_not_collide():
    signatures = np.array(
        FingerprintScheme()
        .of_texts(pa.array([f"word{n}" for n in range(200)]))
        .to_pylist()
    )
    assert (signatures[1:] != signatures[:-1]).all()


def test_fingerprint_depends_only_on_full_text(spark):
    rows = corpus.make_edge_case_rows() + [(1, "ONE\n")]
    result_df = fingerprint_documents(
        corpus.with_conflicting_columns(corpus.documents(spark, rows))
    )

    def fingerprint(text):
        return FingerprintScheme().of_texts(pa.array([text], pa.string()))[0].as_py()

    assert_rows_equal(result_df, [(row[0], fingerprint(row[1])) for row in rows])
    assert (
        fingerprint(None)
        == fingerprint("")
        == fingerprint(" \t")
        != fingerprint("one")
        == fingerprint("ONE\n")
    )
    prefix = corpus.generate_text("long", 30_000)
    assert fingerprint(prefix) != fingerprint(
        f"{prefix} {corpus.generate_text('end', 3000)}"
    )


def test_fingerprint_report_compares_text_with_edited_and_next_text(spark):
    text = corpus.generate_text(1, 300)
    other_text = corpus.generate_text(2, 300)
    rows = [(1, text, text, other_text), (2, None, text, "")]
    schema = "doc_id long, text string, edited_text string, next_text string"
    first, second = queries.fingerprint_report(
        spark.createDataFrame(rows, schema)
    ).collect()
    assert first.fingerprint == first.edited_fingerprint == second.edited_fingerprint
    assert len(bytes.fromhex(first.fingerprint)) == 128 and second.n_chars == 0
    assert first.near_edited == second.near_next == 1
    assert 0 <= first.near_next < 0.1 and 0 <= second.near_edited < 0.1


def test_handles_empty_input_and_null_fingerprint(spark):
    assert fingerprint_documents(corpus.documents(spark, [])).count() == 0
    df = spark.sql("SELECT array(1L) AS one, CAST(NULL AS array<long>) AS other")
    assert collect_sorted_rows(df.select(estimate_jaccard("one", "other"))) == [(None,)]
