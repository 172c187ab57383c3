from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from tests.compare import assert_rows_equal, collect_by_key, collect_sorted_rows
from tests.llm import corpus
from watchfloor.llm import mcd, queries
from watchfloor.llm.quality import drop_low_quality, evaluate_quality

STAT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def brute_force_statistics(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\r\x0b\x0c")]
    trigrams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    counts = Counter(trigrams)
    repeats = len(
        {
            i + n
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for n in range(3)
        }
    )
    symbols = sum(char in "#*$%&|<>" for char in text)
    failed = len(words) < 50 or 2 * repeats > len(words)
    return (
        len(words),
        len("".join(words)),
        symbols,
        len(lines) - len(set(lines)),
        repeats,
        failed,
    )


def numpy_mcd(points, std_floors):
    """Compute the reweighted MCD estimate, using concentration steps that sort all points."""

    def estimate(subset, support_fraction):
        correction = support_fraction / mcd.chi_square_cdf(
            mcd.chi_square_quantile(support_fraction, 6), 8
        )
        centred = subset - subset.mean(axis=0)
        return subset.mean(axis=0), correction * centred.T @ centred / len(
            subset
        ) + np.diag(std_floors**2)

    candidates = []
    for candidate in (
        estimate(points, 1.0),
        (np.median(points, axis=0), np.diag(std_floors**2)),
    ):
        for _ in range(30):
            nearest = np.argsort(squared_distances(points, *candidate))[
                : -(-3 * len(points) // 4)
            ]
            candidate = estimate(points[nearest], 0.75)
        candidates.append(candidate)
    best = min(candidates, key=lambda candidate: np.linalg.det(candidate[1]))
    return estimate(points[squared_distances(points, *best) <= 14.449], 0.975)


def squared_distances(points, centre, covariance):
    return ((points - centre) @ np.linalg.inv(covariance) * (points - centre)).sum(
        axis=1
    )


def numpy_distances(docs):
    counts = docs[
        ["n_symbols", "n_capitals", "n_non_letters", "n_repeat_words", "n_dup_lines"]
    ]
    ratios = (
        counts.to_numpy() / docs[["word_chars"] * 3 + ["n_words", "n_lines"]].to_numpy()
    )
    points = np.column_stack(
        [np.log(docs.word_chars / docs.n_words), np.arcsin(ratios**0.5)]
    )
    std_floors = np.array([0.08, 0.04, 0.05, 0.06, 0.2, 0.3])
    distances = np.zeros(len(docs))
    corpus_fit = numpy_mcd(points, std_floors)
    for lang, lang_idx in docs.groupby("lang").indices.items():
        lang_fit = numpy_mcd(points[lang_idx], std_floors)
        for source in docs.source.iloc[lang_idx].unique():
            group_idx = np.flatnonzero((docs.lang == lang) & (docs.source == source))
            w_group, w_lang = (
                n / (n + 100) for n in (len(group_idx), len(lang_idx) - len(group_idx))
            )
            weights = w_group, (1 - w_group) * w_lang, (1 - w_group) * (1 - w_lang)
            mixture = list(
                zip(
                    weights,
                    (numpy_mcd(points[group_idx], std_floors), lang_fit, corpus_fit),
                )
            )
            centre = sum(weight * mean for weight, (mean, _) in mixture)
            second_moment = sum(
                weight * (cov + np.outer(mean, mean)) for weight, (mean, cov) in mixture
            )
            covariance = second_moment - np.outer(centre, centre)
            distances[group_idx] = (
                squared_distances(points[group_idx], centre, covariance) ** 0.5
            )
    return distances


def test_chi_square_quantiles_match_published_tables():
    assert mcd.chi_square_quantile(0.975, 6) == pytest.approx(14.449, abs=1e-3)
    assert mcd.chi_square_quantile(0.95, 1) == pytest.approx(3.841, abs=1e-3)


def test_mcd_is_robust_to_clustered_outliers(spark):
    rng = np.random.default_rng(0)
    covariance = np.array([[4, 1.5, 0], [1.5, 1, 0], [0, 0, 0.25]])
    rows = [("few", [1.0, 2.0, 3.0])] + [("constant", [1.0, 1.0, 1.0])] * 20
    for group, centre in (("near", 0), ("far", 50)):
        inliers = rng.multivariate_normal([centre] * 3, covariance, 3200)
        outliers = rng.normal([centre + 5, centre - 5, centre], 0.3, (800, 3))
        rows += [(group, point) for point in np.vstack([inliers, outliers]).tolist()]
    points = spark.createDataFrame(rows, "group string, point array<double>")
    fitted = collect_by_key(mcd.fit(points, [0.01] * 3), "group", "centre", "precision")

    assert set(fitted) == {"near", "far", "constant", "few"}
    assert fitted["constant"][1][::4] == pytest.approx([1e4] * 3)
    for group, centre in (("near", 0), ("far", 50)):
        assert fitted[group][0] == pytest.approx([centre] * 3, abs=0.12)
        estimate = np.linalg.inv(np.reshape(fitted[group][1], (3, 3)))
        assert estimate == pytest.approx(covariance, rel=0.15, abs=0.06)


def test_statistics_match_brute_force_on_edge_case_and_repetitive_rows(spark):
    rng = random.Random(0)
    fragments = ["a ", "b ", "a\n", "\n", " \n", "#<é ", "\r"]
    rows = [
        (n, "".join(rng.choices(fragments, k=n))) for n in range(60)
    ] + corpus.make_edge_case_rows()
    scored = evaluate_quality(
        corpus.with_conflicting_columns(corpus.documents(spark, rows))
    )
    expected = [(row[0], *brute_force_statistics(row[1] or "")) for row in rows]
    assert_rows_equal(
        scored.select("doc_id", *STAT_COLUMNS, "kept"),
        [(*row, not row[-1]) for row in expected],
    )


def test_outliers_are_detected_per_language_and_source(spark, without_broadcast):
    # Synthetic low-quality text: valid prose that is uppercased or padded with symbols.
    def uppercase_text(n):
        return corpus.generate_text(n, 150).upper()

    inliers = [(n, corpus.generate_text(n, 60 + n), "en", "web") for n in range(200)]
    inliers += [(300 + n, uppercase_text(n), "en", "telex") for n in range(25)]
    inliers += [(400, corpus.generate_text(400, 90), "en", None)]
    inliers += [
        (410 + n, corpus.generate_text(410 + n, 120), "ten", "web") for n in range(9)
    ]
    outliers = [(500 + n, uppercase_text(n), "en", "web") for n in range(20)]
    outliers += [
        (600, corpus.generate_text(600, 90).replace(" ", " | ")),
        (601, uppercase_text(1), "en", "tiny"),
    ]
    outliers += [
        (602, uppercase_text(602), "ten", "web"),
        (603, uppercase_text(603), "lone", "web"),
    ]
    docs = corpus.with_conflicting_columns(
        corpus.documents(spark, inliers + outliers + inliers[:1])
    )
    filtered = drop_low_quality(docs)
    assert filtered.dtypes == docs.dtypes
    assert_rows_equal(
        filtered.select("doc_id", "text", "lang", "source"), inliers + inliers[:1]
    )


def test_distances_and_kept_flags_match_numpy_reference(spark, sample_dir):
    scored = evaluate_quality(queries.read_table(spark, sample_dir, "documents"))
    scored = scored.where("NOT base_failed").toPandas()
    expected = numpy_distances(scored)
    assert np.allclose(scored.distance, expected, rtol=0.03, atol=0.03)
    assert (scored.kept == (expected**2 <= mcd.chi_square_quantile(1 - 1e-6, 6))).all()
    assert 0 < (~scored.kept).sum() < len(scored) / 5


def test_empty_input_produces_no_rows(spark):
    assert evaluate_quality(corpus.documents(spark, [])).count() == 0


def test_report_agrees_with_held_out_labels(spark, sample_dir):
    labels = queries.read_table(spark, sample_dir, "labels")
    scored = queries.quality_report(spark, sample_dir).join(labels, "doc_id")
    confusion_matrix = Counter(
        collect_sorted_rows(scored.where("NOT base_failed"), "quality", "kept")
    )
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.15 * confusion_matrix[0, False]
