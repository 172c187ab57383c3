from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pytest

from tests.compare import assert_rows_equal, collect_by_key, collect_sorted_rows
from tests.llm import corpus
from watchfloor.llm import census, queries
from watchfloor.llm.repeats import find_repeats, remove_repeats


def split(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def get_doc_ids_by_window(rows, length):
    doc_ids_by_window = defaultdict(set)
    for doc_id, words in rows:
        for start in range(len(words) - length + 1 if doc_id is not None else 0):
            doc_ids_by_window[tuple(words[start : start + length])].add(doc_id)
    return doc_ids_by_window


def brute_force_repeats(rows, window):
    """Yield each document's id, its words, and the words left after removing repeats."""
    rows = [(row[0], split(row[1])) for row in rows]
    doc_ids_by_window = get_doc_ids_by_window(rows, window)
    for doc_id, words in rows:
        removed_positions = set()
        for start in range(len(words) - window + 1 if doc_id is not None else 0):
            if min(doc_ids_by_window[tuple(words[start : start + window])]) < doc_id:
                removed_positions.update(range(start, start + window))
        yield doc_id, words, [
            word for i, word in enumerate(words) if i not in removed_positions
        ]


def assert_matches_brute_force(result, rows, window):
    expected = [
        (doc_id, len(words), len(words) - len(retained), retained)
        for doc_id, words, retained in brute_force_repeats(rows, window)
    ]
    actual = [
        (row.doc_id, row.n_words, row.n_removed, split(row.text))
        for row in result.collect()
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


@pytest.mark.parametrize("window", [3, 13])
def test_random_repeats_across_many_blocks_match_brute_force(spark, window):
    rng = random.Random(window)
    alphabet = "ab" if window > 3 else "abcdefghijkl"
    rows = [
        (n, " ".join(rng.choices(alphabet, k=rng.randint(0, 40)))) for n in range(200)
    ]
    result = find_repeats(corpus.documents(spark, rows), window, windows_per_task=100)
    assert_matches_brute_force(result, rows, window)


def test_edge_case_rows_and_frequent_passage_match_brute_force(spark):
    passage = corpus.generate_text("passage", 30)
    rows = corpus.make_edge_case_rows() + [(None, passage), (9008, passage)]
    for n in range(90):
        shared = passage if n % 3 == 0 else ""
        rows.append(
            (
                n,
                f"{corpus.generate_text(n, n % 20)}\n{shared}\t{corpus.generate_text(-n - 1, n % 7)}",
            )
        )
    docs = corpus.with_conflicting_columns(corpus.documents(spark, rows))
    assert_matches_brute_force(find_repeats(docs, windows_per_task=5000), rows, 13)


def test_duplicate_rows_and_hot_id_match_brute_force(spark):
    passage = corpus.generate_text("passage", 20)
    rows = [(1, corpus.generate_text("repeated", 30))] * 40 + [
        (3, passage),
        (4, f"{passage} more"),
    ]
    rows += [(2, f"{corpus.generate_text(n, 20)} {passage}") for n in range(40)]
    result = find_repeats(corpus.documents(spark, rows), windows_per_task=200)
    assert_matches_brute_force(result, rows, 13)
    assert set(collect_sorted_rows(result, "doc_id", "longest_repeat")) == {
        (1, 0),
        (2, 13),
        (3, 13),
        (4, 13),
    }


def test_deduplicates_rows_only_for_hot_ids(spark):
    rare_rows = [(1, "a"), (1, "a"), (2, "b"), (None, "c")]
    hot_rows = [(2, "d"), (None, None)]
    assert_rows_equal(
        census.deduplicate_hot_ids(corpus.documents(spark, rare_rows + 50 * hot_rows)),
        rare_rows + hot_rows,
    )


def test_window_doubles_until_no_repeats_remain(spark):
    lengths = {1: 12, 2: 13, 3: 25, 4: 26, 5: 110}
    rows = [
        (10 * copy + n, f"w{copy} {' '.join(corpus.words(n, length))} z{copy}")
        for n, length in lengths.items()
        for copy in (0, 1)
    ]
    rows_by_id = {
        row.doc_id: row for row in find_repeats(corpus.documents(spark, rows)).collect()
    }
    assert [rows_by_id[n].longest_repeat for n in lengths] == [0, 13, 13, 26, 104]
    assert [rows_by_id[10 + n].longest_repeat for n in lengths] == [0, 13, 13, 26, 104]
    assert rows_by_id[5].spans == [] and [
        tuple(span) for span in rows_by_id[15].spans
    ] == [(1, 111)]


def test_removal_preserves_whitespace_and_schema_and_drops_emptied_documents(spark):
    rows = [
        (1, "a b c d"),
        (2, "x\ny a b c\n\nz"),
        (3, " b c d "),
        (4, None),
        (5, "b c d\tw"),
    ]
    docs = corpus.with_conflicting_columns(corpus.documents(spark, rows + rows[1:2]))
    result = remove_repeats(docs, 3)
    assert result.dtypes == docs.dtypes
    assert collect_sorted_rows(result, "doc_id", "text", "n_chars", "spans") == [
        (1, "a b c d", 7, "spans"),
        (2, "x\ny\n\nz", 6, "spans"),
        (2, "x\ny\n\nz", 6, "spans"),
        (4, None, None, "spans"),
        (5, "w", 1, "spans"),
    ]


def test_checksums_resolve_window_hash_collisions():
    hashes, checksums = np.array([[7, 7, 7, 3], [1, 2, 1, 1]], np.uint64)
    _, window_indices, counts = census._count_within_block(
        census.WindowOccurrences(np.arange(4), hashes, checksums)
    )
    assert counts.documents[window_indices].tolist() == [2, 1, 2, 1]
    assert counts.first[window_indices].tolist() == [0, 1, 0, 3]


def test_empty_input_produces_no_repeats(spark):
    assert (
        collect_by_key(find_repeats(corpus.documents(spark, [])), "doc_id", "n_words")
        == {}
    )


def test_report_matches_brute_force(spark, corpus_dir):
    rows = queries.read_table(spark, corpus_dir, "documents").collect()
    expected = [
        (
            n,
            len(words),
            len(words) - len(retained),
            hashlib.sha256(" ".join(retained).encode()).hexdigest(),
        )
        for n, words, retained in brute_force_repeats(rows, 13)
    ]
    assert_rows_equal(
        queries.repeat_report(spark, corpus_dir).drop("longest_repeat"), expected
    )
