from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.compare import assert_rows_equal, collect_sorted_rows
from tests.llm import corpus
from watchfloor.llm import queries, sparse, tokens
from watchfloor.llm.alignment import Aligner

# Synthetic inputs: special-token literals, the SentencePiece whitespace marker, and text that
# neither tokenizer splits evenly.
EDGE_CASE_TEXTS = [
    "a <|endoftext|> <s></s> <unk> <0x41>",
    "a ▁ mark",
    "  two\n\n\n  lines  ",
    "-" * 999,
]


class BruteForceAligner:
    """Reference aligner that tokenizes whole texts with both libraries and groups tokens in loops."""

    def __init__(self, bpe_path, sentencepiece_path):
        self.a = Tokenizer.from_file(bpe_path)
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_file=sentencepiece_path)

    def ends(self, text):
        """Return the ``(token ID, end byte offset)`` pairs for each tokenizer."""
        if not text or "▁" in text:
            return [], []
        a_encoding = self.a.encode(" " + text, add_special_tokens=False)
        b_ids = self.b.encode(text)
        b_lengths = [
            (
                1
                if self.b.is_byte(b_id)
                else len(self.b.id_to_piece(b_id).replace("▁", " ").encode())
            )
            for b_id in b_ids
        ]
        a_ends = accumulate(map(len, a_encoding.tokens))
        return list(zip(a_encoding.ids, a_ends)), list(
            zip(b_ids, accumulate(b_lengths))
        )

    def groups(self, text):
        encodings = self.ends(text)
        boundaries = sorted(
            {end for _, end in encodings[0]} & {end for _, end in encodings[1]}
        )
        groups = [([], []) for _ in boundaries]
        for side, encoding in enumerate(encodings):
            group_index = 0
            for token, end in encoding:
                groups[group_index][side].append(token)
                group_index += end == boundaries[group_index]
        return groups

    def report(self, rows):
        groups_per_doc = [self.groups(row[1]) for row in rows]
        links_per_doc = [Counter() for _ in rows]
        for links, groups in zip(links_per_doc, groups_per_doc):
            for a_ids, b_ids in groups:
                for a, a_count in Counter(a_ids).items():
                    links.update(
                        {(a, b): a_count * n for b, n in Counter(b_ids).items()}
                    )
        counts = Counter(pair for links in links_per_doc for pair in links)
        max_counts = defaultdict(int)
        for (a, _), doc_count in counts.items():
            max_counts[a] = max(max_counts[a], doc_count)
        for row, groups, links in zip(rows, groups_per_doc, links_per_doc):
            serialized = ";".join(
                "|".join(",".join(map(str, ids)) for ids in group) for group in groups
            )
            yield (
                row[0],
                *(sum(len(group[side]) for group in groups) for side in (0, 1)),
                len(groups),
                links.total(),
                sum(
                    n
                    for pair, n in links.items()
                    if counts[pair] == max_counts[pair[0]]
                ),
                sum(n * counts[pair] for pair, n in links.items()),
                hashlib.sha256(serialized.encode()).hexdigest() if groups else "",
            )


@pytest.fixture(scope="module")
def paths(tokenizer_dir):
    return list(
        map(tokens.tokenizer_file, (queries.PACKING_TOKENIZER, queries.PIECE_TOKENIZER))
    )


@pytest.fixture(scope="module")
def aligner(spark, paths):
    return Aligner(spark, *paths)


@pytest.fixture(scope="module")
def brute_force(paths):
    return BruteForceAligner(*paths)


@pytest.mark.parametrize("terms_per_step", [1, 17, 10_000])
@pytest.mark.parametrize("shape", [(12, 9, 14), (0, 3, 2), (4, 0, 0)])
def test_sparse_product_matches_dense_product(shape, terms_per_step):
    def to_sparse(dense):
        rows, columns = (axis[::-1] for axis in np.nonzero(dense))
        return sparse.from_entries(rows, columns, dense[rows, columns], dense.shape)

    rng = np.random.default_rng(0)
    left, right = (
        np.maximum(rng.integers(-9, 5, size), 0) for size in (shape[:2], shape[1:])
    )
    result = sparse.product(
        to_sparse(left), to_sparse(right.T).transposed(), terms_per_step
    )
    for actual, expected in zip(result, to_sparse(left @ right)):
        assert np.array_equal(actual, expected)


def test_alignment_report_matches_brute_force_on_sample_and_edge_cases(
    spark, corpus_dir, tmp_path, brute_force
):
    rng = random.Random(0)
    alphabet = "ab A'st.,1 \n\n\t\r 　é漢😀"
    rows = [
        row[:2] for row in queries.read_table(spark, corpus_dir, "documents").collect()
    ]
    rows += corpus.make_edge_case_rows() + list(enumerate(EDGE_CASE_TEXTS))
    rows += [(n, "".join(rng.choices(alphabet, k=n))) for n in range(200)]
    docs = corpus.with_conflicting_columns(corpus.documents(spark, rows))
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    assert_rows_equal(
        queries.alignment_report(spark, str(tmp_path)), brute_force.report(rows)
    )


@pytest.mark.parametrize("broadcast_pairs", [0, 150])
def test_scores_are_unchanged_when_pairs_are_joined(
    spark, aligner, brute_force, broadcast_pairs
):
    rows = [(n % 7, corpus.generate_text(n % 9, 40)) for n in range(20)] + [
        (None, None)
    ] * 2
    aligned_df = aligner.align(corpus.documents(spark, rows)).selectExpr(
        "*", "'own' AS place"
    )
    scored_df = aligner.score(aligned_df, broadcast_pairs)
    expected = [(row[0], *row[5:7], "own") for row in brute_force.report(rows)]
    assert_rows_equal(
        scored_df.select("doc_id", "n_best", "count_sum", "place"), expected
    )


def test_overlaps_match_pairwise_byte_range_comparison(spark, aligner, brute_force):
    rows = list(
        enumerate([*EDGE_CASE_TEXTS, None, "Ünï 😀 12345", corpus.generate_text(1, 30)])
    )
    expected = []
    for doc_id, text in rows:
        a, b = ([(None, 0), *encoding] for encoding in brute_force.ends(text))
        boundaries = {end for _, end in a[1:]} & {end for _, end in b[1:]}
        for i, j in np.ndindex(len(a) - 1, len(b) - 1):
            start, end = max(a[i][1], b[j][1]), min(a[i + 1][1], b[j + 1][1])
            if start < end:
                group = sum(boundary < end for boundary in boundaries)
                expected.append(
                    (doc_id, group, i, j, a[i + 1][0], b[j + 1][0], end - start)
                )
    assert_rows_equal(aligner.overlaps(corpus.documents(spark, rows)), expected)


def test_pairs_count_once_per_document_and_all_ties_are_marked_best(
    spark, aligner, brute_force
):
    docs = corpus.documents(spark, [(1, "12 12 12"), (2, "12")])
    [([a_id], b_ids)] = brute_force.groups("12")
    counts_df = aligner.pair_counts(aligner.align(docs))
    actual = collect_sorted_rows(counts_df, "a_id", "b_id", "documents", "best")
    assert len(b_ids) == 3 and set(actual) == {(a_id, b_id, 2, True) for b_id in b_ids}


def test_empty_input_returns_no_alignments(spark, aligner):
    assert aligner.score(aligner.align(corpus.documents(spark, []))).count() == 0
