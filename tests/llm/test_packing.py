from __future__ import annotations

import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.compare import assert_rows_equal, collect_sorted_rows
from tests.llm import corpus
from watchfloor.llm import packing, queries, tokens
from watchfloor.llm.packing import PackingLimits, best_fit


def expected_pieces(rows, tokenizer_path, max_length):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    for doc_id, text, *_ in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        for piece, end in enumerate(range(len(ids), 0, -max_length)[::-1]):
            start = max(0, end - max_length)
            yield doc_id, piece, start, end - start, np.array(
                ids[start:end], "<u4"
            ).tobytes()


def validate_sequence_lengths(placements, max_tokens):
    """Assert that pieces are contiguous from offset 0 and fit, then return their lengths per sequence."""
    sequences = defaultdict(list)
    for sequence, offset, length in sorted(placements):
        assert offset == sum(sequences[sequence]) and offset + length <= max_tokens
        sequences[sequence].append(length)
    return list(sequences.values())


def brute_force_best_fit(lengths, limits):
    """Return each piece's sequence index by scoring every open sequence in plain Python."""

    def cost(remaining, demand):
        terms = [
            (weight, free / capacity, required / capacity)
            for weight, free, required, capacity in zip(
                limits.weights, remaining, demand, limits.capacities
            )
        ]
        if limits.rule == "norm":
            return sum(
                weight * (free - required) ** 2 for weight, free, required in terms
            )
        norm = math.sqrt(sum(weight * free**2 for weight, free, _ in terms))
        return -sum(weight * free * required for weight, free, required in terms) / norm

    residuals, assignments = [], {}
    for piece in sorted(range(len(lengths)), key=lambda piece: -lengths[piece]):
        demand = np.array([lengths[piece], 1, lengths[piece] ** 2])
        candidates = [
            i for i, remaining in enumerate(residuals) if (remaining >= demand).all()
        ]
        if not candidates:
            candidates, residuals = [len(residuals)], [
                *residuals,
                np.array(limits.capacities),
            ]
        assignments[piece] = min(
            candidates, key=lambda i: round(cost(residuals[i], demand), 12)
        )
        residuals[assignments[piece]] -= demand
    return [assignments[piece] for piece in range(len(lengths))]


@pytest.mark.parametrize("rule", ["norm", "dot"])
def test_best_fit_respects_capacities_and_matches_brute_force(rule):
    limits = PackingLimits(
        tokens=100, documents=4, attention=4000, rule=rule, weights=(1, 0.5, 0.25)
    )
    lengths = np.random.default_rng(1).integers(1, 60, 300)
    sequences, offsets = best_fit(lengths, limits)
    assert sequences.tolist() == brute_force_best_fit(lengths.tolist(), limits)
    for piece_lengths in validate_sequence_lengths(
        zip(sequences, offsets, lengths), 100
    ):
        assert (
            len(piece_lengths) <= 4
            and sum(length**2 for length in piece_lengths) <= 4000
        )


@pytest.mark.parametrize("rule", ["norm", "dot"])
@pytest.mark.parametrize("count", [3, 17, 67])
def test_best_fit_breaks_ties_by_lowest_sequence_index(rule, count):
    limits = PackingLimits(
        tokens=100, documents=4, attention=7001, rule=rule, weights=(1, 0.3, 0.7)
    )
    sequences, _ = best_fit(np.repeat([57, 31], count), limits)
    assert sequences.tolist() == 2 * list(range(count))


def test_piece_over_attention_limit_gets_own_sequence():
    sequences, _ = best_fit(
        np.array([1, 9, 10, 1]), PackingLimits(tokens=10, attention=50)
    )
    assert sequences[0] == sequences[3] and len(set(sequences)) == 3


def test_splits_packs_and_assembles_edge_case_rows(spark, tokenizer_dir):
    path = tokens.tokenizer_file(queries.PACKING_TOKENIZER)
    rows = corpus.make_edge_case_rows(2000)
    rows += [(n, " a" * n) for n in (62, 63, 64, 127)]
    docs = corpus.with_conflicting_columns(corpus.documents(spark, rows))
    pieces = packing.split_into_pieces(docs, path, 2, 64)
    packed = packing.pack(
        pieces.selectExpr("*", "'own' AS shard"), PackingLimits(64), pieces_per_shard=40
    )
    assert_rows_equal(packed.select(*pieces.columns), expected_pieces(rows, path, 64))
    packed_rows = packed.collect()
    validate_sequence_lengths(
        [(row.sequence_id, row.offset, row.length) for row in packed_rows], 64
    )

    ids_by_sequence = {
        row.sequence_id: row.ids for row in packing.assemble_sequences(packed).collect()
    }
    for row in packed_rows:
        assert row.shard == "own" and ids_by_sequence[row.sequence_id][
            4 * row.offset :
        ].startswith(row.ids)
    previously_packed = pieces.selectExpr(
        "'earlier' AS sequence_id", "-1 AS offset", "*"
    )
    repacked = packing.pack(
        previously_packed.repartition(5), PackingLimits(64), pieces_per_shard=40
    )
    assert collect_sorted_rows(repacked) == collect_sorted_rows(packed.drop("shard"))


def test_heavily_duplicated_piece_does_not_skew_shards(spark):
    pieces = spark.range(3000).selectExpr(
        "if(id % 3 = 0, NULL, id) AS doc_id",
        "0 AS piece",
        "if(id % 3 = 0, 9, id % 64) AS length",
    )
    packed = packing.pack(pieces, PackingLimits(64), pieces_per_shard=150)
    assert_rows_equal(packed.select(*pieces.columns), collect_sorted_rows(pieces))
    placements = collect_sorted_rows(packed, "sequence_id", "offset", "length")
    validate_sequence_lengths(placements, 64)
    assert max(Counter(sequence % 20 for sequence, *_ in placements).values()) < 2 * 150


def test_empty_input_produces_no_sequences(spark, tokenizer_dir):
    path = tokens.tokenizer_file(queries.PACKING_TOKENIZER)
    assert (
        packing.pack(
            packing.split_into_pieces(corpus.documents(spark, []), path, 2)
        ).count()
        == 0
    )


def test_report_preserves_all_tokens_with_near_optimal_packing(
    spark, sample_dir, tokenizer_dir
):
    rows = queries.read_table(spark, sample_dir, "documents").collect()
    pieces = list(
        expected_pieces(rows, tokens.tokenizer_file(queries.PACKING_TOKENIZER), 1024)
    )
    report = queries.packed_pieces(spark, sample_dir)
    expected = [(*piece[:4], zlib.crc32(piece[4])) for piece in pieces]
    assert_rows_equal(report.drop("sequence_id", "offset"), expected)
    sequences = validate_sequence_lengths(
        collect_sorted_rows(report, "sequence_id", "offset", "length"), 1024
    )
    assert len(sequences) <= 1.02 * sum(piece[3] for piece in pieces) / 1024
