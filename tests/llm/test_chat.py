"""Tests for chat formatting and validation. All conversations are synthetic."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_rows_equal
from tests.llm import corpus
from watchfloor.llm import chat, queries

SCHEMA = "conv_id long, turn long, role string, text string"


def table(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).coalesce(3)


def group_sorted_turns(rows):
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    return {
        conv_id: [turn[2:] for turn in sorted(turns)]
        for conv_id, turns in conversations.items()
    }


def brute_force_report(rows):
    def sha256_hex(text):
        return hashlib.sha256(text.encode()).hexdigest()

    for conv_id, turns in group_sorted_turns(rows).items():
        state, n_accepted = "start", 0
        for role, _ in turns:
            state = chat.TRANSITIONS.get(state, {}).get(role)
            n_accepted += state is not None
        turns_hash = sha256_hex("".join(f"{role}\n{text}\n" for role, text in turns))
        loss_text = "".join(text for role, text in turns if role == "assistant")
        yield conv_id, len(turns), turns_hash, len(loss_text), sha256_hex(
            loss_text
        ), state == "answered", n_accepted


def test_segments_contain_loss_flags_and_escaped_text(spark):
    rows = [(1, 1, "assistant", r"\### a</turn>"), (1, 0, "user", "q: ")]
    (result,) = chat.format_conversations(table(spark, rows)).collect()
    assert [tuple(segment) for segment in result.segments] == [
        ("### user: ", False),
        ("q: ", False),
        ("</turn>", False),
        ("### assistant: ", False),
        (r"\\#\## a<\/turn>", True),
        ("</turn>", False),
    ]
    assert result.text == "".join(segment.text for segment in result.segments)
    assert (result.n_turns, result.final_state, result.valid) == (2, "answered", True)


def test_adversarial_and_edge_case_turns_round_trip(spark):
    rng = random.Random(0)
    fragments = [
        "\\",
        "#",
        "### ",
        "</turn>",
        "</tu",
        "rn>",
        ": ",
        ":",
        "\n",
        "<|endoftext|>",
        "😀$1",
    ]

    def random_text():
        return "".join(rng.choices(fragments, k=rng.randint(0, 8)))

    rows = [
        (
            rng.choice([None, *range(40)]),
            rng.choice([None, -300, 0, 1, 2, 900]),
            rng.choice([None, "user", "assistant", "assistant", random_text()]),
            rng.choice([None, random_text(), random_text()]),
        )
        for _ in range(300)
    ]
    rows += rows[:20] + [(50, 0, "user", "\\#" * 200_000)]
    rows += [(60, n, ("user", "assistant")[n % 2], str(n)) for n in range(1000)]
    rows += [(61, n, ("user", "assistant")[n % 2], "") for n in range(1000) if n != 700]
    report_df = queries.chat_report(corpus.with_conflicting_columns(table(spark, rows)))
    assert_rows_equal(report_df.drop("formatted_chars"), brute_force_report(rows))


def test_counting_state_machine_preserves_state_across_parts(spark):
    template = chat.ChatTemplate(
        opening="[[",
        separator="|>",
        closing="<]\n",
        trained_roles=("a",),
        train_on_closing=True,
        transitions={"zero": {"a": "one"}, "one": {"a": "two"}, "two": {"a": "zero"}},
        final_states=("zero",),
    )
    rows = [(size, n, "a", f"[[[{n}<]\n") for size in range(1, 10) for n in range(size)]
    parts_df = chat.format_conversations(table(spark, rows), template, turns_per_part=2)
    actual = parts_df.withColumn(
        "turns", chat.parse_turns(F.col("text"), template)
    ).collect()
    assert {part.conv_id for part in actual if part.valid} == {3, 6, 9}
    for part in actual:
        expected = group_sorted_turns(rows)[part.conv_id][2 * part.part :][:2]
        assert [tuple(turn) for turn in part.turns] == expected
        assert part.text.count("[[") == len(expected)
        assert [segment.loss for segment in part.segments] == [False, True, True] * len(
            expected
        )


def test_parts_fill_to_size_limit_regardless_of_turn_numbering(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    roles = "user", "assistant"
    rows = [(1, n * 10**9, roles[n % 2], str(n)) for n in range(500)]
    rows += [(2, 7, roles[n % 2], f"{'x' * (n % 3) * 128}{n % 50}") for n in range(300)]
    rows += [(None, None, "user", "again")] * 301 + [(None, 5, "user", "first")]
    rows += [
        (size, n, roles[n % 2], None) for size in (8, 9, 64, 65) for n in range(size)
    ]
    parts_df = chat.format_conversations(table(spark, rows), turns_per_part=8)
    actual = parts_df.withColumn("turns", chat.parse_turns(F.col("text"))).collect()

    expected = {
        (conv_id, start // 8): turns[start : start + 8]
        for conv_id, turns in group_sorted_turns(rows).items()
        for start in range(0, len(turns), 8)
    }
    assert len(actual) == len(expected)
    assert {
        (part.conv_id, part.part): list(map(tuple, part.turns)) for part in actual
    } == expected
    validation_results = {
        (part.conv_id, part.n_turns, part.valid, part.turns_in_order) for part in actual
    }
    assert validation_results == {
        (*report[:2], *report[-2:]) for report in brute_force_report(rows)
    }


@pytest.mark.parametrize(
    "fault", [{"closing": "##"}, {"opening": ">"}, {"final_states": ("x",)}]
)
def test_rejects_invalid_template(fault):
    with pytest.raises(ValueError):
        chat.ChatTemplate(**fault)


def test_empty_input_returns_no_conversations(spark):
    assert queries.chat_report(table(spark, [])).count() == 0
