"""Format conversations for training using a declarative chat template.

The template's finite-state machine validates the role order, and each turn is rendered as three
text segments with a loss flag: header, content and closing. Only native Spark expressions are used.

A conversation may be too long for one task, so it is split into parts of a fixed number of turns.
Each part gets a transition table mapping every start state to an end state. Composing these tables
is associative, so the longest conversations are validated with a tree aggregation.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from watchfloor.sources import scratch

TURNS_PER_PART = 256

# Range partitioning samples entire keys, so the text in each key is truncated to this length.
_RANGE_KEY_CHARACTERS = 128

# Maps each state to its allowed roles and their next states. The first entry is the initial state.
TRANSITIONS = {
    "start": {"system": "instructed", "user": "asked"},
    "instructed": {"user": "asked"},
    "asked": {"assistant": "answered"},
    "answered": {"user": "asked", "tool": "informed"},
    "informed": {"tool": "informed", "assistant": "answered"},
}


@dataclass(frozen=True)
class ChatTemplate:
    """Defines the turn format, the roles that contribute to the loss, and the valid role order.

    A turn is rendered as ``opening``, role, ``separator``, text and ``closing``. Roles and texts
    are escaped by doubling backslashes and inserting one after the first character of every marker
    and ``reserved`` string. This is reversible and stops a text from closing or injecting a turn.
    """

    opening: str = "### "
    separator: str = ": "
    closing: str = "</turn>"
    reserved: tuple[str, ...] = ("<|endoftext|>",)
    trained_roles: tuple[str, ...] = ("assistant",)
    train_on_closing: bool = False
    transitions: Mapping[str, Mapping[str, str]] = field(
        default_factory=lambda: TRANSITIONS
    )
    final_states: tuple[str, ...] = ("answered",)

    def __post_init__(self) -> None:
        if any(
            len(marker) < 2 or "\\" in marker
            for marker in (*self.controls, self.separator)
        ):
            raise ValueError("A marker needs two characters or more, and no backslash")
        for marker in (self.separator, self.closing):
            if any(marker.endswith(marker[:size]) for size in range(1, len(marker))):
                raise ValueError(
                    f"{marker!r} ends as it begins, so the end of a text is unclear"
                )
        target_states = {
            state for targets in self.transitions.values() for state in targets.values()
        }
        if unknown := target_states.union(self.final_states).difference(
            self.transitions
        ):
            raise ValueError(f"Unknown states: {', '.join(sorted(unknown))}")

    @property
    def controls(self) -> tuple[str, ...]:
        return self.opening, self.closing, *self.reserved


def _escape(text: Column, *markers: str) -> Column:
    escaped = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    marker_patterns = (
        f"{re.escape(marker[0])}(?={re.escape(marker[1:])})" for marker in markers
    )
    return F.regexp_replace(escaped, "|".join(marker_patterns), r"$0\\")


def unescape(text: Column) -> Column:
    """Reverse the escaping applied to a role or text in a formatted turn."""
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def _build_segments(turn: Column, template: ChatTemplate) -> Column:
    role = _escape(turn["role"], *template.controls, template.separator)
    is_trained = turn["role"].isin(list(template.trained_roles))
    segments = (
        (
            F.concat(F.lit(template.opening), role, F.lit(template.separator)),
            F.lit(False),
        ),
        (_escape(turn["text"], *template.controls), is_trained),
        (F.lit(template.closing), is_trained & F.lit(template.train_on_closing)),
    )
    return F.array(
        *(F.struct(text.alias("text"), loss.alias("loss")) for text, loss in segments)
    )


def _make_progress_struct(state: Column, accepted_turns: Column) -> Column:
    """Build a struct of the state (null after an invalid transition) and accepted turn count."""
    return F.struct(state, accepted_turns).cast("struct<state: string, turns: long>")


def _build_transition_table(roles: Column, template: ChatTemplate) -> Column:
    """Run the state machine over ``roles`` from every state, returning one progress struct each."""
    transition_map = F.create_map(
        *(
            key_or_value
            for state, targets in template.transitions.items()
            for role, target in targets.items()
            for key_or_value in (F.lit([state, role]), F.lit(target))
        )
    )

    def step(acc: Column, role: Column) -> Column:
        state = F.try_element_at(transition_map, F.array(acc["state"], role))
        return _make_progress_struct(
            state, acc["turns"] + state.isNotNull().cast("int")
        )

    states = F.lit(list(template.transitions))
    return F.transform(
        states,
        lambda state: F.aggregate(roles, _make_progress_struct(state, F.lit(0)), step),
    )


def _compose_transition_tables(tables: Column, template: ChatTemplate) -> Column:
    """Compose the transition tables of consecutive spans of turns into a single table."""
    states = F.lit(list(template.transitions))

    def step(acc: Column, table: Column) -> Column:
        outcome = F.try_element_at(F.map_from_arrays(states, table), acc["state"])
        return _make_progress_struct(
            outcome["state"], acc["turns"] + F.ifnull(outcome["turns"], F.lit(0))
        )

    return F.transform(
        states,
        lambda state: F.aggregate(tables, _make_progress_struct(state, F.lit(0)), step),
    )


def _int_divide(dividend: Column, divisor: int) -> Column:
    return F.call_function("div", dividend, F.lit(divisor))


def _join_on_conversation(left: DataFrame, right: DataFrame, how: str) -> DataFrame:
    """Join on ``conv_id`` using null-safe equality."""
    condition = F.col("conv_id").eqNullSafe(F.col("other_id"))
    return left.join(
        right.withColumnRenamed("conv_id", "other_id"), condition, how
    ).drop("other_id")


def _compute_turn_positions(turns: DataFrame) -> DataFrame:
    """Compute the position range [``first``, ``end``) of each distinct turn in its conversation.

    Turns are ranked within range partitions, so no single task sorts an entire conversation.
    """
    turn_counts = turns.groupBy("conv_id", "turn").agg(F.count("*").alias("copies"))
    range_key = F.col("turn").withField(
        "text", F.substring("turn.text", 1, _RANGE_KEY_CHARACTERS)
    )
    run_key = F.struct("conv_id", F.spark_partition_id().alias("range"))
    partitioned = scratch.spool(
        turn_counts.repartitionByRange("conv_id", range_key).withColumn("run", run_key)
    )

    def count_preceding(partition_col: str, order_col: str) -> Column:
        return F.sum("copies").over(
            Window.partitionBy(partition_col).orderBy(order_col)
        ) - F.col("copies")

    run_counts = partitioned.groupBy("run").agg(F.sum("copies").alias("copies"))
    run_offsets = run_counts.select(
        "run", count_preceding("run.conv_id", "run.range").alias("start")
    )
    return (
        partitioned.join(run_offsets, "run")
        .withColumn("first", F.col("start") + count_preceding("run", "turn"))
        .select(
            "conv_id", "turn", "first", (F.col("first") + F.col("copies")).alias("end")
        )
    )


def _split_into_parts(turns: DataFrame, turns_per_part: int) -> DataFrame:
    """Collect the sorted ``turns`` of each ``part``. Only a conversation's last may be partial."""
    first = F.col("first")
    end = F.col("end")
    part = F.col("part")
    part_ids = F.sequence(
        _int_divide(first, turns_per_part), _int_divide(end - 1, turns_per_part)
    )
    copies = F.least(end, (part + 1) * turns_per_part) - F.greatest(
        first, part * turns_per_part
    )
    turn_counts = F.sort_array(
        F.collect_list(F.struct("turn", copies.cast("int").alias("copies")))
    )
    repeated = F.transform(
        turn_counts, lambda entry: F.array_repeat(entry["turn"], entry["copies"])
    )
    turns_with_part = _compute_turn_positions(turns).withColumn(
        "part", F.explode(part_ids)
    )
    return turns_with_part.groupBy("conv_id", "part").agg(
        F.flatten(repeated).alias("turns")
    )


def _with_part_outcomes(parts: DataFrame, template: ChatTemplate) -> DataFrame:
    """Add each part's own turn count (``n_turns``) and transition table (``outcomes``)."""
    n_turns = F.size("turns").cast("long")
    roles = F.col("turns.role")
    return parts.withColumns(
        {"n_turns": n_turns, "outcomes": _build_transition_table(roles, template)}
    )


def _build_short_conversation_parts(
    turns: DataFrame, template: ChatTemplate, turns_per_part: int
) -> DataFrame:
    """Split conversations into parts, each with conversation-level ``n_turns`` and ``outcomes``."""
    conv_window = Window.partitionBy("conv_id")
    position = F.row_number().over(conv_window.orderBy("turn")) - 1
    grouped = turns.withColumn("part", _int_divide(position, turns_per_part)).groupBy(
        "conv_id", "part"
    )
    parts = _with_part_outcomes(
        grouped.agg(F.sort_array(F.collect_list("turn")).alias("turns")), template
    )
    tables = F.collect_list(F.struct("part", "outcomes")).over(conv_window)
    return (
        parts.withColumns(
            {"n_turns": F.sum("n_turns").over(conv_window), "tables": tables}
        )
        .withColumn(
            "outcomes",
            _compose_transition_tables(F.sort_array("tables")["outcomes"], template),
        )
        .drop("tables")
    )


def _build_long_conversation_parts(
    turns: DataFrame, template: ChatTemplate, turns_per_part: int, max_turns: int
) -> DataFrame:
    """Like ``_build_short_conversation_parts``, but for conversations too long for one task."""
    parts = scratch.spool(_split_into_parts(turns, turns_per_part))
    spans = _with_part_outcomes(parts, template)
    fan_in = max(turns_per_part, 2)
    turns_per_span = turns_per_part
    tables = F.sort_array(F.collect_list(F.struct("part", "outcomes")))["outcomes"]
    while turns_per_span < max_turns:
        spans = (
            spans.groupBy(
                "conv_id", _int_divide(F.col("part"), fan_in).alias("stretch")
            )
            .agg(
                F.sum("n_turns").alias("n_turns"),
                _compose_transition_tables(tables, template).alias("outcomes"),
            )
            .withColumnRenamed("stretch", "part")
        )
        turns_per_span *= fan_in
    # Materialize the aggregate so Spark can split the skewed join for a very long conversation.
    return _join_on_conversation(parts, scratch.spool(spans.drop("part")), "inner")


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``text`` into one row per part.

    A part holds up to ``turns_per_part`` consecutive turns, regardless of their numbering, so most
    conversations have one. Returns ``conv_id``, the zero-based ``part``, its ``segments`` (``text``
    and ``loss``) and its full ``text``. The other columns are conversation-level: ``n_turns``,
    ``turns_in_order`` (turns before the first invalid transition), ``final_state`` (null after an
    invalid transition) and ``valid``. Invalid conversations are formatted too.

    Turns with the same number, including duplicate rows, are ordered by role and text, and null
    turn numbers sort last. A null role or text is treated as empty, and rows with a null id are
    grouped into one conversation.
    """
    if turns_per_part < 1:
        raise ValueError("A part must have room for a turn")
    turn_number = F.col("turn").cast("long")
    message_cols = (
        F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")
    )
    turn = F.struct(
        turn_number.isNull().alias("last"), turn_number.alias("number"), *message_cols
    )
    turns = turns.select("conv_id", turn.alias("turn"))
    # A conversation with at most turns_per_part parts is processed in a single task.
    long_convs = (
        turns.groupBy("conv_id").count().filter(F.col("count") > turns_per_part**2)
    )
    long_convs, metrics = scratch.measure(
        long_convs, scratch.spool, longest=F.max("count")
    )
    if metrics["longest"]:
        short_conv_turns, long_conv_turns = (
            _join_on_conversation(turns, long_convs, how)
            for how in ("left_anti", "left_semi")
        )
        parts = _build_short_conversation_parts(
            short_conv_turns, template, turns_per_part
        ).unionByName(
            _build_long_conversation_parts(
                long_conv_turns, template, turns_per_part, metrics["longest"]
            )
        )
    else:
        parts = _build_short_conversation_parts(turns, template, turns_per_part)

    segments = F.flatten(F.transform("turns", lambda x: _build_segments(x, template)))
    formatted = F.struct(
        segments.alias("segments"), F.col("outcomes")[0].alias("ending")
    )
    is_valid = F.col("ending.state").isin(list(template.final_states))
    return parts.select(
        "conv_id", "part", "n_turns", F.inline(F.array(formatted))
    ).select(
        "conv_id",
        F.col("part").cast("int"),
        "segments",
        F.array_join("segments.text", "").alias("text"),
        "n_turns",
        F.col("ending.turns").alias("turns_in_order"),
        F.col("ending.state").alias("final_state"),
        F.ifnull(is_valid, F.lit(False)).alias("valid"),
    )


def parse_turns(formatted: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """Parse formatted text into an array with the ``role`` and ``text`` of each turn."""

    def parse_turn(turn: Column) -> Column:
        body = F.substr(turn, F.lit(len(template.opening) + 1))
        return F.transform(F.split(body, re.escape(template.separator), 2), unescape)

    raw_turns = F.filter(
        F.split(formatted, re.escape(template.closing)), lambda turn: turn != ""
    )
    return F.transform(
        F.transform(raw_turns, parse_turn),
        lambda fields: F.struct(fields[0].alias("role"), fields[1].alias("text")),
    )
