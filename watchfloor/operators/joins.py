"""Joins that handle key skew on either side.

Adaptive query execution (AQE) splits a key that is skewed on the left. It can't split the right
side of an outer join, and it doesn't detect many-to-many keys whose small inputs produce a very
large output. ``skew_left_join`` handles both cases.
"""

from __future__ import annotations

import math
import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchfloor.operators.sizing import ROWS_PER_TASK, can_broadcast
from watchfloor.sources import scratch
from watchfloor.sources.layout import collect_pushdown_ids

# Key lists are broadcast up to this size. Larger ones are joined like any other table.
_MAX_BROADCAST_BYTES = 8 * 2**20
_ESTIMATED_BYTES_PER_KEY = 64

# Up to this many matches per key, a task's output stays proportional to its input.
_LOW_FANOUT_THRESHOLD = 32

# Tiles (salt pairs of a hot key) are hash-partitioned, so extra partitions reduce collisions.
_TASKS_PER_TILE = 4

# The Bloom filter is broadcast as one row per block of eight 64-bit words, 40 MB at most.
BLOOM_FILTER_BLOCKS = 2**19
_WORDS_PER_BLOCK = 8
# Keys per block. The false positive rate is 0.002% at the usual load and 3% at the maximum.
_USUAL_LOAD, _GREATEST_LOAD = 16, 64
# Hash column that represents a composite key in the Bloom filter.
KEY_HASH_COLUMN = "bloom_key"
# Maximum number of keys in a filter at its usual load.
DEFAULT_BLOOM_CAPACITY = BLOOM_FILTER_BLOCKS * _USUAL_LOAD
# Maximum number of false positive keys to broadcast: 0.002% of three billion.
MOST_FALSE_HITS = 2**16


@dataclass(frozen=True)
class MaterializedKeys:
    """Materialized distinct, non-null keys and their count."""

    rows: DataFrame
    count: int


def materialize_keys(rows: DataFrame) -> MaterializedKeys:
    """Materialize distinct keys so that joins can reuse them without recomputing or recounting."""
    keys_df, metrics = scratch.measure(
        rows.dropna().distinct(), scratch.spool, keys=F.count("*")
    )
    return MaterializedKeys(keys_df, metrics["keys"])


def disable_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join for a side that has one row per alert.

    The optimizer underestimates a narrow projection of a compressed table, even when its hash
    table would take hundreds of megabytes.
    """
    return df.hint("merge")


def join_aggregate(
    rows: DataFrame, aggregate_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join possibly skewed rows to an aggregate that has at most a few rows per key.

    AQE splits a hot key only if both sides come directly from a shuffle. An aggregate that is
    already partitioned by the join key doesn't, so a large one is materialized first.
    """
    if not can_broadcast(aggregate_df):
        aggregate_df = scratch.spool(aggregate_df)
    return rows.join(aggregate_df, list(keys), how)


def _materialize_key_list(
    keys_df: DataFrame, keys: Sequence[str], **aggregates: Column
) -> tuple[DataFrame | None, dict]:
    """Return the materialized keys (broadcast if small, None if empty) and their metrics."""
    key_bytes = F.octet_length(F.concat_ws("", *keys)) + _ESTIMATED_BYTES_PER_KEY
    keys_df, metrics = scratch.measure(
        keys_df, scratch.spool, size=F.sum(key_bytes), **aggregates
    )
    if not metrics["size"]:
        return None, metrics
    return (
        F.broadcast(keys_df) if metrics["size"] <= _MAX_BROADCAST_BYTES else keys_df
    ), metrics


def find_hot_keys(
    rows: DataFrame, keys: Sequence[str], rows_per_task: int
) -> DataFrame | None:
    """Return the keys exceeding ``rows_per_task`` and the ``slices`` each needs, or None."""
    slice_counts = rows.groupBy(*keys).agg(
        F.ceil(F.count("*") / rows_per_task).alias("slices")
    )
    return _materialize_key_list(slice_counts.filter(F.col("slices") > 1), keys)[0]


def max_rows_per_key(rows: DataFrame, keys: Sequence[str]) -> int:
    """Return the maximum row count of any key, ignoring keys that contain nulls.

    Input small enough to broadcast is counted in a single task, which avoids two shuffles.
    """
    non_null_rows = (rows.coalesce(1) if can_broadcast(rows) else rows).dropna(
        subset=list(keys)
    )
    [(max_count,)] = non_null_rows.groupBy(*keys).count().agg(F.max("count")).collect()
    return max_count or 0


def skew_left_join(
    rows: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    rows_per_task: int = ROWS_PER_TASK,
    *,
    unique: bool = False,
    most_matches: int | None = None,
) -> DataFrame:
    """Left join with salting, for keys that may be skewed on either side.

    A key that would produce more than ``rows_per_task`` rows is joined in tiles of about that
    size: both sides are salted into slices, and each slice is joined to every slice of the other.

    Skew detection counts ``right_df``, so it should be materialized unless ``most_matches``, a
    known upper bound on matches per key, is low. ``rows`` is counted only if some key has a high
    fan-out, and only its key columns are read. If those are ``unique``, the fan-out threshold is
    ``rows_per_task``. ``rows`` is never materialized, so filters on the result are still pushed
    down to its scan.
    """
    keys = list(keys)
    right_df = right_df.dropna(subset=keys)
    fanout_threshold = (
        rows_per_task if unique else min(_LOW_FANOUT_THRESHOLD, rows_per_task)
    )
    right_counts = right_df.groupBy(*keys).agg(F.count("*").alias("right_rows"))
    high_fanout_keys = right_counts.filter(F.col("right_rows") > fanout_threshold)
    if (
        most_matches is not None and most_matches <= fanout_threshold
    ) or high_fanout_keys.isEmpty():
        return rows.join(right_df, keys, "left")

    left_count = F.col("left_rows")
    right_count = F.col("right_rows")
    # Keep tiles as square as possible to minimize row replication.
    tile_width = F.least(
        right_count, F.greatest(F.lit(rows_per_task**0.5), rows_per_task / left_count)
    )
    salt_counts = (
        rows.groupBy(*keys)
        .agg(F.count("*").cast("double").alias("left_rows"))
        .join(high_fanout_keys, keys)
        .filter(left_count * right_count > rows_per_task)
        .select(
            *keys,
            F.ceil(left_count * tile_width / rows_per_task).alias("left_slices"),
            F.ceil(right_count / tile_width).alias("right_slices"),
        )
    )
    salt_counts, metrics = _materialize_key_list(
        salt_counts, keys, tiles=F.sum(F.col("left_slices") * F.col("right_slices"))
    )
    if salt_counts is None:
        return rows.join(right_df, keys, "left")

    salted_keys = [*keys, "left_slice", "right_slice"]

    def add_salt(df: DataFrame, side: str, other_side: str) -> DataFrame:
        salted_df = df.join(salt_counts, keys).select(
            *df.columns,
            F.pmod(F.xxhash64(*df.columns), f"{side}_slices").alias(f"{side}_slice"),
            F.explode(F.sequence(F.lit(0), F.col(f"{other_side}_slices") - 1)).alias(
                f"{other_side}_slice"
            ),
        )
        # Without an explicit partition count, AQE would coalesce these small partitions again.
        return salted_df.repartition(_TASKS_PER_TILE * metrics["tiles"], *salted_keys)

    salted_join = add_salt(rows, "left", "right").join(
        disable_broadcast(add_salt(right_df, "right", "left")), salted_keys
    )
    rows, right_df = (
        df.join(salt_counts, keys, "left_anti") for df in (rows, right_df)
    )
    return rows.join(right_df, keys, "left").unionByName(
        salted_join.drop("left_slice", "right_slice")
    )


def bloom_split(
    rows: DataFrame,
    key: str,
    wanted: DataFrame,
    wanted_key: str,
    key_count: int | None = None,
    most_blocks: int = BLOOM_FILTER_BLOCKS,
    unless: Column | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Split rows into possible matches and definite non-matches without shuffling them.

    The Bloom filter is sized for ``key_count`` keys, which defaults to the count of ``wanted``.
    Its false positive rate is at most about 3%. If that would require more than ``most_blocks``
    blocks, the filter is skipped and all rows pass.

    ``unless`` is a non-nullable predicate that excludes rows already known not to match.
    """
    key_count = wanted.count() if key_count is None else key_count
    if key_count > most_blocks * _GREATEST_LOAD:
        if unless is None:
            return rows, rows.limit(0)
        return rows.filter(~unless), rows.filter(unless)
    num_blocks = min(math.ceil(key_count / _USUAL_LOAD) + 1, most_blocks)
    word_columns = [f"bloom_word_{index}" for index in range(_WORDS_PER_BLOCK)]

    def get_block_index(column: str) -> Column:
        return F.pmod(F.xxhash64(column), F.lit(num_blocks))

    def build_bit_masks(column: str) -> list[str]:
        """Return SQL for a key's single-bit mask in each word of its block."""
        shifts = range(0, 6 * _WORDS_PER_BLOCK, 6)
        return [
            f"shiftleft(1L, int(xxhash64(`{column}`, 1) >> {shift} & 63))"
            for shift in shifts
        ]

    bloom_filter = wanted.groupBy(get_block_index(wanted_key).alias("bloom_block")).agg(
        *(
            F.expr(f"bit_or({mask}) AS {word}")
            for word, mask in zip(word_columns, build_bit_masks(wanted_key))
        )
    )
    bit_checks = (
        F.expr(f"({word} & {mask}) != 0")
        for word, mask in zip(word_columns, build_bit_masks(key))
    )
    might_contain = reduce(
        operator.and_, bit_checks, get_block_index(key) == F.col("bloom_block")
    )
    if unless is not None:
        might_contain &= ~unless
    bloom_filter = F.broadcast(bloom_filter)
    return rows.join(bloom_filter, might_contain, "left_semi"), rows.join(
        bloom_filter, might_contain, "left_anti"
    )


def bloom_prefilter(
    rows: DataFrame,
    key: str,
    wanted: DataFrame,
    wanted_key: str,
    key_count: int | None = None,
) -> DataFrame:
    """Return the rows whose key is in ``wanted``, plus the false positives of ``bloom_split``."""
    return bloom_split(rows, key, wanted, wanted_key, key_count)[0]


def _bloom_split_by_keys(
    df: DataFrame,
    wanted: DataFrame,
    keys: Sequence[str],
    key_count: int | None,
    false_hits: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Run ``bloom_split`` on a composite key; exact if ``false_hits`` has every false positive."""
    # Cast to matching types, because equal values of different types hash differently.
    cast_keys = (F.col(key).try_cast(df.schema[key].dataType) for key in keys)
    key_hashes = wanted.select(F.xxhash64(*cast_keys).alias(KEY_HASH_COLUMN))
    hashed_df = df.withColumn(KEY_HASH_COLUMN, F.xxhash64(*keys))
    is_false_positive = None
    if false_hits is not None:
        # Look up false positives by hash, then compare keys as structs for null-safe equality.
        by_hash = false_hits.groupBy(F.xxhash64(*keys).alias(KEY_HASH_COLUMN))
        false_positive_lookup = by_hash.agg(
            F.collect_set(F.struct(*keys)).alias("false_hits")
        )
        hashed_df = hashed_df.join(
            F.broadcast(false_positive_lookup), KEY_HASH_COLUMN, "left"
        )
        is_false_positive = F.array_contains("false_hits", F.struct(*keys)).eqNullSafe(
            True
        )
    candidate_df, unmatched_df = bloom_split(
        hashed_df,
        KEY_HASH_COLUMN,
        key_hashes,
        KEY_HASH_COLUMN,
        key_count,
        unless=is_false_positive,
    )
    return candidate_df.drop(KEY_HASH_COLUMN, "false_hits"), unmatched_df.drop(
        KEY_HASH_COLUMN, "false_hits"
    )


def candidates(
    df: DataFrame, wanted: DataFrame, keys: Sequence[str], key_count: int | None = None
) -> DataFrame:
    """Prefilter rows for a join with materialized keys; keep all if the keys can be broadcast."""
    if can_broadcast(wanted.select(*keys)):
        return df
    return _bloom_split_by_keys(df, wanted, keys, key_count)[0]


def sparse_join(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    how: str,
    right_count: int | None = None,
    false_hits: DataFrame | None = None,
) -> DataFrame:
    """Run a left, left_semi or left_anti join of materialized tables where few left rows match.

    A Bloom filter keeps unmatched rows out of the shuffle, even if the right side is too large to
    broadcast. Pass ``right_count`` to avoid counting that side. An anti join scans ``left_df``
    once instead of twice if given ``false_hits``: all the unmatched rows that ``candidates``
    returns for the same count.
    """
    keys = list(keys)
    right_df = right_df if how == "left" else right_df.select(*keys)
    if can_broadcast(right_df):
        return left_df.join(right_df, keys, how)
    candidate_df, unmatched_df = _bloom_split_by_keys(
        left_df, right_df, keys, right_count, false_hits
    )
    if how == "left_anti" and false_hits is not None:
        return unmatched_df
    joined_df = candidate_df.join(right_df, keys, how)
    return (
        joined_df
        if how == "left_semi"
        else joined_df.unionByName(unmatched_df, allowMissingColumns=True)
    )


def fetch_by_keys(df: DataFrame, key: str, wanted: DataFrame) -> DataFrame:
    """Return the rows of a large table whose ``key`` is in a materialized key list of any size.

    A short list is pushed down to the scan, where statistics and Bloom filters skip row groups.
    A longer list prefilters the table, so few unmatched rows are shuffled.
    """
    if (ids := collect_pushdown_ids(wanted, key)) is not None:
        return df.filter(F.col(key).isin(ids))
    return bloom_prefilter(df, key, wanted, key).join(
        wanted.select(key).distinct(), key, "left_semi"
    )


def filter_by_keys(
    rows: DataFrame, wanted: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose key is in ``wanted``."""
    return join_aggregate(rows, wanted.select(*keys).distinct(), keys, "left_semi")
