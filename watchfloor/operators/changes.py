"""Compute the row-level diff between two versions of a table and apply it to a copy."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchfloor.operators import joins
from watchfloor.operators.sizing import can_broadcast
from watchfloor.sources import scratch

CHANGE_TYPES = ("inserted", "updated", "deleted")

# Relative tolerance for comparing doubles. Smaller differences are treated as rounding error.
_TOLERANCE = 1e-9


def _to_keyed_rows(df: DataFrame, key: Sequence[str], name: str) -> DataFrame:
    # Wrapping the key columns in a struct makes joins on them null-safe.
    return df.select(F.struct(*key).alias("key"), F.struct("*").alias(name))


def _column_differs(name: str, dtype: str) -> Column:
    old, new = F.col("old")[name], F.col("new")[name]
    is_equal = old.eqNullSafe(new)
    if dtype == "double":
        is_close = F.abs(old - new) < _TOLERANCE * F.greatest(F.abs(old), F.abs(new))
        is_equal |= is_close.eqNullSafe(True)
    return ~is_equal


def _row_hash(df: DataFrame, names: Sequence[str]) -> Column:
    """Hash the given columns. Spark's hash skips nulls, so null positions are hashed explicitly."""
    nested_columns = [
        name for name, dtype in df.dtypes if name in names and "<" in dtype
    ]
    return F.xxhash64(*names, *map(F.isnull, names), *map(F.to_json, nested_columns))


def _prefilter_by_hash(
    before: DataFrame,
    after: DataFrame,
    key: Sequence[str],
    compare_columns: Sequence[str],
) -> tuple[DataFrame, DataFrame]:
    """Drop most unchanged rows from both versions, shuffling only two hashes per row."""

    def with_key_hash(df: DataFrame) -> DataFrame:
        return df.withColumn(joins.KEY_HASH_COLUMN, _row_hash(df, key))

    def select_hashes(df: DataFrame, name: str) -> DataFrame:
        row_hash = _row_hash(df, [*key, *compare_columns])
        return with_key_hash(df).select(joins.KEY_HASH_COLUMN, row_hash.alias(name))

    joined = select_hashes(before, "old").join(
        select_hashes(after, "new"), joins.KEY_HASH_COLUMN, "full"
    )
    changed_keys = joined.filter("old IS DISTINCT FROM new").select(
        joins.KEY_HASH_COLUMN
    )
    changed_keys, metrics = scratch.measure(
        changed_keys, scratch.spool, keys=F.count("*")
    )

    def prefilter(df: DataFrame) -> DataFrame:
        # A Bloom filter false positive passes in both versions, so it still compares as unchanged.
        candidates = joins.bloom_prefilter(
            with_key_hash(df),
            joins.KEY_HASH_COLUMN,
            changed_keys,
            joins.KEY_HASH_COLUMN,
            metrics["keys"],
        )
        return candidates.drop(joins.KEY_HASH_COLUMN)

    return prefilter(before), prefilter(after)


def diff_rows(
    before: DataFrame,
    after: DataFrame,
    key: Sequence[str],
    ignore_columns: Collection[str] = (),
) -> DataFrame:
    """Return one row per changed ``key``, with the full ``old`` and ``new`` rows.

    ``change`` is inserted, updated or deleted. For updates, ``changed_columns`` is the sorted list
    of columns that differ, excluding ``ignore_columns``. Keys must be unique in each version.
    Comparisons are null-safe, including on keys.

    Large inputs are read twice, so they should be materialised. Their rows are compared in full
    only when a key's 64-bit row hashes differ, which misses a change with probability 2^-64.
    """
    compare_dtypes = sorted(
        column for column in after.dtypes if column[0] not in (*key, *ignore_columns)
    )
    if not (can_broadcast(before) and can_broadcast(after)):
        before, after = _prefilter_by_hash(
            before, after, key, [name for name, _ in compare_dtypes]
        )
    column_diffs = F.array(
        *(F.when(_column_differs(name, dtype), name) for name, dtype in compare_dtypes)
    )
    change_type = (
        F.when(F.col("old").isNull(), "inserted")
        .when(F.col("new").isNull(), "deleted")
        .otherwise("updated")
    )
    changed_columns = F.when(
        change_type == "updated", F.array_compact(column_diffs)
    ).otherwise(F.array())
    joined = _to_keyed_rows(before, key, "old").join(
        _to_keyed_rows(after, key, "new"), "key", "full"
    )
    classified = joined.withColumns(
        {
            "change": change_type,
            "changed_columns": changed_columns.cast("array<string>"),
        }
    )
    return classified.filter("change != 'updated' OR size(changed_columns) > 0")


def apply_changes(df: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply the upserts and deletes from ``diff_rows`` to a table. This is idempotent."""
    key = changes.schema["key"].dataType.names
    unchanged = _to_keyed_rows(df, key, "new").join(
        changes.select("key"), "key", "left_anti"
    )
    return unchanged.select("new.*").unionByName(
        changes.filter("new IS NOT NULL").select("new.*")
    )
