"""Column expressions and join helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchfloor.operators import joins
from watchfloor.sources import scratch

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"


def text() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce("text", F.lit(""))


def matches(text: Column, pattern: str, group: int = 0) -> Column:
    """Extract all non-overlapping matches of a regex, from left to right."""
    return F.regexp_extract_all(text, F.lit(pattern), group)


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``func``.

    An expression referenced directly inside a lambda may be recomputed for each array element.
    """
    return F.transform(F.array(value), func)[0]


def prefix_sums(numbers: Column) -> Column:
    """Compute prefix sums of a non-empty array. Doubling the stride is O(n log n), not O(n^2)."""

    def scan_step(sums: Column, level: Column) -> Column:
        stride = F.pow(F.lit(2), level).cast("int")
        return F.transform(
            sums, lambda x, i: x + F.ifnull(F.get(sums, i - stride), F.lit(0))
        )

    def scan(items: Column) -> Column:
        levels = F.sequence(F.lit(0), F.log2(F.size(items)).cast("int"))
        return F.aggregate(levels, items, scan_step)

    return let(numbers, scan)


def row_key(*extra_cols: str) -> Column:
    """Build a ``key`` from the id and a content hash, since ids may be duplicated or null."""
    content_hash = F.xxhash64(
        text(), *extra_cols, *(F.isnull(name) for name in extra_cols)
    )
    return F.struct(
        F.col("doc_id").cast("long").alias("doc_id"), content_hash.alias("content")
    ).alias("key")


def _nest_with_key(docs: DataFrame, key: Column) -> DataFrame:
    return docs.select(F.struct("*").alias("row"), key.alias("key"))


def join_findings(
    docs: DataFrame, key: Column, findings: DataFrame, how: str
) -> DataFrame:
    """Join documents to findings on ``key``, nesting them in ``row`` to avoid name collisions."""
    return _nest_with_key(docs, key).join(joins.disable_broadcast(findings), "key", how)


def join_sparse_findings(
    docs: DataFrame, key: Column, findings: DataFrame
) -> DataFrame:
    """Left join like ``join_findings``, shuffling only the documents that pass a Bloom filter.

    This scans the documents twice, which is worthwhile when most of them have no findings.
    """
    findings = scratch.spool(findings)
    candidates, unmatched = joins.bloom_split(
        _nest_with_key(docs, key), "key", findings, "key"
    )
    joined = candidates.join(joins.disable_broadcast(findings), "key", "left")
    return joined.unionByName(unmatched, allowMissingColumns=True)


def replace_text(joined: DataFrame, new_text: Column) -> DataFrame:
    """Unnest ``row``, updating ``text`` and ``n_chars`` wherever ``new_text`` is not null."""
    row_schema = joined.schema["row"].dataType

    def update_row(text: Column) -> Column:
        row = F.col("row").withField("text", text)
        if "n_chars" in row_schema.names:
            row = row.withField(
                "n_chars", F.length(text).cast(row_schema["n_chars"].dataType)
            )
        return F.when(text.isNull(), F.col("row")).otherwise(row)

    # Use a generator expression so the new text is not recomputed for each field that uses it.
    return joined.select(F.inline(F.transform(F.array(new_text), update_row)))
