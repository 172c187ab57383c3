"""Ingestion, constraint validation and lookup of raw records.

A DataFrame that combines several feeds uses the *record* schema: the feed name in ``feed``, the id
in ``record_id`` and a null ``source_product`` for feeds that have none.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchfloor.feeds import FEEDS, Feed
from watchfloor.functions import json_text, utc

RECORD_KEY = ("feed", "record_id")
RECORD_COLUMNS = (
    *RECORD_KEY,
    "tenant_id",
    "source_product",
    "source_event_time",
    "extracted_at",
    "payload",
)
INVALID_JSON = "invalid_json"
DUPLICATE_ID = "duplicate_id"
DELETED = "deleted"


def is_known_feed() -> Column:
    return F.col("feed").isin([feed.name for feed in FEEDS])


def requires_product() -> Column:
    return F.col("feed").isin([feed.name for feed in FEEDS if feed.has_product])


def wrap_in_raw_envelope(
    exported: DataFrame, feed: Feed, extracted_at: datetime
) -> DataFrame:
    """Cast exported records to the feed's raw schema, serializing structured payloads to JSON."""
    raw = exported.withColumn("extracted_at", utc.instant(extracted_at))
    if exported.schema["payload"].dataType.typeName() in ("struct", "map", "variant"):
        raw = raw.withColumn(
            "payload", F.to_json("payload", {"ignoreNullFields": "false"})
        )
    return raw.select(
        *(F.col(field.name).cast(field.dataType) for field in feed.raw_schema)
    )


def union_raw_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union the raw tables in ``tables`` into one DataFrame with the record schema."""

    def to_records(feed: Feed) -> DataFrame:
        product = (
            F.col("source_product") if feed.has_product else F.lit(None).cast("string")
        )
        key_cols = {"feed": F.lit(feed.name), "record_id": F.col(feed.id_column)}
        table = tables[feed.name].withColumns(key_cols | {"source_product": product})
        return table.select(*RECORD_COLUMNS)

    return reduce(
        DataFrame.unionByName,
        [to_records(feed) for feed in FEEDS if feed.name in tables],
    )


def to_raw_table(records: DataFrame, feed: Feed, *extra_cols: str) -> DataFrame:
    """Return one feed's records in its raw table schema, followed by ``extra_cols``."""
    feed_records = records.filter(F.col("feed") == feed.name).withColumnRenamed(
        "record_id", feed.id_column
    )
    return feed_records.select(*feed.raw_schema.names, *extra_cols)


def to_deletions(records: DataFrame) -> DataFrame:
    """Return tombstones, with null payloads, that delete these records from the raw tables."""
    tombstone_cols = {"payload": F.lit(None).cast("string"), "outcome": F.lit(DELETED)}
    return records.select(*RECORD_COLUMNS).withColumns(tombstone_cols)


def with_payload_digest(records: DataFrame) -> DataFrame:
    """Replace the payload with its SHA-256, to compare loads without shuffling payload text."""
    hashed = records.withColumn("payload", F.sha2("payload", 256))
    return hashed.withColumnRenamed("payload", "payload_sha256")


def not_null_constraints(
    record_id: Column, product_missing: Column
) -> dict[str, Column]:
    """Map each not-null constraint of the raw tables to its violation condition."""
    return {
        "null_id": record_id.isNull(),
        "null_tenant": F.col("tenant_id").isNull(),
        "null_product": product_missing,
        "null_event_time": F.col("source_event_time").isNull(),
        "null_payload": F.col("payload").isNull(),
    }


def record_not_null_constraints() -> dict[str, Column]:
    return not_null_constraints(
        F.col("record_id"), requires_product() & F.col("source_product").isNull()
    )


def has_invalid_json() -> Column:
    return F.expr(f"payload IS NOT NULL AND NOT {json_text.is_well_formed('payload')}")


def row_constraints(feed: Feed) -> dict[str, Column]:
    """Map each row-level constraint of the feed's raw table to its violation condition."""
    product_missing = (
        F.col("source_product").isNull() if feed.has_product else F.lit(False)
    )
    return not_null_constraints(F.col(feed.id_column), product_missing) | {
        INVALID_JSON: has_invalid_json()
    }


def count_duplicate_ids(records: DataFrame) -> DataFrame:
    """Count the rows beyond the first of each id, for each feed that has duplicate ids."""
    duplicates = (
        records.dropna(subset="record_id")
        .groupBy(*RECORD_KEY)
        .count()
        .filter("count > 1")
    )
    return duplicates.groupBy("feed").agg(F.sum(F.col("count") - 1).alias(DUPLICATE_ID))


def count_raw_violations(records: DataFrame) -> DataFrame:
    """Count the incoming records that violate each raw table constraint, including zero counts."""
    constraints = record_not_null_constraints() | {INVALID_JSON: has_invalid_json()}
    incoming = records.filter(is_known_feed())
    violations = incoming.groupBy("feed").agg(
        *(F.count_if(constraints[name]).alias(name) for name in constraints)
    )
    all_feeds = records.sparkSession.range(1).select(
        F.explode(F.lit([feed.name for feed in FEEDS])).alias("feed")
    )
    return (
        violations.unionByName(count_duplicate_ids(incoming), allowMissingColumns=True)
        .unionByName(all_feeds, allowMissingColumns=True)
        .unpivot("feed", [*constraints, DUPLICATE_ID], "rule", "rows")
        .groupBy("feed", "rule")
        .agg(F.coalesce(F.sum("rows"), F.lit(0)).alias("violating_rows"))
    )


def ingest_summary(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each raw table's row count and latest extraction time (null for an empty table)."""
    summaries = [
        tables[feed.name].agg(
            F.lit(feed.name).alias("feed"),
            F.count("*").alias("stored_rows"),
            F.max("extracted_at").alias("extracted_at"),
        )
        for feed in FEEDS
    ]
    return reduce(DataFrame.unionByName, summaries)


def lookup_payloads(
    tables: Mapping[str, DataFrame], ids: Mapping[Feed, Collection[str]]
) -> DataFrame:
    """Return the raw records with the given ids.

    The id filter is pushed down to the Parquet scans. Raw tables in a warehouse have Bloom
    filters and sorted files, so the scans read only the pages that contain the ids.
    """
    filtered_tables = {
        feed.name: tables[feed.name].filter(
            F.col(feed.id_column).isin(list(record_ids))
        )
        for feed, record_ids in ids.items()
    }
    return union_raw_tables(filtered_tables).drop("extracted_at")
