"""The landing zone: stores each collector delivery once, under its feed or in quarantine.

::

    <root>/destination=<feed or quarantine>/extracted_date=<UTC date>/*.parquet
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from watchfloor.feeds import DELIVERY_SCHEMA
from watchfloor.functions import utc
from watchfloor.operators import deliveries as delivery_ops
from watchfloor.plans.ingest import QUARANTINE_TABLE
from watchfloor.sources.files import StoragePath, create_append_writer

_PARTITION_COLUMNS = ("destination", "extracted_date")
_LANDED_SCHEMA = (
    StructType(list(DELIVERY_SCHEMA))
    .add("copies", "long")
    .add("reason", "string")
    .add("destination", "string")
    .add("extracted_date", "date")
)


def read_landed(spark: SparkSession, root: str) -> DataFrame:
    """Read the landed deliveries as received, each with its quarantine ``reason``, if any.

    ``copies`` is the number of times a delivery appeared in the batch that landed it.
    """
    if not StoragePath(spark, root).exists():
        return spark.createDataFrame([], _LANDED_SCHEMA)
    return spark.read.schema(_LANDED_SCHEMA).parquet(root)


def land_deliveries(deliveries: DataFrame, root: str) -> None:
    """Validate and append the deliveries that aren't in the landing zone yet.

    The write is idempotent: the landed data is the only state, so retrying a failed batch appends
    exactly the missing rows. Duplicates share an extraction date, so only the partitions for the
    batch's dates are scanned.
    """
    batch_df = deliveries.withColumn("extracted_date", utc.to_utc_date("extracted_at"))
    new_df = delivery_ops.deduplicate_deliveries(batch_df)
    if partition_paths := _list_existing_partitions(batch_df, root):
        existing_ids = deliveries.sparkSession.read.schema("delivery_id long").parquet(
            *partition_paths
        )
        new_df = new_df.join(existing_ids, "delivery_id", "left_anti")
    destination = F.when(F.col("reason").isNull(), F.col("feed")).otherwise(
        QUARANTINE_TABLE
    )
    routed_df = delivery_ops.with_quarantine_reason(new_df).withColumn(
        "destination", destination
    )
    create_append_writer(routed_df.hint("rebalance", *_PARTITION_COLUMNS)).partitionBy(
        *_PARTITION_COLUMNS
    ).parquet(root)


def _list_existing_partitions(batch_df: DataFrame, root: str) -> list[str]:
    """Return the existing partition paths for the batch's extraction dates."""
    root_path = StoragePath(batch_df.sparkSession, root)
    if not root_path.names("destination=*"):
        return []
    dates = [
        str(day) for (day,) in batch_df.select("extracted_date").distinct().collect()
    ]
    return root_path.glob(f"destination=*/extracted_date={{{','.join(dates)}}}")
