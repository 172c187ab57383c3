"""Definitions and envelope schemas for the four security operations centre feeds."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Alerting products, spelled as the connectors report them.
FORTI_SIEM = "FortiSIEM"
FORTI_EDR = "FortiEDR"
SENTINEL_ONE = "SentinelOne"


@dataclass(frozen=True)
class Feed:
    """A source feed whose raw table holds metadata columns and the product's JSON payload."""

    name: str
    id_column: str
    has_product: bool

    @property
    def raw_schema(self) -> StructType:
        product_fields = (
            [StructField("source_product", StringType())] if self.has_product else []
        )
        return StructType(
            [
                StructField(self.id_column, StringType()),
                StructField("tenant_id", StringType()),
                *product_fields,
                StructField("source_event_time", TimestampType()),
                StructField("extracted_at", TimestampType()),
                StructField("payload", StringType()),
            ]
        )

    @property
    def export_schema(self) -> StructType:
        """Schema of the source export. It omits ``extracted_at``, which is added at load time."""
        return StructType(
            [field for field in self.raw_schema if field.name != "extracted_at"]
        )


ALERTS = Feed("siem_alerts", "source_alert_id", has_product=True)
CASES = Feed("dfir_iris_cases", "source_case_id", has_product=False)
RUNS = Feed("shuffle_runs", "source_run_id", has_product=False)
SYSTEMS = Feed("customer_systems", "system_id", has_product=True)
FEEDS = (ALERTS, CASES, RUNS, SYSTEMS)

# Incremental records from any feed, polled by the collectors between full loads. Not yet validated.
DELIVERIES_TABLE = "collector_records"
DELIVERY_SCHEMA = StructType(
    [
        StructField("delivery_id", LongType()),
        StructField("feed", StringType()),
        StructField("record_id", StringType()),
        StructField("tenant_id", StringType()),
        StructField("source_product", StringType()),
        StructField("source_event_time", TimestampType()),
        StructField("extracted_at", TimestampType()),
        StructField("payload", StringType()),
    ]
)

# Incident resolution targets in minutes, per tenant and severity, effective from ``valid_from``.
TARGETS_TABLE = "resolution_targets"
TARGET_SCHEMA = StructType(
    [
        StructField("target_id", LongType()),
        StructField("tenant_id", StringType()),
        StructField("severity", StringType()),
        StructField("valid_from", TimestampType()),
        StructField("target_minutes", LongType()),
    ]
)
