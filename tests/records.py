"""Builders for small raw tables and deliveries. All names, hosts and ids are synthetic test data."""

from __future__ import annotations

import itertools
import json
from collections.abc import Iterable
from dataclasses import dataclass, field
from datetime import UTC, datetime, timedelta
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from watchfloor.feeds import (
    ALERTS,
    CASES,
    DELIVERIES_TABLE,
    DELIVERY_SCHEMA,
    FEEDS,
    RUNS,
    SYSTEMS,
    TARGET_SCHEMA,
)

Record = dict[str, Any]

EPOCH = datetime(1970, 1, 1)
LOADED_AT = datetime(2025, 1, 1)


def at(timestamp: str | datetime) -> datetime:
    """Return a UTC timestamp as a naive datetime, the form used to compare results."""
    return (
        datetime.fromisoformat(timestamp) if isinstance(timestamp, str) else timestamp
    )


def to_iso(time: str | datetime | None) -> str | None:
    return time and at(time).isoformat(timespec="microseconds") + "Z"


def to_epoch_millis(time: str | datetime | None) -> int | None:
    return time and (at(time) - EPOCH) // timedelta(milliseconds=1)


def to_epoch_seconds(time: str | datetime | None) -> int | None:
    return time and (at(time) - EPOCH) // timedelta(seconds=1)


def make_audit_trail(
    *entries: tuple[str | datetime, str | None, str | None]
) -> dict[str, Any]:
    """Build an audit trail from (time, user, action) entries."""
    return {
        f"{to_epoch_seconds(time)}.{at(time).microsecond:06d}": {
            "user": user,
            "action": action,
        }
        for time, user, action in entries
    }


def record(
    feed: str, record_id: str, tenant: str, product: str | None, payload: Any
) -> Record:
    """Build a raw record for any feed. String payloads are stored verbatim."""
    return {
        "feed": feed,
        "record_id": record_id,
        "tenant_id": tenant,
        "source_product": product,
        "source_event_time": datetime(2024, 6, 1),
        "extracted_at": LOADED_AT,
        "payload": payload,
    }


def alert(record_id: str, product: str, tenant: str = "a", **payload: Any) -> Record:
    return record(ALERTS.name, record_id, tenant, product, payload)


def make_generic_alert(
    record_id: str,
    time: str | datetime | None,
    host: str | None = "h1",
    *,
    name: str | None = "rule",
    product: str = "SentinelOne",
    tenant: str = "a",
    verdict: str | None = None,
    severe: bool = False,
    agent: str | None = None,
) -> Record:
    """Build an alert in the payload format used for all products except FortiSIEM and FortiEDR."""
    return alert(
        record_id,
        product,
        tenant,
        createdAt=to_iso(time),
        agentId=agent,
        agentRealtimeInfo={"agentComputerName": host},
        threatInfo={
            "threatName": name,
            "analystVerdict": verdict,
            "confidenceLevel": "malicious" if severe else "suspicious",
        },
    )


def case(record_id: str, tenant: str = "a", **payload: Any) -> Record:
    return record(CASES.name, record_id, tenant, None, payload)


def run(record_id: str, tenant: str = "a", **payload: Any) -> Record:
    return record(RUNS.name, record_id, tenant, None, payload)


def system(record_id: str, tenant: str = "a", **payload: Any) -> Record:
    return record(SYSTEMS.name, record_id, tenant, "FortiSIEM", payload)


def delivery(
    delivery_id: int, polled_at: str | datetime, content: Record, **overrides: Any
) -> Record:
    return (
        content
        | {"delivery_id": delivery_id, "extracted_at": at(polled_at)}
        | overrides
    )


def _write(rows: Iterable[Record], schema: StructType, path: Path) -> None:
    def serialize(name: str, value: Any) -> Any:
        if isinstance(value, datetime):
            return value.replace(tzinfo=UTC)
        return (
            json.dumps(value)
            if name == "payload" and isinstance(value, dict | list)
            else value
        )

    serialized_rows = [
        {name: serialize(name, value) for name, value in row.items()} for row in rows
    ]
    pq.write_table(pa.Table.from_pylist(serialized_rows, to_arrow_schema(schema)), path)


def write_deliveries(deliveries: Iterable[Record], path: Path) -> str:
    _write(deliveries, DELIVERY_SCHEMA, path)
    return str(path)


@dataclass
class DataSet:
    stored: list[Record] = field(default_factory=list)
    deliveries: list[Record] = field(default_factory=list)

    def __getitem__(self, record_id: str) -> Record:
        return next(row for row in self.stored if row["record_id"] == record_id)

    def write(self, output_dir: Path) -> str:
        for feed in FEEDS:
            feed_records = [row for row in self.stored if row["feed"] == feed.name]
            rows = [row | {feed.id_column: row["record_id"]} for row in feed_records]
            _write(rows, feed.raw_schema, output_dir / f"{feed.name}.parquet")
        write_deliveries(self.deliveries, output_dir / f"{DELIVERIES_TABLE}.parquet")
        self._write_targets(output_dir / "resolution_targets.parquet")
        return str(output_dir)

    def _write_targets(self, path: Path) -> None:
        """Write each tenant's resolution targets: one renewed, one corrected, two severities omitted."""
        targets = [
            ("medium", 1, 600),
            ("medium", 3, 60),
            ("high", 2, 5),
            ("High", 2, 3000),
        ]
        tenants = sorted({row["tenant_id"] for row in self.stored} - {None})
        tenant_targets = enumerate(itertools.product(tenants, targets))
        rows = [
            (target_id, tenant, severity, datetime(2024, month, 1), minutes)
            for target_id, (tenant, (severity, month, minutes)) in tenant_targets
        ]
        _write(
            (dict(zip(TARGET_SCHEMA.names, row)) for row in rows), TARGET_SCHEMA, path
        )
