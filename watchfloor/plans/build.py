"""Full builds of all analytics tables, starting from either the raw tables or the exports."""

from __future__ import annotations

import logging
from collections import ChainMap
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from watchfloor.feeds import FEEDS
from watchfloor.layers import ROLLUP_TABLES, STAGING_TABLE_BY_FEED, TABLES
from watchfloor.operators import kpis
from watchfloor.parallel import map_parallel
from watchfloor.plans.analytics import AnalyticsTables
from watchfloor.plans.ingest import reload_raw
from watchfloor.plans.layouts import LAYOUTS
from watchfloor.plans.warehouse import Warehouse
from watchfloor.rules import DEFAULT_RULES, Rules
from watchfloor.sources import readers, scratch
from watchfloor.sources.store import PendingSnapshot, Snapshot

log = logging.getLogger(__name__)

# Each layer's tables, in groups that can be written concurrently.
_BUILD_STEPS = {
    "staging": (tuple(STAGING_TABLE_BY_FEED.values()), ("stg_case_alert_links",)),
    "fact": (
        ("fact_incidents", "fact_alerts", "fact_customer_systems"),
        ("fact_automation_runs",),
    ),
    "rollup": (ROLLUP_TABLES,),
}
_MONTHLY_ROLLUPS = ("kpi_monthly", "alert_volume_by_source_monthly")


@dataclass(frozen=True)
class RefreshReport:
    extracted_at: datetime
    rows_loaded: dict[str, int]
    tables_built: dict[str, int]


def build_analytics(
    warehouse: Warehouse,
    raw: Mapping[str, DataFrame] | None = None,
    *,
    rules: Rules = DEFAULT_RULES,
    run_id: str | None = None,
    after_layer: Callable[[str], None] | None = None,
) -> Snapshot:
    """Rebuild the twelve staging, fact and rollup tables and publish them as one snapshot.

    Every payload is parsed once, and later layers read the output of earlier ones. A value that
    can't be cast to its type fails the build, which leaves the published tables unchanged.

    Args:
        raw: The four raw tables by name. Defaults to the warehouse's published raw tables.
        run_id: Makes the build resumable. Rerunning an interrupted build with the same id skips
            the layers that it had completed.
        after_layer: Called with the name of each layer once it is written.
    """
    raw = warehouse.raw.published() if raw is None else raw
    snapshot = draft_analytics(warehouse, raw, rules, run_id, after_layer).publish()
    log.info(
        "Built %s",
        ", ".join(f"{name} ({snapshot.rows_written(name)})" for name in TABLES),
    )
    return snapshot


@scratch.tidying_up()
def draft_analytics(
    warehouse: Warehouse,
    raw: Mapping[str, DataFrame],
    rules: Rules,
    run_id: str | None = None,
    after_layer: Callable[[str], None] | None = None,
) -> PendingSnapshot:
    """Write the same tables as ``build_analytics`` and return the snapshot unpublished."""
    is_warehouse_raw = isinstance(raw, Snapshot) and raw.root == warehouse.raw.root
    pending = warehouse.analytics.replacement(
        run_id,
        raw_release=raw.number if is_warehouse_raw else None,
        rules=asdict(rules),
    )

    for layer, groups in _BUILD_STEPS.items():
        if all(name in pending for group in groups for name in group):
            log.info("Keeping the %s tables of an earlier attempt", layer)
            continue
        for group in groups:
            _write_tables_in_parallel(
                pending,
                group,
                AnalyticsTables(ChainMap(pending.snapshot(), raw), rules),
            )
        if run_id is not None:
            pending.save_progress(run_id)
        if after_layer is not None:
            after_layer(layer)
    return pending


def _write_tables_in_parallel(
    pending: PendingSnapshot, names: Sequence[str], tables: AnalyticsTables
) -> None:
    """Write tables concurrently, first materializing shared inputs that need a full alert scan."""
    if "fact_alerts" in names:
        tables = tables.sieved_once(pending.rows_written("stg_cases"))
    sources = dict.fromkeys(names, tables)
    if "kpi_monthly" in names:
        alert_counts = scratch.spool(kpis.monthly_alert_counts(tables["fact_alerts"]))
        sources |= dict.fromkeys(
            _MONTHLY_ROLLUPS, tables.given(fact_alerts=alert_counts)
        )

    def write_table(name: str) -> None:
        pending.write(name, sources[name][name], LAYOUTS[name])

    map_parallel(pending.root.spark, write_table, names)


def refresh_warehouse(
    spark: SparkSession,
    exports: str,
    root: str,
    *,
    extracted_at: datetime | None = None,
    rules: Rules = DEFAULT_RULES,
    run_id: str | None = None,
    after_layer: Callable[[str], None] | None = None,
) -> RefreshReport:
    """Load the four feeds' export files and, if the load succeeds, rebuild the analytics.

    An interrupted refresh is safe to rerun. With the same ``run_id``, it also skips the load and
    the layers that it had completed.

    Args:
        exports: The directory containing one export per feed.
        root: The warehouse's root directory.
        extracted_at: The extraction time to record. Defaults to the current time.
    """
    warehouse = Warehouse(spark, root)
    raw = warehouse.raw.current()
    if run_id is None or raw.notes.get("run_id") != run_id:
        export_dfs = readers.read_exports(spark, exports)
        raw = reload_raw(
            warehouse, export_dfs, extracted_at or datetime.now(UTC), run_id
        )
    snapshot = build_analytics(
        warehouse, raw, rules=rules, run_id=run_id, after_layer=after_layer
    )
    return RefreshReport(
        extracted_at=datetime.fromisoformat(raw.notes["extracted_at"]),
        rows_loaded={feed.name: raw.rows_written(feed.name) for feed in FEEDS},
        tables_built={name: snapshot.rows_written(name) for name in TABLES},
    )
