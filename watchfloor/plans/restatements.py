"""Report the KPI values restated by late or updated records, after publishing or as a dry run."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchfloor.feeds import Feed
from watchfloor.layers import STAGING_TABLE_BY_FEED
from watchfloor.operators import dashboard, records, staging
from watchfloor.operators import deliveries as delivery_ops
from watchfloor.parallel import run_parallel, map_parallel
from watchfloor.plans.analytics import KPI_INPUTS, AnalyticsTables
from watchfloor.plans.warehouse import Warehouse
from watchfloor.rules import DEFAULT_RULES, Rules
from watchfloor.sources import scratch


def get_restatements_since(warehouse: Warehouse, snapshot_number: int) -> DataFrame:
    """Return the KPI values that differ between an earlier analytics snapshot and the current one."""
    earlier = warehouse.analytics.release(snapshot_number)
    current = warehouse.analytics.published()
    return dashboard.kpi_restatements(earlier["kpi_monthly"], current["kpi_monthly"])


def preview_restatements(
    raw: Mapping[str, DataFrame], deliveries: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the KPI values that would change if the deliveries were merged into the raw tables.

    Nothing is published. Stored payloads are parsed once and reused for both sides of the diff.
    """
    spark = deliveries.sparkSession
    feeds = list(KPI_INPUTS)

    def find_changes() -> DataFrame:
        valid_df = delivery_ops.accepted(deliveries, feeds)
        valid_df, metrics = scratch.measure(valid_df, scratch.spool, rows=F.count("*"))
        raw_tables = {feed.name: raw[feed.name] for feed in feeds}
        return scratch.spool(
            delivery_ops.changes(raw_tables, valid_df, metrics["rows"])
        )

    changes, before = run_parallel(
        spark, find_changes, lambda: AnalyticsTables(raw, rules).staged_once(KPI_INPUTS)
    )

    def apply_changes(feed: Feed) -> DataFrame:
        changed_df = records.to_raw_table(changes, feed)
        unchanged_df = before.staged(feed).join(changed_df, feed.id_column, "left_anti")
        return unchanged_df.unionByName(
            staging.stage(feed, changed_df, *KPI_INPUTS[feed])
        )

    def compute_monthly_kpis(tables: AnalyticsTables) -> DataFrame:
        return tables.monthly(*dashboard.RESTATED_MEASURES)

    after = AnalyticsTables(
        {STAGING_TABLE_BY_FEED[feed]: apply_changes(feed) for feed in feeds}, rules
    )
    return dashboard.kpi_restatements(
        *map_parallel(spark, compute_monthly_kpis, [before, after])
    )
