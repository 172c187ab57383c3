"""Find alerts corroborated by other products on the same host at about the same time.

To avoid a self-join, each host's alerts are split into time buckets that also include nearby alerts
from adjacent buckets. Counts are then differences of running totals within a bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from watchfloor.functions import utc
from watchfloor.operators import joins
from watchfloor.operators.inventory import HOST_KEY
from watchfloor.operators.sizing import ROWS_PER_TASK
from watchfloor.sources import scratch

_ALERT_COLUMNS = ("source_alert_id", *HOST_KEY, "source_product", "event_at")
_CORROBORATION_COLUMNS = ("corroborating_alerts", "corroborating_products")
_TIME_BUCKET_KEY = (*HOST_KEY, "stretch")
_WINDOWS_PER_BUCKET = 16


def _with_corroboration_counts(
    df: DataFrame, partition_key: Sequence[str], window_micros: int
) -> DataFrame:
    """Count other products and their alerts within ``window_micros`` of each row's ``at``.

    ``at`` is in epoch microseconds, and ``alerts`` is the number of alerts a row represents. Each
    product's alerts are sessionised so that it stays in range for a whole session, which makes the
    distinct product count the number of sessions started minus the number ended.
    """
    event_micros = F.col("at")
    all_products_window = Window.partitionBy(*partition_key).orderBy(event_micros)
    product_window = Window.partitionBy(*partition_key, "source_product").orderBy(
        event_micros
    )

    def count_in_range(
        enter_column: str, exit_column: str, window: WindowSpec
    ) -> Column:
        entered = F.sum(enter_column).over(
            window.rangeBetween(Window.unboundedPreceding, window_micros)
        )
        exited = F.sum(exit_column).over(
            window.rangeBetween(Window.unboundedPreceding, -window_micros - 1)
        )
        return entered - F.coalesce(exited, F.lit(0))

    def flag_session_boundary(gap: Column) -> Column:
        return F.when(gap <= 2 * window_micros, 0).otherwise(1)

    sessionised = df.repartition(*partition_key).select(
        "*",
        flag_session_boundary(
            event_micros - F.lag(event_micros).over(product_window)
        ).alias("starts"),
        flag_session_boundary(
            F.lead(event_micros).over(product_window) - event_micros
        ).alias("ends"),
        count_in_range("alerts", "alerts", product_window).alias("own"),
    )
    return sessionised.select(
        *df.columns,
        (count_in_range("alerts", "alerts", all_products_window) - F.col("own")).alias(
            "corroborating_alerts"
        ),
        (count_in_range("starts", "ends", all_products_window) - 1).alias(
            "corroborating_products"
        ),
    )


def _corroborate_normal_buckets(alerts: DataFrame, window_micros: int) -> DataFrame:
    return _with_corroboration_counts(
        alerts.withColumn("alerts", F.lit(1)), _TIME_BUCKET_KEY, window_micros
    )


def _corroborate_skewed_buckets(alerts: DataFrame, window_micros: int) -> DataFrame:
    """Add corroboration counts to buckets too large for one task, split into ``slices`` phases.

    Time is divided into slots of ``window_micros``, and a timestamp's offset in its slot sets its
    phase. Both bounds of its window fall in that same phase, so a slot's segment of any other phase
    is entirely inside or outside the window. Each phase therefore needs only its own timestamps
    and one pre-aggregated row for each of those segments.
    """
    group_key = [*_TIME_BUCKET_KEY, "source_product", "slices"]
    num_phases = F.col("slices")
    slot_offset = F.pmod("at", F.lit(window_micros))
    phase = F.floor(slot_offset * num_phases / window_micros)

    timestamp_counts = alerts.groupBy(*group_key, "at").agg(
        F.count("*").alias("alerts")
    )
    segment_counts = (
        alerts.groupBy(*group_key, F.col("at") - slot_offset, phase)
        .agg(F.min("at").alias("at"), F.count("*").alias("alerts"))
        .select(*timestamp_counts.columns)
    )
    other_phases = F.array_remove(F.sequence(F.lit(0), num_phases - 1), phase)
    phase_rows = timestamp_counts.withColumn("phase", phase).unionByName(
        segment_counts.withColumn("phase", F.explode(other_phases))
    )
    counts = _with_corroboration_counts(
        phase_rows, [*_TIME_BUCKET_KEY, "phase"], window_micros
    ).filter(F.col("phase") == phase)
    return alerts.join(counts.drop("phase"), [*group_key, "at"])


def find_corroborated_alerts(
    alerts: DataFrame, within_minutes: int = 15, rows_per_task: int = ROWS_PER_TASK
) -> DataFrame:
    """Return corroborated alerts with their counts of corroborating alerts and products."""
    window_micros = within_minutes * utc.MICROS_PER_MINUTE
    event_micros = F.col("at")

    def floor_to_bucket(micros: Column) -> Column:
        return micros - F.pmod(micros, F.lit(_WINDOWS_PER_BUCKET * window_micros))

    buckets = F.array_distinct(
        F.array(
            floor_to_bucket(event_micros - window_micros),
            floor_to_bucket(event_micros + window_micros),
        )
    )
    bucketed = (
        scratch.spool(alerts.select(*_ALERT_COLUMNS))
        .dropna()
        .withColumn("at", F.unix_micros("event_at"))
        .withColumn("stretch", F.explode(buckets))
    )
    hot_keys = joins.find_hot_keys(bucketed, _TIME_BUCKET_KEY, rows_per_task)
    if hot_keys is None:
        with_counts = _corroborate_normal_buckets(bucketed, window_micros)
    else:
        tagged = bucketed.join(hot_keys, list(_TIME_BUCKET_KEY), "left")
        is_normal = F.col("slices").isNull()
        with_counts = _corroborate_normal_buckets(
            tagged.filter(is_normal), window_micros
        ).unionByName(
            _corroborate_skewed_buckets(tagged.filter(~is_normal), window_micros)
        )
    in_own_bucket = F.col("stretch") == floor_to_bucket(event_micros)
    return with_counts.filter(
        in_own_bucket & (F.col("corroborating_alerts") > 0)
    ).select(*_ALERT_COLUMNS, *_CORROBORATION_COLUMNS)
