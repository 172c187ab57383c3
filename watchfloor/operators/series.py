"""Gap-filled time series per tenant, and distributed row numbering."""

from __future__ import annotations

from itertools import accumulate
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from watchfloor.operators import joins
from watchfloor.sources import scratch

# monotonically_increasing_id() stores the row index within a partition in its lower 33 bits.
_ROWS_PER_PARTITION_ID = 2**33


def fill_calendar(
    df: DataFrame, period_col: str, unit: Literal["day", "month"]
) -> DataFrame:
    """Fill gaps so that every tenant has a row for each period in the overall date range.

    ``df`` has one row per ``tenant_id`` and ``period_col`` date; its other columns are measures,
    which are 0 in the added rows. A row with a null period only ensures its tenant is included.
    Each row generates the missing periods up to its tenant's next row, which avoids joining a
    date spine and keeps a tenant's window to at most one row per period.
    """
    measure_cols = [
        name for name in df.columns if name not in ("tenant_id", period_col)
    ]
    epoch_day = F.unix_date(period_col)
    df, bounds = scratch.measure(df, first=F.min(epoch_day), last=F.max(epoch_day))
    min_date, max_date = (
        F.date_from_unix_date(F.lit(bounds[key])) for key in ("first", "last")
    )

    step = F.expr(f"INTERVAL 1 {unit}")
    current_period = F.col(period_col)
    window = Window.partitionBy("tenant_id").orderBy(period_col)
    prev_period = F.lag(current_period).over(window)
    next_period = F.lead(current_period).over(window)
    spans = df.withColumns(
        {
            "span_from": F.when(prev_period.isNull(), min_date).otherwise(
                current_period
            ),
            "span_to": F.coalesce(next_period - step, max_date),
            "needed": current_period.isNotNull() | next_period.isNull(),
        }
    ).filter("needed")

    if unit == "day":
        num_steps = F.date_diff("span_to", "span_from")
        add_periods = F.date_add
    else:
        num_steps = F.months_between("span_to", "span_from").cast("int")
        add_periods = F.add_months
    filled_period = add_periods("span_from", "steps")
    return spans.withColumn("steps", F.explode(F.sequence(F.lit(0), num_steps))).select(
        filled_period.alias(period_col),
        "tenant_id",
        *(
            F.when(filled_period == current_period, F.col(name))
            .otherwise(0)
            .alias(name)
            for name in measure_cols
        ),
    )


def running_total(amount: Column | str, period_col: str) -> Column:
    """Return each tenant's inclusive cumulative sum. Expects one row per tenant and period."""
    window = Window.partitionBy("tenant_id").orderBy(period_col)
    return F.sum(amount).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


def with_row_number(df: DataFrame, *order: Column | str) -> DataFrame:
    """Sort the rows and prepend a 1-based ``position`` column.

    An unpartitioned window would sort in a single task. Instead, each range partition numbers its
    own rows and offsets them by the row counts of the preceding partitions.
    """
    sorted_df = scratch.checkpoint(
        df.orderBy(*order).withColumns(
            {"part": F.spark_partition_id(), "row_id": F.monotonically_increasing_id()}
        )
    )
    sizes = dict(sorted_df.groupBy("part").count().collect())
    offsets = accumulate(
        (sizes.get(partition_id, 0) for partition_id in range(max(sizes, default=0))),
        initial=1,
    )
    position = (
        F.get(F.lit(list(offsets)), "part") + F.col("row_id") % _ROWS_PER_PARTITION_ID
    )
    return sorted_df.select(position.alias("position"), *df.columns)


def with_group_row_number(
    df: DataFrame, group_col: str, *order: Column | str
) -> DataFrame:
    """Like ``with_row_number``, but restart at 1 in each non-null group, which may span tasks."""
    numbered_df = with_row_number(df, group_col, *order)
    group_starts = numbered_df.groupBy(group_col).agg(
        F.min("position").alias("first_position")
    )
    position = (F.col("position") - F.col("first_position") + 1).alias("position")
    return joins.join_aggregate(numbered_df, group_starts, [group_col], "inner").select(
        position, *df.columns
    )
