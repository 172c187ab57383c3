"""Operations along each key's timeline that never put a whole key in one task.

A timeline is cut into minutes. Each minute is processed on its own, and only its first and last
row meet those of the other minutes to pass values on: about a million rows a year at the most.
A key must have at most one row per instant.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from watchfloor.functions import utc
from watchfloor.sources import scratch


def _build_minute_windows(
    rows: DataFrame, keys: Sequence[str], time: str
) -> tuple[DataFrame, WindowSpec, WindowSpec]:
    """The rows with their minute's edges marked, a window over a minute and one over the edges."""
    within = Window.partitionBy(*keys, "minute").orderBy(time)
    marked = rows.withColumn("minute", utc.slot_of(time, 60)).withColumns(
        {
            "starts_minute": F.lag(time).over(within).isNull(),
            "ends_minute": F.lead(time).over(within).isNull(),
        }
    )
    stays_apart = F.when(
        ~F.col("starts_minute") & ~F.col("ends_minute"), F.col("minute")
    )
    return marked, within, Window.partitionBy(*keys, stays_apart).orderBy(time)


def filter_state_changes(
    rows: DataFrame, keys: Sequence[str], time: str, state: Column
) -> DataFrame:
    """Each key's first row and every row whose state differs from the row before it."""
    marked, within, across = _build_minute_windows(
        rows.withColumn("state", state), keys, time
    )

    def differs(window: WindowSpec) -> Column:
        return ~F.col("state").eqNullSafe(F.lag("state").over(window))

    # A minute's last row stays until the next minute's first has been compared with it.
    changed = F.when(F.col("starts_minute"), differs(across)).otherwise(
        F.col("changed")
    )
    return (
        marked.withColumn("changed", differs(within))
        .filter(F.col("changed") | F.col("ends_minute"))
        .withColumn("changed", changed)
        .filter("changed")
        .select(*rows.columns)
    )


def to_periods(
    rows: DataFrame,
    keys: Sequence[str],
    start: str,
    end: str,
    running_max: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add ``end``, the start of the key's next row, and maxima over its rows so far."""
    running_max = running_max or {}
    marked, within, across = _build_minute_windows(rows, keys, start)
    in_minute = {name: F.max(value).over(within) for name, value in running_max.items()}
    periods = marked.withColumns({end: F.lead(start).over(within), **in_minute})

    # A minute's last row learns where the next begins, and its first row what came before.
    next_start = F.when(F.col("ends_minute"), F.lead(start).over(across)).otherwise(
        F.col(end)
    )
    carried = {name: F.max(name).over(across) for name in running_max}
    periods = periods.withColumns({end: next_start, **carried})

    # The first row then passes that on to the rest of its minute.
    if running_max:
        periods = periods.withColumns(
            {name: F.max(name).over(within) for name in running_max}
        )
    return periods.select(*rows.columns, end, *running_max)


def with_running_totals(
    rows: DataFrame, keys: Sequence[str], time: str, totals: Mapping[str, str]
) -> DataFrame:
    """Add, for each name in ``totals``, the sum of a column over the key's rows up to this one."""
    marked, within, across = _build_minute_windows(rows, keys, time)
    earlier_edges = across.rowsBetween(Window.unboundedPreceding, -1)

    def total(amount: Column | str, window: WindowSpec) -> Column:
        return F.coalesce(F.sum(amount).over(window), F.lit(0))

    def carried(name: str) -> Column:
        earlier = total(F.when(F.col("ends_minute"), F.col(name)), earlier_edges)
        return F.when(F.col("starts_minute"), earlier)

    # A minute's first row learns the total of the minutes before, and passes it on.
    in_minute = {name: total(amount, within) for name, amount in totals.items()}
    return (
        marked.withColumns(in_minute)
        .withColumns({f"{name}_before": carried(name) for name in totals})
        .withColumns(
            {name: F.col(name) + total(f"{name}_before", within) for name in totals}
        )
        .select(*rows.columns, *totals)
    )


def join_period(
    events: DataFrame,
    periods: DataFrame,
    keys: Sequence[str],
    time: str,
    most_compared: int = 100,
) -> DataFrame:
    """Add the columns of the period that each event falls in, or nulls if its key has none.

    A key's periods follow one another, each from ``since`` to just before ``until``. An event is
    simply compared with them all if they are few. A key with more is sorted together with them.
    """
    keys = list(keys)
    details = F.struct(
        "since", *(name for name in periods.columns if name not in (*keys, "since"))
    )
    periods = scratch.spool(periods.select(*keys, details.alias("period")))
    too_many = periods.groupBy(*keys).count().filter(F.col("count") > most_compared)
    crowded, found = scratch.measure(too_many, scratch.spool, keys=F.count("*"))
    if found["keys"]:
        # Storing the marked rows also keeps their partitioning by key from being reused below.
        marks = crowded.select(*keys, F.lit(True).alias("crowded"))
        sides = [
            scratch.spool(side.join(marks, keys, "left")) for side in (events, periods)
        ]
        few = (side.filter("crowded IS NULL").drop("crowded") for side in sides)
        many = (side.filter("crowded").drop("crowded") for side in sides)
        located = _join_period_by_range(*few, keys, time).unionByName(
            _join_period_by_sort(*many, keys, time)
        )
    else:
        located = _join_period_by_range(events, periods, keys, time)
    return located.select(*events.columns, "period.*")


def _join_period_by_range(
    events: DataFrame, periods: DataFrame, keys: list[str], time: str
) -> DataFrame:
    renamed = {key: f"period_{key}" for key in keys}
    at = F.col(time)
    since = F.col("period.since")
    until = F.col("period.until")
    inside = [F.col(key) == F.col(renamed[key]) for key in keys]
    inside += [since <= at, until.isNull() | (at < until)]
    joined = events.join(periods.withColumnsRenamed(renamed), inside, "left")
    return joined.drop(*renamed.values())


def _join_period_by_sort(
    events: DataFrame, periods: DataFrame, keys: list[str], time: str
) -> DataFrame:
    instants = (
        periods.withColumn(time, F.col("period.since"))
        .unionByName(events.select(*keys, time), allowMissingColumns=True)
        .groupBy(*keys, time)
        .agg(F.max("period").alias("starting"))
    )
    last_started = to_periods(
        instants, keys, time, "next", {"period": F.col("starting")}
    )
    return events.join(
        last_started.select(*keys, time, "period"), [*keys, time], "left"
    )
