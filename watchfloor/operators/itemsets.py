"""Frequent itemset mining over detections, to find candidates for correlation rules."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchfloor.functions import utc
from watchfloor.operators import joins
from watchfloor.operators.inventory import HOST_KEY
from watchfloor.sources import scratch


def frequent_detection_sets(
    alerts: DataFrame,
    min_support: float = 0.005,
    min_host_days: int = 3,
    max_size: int = 4,
) -> DataFrame:
    """Find sets of two or more ``product:detection`` items that co-occur on enough host-days.

    Mining uses PrefixSpan on single-basket sequences. Unlike FP-growth it can stop at
    ``max_size``, which matters because a busy host's baskets contain nearly every detection.
    """
    host_day_key = (*HOST_KEY, "event_date")
    item = F.concat("source_product", F.lit(":"), "detection_name").alias("item")
    detections = scratch.spool(
        alerts.select(*HOST_KEY, utc.to_utc_date("event_at").alias("event_date"), item)
        .dropna()
        .distinct()
    )
    host_day_count = detections.select(*host_day_key).distinct().count()
    min_count = max(
        min_host_days, math.ceil(Fraction(str(min_support)) * host_day_count)
    )

    # Prune infrequent items first, so basket size is bounded by the number of frequent items.
    frequent_items = (
        detections.groupBy("item").count().filter(F.col("count") >= min_count)
    )
    baskets, metrics = scratch.measure(
        joins.join_aggregate(
            detections, frequent_items.select("item"), ["item"], "left_semi"
        )
        .groupBy(*host_day_key)
        .agg(F.collect_list("item").alias("items"))
        .filter(F.array_size("items") > 1)
        .select(F.array("items").alias("sequence")),
        baskets=F.count("*"),
    )
    # Subtract 0.5 so that PrefixSpan's floating-point threshold rounds to exactly min_count.
    basket_support = (min_count - 0.5) / max(metrics["baskets"], min_count)
    prefix_span = PrefixSpan(minSupport=basket_support, maxPatternLength=max_size)
    return (
        prefix_span.findFrequentSequentialPatterns(baskets)
        .select(
            F.sort_array(F.flatten("sequence")).alias("detections"),
            F.col("freq").alias("host_days"),
            F.try_divide("freq", F.lit(host_day_count)).alias("support"),
        )
        .filter((F.array_size("detections") > 1) & (F.col("host_days") >= min_count))
    )
