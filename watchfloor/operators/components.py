"""Connected components by iterative graph contraction.

Each iteration splits the edges into partitions of bounded size. Each task finds the components of
its own edges, every node merges into the best-ranked root proposed by any task, and the resulting
self-loops are dropped. Ranks are re-randomised in each iteration, so the number of iterations is
logarithmic in the graph's size, regardless of its diameter (Bögeholz, Brand and Todor, "In-database
connected component analysis", 2020). Partitioning on both endpoints avoids skew from hub nodes.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchfloor.operators import joins
from watchfloor.operators.sizing import ROWS_PER_TASK
from watchfloor.sources import scratch

# Pickle this module's functions by value, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _label_local_components(
    left: np.ndarray, right: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Label each zero-indexed node with the smallest index in its component."""
    root = np.arange(num_nodes)
    while len(left):
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(root, grandparent := root[root]):
            root = grandparent
        unmerged = root[left] != root[right]
        left = root[left[unmerged]]
        right = root[right[unmerged]]
    return root


def _propose_local_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Map each node in a partition to the best-ranked node of its local component."""
    batches = list(batches)
    if not batches:
        return
    edges = pa.Table.from_batches(batches)
    endpoints = pa.chunked_array(
        edges["left"].chunks + edges["right"].chunks
    ).combine_chunks()
    ranks = np.concatenate([edges["left_rank"], edges["right_rank"]])
    # Index the nodes in rank order, so a component's smallest index is its best-ranked node.
    rank_order = np.argsort(ranks, kind="stable")
    encoded = endpoints.take(rank_order).dictionary_encode()
    node_indices = np.empty_like(rank_order)
    node_indices[rank_order] = encoded.indices
    nodes = encoded.dictionary
    roots = _label_local_components(*np.split(node_indices, 2), len(nodes))
    yield pa.record_batch([nodes, nodes.take(roots)], ["node", "root"])


def _replace_with_roots(
    df: DataFrame, column: str, root_mapping: DataFrame
) -> DataFrame:
    """Replace each node in ``column`` with its root, leaving unmapped nodes unchanged."""
    joined = df.join(root_mapping.toDF(column, "new_name"), column, "left")
    return joined.withColumn(column, F.coalesce("new_name", column)).select(*df.columns)


def connected_components(
    edges: DataFrame, edges_per_task: int = ROWS_PER_TASK
) -> DataFrame:
    """Map each ``node`` of a ``left``/``right`` edge list to the ``root`` of its component.

    Node IDs may be numeric, string or binary. Nodes connected only to themselves or to null are
    omitted.
    """
    node_type = edges.schema["left"].dataType.simpleString()
    previous_mappings: list[DataFrame] = []
    while True:
        endpoints = [
            F.least("left", "right").alias("left"),
            F.greatest("left", "right").alias("right"),
        ]
        distinct_edges = (
            edges.filter(F.col("left") != F.col("right")).select(*endpoints).distinct()
        )
        edges, metrics = scratch.measure(
            distinct_edges, scratch.spool, edges=F.count("*")
        )
        num_partitions = max(1, math.ceil(metrics["edges"] / edges_per_task))

        seed = F.lit(len(previous_mappings))
        root_mapping = scratch.spool(
            edges.repartition(num_partitions, "left", "right")
            .withColumns(
                {f"{side}_rank": F.xxhash64(seed, side) for side in ("left", "right")}
            )
            .mapInArrow(_propose_local_roots, f"node {node_type}, root {node_type}")
            .groupBy("node")
            .agg(F.min_by("root", F.xxhash64(seed, "root")).alias("root"))
        )
        if num_partitions == 1:
            break
        previous_mappings.append(root_mapping)
        edges = _replace_with_roots(
            _replace_with_roots(edges, "left", root_mapping), "right", root_mapping
        )

    for previous_mapping in reversed(previous_mappings):
        root_mapping = scratch.spool(
            _replace_with_roots(previous_mapping, "root", root_mapping)
        )
    return root_mapping


def group_by_shared_links(memberships: DataFrame, member: str, link: str) -> DataFrame:
    """Group members that share a link, directly or transitively.

    Returns each member of a group of two or more with ``group_id``, the group's smallest member,
    and ``group_size``. A link's members are connected to one representative rather than pairwise.
    Single-member links, usually the vast majority, are filtered out before iterating.
    """
    memberships = scratch.spool(memberships.select(member, link).dropna())
    representatives = (
        memberships.groupBy(link)
        .agg(F.min(member).alias("right"), F.max(member).alias("last"))
        .filter(F.col("right") != F.col("last"))
        .drop("last")
    )
    edges = joins.join_aggregate(memberships, representatives, [link], "inner")
    nodes = connected_components(edges.withColumnRenamed(member, "left"))
    groups = nodes.groupBy("root").agg(
        F.min("node").alias("group_id"), F.count("*").alias("group_size")
    )
    grouped_nodes = joins.join_aggregate(nodes, groups, ["root"], "inner")
    return grouped_nodes.select(F.col("node").alias(member), "group_id", "group_size")
