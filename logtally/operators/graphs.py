"""Iterative graph algorithms implemented as joins and aggregations.

Edges have the columns ``source`` and ``target``. Each iteration is materialized to shared storage and
replaces the previous one, which truncates lineage and limits the cost of a lost executor to one
iteration. Only scalars are collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    when,
)

from logtally.operators.joins import aggregate_for_skew_join
from logtally.storage import materialize, release

_STEPS_PER_PASS = 10


def shortest_paths(nodes: DataFrame, edges: DataFrame, origin: str) -> DataFrame:
    """Return each ``node`` with its breadth-first search ``depth`` from ``origin`` and its predecessor, ``via``.

    Both are null for unreachable nodes. There is no depth limit. Each iteration expands only the edges
    of the current frontier. The frontier is materialized, so Spark knows its size: it broadcasts
    a small frontier, and otherwise splits the skewed partitions of high-degree nodes.
    """
    edges_df = materialize(
        edges.select(col("source").alias("via"), col("target").alias("node"))
    )
    null_node = lit(None).cast(nodes.schema["node"].dataType)
    origin_df = nodes.filter(col("node") == origin)
    frontier_df = materialize(
        origin_df.select("node", null_node.alias("via"), lit(0).alias("depth"))
    )
    visited_df = frontier_df
    checkpoints = [frontier_df]
    depth = 0
    while not frontier_df.isEmpty():
        depth += 1
        if len(checkpoints) > _STEPS_PER_PASS:
            visited_df = materialize(visited_df)
            release(*checkpoints[:-1])
            checkpoints = [frontier_df, visited_df]
        outgoing_df = edges_df.join(frontier_df.select(col("node").alias("via")), "via")
        neighbours_df = outgoing_df.groupBy("node").agg(F.min("via").alias("via"))
        frontier_df = materialize(
            neighbours_df.join(visited_df, "node", "left_anti").withColumn(
                "depth", lit(depth)
            )
        )
        visited_df = visited_df.union(frontier_df)
        checkpoints = [*checkpoints, frontier_df]
    release(edges_df)
    return nodes.join(visited_df.select("node", "depth", "via"), "node", "left")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` that has an edge to another node with its ``component``, the smallest node in it.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). They never increase the edge count, and shorten long chains geometrically.
    """
    edges_df = materialize(
        edges.filter(col("source") != col("target"))
        .select(
            greatest("source", "target").alias("node"),
            least("source", "target").alias("lower"),
        )
        .distinct()
    )
    while not _is_star_forest(edges_df):
        previous_df = edges_df
        edges_df = materialize(_small_star(_large_star(edges_df)))
        release(previous_df)
    roots_df = edges_df.select(col("lower").alias("node"), "lower").distinct()
    return edges_df.unionByName(roots_df).withColumnRenamed("lower", "component")


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that endpoint's minimum neighbour, if it has a smaller one."""
    min_neighbour_df = aggregate_for_skew_join(
        edges, ["node"], F.min("lower").alias("lowest")
    ).withColumnRenamed("node", "middle")
    return (
        edges.withColumnRenamed("lower", "middle")
        .join(min_neighbour_df, "middle", "left")
        .select("node", coalesce("lowest", "middle").alias("lower"))
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to its minimum neighbour."""
    min_neighbour_df = aggregate_for_skew_join(
        edges, ["node"], F.min("lower").alias("lowest")
    )
    relinked_node = when(col("lower") == col("lowest"), col("node")).otherwise(
        col("lower")
    )
    return (
        edges.join(min_neighbour_df, "node")
        .select(relinked_node.alias("node"), col("lowest").alias("lower"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node is either a root or a leaf connected to exactly one root."""
    by_node = edges.unpivot([], ["node", "lower"], "role", "name").groupBy("name")
    degrees_df = by_node.agg(
        count_if(col("role") == "node").alias("downward"), count("*").alias("links")
    )
    return degrees_df.filter((col("downward") > 0) & (col("links") > 1)).isEmpty()
