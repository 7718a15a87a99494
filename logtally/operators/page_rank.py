"""Block-partitioned PageRank with few shuffles.

Scores are proportional to the expected visits x that solve x = 1 + Ax, where A holds the transition
probabilities. Nodes are range-partitioned into blocks by name, because most links of a site stay
within a directory (Kamvar et al., "Exploiting the Block Structure of the Web", 2003). In each iteration,
a task solves its block locally, and only cross-block contributions are shuffled. The next iteration starts
from the combination of recent iterates that minimizes the residual (Anderson acceleration; Anderson, 1965).
"""

from __future__ import annotations

import math
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from logtally.storage import materialize, release, stored

EDGES_PER_TASK = 1_000_000
_ANDERSON_HISTORY_SIZE = 8


@stored
def page_rank(
    nodes: DataFrame,
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-9,
    links_per_task: int = EDGES_PER_TASK,
) -> DataFrame:
    """Compute each ``node``'s ``score`` from edges with ``source``, ``target`` and ``weight``. Scores sum to 1.

    Iterates until another step would change the scores by less than ``tolerance`` in total. Edges are
    partitioned once and cached, with those of high-degree nodes split into several shards. Every iteration is
    materialized, so a lost executor costs at most one iteration, and only sums are collected to the driver.
    """
    if not 0 <= damping < 1 or not 0 < tolerance < 1:
        raise ValueError(
            f"damping must be in [0, 1) and tolerance in (0, 1), not {damping} and {tolerance}"
        )
    outgoing = (
        nodes.selectExpr("node", "0 AS weight")
        .union(edges.select("source", "weight"))
        .groupBy("node")
    )
    degrees = materialize(
        outgoing.agg(F.sum("weight").alias("outflow"), F.count("*").alias("size"))
    )
    num_nodes, total_size = degrees.selectExpr("count(*)", "sum(size)").first()
    if not num_nodes:
        return degrees.selectExpr("node", "0D AS score")
    num_blocks = math.ceil(total_size / links_per_task)
    node_blocks = materialize(
        _assign_blocks(
            degrees, num_blocks, math.ceil(total_size / num_nodes), links_per_task
        )
    )
    transitions = materialize(_build_transition_edges(node_blocks, edges, damping))

    # A zero-probability self-loop carries each node's visits through the join and retains nodes with no in-edges.
    self_loops = node_blocks.selectExpr(
        "node", "node AS target", "0L AS share", "0D AS chance"
    )
    cross_edges = self_loops.union(
        transitions.filter("NOT is_inside").select(self_loops.columns)
    )
    cross_edges = cross_edges.repartition(num_blocks, "node", "share").persist()
    local_edges = (
        transitions.filter("is_inside")
        .select("block", "node", "target", "chance")
        .repartition(num_blocks, "block")
        .persist()
    )
    try:
        return _iterate_until_converged(
            node_blocks, local_edges, cross_edges, damping, tolerance
        )
    finally:
        local_edges.unpersist()
        cross_edges.unpersist()


def _assign_blocks(
    degrees: DataFrame, num_blocks: int, avg_size: int, links_per_task: int
) -> DataFrame:
    """Assign each node a ``block`` and an edge shard count (``shares``), weighting the ranges by node degree."""
    return (
        degrees.selectExpr("*", f"explode(sequence(1, size, {avg_size}))")
        .repartitionByRange(num_blocks, "node")
        .selectExpr(
            "node",
            "outflow",
            f"ceil(size / {links_per_task}) AS shares",
            "spark_partition_id() AS block",
        )
        .distinct()
    )


def _build_transition_edges(
    node_blocks: DataFrame, edges: DataFrame, damping: float
) -> DataFrame:
    """Return each edge's transition probability (``chance``), shard (``share``), ``block`` and ``is_inside`` flag."""
    return (
        edges.selectExpr("source AS node", "target", "weight")
        .join(node_blocks, "node")
        .join(
            node_blocks.selectExpr("node AS target", "block AS target_block"), "target"
        )
        .selectExpr(
            *("node", "target", "block", "block = target_block AS is_inside"),
            "pmod(xxhash64(target), shares) AS share",
            f"coalesce(try_divide(weight, outflow) * {damping}D, 0) AS chance",
        )
    )


def _iterate_until_converged(
    node_blocks: DataFrame,
    local_edges: DataFrame,
    cross_edges: DataFrame,
    damping: float,
    tolerance: float,
) -> DataFrame:
    """Run fixed-point iteration on each node's ``inflow`` from other blocks and return the normalized scores."""
    max_local_steps = math.ceil(math.log(tolerance / 100, damping)) if damping else 1

    # A nested function is serialized with its tasks, so executors do not need this package installed.
    def solve_block(block: pa.Table, edges: pa.Table) -> pa.Table:
        sources, targets = (
            pc.index_in(edges[endpoint], block["node"]).to_numpy()
            for endpoint in ("node", "target")
        )
        visits = base_visits = 1 + block["inflow"].to_numpy()
        probabilities = edges["chance"].to_numpy()
        for _ in range(max_local_steps):
            previous_visits = visits
            visits = base_visits + np.bincount(
                targets, visits[sources] * probabilities, len(base_visits)
            )
            if np.abs(visits - previous_visits).sum() < tolerance / 100 * visits.sum():
                break
        return block.append_column("visits", pa.array(visits))

    state = node_blocks.selectExpr(
        "*",
        *(
            f"cast(array() AS array<double>) AS {name}"
            for name in ("arrivals", "errors")
        ),
    )
    mixing_weights, error_bound = [], None
    for iteration in count(1):
        inflow_sql = (
            " + ".join(
                f"{weight}D * arrivals[{lag}]"
                for lag, weight in enumerate(mixing_weights)
            )
            or "0D"
        )
        estimates = state.selectExpr(
            "node", "block", "shares", f"{inflow_sql} AS inflow"
        )
        cogrouped = estimates.groupBy("block").cogroup(local_edges.groupBy("block"))
        inflows = (
            cogrouped.applyInArrow(
                solve_block, estimates.selectExpr("*", "double(NULL) AS visits").schema
            )
            .selectExpr("node", "visits", "explode(sequence(0, shares - 1)) AS share")
            .hint("shuffle_hash")
            .join(cross_edges, ["node", "share"])
            .groupBy("target")
            .agg(
                expr("sum(visits * chance) AS arrived"),
                expr("max(visits) FILTER (WHERE node = target)"),
            )
            .toDF("node", "arrived", "visits")
        )
        next_state = (
            inflows.hint("merge")
            .join(state.drop("visits"), "node")
            .selectExpr(
                *("node", "block", "shares", "visits"),
                f"slice(array_prepend(arrivals, arrived), 1, {_ANDERSON_HISTORY_SIZE}) AS arrivals",
                f"slice(array_prepend(errors, arrived - ({inflow_sql})), 1, {_ANDERSON_HISTORY_SIZE}) AS errors",
            )
        )
        previous_state, state, lags = (
            state,
            materialize(next_state),
            range(min(iteration, _ANDERSON_HISTORY_SIZE)),
        )
        release(previous_state)
        inner_products = (f"sum(errors[{i}] * errors[{j}])" for i in lags for j in lags)
        total_visits, error, *inner_products = state.selectExpr(
            "sum(visits)", "sum(abs(errors[0]))", *inner_products
        ).first()
        if error < tolerance * total_visits:
            return state.select("node", (col("visits") / total_visits).alias("score"))
        # Plain iteration is guaranteed to shrink the error by the damping factor. Fall back to it if mixing is slower.
        error_bound = damping * error_bound if error_bound else error
        mixing_weights = (
            _anderson_weights(np.reshape(inner_products, (len(lags), -1)))
            if error < error_bound
            else [1.0]
        )


def _anderson_weights(gram_matrix: np.ndarray) -> list[float]:
    """Return weights summing to 1 that minimize the norm of the combined residuals, given their Gram matrix."""
    scales = np.diag(gram_matrix) ** -0.5
    weights = scales * np.linalg.solve(
        gram_matrix * np.outer(scales, scales) + 1e-10 * np.eye(len(scales)), scales
    )
    return (weights / weights.sum()).tolist()
