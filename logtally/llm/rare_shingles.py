"""Prune near-duplicate candidates in large groups of texts by their rarest shingles, without generating pairs.

All shingle sets are sorted in one global order, rarest first. The overlap of two sets is limited to the shingles
from their first common one onward. Each position in a set therefore bounds the size of a matching set, and
late positions allow no match at all. These are the prefix and positional filters of Xiao et al., "Efficient
Similarity Joins for Near Duplicate Detection" (2008). The bound is exact. Pages built from the same template
have their unique shingles sorted first, so too few remain after the first shared one to reach the threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    monotonically_increasing_id,
    size,
    struct,
)

from logtally.llm.batches import map_blocks
from logtally.llm.linking import contract_edges
from logtally.llm.minhash import MinHash
from logtally.operators.graphs import connected_components
from logtally.storage import materialize, release, stored


@stored
def regroup(method: MinHash, texts: DataFrame, members: DataFrame) -> DataFrame:
    """Split each ``group`` into smaller groups, preserving every matching pair whose ``root`` values differ.

    ``members`` also has ``node`` and ``size``, and ``texts`` has ``node`` and ``payload``. Members that cannot
    be in such a pair are dropped. The member likely to match the most others gets the lowest ``rank``.
    """
    prefixes = _explode_prefix_shingles(
        method,
        members.select("group", "node", "size", "root").distinct().join(texts, "node"),
    )

    # The smaller set of a matching pair satisfies its own size bound, so a shingle needs at least one such set.
    # Materialize the aggregates so that Spark can split the skewed join on a frequent shingle.
    eligible_by_shingle = prefixes.filter("n_shingles <= room").groupBy("shingle")
    size_bounds = materialize(
        eligible_by_shingle.agg(
            F.min("n_shingles").alias("smallest"), F.max("room").alias("most_room")
        )
    )
    within_bounds = materialize(
        prefixes.join(size_bounds, "shingle").filter(
            "smallest <= room AND n_shingles <= most_room"
        )
    )
    shingle_stats = within_bounds.groupBy("shingle").agg(
        F.min("node").alias("first"),
        count("*").alias("holders"),
        (F.min("root") < F.max("root")).alias("is_open"),
    )
    candidates = materialize(
        within_bounds.join(materialize(shingle_stats.filter("is_open")), "shingle")
    )

    edges = contract_edges(candidates.select("node", "first").toDF("source", "target"))
    groups = connected_components(edges).toDF("node", "group")
    rank = F.min(struct((-col("holders")).alias("fewer_holders"), "place")).alias(
        "rank"
    )
    return candidates.groupBy("node", "size", "root").agg(rank).join(groups, "node")


def _explode_prefix_shingles(method: MinHash, members: DataFrame) -> DataFrame:
    """Return one row per ``shingle`` that could be the first a member shares with a matching set.

    ``place`` is the shingle's position, and ``room`` is the maximum number of shingles in such a matching set.
    """
    shingles = map_blocks(method.shingles, "array<bigint>", col("payload"))
    metadata_cols = {
        "number": monotonically_increasing_id(),
        "n_shingles": size("shingles").cast("long"),
    }
    shingle_sets = materialize(
        members.withColumn("shingles", shingles)
        .withColumns(metadata_cols)
        .drop("payload")
    )
    exploded = shingle_sets.selectExpr("*", "explode(shingles) AS own").selectExpr(
        "number", "own ^ xxhash64(group) AS shingle"
    )
    shared_shingles = materialize(
        exploded.groupBy("shingle").count().filter("count > 1")
    )
    sorted_by_frequency = expr(
        "sort_array(collect_list(struct(count, shingle))).shingle AS shared"
    )

    numerator, denominator = method.threshold.as_integer_ratio()
    prefixes = materialize(
        exploded.join(shared_shingles, "shingle")
        .groupBy("number")
        .agg(sorted_by_frequency)
        .selectExpr(
            "number",
            "bigint(size(shared)) AS n_shared",
            "posexplode(shared) AS (skipped, shingle)",
        )
        .join(shingle_sets.drop("shingles"), "number")
        .selectExpr(
            *("shingle", "node", "size", "root", "n_shingles"),
            "n_shingles - n_shared + skipped AS place",
            f"(n_shared - skipped) * {numerator + denominator} div {numerator} - n_shingles AS room",
        )
        .filter(f"room * {denominator} >= n_shingles * {numerator}")
    )
    release(shingle_sets, shared_shingles)
    return prefixes
