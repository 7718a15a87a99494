"""Detection of visitors that request nearly the same pages, such as one crawler using several hostnames.

Visitors are compared by the Jaccard similarity of their sets of distinct ``.html`` URLs.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from logtally.operators.similarity import (
    group_equal_sets,
    find_leader_components,
    find_similar_leader_pairs,
)
from logtally.storage import materialize

DEFAULT_THRESHOLD = Fraction(1, 2)
DEFAULT_MIN_PAGES = 10
OWNERS_PER_CHUNK = 256


def similar_visitors(
    records: DataFrame,
    threshold: Fraction = DEFAULT_THRESHOLD,
    min_pages: int = DEFAULT_MIN_PAGES,
) -> DataFrame:
    """Return all visitor pairs with a ``similarity`` of at least ``threshold``, and their ``shared`` page count."""
    members, groups = _build_page_sets(records, min_pages)
    self_pairs = groups.filter(col("owner") != col("leader")).select(
        col("leader").alias("a"),
        col("leader").alias("b"),
        col("size").alias("shared"),
        lit(1.0).alias("similarity"),
    )
    pairs = find_similar_leader_pairs(members, groups, threshold).unionByName(
        self_pairs.distinct()
    )
    # Salt the join to avoid skew: replicate each large group of identical sets and split its matches across tasks.
    salt_counts = groups.groupBy(col("leader").alias("b")).agg(
        ceil(count("*") / OWNERS_PER_CHUNK).alias("shares")
    )
    left, right = (
        groups.select(col("leader").alias(side), col("owner").alias(f"owner_{side}"))
        for side in "ab"
    )
    salted_left = (
        pairs.join(salt_counts, "b")
        .join(left, "a")
        .withColumn("share", pmod(xxhash64("owner_a"), col("shares")))
    )
    all_salts = explode(sequence(lit(0), col("shares") - 1)).alias("share")
    replicated_right = right.join(salt_counts, "b").select("b", "owner_b", all_salts)
    num_partitions = int(records.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pairs = (
        salted_left.repartition(num_partitions, "b", "share")
        .hint("merge")
        .join(replicated_right, ["b", "share"])
    )
    return pairs.filter(
        (col("a") != col("b")) | (col("owner_a") < col("owner_b"))
    ).select(
        least("owner_a", "owner_b").alias("visitor_a"),
        greatest("owner_a", "owner_b").alias("visitor_b"),
        "shared",
        "similarity",
    )


def visitor_fleets(
    records: DataFrame,
    threshold: Fraction = DEFAULT_THRESHOLD,
    min_pages: int = DEFAULT_MIN_PAGES,
) -> DataFrame:
    """Assign each visitor that is similar to another to a ``fleet``, a connected component of the similarity graph.

    A fleet is identified by its minimum ``visitor`` value. Visitors with identical sets are never compared
    pairwise; they inherit the component of their group's representative (``leader``).
    """
    members, groups = _build_page_sets(records, min_pages)
    components = find_leader_components(members, groups, threshold).withColumnRenamed(
        "node", "leader"
    )
    assignments = groups.join(components, "leader", "left").select(
        col("owner").alias("visitor"), coalesce("component", "leader").alias("fleet")
    )
    fleet_stats = (
        assignments.join(records.groupBy("visitor").count(), "visitor")
        .groupBy("fleet")
        .agg(count("*").alias("members"), F.sum("count").alias("fleet_requests"))
        .filter(col("members") > 1)
    )
    return assignments.join(fleet_stats, "fleet").select(
        "visitor", "fleet", "members", "fleet_requests"
    )


def _build_page_sets(records: DataFrame, min_pages: int) -> tuple[DataFrame, DataFrame]:
    pages = records.filter(col("visitor").isNotNull() & col("url").endswith(".html"))
    members = materialize(
        pages.select(
            col("visitor").alias("owner"), col("url").alias("element")
        ).distinct()
    )
    return members, materialize(group_equal_sets(members, min_pages))
