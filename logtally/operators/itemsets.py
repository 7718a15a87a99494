"""Mine frequent pairs and triples of items level by level, as in Apriori (Agrawal and Srikant, 1994).

Spark's FPGrowth cannot limit itemset length, so a few crawlers with the same long visit
would make it enumerate every subset of that visit.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_intersect,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    posexplode,
    size,
    sort_array,
    try_divide,
)

from logtally.storage import materialize


def find_frequent_itemsets(
    basket_items: DataFrame, item_col: str, min_support: Fraction, min_baskets: int = 1
) -> DataFrame:
    """Return the sorted ``items`` of each frequent pair and triple, with ``baskets``, ``support`` and ``lift``.

    All columns of ``basket_items`` except ``item_col`` form the basket key. Only frequent items are collected
    into arrays, so an array has at most (mean basket size / min_support) items, however large the basket is.
    """
    basket_cols = [column for column in basket_items.columns if column != item_col]
    basket_items = materialize(
        basket_items.withColumnRenamed(item_col, "item").distinct()
    )
    total_baskets = basket_items.select(basket_cols).distinct().count()
    is_frequent = col("baskets") >= max(
        min_baskets, math.ceil(total_baskets * min_support)
    )

    frequent_items_df = materialize(
        basket_items.groupBy("item")
        .agg(count("*").alias("baskets"))
        .filter(is_frequent)
    )
    baskets_df = materialize(
        basket_items.join(frequent_items_df, "item", "left_semi")
        .groupBy(basket_cols)
        .agg(sort_array(collect_list("item")).alias("rest"))
        .filter(size("rest") > 1)
        .groupBy("rest")
        .agg(count("*").alias("copies"))
    )

    def count_frequent(df: DataFrame, *item_cols: str) -> DataFrame:
        return (
            df.groupBy(*item_cols)
            .agg(F.sum("copies").alias("baskets"))
            .filter(is_frequent)
        )

    first_items_df = _explode_next_item(baskets_df, "a")
    pairs_df = materialize(
        count_frequent(first_items_df.withColumn("b", explode("rest")), "a", "b")
    )
    extensions_df = pairs_df.groupBy(col("a").alias("item")).agg(
        collect_list("b").alias("partners")
    )

    def prune_candidates(df: DataFrame, join_key: str) -> DataFrame:
        joined_df = df.join(extensions_df.withColumnRenamed("item", join_key), join_key)
        return joined_df.withColumn("rest", array_intersect("rest", "partners")).drop(
            "partners"
        )

    second_items_df = _explode_next_item(prune_candidates(first_items_df, "a"), "b")
    triples_df = count_frequent(
        prune_candidates(second_items_df, "b").withColumn("c", explode("rest")),
        "a",
        "b",
        "c",
    )

    itemsets_df = pairs_df.unionByName(triples_df, allowMissingColumns=True)
    expected_support = lit(1.0)
    for col_name in "abc":
        itemsets_df = itemsets_df.join(
            frequent_items_df.toDF(col_name, f"baskets_{col_name}"), col_name, "left"
        )
        expected_support *= coalesce(
            _fraction_of_total(f"baskets_{col_name}", total_baskets), lit(1.0)
        )
    support = _fraction_of_total("baskets", total_baskets)
    return itemsets_df.select(
        array_compact(array("a", "b", "c")).alias("items"),
        "baskets",
        support.alias("support"),
        (support / expected_support).alias("lift"),
    )


def _explode_next_item(df: DataFrame, output_col: str) -> DataFrame:
    """Explode ``rest`` into ``output_col``, keeping only the subsequent items in each row's ``rest``."""
    exploded_df = df.select("*", posexplode("rest").alias("place", output_col))
    return exploded_df.withColumn(
        "rest", F.slice("rest", col("place") + 2, size("rest"))
    ).drop("place")


def _fraction_of_total(column: str, total: int) -> Column:
    return try_divide(col(column), lit(total))
