"""Exact percentiles of integers per group, without sorting a group in one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    expr,
    floor,
    inline,
    lit,
    signum,
    sqrt,
    struct,
    when,
)

from logtally.operators.joins import join_null_safe


def exact_percentiles(
    value_counts: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
) -> DataFrame:
    """Return the value at rank ceil(n * percent / 100) per group, for each ``{output column: percent}``.

    ``value_counts`` has the ``count`` of each distinct value in each group, and is read twice. Values are
    binned by their square root, which bounds both the number of bins and the values in a bin by about the
    square root of the range. Cumulative bin counts locate each rank, and only the matching bins are sorted.
    """
    binned_df = value_counts.withColumn(
        "bin", floor(signum(value_col) * sqrt(F.abs(value_col)))
    )
    group_window = Window.partitionBy(*keys)
    percentile_structs = [
        struct(lit(name).alias("name"), lit(p).alias("percent"))
        for name, p in percentiles.items()
    ]
    target_ranks = (
        binned_df.groupBy(*keys, "bin")
        .agg(F.sum("count").alias("in_bin"))
        .withColumns(
            {
                "before": F.sum("in_bin").over(group_window.orderBy("bin"))
                - col("in_bin"),
                "total": F.sum("in_bin").over(group_window),
            }
        )
        .select("*", inline(array(*percentile_structs)))
        .withColumn("place", expr("(total * percent + 99) div 100 - before"))
        .filter(col("place").between(1, col("in_bin")))
        .select(*keys, "bin", "name", "place")
    )
    is_rank_reached = F.sum("count").over(
        Window.partitionBy(*keys, "name").orderBy(value_col)
    ) >= col("place")
    return (
        join_null_safe(binned_df, target_ranks, [*keys, "bin"])
        .withColumn("reached", is_rank_reached)
        .filter("reached")
        .groupBy(*keys)
        .agg(
            *(
                F.min(when(col("name") == name, col(value_col))).alias(name)
                for name in percentiles
            )
        )
    )
