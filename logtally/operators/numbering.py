"""Consecutive global row numbers, without moving the whole table into a single partition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count

from logtally.storage import materialize


def with_row_numbers(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add ``output_col``, the zero-based row number in ``order_by`` order. Ties are broken arbitrarily.

    Rows are range-partitioned, numbered within each partition and materialized, which keeps the numbers stable
    even if executors are lost. Each partition is then offset by the row count of the preceding partitions.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    indexed_df = materialize(
        sorted_df.selectExpr(
            "struct(*) AS row",
            "spark_partition_id() AS part",
            "monotonically_increasing_id() AS place",
        )
    )
    # One row per partition, so both the window and the broadcast are bounded by the configured partition count.
    partition_stats = indexed_df.groupBy("part").agg(
        count("*").alias("size"), F.max("place").alias("last_place")
    )
    last_row_number = F.sum("size").over(Window.orderBy("part")) - 1
    offsets = partition_stats.select(
        "part", (last_row_number - col("last_place")).alias("shift")
    )
    return indexed_df.join(broadcast(offsets), "part").select(
        "row.*", (col("place") + col("shift")).alias(output_col)
    )
