"""Compute global prefix sums without moving the table into a single partition."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, spark_partition_id, struct
from pyspark.sql.types import StructType

from logtally.storage import materialize


def with_prefix_sums(
    df: DataFrame, order_by: Sequence[Column], size_col: Column, output_col: str
) -> DataFrame:
    """Add a struct ``output_col`` with the count (``rows``) and ``size`` of preceding rows, and the ``total`` size.

    Rows are range-partitioned once by ``order_by``, summed per partition and materialized, so positions are stable
    even if executors are lost. Each partition then only needs the totals of the preceding partitions. Ties
    get consecutive positions in arbitrary order. ``output_col`` must not already exist.
    """
    partitioned_df = (
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .select(
            struct("*").alias("row"),
            spark_partition_id().alias("part"),
            size_col.cast("long").alias("size"),
        )
    )
    schema = (
        StructType(list(partitioned_df.schema))
        .add("earlier_rows", "long")
        .add("earlier_size", "long")
    )
    local_sums_df = materialize(
        partitioned_df.mapInArrow(_sum_within_partition, schema)
    )

    # One row per partition, so the configured partition count bounds both the global window and the broadcast.
    totals_df = local_sums_df.groupBy("part").agg(
        count("*").alias("rows"), F.sum("size").alias("size")
    )
    running_window = Window.orderBy("part")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets_df = totals_df.select(
        "part",
        (F.sum("rows").over(running_window) - col("rows")).alias("first_row"),
        (F.sum("size").over(running_window) - col("size")).alias("offset"),
        F.sum("size").over(full_window).alias("total"),
    )
    prefix_sums = struct(
        (col("first_row") + col("earlier_rows")).alias("rows"),
        (col("offset") + col("earlier_size")).alias("size"),
        "total",
    )
    return local_sums_df.join(broadcast(offsets_df), "part").select(
        "row.*", prefix_sums.alias(output_col)
    )


def _sum_within_partition(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    row_offset, size_offset = 0, 0
    for batch in batches:
        sizes = batch["size"].to_numpy()
        indexed_batch = batch.append_column(
            "earlier_rows", pa.array(row_offset + np.arange(len(batch)))
        )
        yield indexed_batch.append_column(
            "earlier_size", pa.array(size_offset + np.cumsum(sizes) - sizes)
        )
        row_offset = row_offset + len(batch)
        size_offset = size_offset + sizes.sum()
