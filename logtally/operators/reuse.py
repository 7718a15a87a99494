"""Reuse distances (LRU stack distances): the number of distinct items accessed since an item's last access.

The distances depend on a global row order, but each task processes only one block of it. The only
history a block needs is the list of items most recently accessed before it. Merging those lists is
associative, so a parallel prefix scan computes them for all blocks at once.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    lag,
    lit,
    monotonically_increasing_id,
    row_number,
    sequence,
    spark_partition_id,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from logtally.storage import materialize

# Each step of the prefix scan multiplies the lookback by this factor.
_FAN_IN = 8


def compute_reuse_distances(
    accesses: DataFrame,
    item_col: str,
    order_by: Sequence[str],
    carry_cols: Sequence[str],
    horizon: int,
    block_rows: int = 1_000_000,
) -> DataFrame:
    """Return each access's ``carry_cols`` and ``distance``, the number of distinct items since its item's last access.

    The distance is null for a first access, and where it is ``horizon`` or more. No two rows may tie in
    ``order_by``. ``accesses`` is read more than once, so materialize it if it is expensive to compute. A task
    holds about ``block_rows`` plus ``horizon`` rows, regardless of item skew.
    """
    if horizon < 1 or block_rows < 1:
        raise ValueError(
            f"horizon and block_rows must be at least 1, not {horizon} and {block_rows}"
        )
    num_blocks = max(math.ceil(accesses.count() / block_rows), 1)
    # Materialize so that the row positions stay stable even if executors are lost.
    indexed_df = materialize(
        accesses.repartitionByRange(num_blocks, *order_by)
        .sortWithinPartitions(*order_by)
        .select(
            spark_partition_id().alias("block"),
            monotonically_increasing_id().alias("place"),
            col(item_col).alias("item"),
            struct(*carry_cols).alias("use"),
        )
    )
    schema = StructType([indexed_df.schema["use"]]).add("distance", "long")

    def process_block(block: pa.Table) -> pa.Table:
        return _compute_block_distances(block).cast(to_arrow_schema(schema))

    previous_position = lag("place", default=-1).over(
        Window.partitionBy("block", "item").orderBy("place")
    )
    distances_df = (
        indexed_df.unionByName(
            _get_recent_items_before_block(indexed_df, num_blocks, horizon),
            allowMissingColumns=True,
        )
        .repartitionById(num_blocks, "block")
        .select("block", "place", previous_position.alias("previous"), "use")
        .groupBy("block")
        .applyInArrow(process_block, schema)
    )
    return distances_df.select(
        "use.*", when(col("distance") < horizon, col("distance")).alias("distance")
    )


def _get_recent_items_before_block(
    indexed_df: DataFrame, num_blocks: int, horizon: int
) -> DataFrame:
    """Return the ``horizon`` items most recently accessed before each block, with their last access positions."""
    block = col("block")
    recency_window = Window.partitionBy("block").orderBy(desc("place"))

    def keep_most_recent(df: DataFrame) -> DataFrame:
        last_accesses = (
            df.where(block < num_blocks)
            .groupBy("block", "item")
            .agg(F.max("place").alias("place"))
        )
        return (
            last_accesses.withColumn("age", row_number().over(recency_window))
            .where(col("age") <= horizon)
            .drop("age")
        )

    recent_items = keep_most_recent(indexed_df.withColumn("block", block + 1))
    stride = 1
    while stride < num_blocks - 1:
        target_blocks = sequence(block, block + (_FAN_IN - 1) * stride, lit(stride))
        recent_items = keep_most_recent(
            recent_items.select(explode(target_blocks).alias("block"), "item", "place")
        )
        stride = stride * _FAN_IN
    return recent_items


def _compute_block_distances(block: pa.Table) -> pa.Table:
    """Compute each distance in a block as the number of intervening accesses minus the duplicates among them."""
    block = block.sort_by("place")
    previous_positions = block["previous"].to_numpy()
    reuse_indices = np.flatnonzero(previous_positions >= 0)
    previous_indices = np.searchsorted(
        block["place"].to_numpy(), previous_positions[reuse_indices]
    )
    distances = np.zeros(len(block), np.int64)
    distances[reuse_indices] = (
        reuse_indices
        - previous_indices
        - 1
        - _count_preceding_greater(previous_indices)
    )
    result = pa.table(
        {
            "use": block["use"],
            "distance": pa.array(distances, mask=previous_positions < 0),
        }
    )
    return result.filter(block["use"].is_valid())


def _count_preceding_greater(values: np.ndarray) -> np.ndarray:
    """Count the preceding values greater than each value. Each inversion is counted at its highest differing bit."""
    counts = np.zeros(len(values), np.int64)
    order = np.arange(len(values))
    for bit in reversed(range(int(values.max(initial=0)).bit_length())):
        high_bits = values[order] >> bit
        is_set = (high_bits & 1).astype(bool)
        num_set_before = np.cumsum(is_set) - is_set
        is_group_start = np.diff(high_bits >> 1, prepend=-1) != 0
        counts[order] += (
            num_set_before - np.maximum.accumulate(num_set_before * is_group_start)
        ) * ~is_set
        order = np.concatenate([order[~is_set], order[is_set]])
    return counts
