"""Split a corpus into contiguous shards of nearly equal size in bytes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    floor,
    least,
    lit,
    octet_length,
    xxhash64,
)

from logtally.llm.batches import unique_column_name
from logtally.llm.prefix_sums import with_prefix_sums


def stored_size(text: Column | str) -> Column:
    """Return the UTF-8 byte length of ``text`` (0 for null) plus one separator byte."""
    return coalesce(octet_length(text), lit(0)).cast("long") + 1


def assign_shards(
    df: DataFrame, shards: int, order_by: Sequence[Column], size: Column
) -> DataFrame:
    """Add each row's zero-based ``shard`` and its ``slot``, a consecutive zero-based index within that shard.

    Rows are sorted by ``order_by`` and their cumulative size is split into equal ranges. Each row is assigned
    to the range containing its midpoint, so no shard deviates from its target size by more than the largest
    row. With fewer rows than shards, or one very large row, some shards are empty. ``size`` must be positive.

    Tied and duplicate rows each get a distinct slot. Empty input returns no rows. All columns
    are shuffled once, so pass only keys and sizes if you only need the assignment.
    """
    if shards < 1:
        raise ValueError(f"shards must be at least 1, not {shards}")
    size_col, prefix_sums_col, first_row_col = (
        unique_column_name(df, base_name)
        for base_name in ("own_size", "earlier", "first_row")
    )
    midpoint = col(prefix_sums_col)["size"] + col(size_col) / 2
    shard = least(
        floor(midpoint / col(prefix_sums_col)["total"] * shards), lit(shards - 1)
    ).cast("int")
    sharded = with_prefix_sums(
        df.withColumn(size_col, size), order_by, col(size_col), prefix_sums_col
    ).withColumn("shard", shard)
    shard_offsets = sharded.groupBy("shard").agg(
        F.min(col(prefix_sums_col)["rows"]).alias(first_row_col)
    )
    return (
        sharded.join(broadcast(shard_offsets), "shard")
        .withColumn("slot", col(prefix_sums_col)["rows"] - col(first_row_col))
        .drop(size_col, prefix_sums_col, first_row_col)
    )


def write_shards(documents: DataFrame, output_dir: str, shards: int) -> None:
    """Write the documents as Parquet to a new ``output_dir``, partitioned by shard and ordered by ``doc_id``.

    Null ids sort last. Null texts are sized as empty. ``slot`` gives the order within a shard.
    """
    order_by = [asc_nulls_last("doc_id"), xxhash64("text")]
    sharded = assign_shards(documents, shards, order_by, stored_size("text"))
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        output_dir
    )
