"""Merge all servers' logs into one time-ordered gzip log per UTC day, which the report job can read."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat,
    count,
    length,
    monotonically_increasing_id,
    struct,
    when,
)

from logtally import storage
from logtally.functions import times
from logtally.operators.parsing import with_request_columns

_SORT_COLUMNS = ("utc_day", "time", "line_id", "value")
_BYTE_ORDER_MARK = "\ufeff"
# monotonically_increasing_id stores the row number within the partition in the low 33 bits.
_ROW_NUMBER_MASK = (1 << 33) - 1


def write_archive(lines: DataFrame, folder: str) -> None:
    """Deduplicate lines on ``line_id`` and ``value`` and overwrite the matching ``utc_day=<day>`` partitions.

    Lines are ordered by request timestamp, falling back to the earliest ``received_at``. A large day
    is sorted across multiple tasks, and the output file names sort in line order.
    """
    # Duplicates share a request timestamp, so lines can be parsed once, before the shuffle that all steps reuse.
    parsed_df = with_request_columns(lines.select("line_id", "value", "received_at"))
    deduped_df = parsed_df.groupBy("line_id", "value").agg(
        F.min(coalesce("ts", "received_at")).alias("time")
    )
    dated_df = deduped_df.withColumn("utc_day", times.utc_day(col("time")))

    # Readers strip a leading byte-order mark (BOM), so prepend another if a file's first line already starts with one.
    has_bom = col("value").startswith(_BYTE_ORDER_MARK)
    sort_key = struct(*_SORT_COLUMNS)
    is_first_in_file = (
        monotonically_increasing_id().bitwiseAND(_ROW_NUMBER_MASK) == 0
    ) | sort_key.eqNullSafe(col("first"))
    (
        # Broadcast the first lines (at most one per day); a shuffle join would send each day's lines to one task.
        dated_df.join(
            broadcast(_find_first_lines_with_bom(dated_df)), "utc_day", "left"
        )
        .repartitionByRange(*_SORT_COLUMNS)
        .sortWithinPartitions(*_SORT_COLUMNS)
        .select(
            "utc_day",
            concat(
                when(is_first_in_file & has_bom, _BYTE_ORDER_MARK).otherwise(""),
                "value",
            ),
        )
        .write.options(partitionOverwriteMode="dynamic", compression="gzip")
        .partitionBy("utc_day")
        .mode("overwrite")
        .text(folder)
    )


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Read the archived lines, each with its 1-based ``position`` in that day's log."""
    if not storage.find_last_path(spark, posixpath.join(folder, "utc_day=*")):
        return spark.createDataFrame([], "utc_day date, position bigint, value string")
    # Gzip files are not splittable, so the lines of each file get consecutive ids.
    raw_df = spark.read.schema("value string, utc_day date").text(folder)
    numbered_df = storage.materialize(
        raw_df.select(
            "*",
            col("_metadata.file_name").alias("file"),
            monotonically_increasing_id().alias("number"),
        )
    )
    cumulative_lines = F.sum("lines").over(
        Window.partitionBy("utc_day").orderBy(length("file"), "file")
    )
    offsets_df = (
        numbered_df.groupBy("utc_day", "file")
        .agg(count("*").alias("lines"), F.max("number").alias("last"))
        .select("utc_day", "file", (cumulative_lines - col("last")).alias("shift"))
    )
    position = (col("number") + col("shift")).alias("position")
    return numbered_df.join(offsets_df, ["utc_day", "file"]).select(
        "utc_day", position, "value"
    )


def _find_first_lines_with_bom(dated_df: DataFrame) -> DataFrame:
    """Return each day's ``first`` line if that line starts with a byte-order mark.

    Comparing whole lines requires a sort, so only lines at the day's earliest timestamp are compared,
    and only if one of them has a BOM.
    """
    bom_time = when(col("value").startswith(_BYTE_ORDER_MARK), col("time"))
    min_times_df = dated_df.groupBy("utc_day").agg(
        F.min("time").alias("time"), F.min(bom_time).alias("marked_time")
    )
    bom_times_df = min_times_df.filter(col("time") == col("marked_time")).select("time")
    earliest_df = dated_df.join(broadcast(bom_times_df), "time", "left_semi")
    first_lines_df = earliest_df.groupBy("utc_day").agg(
        F.min(struct(*_SORT_COLUMNS)).alias("first")
    )
    return first_lines_df.filter(col("first.value").startswith(_BYTE_ORDER_MARK))
