"""Load raw log lines into a typed request table and quarantine the lines that cannot be loaded.

Both tables are written in a single pass and a single commit, so they always reflect the same load::

    <folder>/table=requests/day=2024-01-31/
    <folder>/table=quarantine/
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from logtally.functions import lines as line
from logtally.operators.parsing import with_request_columns

_REQUEST_COLUMNS = ("visitor", "method", "url", "ts", "day", "status", "bytes")
_SCHEMA = (
    "line_id bigint, outcome string, visitor string, method string, url string, ts timestamp, "
    "status int, bytes bigint, raw_line string, table string, day date"
)


def sort_out(lines: DataFrame) -> DataFrame:
    """Classify each line by ``outcome``, with typed columns if ``loaded`` and the original ``raw_line`` otherwise.

    A rejected line's outcome is ``bad_time`` if it is a record without a valid timestamp, else its line class.
    """
    is_loaded = col("day").isNotNull()
    tokens = col("tokens")
    outcome = (
        when(is_loaded, "loaded")
        .when(line.is_record(tokens), "bad_time")
        .otherwise(line.line_class(tokens))
    )
    return with_request_columns(lines).select(
        "line_id",
        outcome.alias("outcome"),
        *_REQUEST_COLUMNS,
        when(~is_loaded, col("value")).alias("raw_line"),
    )


def load_requests(lines: DataFrame, folder: str) -> None:
    """Overwrite both tables, then verify that their combined row count matches the input."""
    target_table = when(col("outcome") == "loaded", "requests").otherwise("quarantine")
    (
        sort_out(lines)
        .withColumn("table", target_table)
        .hint("rebalance", "day")
        .write.option("partitionOverwriteMode", "static")
        .parquet(folder, mode="overwrite", partitionBy=["table", "day"])
    )
    output_count = read_load_results(lines.sparkSession, folder).count()
    input_count = lines.count()
    if output_count != input_count:
        raise RuntimeError(
            f"{input_count} lines came in, but {output_count} rows are stored in {folder}"
        )


def read_load_results(spark: SparkSession, folder: str) -> DataFrame:
    """Read both tables as one DataFrame with the output schema of ``sort_out``."""
    return _read(spark, folder).select(
        "line_id", "outcome", *_REQUEST_COLUMNS, "raw_line"
    )


def read_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Read the request table. Filters on ``day`` benefit from partition pruning."""
    return (
        _read(spark, folder)
        .filter(col("table") == "requests")
        .select("line_id", *_REQUEST_COLUMNS)
    )


def read_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Read the quarantined lines with their rejection reasons."""
    rejected_df = _read(spark, folder).filter(col("table") == "quarantine")
    return rejected_df.select("line_id", col("outcome").alias("reason"), "raw_line")


def _read(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(_SCHEMA).parquet(folder)
