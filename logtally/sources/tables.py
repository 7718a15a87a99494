"""Schemas and I/O for the site's Parquet tables, stored in one folder as ``<name>.parquet``."""

from __future__ import annotations

import posixpath
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

SCHEMAS = {
    # One row per delivery of a raw line; redelivered lines keep the same line_id.
    "access_log": "line_id bigint, server string, received_at timestamp, value string",
    # Raw bytes of rotated log files; content is null after a failed transfer.
    "log_files": "file_id bigint, file_name string, modified_at timestamp, content binary",
    # Records parsed by a legacy loader; any column may be null.
    "request_archive": "visitor string, date string, method string, url string, response_code string",
    # One row per configured run of the report job.
    "report_settings": (
        "settings_id bigint, number_of_results int, write_corrupt boolean, "
        "filter_response_codes array<string>, log_location string"
    ),
    # Manually assigned labels; is_robot is null if undecided.
    "visitor_labels": "visitor string, is_robot boolean, reviewed_on date",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, avoiding a schema inference job."""
    return spark.read.schema(SCHEMAS[name]).parquet(
        posixpath.join(data_dir, f"{name}.parquet")
    )


def write_table(df: DataFrame, folder: str) -> DataFrame:
    """Overwrite the Parquet table in ``folder`` with ``df`` and return a DataFrame that reads it back."""
    df.write.parquet(folder, mode="overwrite")
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate without running a job.

    For file sources and materialized caches, this is the measured size.
    """
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def can_broadcast(df: DataFrame) -> bool:
    """Return whether the planner would broadcast ``df`` in a join, avoiding a shuffle of the other side."""
    return (
        estimate_size_bytes(df)
        <= df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def read_folders(
    spark: SparkSession, folders: Sequence[str], schema: str, base: str | None = None
) -> DataFrame:
    """Read Parquet files from ``folders``, returning an empty DataFrame if no folders are given.

    If ``base`` is set, partition columns are discovered from the folder names below it.
    """
    if not folders:
        return (
            spark.range(0)
            .select(lit(None).cast(StructType.fromDDL(schema)).alias("row"))
            .select("row.*")
        )
    reader = spark.read.schema(schema)
    if base:
        return reader.option("basePath", base).parquet(*folders)
    return reader.option("recursiveFileLookup", True).parquet(*folders)
