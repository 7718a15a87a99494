"""Ingest a folder of delivered log files into a table of lines, and list the files skipped as unreadable."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc, col

from logtally.sources import csv_reports, log_files
from logtally.sources.tables import write_table


def import_log_files(
    spark: SparkSession, log_folder: str, output_dir: str
) -> DataFrame:
    """Write ``lines`` (Parquet) and ``skipped_files`` (CSV), and return ``file_name`` and ``value`` of readable lines."""
    lines_df = write_table(
        log_files.read_delivered_files(spark, log_folder),
        posixpath.join(output_dir, "lines"),
    )
    skipped_df = lines_df.filter(~col("readable")).select("file_name")
    csv_reports.write_csv(
        skipped_df, posixpath.join(output_dir, "skipped_files"), [asc("file_name")]
    )
    return lines_df.filter("readable").select("file_name", "value")
