"""Streaming ingestion of delivered log files into tables of records, rejected lines and unreadable files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, when

from logtally import storage
from logtally.operators.parsing import RECORD_COLUMNS, classify
from logtally.sources.tables import read_folders
from logtally.streaming.base import StreamJob

# Columns of each output table, in addition to file_name and line_class.
_TABLE_COLUMNS = {"records": RECORD_COLUMNS, "rejected": ("value",), "unreadable": ()}


class FileIngest(StreamJob):
    """Consumes ``stream_delivered_files`` and appends to ``tables/batch=<number>/table=<name>``.

    A single write populates all three tables, so each file is decompressed only once. A replayed batch overwrites its own folder.
    """

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        is_readable = col("readable")
        is_record = col("visitor").isNotNull()
        classify(batch_df).select(
            "file_name",
            when(is_readable, col("line_class"))
            .otherwise("unreadable")
            .alias("line_class"),
            *RECORD_COLUMNS,
            when(~is_record, col("value")).alias("value"),
            when(is_record, "records")
            .when(is_readable, "rejected")
            .otherwise("unreadable")
            .alias("table"),
        ).write.option("partitionOverwriteMode", "static").parquet(
            self.path("tables", f"batch={batch_id}"),
            mode="overwrite",
            partitionBy="table",
        )

    def table(self, name: str) -> DataFrame:
        """Read the ``records``, ``rejected`` or ``unreadable`` table."""
        schema = ", ".join(
            f"{column} string"
            for column in ("file_name", "line_class", *_TABLE_COLUMNS[name])
        )
        folders = storage.find(
            self.spark, self.path("tables", "batch=*", f"table={name}")
        )
        return read_folders(self.spark, folders, schema)

    def read(self) -> DataFrame:
        """Count the stored ``lines`` per file and line class. An unreadable file gets one row with a count of zero."""
        records_df, rejected_df, unreadable_df = (
            self.table(name).select("file_name", "line_class")
            for name in _TABLE_COLUMNS
        )
        line_count = count_if(col("line_class") != "unreadable").alias("lines")
        return (
            records_df.unionByName(rejected_df)
            .unionByName(unreadable_df)
            .groupBy("file_name", "line_class")
            .agg(line_count)
        )
