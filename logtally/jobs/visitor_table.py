"""Maintain a cumulative visitor table by upserting each new load of records.

A load appends one row per visitor it contains and leaves other visitors untouched. A visitor's rows
are merged on read and periodically compacted in storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from logtally.reports.visitors import count_visitor_days
from logtally.sources.versioned import VersionedTable

_SCHEMA = "visitor string, first_day date, last_day date, requests bigint, first_load int, last_load int"


class VisitorTable:
    """Table with one row per visitor, where ``change`` is the row's change type in the latest load."""

    def __init__(self, spark: SparkSession, folder: str):
        self._table = VersionedTable(spark, folder, _SCHEMA, combine=_combine)

    def upsert(self, records_df: DataFrame, load: str) -> None:
        """Upsert the records. Does nothing if a load with this name was already merged."""
        day = col("day")
        load_number = lit(self._table.commits + 1)
        updates_df = count_visitor_days(records_df).withColumns(
            {
                "first_day": day,
                "last_day": day,
                "requests": col("count"),
                "first_load": load_number,
                "last_load": load_number,
            }
        )
        self._table.append(load, _combine(updates_df))

    def read(self) -> DataFrame:
        """Return the current snapshot of the table."""
        latest_load = self._table.commits
        change_type = when(col("first_load") == latest_load, "inserted").when(
            col("last_load") == latest_load, "updated"
        )
        return (
            self._table.read()
            .withColumn("change", change_type.otherwise("unchanged"))
            .drop("first_load", "last_load")
        )


def _combine(rows: DataFrame) -> DataFrame:
    return rows.groupBy("visitor").agg(
        F.min("first_day").alias("first_day"),
        F.max("last_day").alias("last_day"),
        F.sum("requests").alias("requests"),
        F.min("first_load").alias("first_load"),
        F.max("last_load").alias("last_load"),
    )
