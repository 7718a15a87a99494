"""Enforce a retention period on records while keeping their aggregates indefinitely.

Records are partitioned by day in the ``detail`` tier. Expiring a day rolls them up into counts per path
and response code in the ``summary`` tier, dropping visitors and query strings. Both tiers are updated in
one atomic commit, so an interrupted job never loses or double-counts a record.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, lit

from logtally.functions import addresses, times
from logtally.operators.parsing import RECORD_COLUMNS
from logtally.sources.versioned import NULL_PARTITION, VersionedTable, partition_name

DETAIL, SUMMARY = "detail", "summary"
_SCHEMA = f"tier string, day date, {', '.join(f'{name} string' for name in RECORD_COLUMNS)}, count bigint"


class IncompletePurgeError(RuntimeError):
    """Raised when the table is up to date but ``folders`` from an earlier run may still contain expired records."""

    def __init__(self, folders: list[str]):
        super().__init__(
            f"the retention period is not enforced until these folders are removed: {', '.join(folders)}"
        )
        self.folders = folders


class RecordStore:
    """Two-tier store of retained records and aggregates of expired records."""

    def __init__(self, spark: SparkSession, folder: str):
        partition_key = concat_ws("_", "tier", partition_name(col("day")))
        self._table = VersionedTable(spark, folder, _SCHEMA, partition_key)

    def add(self, records_df: DataFrame, load: str) -> None:
        """Append the records unchanged. Does nothing if a load with this name was already added."""
        extra_columns = {
            "tier": lit(DETAIL),
            "day": times.day_of(col("date")),
            "count": lit(1),
        }
        self._table.append(
            load, records_df.select(*RECORD_COLUMNS).withColumns(extra_columns)
        )

    def expire(self, before: date) -> None:
        """Roll up and remove records whose day is null or earlier than ``before``.

        Late-arriving records are added to the existing counts for their day. Other days are neither
        read nor written, and the operation is idempotent. Files of expired records are deleted
        immediately if this instance wrote them. Folders written by an earlier run are dropped from the
        table but not deleted. Every call raises ``IncompletePurgeError`` until the caller removes them.
        """
        expired_days = [
            day
            for day in self._days(DETAIL)
            if day == NULL_PARTITION or date.fromisoformat(day) < before
        ]
        if expired_days:
            self._table.rewrite(
                {f"{tier}_{day}" for tier in (DETAIL, SUMMARY) for day in expired_days},
                _summarize,
            )
        self._table.purge()
        if orphaned := [
            folder
            for folder in self._table.unused_folders()
            if folder.rpartition("=")[2].startswith(DETAIL)
        ]:
            raise IncompletePurgeError(orphaned)

    def records(self) -> DataFrame:
        """Return the unexpired records with their ``day``."""
        return self._table.read(
            [f"{DETAIL}_{day}" for day in self._days(DETAIL)]
        ).select("day", *RECORD_COLUMNS)

    def counts(self) -> DataFrame:
        """Return counts for both tiers, covering every record ever added. In the summary tier, ``url`` is a path."""
        group_keys = ["tier", "day", "visitor", "url", "response_code"]
        return self._table.read().groupBy(group_keys).agg(F.sum("count").alias("count"))

    def _days(self, tier: str) -> list[str]:
        return [
            name.removeprefix(f"{tier}_")
            for name in self._table.partitions
            if name.startswith(tier)
        ]


def _summarize(rows: DataFrame) -> DataFrame:
    """Aggregate detail records and existing summary rows into counts per day, path and response code."""
    path = addresses.path_of(col("url")).alias("url")
    null_string = lit(None).cast("string")
    counts_df = rows.groupBy("day", path, "response_code").agg(
        F.sum("count").alias("count")
    )
    return counts_df.withColumns(
        {
            "tier": lit(SUMMARY),
            "visitor": null_string,
            "date": null_string,
            "method": null_string,
        }
    )
