"""Deduplicate log lines, regardless of how often or how late the collector redelivers them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, instr, lit, substr

from logtally import storage
from logtally.functions import times
from logtally.operators.joins import in_any_range
from logtally.sources.tables import can_broadcast, read_folders
from logtally.sources.versioned import partition_name
from logtally.streaming.base import StreamJob

_DEDUP_KEYS = ["line_id", "value"]
_SCHEMA = "line_id bigint, value string, day string, batch bigint"


class RedeliveryFilter(StreamJob):
    """Appends each distinct (``line_id``, ``value``) pair to ``lines/day=<day>/batch=<number>``.

    The output doubles as the deduplication state. Duplicates have the same text and therefore the same
    day partition, so only the batch's days and their ID ranges are scanned. For small batches, a
    semi-join on ``line_id`` filters the stored lines before any text is compared.
    """

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        incoming_df = batch_df.select(_DEDUP_KEYS).withColumn("batch", lit(batch_id))
        combined_df = incoming_df.unionByName(self._candidates(incoming_df, batch_id))
        first_seen_df = combined_df.groupBy(_DEDUP_KEYS).agg(
            F.min("batch").alias("batch")
        )
        new_lines_df = first_seen_df.filter(col("batch") == batch_id).select(
            "*", _day()
        )
        new_lines_df.hint("rebalance", "day").write.option(
            "partitionOverwriteMode", "dynamic"
        ).parquet(self.path("lines"), mode="overwrite", partitionBy=["day", "batch"])

    def read(self) -> DataFrame:
        return self._stored(self._day_folders()).select(_DEDUP_KEYS)

    def _candidates(self, incoming_df: DataFrame, batch_id: int) -> DataFrame:
        """Return the lines from earlier batches that ``incoming_df`` may duplicate."""
        folders = self._day_folders()
        if not folders:
            return incoming_df.limit(0)
        id_ranges = (
            incoming_df.groupBy(_day())
            .agg(F.min("line_id").alias("low"), F.max("line_id").alias("high"))
            .collect()
        )
        days = {row.day for row in id_ranges}
        # Exclude this batch's own partitions so that a replay writes the same rows again.
        is_candidate = in_any_range(
            col("line_id"), [(row.low, row.high) for row in id_ranges]
        ) & (col("batch") < batch_id)
        matching_folders = [
            folder for folder in folders if folder.rpartition("day=")[2] in days
        ]
        stored_df = self._stored(matching_folders).filter(is_candidate).drop("day")
        # Unless the IDs can be broadcast, this join would rescan the batch and still shuffle every stored line.
        ids_df = incoming_df.select("line_id")
        return (
            stored_df.join(ids_df, "line_id", "left_semi")
            if can_broadcast(ids_df)
            else stored_df
        )

    def _day_folders(self) -> list[str]:
        return storage.find(self.spark, self.path("lines", "day=*"))

    def _stored(self, folders: list[str]) -> DataFrame:
        return read_folders(self.spark, folders, _SCHEMA, base=self.path("lines"))


def _day() -> Column:
    """Derive a line's partition from the date after its first bracket. Lines without a valid date share one partition."""
    date_text = substr("value", instr("value", "[") + 1, lit(len("dd/MMM/yyyy")))
    return partition_name(times.day_of(date_text)).alias("day")
