"""The streaming source for log lines and the base class for streaming jobs."""

from __future__ import annotations

import posixpath
from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from logtally.sources.log_files import file_stream_options
from logtally.sources.tables import SCHEMAS


def stream_log_lines(
    spark: SparkSession, folder: str, max_files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files that land in ``folder`` or its subfolders, using the ``access_log`` schema."""
    reader = spark.readStream.schema(SCHEMAS["access_log"]).options(
        **file_stream_options(max_files_per_batch)
    )
    return reader.parquet(folder)


class StreamJob(ABC):
    """Base class for streaming jobs that store their tables and checkpoint in one shared ``folder``.

    On restart, Spark replays the unfinished micro-batch with the same batch ID. Since ``apply`` is
    idempotent, this gives exactly-once semantics.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the stored tables."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the job's current output."""

    def start(self, stream_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start or resume the query. ``every`` is the trigger interval, e.g. "10 minutes"; if unset, use ``availableNow``."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = stream_df.writeStream.foreachBatch(self.apply).option(
            "checkpointLocation", self.path("checkpoint")
        )
        return writer.trigger(**trigger).start()

    def catch_up(self, stream_df: DataFrame) -> None:
        """Process all available data, then stop."""
        self.start(stream_df).awaitTermination()

    def path(self, *segments: str) -> str:
        """Build a path under the job's folder."""
        return posixpath.join(self.folder, *segments)
