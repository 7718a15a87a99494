"""Streaming sessionization of log lines into a table of visitor sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from logtally.functions import times
from logtally.operators.parsing import parse_requests
from logtally.reports.sessions import (
    SESSION_GAP,
    merge_sessions,
    build_partial_sessions,
)
from logtally.sources.versioned import VersionedTable
from logtally.streaming.base import StreamJob

_SCHEMA = "visitor string, started_at timestamp, ended_at timestamp, requests bigint"


class VisitorSessions(StreamJob):
    """Maintains all visitor sessions, including open ones. A late-arriving line can extend a session or merge two.

    Each micro-batch appends its own per-day partial sessions without reading existing data. Partial
    sessions are merged within each day during compaction, and fully merged when the table is read.
    """

    def __init__(self, spark: SparkSession, folder: str, max_gap: int = SESSION_GAP):
        super().__init__(spark, folder)
        day = times.utc_day(col("started_at"))
        self.sessions = VersionedTable(
            spark, self.path("sessions"), _SCHEMA, day, self._join_within_days
        )
        self._max_gap = max_gap

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.sessions.append(
            batch_id,
            self._join_within_days(
                build_partial_sessions(parse_requests(batch_df), self._max_gap)
            ),
        )

    def read(self) -> DataFrame:
        return merge_sessions(self.sessions.read_partial(), self._max_gap)

    def _join_within_days(self, partial_sessions_df: DataFrame) -> DataFrame:
        visitor_day_key = struct(
            "visitor", times.utc_day(col("started_at")).alias("day")
        )
        merged_df = merge_sessions(
            partial_sessions_df.withColumn("visitor", visitor_day_key), self._max_gap
        )
        return merged_df.withColumn("visitor", col("visitor.visitor"))
