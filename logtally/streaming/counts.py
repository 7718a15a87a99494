"""Streaming aggregations over log lines: daily reports, status windows and rate alerts."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_from_unix_date,
    explode,
    floor,
    lit,
    sequence,
    window,
)

from logtally.functions import times
from logtally.jobs.incremental import ReportStore
from logtally.operators.joins import in_any_range
from logtally.operators.parsing import parse_requests
from logtally.reports.daily import DEFAULT_EXCLUDED_CODES, DEFAULT_N, ResponseCodes
from logtally.sources.versioned import VersionedTable, partition_name
from logtally.streaming.base import StreamJob

_MINUTES_PER_DAY = times.DAY // times.MINUTE
_ALERT_MEASURES = ["requests", "not_found"]


class DailyReports(StreamJob):
    """Maintains the daily top visitors and top URLs, always matching a batch run over the lines processed so far."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        n: int = DEFAULT_N,
        excluded_codes: ResponseCodes = DEFAULT_EXCLUDED_CODES,
    ):
        super().__init__(spark, folder)
        self.store = ReportStore(spark, folder, n, excluded_codes)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.store.add(batch_df, batch_id)

    def read(self) -> DataFrame:
        return self.store.reports().drop("last_batch")


class StatusWindows(StreamJob):
    """Aggregates requests and bytes per status class (2 for 2xx) over tumbling event-time windows."""

    def __init__(self, spark: SparkSession, folder: str, minutes: int = 5):
        super().__init__(spark, folder)
        schema = (
            "window_start timestamp, status_class int, requests bigint, bytes bigint"
        )
        self._sum = _make_sum_combiner(
            ["window_start", "status_class"], ["requests", "bytes"]
        )
        day = times.utc_day(col("window_start"))
        self.windows = VersionedTable(
            spark, self.path("windows"), schema, day, self._sum
        )
        self._minutes = minutes

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        requests_df = parse_requests(batch_df).select(
            window("ts", f"{self._minutes} minutes")["start"].alias("window_start"),
            floor(col("status") / 100).cast("int").alias("status_class"),
            lit(1).alias("requests"),
            coalesce("bytes", lit(0)).alias("bytes"),
        )
        self.windows.append(batch_id, self._sum(requests_df))

    def read(self) -> DataFrame:
        return self.windows.read()


class RateAlerts(StreamJob):
    """Alerts when a visitor makes at least ``limit`` requests in a window of ``minutes`` that slides every minute.

    Counts are stored per minute rather than per sliding window. Each day's partition also includes the
    first minutes of the next day, so its alerts can be computed from that partition alone. Each micro-batch
    appends its counts and recomputes only the windows for its own visitors and time range.
    """

    def __init__(
        self, spark: SparkSession, folder: str, limit: int = 40, minutes: int = 5
    ):
        super().__init__(spark, folder)
        measures_ddl = "requests bigint, not_found bigint"
        self.minutes = VersionedTable(
            spark,
            self.path("minutes"),
            f"day date, visitor string, minute bigint, {measures_ddl}",
            col("day"),
            _make_sum_combiner(["day", "visitor", "minute"], _ALERT_MEASURES),
        )
        self.alerts = VersionedTable(
            spark,
            self.path("alerts"),
            f"visitor string, window_start timestamp, {measures_ddl}",
            times.utc_day(col("window_start")),
        )
        self._limit = limit
        self._width = minutes

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        minute = col("minute")
        counts_df = (
            parse_requests(batch_df)
            .groupBy("visitor", times.slot(col("ts"), times.MINUTE).alias("minute"))
            .agg(
                count("*").alias("requests"),
                count_if(col("response_code") == "404").alias("not_found"),
            )
            .withColumn(
                "day",
                explode(
                    sequence(
                        _minute_to_date(minute - self._width + 1),
                        _minute_to_date(minute),
                    )
                ),
            )
        )
        counts_df = counts_df.persist()
        try:
            self.minutes.append(batch_id, counts_df)
            self.alerts.merge(
                batch_id,
                self._alerts(self._counts_around(counts_df)),
                _deduplicate_alerts,
            )
        finally:
            counts_df.unpersist()

    def read(self) -> DataFrame:
        return self.alerts.read()

    def _counts_around(self, new_counts_df: DataFrame) -> DataFrame:
        """Read stored counts for the batch's visitors near each day's new minutes. Pushdown skips out-of-range files."""
        minute, margin = col("minute"), self._width - 1
        day_ranges = (
            new_counts_df.groupBy(partition_name(col("day")))
            .agg(F.min(minute) - margin, F.max(minute) + margin)
            .collect()
        )
        stored_df = self.minutes.read_partial({day for day, _, _ in day_ranges})
        in_range_df = stored_df.filter(
            in_any_range(minute, [bounds for _, *bounds in day_ranges])
        )
        return in_range_df.join(new_counts_df, ["day", "visitor"], "left_semi")

    def _alerts(self, counts_df: DataFrame) -> DataFrame:
        window_starts = explode(
            sequence(col("minute") - self._width + 1, col("minute"))
        )
        windows_df = counts_df.withColumn("start", window_starts).filter(
            _minute_to_date(col("start")) == col("day")
        )
        return (
            _make_sum_combiner(["visitor", "start"], _ALERT_MEASURES)(windows_df)
            .filter(col("requests") >= self._limit)
            .select(
                "visitor",
                times.time_bucket_start(col("start"), times.MINUTE).alias(
                    "window_start"
                ),
                *_ALERT_MEASURES,
            )
        )


def _deduplicate_alerts(alerts: DataFrame) -> DataFrame:
    """Keep the maximum counts per alert. Counts only grow, so these are the latest even if a window was partially read."""
    return alerts.groupBy("visitor", "window_start").agg(
        *(F.max(name).alias(name) for name in _ALERT_MEASURES)
    )


def _minute_to_date(minute: Column) -> Column:
    return date_from_unix_date(floor(minute / _MINUTES_PER_DAY).cast("int"))


def _make_sum_combiner(
    keys: list[str], measures: list[str]
) -> Callable[[DataFrame], DataFrame]:
    return lambda df: df.groupBy(keys).agg(
        *(F.sum(measure).alias(measure) for measure in measures)
    )
