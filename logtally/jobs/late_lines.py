"""Publish the top-URL report from on-time lines, and backfill it with late-arriving data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, isnull, unix_micros, when

from logtally.functions import times
from logtally.operators.ranking import PER_DAY, top_n
from logtally.reports.daily import (
    DEFAULT_EXCLUDED_CODES,
    DEFAULT_N,
    ResponseCodes,
    exclude_codes,
)
from logtally.sources.tables import write_table

_SCHEMA = "url string, count bigint, dense_rank int, day date"


def count_url_arrivals(
    requests: DataFrame,
    max_delay_seconds: int = times.DAY,
    excluded_codes: ResponseCodes = DEFAULT_EXCLUDED_CODES,
) -> DataFrame:
    """Count requests per day and URL, split into ``in_time`` (received within ``max_delay_seconds``) and ``late``."""
    is_late = (
        unix_micros("received_at") - unix_micros("ts") > max_delay_seconds * 1_000_000
    )
    return (
        exclude_codes(requests, excluded_codes)
        .groupBy("day", "url")
        .agg(count_if(~is_late).alias("in_time"), count_if(is_late).alias("late"))
    )


def publish_report(arrival_counts: DataFrame, folder: str, n: int = DEFAULT_N) -> None:
    """Overwrite the entire report, partitioned by day, using only on-time requests."""
    counts = arrival_counts.select("day", "url", col("in_time").alias("count")).filter(
        col("count") > 0
    )
    _write_report(top_n(counts, n, PER_DAY), folder, "static")


def backfill_report(
    arrival_counts: DataFrame, folder: str, changes_folder: str, n: int = DEFAULT_N
) -> DataFrame:
    """Overwrite only the days with late requests, and return the rows that ``entered``, ``left`` or ``changed``.

    The diff is written first, while the old rows are still available for comparison.
    """
    # Safe to collect, as there is only one value per day; the list enables partition pruning on the stored report.
    late_days = [
        day
        for (day,) in arrival_counts.filter(col("late") > 0)
        .select("day")
        .distinct()
        .collect()
    ]
    is_affected = col("day").isin(late_days)
    counts = arrival_counts.filter(is_affected).select(
        "day", "url", (col("in_time") + col("late")).alias("count")
    )
    new_report = top_n(counts, n, PER_DAY)
    changes_df = write_table(
        _diff_reports(
            read_report(arrival_counts.sparkSession, folder).filter(is_affected),
            new_report,
        ),
        changes_folder,
    )
    _write_report(new_report, folder, "dynamic")
    return changes_df


def read_report(spark: SparkSession, folder: str) -> DataFrame:
    """Read the currently stored report."""
    return (
        spark.read.schema(_SCHEMA)
        .parquet(folder)
        .select("day", "url", "count", "dense_rank")
    )


def _write_report(report: DataFrame, folder: str, overwrite_mode: str) -> None:
    report.write.option("partitionOverwriteMode", overwrite_mode).parquet(
        folder, mode="overwrite", partitionBy="day"
    )


def _diff_reports(old_report: DataFrame, new_report: DataFrame) -> DataFrame:
    def prefix_metrics(report: DataFrame, prefix: str) -> DataFrame:
        return report.withColumnsRenamed(
            {"count": f"{prefix}_count", "dense_rank": f"{prefix}_rank"}
        )

    is_changed = (col("old_count") != col("new_count")) | (
        col("old_rank") != col("new_rank")
    )
    change_type = (
        when(isnull("old_rank"), "entered")
        .when(isnull("new_rank"), "left")
        .when(is_changed, "changed")
    )
    return (
        prefix_metrics(old_report, "old")
        .join(prefix_metrics(new_report, "new"), ["day", "url"], "full")
        .select(
            "day",
            "url",
            change_type.alias("change"),
            "old_count",
            "old_rank",
            "new_count",
            "new_rank",
        )
        .filter(col("change").isNotNull())
    )
