"""Main job: read log files and write CSV reports of each day's top visitors and top URLs.

A single scan of the logs counts visitors, URLs, corrupt lines and unreadable files. Every output
is then derived from those counts.
"""

from __future__ import annotations

import logging
import posixpath
import time
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_repeat,
    asc,
    col,
    explode,
    least,
    lit,
    sequence,
    when,
)

from logtally.functions import lines as line
from logtally.jobs.settings import InvalidSettingsError, ReportSettings
from logtally.operators.parsing import classify
from logtally.operators.ranking import top_n
from logtally.reports.daily import REPORT_ITEMS, report_items, count_report_items
from logtally.sources import csv_reports, log_files

_log = logging.getLogger(__name__)

_MAX_COPIES_PER_ROW = 10_000


@dataclass(frozen=True)
class ReportOutputs:
    """Output folders of a run. Disabled outputs are None."""

    visitors: str
    urls: str
    corrupt: str | None
    unreadable: str | None

    @classmethod
    def under(
        cls, output_dir: str, settings: ReportSettings, run_timestamp: str
    ) -> ReportOutputs:
        """Build the output paths under ``output_dir``, suffixed with ``run_timestamp``."""

        def build_path(name: str) -> str:
            return posixpath.join(output_dir, f"{name}_{run_timestamp}")

        return cls(
            visitors=build_path(f"top_{settings.number_of_results}_visitors"),
            urls=build_path(f"top_{settings.number_of_results}_urls"),
            corrupt=build_path("corrupt_lines") if settings.write_corrupt else None,
            unreadable=(
                build_path("unreadable_files")
                if settings.skip_unreadable_files
                else None
            ),
        )


def run_from_config(
    spark: SparkSession,
    config_file: str,
    output_dir: str,
    run_timestamp: str | None = None,
) -> ReportOutputs:
    """Run the job with settings loaded from a TOML file."""
    return run_log_report(
        spark, ReportSettings.from_file(spark, config_file), output_dir, run_timestamp
    )


def run_log_report(
    spark: SparkSession,
    settings: ReportSettings,
    output_dir: str,
    run_timestamp: str | None = None,
) -> ReportOutputs:
    """Write the outputs to folders suffixed with ``run_timestamp``, by default the current epoch milliseconds.

    Existing folders are overwritten, so rerunning with the same timestamp is idempotent.
    """
    if not output_dir:
        raise InvalidSettingsError("no output folder is given")
    outputs = ReportOutputs.under(
        output_dir, settings, run_timestamp or new_run_timestamp()
    )

    items = report_items(settings.filter_response_codes)
    if settings.skip_unreadable_files:
        lines = log_files.read_delivered_files(spark, settings.log_location)
        items["unreadable"] = when(~col("readable"), col("file_name"))
    else:
        lines = log_files.read_log_lines(spark, settings.log_location)
    if settings.write_corrupt:
        items["corrupt"] = corrupt_item()

    counts = count_report_items(classify(lines), items).persist()
    try:
        write_outputs(counts, settings, outputs)
    finally:
        counts.unpersist()
    return outputs


def new_run_timestamp() -> str:
    """Return the current time in epoch milliseconds, as a string."""
    return str(time.time_ns() // 1_000_000)


def corrupt_item() -> Column:
    """Return the formatted entry for a line classified as corrupt, or null for any other row."""
    tokens = col("tokens")
    return when(
        line.is_corrupt(tokens) & col("value").isNotNull(),
        line.format_corrupt_entry(tokens),
    )


def write_outputs(
    counts: DataFrame, settings: ReportSettings, outputs: ReportOutputs
) -> None:
    """Write each output from its rows in ``counts``, as produced by ``count_report_items``."""

    def get_report_counts(report: str, item: str) -> DataFrame:
        return counts.filter(col("report") == report).withColumnRenamed("item", item)

    for report, item in REPORT_ITEMS.items():
        top_items_df = top_n(
            get_report_counts(report, item), settings.number_of_results
        )
        csv_reports.write_report(
            top_items_df, item, getattr(outputs, report), settings.single_file
        )
    if outputs.corrupt:
        corrupt_df = _explode_by_count(
            get_report_counts("corrupt", "value"), spread=not settings.single_file
        )
        csv_reports.write_csv(
            corrupt_df, outputs.corrupt, single_file=settings.single_file
        )
    if outputs.unreadable:
        unreadable_df = get_report_counts("unreadable", "file_name").select("file_name")
        csv_reports.write_csv(
            unreadable_df, outputs.unreadable, [asc("file_name")], settings.single_file
        )
    _log.info("wrote %s", outputs)


def read_outputs(spark: SparkSession, outputs: ReportOutputs) -> DataFrame:
    """Read a run's outputs into one DataFrame with ``report``, ``item``, ``date``, ``count`` and ``dense_rank``.

    Each distinct corrupt entry appears once, with its number of occurrences.
    """
    report_dfs = {
        report: csv_reports.read_report(
            spark, getattr(outputs, report), item
        ).withColumnRenamed(item, "item")
        for report, item in REPORT_ITEMS.items()
    }
    if outputs.corrupt:
        corrupt_df = csv_reports.read_csv(
            spark, outputs.corrupt, csv_reports.CORRUPT_SCHEMA
        )
        report_dfs["corrupt"] = corrupt_df.groupBy(col("value").alias("item")).count()
    if outputs.unreadable:
        report_dfs["unreadable"] = csv_reports.read_csv(
            spark, outputs.unreadable, "file_name string"
        ).toDF("item")
    labelled_dfs = (
        df.select(lit(report).alias("report"), "*") for report, df in report_dfs.items()
    )
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        labelled_dfs,
    )


def _explode_by_count(counts: DataFrame, spread: bool) -> DataFrame:
    """Repeat each ``value`` ``count`` times in bounded chunks, repartitioned across all tasks if ``spread`` is set."""
    chunk_offsets = sequence(lit(0), col("count") - 1, lit(_MAX_COPIES_PER_ROW))
    chunk_size = least(col("count") - col("done"), lit(_MAX_COPIES_PER_ROW)).cast("int")
    chunks_df = counts.withColumn("done", explode(chunk_offsets))
    if spread:
        chunks_df = chunks_df.repartition(
            counts.sparkSession.sparkContext.defaultParallelism, "value", "done"
        )
    return chunks_df.select(explode(array_repeat("value", chunk_size)).alias("value"))
