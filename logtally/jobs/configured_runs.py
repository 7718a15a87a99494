"""Run multiple reports over one log table, each configured by a row of a settings table.

Here ``log_location`` is a prefix of the ``server`` column. The log is parsed and aggregated once for
hundreds of runs; each run then sums the counts for its own locations and writes the standard outputs.
"""

from __future__ import annotations

import logging
import posixpath
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, regexp_extract, when

from logtally.jobs.log_report import (
    ReportOutputs,
    corrupt_item,
    new_run_timestamp,
    write_outputs,
)
from logtally.jobs.settings import InvalidSettingsError, ReportSettings
from logtally.operators.parsing import classify
from logtally.reports.daily import (
    REPORT_ITEMS,
    is_included_code,
    report_items,
    count_report_items,
)
from logtally.sources import csv_reports
from logtally.storage import materialize, release

_log = logging.getLogger(__name__)

_RUNS_PER_PASS = 256
_MAX_CONCURRENT_RUNS = 8
_SETTINGS_ID_PATTERN = r"settings_(-?\d+)/[^/]+/[^/]+$"
_SETTINGS_COLUMNS = (
    "number_of_results",
    "write_corrupt",
    "filter_response_codes",
    "log_location",
)


@dataclass(frozen=True)
class ConfiguredRunResults:
    """Outputs of valid runs and error messages of rejected runs, keyed by ``settings_id``."""

    outputs: dict[int, ReportOutputs]
    rejected: dict[int, str]


def run_configured_reports(
    settings_table: DataFrame,
    lines: DataFrame,
    output_dir: str,
    run_timestamp: str | None = None,
) -> ConfiguredRunResults:
    """Write the outputs for each valid settings row under ``settings_<id>``. Invalid rows write nothing."""
    valid_settings, rejected = _validate_settings(settings_table)
    run_timestamp = run_timestamp or new_run_timestamp()
    outputs = {
        settings_id: ReportOutputs.under(
            posixpath.join(output_dir, f"settings_{settings_id}"),
            settings,
            run_timestamp,
        )
        for settings_id, settings in valid_settings.items()
    }
    settings_ids = list(valid_settings)
    for start in range(0, len(settings_ids), _RUNS_PER_PASS):
        _write_runs(
            lines,
            {
                settings_id: valid_settings[settings_id]
                for settings_id in settings_ids[start : start + _RUNS_PER_PASS]
            },
            outputs,
        )
    return ConfiguredRunResults(outputs, rejected)


def read_configured_reports(
    spark: SparkSession, results: ConfiguredRunResults
) -> DataFrame:
    """Read all runs' reports, plus a ``corrupt`` total per run where enabled and a row per ``rejected`` run.

    Each output type is read in a single scan over the folders of all runs.
    """
    settings_id_col = (
        regexp_extract("_metadata.file_path", _SETTINGS_ID_PATTERN, 1)
        .cast("bigint")
        .alias("settings_id")
    )

    def create_ids_df(ids: list[int]) -> DataFrame:
        return spark.createDataFrame(
            pa.table({"settings_id": pa.array(ids, pa.int64())})
        )

    detail_types = {
        "item": "string",
        "date": "string",
        "count": "bigint",
        "dense_rank": "int",
    }
    null_columns = {
        name: lit(None).cast(data_type) for name, data_type in detail_types.items()
    }
    report_dfs = {
        "rejected": create_ids_df(list(results.rejected)).withColumns(null_columns)
    }
    for report, item in REPORT_ITEMS.items():
        if folders := [
            getattr(outputs, report) for outputs in results.outputs.values()
        ]:
            report_df = csv_reports.read_report(spark, folders, item)
            report_dfs[report] = report_df.select(
                settings_id_col, "*"
            ).withColumnRenamed(item, "item")
    if corrupt_folders := {
        settings_id: outputs.corrupt
        for settings_id, outputs in results.outputs.items()
        if outputs.corrupt
    }:
        corrupt_df = csv_reports.read_csv(
            spark, list(corrupt_folders.values()), csv_reports.CORRUPT_SCHEMA
        )
        indicators_df = corrupt_df.select(settings_id_col, lit(1).alias("one")).union(
            create_ids_df(list(corrupt_folders)).withColumn("one", lit(0))
        )
        report_dfs["corrupt"] = indicators_df.groupBy("settings_id").agg(
            F.sum("one").alias("count")
        )
    labelled_dfs = (
        df.withColumn("report", lit(report)) for report, df in report_dfs.items()
    )
    combined_df = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        labelled_dfs,
    )
    return combined_df.select("settings_id", "report", *detail_types)


def _validate_settings(
    settings_table: DataFrame,
) -> tuple[dict[int, ReportSettings], dict[int, str]]:
    valid_settings, rejected = {}, {}
    for row in settings_table.select(
        "settings_id", *_SETTINGS_COLUMNS
    ).toLocalIterator():
        try:
            valid_settings[row.settings_id] = ReportSettings(
                **{name: row[name] for name in _SETTINGS_COLUMNS}
            )
        except InvalidSettingsError as error:
            rejected[row.settings_id] = str(error)
            _log.warning("configuration %s is rejected: %s", row.settings_id, error)
    return valid_settings, rejected


def _write_runs(
    lines: DataFrame,
    settings_by_id: dict[int, ReportSettings],
    outputs: dict[int, ReportOutputs],
) -> None:
    # Sort before materializing so that each output's scan can skip other reports and locations.
    counts = materialize(
        _compute_shared_counts(
            lines, list(settings_by_id.values())
        ).sortWithinPartitions("report", "location")
    )

    @inheritable_thread_target(lines.sparkSession)
    def write_run(settings_id: int) -> None:
        write_outputs(
            _get_run_counts(counts, settings_by_id[settings_id]),
            settings_by_id[settings_id],
            outputs[settings_id],
        )

    with ThreadPoolExecutor(_MAX_CONCURRENT_RUNS) as pool:
        list(pool.map(write_run, settings_by_id))
    release(counts)


def _compute_shared_counts(
    lines: DataFrame, run_settings: list[ReportSettings]
) -> DataFrame:
    """Pre-aggregate at the coarsest grain that serves every run: the locations and response codes they configure.

    Each line is counted under its longest matching ``location``; all other matches are prefixes of that one.
    """
    prefixes_longest_first = sorted(
        {settings.log_location for settings in run_settings}, key=len, reverse=True
    )
    location = coalesce(
        *(
            when(col("server").startswith(prefix), prefix)
            for prefix in prefixes_longest_first
        )
    )
    is_excluded_by_any_run = ~is_included_code(
        code for settings in run_settings for code in settings.filter_response_codes
    )
    items = report_items(excluded_codes=())
    if any(settings.write_corrupt for settings in run_settings):
        items["corrupt"] = corrupt_item()
    matched_df = lines.withColumn("location", location).dropna(subset="location")
    classified_df = classify(matched_df).withColumn(
        "response_code", when(is_excluded_by_any_run, col("response_code"))
    )
    return count_report_items(
        classified_df, items, keys=["date", "location", "response_code"]
    )


def _get_run_counts(counts: DataFrame, settings: ReportSettings) -> DataFrame:
    is_never_excluded = col("response_code").isNull()
    is_included = (
        (col("report") != "urls")
        | is_never_excluded
        | is_included_code(settings.filter_response_codes)
    )
    return (
        counts.filter(col("location").startswith(settings.log_location) & is_included)
        .groupBy("report", "item", "date")
        .agg(F.sum("count").alias("count"))
    )
