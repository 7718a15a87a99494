"""Queries that run a job against a new output directory and return the written data."""

from __future__ import annotations

import posixpath
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct

from logtally.jobs import (
    archive,
    configured_runs,
    exports,
    incremental,
    late_lines,
    request_table,
)
from logtally.jobs.retention import RecordStore
from logtally.jobs.url_history import UrlHistory
from logtally.jobs.visitor_table import VisitorTable
from logtally.operators.parsing import RECORD_COLUMNS, get_corrupt_entries
from logtally.plans.daily import TOP_URLS_SQL, TOP_VISITORS_SQL
from logtally.plans.inputs import (
    archived_records,
    log_lines,
    log_records,
    log_requests,
    build_query_with_inputs,
    build_top_ten_sql,
)
from logtally.plans.lines import CORRUPT_LINES_SQL
from logtally.reports import daily, quality
from logtally.sources import csv_reports
from logtally.sources.tables import read_table, write_table
from logtally.storage import materialize, new_folder_path

# Spark redacts the value of any config key containing "secret" when it displays the configuration.
EXPORT_SECRET_CONF_KEY = "spark.logtally.export.secret"

_POSITION_SQL = "SELECT *, row_number() OVER (ORDER BY date, count DESC, {item}) AS position FROM ({report})"


def top_visitors_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the visitor report to a single sorted CSV file and read it back with row positions."""
    return _round_trip_csv(daily.top_visitors(log_records(spark, data_dir)), "visitor")


TOP_VISITORS_CSV_SQL = _POSITION_SQL.format(item="visitor", report=TOP_VISITORS_SQL)


def top_urls_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the URL report to a single sorted CSV file and read it back with row positions."""
    return _round_trip_csv(daily.top_urls(log_records(spark, data_dir)), "url")


TOP_URLS_CSV_SQL = _POSITION_SQL.format(item="url", report=TOP_URLS_SQL)


def corrupt_lines_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine corrupt lines in a single CSV file and read them back."""
    output_dir = new_folder_path(spark, "corrupt-lines")
    csv_reports.write_csv(get_corrupt_entries(log_lines(spark, data_dir)), output_dir)
    return csv_reports.read_csv(spark, output_dir, csv_reports.CORRUPT_SCHEMA)


CORRUPT_LINES_CSV_SQL = CORRUPT_LINES_SQL


def configured_report_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the reports for each valid stored configuration and return them with the rejected configurations."""
    settings = read_table(spark, data_dir, "report_settings")
    runs = configured_runs.run_configured_reports(
        settings, log_lines(spark, data_dir), new_folder_path(spark, "runs")
    )
    return configured_runs.read_configured_reports(spark, runs)


CONFIGURED_REPORT_RUNS_SQL = build_query_with_inputs(
    """
    WITH valid AS (
        SELECT * FROM report_settings
        WHERE number_of_results > 0 AND write_corrupt IS NOT NULL AND filter_response_codes IS NOT NULL
          AND log_location <> ''),
    matched AS (SELECT * FROM valid JOIN records ON starts_with(server, log_location)),
    items AS (
        SELECT settings_id, number_of_results, 'visitors' AS report, visitor AS item, date FROM matched
        UNION ALL SELECT settings_id, number_of_results, 'urls', url, date FROM matched
        WHERE NOT coalesce(list_contains(filter_response_codes, response_code), false))
    SELECT settings_id, report, item, date, count(*) AS count,
           (dense_rank() OVER (PARTITION BY settings_id, report, date ORDER BY count(*) DESC))::INTEGER AS dense_rank
    FROM items GROUP BY settings_id, number_of_results, report, item, date QUALIFY dense_rank <= number_of_results
    UNION ALL
    SELECT settings_id, 'corrupt', NULL, NULL, count(entry), NULL
    FROM valid LEFT JOIN corrupt ON starts_with(server, log_location) WHERE write_corrupt GROUP BY settings_id
    UNION ALL
    SELECT settings_id, 'rejected', NULL, NULL, NULL, NULL FROM report_settings ANTI JOIN valid USING (settings_id)"""
)


def request_table_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load raw lines into the typed request table and the quarantine, and return the rows of both."""
    output_dir = new_folder_path(spark, "requests")
    request_table.load_requests(log_lines(spark, data_dir), output_dir)
    return request_table.read_load_results(spark, output_dir)


REQUEST_TABLE_LOAD_SQL = build_query_with_inputs("""
    SELECT line_id, 'loaded' AS outcome, visitor, method, url, ts, day, status, bytes, NULL AS raw_line FROM requests
    UNION ALL BY NAME SELECT line_id, 'bad_time' AS outcome, value AS raw_line FROM timed WHERE second IS NULL
    UNION ALL BY NAME SELECT line_id, line_class AS outcome, value AS raw_line FROM classified
    WHERE line_class IN ('corrupt', 'overlong', 'malformed')""")


def incremental_report_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the log into the stored counts in weekly batches and return both daily reports."""
    store = incremental.ReportStore(spark, new_folder_path(spark, "report-store"))
    return incremental.merge_weekly_batches(log_lines(spark, data_dir), store)


_LATEST_COUNTS_SQL = """
    SELECT report, item, date, count(*) AS count, max(epoch_us(received_at)) AS latest FROM report_items GROUP BY ALL"""

INCREMENTAL_REPORT_MERGE_SQL = build_query_with_inputs(f"""
    SELECT report, item, date, count, dense_rank, date_trunc('week', make_timestamp(latest))::DATE AS last_batch
    FROM ({build_top_ten_sql(_LATEST_COUNTS_SQL, within="report, date")})""")


def late_line_report_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the published URL report with lines that arrived over a day late and return the changes."""
    output_dir = new_folder_path(spark, "late-lines")
    report_path = posixpath.join(output_dir, "report")
    changes_path = posixpath.join(output_dir, "changes")
    arrival_counts = materialize(
        late_lines.count_url_arrivals(log_requests(spark, data_dir))
    )
    late_lines.publish_report(arrival_counts, report_path)
    return late_lines.backfill_report(arrival_counts, report_path, changes_path)


_URLS_BY_DAY_SQL = """
    SELECT day, url, count(*) AS count FROM requests WHERE response_code NOT IN ('304', '400') AND {} GROUP BY ALL"""
_IN_TIME_SQL = "epoch_us(received_at) <= epoch_us(ts + INTERVAL 24 HOUR)"

LATE_LINE_REPORT_CHANGES_SQL = build_query_with_inputs(
    f"""
    WITH published AS ({build_top_ten_sql(_URLS_BY_DAY_SQL.format(_IN_TIME_SQL), within="day")}),
    corrected AS ({build_top_ten_sql(_URLS_BY_DAY_SQL.format("true"), within="day")})
    SELECT day, url,
           CASE WHEN p.count IS NULL THEN 'entered' WHEN c.count IS NULL THEN 'left' ELSE 'changed' END AS change,
           p.count AS old_count, p.dense_rank AS old_rank, c.count AS new_count, c.dense_rank AS new_rank
    FROM published p FULL JOIN corrected c USING (day, url)
    WHERE p.count IS DISTINCT FROM c.count OR p.dense_rank IS DISTINCT FROM c.dense_rank"""
)


def redelivered_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a deduplicated log table, keeping the first delivery of each line."""
    return write_table(
        quality.deduplicate_deliveries(log_lines(spark, data_dir)),
        new_folder_path(spark, "cleaned-log"),
    )


REDELIVERED_LINE_REMOVAL_SQL = """
    SELECT line_id, server, make_timestamp(epoch_us(received_at)) AS received_at, value,
           count(*) OVER (PARTITION BY line_id) AS deliveries
    FROM access_log
    QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY received_at, value, server NULLS LAST) = 1"""


def merged_log_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive deduplicated lines from all servers as one time-ordered gzip log per UTC day and read them back."""
    output_dir = new_folder_path(spark, "archive")
    archive.write_archive(log_lines(spark, data_dir), output_dir)
    return archive.read_archive(spark, output_dir)


MERGED_LOG_ARCHIVE_SQL = build_query_with_inputs(
    """
    SELECT time::DATE AS utc_day, row_number() OVER (PARTITION BY time::DATE ORDER BY time, line_id, value) AS position,
           value
    FROM (SELECT line_id, value, coalesce(min(ts), min(make_timestamp(epoch_us(received_at)))) AS time
          FROM access_log LEFT JOIN (SELECT DISTINCT value, ts FROM requests) USING (value) GROUP BY ALL)"""
)


def visitor_profile_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed the visitor table from the archive, upsert the current log and return the table."""
    table = VisitorTable(spark, new_folder_path(spark, "visitors"))
    table.upsert(archived_records(spark, data_dir), load="request_archive")
    table.upsert(log_records(spark, data_dir), load="access_log")
    return table.read()


VISITOR_PROFILE_UPSERT_SQL = build_query_with_inputs("""
    SELECT visitor, min(day) AS first_day, max(day) AS last_day, count(*) AS requests,
           CASE count(*) FILTER (in_log) WHEN 0 THEN 'unchanged' WHEN count(*) THEN 'inserted'
                                         ELSE 'updated' END AS change
    FROM all_records WHERE visitor IS NOT NULL AND day IS NOT NULL GROUP BY visitor""")


def log_retention_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run two loads, applying retention after each, and return counts of retained and expired records."""
    store = RecordStore(spark, new_folder_path(spark, "retention"))
    store.add(archived_records(spark, data_dir), load="request_archive")
    store.expire(before=date(2023, 12, 12))
    store.add(log_records(spark, data_dir), load="access_log")
    store.expire(before=date(2024, 1, 1))
    return store.counts()


LOG_RETENTION_JOB_SQL = build_query_with_inputs("""
    SELECT 'detail' AS tier, day, visitor, url, response_code, count(*) AS count
    FROM all_records WHERE day >= DATE '2024-01-01' GROUP BY ALL
    UNION ALL
    SELECT 'summary', day, NULL, regexp_extract(url, '^[^?#]*'), response_code, count(*)
    FROM all_records WHERE day IS NULL OR day < DATE '2024-01-01' GROUP BY ALL""")


def url_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each URL's version history (SCD Type 2) from lines received before 2024-01-09, then merge in the rest."""
    history = UrlHistory(spark, new_folder_path(spark, "url-history"))
    requests = log_requests(spark, data_dir)
    is_early = col("received_at") < datetime(2024, 1, 9, tzinfo=UTC)
    history.merge(requests.filter(is_early), load="early")
    history.merge(requests.filter(~is_early), load="late")
    return history.read()


URL_VERSION_HISTORY_SQL = build_query_with_inputs("""
    WITH served AS (FROM requests WHERE method = 'GET' AND status = 200 AND url NOT LIKE '%?%'),
    confirmed AS (SELECT url, bytes FROM served GROUP BY ALL HAVING count(DISTINCT visitor) >= 2),
    sizes AS (SELECT url, day, max(bytes) AS bytes FROM served JOIN confirmed USING (url, bytes) GROUP BY ALL),
    runs AS (
        SELECT *, row_number() OVER (PARTITION BY url ORDER BY day)
                  - row_number() OVER (PARTITION BY url, bytes ORDER BY day) AS run
        FROM sizes)
    SELECT url, (row_number() OVER w)::INTEGER AS version, bytes, valid_from, lead(valid_from) OVER w AS valid_to
    FROM (SELECT url, bytes, run, min(day) AS valid_from FROM runs GROUP BY ALL)
    WINDOW w AS (PARTITION BY url ORDER BY valid_from)""")


def masked_log_export(
    spark: SparkSession, data_dir: str, secret: str | None = None
) -> DataFrame:
    """Export the records with visitors pseudonymized and query strings removed.

    A secret is required: pass ``secret`` or set the Spark config ``spark.logtally.export.secret``.
    """
    secret = secret or spark.conf.get(EXPORT_SECRET_CONF_KEY, "")
    return exports.export_pseudonymized(
        log_records(spark, data_dir), new_folder_path(spark, "masked-export"), secret
    )


def visitor_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export a 10% sample of visitors and return record and distinct date counts per sampled visitor."""
    records = log_records(spark, data_dir).select("line_id", *RECORD_COLUMNS)
    sample = exports.export_sample(records, new_folder_path(spark, "visitor-sample"))
    return sample.groupBy("visitor").agg(
        count("*").alias("records"), count_distinct("date").alias("dates")
    )


def _round_trip_csv(report: DataFrame, item_column: str) -> DataFrame:
    spark = report.sparkSession
    output_dir = new_folder_path(spark, f"top-{item_column}s")
    csv_reports.write_report(report, item_column, output_dir)
    return csv_reports.read_report_in_order(spark, output_dir, item_column)
