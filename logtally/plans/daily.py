"""Queries for the daily visitor and URL reports, including intermediate steps and variants."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from logtally.operators.ranking import RankingSpec, add_dense_rank
from logtally.plans.inputs import (
    all_records,
    archived_records,
    log_records,
    build_query_with_inputs,
    build_top_ten_sql,
)
from logtally.reports import daily
from logtally.sources.csv_reports import report_sort_order
from logtally.sources.tables import read_table

_VISITOR_COUNTS_SQL = "SELECT visitor, date, count(*) AS count FROM {} GROUP BY ALL"
_URL_COUNTS_SQL = "SELECT url, date, count(*) AS count FROM {} WHERE response_code NOT IN ('304', '400') GROUP BY ALL"


def top_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 visitors per day by request count, including ties, in report sort order."""
    return daily.top_visitors(log_records(spark, data_dir)).orderBy(
        report_sort_order("visitor")
    )


TOP_VISITORS_SQL = build_query_with_inputs(
    build_top_ten_sql(_VISITOR_COUNTS_SQL.format("records"))
)


def top_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 URLs per day, excluding response codes 304 and 400, in report sort order."""
    return daily.top_urls(log_records(spark, data_dir)).orderBy(
        report_sort_order("url")
    )


TOP_URLS_SQL = build_query_with_inputs(
    build_top_ten_sql(_URL_COUNTS_SQL.format("records"))
)


def top_urls_all_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 URLs per day across all response codes."""
    return daily.top_urls(log_records(spark, data_dir), excluded_codes=())


TOP_URLS_ALL_CODES_SQL = build_query_with_inputs(
    build_top_ten_sql("SELECT url, date, count(*) AS count FROM records GROUP BY ALL")
)


def top_visitors_from_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the top visitors report from the already parsed archive records."""
    return daily.top_visitors(archived_records(spark, data_dir))


TOP_VISITORS_FROM_RECORDS_SQL = build_top_ten_sql(
    _VISITOR_COUNTS_SQL.format("request_archive")
)


def top_urls_from_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the top URLs report from the archived records."""
    return daily.top_urls(archived_records(spark, data_dir))


TOP_URLS_FROM_RECORDS_SQL = build_top_ten_sql(_URL_COUNTS_SQL.format("request_archive"))


def peak_days_per_url(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 days per archived URL by partitioning the URL ranking by URL instead of date."""
    return daily.top_urls(
        archived_records(spark, data_dir), ranking=RankingSpec(within=("url",))
    )


PEAK_DAYS_PER_URL_SQL = build_top_ten_sql(
    _URL_COUNTS_SQL.format("request_archive"), within="url"
)


def multi_column_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archive's top 10 visitor-days overall and top 10 URLs per date, breaking ties on a second column."""
    records = archived_records(spark, data_dir)
    visitors = daily.top_visitors(
        records, ranking=RankingSpec((), ("count", "date"), descending=(True, False))
    )
    urls = daily.top_urls(
        records,
        ranking=RankingSpec(("date",), ("count", "url"), descending=(True, False)),
    )
    reports = visitors.select(lit("visitors"), "*").union(urls.select(lit("urls"), "*"))
    return reports.toDF("report", "item", "date", "count", "dense_rank")


MULTI_COLUMN_RANKING_SQL = f"""
    SELECT 'visitors' AS report, visitor AS item, date, count,
           (dense_rank() OVER (ORDER BY count DESC, date NULLS LAST))::INTEGER AS dense_rank
    FROM ({_VISITOR_COUNTS_SQL.format("request_archive")}) QUALIFY dense_rank <= 10
    UNION ALL
    SELECT 'urls', *, (dense_rank() OVER (PARTITION BY date ORDER BY count DESC, url NULLS LAST))::INTEGER AS dense_rank
    FROM ({_URL_COUNTS_SQL.format("request_archive")}) QUALIFY dense_rank <= 10"""


def exclude_response_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter out archived records with response code 304 or 400."""
    return daily.exclude_codes(archived_records(spark, data_dir))


EXCLUDE_RESPONSE_CODES_SQL = (
    "SELECT * FROM request_archive WHERE response_code NOT IN ('304', '400')"
)


def visitor_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests per visitor and day."""
    return daily.daily_counts(log_records(spark, data_dir), "visitor")


VISITOR_DAILY_COUNTS_SQL = build_query_with_inputs(
    _VISITOR_COUNTS_SQL.format("records")
)


def url_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests per URL and day, both including and excluding response codes 304 and 400."""
    return daily.url_counts(log_records(spark, data_dir))


URL_DAILY_COUNTS_SQL = build_query_with_inputs("""
    SELECT url, date, count(*) AS count, count(*) FILTER (response_code NOT IN ('304', '400')) AS kept_count
    FROM records GROUP BY ALL""")


def daily_dense_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense-rank archived visitors by request count within each day, with no top-N limit."""
    return add_dense_rank(
        daily.daily_counts(archived_records(spark, data_dir), "visitor")
    )


DAILY_DENSE_RANK_SQL = f"""
    SELECT *, (dense_rank() OVER (PARTITION BY date ORDER BY count DESC))::INTEGER AS dense_rank
    FROM ({_VISITOR_COUNTS_SQL.format("request_archive")})"""


def reports_without_robots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build both daily reports, excluding visitors labelled as robots."""
    labels = read_table(spark, data_dir, "visitor_labels")
    return daily.reports_without_robots(log_records(spark, data_dir), labels)


REPORTS_WITHOUT_ROBOTS_SQL = build_query_with_inputs(
    build_top_ten_sql(
        """SELECT report, item, date, count(*) AS count FROM report_items
           WHERE visitor NOT IN (SELECT visitor FROM visitor_labels WHERE is_robot) GROUP BY ALL""",
        within="report, date",
    )
)


def period_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekly, monthly and all-time top visitors and URLs across the archive and current log."""
    return daily.period_reports(all_records(spark, data_dir))


PERIOD_REPORTS_SQL = build_query_with_inputs(
    build_top_ten_sql(
        """WITH items AS (
               SELECT 'visitors' AS report, visitor AS item, day FROM all_records
               UNION ALL SELECT 'urls', url, day FROM all_records WHERE response_code NOT IN ('304', '400'))
           SELECT report, period,
                  (CASE period WHEN 'week' THEN date_trunc('week', day)
                               WHEN 'month' THEN date_trunc('month', day) END)::DATE AS period_start,
                  item, count(*) AS count
           FROM (SELECT *, unnest(['week', 'month', 'all']) AS period FROM items)
           WHERE item IS NOT NULL AND day IS NOT NULL GROUP BY ALL""",
        within="report, period, period_start",
    )
)
