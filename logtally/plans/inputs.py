"""Shared query inputs, defined as DataFrames and as SQL CTEs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logtally.operators import parsing
from logtally.sources.tables import read_table


def log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw log lines, including duplicate deliveries."""
    return read_table(spark, data_dir, "access_log")


def log_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the current log into records."""
    return parsing.parse_records(log_lines(spark, data_dir))


def log_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the current log into typed requests."""
    return parsing.parse_requests(log_lines(spark, data_dir))


def log_page_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the page views in the current log."""
    return parsing.page_views(log_requests(spark, data_dir))


def archived_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read previously parsed records from the archive."""
    return read_table(spark, data_dir, "request_archive")


def all_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of archived and current log records."""
    return archived_records(spark, data_dir).unionByName(
        log_records(spark, data_dir).select(*parsing.RECORD_COLUMNS)
    )


_DAY_SQL = r"""
    CASE WHEN regexp_full_match(date, '\d\d/[A-Z][a-z]{2}/(19[7-9]\d|20\d\d)')
         THEN try_strptime(date, '%d/%b/%Y')::DATE END"""

INPUTS_SQL = rf"""
tokenized AS (
    SELECT *, CASE WHEN regexp_full_match(value, ' +') THEN [] ELSE string_split(rtrim(value, ' '), ' ') END AS t
    FROM access_log),
classified AS (
    SELECT *, CASE WHEN len(t) < 9 THEN 'corrupt'
                   WHEN len(t) > 10 THEN 'overlong'
                   WHEN instr(t[4], ':') < 2 OR t[6] = '' OR (len(t) = 9 AND t[7] = '') THEN 'malformed'
                   WHEN len(t) = 10 THEN 'with_protocol'
                   ELSE 'without_protocol' END AS line_class
    FROM tokenized),
corrupt AS (
    SELECT server, regexp_replace(len(t) || ' - ' || rtrim(value, ' '), '[\x00-\x20]+$', '') AS entry
    FROM classified WHERE line_class = 'corrupt'),
records AS (
    SELECT *, {_DAY_SQL} AS day
    FROM (SELECT *, t[1] AS visitor, substr(split_part(t[4], ':', 1), 2) AS date, substr(t[6], 2) AS method,
                 CASE len(t) WHEN 10 THEN regexp_replace(t[7], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')
                             ELSE left(t[7], -1) END AS url,
                 regexp_replace(t[-2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS response_code
          FROM classified WHERE line_class IN ('with_protocol', 'without_protocol'))),
timed AS (
    SELECT *, make_timestamp(second * 1000000) AS ts,
           CASE WHEN regexp_full_match(response_code, '\d{{3}}') THEN response_code::INTEGER END AS status,
           CASE WHEN regexp_full_match(t[-1], '\d{{1,12}}') THEN t[-1]::BIGINT END AS bytes
    FROM (SELECT *,
                 CASE WHEN day IS NOT NULL
                       AND regexp_full_match(t[4], '\[[^:]*:([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
                       AND regexp_full_match(t[5], '[+-]\d\d[0-5]\d\]') AND t[5][2:5] <= '1800'
                      THEN epoch(day + try_cast(right(t[4], 8) AS TIME))::BIGINT
                           - if(t[5][1] = '-', -60, 60)
                             * (try_cast(t[5][2:3] AS BIGINT) * 60 + try_cast(t[5][4:5] AS BIGINT)) END AS second
          FROM records)),
requests AS (SELECT * FROM timed WHERE second IS NOT NULL),
page_views AS (
    SELECT * FROM (SELECT *, regexp_extract(url, '^[^?#]*') AS page FROM requests)
    WHERE method = 'GET' AND status IN (200, 304) AND (page LIKE '%/' OR page LIKE '%.html')),
steps AS (
    SELECT visitor, second, page, from_page, is_exit,
           count(*) FILTER (from_page IS NULL) OVER (PARTITION BY visitor ORDER BY place) AS visit
    FROM (SELECT *, row_number() OVER w AS place,
                 CASE WHEN second - lag(second) OVER w <= 1800 THEN lag(page) OVER w END AS from_page,
                 coalesce(lead(second) OVER w - second > 1800, true) AS is_exit
          FROM page_views WINDOW w AS (PARTITION BY visitor ORDER BY second, line_id, page))),
in_sessions AS (
    SELECT *, max(opening) OVER (PARTITION BY visitor ORDER BY second) AS started_at
    FROM (SELECT *, CASE WHEN coalesce(second - lag(second) OVER (PARTITION BY visitor ORDER BY second) > 1800, true)
                         THEN ts END AS opening
          FROM requests)),
archive AS (SELECT *, {_DAY_SQL} AS day FROM request_archive),
all_records AS (
    SELECT visitor, day, url, response_code, false AS in_log FROM archive
    UNION ALL SELECT visitor, day, url, response_code, true FROM records),
report_items AS (
    SELECT 'visitors' AS report, visitor AS item, visitor, date, received_at FROM records
    UNION ALL SELECT 'urls', url, visitor, date, received_at FROM records WHERE response_code NOT IN ('304', '400'))
"""


def build_query_with_inputs(query: str) -> str:
    """Build a complete SQL statement in which ``query`` can use the source tables and the ``INPUTS_SQL`` CTEs."""
    return f"WITH {INPUTS_SQL} SELECT * FROM ({query})"


def build_top_ten_sql(counts_sql: str, within: str = "date", by: str = "count") -> str:
    """Build SQL that ranks the rows of ``counts_sql`` and keeps dense ranks 1 to 10."""
    return f"""
        SELECT *, (dense_rank() OVER (PARTITION BY {within} ORDER BY {by} DESC))::INTEGER AS dense_rank
        FROM ({counts_sql}) QUALIFY dense_rank <= 10"""
