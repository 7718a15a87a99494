"""Queries for URL reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logtally.plans.inputs import (
    archived_records,
    log_records,
    log_requests,
    build_query_with_inputs,
    build_top_ten_sql,
)
from logtally.reports import urls


def top_broken_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten URLs per day by number of 404 responses."""
    return urls.top_broken_urls(log_records(spark, data_dir))


TOP_BROKEN_URLS_SQL = build_query_with_inputs(build_top_ten_sql("""
        SELECT date, url, count(*) AS count, count(DISTINCT visitor) AS visitors,
               url IN (SELECT url FROM records WHERE response_code = '200') AS ever_served
        FROM records WHERE response_code = '404' GROUP BY date, url"""))


def top_urls_by_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten URLs per day by bandwidth used."""
    return urls.top_urls_by_bytes(log_requests(spark, data_dir))


TOP_URLS_BY_BYTES_SQL = build_query_with_inputs(
    build_top_ten_sql(
        """SELECT *, bytes / sum(bytes) OVER (PARTITION BY day) AS share
           FROM (SELECT day, url, sum(bytes)::BIGINT AS bytes, count(*) AS requests FROM requests GROUP BY ALL)
           WHERE bytes > 0""",
        within="day",
        by="bytes",
    )
)


def top_urls_by_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten URLs per archived day by distinct visitor count."""
    return urls.top_urls_by_reach(archived_records(spark, data_dir))


TOP_URLS_BY_REACH_SQL = build_top_ten_sql(
    """SELECT date, url, count(DISTINCT visitor) AS visitors, count(*) AS count FROM request_archive
       WHERE response_code NOT IN ('304', '400') AND visitor IS NOT NULL AND date IS NOT NULL AND url IS NOT NULL
       GROUP BY ALL""",
    by="visitors",
)


def top_normalized_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten URLs per day after URL normalization."""
    return urls.top_normalized_urls(log_records(spark, data_dir))


TOP_NORMALIZED_URLS_SQL = build_query_with_inputs(build_top_ten_sql(r"""
        WITH cut AS (
            SELECT date, url, regexp_extract(url, '^[^?#]*') AS path FROM records
            WHERE response_code NOT IN ('304', '400')),
        decoded AS (
            SELECT date, url,
                   translate(CASE WHEN regexp_full_match(path, '([^%]|%[0-9A-Fa-f]{2})*')
                                  THEN coalesce(try(url_decode(path)), path) ELSE path END,
                             'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS path
            FROM cut)
        SELECT date,
               path.regexp_replace('^https?://[^/]*', '').regexp_replace('/+', '/', 'g')
                   .regexp_replace('/index\.html$', '/') AS address,
               count(*) AS count, count(DISTINCT url) AS spellings
        FROM decoded GROUP BY date, address"""))


def top_url_rank_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten URLs per day with their day-over-day rank change."""
    return urls.top_url_rank_moves(log_records(spark, data_dir))


TOP_URL_RANK_MOVES_SQL = build_query_with_inputs("""
    WITH ranked AS (
        SELECT day, url, count(*) AS count,
               (dense_rank() OVER (PARTITION BY day ORDER BY count(*) DESC))::INTEGER AS dense_rank
        FROM records WHERE day IS NOT NULL AND response_code NOT IN ('304', '400') GROUP BY day, url)
    SELECT today.*, coalesce(yesterday.count, 0) AS previous_count, yesterday.dense_rank AS previous_rank,
           yesterday.dense_rank - today.dense_rank AS places_gained
    FROM ranked today LEFT JOIN ranked yesterday ON yesterday.url = today.url AND yesterday.day = today.day - 1
    WHERE today.dense_rank <= 10""")


def rolling_week_top_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten URLs over a rolling seven-day window ending on each archived day."""
    return urls.rolling_top_urls(archived_records(spark, data_dir), days=7)


ROLLING_WEEK_TOP_URLS_SQL = build_query_with_inputs(
    build_top_ten_sql(
        """WITH kept AS (
               SELECT day, url FROM archive
               WHERE day IS NOT NULL AND url IS NOT NULL AND response_code NOT IN ('304', '400'))
           SELECT days.day, url, count(*) AS count
           FROM (SELECT DISTINCT day FROM kept) days JOIN kept ON kept.day BETWEEN days.day - 6 AND days.day
           GROUP BY ALL""",
        within="day",
    )
)


def trending_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten URLs per day that most exceed their traffic share over the previous seven days."""
    return urls.trending_urls(log_records(spark, data_dir))


_SURPRISES_SQL = """
    WITH counts AS (
        SELECT day, url, count(*) AS count, sum(count(*)) OVER (PARTITION BY day) AS total
        FROM records WHERE day IS NOT NULL AND response_code NOT IN ('304', '400') GROUP BY day, url),
    shares AS (
        SELECT *, coalesce(sum(count) OVER (PARTITION BY url ORDER BY day
                                            RANGE BETWEEN INTERVAL 7 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING), 0)
                  / sum(count) OVER (ORDER BY day
                                     RANGE BETWEEN INTERVAL 7 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING) AS share
        FROM counts)
    SELECT day, url, count, share * total AS expected, (count - expected) / sqrt(expected + 1) AS surprise
    FROM shares"""

TRENDING_URLS_SQL = build_query_with_inputs(
    build_top_ten_sql(
        f"SELECT * FROM ({_SURPRISES_SQL}) WHERE surprise >= 4",
        within="day",
        by="surprise",
    )
)


def directory_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate archived requests at each level of the site's directory tree."""
    return urls.directory_rollup(archived_records(spark, data_dir))


DIRECTORY_ROLLUP_SQL = """
    WITH paths AS (
        SELECT visitor, regexp_extract(url, '^[^?#]*') AS path FROM request_archive WHERE url LIKE '/%'),
    prefixes AS (
        SELECT *, unnest(range(1, len(string_split(path, '/')))) AS slashes FROM paths)
    SELECT array_to_string(string_split(path, '/')[:slashes], '/') || '/' AS directory,
           (slashes - 1)::INTEGER AS depth, count(*) AS requests,
           count(DISTINCT path) AS paths, count(DISTINCT visitor) AS visitors
    FROM prefixes GROUP BY directory, depth"""
