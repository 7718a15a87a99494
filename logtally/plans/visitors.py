"""Queries for visitor reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logtally.plans.inputs import (
    all_records,
    archived_records,
    log_records,
    log_requests,
    build_query_with_inputs,
    build_top_ten_sql,
)
from logtally.reports import lookalikes, visitors


def top_visitor_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten networks (domains or IP address blocks) per day by request count."""
    return visitors.top_networks(log_records(spark, data_dir))


TOP_VISITOR_NETWORKS_SQL = build_query_with_inputs(build_top_ten_sql(r"""
        SELECT date,
               CASE WHEN regexp_full_match(name, '\d{1,3}(\.\d{1,3}){3}') THEN regexp_replace(name, '\.\d+$', '')
                    WHEN contains(name, ':') THEN array_to_string(string_split(name, ':')[:3], ':')
                    ELSE regexp_extract(name, '([^.]*\.)?[^.]*$') END AS network,
               count(*) AS count, count(DISTINCT name) AS visitors
        FROM (SELECT date, translate(visitor, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS name
              FROM records)
        GROUP BY date, network"""))


def top_visitor_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most requested URLs for each of the daily top ten visitors."""
    return visitors.top_visitor_drilldown(log_records(spark, data_dir))


TOP_VISITOR_DRILLDOWN_SQL = build_query_with_inputs(f"""
    WITH leaders AS ({build_top_ten_sql("SELECT date, visitor, count(*) AS count FROM records GROUP BY ALL")})
    SELECT date, visitor, leaders.count AS visitor_count, leaders.dense_rank AS visitor_rank, url,
           count(*) AS url_count,
           (dense_rank() OVER (PARTITION BY date, visitor ORDER BY count(*) DESC))::INTEGER AS url_rank
    FROM leaders JOIN records USING (date, visitor)
    GROUP BY date, visitor, visitor_count, visitor_rank, url QUALIFY url_rank <= 3""")


def top_visitor_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each streak of consecutive archived days on which a visitor ranked in the top ten."""
    return visitors.top_visitor_streaks(archived_records(spark, data_dir))


_ARCHIVED_DAYS_SQL = """
    SELECT visitor, day, count(*) AS count FROM archive WHERE visitor IS NOT NULL AND day IS NOT NULL GROUP BY ALL"""

TOP_VISITOR_STREAKS_SQL = build_query_with_inputs(
    f"""
    WITH leaders AS ({build_top_ten_sql(_ARCHIVED_DAYS_SQL, within="day")}),
    firsts AS (
        SELECT visitor, day AS first_day FROM leaders l
        WHERE NOT EXISTS (SELECT 1 FROM leaders p WHERE p.visitor = l.visitor AND p.day = l.day - 1))
    SELECT l.visitor, first_day, max(day) AS last_day, count(*)::INTEGER AS days, sum(count)::BIGINT AS requests,
           min(dense_rank) AS best_rank
    FROM leaders l ASOF JOIN firsts f ON f.visitor = l.visitor AND l.day >= f.first_day GROUP BY ALL"""
)


def active_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active, new, 7-day active and 28-day active visitors per day across the archive and log."""
    return visitors.active_visitors(all_records(spark, data_dir))


ACTIVE_VISITORS_SQL = build_query_with_inputs("""
    WITH seen AS (
        SELECT DISTINCT visitor, day, min(day) OVER (PARTITION BY visitor) AS first_day
        FROM all_records WHERE visitor IS NOT NULL AND day IS NOT NULL)
    SELECT days.day,
           count(*) FILTER (seen.day = days.day) AS visitors,
           count(*) FILTER (first_day = days.day) AS new_visitors,
           count(DISTINCT visitor) FILTER (seen.day >= days.day - 6) AS visitors_7d,
           count(DISTINCT visitor) AS visitors_28d
    FROM (SELECT DISTINCT day FROM seen) days JOIN seen ON seen.day BETWEEN days.day - 27 AND days.day
    GROUP BY days.day""")


def weekly_visitor_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly retention of archived visitors, with cohorts defined by first-seen week."""
    return visitors.weekly_retention(archived_records(spark, data_dir))


WEEKLY_VISITOR_RETENTION_SQL = build_query_with_inputs(
    f"""
    WITH days AS ({_ARCHIVED_DAYS_SQL}),
    cohorts AS (
        SELECT *, count(*) OVER (PARTITION BY cohort_week) AS cohort_size
        FROM (SELECT visitor, date_trunc('week', min(day))::DATE AS cohort_week FROM days GROUP BY visitor))
    SELECT cohort_week, ((day - cohort_week) // 7)::INTEGER AS weeks_later, count(DISTINCT visitor) AS visitors,
           cohort_size, count(DISTINCT visitor) / cohort_size AS retention
    FROM days JOIN cohorts USING (visitor) GROUP BY cohort_week, weeks_later, cohort_size"""
)


def visitor_peak_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return visitors that would exceed a rate limit of 30 requests per minute, with their peak rate."""
    return visitors.peak_rates(log_requests(spark, data_dir))


VISITOR_PEAK_RATES_SQL = build_query_with_inputs("""
    SELECT visitor, max(rate) AS peak_rate, first(ts ORDER BY rate DESC, ts) AS peak_at,
           count(*) FILTER (rate > 30) AS requests_over, count(*) AS requests
    FROM (SELECT visitor, ts, count(*) OVER (PARTITION BY visitor ORDER BY second RANGE 59 PRECEDING) AS rate
          FROM requests)
    GROUP BY visitor HAVING max(rate) > 30""")


def probing_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return likely scanners: visitors with 404s on many paths that were never served successfully."""
    return visitors.probing_visitors(log_records(spark, data_dir))


PROBING_VISITORS_SQL = build_query_with_inputs("""
    WITH paths AS (SELECT visitor, response_code AS code, regexp_extract(url, '^[^?#]*') AS path FROM records),
    judged AS (
        SELECT *, code = '404' AND path NOT IN (SELECT path FROM paths WHERE code IN ('200', '206', '304')) AS probe
        FROM paths)
    SELECT visitor, count(DISTINCT path) FILTER (probe) AS paths, count(*) FILTER (probe) AS probes,
           count(*) AS records, probes / count(*) AS share
    FROM judged GROUP BY visitor HAVING count(DISTINCT path) FILTER (probe) >= 10""")


def similar_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of archived visitors whose page sets have a Jaccard similarity of at least 0.5."""
    return lookalikes.similar_visitors(archived_records(spark, data_dir))


SIMILAR_VISITORS_SQL = """
    WITH pages AS (
        SELECT *, count(*) OVER (PARTITION BY visitor) AS size
        FROM (SELECT DISTINCT visitor, url FROM request_archive WHERE visitor IS NOT NULL AND url LIKE '%.html')
        QUALIFY size >= 10)
    SELECT a.visitor AS visitor_a, b.visitor AS visitor_b, count(*) AS shared,
           count(*) / (a.size + b.size - count(*)) AS similarity
    FROM pages a JOIN pages b ON a.url = b.url AND a.visitor < b.visitor
    GROUP BY a.visitor, b.visitor, a.size, b.size HAVING similarity >= 0.5"""


def visitor_fleets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster similar visitors into connected components, so a crawler with many hostnames appears as one."""
    return lookalikes.visitor_fleets(archived_records(spark, data_dir))


VISITOR_FLEETS_SQL = f"""
    WITH RECURSIVE pairs AS ({SIMILAR_VISITORS_SQL}),
    links AS (SELECT visitor_a AS a, visitor_b AS b FROM pairs UNION ALL SELECT visitor_b, visitor_a FROM pairs),
    reach (visitor, other) AS (SELECT a, a FROM links UNION SELECT visitor, b FROM reach JOIN links ON a = other)
    SELECT visitor, fleet, count(*) OVER (PARTITION BY fleet) AS members,
           (sum(requests) OVER (PARTITION BY fleet))::BIGINT AS fleet_requests
    FROM (SELECT visitor, min(other) AS fleet FROM reach GROUP BY visitor)
    JOIN (SELECT visitor, count(*) AS requests FROM request_archive GROUP BY visitor) USING (visitor)"""
