"""Queries for site traffic and session metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from logtally.functions.addresses import path_of
from logtally.plans.inputs import (
    archived_records,
    log_requests,
    build_query_with_inputs,
    build_top_ten_sql,
)
from logtally.reports import caching, sessions, traffic


def daily_traffic_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize daily traffic, including the share of requests from the top 10 visitors."""
    return traffic.daily_summary(log_requests(spark, data_dir))


DAILY_TRAFFIC_SUMMARY_SQL = build_query_with_inputs(f"""
    WITH leaders AS ({build_top_ten_sql("SELECT day, visitor, count(*) AS count FROM requests GROUP BY ALL", within="day")})
    SELECT day, count(*) AS requests,
           (SELECT count(*) FROM page_views WHERE page_views.day = requests.day) AS page_views,
           count(DISTINCT visitor) AS visitors, count(DISTINCT url) AS urls,
           coalesce(sum(bytes), 0)::BIGINT AS bytes,
           count(*) FILTER (status // 100 = 4) AS client_errors, count(*) FILTER (status // 100 = 5) AS server_errors,
           (SELECT sum(count) FROM leaders WHERE leaders.day = requests.day) / count(*) AS top_visitor_share
    FROM requests GROUP BY day""")


def response_code_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count archived requests and distinct visitors by date, method and response code, with all subtotals."""
    return traffic.response_code_cube(archived_records(spark, data_dir))


RESPONSE_CODE_CUBE_SQL = """
    SELECT grouping(date, method, response_code)::INTEGER AS totals, date, method, response_code,
           count(*) AS requests, count(DISTINCT visitor) AS visitors
    FROM request_archive GROUP BY CUBE (date, method, response_code) HAVING count(*) > 0"""


def server_error_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hourly 5xx error rate and flag spikes against the trailing 24-hour baseline."""
    return traffic.error_spikes(log_requests(spark, data_dir))


SERVER_ERROR_SPIKES_SQL = build_query_with_inputs(
    """
    WITH hourly AS (
        SELECT date_trunc('hour', ts) AS hour_start, count(*) AS requests, count(*) FILTER (status // 100 = 5) AS errors
        FROM requests GROUP BY ALL)
    SELECT *, errors / requests AS error_rate, sum(errors) OVER w / sum(requests) OVER w AS baseline_rate,
           coalesce(errors >= 5 AND errors * sum(requests) OVER w > 3 * requests * sum(errors) OVER w, false) AS spike
    FROM hourly
    WINDOW w AS (ORDER BY hour_start RANGE BETWEEN INTERVAL 24 HOUR PRECEDING AND INTERVAL 1 HOUR PRECEDING)"""
)


def server_log_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of more than one hour between each server's logged requests."""
    return traffic.log_gaps(log_requests(spark, data_dir))


SERVER_LOG_GAPS_SQL = build_query_with_inputs(
    """
    SELECT server, lag(ts) OVER w AS gap_start, ts AS gap_end, second - lag(second) OVER w AS seconds
    FROM requests WHERE server IS NOT NULL WINDOW w AS (PARTITION BY server ORDER BY ts) QUALIFY seconds > 3600"""
)


def delivery_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile log delivery latency per server, which indicates when a daily report is complete."""
    return traffic.delivery_delays(log_requests(spark, data_dir))


DELIVERY_DELAY_PROFILE_SQL = build_query_with_inputs("""
    SELECT server, count(*) AS requests, count(*) FILTER (delay < 0) AS early,
           count(*) FILTER (delay > 3600000) AS over_hour, count(*) FILTER (delay > 86400000) AS over_day,
           list(delay ORDER BY delay)[(count(*) + 1) // 2] AS median_ms,
           list(delay ORDER BY delay)[(99 * count(*) + 99) // 100] AS p99_ms, max(delay) AS max_ms
    FROM (SELECT server, floor((epoch_us(received_at) - epoch_us(ts)) / 1000)::BIGINT AS delay FROM requests)
    GROUP BY server""")


def billable_bandwidth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each server's monthly 95th-percentile bandwidth, which is used for hosting billing."""
    return traffic.billable_bandwidth(log_requests(spark, data_dir))


BILLABLE_BANDWIDTH_SQL = build_query_with_inputs("""
    WITH used AS (
        SELECT server, date_trunc('month', ts)::DATE AS month, time_bucket(INTERVAL 5 MINUTE, ts) AS start,
               sum(bytes) AS sent
        FROM requests GROUP BY ALL),
    calendar AS (
        SELECT *, unnest(range(month::TIMESTAMP, month + INTERVAL 1 MONTH, INTERVAL 5 MINUTE)) AS start
        FROM (SELECT DISTINCT server, month FROM used))
    SELECT c.server, c.month, coalesce(sum(sent), 0)::BIGINT AS bytes, max(coalesce(sent, 0)) * 8 / 300 AS peak_bps,
           list_sort(list(coalesce(sent, 0)))[(95 * count(*) + 99) // 100] * 8 / 300 AS billable_bps
    FROM calendar c LEFT JOIN used u ON u.server IS NOT DISTINCT FROM c.server AND u.start = c.start
    GROUP BY c.server, c.month""")


def cache_hit_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate cache hits, in requests and bytes, per UTC day for cache sizes from 10 to 10,000 URLs."""
    return caching.hit_curve(log_requests(spark, data_dir))


def visitor_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each visitor's requests with a 30-minute inactivity timeout."""
    return sessions.sessions(log_requests(spark, data_dir))


VISITOR_SESSIONS_SQL = build_query_with_inputs("""
    SELECT visitor, started_at, max(ts) AS ended_at, count(*) AS requests, count(DISTINCT url) AS urls,
           coalesce(sum(bytes), 0)::BIGINT AS bytes
    FROM in_sessions GROUP BY ALL""")


def peak_concurrent_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peak number of concurrent sessions per UTC day."""
    return sessions.peak_concurrency(log_requests(spark, data_dir))


PEAK_CONCURRENT_SESSIONS_SQL = build_query_with_inputs("""
    WITH sessions AS (SELECT visitor, started_at, max(ts) AS ended_at FROM in_sessions GROUP BY ALL),
    starts AS (
        SELECT moment, any_value(started) AS started, count(*) AS open
        FROM (SELECT started_at AS moment, count(*) AS started FROM sessions GROUP BY ALL)
        JOIN sessions ON moment BETWEEN started_at AND ended_at GROUP BY moment)
    SELECT moment::DATE AS utc_day, sum(started)::BIGINT AS sessions_started, max(open) AS peak,
           first(moment ORDER BY open DESC, moment) AS peak_at
    FROM starts GROUP BY utc_day""")


def session_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily sessions reaching each funnel step: home page, index page, article and download."""
    path = path_of(col("url"))
    is_successful_get = (col("method") == "GET") & col("status").isin(200, 206, 304)
    steps = [
        path == "/",
        (path != "/") & path.endswith("/"),
        path.endswith(".html"),
        path.startswith("/downloads/"),
    ]
    return sessions.funnel(
        log_requests(spark, data_dir), [is_successful_get & step for step in steps]
    )


SESSION_FUNNEL_SQL = build_query_with_inputs("""
    WITH served AS (
        SELECT visitor, started_at, ts, regexp_extract(url, '^[^?#]*') AS path
        FROM in_sessions WHERE method = 'GET' AND status IN (200, 206, 304)),
    step0 AS (SELECT DISTINCT visitor, started_at FROM in_sessions),
    step1 AS (SELECT visitor, started_at, min(ts) AS since FROM served WHERE path = '/' GROUP BY ALL),
    step2 AS (SELECT visitor, started_at, min(ts) AS since FROM served JOIN step1 USING (visitor, started_at)
              WHERE ts > step1.since AND path <> '/' AND path LIKE '%/' GROUP BY ALL),
    step3 AS (SELECT visitor, started_at, min(ts) AS since FROM served JOIN step2 USING (visitor, started_at)
              WHERE ts > step2.since AND path LIKE '%.html' GROUP BY ALL),
    step4 AS (SELECT DISTINCT visitor, started_at FROM served JOIN step3 USING (visitor, started_at)
              WHERE ts > step3.since AND path LIKE '/downloads/%'),
    reached AS (
        SELECT started_at, 0 AS n FROM step0 UNION ALL SELECT started_at, 1 FROM step1
        UNION ALL SELECT started_at, 2 FROM step2 UNION ALL SELECT started_at, 3 FROM step3
        UNION ALL SELECT started_at, 4 FROM step4)
    SELECT started_at::DATE AS utc_day, step::INTEGER AS step, count(*) FILTER (n = step - 1) AS eligible,
           count(*) FILTER (n = step) AS sessions, sessions / nullif(eligible, 0) AS conversion
    FROM (SELECT *, unnest(range(1, 5)) AS step FROM reached) GROUP BY 1, step""")
