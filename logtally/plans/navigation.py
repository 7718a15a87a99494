"""Clickstream queries on site navigation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logtally.plans.inputs import log_page_views, log_requests, build_query_with_inputs
from logtally.reports import navigation, page_loads, searches


def entry_exit_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count entries, exits and bounces per page."""
    return navigation.entry_exit_pages(log_page_views(spark, data_dir))


ENTRY_EXIT_PAGES_SQL = build_query_with_inputs("""
    SELECT page, count(*) AS views, count(*) FILTER (from_page IS NULL) AS entries, count(*) FILTER (is_exit) AS exits,
           count(*) FILTER (from_page IS NULL AND is_exit) AS bounces, bounces / nullif(entries, 0) AS bounce_rate
    FROM steps GROUP BY page""")


def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute page-to-page transition counts and probabilities."""
    return navigation.page_transitions(log_page_views(spark, data_dir))


PAGE_TRANSITIONS_SQL = build_query_with_inputs("""
    SELECT from_page, page AS to_page, count(*) AS moves, count(DISTINCT visitor) AS visitors,
           count(*) / sum(count(*)) OVER (PARTITION BY from_page) AS probability
    FROM steps WHERE from_page <> page GROUP BY from_page, page""")


def page_dwell_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute dwell time statistics per page, measured until the visitor opens another page."""
    return navigation.dwell_times(log_page_views(spark, data_dir))


PAGE_DWELL_TIMES_SQL = build_query_with_inputs("""
    SELECT page, count(*) AS moves, avg(seconds) AS mean_seconds,
           list_sort(list(seconds))[(count(*) + 1) // 2] AS median_seconds,
           list_sort(list(seconds))[(9 * count(*) + 9) // 10] AS p90_seconds
    FROM (SELECT page, lead(page) OVER w AS next_page, lead(second) OVER w - second AS seconds
          FROM page_views WINDOW w AS (PARTITION BY visitor ORDER BY second, line_id, page))
    WHERE next_page <> page AND seconds <= 1800 GROUP BY page""")


def page_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each page's PageRank over the graph of observed page transitions."""
    return navigation.page_importance(log_page_views(spark, data_dir))


def page_click_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum number of clicks from the home page to each page."""
    return navigation.click_depths(log_page_views(spark, data_dir))


PAGE_CLICK_DEPTH_SQL = build_query_with_inputs(
    """
    WITH RECURSIVE links AS (SELECT DISTINCT from_page, page FROM steps WHERE from_page <> page),
    reached (page, depth, via) USING KEY (page) AS (
        SELECT DISTINCT page, 0, NULL::VARCHAR FROM steps WHERE page = '/'
        UNION ALL
        SELECT links.page, min(reached.depth) + 1, min(from_page)
        FROM reached JOIN links ON from_page = reached.page
        WHERE links.page NOT IN (SELECT page FROM recurring.reached) GROUP BY links.page)
    SELECT page, depth, via FROM (SELECT DISTINCT page FROM steps) LEFT JOIN reached USING (page)"""
)


def frequent_page_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of two or three pages, requiring at least 0.5% support and three visits."""
    return navigation.frequent_page_sets(log_page_views(spark, data_dir))


FREQUENT_PAGE_SETS_SQL = build_query_with_inputs(
    """
    WITH total AS (SELECT count(DISTINCT (visitor, visit)) AS n FROM steps),
    seen AS (
        SELECT *, count(*) OVER (PARTITION BY page) / (SELECT n FROM total) AS share
        FROM (SELECT DISTINCT visitor, visit, page FROM steps)
        QUALIFY count(*) OVER (PARTITION BY page) * 200 >= (SELECT n FROM total)),
    pairs AS (
        SELECT visitor, visit, a.page AS page_a, b.page AS page_b, a.share * b.share AS expected
        FROM seen a JOIN seen b USING (visitor, visit) WHERE a.page < b.page),
    sets AS (
        SELECT page_a, page_b, NULL AS page_c, expected FROM pairs
        UNION ALL SELECT page_a, page_b, page, expected * share
        FROM pairs JOIN seen USING (visitor, visit) WHERE page_b < page)
    SELECT page_a, page_b, page_c, count(*) AS visits, count(*) / (SELECT n FROM total) AS support,
           count(*) / (SELECT n FROM total) / any_value(expected) AS lift
    FROM sets GROUP BY page_a, page_b, page_c HAVING count(*) >= 3 AND count(*) * 200 >= (SELECT n FROM total)"""
)


def page_load_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each page's weight in bytes, including assets requested within 10 seconds after a view."""
    return page_loads.page_weights(log_requests(spark, data_dir))


PAGE_LOAD_WEIGHTS_SQL = build_query_with_inputs(
    r"""
    WITH assets AS (
        SELECT bytes,
               (SELECT page FROM page_views v WHERE v.visitor = a.visitor AND a.second - v.second BETWEEN 0 AND 10
                ORDER BY v.second DESC, v.line_id DESC, page DESC LIMIT 1) AS page
        FROM requests a
        WHERE method = 'GET' AND status IN (200, 304)
          AND regexp_matches(url, '^[^?#]*\.(gif|jpg|png|ico|css|js)([?#]|$)'))
    SELECT page, count(*) FILTER (is_view) AS views, coalesce(sum(bytes) FILTER (is_view), 0)::BIGINT AS page_bytes,
           count(*) FILTER (NOT is_view) AS assets, coalesce(sum(bytes) FILTER (NOT is_view), 0)::BIGINT AS asset_bytes,
           (page_bytes + asset_bytes) / nullif(views, 0) AS bytes_per_view
    FROM (SELECT bytes, page, true AS is_view FROM page_views UNION ALL SELECT *, false FROM assets) GROUP BY page"""
)


def site_search_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and abandoned searches per term; a search is abandoned if no page view follows within 30 minutes."""
    return searches.search_terms(log_requests(spark, data_dir))


SITE_SEARCH_TERMS_SQL = build_query_with_inputs("""
    WITH searches AS (
        SELECT visitor, string_split(split_part(url[9:], '#', 1), '&') AS pieces,
               replace(list_filter(pieces, lambda piece: starts_with(piece, 'q='))[1][3:], '+', ' ') AS phrase,
               NOT EXISTS (FROM page_views v WHERE v.visitor = s.visitor AND v.second - s.second BETWEEN 1 AND 1800)
                   AS is_abandoned
        FROM requests s WHERE starts_with(url, '/search?')),
    decoded AS (
        SELECT *, coalesce(CASE WHEN regexp_full_match(phrase, '([^%]|%[0-9A-Fa-f]{2})*')
                                THEN try(url_decode(phrase)) END, phrase) AS text
        FROM searches),
    terms AS (
        SELECT *, unnest(list_distinct(string_split(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), ' '))) AS term
        FROM decoded)
    SELECT term, count(*) AS searches, count(DISTINCT visitor) AS visitors, count(*) FILTER (is_abandoned) AS abandoned
    FROM terms WHERE term <> '' GROUP BY term""")
