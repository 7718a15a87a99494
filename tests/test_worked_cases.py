"""Edge-case tests for each report, using small inputs and hand-calculated expected results."""

from __future__ import annotations

from datetime import date, timedelta

import pytest
from pyspark.sql.functions import col

from logtally.operators.parsing import page_views, parse_records, parse_requests
from logtally.plans import daily as daily_queries
from logtally.reports import (
    daily,
    navigation,
    quality,
    sessions,
    traffic,
    urls,
    visitors,
)
from logtally.sources.tables import SCHEMAS
from tests.odd_tables import SECONDS_PER_DAY, LOG_LINE_PREFIX
from tests.support import (
    at,
    row_multiset,
    make_df,
    make_access_log_df,
    make_log_line,
    collect_rows,
)

HOUR = 3600
FIRST_DATE = "01/Jan/2024"


def day(offset: int) -> date:
    """Return the date `offset` days after Monday, 1 January 2024."""
    return date(2024, 1, 1) + timedelta(offset)


def hits(
    count: int = 1,
    visitor: str = "a",
    url: str = "/",
    on: int = 0,
    second: int = 0,
    **kwargs,
) -> list[str]:
    return [
        make_log_line(visitor, at(on * SECONDS_PER_DAY + second), url, **kwargs)
    ] * count


@pytest.fixture
def records(spark):
    return lambda *line_groups: parse_records(
        make_access_log_df(spark, sum(line_groups, []))
    )


@pytest.fixture
def requests(spark):
    return lambda *line_groups: parse_requests(
        make_access_log_df(spark, sum(line_groups, []))
    )


def assert_rows(actual_df, columns: str, *expected: tuple) -> None:
    assert row_multiset(actual_df.select(columns.split())) == row_multiset(expected)


@pytest.mark.parametrize("query", [daily_queries.top_visitors, daily_queries.top_urls])
def test_reports_sort_by_date_string_then_count_descending(spark, tmp_path, query):
    counts = [("c", -1, 3), ("b", -1, 1), ("a", -1, 1), ("z", 0, 2), ("y", 0, 1)]
    lines = [
        line
        for name, day_offset, count in counts
        for line in hits(count, name, name, day_offset)
    ]
    make_access_log_df(spark, lines).repartition(3).write.parquet(
        str(tmp_path / "access_log.parquet")
    )
    assert [row[0] for row in collect_rows(query(spark, str(tmp_path)))] == [
        "z",
        "y",
        "c",
        "a",
        "b",
    ]


def test_period_totals_include_counts_outside_daily_top_n(records):
    df = records(
        hits(3, "x", on=-1),
        hits(2, "steady", on=0),
        hits(3, "y", on=0),
        hits(2, "steady", on=6),
        hits(5, "z", on=7),
    )
    assert_rows(
        daily.period_reports(df, n=1).filter("report = 'visitors'"),
        "period period_start item count",
        ("week", day(-7), "x", 3),
        ("week", day(0), "steady", 4),
        ("week", day(7), "z", 5),
        ("month", date(2023, 12, 1), "x", 3),
        ("month", day(0), "z", 5),
        ("all", None, "z", 5),
    )


def test_visitor_and_url_reports_exclude_only_confirmed_robots(spark, records):
    labels = make_df(
        spark,
        [("robot", True), ("unsure", None), ("person", False)],
        "visitor string, is_robot boolean",
    )
    df = records(
        hits(9, "robot", "/r"),
        hits(2, "unsure", "/u"),
        hits(3, "person", "/p", code=304),
        hits(1, "new", "/u"),
    )
    expected = [
        ("visitors", "person", 3, 1),
        ("visitors", "unsure", 2, 2),
        ("visitors", "new", 1, 3),
        ("urls", "/u", 3, 1),
    ]
    assert_rows(
        daily.reports_without_robots(df, labels),
        "report item count dense_rank",
        *expected,
    )


def test_broken_urls_ever_served_includes_successes_on_other_days(records):
    df = records(
        hits(2, "a", "/gone", code=404),
        hits(1, "b", "/gone", code=404),
        hits(1, url="/gone", on=1),
    )
    df = df.union(
        records(hits(1, url="/never", code=404), hits(5, url="/never", code=304))
    )
    expected = ("/gone", FIRST_DATE, 3, 2, True, 1), (
        "/never",
        FIRST_DATE,
        1,
        1,
        False,
        2,
    )
    assert_rows(
        urls.top_broken_urls(df),
        "url date count visitors ever_served dense_rank",
        *expected,
    )


def test_byte_share_denominator_includes_urls_outside_top_n(requests):
    df = requests(
        hits(2, url="/a", size=300),
        hits(1, url="/a", size="-"),
        hits(1, url="/b", size=200),
        hits(9, size=0),
    )
    assert_rows(
        urls.top_urls_by_bytes(df, n=1),
        "url bytes requests share",
        ("/a", 600, 3, 0.75),
    )


def test_reach_counts_distinct_visitors(records):
    df = records(
        hits(9, "proxy", "/a"),
        hits(1, "x", "/b"),
        hits(1, "y", "/b"),
        hits(1, "z", "/a", code=304),
    )
    assert_rows(
        urls.top_urls_by_reach(df),
        "url visitors count dense_rank",
        ("/b", 2, 2, 1),
        ("/a", 1, 9, 2),
    )


def test_urls_are_normalized_before_ranking(records):
    df = records(
        hits(1, url="/a"), hits(2, url="/a?x=1"), hits(1, url="/%61"), hits(3, url="/b")
    )
    assert_rows(
        urls.top_normalized_urls(df, n=1), "address count spellings", ("/a", 4, 3)
    )


def test_rank_change_compares_only_with_previous_day(records):
    df = records(
        hits(3, url="/a"),
        hits(2, url="/b"),
        hits(1, url="/c"),
        hits(1, url="/c", on=1),
        hits(1, url="/a", on=2),
    )
    assert_rows(
        urls.top_url_rank_moves(df, n=1),
        "day url previous_count previous_rank places_gained",
        (day(0), "/a", 0, None, None),
        (day(1), "/c", 1, 3, 2),
        (day(2), "/a", 0, None, None),
    )


def test_rolling_window_spans_seven_days(records):
    df = records(
        hits(5, url="/old"), hits(1, url="/new", on=6), hits(1, url="/new", on=7)
    )
    expected = (day(0), "/old", 5), (day(6), "/old", 5), (day(7), "/new", 2)
    assert_rows(urls.rolling_top_urls(df, n=1), "day url count", *expected)


def test_trending_surprise_threshold_is_inclusive(records):
    df = records(
        hits(10, url="/usual"),
        hits(10, url="/usual", on=1),
        hits(4, url="/new", on=1),
        hits(3, url="/few", on=1),
    )
    assert_rows(
        urls.trending_urls(df), "day url expected surprise", (day(1), "/new", 0.0, 4.0)
    )


def test_directory_rollup_includes_all_descendant_paths(records):
    df = records(
        hits(2, "a", "/d/e/x?q=/"),
        hits(1, "b", "/d/e/x"),
        hits(1, "a", "/d/"),
        hits(1, "c", "/d"),
        hits(1, url="x"),
    )
    expected = ("/", 0, 5, 3, 3), ("/d/", 1, 4, 2, 2), ("/d/e/", 2, 3, 1, 2)
    assert_rows(
        urls.directory_rollup(df), "directory depth requests paths visitors", *expected
    )


def test_network_grouping_is_case_insensitive(records):
    df = records(
        hits(1, "A.example.com"),
        hits(1, "a.EXAMPLE.com"),
        hits(1, "b.example.com"),
        hits(1, "10.0.0.1"),
        hits(1, "10.0.0.2"),
    )
    assert_rows(
        visitors.top_networks(df), "count visitors dense_rank", (3, 2, 1), (2, 2, 2)
    )


def test_drilldown_includes_only_top_visitors_and_keeps_ties(records):
    df = records(
        hits(2, "a", "/x"), hits(2, "a", "/y"), hits(1, "a", "/z"), hits(4, "b", "/x")
    )
    columns = "visitor visitor_count visitor_rank url url_count url_rank"
    assert_rows(
        visitors.top_visitor_drilldown(df, n=1, urls=1),
        columns,
        ("a", 5, 1, "/x", 2, 1),
        ("a", 5, 1, "/y", 2, 1),
    )


def test_streak_ends_on_day_outside_top_n_or_without_traffic(records):
    df = records(
        *(hits(2, "a", on=day_offset) for day_offset in (-1, 0, 1, 2, 4)),
        hits(3, "b", on=1),
    )
    expected = (
        ("a", day(-1), day(0), 2, 4),
        ("b", day(1), day(1), 1, 3),
        ("a", day(2), day(2), 1, 2),
        ("a", day(4), day(4), 1, 2),
    )
    assert_rows(
        visitors.top_visitor_streaks(df, n=1),
        "visitor first_day last_day days requests",
        *expected,
    )


def test_active_visitor_windows_span_7_and_28_days(records):
    df = records(
        hits(1, "once"),
        *(hits(1, "regular", on=day_offset) for day_offset in (6, 7, 27, 28)),
    )
    expected = (
        (day(0), 1, 1, 1),
        (day(6), 1, 2, 2),
        (day(7), 0, 1, 2),
        (day(27), 0, 1, 2),
        (day(28), 0, 1, 1),
    )
    assert_rows(
        visitors.active_visitors(df),
        "day new_visitors visitors_7d visitors_28d",
        *expected,
    )


def test_cohort_week_ends_on_sunday(records):
    df = records(
        hits(1, "a", on=0), hits(1, "b", on=6), hits(2, "b", on=14), hits(1, "c", on=7)
    )
    expected = (day(0), 0, 2, 1.0), (day(0), 2, 1, 0.5), (day(7), 0, 1, 1.0)
    assert_rows(
        visitors.weekly_retention(df),
        "cohort_week weeks_later visitors retention",
        *expected,
    )


def test_peak_rate_must_exceed_limit_within_60_second_window(requests):
    df = requests(
        hits(30, "over"),
        hits(1, "over", second=59),
        hits(30, "apart"),
        hits(30, "apart", second=60),
    )
    assert_rows(
        visitors.peak_rates(df),
        "visitor peak_rate peak_at requests_over requests",
        ("over", 31, at(59), 1, 31),
    )


def test_probe_detection_excludes_paths_ever_served(records):
    df = records(
        *(
            hits(1, visitor, url, code=404)
            for visitor, url in [("a", "/1"), ("a", "/2?x"), ("b", "/1"), ("b", "/3")]
        )
    )
    df = df.union(records(hits(1, "c", "/3?y"), hits(2, "a")))
    assert_rows(
        visitors.probing_visitors(df, min_paths=2),
        "visitor paths probes share",
        ("a", 2, 2, 0.5),
    )


def test_daily_summary_computes_traffic_metrics(requests):
    df = requests(
        hits(3, "a"),
        hits(1, "b", "/x.png", code=499, size="-"),
        hits(1, "c", "/y.html", code=500),
        hits(1, "c", code=399),
    )
    columns = "requests page_views visitors urls bytes client_errors server_errors top_visitor_share"
    assert_rows(traffic.daily_summary(df, n=1), columns, (6, 3, 3, 3, 500, 1, 1, 0.5))


def test_cube_distinguishes_subtotals_from_null_values(spark):
    df = make_df(
        spark,
        [("a", FIRST_DATE, "GET", "/", None), ("a", FIRST_DATE, "GET", "/", "200")],
        SCHEMAS["request_archive"],
    )
    cube_df = traffic.response_code_cube(df)
    assert cube_df.count() == 12
    assert_rows(
        cube_df.filter("totals < 2"),
        "totals response_code requests visitors",
        (0, None, 1, 1),
        (0, "200", 1, 1),
        (1, None, 2, 1),
    )


@pytest.mark.parametrize(
    ("errors", "successes", "hour", "spike"),
    [
        (6, 14, 24, False),
        (6, 13, 24, True),
        (5, 0, 24, True),
        (4, 0, 24, False),
        (6, 13, 25, False),
    ],
    ids=[
        "exactly three times",
        "just above",
        "five errors",
        "four errors",
        "no baseline",
    ],
)
def test_spike_requires_error_rate_above_three_times_24_hour_baseline(
    requests, errors, successes, hour, spike
):
    df = requests(
        hits(9),
        hits(1, code=503),
        hits(errors, second=hour * HOUR, code=500),
        hits(successes, second=hour * HOUR),
    )
    assert_rows(
        traffic.error_spikes(df),
        "hour_start spike",
        (at(0), False),
        (at(hour * HOUR), spike),
    )


def test_log_gap_must_exceed_one_hour(requests):
    df = requests(*(hits(second=second) for second in (0, HOUR, 2 * HOUR + 1)))
    assert_rows(
        traffic.log_gaps(df),
        "gap_start gap_end seconds",
        (at(HOUR), at(2 * HOUR + 1), HOUR + 1),
    )


def test_delivery_delay_hour_and_day_thresholds_are_exclusive(requests):
    df = requests(
        *(
            hits(second=-delay)
            for delay in (-1, 0, HOUR, HOUR + 1, SECONDS_PER_DAY, SECONDS_PER_DAY + 1)
        )
    )
    expected = 6, 1, 3, 1, HOUR * 1000, (SECONDS_PER_DAY + 1) * 1000
    assert_rows(
        traffic.delivery_delays(df),
        "requests early over_hour over_day median_ms p99_ms",
        expected,
    )


@pytest.mark.parametrize(("busy", "billed"), [(446, 0.0), (447, 8.0)])
def test_billable_bandwidth_uses_monthly_95th_percentile(requests, busy, billed):
    df = requests(
        *(hits(second=300 * interval, size=300) for interval in range(busy)),
        hits(size=300),
    )
    assert_rows(
        traffic.billable_bandwidth(df),
        "month peak_bps billable_bps",
        (day(0), 16.0, billed),
    )


def test_concurrency_counts_sessions_at_end_time_and_across_midnight(requests):
    long_session = [hits(1, "a", second=second) for second in (-900, 900, 2700)]
    df = requests(
        *long_session,
        hits(1, "b", second=2700),
        hits(1, "c", second=2701),
        hits(1, "a", second=4501),
    )
    expected = (day(-1), 1, 1, at(-900)), (day(0), 3, 2, at(2700))
    assert_rows(
        sessions.peak_concurrency(df),
        "utc_day sessions_started peak peak_at",
        *expected,
    )


def test_funnel_steps_must_be_strictly_ordered_within_session(requests):
    converting_session = (
        hits(1, "a", "/2"),
        hits(1, "a", "/1", second=1),
        hits(1, "a", "/x", second=1801),
        hits(1, "a", "/2", second=3601),
    )
    df = requests(
        *converting_session,
        hits(1, "b", "/1"),
        hits(1, "b", "/2"),
        hits(1, "c", "/1"),
        hits(1, "c", "/2", second=1801),
    )
    steps = [col("url") == url for url in ("/1", "/2", "/3", "/4")]
    expected = (1, 4, 3, 0.75), (2, 3, 1, 1 / 3), (3, 1, 0, 0.0), (4, 0, 0, None)
    assert_rows(
        sessions.funnel(df, steps), "step eligible sessions conversion", *expected
    )


def test_session_continues_after_exactly_1800_idle_seconds(requests):
    views_df = page_views(
        requests(
            hits(url="/a/"),
            hits(url="/b/", second=1800),
            hits(url="/a/", second=3601),
            hits(url="/x.png"),
        )
    )
    expected = ("/a/", 2, 2, 1, 1, 0.5), ("/b/", 1, 0, 1, 0, None)
    assert_rows(
        navigation.entry_exit_pages(views_df),
        "page views entries exits bounces bounce_rate",
        *expected,
    )


def test_dwell_time_excludes_reloads_and_exit_pages(requests):
    clickstream = [
        ("/a/", 0),
        ("/a/", 5),
        ("/b/", 15),
        ("/a/", 1815),
        ("/b/", 1845),
        ("/c/", 3646),
    ]
    views_df = page_views(
        requests(*(hits(url=url, second=second) for url, second in clickstream))
    )
    expected = ("/a/", 2, 20.0, 10, 30), ("/b/", 1, 1800.0, 1800, 1800)
    assert_rows(
        navigation.dwell_times(views_df),
        "page moves mean_seconds median_seconds p90_seconds",
        *expected,
    )


def test_overlong_lines_are_parsed_using_quote_delimiters(spark):
    lines = [
        make_log_line(url="/a b"),
        make_log_line(url="/c") + ' "referrer" "agent"',
        f'{LOG_LINE_PREFIX} "GET /a b c" ok 1',
        make_log_line(),
    ]
    expected = (0, True, "/a b", "200"), (1, True, "/c", "200"), (2, False, None, None)
    assert_rows(
        quality.recover_overlong_lines(make_access_log_df(spark, lines)),
        "line_id recovered url response_code",
        *expected,
    )


def test_rejected_lines_are_grouped_by_pattern(spark):
    rows = [
        (0, "web", at(2), "junk 12"),
        (1, None, at(1), "else 345"),
        (2, "web", at(3), "?"),
        (3, "web", at(0), make_log_line()),
    ]
    patterns_df = quality.rejected_line_shapes(
        make_df(spark, rows, SCHEMAS["access_log"])
    )
    assert_rows(
        patterns_df,
        "lines servers first_received last_received example",
        (2, 1, at(1), at(2), "else 345"),
        (1, 1, at(3), at(3), "?"),
    )


def test_deduplication_keeps_earliest_delivery_per_line_id(spark):
    rows = [
        (1, "late", at(9), "x"),
        (1, None, at(0), "x"),
        (1, "web", at(0), "x"),
        (2, "web", at(0), "x"),
    ]
    deduplicated_df = quality.deduplicate_deliveries(
        make_df(spark, rows, SCHEMAS["access_log"])
    )
    assert_rows(
        deduplicated_df,
        "line_id server received_at deliveries",
        (1, "web", at(0), 3),
        (2, "web", at(0), 1),
    )
