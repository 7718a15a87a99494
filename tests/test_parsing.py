"""Tests for tokenizing, classifying and parsing log lines. The malformed lines are synthetic."""

from __future__ import annotations

from datetime import UTC, date, datetime
from itertools import product

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, size

from logtally.functions import addresses, times
from logtally.operators import parsing
from logtally.reports.quality import recover_torn_writes
from tests import by_hand
from tests.odd_tables import MALFORMED_LINES, LOG_LINE_PREFIX
from tests.support import (
    row_multiset,
    make_df,
    make_access_log_df,
    make_log_line,
    collect_rows,
)

# Each case is (line, token count, line class, URL, response code).
EDGE_CASES = [
    (f'{LOG_LINE_PREFIX} "GET /x HTTP/1.0" 200 1', 10, "with_protocol", "/x", "200"),
    (f'{LOG_LINE_PREFIX} "GET /x" 404 -', 9, "without_protocol", "/x", "404"),
    (f'{LOG_LINE_PREFIX} "GET /x HTTP/1.0" 200 1  ', 10, "with_protocol", "/x", "200"),
    (f'{LOG_LINE_PREFIX} "GET /x y" 200 1', 10, "with_protocol", "/x", "200"),
    (
        f'{LOG_LINE_PREFIX} "GET /x HTTP/1.0" 200',
        9,
        "without_protocol",
        "/",
        'HTTP/1.0"',
    ),
    (f'{LOG_LINE_PREFIX} "GET /x\t HTTP/1.0" 200 1', 10, "with_protocol", "/x", "200"),
    (f'{LOG_LINE_PREFIX} "GET /x\t" 200 1', 9, "without_protocol", "/x\t", "200"),
    (f'{LOG_LINE_PREFIX} "GET  HTTP/1.0" 200 1', 10, "with_protocol", "", "200"),
    (f'{LOG_LINE_PREFIX} "GET /x y HTTP/1.0" 200 1', 11, "overlong", None, None),
    (f'{LOG_LINE_PREFIX} "" 400 -', 8, "corrupt", None, None),
    ("junk", 1, "corrupt", None, None),
    ("", 1, "corrupt", None, None),
    ("   ", 0, "corrupt", None, None),
    ('a - - [01/Jan/2024 -0400] "GET /x HTTP/1.0" 200 1', 10, "malformed", None, None),
    (f'{LOG_LINE_PREFIX}  "GET /x" 200 1', 10, "malformed", None, None),
    (f' {LOG_LINE_PREFIX} "GET /x" 200 1', 10, "malformed", None, None),
    (f'{LOG_LINE_PREFIX} "GET  200 1', 9, "malformed", None, None),
]


@st.composite
def damaged_lines(draw) -> str:
    """Generate a log line by applying up to three random substring replacements to a valid one."""
    line = make_log_line(
        protocol=draw(st.booleans()),
        zone_minutes=draw(st.sampled_from([0, -210, 1080])),
    )
    for _ in range(draw(st.integers(0, 3))):
        start = draw(st.integers(0, len(line)))
        end = start + draw(st.integers(0, 2))
        line = (
            line[:start]
            + draw(st.text(' \t\0:"[]/+-0369é😀\x85\u2028', max_size=2))
            + line[end:]
        )
    return line


def evaluate(spark, column_fn, values):
    df = make_df(spark, zip(values), "text string")
    return [result for (result,) in collect_rows(df.select(column_fn(col("text"))))]


def test_classifies_lines_by_tokens(spark):
    classified_df = parsing.classify(
        make_access_log_df(spark, [case[0] for case in EDGE_CASES])
    )
    assert (
        collect_rows(
            classified_df.select(
                "value", size("tokens"), "line_class", "url", "response_code"
            )
        )
        == EDGE_CASES
    )


def test_corrupt_entries_include_token_count(spark):
    lines_df = make_access_log_df(
        spark, ["", "   ", " a  b\t ", make_log_line(), "x " * 11]
    )
    assert collect_rows(parsing.get_corrupt_entries(lines_df)) == [
        ("1 -",),
        ("0 -",),
        ("4 -  a  b",),
    ]


def test_parse_requests_keeps_local_date_and_converts_timestamp_to_utc(spark):
    line = 'a - - [31/Dec/2023:23:30:00 -0400] "GET / HTTP/1.0" 200 5000000000'
    requests_df = parsing.parse_requests(make_access_log_df(spark, [line])).select(
        "day", "ts", "status", "bytes"
    )
    assert collect_rows(requests_df) == [
        (
            date(2023, 12, 31),
            datetime(2024, 1, 1, 3, 30, tzinfo=UTC),
            200,
            5_000_000_000,
        )
    ]


@settings(
    max_examples=8,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(st.lists(damaged_lines() | st.text(max_size=20), min_size=100, max_size=100))
def test_parsing_matches_reference_for_arbitrary_text(spark, lines):
    lines = lines + MALFORMED_LINES
    lines_df = make_access_log_df(spark, lines)
    expected_classifications = [
        (tuple(by_hand.tokens(line)), by_hand.line_class(line)) for line in lines
    ]
    assert (
        collect_rows(parsing.classify(lines_df).select("tokens", "line_class"))
        == expected_classifications
    )
    assert row_multiset(
        parsing.parse_records(lines_df).select(*by_hand.Record._fields)
    ) == row_multiset(by_hand.records(lines))
    assert row_multiset(
        parsing.parse_requests(lines_df).select(*by_hand.Request._fields)
    ) == row_multiset(by_hand.requests(lines))


def test_date_parsing_accepts_only_valid_dates_in_exact_format(spark):
    date_strings = [
        f"{day:02}/{month}/{year}"
        for day, month, year in product(range(33), ("Feb", "Apr", "Dec"), (2000, 2023))
    ]
    date_strings += ["01/Jan/1969", "01/Jan/1970", "31/Dec/2099", "01/Jan/2100"]
    date_strings += ["01/jan/2024", "01/Jan/2024\n", "०१/Jan/2024", ""]
    assert evaluate(spark, times.day_of, date_strings) == [
        by_hand.day(date_string) for date_string in date_strings
    ]


@pytest.mark.parametrize(
    ("function", "cases"),
    [
        (addresses.path_of, {"/a?b#c": "/a", "/a#b?c": "/a", "?": "", "/a": "/a"}),
        (
            addresses.section_of,
            {"/docs/a/b": "docs", "//": "", "/a.html": None, "docs/a/": None},
        ),
        (addresses.directory_of, {"/a/b/c.html": "/a/b/", "/a/": "/a/", "//a": "//"}),
        (
            addresses.normalize_url,
            {
                "HTTP://Example.com//Docs/%49ndex.html?x": "/docs/",
                "https://example.com": "",
                "/%C3%89+%2541": "/É+%41",
                "/%41%E9": "/%41%e9",
                "/%41%4": "/%41%4",
                "/%41%EF%BF%BD": "/a\ufffd",
                "/index.html%0A": "/index.html\n",
            },
        ),
        (
            addresses.network_of,
            {
                "192.0.2.1": "192.0.2",
                "1.2.3.4567": "3.4567",
                "2001:db8:0:1::": "2001:db8:0",
                "a.b.example.org": "example.org",
                "a": "a",
            },
        ),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_url_and_host_functions(spark, function, cases):
    assert evaluate(spark, function, cases) == list(cases.values())


def test_recovers_retried_record_from_torn_write(spark):
    full_line = make_log_line("😀.example.org", url="/a")
    torn_lengths = range(len("😀.example.org "), len(full_line) + 1)
    non_matching_lines = [
        full_line,
        full_line[:30],
        full_line[:30] + full_line[:50],
        make_log_line("😀.example.org", url="/b") + full_line,
        *MALFORMED_LINES,
    ]
    recovered_df = recover_torn_writes(
        make_access_log_df(
            spark,
            [full_line[:torn_length] + full_line for torn_length in torn_lengths]
            + non_matching_lines,
        )
    )
    expected = [
        (line_id, torn_length, *by_hand.record(full_line))
        for line_id, torn_length in enumerate(torn_lengths)
    ]
    assert row_multiset(
        recovered_df.select("line_id", "torn_length", *parsing.RECORD_COLUMNS)
    ) == row_multiset(expected)
