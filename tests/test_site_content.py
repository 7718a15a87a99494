"""Tests for URL history, page weights and search terms against hand-computed results."""

from __future__ import annotations

import random
from datetime import date

import pytest

from logtally import storage
from logtally.functions.times import DAY
from logtally.jobs.url_history import UrlHistory
from logtally.operators.parsing import parse_requests
from logtally.operators.timelines import join_latest_event
from logtally.reports.page_loads import page_weights
from logtally.reports.searches import search_terms
from tests.support import (
    at,
    row_multiset,
    get_file_mtimes,
    make_df,
    make_access_log_df,
    make_log_line,
    stopping_at,
)


def requests(spark, lines):
    return parse_requests(make_access_log_df(spark, lines))


def make_request_line(visitor: str, day: int, size: object, **kwargs) -> str:
    return make_log_line(visitor, at((day - 1) * DAY), size=size, **kwargs)


def january(day: int) -> date:
    return date(2024, 1, day)


# On January 3, only one distinct visitor receives 200 bytes. The 7-byte responses are two truncated transfers.
EARLY_LINES = [
    make_request_line("a", 1, 100),
    make_request_line("a", 3, 200),
    make_request_line("a", 3, 200),
    make_request_line("b", 5, 100),
    make_request_line("a", 5, 7),
    make_request_line("b", 5, 7),
]
EARLY_LINES += [
    make_request_line("b", 3, 200, code=304),
    make_request_line("b", 3, 200, method="HEAD"),
    make_request_line("a", 2, "-"),
    make_request_line("b", 2, "-"),
]
EARLY_LINES += [make_request_line(visitor, 1, 5, url="/?page=2") for visitor in "ab"]
LATE_LINES = [make_request_line("c", 9, 200)]
EXPECTED_REVISIONS = [
    ("/", 1, 100, january(1), january(3)),
    ("/", 2, 200, january(3), january(5)),
    ("/", 3, 100, january(5), january(9)),
    ("/", 4, 200, january(9), None),
]


def test_later_visitor_confirms_earlier_size_and_replays_are_idempotent(
    spark, tmp_path
):
    history = UrlHistory(spark, str(tmp_path))
    history.merge(requests(spark, EARLY_LINES), "early")
    assert row_multiset(history.read()) == row_multiset(
        [("/", 1, 100, january(1), None)]
    )
    history.merge(requests(spark, LATE_LINES), "late")
    assert row_multiset(history.read()) == row_multiset(EXPECTED_REVISIONS)
    assert row_multiset(history.as_of(january(5))) == row_multiset(
        EXPECTED_REVISIONS[2:3]
    )

    mtimes_before = get_file_mtimes(tmp_path)
    history.merge(requests(spark, LATE_LINES), "late")
    assert get_file_mtimes(tmp_path) == mtimes_before
    for load_id in ("again", "once more"):
        history.merge(
            requests(spark, [*EARLY_LINES, make_request_line("a", 20, 999)]), load_id
        )
    assert row_multiset(history.read()) == row_multiset(EXPECTED_REVISIONS)


@pytest.mark.parametrize(
    "commit",
    [1, 2],
    ids=["before the sightings are committed", "before the versions are"],
)
def test_interrupted_merge_completes_after_restart(spark, tmp_path, commit):
    with stopping_at(storage, "write_text", commit):
        UrlHistory(spark, str(tmp_path)).merge(
            requests(spark, EARLY_LINES + LATE_LINES), "all"
        )
    history = UrlHistory(spark, str(tmp_path))
    history.merge(requests(spark, EARLY_LINES + LATE_LINES), "all")
    assert row_multiset(history.read()) == row_multiset(EXPECTED_REVISIONS)


@pytest.mark.parametrize(
    ("earliest", "latest"), [(-10, 0), (1, 1800), (0, 0), (-700, 300)]
)
def test_join_latest_event_matches_brute_force_search(spark, earliest, latest):
    rng = random.Random(latest)
    samples = [
        (rng.choice("ab"), 600 * rng.randint(-30, 30) + rng.randint(-11, 11), n)
        for n in range(1200)
    ]
    tables = (
        [(key, at(second), n) for key, second, n in subset]
        for subset in (samples[:800], samples[800:])
    )
    left_df, events_df = (
        make_df(spark, table, "key string, ts timestamp, n int") for table in tables
    )

    def find_latest_event_id(key: str, second: int) -> int | None:
        candidates = [
            (ts, n)
            for event_key, ts, n in samples[800:]
            if event_key == key and earliest <= ts - second <= latest
        ]
        return max(candidates)[1] if candidates else None

    actual_df = join_latest_event(
        left_df, events_df, "key", ["n"], earliest, latest
    ).select("n", "latest.n")
    assert row_multiset(actual_df) == row_multiset(
        (n, find_latest_event_id(key, second)) for key, second, n in samples[:800]
    )


def test_assets_are_attributed_to_latest_page_view_within_ten_seconds(spark):
    lines = [
        make_log_line("a", at(595), "/z.html", size=1000),
        make_log_line("a", at(595), "/docs/?from=menu", size=2000),
        make_log_line("a", at(595), "/logo.gif", size=1),
        *[make_log_line("a", at(605), "/site.css?v=2", size=10)] * 2,
        make_log_line("a", at(600), "/app.js", code=304, size="-"),
        make_log_line("a", at(600), "/missing.png", code=404),
        make_log_line("a", at(600), "/photo.JPG"),
        make_log_line("a", at(606), "/late.png", size=300),
        make_log_line("a", at(594), "/early.png", size=400),
        make_log_line("b", at(596), "/logo.gif", size=1),
        make_log_line("b", at(700), "/docs/", size="-"),
    ]
    expected = [
        ("/z.html", 1, 1000, 0, 0, 1000.0),
        ("/docs/", 2, 2000, 4, 21, 1010.5),
        (None, 0, 0, 3, 701, None),
    ]
    assert row_multiset(page_weights(requests(spark, lines))) == row_multiset(expected)
    assert page_weights(requests(spark, [])).isEmpty()


def test_search_terms_are_url_decoded_at_most_once(spark):
    terms_by_query = {
        "faq=no&q=Red+RED%20shoes&q=second": ["red", "shoes"],
        "q=c%2B%2B+%2541#q=fragment": ["c++", "%41"],
        "x=1?q=no&q=%C3%89T%C3%A9": ["Été"],
        "q=100%+%41": ["100%", "%41"],
        "q=%FF+a=b": ["%ff", "a=b"],
        "q=&q=later": [],
        "Q=upper#&q=fragment": [],
        "q=+++": [],
    }
    lines = [
        make_log_line(url=f"/search?{query}", method="POST", code=500)
        for query in terms_by_query
    ]
    lines += [
        make_log_line(url=url, code=404)
        for url in ("/search/?q=no", "/Search?q=no", "/search")
    ]
    expected = row_multiset(term for terms in terms_by_query.values() for term in terms)
    assert row_multiset(search_terms(requests(spark, lines))) == row_multiset(
        (term, n, 1, n) for term, n in expected.items()
    )


def test_search_is_abandoned_without_page_view_in_next_30_minutes(spark):
    view_delays = {"same": 0, "next": 1, "last": 1800, "late": 1801, "before": -1}
    lines = [
        make_log_line(visitor, at(7000), f"/search?q={visitor}+all")
        for visitor in [*view_delays, "late", "failed"]
    ]
    lines += [
        make_log_line(visitor, at(7000 + delay))
        for visitor, delay in view_delays.items()
    ]
    lines += [make_log_line("failed", at(7005), code=404)]
    expected = [
        ("same", 1, 1, 1),
        ("next", 1, 1, 0),
        ("last", 1, 1, 0),
        ("before", 1, 1, 1),
        ("failed", 1, 1, 1),
    ]
    assert row_multiset(search_terms(requests(spark, lines))) == row_multiset(
        [*expected, ("late", 2, 1, 2), ("all", 7, 6, 5)]
    )
    assert search_terms(requests(spark, [])).isEmpty()
