"""Tests for the daily visitor and URL reports and the ranking operators they use."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from logtally.operators.parsing import parse_records
from logtally.operators.ranking import RankingSpec, add_dense_rank, top_n
from logtally.reports import daily
from tests import by_hand
from tests.odd_tables import access_log
from tests.support import at, row_multiset, make_df, make_access_log_df, make_log_line

DATE = "01/Jan/2024"


@pytest.fixture(scope="module")
def five_records(spark):
    lines = [
        make_log_line("192.0.2.1", url="/small.gif"),
        make_log_line("192.0.2.1", url="/new.gif"),
        make_log_line("b.example.com", url="/logo.gif"),
        make_log_line("192.0.2.1", url="/small.gif", protocol=False),
        make_log_line("192.0.2.1", url="/new.gif", code=404, protocol=False),
    ]
    return parse_records(make_access_log_df(spark, lines))


def test_top_visitors_counts_both_log_formats_and_all_response_codes(five_records):
    assert row_multiset(daily.top_visitors(five_records, 2)) == row_multiset(
        [("192.0.2.1", DATE, 4, 1), ("b.example.com", DATE, 1, 2)]
    )


@pytest.mark.parametrize("codes", [("404", "400"), (404,), ("404", None, "404")])
def test_excluded_codes_are_not_counted(five_records, codes):
    expected = [
        ("/small.gif", DATE, 2, 1),
        ("/new.gif", DATE, 1, 2),
        ("/logo.gif", DATE, 1, 2),
    ]
    assert row_multiset(daily.top_urls(five_records, 2, codes)) == row_multiset(
        expected
    )


@pytest.mark.parametrize("codes", [(), (None,)])
def test_empty_code_list_excludes_nothing(five_records, codes):
    expected = [
        ("/small.gif", DATE, 2, 1),
        ("/new.gif", DATE, 2, 1),
        ("/logo.gif", DATE, 1, 2),
    ]
    assert row_multiset(daily.top_urls(five_records, 2, codes)) == row_multiset(
        expected
    )


def test_ties_share_a_rank_without_gaps(spark):
    lines = [make_log_line(visitor, at(-1)) for visitor in "aaabbbccd"] + [
        make_log_line("d")
    ]
    expected = [
        ("a", "31/Dec/2023", 3, 1),
        ("b", "31/Dec/2023", 3, 1),
        ("c", "31/Dec/2023", 2, 2),
        ("d", DATE, 1, 1),
    ]
    assert row_multiset(
        daily.top_visitors(parse_records(make_access_log_df(spark, lines)), 2)
    ) == row_multiset(expected)


def test_ranking_supports_custom_partitioning_and_sort_order(spark):
    lines = [
        make_log_line(moment=at(day * 86400), url=url)
        for url, day in [("/a", 0), ("/a", 0), ("/a", 1), ("/b", 0)]
    ]
    ascending_per_url = RankingSpec(within=("url",), descending=False)
    report_df = daily.top_urls(
        parse_records(make_access_log_df(spark, lines)), 1, ranking=ascending_per_url
    )
    assert row_multiset(report_df) == row_multiset(
        [("/a", "02/Jan/2024", 1, 1), ("/b", DATE, 1, 1)]
    )


def test_global_ranking_with_multiple_sort_columns(spark):
    ranked_rows = [
        ("a", "x", 5, 1),
        ("b", "x", 5, 1),
        ("c", "y", 5, 2),
        ("d", None, 5, 3),
        ("e", "a", 4, 4),
    ]
    df = make_df(
        spark, [row[:-1] for row in ranked_rows], "item string, date string, count int"
    )
    assert row_multiset(
        top_n(df, 3, RankingSpec((), ("count", "date"), (True, False)))
    ) == row_multiset(ranked_rows[:4])
    with pytest.raises(ValueError, match="direction"):
        RankingSpec((), ("count", "date"), (True,))


@pytest.mark.parametrize("n", [1, 3, 1001])
def test_top_n_matches_reference_for_small_and_large_n(spark, n):
    rng = random.Random(n)
    counts = {
        (f"v{i}", rng.choice(["big", "big", "big", "", None])): rng.randrange(3000)
        for i in range(4000)
    }
    df = make_df(
        spark,
        [(*key, count) for key, count in counts.items()],
        "item string, date string, count bigint",
    )
    assert row_multiset(top_n(df.repartition(5), n)) == row_multiset(
        by_hand.top(counts, n)
    )


def test_add_dense_rank_preserves_all_rows(spark):
    ranked_rows = [
        ("a", None, 5, 1),
        ("b", None, 5, 1),
        ("c", None, 1, 2),
        ("a", "x", 1, 1),
    ]
    df = make_df(
        spark, [row[:-1] for row in ranked_rows], "item string, date string, count int"
    )
    assert row_multiset(add_dense_rank(df)) == row_multiset(ranked_rows)


def test_n_must_be_positive(five_records):
    with pytest.raises(ValueError, match="at least 1"):
        daily.top_visitors(five_records, 0)


def test_duplicated_and_reordered_input_doubles_counts_and_preserves_ranks(spark):
    lines = [row[-1] for row in access_log()]
    duplicated_df = parse_records(
        make_access_log_df(spark, lines[::-1] + lines).repartition(7)
    )
    expected = Counter(
        (*key, 2 * count, rank) for *key, count, rank in by_hand.both_reports(lines, 3)
    )
    assert row_multiset(daily.combined_reports(duplicated_df, 3)) == expected
