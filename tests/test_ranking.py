"""Tests that threshold-based ranking matches the dense_rank window function."""

from __future__ import annotations

import math
import random

import pytest

from logtally.operators.ranking import RankingSpec, add_dense_rank, top_n
from tests.support import row_multiset, make_df

RANKINGS = [
    RankingSpec(),
    RankingSpec(descending=False),
    RankingSpec(within=()),
    RankingSpec(by="share"),
    RankingSpec(("date", "the url"), "share", descending=False),
    RankingSpec(by=("count", "the url", "share"), descending=(True, False, True)),
    RankingSpec(by=("date", "count", "date"), descending=(False, True, True)),
]


@pytest.fixture(scope="module")
def rows(spark):
    rng = random.Random(0)
    column_values = (
        ["mon", "tue", "", None],
        ["/", "/é", "/z", "/🙂", "/\uffff", None],
        [None, 0, 1, 1, 1, 2, 3, 5, 2**40],
        [None, math.nan, math.inf, -0.0, 0.0, -1.5, 2.5],
    )
    data = [tuple(map(rng.choice, column_values)) for _ in range(600)] + [
        ("lone", None, None, None)
    ]
    return make_df(
        spark, data, "date string, `the url` string, count bigint, share double"
    )


@pytest.mark.parametrize("ranking", RANKINGS, ids=str)
def test_ranking_matches_window_for_nulls_ties_and_special_floats(rows, ranking):
    expected = row_multiset(
        rows.withColumn("dense_rank", ranking.dense_rank()).selectExpr(
            "string(struct(*))", "dense_rank"
        )
    )
    assert (
        row_multiset(
            add_dense_rank(rows, ranking).selectExpr("string(struct(*))", "dense_rank")
        )
        == expected
    )
    for n in (3, 10**12):
        actual_df = top_n(rows, n, ranking).selectExpr(
            "string(struct(*))", "dense_rank"
        )
        assert row_multiset(actual_df) == row_multiset(
            row for row in expected.elements() if row[1] <= n
        )
