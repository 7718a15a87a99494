"""Tests for funnels, covering parity with a pure-Python reference and skew from a continuously active visitor."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col

from logtally.reports.sessions import funnel
from tests.support import at, row_multiset, make_df, collect_rows
from tests.test_scale import max_task_records_received

REQUESTS_SCHEMA = "visitor string, ts timestamp, url string"


def reference_funnel_counts(
    requests: list[tuple], steps: list[str], max_gap: int
) -> list[tuple]:
    """Return session counts per day and funnel step. Each step is a string of the single-letter URLs it matches."""
    sessions = defaultdict(list)
    for visitor, second, url in sorted(requests, key=lambda request: request[1]):
        if not sessions[visitor] or second - sessions[visitor][-1][-1][0] > max_gap:
            sessions[visitor].append([])
        sessions[visitor][-1].append((second, url))
    step_counts_by_day = defaultdict(Counter)
    for session in (
        session
        for visitor_sessions in sessions.values()
        for session in visitor_sessions
    ):
        completed_steps, last_step_time = 0, None
        for second, url in session:
            if (
                completed_steps < len(steps)
                and second != last_step_time
                and url in list(steps[completed_steps])
            ):
                completed_steps = completed_steps + 1
                last_step_time = second
        step_counts_by_day[at(session[0][0]).date()].update(range(completed_steps + 1))
    step_numbers = range(1, len(steps) + 1)
    return [
        (day, step, counts[step - 1], counts[step])
        for day, counts in step_counts_by_day.items()
        for step in step_numbers
    ]


@pytest.mark.parametrize(
    ("steps", "max_gap"),
    [(["a"], 1), (["a", "ab", "a", "c", "bc"], 7), (["a", "b"] * 20, 60)],
)
def test_funnel_matches_reference(spark, steps, max_gap):
    rng = random.Random(max_gap)
    visitors = [*"pqrstuvw", None]
    urls = [*"abcd", None]
    requests = [
        (rng.choice(visitors), rng.randint(-400, 400), rng.choice(urls))
        for _ in range(3000)
    ]
    requests += requests[:500]
    requests_df = make_df(
        spark,
        [(visitor, at(second), url) for visitor, second, url in requests],
        REQUESTS_SCHEMA,
    )
    result_df = funnel(requests_df, [col("url").isin(*step) for step in steps], max_gap)
    assert row_multiset(result_df.drop("conversion")) == row_multiset(
        reference_funnel_counts(requests, steps, max_gap)
    )


def test_empty_input_returns_empty_funnel(spark):
    assert (
        funnel(make_df(spark, [], REQUESTS_SCHEMA), [col("url") == "a"]).collect() == []
    )


def test_skewed_visitor_shuffles_one_row_per_time_bucket(spark):
    requests_df = spark.range(360_000).selectExpr(
        "'proxy' AS visitor", "timestamp_seconds(id) AS ts", "id"
    )
    result_df = funnel(
        requests_df, [col("id") >= 0, col("id") == 359_999, col("id") >= 0]
    )
    assert max_task_records_received(spark, lambda: result_df, adaptive=False) <= 200
    assert sorted(collect_rows(result_df.select("step", "sessions"))) == [
        (1, 1),
        (2, 1),
        (3, 0),
    ]
