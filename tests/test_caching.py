"""Tests for reuse distances and the LRU cache hit curve."""

from __future__ import annotations

import random
from collections import Counter, OrderedDict
from datetime import date

import pytest

from logtally.operators.parsing import parse_requests
from logtally.operators.reuse import compute_reuse_distances
from logtally.plans import inputs, traffic
from logtally.reports import caching
from tests.support import (
    at,
    row_multiset,
    make_df,
    make_access_log_df,
    make_log_line,
    collect_rows,
    settings,
    task_loads,
)


def reference_reuse_distances(items: list[int], horizon: int) -> list[int | None]:
    stack, distances = [], []
    for item in items:
        distances.append(stack.index(item) if item in stack[:horizon] else None)
        stack = [item, *(other for other in stack if other != item)]
    return distances


@pytest.mark.parametrize(
    ("horizon", "block_rows"), [(1000, 10_000), (25, 20), (1, 300)]
)
def test_distances_match_brute_force_for_any_block_size(spark, horizon, block_rows):
    rng = random.Random(1)
    # The middle section has only two distinct items, so earlier state must be carried across many blocks.
    items = [
        rng.randrange(2 if 200 < position < 1600 else 40) for position in range(1800)
    ]
    accesses_df = make_df(spark, enumerate(items), "place int, item int")
    distances_df = compute_reuse_distances(
        accesses_df, "item", ["place"], ["place"], horizon, block_rows
    )
    assert sorted(collect_rows(distances_df)) == list(
        enumerate(reference_reuse_distances(items, horizon))
    )


def test_hot_key_does_not_cause_task_skew(spark):
    accesses_df = spark.range(200_000).selectExpr(
        "id", "if(id % 2 = 0, -1, id % 1000) AS item"
    )
    with settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ), task_loads(spark) as task_metrics:
        counts = row_multiset(
            compute_reuse_distances(accesses_df, "item", ["id"], ["id"], 600, 10_000)
            .groupBy("distance")
            .count()
        )
    assert counts == row_multiset([(None, 501), (1, 99_999), (500, 99_500)])
    assert max(metrics["received"] for metrics in task_metrics) < 50_000


def test_hit_curve_matches_hand_computed_values(spark):
    lines = [
        make_log_line(moment=at(0), url="/a", size=1),
        make_log_line(moment=at(1), url="/b", size="-"),
        make_log_line(moment=at(2), url="/c", code=404),
        make_log_line(moment=at(3), url="/d", method="POST"),
        make_log_line(moment=at(4), url="/a", code=304, size=10),
        make_log_line(moment=at(86_400), url="/a?x", size=100, zone_minutes=-300),
        make_log_line(moment=at(86_401), url="/b", size=1000),
    ]
    requests_df = parse_requests(make_access_log_df(spark, lines))
    day1, day2 = date(2024, 1, 1), date(2024, 1, 2)
    assert row_multiset(
        caching.hit_curve(
            requests_df.union(requests_df.filter("url = '/a?x'")), [1, 2, 3]
        )
    ) == row_multiset(
        [
            (day1, 1, 3, 11, 0, 0, 0.0),
            (day1, 2, 3, 11, 1, 10, 1 / 3),
            (day1, 3, 3, 11, 1, 10, 1 / 3),
            (day2, 1, 3, 1200, 1, 100, 1 / 3),
            (day2, 2, 3, 1200, 1, 100, 1 / 3),
            (day2, 3, 3, 1200, 2, 1100, 2 / 3),
        ]
    )


def test_hit_curve_is_empty_without_valid_requests(spark):
    assert (
        collect_rows(
            caching.hit_curve(parse_requests(make_access_log_df(spark, ["junk"])))
        )
        == []
    )


def test_query_matches_simulated_lru_cache(spark, data_dir):
    cacheable_df = inputs.log_requests(spark, data_dir).filter(
        "method = 'GET' AND status IN (200, 304)"
    )
    requests = sorted(
        collect_rows(
            cacheable_df.selectExpr("ts", "line_id", "url", "coalesce(bytes, 0)")
        )
    )
    expected = []
    for capacity in caching.CACHE_CAPACITIES:
        cache, daily_totals = OrderedDict(), {}
        for timestamp, _, url, size in requests:
            is_hit = cache.pop(url, 0)
            cache[url] = 1
            if len(cache) > capacity:
                cache.popitem(last=False)
            daily_totals.setdefault(timestamp.date(), Counter()).update(
                n=1, size=size, hits=is_hit, hit_size=is_hit * size
            )
        expected += [
            (day, capacity, *totals.values(), totals["hits"] / totals["n"])
            for day, totals in daily_totals.items()
        ]
    assert row_multiset(traffic.cache_hit_curve(spark, data_dir)) == row_multiset(
        expected
    )
