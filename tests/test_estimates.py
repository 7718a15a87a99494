"""Tests that sketch-based estimates stay within their documented error bounds."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from datetime import date, timedelta

import pytest
from pyspark.sql.functions import col, lit, when

from logtally.plans import estimates as queries
from logtally.reports import estimates
from tests import by_hand
from tests.support import collect_rows, read_table_rows


@pytest.fixture(scope="module")
def lines(data_dir) -> list[str]:
    return [row["value"] for row in read_table_rows(data_dir, "access_log")]


@pytest.fixture(scope="module")
def long_tail(spark):
    """Build 600,000 records for one date with a skewed visitor distribution.

    Three visitors account for a third, 1.25% and 0.4% of the records. Every other visitor appears once.
    """
    row_id = col("id")
    visitor = (
        when(row_id % 3 == 0, "hot")
        .when((row_id % 3 == 1) & (row_id >= 577_500), "latecomer")
        .when((row_id % 3 == 2) & (row_id < 7200), "early")
        .otherwise(row_id.cast("string"))
    )
    return spark.range(600_000, numPartitions=7).select(
        visitor.alias("visitor"),
        lit("01/Jan/2024").alias("date"),
        (row_id % 50_000).cast("string").alias("url"),
        lit("200").alias("response_code"),
        lit(date(2024, 1, 1)).alias("day"),
        (row_id * 7919 % 600_000 * 10_000).alias("bytes"),
    )


def test_distinct_counts_per_period_are_within_tolerance(spark, data_dir, lines):
    records_by_period = defaultdict(list)
    for record in by_hand.records(lines):
        if day := by_hand.day(record.date):
            period_starts = {
                "day": day,
                "week": day - timedelta(day.weekday()),
                "month": day.replace(day=1),
                "all": None,
            }
            for period in period_starts.items():
                records_by_period[period].append(record)
    actual = collect_rows(queries.approx_distinct_visitors(spark, data_dir))
    assert Counter(row[:2] for row in actual) == Counter(records_by_period.keys())
    for period, start, record_count, visitor_count, url_count in actual:
        records = records_by_period[period, start]
        assert record_count == len(records)
        assert visitor_count == pytest.approx(
            len({record.visitor for record in records}), rel=0.05, abs=2
        )
        assert url_count == pytest.approx(
            len({record.url for record in records}), rel=0.05, abs=2
        )


def test_distinct_counts_when_cardinality_far_exceeds_sketch_size(long_tail):
    ((*_, record_count, visitor_count, url_count),) = collect_rows(
        estimates.distinct_counts(estimates.daily_sketches(long_tail), ("all",))
    )
    assert record_count == 600_000
    assert (visitor_count, url_count) == pytest.approx(
        (400_000 - 7500 - 2400 + 3, 50_000), rel=0.03
    )


def test_heavy_hitters_per_date_are_within_tolerance(spark, data_dir, lines):
    exact_counts, totals = {}, Counter()
    for report, item, day, count, _ in by_hand.both_reports(lines, n=len(lines)):
        exact_counts[report, day, item] = count
        totals[report, day] += count
    actual = {
        row[:3]: row[3:]
        for row in collect_rows(queries.approx_daily_heavy_hitters(spark, data_dir))
    }
    assert actual.keys() >= {
        key for key, count in exact_counts.items() if count * 100 > totals[key[:2]]
    }
    for key, (estimate, total) in actual.items():
        assert total == totals[key[:2]] <= exact_counts[key] * 200
        assert abs(estimate - exact_counts[key]) <= math.ceil(total / 200)


def test_heavy_hitters_when_cardinality_far_exceeds_counter_capacity(long_tail):
    actual = {
        item: estimate
        for _, _, item, estimate, _ in collect_rows(estimates.heavy_hitters(long_tail))
    }
    assert actual == pytest.approx(
        {"hot": 200_000, "latecomer": 7500}, abs=600_000 / 400
    )


def test_size_percentiles_per_day_are_within_tolerance(spark, data_dir, lines):
    sizes_by_day = defaultdict(list)
    for request in by_hand.requests(lines):
        if request.status in (200, 206) and request.bytes is not None:
            sizes_by_day[request.day].append(request.bytes)
    actual = collect_rows(queries.approx_response_size_percentiles(spark, data_dir))
    assert Counter(row[0] for row in actual) == Counter(sizes_by_day.keys())
    for day, response_count, *percentiles, max_size in actual:
        assert (response_count, max_size) == (
            len(sizes_by_day[day]),
            max(sizes_by_day[day]),
        )
        for quantile, size in zip((0.5, 0.9, 0.99), percentiles):
            min_rank = math.floor((quantile - 0.005) * response_count)
            max_rank = math.ceil((quantile + 0.005) * response_count)
            assert size in sorted(sizes_by_day[day])[max(min_rank - 1, 0) : max_rank]


def test_size_percentiles_with_high_cardinality(long_tail):
    ((_, _, *percentiles, _),) = collect_rows(
        estimates.response_size_percentiles(long_tail)
    )
    assert [size / 6e9 for size in percentiles] == pytest.approx(
        [0.5, 0.9, 0.99], abs=0.001
    )
