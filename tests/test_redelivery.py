"""Tests that the redelivery filter deduplicates batches of any size without redundant scans."""

from __future__ import annotations

import pytest

from logtally.sources.tables import SCHEMAS, write_table
from logtally.streaming.redelivery import RedeliveryFilter
from tests.odd_tables import SECONDS_PER_DAY
from tests.support import at, row_multiset, make_df, make_log_line, settings, task_loads

BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"


def write_access_log_batch(spark, path, lines):
    rows = [(line_id, "web", at(0), value) for line_id, value in lines]
    return write_table(make_df(spark, rows, SCHEMAS["access_log"]), str(path))


def requests(line_ids):
    return [
        (line_id, make_log_line(f"v{line_id}", at(line_id))) for line_id in line_ids
    ]


def test_scans_first_batch_once_and_later_large_batch_at_most_twice(spark, tmp_path):
    job = RedeliveryFilter(spark, str(tmp_path / "job"))
    first_df = write_access_log_batch(spark, tmp_path / "first", requests(range(100)))
    second_df = write_access_log_batch(
        spark, tmp_path / "second", requests(range(50, 1050))
    )
    with settings(spark, {BROADCAST_THRESHOLD_KEY: -1}):
        with task_loads(spark) as first_metrics:
            job.apply(first_df, 0)
        with task_loads(spark) as second_metrics:
            job.apply(second_df, 1)
    assert sum(task["read"] for task in first_metrics) == 100
    assert sum(task["read"] for task in second_metrics) <= 2 * 1000 + 100
    assert row_multiset(job.read()) == row_multiset(requests(range(1050)))


def test_small_batch_shuffles_only_stored_lines_with_matching_ids(spark, tmp_path):
    job = RedeliveryFilter(spark, str(tmp_path / "job"))
    job.apply(
        write_access_log_batch(spark, tmp_path / "first", requests(range(1000))), 0
    )
    second_df = write_access_log_batch(spark, tmp_path / "second", requests([0, 1000]))
    with task_loads(spark) as task_metrics:
        job.apply(second_df, 1)
    assert sum(task["sent"] for task in task_metrics) <= 10
    assert row_multiset(job.read()) == row_multiset(requests(range(1001)))


@pytest.mark.parametrize("limit", [-1, "10m"])
def test_handles_malformed_lines_empty_batches_and_replays_with_or_without_broadcast(
    spark, tmp_path, limit
):
    # The malformed lines are synthetic.
    edge_cases = [
        (1, None),
        (2, ""),
        (2, "junk"),
        (3, "junk"),
        (4, make_log_line(moment=at(SECONDS_PER_DAY))),
        (None, "no id"),
    ]
    batches = [[], edge_cases * 2, [], [*edge_cases, (2, "Junk"), (5, None)]]
    job = RedeliveryFilter(spark, str(tmp_path / "job"))
    with settings(spark, {BROADCAST_THRESHOLD_KEY: limit}):
        for batch_id, lines in enumerate(batches):
            batch_df = write_access_log_batch(spark, tmp_path / str(batch_id), lines)
            for _ in range(2):
                job.apply(batch_df, batch_id)
    # Lines with a null ID are only deduplicated within a batch.
    assert row_multiset(job.read()) == row_multiset(
        [*edge_cases, (None, "no id"), (2, "Junk"), (5, None)]
    )
