"""Tests that the archive job scans its input once and partitions and orders edge-case lines correctly."""

from __future__ import annotations

from datetime import date

from logtally.jobs import archive
from logtally.sources.tables import SCHEMAS, write_table
from tests.odd_tables import SECONDS_PER_DAY
from tests.support import at, row_multiset, make_df, make_log_line, settings, task_loads


def test_input_is_scanned_once_and_shuffled_at_most_twice(spark, tmp_path):
    rows = [
        (line_id, "web", at(0), make_log_line(f"v{line_id}", at(line_id * 200)))
        for line_id in range(1000)
    ]
    # The malformed line is synthetic test data.
    rows[0] = (0, "web", at(0), "\ufeffjunk")
    lines_df = write_table(
        make_df(spark, rows, SCHEMAS["access_log"]), str(tmp_path / "lines")
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}), task_loads(
        spark
    ) as task_metrics:
        archive.write_archive(lines_df, str(tmp_path / "archive"))
    assert sum(metrics["read"] for metrics in task_metrics) == 1000
    assert sum(metrics["wrote"] for metrics in task_metrics) == 1000
    assert sum(metrics["sent"] for metrics in task_metrics) <= 2 * 1000 + 50


def test_handles_duplicate_ids_and_null_ids_or_timestamps(spark, tmp_path):
    # The malformed lines are synthetic test data.
    valid_line = make_log_line(moment=at(5))
    rows = [
        *(
            (1, "web", received_at, valid_line)
            for received_at in (None, at(0), at(SECONDS_PER_DAY))
        ),
        *(
            (1, "web", received_at, "junk")
            for received_at in (None, at(9), at(SECONDS_PER_DAY))
        ),
        *[(None, None, at(9), "")] * 2,
        (2, "web", at(SECONDS_PER_DAY), "\ufeffjunk"),
        (3, "web", None, "no time"),
        (4, "web", at(2 * SECONDS_PER_DAY), "\ufefftied"),
        (4, "web", at(2 * SECONDS_PER_DAY), "tied"),
    ]
    archive.write_archive(make_df(spark, rows, SCHEMAS["access_log"]), str(tmp_path))
    day1, day2, day3 = (date(2024, 1, day) for day in (1, 2, 3))
    expected = [
        (day1, 1, valid_line),
        (day1, 2, ""),
        (day1, 3, "junk"),
        (day2, 1, "\ufeffjunk"),
    ]
    expected += [(day3, 1, "tied"), (day3, 2, "\ufefftied")]
    assert row_multiset(archive.read_archive(spark, str(tmp_path))) == row_multiset(
        expected
    )
    assert len(list(tmp_path.glob("utc_day=*"))) == 4
