"""The streaming jobs equal a count by hand, however the lines are batched and wherever they stop."""

from __future__ import annotations

import os
from collections import Counter
from datetime import timedelta
from pathlib import Path

import pytest

from logtally import storage
from logtally.sources import log_files, unpacking
from logtally.sources.log_files import stream_delivered_files
from logtally.sources.tables import SCHEMAS
from logtally.streaming.base import stream_log_lines
from logtally.streaming.counts import DailyReports, RateAlerts, StatusWindows
from logtally.streaming.file_ingest import FileIngest
from logtally.streaming.redelivery import RedeliveryFilter
from logtally.streaming.sessions import VisitorSessions
from tests import by_hand, odd_tables
from tests.odd_tables import SECONDS_PER_DAY
from tests.support import (
    at,
    row_multiset,
    make_df,
    make_access_log_df,
    make_log_line,
    collect_rows,
    settings,
    stopping_at,
    write_log_files,
)


def daily_reports(rows):
    return by_hand.both_reports(row[-1] for row in rows)


def status_windows(rows):
    counts, sizes = Counter(), Counter()
    for request in by_hand.requests(row[-1] for row in rows):
        start = request.ts.replace(minute=request.ts.minute // 5 * 5, second=0)
        key = start, None if request.status is None else request.status // 100
        counts[key] += 1
        sizes[key] += request.bytes or 0
    return [(*key, count, sizes[key]) for key, count in counts.items()]


def rate_alerts(rows):
    counts, not_found = Counter(), Counter()
    for request in by_hand.requests(row[-1] for row in rows):
        for back in range(5):
            key = request.visitor, request.ts.replace(second=0) - timedelta(
                minutes=back
            )
            counts[key] += 1
            not_found[key] += request.status == 404
    return [
        (*key, count, not_found[key]) for key, count in counts.items() if count >= 40
    ]


def visitor_sessions(rows):
    return by_hand.sessions(by_hand.requests(row[-1] for row in rows))


def first_deliveries(rows):
    return {(row[0], row[-1]) for row in rows}


JOBS = [
    (DailyReports, daily_reports),
    (StatusWindows, status_windows),
    (RateAlerts, rate_alerts),
    (VisitorSessions, visitor_sessions),
    (RedeliveryFilter, first_deliveries),
]


def delete_last_checkpoint_commit(job) -> None:
    """Leave the checkpoint as a stop does that comes after a batch is stored and before Spark notes that."""
    last = max(
        Path(job.path("checkpoint", "commits")).glob("[0-9]*"),
        key=lambda file: int(file.name),
    )
    last.unlink()
    last.with_name(f".{last.name}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize(
    ("job_type", "expected"), JOBS, ids=[job.__name__ for job, _ in JOBS]
)
def test_lines_in_any_order_over_restarts_and_a_replay(
    spark, tmp_path, job_type, expected
):
    rows = odd_tables.access_log()
    landing = str(tmp_path / "landing")

    def deliver(portion, max_files_per_batch=None):
        make_df(spark, portion, SCHEMAS["access_log"]).repartition(2).write.parquet(
            landing, mode="append"
        )
        job = job_type(spark, str(tmp_path / "job"))
        job.catch_up(stream_log_lines(spark, landing, max_files_per_batch))
        return job

    job = deliver(rows[:900], max_files_per_batch=1)
    assert row_multiset(job.read()) == row_multiset(expected(rows[:900]))
    delete_last_checkpoint_commit(job)
    assert expected(rows) and row_multiset(deliver(rows[900:]).read()) == row_multiset(
        expected(rows)
    )


@pytest.mark.parametrize(
    "job_type", [job for job, _ in JOBS], ids=lambda job: job.__name__
)
def test_an_empty_batch_leaves_an_empty_result(spark, tmp_path, job_type):
    job = job_type(spark, str(tmp_path))
    job.apply(make_access_log_df(spark, []), 0)
    assert job.read().isEmpty()


def test_a_stream_resumes_after_failing_inside_a_batch(spark, tmp_path):
    lines = [make_log_line(moment=at(second)) for second in range(-20, 20)]
    landing = str(tmp_path / "landing")
    make_access_log_df(spark, lines).write.parquet(landing)
    job = RateAlerts(spark, str(tmp_path / "job"))
    with stopping_at(storage, "write_text", call=2):
        job.catch_up(stream_log_lines(spark, landing))
    job.catch_up(stream_log_lines(spark, landing))
    assert row_multiset(job.read()) == row_multiset(
        ("a.example.com", at(-60 * minutes), 40, 0) for minutes in (1, 2, 3, 4)
    )


def test_a_running_stream_takes_lines_as_they_land(spark, tmp_path):
    landing = tmp_path / "landing"
    job = StatusWindows(spark, str(tmp_path / "job"))
    landing.mkdir()
    query = job.start(stream_log_lines(spark, str(landing)), every="1 second")
    try:
        for delivered in (1, 2):
            make_access_log_df(spark, [make_log_line()]).write.parquet(
                str(landing), mode="append"
            )
            query.processAllAvailable()
            assert row_multiset(job.read()) == row_multiset(
                [(at(0), 2, delivered, 100 * delivered)]
            )
    finally:
        query.stop()


def test_late_lines_join_sessions_across_days(spark, tmp_path):
    job = VisitorSessions(spark, str(tmp_path))
    batches = [
        range(-2 * SECONDS_PER_DAY, -1799, 1800),
        [1800, 3601],
        [0],
        [-2 * SECONDS_PER_DAY - 1800],
    ]
    for number, seconds in enumerate(batches):
        job.apply(
            make_access_log_df(
                spark, [make_log_line("a", at(second)) for second in seconds]
            ),
            number,
        )
    assert row_multiset(job.read()) == row_multiset(
        [
            ("a", at(-2 * SECONDS_PER_DAY - 1800), at(1800), 99),
            ("a", at(3601), at(3601), 1),
        ]
    )


def test_files_of_any_age_are_ingested_once(spark, tmp_path):
    files = {name: content for _, name, _, content in odd_tables.log_files()}
    landing, names = tmp_path / "landing", list(files)
    job = FileIngest(spark, str(tmp_path / "job"))

    write_log_files(landing, {name: files[name] for name in names[::2]})
    job.catch_up(
        stream_delivered_files(
            spark, str(landing), max_files_per_batch=6, large_bytes=100
        )
    )
    delete_last_checkpoint_commit(job)
    earlier = set(landing.iterdir())
    write_log_files(landing, {name: files[name] for name in names[1::2]})
    for file in set(landing.iterdir()) - earlier:
        os.utime(file, (1e9, 1e9))
    job.catch_up(stream_delivered_files(spark, str(landing), large_bytes=100))

    lines = {
        name: by_hand.read_file_lines(name, content) for name, content in files.items()
    }
    stored = [
        (name, by_hand.line_class(line), line)
        for name, found in lines.items()
        for line in found or ()
    ]
    counts = [
        (*key, count) for key, count in Counter(row[:2] for row in stored).items()
    ]
    assert row_multiset(job.read()) == row_multiset(
        counts
        + [(name, "unreadable", 0) for name, found in lines.items() if found is None]
    )
    records = [
        (*row[:2], *by_hand.record(row[2])) for row in stored if by_hand.record(row[2])
    ]
    assert row_multiset(job.table("records")) == row_multiset(records)
    assert row_multiset(job.table("rejected")) == row_multiset(
        row for row in stored if not by_hand.record(row[2])
    )


def drain_stream(stream, folder: Path):
    """The rows of all that a stream holds now, and the progress of each batch."""
    found = []
    writer = stream.writeStream.foreachBatch(
        lambda rows, _: found.extend(collect_rows(rows))
    )
    query = writer.trigger(availableNow=True).start(checkpointLocation=str(folder))
    query.awaitTermination()
    return found, query.recentProgress


@pytest.mark.parametrize("loading_limit", [1 << 30, 10], ids=["loaded", "streamed"])
@pytest.mark.parametrize("mounted", [True, False], ids=["mounted", "remote"])
def test_a_watched_folder_is_not_listed_for_each_kind_of_file(
    spark, tmp_path, monkeypatch, mounted, loading_limit
):
    if not mounted:
        monkeypatch.setattr(log_files, "is_mounted", lambda *_: False)
    files = {name: content for _, name, _, content in odd_tables.log_files()}
    with settings(spark, {"spark.sql.sources.binaryFile.maxLength": loading_limit}):
        stream = stream_delivered_files(
            spark, write_log_files(tmp_path / "landing", files), large_bytes=100
        )
        found, (progress,) = drain_stream(stream, tmp_path / "checkpoint")

    lines = {
        name: by_hand.read_file_lines(name, content) for name, content in files.items()
    }
    expected = [(name, False, None) for name in files if lines[name] is None]
    assert row_multiset(found) == row_multiset(
        expected + [(name, True, line) for name in files for line in lines[name] or ()]
    )
    assert len(progress.sources) == (1 if mounted else 2)


def test_a_large_plain_file_in_a_watched_folder_is_read_by_several_tasks(
    spark, tmp_path
):
    lines = 2 * unpacking.PART_BYTES // 1000
    landing = write_log_files(
        tmp_path / "landing", {"large.log": (b"x" * 999 + b"\r\n") * lines}
    )
    stream = stream_delivered_files(spark, landing).selectExpr(
        "length(value)", "spark_partition_id()"
    )
    lengths, tasks = zip(*drain_stream(stream, tmp_path / "checkpoint")[0])
    assert Counter(lengths) == {999: lines}
    assert len(set(tasks)) == min(3, spark.sparkContext.defaultParallelism)
