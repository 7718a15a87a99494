"""Tests for the jobs that maintain tables: reruns, batch replays, failure recovery and output files."""

from __future__ import annotations

import hmac
import math
from collections import Counter
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from logtally import storage
from logtally.jobs import archive, exports, late_lines, request_table
from logtally.jobs.incremental import ReportStore, merge_weekly_batches
from logtally.jobs.visitor_table import VisitorTable
from logtally.operators.parsing import parse_records, parse_requests
from logtally.plans import jobs
from logtally.sources.tables import SCHEMAS
from tests import by_hand
from tests.odd_tables import SECONDS_PER_DAY, LOG_LINE_PREFIX
from tests.support import (
    at,
    row_multiset,
    get_file_mtimes,
    make_df,
    make_access_log_df,
    make_log_line,
    settings,
    stopping_at,
    read_table_rows,
)

FIRST_BATCH = [
    make_log_line("a"),
    make_log_line("a"),
    make_log_line("b"),
    make_log_line("b", at(SECONDS_PER_DAY)),
    make_log_line("c", at(SECONDS_PER_DAY)),
]
SECOND_BATCH = [make_log_line("b", url="/late")] * 2 + [
    make_log_line("a", at(2 * SECONDS_PER_DAY)),
    'x - - [?:0 0] "GET /" 200 1',
]


def test_load_partitions_by_day_and_overwrites_on_rerun(spark, tmp_path):
    bad_time_line = 'a - - [01/Jan/2024:25:00:00 +0000] "GET /" 200 1'
    request_table.load_requests(
        make_access_log_df(spark, [make_log_line(moment=at(9 * SECONDS_PER_DAY))]),
        str(tmp_path),
    )
    for _ in range(2):
        request_table.load_requests(
            make_access_log_df(
                spark, [make_log_line(size="-"), "junk ", bad_time_line]
            ),
            str(tmp_path),
        )
    assert [
        partition_dir.name for partition_dir in (tmp_path / "table=requests").iterdir()
    ] == ["day=2024-01-01"]
    expected_request = (
        0,
        "a.example.com",
        "GET",
        "/",
        at(0),
        date(2024, 1, 1),
        200,
        None,
    )
    assert row_multiset(
        request_table.read_requests(spark, str(tmp_path))
    ) == row_multiset([expected_request])
    expected_quarantine = [(1, "corrupt", "junk "), (2, "bad_time", bad_time_line)]
    assert row_multiset(
        request_table.read_quarantine(spark, str(tmp_path))
    ) == row_multiset(expected_quarantine)


def test_load_fails_on_row_count_mismatch(spark, tmp_path, monkeypatch):
    original_sort_out = request_table.sort_out
    monkeypatch.setattr(
        request_table,
        "sort_out",
        lambda lines_df: original_sort_out(lines_df).filter("line_id > 0"),
    )
    with pytest.raises(RuntimeError, match="2 lines came in, but 1"):
        request_table.load_requests(
            make_access_log_df(spark, [make_log_line(), "junk"]), str(tmp_path)
        )


def test_batch_replay_is_a_noop_and_unaffected_days_are_not_rewritten(spark, tmp_path):
    store = ReportStore(spark, str(tmp_path), n=1)
    store.add(make_access_log_df(spark, FIRST_BATCH), 1)
    second_day_files = store.reports({"2024-01-02"}).inputFiles()
    store.add(make_access_log_df(spark, SECOND_BATCH), 2)
    assert store.reports({"2024-01-02"}).inputFiles() == second_day_files
    mtimes_before = get_file_mtimes(tmp_path)
    for batch_id, lines in [(2, SECOND_BATCH), (1, FIRST_BATCH)]:
        store.add(make_access_log_df(spark, lines), batch_id)
    assert get_file_mtimes(tmp_path) == mtimes_before
    assert row_multiset(store.reports().drop("last_batch")) == row_multiset(
        by_hand.both_reports(FIRST_BATCH + SECOND_BATCH, 1)
    )


@pytest.mark.parametrize(
    "commit", [1, 2], ids=["before the counts are committed", "before the reports are"]
)
def test_merge_recovers_from_mid_batch_failure(spark, tmp_path, commit):
    ReportStore(spark, str(tmp_path), n=1).add(
        make_access_log_df(spark, FIRST_BATCH), 1
    )
    with stopping_at(storage, "write_text", commit):
        ReportStore(spark, str(tmp_path), n=1).add(
            make_access_log_df(spark, SECOND_BATCH), 2
        )
    store = ReportStore(spark, str(tmp_path), n=1)
    assert row_multiset(store.reports().drop("last_batch")) == row_multiset(
        by_hand.both_reports(FIRST_BATCH, 1)
    )
    store.add(make_access_log_df(spark, SECOND_BATCH), 2)
    assert row_multiset(store.reports().drop("last_batch")) == row_multiset(
        by_hand.both_reports(FIRST_BATCH + SECOND_BATCH, 1)
    )


@pytest.mark.parametrize("watched", [0, 3])
def test_untracked_item_enters_report_as_soon_as_it_reaches_top_n(
    spark, tmp_path, watched
):
    initial_batch = [
        make_log_line(visitor, url=f"/{visitor}")
        for visitor in "aaaaaaaaabbbbbbccccdde"
    ]
    small_batch = [
        make_log_line("e", url="/e"),
        make_log_line("e", url="/new"),
        make_log_line("c", at(SECONDS_PER_DAY)),
    ]
    batches = [
        initial_batch,
        small_batch[:1],
        small_batch,
        small_batch,
        [make_log_line("c", url="/c")] * 6,
    ]
    store = ReportStore(spark, str(tmp_path), n=2, watched=watched)
    for batch_id, lines in enumerate(batches):
        store.add(make_access_log_df(spark, lines), batch_id)
        cumulative_lines = [line for batch in batches[: batch_id + 1] for line in batch]
        assert row_multiset(store.reports().drop("last_batch")) == row_multiset(
            by_hand.both_reports(cumulative_lines, 2)
        )


def test_large_batch_recomputes_its_day_and_small_batch_raises_the_bound(
    spark, tmp_path
):
    unique_visitor_lines = [make_log_line(f"visitor-{i}") for i in range(3000)]
    batches = [
        [make_log_line("leader")] * 50 + unique_visitor_lines[:1000],
        unique_visitor_lines[1000:],
        [make_log_line("late")],
        [make_log_line("late")] * 60,
    ]
    store = ReportStore(spark, str(tmp_path), n=1, watched=0)
    bounds = []
    for batch_id, lines in enumerate(batches):
        store.add(make_access_log_df(spark, lines), batch_id)
        cumulative_lines = [line for batch in batches[: batch_id + 1] for line in batch]
        assert row_multiset(store.reports().drop("last_batch")) == row_multiset(
            by_hand.both_reports(cumulative_lines, 1)
        )
        bounds.append(store.leaders.read().filter("report = 'visitors'").first().bound)
    assert bounds == [1, 1, 2, 50]


def test_weekly_batches_start_on_monday_utc(spark, tmp_path):
    rows = [
        (0, "web", at(-0.000001), make_log_line("a")),
        (1, "web", at(0), make_log_line("b")),
    ]
    reports_df = merge_weekly_batches(
        make_df(spark, rows, SCHEMAS["access_log"]), ReportStore(spark, str(tmp_path))
    )
    expected = [
        ("a", date(2023, 12, 25)),
        ("b", date(2024, 1, 1)),
        ("/", date(2024, 1, 1)),
    ]
    assert row_multiset(reports_df.select("item", "last_batch")) == row_multiset(
        expected
    )


def test_merge_completes_partial_week_and_rejects_modified_week(spark, tmp_path):
    rows = [
        (day, "web", at(day * SECONDS_PER_DAY), make_log_line("a" if day < 2 else "b"))
        for day in range(9)
    ]

    def merge(input_rows):
        return merge_weekly_batches(
            make_df(spark, input_rows, SCHEMAS["access_log"]),
            ReportStore(spark, str(tmp_path)),
        )

    merge(rows[:2])
    assert row_multiset(merge(rows).drop("last_batch")) == row_multiset(
        by_hand.both_reports(row[-1] for row in rows)
    )
    mtimes_before = get_file_mtimes(tmp_path)
    merge(rows)
    for modified_rows in (
        rows[:2],
        rows[1:],
        [*rows, (9, "web", at(1), make_log_line("c"))],
    ):
        with pytest.raises(ValueError, match="week of 2024-01-01"):
            merge(modified_rows)
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_upsert_writes_only_incoming_visitors(spark, tmp_path):
    table = VisitorTable(spark, str(tmp_path))
    table.upsert(
        parse_records(
            make_access_log_df(spark, [make_log_line(f"v{i}") for i in range(500)])
        ),
        "old",
    )
    table.upsert(parse_records(make_access_log_df(spark, [make_log_line("v1")])), "new")
    assert (
        sum(pq.read_metadata(file).num_rows for file in tmp_path.rglob("*.parquet"))
        == 501
    )


def test_backfill_overwrites_only_partitions_with_late_data(spark, tmp_path):
    arrivals = [
        (0, "/a", SECONDS_PER_DAY),
        (0, "/b", 0),
        (0, "/b", SECONDS_PER_DAY + 1),
        (SECONDS_PER_DAY, "/a", SECONDS_PER_DAY),
    ]
    rows = [
        (0, "web", at(arrival_time), make_log_line(moment=at(event_time), url=url))
        for event_time, url, arrival_time in arrivals
    ]
    counts_df = late_lines.count_url_arrivals(
        parse_requests(make_df(spark, rows, SCHEMAS["access_log"]))
    )
    report_dir = tmp_path / "report"
    first_day = date(2024, 1, 1)
    second_day = date(2024, 1, 2)
    late_lines.publish_report(counts_df, str(report_dir), n=1)
    mtimes_before = get_file_mtimes(report_dir / f"day={second_day}")
    changes_df = late_lines.backfill_report(
        counts_df, str(report_dir), str(tmp_path / "changes"), n=1
    )
    assert row_multiset(changes_df) == row_multiset(
        [
            (first_day, "/a", "left", 1, 1, None, None),
            (first_day, "/b", "changed", 1, 1, 2, 1),
        ]
    )
    assert row_multiset(late_lines.read_report(spark, str(report_dir))) == row_multiset(
        [(first_day, "/b", 2, 1), (second_day, "/a", 1, 1)]
    )
    assert (
        mtimes_before
        and get_file_mtimes(report_dir / f"day={second_day}") == mtimes_before
    )


@pytest.mark.parametrize("tasks", [1, 4])
def test_archive_preserves_order_and_content_and_rerun_overwrites_affected_days(
    spark, tmp_path, tasks
):
    bom_rows = [
        (line_id, "web", at(line_id * 9000), f"\ufeffjunk {line_id}")
        for line_id in range(20)
    ]
    request_line = make_log_line(moment=at(1))
    rows = [
        *bom_rows,
        bom_rows[3],
        (30, "web", at(5 * SECONDS_PER_DAY), request_line),
        (31, None, at(2), ""),
        (31, "web", at(SECONDS_PER_DAY), ""),
    ]
    with settings(
        spark,
        {
            "spark.sql.shuffle.partitions": tasks,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        },
    ):
        archive.write_archive(
            make_df(spark, rows, SCHEMAS["access_log"]), str(tmp_path)
        )
    archive.write_archive(
        make_df(
            spark,
            [(40, "web", at(2 * SECONDS_PER_DAY), " new ")],
            SCHEMAS["access_log"],
        ),
        str(tmp_path),
    )
    bom_lines = [row[-1] for row in bom_rows]
    lines_by_day = {
        1: [bom_lines[0], request_line, "", *bom_lines[1:10]],
        2: bom_lines[10:],
        3: [" new "],
    }
    expected = [
        (date(2024, 1, day), *numbered_line)
        for day, lines in lines_by_day.items()
        for numbered_line in enumerate(lines, 1)
    ]
    assert row_multiset(archive.read_archive(spark, str(tmp_path))) == row_multiset(
        expected
    )
    assert archive.read_archive(spark, str(tmp_path / "nothing")).isEmpty()


def test_upsert_is_idempotent(spark, tmp_path):
    table = VisitorTable(spark, str(tmp_path))
    table.upsert(parse_records(make_access_log_df(spark, FIRST_BATCH)), "old")
    for _ in range(2):
        table.upsert(
            parse_records(
                make_access_log_df(
                    spark,
                    [make_log_line("a", at(-SECONDS_PER_DAY)), make_log_line("d")],
                )
            ),
            "new",
        )
    days = [date(2023, 12, 31), date(2024, 1, 1), date(2024, 1, 2)]
    assert row_multiset(table.read()) == row_multiset(
        [
            ("a", days[0], days[1], 3, "updated"),
            ("b", days[1], days[2], 2, "unchanged"),
            ("c", days[2], days[2], 1, "unchanged"),
            ("d", days[1], days[1], 1, "inserted"),
        ]
    )


# The secrets below are dummy test values.
@pytest.mark.parametrize("secret", ["made-up secret", "long é" * 20])
def test_export_contains_hmac_pseudonyms_and_url_paths(spark, odd_dir, secret):
    expected = []
    for row in read_table_rows(odd_dir, "access_log"):
        if record := by_hand.record(row["value"]):
            pseudonym = hmac.new(
                secret.encode(), record.visitor.encode(), "sha256"
            ).hexdigest()
            path = record.url.split("?")[0].split("#")[0]
            expected.append(
                (
                    row["line_id"],
                    pseudonym,
                    record.date,
                    record.method,
                    path,
                    record.response_code,
                )
            )
    with settings(spark, {jobs.EXPORT_SECRET_CONF_KEY: secret}):
        assert row_multiset(jobs.masked_log_export(spark, odd_dir)) == row_multiset(
            expected
        )


def test_export_does_not_leak_identifiers_query_strings_or_secret(spark, tmp_path):
    # The visitor, user, token and secret are dummy test values.
    line = f'hidden-host{LOG_LINE_PREFIX[1:].replace("- -", "- hidden-user")} "GET /a?token=hidden HTTP/1.0" 200 1'
    with settings(spark, {"spark.sql.parquet.compression.codec": "none"}):
        exports.export_pseudonymized(
            parse_records(make_access_log_df(spark, [line])),
            str(tmp_path),
            "hidden-secret",
        )
    exported_bytes = b"".join(file.read_bytes() for file in tmp_path.iterdir())
    assert b"01/Jan/2024" in exported_bytes and b"hidden" not in exported_bytes


def test_export_rejects_empty_secret(spark, tmp_path):
    with pytest.raises(ValueError, match="secret"):
        exports.export_pseudonymized(
            parse_records(make_access_log_df(spark, [make_log_line()])),
            str(tmp_path),
            "",
        )


def test_export_requires_configured_secret(spark, odd_dir):
    with pytest.raises(ValueError, match="secret"):
        jobs.masked_log_export(spark, odd_dir)
    assert spark.conf.get(jobs.EXPORT_SECRET_CONF_KEY, None) is None


def test_sample_selects_ten_percent_of_visitors_independently_of_other_rows(
    spark, tmp_path
):
    visitors_df = spark.range(20_000).selectExpr(
        "format_string('10.0.%d.%d', id div 256, id % 256) AS visitor"
    )
    sampled_rows = set(
        row_multiset(exports.export_sample(visitors_df, str(tmp_path / "all")))
    )
    assert abs(len(sampled_rows) - 2000) <= 1.2 * math.sqrt(20_000)
    subset_df = visitors_df.filter(col("visitor").endswith("7"))
    subset_sample_df = exports.export_sample(
        subset_df.union(subset_df).repartition(3), str(tmp_path / "some")
    )
    assert row_multiset(subset_sample_df) == Counter(
        {row: 2 for row in sampled_rows if row[0].endswith("7")}
    )


def test_sampled_visitors_keep_all_their_records(spark, sample_root):
    data_dir = str(sample_root / "sf0.001")
    records = by_hand.records(
        row["value"] for row in read_table_rows(data_dir, "access_log")
    )
    record_counts = Counter(record.visitor for record in records)
    date_counts = Counter(
        visitor for visitor, _ in {(record.visitor, record.date) for record in records}
    )
    sample = row_multiset(jobs.visitor_sample(spark, data_dir))
    assert abs(len(sample) - len(record_counts) / 10) <= 1 + 1.2 * math.sqrt(
        len(record_counts)
    )
    assert sample == row_multiset(
        (visitor, record_counts[visitor], date_counts[visitor])
        for visitor, _, _ in sample
    )
