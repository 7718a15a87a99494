"""Tests for log file ingestion and CSV output. The corrupt files are synthetic."""

from __future__ import annotations

import bz2
import csv
import gzip
import io
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit

from logtally.jobs.file_import import import_log_files
from logtally.plans.lines import log_file_audit
from logtally.sources import csv_reports, log_files, unpacking
from logtally.sources.unpacking import split_files, unpack_files
from tests import by_hand, odd_tables
from tests.support import (
    row_multiset,
    read_csv_text,
    make_df,
    collect_rows,
    settings,
    read_table_rows,
    write_log_files,
)

FILES = {name: content for _, name, _, content in odd_tables.log_files()}
EXPECTED_LINES = {
    name: by_hand.read_file_lines(name, content) for name, content in FILES.items()
}
CSV_EDGE_CASES = [
    "",
    " ",
    " padded ",
    "\t",
    'quo"te',
    '"',
    '""',
    "com,ma",
    "back\\",
    '\\"',
    "\\N",
]
CSV_EDGE_CASES += ["#hash", "é😀", "\0", "x" * 20_000]


@pytest.mark.parametrize("large_bytes", [log_files.LARGE_FILE_BYTES, 1])
def test_reads_all_lines_from_valid_files(spark, tmp_path, large_bytes):
    valid_files = {
        name: FILES[name] for name, lines in EXPECTED_LINES.items() if lines is not None
    }
    result_df = log_files.read_log_lines(
        spark, write_log_files(tmp_path, valid_files), large_bytes
    )
    assert row_multiset(result_df) == row_multiset(
        (line,) for name in valid_files for line in EXPECTED_LINES[name]
    )


def test_reads_subdirectories_recursively(spark, tmp_path):
    write_log_files(tmp_path, {"a.log": b"top"})
    write_log_files(tmp_path / "server=east", {"b.log.gz": gzip.compress(b"below")})
    for reader in (log_files.read_log_lines, log_files.read_delivered_files):
        assert row_multiset(
            reader(spark, str(tmp_path)).select("value")
        ) == row_multiset([("top",), ("below",)])


def test_strict_reader_fails_on_truncated_file(spark, tmp_path):
    log_dir = write_log_files(tmp_path, {"cut.log.gz": FILES["cut.log.gz"]})
    with pytest.raises((PySparkException, Py4JJavaError)):
        log_files.read_log_lines(spark, log_dir).count()


@pytest.mark.parametrize("large_bytes", [log_files.LARGE_FILE_BYTES, 1])
def test_read_delivered_files_returns_lines_or_one_row_per_unreadable_file(
    spark, tmp_path, large_bytes
):
    expected = [
        (name, False, None) for name, lines in EXPECTED_LINES.items() if lines is None
    ]
    expected += [
        (name, True, line)
        for name, lines in EXPECTED_LINES.items()
        for line in lines or ()
    ]
    assert row_multiset(
        log_files.read_delivered_files(
            spark, write_log_files(tmp_path, FILES), large_bytes
        )
    ) == row_multiset(expected)


@pytest.mark.parametrize("loading_limit", [1 << 30, 10], ids=["loaded", "streamed"])
@pytest.mark.parametrize("large_bytes", [log_files.LARGE_FILE_BYTES, 1])
def test_reading_is_consistent_across_file_names_and_sizes(
    spark, tmp_path, large_bytes, loading_limit
):
    names = [
        "a.bz2",
        "a.deflate",
        "a.zst",
        "a.GZ",
        "a._COPYING_",
        "a-10:00+%41 é.log",
        "_a",
        ".a",
        "~a",
        "@a",
    ]
    files = (
        FILES
        | dict.fromkeys(names, b"first line\nsecond line\n")
        | {"lost:1": None, "real.bz2": bz2.compress(b"x")}
    )
    files["b:1.gz"] = gzip.compress(b"zipped\n" * 1000)
    names_df = make_df(
        spark,
        [(name, content is None) for name, content in files.items()],
        "name string, failed boolean",
    )
    for name, encoded_name in names_df.select(
        "name", log_files.encode_file_name(col("name"), col("failed"))
    ).collect():
        (tmp_path / encoded_name).write_bytes(
            b"transfer failed" if files[name] is None else files[name]
        )

    lines_by_file = {
        name: by_hand.read_file_lines(name, content) for name, content in files.items()
    }
    expected = [
        (name, False, None) for name, lines in lines_by_file.items() if lines is None
    ]
    expected += [
        (name, True, line)
        for name, lines in lines_by_file.items()
        for line in lines or ()
    ]
    with settings(spark, {"spark.sql.sources.binaryFile.maxLength": loading_limit}):
        assert row_multiset(
            log_files.read_delivered_files(spark, str(tmp_path), large_bytes)
        ) == row_multiset(expected)


def test_large_gzip_file_with_truncated_trailer_yields_no_lines(spark):
    compressed = gzip.compress(b"line\n" * 3 * unpacking._MAX_BUFFERED_BLOCKS)
    files_df = make_df(
        spark,
        [("whole.gz", compressed), ("cut.gz", compressed[:-4])],
        "file_name string, content binary",
    )
    result_df = unpack_files(files_df, lit(False), block_size=1).select(
        "file_name", "value"
    )
    assert row_multiset(result_df) == row_multiset(
        [("cut.gz", None)] + [("whole.gz", "line")] * 3 * unpacking._MAX_BUFFERED_BLOCKS
    )


@pytest.mark.parametrize("block_size", [1, 7, 1000])
def test_lines_and_line_numbers_are_independent_of_block_size(spark, block_size):
    content = "é😀\r\n\r\n\n\rlast but one\r".encode() * 40 + b"last"
    files_df = make_df(
        spark, [("a.gz", gzip.compress(content))], "file_name string, content binary"
    )
    result_df = unpack_files(files_df, lit(True), block_size).select(
        "line_number", "value"
    )
    assert sorted(collect_rows(result_df)) == list(
        enumerate(by_hand.read_file_lines("a", content), 1)
    )


@pytest.mark.parametrize("part_bytes", [1, 7, 1 << 20])
def test_uncompressed_file_lines_are_independent_of_split_size(
    spark, tmp_path, part_bytes
):
    files = {
        name: content[:400]
        for name, content in FILES.items()
        if name.endswith(".log") and content is not None
    }
    files["marks.log"] = "\ufeffé😀\r\n\r\n\n\r\ufefflast but one\r".encode() * 5
    write_log_files(tmp_path, files)
    rows = [
        (name, (tmp_path / name).as_uri(), len(content))
        for name, content in files.items()
    ]
    result_df = split_files(
        make_df(spark, rows, "file_name string, location string, length long"),
        part_bytes,
    )
    assert row_multiset(result_df) == row_multiset(
        (name, line)
        for name in files
        for line in by_hand.read_file_lines(name, files[name])
    )


def test_import_lists_skipped_files(spark, tmp_path):
    imported_df = import_log_files(
        spark, write_log_files(tmp_path / "logs", FILES), str(tmp_path / "out")
    )
    assert row_multiset(imported_df) == row_multiset(
        (name, line) for name, lines in EXPECTED_LINES.items() for line in lines or ()
    )
    skipped_files = sorted(
        name for name, lines in EXPECTED_LINES.items() if lines is None
    )
    assert read_csv_text(tmp_path / "out" / "skipped_files").splitlines() == [
        "file_name",
        *skipped_files,
    ]


def test_audit_counts_lines_and_detects_duplicate_files(spark, data_dir):
    expected, first_id_by_content = [], {}
    for file in sorted(
        read_table_rows(data_dir, "log_files"), key=lambda file: file["file_id"]
    ):
        file_id, lines = file["file_id"], by_hand.read_file_lines(
            file["file_name"], file["content"]
        )
        if lines is None:
            expected.append((file_id, False, None, None, None, None))
            continue
        corrupt_count = sum(by_hand.line_class(line) == "corrupt" for line in lines)
        expected.append(
            (
                file_id,
                True,
                len(lines),
                len(by_hand.records(lines)),
                corrupt_count,
                first_id_by_content.get(tuple(lines)),
            )
        )
        if lines:
            first_id_by_content.setdefault(tuple(lines), file_id)
    assert row_multiset(log_file_audit(spark, data_dir)) == row_multiset(expected)


def test_report_is_written_as_single_file_sorted_by_date_string_and_count(
    spark, tmp_path
):
    december, january = "31/Dec/2023", "01/Jan/2024"
    rows = [
        ("b", december, 3, 1),
        ("c", december, 2, 2),
        ("d", january, 1, 1),
        ("a", december, 3, 1),
    ]
    report_df = make_df(spark, rows, csv_reports.report_schema("visitor")).repartition(
        3
    )
    (tmp_path / "part-old.csv").write_text("from an earlier run")
    csv_reports.write_report(report_df, "visitor", str(tmp_path))
    assert read_csv_text(tmp_path).splitlines() == [
        "visitor,date,count,dense_rank",
        "d,01/Jan/2024,1,1",
        "a,31/Dec/2023,3,1",
        "b,31/Dec/2023,3,1",
        "c,31/Dec/2023,2,2",
    ]


def test_csv_edge_cases_round_trip_with_spark_and_stdlib_readers(spark, tmp_path):
    rows = sorted((value, value, 1, 1) for value in CSV_EDGE_CASES)
    csv_reports.write_report(
        make_df(spark, rows, csv_reports.report_schema("url")), "url", str(tmp_path)
    )
    assert row_multiset(
        csv_reports.read_report(spark, str(tmp_path), "url")
    ) == row_multiset(rows)
    ordered_df = csv_reports.read_report_in_order(spark, str(tmp_path), "url")
    assert collect_rows(ordered_df) == [
        (*row, position) for position, row in enumerate(rows, 1)
    ]
    assert [
        row["url"] for row in csv.DictReader(io.StringIO(read_csv_text(tmp_path)))
    ] == sorted(CSV_EDGE_CASES)


def test_empty_dataframe_writes_header_only(spark, tmp_path):
    csv_reports.write_csv(make_df(spark, [], csv_reports.CORRUPT_SCHEMA), str(tmp_path))
    assert read_csv_text(tmp_path) == "value\n"


def test_multi_file_report_preserves_sort_order(spark, tmp_path):
    rows = [(f"v{i}", f"{i % 9}", i, 1) for i in range(200)]
    report_df = make_df(spark, rows, csv_reports.report_schema("visitor")).repartition(
        4
    )
    csv_reports.write_report(report_df, "visitor", str(tmp_path), single_file=False)
    written_visitors = [
        row["visitor"]
        for part_file in sorted(Path(tmp_path).glob("*.csv"))
        for row in csv.DictReader(part_file.open())
    ]
    assert written_visitors == [
        row[0] for row in sorted(rows, key=lambda row: (row[1], -row[2]))
    ]
