"""End-to-end tests for the log report job: CLI, settings and output files. The malformed lines are synthetic."""

from __future__ import annotations

import gzip
import json
import re
from collections import Counter
from dataclasses import replace
from pathlib import Path

import pytest

from logtally.__main__ import main
from logtally.jobs.configured_runs import (
    read_configured_reports,
    run_configured_reports,
)
from logtally.jobs.log_report import read_outputs, run_log_report
from logtally.jobs.settings import InvalidSettingsError, ReportSettings
from logtally.sources.tables import SCHEMAS
from tests import by_hand, odd_tables
from tests.support import (
    row_multiset,
    read_csv_text,
    make_df,
    make_access_log_df,
    make_log_line,
    write_log_files,
)

VALID_CONFIG = {
    "number_of_results": 2,
    "write_corrupt": True,
    "filter_response_codes": ["304", "400"],
    "log_location": "logs",
}


def write_config(directory: Path, config: dict) -> str:
    config_path = directory / "report.toml"
    config_path.write_text(
        "".join(
            f"{name} = {json.dumps(value)}\n"
            for name, value in config.items()
            if value is not None
        )
    )
    return str(config_path)


def list_dir_names(directory: Path) -> list[str]:
    return sorted(child.name for child in directory.iterdir())


@pytest.fixture
def small_logs(tmp_path) -> str:
    plain_lines = [
        make_log_line("a", url="/x"),
        make_log_line("a", url="/y", code=304),
        'junk, with "quotes"',
        "x " * 11,
    ]
    gzip_lines = [make_log_line("b", url="/x", protocol=False), ""]
    files = {
        "one.log": "\n".join(plain_lines).encode(),
        "two.log.gz": gzip.compress("\n".join(gzip_lines).encode() + b"\n"),
    }
    return write_log_files(tmp_path / "logs", files)


def test_cli_writes_visitor_url_and_corrupt_line_reports(
    spark, tmp_path, small_logs, capsys
):
    output_dir = tmp_path / "out"
    main(
        [
            write_config(tmp_path, VALID_CONFIG | {"log_location": small_logs}),
            str(output_dir),
            "--stamp",
            "7",
        ]
    )
    assert list_dir_names(output_dir) == [
        "corrupt_lines_7",
        "top_2_urls_7",
        "top_2_visitors_7",
    ]
    visitors_csv = read_csv_text(output_dir / "top_2_visitors_7")
    urls_csv = read_csv_text(output_dir / "top_2_urls_7")
    assert (
        visitors_csv
        == "visitor,date,count,dense_rank\na,01/Jan/2024,2,1\nb,01/Jan/2024,1,2\n"
    )
    assert urls_csv == "url,date,count,dense_rank\n/x,01/Jan/2024,2,1\n"
    header, *entries = read_csv_text(output_dir / "corrupt_lines_7").splitlines()
    assert (header, sorted(entries)) == (
        "value",
        ['"3 - junk, with ""quotes"""', "1 -"],
    )
    assert str(output_dir / "top_2_urls_7") in capsys.readouterr().out


def test_outputs_default_to_timestamp_suffix_and_corrupt_output_is_optional(
    spark, tmp_path, small_logs
):
    run_log_report(
        spark, ReportSettings(1, False, [], small_logs), str(tmp_path / "out")
    )
    assert re.fullmatch(
        r"top_1_urls_(\d{13}) top_1_visitors_\1",
        " ".join(list_dir_names(tmp_path / "out")),
    )


def test_rerun_with_same_stamp_overwrites_outputs(spark, tmp_path, small_logs):
    settings = ReportSettings(1, False, [], small_logs)
    run_log_report(spark, settings, str(tmp_path / "out"), "same")
    outputs = run_log_report(
        spark,
        replace(settings, filter_response_codes=[200]),
        str(tmp_path / "out"),
        "same",
    )
    assert (
        read_csv_text(outputs.urls) == "url,date,count,dense_rank\n/y,01/Jan/2024,1,1\n"
    )


@pytest.mark.parametrize("single_file", [True, False])
def test_reports_match_reference_for_edge_case_lines(spark, tmp_path, single_file):
    lines = [
        make_log_line(),
        *(row[-1] for row in odd_tables.access_log()),
        *["repeated junk"] * 25_000,
    ]
    log_dir = write_log_files(
        tmp_path / "logs", {"all.log.gz": gzip.compress("\n".join(lines).encode())}
    )
    settings = ReportSettings(3, True, ["304", "400"], log_dir, single_file=single_file)
    corrupt_counts = Counter(
        by_hand.format_corrupt_entry(line)
        for line in lines
        if by_hand.line_class(line) == "corrupt"
    )
    expected = by_hand.both_reports(lines, 3) + [
        ("corrupt", entry, None, n, None) for entry, n in corrupt_counts.items()
    ]
    assert row_multiset(
        read_outputs(spark, run_log_report(spark, settings, str(tmp_path / "out")))
    ) == row_multiset(expected)


def test_unreadable_files_are_listed_and_skipped(spark, tmp_path):
    files = {name: content for _, name, _, content in odd_tables.log_files()}
    lines_by_file = {
        name: by_hand.read_file_lines(name, content) for name, content in files.items()
    }
    settings = ReportSettings(
        10,
        False,
        [],
        write_log_files(tmp_path / "logs", files),
        skip_unreadable_files=True,
    )
    expected = by_hand.both_reports(
        [line for lines in lines_by_file.values() for line in lines or ()], excluded=()
    )
    expected += [
        ("unreadable", name, None, None, None)
        for name, lines in lines_by_file.items()
        if lines is None
    ]
    assert row_multiset(
        read_outputs(spark, run_log_report(spark, settings, str(tmp_path / "out")))
    ) == row_multiset(expected)


@pytest.mark.parametrize(
    "change",
    [
        *({name: None} for name in VALID_CONFIG),
        {"number_of_results": 0},
        {"number_of_results": "10"},
        {"number_of_results": True},
        {"write_corrupt": "yes"},
        {"filter_response_codes": "304"},
        {"log_location": ""},
        {"number_of_result": 3},
    ],
    ids=str,
)
def test_invalid_settings_are_rejected_before_writing_output(
    spark, tmp_path, change, capsys
):
    with pytest.raises(SystemExit, match="2"):
        main([write_config(tmp_path, VALID_CONFIG | change), str(tmp_path / "out")])
    assert next(iter(change)) in capsys.readouterr().err
    assert not (tmp_path / "out").exists()


@pytest.mark.parametrize(
    "arguments",
    [[], ["report.toml"], ["", "out"], ["no-such-file.toml", "out"]],
    ids=str,
)
def test_missing_arguments_are_rejected(spark, arguments):
    with pytest.raises(SystemExit, match="2"):
        main(arguments)


def test_empty_output_path_is_rejected(spark):
    with pytest.raises(InvalidSettingsError, match="output folder"):
        run_log_report(spark, ReportSettings(**VALID_CONFIG), "")


def test_example_settings_are_valid(spark):
    example_path = Path(__file__).parent.parent / "examples" / "report.toml"
    assert ReportSettings.from_file(spark, str(example_path)) == ReportSettings(
        10, True, ["304", "400"], "logs/"
    )


def test_only_valid_configs_get_an_output_directory(spark, tmp_path):
    config_rows = [
        (1, 0, True, [], "web"),
        (2, 1, True, [], "web"),
        (3, 2, False, ["200"], "w"),
    ]
    lines_df = make_access_log_df(spark, [make_log_line(), "junk", "junk"])
    runs = run_configured_reports(
        make_df(spark, config_rows, SCHEMAS["report_settings"]),
        lines_df,
        str(tmp_path),
        "7",
    )
    assert list(runs.rejected) == [1]
    assert list_dir_names(tmp_path) == ["settings_2", "settings_3"]
    assert list_dir_names(tmp_path / "settings_3") == [
        "top_2_urls_7",
        "top_2_visitors_7",
    ]
    assert read_csv_text(runs.outputs[2].corrupt) == "value\n1 - junk\n1 - junk\n"
    assert (
        read_csv_text(runs.outputs[2].urls)
        == "url,date,count,dense_rank\n/,01/Jan/2024,1,1\n"
    )
    assert read_csv_text(runs.outputs[3].urls) == "url,date,count,dense_rank\n"


def test_handles_many_configs_across_multiple_passes(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("logtally.jobs.configured_runs._RUNS_PER_PASS", 2)
    valid_configs = [
        (-1, 1, True, [], "web"),
        (-2, 1, True, ["200"], "elsewhere"),
        (1001, 1, False, ["200"], "w"),
    ]
    configs_df = make_df(
        spark,
        [(config_id, 0, True, [], "web") for config_id in range(1001)] + valid_configs,
        SCHEMAS["report_settings"],
    )
    runs = run_configured_reports(
        configs_df,
        make_access_log_df(spark, [make_log_line("a"), "junk"]),
        str(tmp_path),
    )
    expected = [
        (config_id, "rejected", None, None, None, None) for config_id in range(1001)
    ]
    expected += [
        (-1, "corrupt", None, None, 1, None),
        (-2, "corrupt", None, None, 0, None),
    ]
    expected += [
        (*row, "01/Jan/2024", 1, 1)
        for row in ((-1, "visitors", "a"), (-1, "urls", "/"), (1001, "visitors", "a"))
    ]
    assert row_multiset(read_configured_reports(spark, runs)) == row_multiset(expected)
