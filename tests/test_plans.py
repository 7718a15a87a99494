"""Tests that physical plans scale to large logs."""

from __future__ import annotations

import gzip
import re
from collections import Counter

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from logtally.plans import daily, estimates, lines, navigation, traffic, urls, visitors
from logtally.sources import log_files
from tests.support import settings, write_log_files

SINGLE_PASS_QUERIES = [
    daily.top_visitors,
    daily.top_urls,
    daily.url_daily_counts,
    lines.access_records,
    lines.line_class_counts,
    lines.rejected_line_shapes,
    lines.overlong_line_recovery,
    urls.top_broken_urls,
    urls.top_urls_by_bytes,
    urls.top_normalized_urls,
    urls.top_url_rank_moves,
    urls.rolling_week_top_urls,
    urls.directory_rollup,
    visitors.top_visitor_networks,
    visitors.visitor_peak_rates,
    traffic.daily_traffic_summary,
    traffic.server_error_spikes,
    traffic.server_log_gaps,
    traffic.billable_bandwidth,
    traffic.peak_concurrent_sessions,
    navigation.entry_exit_pages,
    estimates.approx_daily_heavy_hitters,
    estimates.hourly_traffic_forecast,
]


def get_final_plan(df: DataFrame, capsys) -> str:
    """Execute the query and return the final physical plan chosen by AQE."""
    df.collect()
    with settings(df.sparkSession, {"spark.sql.maxMetadataStringLength": 1000}):
        df.explain()
    return capsys.readouterr().out.partition("== Initial Plan ==")[0]


@pytest.mark.parametrize("query", SINGLE_PASS_QUERIES, ids=lambda query: query.__name__)
def test_query_is_single_pass_without_python_udfs_or_cross_joins(
    spark, odd_dir, capsys, query
):
    plan = get_final_plan(query(spark, odd_dir), capsys)
    assert plan.count("FileScan") == 1
    assert plan.count("split(rtrim") <= 1
    assert not re.search(
        "Python|InArrow|InPandas|Cartesian|NestedLoop|SinglePartition", plan
    )


@pytest.mark.parametrize(
    "query",
    [daily.period_reports, daily.reports_without_robots],
    ids=lambda query: query.__name__,
)
def test_combined_reports_share_one_log_scan(spark, odd_dir, capsys, query):
    assert get_final_plan(query(spark, odd_dir), capsys).count("split(rtrim") == 1


def test_report_prunes_columns_and_aggregates_before_shuffle_without_sorting(
    spark, odd_dir, capsys
):
    plan = get_final_plan(daily.top_urls_all_codes(spark, odd_dir), capsys)
    assert "ReadSchema: struct<value:string>" in plan
    operators = re.findall(
        r"Exchange hashpartitioning|partial_count", plan.partition("FileScan")[0]
    )
    assert operators[-2:] == ["Exchange hashpartitioning", "partial_count"]
    assert not re.search("Window|Sort ", plan)


@pytest.mark.parametrize(
    "read", [log_files.read_log_lines, log_files.read_delivered_files]
)
def test_only_straggler_gzip_files_are_repartitioned(spark, tmp_path, read):
    def count_tasks_per_file(files):
        df = read(spark, write_log_files(tmp_path, files), large_bytes=1).select(
            "value", spark_partition_id()
        )
        return Counter(value[0] for value, _ in df.distinct().collect())

    cores = spark.sparkContext.defaultParallelism
    uniform_files = {
        f"{i}.gz": gzip.compress(f"{chr(0x100 + i)}\n".encode() * 100)
        for i in range(2 * cores)
    }
    assert set(count_tasks_per_file(uniform_files).values()) == {1}
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        assert (
            count_tasks_per_file({"huge.gz": gzip.compress(b"h\n" * 1_000_000)})["h"]
            > 1
        )


def test_response_code_filter_is_pushed_down_to_records_scan(spark, odd_dir, capsys):
    plan = get_final_plan(daily.top_urls_from_records(spark, odd_dir), capsys)
    assert "PushedFilters: [Not(In(response_code, [304,400]))]" in plan
    assert "ReadSchema: struct<date:string,url:string,response_code:string>" in plan
