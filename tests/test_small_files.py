"""Tests that small files are packed into shared partitions without altering their lines or the caller's session."""

from __future__ import annotations

import gzip

from pyspark.sql import SparkSession

from logtally.sources.log_files import read_delivered_files
from tests.support import row_multiset, settings, write_log_files

OPEN_COST_KEY = "spark.sql.files.openCostInBytes"


def test_small_files_share_partitions_and_preserve_lines(spark, tmp_path):
    valid_files = {f"{i}.gz": gzip.compress(b"same\n\nsame\n") for i in range(120)}
    # The corrupt file is synthetic.
    edge_case_files = {
        "cut.gz": valid_files["0.gz"][:-4],
        "failed.log": None,
        "empty.gz": gzip.compress(b""),
    }
    input_dir = write_log_files(tmp_path, valid_files | edge_case_files)
    original_open_cost = spark.conf.get(OPEN_COST_KEY)
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "16m",
            "spark.sql.files.minPartitionNum": 1,
        },
    ):
        lines_df = read_delivered_files(spark, input_dir)
        assert 2 <= lines_df.rdd.getNumPartitions() <= 4
    expected = [
        (name, True, line) for name in valid_files for line in ("same", "", "same")
    ]
    expected += [("cut.gz", False, None), ("failed.log", False, None)]
    assert row_multiset(
        lines_df.select("file_name", "readable", "value")
    ) == row_multiset(expected)
    assert lines_df.sparkSession is spark is SparkSession.getActiveSession()
    assert spark.conf.get(OPEN_COST_KEY) == original_open_cost
