"""Tests for size-balanced sharding."""

from __future__ import annotations

import zlib
from collections import Counter

import pytest
from pyspark.sql.functions import col

from logtally.llm import queries
from logtally.llm.sharding import assign_shards, stored_size, write_shards
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    add_conflicting_columns,
    documents,
)


@pytest.fixture
def many_partitions(spark):
    """Disable AQE partition coalescing so that totals must be accumulated across multiple partitions."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def reference_shard_assignments(
    sizes: list[int], num_shards: int
) -> list[tuple[int, int]]:
    assignments, offset, row_counts = [], 0, Counter()
    for size in sizes:
        shard = (2 * offset + size) * num_shards // (2 * sum(sizes))
        assignments.append((shard, row_counts[shard]))
        offset, row_counts[shard] = offset + size, row_counts[shard] + 1
    return assignments


def test_assigns_row_to_shard_containing_its_midpoint(spark):
    docs_df = documents(spark, [(1, "é"), (2, None), (3, "abcd"), (4, ""), (5, "a")])
    sharded_df = assign_shards(
        docs_df, 2, [col("doc_id")], stored_size("text")
    ).orderBy("doc_id")
    assert [(row.shard, row.slot) for row in sharded_df.collect()] == [
        (0, 0),
        (0, 1),
        (1, 0),
        (1, 1),
        (1, 2),
    ]


def test_query_matches_reference_on_sample_data(spark, sample_root, many_partitions):
    data_dir = str(sample_root / "sf0.01")
    texts = [
        row.text.encode()
        for row in queries.read_table(spark, data_dir, "documents")
        .orderBy("doc_id")
        .collect()
    ]
    rows = queries.balanced_shards(spark, data_dir).orderBy("doc_id").collect()
    assert [(row.size, row.text_crc32) for row in rows] == [
        (len(text) + 1, zlib.crc32(text)) for text in texts
    ]
    assert [(row.shard, row.slot) for row in rows] == reference_shard_assignments(
        [len(text) + 1 for text in texts], 8
    )
    shard_sizes = [
        sum(row.size for row in rows if row.shard == shard) for shard in range(8)
    ]
    assert all(
        abs(shard_size - sum(shard_sizes) / 8) <= max(row.size for row in rows)
        for shard_size in shard_sizes
    )


def test_distributes_tied_rows_evenly(spark, many_partitions):
    sharded_df = assign_shards(
        documents(spark, [(1, "same")] * 40), 4, [col("doc_id")], stored_size("text")
    )
    assert sorted((row.shard, row.slot) for row in sharded_df.collect()) == [
        (shard, slot) for shard in range(4) for slot in range(10)
    ]


def test_writes_all_edge_case_rows(spark, tmp_path, many_partitions):
    write_shards(
        add_conflicting_columns(documents(spark, EDGE_CASE_ROWS)),
        str(tmp_path / "shards"),
        3,
    )
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    rows = (
        written_df.orderBy("shard", "slot")
        .select("doc_id", "text", "shard", "slot")
        .collect()
    )
    assert Counter(row[:2] for row in rows) == Counter(EDGE_CASE_ROWS)
    assert [row.doc_id for row in rows] == [-7, 1, 2, 3, 4, 5, 5, 6, 6, 8, None, None]
    assert [row[2:] for row in rows] == reference_shard_assignments(
        [len((row.text or "").encode()) + 1 for row in rows], 3
    )
    assert_conflicting_columns_preserved(written_df)


def test_handles_empty_input(spark):
    assert (
        assign_shards(
            documents(spark, []), 8, [col("doc_id")], stored_size("text")
        ).collect()
        == []
    )
