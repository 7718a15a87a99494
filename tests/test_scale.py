"""Tests that tasks stay balanced under data skew and small batches stay cheap against large tables."""

from __future__ import annotations

from fractions import Fraction

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, pmod, spark_partition_id, xxhash64

from logtally.models.segments import section_profiles
from logtally.operators import similarity
from logtally.operators.graphs import shortest_paths
from logtally.operators.numbering import with_row_numbers
from logtally.operators.page_rank import page_rank
from logtally.operators.ranking import RankingSpec, add_dense_rank, top_n
from logtally.operators.timelines import join_latest_event, add_adjacent_events
from logtally.reports import daily, lookalikes, visitors
from logtally.sources.tables import SCHEMAS
from logtally.storage import materialize
from logtally.streaming.counts import DailyReports, RateAlerts, StatusWindows
from logtally.streaming.redelivery import RedeliveryFilter
from logtally.streaming.sessions import VisitorSessions
from tests.support import at, row_multiset, make_df, make_log_line, settings, task_loads

# Disable automatic broadcast joins and scale the skew thresholds down to the test data.
CLUSTER_LIKE_CONF = {
    "spark.sql.shuffle.partitions": 16,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
}


def max_task_records_received(spark, build_df, adaptive: bool = True) -> int:
    with settings(
        spark, CLUSTER_LIKE_CONF | {"spark.sql.adaptive.enabled": adaptive}
    ), task_loads(spark) as task_metrics:
        build_df().write.format("noop").mode("append").save()
    return max(task["received"] for task in task_metrics)


def test_top_n_distributes_ties_across_tasks(spark):
    counts_df = spark.range(1_000_000).select(
        "id", lit("today").alias("date"), lit(1).alias("count")
    )
    assert top_n(counts_df, 10).filter("dense_rank = 1").count() == 1_000_000
    assert max_task_records_received(spark, lambda: top_n(counts_df, 10)) < 200_000


@pytest.mark.parametrize("by", ["count", "size", ("size", "id")])
def test_ranking_distributes_large_group_without_aqe(spark, by):
    df = spark.range(200_000).selectExpr(
        "id", "'today' AS date", "1 AS count", "1 AS size"
    )
    ranking = RankingSpec(by=by)
    assert (
        max_task_records_received(spark, lambda: top_n(df, 10, ranking), adaptive=False)
        < 40_000
    )
    if by == "count":
        assert (
            max_task_records_received(spark, lambda: add_dense_rank(df), adaptive=False)
            < 40_000
        )


@pytest.mark.parametrize("report", ["without robots", "drilldown"])
def test_skewed_visitor_is_aggregated_before_join(spark, report):
    records_df = spark.range(200_000).selectExpr(
        "IF(id % 2 = 0, 'proxy', string(id % 5000)) AS visitor",
        "'today' AS date",
        "string(id % 7) AS url",
        "'200' AS response_code",
    )
    labels_df = make_df(
        spark, [("1", True), ("proxy", False)], "visitor string, is_robot boolean"
    )
    report_builders = {
        "without robots": lambda: daily.reports_without_robots(records_df, labels_df),
        "drilldown": lambda: visitors.top_visitor_drilldown(records_df),
    }
    assert max_task_records_received(spark, report_builders[report]) < 20_000


def test_as_of_join_distributes_hot_key(spark):
    df = spark.range(200_000).selectExpr(
        "'proxy' AS visitor", "timestamp_seconds(id div 2) AS ts", "id"
    )
    assert (
        max_task_records_received(
            spark,
            lambda: join_latest_event(df, df, "visitor", ["id"], -10, 0),
            adaptive=False,
        )
        < 40_000
    )


def test_duplicate_events_are_aggregated_before_shuffle(spark):
    df = spark.range(200_000).selectExpr(
        "'proxy' AS visitor", "timestamp_seconds(0) AS ts", "id % 2 AS page"
    )
    actual_df = add_adjacent_events(df, "visitor", ["page"], ["page"])
    assert max_task_records_received(spark, lambda: actual_df, adaptive=False) < 1000
    assert row_multiset(
        actual_df.selectExpr("page", "copies", "next.page AS next")
    ) == row_multiset([(0, 100_000, 1), (1, 100_000, None)])


@pytest.mark.parametrize("size", [0, 200_000])
def test_row_numbering_is_contiguous_and_distributed(spark, size):
    with settings(spark, CLUSTER_LIKE_CONF), task_loads(spark) as task_metrics:
        numbered_df = with_row_numbers(
            spark.range(size).toDF("place"), [desc("place")], "part"
        )
        assert (
            numbered_df.count()
            == numbered_df.filter(f"place + part = {size - 1}").count()
            == size
        )
    assert all(task["received"] < 40_000 for task in task_metrics)


def test_section_profiles_avoid_skew_for_visitor_with_many_sections(spark):
    views_df = spark.range(200_000).selectExpr(
        "'scanner' AS visitor", "concat('/', id, '/') AS page"
    )
    assert max_task_records_received(spark, lambda: section_profiles(views_df)) < 40_000


def test_splitting_hub_node_preserves_page_rank_scores(spark):
    nodes_df = spark.range(3000).toDF("node")
    hub_edges_df = spark.range(1, 3000).selectExpr(
        "0L AS source", "id AS target", "id % 3 + 1 AS weight"
    )
    edges_df = hub_edges_df.union(
        hub_edges_df.filter("target % 2 = 0").select("target", "source", "weight")
    )
    unsplit_scores, split_scores = (
        dict(page_rank(nodes_df, edges_df, 0.3, links_per_task=size).collect())
        for size in (10**6, 2000)
    )
    assert split_scores == pytest.approx(unsplit_scores) and sum(
        split_scores.values()
    ) == pytest.approx(1)


def test_shortest_paths_traverses_each_edge_once(spark):
    chain_edges_df = spark.range(5).selectExpr(
        "string(id) AS source", "string(id + 1) AS target"
    )
    leaf_edges_df = spark.range(10, 20_010).selectExpr(
        "'0' AS source", "string(id) AS target"
    )
    edges_df = materialize(chain_edges_df.union(leaf_edges_df))
    with task_loads(spark) as task_metrics:
        assert (
            shortest_paths(
                spark.range(6).selectExpr("string(id) AS node"), edges_df, "0"
            )
            .agg(F.max("depth"))
            .first()[0]
            == 5
        )
    assert sum(task["sent"] for task in task_metrics) < 2 * 20_000


def test_candidate_pairs_grow_near_linearly_with_visitors_for_fixed_page_count(
    spark, monkeypatch
):
    monkeypatch.setattr(similarity, "COMMON_SIGNATURE", 8)

    def count_candidate_pairs(num_owners: int) -> int:
        visits_df = spark.range(num_owners * 12).select(
            (col("id") % num_owners).alias("owner"), pmod(xxhash64("id"), lit(300))
        )
        members_df = materialize(visits_df.toDF("owner", "element").distinct())
        parts_df = similarity.split_sets_into_parts(
            members_df, similarity.group_equal_sets(members_df), Fraction(1, 2)
        )
        shorter_df, longer_df = similarity.build_selective_signatures(
            parts_df, Fraction(1, 2)
        )
        return (
            shorter_df.alias("one")
            .join(longer_df.alias("two"), ["signature", "parts"])
            .filter("one.owner != two.owner")
            .count()
        )

    assert count_candidate_pairs(20_000) < 6 * count_candidate_pairs(5_000)


def test_pair_generation_for_identical_sets_is_distributed(spark):
    records_df = spark.range(15_000).selectExpr(
        "string(id div 10) AS visitor", "concat(id % 10, '.html') AS url"
    )
    partition_counts = (
        lookalikes.similar_visitors(records_df)
        .groupBy(spark_partition_id())
        .count()
        .collect()
    )
    assert (
        sum(row["count"] for row in partition_counts)
        == 1500 * 1499 // 2
        > 1.9 * max(row["count"] for row in partition_counts)
    )


@pytest.mark.parametrize(
    "job_type",
    [DailyReports, StatusWindows, RateAlerts, VisitorSessions, RedeliveryFilter],
)
def test_small_batches_have_bounded_io_with_large_daily_state(
    spark, tmp_path, job_type
):
    def make_batch_df(rows):
        return make_df(
            spark,
            [(line_id, "web", at(0), line) for line_id, line in rows],
            SCHEMAS["access_log"],
        )

    top_visits = [
        (f"leader{rank}", f"/{rank}") for rank in range(12) for _ in range(30 + rank)
    ]
    initial_visits = [*top_visits, *((f"v{i}", f"/p{i}") for i in range(5000))]
    job = job_type(spark, str(tmp_path))
    job.apply(
        make_batch_df(
            (n, make_log_line(visitor, at(max(n - len(top_visits), 0) * 10), url))
            for n, (visitor, url) in enumerate(initial_visits)
        ),
        0,
    )
    with task_loads(spark) as task_metrics:
        for batch_id in range(1, 4):
            job.apply(
                make_batch_df(
                    (
                        9000 + 10 * batch_id + n,
                        make_log_line(f"v{n}", at(70_000 + batch_id * 600 + n)),
                    )
                    for n in range(10)
                ),
                batch_id,
            )
    assert sum(task["wrote"] for task in task_metrics) <= 3 * 40
    # DailyReports rereads its 24 top-ranked rows a few times, but skips the day's 10,000 other counts.
    assert sum(task["read"] for task in task_metrics) <= 3 * (
        200 if job_type is DailyReports else 40
    )
    assert row_multiset(job.read())
