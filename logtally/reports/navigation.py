"""Clickstream reports on site navigation. All functions take page views.

A *visit* is a session of one visitor's page views, ordered by timestamp, line id and page, that ends at a gap of
more than ``max_gap`` seconds. A *move* is a transition between consecutive views of different pages in a visit.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    get,
    lit,
    try_divide,
    when,
)

from logtally.functions import times
from logtally.operators.graphs import shortest_paths
from logtally.operators.itemsets import find_frequent_itemsets
from logtally.operators.page_rank import page_rank
from logtally.operators.quantiles import exact_percentiles
from logtally.operators.timelines import build_item_spans, add_adjacent_events
from logtally.reports.sessions import SESSION_GAP
from logtally.storage import materialize


def visit_steps(views: DataFrame, max_gap: int = SESSION_GAP) -> DataFrame:
    """Return deduplicated page views with their occurrence count (``copies``), previous page and ``is_exit`` flag.

    ``from_page`` is null for the first view of a visit; ``seconds`` is the time since the previous view.
    """
    gap_seconds = times.seconds_between(col("previous.ts"), col("ts"))
    has_next_view = times.seconds_between(col("ts"), col("next.ts")) <= max_gap
    return add_adjacent_events(
        views, "visitor", ["line_id", "page"], carry=["ts", "page"]
    ).select(
        *("visitor", "ts", "line_id", "page", "copies"),
        when(gap_seconds <= max_gap, col("previous.page")).alias("from_page"),
        gap_seconds.alias("seconds"),
        (~coalesce(has_next_view, lit(False))).alias("is_exit"),
    )


def moves(views: DataFrame, max_gap: int = SESSION_GAP) -> DataFrame:
    """Return one row per transition: ``visitor``, ``from_page``, ``to_page``, ``ts`` and elapsed ``seconds``."""
    steps = visit_steps(views, max_gap).filter(col("from_page") != col("page"))
    return steps.select(
        "visitor", "from_page", col("page").alias("to_page"), "ts", "seconds"
    )


def entry_exit_pages(views: DataFrame, max_gap: int = SESSION_GAP) -> DataFrame:
    """Compute views, entries, exits, bounces (single-view visits) and bounce rate per page."""
    is_entry = col("from_page").isNull()
    is_exit = col("is_exit")
    return (
        visit_steps(views, max_gap)
        .groupBy("page")
        .agg(
            F.sum("copies").alias("views"),
            count_if(is_entry).alias("entries"),
            count_if(is_exit).alias("exits"),
            count_if(is_entry & is_exit & (col("copies") == 1)).alias("bounces"),
        )
        .withColumn("bounce_rate", try_divide("bounces", "entries"))
    )


def page_transitions(views: DataFrame, max_gap: int = SESSION_GAP) -> DataFrame:
    """Compute the transition count, distinct visitors and transition probability for each pair of pages."""
    counts = materialize(
        moves(views, max_gap)
        .groupBy("from_page", "to_page")
        .agg(count("*").alias("moves"), count_distinct("visitor").alias("visitors"))
    )
    outgoing_totals = counts.groupBy("from_page").agg(F.sum("moves").alias("onward"))
    probability = (col("moves") / col("onward")).alias("probability")
    return counts.join(outgoing_totals, "from_page").select(
        *counts.columns, probability
    )


def dwell_times(views: DataFrame, max_gap: int = SESSION_GAP) -> DataFrame:
    """Compute mean, median and p90 dwell time in seconds per page. The last view of a visit has no dwell time."""
    histogram = materialize(
        moves(views, max_gap).groupBy(col("from_page").alias("page"), "seconds").count()
    )
    percentiles = exact_percentiles(
        histogram, ["page"], "seconds", {"median_seconds": 50, "p90_seconds": 90}
    )
    mean = F.sum(col("seconds") * col("count")) / F.sum("count")
    totals = histogram.groupBy("page").agg(
        F.sum("count").alias("moves"), mean.alias("mean_seconds")
    )
    return totals.join(percentiles, "page")


def page_importance(
    views: DataFrame, damping: float = 0.85, max_gap: int = SESSION_GAP
) -> DataFrame:
    """Compute each page's PageRank ``score`` and weighted in-degree (``moves_in``) in the transition graph."""
    nodes, edges = _build_site_graph(views, max_gap)
    in_degrees = edges.groupBy(col("target").alias("node")).agg(
        F.sum("weight").alias("moves_in")
    )
    return (
        page_rank(nodes, edges, damping)
        .join(in_degrees, "node", "left")
        .select(
            col("node").alias("page"),
            "score",
            coalesce("moves_in", lit(0)).alias("moves_in"),
        )
    )


def click_depths(
    views: DataFrame, home: str = "/", max_gap: int = SESSION_GAP
) -> DataFrame:
    """Compute each page's shortest path length from ``home`` (``depth``) and predecessor on that path (``via``)."""
    nodes, edges = _build_site_graph(views, max_gap)
    return shortest_paths(nodes, edges, home).withColumnRenamed("node", "page")


def frequent_page_sets(
    views: DataFrame,
    min_support: Fraction = Fraction(1, 200),
    min_visits: int = 3,
    max_gap: int = SESSION_GAP,
) -> DataFrame:
    """Find pairs and triples of pages that frequently co-occur in a visit; ``page_c`` is null for pairs."""
    visit_pages = build_item_spans(views, "visitor", "page", max_gap).select(
        "visitor", "run_start", "page"
    )
    return find_frequent_itemsets(visit_pages, "page", min_support, min_visits).select(
        *(
            get("items", i).alias(name)
            for i, name in enumerate(("page_a", "page_b", "page_c"))
        ),
        col("baskets").alias("visits"),
        "support",
        "lift",
    )


def _build_site_graph(views: DataFrame, max_gap: int) -> tuple[DataFrame, DataFrame]:
    """Build the nodes (all viewed pages) and edges (weighted by transition count) in one pass over the views."""
    step_counts = materialize(
        visit_steps(views, max_gap)
        .groupBy(col("from_page").alias("source"), col("page").alias("target"))
        .agg(count("*").alias("weight"))
    )
    nodes = step_counts.select(col("target").alias("node")).distinct()
    return nodes, step_counts.filter(col("source") != col("target"))
