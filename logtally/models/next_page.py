"""Predict the pages that a visitor will open next, for prefetching."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, row_number

from logtally.storage import materialize

# A transition also counts toward its reverse, since visitors often navigate back.
_REVERSE_TRANSITION_WEIGHT = 0.5


def predict_next_pages(transitions: DataFrame, top_k: int = 3) -> DataFrame:
    """Return up to ``top_k`` ``next_page`` predictions for each source page, ranked by ``position``.

    Uses a first-order Markov model. Ties are broken by the target page's total inbound transitions,
    which matters for the long tail of pages with few transitions.
    """
    counts_df = materialize(
        transitions.groupBy(
            col("from_page").alias("page"), col("to_page").alias("next_page")
        ).count()
    )
    reverse_df = counts_df.select(
        col("next_page").alias("page"),
        col("page").alias("next_page"),
        col("count") * _REVERSE_TRANSITION_WEIGHT,
    ).join(counts_df, "page", "left_semi")
    scores_df = (
        counts_df.union(reverse_df)
        .groupBy("page", "next_page")
        .agg(F.sum("count").alias("evidence"))
    )
    inbound_df = counts_df.groupBy("next_page").agg(F.sum("count").alias("arrivals"))
    rank_window = Window.partitionBy("page").orderBy(
        desc("evidence"), desc("arrivals"), "next_page"
    )
    return (
        scores_df.join(inbound_df, "next_page", "left")
        .select("page", row_number().over(rank_window).alias("position"), "next_page")
        .filter(col("position") <= top_k)
    )
