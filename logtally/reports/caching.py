"""Simulated hit rates for an LRU cache in front of the site."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, explode, lit, when

from logtally.functions import times
from logtally.operators.reuse import compute_reuse_distances
from logtally.storage import materialize, release

CACHE_CAPACITIES = (10, 100, 1000, 10_000)


def hit_curve(
    requests: DataFrame, capacities: Collection[int] = CACHE_CAPACITIES
) -> DataFrame:
    """Compute cacheable requests, bytes and cache hits per UTC day and ``capacity``.

    GET requests with status 200 or 304 are cacheable; null sizes count as 0. The simulation uses one
    LRU cache of ``capacity`` URLs that is shared by all servers and never flushed. A request is a hit
    if and only if its reuse distance is less than ``capacity``, so the distances are computed once
    for all capacities. Requests in the same second are ordered by ``line_id``, URL and size.
    """
    if not capacities or min(capacities) < 1:
        raise ValueError(
            f"capacities must be one or more numbers of at least 1, not {capacities}"
        )
    order_cols = ["ts", "line_id", "url"]
    response_size = coalesce("bytes", lit(0))
    # Duplicate requests are adjacent in sort order, so only the first can be a cache miss.
    accesses = materialize(
        requests.filter((col("method") == "GET") & col("status").isin(200, 304))
        .groupBy(*order_cols)
        .agg(
            count("*").alias("requests"),
            F.sum(response_size).alias("bytes"),
            F.min(response_size).alias("first_bytes"),
        )
    )
    reuse_distances = compute_reuse_distances(
        accesses,
        "url",
        order_cols,
        ["ts", "requests", "bytes", "first_bytes"],
        max(capacities),
    )
    release(accesses)

    is_miss = coalesce(col("distance") >= col("capacity"), lit(True))
    return (
        reuse_distances.withColumn("capacity", explode(lit(sorted(set(capacities)))))
        .groupBy(times.utc_day(col("ts")).alias("utc_day"), "capacity")
        .agg(
            F.sum("requests").alias("requests"),
            F.sum("bytes").alias("bytes"),
            (F.sum("requests") - count_if(is_miss)).alias("hits"),
            (
                F.sum("bytes") - F.sum(when(is_miss, col("first_bytes")).otherwise(0))
            ).alias("hit_bytes"),
        )
        .withColumn("hit_rate", col("hits") / col("requests"))
    )
