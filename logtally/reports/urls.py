"""URL reports: broken links, bytes sent, reach, trends and directory rollups."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_distinct,
    count_if,
    date_add,
    datediff,
    explode,
    expr,
    lag,
    length,
    lit,
    replace,
    sequence,
    sqrt,
    try_divide,
    unix_date,
    when,
)

from logtally.functions import addresses
from logtally.operators.parsing import with_day
from logtally.operators.ranking import PER_DAY, RankingSpec, add_dense_rank, top_n
from logtally.operators.timelines import add_rolling_sums
from logtally.reports.daily import (
    DEFAULT_EXCLUDED_CODES,
    DEFAULT_N,
    ResponseCodes,
    daily_counts,
    exclude_codes,
    count_report_items,
)
from logtally.storage import materialize


def top_broken_urls(records: DataFrame, n: int = DEFAULT_N) -> DataFrame:
    """Return each date's top URLs by 404 count, with the number of ``visitors`` affected.

    ``ever_served`` distinguishes a page that went missing from one that never existed. To compute it in
    the same pass, a URL's 200 responses are aggregated into a single row alongside its per-date 404 rows.
    """
    is_served = col("response_code") == "200"
    counts = (
        records.filter(col("response_code").isin("200", "404"))
        .groupBy(
            when(~is_served, col("date")).alias("date"),
            "url",
            is_served.alias("served"),
        )
        .agg(
            count("*").alias("count"),
            count_distinct(when(~is_served, col("visitor"))).alias("visitors"),
        )
        .withColumn("ever_served", F.max("served").over(Window.partitionBy("url")))
    )
    return top_n(counts.filter(~col("served")).drop("served"), n)


def top_urls_by_bytes(requests: DataFrame, n: int = DEFAULT_N) -> DataFrame:
    """Return each day's top URLs by bytes sent, with their ``share`` of the day's bytes."""
    url_totals = requests.groupBy("day", "url").agg(
        F.sum("bytes").alias("bytes"), count("*").alias("requests")
    )
    # Reference both aggregates so that the daily totals and the ranking can share one scan.
    totals = url_totals.groupBy("day").agg(
        F.sum("bytes").alias("day_bytes"), F.sum("requests").alias("day_requests")
    )
    return (
        top_n(url_totals.filter(col("bytes") > 0), n, RankingSpec(("day",), "bytes"))
        .join(totals.filter(col("day_requests") > 0), "day")
        .select(
            "day",
            "url",
            "bytes",
            "requests",
            (col("bytes") / col("day_bytes")).alias("share"),
            "dense_rank",
        )
    )


def top_urls_by_reach(
    records: DataFrame,
    n: int = DEFAULT_N,
    excluded_codes: ResponseCodes = DEFAULT_EXCLUDED_CODES,
) -> DataFrame:
    """Return each date's top URLs by distinct ``visitors``, a metric that no single proxy or robot can inflate."""
    counts = (
        exclude_codes(records, excluded_codes)
        .dropna(subset=["visitor", "date", "url"])
        .groupBy("date", "url")
        .agg(count_distinct("visitor").alias("visitors"), count("*").alias("count"))
    )
    return top_n(counts, n, RankingSpec(("date",), "visitors"))


def top_normalized_urls(
    records: DataFrame,
    n: int = DEFAULT_N,
    excluded_codes: ResponseCodes = DEFAULT_EXCLUDED_CODES,
) -> DataFrame:
    """Return each date's top normalized URLs, with the number of raw variants in ``spellings``.

    Requests are pre-aggregated by raw URL before normalization.
    """
    counts = (
        daily_counts(exclude_codes(records, excluded_codes), "url")
        .groupBy("date", addresses.normalize_url(col("url")).alias("address"))
        .agg(F.sum("count").alias("count"), count("*").alias("spellings"))
    )
    return top_n(counts, n)


def top_url_rank_moves(
    records: DataFrame,
    n: int = DEFAULT_N,
    excluded_codes: ResponseCodes = DEFAULT_EXCLUDED_CODES,
) -> DataFrame:
    """Return each day's top URLs with their previous day's count and rank, even if that was outside the top ``n``."""
    ranked = add_dense_rank(_count_urls_by_day(records, excluded_codes), PER_DAY)
    url_window = Window.partitionBy("url").orderBy("day")
    seen_previous_day = datediff("day", lag("day").over(url_window)) == 1
    return (
        ranked.withColumns(
            {
                "previous_count": when(
                    seen_previous_day, lag("count").over(url_window)
                ).otherwise(0),
                "previous_rank": when(
                    seen_previous_day, lag("dense_rank").over(url_window)
                ),
            }
        )
        .filter(col("dense_rank") <= n)
        .withColumn("places_gained", col("previous_rank") - col("dense_rank"))
    )


def rolling_top_urls(
    records: DataFrame,
    days: int = 7,
    n: int = DEFAULT_N,
    excluded_codes: ResponseCodes = DEFAULT_EXCLUDED_CODES,
) -> DataFrame:
    """Return the top URLs over a rolling window of ``days`` days ending on each day with traffic."""
    counts = _count_urls_by_day(records.filter(col("url").isNotNull()), excluded_codes)
    rolling_counts = (
        counts.withColumn("age", explode(lit(list(range(days)))))
        .groupBy(date_add("day", col("age")).alias("day"), "url")
        .agg(F.sum("count").alias("count"))
    )
    # Sum the counts instead of selecting distinct days so that both branches can share one scan.
    days_with_traffic = (
        counts.groupBy("day")
        .agg(F.sum("count").alias("total"))
        .filter(col("total") > 0)
    )
    return top_n(rolling_counts, n, PER_DAY).join(days_with_traffic, "day", "left_semi")


def trending_urls(
    records: DataFrame,
    days: int = 7,
    min_z_score: float = 4.0,
    n: int = DEFAULT_N,
    excluded_codes: ResponseCodes = DEFAULT_EXCLUDED_CODES,
) -> DataFrame:
    """Return each day's URLs with far more requests than their traffic share of the previous ``days`` days predicts.

    ``expected`` is that share applied to the day's traffic. ``surprise`` is the Poisson z-score of the
    count, smoothed for rare URLs. Days with no traffic in the lookback window produce no rows.
    """
    counts = materialize(
        _count_urls_by_day(records, excluded_codes).withColumn(
            "number", unix_date("day")
        )
    )
    totals = counts.groupBy("number").agg(F.sum("count").alias("total"))
    totals = add_rolling_sums(totals, [], "number", days + 1, {"recent_total": "total"})
    baseline_share = try_divide(
        col("recent") - col("count"), col("recent_total") - col("total")
    )
    trending = (
        add_rolling_sums(counts, ["url"], "number", days + 1, {"recent": "count"})
        .filter(col("count") >= min_z_score)
        .join(totals, "number")
        .select(
            "day", "url", "count", (baseline_share * col("total")).alias("expected")
        )
        .withColumn(
            "surprise", (col("count") - col("expected")) / sqrt(col("expected") + 1)
        )
        .filter(col("surprise") >= min_z_score)
    )
    return top_n(trending, n, RankingSpec(("day",), "surprise"))


def directory_rollup(records: DataFrame) -> DataFrame:
    """Count requests, distinct paths and distinct visitors under every directory, at every ``depth``.

    Records are pre-aggregated by leaf directory, so only those counts are exploded to the ancestor directories.
    """
    path = addresses.path_of(col("url"))
    with_leaf = records.filter(col("url").startswith("/")).withColumn(
        "leaf", addresses.directory_of(path)
    )
    counts = count_report_items(
        with_leaf, {"paths": path, "visitors": col("visitor")}, keys=["leaf"]
    )
    leaf_depth = length("leaf") - length(replace("leaf", lit("/"))) - 1
    directory = concat(expr("substring_index(leaf, '/', depth + 1)"), lit("/"))
    is_path = col("report") == "paths"
    return (
        counts.withColumn("depth", explode(sequence(lit(0), leaf_depth)))
        .groupBy(directory.alias("directory"), "depth")
        .agg(
            F.sum(when(is_path, col("count"))).alias("requests"),
            count_if(is_path).alias("paths"),
            count_distinct(when(~is_path, col("item"))).alias("visitors"),
        )
    )


def _count_urls_by_day(records: DataFrame, excluded_codes: ResponseCodes) -> DataFrame:
    return with_day(daily_counts(exclude_codes(records, excluded_codes), "url")).select(
        "day", "url", "count"
    )
