"""Visitor reports: networks, streaks, new and active visitors, retention and request rates.

Per-visitor windows run over daily or weekly aggregates, never over individual requests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    date_sub,
    datediff,
    explode,
    inline,
    lag,
    lead,
    least,
    lit,
    min_by,
    row_number,
    sequence,
    struct,
    timestamp_seconds,
    trunc,
    unix_seconds,
    when,
)

from logtally.functions import addresses
from logtally.operators.joins import join_null_safe
from logtally.operators.parsing import with_day
from logtally.operators.ranking import PER_DAY, RankingSpec, top_n
from logtally.operators.timelines import add_rolling_sums
from logtally.reports.daily import DEFAULT_N, daily_counts
from logtally.storage import materialize


def count_visitor_days(records: DataFrame) -> DataFrame:
    """Return the record ``count`` per non-null visitor and valid calendar ``day``."""
    counts = daily_counts(records.filter(col("visitor").isNotNull()), "visitor")
    return with_day(counts).select("visitor", "day", "count")


def top_networks(records: DataFrame, n: int = DEFAULT_N) -> DataFrame:
    """Return each date's top domains and IP address blocks by request count, with their distinct ``visitors``."""
    counts = (
        daily_counts(records, "visitor")
        .withColumn("visitor", addresses.lower_ascii(col("visitor")))
        .groupBy("date", addresses.network_of(col("visitor")).alias("network"))
        .agg(F.sum("count").alias("count"), count_distinct("visitor").alias("visitors"))
    )
    return top_n(counts, n)


def top_visitor_drilldown(
    records: DataFrame, n: int = DEFAULT_N, urls: int = 3
) -> DataFrame:
    """Return the top ``urls`` URLs requested by each of a date's top ``n`` visitors.

    Records are scanned once and pre-aggregated to limit join skew, since the top visitors are the hot keys.
    """
    url_counts = materialize(
        records.groupBy("date", "visitor", "url").agg(count("*").alias("url_count"))
    )
    totals = url_counts.groupBy("date", "visitor").agg(
        F.sum("url_count").alias("visitor_count")
    )
    ranked = top_n(
        totals, n, RankingSpec(("date",), "visitor_count")
    ).withColumnRenamed("dense_rank", "visitor_rank")
    joined = join_null_safe(url_counts, materialize(ranked), ["date", "visitor"])
    counts = joined.select(*ranked.columns, "url", "url_count")
    return top_n(
        counts, urls, RankingSpec(("date", "visitor"), "url_count")
    ).withColumnRenamed("dense_rank", "url_rank")


def top_visitor_streaks(records: DataFrame, n: int = DEFAULT_N) -> DataFrame:
    """Find streaks of consecutive days on which a visitor ranked in the daily top ``n``."""
    # Gaps and islands: the day minus its row number is constant within a streak.
    streak_key = date_sub(
        "day", row_number().over(Window.partitionBy("visitor").orderBy("day"))
    )
    return (
        top_n(count_visitor_days(records), n, PER_DAY)
        .withColumn("run", streak_key)
        .groupBy("visitor", "run")
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            count("*").cast("int").alias("days"),
            F.sum("count").alias("requests"),
            F.min("dense_rank").alias("best_rank"),
        )
        .drop("run")
    )


def active_visitors(
    records: DataFrame, window_lengths: tuple[int, ...] = (7, 28)
) -> DataFrame:
    """Return daily ``visitors``, ``new_visitors`` and exact rolling distinct counts (``visitors_<length>d``).

    Each active day counts a visitor only until its next active day, so no visitor is counted twice.
    Rows with the same day and gap to the next are aggregated before being exploded into the days they cover.
    """
    max_length = max(window_lengths)
    visitor_window = Window.partitionBy("visitor").orderBy("day")
    days_covered = least(
        datediff(lead("day").over(visitor_window), "day"), lit(max_length)
    )
    interval_counts = (
        count_visitor_days(records)
        .select(
            "day",
            days_covered.alias("stay"),
            lag("day").over(visitor_window).isNull().alias("is_new"),
        )
        .groupBy("day", "stay")
        .agg(count("*").alias("active"), count_if("is_new").alias("new"))
    )

    def sum_last_days(days: int, column: str) -> Column:
        return F.sum(when(col("age") < days, col(column)))

    return (
        interval_counts.withColumn("age", explode(sequence(lit(0), col("stay") - 1)))
        .groupBy(date_add("day", col("age")).alias("day"))
        .agg(
            sum_last_days(1, "active").alias("visitors"),
            sum_last_days(1, "new").alias("new_visitors"),
            *(
                sum_last_days(days, "active").alias(f"visitors_{days}d")
                for days in window_lengths
            ),
        )
        .filter(col("visitors").isNotNull())
    )


def weekly_retention(records: DataFrame) -> DataFrame:
    """Compute weekly cohort retention, grouping visitors by the week in which they were first seen."""
    cohort_size = F.max("visitors").over(Window.partitionBy("cohort_week"))
    week = trunc("day", "week")
    weeks_later = (datediff("week", "cohort_week") / 7).cast("int")
    return (
        count_visitor_days(records)
        .select(
            "visitor",
            week.alias("week"),
            F.min(week).over(Window.partitionBy("visitor")).alias("cohort_week"),
        )
        .distinct()
        .groupBy("cohort_week", weeks_later.alias("weeks_later"))
        .agg(count("*").alias("visitors"))
        .withColumn("cohort_size", cohort_size)
        .withColumn("retention", col("visitors") / col("cohort_size"))
    )


def peak_rates(
    requests: DataFrame, limit: int = 30, window_seconds: int = 60
) -> DataFrame:
    """Find visitors that exceed ``limit`` requests within ``window_seconds``, with their peak rate and its time."""
    per_second = requests.groupBy("visitor", unix_seconds("ts").alias("second")).count()
    rates = add_rolling_sums(
        per_second, ["visitor"], "second", window_seconds, {"rate": "count"}
    )
    exceeds_limit = col("rate") > limit
    return (
        rates.groupBy("visitor")
        .agg(
            F.max("rate").alias("peak_rate"),
            timestamp_seconds(min_by("second", struct(-col("rate"), "second"))).alias(
                "peak_at"
            ),
            F.sum(when(exceeds_limit, col("count"))).alias("requests_over"),
            F.sum("count").alias("requests"),
        )
        .filter(col("peak_rate") > limit)
    )


def probing_visitors(records: DataFrame, min_paths: int = 10) -> DataFrame:
    """Find visitors that got a 404 for at least ``min_paths`` distinct ``paths`` never served to anyone.

    This pattern is typical of vulnerability scanners. ``share`` is the fraction of a visitor's records
    that were such ``probes``; it is low for a proxy that only forwards requests for broken links.
    """
    path = addresses.path_of(col("url"))
    code = col("response_code")
    request = struct(
        lit(False).alias("served"), "visitor", when(code == "404", path).alias("path")
    )
    served = struct(
        lit(True).alias("served"),
        lit(None).cast("string").alias("visitor"),
        when(code.isin("200", "206", "304"), path).alias("path"),
    )
    counts = materialize(
        records.select(inline(array(request, served)))
        .groupBy("served", "visitor", "path")
        .count()
    )
    per_visitor = counts.filter(~col("served"))
    totals = per_visitor.groupBy("visitor").agg(F.sum("count").alias("records"))
    return (
        per_visitor.dropna(subset="path")
        .join(counts.filter("served"), "path", "left_anti")
        .groupBy("visitor")
        .agg(count("*").alias("paths"), F.sum("count").alias("probes"))
        .filter(col("paths") >= min_paths)
        .join(totals, "visitor")
        .withColumn("share", col("probes") / col("records"))
    )
