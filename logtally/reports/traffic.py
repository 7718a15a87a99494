"""Site-wide traffic reports: volume, errors, log gaps, delivery delays and bandwidth."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    count_if,
    dayofmonth,
    desc,
    floor,
    grouping_id,
    last_day,
    lit,
    row_number,
    try_divide,
    unix_millis,
    when,
)

from logtally.functions import times
from logtally.operators.joins import join_null_safe
from logtally.operators.parsing import is_page_view
from logtally.operators.quantiles import exact_percentiles
from logtally.operators.ranking import RankingSpec
from logtally.operators.timelines import sessionize_spans, spans, add_rolling_sums
from logtally.reports.daily import DEFAULT_N
from logtally.storage import materialize

_BILLING_INTERVAL = 5 * times.MINUTE


def daily_summary(requests: DataFrame, n: int = DEFAULT_N) -> DataFrame:
    """Return daily totals and the share of each day's requests made by its top ``n`` visitors.

    Visitors and URLs are counted in a single pass. Items with equal counts are then aggregated
    into one row, which keeps each day's window partition small enough to rank.
    """
    measures = {
        "page_views": is_page_view().cast("int"),
        "bytes": col("bytes"),
        "client_errors": _has_status_class(4).cast("int"),
        "server_errors": _has_status_class(5).cast("int"),
    }
    sums = [F.sum(name).alias(name) for name in measures]
    histogram = (
        requests.select(
            "day",
            "visitor",
            "url",
            *(value.alias(name) for name, value in measures.items()),
        )
        .unpivot(["day", *measures], ["visitor", "url"], "kind", "item")
        .groupBy("day", "kind", "item")
        .agg(F.count("*").alias("count"), *sums)
        .groupBy("day", "kind", "count")
        .agg(F.count("*").alias("items"), F.sum("count").alias("requests"), *sums)
        .withColumn("dense_rank", RankingSpec(("day", "kind")).dense_rank())
    )
    is_visitor = col("kind") == "visitor"

    def sum_if(column: str, condition: Column = is_visitor) -> Column:
        return coalesce(F.sum(when(condition, col(column))), lit(0))

    return histogram.groupBy("day").agg(
        sum_if("requests").alias("requests"),
        sum_if("page_views").alias("page_views"),
        sum_if("items").alias("visitors"),
        sum_if("items", ~is_visitor).alias("urls"),
        sum_if("bytes").alias("bytes"),
        sum_if("client_errors").alias("client_errors"),
        sum_if("server_errors").alias("server_errors"),
        (
            sum_if("requests", is_visitor & (col("dense_rank") <= n))
            / sum_if("requests")
        ).alias("top_visitor_share"),
    )


def response_code_cube(records: DataFrame) -> DataFrame:
    """Count requests and distinct visitors for every combination of date, method and response code.

    ``totals`` is the grouping ID, which distinguishes subtotals from nulls in the data. Bits 4, 2 and 1
    are set when date, method and response code, respectively, are rolled up. Records are pre-aggregated
    per visitor because the cube expands each row into eight.
    """
    dimensions = ["date", "method", "response_code"]
    return (
        records.groupBy(*dimensions, "visitor")
        .count()
        .cube(*dimensions)
        .agg(
            grouping_id().cast("int").alias("totals"),
            F.sum("count").alias("requests"),
            count_distinct("visitor").alias("visitors"),
        )
        .select("totals", *dimensions, "requests", "visitors")
    )


def error_spikes(
    requests: DataFrame, hours: int = 24, factor: int = 3, min_errors: int = 5
) -> DataFrame:
    """Return hourly server error rates, flagging those above ``factor`` times the rate of the previous ``hours``."""
    hourly = requests.groupBy(times.slot(col("ts"), times.HOUR).alias("hour")).agg(
        F.count("*").alias("requests"), count_if(_has_status_class(5)).alias("errors")
    )
    recent = add_rolling_sums(
        hourly,
        [],
        "hour",
        hours + 1,
        {"recent_requests": "requests", "recent_errors": "errors"},
    )
    errors, count = col("errors"), col("requests")
    prior_errors = col("recent_errors") - errors
    prior_count = col("recent_requests") - count
    # Compare the rates by cross-multiplying as decimals to avoid rounding and overflow.
    dtype = "decimal(19, 0)"
    is_elevated = errors.cast(dtype) * prior_count.cast(dtype) > (
        prior_errors * factor
    ).cast(dtype) * count.cast(dtype)
    return recent.select(
        times.time_bucket_start(col("hour"), times.HOUR).alias("hour_start"),
        "requests",
        "errors",
        (errors / count).alias("error_rate"),
        try_divide(prior_errors, prior_count).alias("baseline_rate"),
        ((errors >= min_errors) & is_elevated).alias("spike"),
    )


def log_gaps(requests: DataFrame, max_gap: int = times.HOUR) -> DataFrame:
    """Find gaps of more than ``max_gap`` seconds between a server's consecutive requests."""
    activity = spans(requests.filter(col("server").isNotNull()), ["server"], max_gap)
    return (
        sessionize_spans(activity, "server", max_gap)
        .select(
            "server",
            col("idle_since").alias("gap_start"),
            col("started_at").alias("gap_end"),
        )
        .withColumn("seconds", times.seconds_between(col("gap_start"), col("gap_end")))
        .filter(col("seconds") > max_gap)
    )


def delivery_delays(requests: DataFrame) -> DataFrame:
    """Summarize each server's log delivery latency to the collector, with exact median and 99th percentile."""
    delay, count = col("delay"), col("count")
    delay_ms = unix_millis("received_at") - unix_millis("ts")
    histogram = materialize(requests.groupBy("server", delay_ms.alias("delay")).count())

    def count_deliveries(condition: Column) -> Column:
        return F.sum(when(condition, count).otherwise(0))

    totals = histogram.groupBy("server").agg(
        F.sum(count).alias("requests"),
        count_deliveries(delay < 0).alias("early"),
        count_deliveries(delay > times.HOUR * 1000).alias("over_hour"),
        count_deliveries(delay > times.DAY * 1000).alias("over_day"),
        F.max(delay).alias("max_ms"),
    )
    percentiles = exact_percentiles(
        histogram, ["server"], "delay", {"median_ms": 50, "p99_ms": 99}
    )
    return join_null_safe(totals, percentiles, ["server"]).select(
        "server",
        "requests",
        "early",
        "over_hour",
        "over_day",
        "median_ms",
        "p99_ms",
        "max_ms",
    )


def billable_bandwidth(requests: DataFrame, percentile: int = 95) -> DataFrame:
    """Return the ``bytes`` sent and the peak and billable rates in bits per second, per server and UTC month.

    The billable rate is the given ``percentile`` of the month's five-minute intervals, as is common
    in hosting (burstable billing). Intervals without requests count as zero.
    """
    month = times.period_start(
        times.utc_day(times.time_bucket_start(col("interval"), _BILLING_INTERVAL)),
        "month",
    )
    n_unbilled = floor(
        dayofmonth(last_day("month"))
        * (times.DAY // _BILLING_INTERVAL)
        * (100 - percentile)
        / 100
    )
    usage_window = Window.partitionBy("server", "month").orderBy(desc("sent"))

    def max_bps(bytes_sent: Column) -> Column:
        return coalesce(F.max(bytes_sent), lit(0)) * 8 / _BILLING_INTERVAL

    return (
        requests.groupBy(
            "server", times.slot(col("ts"), _BILLING_INTERVAL).alias("interval")
        )
        .agg(F.sum(coalesce("bytes", lit(0))).alias("sent"))
        .withColumn("month", month)
        .withColumn("is_billed", row_number().over(usage_window) > n_unbilled)
        .groupBy("server", "month")
        .agg(
            F.sum("sent").alias("bytes"),
            max_bps(col("sent")).alias("peak_bps"),
            max_bps(when(col("is_billed"), col("sent"))).alias("billable_bps"),
        )
    )


def _has_status_class(status_class: int) -> Column:
    return col("status").between(status_class * 100, status_class * 100 + 99)
