"""Approximate metrics computed from sketches, whose size does not grow with traffic volume."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    struct,
    xxhash64,
)

from logtally.functions import times
from logtally.operators.parsing import with_day
from logtally.reports.daily import DEFAULT_EXCLUDED_CODES, ResponseCodes, report_items

# 2^14 registers take 16 KB and give a standard error of 0.8%.
_HLL_PRECISION = 14
# A frequent-items sketch with k counters overestimates by less than 3.5 / k of the total.
_COUNTERS_PER_SHARE = 16
# The percentile rank error is at most 1 / accuracy of the response count.
_PERCENTILE_ACCURACY = 2000


def daily_sketches(records: DataFrame) -> DataFrame:
    """Compute the daily record count and mergeable HyperLogLog sketches of visitors and URLs."""
    # Hash the values first because the sketch ignores empty strings.
    sketches = records.groupBy("date").agg(
        count("*").alias("records"),
        hll_sketch_agg(xxhash64("visitor"), _HLL_PRECISION).alias("visitor_sketch"),
        hll_sketch_agg(xxhash64("url"), _HLL_PRECISION).alias("url_sketch"),
    )
    return with_day(sketches).select("day", "records", "visitor_sketch", "url_sketch")


def distinct_counts(
    sketches: DataFrame, periods: tuple[str, ...] = ("day", "week", "month", "all")
) -> DataFrame:
    """Estimate distinct ``visitors`` and ``urls`` per period by merging the output of ``daily_sketches``."""
    return (
        sketches.select("*", times.explode_periods(col("day"), periods))
        .groupBy("period", "period_start")
        .agg(
            F.sum("records").alias("records"),
            hll_sketch_estimate(hll_union_agg("visitor_sketch")).alias("visitors"),
            hll_sketch_estimate(hll_union_agg("url_sketch")).alias("urls"),
        )
    )


def heavy_hitters(
    records: DataFrame,
    share: float = 0.01,
    excluded_codes: ResponseCodes = DEFAULT_EXCLUDED_CODES,
) -> DataFrame:
    """Return the visitors and URLs that exceed ``share`` of a date's ``total``, with estimated counts.

    There are no false negatives, and ``estimate`` overcounts by less than ``share / 4`` of the total.
    Only one fixed-size sketch per task, report and date is shuffled.
    """
    if not 0 < share < 1:
        raise ValueError(f"share must be between 0 and 1, not {share}")
    top_k = math.ceil(2 / share)
    num_counters = math.ceil(_COUNTERS_PER_SHARE / share)
    item_exprs = report_items(excluded_codes)
    summary_exprs = [
        struct(
            call_function("approx_top_k", item, lit(top_k), lit(num_counters)).alias(
                "leaders"
            ),
            count(item).alias("total"),
        ).alias(report)
        for report, item in item_exprs.items()
    ]
    return (
        records.groupBy("date")
        .agg(*summary_exprs)
        .unpivot("date", list(item_exprs), "report", "summary")
        .select("report", "date", "summary.total", inline("summary.leaders"))
        .filter(col("item").isNotNull() & (col("count") > col("total") * share))
        .select("report", "date", "item", col("count").alias("estimate"), "total")
    )


def response_size_percentiles(requests: DataFrame) -> DataFrame:
    """Estimate daily p50, p90 and p99 sizes of successful responses. Values are not interpolated."""
    percentiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    size_percentiles = percentile_approx(
        "bytes", list(percentiles.values()), _PERCENTILE_ACCURACY
    )
    return (
        requests.filter(
            col("response_code").isin("200", "206") & col("bytes").isNotNull()
        )
        .groupBy("day")
        .agg(
            count("*").alias("responses"),
            *(size_percentiles[i].alias(name) for i, name in enumerate(percentiles)),
            F.max("bytes").alias("max_bytes"),
        )
    )
