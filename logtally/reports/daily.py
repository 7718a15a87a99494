"""Daily reports of the top visitors and top URLs by request count.

All functions take parsed log records. ``date`` is the string as logged, so days are in server local time.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, explode, lit, when

from logtally.functions import times
from logtally.operators.parsing import with_day
from logtally.operators.ranking import PER_DATE, RankingSpec, top_n

# The rank cutoff, and the response codes excluded from URL reports (Not Modified and Bad Request).
DEFAULT_N = 10
DEFAULT_EXCLUDED_CODES = ("304", "400")

# Maps each report name to the record column it ranks.
REPORT_ITEMS = {"visitors": "visitor", "urls": "url"}
PER_REPORT_AND_DATE = RankingSpec(("report", "date"))

ResponseCodes = Iterable[str | int | None]


def is_included_code(excluded_codes: ResponseCodes) -> Column:
    """Return a predicate that ``response_code`` is not in ``excluded_codes``, using exact string comparison.

    An empty list keeps every record. Excluding any code also drops records with a null response code.
    """
    codes = sorted({str(code) for code in excluded_codes if code is not None})
    return ~col("response_code").isin(codes) if codes else lit(True)


def exclude_codes(
    records: DataFrame, excluded_codes: ResponseCodes = DEFAULT_EXCLUDED_CODES
) -> DataFrame:
    """Filter out records with an excluded response code."""
    return records.filter(is_included_code(excluded_codes))


def daily_counts(records: DataFrame, item_col: str) -> DataFrame:
    """Count records per ``item_col`` and date. Hot keys are partially aggregated before the shuffle."""
    return records.groupBy(item_col, "date").count()


def url_counts(
    records: DataFrame, excluded_codes: ResponseCodes = DEFAULT_EXCLUDED_CODES
) -> DataFrame:
    """Count records per URL and date, both in total (``count``) and without excluded codes (``kept_count``)."""
    return records.groupBy("url", "date").agg(
        count("*").alias("count"),
        count_if(is_included_code(excluded_codes)).alias("kept_count"),
    )


def top_visitors(
    records: DataFrame, n: int = DEFAULT_N, ranking: RankingSpec = PER_DATE
) -> DataFrame:
    """Return the visitors with the ``n`` highest counts per date, regardless of response code."""
    return top_n(daily_counts(records, "visitor"), n, ranking)


def top_urls(
    records: DataFrame,
    n: int = DEFAULT_N,
    excluded_codes: ResponseCodes = DEFAULT_EXCLUDED_CODES,
    ranking: RankingSpec = PER_DATE,
) -> DataFrame:
    """Return the URLs with the ``n`` highest counts per date, ignoring records with excluded response codes."""
    return top_n(
        daily_counts(exclude_codes(records, excluded_codes), "url"), n, ranking
    )


def report_items(
    excluded_codes: ResponseCodes = DEFAULT_EXCLUDED_CODES,
) -> dict[str, Column]:
    """Map each report name to its item expression, which is null for records the report excludes."""
    return {
        "visitors": col("visitor"),
        "urls": when(is_included_code(excluded_codes), col("url")),
    }


def count_report_items(
    df: DataFrame,
    item_exprs: Mapping[str, Column],
    keys: Sequence[str] = ("date",),
    weight: str | None = None,
) -> DataFrame:
    """Count items for several reports in one pass, returning ``report``, ``item``, the keys and ``count``.

    ``item_exprs`` maps report names to item expressions (see ``report_items``). Null items are not counted.
    For pre-aggregated input, ``weight`` names the column to sum instead of counting rows.
    """
    passthrough_cols = [*keys, weight] if weight else list(keys)
    # Unlike an unpivot, this form lets Spark reuse the scan when the counts are referenced twice.
    item = coalesce(
        *(when(col("report") == report, col(report)) for report in item_exprs)
    )
    return (
        df.select(
            *passthrough_cols,
            *(expr.alias(report) for report, expr in item_exprs.items()),
        )
        .withColumn("report", explode(lit(list(item_exprs))))
        .withColumn("item", item)
        .filter(col("item").isNotNull())
        .groupBy("report", "item", *keys)
        .agg((F.sum(weight) if weight else count("*")).alias("count"))
    )


def combined_reports(
    records: DataFrame,
    n: int = DEFAULT_N,
    excluded_codes: ResponseCodes = DEFAULT_EXCLUDED_CODES,
) -> DataFrame:
    """Compute the visitor and URL reports in one pass, distinguished by the ``report`` column."""
    return top_n(
        count_report_items(records, report_items(excluded_codes)),
        n,
        PER_REPORT_AND_DATE,
    )


def reports_without_robots(
    records: DataFrame,
    labels: DataFrame,
    n: int = DEFAULT_N,
    excluded_codes: ResponseCodes = DEFAULT_EXCLUDED_CODES,
) -> DataFrame:
    """Compute ``combined_reports`` excluding visitors labelled as robots.

    The labels grow with traffic and may be too large to broadcast. Records are therefore pre-aggregated,
    so a high-volume visitor contributes only one row per date and URL to the join.
    """
    item_exprs = report_items(excluded_codes)
    preaggregated = records.groupBy(
        "date", *(expr.alias(report) for report, expr in item_exprs.items())
    ).count()
    robots = labels.filter("is_robot").select(col("visitor").alias("visitors"))
    counts = count_report_items(
        preaggregated.join(robots, "visitors", "left_anti"),
        {name: col(name) for name in item_exprs},
        weight="count",
    )
    return top_n(counts, n, PER_REPORT_AND_DATE)


def period_reports(
    records: DataFrame,
    n: int = DEFAULT_N,
    excluded_codes: ResponseCodes = DEFAULT_EXCLUDED_CODES,
    periods: tuple[str, ...] = ("week", "month", "all"),
) -> DataFrame:
    """Roll up both reports to longer periods, summing all daily counts rather than only the daily top N."""
    counts = (
        with_day(count_report_items(records, report_items(excluded_codes)))
        .select("report", "item", "count", times.explode_periods(col("day"), periods))
        .groupBy("report", "period", "period_start", "item")
        .agg(F.sum("count").alias("count"))
    )
    return top_n(counts, n, RankingSpec(("report", "period", "period_start")))
