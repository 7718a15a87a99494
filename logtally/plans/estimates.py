"""Approximate and machine learning queries, which have no exact expected result."""

from __future__ import annotations

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from logtally.models import anomalies, forecast, next_page, robots, segments
from logtally.plans.inputs import log_page_views, log_records, log_requests
from logtally.reports import estimates, navigation
from logtally.sources.tables import read_table, write_table
from logtally.storage import new_folder_path

# Models train on data available before these cutoffs; the rest is held out for evaluation.
TRAFFIC_CUTOFF = datetime(2024, 1, 15, tzinfo=UTC)
LABEL_CUTOFF = date(2024, 2, 1)


def approx_distinct_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct visitors and URLs per day, week, month and overall from stored daily sketches."""
    sketches = estimates.daily_sketches(log_records(spark, data_dir))
    return estimates.distinct_counts(
        write_table(sketches, new_folder_path(spark, "daily-sketches"))
    )


def approx_daily_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the visitors and URLs that account for more than 1% of a day's records."""
    return estimates.heavy_hitters(log_records(spark, data_dir))


def approx_response_size_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail percentiles of response size per day."""
    return estimates.response_size_percentiles(log_requests(spark, data_dir))


def robot_visitor_scores(
    spark: SparkSession, data_dir: str, cutoff: date = LABEL_CUTOFF
) -> DataFrame:
    """Score each visitor's likelihood of being a robot, training on labels assigned before ``cutoff``."""
    return robots.compute_robot_scores(
        log_requests(spark, data_dir),
        read_table(spark, data_dir, "visitor_labels"),
        cutoff,
    )


def hourly_traffic_forecast(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAFFIC_CUTOFF
) -> DataFrame:
    """Forecast hourly request counts for the week starting at ``cutoff`` from the previous five weeks."""
    return forecast.forecast_week(log_requests(spark, data_dir), cutoff)


def next_page_prediction(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAFFIC_CUTOFF
) -> DataFrame:
    """Predict the three most likely next pages for each page, training on transitions before ``cutoff``."""
    training_views = log_page_views(spark, data_dir).filter(col("ts") < cutoff)
    return next_page.predict_next_pages(navigation.moves(training_views))


def visitor_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster visitors into eight segments by the site sections they view."""
    return segments.visitor_segments(log_page_views(spark, data_dir))


def unusual_visitor_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most anomalous visitor-days."""
    return anomalies.detect_anomalous_visitor_days(log_requests(spark, data_dir))
