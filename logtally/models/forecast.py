"""Forecast hourly request counts for the coming week from the preceding weeks."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lit,
    median,
    pmod,
    sequence,
    try_divide,
    when,
)

from logtally.functions import times

_HOURS_PER_DAY = 24
_HOURS_PER_WEEK = 168
_SMOOTHING_HOURS = 5


def forecast_week(requests: DataFrame, start: datetime, weeks: int = 5) -> DataFrame:
    """Return the ``forecast`` and ``actual`` counts for the 168 hours from ``start``, which must be on the hour.

    The forecast is an hour-of-day baseline multiplied by an hour-of-week seasonal factor, smoothed over
    neighbouring hours. Both are medians over the ``weeks`` weeks before ``start``, which makes them robust
    to outages and spikes. The requests are aggregated once, and all later steps work on the hourly
    counts.
    """
    if start.tzinfo is None or start.timestamp() % times.HOUR:
        raise ValueError(f"start must be a full hour with a time zone, not {start}")
    start_hour = int(start.timestamp()) // times.HOUR
    history_hours = weeks * _HOURS_PER_WEEK
    hour = col("hour")

    # Add a zero-count row for every hour to fill gaps with no traffic.
    calendar_df = requests.sparkSession.range(
        -history_hours, _HOURS_PER_WEEK, numPartitions=1
    ).toDF("hour")
    hourly_df = (
        requests.select(
            (times.slot(col("ts"), times.HOUR) - start_hour).alias("hour"),
            lit(1).alias("count"),
        )
        .unionByName(calendar_df.withColumn("count", lit(0)))
        .groupBy("hour")
        .agg(F.sum("count").alias("count"))
        .filter(hour.between(-history_hours, _HOURS_PER_WEEK - 1))
    )

    historical_count = when(hour < 0, col("count"))
    baseline = median(historical_count).over(
        Window.partitionBy(pmod(hour, lit(_HOURS_PER_DAY)))
    )
    is_target = hour == col("target")
    return (
        hourly_df.withColumn("usual", baseline)
        .withColumn(
            "nearby",
            explode(sequence(hour - _SMOOTHING_HOURS, hour + _SMOOTHING_HOURS)),
        )
        .withColumn("target", pmod("nearby", lit(_HOURS_PER_WEEK)))
        .groupBy("target")
        .agg(
            F.max(when(is_target, col("count"))).alias("actual"),
            F.max(when(is_target, col("usual"))).alias("usual"),
            median(try_divide(historical_count, "usual")).alias("factor"),
        )
        .select(
            times.time_bucket_start(col("target") + start_hour, times.HOUR).alias(
                "hour_start"
            ),
            "actual",
            (col("usual") * coalesce("factor", lit(1.0))).alias("forecast"),
        )
    )
