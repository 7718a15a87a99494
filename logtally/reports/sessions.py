"""Session reports. A session ends when its visitor is inactive for more than ``max_gap`` seconds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    get,
    greatest,
    inline,
    least,
    lit,
    min_by,
    sequence,
    struct,
    timestamp_seconds,
    try_divide,
    unix_micros,
    unix_seconds,
    when,
)

from logtally.functions import times
from logtally.operators.timelines import build_item_spans, sessionize_spans, spans

SESSION_GAP = 30 * times.MINUTE

# Maps each number of funnel steps completed before a time bucket to the number completed after it.
# Progress stops at the first step without a match.
_FUNNEL_PROGRESS_SQL = f"""
    transform(sequence(0, size(matches)), before -> aggregate(
        slice(matches, before + 1, size(matches)),
        array({1 - 2**63}L),
        (taken, moments) -> array_prepend(taken, array_min(filter(moments, moment -> moment > taken[0]))),
        taken -> before + size(array_compact(taken)) - 1))"""
_STEPS_REACHED_SQL = """
    aggregate(sort_array(collect_list(struct(slot, progress))), 0, (reached, piece) -> piece.progress[reached])"""


def build_partial_sessions(
    requests: DataFrame, max_gap: int = SESSION_GAP
) -> DataFrame:
    """Build partial sessions for ``merge_sessions``, at most one per visitor and ``max_gap``-second bucket."""
    return spans(requests, ["visitor"], max_gap, count("*").alias("requests")).drop(
        "slot"
    )


def merge_sessions(
    partial_sessions: DataFrame, max_gap: int = SESSION_GAP
) -> DataFrame:
    """Merge a visitor's partial or complete sessions that overlap or are at most ``max_gap`` seconds apart."""
    return (
        sessionize_spans(partial_sessions, "visitor", max_gap)
        .groupBy("visitor", col("run_start").alias("started_at"))
        .agg(F.max("ended_at").alias("ended_at"), F.sum("requests").alias("requests"))
    )


def sessions(requests: DataFrame, max_gap: int = SESSION_GAP) -> DataFrame:
    """Return one row per session with its request count, distinct URL count and total bytes."""
    aggregations = count("*").alias("requests"), F.sum("bytes").alias("bytes")
    return (
        build_item_spans(requests, "visitor", "url", max_gap, *aggregations)
        .groupBy("visitor", col("run_start").alias("started_at"))
        .agg(
            F.max("ended_at").alias("ended_at"),
            F.sum("requests").alias("requests"),
            count_distinct("url").alias("urls"),
            coalesce(F.sum("bytes"), lit(0)).alias("bytes"),
        )
    )


def peak_concurrency(requests: DataFrame, max_gap: int = SESSION_GAP) -> DataFrame:
    """Return each UTC day's peak concurrent sessions, measured at session starts, and when it was first reached.

    Each session emits a +1 event when it opens and a -1 event after it ends. Splitting sessions at
    midnight makes the days independent, and each day's running total covers at most one row per second.
    """
    start = unix_seconds("started_at")
    end = unix_seconds("ended_at")
    midnight = col("day_number") * times.DAY
    open_event = struct(
        greatest(start, midnight).alias("second"),
        lit(1).alias("change"),
        (start >= midnight).alias("is_start"),
    )
    close_event = struct(
        least(end + 1, midnight + times.DAY).alias("second"),
        lit(-1).alias("change"),
        lit(False).alias("is_start"),
    )
    days_covered = sequence(
        times.slot(col("started_at"), times.DAY), times.slot(col("ended_at"), times.DAY)
    )
    earliest_peak = min_by("second", struct(-col("open"), "second"))
    return (
        merge_sessions(build_partial_sessions(requests, max_gap), max_gap)
        .withColumn("day_number", explode(days_covered))
        .select("day_number", inline(array(open_event, close_event)))
        .groupBy("day_number", "second")
        .agg(F.sum("change").alias("change"), count_if("is_start").alias("starts"))
        .withColumn(
            "open",
            F.sum("change").over(Window.partitionBy("day_number").orderBy("second")),
        )
        .filter(col("starts") > 0)
        .groupBy("day_number")
        .agg(
            F.sum("starts").alias("sessions_started"),
            F.max("open").alias("peak"),
            timestamp_seconds(earliest_peak).alias("peak_at"),
        )
        .select(
            times.utc_day(col("peak_at")).alias("utc_day"),
            "sessions_started",
            "peak",
            "peak_at",
        )
    )


def funnel(
    requests: DataFrame, steps: Sequence[Column], max_gap: int = SESSION_GAP
) -> DataFrame:
    """Count the ``sessions`` that reach each 1-based ``step``, and those ``eligible`` for it, per UTC start day.

    Each step is a predicate on a request. A session reaches a step at its earliest matching request
    strictly after it reached the previous step.

    Each ``max_gap``-second bucket is evaluated independently, for every number of steps that the session
    could have completed before it. The results are then folded in order per session. This limits skew, as
    even the busiest visitor shuffles one small row per bucket, and the query plan is the same for any
    number of steps.
    """
    if not steps:
        raise ValueError("a funnel needs at least one step")
    matches = array(
        *(collect_set(when(step, unix_micros("ts"))) for step in steps)
    ).alias("matches")
    buckets = spans(requests, ["visitor"], max_gap, matches).withColumn(
        "progress", expr(_FUNNEL_PROGRESS_SQL)
    )
    counts = (
        sessionize_spans(buckets.drop("matches"), "visitor", max_gap)
        .groupBy("visitor", "run_start")
        .agg(expr(_STEPS_REACHED_SQL).alias("reached"))
        .groupBy(times.utc_day(col("run_start")).alias("utc_day"))
        .agg(
            array(
                *(count_if(col("reached") >= i) for i in range(len(steps) + 1))
            ).alias("counts")
        )
    )
    step = col("step")
    return (
        counts.withColumn("step", explode(sequence(lit(1), lit(len(steps)))))
        .select(
            "utc_day",
            step,
            get("counts", step - 1).alias("eligible"),
            get("counts", step).alias("sessions"),
        )
        .withColumn("conversion", try_divide("sessions", "eligible"))
    )
