"""Skew-resistant operators on each key's time-ordered events.

A window over all events of a key would send a hot key, such as a busy proxy, to one task. These
operators bucket events by time first, so the rows per task are bounded by the time range rather than
by traffic volume. The event timestamp is in ``ts``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    floor,
    lag,
    last,
    lead,
    lit,
    sequence,
    struct,
    unix_seconds,
    when,
)

from logtally.functions import times
from logtally.storage import materialize

_NEIGHBOUR_BUCKET_SECONDS = 10 * times.MINUTE
_WINDOWS_PER_BLOCK = 60


def spans(
    events: DataFrame, keys: Sequence[str], max_gap: int, *aggregations: Column
) -> DataFrame:
    """Aggregate events by keys and ``max_gap``-second bucket (``slot``) into spans from ``started_at`` to ``ended_at``.

    No gap within a bucket can exceed ``max_gap``, so the spans can replace the events wherever
    only longer gaps matter.
    """
    time_bucket = times.slot(col("ts"), max_gap).alias("slot")
    return events.groupBy(*keys, time_bucket).agg(
        F.min("ts").alias("started_at"), F.max("ts").alias("ended_at"), *aggregations
    )


def sessionize_spans(spans_df: DataFrame, key: str, max_gap: int) -> DataFrame:
    """Group each key's spans, which may overlap, into sessions with no gap longer than ``max_gap`` seconds.

    Adds ``idle_since``, the latest end of any earlier span, and ``run_start``, which identifies the session.
    """
    key_window = Window.partitionBy(key).orderBy("started_at", "ended_at")
    idle_since = F.max("ended_at").over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_same_session = (
        times.seconds_between(col("idle_since"), col("started_at")) <= max_gap
    )
    new_session_start = when(is_same_session, None).otherwise(col("started_at"))
    session_start = F.max(new_session_start).over(
        key_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return spans_df.withColumn("idle_since", idle_since).withColumn(
        "run_start", session_start
    )


def build_item_spans(
    events: DataFrame, key: str, item_col: str, max_gap: int, *aggregations: Column
) -> DataFrame:
    """Return the spans per key and ``item_col``, with the ``run_start`` of the key's session. Keys must not be null.

    The spans are read twice, so they are materialized. Repeated events are aggregated before the join.
    """
    item_spans = materialize(spans(events, [key, item_col], max_gap, *aggregations))
    key_spans = item_spans.groupBy(key, "slot").agg(
        F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at")
    )
    sessions = sessionize_spans(key_spans, key, max_gap).select(
        key, "slot", "run_start"
    )
    return item_spans.join(sessions, [key, "slot"]).drop("slot")


def add_adjacent_events(
    events: DataFrame, key: str, tie_breakers: Sequence[str], carry: Sequence[str]
) -> DataFrame:
    """Deduplicate events, adding a count (``copies``) and the ``carry`` columns of the ``previous`` and ``next`` event.

    An event is identified by its key, ``ts`` and tie breakers. Duplicates are counted before the shuffle, and
    lag/lead run within short time buckets per key. Only the first and last event of each bucket then go
    through a window over the whole key.
    """
    order_by = ["ts", *tie_breakers]
    payload = struct(*carry)
    bucket_window, key_window = (
        Window.partitionBy(*cols).orderBy(*order_by)
        for cols in (("_slot", key), (key,))
    )
    bucketed_df = (
        events.groupBy(key, *order_by)
        .agg(count("*").alias("copies"))
        .withColumn("_slot", times.slot(col("ts"), _NEIGHBOUR_BUCKET_SECONDS))
        .withColumns(
            {
                "previous": lag(payload).over(bucket_window),
                "next": lead(payload).over(bucket_window),
            }
        )
        .drop("_slot")
    )
    has_both_neighbours = col("previous").isNotNull() & col("next").isNotNull()
    cross_bucket_neighbours = {
        "previous": lag(payload).over(key_window),
        "next": lead(payload).over(key_window),
    }
    boundary_df = bucketed_df.filter(~has_both_neighbours).withColumns(
        {
            name: coalesce(name, fallback)
            for name, fallback in cross_bucket_neighbours.items()
        }
    )
    return bucketed_df.filter(has_both_neighbours).unionByName(boundary_df)


def join_latest_event(
    df: DataFrame,
    events: DataFrame,
    key: str,
    carry: Sequence[str],
    start_offset: int,
    end_offset: int,
) -> DataFrame:
    """Add ``latest``: the ``ts`` and ``carry`` columns of the key's last event in a time range, or null.

    The range is ``start_offset`` to ``end_offset`` whole seconds after the row, or before it if negative. Ties go
    to the greatest ``carry``. This as-of join never generates pairs: events are deduplicated to one per second,
    unioned with the rows and forward-filled in time buckets, each including the last events of the previous one.
    """
    if start_offset > end_offset:
        raise ValueError(
            f"the range must not end before it starts, as {start_offset} to {end_offset} does"
        )
    range_seconds = end_offset - start_offset
    epoch_seconds = unix_seconds("ts")
    bucket_seconds = max(_NEIGHBOUR_BUCKET_SECONDS, 4 * range_seconds)
    deduplicated_events = events.groupBy(key, epoch_seconds.alias("_second")).agg(
        F.max(struct("ts", *carry)).alias("latest")
    )
    bucket = floor(col("_second") / bucket_seconds)
    last_bucket = floor((col("_second") + range_seconds) / bucket_seconds)
    probe_df = df.withColumn("_second", epoch_seconds + end_offset).withColumns(
        {"_slot": bucket, "_asks": lit(True)}
    )
    bucket_window = Window.partitionBy(key, "_slot").orderBy("_second")
    return (
        probe_df.unionByName(
            deduplicated_events.withColumn(
                "_slot", explode(sequence(bucket, last_bucket))
            ),
            allowMissingColumns=True,
        )
        .withColumn("latest", last("latest", ignorenulls=True).over(bucket_window))
        .filter("_asks")
        .withColumn(
            "latest",
            when(
                unix_seconds("latest.ts") >= epoch_seconds + start_offset, col("latest")
            ),
        )
        .drop("_second", "_slot", "_asks")
    )


def add_rolling_sums(
    totals: DataFrame,
    keys: Sequence[str],
    position_col: str,
    window_size: int,
    sums: Mapping[str, str],
) -> DataFrame:
    """Add sums over the ``window_size`` positions ending at each row, given as ``{output column: input column}``.

    ``totals`` has one row per keys and integer position. Positions are split into blocks, and rows near the
    end of a block are replicated to the next, so a task sorts a bounded number of rows per group.
    """
    block_size = window_size * _WINDOWS_PER_BLOCK
    own_block = floor(col(position_col) / block_size)
    last_block = floor((col(position_col) + window_size - 1) / block_size)
    trailing_window = (
        Window.partitionBy(*keys, "_block")
        .orderBy(position_col)
        .rangeBetween(1 - window_size, 0)
    )
    return (
        totals.withColumn("_block", explode(sequence(own_block, last_block)))
        .withColumns(
            {name: F.sum(column).over(trailing_window) for name, column in sums.items()}
        )
        .filter(col("_block") == own_block)
        .drop("_block")
    )
