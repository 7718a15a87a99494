"""Incrementally update the daily counts and both reports as batches of log lines arrive.

Each batch appends its partial counts and updates the ranks without scanning the stored counts. For each
report and date, the store tracks the top items (``leaders``) with exact counts, plus an upper bound on
the count of any untracked item. A batch increments the tracked counts and raises the bound by its largest
count for an untracked item. While the bound is below the lowest reported count, no untracked item can
have entered the report. Otherwise that day is recomputed from the stored counts, which tightens the bound.

If a batch is about as large as the stored data for its days, those days are recomputed directly. This
takes fewer steps, produces the same reports, and keeps the cost proportional to the batch size.
"""

from __future__ import annotations

import posixpath
from collections.abc import Collection, Mapping
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    desc,
    expr,
    greatest,
    lit,
    timestamp_micros,
    unix_date,
    unix_micros,
    when,
)

from logtally.functions import times
from logtally.operators.parsing import parse_records
from logtally.operators.ranking import join_rank_histogram
from logtally.reports.daily import (
    DEFAULT_EXCLUDED_CODES,
    DEFAULT_N,
    PER_REPORT_AND_DATE,
    ResponseCodes,
    report_items,
    count_report_items,
)
from logtally.sources.tables import estimate_size_bytes
from logtally.sources.versioned import (
    VersionedTable,
    distinct_partitions,
    partition_name,
)

_COUNTS_SCHEMA = (
    "report string, item string, date string, count bigint, last_batch bigint"
)
_TOP_ITEMS_SCHEMA = f"{_COUNTS_SCHEMA}, dense_rank int, bound bigint"
_GROUP_KEYS = list(PER_REPORT_AND_DATE.within)
_MICROS_PER_SECOND = 1_000_000
# Recompute from the stored counts when their size in bytes is at most this multiple of the batch's.
_RECOUNT_FACTOR = 2


class ReportStore:
    """Store of ``counts`` and top items (``leaders``), partitioned by day. Invalid dates share one partition.

    ``leaders`` holds the reported items, plus as many further ranks as fit within ``watched`` items.
    ``last_batch`` is the highest batch id that contributed to a row. The settings must not change
    for the lifetime of the folder.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        n: int = DEFAULT_N,
        excluded_codes: ResponseCodes = DEFAULT_EXCLUDED_CODES,
        watched: int = 200,
    ):
        if n < 1:
            raise ValueError(f"n must be at least 1, not {n}")
        self._day = times.day_of(col("date"))
        self.counts = VersionedTable(
            spark,
            posixpath.join(folder, "counts"),
            _COUNTS_SCHEMA,
            self._day,
            _sum_counts,
        )
        self.leaders = VersionedTable(
            spark, posixpath.join(folder, "leaders"), _TOP_ITEMS_SCHEMA, self._day
        )
        self._n = n
        self._watched = watched
        self._items = report_items(excluded_codes)

    def add(self, lines: DataFrame, batch_id: int) -> None:
        """Merge a batch's counts unless it was already applied, and bring the reports up to date."""
        self.merge(self.count(lines, batch_id), batch_id)

    def count(self, lines: DataFrame, batch_id: int) -> DataFrame:
        """Aggregate lines into partial counts tagged with the batch id."""
        return count_report_items(parse_records(lines), self._items).withColumn(
            "last_batch", lit(batch_id).cast("bigint")
        )

    def merge(
        self,
        counts: DataFrame,
        batch_id: int | None,
        metadata: Mapping[str, list[int]] | None = None,
    ) -> None:
        """Append partial counts via ``VersionedTable.append``, and update the top items of the affected days."""
        self.refresh()
        counts.persist()
        try:
            self.counts.append(batch_id, counts, metadata)
            self.leaders.follow(
                self.counts,
                lambda stored_counts: self._lead(
                    self._contenders(counts, stored_counts)
                ),
            )
        finally:
            counts.unpersist()

    def refresh(self) -> None:
        """Re-rank days whose top items are stale, which happens if a job stops between the two table writes."""
        self.leaders.follow(
            self.counts, lambda counts: self._lead(counts.withColumn("bound", lit(0)))
        )

    def reports(self, days: Collection[str] | None = None) -> DataFrame:
        """Return both reports as currently stored, optionally limited to ``days``."""
        return (
            self.leaders.read(days).filter(col("dense_rank") <= self._n).drop("bound")
        )

    def _contenders(self, new_counts: DataFrame, stored_counts: DataFrame) -> DataFrame:
        """Return exact counts of the top-N candidates on the batch's days, with an upper ``bound`` for other items."""
        if estimate_size_bytes(stored_counts) <= _RECOUNT_FACTOR * estimate_size_bytes(
            new_counts
        ):
            return stored_counts.withColumn("bound", lit(0))
        batch_days = distinct_partitions(new_counts, self._day)
        partition_col = partition_name(self._day)
        existing_days = batch_days & self.leaders.partitions
        if not existing_days:
            return new_counts.withColumn("bound", lit(0))
        merged_df = (
            self.leaders.read(existing_days)
            .unionByName(
                new_counts.filter(partition_col.isin(existing_days)),
                allowMissingColumns=True,
            )
            .groupBy("item", *_GROUP_KEYS)
            .agg(
                *map(
                    expr,
                    [
                        "sum(count) AS count",
                        "max(last_batch) AS last_batch",
                        "max(bound) AS old_bound",
                    ],
                )
            )
        )
        tracked_counts_sql = (
            "sort_array(collect_set(count) FILTER (WHERE old_bound IS NOT NULL), false)"
        )
        bounds_df = merged_df.groupBy(_GROUP_KEYS).agg(
            expr("max(old_bound) + max(if(old_bound IS NULL, count, 0)) AS bound"),
            expr(
                f"coalesce(get({tracked_counts_sql}, {self._n - 1}), 1) AS last_reported"
            ),
        )
        recompute_days = distinct_partitions(
            bounds_df.filter("bound IS NULL OR bound >= last_reported"), self._day
        )
        incremental_df = merged_df.filter(
            col("old_bound").isNotNull() & ~partition_col.isin(recompute_days)
        ).join(bounds_df, _GROUP_KEYS)
        recomputed_df = self.counts.read(
            batch_days - existing_days | recompute_days
        ).withColumn("bound", lit(0))
        return recomputed_df.unionByName(incremental_df.select(recomputed_df.columns))

    def _lead(self, candidates_df: DataFrame) -> DataFrame:
        """Select the items to track using the count histogram, and raise the bound to the highest excluded count."""
        group_window = Window.partitionBy(_GROUP_KEYS)
        is_tracked = (col("dense_rank") <= self._n) | (
            F.sum("tied").over(group_window.orderBy(desc("count"))) <= self._watched
        )
        max_excluded_count = F.max(when(~col("leads"), col("count"))).over(group_window)
        top_items_df = join_rank_histogram(
            candidates_df,
            PER_REPORT_AND_DATE,
            lambda histogram: histogram.withColumn("leads", is_tracked)
            .withColumn("left_out", max_excluded_count)
            .filter("leads"),
        )
        return top_items_df.withColumn("bound", greatest("bound", "left_out"))


def merge_weekly_batches(lines: DataFrame, store: ReportStore) -> DataFrame:
    """Merge each UTC week of ``received_at`` as a batch, oldest first, and return the stored reports.

    The store records each week's line count and high-water mark (its latest ``received_at``).
    Reprocessing a week adds only the lines past that mark, so an incomplete week can be merged
    repeatedly. If the number of previously merged lines has changed, an error is raised before that
    week is modified. In the result, ``last_batch`` is the week's Monday.
    """
    received_micros = unix_micros("received_at")
    week_start = unix_date(
        times.period_start(times.utc_day(col("received_at")), "week")
    )
    for batch_id, line_count, max_received in sorted(
        lines.groupBy(week_start).agg(F.count("*"), F.max(received_micros)).collect()
    ):
        merged_count, high_water_mark = store.counts.notes.get(
            str(batch_id), (0, batch_id * times.DAY * _MICROS_PER_SECOND - 1)
        )
        if (line_count, max_received) != (merged_count, high_water_mark):
            start_ts, end_ts = (
                timestamp_micros(lit(micros))
                for micros in (high_water_mark, max_received)
            )
            new_lines = lines.filter(
                (col("received_at") > start_ts) & (col("received_at") <= end_ts)
            )
            if merged_count and merged_count + new_lines.count() != line_count:
                raise ValueError(
                    f"the merged lines of the week of {date(1970, 1, 1) + timedelta(batch_id)} have changed"
                )
            store.merge(
                store.count(new_lines, batch_id),
                None,
                {str(batch_id): [line_count, max_received]},
            )
    store.refresh()
    last_batch = date_from_unix_date(col("last_batch").cast("int")).alias("last_batch")
    return store.reports().select(
        "report", "item", "date", "count", "dense_rank", last_batch
    )


def _sum_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("report", "item", "date").agg(
        F.sum("count").alias("count"), F.max("last_batch").alias("last_batch")
    )
