"""Dense ranks and top-N with ties, without sorting a whole group in one task."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, desc, explode, expr

from logtally.operators.joins import join_null_safe, quoted

# Salting spreads the rows of one group over this many tasks.
_NUM_SALT_BUCKETS = 64


@dataclass(frozen=True)
class RankingSpec:
    """The partition columns (``within``; empty for a global ranking) and sort columns (``by``) of a ranking.

    ``descending`` is one flag for all sort columns, or one per column. Nulls always sort last. A column
    named ``count`` is assumed to hold row counts.
    """

    within: tuple[str, ...] = ("date",)
    by: str | tuple[str, ...] = "count"
    descending: bool | tuple[bool, ...] = True

    def __post_init__(self) -> None:
        if not self.columns or (
            not isinstance(self.descending, bool)
            and len(self.descending) != len(self.columns)
        ):
            raise ValueError(
                "a ranking needs at least one column, and one direction for all or for each"
            )

    @property
    def columns(self) -> tuple[str, ...]:
        return (self.by,) if isinstance(self.by, str) else tuple(self.by)

    @property
    def directions(self) -> list[tuple[str, bool]]:
        """A ``(name, is_descending)`` pair for each sort column."""
        descending_flags = (
            [self.descending] * len(self.columns)
            if isinstance(self.descending, bool)
            else self.descending
        )
        return list(zip(self.columns, descending_flags))

    @property
    def keys(self) -> list[str]:
        """The partition and sort columns, which together determine a row's rank."""
        return list(dict.fromkeys([*self.within, *self.columns]))

    def dense_rank(self, *extra_partition_cols: Column) -> Column:
        """Return the rank as a plain window function, for groups that are known to be small or are subpartitioned."""
        sort_order = [
            (desc if is_descending else asc_nulls_last)(name)
            for name, is_descending in self.directions
        ]
        return F.dense_rank().over(
            Window.partitionBy(*self.within, *extra_partition_cols).orderBy(*sort_order)
        )


PER_DATE = RankingSpec(("date",))
PER_DAY = RankingSpec(("day",))


def add_dense_rank(df: DataFrame, ranking: RankingSpec = PER_DATE) -> DataFrame:
    """Add ``dense_rank`` to every row.

    A dense rank depends only on the distinct values in a group, and counts that sum to *t* have at
    most sqrt(2t) distinct values. Only those are sorted, and their ranks are joined back to the rows.
    """
    return join_rank_histogram(df, ranking, lambda histogram: histogram.drop("tied"))


def join_rank_histogram(
    df: DataFrame, ranking: RankingSpec, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Join rows to their group's histogram: each distinct sort value, its ``dense_rank`` and its row count (``tied``).

    ``transform`` may add columns to the histogram or filter it. Filtering out a value also drops its rows.
    """
    salted_df = _add_salt(df)
    histogram = salted_df.groupBy(ranking.keys).agg(
        expr("collect_set(_salt) AS _salt"), expr("count(*) AS tied")
    )
    rank_lookup = transform(
        histogram.withColumn("dense_rank", ranking.dense_rank())
    ).withColumn("_salt", explode("_salt"))
    return join_null_safe(salted_df, rank_lookup, [*ranking.keys, "_salt"]).drop(
        "_salt"
    )


def top_n(df: DataFrame, n: int, ranking: RankingSpec = PER_DATE) -> DataFrame:
    """Keep the rows whose ``dense_rank`` is at most ``n``, including all ties.

    Each group's top ``n`` distinct values are collected into a sorted array, and a row's rank is its
    position in that array. Groups are salted and the array is replicated to each salt bucket, so tied
    rows never have to be shuffled to a single task, however many there are.

    Counts that sum to *t* have at most sqrt(2t) distinct values, so they are collected without sorting the rows.
    Other values may all be distinct, so each salt bucket is first reduced to its own top ``n``.
    """
    if n < 1:
        raise ValueError(f"n must be at least 1, not {n}")
    candidates = _add_salt(df)
    columns_sql = ", ".join(map(quoted, dict.fromkeys(ranking.columns)))
    if ranking.columns == ("count",):
        sort_key_sql = f"coalesce({'-' if ranking.directions[0][1] else ''}{columns_sql}, {2**63 - 1})"
        sorted_values_sql = f"sort_array(collect_set({sort_key_sql}))"
    else:
        bucket_rank = ranking.dense_rank(col("_salt"))
        candidates = (
            candidates.withColumn("_rank", bucket_rank)
            .filter(f"_rank <= {n}")
            .drop("_rank")
        )
        sort_key_sql = f"struct({columns_sql})"
        sorted_values_sql = f"array_distinct(array_sort(collect_set({sort_key_sql}), {_build_comparator_sql(ranking)}))"
    top_values = candidates.groupBy(*ranking.within).agg(
        expr(f"slice({sorted_values_sql}, 1, {min(n, 2**31 - 1)}) AS _best"),
        expr("explode(collect_set(_salt)) AS _salt"),
    )
    return (
        join_null_safe(candidates, top_values, [*ranking.within, "_salt"])
        .withColumn("dense_rank", expr(f"int(array_position(_best, {sort_key_sql}))"))
        .filter("dense_rank > 0")
        .drop("_salt", "_best")
    )


def _add_salt(df: DataFrame) -> DataFrame:
    """Add ``_salt``, hashing every column so that both sides of a join need the same columns and share their input."""
    return df.selectExpr("*", f"pmod(xxhash64(*), {_NUM_SALT_BUCKETS}) AS _salt")


def _build_comparator_sql(ranking: RankingSpec) -> str:
    """Build a SQL comparator lambda that sorts structs of the sort columns in rank order."""
    when_clauses = []
    for name, is_descending in ranking.directions:
        left = f"one.{quoted(name)}"
        right = f"two.{quoted(name)}"
        when_clauses.append(
            f"WHEN NOT {left} <=> {right} THEN if({right} IS NULL OR {left} {'>' if is_descending else '<'} {right}, -1, 1)"
        )
    return f"(one, two) -> CASE {' '.join(when_clauses)} ELSE 0 END"
