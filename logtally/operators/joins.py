"""Null-safe joins, and filters that reduce a join input before the join."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit, struct


def quoted(name: str) -> str:
    """Quote a column name for SQL text, which takes one JVM call where building a Column expression takes dozens."""
    return "`" + name.replace("`", "``") + "`"


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join on ``keys`` with null-safe equality, keeping the left side's key columns."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    condition = expr(
        " AND ".join(
            f"{quoted(key)} <=> {quoted(alias)}" for key, alias in right_aliases.items()
        )
    )
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )


def in_any_range(value: Column, ranges: Sequence[Sequence[int]]) -> Column:
    """Test whether a value is in any closed range, using a balanced predicate that pushes down to a Parquet scan."""
    if len(ranges) <= 1:
        return value.between(*ranges[0]) if ranges else lit(False)
    middle = len(ranges) // 2
    return in_any_range(value, ranges[:middle]) | in_any_range(value, ranges[middle:])


def aggregate_for_skew_join(
    df: DataFrame, keys: Sequence[str], *aggregations: Column
) -> DataFrame:
    """Aggregate by ``keys`` so that the result can be joined back to rows with skewed keys.

    Adaptive query execution can split a skewed key only if both sides come directly from a shuffle. Grouping
    by a struct makes Spark reshuffle the small result instead of reusing its existing partitioning.
    """
    return (
        df.groupBy(struct(*keys).alias("_keys"))
        .agg(*aggregations)
        .select("_keys.*", "*")
        .drop("_keys")
    )
