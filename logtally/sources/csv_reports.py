"""Read and write CSV reports losslessly, escaping quotes by doubling them as in RFC 4180."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import asc, desc, monotonically_increasing_id

CORRUPT_SCHEMA = "value string"

_COMMON_OPTIONS = {"header": True, "escape": '"', "lineSep": "\n"}
_WRITE_OPTIONS = {
    **_COMMON_OPTIONS,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Spark reads "" as null unless nullValue is overridden. A newline is a safe sentinel, as no log field can be one.
_READ_OPTIONS = {**_COMMON_OPTIONS, "nullValue": "\n", "mode": "FAILFAST"}


def report_schema(item_col: str) -> str:
    """Return the DDL schema of a report that ranks ``item_col``."""
    return f"{item_col} string, date string, count bigint, dense_rank int"


def report_sort_order(item_col: str) -> list[Column]:
    """Return the sort keys: date string, count descending, then ``item_col`` as a deterministic tiebreaker."""
    return [asc("date"), desc("count"), asc(item_col)]


def write_csv(
    df: DataFrame,
    folder: str,
    sort_cols: Sequence[Column] = (),
    single_file: bool = True,
) -> None:
    """Overwrite ``folder`` with ``df`` as CSV. The header is written even if there are no rows.

    With ``single_file``, rows are computed in parallel and only then shuffled to one partition for
    writing. Disable it for large outputs; the part files are then globally sorted by ``sort_cols``.
    """
    if single_file:
        df = df.repartition(1)
    if sort_cols:
        df = (
            df.sortWithinPartitions(*sort_cols)
            if single_file
            else df.orderBy(*sort_cols)
        )
    df.write.options(**_WRITE_OPTIONS).csv(folder, mode="overwrite")


def write_report(
    report: DataFrame, item_col: str, folder: str, single_file: bool = True
) -> None:
    """Write a ranking of ``item_col``, such as ``visitor`` or ``url``, sorted by ``report_sort_order``."""
    write_csv(
        report.select(item_col, "date", "count", "dense_rank"),
        folder,
        report_sort_order(item_col),
        single_file,
    )


def read_csv(spark: SparkSession, folders: str | list[str], schema: str) -> DataFrame:
    """Read CSV files written by ``write_csv``."""
    return spark.read.schema(schema).options(**_READ_OPTIONS).csv(folders)


def read_report(
    spark: SparkSession, folders: str | list[str], item_col: str
) -> DataFrame:
    """Read reports written by ``write_report``."""
    return read_csv(spark, folders, report_schema(item_col))


def read_report_in_order(spark: SparkSession, folder: str, item_col: str) -> DataFrame:
    """Read a single-file report, adding each row's 1-based ``position`` in the file."""
    # A multi-line CSV file is read as one partition, so the generated IDs are consecutive from zero.
    df = (
        spark.read.schema(report_schema(item_col))
        .options(**_READ_OPTIONS, multiLine=True)
        .csv(folder)
    )
    return df.withColumn("position", monotonically_increasing_id() + 1)
