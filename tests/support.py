"""Helpers for building small test inputs and comparing results."""

from __future__ import annotations

import uuid
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta, timezone
from itertools import count
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from logtally.sources.log_files import FAILED_TRANSFER_PREFIX
from logtally.sources.tables import SCHEMAS

START = datetime(2024, 1, 1, tzinfo=UTC)
MONTHS = (
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
)


def at(seconds: float) -> datetime:
    """Return the timestamp ``seconds`` after ``START``."""
    return START + timedelta(seconds=seconds)


def format_log_date(moment: datetime) -> str:
    """Format ``moment`` as an access log date (``dd/MMM/yyyy``)."""
    return f"{moment.day:02}/{MONTHS[moment.month - 1]}/{moment.year}"


def make_log_line(
    visitor: str = "a.example.com",
    moment: datetime = START,
    url: str = "/",
    code: object = 200,
    size: object = 100,
    method: str = "GET",
    protocol: bool = True,
    zone_minutes: int = 0,
) -> str:
    """Build a Common Log Format line whose timestamp has a UTC offset of ``zone_minutes``."""
    local_time = moment.astimezone(timezone(timedelta(minutes=zone_minutes)))
    request = f"{method} {url} HTTP/1.0" if protocol else f"{method} {url}"
    return f'{visitor} - - [{format_log_date(local_time)}:{local_time:%H:%M:%S %z}] "{request}" {code} {size}'


def make_arrow_table(rows: Iterable[Sequence], schema: pa.Schema) -> pa.Table:
    """Create an Arrow table from row tuples."""
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def make_df(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    """Create a DataFrame from row tuples and a DDL schema string."""
    spark_schema = StructType.fromDDL(schema)
    return spark.createDataFrame(
        make_arrow_table(rows, to_arrow_schema(spark_schema)), spark_schema
    )


def make_access_log_df(
    spark: SparkSession, values: Iterable[str], received_at: datetime = START
) -> DataFrame:
    """Create an ``access_log`` DataFrame from raw log lines, with line IDs starting at 0."""
    return make_df(
        spark,
        [(i, "web", received_at, value) for i, value in enumerate(values)],
        SCHEMAS["access_log"],
    )


def read_table_rows(data_dir: str | Path, table_name: str) -> list[dict]:
    """Read the rows of a Parquet table without using Spark."""
    return pq.read_table(Path(data_dir) / f"{table_name}.parquet").to_pylist()


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples, converting lists to tuples and timestamps to UTC."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    return [
        tuple(map(_normalize_value, row))
        for row in zip(*(column.to_pylist() for column in table.columns))
    ]


def row_multiset(result: DataFrame | Iterable[tuple]) -> Counter:
    """Return the rows as a multiset for order-independent comparison."""
    return Counter(collect_rows(result) if isinstance(result, DataFrame) else result)


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``result_df`` has the same column names, types and rows as ``sql`` run in DuckDB on ``data_dir``."""
    with duckdb.connect() as conn:
        for table_name in SCHEMAS:
            conn.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
                table_name
            )
        expected = pa.table(conn.sql(sql))
    actual = result_df.toArrow()
    assert [_field_signature(field) for field in actual.schema] == [
        _field_signature(field) for field in expected.schema
    ]
    actual_rows, expected_rows = (
        sorted(collect_rows(table), key=_non_float_key) for table in (actual, expected)
    )
    assert Counter(map(_non_float_key, actual_rows)) == Counter(
        map(_non_float_key, expected_rows)
    )
    assert _float_values(actual_rows) == pytest.approx(
        _float_values(expected_rows), rel=1e-9
    )


def write_log_files(log_dir: Path, files: dict[str, bytes | None]) -> str:
    """Write files as a log collector would, with a failed-transfer marker for each whose content is ``None``."""
    log_dir.mkdir(exist_ok=True)
    for name, content in files.items():
        if content is None:
            (log_dir / f"{FAILED_TRANSFER_PREFIX}{name}").write_text("transfer failed")
        else:
            (log_dir / name).write_bytes(content)
    return str(log_dir)


def read_csv_text(directory: str | Path) -> str:
    """Return the contents of the only CSV file in ``directory``."""
    (file,) = Path(directory).glob("*.csv")
    return file.read_bytes().decode()


def get_file_mtimes(directory: str | Path) -> dict[str, int]:
    """Return the modification time of every file under ``directory``, keyed by path."""
    return {
        str(file): file.stat().st_mtime_ns
        for file in Path(directory).rglob("*")
        if file.is_file()
    }


@contextmanager
def settings(spark: SparkSession, values: dict[str, object]) -> Iterator[None]:
    """Temporarily override Spark session configuration."""
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def task_loads(spark: SparkSession) -> Iterator[list[dict[str, int]]]:
    """Collect metrics for each Spark task run in the block. The yielded list is populated on exit.

    ``read`` and ``wrote`` count file input and output records, ``received`` and ``sent`` count
    shuffle read and write records, and ``sent_bytes`` is the shuffle write size.
    """
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    task_metrics = []
    sc.setJobGroup(job_group, "measured")
    try:
        yield task_metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    for stage_id in {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }:
        tasks = store.taskList(stage_id, 0, 10_000)
        for metrics in (
            tasks.apply(i).taskMetrics().get() for i in range(tasks.size())
        ):
            task_metrics.append(
                {
                    "read": metrics.inputMetrics().recordsRead(),
                    "received": metrics.shuffleReadMetrics().recordsRead(),
                    "sent": metrics.shuffleWriteMetrics().recordsWritten(),
                    "sent_bytes": metrics.shuffleWriteMetrics().bytesWritten(),
                    "wrote": metrics.outputMetrics().recordsWritten(),
                }
            )


@contextmanager
def stopping_at(owner: object, function: str, call: int = 1) -> Iterator[None]:
    """Simulate an interrupted job by raising on the given call to ``function``, and assert that the block fails."""
    original = getattr(owner, function)
    call_counter = count(1)

    def fail_or_delegate(*args, **kwargs):
        if next(call_counter) == call:
            raise RuntimeError("stopped on purpose")
        return original(*args, **kwargs)

    with patch.object(owner, function, fail_or_delegate), pytest.raises(
        Exception, match="stopped on purpose"
    ):
        yield


def _normalize_value(value: object) -> object:
    if isinstance(value, list):
        return tuple(value)
    if isinstance(value, datetime):
        return value.astimezone(UTC) if value.tzinfo else value.replace(tzinfo=UTC)
    return value


def _field_signature(field: pa.Field) -> tuple[str, str]:
    return field.name, str(field.type).partition("[")[0].partition("<")[0]


def _non_float_key(row: tuple) -> str:
    return repr([float if isinstance(value, float) else value for value in row])


def _float_values(rows: list[tuple]) -> list[float]:
    return [value for row in rows for value in row if isinstance(value, float)]
