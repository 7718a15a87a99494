"""Utilities for the cluster's shared storage and for small files on any Hadoop-compatible file system."""

from __future__ import annotations

import posixpath
import re
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps
from weakref import WeakKeyDictionary

from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_CONF_KEY = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_materialized_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_materialize_conf: ContextVar[Mapping[str, str | int]] = ContextVar(
    "step_settings", default=_SHUFFLE_CLEANUP_CONF
)
_tables_to_release: ContextVar[list[DataFrame]] = ContextVar("tables_to_release")


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder that is accessible to all executors and survives executor loss.

    It must be configured except in local mode, which falls back to the session's scratch folder.
    Spark deletes that folder when the session stops.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_CONF_KEY, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise ValueError(
            f"set {SHARED_FOLDER_CONF_KEY} to a folder that all executors share"
        )
    return SparkFiles.getRootDirectory()


def new_folder_path(spark: SparkSession, purpose: str) -> str:
    """Generate a unique folder path under the shared folder."""
    return posixpath.join(
        get_shared_folder(spark), f"logtally-{purpose}-{uuid.uuid4().hex}"
    )


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly write ``df`` to a temporary table in the shared folder and return that table.

    This truncates the lineage in a way that survives executor loss. It also gives the planner accurate
    size statistics, so a later join broadcasts the table only if it really is small. Shuffle files
    are cleaned up immediately; the table is kept until ``release`` is called or the application exits.
    """
    spark = df.sparkSession
    folder = new_folder_path(spark, "step")
    _copy_to_isolated_session(df, _materialize_conf.get()).write.parquet(folder)
    file_system, path = _resolve_hadoop_path(spark, folder)
    file_system.deleteOnExit(path)
    materialized_df = spark.read.schema(df.schema).parquet(folder)
    _materialized_folders[materialized_df] = folder
    _tables_to_release.get([]).append(materialized_df)
    return materialized_df


def release(*tables: DataFrame) -> None:
    """Delete tables returned by ``materialize``, which must not be read again. Other DataFrames are ignored."""
    for table in tables:
        if folder := _materialized_folders.pop(table, None):
            remove_own(table.sparkSession, folder)


@contextmanager
def releasing_steps() -> Iterator[list[DataFrame]]:
    """Release all tables materialized within this context on exit, including on error."""
    tables: list[DataFrame] = []
    token = _tables_to_release.set(tables)
    try:
        yield tables
    finally:
        _tables_to_release.reset(token)
        release(*tables)


def stored(build: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate ``build`` to materialize its result and release its intermediate tables."""

    @wraps(build)
    def wrapper(*args, **kwargs) -> DataFrame:
        with releasing_steps() as tables:
            materialize(build(*args, **kwargs))
            result_df = tables.pop()
        _tables_to_release.get([]).append(result_df)
        return result_df

    return wrapper


def remove_own(spark: SparkSession, location: str) -> None:
    """Delete a file or folder that the caller created during this run."""
    file_system, path = _resolve_hadoop_path(spark, location)
    file_system.cancelDeleteOnExit(path)
    file_system.delete(path, True)


@contextmanager
def step_settings(settings: Mapping[str, str | int]) -> Iterator[None]:
    """Override Spark settings for ``materialize`` calls in this context, without modifying the caller's session."""
    token = _materialize_conf.set({**_materialize_conf.get(), **settings})
    try:
        yield
    finally:
        _materialize_conf.reset(token)


def read_with_settings(
    spark: SparkSession,
    settings: Mapping[str, str | int],
    read: Callable[[SparkSession], DataFrame],
) -> DataFrame:
    """Call ``read`` with overridden file scan partitioning settings, without modifying the caller's session."""
    # A file scan uses the settings of the session that created it, regardless of which session executes it.
    cloned_session = SparkSession(
        spark.sparkContext, spark._jsparkSession.cloneSession()
    )
    for key, value in settings.items():
        cloned_session.conf.set(key, str(value))
    plan = read(cloned_session)._jdf.logicalPlan()
    return DataFrame(
        spark._jvm.org.apache.spark.sql.classic.Dataset.ofRows(
            spark._jsparkSession, plan
        ),
        spark,
    )


def find(spark: SparkSession, pattern: str) -> list[str]:
    """List the paths matching a glob pattern, in sorted order."""
    return [status.getPath().toString() for status in _glob_status(spark, pattern)]


def find_last_path(spark: SparkSession, pattern: str) -> str | None:
    """Return the last path matching a glob pattern, without fetching the others from the JVM."""
    statuses = _glob_status(spark, pattern)
    return statuses[len(statuses) - 1].getPath().toString() if statuses else None


def is_mounted(spark: SparkSession, location: str) -> bool:
    """Check whether a path is on the nodes' local file system, where any process can open it directly."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return (path.toUri().getScheme() or file_system.getUri().getScheme()) == "file"


def read_text(spark: SparkSession, file: str) -> str:
    """Read a small UTF-8 file, such as a config file."""
    file_system, path = _resolve_hadoop_path(spark, file)
    if not file_system.isFile(path):
        raise FileNotFoundError(f"no such file: {file}")
    stream = file_system.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, file: str, text: str) -> None:
    """Create a small text file atomically."""
    folder, _ = posixpath.split(file)
    temp_file = posixpath.join(folder, f".draft-{uuid.uuid4().hex}")
    file_system, path = _resolve_hadoop_path(spark, temp_file)
    stream = file_system.create(path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    move(spark, temp_file, file)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder, failing if the target already exists."""
    file_system, source_path = _resolve_hadoop_path(spark, source)
    _, target_path = _resolve_hadoop_path(spark, target)
    file_system.mkdirs(target_path.getParent())
    if file_system.exists(target_path) or not file_system.rename(
        source_path, target_path
    ):
        raise FileExistsError(f"cannot move {source} to {target}")


def _copy_to_isolated_session(
    df: DataFrame, settings: Mapping[str, str | int]
) -> DataFrame:
    """Bind ``df`` to a cloned session so that ``settings`` do not affect queries on other threads."""
    spark = df.sparkSession
    cloned_session = spark._jsparkSession.cloneSession()
    for key, value in settings.items():
        cloned_session.conf().set(key, str(value))
    return DataFrame(
        spark._jvm.org.apache.spark.sql.classic.Dataset.ofRows(
            cloned_session, df._jdf.logicalPlan()
        ),
        spark,
    )


def _glob_status(spark: SparkSession, pattern: str):
    file_system, path = _resolve_hadoop_path(spark, pattern)
    return file_system.globStatus(path) or []


def _resolve_hadoop_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), path
