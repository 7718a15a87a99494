"""Read folders of plain-text and gzip log files recursively into DataFrames of lines.

``read_log_lines`` is the fast path for files known to be intact. ``read_delivered_files``
and ``stream_delivered_files`` handle unvalidated incoming files and flag the unreadable ones.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    make_valid_utf8,
    regexp_replace,
    replace,
    substr,
    try_url_decode,
    url_decode,
    when,
)
from pyspark.sql.streaming import DataStreamReader

from logtally.sources.tables import estimate_size_bytes
from logtally.sources.unpacking import split_files, unpack_files
from logtally.storage import is_mounted, read_with_settings

# When a transfer fails, the collector writes a marker file with this prefix before the original name.
FAILED_TRANSFER_PREFIX = "~"
# File names that Hadoop would reject or treat as hidden are percent-encoded and given this prefix.
ESCAPED_PREFIX = "@"
LARGE_FILE_BYTES = 16 << 20
# Limit the batch size: the driver fetches the status of every file in a batch, and again for the last batch on restart.
FILES_PER_BATCH = 10_000
# By default, Spark skips files that are more than a week older than the newest file.
UNLIMITED_FILE_AGE = "36500d"

_BINARY_SCHEMA = "path string, modificationTime timestamp, length long, content binary"
_MAX_LENGTH_CONF_KEY = "spark.sql.sources.binaryFile.maxLength"
_MAX_IN_MEMORY_BYTES = 256 << 20
_OPEN_COST_CONF_KEY = "spark.sql.files.openCostInBytes"
# Spark's default open cost of 4 MB suits fast scans. Logs are decompressed and parsed, so each byte costs far more
# relative to opening a file, and each task also incurs the overhead of a Python call.
_OPEN_COST_BYTES = 256 << 10
# File extensions that Spark's text reader maps to a compression codec.
_CODEC_EXTENSION_PATTERN = (
    r"(?i)\.(gz|gzip|bz2|deflate|snappy|lz4|lzo|lzo_deflate|zst|zstd|passthrough)$"
)


def read_log_lines(
    spark: SparkSession, paths: str | list[str], large_bytes: int = LARGE_FILE_BYTES
) -> DataFrame:
    """Read the given files, folders or globs into one row per line (``value``). A corrupt file fails the job.

    Gzip is not splittable, so lines from gzip files that exceed ``large_bytes`` and would cause
    straggler tasks are repartitioned before parsing.
    """
    files = spark.read.text(paths, recursiveFileLookup=True)
    is_straggler = _is_larger_than(max(large_bytes, _bytes_per_core(files)))
    # Spark packs partitions by on-disk size, but compressed bytes take far more work, so scan each group separately.
    file_filters = (~_is_gzip(), _is_gzip() & ~is_straggler, _is_gzip() & is_straggler)
    plain, small_gzip, large_gzip = (
        files.filter(condition).select("value") for condition in file_filters
    )
    lines = plain.union(small_gzip).union(
        large_gzip.repartition(spark.sparkContext.defaultParallelism)
    )
    return lines.select(make_valid_utf8("value").alias("value"))


def read_delivered_files(
    spark: SparkSession, folder: str, large_bytes: int = LARGE_FILE_BYTES
) -> DataFrame:
    """Return ``file_name``, ``readable`` and ``value``, with one row per line and one per unreadable file.

    Regardless of size, ``.gz`` files are read as gzip and all others as plain text. An unreadable
    file yields no lines, even if it starts with valid data. Plain files larger than ``large_bytes`` are
    split across tasks. Other files too large to load into memory are streamed in blocks with PyArrow.
    Small files are packed together, up to the session's maximum partition size.
    """

    def read(session: SparkSession) -> DataFrame:
        return _load_delivered_files(
            lambda: session.read.option("recursiveFileLookup", True),
            folder,
            large_bytes,
        )

    open_cost = min(
        spark._jsparkSession.sessionState().conf().filesOpenCostInBytes(),
        _OPEN_COST_BYTES,
    )
    return read_with_settings(spark, {_OPEN_COST_CONF_KEY: open_cost}, read)


def stream_delivered_files(
    spark: SparkSession,
    folder: str,
    max_files_per_batch: int | None = FILES_PER_BATCH,
    large_bytes: int = LARGE_FILE_BYTES,
) -> DataFrame:
    """Streaming version of ``read_delivered_files``. Files must be fully written before being moved into the folder.

    A backlog is processed in as many micro-batches as needed. Each streaming source lists and tracks every
    file, so a mounted folder uses a single source. Other file systems use Spark's text reader as a second
    source for large plain files.
    """

    def create_reader() -> DataStreamReader:
        return spark.readStream.options(**file_stream_options(max_files_per_batch))

    return _load_delivered_files(create_reader, folder, large_bytes)


def encode_file_name(name: Column, transfer_failed: Column) -> Column:
    """Return the name under which a collector stores a file or its failed-transfer marker."""
    escaped = name
    for character in "%+:_":
        escaped = replace(escaped, lit(character), lit(f"%{ord(character):X}"))
    needs_escaping = name.rlike(
        rf"^[._{FAILED_TRANSFER_PREFIX}{ESCAPED_PREFIX}]|:|\._COPYING_$"
    )
    safe_name = when(needs_escaping, concat(lit(ESCAPED_PREFIX), escaped)).otherwise(
        name
    )
    return concat(
        when(transfer_failed, FAILED_TRANSFER_PREFIX).otherwise(""), safe_name
    )


def file_stream_options(max_files_per_batch: int | None) -> dict[str, str | int]:
    """Return file stream options that pick up all files recursively, regardless of age."""
    rate_limit = (
        {"maxFilesPerTrigger": max_files_per_batch} if max_files_per_batch else {}
    )
    return {"maxFileAge": UNLIMITED_FILE_AGE, "recursiveFileLookup": True, **rate_limit}


def _load_delivered_files(
    reader_factory: Callable[[], DataFrameReader | DataStreamReader],
    folder: str,
    large_bytes: int,
) -> DataFrame:
    files = reader_factory().load(folder, format="binaryFile", schema=_BINARY_SCHEMA)
    failed = col("_metadata.file_name").startswith(FAILED_TRANSFER_PREFIX)
    splittable = (
        ~failed
        & _is_larger_than(large_bytes)
        & ~col("_metadata.file_name").rlike(_CODEC_EXTENSION_PATTERN)
    )
    max_load_bytes = min(
        int(files.sparkSession.conf.get(_MAX_LENGTH_CONF_KEY)), _MAX_IN_MEMORY_BYTES
    )
    name = _decode_file_name()
    is_large = _is_larger_than(max(large_bytes, _bytes_per_core(files))).alias(
        "holds_up"
    )

    in_memory = files.filter(~splittable & ~_is_larger_than(max_load_bytes)).select(
        name, is_large, when(~failed, col("content")).alias("content")
    )
    # This scan prunes the content column, so Spark only lists the files.
    location = when(~failed, col("_metadata.file_path")).alias("location")
    streamed = files.filter(~splittable & _is_larger_than(max_load_bytes)).select(
        name, is_large, location
    )
    unpacked = (
        unpack_files(
            in_memory.unionByName(streamed, allowMissingColumns=True),
            is_large=col("holds_up"),
        )
        .filter(col("value").isNotNull() | ~col("readable"))
        .drop("holds_up", "line_number")
    )
    if files.isStreaming and is_mounted(files.sparkSession, folder):
        split = split_files(files.filter(splittable).select(name, location, "length"))
    else:
        split = (
            reader_factory()
            .text(folder)
            .filter(splittable)
            .select(name, make_valid_utf8("value").alias("value"))
        )
    return unpacked.unionByName(split.withColumn("readable", lit(True)))


def _decode_file_name() -> Column:
    """Recover the name passed to ``encode_file_name``, first undoing Spark's own percent-encoding."""
    stored_name = url_decode(replace("_metadata.file_name", lit("+"), lit("%2B")))
    name = regexp_replace(stored_name, f"^{FAILED_TRANSFER_PREFIX}", "")
    unescaped = when(
        name.startswith(ESCAPED_PREFIX), try_url_decode(substr(name, lit(2)))
    )
    return coalesce(unescaped, name).alias("file_name")


def _bytes_per_core(files: DataFrame) -> int:
    """Return the input size per core, or 0 for a stream, whose total size is unknown.

    Files smaller than this cannot delay the job much.
    """
    if files.isStreaming:
        return 0
    return (
        estimate_size_bytes(files) // files.sparkSession.sparkContext.defaultParallelism
    )


def _is_gzip() -> Column:
    return col("_metadata.file_name").endswith(".gz")


def _is_larger_than(size: int) -> Column:
    return col("_metadata.file_size") > size
