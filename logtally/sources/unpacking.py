"""Decode raw log files into lines and detect corrupt gzip files.

Spark's text reader either fails on a corrupt gzip file or silently returns the lines before the corruption.
This is the only module that processes log data in Python. It just decompresses files and splits them into
blocks, leaving the rest to Spark.
"""

from __future__ import annotations

import codecs
import gzip
import io
import string
import sys
import zlib
from collections.abc import Callable, Iterator
from functools import partial
from itertools import islice
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, least, lit, posexplode_outer, sequence
from pyspark.sql.types import StructType

BLOCK_SIZE = 1 << 18
PART_BYTES = 8 << 20
_BLOCKS_PER_BATCH = 32
# Validating a gzip file requires reading it to the end. Buffer up to this many blocks; longer files are read twice.
_MAX_BUFFERED_BLOCKS = 256
_SOURCE_COLUMNS = ("content", "location")
_BLOCK_FIELDS = {"readable": pa.bool_(), "first_line": pa.int64(), "text": pa.string()}

# Pickle this module's helpers by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def unpack_files(
    files: DataFrame, is_large: Column, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Expand rows of ``file_name`` and ``content`` into rows of ``readable``, ``line_number`` and ``value``.

    Instead of content, a file of any size may provide a ``location`` URI to stream from. A file is
    unreadable if it has neither, or if it is named ``.gz`` and is not a valid, complete gzip file.
    Unreadable and empty files yield a single row with a null ``value``. Text is decoded as UTF-8, with
    invalid bytes replaced by U+FFFD and any leading byte-order mark removed. LF, CRLF and CR all
    terminate a line. Other columns pass through.

    Blocks of files matching ``is_large`` are repartitioned, so each file is decompressed by one task
    but parsed in parallel. Other files are not shuffled.
    """
    if "location" not in files.columns:
        files = files.withColumn("location", lit(None).cast("string"))
    passthrough = [field for field in files.schema if field.name not in _SOURCE_COLUMNS]
    schema = (
        StructType(passthrough)
        .add("readable", "boolean")
        .add("first_line", "long")
        .add("text", "string")
    )
    small_file_blocks, large_file_blocks = (
        files.filter(condition).mapInArrow(partial(_unpack_batches, block_size), schema)
        for condition in (~is_large | is_large.isNull(), is_large)
    )
    return (
        small_file_blocks.unionByName(
            large_file_blocks.repartition("file_name", "first_line")
        )
        .select("*", posexplode_outer(F.split("text", "\n")).alias("place", "value"))
        .withColumn("line_number", col("first_line") + col("place"))
        .drop("first_line", "text", "place")
    )


def split_files(files: DataFrame, split_bytes: int = PART_BYTES) -> DataFrame:
    """Read plain files, given by ``file_name``, ``location`` and ``length``, into rows of ``file_name`` and ``value``.

    Produces the same lines as ``unpack_files``, but reads each file in parallel as byte-range splits.
    A line belongs to the split in which it starts.
    """
    splits = files.withColumn(
        "start", explode(sequence(lit(0), "length", lit(split_bytes)))
    )
    return (
        splits.withColumn("stop", least(col("start") + split_bytes, "length"))
        .repartition(files.sparkSession.sparkContext.defaultParallelism)
        .mapInArrow(_read_file_splits, "file_name string, text string")
        .select("file_name", explode(F.split("text", "\n")).alias("value"))
    )


def _read_file_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for split in (row for batch in batches for row in batch.to_pylist()):
        file_system, path = _resolve_uri(split["location"])
        with file_system.open_input_file(path) as file:
            start, stop = _find_line_start(file, split["start"]), _find_line_start(
                file, split["stop"]
            )
            # Decoding strips one leading BOM. Prepend one to later splits so that a mid-file BOM is preserved.
            content = (codecs.BOM_UTF8 if start else b"") + file.read_at(
                stop - start, start
            )
        for text in _iter_text_blocks(content, None, False, BLOCK_SIZE):
            yield pa.record_batch({"file_name": [split["file_name"]], "text": [text]})


def _find_line_start(file: BinaryIO, offset: int) -> int:
    """Return the byte offset of the first line start at or after ``offset``, or of EOF if there is none."""
    if not offset:
        return 0
    file.seek(offset - 1)
    reader = io.TextIOWrapper(file, "latin-1", newline="")
    rest_of_line = reader.readline()
    reader.detach()
    return offset - 1 + len(rest_of_line)


def _unpack_batches(
    block_size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        buffer, buffered_chars = [], 0
        for row_index, file in enumerate(
            zip(batch["file_name"], batch["content"], batch["location"])
        ):
            for readable, first_line, text in _iter_line_blocks(
                *(value.as_py() for value in file), block_size
            ):
                buffer.append((row_index, readable, first_line, text))
                buffered_chars += len(text or "")
                if buffered_chars >= block_size * _BLOCKS_PER_BATCH:
                    yield _to_record_batch(batch, buffer)
                    buffer, buffered_chars = [], 0
        if buffer:
            yield _to_record_batch(batch, buffer)


def _to_record_batch(files: pa.RecordBatch, blocks: list[tuple]) -> pa.RecordBatch:
    row_indices, *columns = zip(*blocks)
    result = files.drop_columns(list(_SOURCE_COLUMNS)).take(list(row_indices))
    for (name, arrow_type), values in zip(_BLOCK_FIELDS.items(), columns):
        result = result.append_column(name, pa.array(values, arrow_type))
    return result


def _iter_line_blocks(
    file_name: str, content: bytes | None, location: str | None, block_size: int
) -> Iterator[tuple[bool, int | None, str | None]]:
    """Yield ``(readable, first_line, text)`` for each block of complete, LF-separated lines."""
    zipped = file_name.endswith(".gz")
    read = partial(_iter_text_blocks, content, location, zipped, block_size)
    if (content is None and location is None) or (
        blocks := _read_gzip_if_valid(read) if zipped else read()
    ) is None:
        yield False, None, None
        return
    next_line = 1
    for text in blocks:
        yield True, next_line, text
        next_line += text.count("\n") + 1
    if next_line == 1:
        yield True, None, None


def _read_gzip_if_valid(
    read_blocks: Callable[[], Iterator[str]],
) -> Iterator[str] | None:
    """Return the text blocks of a gzip file, or None if any part of it is corrupt."""
    blocks = read_blocks()
    try:
        buffered = list(islice(blocks, _MAX_BUFFERED_BLOCKS))
        remaining_count = sum(1 for _ in blocks)
    except (gzip.BadGzipFile, EOFError, zlib.error):
        return None
    return read_blocks() if remaining_count else iter(buffered)


def _iter_text_blocks(
    content: bytes | None, location: str | None, zipped: bool, block_size: int
) -> Iterator[str]:
    with _open_binary_stream(content, location) as stream:
        reader = io.TextIOWrapper(
            gzip.GzipFile(fileobj=stream) if zipped else stream,
            "utf-8",
            errors="replace",
        )
        prefix = reader.read(1).removeprefix("\ufeff")
        while block := prefix + reader.read(block_size) + reader.readline():
            yield block.removesuffix("\n")
            prefix = ""


def _open_binary_stream(content: bytes | None, location: str | None) -> BinaryIO:
    if content is not None:
        return io.BytesIO(content)
    file_system, path = _resolve_uri(location)
    return file_system.open_input_stream(path, compression=None)


def _resolve_uri(location: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(quote(location, safe=string.punctuation))
