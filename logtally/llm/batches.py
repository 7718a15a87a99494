"""Adapters between Spark columns and the Arrow batches processed by tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8

from logtally.llm.arrays import get_byte_offsets, find_run_offsets

# Temporary arrays are many times larger than the input text. At this block size they still fit in the CPU cache.
BLOCK_BYTES = 1 << 19


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a column name based on ``name`` that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct: Column, *field_names: str) -> DataFrame:
    """Add the given struct fields as top-level columns, evaluating the struct only once."""
    temp_col = unique_column_name(df, "fields")
    return (
        df.withColumn(temp_col, struct)
        .withColumns({name: col(temp_col)[name] for name in field_names})
        .drop(temp_col)
    )


def sanitize_text(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 with U+FFFD so that Python can decode the text."""
    return make_valid_utf8(coalesce(text, lit("")))


def map_blocks(
    func: Callable[..., pa.Array],
    return_type: str,
    text: Column,
    *extra_cols: Column,
    block_bytes: int = BLOCK_BYTES,
) -> Column:
    """Apply ``func`` as an Arrow UDF to blocks of complete, non-null texts and the same rows of ``extra_cols``."""

    def evaluate(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch.flatten()
            for start, stop in pairwise(
                split_into_blocks(get_byte_offsets(columns[0]), block_bytes)
            ):
                yield func(*(column[start:stop] for column in columns))

    inputs = [
        column.alias(f"input_{i}") for i, column in enumerate((text, *extra_cols))
    ]
    return arrow_udf(evaluate, return_type)(F.struct(*inputs))


def split_into_blocks(offsets: np.ndarray, max_size: int) -> list[int]:
    """Return the row boundaries of consecutive blocks of at most ``max_size``. An oversized row gets its own block."""
    boundaries = [0]
    while boundaries[-1] < len(offsets) - 1:
        boundaries.append(
            max(
                boundaries[-1] + 1,
                int(
                    np.searchsorted(
                        offsets, offsets[boundaries[-1]] + max_size, "right"
                    )
                )
                - 1,
            )
        )
    return boundaries


def group_batches_by_key(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[tuple, Iterator[pa.RecordBatch]]]:
    """Group batches sorted by ``keys`` into (key, batch iterator) pairs. A group need not fit in memory."""
    slices = (
        batch[start:stop]
        for batch in batches
        for start, stop in pairwise(
            find_run_offsets(*(np.asarray(batch[key]) for key in keys)).tolist()
        )
    )
    return groupby(
        slices, lambda batch_slice: tuple(batch_slice[key][0].as_py() for key in keys)
    )


def rebatch_by_group(
    batches: Iterator[pa.RecordBatch],
    keys: Sequence[str],
    payload_col: str,
    block_bytes: int,
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch input sorted by ``keys`` into blocks of complete groups, yielding each with its group offsets.

    This processes many small groups at once, whereas a grouped UDF would be called once per group.
    """
    pending = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        group_starts = find_run_offsets(*(rows[key].to_numpy() for key in keys))[:-1]
        for first, last in pairwise(
            split_into_blocks(
                get_byte_offsets(rows[payload_col])[group_starts], block_bytes
            )
        ):
            yield rows[group_starts[first] : group_starts[last]], group_starts[
                first : last + 1
            ] - group_starts[first]
        pending = [rows[group_starts[-1] :]]
    for rows in pending:
        yield rows, np.array([0, len(rows)])
