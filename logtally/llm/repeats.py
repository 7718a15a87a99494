"""Exact substring deduplication: use suffix arrays to remove long byte strings seen earlier in the corpus.

Sharding by document would require merging every shard with every other. Text is instead partitioned
by content, which co-locates equal substrings:

1. Every window of text has an anchor that depends only on its bytes. A window whose anchor occurs
   once in the corpus cannot be a duplicate, so most text is filtered out here.
2. Each remaining anchor is assigned a partition key, ``home``, identifying a segment of one text that
   contains it. This keeps a copied passage contiguous. Each shard's suffix array and longest common
   prefix (LCP) array identify its equal windows, of which all but the earliest are duplicates.
3. An anchor too frequent for one shard is salted across several. Each emits its earliest windows
   as sorted runs in suffix order, and the runs are merged across shards by binary search.

Hashes are only used for partitioning. Every duplicate is confirmed by comparing bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    expr,
    inline,
    lit,
    pmod,
    posexplode,
    size,
    struct,
    when,
    xxhash64,
)

from logtally.llm.arrays import (
    lengths_to_offsets,
    get_byte_offsets,
    hash_slices,
    enable_memory_reuse,
    pack_bytes,
    pack_lists,
    pack_struct,
    concat_ranges,
    row_sums,
    offsets_to_row_indices,
    find_run_offsets,
    unpack_bytes,
)
from logtally.llm.batches import (
    BLOCK_BYTES,
    split_into_blocks,
    map_blocks,
    unique_column_name,
    rebatch_by_group,
    with_struct_fields,
)
from logtally.llm.suffix_arrays import (
    split_by_anchor,
    build_lcp_array,
    merge_runs,
    build_suffix_array,
)
from logtally.storage import materialize, release, step_settings, stored

# A position is a document's rank and version plus a byte offset. Flipping the sign bit and encoding the
# values as big-endian lets positions be compared as byte strings.
_POSITION_COLUMNS = ("rank", "version", "start")
_SIGN_BIT = np.int64(-(2**63))
_PIECES_SCHEMA = "home bigint, spread bigint, rank bigint, version bigint, start bigint, piece binary"
_SPANS_SCHEMA = "rank bigint, version bigint, start bigint, end bigint"
_SHARD_RESULT_SCHEMA = pa.schema(
    [
        *((name, pa.int64()) for name in (*_POSITION_COLUMNS, "end", "merge_key")),
        ("run", pa.binary()),
    ]
)
_REMOVAL_SCHEMA = "removed array<struct<start: bigint, end: bigint>>, kept binary"
_SHARD_BYTES, _ANCHORS_PER_HOME = 1 << 18, 64
# Tasks split Arrow batches into blocks anyway, and small batches allow memory reuse.
_SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "2m"}
# Expanded windows are much larger than the pieces they come from, so each shard's merge is split into several parts.
_MERGES_PER_SHARD = 2


def find_repeats(
    documents: DataFrame, min_bytes: int = 100, pieces_per_anchor: int = 64
) -> DataFrame:
    """Add each text's ``removed`` byte ranges, merged and sorted, and its remaining ``kept`` bytes.

    A byte is removed if it is part of a ``min_bytes``-byte substring that also starts earlier: in a document
    with a smaller id, or at a smaller offset in the same one. Substrings may overlap but never cross documents,
    and all are matched against the original input. ``pieces_per_anchor`` limits the work per task and does
    not affect the result.

    Null texts are treated as empty, and texts shorter than ``min_bytes`` are unchanged. Null ids sort
    last. Different texts with the same id are ordered by hash, while rows with the same id and text
    are treated as one document and get the same result. Empty input returns no rows.
    """
    return _with_repeats_removed(
        documents, min_bytes, pieces_per_anchor, whole_characters=False
    )


def strip_repeats(
    documents: DataFrame, min_bytes: int = 100, pieces_per_anchor: int = 64
) -> DataFrame:
    """Remove the spans found by ``find_repeats`` from ``text``, leaving the other columns unchanged.

    A whole character is removed if any of its bytes is, so the text stays valid UTF-8. Documents reduced
    to whitespace are dropped; unmodified documents are kept even if they are null or blank.
    """
    packed_rows = documents.select("doc_id", "text", struct("*").alias("document"))
    deduplicated = _with_repeats_removed(
        packed_rows, min_bytes, pieces_per_anchor, whole_characters=True
    )
    text = when(size("removed") == 0, col("text")).otherwise(col("kept").cast("string"))
    should_keep = (size("removed") == 0) | text.rlike(r"\S")
    # Filter with a generator to block predicate pushdown, which would make Spark run the span removal twice.
    return deduplicated.select(
        inline(when(should_keep, array(col("document").withField("text", text))))
    )


def _with_repeats_removed(
    documents: DataFrame, length: int, pieces_per_anchor: int, whole_characters: bool
) -> DataFrame:
    if length < 1 or pieces_per_anchor < 1:
        raise ValueError(
            f"min_bytes and pieces_per_anchor must be at least 1, not {length} and {pieces_per_anchor}"
        )
    content = coalesce(col("text").cast("binary"), lit(b""))
    rank = coalesce(col("doc_id").cast("long"), lit(2**63 - 1))
    version = xxhash64(col("doc_id").isNull(), content)
    texts = documents.select(
        rank.alias("rank"), version.alias("version"), content.alias("content")
    )
    with step_settings(_SMALL_BATCH_CONF):
        spans = _find_repeated_spans(texts, length, pieces_per_anchor)

    repeats_col = unique_column_name(documents, "repeats")
    join_condition = (col(repeats_col)["rank"] == rank) & (
        col(repeats_col)["version"] == version
    )
    removal_result = map_blocks(
        partial(_remove_spans, whole_characters),
        _REMOVAL_SCHEMA,
        content,
        col(repeats_col)["spans"],
    )
    joined = documents.join(
        spans.select(struct("*").alias(repeats_col)), join_condition, "left"
    )
    return with_struct_fields(joined, removal_result, "removed", "kept").drop(
        repeats_col
    )


@stored
def _find_repeated_spans(
    texts: DataFrame, length: int, pieces_per_anchor: int
) -> DataFrame:
    """Return the duplicate ``spans`` of each document that has any. Spans may overlap."""
    intra_shard, cross_shard = _find_intra_and_cross_shard_spans(
        texts, length, pieces_per_anchor
    )
    return (
        intra_shard.union(cross_shard)
        .groupBy("rank", "version")
        .agg(collect_list(struct("start", "end")).alias("spans"))
    )


def _find_intra_and_cross_shard_spans(
    texts: DataFrame, length: int, pieces_per_anchor: int
) -> tuple[DataFrame, DataFrame]:
    """Return the duplicate spans found by each shard's suffix array, and those found by merging shards."""
    pieces = _find_candidate_pieces(texts, length, pieces_per_anchor)
    shard_key = ("home", "spread", "salt")
    shard_results = materialize(
        pieces.withColumn("salt", pmod(xxhash64(*_POSITION_COLUMNS), col("spread")))
        .repartition(*shard_key)
        .sortWithinPartitions(*shard_key)
        .mapInArrow(
            partial(_search_shards, length, shard_key),
            f"{_SPANS_SCHEMA}, merge_key bigint, run binary",
        )
    )
    release(pieces)

    def merge_group(runs: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _merge_shards(length, runs)

    intra_shard = shard_results.filter(col("run").isNull()).select(
        *_POSITION_COLUMNS, "end"
    )
    return intra_shard, shard_results.select("merge_key", "run").dropna().groupBy(
        "merge_key"
    ).applyInArrow(merge_group, _SPANS_SCHEMA)


def _find_candidate_pieces(
    texts: DataFrame, length: int, pieces_per_anchor: int
) -> DataFrame:
    """Return the text pieces with a repeated anchor, with their partition key (``home``) and salt count (``spread``)."""
    doc_key = (
        when(col("rank") < 2**63 - 1, col("rank"))
        .otherwise(col("version"))
        .alias("key")
    )
    anchor_list = map_blocks(
        partial(_list_anchors, length), "array<bigint>", col("content")
    ).alias("anchors")
    doc_anchors = materialize(texts.select(doc_key, anchor_list))
    anchors = doc_anchors.select("key", posexplode("anchors").alias("place", "anchor"))
    segment_id = expr(f"shiftleft(xxhash64(key), 20) ^ (place div {_ANCHORS_PER_HOME})")
    anchor_counts = anchors.groupBy("anchor").agg(
        count("*").alias("count"), F.min(segment_id).alias("home")
    )
    # Round up to a power of two so that adjacent anchors in a passage usually get the same salt count.
    salt_count = (
        f"shiftleft(1L, int(ceil(log2(ceil(count / {pieces_per_anchor}))))) AS spread"
    )
    # Materialize so that Spark can split the skewed join on a frequent anchor.
    repeated_anchors = materialize(
        anchor_counts.filter("count > 1").selectExpr("anchor", "home", salt_count)
    )
    anchor_assignments = collect_set(struct("anchor", "home", "spread")).alias("wanted")
    candidate_anchors = materialize(
        anchors.join(repeated_anchors, "anchor").groupBy("key").agg(anchor_assignments)
    )
    release(doc_anchors, repeated_anchors)
    pieces = materialize(
        texts.select("*", doc_key)
        .join(candidate_anchors, "key")
        .mapInArrow(partial(_extract_pieces, length), _PIECES_SCHEMA)
    )
    release(candidate_anchors)
    return pieces


def _list_anchors(length: int, texts: pa.Array) -> pa.Array:
    """Return the anchor of each piece, listed twice if it recurs within the piece."""
    enable_memory_reuse()
    pieces = split_by_anchor(*unpack_bytes(texts), length)
    rows = np.repeat(pieces.rows, 1 + pieces.recurs)
    return pack_lists(
        np.repeat(pieces.anchors, 1 + pieces.recurs),
        np.searchsorted(rows, np.arange(len(texts) + 1)),
    )


def _extract_pieces(
    length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    enable_memory_reuse()
    for batch in batches:
        for start, stop in pairwise(
            split_into_blocks(get_byte_offsets(batch["content"]), BLOCK_BYTES)
        ):
            yield _select_candidate_pieces(length, batch[start:stop])


def _select_candidate_pieces(length: int, texts: pa.RecordBatch) -> pa.RecordBatch:
    """Select pieces with a candidate anchor, merging up to ``_ANCHORS_PER_HOME`` adjacent ones with the same shard keys."""
    data, offsets = unpack_bytes(texts["content"])
    pieces = split_by_anchor(data, offsets, length)
    anchors, partition_keys, salt_counts = (
        field.to_numpy() for field in texts["wanted"].flatten().flatten()
    )
    anchor_order = np.argsort(anchors)
    anchor_indices = anchor_order.take(
        np.searchsorted(anchors[anchor_order], pieces.anchors), mode="clip"
    )
    selected = np.flatnonzero(anchors[anchor_indices] == pieces.anchors)

    shard_keys = (
        partition_keys[anchor_indices[selected]],
        salt_counts[anchor_indices[selected]],
    )
    run_offsets = find_run_offsets(
        selected - np.arange(len(selected)), pieces.rows[selected], *shard_keys
    )
    merged_offsets = find_run_offsets(
        offsets_to_row_indices(run_offsets),
        concat_ranges(0, np.diff(run_offsets)) // _ANCHORS_PER_HOME,
    )
    first_pieces = selected[merged_offsets[:-1]]
    sizes = row_sums(pieces.windows[selected], merged_offsets) + length - 1
    rows = pieces.rows[first_pieces]
    starts = pieces.starts[first_pieces]
    columns = {
        "home": partition_keys[anchor_indices[first_pieces]],
        "spread": salt_counts[anchor_indices[first_pieces]],
        "rank": texts["rank"].take(rows),
        "version": texts["version"].take(rows),
        "start": starts - offsets[rows],
        "piece": pack_bytes(
            data[concat_ranges(starts, sizes)], lengths_to_offsets(sizes)
        ),
    }
    return pa.record_batch(columns)


def _search_shards(
    length: int, keys: tuple[str, ...], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    enable_memory_reuse()
    for shard, _ in rebatch_by_group(batches, keys, "piece", _SHARD_BYTES):
        yield from _search_shard(length, shard)


def _search_shard(length: int, shard: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Yield the duplicate spans within a shard, then sorted runs of the windows that may also occur in other shards."""
    positions = np.column_stack([shard[name].to_numpy() for name in _POSITION_COLUMNS])
    # Sort the pieces into corpus order, so the earliest of equal windows is the one with the smallest offset.
    corpus_order = np.unique(_positions_to_sort_keys(positions), return_index=True)[1]
    positions, partition_keys, salt_counts = positions[corpus_order], *(
        shard[name].to_numpy()[corpus_order] for name in ("home", "spread")
    )
    data, offsets = unpack_bytes(shard["piece"].take(corpus_order))

    suffix_array = build_suffix_array(data, length)
    byte_to_piece = offsets_to_row_indices(offsets)
    group_ids = np.cumsum(build_lcp_array(data, suffix_array, length) < length)
    is_full_window = (np.arange(len(data)) + length <= offsets[byte_to_piece + 1])[
        suffix_array
    ]
    windows = suffix_array[is_full_window]
    group_offsets = find_run_offsets(group_ids[is_full_window])
    is_earliest = windows == np.repeat(
        np.minimum.reduceat(windows, group_offsets[:-1]), np.diff(group_offsets)
    )

    def to_positions(indices: np.ndarray) -> np.ndarray:
        return positions[byte_to_piece[indices]] + np.outer(
            indices - offsets[byte_to_piece[indices]], (0, 0, 1)
        )

    duplicates = np.sort(windows[~is_earliest])
    run_offsets = find_run_offsets(
        duplicates - np.arange(len(duplicates)), byte_to_piece[duplicates]
    )
    yield _build_span_batch(
        to_positions(duplicates[run_offsets[:-1]]), np.diff(run_offsets) + length - 1
    )

    earliest = windows[is_earliest]
    earliest = earliest[salt_counts[byte_to_piece[earliest]] > 1]
    hashes = (
        hash_slices(data, earliest, np.full(len(earliest), length)) >> np.uint64(1)
    ).view(np.int64)
    merge_keys = (
        partition_keys[byte_to_piece[earliest]]
        ^ hashes % (_MERGES_PER_SHARD * salt_counts[byte_to_piece[earliest]]) << 20
    )
    key_order = np.argsort(merge_keys, kind="stable")
    earliest = earliest[key_order]
    merge_keys = merge_keys[key_order]
    records = np.hstack(
        [
            sliding_window_view(data, length)[earliest],
            _positions_to_bytes(to_positions(earliest)),
        ]
    )
    run_offsets = find_run_offsets(merge_keys)
    yield _build_result_batch(
        merge_key=merge_keys[run_offsets[:-1]],
        run=pack_bytes(records.ravel(), run_offsets * records.shape[1]),
    )


def _merge_shards(
    length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Incrementally merge sorted runs of similar length, and yield the spans of all but each window's first occurrence."""
    record_dtype = np.dtype([("window", f"S{length}"), ("place", "S24")])
    stack: list[np.ndarray] = []

    def merge_top_runs() -> np.ndarray:
        merged, dropped = merge_runs(stack.pop(-2), stack.pop())
        stack.append(merged)
        return dropped

    def to_span_batch(duplicates: list[np.ndarray]) -> pa.RecordBatch:
        encoded_positions = np.concatenate([np.empty(0, record_dtype), *duplicates])[
            "place"
        ]
        positions = (
            np.frombuffer(encoded_positions.tobytes(), ">i8").reshape(-1, 3) ^ _SIGN_BIT
        )
        return _build_span_batch(positions, length).select([*_POSITION_COLUMNS, "end"])

    for batch in batches:
        duplicates = []
        for run in batch["run"].to_pylist():
            stack.append(np.frombuffer(run, record_dtype))
            while len(stack) > 1 and len(stack[-2]) <= 2 * len(stack[-1]):
                duplicates.append(merge_top_runs())
        yield to_span_batch(duplicates)
    yield to_span_batch([merge_top_runs() for _ in stack[1:]])


def _positions_to_bytes(positions: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(positions ^ _SIGN_BIT, ">i8").view(np.uint8)


def _positions_to_sort_keys(positions: np.ndarray) -> np.ndarray:
    return _positions_to_bytes(positions).view("S24").ravel()


def _build_span_batch(positions: np.ndarray, sizes: np.ndarray | int) -> pa.RecordBatch:
    return _build_result_batch(
        rank=positions[:, 0],
        version=positions[:, 1],
        start=positions[:, 2],
        end=positions[:, 2] + sizes,
    )


def _build_result_batch(**columns: np.ndarray | pa.Array) -> pa.RecordBatch:
    num_rows = len(next(iter(columns.values())))
    return pa.record_batch(
        [
            columns.get(field.name, pa.nulls(num_rows, field.type))
            for field in _SHARD_RESULT_SCHEMA
        ],
        _SHARD_RESULT_SCHEMA,
    )


def _remove_spans(whole_characters: bool, texts: pa.Array, spans: pa.Array) -> pa.Array:
    data, offsets = unpack_bytes(texts)
    rows = np.repeat(
        np.arange(len(texts)), spans.value_lengths().fill_null(0).to_numpy()
    )
    starts, ends = (
        field.to_numpy() + offsets[rows] for field in spans.flatten().flatten()
    )
    if whole_characters:
        is_continuation_byte = np.append((data & 0xC0) == 0x80, False)
        is_continuation_byte[offsets] = False
        for _ in range(3):
            starts = starts - is_continuation_byte[starts]
            ends = ends + is_continuation_byte[ends]

    order = np.argsort(starts)
    rows, starts, ends = rows[order], starts[order], np.maximum.accumulate(ends[order])
    is_boundary = np.ones(len(rows) + 1, bool)
    is_boundary[1:-1] = (starts[1:] > ends[:-1]) | (rows[1:] != rows[:-1])
    rows, starts, ends = (
        rows[is_boundary[:-1]],
        starts[is_boundary[:-1]],
        ends[is_boundary[1:]],
    )

    span_offsets = np.searchsorted(rows, np.arange(len(texts) + 1))
    keep_mask = np.ones(len(data), bool)
    keep_mask[concat_ranges(starts, ends - starts)] = False
    return pack_struct(
        removed=pack_lists(
            pack_struct(start=starts - offsets[rows], end=ends - offsets[rows]),
            span_offsets,
        ),
        kept=pack_bytes(
            data[keep_mask],
            offsets - lengths_to_offsets(row_sums(ends - starts, span_offsets)),
        ),
    )
