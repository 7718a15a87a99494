"""Exact top-k inner product search for many queries, using integer arithmetic.

Queries are partitioned into blocks and vectors into slices. Each task holds one block in memory and streams
one slice shard by shard, so earlier results tighten the pruning threshold for later shards. It returns
k rows per query, and these are reduced to the global top k across slices. Nothing is broadcast.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from logtally.llm.arrays import lengths_to_offsets, row_sums, unpack_lists
from logtally.llm.batches import group_batches_by_key, split_into_blocks
from logtally.llm.sorted_lists import TopKScores, SortedLists
from logtally.storage import materialize, stored

SHARD_VALUES = 1 << 19
_MIN_SLICE_ROWS = 1024
_MAX_COMPONENT = math.nextafter(2.0**63, 0)


@stored
def top_k(
    queries: DataFrame,
    embeddings: DataFrame,
    k: int = 10,
    scale: float = 1024.0,
    block_rows: int = 65_536,
    slice_rows: int = 262_144,
) -> DataFrame:
    """Return the ``rank``, ``vec_id`` and ``score`` of up to ``k`` highest-scoring vectors for each ``query_id``.

    Both inputs have ``vec_id`` and ``embedding``. Each component x is quantized to floor(``scale`` * x), and
    the score is the inner product of those integers. Ties are broken by the smaller id, and a query never
    matches its own id. ``block_rows`` and ``slice_rows`` limit the queries and vectors per task and do not
    affect the result.

    Rows are skipped if the id or vector is null, or if the vector contains a null or non-finite value. The
    shorter of two vectors is zero-padded, so an empty one scores 0. Components and scores that overflow
    64 bits are clamped. Duplicate vector rows are separate candidates, while queries are deduplicated
    by id, keeping the greatest vector. If either input is empty, no rows are returned.
    """
    if min(k, block_rows, slice_rows) < 1 or not 0 < scale < math.inf:
        raise ValueError(
            "k, block_rows and slice_rows must be at least 1, and scale must be positive"
        )
    vectors = embeddings.select(col("vec_id").cast("long"), "embedding").dropna()
    query_vectors = queries.select(col("vec_id").cast("long"), "embedding").dropna()
    query_vectors = materialize(
        query_vectors.groupBy("vec_id").agg(F.max("embedding").alias("embedding"))
    )

    num_blocks = max(math.ceil(query_vectors.count() / block_rows), 1)
    num_vectors = embeddings.count()
    cores_per_block = (
        embeddings.sparkSession.sparkContext.defaultParallelism // num_blocks
    )
    num_slices = max(
        math.ceil(num_vectors / slice_rows),
        min(cores_per_block, num_vectors // _MIN_SLICE_ROWS),
        1,
    )
    tiles = (
        _replicate_to_tiles(
            query_vectors, True, _hash_bucket(num_blocks) * num_slices, num_slices, 1
        )
        .union(
            _replicate_to_tiles(
                vectors, False, _hash_bucket(num_slices), num_blocks, num_slices
            )
        )
        .repartitionById(num_blocks * num_slices, "tile")
        .sortWithinPartitions("tile", desc("is_query"))
    )
    search_partition = partial(
        _search_tiles, max(min(k, num_vectors), 1), scale, SHARD_VALUES
    )
    candidates = tiles.mapInArrow(
        search_partition, "query_id bigint, vec_id bigint, score bigint"
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def _hash_bucket(num_buckets: int) -> Column:
    return pmod(xxhash64("vec_id"), lit(num_buckets)).cast("int")


def _replicate_to_tiles(
    df: DataFrame, is_query: bool, first_tile: Column, count: int, step: int
) -> DataFrame:
    """Replicate each row to ``count`` tiles, starting at ``first_tile`` and spaced ``step`` apart."""
    tiles = sequence(first_tile, first_tile + (count - 1) * step, lit(step))
    return df.select("*", lit(is_query).alias("is_query"), explode(tiles).alias("tile"))


def _search_tiles(
    k: int, scale: float, shard_values: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for _, tile in group_batches_by_key(batches, ["tile"]):
        top_scores = None
        for (is_query,), group_batches in group_batches_by_key(tile, ["is_query"]):
            if is_query:
                top_scores = TopKScores(
                    *_quantize_vectors(pa.concat_batches(list(group_batches)), scale), k
                )
            elif top_scores:
                for shard in _iter_shards(group_batches, scale, shard_values):
                    top_scores.search(shard)
        if top_scores:
            query_ids = np.repeat(top_scores.query_ids, k)
            vec_ids = top_scores.ids.ravel()
            scores = top_scores.scores.ravel()
            yield pa.record_batch(
                {"query_id": query_ids, "vec_id": vec_ids, "score": scores}
            ).filter(top_scores.is_filled.ravel())


def _iter_shards(
    batches: Iterator[pa.RecordBatch], scale: float, shard_values: int
) -> Iterator[SortedLists]:
    """Yield shards of equal-length vectors, with at most ``shard_values`` components each unless one vector exceeds that."""
    for batch in batches:
        ids, values, offsets = _quantize_vectors(batch, scale)
        for start, stop in pairwise(split_into_blocks(offsets, shard_values)):
            lengths = np.diff(offsets[start : stop + 1])
            for length in np.unique(lengths):
                rows = start + np.flatnonzero(lengths == length)
                yield SortedLists(
                    ids[rows], values[offsets[rows, None] + np.arange(length)]
                )


def _quantize_vectors(
    batch: pa.RecordBatch, scale: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the ids, quantized components and offsets of the vectors whose values are all finite."""
    values, offsets = unpack_lists(batch["embedding"])
    is_valid = row_sums(~np.isfinite(values), offsets) == 0
    lengths = np.diff(offsets)
    with np.errstate(over="ignore"):
        scaled = np.floor(
            values[np.repeat(is_valid, lengths)].astype(np.float64) * scale
        )
    components = scaled.clip(-_MAX_COMPONENT, _MAX_COMPONENT).astype(np.int64)
    return (
        batch["vec_id"].to_numpy()[is_valid],
        components,
        lengths_to_offsets(lengths[is_valid]),
    )
