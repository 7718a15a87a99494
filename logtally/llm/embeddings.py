"""Cluster near-duplicate embeddings using a product quantisation index and exact cosine reranking.

1. Identical vectors are deduplicated. Each distinct vector is encoded and assigned to one inverted list.
2. Each full vector is shuffled once, to that list, as a database vector (``is_resident``). Only its PQ
   code is sent as a query to the lists it probes, where lookup tables prune the database vectors
   that are too far away even after allowing for quantisation error.
3. The few remaining candidates are joined back to their full vectors and compared exactly.

Links can therefore be missed only by probing too few lists. Skewed lists are split into tiles, each of
which emits a count and one link per vector instead of all matching pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    exists,
    explode,
    expr,
    forall,
    lit,
    size,
    struct,
    when,
    xxhash64,
)

from logtally.llm.arrays import (
    pack_bytes,
    pack_lists,
    pack_struct,
    union_sets,
    unpack_bytes,
    unpack_lists,
)
from logtally.llm.batches import group_batches_by_key
from logtally.llm.quantization import (
    ProductQuantizationIndex,
    fit_index,
    padded_dimensions,
    normalize_vectors,
)
from logtally.llm.training import is_sample_candidate
from logtally.operators.graphs import connected_components
from logtally.storage import materialize, release, stored

_CELL_KEYS = ("label", "dimensions", "list")
_ROWS_PER_CHUNK = 1024


@stored
def embedding_groups(
    embeddings: DataFrame,
    min_cosine: float = 0.93,
    recall: float = 0.999,
    sample_rows: int = 32_768,
    block_rows: int = 4096,
    seed: int = 0,
) -> DataFrame:
    """Cluster near-duplicates, returning one row per ``vec_id`` with ``n_links``, ``component_id`` and ``kept``.

    Two vectors are linked if they have the same label and their double-precision cosine similarity is
    at least ``min_cosine``. Each connected component is identified by its smallest id, which is the one
    kept. The index is trained on a seeded sample of at most ``sample_rows`` vectors and then populated
    with all vectors. It probes enough lists to reach roughly ``recall`` for pairs right at the threshold.
    A task holds at most about ``block_rows`` database vectors of a list at a time.

    A vector has no links if it or its label is null, if it is empty or all zeros, or if it contains a
    null or non-finite value. Vectors of different dimensions are not compared. Identical vectors are
    detected by a 128-bit digest, and for duplicate ids the row with the greatest digest is used. Null ids
    collapse into one unlinked row. Empty input gives empty output.
    """
    if not 0 < min_cosine < 1 or not 0 < recall <= 1:
        raise ValueError(
            f"min_cosine and recall must lie between 0 and 1, not {min_cosine} and {recall}"
        )
    digest_parts = (
        xxhash64(lit(part), "label", "embedding").alias(part)
        for part in ("high", "low")
    )
    hashed_df = embeddings.select(
        "vec_id",
        "label",
        "embedding",
        when(_is_valid_embedding(), struct(*digest_parts)).alias("digest"),
    )
    id_digests_df = materialize(
        hashed_df.groupBy("vec_id").agg(F.max("digest").alias("digest"))
    )
    exact_groups_df = materialize(
        id_digests_df.dropna()
        .groupBy("digest")
        .agg(F.min("vec_id").alias("node"), count("*").alias("copies"))
    )
    distinct_df = materialize(
        hashed_df.drop("vec_id")
        .dropDuplicates(["digest"])
        .join(exact_groups_df, "digest")
        .drop("digest")
    )
    matches_df = _find_similar_vectors(
        distinct_df, min_cosine, recall, sample_rows, block_rows, seed
    )

    components_df = connected_components(
        matches_df.select("node", "root").toDF("source", "target")
    )
    link_counts_df = matches_df.groupBy("node").agg(F.sum("links").alias("links"))
    group_results_df = materialize(
        exact_groups_df.join(link_counts_df, "node", "left").join(
            components_df, "node", "left"
        )
    )
    component_id = coalesce("component", "node", "vec_id")
    return id_digests_df.join(group_results_df, "digest", "left").select(
        "vec_id",
        (coalesce("links", lit(0)) + coalesce("copies", lit(1)) - 1).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("vec_id")).alias("kept"),
    )


def _is_valid_embedding() -> Column:
    is_finite = forall("embedding", lambda value: F.abs(value) < math.inf)
    has_id_and_label = col("vec_id").isNotNull() & col("label").isNotNull()
    return coalesce(
        has_id_and_label & is_finite & exists("embedding", lambda value: value != 0),
        lit(False),
    )


@stored
def _find_similar_vectors(
    distinct: DataFrame,
    min_cosine: float,
    recall: float,
    sample_rows: int,
    block_rows: int,
    seed: int,
) -> DataFrame:
    """Return a row per tile and linked ``node``, with its ``links`` count there and its local component ``root``."""
    group_sizes_df = distinct.groupBy(
        "label", size("embedding").alias("dimensions")
    ).count()
    total_count, largest_group = group_sizes_df.agg(
        F.sum("count"), F.max(struct("count", "dimensions"))
    ).first()
    if not total_count:
        return distinct.select(
            "node", col("copies").alias("links"), col("node").alias("root")
        )
    sample_hash = xxhash64(lit(seed), "node")
    sample_df = (
        distinct.filter(is_sample_candidate(sample_hash, sample_rows, total_count))
        .orderBy(sample_hash, "node")
        .limit(sample_rows)
    )
    sample_vectors = (
        sample_df.select("embedding").toArrow()["embedding"].combine_chunks()
    )
    unit_vectors = normalize_vectors(
        *unpack_lists(sample_vectors), padded_dimensions(largest_group["dimensions"])
    )
    index = fit_index(unit_vectors, largest_group["count"], min_cosine, recall, seed)

    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for start in range(0, len(batch), _ROWS_PER_CHUNK):
                yield _build_index_entries(
                    index, batch[start : start + _ROWS_PER_CHUNK]
                )

    index_entry = arrow_udf(encode, "lists array<int>, code binary")("embedding").alias(
        "entry"
    )
    indexed_df = materialize(
        distinct.select("*", size("embedding").alias("dimensions"), index_entry)
        .select("*", "entry.*")
        .drop("entry")
    )
    release(distinct)
    # Split lists that exceed twice the average length to balance the lookup work across tasks.
    list_rows = min(block_rows, 2 * math.ceil(largest_group["count"] / index.lists))
    return _rerank(
        indexed_df,
        _find_candidates(indexed_df, index, min_cosine, list_rows),
        min_cosine,
        block_rows,
    )


def _build_index_entries(
    index: ProductQuantizationIndex, vectors: pa.Array
) -> pa.Array:
    unit_vectors = normalize_vectors(*unpack_lists(vectors), index.dimensions)
    probe_lists = index.nearest_lists(unit_vectors)
    row_offsets = np.arange(len(unit_vectors) + 1)
    return pack_struct(
        lists=pack_lists(
            probe_lists.ravel().astype(np.int32), row_offsets * index.probes
        ),
        code=pack_bytes(
            index.encode(unit_vectors, probe_lists[:, 0]).view(np.uint8),
            row_offsets * index.code_type.itemsize,
        ),
    )


@stored
def _find_candidates(
    indexed: DataFrame,
    index: ProductQuantizationIndex,
    min_cosine: float,
    list_rows: int,
) -> DataFrame:
    """Return, per ``node``, the hashes of the ``cells`` where it still has a candidate match after PQ pruning."""
    cell_hash = xxhash64(*_CELL_KEYS).alias("cell")
    database_df = indexed.withColumn("list", col("lists")[0]).select(
        cell_hash, "node", "embedding"
    )
    queries_df = indexed.withColumn("list", explode("lists")).select(
        cell_hash, "node", "code"
    )
    tiles_df = _build_tiles(
        database_df, queries_df, ["cell"], list_rows, index.probes * list_rows
    )
    candidates_df = tiles_df.mapInArrow(
        partial(_probe_index, index, math.sqrt(2 - 2 * min_cosine)),
        "cell bigint, node bigint",
    )
    return candidates_df.groupBy("node").agg(collect_set("cell").alias("cells"))


def _rerank(
    indexed: DataFrame, candidates_df: DataFrame, min_cosine: float, block_rows: int
) -> DataFrame:
    candidate_vectors_df = materialize(indexed.drop("code").join(candidates_df, "node"))
    probes_df = candidate_vectors_df.withColumn("list", explode("lists"))
    queries_df = probes_df.filter(array_contains("cells", xxhash64(*_CELL_KEYS))).drop(
        "cells"
    )
    tile_size = math.ceil(block_rows / 2)
    tiles_df = _build_tiles(
        queries_df.filter(col("list") == col("lists")[0]),
        queries_df,
        _CELL_KEYS,
        tile_size,
        tile_size,
    )
    return tiles_df.mapInArrow(
        partial(_count_links, min_cosine), "node bigint, links bigint, root bigint"
    )


def _build_tiles(
    database_df: DataFrame,
    visitors: DataFrame,
    cell: Sequence[str],
    database_block_rows: int,
    query_block_rows: int,
) -> DataFrame:
    """Co-locate each block of a cell's database vectors with each block of its queries (``visitors``).

    Database rows are sorted first within each tile.
    """
    combined_df = database_df.withColumn("is_resident", lit(True)).unionByName(
        visitors.withColumn("is_resident", lit(False)), allowMissingColumns=True
    )
    block_counts_df = combined_df.groupBy(*cell).agg(
        expr(f"ceil(count_if(is_resident) / {database_block_rows}) AS height"),
        expr(f"ceil(count_if(NOT is_resident) / {query_block_rows}) AS width"),
    )
    # Once materialised, the skewed cells are broadcast if there are few. Otherwise Spark can split the skewed join.
    skewed_cells_df = materialize(block_counts_df.filter("height * width > 1"))
    tile_ids_sql = """if(is_resident,
        sequence(pmod(xxhash64(node), height) * width, (pmod(xxhash64(node), height) + 1) * width - 1),
        sequence(pmod(xxhash64(node), width), height * width - 1, width))"""
    return (
        combined_df.join(skewed_cells_df, list(cell), "left")
        .fillna(1, ["height", "width"])
        .selectExpr(*combined_df.columns, f"explode({tile_ids_sql}) AS tile")
        .repartition(*cell, "tile")
        .sortWithinPartitions(*cell, "tile", desc("is_resident"))
    )


def _iter_tiles(
    batches: Iterator[pa.RecordBatch], cell: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, int]]:
    """Yield each tile that has both database and query rows, along with its number of database rows."""
    for _, tile_batches in group_batches_by_key(batches, [*cell, "tile"]):
        first_batch = next(tile_batches)
        if first_batch["is_resident"].true_count:
            tile = pa.concat_batches([first_batch, *tile_batches])
            if tile["is_resident"].false_count:
                yield tile, tile["is_resident"].true_count


def _probe_index(
    index: ProductQuantizationIndex, distance: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for tile, db_count in _iter_tiles(batches, ["cell"]):
        db_vectors = normalize_vectors(
            *unpack_lists(tile["embedding"][:db_count]), index.dimensions
        )
        query_codes = unpack_bytes(tile["code"][db_count:])[0].view(index.code_type)
        nodes = tile["node"].to_numpy()
        is_candidate = np.zeros(len(tile), bool)
        for query_idx, db_idx, in_range in index.within_reach(
            query_codes, db_vectors, distance
        ):
            in_range &= nodes[db_count:][query_idx, None] != nodes[:db_count][db_idx]
            is_candidate[db_count:][query_idx] |= in_range.any(axis=1)
            is_candidate[:db_count][db_idx] |= in_range.any(axis=0)
        yield pa.record_batch(
            {"cell": tile["cell"], "node": nodes.astype(np.int64)}
        ).filter(is_candidate)


def _count_links(
    min_cosine: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for tile, db_count in _iter_tiles(batches, _CELL_KEYS):
        unit_vectors = normalize_vectors(
            *unpack_lists(tile["embedding"]), tile["dimensions"][0].as_py()
        )
        nodes = tile["node"].to_numpy().astype(np.int64)
        copies = tile["copies"].to_numpy()
        probe_lists = unpack_lists(tile["lists"])[0].reshape(len(tile), -1)

        # Vectors that probe each other's lists are compared twice. Count the pair only where the query has the smaller id.
        assigned_lists, inverse_idx = np.unique(
            probe_lists[db_count:, 0], return_inverse=True
        )
        is_mutual = (probe_lists[:db_count, :, None] == assigned_lists).any(axis=1)[
            :, inverse_idx
        ]
        is_linked = (
            unit_vectors[:db_count] @ unit_vectors[db_count:].T >= min_cosine
        ) & (~is_mutual | (nodes[db_count:] < nodes[:db_count, None]))
        link_counts = np.concatenate(
            [is_linked @ copies[db_count:], copies[:db_count] @ is_linked]
        )

        # Union one link per vector first. This connects most of a dense cluster and leaves few pairs to enumerate.
        first_neighbors = np.concatenate(
            [db_count + is_linked.argmax(axis=1), is_linked.argmax(axis=0)]
        )
        partial_roots = union_sets(
            np.arange(len(tile)),
            np.flatnonzero(link_counts),
            first_neighbors[link_counts > 0],
        )
        db_idx, query_idx = np.nonzero(
            is_linked & (partial_roots[:db_count, None] != partial_roots[db_count:])
        )
        roots = nodes[union_sets(partial_roots, db_idx, db_count + query_idx)]
        yield pa.record_batch(
            {"node": nodes, "links": link_counts, "root": roots}
        ).filter(link_counts > 0)
