"""Find the connected members of each group without enumerating all pairs.

Only connectivity is needed, so a task skips pairs that are already connected and emits one edge per
member. A group too large for one task is first compared against a single pivot, chunk by chunk, which
resolves a large cluster of near duplicates in linear time. If the members left unmatched by the pivot fit
in one chunk, they are replicated to every chunk in the same way. Otherwise the group is split using an
exact bound, which resolves large groups that are similar but below the threshold. Anything unresolved after
two such rounds is compared pairwise in tiles of bounded size, so no edge is missed.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from logtally.llm.arrays import (
    concat_ranges,
    row_sums,
    offsets_to_row_indices,
    find_run_offsets,
    union_sets,
)
from logtally.llm.batches import rebatch_by_group
from logtally.operators.joins import aggregate_for_skew_join
from logtally.storage import materialize, stored

PairPredicate = Callable[[np.ndarray, np.ndarray], np.ndarray]
PairPredicateFactory = Callable[[pa.Array], PairPredicate]

REGROUP_ROUNDS = 2
EDGES_PER_TASK = 1_000_000
_TILE_KEYS = ("group", "row", "column")
_BLOCK_BYTES = 1 << 20


@stored
def plausible_links(
    members: DataFrame,
    payloads: DataFrame,
    make_test: PairPredicateFactory,
    chunk_size: int,
) -> DataFrame:
    """Return edges like ``spanning_links``, but connect all members of a multi-chunk group without comparing them."""
    with_pivots_df = materialize(
        _with_pivots(members.withColumn("root", col("node")), chunk_size)
    )
    compared_df = _link_within_tiles(
        _pair_with_pivot(with_pivots_df.filter("chunks = 1")), payloads, make_test
    )
    return _to_edges(
        [
            compared_df,
            with_pivots_df.filter("chunks > 1").withColumn("root", col("pivot")),
        ]
    )


@stored
def spanning_links(
    members: DataFrame,
    payloads: DataFrame,
    make_test: PairPredicateFactory,
    chunk_size: int,
    regroup: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Return (``source``, ``target``) edges with the same connected components as all matching pairs within groups.

    ``members`` has ``group``, ``node`` and ``size``; ``payloads`` has ``node`` and ``payload``.
    ``make_test`` takes a block of payloads and returns a predicate on pairs of indices into it. A task
    holds about two chunks at a time, where the member sizes in a chunk add up to ``chunk_size``.

    ``regroup`` takes members with the ``root`` each is known to be connected to. It returns them in new
    groups that never separate a matching pair with different roots, and adds a ``rank``. The member
    with the lowest rank becomes the pivot.
    """
    members = members.withColumn("root", col("node"))
    linked_dfs = []
    is_unmatched = col("root") != col("pivot_root")
    for remaining_rounds in range(REGROUP_ROUNDS if regroup else 0, -1, -1):
        linked_df = _link_within_tiles(
            _pair_with_pivot(_with_pivots(members, chunk_size)), payloads, make_test
        )
        linked_dfs.append(
            linked_df := materialize(linked_df.filter("chunks > 1 OR node != root"))
        )
        large_groups_df = linked_df.filter("chunks > 1 AND node != pivot")
        unresolved_df = materialize(
            large_groups_df.filter(is_unmatched)
            .groupBy("group")
            .agg((F.sum("size") <= chunk_size).alias("few"))
        )
        few_unmatched_df = unresolved_df.filter("few")
        many_unmatched_df = unresolved_df.filter("NOT few")
        if not few_unmatched_df.isEmpty():
            linked_dfs.append(
                _link_within_tiles(
                    _replicate_to_chunks(
                        large_groups_df.join(few_unmatched_df, "group", "left_semi"),
                        is_unmatched,
                    ),
                    payloads,
                    make_test,
                )
            )
        if many_unmatched_df.isEmpty():
            break
        members = large_groups_df.join(many_unmatched_df, "group", "left_semi")
        if not remaining_rounds:
            linked_dfs.append(
                _link_within_tiles(
                    _build_tiles(members, chunk_size), payloads, make_test
                )
            )
        elif (members := regroup(members)).isEmpty():
            break
    return _to_edges(linked_dfs)


def contract_edges(
    edges_df: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Shorten paths while preserving connectivity, so that connected components converges in fewer iterations.

    Each task links the nodes in its partition to the smallest node reachable within it, without a shuffle.
    ``edges_df`` is read twice and must not contain nulls.
    """
    num_partitions = max(1, math.ceil(edges_df.count() / links_per_task))
    return edges_df.coalesce(num_partitions).mapInArrow(
        partial(_contract_batches, links_per_task), edges_df.schema
    )


def _contract_batches(
    links_per_task: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= links_per_task:
            yield _to_star_edges(pa.concat_batches(buffer))
            buffer = []
    if buffer:
        yield _to_star_edges(pa.concat_batches(buffer))


def _to_star_edges(edges: pa.RecordBatch) -> pa.RecordBatch:
    nodes, endpoints = np.unique(np.concatenate(edges.columns), return_inverse=True)
    roots = nodes[union_sets(np.arange(len(nodes)), *endpoints.reshape(2, -1))]
    return pa.record_batch(
        [nodes[nodes != roots], roots[nodes != roots]], schema=edges.schema
    )


def _to_edges(linked_dfs: list[DataFrame]) -> DataFrame:
    edges_df = reduce(DataFrame.union, (df.select("node", "root") for df in linked_dfs))
    return edges_df.filter("node != root").distinct().toDF("source", "target")


def _with_pivots(members: DataFrame, chunk_size: int) -> DataFrame:
    """Add each group's ``pivot``, ``pivot_root`` and number of ``chunks``, dropping single-node groups."""
    if "rank" in members.columns:
        lowest_ranked = F.min(struct("rank", "node", "root"))
        pivot = lowest_ranked["node"]
        pivot_root = lowest_ranked["root"]
    else:
        pivot = pivot_root = F.min("node")
    groups_df = members.groupBy("group").agg(
        pivot.alias("pivot"),
        pivot_root.alias("pivot_root"),
        _num_chunks(col("size"), chunk_size).alias("chunks"),
        (F.min("node") < F.max("node")).alias("has_pairs"),
    )
    # Materialize the aggregate so that Spark can split skewed groups in the join.
    return members.drop("rank").join(
        materialize(groups_df.filter("has_pairs").drop("has_pairs")), "group"
    )


def _pair_with_pivot(members: DataFrame) -> DataFrame:
    return _replicate_to_chunks(members, col("node") == col("pivot"))


def _replicate_to_chunks(members: DataFrame, should_replicate: Column) -> DataFrame:
    """Assign each member to one chunk of its group, or to every chunk if ``should_replicate`` is true."""
    num_chunks = col("chunks")
    chunk_ids = when(should_replicate, sequence(lit(0), num_chunks - 1)).otherwise(
        array(_chunk_id(num_chunks))
    )
    return members.withColumn("row", explode(chunk_ids)).withColumns(
        {"column": col("row"), "seeks": lit(True)}
    )


def _num_chunks(size: Column, chunk_size: int) -> Column:
    return coalesce(ceil(F.sum(size) / chunk_size), lit(0)).cast("int")


def _chunk_id(num_chunks: Column) -> Column:
    return pmod(xxhash64("node"), num_chunks).cast("int")


def _build_tiles(members: DataFrame, chunk_size: int) -> DataFrame:
    """Pair each chunk of unmatched members with itself and all later chunks.

    Chunks of members already connected to the pivot are numbered last.
    """
    is_unmatched = col("root") != col("pivot_root")
    unmatched_chunks, matched_chunks, own_chunk, other_chunk = map(
        col, ("loose", "held", "own", "other")
    )
    chunk_counts_df = aggregate_for_skew_join(
        members,
        ["group"],
        _num_chunks(when(is_unmatched, col("size")), chunk_size).alias("loose"),
        _num_chunks(when(~is_unmatched, col("size")), chunk_size).alias("held"),
    )
    return (
        members.join(chunk_counts_df.filter(unmatched_chunks > 0), "group")
        .withColumn(
            "own",
            when(is_unmatched, _chunk_id(unmatched_chunks)).otherwise(
                unmatched_chunks + _chunk_id(matched_chunks)
            ),
        )
        .withColumn(
            "other",
            explode(
                sequence(
                    lit(0),
                    when(is_unmatched, unmatched_chunks + matched_chunks).otherwise(
                        unmatched_chunks
                    )
                    - 1,
                )
            ),
        )
        .withColumns(
            {
                "row": least(own_chunk, other_chunk),
                "column": greatest(own_chunk, other_chunk),
                "seeks": own_chunk <= other_chunk,
            }
        )
        .select(*_TILE_KEYS, "node", "root", "pivot", "pivot_root", "seeks")
    )


def _link_within_tiles(
    tiles_df: DataFrame, payloads: DataFrame, make_test: PairPredicateFactory
) -> DataFrame:
    """Assign a common ``root`` to the rows that are connected within a tile. The pivot's root is preserved."""
    with_payloads_df = tiles_df.join(payloads, "node").select(
        *tiles_df.columns, "payload"
    )
    sort_keys = (
        desc("seeks"),
        col("root") != col("pivot_root"),
        col("node") != col("pivot"),
        "root",
    )
    sorted_df = with_payloads_df.repartition(*_TILE_KEYS).sortWithinPartitions(
        *_TILE_KEYS, *sort_keys
    )
    return sorted_df.mapInArrow(
        partial(_link_batches, make_test), sorted_df.drop("payload").schema
    )


def _link_batches(
    make_test: PairPredicateFactory, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch, offsets in rebatch_by_group(
        batches, _TILE_KEYS, "payload", _BLOCK_BYTES
    ):
        known_roots = batch["root"].to_numpy()
        run_offsets = find_run_offsets(offsets_to_row_indices(offsets), known_roots)
        probe_counts = row_sums(np.asarray(batch["seeks"]), offsets)
        root_indices = _compare_and_union(
            np.repeat(run_offsets[:-1], np.diff(run_offsets)),
            offsets,
            probe_counts,
            make_test(batch["payload"]),
        )
        linked_batch = batch.set_column(
            batch.schema.get_field_index("root"),
            "root",
            pa.array(known_roots[root_indices]),
        )
        yield linked_batch.drop_columns("payload")


def _compare_and_union(
    roots: np.ndarray,
    offsets: np.ndarray,
    probe_counts: np.ndarray,
    predicate: PairPredicate,
) -> np.ndarray:
    """Union the sets of matching pairs, processing one probe row (``seeks``) from every tile per iteration.

    A probe row is compared with its tile's non-probe rows or, if there are none, with the rows after it.
    """
    probe, probe_end, tile_end = np.array(
        [offsets[:-1], offsets[:-1] + probe_counts, offsets[1:]]
    )[:, probe_counts > 0]
    while len(probe):
        is_bipartite = probe_end < tile_end
        start = np.where(is_bipartite, probe_end, probe + 1)
        left = np.repeat(probe, tile_end - start)
        right = concat_ranges(start, tile_end - start)
        is_disconnected = roots[left] != roots[right]
        left = left[is_disconnected]
        right = right[is_disconnected]
        is_match = predicate(left, right)
        roots = union_sets(roots, left[is_match], right[is_match])
        is_active = (probe + 1 < probe_end) & (
            is_bipartite | np.isin(probe, left[~is_match])
        )
        probe = probe[is_active] + 1
        probe_end = probe_end[is_active]
        tile_end = tile_end[is_active]
    return roots
