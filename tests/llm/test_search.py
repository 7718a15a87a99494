"""Tests for exact top-k vector search."""

from __future__ import annotations

import math

import duckdb
import numpy as np
import pytest

from logtally.llm import queries, search
from logtally.llm.search import top_k
from logtally.llm.sorted_lists import MAX_SCORE, TopKScores, SortedLists
from tests.llm.support import add_conflicting_columns, vectors


def brute_force_top_k(
    query_rows: list[tuple], corpus_rows: list[tuple], k: int
) -> list[tuple]:
    def quantize_valid_vectors(rows: list[tuple]) -> list[tuple[int, list[int]]]:
        return [
            (vec_id, [math.floor(1024 * float(np.float32(value))) for value in vector])
            for vec_id, vector in rows
            if vec_id is not None and vector is not None
            if all(value is not None and math.isfinite(value) for value in vector)
        ]

    results = []
    candidates = quantize_valid_vectors(corpus_rows)
    for query_id, query in sorted(quantize_valid_vectors(query_rows)):
        scores = [
            (sum(map(int.__mul__, query, vector)), vec_id)
            for vec_id, vector in candidates
            if vec_id != query_id
        ]
        top_matches = sorted(
            (-max(min(score, MAX_SCORE), -MAX_SCORE), vec_id)
            for score, vec_id in scores
        )[:k]
        results += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(top_matches, 1)
        ]
    return results


def search_shard(
    query_matrix: np.ndarray, shard: np.ndarray, k: int
) -> tuple[TopKScores, SortedLists]:
    offsets = np.arange(len(query_matrix) + 1) * query_matrix.shape[1]
    top_scores = TopKScores(
        -1 - np.arange(len(query_matrix)), query_matrix.ravel(), offsets, k
    )
    top_scores.search(sorted_lists := SortedLists(np.arange(len(shard)), shard))
    return top_scores, sorted_lists


def test_bounds_contain_score_and_converge():
    rng = np.random.default_rng(0)
    shard = rng.integers(-99, 99, (201, 8))
    query_matrix = rng.integers(-99, 99, (5, 8))
    sorted_lists = SortedLists(np.arange(201), shard)
    gaps = []
    for fraction in (0, 0.1, 0.5, 0.9, 1):
        sorted_lists.read(fraction)
        lower, upper = sorted_lists.bounds(query_matrix, np.arange(201))
        assert (lower <= query_matrix @ shard.T).all() and (
            query_matrix @ shard.T <= upper
        ).all()
        gaps.append(upper - lower)
    assert (np.diff(gaps, axis=0) < 1e-6).all() and gaps[-1].max() < 1e-3


def test_search_terminates_early_when_top_k_is_well_separated():
    rng = np.random.default_rng(1)
    shard = rng.integers(-10, 10, (4096, 16))
    shard[:3] = rng.integers(500, 1000, (3, 16))
    top_scores, sorted_lists = search_shard(rng.integers(1, 9, (100, 16)), shard, k=3)
    assert (np.sort(top_scores.ids) == [0, 1, 2]).all()
    assert sorted_lists.depth <= 32


@pytest.mark.parametrize(
    ("block_rows", "slice_rows", "shard_values"),
    [(65_536, 262_144, 1 << 19), (7, 150, 200)],
)
def test_matches_brute_force_with_ties_and_duplicates_for_any_tiling(
    spark, monkeypatch, block_rows, slice_rows, shard_values
):
    monkeypatch.setattr(search, "SHARD_VALUES", shard_values)
    rng = np.random.default_rng(2)
    discrete = rng.integers(-1, 2, (300, 6)) / 2
    continuous = rng.normal(size=(300, 6))
    corpus_rows = list(
        zip(
            rng.permutation(900).tolist(),
            np.vstack([discrete, continuous, discrete[[0] * 300]]).tolist(),
        )
    )
    query_rows = [*corpus_rows[::11], (5000, [0.0] * 6)]
    result_df = top_k(
        vectors(spark, query_rows),
        vectors(spark, corpus_rows),
        10,
        block_rows=block_rows,
        slice_rows=slice_rows,
    )
    assert sorted(map(tuple, result_df.collect())) == brute_force_top_k(
        query_rows, corpus_rows, 10
    )


@pytest.mark.parametrize("k", [2, 50])
def test_handles_edge_case_rows(spark, k):
    edge_cases = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
        [-0.0001, 0.0001],
        [0.5] * 5000,
    ]
    large_vectors = [
        [1e10, -1e10],
        [2e12, 1.0],
        [3e12, 2.0],
        [-2e12, 1.0],
        [-3e12, 0.0],
        [2e6, 2e6 + 1],
        [2e6 + 1, 2e6],
    ]
    unique_rows = [
        *enumerate([*edge_cases, *large_vectors], -3),
        (None, [9.0, 9.0]),
        (2**63 - 1, [1.0]),
        (40, [0.25, 0.75]),
    ]
    rows = [*unique_rows, unique_rows[-1]]
    result_df = top_k(
        add_conflicting_columns(vectors(spark, rows)),
        add_conflicting_columns(vectors(spark, rows)),
        k,
    )
    assert result_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "bigint"),
    ]
    assert sorted(map(tuple, result_df.collect())) == brute_force_top_k(
        unique_rows, rows, k
    )


def test_returns_no_rows_for_empty_invalid_or_self_only_input(spark):
    single_df = vectors(spark, [(0, [3e38])])
    empty_df = vectors(spark, [])
    invalid_df = vectors(spark, [(1, [math.nan])])
    for query_df, corpus_df in (
        (single_df, empty_df),
        (empty_df, single_df),
        (single_df, single_df),
        (invalid_df, single_df),
        (single_df, invalid_df),
    ):
        assert top_k(query_df, corpus_df).collect() == []


def test_query_matches_reference_sql(spark, sample_root):
    data_dir = sample_root / "sf0.1"
    with duckdb.connect() as conn:
        conn.read_parquet(str(data_dir / "embeddings.parquet")).create_view(
            "embeddings"
        )
        expected = conn.sql(queries.NEAREST_VECTORS_SQL).fetchall()
    assert expected and sorted(
        map(tuple, queries.nearest_vectors(spark, str(data_dir)).collect())
    ) == sorted(expected)
