"""Tests for near-duplicate embedding detection."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from logtally.llm import embeddings, queries
from logtally.llm.embeddings import embedding_groups
from logtally.llm.quantization import fit_index
from tests.llm.support import add_conflicting_columns, connected_components
from tests.llm.support import vectors as table
from tests.support import task_loads


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def rotate_vectors(
    vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    noise = rng.normal(size=vectors.shape)
    orthogonal = normalize_vectors(
        noise - vectors * (noise * vectors).sum(axis=1, keepdims=True)
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def brute_force_duplicates(vectors: np.ndarray, labels: np.ndarray) -> np.ndarray:
    normalized = normalize_vectors(vectors.astype(np.float32).astype(np.float64))
    return (
        (normalized @ normalized.T >= 0.93)
        & (labels[:, None] == labels)
        & ~np.eye(len(labels), dtype=bool)
    )


def test_high_recall_at_threshold_without_false_positives(spark):
    rng = np.random.default_rng(1)
    originals = normalize_vectors(rng.normal(size=(3000, 64)))
    vectors = np.vstack(
        [
            originals,
            rotate_vectors(originals[:1500], 0.9301, rng),
            rotate_vectors(originals[1500:], 0.9299, rng),
        ]
    )
    labels = np.arange(6000) % 3
    result = (
        embedding_groups(table(spark, zip(range(6000), vectors * 3, labels)))
        .orderBy("vec_id")
        .toArrow()
    )
    actual = result["n_links"].to_numpy()
    expected = brute_force_duplicates(vectors * 3, labels).sum(axis=1)
    assert expected.sum() == 3000 and (actual <= expected).all()
    assert actual.sum() >= 0.99 * expected.sum()
    assert np.array_equal(actual[:1500], actual[3000:4500])


@pytest.mark.parametrize("block_rows", [7, 512])
def test_dense_clusters_and_duplicates_match_brute_force_for_any_block_size(
    spark, block_rows
):
    rng = np.random.default_rng(2)
    centroids = normalize_vectors(rng.normal(size=(60, 20)))
    vectors = np.vstack(
        [
            centroids,
            rotate_vectors(centroids[[0] * 150 + [1] * 40], 0.97, rng),
            centroids[[0, 0, 5, 5, 5]],
        ]
    )
    labels = np.where(np.arange(len(vectors)) % 10 == 9, 2, 1)
    adjacency = brute_force_duplicates(vectors, labels)
    components = connected_components(range(len(vectors)), zip(*np.nonzero(adjacency)))
    groups_df = embedding_groups(
        table(spark, zip(range(len(vectors)), vectors, labels)),
        recall=1,
        block_rows=block_rows,
    )
    assert sorted(map(tuple, groups_df.collect())) == [
        (
            vec_id,
            adjacency[vec_id].sum(),
            components[vec_id],
            components[vec_id] == vec_id,
        )
        for vec_id in components
    ]


def test_quantized_distances_prune_most_pairs_without_false_negatives():
    vectors = normalize_vectors(np.random.default_rng(3).normal(size=(4000, 64)))
    index = fit_index(vectors, len(vectors), 0.93, 0.999, seed=0)
    assert index.probes <= index.lists / 2
    indexed_vectors = vectors[index.nearest_lists(vectors)[:, 0] == 0]
    query_vectors = np.vstack(
        [vectors, rotate_vectors(indexed_vectors, 0.93, np.random.default_rng(4))]
    )
    radius = math.sqrt(2 - 2 * 0.93)
    candidate_mask = np.zeros((len(indexed_vectors), len(query_vectors)), bool)
    for rows, columns, block in index.within_reach(
        index.encode(indexed_vectors, np.zeros(len(indexed_vectors), int)),
        query_vectors,
        radius,
    ):
        candidate_mask[rows, columns] = block
    assert candidate_mask[indexed_vectors @ query_vectors.T >= 0.93 - 1e-9].all()
    assert candidate_mask.mean() < 0.001


def test_list_count_can_exceed_sample_size_and_nearest_lists_are_probed():
    vectors = normalize_vectors(np.random.default_rng(5).normal(size=(2048, 16)))
    index = fit_index(vectors, 10**7, 0.93, 0.99, seed=0)
    assert index.lists > 2 * len(vectors) and index.probes < index.lists / 20
    distances = np.linalg.norm(
        vectors[:50, None] - index.centres_of(np.arange(index.lists)), axis=2
    )
    probed_distances = np.take_along_axis(
        distances, index.nearest_lists(vectors[:50]), 1
    )
    assert probed_distances == pytest.approx(
        np.sort(distances)[:, : index.probes], abs=1e-5
    )


def test_probe_count_achieves_recall_on_unseen_vectors():
    rng = np.random.default_rng(8)
    sample = normalize_vectors(rng.normal(size=(32_768, 64)))
    unseen = normalize_vectors(rng.normal(size=(20_000, 64)))
    index = fit_index(sample, 320_000, 0.93, 0.999, seed=0)
    original_lists = index.nearest_lists(unseen)
    rotated_lists = index.nearest_lists(rotate_vectors(unseen, 0.93, rng))
    assert (
        (original_lists == rotated_lists[:, :1])
        | (rotated_lists == original_lists[:, :1])
    ).any(axis=1).mean() >= 0.998


def test_recall_with_multi_level_centroids(spark):
    rng = np.random.default_rng(6)
    originals = normalize_vectors(rng.normal(size=(3000, 32)))
    rows = zip(
        range(6000),
        np.vstack([originals, rotate_vectors(originals, 0.9301, rng)]),
        [0] * 6000,
    )
    assert (
        embedding_groups(table(spark, rows), sample_rows=256)
        .filter("n_links = 1")
        .count()
        >= 0.99 * 6000
    )


def test_probes_shuffle_quantized_codes_instead_of_full_vectors(
    spark, monkeypatch, tmp_path, record_property
):
    fitted_indexes = []
    monkeypatch.setattr(
        embeddings,
        "fit_index",
        lambda *args: fitted_indexes.append(fit_index(*args)) or fitted_indexes[-1],
    )
    for num_vectors in (20_000, 320_000):
        values = np.random.default_rng(num_vectors).standard_normal(
            num_vectors * 64, np.float32
        )
        embedding_array = pa.ListArray.from_arrays(
            np.arange(num_vectors + 1) * 64, values
        )
        input_table = pa.table(
            {
                "vec_id": np.arange(num_vectors),
                "embedding": embedding_array,
                "label": np.zeros(num_vectors, np.int32),
            }
        )
        pq.write_table(
            input_table, tmp_path / f"{num_vectors}.parquet", row_group_size=10_000
        )
        with task_loads(spark) as task_metrics:
            assert (
                embedding_groups(
                    spark.read.parquet(str(tmp_path / f"{num_vectors}.parquet"))
                )
                .filter("kept")
                .count()
                == num_vectors
            )
        bytes_per_vector = (
            sum(metrics["sent_bytes"] for metrics in task_metrics) / num_vectors
        )
        record_property(
            f"{num_vectors} vectors",
            f"{bytes_per_vector:.0f} bytes, {fitted_indexes[-1].probes} of {fitted_indexes[-1].lists} lists",
        )
        # Each 256-byte vector is shuffled for exact deduplication and again to its list; another 256 bytes cover IDs.
        assert bytes_per_vector < 3 * 256 + 56 * fitted_indexes[-1].probes


def test_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = [(10 + i, vector, 1) for i, vector in enumerate(invalid_vectors * 2)]
    rows += [
        (1, [1.0, 0.0], 1),
        (1, [1.0, 0.0], 1),
        (2, [3e38, 1.0], 1),
        (3, [1.0, 0.0], None),
        (4, [1.0, 0.0], None),
    ]
    rows += [
        (5, [1.0, 0.0], 2),
        (6, [1.0] * 5000, 1),
        (7, [2.0] * 5000, 1),
        (8, [1.0, 0.0, 0.0], 1),
    ]
    rows += [
        (None, [1.0, 0.0], 1),
        (None, [1.0, 0.0], 1),
        (-1, [0.0, 1.0], 1),
        (-2, [0.0, -1.0], 1),
    ]
    expected_groups = {1: 1, 2: 1, 6: 6, 7: 6}
    assert set(
        map(
            tuple,
            embedding_groups(add_conflicting_columns(table(spark, rows))).collect(),
        )
    ) == {
        (
            vec_id,
            int(vec_id in expected_groups),
            expected_groups.get(vec_id, vec_id),
            vec_id not in (2, 7),
        )
        for vec_id, _, _ in rows
    }


def test_empty_table(spark):
    assert embedding_groups(table(spark, [])).collect() == []


def test_query_on_sample_data_with_injected_near_duplicates(
    spark, sample_root, tmp_path
):
    input_table = pq.read_table(sample_root / "sf0.001" / "embeddings.parquet")
    originals = normalize_vectors(np.array(input_table["embedding"].to_pylist()))
    rng = np.random.default_rng(7)
    vectors = np.vstack(
        [
            originals,
            *(rotate_vectors(originals, cosine, rng) for cosine in (0.99, 0.97, 0.9)),
        ]
    )
    labels = np.tile(input_table["label"], 4)
    table(spark, zip(range(len(labels)), vectors, labels)).write.parquet(
        str(tmp_path / "embeddings.parquet")
    )
    actual = (
        queries.near_duplicate_embeddings(spark, str(tmp_path))
        .orderBy("vec_id")
        .toArrow()["n_links"]
        .to_numpy()
    )
    expected = brute_force_duplicates(vectors, labels).sum(axis=1)
    assert (
        actual <= expected
    ).all() and actual.sum() >= 0.999 * expected.sum() > 5 * len(originals)
