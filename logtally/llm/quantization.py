"""An inverted file index with product quantisation (IVF-PQ) for unit vectors.

Each vector is assigned to the inverted list of its nearest centroid, and its residual is encoded as one byte per
subspace (Jégou, Douze and Schmid, "Product Quantization for Nearest Neighbor Search", 2011). If the sample
is too small to train enough centroids, each centroid is a sum over several levels that cover disjoint
dimensions (Babenko and Lempitsky, "The Inverted Multi-Index", 2012), so the number of lists scales with the data.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np

from logtally.llm.arrays import to_padded_matrix, offsets_to_row_indices

_SUBSPACE, _CODES, _PASSES = 4, 256, 8
_ROWS_PER_CENTRE = 32
_TRIALS = 8192
_BLOCK_ROWS = 1024
# Build lookup tables for this many query vectors at a time so that they fit in the CPU cache.
_TABLE_ROWS = 128
# Allow for float32 rounding error in distances.
_ROUNDING_TOLERANCE = 1e-4


@dataclass(frozen=True)
class ProductQuantizationIndex:
    """An IVF-PQ index with ``centres`` per level, ``codebooks`` per subspace, and the number of lists to search (``probes``)."""

    centres: np.ndarray
    codebooks: np.ndarray
    probes: int

    @property
    def dimensions(self) -> int:
        return self.centres.shape[2]

    @property
    def lists(self) -> int:
        return self.centres.shape[1] ** len(self.centres)

    @cached_property
    def code_type(self) -> np.dtype:
        """The dtype of an encoded vector: its list id, reconstruction error and residual codes."""
        return np.dtype(
            [
                ("list", np.uint32),
                ("error", np.float32),
                ("codes", np.uint8, (len(self.codebooks),)),
            ]
        )

    def nearest_lists(self, vectors: np.ndarray) -> np.ndarray:
        """Return the ids of the lists to probe for each vector, starting with its assigned list."""
        return np.vstack(
            [
                self._nearest_lists(block.astype(np.float32))
                for block in _split_blocks(vectors)
            ]
        )

    def centres_of(self, list_ids: np.ndarray) -> np.ndarray:
        centre_indices = np.unravel_index(
            list_ids, [len(level) for level in self.centres]
        )
        return sum(
            level[indices] for level, indices in zip(self.centres, centre_indices)
        )

    def encode(self, vectors: np.ndarray, list_ids: np.ndarray) -> np.ndarray:
        """Encode vectors as ``code_type`` records relative to the centroids of the given lists."""
        subvectors = _split_subspaces(vectors - self.centres_of(list_ids))
        encoded = np.zeros(len(vectors), self.code_type)
        encoded["list"], encoded["codes"] = list_ids, np.transpose(
            list(map(_nearest_centroids, subvectors, self.codebooks))
        )
        encoded["error"] = np.linalg.norm(vectors - self.decode(encoded), axis=1)
        return encoded

    def decode(self, encoded: np.ndarray) -> np.ndarray:
        residuals = self.codebooks[np.arange(len(self.codebooks)), encoded["codes"]]
        return self.centres_of(encoded["list"]) + residuals.reshape(len(encoded), -1)

    def within_reach(
        self, encoded: np.ndarray, queries: np.ndarray, max_distance: float
    ) -> Iterator[tuple[slice, slice, np.ndarray]]:
        """Yield per-block masks of the encoded vectors (rows) that may be within ``max_distance`` of each query (columns).

        The distance to a reconstructed vector is a sum of table lookups. It differs from the true
        distance by at most the reconstruction error, so there are no false negatives.
        """
        list_ids, list_indices = np.unique(encoded["list"], return_inverse=True)
        centres = self.centres_of(list_ids)
        codes = encoded["codes"].T.astype(np.intp)
        thresholds = (
            (max_distance + encoded["error"]) ** 2
            + _ROUNDING_TOLERANCE
            - (self.decode(encoded) ** 2).sum(axis=1)
        )
        for columns in _make_slices(len(queries), _TABLE_ROWS):
            block = queries[columns].astype(np.float32)
            coarse_costs = (block**2).sum(axis=1) - 2 * centres @ block.T
            lookup_tables = (
                -2
                * self.codebooks
                @ np.ascontiguousarray(_split_subspaces(block).swapaxes(1, 2))
            )
            for rows in _make_slices(len(encoded), _BLOCK_ROWS):
                costs = coarse_costs[list_indices[rows]]
                for table, subspace_codes in zip(lookup_tables, codes[:, rows]):
                    costs += table.take(subspace_codes, axis=0)
                yield rows, columns, costs <= thresholds[rows, None]

    def _nearest_lists(self, vectors: np.ndarray) -> np.ndarray:
        """Find the nearest lists level by level. A pair of ranks (a, b) can only qualify if a * b <= probes."""
        list_ids = np.zeros((len(vectors), 1), np.int64)
        costs = np.zeros((len(vectors), 1), np.float32)
        for level in self.centres:
            nearest, level_costs = _smallest_k(
                _distance_costs(vectors, level), self.probes
            )
            rank_products = np.outer(
                np.arange(list_ids.shape[1]) + 1, np.arange(nearest.shape[1]) + 1
            )
            list_ranks, centre_ranks = np.nonzero(rank_products <= self.probes)
            best, costs = _smallest_k(
                costs[:, list_ranks] + level_costs[:, centre_ranks], self.probes
            )
            list_ids = np.take_along_axis(list_ids, list_ranks[best], 1) * len(
                level
            ) + np.take_along_axis(nearest, centre_ranks[best], 1)
        return list_ids


def normalize_vectors(
    values: np.ndarray, offsets: np.ndarray, dimensions: int
) -> np.ndarray:
    """L2-normalize finite, non-zero vectors, then truncate or pad them. Resizing never increases pairwise distances."""
    row_indices = offsets_to_row_indices(offsets)
    scaled = (
        values.astype(np.float64)
        / np.maximum.reduceat(np.abs(values), offsets[:-1])[row_indices]
    )
    return to_padded_matrix(
        scaled / np.sqrt(np.add.reduceat(scaled**2, offsets[:-1]))[row_indices],
        offsets,
        dimensions,
    )


def padded_dimensions(dimensions: int) -> int:
    """Round ``dimensions`` up to a multiple of the subspace size."""
    return math.ceil(dimensions / _SUBSPACE) * _SUBSPACE


def fit_index(
    sample: np.ndarray, total_rows: int, min_cosine: float, recall: float, seed: int
) -> ProductQuantizationIndex:
    """Train an index for ``total_rows`` vectors on a sample, with enough probes to reach ``recall`` at ``min_cosine``.

    Long lists need more lookups and short lists need more probes. Each list holds about 8 * cbrt(total_rows) vectors.
    """
    rng = np.random.default_rng(seed)
    sample = sample.astype(np.float32)
    num_lists = max(total_rows ** (2 / 3) / 8, 1)
    max_centres = max(len(sample) // _ROWS_PER_CENTRE, 2)
    num_levels = min(
        max(math.ceil(math.log(num_lists, max_centres)), 1), sample.shape[1]
    )
    # Centroids overfit their training vectors, so estimate the probe count on a holdout set.
    holdout_size = len(sample) // 4
    holdout = sample[: max(holdout_size, 1)]
    sample = sample[holdout_size:]
    centres = np.zeros(
        (
            num_levels,
            min(round(num_lists ** (1 / num_levels)), len(sample)),
            sample.shape[1],
        ),
        np.float32,
    )
    for level, dimensions in zip(
        centres, np.array_split(np.arange(sample.shape[1]), num_levels)
    ):
        level[:, dimensions] = _k_means(sample[:, dimensions], len(level), rng)

    coarse_index = ProductQuantizationIndex(centres, np.zeros(0), probes=1)
    codebook_sample = sample[: _CODES * _ROWS_PER_CENTRE]
    subspace_residuals = _split_subspaces(
        codebook_sample
        - coarse_index.centres_of(coarse_index.nearest_lists(codebook_sample)[:, 0])
    )
    codebooks = np.array(
        [
            _k_means(residuals, min(_CODES, len(codebook_sample)), rng)
            for residuals in subspace_residuals
        ]
    )
    return ProductQuantizationIndex(
        centres,
        codebooks,
        _estimate_num_probes(holdout, coarse_index, min_cosine, recall, rng),
    )


def _estimate_num_probes(
    sample: np.ndarray,
    index: ProductQuantizationIndex,
    min_cosine: float,
    recall: float,
    rng: np.random.Generator,
) -> int:
    """Estimate the probes needed for ``recall``, using pairs at ``min_cosine`` made by rotating sampled vectors toward others."""
    vectors, targets = sample[rng.integers(len(sample), size=(2, _TRIALS))]
    orthogonal = targets - vectors * (vectors * targets).sum(axis=1, keepdims=True)
    orthogonal /= np.maximum(np.linalg.norm(orthogonal, axis=1, keepdims=True), 1e-6)
    rotated = min_cosine * vectors + math.sqrt(1 - min_cosine**2) * orthogonal
    required_probes = np.full(_TRIALS, index.lists + 1)
    while (
        num_probes := int(np.quantile(required_probes, recall, method="higher"))
    ) > index.lists:
        index, unmatched = replace(
            index, probes=min(4 * index.probes, index.lists)
        ), np.flatnonzero(required_probes > index.lists)
        original_lists = index.nearest_lists(vectors[unmatched])
        rotated_lists = index.nearest_lists(rotated[unmatched])
        is_match = (original_lists == rotated_lists[:, :1]) | (
            rotated_lists == original_lists[:, :1]
        )
        required_probes[unmatched] = np.where(
            is_match.any(axis=1),
            is_match.argmax(axis=1) + 1,
            required_probes[unmatched],
        )
    return num_probes


def _k_means(
    points: np.ndarray, num_clusters: int, rng: np.random.Generator
) -> np.ndarray:
    points = np.ascontiguousarray(points)
    centres = points[rng.choice(len(points), num_clusters, replace=False)]
    for _ in range(_PASSES):
        assignments = _nearest_centroids(points, centres)
        sums = np.column_stack(
            [np.bincount(assignments, column, num_clusters) for column in points.T]
        )
        cluster_sizes = np.bincount(assignments, minlength=num_clusters)[:, None]
        centres = np.where(
            cluster_sizes > 0, sums / np.maximum(cluster_sizes, 1), centres
        ).astype(np.float32)
    return centres


def _nearest_centroids(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.concatenate(
        [
            _distance_costs(block, centres).argmin(axis=1)
            for block in _split_blocks(points)
        ]
    )


def _distance_costs(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return the squared distances to the centroids, minus each point's squared norm."""
    costs = points @ (-2 * centres.T)
    costs += (centres**2).sum(axis=1)
    return costs


def _smallest_k(costs: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and values of the ``k`` smallest costs in each row, in ascending order."""
    indices = np.argpartition(costs, min(k, costs.shape[1]) - 1, axis=1)[:, :k]
    indices = np.take_along_axis(
        indices, np.take_along_axis(costs, indices, 1).argsort(axis=1), 1
    )
    return indices, np.take_along_axis(costs, indices, 1)


def _split_subspaces(vectors: np.ndarray) -> np.ndarray:
    return (
        vectors.astype(np.float32).reshape(len(vectors), -1, _SUBSPACE).swapaxes(0, 1)
    )


def _make_slices(length: int, block_size: int) -> list[slice]:
    return [slice(start, start + block_size) for start in range(0, length, block_size)]


def _split_blocks(points: np.ndarray) -> list[np.ndarray]:
    return [points[rows] for rows in _make_slices(len(points), _BLOCK_ROWS)]
