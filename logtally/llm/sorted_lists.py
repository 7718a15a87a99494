"""Top-k search within one shard of vectors, using the No Random Access (NRA) algorithm.

See Fagin, Lotem and Naor, "Optimal Aggregation Algorithms for Middleware" (2003). A shard is stored as
one sorted list per dimension. Query weights can have either sign, so the lists are scanned inward from
both ends. Every unread value lies between the two scan frontiers, which bounds every score.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np

from logtally.llm.arrays import to_padded_matrix

MAX_SCORE = 2**63 - 1
# The fractions of each list to scan before recomputing the score bounds.
_SCAN_DEPTHS = (1 / 64, 1 / 8, 1 / 2, 3 / 4, 7 / 8, 15 / 16, 31 / 32, 63 / 64, 1)
_QUERIES_PER_GROUP = 32
# Bounds are computed in floating point, so they are widened by this fraction of the largest possible score.
_ROUNDING_TOLERANCE = 1e-9


class SortedLists:
    """Per-dimension sorted lists for a shard of integer vectors, along with their scan state."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        self.ids = ids
        self.vectors = vectors
        self.depth = 0
        self._places = np.argsort(vectors, axis=0)
        self._values = np.take_along_axis(vectors, self._places, 0).astype(np.float64)
        self._seen = np.zeros(vectors.shape)
        self._is_unseen = np.ones(vectors.shape)

    @property
    def is_exhausted(self) -> bool:
        return 2 * self.depth >= len(self.ids)

    def read(self, fraction: float) -> None:
        """Advance the scan from both ends until ``fraction`` of every list has been read."""
        size = len(self.ids)
        depth = math.ceil(fraction * len(self.ids) / 2)
        entries = np.r_[self.depth : depth, size - depth : size - self.depth]
        np.put_along_axis(self._seen, self._places[entries], self._values[entries], 0)
        np.put_along_axis(self._is_unseen, self._places[entries], 0, 0)
        self.depth = depth

    def bounds(
        self, queries: np.ndarray, candidates: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return lower and upper score bounds for each query (rows) and candidate (columns)."""
        weights = queries.astype(np.float64)
        dims = slice(queries.shape[1])
        frontiers = self._values.take(
            [self.depth, len(self.ids) - 1 - self.depth], axis=0, mode="clip"
        )[:, dims]
        partial_scores = weights @ self._seen[candidates, dims].T
        is_unseen = self._is_unseen[candidates, dims].T
        tolerance = (
            _ROUNDING_TOLERANCE
            * np.abs(weights)
            @ np.abs(self._values[[0, -1], dims]).max(axis=0)[:, None]
        )
        extremes = weights * frontiers[0], weights * frontiers[1]
        return (
            partial_scores + np.minimum(*extremes) @ is_unseen - tolerance,
            partial_scores + np.maximum(*extremes) @ is_unseen + tolerance,
        )


class _QueryGroup(NamedTuple):
    """A group of active queries and the candidate vectors that may still reach the top k for any of them."""

    rows: np.ndarray
    queries: np.ndarray
    candidates: np.ndarray


class TopKScores:
    """Running top-``k`` ``ids`` and ``scores`` for each query across shards. ``is_filled`` marks the occupied slots."""

    def __init__(
        self, query_ids: np.ndarray, values: np.ndarray, offsets: np.ndarray, k: int
    ) -> None:
        self.query_ids = query_ids
        self._values = values
        self._bounds = offsets
        self._k = k
        self.ids, self.scores = np.zeros((2, len(query_ids), k), np.int64)
        self.is_filled = np.zeros((len(query_ids), k), bool)

    def search(self, shard: SortedLists) -> None:
        """Scan a shard until every query's top k is determined, and merge the matches into the running results."""
        groups, all_candidates = [], np.arange(len(shard.ids))
        for start in range(0, len(self.query_ids), _QUERIES_PER_GROUP):
            offsets = self._bounds[start : start + _QUERIES_PER_GROUP + 1]
            queries = to_padded_matrix(
                self._values,
                offsets,
                min(np.diff(offsets).max(), shard.vectors.shape[1]),
            )
            groups.append(
                _QueryGroup(start + np.arange(len(queries)), queries, all_candidates)
            )
        for fraction in _SCAN_DEPTHS:
            if not groups:
                return
            shard.read(fraction)
            groups[0] = self._narrow(groups[0], shard)
            # Skip pruning the other groups while the bounds eliminate few candidates for the first one.
            if len(groups[0].candidates) < 0.9 * len(all_candidates):
                groups[1:] = [self._narrow(group, shard) for group in groups[1:]]
            groups = [group for group in groups if len(group.rows)]

    def _narrow(self, group: _QueryGroup, shard: SortedLists) -> _QueryGroup:
        """Prune candidates that cannot reach a query's k-th best lower bound, and finalize queries with at most k left."""
        rows, queries, candidates = group
        lower, upper = shard.bounds(queries, candidates)
        is_self_match = self.query_ids[rows, None] == shard.ids[candidates]
        lower[is_self_match] = -np.inf
        current_scores = np.where(self.is_filled[rows], self.scores[rows], -np.inf)
        threshold = np.minimum(
            np.partition(np.hstack([current_scores, lower]), -self._k, axis=1)[
                :, [-self._k]
            ],
            MAX_SCORE,
        )
        may_qualify = (
            (upper >= threshold) | (threshold <= -MAX_SCORE)
        ) & ~is_self_match
        free_slots = np.maximum(
            self._k
            - (self.is_filled[rows] & (current_scores >= threshold)).sum(axis=1),
            0,
        )
        is_done = (may_qualify.sum(axis=1) <= free_slots) | shard.is_exhausted

        needs_scoring = may_qualify[is_done].any(axis=0)
        scores = _exact_scores(
            queries[is_done],
            shard.vectors[candidates[needs_scoring], : queries.shape[1]],
        )
        self._take_in(
            rows[is_done],
            shard.ids[candidates[needs_scoring]],
            scores,
            may_qualify[np.ix_(is_done, needs_scoring)],
        )
        return _QueryGroup(
            rows[~is_done],
            queries[~is_done],
            candidates[may_qualify[~is_done].any(axis=0)],
        )

    def _take_in(
        self,
        rows: np.ndarray,
        ids: np.ndarray,
        scores: np.ndarray,
        qualifies: np.ndarray,
    ) -> None:
        state_arrays = self.ids, self.scores, self.is_filled
        updates = np.broadcast_to(ids, scores.shape), scores, qualifies
        ids, scores, is_filled = combined = [
            np.hstack([state[rows], update])
            for state, update in zip(state_arrays, updates)
        ]
        top_indices = np.lexsort((ids, -scores, ~is_filled))[:, : self._k]
        for state, values in zip(state_arrays, combined):
            state[rows] = np.take_along_axis(values, top_indices, 1)


def _exact_scores(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Compute int64 inner products, clamping overflows, which are detected by comparing with a float estimate."""
    scores = queries @ vectors.T
    estimates = queries.astype(np.float64) @ vectors.T
    clamped = np.where(estimates > 0, MAX_SCORE, -MAX_SCORE)
    return np.where(
        np.abs(estimates - scores) < 2.0**62, np.maximum(scores, -MAX_SCORE), clamped
    )
