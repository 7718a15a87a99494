"""MinHash signatures, LSH banding, and candidate pair verification.

The sequential test is BayesLSH-Lite (Satuluri and Parthasarathy, "Bayesian Locality Sensitive
Hashing for Fast Similarity Search", 2012): compare a batch of hashes, prune the pair if the posterior
probability of reaching the threshold is too low, and otherwise continue with the next batch.
"""

from __future__ import annotations

import math
from fractions import Fraction
from functools import partial
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa

from logtally.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    mix64,
    pack_bytes,
    pack_lists,
    pack_struct,
    concat_ranges,
    row_sums,
    find_run_offsets,
    unpack_bytes,
)
from logtally.llm.linking import PairPredicate
from logtally.llm.words import shingle_sets

HASHES, _BATCH = 256, 32
SKETCH_SCHEMA = "n_shingles bigint, digest struct<high: bigint, low: bigint>, bands array<bigint>, signature binary"


class MinHash:
    """Finds texts whose sets of ``width``-word shingles have a Jaccard similarity of at least ``threshold``.

    The false negative rate for a pair exactly at the threshold is at most ``miss_probability``, split
    evenly between banding and pruning. The rate is far lower for more similar pairs.
    """

    def __init__(
        self,
        width: int = 5,
        threshold: float = 0.8,
        miss_probability: float = 1e-4,
        seed: int = 0,
    ) -> None:
        if width < 1 or not 0 < threshold < 1 or not 0 < miss_probability < 1:
            raise ValueError(
                "width must be at least 1, and threshold and miss_probability between 0 and 1"
            )
        self.width = width
        self.threshold = Fraction(threshold).limit_denominator(10**6)
        self.bands, self.band_rows = _choose_band_params(
            threshold, miss_probability / 2
        )
        self.least_matches = _min_match_thresholds(threshold, miss_probability / 2)
        self.multipliers = (
            np.random.default_rng(seed).integers(1 << 32, size=HASHES, dtype=np.uint32)
            | 1
        )

    def sketch(self, texts: pa.Array) -> pa.Array:
        """Compute each text's shingle count, 128-bit shingle set digest, LSH band keys and signature."""
        shingles, offsets = shingle_sets(texts, self.width)
        high, low = (
            row_sums(values, offsets, np.uint64).view(np.int64)
            for values in (shingles, mix64(shingles))
        )
        min_hashes = self._minima(shingles, offsets)
        band_keys = np.arange(self.bands, dtype=np.uint64)
        for row in range(self.band_rows):
            band_keys = mix64(
                band_keys * GOLDEN_GAMMA
                + min_hashes[:, row * self.bands : (row + 1) * self.bands]
            )
        row_offsets = np.arange(len(texts) + 1)
        return pack_struct(
            n_shingles=np.diff(offsets),
            digest=pack_struct(high=high, low=low),
            bands=pack_lists(
                band_keys.ravel().view(np.int64), row_offsets * self.bands
            ),
            signature=pack_bytes(
                _truncate_to_byte(min_hashes).ravel(), row_offsets * HASHES
            ),
        )

    def shingles(self, texts: pa.Array) -> pa.Array:
        """Return the hashes of each text's distinct shingles."""
        shingles, offsets = shingle_sets(texts, self.width)
        return pack_lists(shingles.view(np.int64), offsets)

    def signature_test(self, signatures: pa.Array) -> PairPredicate:
        """Return a predicate that accepts pairs whose signatures don't rule out reaching the threshold."""
        return partial(self._plausible, unpack_bytes(signatures)[0].reshape(-1, HASHES))

    def exact_test(self, texts: pa.Array) -> PairPredicate:
        """Return a predicate that accepts pairs that pass pruning and whose exact Jaccard similarity meets the threshold."""
        shingles, offsets = shingle_sets(texts, self.width)
        signatures = _truncate_to_byte(self._minima(shingles, offsets))
        sizes = np.diff(offsets)

        def verify_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            is_match = (
                self._plausible(signatures, left, right)
                & (sizes[left] > 0)
                & (sizes[right] > 0)
            )
            left, right = left[is_match], right[is_match]
            intersection = _intersection_sizes(shingles, offsets, left, right)
            union = sizes[left] + sizes[right] - intersection
            is_match[is_match] = (
                intersection * self.threshold.denominator
                >= union * self.threshold.numerator
            )
            return is_match

        return verify_pairs

    def _minima(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute the minimum of each set under every permutation.

        Shingles are already hashed, so a multiplication is a good enough permutation.
        """
        non_empty = np.flatnonzero(np.diff(offsets))
        values = shingles.astype(np.uint32) | 1
        starts = offsets[non_empty]
        min_hashes = np.zeros((len(offsets) - 1, HASHES), np.uint32)
        min_hashes[non_empty] = np.array(
            [
                np.minimum.reduceat(values * multiplier, starts)
                for multiplier in self.multipliers
            ]
        ).T
        return min_hashes

    def _plausible(
        self, signatures: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        candidates = np.arange(len(left))
        matches = np.zeros(len(left), np.int64)
        for batch, min_matches in zip(
            signatures.reshape(len(signatures), -1, _BATCH).swapaxes(0, 1),
            self.least_matches,
        ):
            matches += np.count_nonzero(
                batch[left[candidates]] == batch[right[candidates]], axis=1
            )
            candidates = candidates[matches >= min_matches]
            matches = matches[matches >= min_matches]
            if not len(candidates):
                break
        is_candidate = np.zeros(len(left), bool)
        is_candidate[candidates] = True
        return is_candidate


def _truncate_to_byte(min_hashes: np.ndarray) -> np.ndarray:
    """Reduce each hash to one byte, which is enough to compare signatures: distinct values collide 1 time in 256."""
    return ((min_hashes * np.uint32(0x9E3779B1)) >> 24).astype(np.uint8)


def _choose_band_params(threshold: float, miss_probability: float) -> tuple[int, int]:
    """Return (bands, rows per band) for the longest bands that fit in a signature and satisfy ``miss_probability``."""
    for rows in range(_BATCH, 0, -1):
        bands = math.log(miss_probability) / math.log1p(-(threshold**rows))
        if bands <= HASHES // rows:
            return math.ceil(bands), rows
    raise ValueError(
        f"{HASHES} hashes cannot find a similarity of {threshold} that reliably"
    )


def _min_match_thresholds(threshold: float, miss_probability: float) -> list[int]:
    """Return the minimum number of matches a pair needs after each batch to avoid being pruned.

    With a uniform prior and ``m`` matches in ``n`` hashes, the posterior probability of a match rate of
    at least ``p`` equals the probability of at most ``m`` successes in ``n + 1`` trials at rate ``p``.
    Dividing it by ``1 - p`` bounds the probability that a pair at the threshold has so few matches.
    """
    match_rate = threshold + (1 - threshold) / 256
    posterior_cutoff = miss_probability * (1 - match_rate) / (HASHES // _BATCH)
    min_matches = []
    for n in range(_BATCH, HASHES + 1, _BATCH):
        binomial_pmf = (
            math.comb(n + 1, m) * match_rate**m * (1 - match_rate) ** (n + 1 - m)
            for m in range(n + 1)
        )
        min_matches.append(
            sum(posterior < posterior_cutoff for posterior in accumulate(binomial_pmf))
        )
    return min_matches


def _intersection_sizes(
    values: np.ndarray, offsets: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the intersection size of each pair of sorted, non-empty sets.

    Consecutive pairs with the same left set are looked up in one batch.
    """
    counts = np.zeros(len(left), np.int64)
    for start, stop in pairwise(find_run_offsets(left).tolist()):
        left_values = values[offsets[left[start]] : offsets[left[start] + 1]]
        right_indices = right[start:stop]
        sizes = offsets[right_indices + 1] - offsets[right_indices]
        right_values = values[concat_ranges(offsets[right_indices], sizes)]
        counts[start:stop] = row_sums(
            left_values.take(np.searchsorted(left_values, right_values), mode="clip")
            == right_values,
            lengths_to_offsets(sizes),
        )
    return counts
