"""Tokenize a batch of texts into 64-bit word and shingle hashes.

A word is a run of bytes other than ASCII whitespace (space and U+0009 to U+000D). Only A to Z are lowercased.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa

from logtally.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    hash_slices,
    mix64,
    concat_ranges,
    row_sums,
    unpack_bytes,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def word_spans(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start and length of every word, and the per-text offsets into those arrays."""
    is_word_byte = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    is_continuation = np.zeros(len(data) + 1, bool)
    is_continuation[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
    is_continuation[offsets] = False
    starts = np.flatnonzero(is_word_byte & ~is_continuation[:-1])
    ends = np.flatnonzero(is_word_byte & ~is_continuation[1:])
    return starts, ends + 1 - starts, np.searchsorted(starts, offsets)


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of every word in order, and the per-text offsets into the hashes."""
    data, offsets = unpack_bytes(texts)
    starts, lengths, word_offsets = word_spans(data, offsets)
    lowercased = data | ((data >= ord("A")) & (data <= ord("Z"))) * np.uint8(0x20)
    return hash_slices(lowercased, starts, lengths), word_offsets


def shingle_hashes(
    words: np.ndarray, offsets: np.ndarray, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Hash every run of ``shingle_size`` words in order. A shorter, non-empty text yields one shingle."""
    word_counts = np.diff(offsets)
    padded_starts = offsets[:-1] + np.arange(len(word_counts)) * shingle_size
    padded = np.zeros(len(words) + (len(word_counts) + 1) * shingle_size, np.uint64)
    padded[concat_ranges(padded_starts, word_counts)] = words
    rolling_hashes = padded[:-shingle_size].copy()
    for step in range(1, shingle_size):
        rolling_hashes *= GOLDEN_GAMMA
        rolling_hashes += padded[step : step - shingle_size]
    shingle_counts = np.maximum(word_counts - shingle_size + 1, word_counts > 0)
    return mix64(
        rolling_hashes[concat_ranges(padded_starts, shingle_counts)]
    ), lengths_to_offsets(shingle_counts)


def distinct(values: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's distinct values in ascending order, and the new row offsets."""
    values = values.copy()
    for start, stop in pairwise(offsets.tolist()):
        values[start:stop].sort()
    is_new = np.ones(len(values) + 1, bool)
    is_new[1:-1] = values[1:] != values[:-1]
    is_new[offsets] = True
    return values[is_new[:-1]], lengths_to_offsets(row_sums(is_new[:-1], offsets))


def shingle_sets(texts: pa.Array, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes in ascending order, and the per-text offsets."""
    return distinct(*shingle_hashes(*word_hashes(texts), shingle_size))
