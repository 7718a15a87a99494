"""Suffix array and LCP array construction for one shard, and the minimizers that assign windows to shards.

A window is a fixed-length byte substring at any offset in a text. Its anchor is its minimizer hash.
"""

from __future__ import annotations

import sys
from typing import NamedTuple

import numpy as np

from logtally.llm.arrays import (
    GOLDEN_GAMMA,
    sliding_uint64,
    mix64,
    concat_ranges,
    sort_with_indices,
)

_MAX_PIECE_WINDOWS = 1024
_FIRST_DEPTH, _LANE = 5, 64


class Pieces(NamedTuple):
    """Runs of consecutive windows that share an anchor. ``recurs`` flags pieces in which the anchor repeats."""

    anchors: np.ndarray
    rows: np.ndarray
    starts: np.ndarray
    windows: np.ndarray
    recurs: np.ndarray


def split_by_anchor(data: np.ndarray, offsets: np.ndarray, window_size: int) -> Pieces:
    """Split the windows of each text into pieces by anchor, the minimum hash of a window's n-grams.

    The anchor depends only on the window's content, so identical windows get the same anchor at any
    position. Adjacent windows usually share an anchor (Schleimer, Wilkerson and Aiken, "Winnowing", 2003).
    """
    window_counts = np.maximum(np.diff(offsets) - window_size + 1, 0)
    if not window_counts.any():
        return Pieces(*np.zeros((4, 0), np.int64), np.zeros(0, bool))
    ngram_size = 1 << max(window_size // 3, 1).bit_length() - 1
    hashes = _ngram_hashes(data, ngram_size)
    minimizers = _sliding_minimum(hashes, window_size - ngram_size + 1)

    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1 : len(minimizers)] = minimizers[1:] != minimizers[:-1]
    is_boundary[offsets[:-1]] = is_boundary[offsets[:-1] + window_counts] = True
    boundaries = np.flatnonzero(is_boundary)
    has_repeat = np.zeros(len(boundaries), bool)
    repeat_positions = np.flatnonzero(
        (hashes[window_size - ngram_size :] == minimizers)
        & ~is_boundary[: len(minimizers)]
    )
    has_repeat[np.searchsorted(boundaries, repeat_positions) - 1] = True

    rows = np.searchsorted(offsets[:-1], boundaries[:-1], "right") - 1
    in_text = boundaries[:-1] < offsets[rows] + window_counts[rows]
    pieces_per_run = -(-np.diff(boundaries) // _MAX_PIECE_WINDOWS) * in_text
    run_ids = np.repeat(np.arange(len(pieces_per_run)), pieces_per_run)
    starts = boundaries[run_ids] + concat_ranges(0, pieces_per_run) * _MAX_PIECE_WINDOWS
    windows_per_piece = np.minimum(boundaries[run_ids + 1] - starts, _MAX_PIECE_WINDOWS)
    return Pieces(
        minimizers[starts].view(np.int64),
        rows[run_ids],
        starts,
        windows_per_piece,
        has_repeat[run_ids],
    )


def build_suffix_array(data: np.ndarray, max_depth: int = sys.maxsize) -> np.ndarray:
    """Return the start offsets of all suffixes in sorted order (Larsson and Sadakane, "Faster Suffix Sorting", 2007).

    Uses prefix doubling. Suffixes are first sorted by their leading five bytes. Each pass then doubles the
    depth and re-sorts only tied groups, by the rank of the suffix ``depth`` bytes ahead. Suffixes that share
    ``max_depth`` bytes may remain in any order, so long repeats need no more passes than short ones.
    """
    size, depth = len(data), _FIRST_DEPTH
    suffix_array = np.arange(size)
    ranks = np.empty(size, np.int64)
    positions = np.arange(size)
    keys = sliding_uint64(data, ">")[:size] >> np.uint64(64 - 8 * depth)
    while len(positions):
        keys, sort_indices = sort_with_indices(keys)
        suffixes = suffix_array.take(positions.take(sort_indices))
        suffix_array[positions] = suffixes
        # Within the last few bytes of the depth, end of data still compares equal to zero bytes.
        if depth - _FIRST_DEPTH >= max_depth:
            break
        is_group_start = np.ones(len(keys) + 1, bool)
        is_group_start[1:-1] = keys[1:] != keys[:-1]
        group_starts = np.maximum.accumulate(positions * is_group_start[:-1])
        ranks[suffixes] = group_starts

        tied = np.flatnonzero(~(is_group_start[:-1] & is_group_start[1:]))
        positions = positions.take(tied)
        next_suffixes = suffixes.take(tied) + depth
        next_ranks = ranks.take(next_suffixes, mode="clip") + depth
        # Suffixes that end within the current depth sort before longer ones, shortest first.
        past_end = np.flatnonzero(next_suffixes >= size)
        next_ranks[past_end] = size + depth - 1 - next_suffixes[past_end]
        keys = group_starts.take(tied) * (size + depth) + next_ranks
        depth = 2 * depth
    return suffix_array


def build_lcp_array(
    data: np.ndarray, suffix_array: np.ndarray, max_lcp: int = sys.maxsize
) -> np.ndarray:
    """Return each suffix's longest common prefix (LCP) length with its predecessor, capped at ``max_lcp``.

    In text order, the LCP drops by at most one per suffix, so each comparison resumes from there
    (Kasai et al., 2001). The scan is vectorized over many lanes, each covering a short range of the text.
    Suffixes tied at the cap are unordered, so a lane at the cap restarts from zero unless its next
    predecessor directly follows the previous one in the text.
    """
    size = len(data)
    predecessors = np.full(size, size)
    predecessors[suffix_array[1:]] = suffix_array[:-1]
    is_consecutive = predecessors == np.roll(predecessors, 1) + 1
    words = sliding_uint64(data).copy()
    lcp = np.empty(size, np.int64)
    lane_lcp = np.zeros(-(-size // _LANE), np.int64)
    for step in range(min(_LANE, size)):
        current = np.arange(step, size, _LANE)
        previous = predecessors[step::_LANE].copy()
        upper_bound = np.minimum(size - np.maximum(current, previous), max_lcp)
        lane_lcp = lane_lcp[: len(current)]
        lane_lcp = np.clip(lane_lcp - 1, 0, upper_bound) * (
            (lane_lcp < max_lcp) | is_consecutive[step::_LANE]
        )
        lanes = np.arange(len(current))
        lookahead = np.zeros((1, 1), np.int64)
        while len(lanes):
            # Compare eight bytes at a time, and widen the lookahead for the few lanes that keep matching.
            offsets = lane_lcp[lanes] + lookahead
            diff_bits = words.take(current[lanes] + offsets, mode="clip") ^ words.take(
                previous[lanes] + offsets, mode="clip"
            )
            matched = np.where(
                diff_bits,
                lookahead + (np.bitwise_count(diff_bits ^ (diff_bits - 1)) - 1 >> 3),
                8 * len(lookahead),
            )
            matched = np.minimum(matched.min(axis=0), upper_bound[lanes] - offsets[0])
            lane_lcp[lanes] += matched
            lanes = lanes[matched == 8 * len(lookahead)]
            lookahead = 8 * np.arange(min(4 * len(lookahead), _LANE))[:, None]
        lcp[step::_LANE] = lane_lcp
    return lcp[suffix_array]


def merge_runs(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge two sorted runs of records, each unique by ``window``, using binary search.

    If a window is in both runs, the record with the smaller ``place`` is kept. Returns the merged run
    and the dropped duplicates.
    """
    indices = np.searchsorted(left["window"], right["window"])
    in_both = left["window"].take(indices, mode="clip") == right["window"]
    left_matches = left[indices[in_both]]
    right_matches = right[in_both]
    merged = left.copy()
    keep_right = right_matches["place"] < left_matches["place"]
    merged[indices[in_both][keep_right]] = right_matches[keep_right]
    duplicates = np.concatenate(
        [
            left_matches[keep_right],
            right_matches[right_matches["place"] > left_matches["place"]],
        ]
    )
    return np.insert(merged, indices[~in_both], right[~in_both]), duplicates


def _ngram_hashes(data: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash every substring of ``ngram_size`` bytes. ``ngram_size`` must be a power of two."""
    width = min(ngram_size, 8)
    hashes = mix64(
        sliding_uint64(data)[: len(data) - width + 1] << np.uint64(64 - 8 * width)
    )
    while width < ngram_size:
        hashes = (
            hashes[:-width] * (GOLDEN_GAMMA + np.uint64(2 * width)) + hashes[width:]
        )
        width *= 2
    return hashes


def _sliding_minimum(values: np.ndarray, window_size: int) -> np.ndarray:
    width = 1
    while width < window_size:
        step = min(width, window_size - width)
        values = np.minimum(values[:-step], values[step:])
        width = width + step
    return values
