"""Find and collapse periodic runs (consecutively repeated word sequences) in text.

A run spans at least two periods, so each of its words occurs at least twice in it. A segment of text
can therefore be split at any word that occurs only once, which may make other words unique in turn.
A few passes eliminate ordinary prose, and only the remaining segments are scanned at every lag.
Each text is processed within its input partition, without a shuffle.
"""

from __future__ import annotations

from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, inline, lit, size, struct, when

from logtally.llm.arrays import (
    lengths_to_offsets,
    enable_memory_reuse,
    pack_bytes,
    pack_lists,
    pack_struct,
    concat_ranges,
    row_sums,
    offsets_to_row_indices,
    find_run_offsets,
    sort_with_indices,
    unpack_bytes,
)
from logtally.llm.batches import split_into_blocks, map_blocks, with_struct_fields
from logtally.llm.words import word_spans

_RESULT_SCHEMA = "n_words bigint, runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed binary"
# Cap splitting work at this multiple of a block's word count. Adversarial text can lose just one word per pass.
_SPLIT_WORK_FACTOR = 64
_PROBES_PER_BATCH = 1 << 18


def find_runs(documents: DataFrame, min_words: int = 12) -> DataFrame:
    """Add ``n_words``, ``runs`` and ``collapsed`` columns, computed over each document's full text.

    Words are delimited by spaces and U+0009 to U+000D, indexed from 0 and compared exactly. A run has a
    ``start``, a ``length`` and a minimal ``period``: words one period apart are equal, the run cannot be
    extended in either direction, and its length is at least ``min_words`` and twice the period. Runs may
    overlap or nest, and are sorted by start and then period. The collapsed text drops the words after
    each run's first period and joins the rest with single spaces.

    Null and blank texts have no words and no runs, and collapse to an empty string. Each result depends
    only on the row's text, so null or duplicate ids have no effect. Empty input gives empty output.
    """
    if min_words < 2:
        raise ValueError(f"min_words must be at least 2, not {min_words}")
    result_col = map_blocks(
        partial(_collapse_batch, min_words),
        _RESULT_SCHEMA,
        coalesce(col("text").cast("binary"), lit(b"")),
    )
    collapsed_df = with_struct_fields(
        documents, result_col, "n_words", "runs", "collapsed"
    )
    return collapsed_df.withColumn("collapsed", col("collapsed").cast("string"))


def collapse_runs(documents: DataFrame, min_words: int = 12) -> DataFrame:
    """Replace ``text`` with the collapsed text where ``find_runs`` finds a run, preserving all other columns."""
    runs_df = find_runs(
        documents.select("text", struct("*").alias("document")), min_words
    )
    text_col = when(size("runs") > 0, col("collapsed")).otherwise(col("text"))
    return runs_df.select(inline(array(col("document").withField("text", text_col))))


def find_candidate_segments(
    word_ids: np.ndarray, offsets: np.ndarray, min_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word positions and offsets of the segments that may contain a run.

    Each pass splits all segments at their unique words and finalises those that have none. If the work
    budget runs out first, the remaining segments are kept as is, which slows the scan but loses no runs.
    """
    positions = np.arange(len(word_ids))
    final_segments = []
    budget = _SPLIT_WORK_FACTOR * len(word_ids)
    while len(positions):
        lengths = np.diff(offsets)
        segment_ids = offsets_to_row_indices(offsets)
        keys, order = sort_with_indices(
            segment_ids * len(word_ids) + word_ids[positions]
        )
        group_offsets = find_run_offsets(keys)
        is_unique = np.zeros(len(positions), bool)
        is_unique[order[group_offsets[:-1][np.diff(group_offsets) == 1]]] = budget > 0
        is_final = row_sums(is_unique, offsets) == 0
        final_segments.append(
            np.column_stack([positions.take(offsets[:-1], mode="clip"), lengths])[
                is_final & (lengths >= min_words)
            ]
        )

        remaining = np.flatnonzero(~is_unique & ~is_final[segment_ids])
        lengths = np.diff(
            find_run_offsets(
                remaining - np.arange(len(remaining)), segment_ids[remaining]
            )
        )
        budget -= len(positions)
        positions = positions[remaining[np.repeat(lengths >= min_words, lengths)]]
        offsets = lengths_to_offsets(lengths[lengths >= min_words])
    starts, lengths = np.concatenate([np.zeros((0, 2), np.int64), *final_segments]).T
    return concat_ranges(starts, lengths), lengths_to_offsets(lengths)


def scan_lags(word_ids: np.ndarray, offsets: np.ndarray, min_words: int) -> np.ndarray:
    """Return the starts, lengths and minimal periods of the runs within segments of word ids.

    A run has a minimum number of consecutive words that equal the word one period later. Each lag is
    probed only at that stride, and matching probes are extended in both directions. Multiples of a
    period find the same span, so results are deduplicated by keeping the smallest lag.
    """
    lengths = np.diff(offsets)
    boundary_indices = np.arange(len(offsets))
    lce = _LongestCommonExtension(
        np.insert(word_ids, offsets, word_ids.max(initial=0) + 1 + boundary_indices)
    )
    segment_ids = np.repeat(boundary_indices[:-1], lengths // 2)
    lags = concat_ranges(1, lengths // 2)
    strides = np.maximum(lags, min_words - lags)
    probe_counts = (lengths[segment_ids] - lags) // strides

    run_batches = [np.zeros((3, 0), np.int64)]
    for batch_start, batch_end in pairwise(
        split_into_blocks(lengths_to_offsets(probe_counts), _PROBES_PER_BATCH)
    ):
        scan_ids = np.repeat(
            np.arange(batch_start, batch_end), probe_counts[batch_start:batch_end]
        )
        positions = (offsets + boundary_indices)[segment_ids[scan_ids]] + concat_ranges(
            1, probe_counts[batch_start:batch_end]
        ) * strides[scan_ids]
        is_match = lce.words[positions] == lce.words[positions + lags[scan_ids]]
        scan_ids = scan_ids[is_match]
        positions = positions[is_match]
        backward_lengths = lce.equal_before(positions, lags[scan_ids])
        is_first_probe = backward_lengths < strides[scan_ids]
        scan_ids = scan_ids[is_first_probe]
        starts = (positions - backward_lengths)[is_first_probe]
        match_lengths = lce.equal_from(starts, lags[scan_ids])
        runs = np.array(
            [
                starts - segment_ids[scan_ids] - 1,
                match_lengths + lags[scan_ids],
                lags[scan_ids],
            ]
        )
        run_batches.append(runs[:, match_lengths >= strides[scan_ids]])
    runs = np.hstack(run_batches)
    runs = runs[:, np.lexsort(runs[::-1])]
    return runs[:, find_run_offsets(runs[0], runs[1])[:-1]]


class _LongestCommonExtension:
    """Answer longest common extension queries using exact ranks for all spans of 1, 2, 4, ... words.

    Uses prefix doubling (Karp, Miller and Rosenberg, 1972). The first and last words must be unique sentinels.
    """

    def __init__(self, word_ids: np.ndarray) -> None:
        self.words, self._names = word_ids, [word_ids]
        while True:
            ranks = self._names[-1].astype(np.int64)
            width = 1 << len(self._names) - 1
            keys, order = sort_with_indices(
                ranks * (ranks.max() + 1)
                + ranks.take(np.arange(len(ranks)) + width, mode="clip")
            )
            group_offsets = find_run_offsets(keys)
            if len(group_offsets) > len(ranks):
                break
            self._names.append(np.empty(len(ranks), np.int32))
            self._names[-1][order] = offsets_to_row_indices(group_offsets)

    def equal_from(self, positions: np.ndarray, lags: np.ndarray) -> np.ndarray:
        """Count the consecutive words starting at each position that equal the word one lag later."""
        ends = positions.copy()
        for level, ranks in reversed(list(enumerate(self._names))):
            ends += (ranks[ends] == ranks[ends + lags]) * (1 << level)
        return ends - positions

    def equal_before(self, positions: np.ndarray, lags: np.ndarray) -> np.ndarray:
        """Count the consecutive words immediately before each position that equal the word one lag later."""
        starts = positions.copy()
        for level, ranks in reversed(list(enumerate(self._names))):
            candidate_starts = np.maximum(starts - (1 << level), 0)
            starts = np.where(
                ranks[candidate_starts] == ranks[candidate_starts + lags],
                candidate_starts,
                starts,
            )
        return positions - starts


def _collapse_batch(min_words: int, texts: pa.Array) -> pa.Array:
    enable_memory_reuse()
    data, text_offsets = unpack_bytes(texts)
    word_starts, word_lengths, word_offsets = word_spans(data, text_offsets)
    gaps_and_words = pack_bytes(
        data, np.append(0, np.column_stack([word_starts, word_starts + word_lengths]))
    )
    words = gaps_and_words.take(np.arange(1, len(gaps_and_words), 2))
    word_ids = words.dictionary_encode().indices.to_numpy()

    positions, segment_offsets = find_candidate_segments(
        word_ids, word_offsets, min_words
    )
    runs = scan_lags(word_ids[positions], segment_offsets, min_words)
    runs[0] = positions[runs[0]]
    starts, lengths, periods = runs[:, np.lexsort((runs[2], runs[0]))]
    run_offsets = np.searchsorted(starts, word_offsets)

    start_counts, end_counts = (
        np.bincount(starts + offsets, minlength=len(word_ids) + 1)
        for offsets in (periods, lengths)
    )
    keep_mask = np.cumsum(start_counts - end_counts)[:-1] == 0
    run_structs = pack_struct(
        start=starts - word_offsets[offsets_to_row_indices(run_offsets)],
        length=lengths,
        period=periods,
    )
    retained_words = pack_lists(
        words.filter(keep_mask), lengths_to_offsets(row_sums(keep_mask, word_offsets))
    )
    return pack_struct(
        n_words=np.diff(word_offsets),
        runs=pack_lists(run_structs, run_offsets),
        collapsed=pc.binary_join(retained_words, b" "),
    )
