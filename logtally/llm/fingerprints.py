"""Bottom-k fingerprints: the ``k`` smallest hashes of a text's word shingles.

The hashes are a uniform sample of the shingles, consistent across texts. Two fingerprints can therefore
estimate the overlap of their texts, and fingerprints of parts can be merged into that of the full text.
Estimates are exact below ``k`` shingles, and otherwise have an error of about ``1 / sqrt(k)``.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_union,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    explode_outer,
    get,
    row_number,
    size,
    sort_array,
    try_divide,
    when,
)

from logtally.llm.arrays import lengths_to_offsets, pack_lists, concat_ranges
from logtally.llm.batches import map_blocks, unique_column_name, sanitize_text
from logtally.llm.words import shingle_sets

_HASH_RANGE = 2.0**63


@dataclass(frozen=True)
class BottomKSketcher:
    """Builds and compares fingerprints of ``k`` hashes over shingles of ``width`` words.

    Fingerprints are comparable only if they were built with the same ``k`` and ``width``.

    A fingerprint is an ascending ``array<bigint>`` that depends only on the text. Null and blank
    texts have an empty fingerprint, and a text of fewer than ``width`` words is a single shingle.
    All methods except ``merge_parts`` return column expressions, so each row is evaluated
    independently of other rows and columns. A null fingerprint yields null.
    """

    k: int = 128
    width: int = 5

    def __post_init__(self) -> None:
        if self.k < 2 or self.width < 1:
            raise ValueError(
                f"k must be at least 2 and width at least 1, not {self.k} and {self.width}"
            )

    def of(self, text: Column | str) -> Column:
        """Compute the fingerprint of the full text."""
        return map_blocks(self._sketch, "array<bigint>", sanitize_text(text))

    def merge(self, left: Column | str, right: Column | str) -> Column:
        """Merge two fingerprints into the fingerprint of the union of their shingle sets."""
        return F.slice(sort_array(array_union(left, right)), 1, self.k)

    def merge_parts(
        self, parts_df: DataFrame, keys: Sequence[str], column: str = "fingerprint"
    ) -> DataFrame:
        """Merge fingerprints into one row per group of ``keys``, for example per book or per source.

        Parts of a text must overlap by ``width - 1`` words to reproduce its fingerprint exactly. Each
        task emits at most ``k`` distinct hashes per group, so groups can be arbitrarily large.
        Null keys form their own group, and null fingerprints are ignored.
        """
        hash_col = unique_column_name(parts_df, "hash")
        rank_col = unique_column_name(parts_df, "rank")
        hash_window = Window.partitionBy(*keys).orderBy(asc_nulls_last(hash_col))
        return (
            parts_df.select(*keys, explode_outer(column).alias(hash_col))
            .distinct()
            .withColumn(rank_col, row_number().over(hash_window))
            .filter(col(rank_col) <= self.k)
            .groupBy(*keys)
            .agg(sort_array(collect_list(hash_col)).alias(column))
        )

    def resemblance(self, left: Column | str, right: Column | str) -> Column:
        """Estimate the Jaccard similarity of two shingle sets; 1 if both are empty."""
        sample = self.merge(left, right)
        intersection = array_intersect(array_intersect(left, right), sample)
        return when(size(sample) == 0, 1.0).otherwise(size(intersection) / size(sample))

    def containment(self, part: Column | str, whole: Column | str) -> Column:
        """Estimate the fraction of ``part``'s shingles that also occur in ``whole``; 1 if ``part`` is empty.

        Only hashes up to the largest in ``whole``'s fingerprint can be looked up. If ``part`` is so
        much smaller that it has no hash in that range, the fraction is unknown and the result is null.
        """
        max_hash = get(whole, self.k - 1)
        sample = F.filter(part, lambda value: max_hash.isNull() | (value <= max_hash))
        fraction = try_divide(size(array_intersect(sample, whole)), size(sample))
        return when(size(part) == 0, 1.0).otherwise(fraction)

    def distinct_shingles(self, fingerprint: Column | str) -> Column:
        """Estimate the number of distinct shingles from the ``k``-th smallest hash (the KMV estimator)."""
        estimate = (self.k - 1) * _HASH_RANGE / get(fingerprint, self.k - 1)
        return coalesce(estimate, size(fingerprint).cast("double"))

    def _sketch(self, texts: pa.Array) -> pa.Array:
        hashes, offsets = shingle_sets(texts, self.width)
        lengths = np.minimum(np.diff(offsets), self.k)
        return pack_lists(
            (hashes[concat_ranges(offsets[:-1], lengths)] >> np.uint64(1)).view(
                np.int64
            ),
            lengths_to_offsets(lengths),
        )
