"""Compression-based language identification.

A text compresses best with a dictionary of its own language. Each language gets a zstandard
raw-content dictionary, which is sample text in that language that the compressor can back-reference.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    row_number,
    when,
    xxhash64,
)

from logtally.llm.arrays import (
    lengths_to_offsets,
    pack_bytes,
    pack_struct,
    row_sums,
    unpack_bytes,
)
from logtally.llm.batches import map_blocks, sanitize_text, with_struct_fields
from logtally.llm.training import is_sample_candidate
from logtally.storage import materialize, releasing_steps

UNDETERMINED = "und"
_COMPRESSION_LEVEL = 3
# Compress long texts in slices; otherwise they soon back-reference themselves instead of the dictionary.
_SLICE_BYTES = 4096
# Softmax temperature: saving this many bytes makes a language e times as likely.
_BYTES_PER_NAT = 3.0


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier with one compression dictionary per language."""

    dictionaries: dict[str, bytes]

    def identify(self, documents: DataFrame, min_margin: float = 0.01) -> DataFrame:
        """Add ``best_language``, its ``score`` from 0 to 1, its ``margin``, and the accepted ``language``.

        The best language compresses the full text to the fewest bytes, with ties broken by name.
        The margin is the fraction of bytes saved relative to the runner-up, or 1 if there is no
        runner-up. Below ``min_margin`` the prediction is rejected and ``language`` is ``und``.

        Null texts and texts without letters are ``und`` with score and margin 0, as are all rows if
        the model has no languages. Each row is classified by its text alone, so null or duplicate
        ids have no effect. Empty input yields an empty result.
        """
        schema = "best_language string, score double, margin double"
        prediction = map_blocks(
            self._guess, schema, sanitize_text("text"), _has_letter()
        )
        accepted_language = when(
            col("margin") >= min_margin, col("best_language")
        ).otherwise(UNDETERMINED)
        return with_struct_fields(
            documents, prediction, "best_language", "score", "margin"
        ).withColumn("language", accepted_language)

    @cached_property
    def _compressors(self) -> dict[str, Callable[[bytes], bytes]]:
        """Compression functions by language, built lazily in each task because compressors cannot be pickled."""
        compressors = {}
        for language, content in sorted(self.dictionaries.items()):
            dictionary = zstandard.ZstdCompressionDict(
                content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
            )
            dictionary.precompute_compress(level=_COMPRESSION_LEVEL)
            compressors[language] = zstandard.ZstdCompressor(
                level=_COMPRESSION_LEVEL, dict_data=dictionary
            ).compress
        return compressors

    def _guess(self, texts: pa.Array, has_letter: pa.Array) -> pa.Array:
        is_classifiable = np.asarray(has_letter) & bool(self.dictionaries)
        sizes = (
            self._compressed_sizes(texts)
            if self.dictionaries
            else np.ones((len(texts), 1))
        )
        sorted_sizes = np.sort(
            np.column_stack([sizes, np.full(len(texts), np.inf)]), axis=1
        )
        score = 1 / np.exp((sorted_sizes[:, :1] - sorted_sizes) / _BYTES_PER_NAT).sum(
            axis=1
        )
        margin = 1 - sorted_sizes[:, 0] / np.maximum(sorted_sizes[:, 1], 1)
        labels = pa.array([*self._compressors, UNDETERMINED])
        best_language = labels.take(
            np.where(is_classifiable, sizes.argmin(axis=1), len(labels) - 1)
        )
        return pack_struct(
            best_language=best_language,
            score=score * is_classifiable,
            margin=margin * is_classifiable,
        )

    def _compressed_sizes(self, texts: pa.Array) -> np.ndarray:
        data, offsets = unpack_bytes(_normalize_letters(texts))
        content = memoryview(data)
        slices = [
            content[start : min(start + _SLICE_BYTES, text_end)]
            for text_start, text_end in pairwise(offsets.tolist())
            for start in range(text_start, text_end, _SLICE_BYTES)
        ]
        slice_offsets = lengths_to_offsets(-(-np.diff(offsets) // _SLICE_BYTES))
        sizes = [
            np.fromiter(map(len, map(compress, slices)), np.int64)
            for compress in self._compressors.values()
        ]
        return np.column_stack(
            [row_sums(slice_sizes, slice_offsets) for slice_sizes in sizes]
        )


@releasing_steps()
def fit_languages(
    documents: DataFrame, max_rows: int = 256, max_languages: int = 1000, seed: int = 0
) -> LanguageModel:
    """Fit a model on a seeded sample of at most ``max_rows`` full texts for each language in ``lang``.

    Each language is sampled from its distinct texts, so duplicates count once. Only hashes are
    shuffled to select the sample. Raises ``ValueError`` if there are more than ``max_languages``
    languages. Rows with a null ``lang`` or without letters are ignored.
    """
    texts_df = documents.filter(col("lang").isNotNull() & _has_letter()).select(
        "lang", "text"
    )
    texts_df = texts_df.withColumn("draw", xxhash64(lit(seed), "text"))
    hashes_df = materialize(texts_df.drop("text").distinct())
    counts_df = materialize(hashes_df.groupBy("lang").count())
    if counts_df.count() > max_languages:
        raise ValueError(
            f"lang has more than {max_languages} values; raise max_languages if they are all meant"
        )
    sampled_hashes_df = (
        hashes_df.join(broadcast(counts_df), "lang")
        .filter(is_sample_candidate(col("draw"), max_rows, col("count")))
        .withColumn(
            "rank", row_number().over(Window.partitionBy("lang").orderBy("draw"))
        )
        .filter(col("rank") <= max_rows)
    )
    sample_df = texts_df.join(
        broadcast(sampled_hashes_df), ["lang", "draw"], "left_semi"
    ).distinct()
    rows = sorted(
        sample_df.select(
            "lang",
            "draw",
            map_blocks(_normalize_letters, "binary", sanitize_text("text")),
        ).collect()
    )
    return LanguageModel(
        {
            lang: b" ".join(row[2] for row in lang_rows)
            for lang, lang_rows in groupby(rows, itemgetter(0))
        }
    )


def _has_letter() -> Column:
    return coalesce(col("text").rlike(r"\p{L}"), lit(False))


def _normalize_letters(texts: pa.Array) -> pa.Array:
    """Lowercase the texts and collapse each run of ASCII non-letters into a single space."""
    data, offsets = unpack_bytes(pc.utf8_lower(texts))
    is_letter = (data >= 0x80) | ((data >= ord("a")) & (data <= ord("z")))
    follows_letter = np.concatenate([[False], is_letter])
    follows_letter[offsets] = False
    keep_mask = is_letter | follows_letter[:-1]
    return pack_bytes(
        np.where(is_letter, data, np.uint8(0x20))[keep_mask],
        lengths_to_offsets(row_sums(keep_mask, offsets)),
    )
