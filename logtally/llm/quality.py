"""Classify document quality with a factorisation machine over hashed words, text statistics and metadata.

Each feature has a weight and a short vector of latent factors, and any two features interact through the
dot product of their factors (Rendle, "Factorization Machines", 2010). The pairwise interactions sum to half
the difference between the squared sum of the factors and their sum of squares, so scoring takes linear time.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, lit, pmod, xxhash64

from logtally.llm.arrays import (
    lengths_to_offsets,
    pack_lists,
    pack_struct,
    concat_ranges,
    row_sums,
    offsets_to_row_indices,
    find_run_offsets,
    sigmoid,
    unpack_bytes,
    unpack_lists,
)
from logtally.llm.batches import map_blocks, sanitize_text
from logtally.llm.training import sample_labelled_documents
from logtally.llm.words import distinct, shingle_hashes, word_hashes, word_spans
from logtally.storage import releasing_steps

# Feature index layout: word buckets, then metadata buckets, then text statistics.
WORD_BUCKETS, METADATA_BUCKETS = 1 << 13, 1 << 10
_STATISTICS_OFFSET = WORD_BUCKETS + METADATA_BUCKETS
_SYMBOLS = "".join(sorted(set(string.punctuation) - set(".,!?|")))
_CHARACTER_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    "\n",
    ".",
    ",",
    "!?",
    "|",
    _SYMBOLS,
)
_NUM_WORD_STATISTICS = 10
NUM_FEATURES = _STATISTICS_OFFSET + len(_CHARACTER_CLASSES) + _NUM_WORD_STATISTICS
_PACKED_FEATURES_SCHEMA = "features array<short>, values array<float>"

_STEPS = 400
_BATCH_ROWS = 128
_LEARNING_RATE = 0.03
# Hash buckets are numerous and individually weak, so they are regularised more strongly than the statistics.
_WEIGHT_DECAY = np.where(np.arange(NUM_FEATURES) < _STATISTICS_OFFSET, 3e-3, 1e-4)[
    :, None
]


@dataclass(frozen=True)
class SparseRows:
    """Feature indices, values and row offsets in compressed sparse row (CSR) format."""

    features: np.ndarray
    values: np.ndarray
    bounds: np.ndarray

    def take(self, row_indices: np.ndarray) -> SparseRows:
        lengths = np.diff(self.bounds)[row_indices]
        positions = concat_ranges(self.bounds[row_indices], lengths)
        return SparseRows(
            self.features[positions],
            self.values[positions],
            lengths_to_offsets(lengths),
        )


@dataclass(frozen=True)
class QualityModel:
    """A fitted factorisation machine. Column 0 of ``table`` holds the feature weights; the rest hold latent factors."""

    bias: float
    table: np.ndarray
    metadata: tuple[str, ...] = ()

    def score(self, documents: DataFrame) -> DataFrame:
        """Add a ``score`` column with the probability that the full text is of good quality.

        Null text is scored as an empty string, and null metadata is treated as a regular category. Rows are
        scored independently, so null or duplicate ids have no effect. Empty input gives empty output.
        """
        score_col = map_blocks(
            self._score, "double", sanitize_text("text"), _hash_metadata(self.metadata)
        )
        return documents.withColumn("score", score_col)

    def log_odds(self, rows: SparseRows) -> tuple[np.ndarray, np.ndarray]:
        """Return the log-odds and the weighted sum of latent factors for each row."""
        sums = np.array(
            [
                row_sums(column[rows.features] * rows.values, rows.bounds, float)
                for column in self.table.T
            ]
        )
        sum_of_squares = row_sums(
            (self.table[:, 1:] ** 2).sum(axis=1)[rows.features] * rows.values**2,
            rows.bounds,
            float,
        )
        return (
            self.bias + sums[0] + ((sums[1:] ** 2).sum(axis=0) - sum_of_squares) / 2,
            sums[1:],
        )

    def _score(self, texts: pa.Array, metadata: pa.Array) -> pa.Array:
        return pa.array(sigmoid(self.log_odds(_extract_features(texts, metadata))[0]))


@releasing_steps()
def fit_quality(
    documents: DataFrame,
    labels: DataFrame,
    metadata: Sequence[str] = (),
    factors: int = 8,
    max_rows: int = 10_000,
    seed: int = 0,
) -> QualityModel:
    """Fit a model to the ``quality`` column of ``labels`` on a seeded sample of at most ``max_rows`` documents.

    ``metadata`` lists the columns of ``documents`` to use as categorical features. Executors extract at most
    ``NUM_FEATURES`` features per row, which are collected to the driver for training. If no document is
    labelled, every score is 0.5.
    """
    input_df = documents.select(
        "doc_id", "text", _hash_metadata(metadata).alias("metadata")
    )
    sample_df = sample_labelled_documents(input_df, labels, "quality", max_rows, seed)
    features_col = map_blocks(
        _extract_packed_features,
        _PACKED_FEATURES_SCHEMA,
        sanitize_text("text"),
        col("metadata"),
    )
    training_data = (
        sample_df.select(
            "doc_id",
            xxhash64("text", "metadata").alias("version"),
            "label",
            features_col.alias("row"),
        )
        .orderBy("doc_id", "version")
        .limit(max_rows)
        .select("label", "row.*")
        .toArrow()
    )
    features, offsets = unpack_lists(training_data["features"].combine_chunks())
    values, _ = unpack_lists(training_data["values"].combine_chunks())
    bias, weights = _fit_with_adam(
        SparseRows(features, values, offsets),
        training_data["label"].to_numpy(),
        factors,
        seed,
    )
    return QualityModel(bias, weights, tuple(metadata))


def _fit_with_adam(
    rows: SparseRows, labels: np.ndarray, factors: int, seed: int
) -> tuple[float, np.ndarray]:
    """Minimise the logistic loss with Adam on random mini-batches. The last parameter row holds the bias."""
    parameters = np.zeros((NUM_FEATURES + 1, 1 + factors))
    if not len(labels):
        return 0.0, parameters[:-1]
    rng = np.random.default_rng(seed)
    parameters[:-1, 1:] = rng.normal(0, 0.02, (NUM_FEATURES, factors))
    first_moment = np.zeros_like(parameters)
    second_moment = np.zeros_like(parameters)
    for step in range(1, _STEPS + 1):
        batch_indices = rng.integers(len(labels), size=_BATCH_ROWS)
        gradient = _compute_gradient(
            QualityModel(parameters[-1, 0], parameters[:-1]),
            rows.take(batch_indices),
            labels[batch_indices],
        )
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.01 * (gradient**2 - second_moment)
        learning_rate = _LEARNING_RATE * min(1, 2 - 2 * step / _STEPS)
        parameters -= (
            learning_rate
            * first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-4)
        )
    return float(parameters[-1, 0]), parameters[:-1]


def _compute_gradient(
    model: QualityModel, rows: SparseRows, labels: np.ndarray
) -> np.ndarray:
    log_odds, factor_sums = model.log_odds(rows)
    errors = (sigmoid(log_odds) - labels) / len(labels)
    row_indices = offsets_to_row_indices(rows.bounds)
    weighted_errors = errors[row_indices] * rows.values
    gradient = np.column_stack(
        [
            np.bincount(rows.features, weighted_errors * scale, NUM_FEATURES)
            for scale in (1, *factor_sums[:, row_indices])
        ]
    )
    gradient[:, 1:] -= (
        model.table[:, 1:]
        * np.bincount(rows.features, weighted_errors * rows.values, NUM_FEATURES)[
            :, None
        ]
    )
    return np.vstack(
        [
            gradient + _WEIGHT_DECAY * model.table,
            np.eye(1, gradient.shape[1]) * errors.sum(),
        ]
    )


def _hash_metadata(metadata: Sequence[str]) -> Column:
    buckets = [
        WORD_BUCKETS + pmod(xxhash64(lit(name), name), lit(METADATA_BUCKETS))
        for name in metadata
    ]
    return array(*buckets).cast("array<int>")


def _extract_packed_features(texts: pa.Array, metadata: pa.Array) -> pa.Array:
    rows = _extract_features(texts, metadata)
    features = rows.features.astype(np.int16)
    values = rows.values.astype(np.float32)
    return pack_struct(
        features=pack_lists(features, rows.bounds),
        values=pack_lists(values, rows.bounds),
    )


def _extract_features(texts: pa.Array, metadata: pa.Array) -> SparseRows:
    """Extract square-root term frequencies per word bucket, one-hot metadata categories and text statistics."""
    hashes, word_offsets = word_hashes(texts)
    keys, counts = np.unique(
        offsets_to_row_indices(word_offsets) * WORD_BUCKETS
        + (hashes % WORD_BUCKETS).view(np.int64),
        return_counts=True,
    )
    word_rows, buckets = np.divmod(keys, WORD_BUCKETS)
    categories, category_offsets = unpack_lists(metadata)
    statistics = _compute_text_statistics(texts, hashes, word_offsets)
    statistic_rows, statistic_columns = np.indices(statistics.shape).reshape(2, -1)

    row_indices = np.concatenate(
        [word_rows, offsets_to_row_indices(category_offsets), statistic_rows]
    )
    features = np.concatenate(
        [buckets, categories, _STATISTICS_OFFSET + statistic_columns]
    )
    term_frequencies = counts / np.diff(word_offsets)[word_rows]
    values = np.concatenate(
        [np.sqrt(term_frequencies), np.ones(len(categories)), statistics.ravel()]
    )
    order = np.argsort(row_indices, kind="stable")
    return SparseRows(
        features[order],
        values[order],
        lengths_to_offsets(np.bincount(row_indices, minlength=len(texts))),
    )


def _compute_text_statistics(
    texts: pa.Array, hashes: np.ndarray, word_offsets: np.ndarray
) -> np.ndarray:
    """Return one row of structure and repetition statistics per text, each scaled to roughly [0, 1]."""
    data, text_offsets = unpack_bytes(texts)
    starts, lengths, _ = word_spans(data, text_offsets)
    word_counts = np.diff(word_offsets)
    inverse_word_counts = 1 / np.maximum(word_counts, 1)

    class_lookup = np.zeros(256, np.uint8)
    for class_id, characters in enumerate(_CHARACTER_CLASSES, 1):
        class_lookup[list(characters.encode())] = class_id
    byte_classes = class_lookup.take(data)
    classified_positions = np.flatnonzero(byte_classes)
    flat_indices = (
        (np.searchsorted(text_offsets, classified_positions, "right") - 1)
        * len(_CHARACTER_CLASSES)
        + byte_classes[classified_positions]
        - 1
    )
    characters = np.bincount(
        flat_indices, minlength=len(texts) * len(_CHARACTER_CLASSES)
    ).reshape(len(texts), -1)

    trigrams, trigram_offsets = shingle_hashes(hashes, word_offsets, 3)
    run_counts = np.diff(
        np.searchsorted(
            find_run_offsets(hashes, offsets_to_row_indices(word_offsets)), word_offsets
        )
    )
    repeated_words = word_counts - np.diff(distinct(hashes, word_offsets)[1])
    repeated_trigrams = np.diff(trigram_offsets) - np.diff(
        distinct(trigrams, trigram_offsets)[1]
    )
    word_masks = (
        lengths == 1,
        lengths <= 3,
        lengths >= 20,
        byte_classes[starts + lengths - 1] > 0,
    )
    count_features = [
        *characters.T,
        repeated_words,
        word_counts - run_counts,
        repeated_trigrams,
    ]
    count_features += [row_sums(mask, word_offsets) for mask in word_masks]
    mean_length = row_sums(lengths, word_offsets) * inverse_word_counts
    length_features = [
        np.log1p(word_counts) / 8,
        1 / np.sqrt(1 + word_counts / 8),
        np.minimum(mean_length / 10, 2),
    ]
    return np.column_stack(
        [
            *(
                np.sqrt(np.minimum(count * inverse_word_counts, 2))
                for count in count_features
            ),
            *length_features,
        ]
    )
