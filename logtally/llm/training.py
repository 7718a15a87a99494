"""Fold assignment and sampling of classifier training data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    crc32,
    lit,
    try_divide,
    xxhash64,
)

from logtally.storage import materialize


def in_fold(num_folds: int, fold: int) -> Column:
    """Return whether the CRC-32 of ``doc_id`` as a string, modulo ``num_folds``, is ``fold``; false for a null id."""
    return coalesce(
        crc32(col("doc_id").cast("string").cast("binary")) % num_folds == fold,
        lit(False),
    )


def is_sample_candidate(
    hash_col: Column, sample_size: int, total_count: Column | int
) -> Column:
    """Return whether a 64-bit hash is among roughly the smallest ``2 * sample_size`` of ``total_count`` hashes.

    The final top-k runs in a single task. Pre-filtering avoids sending it the top-k rows of every partition.
    """
    return hash_col / 2.0**64 + 0.5 <= try_divide(
        lit(2.0 * sample_size + 100), lit(total_count)
    )


def sample_labelled_documents(
    documents: DataFrame,
    labels: DataFrame,
    label_col: str,
    max_rows: int,
    seed: int = 0,
) -> DataFrame:
    """Return the rows of a seeded sample of at most ``max_rows`` documents labelled 0 or 1 in ``labels``.

    The value of ``label_col`` is added as ``label``. Null ids and other label values are ignored, and
    conflicting labels resolve to 1. Only the sampled ids are broadcast, so no text is shuffled.
    """
    valid_labels_df = materialize(
        labels.select("doc_id", col(label_col).cast("int").alias("label"))
        .filter(col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .join(documents.select("doc_id"), "doc_id", "left_semi")
    )
    id_hash = xxhash64(lit(seed), "doc_id")
    sampled_df = (
        valid_labels_df.filter(
            is_sample_candidate(id_hash, max_rows, valid_labels_df.count())
        )
        .orderBy(id_hash, "doc_id")
        .limit(max_rows)
    )
    return documents.drop("label").join(broadcast(sampled_df), "doc_id")
