"""Predefined corpus queries over a directory of Parquet tables, each a function of ``(spark, data_dir)``.

Each query applies one operator with typical settings to a whole table, and most return one row per input row.
Large outputs are summarized as sizes and digests. The classifiers are trained on a subset of the
document folds, so the ``held_out`` rows can be used for evaluation.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality,
toxic) and ``embeddings`` (vec_id, embedding, label).
"""

from __future__ import annotations

import os
import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    coalesce,
    col,
    crc32,
    floor,
    length,
    lit,
    log2,
    octet_length,
    sha2,
    size,
)

from logtally.llm import (
    bpe,
    embeddings,
    language,
    mixing,
    near_duplicates,
    quality,
    repeats,
    sharding,
    toxicity,
)
from logtally.llm.minhash import MinHash
from logtally.llm.search import top_k
from logtally.llm.training import in_fold
from logtally.storage import stored

SOURCE_WEIGHTS = (3, 1, 2)
MIX_SCALE = 1.5
MAX_EPOCHS = 2.0
TOXICITY_THRESHOLD = 0.7
VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from ``data_dir``."""
    return spark.read.parquet(posixpath.join(data_dir, f"{name}.parquet"))


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels for two of the three folds; the remaining fold is held out."""
    return read_table(spark, data_dir, "labels").filter(~in_fold(3, 1))


def load_tokenizer(tokenizer_dir: str | None = None) -> bpe.Tokenizer:
    """Load the multilingual tokenizer from ``tokenizer_dir``, defaulting to the TOKENIZER_DIR environment variable."""
    return bpe.Tokenizer(
        bpe.read_ranks(
            os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
        )
    )


@stored
def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words ``taken`` from each document for a mix of 150% of the corpus, capped at two epochs per source."""
    documents = read_table(spark, data_dir, "documents")
    mix_plan = mixing.mix_ledger(
        documents,
        mixing.assign_cyclic_weights(documents, SOURCE_WEIGHTS),
        MIX_SCALE,
        MAX_EPOCHS,
    )
    words_taken = (col("size") * col("copies")).alias("taken")
    return mix_plan.select(
        "doc_id", "size", "source_size", "target", words_taken, "copies", "source"
    )


@stored
def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to one of eight shards of nearly equal byte size, each a contiguous ``doc_id`` range."""
    doc_sizes = read_table(spark, data_dir, "documents").select(
        "doc_id",
        sharding.stored_size("text").alias("size"),
        crc32(coalesce("text", lit("")).cast("binary")).alias("text_crc32"),
    )
    sharded = sharding.assign_shards(
        doc_sizes, 8, [asc_nulls_last("doc_id"), col("text_crc32")], col("size")
    )
    strategy = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return sharded.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using four-word shingles and a similarity threshold of 0.8."""
    return near_duplicates.near_duplicate_groups(
        read_table(spark, data_dir, "documents"), MinHash(width=4)
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality. The only metadata feature is its length bucket."""
    length_bucket = floor(log2(coalesce(length("text"), lit(0)) + 1))
    documents = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", length_bucket.alias("length_class")
    )
    model = quality.fit_quality(
        documents, read_training_labels(spark, data_dir), metadata=["length_class"]
    )
    return _to_predictions(model.score(documents), 0.5)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, flagging low-margin predictions as ``rejected``."""
    documents = read_table(spark, data_dir, "documents")
    model = language.fit_languages(documents.filter(~in_fold(4, 2)))
    return model.identify(documents).select(
        "doc_id",
        in_fold(4, 2).alias("held_out"),
        col("best_language").alias("lang_pred"),
        "score",
        "margin",
        (col("language") == language.UNDETERMINED).alias("rejected"),
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count, with digests of the token ids and the decoded bytes."""
    return (
        load_tokenizer()
        .encode(read_table(spark, data_dir, "documents"), decoded=True)
        .select(
            "doc_id",
            size("token_ids").cast("long").alias("n_tokens"),
            sha2(array_join(col("token_ids").cast("array<string>"), ","), 256).alias(
                "ids_sha256"
            ),
            sha2("decoded", 256).alias("decoded_sha256"),
        )
    )


@stored
def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes covered by previously seen 100-byte substrings, and hash the remaining bytes."""
    n_bytes = coalesce(octet_length("text"), lit(0)).cast("long")
    return repeats.find_repeats(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - octet_length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link same-label vectors with cosine similarity of at least 0.93, and return each vector's links and group."""
    return embeddings.embedding_groups(
        read_table(spark, data_dir, "embeddings"), min_cosine=0.93
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a lexicon learned from the training labels."""
    documents = read_table(spark, data_dir, "documents")
    lexicon = toxicity.fit_lexicon(documents, read_training_labels(spark, data_dir))
    return _to_predictions(lexicon.score(documents), TOXICITY_THRESHOLD)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each vector whose id is a multiple of 100, find the top 10 others by inner product, quantizing to 1/1024."""
    vectors = read_table(spark, data_dir, "embeddings")
    return top_k(vectors.filter(col("vec_id") % 100 == 0), vectors, k=10, scale=1024)


NEAREST_VECTORS_SQL = """
    WITH vectors AS (
        SELECT vec_id, list_transform(embedding, lambda x: floor(1024 * x::DOUBLE)::BIGINT) AS parts FROM embeddings
        WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0),
    scored AS (
        SELECT query.vec_id AS query_id, other.vec_id,
               coalesce(list_sum(list_transform(query.parts, lambda x, i: x * other.parts[i])), 0)::BIGINT AS score
        FROM vectors query JOIN vectors other ON query.vec_id <> other.vec_id WHERE query.vec_id % 100 = 0)
    SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank,
           vec_id, score
    FROM scored QUALIFY rank <= 10"""


def _to_predictions(scored: DataFrame, threshold: float) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scored.select("doc_id", in_fold(3, 1).alias("held_out"), "score", predicted)
