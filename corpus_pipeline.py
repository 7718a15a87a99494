"""Five-stage pipeline that turns raw documents into a tokenised training mix.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the table directory, and processes the
full output of the previous stage. All but the last preserve the schema of ``docs``. Each docstring
describes how the stage handles nulls, empty texts and duplicate rows. Empty input yields empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, size

from logtally.llm import mixing, near_duplicates, queries, repeats, toxicity
from logtally.storage import release, stored


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a lexicon on the labelled documents and drop the documents it classifies as toxic.

    Null and empty texts are kept. If no document is labelled toxic, nothing is dropped.
    """
    lexicon = toxicity.fit_lexicon(docs, queries.read_training_labels(spark, sf_dir))
    return lexicon.drop_toxic(docs, queries.TOXICITY_THRESHOLD)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents that share 80% of their five-word shingles, keeping the smallest id.

    Rows with a null or empty text or a null id never match and are kept. Duplicate rows are kept once.
    """
    return near_duplicates.drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep only the first occurrence of every 100-byte substring, and recompute ``n_chars``.

    Documents that become empty are dropped. Null and empty input texts are kept, and duplicate rows
    are stripped identically.
    """
    return repeats.strip_repeats(docs, min_bytes=100).withColumn(
        "n_chars", length("text").cast("long")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample the sources to 150% of the word count, with at most two epochs per source.

    Upsampled copies keep their document id. Null is treated as a separate source. Texts without words are dropped.
    """
    weights = mixing.assign_cyclic_weights(docs, queries.SOURCE_WEIGHTS)
    return mixing.mix_sources(docs, weights, queries.MIX_SCALE, queries.MAX_EPOCHS)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's ``token_ids``, its token count, and whether the tokens decode to the original text.

    Null and empty texts have no tokens, and every copy of a document gets its own row.
    """
    encoded_df = queries.load_tokenizer().encode(docs, decoded=True)
    return encoded_df.select(
        "doc_id",
        "lang",
        "source",
        "token_ids",
        size("token_ids").cast("long").alias("n_tokens"),
        (col("decoded") == coalesce("text", lit("")).cast("binary")).alias(
            "round_trip"
        ),
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("source_mix", mix_sources),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents``, materializing each output as Parquet in the shared folder for the next stage."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        previous_docs = docs
        docs = stored(stage)(spark, docs, sf_dir)
        release(previous_docs)
    return docs
