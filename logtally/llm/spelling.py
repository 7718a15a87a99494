"""Group rare spelling variants of a word under its canonical form."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    struct,
    when,
)

from logtally.functions.addresses import lower_ascii
from logtally.llm.pivotal_grams import MIN_WORD_LENGTH, near_pairs
from logtally.storage import materialize, release, stored

WORD_PATTERN = r"[A-Za-zÀ-ÿ]+"


def extract_words(documents: DataFrame, pattern: str = WORD_PATTERN) -> DataFrame:
    """Return a (``doc_id``, ``word``) row for every match of ``pattern`` in each text, lowercasing only ASCII letters.

    Null and empty texts produce no rows. Rows with null or duplicate ids are processed like any other.
    """
    matches = documents.select(
        "doc_id", explode(regexp_extract_all("text", lit(pattern), 0)).alias("word")
    )
    word = col("word")
    is_ascii = length("word") == octet_length("word")
    # The built-in lower() is several times faster and gives the same result on ASCII.
    return matches.withColumn(
        "word", when(is_ascii, lower(word)).otherwise(lower_ascii(word))
    )


@stored
def group_variants(
    occurrences: DataFrame, min_length: int = 6, min_count: int = 5, ratio: float = 5
) -> DataFrame:
    """Return each distinct ``word`` with its ``form``, ``root``, count ``n``, ``n_near`` and ``form_n``.

    Only words with at least ``min_length`` code points and ``min_count`` occurrences are included. Two words are
    neighbors if their Levenshtein distance in code points is 1, and ``n_near`` counts a word's neighbors.
    ``form`` is the most frequent neighbor, with ties broken by code point order, provided it is at least
    ``ratio`` times as frequent; otherwise ``form`` and its count ``form_n`` are null. ``root`` is the word
    reached by following ``form`` transitively.

    Every row of ``occurrences`` is counted, including duplicates. Null words and all columns other than
    ``word`` are ignored. There is no maximum word length, and empty input returns no rows.
    """
    if min_length < MIN_WORD_LENGTH or ratio <= 1:
        raise ValueError(
            f"min_length must be at least {MIN_WORD_LENGTH} and ratio above 1, not {min_length} and {ratio}"
        )
    counts = (
        occurrences.select("word")
        .filter(length("word") >= min_length)
        .groupBy("word")
        .count()
    )
    words = materialize(counts.filter(col("count") >= min_count).toDF("word", "n"))
    neighbor_stats = (
        near_pairs(words)
        .join(words.toDF("other", "other_n"), "other")
        .groupBy("word")
        .agg(
            count("*").alias("n_near"),
            F.min(struct(-col("other_n"), "other", "other_n")).alias("best"),
        )
    )
    form = when(col("best.other_n") >= col("n") * ratio, col("best"))
    forms = materialize(
        words.join(neighbor_stats, "word", "left").select(
            *("word", "n", coalesce("n_near", lit(0)).alias("n_near")),
            *(form["other"].alias("form"), form["other_n"].alias("form_n")),
        )
    )
    with_roots = forms.join(_resolve_roots(forms), "word", "left")
    return with_roots.select(
        "word", "form", coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def _resolve_roots(forms: DataFrame) -> DataFrame:
    """Find the ``root`` of each word with a form by pointer jumping. Counts increase along a chain, so there are no cycles."""
    roots = forms.select(
        "word", col("form").alias("root"), lit(True).alias("moved")
    ).dropna()
    while not roots.filter("moved").isEmpty():
        next_hops = roots.selectExpr("word AS root", "root AS onward")
        joined = roots.join(next_hops, "root", "left")
        previous_roots = roots
        roots = materialize(
            joined.selectExpr(
                "word", "coalesce(onward, root) AS root", "onward IS NOT NULL AS moved"
            )
        )
        release(previous_roots)
    return roots.drop("moved")
