"""Find all word pairs at edit distance one using pivotal prefix filtering on bigrams.

Based on Deng, Li and Feng, "A Pivotal Prefix Based Filtering Algorithm for String Similarity Search"
(2014). A word's prefix is its three rarest bigrams, and its pivots are two of them that don't overlap,
so a single edit leaves one pivot intact. In a matching pair, the word whose prefix ends with the rarer
bigram has its intact pivot in the other word's prefix.

The position filter is exact. An intact pivot has the same offset from either the start or the end of
both words, and the characters on that side (the flank) match. The index has one posting list per flank.
There are few distinct bigrams, so a list can still be large. Matching words in it also share one half of
their remaining characters, so it is split on these halves until the comparisons per pivot are bounded.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    expr,
    floor,
    length,
    monotonically_increasing_id,
)

from logtally.storage import materialize, stored

MIN_WORD_LENGTH = 4
_NUM_PIVOTS = 2

# Binary search for the common prefix, skip the edit, and compare the suffixes. This stays cheap for long words.
_ONE_EDIT_APART_SQL = """
    aggregate(
        sequence(int(log2(length(word))), 0), 0,
        (equal, bit) -> equal + if(left(word, equal + (1 << bit)) = left(other, equal + (1 << bit)), 1 << bit, 0),
        equal -> substr(word, equal + if(length(word) < length(other), 1, 2))
            = substr(other, equal + if(length(other) < length(word), 1, 2)))"""


@stored
def near_pairs(words: DataFrame, list_size: int = 32) -> DataFrame:
    """Return all (``word``, ``other``) pairs that differ by one inserted, deleted or substituted code point.

    ``words`` must be unique on ``word``. Nulls and words shorter than four code points never match, and
    empty input gives empty output. ``list_size`` limits the comparisons per pivot without affecting the result.
    """
    pairs_df = find_candidate_pairs(words, list_size).filter(_ONE_EDIT_APART_SQL)
    return pairs_df.selectExpr(
        "stack(2, word, other, other, word) AS (word, other)"
    ).distinct()


def find_candidate_pairs(words: DataFrame, list_size: int) -> DataFrame:
    """Return one row for each match between a pivot of ``word`` and the prefix of ``other``."""
    if list_size < 1:
        raise ValueError(f"list_size must be at least 1, not {list_size}")
    entries_df = _split_large_posting_lists(
        _build_index_entries(materialize(with_pivots(words))), list_size
    )
    pivots_df = entries_df.filter("is_pivot").select(
        "list", "word", "extra", "last_weight"
    )
    prefixes_df = entries_df.selectExpr(
        "list", "word AS other", "extra AS other_extra", "last_weight AS other_weight"
    )
    match_condition = (
        "last_weight <= other_weight AND extra + other_extra <= 1 AND word != other"
    )
    return (
        pivots_df.join(prefixes_df.hint("merge"), "list")
        .filter(match_condition)
        .select("word", "other")
    )


def with_pivots(words: DataFrame) -> DataFrame:
    """Return each ``word`` with its ``prefix`` bigrams (``weight``, ``gram``, ``place``) and the positions of its ``pivots``.

    A bigram's weight is its frequency across all words. The pivots are the minimum-weight disjoint bigrams, found
    by dynamic programming: the best chain ending at a bigram extends the best chain ending before it.
    """
    eligible_df = words.select("word").filter(length("word") >= MIN_WORD_LENGTH)
    indexed_df = materialize(
        eligible_df.withColumn("number", monotonically_increasing_id())
    )
    bigrams_df = indexed_df.selectExpr(
        "number",
        "posexplode(regexp_extract_all(word, '(?s)(?=(..)).')) AS (place, gram)",
    )
    weights_df = materialize(bigrams_df.groupBy("gram").agg(count("*").alias("weight")))
    # An edit can add two copies of a bigram before a pivot, so the prefix includes up to two duplicates of the third bigram.
    rarest_col = expr(
        "slice(sort_array(collect_list(struct(weight, gram, place))), 1, 5) AS rarest"
    )
    prefix_expr = (
        "filter(rarest, (one, rank) -> rank < 3 OR one.gram = rarest[2].gram) AS prefix"
    )
    prefixes_df = (
        bigrams_df.join(weights_df, "gram")
        .groupBy("number")
        .agg(rarest_col)
        .join(indexed_df, "number")
        .selectExpr("word", prefix_expr)
    )

    chains_expr = "transform(prefix, one -> struct(one.weight AS weight, array(one.place) AS places))"
    for _ in range(1, _NUM_PIVOTS):
        prefixes_df = prefixes_df.withColumn("chains", expr(chains_expr))
        chains_expr = """transform(prefix, one -> array_min(transform(
            filter(chains, chain -> element_at(chain.places, -1) + 2 <= one.place),
            chain -> struct(chain.weight + one.weight AS weight, array_append(chain.places, one.place) AS places))))"""
    return prefixes_df.selectExpr(
        "word", "prefix", f"array_min({chains_expr}).places AS pivots"
    )


def _build_index_entries(words: DataFrame) -> DataFrame:
    """Compute the posting ``list`` keys for each prefix bigram and flank: one to match shorter words, one for the rest.

    The edit falls within the ``room`` characters from ``start``, where the longer word of a pair has one ``extra`` character.
    """
    return (
        words.selectExpr(
            "word",
            "pivots",
            "prefix[2].weight AS last_weight",
            "explode(prefix.place) AS place",
        )
        .selectExpr(
            "*",
            """stack(2, true, left(word, place + 2), place + 2, length(word) - place - 2,
                        false, substr(word, place + 1), 0, place) AS (side, flank, start, letters)""",
        )
        .selectExpr("*", "explode(sequence(0, least(letters, 1))) AS extra")
        .selectExpr(
            "xxhash64(side, flank, letters - extra) AS list",
            *("start", "letters - extra AS room", "extra"),
            *("word", "last_weight", "array_contains(pivots, place) AS is_pivot"),
        )
    )


def _split_large_posting_lists(entries_df: DataFrame, list_size: int) -> DataFrame:
    """Repeatedly split oversized posting lists by halving ``room``. At one character, the alphabet size bounds a list."""
    half_col = floor(col("room") / 2).cast("int")
    split_expr = """stack(2,
        xxhash64(list, true, substr(word, start + 1, half)), start + half, room - half,
        xxhash64(list, false, substr(word, start + 1 + half + extra, room - half)), start, half
    ) AS (list, start, room)"""
    final_dfs = []
    while True:
        oversized_df = materialize(
            entries_df.filter("room > 1")
            .groupBy("list")
            .count()
            .filter(col("count") > list_size)
        )
        if oversized_df.isEmpty():
            return reduce(DataFrame.unionByName, final_dfs, entries_df)
        final_dfs.append(entries_df.join(oversized_df, "list", "left_anti"))
        to_split_df = entries_df.join(oversized_df, "list", "left_semi").withColumn(
            "half", half_col
        )
        entries_df = materialize(
            to_split_df.selectExpr(
                split_expr, "extra", "word", "last_weight", "is_pivot"
            )
        )
