"""Tests for grouping spelling variants."""

from __future__ import annotations

import random
from itertools import combinations, permutations, product

import pyarrow as pa
import pytest

from logtally.llm.pivotal_grams import find_candidate_pairs, near_pairs, with_pivots
from logtally.llm.spelling import group_variants, extract_words
from tests.llm.support import (
    EDGE_CASE_ROWS,
    add_conflicting_columns,
    documents,
    is_one_edit_apart,
    generate_text,
    reference_variant_groups,
)


def create_words_df(spark, words):
    return spark.createDataFrame(pa.table({"word": pa.array(words, pa.string())}))


def generate_random_words(
    count: int, alphabet: str, min_length: int, max_length: int
) -> list[str]:
    rng = random.Random(count)
    return sorted(
        {
            "".join(rng.choices(alphabet, k=rng.randint(min_length, max_length)))
            for _ in range(count)
        }
    )


def test_pivots_are_minimum_weight_disjoint_prefix_bigrams(spark):
    for word, prefix, pivots in with_pivots(
        create_words_df(spark, generate_random_words(200, "aaab🙂é", 4, 9))
    ).collect():
        weights = {gram.place: gram.weight for gram in prefix}
        disjoint_pairs = [
            pair for pair in combinations(sorted(weights), 2) if pair[1] - pair[0] >= 2
        ]
        assert (
            all(word[gram.place : gram.place + 2] == gram.gram for gram in prefix)
            and tuple(pivots) in disjoint_pairs
        )
        assert sum(map(weights.get, pivots)) == min(
            sum(map(weights.get, pair)) for pair in disjoint_pairs
        )


@pytest.mark.parametrize("list_size", [1, 32, 10**6])
def test_near_pairs_match_brute_force_for_any_list_size(spark, list_size):
    binary_words = [
        "".join(letters)
        for length in range(4, 9)
        for letters in product("ab", repeat=length)
    ]
    words = sorted({*binary_words, *generate_random_words(500, "aaaab🙂é", 4, 8)})
    words += [f"{'a' * i}b{'a' * (12 - i)}" for i in range(13)]
    words += ["a" * 12, "a" * 13, "ab" * 7, "ab" * 7 + "a", "b" + "ab" * 7]
    pairs_df = near_pairs(create_words_df(spark, [*words, None, "", "aaa"]), list_size)
    expected = [pair for pair in permutations(words, 2) if is_one_edit_apart(*pair)]
    assert sorted(map(tuple, pairs_df.collect())) == sorted(expected)


def test_candidates_per_word_are_bounded_when_all_words_share_bigrams(spark):
    words = generate_random_words(20_000, "acgt", 16, 16)
    assert find_candidate_pairs(create_words_df(spark, words), 32).count() < 32 * len(
        words
    )


def test_assigns_forms_and_roots_with_ties_and_thresholds(spark):
    counts = {
        "spelling": 625,
        "speling": 125,
        "spelng": 25,
        "spelnk": 5,
        "spellinx": 126,
        "spellin": 4,
        "speln": 900,
    }
    counts |= {"tiedaa": 5, "tiedaé": 30, "tiedaz": 30, "lonely": 5}
    occurrences = [word for word, count in counts.items() for _ in range(count)]
    groups_df = group_variants(create_words_df(spark, occurrences))
    assert groups_df.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    actual = set(map(tuple, groups_df.collect()))
    assert actual == reference_variant_groups(occurrences)
    assert {
        ("spelnk", "spelng", "spelling", 5, 1, 25),
        ("tiedaa", "tiedaz", "tiedaz", 5, 2, 30),
    } <= actual
    assert {
        ("spellinx", None, "spellinx", 126, 1, None),
        ("lonely", None, "lonely", 5, 0, None),
    } <= actual


def test_lowercases_only_ascii_letters(spark):
    words_df = extract_words(
        documents(spark, [(1, "ÉCOLE, Straße4×2 łódź it's"), (2, None)])
    )
    assert [row.word for row in words_df.collect()] == [
        "École",
        "straße",
        "×",
        "ód",
        "it",
        "s",
    ]


def test_handles_edge_case_rows_and_very_long_words(spark):
    long_word = "ab" * 100_000
    rows = [
        *EDGE_CASE_ROWS[:-1],
        (9, generate_text(8000, 9)),
        *[(10, f"{long_word} {long_word}")] * 13,
        *[(None, long_word[1:])] * 5,
    ]
    actual = set(
        map(
            tuple,
            group_variants(
                add_conflicting_columns(
                    extract_words(add_conflicting_columns(documents(spark, rows)))
                )
            ).collect(),
        )
    )
    expected_long_rows = {
        (long_word, None, long_word, 26, 1, None),
        (long_word[1:], long_word, long_word, 5, 1, 26),
    }
    assert actual == expected_long_rows | reference_variant_groups(
        word for _, text in rows[:-18] for word in (text or "").split()
    )


def test_handles_empty_input(spark):
    assert group_variants(extract_words(documents(spark, []))).collect() == []
