"""Tests for detecting and collapsing periodic runs of words."""

from __future__ import annotations

import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest

from logtally.llm.periodic_runs import collapse_runs, find_runs, find_candidate_segments
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    add_conflicting_columns,
    documents,
    generate_text,
    reference_collapse_runs,
)


def collect_runs(
    spark, texts: list[str], min_words: int = 12
) -> list[tuple[list, str]]:
    rows = (
        find_runs(documents(spark, enumerate(texts)), min_words).drop("text").collect()
    )
    return [([tuple(run) for run in row.runs], row.collapsed) for row in sorted(rows)]


def test_run_detection_boundary_cases(spark):
    seven_words = "a b c d e f g "
    texts = [
        "x " * 11,
        "x\t" * 12,
        f"{seven_words}a b c d e f",
        f"{seven_words * 2}a end",
        "A a " * 6,
        ("x " * 12 + "y ") * 2,
    ]
    assert collect_runs(spark, texts) == [
        ([], texts[0].strip()),
        ([(0, 12, 1)], "x"),
        ([], texts[2]),
        ([(0, 15, 7)], f"{seven_words}end"),
        ([(0, 12, 2)], "A a"),
        ([(0, 12, 1), (0, 26, 13), (13, 12, 1)], "x y"),
    ]


@pytest.mark.parametrize("min_words", [2, 5, 12])
def test_matches_brute_force_on_nested_and_overlapping_runs(spark, min_words):
    rng = random.Random(min_words)
    fibonacci_texts = ["a ", "a b "]

    def generate_nested_runs(depth: int) -> str:
        if not depth:
            return rng.choice(["a ", "b\n", "é  ", f"rare{rng.randrange(50)} "])
        return "".join(
            generate_nested_runs(depth - 1) * rng.choice([1, 1, 2, 3, 7])
            for _ in range(rng.randint(1, 3))
        )

    while len(fibonacci_texts) < 13:
        fibonacci_texts.append(fibonacci_texts[-1] + fibonacci_texts[-2])
    texts = [generate_nested_runs(i % 4) for i in range(300)] + fibonacci_texts
    texts += [" ".join(rng.choices("ab", k=length)) for length in range(100)]
    assert collect_runs(spark, texts, min_words) == [
        reference_collapse_runs(text, min_words) for text in texts
    ]


def test_candidate_segments_contain_only_repeated_words():
    words = f"{generate_text(5000, 1)} {(generate_text(9, 2) + ' ') * 3} {generate_text(5000, 3)}".split()
    word_ids = np.unique(words, return_inverse=True)[1]
    positions, offsets = find_candidate_segments(
        word_ids, np.array([0, len(words)]), 12
    )
    assert set(range(5000, 5027)) <= set(positions) and len(positions) < 40
    assert all(
        min(Counter(word_ids[positions[start:stop]]).values()) > 1
        for start, stop in pairwise(offsets)
    )


def test_handles_very_long_runs_and_worst_case_splitting(spark):
    chain = " ".join(f"w{i + 1} w{i}" for i in range(50_000))
    texts = [
        "ha " * 200_000,
        f"{'a ' * 50_000}b {'a ' * 50_000}",
        f"{chain} {'x ' * 12}{chain.replace('w', 'v')}",
    ]
    assert [runs for runs, _ in collect_runs(spark, texts)] == [
        [(0, 200_000, 1)],
        [(0, 50_000, 1), (50_001, 50_000, 1)],
        [(100_000, 12, 1)],
    ]


def test_handles_edge_case_rows(spark):
    docs_df = add_conflicting_columns(
        documents(spark, [*EDGE_CASE_ROWS, (20, "no  no\n" * 6), (20, "no  no\n" * 6)])
    )
    rows = (
        find_runs(docs_df)
        .select("doc_id", "text", "n_words", "runs", "collapsed")
        .collect()
    )
    assert len(rows) == len(EDGE_CASE_ROWS) + 2
    for doc_id, text, n_words, runs, collapsed in rows:
        words = (text or "").split()
        assert (n_words, len(runs), collapsed) == (
            (12, 1, "no") if doc_id == 20 else (len(words), 0, " ".join(words))
        )
    collapsed_df = collapse_runs(docs_df)
    assert Counter(
        map(tuple, collapsed_df.select("doc_id", "text").collect())
    ) == Counter([*EDGE_CASE_ROWS, *[(20, "no")] * 2])
    assert_conflicting_columns_preserved(collapsed_df)
    assert_conflicting_columns_preserved(find_runs(docs_df).drop("collapsed"))


def test_handles_empty_input(spark):
    assert collapse_runs(documents(spark, [])).collect() == []
