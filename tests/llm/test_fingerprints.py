"""Tests for bottom-k fingerprints."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col

from logtally.llm.fingerprints import BottomKSketcher
from tests.llm.support import (
    EDGE_CASE_ROWS,
    add_conflicting_columns,
    documents,
    replace_random_words,
    generate_text,
    build_shingles,
)

SKETCH = BottomKSketcher()


def compare_sketches(spark, pairs: list[tuple[str | None, str | None]]) -> list:
    pairs_df = documents(
        spark, [(doc_id, *pair) for doc_id, pair in enumerate(pairs)], "other"
    )
    sketches_df = pairs_df.select(
        "doc_id", SKETCH.of("text").alias("one"), SKETCH.of("other").alias("two")
    )
    metrics = (
        SKETCH.resemblance("one", "two"),
        SKETCH.containment("one", "two"),
        SKETCH.distinct_shingles("one"),
    )
    return [
        tuple(row) for row in sketches_df.orderBy("doc_id").select(*metrics).collect()
    ]


def exactly(left_text: str, right_text: str) -> tuple[float, float, int]:
    left = build_shingles(left_text, 5)
    right = build_shingles(right_text, 5)
    return (
        len(left & right) / len(left | right),
        len(left & right) / len(left),
        len(left),
    )


def test_estimates_are_exact_below_k_shingles(spark):
    text = generate_text(60, 1)
    pairs = [
        (text, text.upper()),
        (text, replace_random_words(text, 3, 1)),
        (text, f"{text} {generate_text(40, 2)}"),
        ("a b", "a b c"),
    ]
    assert compare_sketches(spark, pairs) == [
        pytest.approx(exactly(*pair)) for pair in pairs
    ]


def test_estimates_for_long_texts_are_accurate_and_unbiased(spark):
    pairs = [
        (
            generate_text(3000, seed),
            f"{replace_random_words(generate_text(3000, seed), 10 * seed, seed)} {generate_text(1000, -seed - 99)}",
        )
        for seed in range(40)
    ]
    errors = [
        (estimate[0] - exact[0], estimate[1] - exact[1], estimate[2] / exact[2] - 1)
        for estimate, exact in zip(
            compare_sketches(spark, pairs), (exactly(*pair) for pair in pairs)
        )
    ]
    for metric_errors, tolerance in zip(zip(*errors), (0.15, 0.2, 0.35)):
        assert (
            max(map(abs, metric_errors)) < tolerance
            and abs(sum(metric_errors) / len(metric_errors)) < tolerance / 6
        )


def test_merged_chunk_sketches_match_full_text_sketch(spark):
    words = generate_text(2000, 1).split()
    chunk_rows = [
        (1, " ".join(words[start : start + 104])) for start in range(0, 2000, 100)
    ] + [(None, "a b"), (2, None)]
    full_text_rows = [(1, " ".join(words)), (None, "a b"), (2, "")]
    sketches_df, expected_df = (
        documents(spark, rows).withColumn("fingerprint", SKETCH.of("text"))
        for rows in (chunk_rows * 2, full_text_rows)
    )
    assert dict(
        SKETCH.merge_parts(add_conflicting_columns(sketches_df), ["doc_id"]).collect()
    ) == dict(expected_df.drop("text").collect())

    halves_df = documents(
        spark, [(1, " ".join(words[:1004]), " ".join(words[1000:]))], "other"
    )
    assert (
        halves_df.select(SKETCH.merge(SKETCH.of("text"), SKETCH.of("other"))).first()[0]
        == expected_df.filter("doc_id = 1").first()[2]
    )


def test_empty_texts_and_unknown_containment(spark):
    long_text = generate_text(100_000, 1)
    assert compare_sketches(spark, [(None, " "), ("", "word"), ("word", None)]) == [
        (1, 1, 0),
        (0, 1, 0),
        (0, 0, 1),
    ]
    assert (
        compare_sketches(spark, [(" ".join(long_text.split()[:5]), long_text)])[0][1]
        is None
    )


def test_edge_case_rows(spark):
    rows = (
        add_conflicting_columns(documents(spark, EDGE_CASE_ROWS))
        .select("text", SKETCH.of("text"))
        .collect()
    )
    assert len(rows) == len(EDGE_CASE_ROWS) and len(
        {(text, tuple(hashes)) for text, hashes in rows}
    ) == len(dict(rows))
    assert all(
        hashes == sorted(hashes)
        and len(hashes) == min(128, len(build_shingles(text, 5)))
        for text, hashes in rows
    )


def test_empty_table(spark):
    sketches_df = documents(spark, []).withColumn("fingerprint", SKETCH.of(col("text")))
    assert SKETCH.merge_parts(sketches_df, ["doc_id"]).collect() == []
