"""Tests for suffix arrays and exact substring deduplication."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from logtally.llm import queries, repeats
from logtally.llm.repeats import find_repeats, strip_repeats
from logtally.llm.suffix_arrays import build_lcp_array, build_suffix_array
from logtally.storage import step_settings
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    add_conflicting_columns,
    documents,
    generate_text,
    reference_remove_repeats,
)

small_alphabet_chunks = st.lists(
    st.sampled_from([b"\x00", b"a", b"\xff", b"ab" * 9, b"\x00" * 11]),
    min_size=1,
    max_size=60,
)


def collect_removal_results(result_df) -> dict:
    return {
        row.doc_id: ([tuple(span) for span in row.removed], bytes(row.kept))
        for row in result_df.collect()
    }


@settings(deadline=None, max_examples=300)
@given(small_alphabet_chunks.map(b"".join))
def test_suffix_and_lcp_arrays_match_brute_force(data):
    suffix_array = build_suffix_array(np.frombuffer(data, np.uint8))
    assert suffix_array.tolist() == sorted(
        range(len(data)), key=lambda start: data[start:]
    )
    expected_lcp = [
        len(os.path.commonprefix([data[left:], data[right:]]))
        for left, right in zip(suffix_array, suffix_array[1:])
    ]
    assert build_lcp_array(np.frombuffer(data, np.uint8), suffix_array).tolist() == [
        0,
        *expected_lcp,
    ]


@settings(deadline=None, max_examples=300)
@given(small_alphabet_chunks.map(b"".join), st.integers(1, 45))
def test_suffix_and_lcp_arrays_are_correct_up_to_length_limit(data, limit):
    suffix_array = build_suffix_array(np.frombuffer(data, np.uint8), limit)
    prefixes = [data[start : start + limit] for start in suffix_array]
    assert prefixes == sorted(data[start : start + limit] for start in range(len(data)))
    expected_lcp = [
        len(os.path.commonprefix(pair)) for pair in zip(prefixes, prefixes[1:])
    ]
    assert build_lcp_array(
        np.frombuffer(data, np.uint8), suffix_array, limit
    ).tolist() == [0, *expected_lcp]


def test_most_duplicates_are_found_within_shards_and_the_rest_across_shards(spark):
    rows = [(doc_id, generate_text(100, 1)) for doc_id in range(200)]
    texts_df = documents(spark, rows).selectExpr(
        "doc_id AS rank", "0L AS version", "binary(text) AS content"
    )
    with step_settings({"spark.sql.adaptive.coalescePartitions.enabled": False}):
        span_dfs = repeats._find_intra_and_cross_shard_spans(texts_df, 100, 64)
    intra_shard_count, cross_shard_count = (
        sum(row.end - row.start - 99 for row in spans_df.collect())
        for spans_df in span_dfs
    )
    assert (
        intra_shard_count + cross_shard_count == 199 * (len(generate_text(100, 1)) - 99)
        and 0 < cross_shard_count < intra_shard_count / 20
    )


def test_repeat_detection_boundary_cases(spark):
    passage = generate_text(40, 1)[:100]
    rows = [
        (10, f"A{passage}B"),
        (11, f"C{passage}D"),
        (12, f"E{passage[:99]}#"),
        (13, passage[:50]),
        (14, passage[50:]),
        (15, "z" * 100),
        (16, "y" * 101),
        (17, f"F{passage}G{passage}{passage}H"),
    ]
    result = collect_removal_results(find_repeats(documents(spark, rows)))
    assert {doc_id: spans for doc_id, (spans, _) in result.items() if spans} == {
        11: [(1, 101)],
        16: [(1, 101)],
        17: [(1, 101), (102, 302)],
    }
    assert result[17][1] == b"FGH"


@pytest.mark.parametrize(
    ("length", "pieces_per_anchor"), [(100, 2048), (100, 3), (12, 5), (1, 50)]
)
def test_matches_brute_force_for_any_anchor_distribution(
    spark, length, pieces_per_anchor
):
    rng = random.Random(length)
    shared_passages = [
        generate_text(rng.randint(10, 60), seed) for seed in range(5)
    ] + ["é🙂" * 70, "ab" * 1500, "\x00" * 130, "x" * 2500]
    all_passages = shared_passages + [
        generate_text(rng.randint(1, 30), seed) for seed in range(100, 160)
    ]
    rows = [
        (
            7 * n - 200,
            "".join(
                rng.choice(rng.choice([shared_passages, all_passages]))
                for _ in range(n % 5)
            ),
        )
        for n in range(90)
    ]
    result_df = find_repeats(documents(spark, rows), length, pieces_per_anchor)
    assert collect_removal_results(result_df) == reference_remove_repeats(rows, length)


def test_handles_edge_case_rows(spark):
    result_df = find_repeats(add_conflicting_columns(documents(spark, EDGE_CASE_ROWS)))
    rows = result_df.select("doc_id", "text", "removed", "kept").collect()
    assert len(rows) == len(EDGE_CASE_ROWS)
    for row in rows:
        is_duplicate = row.doc_id is None and row.text is not None
        assert bytes(row.kept) == (b"" if is_duplicate else (row.text or "").encode())
        assert len(row.removed) == is_duplicate
    assert_conflicting_columns_preserved(result_df.drop("kept"))


def test_strip_repeats_keeps_valid_utf8_and_drops_emptied_documents(spark):
    passage = generate_text(40, 1)
    rows = [
        (1, f"é{passage}é"),
        (2, f"ĩ{passage}è tail"),
        (3, f"{passage} "),
        (4, None),
        (5, ""),
    ]
    stripped_df = strip_repeats(add_conflicting_columns(documents(spark, rows)))
    assert dict(stripped_df.select("doc_id", "text").collect()) == {
        1: f"é{passage}é",
        2: " tail",
        4: None,
        5: "",
    }
    assert_conflicting_columns_preserved(stripped_df)


def test_handles_empty_input(spark):
    assert strip_repeats(documents(spark, [])).collect() == []


def test_query_matches_reference_on_sample_data(spark, sample_root):
    data_dir = sample_root / "sf0.001"
    rows = [
        (row["doc_id"], row["text"])
        for row in pq.read_table(data_dir / "documents.parquet").to_pylist()
    ]
    expected = {
        (
            doc_id,
            sum(end - start for start, end in spans),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, (spans, kept_bytes) in reference_remove_repeats(rows, 100).items()
    }
    assert (
        set(
            map(
                tuple,
                queries.repeated_passages(spark, str(data_dir))
                .drop("n_bytes")
                .collect(),
            )
        )
        == expected
    )
