"""Tests for byte-level BPE, using the pre-tokenizer regex and tiktoken as references."""

from __future__ import annotations

import hashlib
import random
import sys
from itertools import accumulate, pairwise

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from logtally.llm import queries
from logtally.llm.arrays import unpack_bytes
from logtally.llm.bpe import Tokenizer
from logtally.llm.pretokenize import PreTokenizer
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    add_conflicting_columns,
    documents,
)

PRETOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
PRETOKENIZER = PreTokenizer()
EDGE_CASE_FRAGMENTS = [
    *"' 'stmdrevlSx1٣²!.\n\t 　é漢🙂́\x00",
    "'re",
    "'ll",
    "'ve",
    "  ",
]


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    return queries.load_tokenizer()


def build_tiktoken_encoding(ranks: dict[bytes, int]) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "test", pat_str=PRETOKENIZER_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def assert_matches_tiktoken(spark, tokenizer: Tokenizer, texts: list[str]) -> None:
    reference_encoding = build_tiktoken_encoding(tokenizer.ranks)
    encoded_df = (
        tokenizer.encode(documents(spark, enumerate(texts)))
        .orderBy("doc_id")
        .select("token_ids")
    )
    assert encoded_df.toArrow()["token_ids"].to_pylist() == [
        reference_encoding.encode_ordinary(text) for text in texts
    ]


@settings(deadline=None, max_examples=1500)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=14).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_pretokenizer_matches_regex(texts):
    data, offsets = unpack_bytes(pa.array(texts))
    pieces = [
        data[start:end].tobytes().decode()
        for start, end in pairwise(PRETOKENIZER.piece_bounds(data, offsets))
    ]
    assert pieces == [
        piece for text in texts for piece in regex.findall(PRETOKENIZER_PATTERN, text)
    ]


def test_matches_tiktoken_on_unicode_and_long_pieces(spark, tokenizer):
    code_points = [
        code_point
        for code_point in range(sys.maxunicode + 1)
        if not 0xD800 <= code_point < 0xE000
    ]
    sampled_code_points = [
        code_point
        for code_point in code_points
        if code_point < 0x33500 or code_point % 997 == 0
    ]
    texts = [
        "".join(
            f"{chr(code_point)}'s" for code_point in sampled_code_points[i : i + 500]
        )
        for i in range(0, len(sampled_code_points), 500)
    ]
    texts += [
        "a" * 30_000,
        " " * 5000 + "x",
        "ab" * 24,
        "ab" * 25,
        "漢字" * 3000,
        "<|endoftext|>",
        "'s" * 3000,
    ]
    assert_matches_tiktoken(spark, tokenizer, texts)


def test_matches_tiktoken_with_shuffled_ranks(spark):
    rng = random.Random(0)
    merged_tokens = sorted(
        {"".join(rng.choices("ab", k=rng.randint(2, 6))).encode() for _ in range(60)}
    )
    rng.shuffle(merged_tokens)
    ranks = {
        token: rank
        for rank, token in enumerate(
            [bytes([byte]) for byte in range(256)] + merged_tokens
        )
    }
    texts = ["".join(rng.choices("ab", k=rng.randint(1, 90))) for _ in range(500)]
    assert_matches_tiktoken(spark, Tokenizer(ranks), texts)


def test_edge_case_rows_round_trip_with_correct_offsets(spark, tokenizer):
    encoded_df = tokenizer.encode(
        add_conflicting_columns(documents(spark, EDGE_CASE_ROWS)), decoded=True
    )
    round_trip_col = tokenizer.decode("token_ids").alias("again")
    rows = (
        encoded_df.select(
            "text", "token_ids", "token_offsets", "decoded", round_trip_col
        )
        .toArrow()
        .to_pylist()
    )
    reference_encoding = build_tiktoken_encoding(tokenizer.ranks)
    assert len(rows) == len(EDGE_CASE_ROWS)
    for row in rows:
        assert row["decoded"] == row["again"] == (row["text"] or "").encode()
        token_lengths = map(
            len, reference_encoding.decode_tokens_bytes(row["token_ids"])
        )
        assert row["token_offsets"] == list(accumulate(token_lengths, initial=0))[:-1]
    assert_conflicting_columns_preserved(encoded_df.drop("token_ids", "token_offsets"))


def test_invalid_input(spark, tokenizer):
    token_ids_df = spark.createDataFrame(
        [([],), (None,), ([1, None],), ([10**6],), ([-1],)], "ids array<int>"
    )
    assert [
        row[0] for row in token_ids_df.select(tokenizer.decode("ids")).collect()
    ] == [b"", None, None, None, None]
    invalid_utf8_df = spark.range(1).select(lit(b"a\xffb").cast("string").alias("text"))
    assert (
        tokenizer.encode(invalid_utf8_df, decoded=True).select("decoded").first()[0]
        == "a�b".encode()
    )
    with pytest.raises(ValueError, match="256"):
        Tokenizer({b"a": 0})


def test_empty_table(spark, tokenizer):
    assert tokenizer.encode(documents(spark, [])).collect() == []


def test_query_on_sample_data(spark, sample_root, tokenizer):
    data_dir = str(sample_root / "sf0.001")
    reference_encoding = build_tiktoken_encoding(tokenizer.ranks)
    for row in (
        queries.token_round_trip(spark, data_dir)
        .join(queries.read_table(spark, data_dir, "documents"), "doc_id")
        .collect()
    ):
        expected_ids = reference_encoding.encode_ordinary(row.text)
        assert (row.n_tokens, row.ids_sha256) == (
            len(expected_ids),
            hashlib.sha256(",".join(map(str, expected_ids)).encode()).hexdigest(),
        )
        assert row.decoded_sha256 == hashlib.sha256(row.text.encode()).hexdigest()
