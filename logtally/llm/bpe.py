"""Byte-level BPE encoding and decoding with a given vocabulary of merge ranks."""

from __future__ import annotations

import base64
import heapq
from collections.abc import Iterator, Mapping
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from logtally.llm.arrays import (
    lengths_to_offsets,
    pack_bytes,
    pack_lists,
    pack_struct,
    concat_ranges,
    unpack_bytes,
    unpack_lists,
)
from logtally.llm.batches import map_blocks, sanitize_text, with_struct_fields
from logtally.llm.pretokenize import PreTokenizer

_ENCODED_SCHEMA = "token_ids array<int>, token_offsets array<int>"
_NO_MERGE = np.iinfo(np.int32).max
# Pieces up to this many bytes are merged in vectorised batches and cached; longer ones individually with a heap.
_SHORT_PIECE_LENGTH = 48
_MAX_CACHED_PIECES = 300_000
_BLOCK_BYTES = 1 << 20


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a local ``.tiktoken`` file, which has a base64-encoded token and its rank on each line."""
    lines = (
        line.split() for line in Path(path).read_bytes().splitlines() if line.strip()
    )
    return {base64.b64decode(token, validate=False): int(rank) for token, rank in lines}


class Tokenizer:
    """BPE tokenizer that matches tiktoken without special tokens. A token's id is its rank.

    Within a piece, the adjacent pair that forms the lowest-ranked token is merged first, with ties
    broken left to right. The vocabulary is serialised with the tasks, and no shuffle is needed.
    """

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("the vocabulary must hold all 256 single bytes")
        self.ranks = dict(ranks)
        self.splitter = PreTokenizer()
        self.size = max(ranks.values()) + 1
        id_to_token = {rank: token for token, rank in ranks.items()}
        self.tokens = pa.array(
            [id_to_token.get(rank) for rank in range(self.size)], pa.binary()
        )
        self.token_lengths = pc.binary_length(self.tokens).fill_null(0).to_numpy()
        self.byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        pairs = sorted(
            (ranks[token[:split]] * self.size + ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        )
        self.pair_keys, self.pair_ids = np.array(
            [*pairs, (self.size**2, _NO_MERGE)]
        ).T.copy()
        self.cache: dict[bytes, bytes] = {}

    def encode(self, documents_df: DataFrame, decoded: bool = False) -> DataFrame:
        """Tokenize ``text``, adding ``token_ids`` and ``token_offsets`` (the starting byte offset of each token).

        If ``decoded`` is set, also add a ``decoded`` column with the round-tripped bytes in the same
        pass. Null and empty texts produce no tokens, and invalid bytes are read as U+FFFD. Rows are
        encoded independently, so null or duplicate ids have no effect. Empty input gives empty output.
        """
        encode_fn, schema = (
            (self._round_trip, f"{_ENCODED_SCHEMA}, decoded binary")
            if decoded
            else (self._encode, _ENCODED_SCHEMA)
        )
        encoded = map_blocks(
            encode_fn, schema, sanitize_text("text"), block_bytes=_BLOCK_BYTES
        )
        return with_struct_fields(
            documents_df, encoded, *(field.split()[0] for field in schema.split(", "))
        )

    def decode(self, token_ids: Column | str) -> Column:
        """Decode an array of token ids to bytes. Return null if the array is null or has a null or unknown id."""

        def evaluate(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return map(self._decode, batches)

        return arrow_udf(evaluate, "binary")(token_ids)

    def _round_trip(self, texts: pa.Array) -> pa.Array:
        token_ids, token_offsets = self._encode(texts).flatten()
        return pack_struct(
            token_ids=token_ids,
            token_offsets=token_offsets,
            decoded=self._decode(token_ids),
        )

    def _decode(self, id_lists: pa.Array) -> pa.Array:
        ids, offsets = unpack_lists(id_lists)
        in_range = (ids >= 0) & (ids < self.size)
        tokens = self.tokens.take(
            pa.array(np.where(in_range, ids, 0).astype(np.int32), mask=~in_range)
        )
        joined = pc.binary_join(pack_lists(tokens, offsets), pa.scalar(b""))
        return pc.if_else(id_lists.is_valid(), joined, None)

    def _encode(self, texts: pa.Array) -> pa.Array:
        data, text_offsets = unpack_bytes(texts)
        pieces = pack_bytes(
            data, self.splitter.piece_bounds(data, text_offsets)
        ).dictionary_encode()
        ids = self._ids_of(pieces.dictionary).take(pieces.indices).flatten().to_numpy()
        byte_offsets = lengths_to_offsets(self.token_lengths.take(ids))
        row_offsets = np.searchsorted(byte_offsets, text_offsets)
        relative_offsets = (
            byte_offsets[:-1] - np.repeat(text_offsets[:-1], np.diff(row_offsets))
        ).astype(np.int32)
        return pack_struct(
            token_ids=pack_lists(ids, row_offsets),
            token_offsets=pack_lists(relative_offsets, row_offsets),
        )

    def _ids_of(self, distinct_pieces: pa.Array) -> pa.Array:
        """Return the token ids of each distinct piece. The cache fills once per task, common pieces first."""
        pieces = distinct_pieces.to_numpy(zero_copy_only=False).tolist()
        packed_ids = list(map(self.cache.get, pieces))
        cache_misses = [i for i, ids in enumerate(packed_ids) if ids is None]
        for i, ids in zip(cache_misses, self._merge([pieces[i] for i in cache_misses])):
            packed_ids[i] = ids
            if (
                len(self.cache) < _MAX_CACHED_PIECES
                and len(pieces[i]) <= _SHORT_PIECE_LENGTH
            ):
                self.cache[pieces[i]] = ids
        data, offsets = unpack_bytes(pa.array(packed_ids, pa.binary()))
        return pack_lists(data.view(np.int32), offsets // 4)

    def _merge(self, pieces: list[bytes]) -> list[bytes]:
        """Apply BPE merges and return each piece's token ids as packed int32 values."""
        data, offsets = unpack_bytes(pa.array(pieces, pa.binary()))
        ids = self.byte_ids.take(data)
        counts = np.diff(offsets)
        is_token = np.fromiter(map(self.ranks.__contains__, pieces), bool, len(pieces))
        for i in np.flatnonzero(is_token | (counts > _SHORT_PIECE_LENGTH)):
            merged = (
                [self.ranks[pieces[i]]] if is_token[i] else self._merge_long(pieces[i])
            )
            ids[offsets[i] : offsets[i] + len(merged)], counts[i] = merged, len(merged)
        self._merge_short(
            ids,
            offsets[:-1],
            counts,
            np.flatnonzero(~is_token & (np.diff(offsets) <= _SHORT_PIECE_LENGTH)),
        )
        packed_ids = ids[concat_ranges(offsets[:-1], counts)].tobytes()
        return [
            packed_ids[start:stop]
            for start, stop in pairwise((4 * lengths_to_offsets(counts)).tolist())
        ]

    def _merge_short(
        self,
        ids: np.ndarray,
        starts: np.ndarray,
        counts: np.ndarray,
        piece_indices: np.ndarray,
    ) -> None:
        """Apply BPE merges to many pieces in place.

        Pieces of equal length are processed as one matrix. After a merge, a piece moves to the next shorter group.
        """
        merge_ranks = self._pair_ids(ids, np.roll(ids, -1))
        for length in range(counts[piece_indices].max(initial=0), 1, -1):
            rows = piece_indices[counts[piece_indices] == length]
            positions = starts[rows, None] + np.arange(length - 1)
            best_pos = starts[rows] + merge_ranks[positions].argmin(axis=1)
            can_merge = merge_ranks[best_pos] != _NO_MERGE
            rows = rows[can_merge]
            positions = positions[can_merge]
            best_pos = best_pos[can_merge]
            ids[best_pos] = merge_ranks[best_pos]
            shifted = positions[positions > best_pos[:, None]]
            ids[shifted], merge_ranks[shifted] = (
                ids[shifted + 1],
                merge_ranks[shifted + 1],
            )
            changed = np.concatenate([best_pos[best_pos > starts[rows]] - 1, best_pos])
            merge_ranks[changed] = self._pair_ids(ids[changed], ids[changed + 1])
            counts[rows] -= 1

    def _pair_ids(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left.astype(np.int64) * self.size + right
        dict_encoded = pa.array(keys).dictionary_encode()
        keys = dict_encoded.dictionary.to_numpy()
        positions = np.searchsorted(self.pair_keys, keys)
        return np.where(
            self.pair_keys[positions] == keys, self.pair_ids[positions], _NO_MERGE
        )[dict_encoded.indices.to_numpy()]

    def _merge_long(self, piece: bytes) -> list[int]:
        """Apply BPE merges to one piece in O(n log n). ``ends`` maps a token's start to its end, ``starts`` the reverse."""
        size, ranks = len(piece), self.ranks
        ends = list(range(1, size + 2))
        starts = list(range(-1, size))
        heap = [
            (ranks[pair], pos, pos + 2)
            for pos in range(size - 1)
            if (pair := piece[pos : pos + 2]) in ranks
        ]
        heapq.heapify(heap)
        while heap:
            _, start, end = heapq.heappop(heap)
            middle = ends[start]
            if not middle or ends[middle] != end:
                continue
            ends[start], ends[middle], starts[end] = end, 0, start
            for left, right in ((starts[start], end), (start, ends[end])):
                if left >= 0 and right <= size and piece[left:right] in ranks:
                    heapq.heappush(heap, (ranks[piece[left:right]], left, right))
        return [ranks[piece[start:end]] for start, end in enumerate(ends[:size]) if end]
