"""Byte-level byte-pair encoding (BPE) and decoding with a pretrained rank file.

Both are narrow transformations with no shuffle. Each task pre-tokenizes a batch of texts into pieces
and encodes each distinct piece once. Pieces are bucketed by length into padded matrices, and each
pass merges the leftmost lowest-ranked pair in every row.
"""

from __future__ import annotations

import base64
import heapq
import os
from collections.abc import Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from quaywatch.llm.arrays import (
    GOLDEN_RATIO_64,
    flatten_bytes,
    flatten_lists,
    lengths_to_offsets,
    expand_ranges,
    to_list_array,
)
from quaywatch.llm.batches import with_batch_column
from quaywatch.llm.corpus import text_as_utf8

DEFAULT_RANKS_FILE = "byte_bpe_50k.tiktoken"

# Pre-tokenization pattern used with the public rank files. Tokens never cross match boundaries.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Merging a row is quadratic in its width. Longer pieces use a heap, which applies the same merges in the same order.
MAX_MATRIX_WIDTH = 512

# Sentinel used both as row padding and as the rank of a pair that cannot be merged.
_NO_TOKEN = np.iinfo(np.int32).max


class MergeTable:
    """Open-addressing hash table mapping a pair of token ids to the merged token's id, which is also its rank."""

    def __init__(self, ranks: Mapping[bytes, int]):
        merges = [
            (ranks[token[:split]], ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        ]
        left, right, merged = np.array(merges, np.int64).reshape(-1, 3).T
        self._bits = (4 * len(merges) + 1).bit_length()
        self._keys = np.full(1 << self._bits, -1, np.int64)
        self._ranks = np.full(1 << self._bits, _NO_TOKEN, np.int32)
        keys, slots = self._locate(left, right)
        while len(keys):
            is_free = self._keys[slots] < 0
            self._keys[slots[is_free]] = keys[is_free]
            inserted = self._keys[slots] == keys
            self._ranks[slots[inserted]] = merged[inserted]
            keys = keys[~inserted]
            merged = merged[~inserted]
            slots = (slots[~inserted] + 1) % len(self._keys)

    def lookup(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each pair, with the same shape as the inputs."""
        keys, slots = self._locate(left.ravel(), right.ravel())
        slot_keys = self._keys[slots]
        pending = np.flatnonzero((slot_keys != keys) & (slot_keys >= 0))
        while len(pending):
            slots[pending] = (slots[pending] + 1) % len(self._keys)
            slot_keys = self._keys[slots[pending]]
            pending = pending[(slot_keys != keys[pending]) & (slot_keys >= 0)]
        return self._ranks[slots].reshape(left.shape)

    def _locate(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        keys = left.astype(np.int64) << 32 | right
        return keys, (
            keys.view(np.uint64) * GOLDEN_RATIO_64 >> np.uint64(64 - self._bits)
        ).view(np.int64)


class Vocabulary:
    """BPE vocabulary in which a token's rank is also its id. Must contain all 256 single-byte tokens."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        token_by_rank = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            [token_by_rank.get(rank) for rank in range(max(token_by_rank) + 1)],
            pa.binary(),
        )
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self._pairs = MergeTable(ranks)
        self._pattern = regex.compile(pattern)

    @classmethod
    def load(cls, path: str | None = None, pattern: str = SPLIT_PATTERN) -> Vocabulary:
        """Load a file with a Base64 token and its rank per line. Defaults to the 50k file in ``$TOKENIZER_DIR``."""
        ranks_file = (
            Path(path)
            if path
            else Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS_FILE)
        )
        lines = (line.split() for line in ranks_file.read_bytes().splitlines() if line)
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        matches_per_text = (
            self._pattern.findall(text, concurrent=False) for text in texts.to_pylist()
        )
        pieces = [pa.array(matches, pa.string()) for matches in matches_per_text]
        dict_array = (
            pa.chunked_array(pieces, pa.string()).combine_chunks().dictionary_encode()
        )
        ids, offsets = flatten_lists(
            self._encode_pieces(dict_array.dictionary.cast(pa.binary())).take(
                dict_array.indices
            )
        )
        return to_list_array(
            ids, offsets[lengths_to_offsets([len(matches) for matches in pieces])]
        )

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to bytes. Raises ``IndexError`` for an out-of-vocabulary id."""
        ids, offsets = flatten_lists(id_lists)
        tokens = self._tokens.take(ids)
        if tokens.null_count:
            raise IndexError("a token id is not in the vocabulary")
        return pc.binary_join(to_list_array(tokens, offsets), b"")

    def _encode_pieces(self, pieces: pa.Array) -> pa.ListArray:
        """Encode each piece by overwriting its leading byte ids with token ids, then drop the trailing padding."""
        data, offsets = flatten_bytes(pieces)
        ids = self._byte_ids[data]
        starts = offsets[:-1]
        lengths = np.diff(offsets)

        exact_match_ids = (
            pc.index_in(pieces, self._tokens).fill_null(_NO_TOKEN).to_numpy()
        )
        is_token = exact_match_ids != _NO_TOKEN
        ids[np.repeat(is_token, lengths)] = _NO_TOKEN
        ids[starts[is_token]] = exact_match_ids[is_token]

        widths = np.where(is_token, 0, 1 << np.ceil(np.log2(lengths)).astype(int))
        for width in np.unique(widths[(widths > 0) & (widths <= MAX_MATRIX_WIDTH)]):
            bucket = np.flatnonzero(widths == width)
            rows, positions = expand_ranges(starts[bucket], lengths[bucket])
            cells = rows, positions - starts[bucket][rows]
            matrix = np.full((len(bucket), width + 1), _NO_TOKEN, np.int32)
            matrix[cells] = ids[positions]
            ids[positions] = _merge_rows(matrix, self._pairs)[cells]

        if len(oversized_indices := np.flatnonzero(widths > MAX_MATRIX_WIDTH)):
            ranks = {token: rank for rank, token in enumerate(self._tokens.to_pylist())}
            for idx in oversized_indices:
                ids[offsets[idx] : offsets[idx + 1]] = _merge_by_heap(
                    pieces[idx].as_py(), ranks
                )
        token_positions = np.flatnonzero(ids != _NO_TOKEN)
        return to_list_array(
            ids[token_positions], token_positions.searchsorted(offsets)
        )


def encode(
    docs_df: DataFrame,
    vocabulary: Vocabulary,
    text_col: str = "text",
    output_col: str = "token_ids",
) -> DataFrame:
    """Add ``output_col`` with the token ids of each text, without truncation or special tokens.

    Null and empty texts produce an empty array. All rows are preserved, including duplicates, and an
    existing ``output_col`` is overwritten.
    """
    return with_batch_column(
        docs_df, output_col, "array<int>", vocabulary.encode, text_as_utf8(text_col)
    )


def decode(
    df: DataFrame,
    vocabulary: Vocabulary,
    ids_col: str = "token_ids",
    output_col: str = "decoded",
) -> DataFrame:
    """Add or replace ``output_col`` with the decoded bytes.

    The output is binary because a slice of token ids may end mid-character. Null input produces no bytes.
    """
    return with_batch_column(df, output_col, "binary", vocabulary.decode, col(ids_col))


def round_trip(
    docs_df: DataFrame,
    vocabulary: Vocabulary,
    packed: bool = False,
    text_col: str = "text",
) -> DataFrame:
    """Run :func:`encode` then :func:`decode` in one Python worker, adding or replacing ``token_ids`` and ``decoded``.

    If ``packed`` is set, ids are serialized as little-endian uint32, the layout that data loaders memory-map.
    """

    def encode_and_decode(texts: pa.Array) -> pa.StructArray:
        ids = vocabulary.encode(texts)
        return pa.StructArray.from_arrays(
            [_pack_token_ids(ids) if packed else ids, vocabulary.decode(ids)],
            ["ids", "decoded"],
        )

    schema = f"ids {'BINARY' if packed else 'ARRAY<INT>'}, decoded BINARY"
    result_df = with_batch_column(
        docs_df, "token_ids", schema, encode_and_decode, text_as_utf8(text_col)
    )
    return result_df.withColumns(
        {"token_ids": col("token_ids.ids"), "decoded": col("token_ids.decoded")}
    )


def _pack_token_ids(id_lists: pa.ListArray) -> pa.Array:
    ids, offsets = flatten_lists(id_lists)
    buffers = map(pa.py_buffer, (4 * offsets, ids.astype("<u4")))
    return pa.Array.from_buffers(
        pa.large_binary(), len(id_lists), [None, *buffers]
    ).cast(pa.binary())


def _merge_rows(ids: np.ndarray, merge_table: MergeTable) -> np.ndarray:
    """Apply BPE merges to every row until none remain.

    The last column is padding and, via index -1, also acts as the left neighbour of the first column.
    """
    merged = np.full_like(ids, _NO_TOKEN)
    rows = np.arange(len(ids))
    ranks = merge_table.lookup(ids, np.roll(ids, -1, axis=1))
    while len(rows):
        merge_pos = ranks.argmin(axis=1)
        min_ranks = ranks[np.arange(len(rows)), merge_pos]
        active = min_ranks != _NO_TOKEN
        merged[rows[~active], : ids.shape[1]] = ids[~active]
        rows, ids, ranks, merge_pos, min_ranks = (
            values[active] for values in (rows, ids, ranks, merge_pos, min_ranks)
        )

        unshifted = np.arange(ids.shape[1] - 1) <= merge_pos[:, None]
        ids, ranks = (
            np.where(unshifted, matrix[:, :-1], matrix[:, 1:])
            for matrix in (ids, ranks)
        )
        row_idx = np.arange(len(rows))
        ids[row_idx, merge_pos] = min_ranks
        ranks[row_idx, merge_pos] = merge_table.lookup(
            min_ranks, ids[row_idx, merge_pos + 1]
        )
        ranks[row_idx, merge_pos - 1] = merge_table.lookup(
            ids[row_idx, merge_pos - 1], min_ranks
        )
    return merged


def _merge_by_heap(piece: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Apply BPE merges using a min-heap and return the id of the token starting at each byte, or padding."""
    size = len(piece)
    token_end = list(range(1, size + 1))
    prev_start = list(range(-1, size))
    heap: list[tuple[int, int, int, int]] = []

    def push_candidate(start: int, middle: int) -> None:
        if (
            start >= 0
            and middle < size
            and (rank := ranks.get(piece[start : token_end[middle]])) is not None
        ):
            heapq.heappush(heap, (rank, start, middle, token_end[middle]))

    for start in range(size):
        push_candidate(start, start + 1)
    while heap:
        _, start, middle, end = heapq.heappop(heap)
        if token_end[start] == middle and token_end[middle] == end:
            token_end[start], token_end[middle], prev_start[end] = end, 0, start
            push_candidate(prev_start[start], start)
            push_candidate(start, end)
    return [
        ranks[piece[start:end]] if end else _NO_TOKEN
        for start, end in enumerate(token_end)
    ]
