"""Vectorised word and sentence tokenisation for batches of texts."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from quaywatch.llm.arrays import (
    distinct,
    flatten_bytes,
    lengths_to_offsets,
    find_run_bounds,
    mix_hash64,
)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_LETTER_OR_DIGIT = bytes(bytes([byte]).isalnum() or byte >= 0x80 for byte in range(256))
_SENTENCE_MARK = bytes(byte in b".!?\n" for byte in range(256))


class Words(NamedTuple):
    """A batch's dictionary-encoded words, in order: ``vocabulary`` indices, start bytes and per-text word offsets."""

    codes: np.ndarray
    vocabulary: pa.Array
    starts: np.ndarray
    offsets: np.ndarray

    def rows(self) -> np.ndarray:
        """Return the row index of the text that contains each word."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))

    def total(self, vocab_values: pa.Array) -> np.ndarray:
        """Sum ``vocab_values`` (one value per vocabulary entry) over the words of each text."""
        return np.diff(
            lengths_to_offsets(vocab_values.to_numpy(zero_copy_only=False)[self.codes])[
                self.offsets
            ]
        )


class Sentences(NamedTuple):
    """A batch's sentences: their ``offsets`` into the words, their row indices and their byte spans within each text."""

    words: Words
    offsets: np.ndarray
    rows: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def split_words(texts: pa.Array) -> Words:
    """Split texts into words on ASCII whitespace."""
    data, offsets = flatten_bytes(texts)
    return _build_words(data, offsets, ~_is_whitespace(data))


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Tokenise like :func:`split_words` and return 64-bit word hashes, byte lengths and per-text word offsets."""
    data, offsets = flatten_bytes(texts)
    starts, ends = _find_word_spans(~_is_whitespace(data), offsets)
    lengths = ends - starts
    uint64_windows = np.ndarray(
        len(data), "<u8", np.concatenate((data, np.zeros(8, np.uint8))), strides=(1,)
    )

    def read_block(indices: np.ndarray | slice, offset: int) -> np.ndarray:
        return uint64_windows[starts[indices] + offset] & _LOW_BYTE_MASKS.take(
            lengths[indices] - offset, mode="clip"
        )

    hashes = mix_hash64(
        mix_hash64(read_block(slice(None), 0)) + lengths.view(np.uint64)
    )
    over_8_bytes = np.flatnonzero(lengths > 8)
    hashes[over_8_bytes] = mix_hash64(
        hashes[over_8_bytes] + read_block(over_8_bytes, 8)
    )
    over_16_bytes = over_8_bytes[lengths[over_8_bytes] > 16]
    view = data.data
    hashes[over_16_bytes] = [
        xxh3_64_intdigest(view[a:b])
        for a, b in zip(starts[over_16_bytes].tolist(), ends[over_16_bytes].tolist())
    ]
    return hashes, lengths, starts.searchsorted(offsets)


def split_sentences(texts: pa.Array) -> Sentences:
    """Split texts into sentences of lower-cased words with punctuation removed.

    A sentence has at least one word. It ends at the end of a line, or at ``.``, ``!`` or ``?`` followed by whitespace.
    """
    data, offsets = flatten_bytes(texts)
    in_word = _classify_bytes(data, _LETTER_OR_DIGIT)
    in_word[_is_multibyte_punctuation(data)] = False
    words = _build_words(data, offsets, in_word)
    lower_vocab = pc.utf8_lower(words.vocabulary).dictionary_encode()
    words = words._replace(
        codes=lower_vocab.indices.to_numpy()[words.codes],
        vocabulary=lower_vocab.dictionary,
    )

    delimiters = np.flatnonzero(_classify_bytes(data, _SENTENCE_MARK))
    is_newline = data[delimiters] == ord("\n")
    before_whitespace = _is_whitespace(data.take(delimiters + 1, mode="clip"))
    breaks = distinct(
        np.concatenate(
            (
                offsets,
                delimiters[is_newline],
                delimiters[before_whitespace & ~is_newline] + 1,
            )
        )
    )
    next_break = breaks.searchsorted(words.starts, "right")
    bounds = find_run_bounds(next_break)
    first_words = bounds[:-1]
    rows = words.offsets.searchsorted(first_words, "right") - 1
    starts = words.starts[first_words]
    ends = breaks[next_break[first_words]]
    return Sentences(words, bounds, rows, starts - offsets[rows], ends - offsets[rows])


def _is_whitespace(data: np.ndarray) -> np.ndarray:
    return (data == ord(" ")) | (data >= ord("\t")) & (data <= ord("\r"))


def _classify_bytes(data: np.ndarray, lookup_table: bytes) -> np.ndarray:
    return np.frombuffer(bytearray(data.data).translate(lookup_table), bool)


def _is_multibyte_punctuation(data: np.ndarray) -> np.ndarray:
    """Return the byte indices of U+0080-U+00BF, U+2000-U+203F and U+3000-U+303F (quotes, dashes, special spaces)."""
    two_byte_starts = np.flatnonzero(data == 0xC2)
    three_byte_starts = np.flatnonzero((data == 0xE2) | (data == 0xE3))
    three_byte_starts = three_byte_starts[data[three_byte_starts + 1] == 0x80]
    return np.concatenate(
        (
            two_byte_starts,
            two_byte_starts + 1,
            three_byte_starts,
            three_byte_starts + 1,
            three_byte_starts + 2,
        )
    )


def _find_word_spans(
    in_word: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    continues_word = np.zeros(len(in_word) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[offsets] = False
    return (
        np.flatnonzero(in_word > continues_word[:-1]),
        np.flatnonzero(in_word > continues_word[1:]) + 1,
    )


def _build_words(data: np.ndarray, offsets: np.ndarray, in_word: np.ndarray) -> Words:
    starts, ends = _find_word_spans(in_word, offsets)
    buffers = map(pa.py_buffer, (lengths_to_offsets(ends - starts), data[in_word]))
    encoded = pa.LargeStringArray.from_buffers(
        len(starts), *buffers
    ).dictionary_encode()
    return Words(
        encoded.indices.to_numpy(),
        encoded.dictionary,
        starts,
        starts.searchsorted(offsets),
    )
