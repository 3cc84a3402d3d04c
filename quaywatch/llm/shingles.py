"""Executor-side helpers for the Jaccard similarity join: shingling, delta-encoded set bundles and index probing.

Index-level and answer-level skipping follow Wang, Qin, Lin, Zhang and Chang (2017), "Leveraging set relations in
exact set similarity join".
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from quaywatch.llm.arrays import (
    GOLDEN_RATIO_64,
    isin_sorted,
    distinct,
    lengths_to_offsets,
    slice_by_budget,
    expand_ranges,
    find_run_bounds,
    mix_hash64,
)
from quaywatch.llm.words import hash_words

SHINGLE_WORDS = 5

BANDS = 5
HASHES_PER_BAND = 4

# Texts are shingled in chunks that fit the CPU cache.
_SHINGLING_BYTES = 128 * 1024

# Batch sizes for expanding index entries and for multiplying delta matrices.
_PROBE_STEP = 500_000
_MATRIX_COLUMNS = 4096


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's distinct ``width``-word shingles as sorted tokens; a shorter text forms a single shingle.

    A token packs the shingle's inverted length above a 56-bit hash, so long shingles, which tend to be rare, sort first.
    """
    sizes = pc.binary_length(texts).to_numpy()
    return [
        tokens
        for chunk in slice_by_budget(sizes, _SHINGLING_BYTES)
        for tokens in _shingle_sets(texts[chunk], width)
    ]


def min_hash_bands(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Return a row of MinHash LSH band keys per set. Similar sets likely share one; keys of empty sets are undefined."""
    offsets = lengths_to_offsets([len(tokens) for tokens in sets])
    hashes = np.concatenate([*sets, [0]]).view(np.uint64)
    bands = np.zeros((BANDS, len(sets)), np.uint64)
    for hash_idx in range(BANDS * HASHES_PER_BAND):
        hashes *= GOLDEN_RATIO_64
        bands[hash_idx % BANDS] = mix_hash64(
            bands[hash_idx % BANDS] + np.minimum.reduceat(hashes, offsets)[:-1]
        )
    return bands.T.copy().view(np.int64)


def select_prefix_tokens(
    tokens: np.ndarray, frequencies: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Return a set's prefix-filter tokens, rarest first. Two sets that meet the threshold must share a prefix token."""
    prefix_length = (
        len(tokens)
        * (threshold.denominator - threshold.numerator)
        // threshold.denominator
        + 1
    )
    return tokens[
        frequencies[tokens & (len(frequencies) - 1)].argsort(kind="stable")[
            :prefix_length
        ]
    ]


def meets_jaccard_threshold(
    overlap: np.ndarray, size_sum: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Check whether sets with this overlap and combined size meet the threshold, using exact integer arithmetic."""
    return overlap * threshold.denominator >= (size_sum - overlap) * threshold.numerator


class Bundle(NamedTuple):
    """Similar sets, delta-encoded as one ``pivot`` set and each member's symmetric difference from it.

    ``owners`` holds the member index for each token in ``changes``; ``copies`` is each member's document count.
    """

    ids: np.ndarray
    copies: np.ndarray
    sizes: np.ndarray
    pivot: np.ndarray
    changes: np.ndarray
    owners: np.ndarray

    @classmethod
    def around(
        cls,
        pivot: np.ndarray,
        sets: Sequence[np.ndarray],
        ids: np.ndarray,
        doc_counts: np.ndarray,
    ) -> Bundle:
        """Build a bundle by delta-encoding non-empty sets against ``pivot``."""
        deltas = [
            (
                pivot[:0]
                if tokens is pivot
                else np.setxor1d(pivot, tokens, assume_unique=True)
            )
            for tokens in sets
        ]
        member_idx = np.repeat(np.arange(len(sets)), [len(tokens) for tokens in deltas])
        return cls(
            ids,
            doc_counts,
            np.array([len(tokens) for tokens in sets]),
            pivot,
            np.concatenate(deltas),
            member_idx,
        )

    def sets(self) -> list[np.ndarray]:
        """Reconstruct each member's token set."""
        split_points = self.owners.searchsorted(np.arange(1, len(self.ids)))
        return [
            np.setxor1d(self.pivot, delta, assume_unique=True)
            for delta in np.split(self.changes, split_points)
        ]

    def links(self, other: Bundle, threshold: Fraction) -> np.ndarray:
        """Return a boolean matrix of which members meet the Jaccard threshold with which members of ``other``.

        Only the pivots are intersected. Member overlaps are derived incrementally: each delta token in the
        other pivot adds or subtracts one, and tokens in both deltas contribute a correction term.
        """
        overlaps = np.full(
            (len(self.ids), len(other.ids)),
            np.count_nonzero(isin_sorted(other.pivot, self.pivot)),
        )
        if len(self.changes) or len(other.changes):
            overlaps += self._gain_against(other.pivot)[:, None] + other._gain_against(
                self.pivot
            )
            delta_tokens = distinct(self.changes)
            shared_delta_tokens = delta_tokens[
                np.isin(delta_tokens, distinct(other.changes), assume_unique=True)
            ]
            for start in range(0, len(shared_delta_tokens), _MATRIX_COLUMNS):
                tokens = shared_delta_tokens[start : start + _MATRIX_COLUMNS]
                overlaps += (
                    self._change_matrix(tokens) @ other._change_matrix(tokens).T
                ).astype(np.int64)
        return meets_jaccard_threshold(
            overlaps, self.sizes[:, None] + other.sizes, threshold
        )

    def _gain_against(self, tokens: np.ndarray) -> np.ndarray:
        is_match = isin_sorted(tokens, self.changes)
        return np.bincount(
            self.owners[is_match], self._signs(self.changes[is_match]), len(self.ids)
        ).astype(np.int64)

    def _change_matrix(self, tokens: np.ndarray) -> np.ndarray:
        is_match = isin_sorted(tokens, self.changes)
        matrix = np.zeros((len(self.ids), len(tokens)), np.float32)
        matrix[self.owners[is_match], tokens.searchsorted(self.changes[is_match])] = (
            self._signs(self.changes[is_match])
        )
        return matrix

    def _signs(self, delta_tokens: np.ndarray) -> np.ndarray:
        return np.where(isin_sorted(self.pivot, delta_tokens), -1, 1)


def propagate_min_labels(
    adjacency: np.ndarray, row_labels: np.ndarray, col_labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Assign each row and column of a bipartite adjacency matrix the minimum label in its connected component."""
    while True:
        col_labels = np.minimum(
            col_labels, np.where(adjacency, row_labels[:, None], col_labels).min(axis=0)
        )
        new_row_labels = np.minimum(
            row_labels, np.where(adjacency, col_labels, row_labels[:, None]).min(axis=1)
        )
        if np.array_equal(new_row_labels, row_labels):
            return row_labels, col_labels
        row_labels = new_row_labels


def probe_posting_lists(
    tokens: np.ndarray, sizes: np.ndarray, positions: np.ndarray, threshold: Fraction
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield candidate pairs of index entries whose sets can meet the threshold if this is their first shared token.

    Entries are sorted by token, size and position, so each posting list consists of blocks of equal set size.
    An entry probes only the blocks that pass its length and positional filters. Within a block it stops at the
    first position with too few tokens left to reach the minimum overlap, and skips the rest.
    """
    numerator = threshold.numerator
    denominator = threshold.denominator
    list_bounds = find_run_bounds(tokens)
    block_bounds = find_run_bounds(tokens, sizes)
    list_keys = np.repeat(np.arange(len(list_bounds) - 1), np.diff(list_bounds)) << 32
    entry_keys = (
        np.repeat(np.arange(len(block_bounds) - 1), np.diff(block_bounds)) << 32
        | positions
    )
    block_keys = (list_keys | sizes)[block_bounds[:-1]]

    min_sizes = -(-sizes * numerator // denominator)
    max_sizes = np.minimum(
        sizes, (sizes - positions) * (numerator + denominator) // numerator - sizes
    )
    first_block = block_keys.searchsorted(list_keys + min_sizes)
    n_blocks = np.maximum(
        block_keys.searchsorted(list_keys + max_sizes, "right") - first_block, 0
    )
    for entry_chunk in slice_by_budget(n_blocks, _PROBE_STEP):
        probes, blocks = expand_ranges(first_block[entry_chunk], n_blocks[entry_chunk])
        probes = probes + entry_chunk.start
        starts = block_bounds[blocks]
        min_overlaps = -(
            -(sizes[probes] + sizes[starts]) * numerator // (numerator + denominator)
        )
        stops = entry_keys.searchsorted(
            (blocks << 32) + sizes[starts] - min_overlaps, "right"
        )
        counts = np.maximum(np.minimum(stops, probes) - starts, 0)
        for probe_chunk in slice_by_budget(counts, _PROBE_STEP):
            probe_idx, candidates = expand_ranges(
                starts[probe_chunk], counts[probe_chunk]
            )
            yield probes[probe_chunk][probe_idx], candidates


def _shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    word_hashes, word_lengths, offsets = hash_words(pc.ascii_lower(texts))
    # Pad each text with empty words so that a short text still forms one full shingle.
    pad_positions = np.repeat(offsets[1:], width)
    word_hashes = np.insert(word_hashes, pad_positions, 0)
    word_lengths = np.insert(word_lengths, pad_positions, 0)

    n_windows = len(word_hashes) - width + 1
    hashes = np.zeros(n_windows, np.uint64)
    lengths = np.zeros(n_windows, np.int64)
    for word_idx in range(width):
        hashes = mix_hash64(hashes + word_hashes[word_idx : word_idx + n_windows])
        lengths += word_lengths[word_idx : word_idx + n_windows]
    tokens = np.maximum(127 - lengths, 0) << 56 | (hashes >> np.uint64(8)).view(
        np.int64
    )

    n_words = np.diff(offsets)
    starts = offsets[:-1] + width * np.arange(len(texts))
    ends = starts + np.maximum(n_words - width + 1, n_words > 0)
    return [
        distinct(tokens[start:end])
        for start, end in zip(starts.tolist(), ends.tolist())
    ]
