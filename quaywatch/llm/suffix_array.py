"""Find maximal repeats in a bounded set of short byte strings using an enhanced suffix array.

Each sorted suffix stores the length of its longest common prefix (LCP) with the previous suffix
and the byte that precedes it. A range of suffixes with a common prefix is a node of the LCP interval tree.
It is a maximal repeat if it is left-diverse, i.e. the preceding bytes are not all equal (Abouelhoda et al., 2004).
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from quaywatch.llm.arrays import (
    lengths_to_offsets,
    slice_by_budget,
    expand_ranges,
    find_run_bounds,
    mix_hash64,
)

# Batch size for sorting suffixes.
SECTION_SUFFIXES = 16_384


class Section(NamedTuple):
    """A section of the suffix array: suffix positions in sorted order, with their LCP and preceding-byte arrays."""

    suffixes: np.ndarray
    common: np.ndarray
    left: np.ndarray


def window_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """Compute a 64-bit hash of every full sliding window of ``width`` bytes, using prefix doubling."""
    hashes = data.astype(np.uint64) + np.uint64(1)
    hashed_width = 1
    while hashed_width < width:
        step = min(hashed_width, width - hashed_width)
        hashes = mix_hash64(hashes[:-step] + np.uint64(hashed_width)) + hashes[step:]
        hashed_width = hashed_width + step
    return hashes


def maximal_repeats(
    data: np.ndarray, offsets: np.ndarray, min_length: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield (length, positions) for each maximal repeat of at least ``min_length`` bytes within the strings."""
    for section in _build_sections(data, offsets, min_length):
        for length, start, end in _left_diverse_intervals(section, min_length):
            yield length, section.suffixes[start:end]


def _build_sections(
    data: np.ndarray, offsets: np.ndarray, min_length: int
) -> Iterator[Section]:
    """Yield the sections of the suffix array that can contain a maximal repeat.

    Suffixes are bucketed by their first ``min_length`` bytes; no interval with an LCP that long crosses buckets.
    Buckets whose suffixes all have the same preceding byte, including singletons, are skipped without sorting.
    """
    string_idx, suffixes = expand_ranges(
        offsets[:-1], np.maximum(np.diff(offsets) - min_length + 1, 0)
    )
    if not len(suffixes):
        return
    hashes = window_hashes(data, min_length)[suffixes]
    order = hashes.argsort()
    string_idx = string_idx[order]
    suffixes = suffixes[order]
    bucket_bounds = find_run_bounds(hashes[order])
    lengths = offsets[string_idx + 1] - suffixes
    left_bytes = np.where(
        suffixes == offsets[string_idx], -1 - string_idx, data[suffixes - 1]
    )
    is_left_diverse = np.minimum.reduceat(
        left_bytes, bucket_bounds[:-1]
    ) != np.maximum.reduceat(left_bytes, bucket_bounds[:-1])
    bucket_starts = bucket_bounds[:-1][is_left_diverse]
    bucket_sizes = np.diff(bucket_bounds)[is_left_diverse]

    width = int(lengths.max())
    rows = sliding_window_view(
        np.concatenate((data, np.zeros(width + 4, np.uint8))), width + 4
    )
    for chunk in slice_by_budget(bucket_sizes, SECTION_SUFFIXES):
        _, suffix_idx = expand_ranges(bucket_starts[chunk], bucket_sizes[chunk])
        order, lcp = _sort_suffixes(rows[suffixes[suffix_idx]], lengths[suffix_idx])
        yield Section(suffixes[suffix_idx[order]], lcp, left_bytes[suffix_idx[order]])


def _sort_suffixes(
    rows: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sort order and LCP array of the rows, each truncated to its given length.

    Each row is zero-padded in place with its length in the last four bytes, so a prefix sorts before its extensions.
    """
    width = rows.shape[1]
    rows *= np.arange(width, dtype=np.int32) < lengths.astype(np.int32)[:, None]
    rows[:, -4:] = lengths.astype(">u4").view(np.uint8).reshape(-1, 4)
    order = rows.view(f"S{width}").ravel().argsort(kind="stable")
    lcp = np.zeros(len(order), np.int64)
    for start in range(1, len(order), SECTION_SUFFIXES):
        current = order[start : start + SECTION_SUFFIXES]
        previous = order[start - 1 : start - 1 + len(current)]
        mismatches = rows[current] != rows[previous]
        mismatches[:, -1] = True
        lcp[start : start + len(current)] = np.minimum(
            mismatches.argmax(axis=1), np.minimum(lengths[current], lengths[previous])
        )
    return order, lcp


def _left_diverse_intervals(
    section: Section, min_length: int
) -> Iterator[tuple[int, int, int]]:
    """Traverse the LCP interval tree bottom-up, yielding (LCP length, start, end) for each left-diverse interval."""
    left_change_counts = lengths_to_offsets(
        section.left[1:] != section.left[:-1]
    ).tolist()
    depths = np.where(section.common >= min_length, section.common, 0).tolist()
    stack = [(0, 0)]
    for end, depth in enumerate([*depths[1:], 0], 1):
        start = end - 1
        while depth < stack[-1][0]:
            length, start = stack.pop()
            if left_change_counts[end - 1] > left_change_counts[start]:
                yield length, start, end
        if depth > stack[-1][0]:
            stack.append((depth, start))
