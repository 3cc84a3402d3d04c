"""NumPy idioms for ragged data, which the tasks of several operators share."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# 2^64 divided by the golden ratio, the usual multiplier for scattering integers.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of non-null strings laid end to end, and the offsets at which they begin and end."""
    binary = texts.cast(pa.large_binary())
    _, offsets, data = binary.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(binary) + 1, 8 * binary.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def flatten_lists(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """The numbers in ``lists`` laid end to end, and their offsets. A null list counts as empty."""
    return lists.flatten().to_numpy(), lengths_to_offsets(
        lists.value_lengths().fill_null(0).to_numpy()
    )


def split_lists(lists: pa.ListArray) -> list[np.ndarray]:
    """One array per list, without copying."""
    values, offsets = flatten_lists(lists)
    return [
        values[start:end]
        for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist())
    ]


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """The inverse of :func:`flat_lists`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Zero followed by the running totals."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def expand_ranges(
    starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Spell out integer ranges: for every member, the number of its range and its value."""
    owners = np.repeat(np.arange(len(lengths)), lengths)
    return (
        owners,
        np.arange(len(owners)) + (starts - lengths_to_offsets(lengths)[:-1])[owners],
    )


def find_run_bounds(*columns: np.ndarray) -> np.ndarray:
    """The offsets of the runs of consecutive rows that agree in all columns."""
    differs = np.ones(len(columns[0]) + 1, bool)
    differs[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(differs)


def distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values in ascending order."""
    ordered = np.sort(values, axis=None)
    is_new = np.ones(len(ordered), bool)
    np.not_equal(ordered[1:], ordered[:-1], out=is_new[1:])
    return ordered[is_new]


def isin_sorted(ordered: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Whether each value occurs in a sorted, non-empty array."""
    return ordered.take(ordered.searchsorted(values), mode="clip") == values


def slice_by_budget(costs: np.ndarray, budget: int) -> Iterator[slice]:
    """Consecutive slices whose costs stay within the budget. An item that exceeds it gets a slice to itself."""
    totals, start = lengths_to_offsets(costs), 0
    while start < len(costs):
        end = max(
            start + 1, int(totals.searchsorted(totals[start] + budget, "right")) - 1
        )
        yield slice(start, end)
        start = end


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """A one-to-one mixing of unsigned 64-bit integers."""
    mixed = values * GOLDEN_RATIO_64
    mixed ^= mixed >> np.uint64(29)
    return mixed
