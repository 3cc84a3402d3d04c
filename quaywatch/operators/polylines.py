"""Douglas-Peucker simplification of daily tracks, vectorised across tracks with NumPy."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from quaywatch.session import pickle_module_by_value

MICRODEGREES = 1_000_000

pickle_module_by_value(__name__)


def simplify_tracks(track_pings: DataFrame, tolerance: float) -> DataFrame:
    """Simplify each vessel's daily track to within ``tolerance`` degrees, treating coordinates as planar."""
    columns = track_pings.columns
    sorted_pings = (
        track_pings.selectExpr("*", "to_date(event_time) AS day")
        .repartition("vessel_id", "day")
        .sortWithinPartitions("vessel_id", "event_time")
        .selectExpr(
            "*",
            f"rint(double(lon) * {MICRODEGREES}) AS x",
            f"rint(double(lat) * {MICRODEGREES}) AS y",
        )
    )

    def simplify_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for points, starts in _rebatch_by_track(batches):
            keep_mask = douglas_peucker(
                points["x"].to_numpy(),
                points["y"].to_numpy(),
                starts,
                tolerance * MICRODEGREES,
            )
            yield from points.select(columns).filter(keep_mask).to_batches()

    return sorted_pings.mapInArrow(simplify_partition, track_pings.schema)


def douglas_peucker(
    x: np.ndarray, y: np.ndarray, starts: np.ndarray, tolerance: float
) -> np.ndarray:
    """Return a mask of the points to keep, for concatenated polylines that begin at the indices ``starts``.

    Each iteration splits every active segment at its farthest point if that point is beyond ``tolerance``.
    """
    first = starts
    last = np.append(starts[1:], len(x)) - 1
    keep_mask = np.zeros(len(x), dtype=bool)
    keep_mask[first] = keep_mask[last] = True
    while (active := last - first > 1).any():
        first, last = first[active], last[active]
        sizes = last - first - 1
        offsets = np.cumsum(sizes) - sizes
        segment_idx = np.repeat(np.arange(len(first)), sizes)
        interior_idx = (
            first[segment_idx] + 1 + np.arange(len(segment_idx)) - offsets[segment_idx]
        )
        dist_sq = _squared_distance(
            x, y, interior_idx, first[segment_idx], last[segment_idx]
        )
        max_dist_sq = np.maximum.reduceat(dist_sq, offsets)
        farthest_idx = np.minimum.reduceat(
            np.where(dist_sq == max_dist_sq[segment_idx], interior_idx, len(x)), offsets
        )
        split_mask = max_dist_sq > tolerance**2
        keep_mask[farthest_idx[split_mask]] = True
        first = np.append(first[split_mask], farthest_idx[split_mask])
        last = np.append(farthest_idx[split_mask], last[split_mask])
    return keep_mask


def _squared_distance(
    x: np.ndarray, y: np.ndarray, point: np.ndarray, a: np.ndarray, b: np.ndarray
) -> np.ndarray:
    """Return the squared distance from each point to its segment. ``point``, ``a`` and ``b`` are index arrays."""
    dx = x[b] - x[a]
    dy = y[b] - y[a]
    px = x[point] - x[a]
    py = y[point] - y[a]
    length_sq = dx * dx + dy * dy
    projection = np.clip(
        np.divide(
            px * dx + py * dy,
            length_sq,
            out=np.zeros_like(length_sq),
            where=length_sq > 0,
        ),
        0,
        1,
    )
    return (px - projection * dx) ** 2 + (py - projection * dy) ** 2


def _rebatch_by_track(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Regroup sorted batches into tables of complete tracks, yielding each with its track start indices."""
    pending_track = None
    for batch in batches:
        points = pa.Table.from_batches(
            [*(pending_track.to_batches() if pending_track else ()), batch]
        )
        starts = _find_track_starts(points)
        if len(starts) > 1:
            yield points.slice(0, starts[-1]), starts[:-1]
        pending_track = points.slice(starts[-1])
    if pending_track:
        yield pending_track, np.array([0])


def _find_track_starts(points: pa.Table) -> np.ndarray:
    vessel, day = points["vessel_id"], points["day"]
    key_changed = pc.or_(
        pc.not_equal(vessel[1:], vessel[:-1]), pc.not_equal(day[1:], day[:-1])
    ).to_numpy()
    return np.flatnonzero(np.append(True, key_changed))
