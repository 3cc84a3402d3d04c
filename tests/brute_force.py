"""Row-by-row reference implementations in plain Python, used to verify the Spark results."""

from __future__ import annotations

import json
import math
import re
from collections import defaultdict
from collections.abc import Iterable, Sequence
from datetime import datetime
from itertools import groupby

from quaywatch.rules import OPEN_SEA, UNKNOWN_VESSEL_NAME
from tests.made_up import Ping

Point = tuple[float, float]


def decode(payload: str | None) -> tuple:
    def reject_constant(constant: str) -> None:
        raise ValueError(constant)

    def value_if_type(value: object, *types: type) -> object:
        return value if type(value) in types else None

    try:
        message = json.loads(payload, parse_constant=reject_constant)
    except (TypeError, ValueError):
        message = None
    if not isinstance(message, dict):
        return False, None, None, None, None, None, None
    metadata = value_if_type(message.get("MetaData"), dict) or {}
    mmsi = value_if_type(metadata.get("MMSI"), int, str)
    position = [
        value_if_type(metadata.get(key), int, float)
        for key in ("latitude", "longitude")
    ]
    return (
        True,
        value_if_type(message.get("MessageType"), str),
        None if mmsi is None else str(mmsi),
        value_if_type(metadata.get("ShipName", UNKNOWN_VESSEL_NAME), str),
        *(None if degrees is None else float(degrees) for degrees in position),
        _parse_report_time(value_if_type(metadata.get("time_utc"), str) or ""),
    )


def group_pings_by_vessel(pings: Iterable[Ping]) -> dict[str, list[Ping]]:
    deduplicated_pings = {
        (row.vessel_id, row.event_time): row
        for row in sorted(pings, key=lambda row: row.ingest_seq)
        if None not in (row.vessel_id, row.lat, row.lon, row.event_time)
    }
    by_vessel = defaultdict(list)
    for (vessel, _), row in sorted(deduplicated_pings.items()):
        by_vessel[vessel].append(row)
    return by_vessel


def visits(pings: Iterable[Ping]) -> list[tuple]:
    """Return a (vessel, arrival, zone, departure) tuple for each zone visit."""
    results = []
    for vessel, track in group_pings_by_vessel(pings).items():
        for zone, group in groupby(track, lambda row: row.zone_code):
            run = list(group)
            if zone not in (None, OPEN_SEA):
                results.append(
                    (
                        vessel,
                        run[0].event_time,
                        zone,
                        None if run[-1] is track[-1] else run[-1].event_time,
                    )
                )
    return results


def refreshed_calls(calls: Iterable[tuple], pings: Sequence[Ping]) -> list[tuple]:
    """Return the calls after one scheduled refresh over all ``pings``, in the format of :func:`visits`."""
    merged = {
        (vessel, arrival): (zone, None) for vessel, arrival, zone, _ in visits(pings)
    }
    merged |= {
        (vessel, arrival): (zone, departure)
        for vessel, arrival, zone, departure in calls
    }
    by_vessel = group_pings_by_vessel(pings)

    def find_departure(vessel: str, arrival: datetime, zone: str) -> datetime | None:
        sea_times = [
            row.event_time for row in by_vessel[vessel] if row.zone_code == OPEN_SEA
        ]
        zone_times = [
            row.event_time
            for row in by_vessel[vessel]
            if row.zone_code == zone != OPEN_SEA
        ]
        return max(
            (
                ts
                for ts in zone_times
                if ts > arrival and any(sea_ts > ts for sea_ts in sea_times)
            ),
            default=None,
        )

    return [
        (*key, zone, departure or find_departure(*key, zone))
        for key, (zone, departure) in merged.items()
    ]


def distance_to_segment(point: Point, start: Point, end: Point) -> float:
    offset = complex(*point) - complex(*start)
    segment = complex(*end) - complex(*start)
    projection = min(max((offset / segment).real, 0), 1) if segment else 0
    return abs(offset - projection * segment)


def douglas_peucker(points: Sequence[Point], tolerance: float) -> list[Point]:
    distances = [
        distance_to_segment(point, points[0], points[-1]) for point in points[1:-1]
    ]
    if max(distances, default=-math.inf) <= tolerance:
        return [points[0], points[-1]][: len(points)]
    split = distances.index(max(distances)) + 1
    return douglas_peucker(points[: split + 1], tolerance)[:-1] + douglas_peucker(
        points[split:], tolerance
    )


def components(edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component."""
    component_by_node = {}
    for a, b in edges:
        merged = component_by_node.get(a, {a}) | component_by_node.get(b, {b})
        component_by_node.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in component_by_node.items()}


def area_under_roc(predictions: Sequence[tuple[bool, float]]) -> float:
    positives, negatives = (
        [score for label, score in predictions if label is target]
        for target in (True, False)
    )
    u_statistic = sum(
        (pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives
    )
    return u_statistic / (len(positives) * len(negatives))


def _parse_report_time(text: str) -> datetime | None:
    whole_seconds = text.partition(".")[0]
    if not re.fullmatch(r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d", whole_seconds, re.ASCII):
        return None
    try:
        return datetime(*map(int, re.findall(r"\d+", whole_seconds)))
    except ValueError:
        return None
