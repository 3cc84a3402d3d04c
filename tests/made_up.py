"""Synthetic vessels, positions and feed messages for tests, many of them deliberately malformed."""

from __future__ import annotations

import json
from collections.abc import Iterator
from datetime import datetime, timedelta
from decimal import Decimal
from random import Random
from typing import NamedTuple

from quaywatch.rules import OPEN_SEA, UNKNOWN_VESSEL_NAME

START = datetime(2026, 1, 30)


class Ping(NamedTuple):
    ingest_seq: int
    vessel_id: str | None
    vessel_name: str | None
    zone_code: str | None
    lat: Decimal | None
    lon: Decimal | None
    event_time: datetime | None
    landed_at: datetime


class Call(NamedTuple):
    call_id: int
    vessel_id: str
    zone_code: str
    arrival: datetime
    departure: datetime | None


def make_bounding_box(*bounds: str) -> tuple[Decimal, ...]:
    return tuple(map(Decimal, bounds))


TERMINALS = [
    ("A", "North Quay", "Alder"),
    ("B", "North Quay", "Alder"),
    ("C", None, "Birch"),
    ("D", "Unused Pier", None),
    (OPEN_SEA, "At sea", None),
]
GEOFENCES = [
    (7, "live", "B", *make_bounding_box("10.5", "11.5", "-0.5", "0.5")),
    (3, "live", "A", *make_bounding_box("10", "11", "-1", "0.25")),
    (9, "live", "NEW", *make_bounding_box("-12", "-11", "20", "21")),
    (1, "revised", "C", *make_bounding_box("10", "10.001", "-1", "1")),
    (2, "revised", "A", *make_bounding_box("10", "11", "-1", "0")),
]
COVERAGE_BOXES = [
    (5, *make_bounding_box("9", "12", "-2", "2")),
    (2, *make_bounding_box("10", "13", "0", "3")),
    (8, *make_bounding_box("-13", "0", "19", "22")),
]
SERVICE_VESSELS = [("103", "TUG ONE", "tug"), ("999", None, None)]
SITE = {
    "geofences": GEOFENCES,
    "coverage_boxes": COVERAGE_BOXES,
    "service_vessels": SERVICE_VESSELS,
}

_VESSELS = ["100", "101", "102", "103", "104", "105", "106", "100 ", ""]
_ZONES = (
    ["A"] * 5
    + ["B"] * 3
    + [OPEN_SEA] * 7
    + ["C", "a", "B ", "NEW", "", "open_sea", None]
)
_NAMES = [
    "ALBA",
    "ALBA  ",
    "alba",
    "BRÍSA",
    "\tCORA",
    "",
    "  ",
    UNKNOWN_VESSEL_NAME,
    None,
]
_DAYS = [
    START + timedelta(days=day) for day in (0, 1, 2, 3, 4, 26, 29, 30, 33, 54, 55, 56)
]
_OUTLIER_TIMESTAMPS = [
    datetime(1970, 1, 1),
    datetime(1969, 12, 31, 23, 59, 59),
    datetime(2045, 10, 3, 2, 30),
]
_TIME_OFFSETS = [timedelta(0)] * 6 + [
    timedelta(seconds=seconds) for seconds in (1, -1, 18, 300, 0.000001, -0.000001)
]


def at(hours: float) -> datetime:
    return START + timedelta(hours=hours)


def make_ping(
    seq: int,
    hours: float | None,
    zone: str | None = "A",
    vessel: str | None = "1",
    **overrides: object,
) -> Ping:
    """Build a fully populated ping sent ``hours`` after ``START``, with no ingestion delay."""
    event_time = None if hours is None else at(hours)
    return Ping(
        seq,
        vessel,
        "ALBA",
        zone,
        Decimal(10),
        Decimal(1),
        event_time,
        event_time or START,
    )._replace(**overrides)


def make_track(
    *steps: tuple[float, str | None], vessel: str = "1", first_seq: int = 1
) -> list[Ping]:
    """Build one vessel's pings from (hours, zone) pairs."""
    return [
        make_ping(seq, hours, zone, vessel)
        for seq, (hours, zone) in enumerate(steps, first_seq)
    ]


def payload(
    message_type: object = "PositionReport",
    without: str | None = None,
    **overrides: object,
) -> str:
    """Build a valid JSON message located in terminal A, then override or omit the given fields."""
    defaults = {
        "MMSI": 100,
        "ShipName": "ALBA",
        "latitude": 10.2,
        "longitude": -0.7,
        "time_utc": format_feed_time(START),
    }
    fields = {
        key: value for key, value in {**defaults, **overrides}.items() if key != without
    }
    return json.dumps(
        {
            "Message": {"MetaData": {"MMSI": 5}},
            "MessageType": message_type,
            "MetaData": fields,
        }
    )


def format_feed_time(timestamp: datetime) -> str:
    return f"{timestamp:%Y-%m-%d %H:%M:%S}.123456789 +0000 UTC"


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate all input tables. Times cluster on a few whole hours so that many durations hit a threshold exactly."""
    rng = Random(seed)
    calls = generate_edge_case_calls(rng)
    return {
        **SITE,
        "coverage_boxes_revised": [
            (1, *make_bounding_box("10.3", "12", "-2", "2")),
            (2, *make_bounding_box("8", "51", "-0.8", "50")),
        ],
        "service_vessels_revised": [("101", "TUG TWO", "tug"), ("103 ", None, None)],
        "terminals": TERMINALS,
        "ais_pings": generate_edge_case_pings(rng),
        "ais_messages": generate_edge_case_messages(rng),
        "port_calls": calls,
        "call_imports": _generate_edge_case_imports(rng, calls),
        "vessels": [
            (vessel, rng.choice(_NAMES), rng.choice([START, None]))
            for vessel in [*_VESSELS[:5], "7"]
        ],
        "vessel_labels": [
            (rng.choice([*_VESSELS, None]), rng.choice([True, False, None]))
            for _ in range(14)
        ],
    }


def generate_edge_case_pings(rng: Random) -> list[Ping]:
    pings = [
        row
        for vessel in _VESSELS
        for row in _generate_vessel_pings(rng, vessel, 250 if vessel == "100" else 50)
    ]
    pings += _generate_vessel_pings(rng, "107", 1)
    pings += [
        row._replace(zone_code=rng.choice(_ZONES)) for row in rng.choices(pings, k=80)
    ]
    pings += [
        row._replace(event_time=rng.choice(_OUTLIER_TIMESTAMPS))
        for row in rng.sample(pings, 5)
    ]
    for field in ("vessel_id", "lat", "lon", "event_time"):
        pings += [
            row._replace(**{field: None, "zone_code": f"no {field}"})
            for row in rng.sample(pings, 6)
        ]
    delays = [
        timedelta(minutes=minutes)
        for minutes in (0, 0, 0, 1, 1, 5, 6, 60, 61, -1, -60, -61, 3000, 30000)
    ]
    ingested_pings = [
        row._replace(landed_at=row.landed_at + rng.choice(delays)) for row in pings
    ]
    ingested_pings.sort(
        key=lambda row: row.landed_at + timedelta(hours=rng.uniform(0, 30))
    )
    return [
        row._replace(ingest_seq=seq * seq - 50)
        for seq, row in enumerate(ingested_pings)
    ]


def generate_edge_case_calls(rng: Random) -> list[Call]:
    stay_durations = [None, None, 0, -2, 0.005, 1, 1, 2, 3, 3, 5, 8, 24, 48, 72, 900]
    calls = {}
    for _ in range(400):
        vessel = rng.choice(_VESSELS)
        day = rng.choice([2, 1, 0, 0, -1, -2, -3, -20, -30, -70, -75, -130, -800])
        arrival = (
            START
            + timedelta(days=day, hours=rng.choice([0, 0, 1, 2, 3, 23]))
            + rng.choice(_TIME_OFFSETS)
        )
        stay_hours = rng.choice(stay_durations)
        departure = (
            None
            if stay_hours is None
            else arrival + timedelta(hours=stay_hours) + rng.choice(_TIME_OFFSETS)
        )
        zone = rng.choice("AB" if vessel in ("103", "104", "105") else _ZONES[:-1])
        calls[vessel, arrival] = (vessel, zone, arrival, departure)
    ids = rng.sample(range(5000), len(calls))
    return [Call(call_id, *call) for call_id, call in zip(ids, calls.values())]


def generate_edge_case_messages(rng: Random) -> list[tuple]:
    malformed = [
        None,
        "",
        "timed out",
        "[]",
        "7",
        "null",
        "{}",
        payload()[:-1],
        payload() + "}",
        f"[{payload()}]",
    ]
    malformed += [
        '{"error": "lapsed"}',
        '{"MessageType": "PositionReport", "MetaData": [1]}',
    ]
    edge_case_values = {
        "message_type": ["ShipStaticData", "positionreport", None, 5],
        "without": ["MMSI", "ShipName", "latitude", "longitude", "time_utc"],
        "MMSI": [0, -4, "101", "0101", "abc", "", 101.5, True, None, [100], "1" * 21],
        "ShipName": [None, 7, 'Q "É" \\ \n', "", {"a": 1}],
        "latitude": [
            0,
            0.0,
            "10.2",
            None,
            91,
            1e300,
            True,
            9,
            8.9999997,
            11.0000003,
            10.0000005,
        ],
        "longitude": [0, "x", None, 181, -2, -0.7000005, 0.2500003],
        "time_utc": [
            "",
            None,
            5,
            "2026-02-30 01:00:00.1",
            "2026-01-30 01:00:00",
            "2026-01-30 01:00:00 +0000 UTC",
        ],
    }
    overrides = [
        {field: value} for field, values in edge_case_values.items() for value in values
    ]
    payloads = malformed + [payload(**override) for override in overrides]
    positions = [
        (10.2, -0.7),
        (11, 0.25),
        (11.2, 0.1),
        (9.5, 1.5),
        (12, 2),
        (12.5, 2.5),
        (-11.5, 20.5),
        (50, 50),
    ]
    for _ in range(300):
        (lat, lon), sent_at = rng.choice(positions), format_feed_time(
            at(rng.randrange(80))
        )
        payloads.append(
            payload(
                MMSI=rng.randrange(100, 106),
                latitude=lat,
                longitude=lon,
                time_utc=sent_at,
            )
        )
    rng.shuffle(payloads)
    received_at, messages = START, []
    for seq, text in enumerate(payloads):
        received_at += timedelta(
            minutes=rng.choice([0, 0, 0, 1, 2, 4, 5, 20, 21, 2000])
        ) + abs(rng.choice(_TIME_OFFSETS))
        messages.append((3 * seq - 1, received_at, text))
    return messages


def generate_ping_batches(batches: int, seed: int = 2) -> list[list[Ping]]:
    """Generate a week of pings in consecutive batches, including late pings and duplicates whose zone may differ."""
    rng = Random(seed)
    hours = 168
    zones = ["A", "A", "B", OPEN_SEA, OPEN_SEA, None]
    events = []
    for vessel in map(str, range(150)):
        zone, move_probability = rng.choice(zones), rng.choice([0.1, 0.5, 1])
        for hour in sorted(rng.sample(range(hours), rng.choice([4, 12, 30]))):
            zone = rng.choice(zones) if rng.random() < move_probability else zone
            on_time_batch = hour * batches // hours
            events.append(
                (
                    (
                        rng.randrange(on_time_batch, batches)
                        if rng.random() < 0.05
                        else on_time_batch
                    ),
                    hour,
                    zone,
                    vessel,
                )
            )
            if rng.random() < 0.05:
                events.append(
                    (
                        rng.randrange(on_time_batch, batches),
                        hour,
                        rng.choice(zones),
                        vessel,
                    )
                )
    batched_pings = [
        (
            batch,
            make_ping(
                seq,
                hour,
                zone,
                vessel,
                vessel_name=f"SHIP {seq}",
                landed_at=at((batch + 1) * hours / batches),
            ),
        )
        for seq, (batch, hour, zone, vessel) in zip(
            rng.sample(range(10 * len(events)), len(events)), events
        )
    ]
    return [
        [row for batch, row in batched_pings if batch == batch_index]
        for batch_index in range(batches)
    ]


def _generate_vessel_pings(rng: Random, vessel: str, count: int) -> Iterator[Ping]:
    """Yield pings whose zone, name and position usually carry over from the previous ping."""
    positions = [
        ("10", "-0.001"),
        ("10.001", "0.001"),
        ("10.006", "0.006"),
        ("10.5", "-0.5"),
        ("-11.5", "20.5"),
    ]
    outlier_positions = [("0", "0"), ("91", "181"), ("90", "-180"), ("-40", "100")]
    timestamps = (
        rng.choice(_DAYS) + timedelta(hours=rng.randrange(24)) for _ in range(count)
    )
    zone = OPEN_SEA
    name = "ALBA"
    position = positions[0]
    for event_time in sorted(
        timestamp + rng.choice(_TIME_OFFSETS) for timestamp in timestamps
    ):
        zone = rng.choice(_ZONES) if rng.random() < 0.4 else zone
        name = rng.choice(_NAMES) if rng.random() < 0.2 else name
        position = rng.choice(positions) if rng.random() < 0.2 else position
        lat, lon = map(
            Decimal, rng.choice(outlier_positions) if rng.random() < 0.05 else position
        )
        yield Ping(0, vessel, name, zone, lat, lon, event_time, event_time)


def _generate_edge_case_imports(rng: Random, calls: list[Call]) -> list[tuple]:
    import_rows = [
        (
            rng.choice([*_VESSELS[:6], None]),
            rng.choice(["A", "A", "B", "a", None]),
            rng.choice([*(at(-9000 - hour) for hour in range(8)), None]),
            rng.choice([at(-9000), at(-8990), None]),
        )
        for _ in range(150)
    ]
    return import_rows + [call[1:] for call in rng.sample(calls, 30)]
