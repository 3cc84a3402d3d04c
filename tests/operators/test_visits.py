from datetime import timedelta

import pytest

from quaywatch.operators.pings import build_tracks
from quaywatch.operators.visits import (
    merge_consecutive_visits,
    visits,
    detect_waits,
    with_scheduled_departure,
    zone_pieces,
    build_zone_runs,
)
from quaywatch.rules import OPEN_SEA as SEA
from quaywatch.sources.schemas import PINGS
from tests.made_up import at, make_track
from tests.support import assert_same_rows, create_df, to_sorted_rows

# Each scenario pairs a track of (hours, zone) with its expected visits: (arrival, departure, scheduled-rule departure).
VISIT_SCENARIOS = {
    "simple call": ([(0, SEA), (10, "A"), (20, "A"), (30, SEA)], [(10, 20, 20)]),
    "first heard in a terminal": ([(0, "A"), (10, "A")], [(0, None, None)]),
    "terminal to terminal": (
        [(0, "A"), (10, "A"), (20, "B"), (30, SEA)],
        [(0, 10, 10), (20, 20, None)],
    ),
    "two visits": (
        [(0, "A"), (1, "A"), (5, SEA), (10, "A"), (12, "A"), (15, SEA)],
        [(0, 1, 12), (10, 12, 12)],
    ),
    "single ping, then back": (
        [(0, "A"), (5, SEA), (10, "A"), (12, "A"), (15, SEA)],
        [(0, 0, 12), (10, 12, 12)],
    ),
    "back and still there": (
        [(0, "A"), (1, "A"), (5, SEA), (10, "A"), (12, "A")],
        [(0, 1, 1), (10, None, None)],
    ),
    "unlabelled ping between": (
        [(0, "A"), (5, None), (10, "A")],
        [(0, 0, None), (10, None, None)],
    ),
    "silent for weeks at the berth": (
        [(23, "A"), (24, "A"), (900, "A"), (2000, SEA)],
        [(23, 900, 900)],
    ),
    "codes differ in case": ([(0, "A"), (1, "a")], [(0, 0, None), (1, None, None)]),
    "never in port": ([(0, SEA), (50, SEA)], []),
}


def build_zone_pieces(spark, pings):
    return zone_pieces(build_tracks(create_df(spark, PINGS.schema, pings)))


@pytest.fixture(scope="module")
def found(spark):
    segments_df = build_zone_pieces(
        spark,
        [
            row
            for scenario, (steps, _) in VISIT_SCENARIOS.items()
            for row in make_track(*steps, vessel=scenario)
        ],
    )
    visits_df = with_scheduled_departure(visits(segments_df), segments_df, "scheduled")
    return to_sorted_rows(
        visits_df.select("vessel_id", "arrival", "departure", "scheduled")
    )


@pytest.mark.parametrize("story", VISIT_SCENARIOS)
def test_arrivals_and_departures_under_both_rules(found, story):
    expected = [
        tuple(None if hours is None else at(hours) for hours in visit)
        for visit in VISIT_SCENARIOS[story][1]
    ]
    assert_same_rows([row[1:] for row in found if row[0] == story], expected)


def test_wait_ends_at_next_ping_and_open_waits_are_excluded(spark):
    segments_df = build_zone_pieces(
        spark, make_track((0, SEA), (30, SEA), (90, "A"), (100, SEA))
    )
    assert_same_rows(detect_waits(segments_df), [("1", at(0), at(30), at(90), "A")])


def test_gap_exceeding_max_silence_starts_new_wait(spark):
    segments_df = build_zone_pieces(
        spark, make_track((0, SEA), (24, SEA), (48.5, SEA), (50, "A"))
    )
    expected = [
        ("1", at(0), at(24), at(48.5), SEA),
        ("1", at(48.5), at(48.5), at(50), "A"),
    ]
    assert_same_rows(detect_waits(segments_df, max_silence=timedelta(days=1)), expected)


def test_rejects_max_silence_below_one_day(spark):
    with pytest.raises(ValueError, match="at least one day"):
        build_zone_runs(build_zone_pieces(spark, []), max_silence=timedelta(hours=23))


def test_merges_visits_across_short_gaps_unless_another_terminal_is_visited(spark):
    steps = [
        (20, "A"),
        (21, SEA),
        (23, "A"),
        (24, None),
        (26, "A"),
        (27, "B"),
        (28, "A"),
        (29, SEA),
        (31.5, "A"),
    ]
    merged_df = merge_consecutive_visits(
        visits(build_zone_pieces(spark, make_track(*steps))), timedelta(hours=3)
    )
    assert_same_rows(
        merged_df.select("arrival", "departure", "visits"),
        [
            (at(20), at(26), 3),
            (at(27), at(27), 1),
            (at(28), at(28), 1),
            (at(31.5), None, 1),
        ],
    )
