"""Tests of reports against hand-calculated results. Hour 0 is Friday, 30 January 2026; the as-of time is hour 48."""

from datetime import date
from decimal import Decimal
from math import pi

import pytest

from quaywatch import reports
from quaywatch.rules import OPEN_SEA as SEA
from tests.made_up import TERMINALS, at, make_ping, make_track
from tests.support import assert_same_rows, write_input_tables

MINUTE, SECOND = 1 / 60, 1 / 3600
FRIDAY = date(2026, 1, 30)
SATURDAY = date(2026, 1, 31)


def calls(*stays):
    """Build port call rows from (vessel, zone, arrival hour, departure hour) tuples, with IDs starting at 1."""
    return [
        (
            call_id,
            vessel,
            zone,
            at(arrival),
            None if departure is None else at(departure),
        )
        for call_id, (vessel, zone, arrival, departure) in enumerate(stays, 1)
    ]


@pytest.fixture
def report(spark, tmp_path):
    return lambda name, **tables: getattr(reports, name)(
        spark, write_input_tables(tmp_path, terminals=TERMINALS, **tables)
    )


def test_back_to_back_calls_do_not_overlap(report):
    port_calls = calls(
        ("1", "A", 0.5, 1.5),
        ("2", "A", 1.5, 2),
        ("3", "A", 0.25, 0.75),
        ("4", "B", 47.5, None),
        ("5", "B", 3, 3),
    )
    expected = [
        ("A", at(0), 2, 1.0, 2),
        ("A", at(1), 2, 1.0, 1),
        ("B", at(47), 1, 0.5, 1),
    ]
    assert_same_rows(
        report("hourly_terminal_occupancy", port_calls=port_calls), expected
    )


def test_simultaneous_departure_and_arrival_do_not_split_congestion_episode(report):
    # 28 stay hours over 20 hours give a mean load of 1.4, so the threshold is ceil(1.25 * 1.4) = 2.
    port_calls = calls(
        ("1", "A", 0, 20),
        ("2", "A", 4, 9),
        ("3", "A", 5, 6),
        ("4", "A", 6, 8),
        ("5", "A", 5, None),
    )
    assert_same_rows(
        report("congestion_episodes", port_calls=port_calls),
        [("A", at(5), at(8), 2, 3, 3.0)],
    )


def test_gap_over_24_hours_counts_as_voyage_and_exactly_24_as_waiting(report):
    pings = make_track((0, SEA), (25, SEA), (49, SEA), (50, "A"), (53, "A"), (54, "B"))
    expected = [
        ("1", at(50), "A", 50.0, 25.0, 3.0, 28.0),
        ("1", at(54), "B", 0.0, 0.0, None, None),
    ]
    assert_same_rows(report("turnaround_breakdown", ais_pings=pings), expected)


def test_monthly_report_counts_distinct_vessels_per_rollup_level(report):
    january = date(2026, 1, 1)
    february = date(2026, 2, 1)
    port_calls = calls(
        ("1", "A", -100, -52),
        ("1", "B", -50, 0),
        ("2", "X", 48, 50),
        ("2", "A", 60, None),
    )
    assert_same_rows(
        report("monthly_port_report", port_calls=port_calls),
        [
            (january, "terminal", "Alder", "A", 1, 1, 48.0, 0, 0),
            (january, "terminal", "Alder", "B", 1, 1, 50.0, 1, 0),
            (january, "city", "Alder", None, 2, 1, 49.0, 1, 0),
            (january, "all", None, None, 2, 1, 49.0, 1, 0),
            (february, "terminal", None, "X", 1, 1, 2.0, 0, 0),
            (february, "city", None, None, 1, 1, 2.0, 0, 0),
            (february, "all", None, None, 1, 1, 2.0, 0, 2),
        ],
    )


def test_weekly_pattern_includes_all_hours_and_flags_tied_peaks(report):
    port_calls = calls(
        ("1", "A", 0, 2),
        ("2", "A", 168.5, 172.5),
        ("1", "A", 71, None),
        ("2", "A", 71.9, None),
        ("3", "A", 72, 73),
    )
    pattern_df = report("weekly_arrival_pattern", port_calls=port_calls)
    assert pattern_df.count() == 168
    assert_same_rows(
        pattern_df.filter("arrivals > 0"),
        [
            ("A", 5, 0, False, 2, 40.0, 3.0, True),
            ("A", 7, 23, True, 2, 40.0, None, True),
            ("A", 1, 0, False, 1, 20.0, 1.0, False),
        ],
    )


def test_gap_of_exactly_20_minutes_is_not_an_outage(report):
    messages = [
        (seq, at(minutes * MINUTE), None)
        for seq, minutes in enumerate([0, 20, 41, 41, 45, 46])
    ]
    assert_same_rows(
        report("feed_outages", ais_messages=messages),
        [(at(20 * MINUTE), at(41 * MINUTE), 21.0, 3)],
    )


def test_delay_must_exceed_threshold_to_count_as_late(report):
    pings = [
        make_ping(1, 1, landed_at=at(1 + 5 * MINUTE)),
        make_ping(2, 2, landed_at=at(3)),
        make_ping(3, 5, landed_at=at(4)),
        make_ping(4, 0, lat=None),
        make_ping(5, 2, landed_at=at(24)),
    ]
    expected = [(FRIDAY, 4, 1, 0, 1, 1, 0, 0), (SATURDAY, 1, 1, 1, 0, 0, 1, 1)]
    assert_same_rows(report("landing_quality_profile", ais_pings=pings), expected)


def test_median_gap_averages_two_middle_values(report):
    pings = [
        *make_track((0, "A"), (1, "A"), (25, "A"), (50, "A"), (80, SEA)),
        make_ping(9, 0, vessel="2"),
    ]
    assert_same_rows(
        report("vessel_signal_quality", ais_pings=pings),
        [("1", 5, 1470.0, 30.0, 2, 1), ("2", 1, None, None, 0, 0)],
    )


def test_grid_cells_round_toward_negative_infinity(report):
    west_coords = {"lat": Decimal("0.019"), "lon": Decimal("-0.001")}
    pings = [
        make_ping(1, 0, "B", **west_coords),
        make_ping(2, 24, "A", **west_coords),
        make_ping(3, 25, None, **west_coords),
    ]
    pings += [make_ping(4, 1, None, lat=Decimal(90)), make_ping(5, 2, lat=Decimal(91))]
    assert_same_rows(
        report("traffic_density_grid", ais_pings=pings),
        [(1, -1, 3, 1, 2, "A"), (9000, 100, 1, 1, 1, None)],
    )


def test_daily_route_skips_null_zones_and_ends_at_midnight(report):
    pings = [
        make_ping(1, 0),
        make_ping(2, 1, None, lat=Decimal(11)),
        make_ping(3, 2),
        make_ping(4, 3, SEA),
        make_ping(5, 24, None, lat=Decimal(50)),
    ]
    two_degrees_km = 2 * 6371 * pi / 180
    expected = [
        ("1", FRIDAY, 4, at(0), at(3), two_degrees_km, "A>OPEN_SEA"),
        ("1", SATURDAY, 1, at(24), at(24), 0.0, ""),
    ]
    assert_same_rows(report("vessel_daily_routes", ais_pings=pings), expected)


def test_flows_count_all_moves_but_exclude_invalid_transit_times(report):
    port_calls = calls(
        ("1", "A", 0, 1),
        ("1", SEA, 2, 3),
        ("1", "B", 4, 9),
        ("1", "A", 8, None),
        ("1", "A", 10, 11),
        ("1", "B", 11, 12),
    )
    expected = [
        ("A", "B", 2, 1, 200 / 3, 1.5),
        ("A", "A", 1, 1, 100 / 3, None),
        ("B", "A", 1, 1, 100.0, None),
    ]
    assert_same_rows(report("terminal_flows", port_calls=port_calls), expected)


def test_overstay_threshold_is_exclusive_and_stay_hours_round_half_up(report):
    port_calls = calls(
        ("1", "A", -24, None),
        ("2", "B", -72, SECOND),
        ("3", "C", 0, 18 * SECOND),
        ("3", "X", 1, 1 + 17 * SECOND),
    )
    scorecard_df = report("terminal_scorecard", port_calls=port_calls)
    assert_same_rows(
        scorecard_df,
        [("North Quay", 2, Decimal("72.00"), 1), (None, 2, Decimal("0.01"), 0)],
    )
    assert_same_rows(
        report(
            "stay_report", port_calls=port_calls, vessels=[("1", "ALBA", None)]
        ).drop("arrival", "departure"),
        [
            (1, "1", "ALBA", "North Quay", Decimal("72.00"), False),
            (2, "2", None, "North Quay", Decimal("72.00"), True),
            (3, "3", None, None, Decimal("0.01"), False),
            (4, "3", None, None, Decimal("0.00"), False),
        ],
    )


def test_service_vessel_candidate_thresholds_are_inclusive(report):
    def make_stays(vessel, zones, stay_hours):
        return [
            (vessel, zone, 10 * i, 10 * i + stay_hours) for i, zone in enumerate(zones)
        ]

    mostly_home_zones = "AB" * 9 + "CC"
    port_calls = calls(
        *make_stays("just", mostly_home_zones, 8),
        *make_stays("listed", mostly_home_zones, 8),
        *make_stays("slow", mostly_home_zones, 8 + SECOND),
        *make_stays("rare", "A" * 19, 1),
        *make_stays("roaming", mostly_home_zones + "C", 1),
    )
    candidates_df = report(
        "service_vessel_candidates",
        port_calls=port_calls,
        service_vessels=[("listed", None, None)],
    )
    assert_same_rows(candidates_df, [("just", None, "Alder", 20, 18, 8.0)])


def test_arrival_on_cycle_boundary_belongs_to_new_cycle(report):
    port_calls = calls(
        ("1", "A", 0, 1),
        ("2", "A", 299 * SECOND, None),
        ("3", "A", 5 * MINUTE, 1),
        ("4", SEA, 0, 1),
    )
    assert_same_rows(
        report("arrivals_per_cycle", port_calls=port_calls),
        [("A", at(0), 2), ("A", at(5 * MINUTE), 1)],
    )


def test_rows_with_null_keys_are_not_counted_as_duplicates(report):
    audit_df = report(
        "key_constraint_audit",
        ais_pings=make_track(
            (0, "A"), (0, "A"), (0, "B"), (1, "A"), (None, "A"), (None, "A")
        ),
    )
    expected = [
        ("ais_pings", "vessel_id, event_time", 6, 2, 1, 2),
        ("terminals", "zone_code", 5, 0, 0, 0),
    ]
    assert_same_rows(audit_df.filter("rows_checked > 0"), expected)
