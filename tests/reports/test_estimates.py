"""Tests that sketches stay within their error bounds when cardinality is too high for exact results."""

import math
from collections import Counter, defaultdict
from datetime import timedelta
from random import Random

import pytest

from quaywatch.plans.vessel_sketches import (
    VESSEL_SKETCHES,
    estimate_vessels,
    store_daily_sketches,
)
from quaywatch.reports import (
    approx_stay_quantiles,
    approx_top_transmitters,
    terminal_comparison,
)
from quaywatch.sources.inputs import read_table
from quaywatch.sources.schemas import PINGS
from tests.made_up import Call, at, make_ping
from tests.support import to_sorted_rows, write_input_tables


@pytest.fixture(scope="module")
def pings():
    rng = Random(11)
    hot_key_shares = {
        "runaway": 0.3,
        "ferry": 0.022,
        "borderline": 0.014,
        "tug": 0.008,
        "": 0.03,
        None: 0.1,
    }
    vessels = [
        vessel
        for vessel, share in hot_key_shares.items()
        for _ in range(int(share * 60_000))
    ]
    vessels += [str(rng.randrange(15_000)) for _ in range(60_000 - len(vessels))]
    hours = [0, 30, 50, None]
    zones = ["A", "A", "A", "B", None]
    return [
        make_ping(seq, rng.choice(hours), rng.choice(zones), vessel)
        for seq, vessel in enumerate(vessels)
    ]


@pytest.fixture(scope="module")
def calls():
    rng = Random(12)
    stays = [
        ("A", rng.choice([0, 50]), rng.lognormvariate(2, 1.5) - 1)
        for _ in range(30_000)
    ] + [("B", 0, 5)]
    return [
        Call(call_id, "1", zone, at(start), at(start + duration))
        for call_id, (zone, start, duration) in enumerate(stays)
    ]


@pytest.fixture(scope="module")
def delivery(pings, calls, tmp_path_factory):
    return write_input_tables(
        tmp_path_factory.mktemp("crowded"), ais_pings=pings, port_calls=calls
    )


def test_vessel_sketches_are_accurate_compact_and_idempotent(
    spark, warehouse, pings, delivery
):
    vessel_ids_by_group = defaultdict(list)
    for row in pings:
        if None not in (row.vessel_id, row.zone_code, row.event_time):
            day = row.event_time.date()
            for period in (("day", day), ("month", day.replace(day=1)), ("all", None)):
                vessel_ids_by_group[(row.zone_code, *period)].append(row.vessel_id)
    for date_filter in ("event_time < '2026-02-01'", "event_time >= '2026-01-31'"):
        store_daily_sketches(
            warehouse, read_table(spark, delivery, PINGS).filter(date_filter)
        )

    estimates = {
        row[:3]: row[3:] for row in to_sorted_rows(estimate_vessels(warehouse))
    }
    assert estimates == {
        key: (len(ids), pytest.approx(len(set(ids)), rel=0.05))
        for key, ids in vessel_ids_by_group.items()
    }
    assert (
        warehouse.table(VESSEL_SKETCHES)
        .read()
        .filter("length(sketch) > 17000")
        .isEmpty()
    )


def test_stay_quantile_rank_error_is_within_one_percent(spark, calls, delivery):
    stay_hours_by_group = defaultdict(list)
    for call in calls:
        for month in (call.arrival.date().replace(day=1), None):
            stay_hours_by_group[call.zone_code, month].append(
                (call.departure - call.arrival) / timedelta(hours=1)
            )
    estimates = to_sorted_rows(approx_stay_quantiles(spark, delivery))

    assert {row[:3] for row in estimates} == {
        (*key, len(hours)) for key, hours in stay_hours_by_group.items()
    }
    for zone, month, count, *quantiles in estimates:
        sorted_hours = sorted(stay_hours_by_group[zone, month])
        for percentile, estimate in zip((50, 90, 99), quantiles):
            min_rank = max((percentile - 1) * count // 100, 1)
            max_rank = math.ceil((percentile + 1) * count / 100)
            assert (
                sorted_hours[min_rank - 1] - 1e-9
                <= estimate
                <= sorted_hours[max_rank - 1] + 1e-9
            )


def test_top_transmitters_include_all_heavy_hitters_and_no_low_volume_vessels(
    spark, pings, delivery
):
    ping_counts = Counter(
        (row.landed_at.date(), row.vessel_id)
        for row in pings
        if row.vessel_id is not None
    )
    daily_totals = Counter(day for day, _ in ping_counts.elements())
    top_transmitters = to_sorted_rows(approx_top_transmitters(spark, delivery))

    assert {
        key
        for key, count in ping_counts.items()
        if count >= 0.02 * daily_totals[key[0]]
    } <= {row[:2] for row in top_transmitters}
    for day, vessel, total, estimate in top_transmitters:
        assert total == daily_totals[day]
        assert ping_counts[day, vessel] >= 0.01 * total
        assert estimate == pytest.approx(ping_counts[day, vessel], abs=0.01 * total)


def test_terminal_comparison_approx_vessel_counts_are_close_to_exact(spark, medium):
    exact_rows, approx_rows = (
        to_sorted_rows(terminal_comparison(spark, medium, exact))
        for exact in (True, False)
    )
    assert [row[1] for row in approx_rows] == pytest.approx(
        [row[1] for row in exact_rows], rel=0.15, abs=1
    )
