from decimal import Decimal

from quaywatch.operators.pings import (
    clean_pings,
    find_false_positions,
    get_latest_ping_per_vessel,
    find_stationary_pings,
    build_tracks,
)
from quaywatch.sources.schemas import PINGS
from tests.made_up import make_ping
from tests.support import assert_same_rows, create_df


def kept(spark, operator, pings):
    return sorted(
        row.ingest_seq
        for row in operator(create_df(spark, PINGS.schema, pings)).collect()
    )


def test_deduplication_keeps_last_ingested_complete_ping(spark):
    assert kept(
        spark,
        build_tracks,
        [
            make_ping(2, 0),
            make_ping(1, 0),
            make_ping(3, 0, lat=None),
            make_ping(4, 0, vessel="1 "),
        ],
    ) == [2, 4]


def test_null_time_pings_are_kept_in_staging_but_excluded_from_tracks(spark):
    pings = [
        make_ping(1, None),
        make_ping(2, None),
        make_ping(3, None, lon=None),
        make_ping(4, 0),
        make_ping(5, 0, vessel=None),
    ]
    assert kept(spark, clean_pings, pings) == [1, 2, 4]
    assert kept(spark, build_tracks, pings) == [4]


def test_keep_anonymous_retains_null_vessel_pings_without_deduplicating(spark):
    pings = [
        make_ping(1, 0, vessel=None),
        make_ping(2, 0, vessel=None),
        make_ping(3, 0, vessel=None, lat=None),
    ]
    assert kept(spark, lambda df: clean_pings(df, keep_anonymous=True), pings) == [1, 2]


def test_null_event_time_sorts_as_latest(spark):
    assert kept(
        spark,
        get_latest_ping_per_vessel,
        [make_ping(1, None), make_ping(2, None), make_ping(3, 99)],
    ) == [2]


def test_detects_position_bounces_across_midnight(spark):
    latitudes = {
        23.0: "20",
        23.5: "10",
        23.75: "0",
        24.0: "12",
        24.5: "10",
        25.0: "91",
        60.0: "12",
        99.0: "10",
    }
    pings = [
        make_ping(seq, hours, lat=Decimal(lat))
        for seq, (hours, lat) in enumerate(latitudes.items())
    ]
    false_positions_df = find_false_positions(
        create_df(spark, PINGS.schema, pings)
    ).select("ingest_seq", "reason")
    assert_same_rows(
        false_positions_df,
        [(1, "bounce"), (2, "invalid"), (3, "bounce"), (5, "invalid")],
    )


def test_stationary_thresholds_are_inclusive(spark):
    latitudes = {0: "10", 3: "10.002", 6.001: "10.002", 7: "10.004001"}
    pings = [
        make_ping(seq, hours, lat=Decimal(lat))
        for seq, (hours, lat) in enumerate(latitudes.items())
    ]
    assert kept(spark, find_stationary_pings, pings) == [0]
