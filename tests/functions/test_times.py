from datetime import datetime, timedelta, timezone
from decimal import Decimal

import pytest

from quaywatch.functions import times
from tests.made_up import START, at


def evaluate_column(spark, column):
    return spark.sql("SELECT 1").select(column).first()[0]


@pytest.mark.parametrize(
    "seconds, expected",
    [
        (18, "0.01"),
        (17.999999, "0.00"),
        (-18, "-0.01"),
        (3618, "1.01"),
        (2.4e9, "666666.67"),
    ],
)
def test_rounded_hours_between_rounds_half_away_from_zero(spark, seconds, expected):
    start = times.timestamp_literal(START)
    end = times.timestamp_literal(START + timedelta(seconds=seconds))
    assert evaluate_column(spark, times.rounded_hours_between(start, end)) == Decimal(
        expected
    )


@pytest.mark.parametrize(
    "extra, expected", [(timedelta(0), False), (timedelta(microseconds=1), True)]
)
def test_longer_than_excludes_exact_threshold(spark, extra, expected):
    exceeded = times.longer_than(
        times.timestamp_literal(START),
        times.timestamp_literal(at(48) + extra),
        timedelta(hours=48),
    )
    assert evaluate_column(spark, exceeded) is expected


@pytest.mark.parametrize(
    "hours, expected", [(-24, False), (-23.9, True), (0, True), (0.1, False)]
)
def test_within_last_excludes_start_and_includes_end(spark, hours, expected):
    assert (
        evaluate_column(
            spark,
            times.within_last(
                times.timestamp_literal(at(hours)), timedelta(days=1), START
            ),
        )
        is expected
    )


@pytest.mark.parametrize(
    "time, minutes, expected",
    [
        (datetime(2026, 3, 8, 2, 30), 60, datetime(2026, 3, 8, 2)),
        (datetime(2026, 1, 1, 0, 5), 5, datetime(2026, 1, 1, 0, 5)),
        (datetime(1969, 12, 31, 23, 59, 59, 999999), 5, datetime(1969, 12, 31, 23, 55)),
    ],
    ids=["hour that the session's zone skips", "on the start", "before 1970"],
)
def test_cycle_start(spark, time, minutes, expected):
    assert (
        evaluate_column(
            spark,
            times.cycle_start(f"TIMESTAMP_NTZ '{time}'", timedelta(minutes=minutes)),
        )
        == expected
    )


@pytest.mark.parametrize(
    "length",
    [timedelta(0), timedelta(seconds=90), timedelta(minutes=7), timedelta(days=2)],
)
def test_cycle_start_rejects_invalid_length(length):
    with pytest.raises(ValueError, match="divide a day"):
        times.cycle_start("arrival", length)


def test_as_utc_converts_timezone_aware_datetime():
    assert (
        times.as_utc(datetime(2026, 1, 30, 1, tzinfo=timezone(timedelta(hours=1))))
        == START
    )
