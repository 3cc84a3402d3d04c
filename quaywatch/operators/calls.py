"""Port call transformations: stay durations, moves between terminals and terminal occupancy."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, expr, greatest, lit, to_date

from quaywatch.functions.times import timestamp_literal, seconds_between
from quaywatch.functions.zones import at_terminal
from quaywatch.operators.running import with_unique_id
from quaywatch.operators.timeline import with_neighbours

# Natural key: a vessel has at most one arrival per timestamp.
CALL_KEY = ["vessel_id", "arrival"]


def stay_end(as_of: datetime) -> Column:
    """Return the departure time, or ``as_of`` if the call is still open."""
    return coalesce("departure", timestamp_literal(as_of))


def filter_terminal_calls(calls: DataFrame) -> DataFrame:
    """Return only the calls at terminals. Legacy warehouses also recorded time in open sea as calls."""
    return calls.filter(at_terminal())


def filter_open_calls(calls: DataFrame) -> DataFrame:
    """Return the terminal calls without a departure."""
    return filter_terminal_calls(calls).filter("departure IS NULL")


def get_completed_calls(calls: DataFrame) -> DataFrame:
    """Return the terminal calls with a departure, adding ``stay_seconds``."""
    completed = filter_terminal_calls(calls).filter("departure IS NOT NULL")
    return completed.withColumn("stay_seconds", seconds_between("arrival", "departure"))


def get_max_call_id(calls: DataFrame, default: int = 0) -> int:
    """Return the maximum ``call_id``, or ``default`` if there is none."""
    return calls.selectExpr(f"coalesce(max(call_id), {default})").first()[0]


def with_new_call_ids(new_calls: DataFrame, max_call_id: int) -> DataFrame:
    """Assign each new call a unique ``call_id`` greater than ``max_call_id``."""
    return with_unique_id(new_calls, "call_id", CALL_KEY, after=lit(max_call_id))


def get_terminal_moves(calls: DataFrame) -> DataFrame:
    """Return each pair of consecutive terminal calls per vessel, with the transit time in seconds."""
    calls_with_previous = with_neighbours(
        filter_terminal_calls(calls),
        ["vessel_id"],
        ["arrival", "call_id"],
        to_date("arrival"),
        ("zone_code", "departure"),
    )
    return calls_with_previous.filter("previous IS NOT NULL").select(
        "vessel_id",
        expr("previous.zone_code AS from_zone_code"),
        expr("zone_code AS to_zone_code"),
        seconds_between("previous.departure", "arrival").alias("transit_seconds"),
    )


def filter_positive_duration_calls(calls: DataFrame) -> DataFrame:
    """Return the terminal calls that depart after they arrive and therefore count toward occupancy."""
    return filter_terminal_calls(calls).filter("departure > arrival")


def split_calls_by_week(calls: DataFrame) -> DataFrame:
    """Split :func:`filter_positive_duration_calls` output by ``week``, allowing an independent sweep line per week."""
    week_start_sql = "CAST(to_date(arrival) - weekday(arrival) AS TIMESTAMP_NTZ)"
    return (
        calls.withColumn(
            "week",
            expr(f"explode(sequence(0, datediff(departure, {week_start_sql}) DIV 7))"),
        )
        .withColumn("week", expr(f"{week_start_sql} + INTERVAL 7 DAYS * week"))
        .filter("week < departure")
        .withColumns(
            {
                "arrival": greatest("arrival", "week"),
                "departure": expr("least(departure, week + INTERVAL 7 DAYS)"),
            }
        )
    )


def compute_occupancy_changes(calls: DataFrame, *keys: str) -> DataFrame:
    """Compute ``arrivals`` and the net occupancy ``change`` per terminal, ``keys`` and ``moment``.

    Expects calls filtered by :func:`filter_positive_duration_calls`.
    """
    return (
        calls.selectExpr(
            "zone_code",
            *keys,
            "stack(2, arrival, 1, departure, -1) AS (moment, change)",
        )
        .groupBy("zone_code", *keys, "moment")
        .agg(expr("sum(change) AS change"), expr("count_if(change > 0) AS arrivals"))
    )
