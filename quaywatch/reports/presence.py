"""Vessel presence reports: open calls, live positions and traffic in the last 24 hours."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, isnull, try_divide

from quaywatch.functions.times import (
    hours_between,
    timestamp_literal,
    rounded_hours_between,
    within_last,
)
from quaywatch.operators.calls import filter_open_calls
from quaywatch.operators.joins import skew_join, with_terminal_name, with_vessel_name
from quaywatch.operators.pings import (
    filter_complete_pings,
    deduplicate_pings,
    get_latest_ping_per_vessel,
)
from quaywatch.rules import RECENT_WINDOW, SIGNAL_GAP_THRESHOLD
from quaywatch.sources.inputs import (
    CALLS_AS_OF,
    PINGS_AS_OF,
    read_pings_between,
    read_table,
    read_tables,
)
from quaywatch.sources.schemas import CALLS, TERMINALS, VESSELS


def percent_of_total(count_column: str) -> Column:
    """Return each row's percentage of the column total. Intended for results with one row per terminal."""
    return try_divide(
        col(count_column) * 100.0, F.sum(count_column).over(Window.partitionBy())
    )


def read_recent_pings(spark: SparkSession, data_dir: str, as_of: datetime) -> DataFrame:
    """Read complete pings from the 24 hours before ``as_of``, including duplicates."""
    pings = read_pings_between(spark, data_dir, as_of - RECENT_WINDOW, as_of)
    return filter_complete_pings(pings).filter(
        within_last("event_time", RECENT_WINDOW, as_of)
    )


def present_now(
    spark: SparkSession, data_dir: str, as_of: datetime = CALLS_AS_OF
) -> DataFrame:
    """Return open calls of registered vessels at registered terminals, with the hours since arrival."""
    calls, vessels, terminals = read_tables(spark, data_dir, CALLS, VESSELS, TERMINALS)
    enriched_calls = with_terminal_name(
        with_vessel_name(filter_open_calls(calls), vessels, "inner"), terminals, "inner"
    )
    elapsed = hours_between("arrival", timestamp_literal(as_of))
    return enriched_calls.select(
        "call_id",
        "vessel_id",
        "vessel_name",
        "terminal",
        "arrival",
        elapsed.alias("elapsed_hours"),
    )


def present_now_recent(
    spark: SparkSession, data_dir: str, as_of: datetime = CALLS_AS_OF
) -> DataFrame:
    """Return open calls that began in the last 24 hours. The cutoff excludes stale calls with a missed departure."""
    calls, vessels, terminals = read_tables(spark, data_dir, CALLS, VESSELS, TERMINALS)
    recent_calls = calls.filter(isnull("departure") & _arrived_recently(as_of))
    enriched_calls = with_terminal_name(
        with_vessel_name(recent_calls, vessels), terminals
    )
    elapsed = rounded_hours_between("arrival", timestamp_literal(as_of))
    return enriched_calls.select(
        "call_id",
        "vessel_id",
        "vessel_name",
        "terminal",
        "arrival",
        elapsed.alias("elapsed_hours"),
    )


def present_with_live_signal(
    spark: SparkSession, data_dir: str, as_of: datetime = CALLS_AS_OF
) -> DataFrame:
    """Return open calls of vessels with a ping in the last 24 hours.

    ``still_there`` indicates whether the latest ping is in the call's zone.
    """
    calls = read_table(spark, data_dir, CALLS)
    recent_pings = filter_complete_pings(
        read_pings_between(spark, data_dir, as_of - SIGNAL_GAP_THRESHOLD, as_of)
    )
    latest_pings = get_latest_ping_per_vessel(recent_pings).selectExpr(
        "vessel_id", "event_time AS last_ping", "zone_code AS last_zone_code"
    )
    return skew_join(
        filter_open_calls(calls), latest_pings, "vessel_id", "inner"
    ).selectExpr(
        "call_id",
        "vessel_id",
        "zone_code",
        "arrival",
        "last_ping",
        "last_zone_code",
        "zone_code <=> last_zone_code AS still_there",
    )


def occupancy_share(
    spark: SparkSession, data_dir: str, as_of: datetime = CALLS_AS_OF
) -> DataFrame:
    """Return each terminal's share of all open calls and of those that began in the last 24 hours."""
    call_counts = (
        filter_open_calls(read_table(spark, data_dir, CALLS))
        .groupBy("zone_code")
        .agg(
            count("*").alias("open_calls"),
            count_if(_arrived_recently(as_of)).alias("recent_calls"),
        )
    )
    return call_counts.select(
        "zone_code",
        "open_calls",
        percent_of_total("open_calls").alias("share_pct"),
        "recent_calls",
        percent_of_total("recent_calls").alias("recent_share_pct"),
    )


def latest_positions(
    spark: SparkSession, data_dir: str, as_of: datetime = PINGS_AS_OF
) -> DataFrame:
    """Return each vessel's latest position in the last 24 hours, for the live map."""
    latest_pings = get_latest_ping_per_vessel(read_recent_pings(spark, data_dir, as_of))
    return with_terminal_name(
        latest_pings, read_table(spark, data_dir, TERMINALS)
    ).select(
        "vessel_id", "vessel_name", "zone_code", "terminal", "lat", "lon", "event_time"
    )


def ping_count_24h(
    spark: SparkSession, data_dir: str, as_of: datetime = PINGS_AS_OF
) -> DataFrame:
    """Count pings and vessels per zone in the last 24 hours, with a grand total row even if there are no pings."""
    ping_counts = (
        deduplicate_pings(read_recent_pings(spark, data_dir, as_of))
        .groupBy("zone_code", "vessel_id")
        .count()
    )
    count_aggs = [
        expr("coalesce(sum(count), 0) AS pings"),
        expr("count(DISTINCT vessel_id) AS vessel_count"),
    ]
    zone_counts = (
        ping_counts.groupBy("zone_code")
        .agg(*count_aggs)
        .selectExpr("false AS is_total", "*")
    )
    return zone_counts.unionByName(
        ping_counts.agg(*count_aggs).selectExpr("true AS is_total", "*"),
        allowMissingColumns=True,
    )


def _arrived_recently(as_of: datetime) -> Column:
    return col("arrival") > timestamp_literal(as_of - RECENT_WINDOW)
