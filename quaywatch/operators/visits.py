"""Derive terminal visits and waits at sea from vessel tracks.

These operators build on *zone segments*: one row for each continuous period that a vessel spends
in one zone on one day. There are far fewer segments than pings, and a late-arriving ping changes only
the segments of its own day, so the incremental jobs persist them.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, expr, isnotnull, when

from quaywatch.functions.times import hours_between
from quaywatch.functions.zones import at_terminal, enters_terminal, in_open_sea
from quaywatch.operators.joins import skew_join
from quaywatch.operators.running import with_running_total
from quaywatch.operators.timeline import (
    build_counted_segments,
    build_daily_segments,
    build_numbered_runs,
    merge_segments_into_runs,
    with_neighbours,
)


def zone_pieces(track_pings: DataFrame) -> DataFrame:
    """Build zone segments per vessel and ``day``, with ``first_time``, ``last_time`` and a count of ``pings``."""
    return build_counted_segments(
        track_pings, "vessel_id", ["zone_code"], "event_time", count="pings"
    )


def build_zone_runs(
    segments: DataFrame, max_silence: timedelta | None = None, **measures: Column
) -> DataFrame:
    """Merge segments into maximal runs of a vessel's pings in one zone, with a count of ``pings``.

    A reporting gap ends a run only if it exceeds ``max_silence``, which must be at least one day
    because segments do not record their internal gaps.
    """
    if max_silence is not None and max_silence < timedelta(days=1):
        raise ValueError("max_silence must be at least one day")
    return merge_segments_into_runs(
        segments,
        "vessel_id",
        "zone_code",
        max_silence,
        pings=F.sum("pings"),
        **measures,
    )


def arrivals(segments: DataFrame) -> DataFrame:
    """Return one row per terminal entry, with the zone and timestamp of the vessel's previous ping."""
    entries = with_neighbours(
        segments,
        ["vessel_id"],
        ["first_time"],
        col("day"),
        ("zone_code", "last_time"),
        where=enters_terminal(),
    )
    return entries.selectExpr(
        "vessel_id",
        "first_time AS arrival",
        "zone_code",
        "previous.zone_code AS previous_zone_code",
        "previous.last_time AS previous_time",
    )


def visits(segments: DataFrame, **measures: Column) -> DataFrame:
    """Return terminal visits. Departure is the visit's last ping time, or null until the vessel reports elsewhere."""
    return _runs_to_visits(
        build_zone_runs(segments, **measures).filter(at_terminal()), *measures
    )


def build_numbered_visits(segments: DataFrame) -> DataFrame:
    """Return :func:`visits` with ``visit_no``, starting at 1 for each vessel, and ``stay_hours``."""
    runs = build_numbered_runs(
        segments,
        "vessel_id",
        "zone_code",
        at_terminal(),
        "visit_no",
        pings=F.sum("pings"),
    )
    return (
        _runs_to_visits(runs, "visit_no")
        .select(
            "vessel_id",
            "arrival",
            "zone_code",
            "visit_no",
            "last_seen",
            "departure",
            "pings",
        )
        .withColumn("stay_hours", hours_between("arrival", "departure"))
    )


def derive_calls_by_voyage(segments: DataFrame) -> DataFrame:
    """Derive the calls that would be stored if a refresh ran after every ping.

    Departure is the vessel's last ping at the terminal before its next open-sea ping, if later than the arrival.
    """
    voyages = with_running_total(
        segments,
        ["vessel_id"],
        "first_time",
        col("day"),
        when(in_open_sea(), 1).otherwise(0),
    )
    departed_segments = voyages.filter(at_terminal() & expr("running < total"))
    join_keys = ["vessel_id", "running", "zone_code"]
    exits = departed_segments.groupBy(join_keys).agg(
        F.max("last_time").alias("departure")
    )
    departures = skew_join(departed_segments, exits, join_keys).selectExpr(
        "vessel_id", "first_time AS arrival", "departure"
    )
    terminal_arrivals = arrivals(segments).select("vessel_id", "arrival", "zone_code")
    return terminal_arrivals.join(
        departures.filter("departure > arrival"), ["vessel_id", "arrival"], "left"
    )


def merge_consecutive_visits(split_visits: DataFrame, max_gap: timedelta) -> DataFrame:
    """Merge consecutive visits to the same terminal that are at most ``max_gap`` apart."""
    measures = {
        "visits": F.sum("visits"),
        "pings": F.sum("pings"),
        "departed": bool_and("departed"),
    }
    visits_with_counts = split_visits.selectExpr(
        "*",
        "to_date(arrival) AS day",
        "1 AS visits",
        "departure IS NOT NULL AS departed",
    )
    segments = build_daily_segments(
        visits_with_counts,
        "vessel_id",
        "zone_code",
        "arrival",
        "last_seen",
        max_gap,
        **measures,
    )
    return merge_segments_into_runs(
        segments, "vessel_id", "zone_code", max_gap, **measures
    ).selectExpr(
        "vessel_id",
        "first_time AS arrival",
        "zone_code",
        "last_time AS last_seen",
        "CASE WHEN departed THEN last_time END AS departure",
        "visits",
        "pings",
    )


def detect_waits(
    segments: DataFrame, max_silence: timedelta | None = None
) -> DataFrame:
    """Return completed open-sea runs. A wait ends at the next ping, whose zone is ``next_zone_code``."""
    return (
        build_zone_runs(segments, max_silence)
        .filter(in_open_sea() & isnotnull("following"))
        .selectExpr(
            "vessel_id",
            "first_time AS wait_start",
            "last_time AS last_heard",
            "following.first_time AS wait_end",
            "following.zone_code AS next_zone_code",
        )
    )


def find_confirmed_exits(segments: DataFrame) -> DataFrame:
    """Aggregate, per vessel and terminal, the pings for which a later open-sea ping confirms an exit.

    Returns their latest timestamp (``last_seen``) and count. All days before the vessel's last
    open-sea day are fully confirmed, so its history is pre-aggregated to one row per day and zone.
    """
    last_sea_time = F.max(when(in_open_sea(), col("last_time"))).over(
        Window.partitionBy("vessel_id", "day")
    )
    daily_stats = (
        segments.withColumn("at_sea_until", last_sea_time)
        .groupBy("vessel_id", "day", "zone_code")
        .agg(
            F.max("last_time").alias("last_time"),
            F.sum("pings").alias("pings"),
            expr(
                "max(last_time) FILTER (WHERE last_time < at_sea_until) AS last_time_before_sea"
            ),
            expr(
                "sum(pings) FILTER (WHERE last_time < at_sea_until) AS pings_before_sea"
            ),
        )
    )
    last_sea_day = F.max(when(in_open_sea(), col("day"))).over(
        Window.partitionBy("vessel_id")
    )
    return (
        daily_stats.withColumn("last_sea_day", last_sea_day)
        .filter(at_terminal() & expr("day <= last_sea_day"))
        .groupBy("vessel_id", "zone_code")
        .agg(
            expr(
                "max(if(day < last_sea_day, last_time, last_time_before_sea)) AS last_seen"
            ),
            expr(
                "sum(if(day < last_sea_day, pings, pings_before_sea)) AS confirmed_pings"
            ),
        )
        .filter("last_seen IS NOT NULL")
    )


def with_scheduled_departure(
    calls: DataFrame, segments: DataFrame, output_col: str = "departure"
) -> DataFrame:
    """Set ``output_col`` to the departure the scheduled refresh would assign, or null if there is none.

    The refresh uses the vessel's last confirmed ping at the terminal if it is after the arrival.
    It ignores visit boundaries, so all of a vessel's open calls at one terminal get the same departure.
    """
    exits = find_confirmed_exits(segments).selectExpr(
        "vessel_id", "zone_code", "last_seen AS _exit"
    )
    calls_with_exits = skew_join(calls, exits, ["vessel_id", "zone_code"])
    return calls_with_exits.withColumn(
        output_col, expr("CASE WHEN _exit > arrival THEN _exit END")
    ).drop("_exit")


def _runs_to_visits(runs: DataFrame, *extra_cols: str) -> DataFrame:
    return runs.selectExpr(
        "vessel_id",
        "first_time AS arrival",
        "zone_code",
        "last_time AS last_seen",
        "CASE WHEN following IS NOT NULL THEN last_time END AS departure",
        "pings",
        *extra_cols,
    )
