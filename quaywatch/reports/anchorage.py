"""Anchorage reports on time spent outside terminals (anchored or under way), an early indicator of congestion."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, rank

from quaywatch.functions.times import (
    seconds_to_hours,
    hours_between,
    timestamp_literal,
    rounded_hours_between,
    seconds_between,
)
from quaywatch.functions.zones import in_open_sea
from quaywatch.operators.calls import stay_end
from quaywatch.operators.joins import skew_join, broadcast_if_small, with_vessel_name
from quaywatch.operators.pings import (
    filter_complete_pings,
    get_latest_ping_per_vessel,
    build_tracks,
)
from quaywatch.operators.running import (
    compute_distribution,
    median,
    with_descending_rank,
)
from quaywatch.operators.visits import detect_waits, zone_pieces, build_zone_runs
from quaywatch.reports.visits import read_zone_segments
from quaywatch.rules import LONG_WAIT_THRESHOLD, SIGNAL_GAP_THRESHOLD
from quaywatch.session import checkpointed
from quaywatch.sources.inputs import (
    CALLS_AS_OF,
    PINGS_AS_OF,
    read_pings_between,
    read_table,
    read_tables,
)
from quaywatch.sources.schemas import CALLS, PINGS, VESSELS


def anchorage_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each completed open-sea wait with its duration in hours, rounded to two decimals."""
    enriched_waits = with_vessel_name(
        _compute_wait_durations(spark, data_dir), read_table(spark, data_dir, VESSELS)
    )
    return enriched_waits.select(
        "vessel_id", "wait_start", "wait_end", "vessel_name", "wait_hours"
    )


def long_anchorage_waits(
    spark: SparkSession, data_dir: str, limit: timedelta = LONG_WAIT_THRESHOLD
) -> DataFrame:
    """Return waits whose rounded duration exceeds ``limit``, ranked longest first."""
    long_waits = _compute_wait_durations(spark, data_dir).filter(
        col("wait_hours") > limit / timedelta(hours=1)
    )
    ranked_waits = with_descending_rank(long_waits, "wait_hours", "wait_rank")
    enriched_waits = with_vessel_name(
        ranked_waits, read_table(spark, data_dir, VESSELS)
    )
    return enriched_waits.select(
        "vessel_id", "wait_start", "wait_end", "vessel_name", "wait_hours", "wait_rank"
    )


def anchorage_queue_now(
    spark: SparkSession, data_dir: str, as_of: datetime = PINGS_AS_OF
) -> DataFrame:
    """Return vessels whose latest ping in the last 24 hours is in open sea, with the start of their current wait."""
    pings, vessels = read_tables(spark, data_dir, PINGS, VESSELS)
    complete_pings = filter_complete_pings(pings).filter(
        col("event_time") <= timestamp_literal(as_of)
    )
    # Identify waiting vessels from the last 24 hours first, so only their histories are shuffled.
    recent_pings = filter_complete_pings(
        read_pings_between(spark, data_dir, as_of - SIGNAL_GAP_THRESHOLD, as_of)
    )
    waiting_vessels = checkpointed(
        get_latest_ping_per_vessel(recent_pings)
        .filter(in_open_sea())
        .select("vessel_id")
    )
    tracks = build_tracks(
        skew_join(
            complete_pings,
            broadcast_if_small(waiting_vessels),
            "vessel_id",
            "left_semi",
        )
    )
    return with_vessel_name(
        build_zone_runs(zone_pieces(tracks)).filter("following IS NULL"), vessels
    ).select(
        "vessel_id",
        "vessel_name",
        expr("first_time AS wait_start"),
        expr("last_time AS last_ping"),
        "pings",
        hours_between("first_time", timestamp_literal(as_of)).alias("wait_hours"),
        expr("previous.zone_code AS previous_zone_code"),
    )


def anchorage_from_calls(
    spark: SparkSession, data_dir: str, as_of: datetime = CALLS_AS_OF
) -> DataFrame:
    """Return waits stored as open-sea rows in the calls table. The refresh never inserts such rows."""
    calls, vessels = read_tables(spark, data_dir, CALLS, VESSELS)
    return with_vessel_name(calls.filter(in_open_sea()), vessels).select(
        "call_id",
        "vessel_id",
        "vessel_name",
        expr("arrival AS wait_start"),
        hours_between("arrival", stay_end(as_of)).alias("wait_hours"),
    )


def terminal_wait_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank terminals by mean wait before entry, and include the exact median wait."""
    waits = detect_waits(read_zone_segments(spark, data_dir)).select(
        expr("next_zone_code AS zone_code"),
        seconds_between("wait_start", "wait_end").alias("seconds"),
    )
    terminal_stats = (
        compute_distribution(
            waits.filter("zone_code IS NOT NULL"), ["zone_code"], "seconds"
        )
        .groupBy("zone_code")
        .agg(
            F.sum("occurrences").alias("waits"),
            expr(
                f"sum(if(seconds > {LONG_WAIT_THRESHOLD.total_seconds()}, occurrences, 0)) AS long_waits"
            ),
            seconds_to_hours(
                expr("double(sum(seconds * occurrences)) / sum(occurrences)")
            ).alias("mean_wait_hours"),
            seconds_to_hours(median("seconds")).alias("median_wait_hours"),
        )
    )
    return terminal_stats.withColumn(
        "wait_rank", rank().over(Window.orderBy(desc("mean_wait_hours"))).cast("bigint")
    )


def _compute_wait_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    waits = detect_waits(read_zone_segments(spark, data_dir))
    return waits.select(
        "vessel_id",
        "wait_start",
        "wait_end",
        rounded_hours_between("wait_start", "wait_end").alias("wait_hours"),
    )
