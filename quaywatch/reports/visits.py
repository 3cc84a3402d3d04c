"""Arrivals, departures and visits derived from staged tracks, independently of the stored calls."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, isnotnull, when

from quaywatch.functions.times import (
    hours_between,
    longer_than,
    mean_hours,
    seconds_between,
)
from quaywatch.functions.zones import at_terminal, in_open_sea
from quaywatch.operators.pings import build_tracks
from quaywatch.operators.visits import (
    arrivals,
    find_confirmed_exits,
    merge_consecutive_visits,
    build_numbered_visits,
    visits,
    with_scheduled_departure,
    zone_pieces,
    build_zone_runs,
)
from quaywatch.rules import SIGNAL_GAP_THRESHOLD
from quaywatch.session import checkpointed
from quaywatch.sources.inputs import read_table
from quaywatch.sources.partitions import DEFAULT_PARTITION_PATH
from quaywatch.sources.schemas import PINGS
from quaywatch.sources.warehouse import Warehouse

# Consecutive visits to the same terminal within this gap count as a single visit.
MAX_VISIT_GAP = timedelta(hours=3)


def read_zone_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the zone segments of all staged tracks.

    A warehouse materializes them, so only days with new pings since its last refresh are recomputed from staging.
    """
    warehouse = Warehouse(spark, data_dir)
    stored = warehouse.zone_pieces.current()
    staged = warehouse.staging.current()
    if not (stored.version and staged.is_split):
        return zone_pieces(build_tracks(read_table(spark, data_dir, PINGS)))
    changed = staged.only(staged.unseen_by(stored).partitions)
    candidate_partitions = (
        staged.partitions
        if DEFAULT_PARTITION_PATH in changed.partitions
        else stored.partitions
    )
    recomputed = zone_pieces(build_tracks(changed.read()))
    return recomputed.union(
        stored.only(candidate_partitions - changed.partitions)
        .read()
        .select(recomputed.columns)
    )


def detect_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every terminal entry with the zone and time of the preceding ping."""
    return arrivals(read_zone_segments(spark, data_dir))


def last_seen_before_open_sea(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last ping per vessel and terminal for which a later open-sea ping confirms an exit."""
    return find_confirmed_exits(read_zone_segments(spark, data_dir))


def port_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each visit with its own departure, numbered per vessel.

    Unlike calls, visits do not depend on the refresh interval.
    """
    return build_numbered_visits(read_zone_segments(spark, data_dir))


def merge_split_visits(
    spark: SparkSession, data_dir: str, max_gap: timedelta = MAX_VISIT_GAP
) -> DataFrame:
    """Merge visits split by noisy zone labels or a brief exit, returning one row per actual call."""
    return merge_consecutive_visits(
        visits(read_zone_segments(spark, data_dir)), max_gap
    )


def departure_rule_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare visit departures with a single backfill run of the scheduled departure rule, per terminal."""
    segments = checkpointed(read_zone_segments(spark, data_dir))
    return (
        with_scheduled_departure(visits(segments), segments, "scheduled")
        .groupBy("zone_code")
        .agg(
            count("*").alias("visits"),
            count("departure").alias("visit_closed"),
            mean_hours(seconds_between("arrival", "departure")).alias(
                "visit_mean_hours"
            ),
            count("scheduled").alias("scheduled_closed"),
            mean_hours(seconds_between("arrival", "scheduled")).alias(
                "scheduled_mean_hours"
            ),
            expr("count_if(departure IS DISTINCT FROM scheduled) AS differing"),
        )
    )


def turnaround_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each visit's preceding open-sea time, the portion of it spent nearby, and the stay duration.

    A vessel counts as nearby from the end of its last signal gap, which is treated as travel out of range.
    """
    gap_end = when(
        longer_than("previous.last_time", "first_time", SIGNAL_GAP_THRESHOLD),
        col("first_time"),
    )
    runs = build_zone_runs(
        read_zone_segments(spark, data_dir), heard_again=F.max(gap_end)
    )
    no_gap_before_arrival = ~longer_than(
        "last_time", "following.first_time", SIGNAL_GAP_THRESHOLD
    )
    nearby_from = when(no_gap_before_arrival, coalesce("heard_again", "first_time"))
    # Use the arrival time as the grouping key to pair each open-sea wait with the visit that follows it.
    turnarounds = (
        runs.withColumn(
            "arrival",
            when(in_open_sea(), col("following.first_time")).otherwise(
                col("first_time")
            ),
        )
        .groupBy("arrival", "vessel_id")
        .agg(
            F.max(when(at_terminal(), col("zone_code"))).alias("zone_code"),
            F.max(when(at_terminal() & isnotnull("following"), col("last_time"))).alias(
                "departure"
            ),
            F.max(when(in_open_sea(), col("first_time"))).alias("at_sea_from"),
            F.max(when(in_open_sea(), nearby_from)).alias("nearby_from"),
        )
        .filter("zone_code IS NOT NULL")
    )
    return turnarounds.select(
        "vessel_id",
        "arrival",
        "zone_code",
        hours_between(coalesce("at_sea_from", "arrival"), "arrival").alias(
            "open_sea_hours"
        ),
        hours_between(coalesce("nearby_from", "arrival"), "arrival").alias(
            "nearby_hours"
        ),
        hours_between("arrival", "departure").alias("stay_hours"),
    ).withColumn("turnaround_hours", expr("nearby_hours + stay_hours"))
