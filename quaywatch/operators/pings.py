"""Clean staged pings: filter incomplete rows, deduplicate and detect position outliers."""

from __future__ import annotations

from datetime import timedelta
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    desc_nulls_first,
    expr,
    greatest,
    isnotnull,
    lit,
    to_date,
)

from quaywatch.functions.geo import distance_km_to, is_valid_position
from quaywatch.functions.times import hours_between, longer_than
from quaywatch.operators.timeline import with_neighbours

# Deduplication key. The timestamp is first because it is nearly unique, so the sort prefix resolves most comparisons.
PING_KEY = ["event_time", "vessel_id"]

# Movement between pings is implausible if it exceeds both the distance and the speed threshold.
JUMP_KM = 2
JUMP_KM_PER_HOUR = 75

# A vessel is stationary if its next ping is within this time gap and within this tolerance in both coordinates.
STATIONARY_MAX_GAP = timedelta(hours=3)
STATIONARY_TOLERANCE_DEGREES = Decimal("0.002")

_POSITION_COLUMNS = ("lat", "lon")


def is_usable(keep_anonymous: bool = False) -> Column:
    """Return a predicate requiring a position and, unless ``keep_anonymous`` is set, a vessel ID."""
    has_position = expr("lat IS NOT NULL AND lon IS NOT NULL")
    return has_position if keep_anonymous else has_position & isnotnull("vessel_id")


def filter_located_pings(pings: DataFrame) -> DataFrame:
    """Return pings that have a vessel ID and a position."""
    return pings.filter(is_usable())


def filter_complete_pings(pings: DataFrame) -> DataFrame:
    """Return pings that have a vessel ID, a position and an event time."""
    return filter_located_pings(pings).filter("event_time IS NOT NULL")


def first_per_group(
    rows: DataFrame, keys: list[Column | str], *order_by: Column
) -> DataFrame:
    """Return the first row of each group. Spark applies the limit per input partition before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return (
        rows.withColumn("_position", row_number)
        .filter("_position = 1")
        .drop("_position")
    )


def deduplicate_pings(pings: DataFrame) -> DataFrame:
    """Keep the most recently ingested ping for each vessel and event time."""
    return first_per_group(pings, PING_KEY, *_ingest_order_desc(pings))


def build_tracks(pings: DataFrame) -> DataFrame:
    """Return complete pings, deduplicated by vessel and event time, for downstream analysis."""
    return deduplicate_pings(filter_complete_pings(pings))


def clean_pings(pings: DataFrame, keep_anonymous: bool = False) -> DataFrame:
    """Return the rows to retain in staging: :func:`build_tracks` output plus located pings with no event time.

    ``keep_anonymous`` also retains positions with no vessel ID. Rows with a null key are never deduplicated.
    """
    usable_pings = pings.filter(is_usable(keep_anonymous))
    null_key_discriminator = expr(
        "CASE WHEN event_time IS NULL OR vessel_id IS NULL THEN ingest_seq END"
    )
    return first_per_group(
        usable_pings, [*PING_KEY, null_key_discriminator], *_ingest_order_desc(pings)
    )


def get_latest_ping_per_vessel(pings: DataFrame) -> DataFrame:
    """Return each vessel's latest ping, breaking ties by latest ingestion. A null event time sorts as latest."""
    return first_per_group(
        pings, ["vessel_id"], desc_nulls_first("event_time"), *_ingest_order_desc(pings)
    )


def find_stationary_pings(
    track_pings: DataFrame, where: Column | None = None
) -> DataFrame:
    """Return pings matching ``where`` whose next ping is within the stationary time and position thresholds."""
    is_stationary = ~longer_than(
        "event_time", "following.event_time", STATIONARY_MAX_GAP
    ) & expr(
        f"abs(following.lat - lat) <= {STATIONARY_TOLERANCE_DEGREES} AND abs(following.lon - lon) <= {STATIONARY_TOLERANCE_DEGREES}"
    )
    condition = is_stationary if where is None else where & is_stationary
    day = to_date("event_time")
    return with_neighbours(
        track_pings,
        ["vessel_id"],
        ["event_time"],
        day,
        following=_POSITION_COLUMNS,
        where=condition,
    )


def find_false_positions(track_pings: DataFrame) -> DataFrame:
    """Return pings with an implausible position, each with a ``reason``.

    A position is 'invalid' if a coordinate is zero or out of range. A valid position is a 'bounce'
    if it exceeds the jump thresholds relative to both the previous and the next valid ping.
    """
    flagged = track_pings.withColumn(
        "valid", is_valid_position() & expr("lat != 0 AND lon != 0")
    )
    is_outlier = ~col("valid") | (
        _is_position_jump("previous") & _is_position_jump("following")
    )
    # Also partition by ``valid`` so that invalid positions are never neighbours of valid ones.
    outliers = with_neighbours(
        flagged,
        ["vessel_id", "valid"],
        ["event_time"],
        to_date("event_time"),
        _POSITION_COLUMNS,
        _POSITION_COLUMNS,
        where=is_outlier,
    )
    return outliers.selectExpr(
        "ingest_seq",
        "vessel_id",
        "event_time",
        *_POSITION_COLUMNS,
        "if(valid, 'bounce', 'invalid') AS reason",
    )


def _ingest_order_desc(pings: DataFrame) -> list[Column]:
    """Order by latest ingestion. In staging, feed pings have their own sequence and count as later than delivered ones."""
    source_order = (
        [expr("from_feed IS TRUE").desc()] if "from_feed" in pings.columns else []
    )
    return [*source_order, desc("ingest_seq")]


def _is_position_jump(neighbour: str) -> Column:
    max_distance_km = (
        F.abs(hours_between("event_time", f"{neighbour}.event_time")) * JUMP_KM_PER_HOUR
    )
    return distance_km_to(neighbour) > greatest(max_distance_km, lit(JUMP_KM))
