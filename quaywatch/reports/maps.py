"""Map layers: traffic density, daily routes and simplified tracks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    count,
    count_distinct,
    expr,
    lag,
    last,
    lit,
    sort_array,
    struct,
    to_date,
)

from quaywatch.functions.geo import grid_cell, distance_km_to, is_valid_position
from quaywatch.operators.pings import build_tracks
from quaywatch.operators.polylines import simplify_tracks
from quaywatch.sources.inputs import read_table
from quaywatch.sources.schemas import PINGS

# About one kilometre per cell, and about 100 metres of tolerance.
DENSITY_CELLS_PER_DEGREE = 100
ROUTE_TOLERANCE_DEGREES = 0.001


def traffic_density_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ping, vessel and vessel-day counts and the most frequent zone per grid cell.

    Unlike ping counts, vessel-days are not inflated by a transmitter that sends too often.
    """
    cell_columns = grid_cell(DENSITY_CELLS_PER_DEGREE)
    ping_counts = (
        build_tracks(read_table(spark, data_dir, PINGS))
        .filter(is_valid_position())
        .withColumns({**cell_columns, "day": to_date("event_time")})
        .groupBy(*cell_columns, "vessel_id", "day", "zone_code")
        .agg(count("*").alias("pings"))
    )
    cell_traffic = (
        ping_counts.repartition(*cell_columns, "vessel_id")
        .groupBy(*cell_columns, "vessel_id")
        .agg(F.sum("pings").alias("pings"), count_distinct("day").alias("days"))
        .groupBy(*cell_columns)
        .agg(
            F.sum("pings").alias("pings"),
            count("*").alias("vessel_count"),
            F.sum("days").alias("vessel_days"),
        )
    )
    main_zones = (
        ping_counts.groupBy(*cell_columns, "zone_code")
        .agg(F.sum("pings").alias("pings"))
        .groupBy(*cell_columns)
        .agg(
            expr(
                "min_by(zone_code, struct(zone_code IS NULL, -pings, zone_code)) AS main_zone_code"
            )
        )
    )
    return cell_traffic.join(main_zones, list(cell_columns), "full")


def vessel_daily_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distance travelled and the sequence of zones visited per vessel and day."""
    day_window = Window.partitionBy("vessel_id", "route_day").orderBy("event_time")
    preceding_window = day_window.rowsBetween(Window.unboundedPreceding, -1)
    route_points = (
        build_tracks(read_table(spark, data_dir, PINGS))
        .filter(is_valid_position())
        .withColumn("route_day", to_date("event_time"))
        .withColumns(
            {
                "previous": lag(struct("lat", "lon")).over(day_window),
                "last_zone_code": last("zone_code", ignorenulls=True).over(
                    preceding_window
                ),
            }
        )
    )
    zone_entries = expr(
        "collect_list(struct(event_time, zone_code))"
        " FILTER (WHERE zone_code IS NOT NULL AND zone_code IS DISTINCT FROM last_zone_code)"
    )
    return route_points.groupBy("vessel_id", "route_day").agg(
        count("*").alias("pings"),
        F.min("event_time").alias("first_time"),
        F.max("event_time").alias("last_time"),
        coalesce(F.sum(distance_km_to("previous")), lit(0.0)).alias("distance_km"),
        array_join(sort_array(zone_entries)["zone_code"], ">").alias("route"),
    )


def simplify_routes(
    spark: SparkSession, data_dir: str, tolerance: float = ROUTE_TOLERANCE_DEGREES
) -> DataFrame:
    """Simplify each vessel's daily track to the pings needed to draw it within ``tolerance`` degrees."""
    positions = build_tracks(read_table(spark, data_dir, PINGS)).select(
        "vessel_id", "event_time", "ingest_seq", "lat", "lon"
    )
    return simplify_tracks(positions, tolerance)
