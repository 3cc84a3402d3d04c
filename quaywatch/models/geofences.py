"""Propose terminal bounding boxes from observed mooring locations.

A bound changes only when the data supports it. It expands to include cargo berths on or just outside it,
where zone labels are unstable or calls are missed. It contracts to the cargo berths when service craft
moor between them and the bound. Contracting further would turn small position errors into false exits.

The proposal has the columns of the geofence table, so it can be appended to it and evaluated with
:func:`quaywatch.plans.relabel.compute_revision_impact` before it goes live.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, struct, to_date

from quaywatch.functions.geo import grid_cell
from quaywatch.models.service_craft import resolve_labels
from quaywatch.operators.boxes import BOUNDS, with_containing_boxes
from quaywatch.operators.joins import skew_join, with_match_flag
from quaywatch.operators.pings import find_stationary_pings, build_tracks
from quaywatch.rules import LIVE_FENCES
from quaywatch.session import checkpointed
from quaywatch.sources.inputs import read_tables
from quaywatch.sources.schemas import GEOFENCES, PINGS, SERVICE_VESSELS, VESSEL_LABELS

PROPOSED_FENCES = "proposed"

# Cells are about 100 metres wide. A cell is a mooring if a vessel type was stationary in it for enough
# vessel-days, both as an absolute count and as a share of that type's vessel-days at the terminal.
CELLS_PER_DEGREE = 1000
MIN_VESSEL_DAYS = 3
MIN_VESSEL_DAY_SHARE = 0.005

# Maximum distance for assigning a mooring to its nearest geofence, and the padding around a geofence's berths.
MAX_FENCE_DISTANCE_DEGREES = Decimal("0.010")
MARGIN_DEGREES = Decimal("0.001")


def propose_geofences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose a box for each live geofence, with supporting metrics. Boxes without cargo berths are unchanged.

    ``moored_pings`` counts the pings at its cargo berths, and ``gained_pings`` the subset outside
    all live geofences. ``area_ratio`` is the proposed area divided by the live area.
    """
    pings, geofences, labels, service_vessels = read_tables(
        spark, data_dir, PINGS, GEOFENCES, VESSEL_LABELS, SERVICE_VESSELS
    )
    service_vessel_ids = (
        resolve_labels(labels)
        .filter("known_label")
        .select("vessel_id")
        .union(service_vessels.select("vessel_id"))
    )
    live_fences = geofences.filter(col("fence_set") == LIVE_FENCES)
    moorings = _drop_low_usage_cells(
        _join_nearest_fence(
            _aggregate_stationary_cells(pings, service_vessel_ids.distinct()),
            live_fences,
        )
    )
    mooring_stats = moorings.groupBy("fence_id").agg(
        _bounding_box(
            "NOT is_craft", padding=Decimal("0.5") / CELLS_PER_DEGREE + MARGIN_DEGREES
        ).alias("cargo"),
        _bounding_box("is_craft", padding=Decimal(0)).alias("craft"),
        expr("sum(pings) FILTER (WHERE NOT is_craft) AS moored_pings"),
        expr("sum(pings) FILTER (WHERE NOT is_craft AND distance > 0) AS gained_pings"),
    )
    adjusted_fences = live_fences.join(mooring_stats, "fence_id", "left").withColumn(
        "new", struct(*map(_adjust_bound, BOUNDS))
    )
    old_area_sql = "(lat_max - lat_min) * (lon_max - lon_min)"
    new_area_sql = "double(new.lat_max - new.lat_min) * (new.lon_max - new.lon_min)"
    id_offset = geofences.agg(expr("max(fence_id) - min(fence_id) + 1")).scalar()
    return adjusted_fences.select(
        (col("fence_id") + id_offset).alias("fence_id"),
        lit(PROPOSED_FENCES).alias("fence_set"),
        "zone_code",
        "new.*",
        expr("fence_id AS replaces_fence_id"),
        expr("coalesce(moored_pings, 0) AS moored_pings"),
        expr("coalesce(gained_pings, 0) AS gained_pings"),
        expr(f"try_divide({new_area_sql}, {old_area_sql}) AS area_ratio"),
    )


def _aggregate_stationary_cells(
    pings: DataFrame, service_vessel_ids: DataFrame
) -> DataFrame:
    """Aggregate stationary pings by cell and vessel type, adding cell centres. Ping rate does not inflate vessel-days."""
    vessel_days = (
        find_stationary_pings(build_tracks(pings))
        .withColumns(grid_cell(CELLS_PER_DEGREE))
        .groupBy("cell_y", "cell_x", "vessel_id", to_date("event_time").alias("day"))
        .count()
    )
    centre = {
        "lat": (col("cell_y") + 0.5) / CELLS_PER_DEGREE,
        "lon": (col("cell_x") + 0.5) / CELLS_PER_DEGREE,
    }
    return (
        with_match_flag(vessel_days, service_vessel_ids, ["vessel_id"], "is_craft")
        .groupBy("cell_y", "cell_x", "is_craft")
        .agg(F.sum("count").alias("pings"), count("*").alias("vessel_days"))
        .filter(col("vessel_days") >= MIN_VESSEL_DAYS)
        .withColumns(centre)
    )


def _join_nearest_fence(cells: DataFrame, fences: DataFrame) -> DataFrame:
    """Add the nearest geofence's ``fence_id`` and ``distance``, dropping cells beyond the maximum distance."""
    buffered_fences = fences.selectExpr(
        "fence_id",
        f"lat_min - {MAX_FENCE_DISTANCE_DEGREES} AS lat_min",
        f"lat_max + {MAX_FENCE_DISTANCE_DEGREES} AS lat_max",
        f"lon_min - {MAX_FENCE_DISTANCE_DEGREES} AS lon_min",
        f"lon_max + {MAX_FENCE_DISTANCE_DEGREES} AS lon_max",
    )
    edge_distance_sql = "least(lat - box.lat_min, box.lat_max - lat, lon - box.lon_min, box.lon_max - lon)"
    candidate_sql = f"struct(greatest({MAX_FENCE_DISTANCE_DEGREES} - {edge_distance_sql}, 0) AS distance, box.fence_id AS fence_id)"
    nearest = expr(f"array_min(transform(near, box -> {candidate_sql}))")
    matched_cells = with_containing_boxes(cells, buffered_fences, "near").filter(
        "size(near) > 0"
    )
    return matched_cells.withColumn("nearest", nearest).select(
        *cells.columns, "nearest.*"
    )


def _drop_low_usage_cells(cells: DataFrame) -> DataFrame:
    """Drop cells with a low share of vessel-days, which reflect incidental stops at a busy terminal."""
    cells = checkpointed(cells.filter("distance = 0 OR NOT is_craft"))
    totals = cells.groupBy("fence_id", "is_craft").agg(
        F.sum("vessel_days").alias("total")
    )
    return skew_join(cells, totals, ["fence_id", "is_craft"]).filter(
        f"vessel_days >= total * {MIN_VESSEL_DAY_SHARE}"
    )


def _bounding_box(condition: str, padding: Decimal) -> Column:
    """Return an aggregate expression for the padded bounding box of the cells matching ``condition``."""
    bound_exprs = (
        f"{agg_func}({axis}) FILTER (WHERE {condition}) {sign} {padding} AS {axis}_{agg_func}"
        for axis in ("lat", "lon")
        for agg_func, sign in (("min", "-"), ("max", "+"))
    )
    return struct(*map(expr, bound_exprs))


def _adjust_bound(bound: str) -> Column:
    """Move a bound to the cargo berths if they extend past it, or if service craft moor beyond them."""
    comparison_op = "<" if bound.endswith("min") else ">"
    should_adjust_sql = f"cargo.{bound} {comparison_op} {bound} OR craft.{bound} {comparison_op} cargo.{bound}"
    return expr(
        f"if({should_adjust_sql}, CAST(cargo.{bound} AS DECIMAL(9,6)), {bound}) AS {bound}"
    )
