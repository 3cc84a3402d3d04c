"""Relabel historical pings in staging with revised terminal geofences."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from quaywatch.functions.zones import enters_terminal
from quaywatch.operators.boxes import with_zone
from quaywatch.operators.pings import build_tracks
from quaywatch.operators.timeline import build_counted_segments, with_neighbours
from quaywatch.plans.delivery import create_scratch_warehouse
from quaywatch.rules import REVISED_FENCES
from quaywatch.sources.inputs import read_table
from quaywatch.sources.schemas import GEOFENCES
from quaywatch.sources.warehouse import STAGING, Warehouse


def has_boxes(geofences: DataFrame, fence_set: str) -> bool:
    """Return whether ``fence_set`` contains any geofences."""
    return not geofences.filter(col("fence_set") == fence_set).isEmpty()


def relabel_staging(
    warehouse: Warehouse, geofences: DataFrame, fence_set: str = REVISED_FENCES
) -> DataFrame:
    """Commit a staging version labelled with ``fence_set`` and return the result of :func:`compute_revision_impact`.

    The previous version stays readable. Pings with null coordinates keep their label. An empty fence
    set raises ``ValueError``, because it would relabel every terminal as open sea.
    """
    if not has_boxes(geofences, fence_set):
        raise ValueError(f"there is no geofence in the set '{fence_set}'")
    staging_snapshot = warehouse.staging.current()
    pings = staging_snapshot.read()
    zone_expr = expr("if(lat IS NULL OR lon IS NULL, zone_code, new_zone_code)")
    relabelled = with_zone(pings, geofences, fence_set, "new_zone_code").withColumn(
        "zone_code", zone_expr
    )
    warehouse.staging.swap(
        staging_snapshot, relabelled, grouped=staging_snapshot.is_split
    )
    return compute_revision_impact(pings, geofences, fence_set)


def compute_revision_impact(
    pings: DataFrame, geofences: DataFrame, fence_set: str = REVISED_FENCES
) -> DataFrame:
    """Count pings and arrivals per zone under the existing labels and under ``fence_set``. Read-only."""
    labelled = with_zone(
        build_tracks(pings), geofences, fence_set, "new"
    ).withColumnRenamed("zone_code", "old")
    # Segment on both labels to derive the old and new arrivals in a single pass over the pings.
    segments = build_counted_segments(
        labelled, "vessel_id", ["old", "new"], "event_time", count="pings"
    )
    linked_segments = with_neighbours(
        segments, ["vessel_id"], ["first_time"], col("day"), ("old", "new")
    )
    return (
        linked_segments.withColumns(
            {"old_entry": enters_terminal("old"), "new_entry": enters_terminal("new")}
        )
        .selectExpr(
            "pings",
            "old <=> new AS kept",
            "stack(2, true, old, old_entry, false, new, new_entry) AS (is_old, zone_code, entry)",
        )
        .groupBy("zone_code")
        .agg(
            expr("sum(if(is_old, pings, 0)) AS old_pings"),
            expr("sum(if(is_old, 0, pings)) AS new_pings"),
            expr("sum(if(is_old AND kept, pings, 0)) AS kept_pings"),
            expr("count_if(entry AND is_old) AS old_arrivals"),
            expr("count_if(entry AND NOT is_old) AS new_arrivals"),
        )
    )


def geofence_revision_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relabel staging in a scratch warehouse with the revised geofences, if any, and return the impact per zone."""
    warehouse = create_scratch_warehouse(spark, data_dir, STAGING)
    geofences = read_table(spark, data_dir, GEOFENCES)
    if has_boxes(geofences, REVISED_FENCES):
        return relabel_staging(warehouse, geofences)
    return compute_revision_impact(warehouse.staging.read(), geofences)
