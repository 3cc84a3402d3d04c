"""Point-in-box lookups as an equi-join on grid cells."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit

from quaywatch.rules import OPEN_SEA

BOUNDS = ("lat_min", "lat_max", "lon_min", "lon_max")


def with_containing_boxes(
    points: DataFrame, boxes: DataFrame, output_col: str
) -> DataFrame:
    """Add ``output_col``, an array of the boxes that contain ``lat`` and ``lon``, with inclusive bounds.

    The array is sorted by the first column of ``boxes``, their unique id. A point is joined only
    to the boxes that intersect its one-degree cell. Each box carries a list of the boxes it overlaps,
    so keeping only the first match deduplicates the joined points without a shuffle.
    """
    box_id_col = boxes.columns[0]
    cast_points = points.selectExpr("*", "double(lat) AS _lat", "double(lon) AS _lon")
    join_condition = expr(
        f"{_cell_index_sql('_lat')} = _row AND {_cell_index_sql('_lon')} = _column AND {_contains_point_sql('_box')}"
    )
    containing_boxes_sql = f"if(size(_overlapping) > 1, filter(_overlapping, box -> {_contains_point_sql('box')}), _overlapping)"
    return (
        cast_points.join(
            _index_boxes_by_cell(boxes).hint("rebalance"), join_condition, "left"
        )
        .selectExpr(
            *points.columns,
            "_box",
            f"coalesce({containing_boxes_sql}, array()) AS {output_col}",
        )
        .filter(
            f"_box IS NULL OR _box.{box_id_col} = get({output_col}, 0).{box_id_col}"
        )
        .drop("_box")
    )


def with_zone(
    points: DataFrame,
    geofences: DataFrame,
    fence_set: str,
    output_col: str = "zone_code",
) -> DataFrame:
    """Label each position with the first geofence in ``fence_set`` that contains it, or as open sea.

    Also adds ``fences``, all the geofences that contain the position, in order of precedence.
    """
    fences = geofences.filter(col("fence_set") == fence_set).select(
        "fence_id", "zone_code", *BOUNDS
    )
    first_match = expr("get(fences, 0).zone_code")
    return with_containing_boxes(points, fences, "fences").withColumn(
        output_col, coalesce(first_match, lit(OPEN_SEA))
    )


def _index_boxes_by_cell(boxes: DataFrame) -> DataFrame:
    """Return one row per ``_box`` and intersected cell, with the cell's boxes that overlap it, including itself."""
    overlaps_sql = " AND ".join(
        f"box.{axis}_min <= _box.{axis}_max AND box.{axis}_max >= _box.{axis}_min"
        for axis in ("lat", "lon")
    )
    fields = (
        f"double({column}) AS {column}" if column in BOUNDS else column
        for column in boxes.columns
    )
    return (
        boxes.selectExpr(f"struct({', '.join(fields)}) AS box")
        .selectExpr(
            "*",
            f"explode(sequence({_cell_index_sql('box.lat_min')}, {_cell_index_sql('box.lat_max')})) AS _row",
        )
        .selectExpr(
            "*",
            f"explode(sequence({_cell_index_sql('box.lon_min')}, {_cell_index_sql('box.lon_max')})) AS _column",
        )
        .groupBy("_row", "_column")
        .agg(expr("sort_array(collect_list(box)) AS nearby"))
        .selectExpr("*", "explode(nearby) AS _box")
        .selectExpr(
            "_row",
            "_column",
            "_box",
            f"filter(nearby, box -> {overlaps_sql}) AS _overlapping",
        )
    )


def _contains_point_sql(box: str) -> str:
    return f"_lat >= {box}.lat_min AND _lat <= {box}.lat_max AND _lon >= {box}.lon_min AND _lon <= {box}.lon_max"


def _cell_index_sql(degrees: str) -> str:
    """Return SQL for the one-degree cell index, clamping out-of-range and null coordinates to the outermost cells."""
    return f"int(floor(least(greatest({degrees}, -181), 181)))"
