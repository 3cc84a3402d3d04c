"""Distances and grid cells for positions given in degrees."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import asin, expr, isnotnull, least, lit, sqrt, when

EARTH_RADIUS_KM = 6371


def distance_km_to(position_col: str) -> Column:
    """Return the great-circle distance from the row's ``lat`` and ``lon`` to those in the struct ``position_col``."""
    haversine = expr(
        f"pow(sin(radians(double({position_col}.lat) - double(lat)) / 2), 2)"
        f" + cos(radians(lat)) * cos(radians({position_col}.lat))"
        f" * pow(sin(radians(double({position_col}.lon) - double(lon)) / 2), 2)"
    )
    distance = asin(sqrt(least(haversine, lit(1.0)))) * (2 * EARTH_RADIUS_KM)
    return when(isnotnull(position_col), distance)


def is_valid_position() -> Column:
    """Check whether ``lat`` and ``lon`` are in range. Transmitters without a GPS fix send 91 and 181."""
    return expr("abs(lat) <= 90 AND abs(lon) <= 180")


def grid_cell(cells_per_degree: int) -> dict[str, Column]:
    """Return the position's ``cell_y`` and ``cell_x`` grid indices, rounded toward negative infinity.

    Integer microdegrees stored as doubles are as exact as decimals, and several times faster.
    """
    return {
        cell_col: expr(
            f"int(floor(rint(double({coord_col}) * 1e6) * {cells_per_degree} / 1e6))"
        )
        for cell_col, coord_col in (("cell_y", "lat"), ("cell_x", "lon"))
    }
