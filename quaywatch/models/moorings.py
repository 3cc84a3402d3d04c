"""Detect mooring areas outside all terminals from stationary pings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct

from quaywatch.functions.geo import grid_cell
from quaywatch.functions.zones import in_open_sea
from quaywatch.operators.graphs import label_connected_cells
from quaywatch.operators.joins import skew_join
from quaywatch.operators.pings import find_stationary_pings, build_tracks
from quaywatch.session import checkpointed
from quaywatch.sources.inputs import read_table
from quaywatch.sources.schemas import PINGS

# Cells are about 500 metres wide. A cell is dense if it has at least this many stationary pings.
CELLS_PER_DEGREE = 200
MIN_PINGS_PER_CELL = 3


def mooring_area_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find anchorages and berths without a geofence, returning each dense cell with its connected area."""
    cell_keys = ["cell_y", "cell_x"]
    area_keys = ["area_y", "area_x"]
    stationary_counts = checkpointed(
        find_stationary_pings(
            build_tracks(read_table(spark, data_dir, PINGS)), where=in_open_sea()
        )
        .withColumns(grid_cell(CELLS_PER_DEGREE))
        .groupBy(*cell_keys, "vessel_id")
        .count()
    )
    dense_cells = (
        stationary_counts.groupBy(cell_keys)
        .agg(F.sum("count").alias("still_pings"))
        .filter(col("still_pings") >= MIN_PINGS_PER_CELL)
    )
    cells = dense_cells.join(label_connected_cells(dense_cells), cell_keys)
    areas = (
        skew_join(stationary_counts, cells, cell_keys, "inner")
        .groupBy(area_keys)
        .agg(
            count_distinct(*cell_keys).alias("area_cells"),
            count_distinct("vessel_id").alias("area_vessels"),
        )
    )
    return skew_join(cells, areas, area_keys).select(
        *cell_keys, "still_pings", *area_keys, "area_cells", "area_vessels"
    )
