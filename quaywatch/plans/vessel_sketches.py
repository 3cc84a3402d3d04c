"""Daily HyperLogLog sketches for approximate distinct vessel counts over longer periods."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    to_date,
    xxhash64,
)

from quaywatch.sources.inputs import read_table
from quaywatch.sources.merging import merge_into
from quaywatch.sources.schemas import PINGS, TableSpec
from quaywatch.sources.tables import CommitMetadata
from quaywatch.sources.warehouse import Warehouse

VESSEL_SKETCHES = TableSpec(
    "vessel_sketches", "zone_code STRING, day DATE, pings BIGINT, sketch BINARY"
)

# 2^14 registers: at most 16 KiB per sketch, for a standard error of 0.8%.
SKETCH_LOG_SIZE = 14


def store_daily_sketches(
    warehouse: Warehouse, pings: DataFrame, metadata: CommitMetadata | None = None
) -> None:
    """Build a sketch per zone and day, overwriting those days. ``pings`` must contain complete days."""
    sketches = (
        pings.filter(
            "vessel_id IS NOT NULL AND zone_code IS NOT NULL AND event_time IS NOT NULL"
        ).groupBy("zone_code", to_date("event_time").alias("day"))
        # Hash the IDs first because the sketch ignores empty strings.
        .agg(
            count("*").alias("pings"),
            hll_sketch_agg(xxhash64("vessel_id"), SKETCH_LOG_SIZE).alias("sketch"),
        )
    )
    merge_into(
        warehouse.table(VESSEL_SKETCHES).current(), sketches, ["day"], marks=metadata
    )


def refresh_sketches(warehouse: Warehouse) -> None:
    """Rebuild the sketches for staging day partitions with new pings since the last refresh."""
    staging_snapshot = warehouse.staging.current()
    if changed_partitions := staging_snapshot.unseen_by(
        warehouse.table(VESSEL_SKETCHES).current()
    ).partitions:
        store_daily_sketches(
            warehouse,
            staging_snapshot.only(changed_partitions).read(),
            staging_snapshot.mark,
        )


def estimate_vessels(warehouse: Warehouse) -> DataFrame:
    """Estimate distinct vessels per zone by day, month and overall, using only the stored sketches."""
    periods_expr = "stack(3, 'day', day, 'month', trunc(day, 'month'), 'all', NULL) AS (grain, period_start)"
    return (
        warehouse.table(VESSEL_SKETCHES)
        .read()
        .selectExpr("zone_code", "pings", "sketch", periods_expr)
        .groupBy("zone_code", "grain", "period_start")
        .agg(
            F.sum("pings").alias("pings"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_vessels"),
        )
    )


def approx_distinct_vessels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily sketches for all pings and return the approximate distinct vessel counts."""
    warehouse = Warehouse.scratch(spark)
    store_daily_sketches(warehouse, read_table(spark, data_dir, PINGS))
    return estimate_vessels(warehouse)
