"""Warehouse initialization and registration of its indicators as Spark SQL views."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from quaywatch.plans.calendar import CALENDAR, fill_calendar
from quaywatch.plans.delivery import create_missing_tables, load_delivery
from quaywatch.plans.dimensions import build_placeholder_terminals
from quaywatch.plans.views import register_views
from quaywatch.rules import LIVE_FENCES, OPEN_SEA
from quaywatch.session import run_in_parallel
from quaywatch.sources.inputs import CALLS_AS_OF, read_table
from quaywatch.sources.merging import insert_missing, merge_into
from quaywatch.sources.schemas import GEOFENCES, TERMINALS, TableSpec
from quaywatch.sources.sites import SITE_TABLES
from quaywatch.sources.warehouse import CALL_FACTS, STAGING, VESSEL_DIMENSION, Warehouse


def bootstrap(
    warehouse: Warehouse, geofences: DataFrame, delivery: str | None = None
) -> None:
    """Create missing tables (empty or from ``delivery``), seed the terminals and populate the calendar.

    Inserts a terminal row, if missing, for each delivered terminal, each live geofence and open sea.
    """
    spark = warehouse.spark

    def seed_terminals() -> None:
        if delivery is not None:
            insert_missing(
                warehouse.terminals.current(),
                read_table(spark, delivery, TERMINALS),
                ["zone_code"],
            )
        live_zones = geofences.filter(col("fence_set") == LIVE_FENCES).select(
            "zone_code"
        )
        placeholders = build_placeholder_terminals(
            live_zones.union(spark.range(1).select(lit(OPEN_SEA)))
        )
        insert_missing(warehouse.terminals.current(), placeholders, ["zone_code"])

    steps = [seed_terminals, partial(fill_calendar, warehouse)]
    if delivery is not None:
        steps.append(
            partial(
                load_delivery,
                warehouse,
                delivery,
                STAGING,
                VESSEL_DIMENSION,
                CALL_FACTS,
            )
        )
    run_in_parallel(spark, *steps)
    create_missing_tables(warehouse)


def load_site(warehouse: Warehouse, reader: Callable[[TableSpec], DataFrame]) -> None:
    """Publish the site tables used by ingestion and upsert the site's terminals, loading both with ``reader``."""
    for spec in SITE_TABLES:
        warehouse.table(spec).publish(reader(spec))
    merge_into(warehouse.terminals.current(), reader(TERMINALS), ["zone_code"])


def describe_tables(warehouse: Warehouse) -> DataFrame:
    """Return the row count and time range of each of the five base tables."""
    tables_with_time_col = {
        "staging": (warehouse.staging, "event_time"),
        "vessels": (warehouse.vessels, "registered_at"),
        "terminals": (warehouse.terminals, "NULL"),
        "port_calls": (warehouse.calls, "arrival"),
        "calendar": (warehouse.table(CALENDAR), "date_id"),
    }
    summaries = (
        table.read().selectExpr(
            f"'{name}' AS table_name",
            "count(*) AS row_count",
            f"min(CAST({time_col} AS TIMESTAMP_NTZ)) AS earliest",
            f"max(CAST({time_col} AS TIMESTAMP_NTZ)) AS latest",
        )
        for name, (table, time_col) in tables_with_time_col.items()
    )
    return reduce(DataFrame.union, summaries)


def warehouse_bootstrap(
    spark: SparkSession, data_dir: str, as_of: datetime = CALLS_AS_OF
) -> DataFrame:
    """Bootstrap a scratch warehouse from a delivery, register its views and return a summary of its tables."""
    warehouse = Warehouse.scratch(spark)
    bootstrap(warehouse, read_table(spark, data_dir, GEOFENCES), delivery=data_dir)
    register_views(spark, warehouse.location, as_of)
    return describe_tables(warehouse)
