"""Register a warehouse's KPIs and tables as Spark SQL temp views."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from quaywatch.reports.anchorage import anchorage_from_calls
from quaywatch.reports.presence import present_now
from quaywatch.reports.stays import call_stays, overstay_alerts
from quaywatch.reports.terminals import terminal_comparison
from quaywatch.sources.tables import discover_tables
from quaywatch.sources.warehouse import Warehouse

# Session config key for the data directory that backs the views.
VIEW_SOURCE_SETTING = "spark.quaywatch.viewedFolder"

# KPI name -> (view name, column holding the duration in hours).
INDICATORS = {
    "stays": ("call_stays", "stay_hours"),
    "presence": ("present_now", "elapsed_hours"),
    "overstay": ("overstay_alerts", "stay_hours"),
    "anchorage": ("anchorage_from_calls", "wait_hours"),
    "comparison": ("terminal_comparison", "mean_stay_hours"),
}


def register_views(spark: SparkSession, data_dir: str, as_of: datetime) -> None:
    """Register the five KPIs as temp views. Every subsequent refresh in this session updates them."""
    views = {
        "present_now": present_now(spark, data_dir, as_of),
        "call_stays": call_stays(spark, data_dir, as_of),
        "overstay_alerts": overstay_alerts(spark, data_dir, as_of),
        "anchorage_from_calls": anchorage_from_calls(spark, data_dir, as_of),
        "terminal_comparison": terminal_comparison(spark, data_dir),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    spark.conf.set(VIEW_SOURCE_SETTING, data_dir.rstrip("/"))


def refresh_views(warehouse: Warehouse, as_of: datetime) -> None:
    """Re-register the session's views with the latest table versions and ``as_of``, if this warehouse backs them."""
    if warehouse.spark.conf.get(VIEW_SOURCE_SETTING, None) == warehouse.location:
        register_views(warehouse.spark, warehouse.location, as_of)


def register_tables(warehouse: Warehouse) -> None:
    """Register the latest version of every warehouse table as a temp view in this session."""
    for name, table in discover_tables(warehouse.spark, warehouse.location).items():
        table.read().createOrReplaceTempView(name)


def summarise_views(spark: SparkSession) -> DataFrame:
    """Return the current row count and total hours for each of the five views."""
    queries = (
        f"SELECT '{name}' AS view_name, count(*) AS row_count, coalesce(sum({hours_col}), 0) AS total_hours FROM {view}"
        for name, (view, hours_col) in INDICATORS.items()
    )
    return spark.sql(" UNION ALL ".join(queries))
