"""The calendar dimension."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from quaywatch.operators.calls import filter_terminal_calls
from quaywatch.sources.inputs import read_table
from quaywatch.sources.merging import insert_missing
from quaywatch.sources.schemas import CALLS, TableSpec
from quaywatch.sources.warehouse import Warehouse

CALENDAR = TableSpec(
    "calendar",
    "date_id DATE, cal_year INT, cal_month INT, cal_day INT, day_name STRING, is_weekend BOOLEAN",
)
FIRST_DATE = date(2024, 1, 1)
LAST_DATE = date(2026, 12, 31)

# Dashboards filter on day names padded to the length of "Wednesday".
DAY_NAME_WIDTH = 9


def fill_calendar(
    warehouse: Warehouse, first: date = FIRST_DATE, last: date = LAST_DATE
) -> None:
    """Insert missing calendar dates from ``first`` to ``last``, inclusive."""
    dates = warehouse.spark.range((last - first).days + 1).selectExpr(
        f"date_add(DATE '{first}', int(id)) AS date_id"
    )
    calendar_rows = dates.selectExpr(
        "date_id",
        "year(date_id) AS cal_year",
        "month(date_id) AS cal_month",
        "day(date_id) AS cal_day",
        f"rpad(date_format(date_id, 'EEEE'), {DAY_NAME_WIDTH}) AS day_name",
        "weekday(date_id) >= 5 AS is_weekend",
    )
    insert_missing(warehouse.table(CALENDAR).current(), calendar_rows, ["date_id"])


def calendar_daily_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Populate the calendar and return every date with its terminal arrival and departure counts."""
    warehouse = Warehouse.scratch(spark)
    fill_calendar(warehouse)
    daily_counts = (
        filter_terminal_calls(read_table(spark, data_dir, CALLS))
        .selectExpr(
            "stack(2, to_date(arrival), true, to_date(departure), false) AS (date_id, arriving)"
        )
        .groupBy("date_id")
        .agg(
            expr("count_if(arriving) AS arrivals"),
            expr("count_if(NOT arriving) AS departures"),
        )
    )
    return (
        warehouse.table(CALENDAR)
        .read()
        .join(daily_counts, "date_id", "left")
        .fillna(0, ["arrivals", "departures"])
    )
