"""Time-based table partitioning. A partition is named by its folder, e.g. ``arrival_month=2026-02``."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws

from quaywatch.sources.schemas import TableSpec

# Spark's folder name for a null partition value: the default partition for rows without a timestamp.
NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"
DEFAULT_PARTITION_PATH = (
    f"event_month={NULL_PARTITION_VALUE}/event_day={NULL_PARTITION_VALUE}"
)

# A table with this commit metadata key partitions only the listed months; other rows go to its default partition.
OPEN_MONTHS_KEY = "open_months"

# Partition name for unpartitioned files, which may contain rows from any partition.
UNPARTITIONED = ""

# Timestamps outside these years come from clock errors. They go to their month's default
# partition to avoid creating a folder for every outlier date. Query results are unaffected.
DAILY_FOLDER_YEARS = (2010, 2040)


def day_of(time_col: str) -> str:
    """Return the ``yyyy-MM-dd`` partition expression for a date or timestamp column."""
    return f"CAST(CAST({time_col} AS DATE) AS STRING)"


def month_of(time_col: str) -> str:
    """Return the ``yyyy-MM`` partition expression for a date or timestamp column."""
    return f"substring_index({day_of(time_col)}, '-', 2)"


def by_month(time_col: str) -> dict[str, str]:
    """Return a partition spec with one partition per month."""
    return {"event_month": month_of(time_col)}


def by_month_and_day(time_col: str) -> dict[str, str]:
    """Return a month and day partition spec, so that a few new pings never rewrite a whole month."""
    min_year, max_year = DAILY_FOLDER_YEARS
    day_expr = f"CASE WHEN year({time_col}) BETWEEN {min_year} AND {max_year} THEN {day_of(time_col)} END"
    return {**by_month(time_col), "event_day": day_expr}


def route_partitions(
    partitions: Mapping[str, str], open_months: Sequence[str] | None
) -> Mapping[str, str]:
    """Return partition expressions that route rows outside ``open_months``, if given, to the default partition."""
    if open_months is None:
        return partitions
    is_open = f"{partitions['event_month']} IN ({', '.join(map(repr, open_months)) or 'NULL'})"
    return {
        column: f"CASE WHEN {is_open} THEN {expr} END"
        for column, expr in partitions.items()
    }


def get_partition_months(partitions: Iterable[str]) -> set[str]:
    """Return the ``yyyy-MM`` values of the given :func:`by_month_and_day` partitions."""
    return {name.partition("/")[0].partition("=")[2] for name in partitions}


def filter_day_partitions(
    partitions: Iterable[str], start: date, end: date
) -> set[str]:
    """Return the :func:`by_month_and_day` partitions that overlap ``start`` to ``end`` inclusive."""

    def overlaps(partition: str) -> bool:
        month, day = (level.partition("=")[2] for level in partition.split("/"))
        period = month if day == NULL_PARTITION_VALUE else day
        return start.isoformat()[: len(period)] <= period <= end.isoformat()

    return {name for name in partitions if name != UNPARTITIONED and overlaps(name)}


def partition_name(spec: TableSpec) -> Column:
    """Return a column expression for each row's partition name."""
    levels = (
        F.expr(f"'{column}=' || coalesce({expr}, '{NULL_PARTITION_VALUE}')")
        for column, expr in spec.partitions.items()
    )
    return concat_ws("/", *levels)


def collect_partition_names(df: DataFrame, spec: TableSpec) -> set[str]:
    """Collect the distinct partition names of ``df`` to the driver: at most one per calendar day."""
    return {name for (name,) in df.select(partition_name(spec)).distinct().collect()}
