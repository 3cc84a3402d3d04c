"""Archive staging into provisioned monthly partitions, with a default partition for anomalous timestamps."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, coalesce, count, date_format, expr, lit

from quaywatch.sources.inputs import PINGS_AS_OF, read_table
from quaywatch.sources.merging import insert_missing
from quaywatch.sources.schemas import PINGS, TableSpec
from quaywatch.sources.warehouse import Warehouse

FIRST_MONTH = date(2026, 1, 1)
DEFAULT_PARTITION = "default"

ARCHIVE_MONTHS = TableSpec(
    "ping_archive_months", "partition_name STRING, range_start DATE, range_end DATE"
)
ARCHIVE = TableSpec("ping_archive", PINGS.schema, {"partition_name": "partition_name"})


def provision_months(warehouse: Warehouse, first_month: date, as_of: datetime) -> None:
    """Register the default partition, and one per month from ``first_month`` to the month after ``as_of``."""
    month_count = max(
        (as_of.year - first_month.year) * 12 + as_of.month - first_month.month + 2, 0
    )
    month_starts = warehouse.spark.range(-1, month_count).selectExpr(
        f"CASE WHEN id >= 0 THEN add_months(DATE '{first_month.replace(day=1)}', int(id)) END AS range_start"
    )
    partition_name = coalesce(
        date_format("range_start", "'y'yyyy'_m'MM"), lit(DEFAULT_PARTITION)
    )
    months = month_starts.withColumns(
        {"partition_name": partition_name, "range_end": add_months("range_start", 1)}
    )
    insert_missing(
        warehouse.table(ARCHIVE_MONTHS).current(), months, ["partition_name"]
    )


def archive_pings(warehouse: Warehouse, pings: DataFrame) -> None:
    """Publish ``pings`` as the archive. Pings outside the provisioned months go to the default partition."""
    months = warehouse.table(ARCHIVE_MONTHS).read()
    pings_with_partition = pings.join(
        months, expr("trunc(to_date(event_time), 'month') = range_start"), "left"
    )
    archive = warehouse.table(ARCHIVE)
    # Pings are stored roughly in time order, so each task writes to only a few monthly partitions.
    archive.swap(
        archive.current(),
        pings_with_partition.fillna({"partition_name": DEFAULT_PARTITION}),
        grouped=True,
    )


def describe_archive(warehouse: Warehouse) -> DataFrame:
    """Return the row count and time range of each provisioned partition, including empty ones."""
    partition_stats = (
        warehouse.table(ARCHIVE)
        .read(with_partitions=True)
        .groupBy("partition_name")
        .agg(
            count("*").alias("row_count"),
            F.min("event_time").alias("earliest"),
            F.max("event_time").alias("latest"),
        )
    )
    return (
        warehouse.table(ARCHIVE_MONTHS)
        .read()
        .join(partition_stats, "partition_name", "left")
        .fillna(0, ["row_count"])
    )


def month_partition_layout(
    spark: SparkSession, data_dir: str, as_of: datetime = PINGS_AS_OF
) -> DataFrame:
    """Provision partitions through the month after ``as_of``, archive the pings and return partition statistics."""
    warehouse = Warehouse.scratch(spark)
    provision_months(warehouse, FIRST_MONTH, as_of)
    archive_pings(warehouse, read_table(spark, data_dir, PINGS))
    return describe_archive(warehouse)
