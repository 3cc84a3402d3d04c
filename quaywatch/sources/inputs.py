"""Readers for a *data folder*: a delivery of ``<table>.parquet`` files, or a warehouse."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamReader

from quaywatch.functions.times import as_utc, timestamp_literal
from quaywatch.sources.partitions import (
    DEFAULT_PARTITION_PATH,
    OPEN_MONTHS_KEY,
    filter_day_partitions,
)
from quaywatch.sources.schemas import PINGS, TableSpec
from quaywatch.sources.tables import Table
from quaywatch.sources.warehouse import STAGING

# Extraction timestamps of the standard delivery. Queries use them as the default as-of time.
CALLS_AS_OF = datetime(2026, 2, 1)
PINGS_AS_OF = datetime(2026, 3, 27)
MESSAGES_AS_OF = datetime(2026, 4, 5)

# Maximum input size per micro-batch when a stream processes a backlog.
MAX_BATCH_BYTES = 256 * 1024**3


def get_delivery_path(data_dir: str, spec: TableSpec) -> str:
    """Return a table's path in a delivery: either a single Parquet file or a folder of them."""
    return f"{data_dir.rstrip('/')}/{spec.name}.parquet"


def read_table(spark: SparkSession, data_dir: str, spec: TableSpec) -> DataFrame:
    """Read an input table from a delivery, or its latest version from a warehouse, where pings have ``from_feed``."""
    table = Table(spark, data_dir, STAGING if spec == PINGS else spec)
    return (
        table.read()
        if table.exists()
        else spark.read.schema(spec.schema).parquet(get_delivery_path(data_dir, spec))
    )


def read_tables(
    spark: SparkSession, data_dir: str, *specs: TableSpec
) -> list[DataFrame]:
    """Read several input tables."""
    return [read_table(spark, data_dir, spec) for spec in specs]


def read_pings_between(
    spark: SparkSession, data_dir: str, start: datetime, end: datetime
) -> DataFrame:
    """Read pings with an event time from ``start`` to ``end`` inclusive.

    In a warehouse, partitions for other days are pruned before file listing.
    """
    staged = Table(spark, data_dir, STAGING).current()
    if staged.version:
        days = filter_day_partitions(
            staged.partitions, as_utc(start).date(), as_utc(end).date()
        )
        pings = staged.only(
            {*days, DEFAULT_PARTITION_PATH} if OPEN_MONTHS_KEY in staged.marks else days
        ).read()
    else:
        pings = read_table(spark, data_dir, STAGING)
    return pings.filter(
        col("event_time").between(timestamp_literal(start), timestamp_literal(end))
    )


def create_file_stream_reader(
    spark: SparkSession, max_files: int | None = None
) -> DataStreamReader:
    """Create a file stream reader that limits micro-batches by ``max_files`` if given, otherwise by bytes."""
    if max_files:
        return spark.readStream.option("maxFilesPerTrigger", max_files)
    return spark.readStream.option("maxBytesPerTrigger", MAX_BATCH_BYTES)


def stream_parquet(
    spark: SparkSession, source: str, spec: TableSpec, max_files: int | None = None
) -> DataFrame:
    """Stream rows from ``source``, either a folder of incoming Parquet files or a single file."""
    parent, separator, name = source.rstrip("/").rpartition("/")
    # The file source treats a plain path as a folder; a glob pattern also matches a single file.
    return (
        create_file_stream_reader(spark, max_files)
        .schema(spec.schema)
        .parquet(f"{parent}{separator}{{{name}}}")
    )


def stream_table(spark: SparkSession, data_dir: str, spec: TableSpec) -> DataFrame:
    """Replay a delivered table as a stream."""
    return stream_parquet(spark, get_delivery_path(data_dir, spec), spec)
