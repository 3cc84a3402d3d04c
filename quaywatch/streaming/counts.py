"""Streaming jobs that count pings in event-time windows."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    explode,
    sequence,
)

from quaywatch.functions.times import hour_start, interval_literal, longer_than
from quaywatch.operators.joins import with_city
from quaywatch.operators.pings import filter_complete_pings
from quaywatch.plans.incremental import recompute_changed_groups
from quaywatch.rules import LATENESS_THRESHOLD, RECENT_WINDOW
from quaywatch.sources.housekeeping import compact
from quaywatch.sources.inputs import read_table
from quaywatch.sources.merging import merge_aggregates
from quaywatch.sources.partitions import by_month, by_month_and_day
from quaywatch.sources.schemas import TERMINALS, TableSpec
from quaywatch.sources.tables import Batch
from quaywatch.sources.warehouse import Warehouse
from quaywatch.streaming.runner import StreamJob

HOURLY_ZONE_COUNTS = TableSpec(
    "hourly_zone_counts",
    "zone_code STRING, hour_start TIMESTAMP_NTZ, city STRING, pings BIGINT, late_pings BIGINT, vessel_count BIGINT",
    by_month("hour_start"),
)
VESSEL_HOURS = TableSpec(
    "vessel_hours",
    "zone_code STRING, hour_start TIMESTAMP_NTZ, vessel_id STRING, pings BIGINT, late_pings BIGINT",
    by_month_and_day("hour_start"),
)
ROLLING_PING_COUNTS = TableSpec(
    "rolling_ping_counts",
    "zone_code STRING, window_start TIMESTAMP_NTZ, window_end TIMESTAMP_NTZ, pings BIGINT, last_ping TIMESTAMP_NTZ",
    by_month("window_start"),
)


def hourly_zone_counts_job(data_dir: str) -> StreamJob:
    """Build a streaming job that counts pings, late pings and vessels per zone and hour.

    Distinct counts are not additive, so each batch appends partial aggregates per vessel and hour, and
    the affected hours are recomputed from those. Cities are looked up in ``data_dir``.
    """

    def prepare_pings(pings: DataFrame) -> DataFrame:
        is_late = longer_than("event_time", "landed_at", LATENESS_THRESHOLD)
        return pings.filter("event_time IS NOT NULL").select(
            "zone_code",
            hour_start("event_time").alias("hour_start"),
            "vessel_id",
            is_late.alias("late"),
        )

    def aggregate_hourly_counts(vessel_hours: DataFrame) -> DataFrame:
        counts = vessel_hours.groupBy("zone_code", "hour_start").agg(
            F.sum("pings").alias("pings"),
            F.sum("late_pings").alias("late_pings"),
            count_distinct("vessel_id").alias("vessel_count"),
        )
        return with_city(counts, read_table(counts.sparkSession, data_dir, TERMINALS))

    def process_batch(warehouse: Warehouse, pings: DataFrame, batch: Batch) -> None:
        state_table = warehouse.state_of(HOURLY_ZONE_COUNTS).table(VESSEL_HOURS)
        partial_counts = pings.groupBy("zone_code", "hour_start", "vessel_id").agg(
            count("*").alias("pings"), count_if("late").alias("late_pings")
        )
        state_table.append_once(partial_counts, batch)
        group_keys = {"hour_start": col("hour_start")}
        recompute_changed_groups(
            warehouse.table(HOURLY_ZONE_COUNTS),
            state_table.current(),
            group_keys,
            aggregate_hourly_counts,
        )
        compact(state_table)

    return StreamJob(HOURLY_ZONE_COUNTS, prepare_pings, process_batch)


def rolling_ping_counts_job() -> StreamJob:
    """Build a streaming job that counts pings per zone in 24-hour sliding windows starting on each hour.

    Each batch is pre-aggregated by hour, so hourly totals rather than raw pings are exploded into 24 windows.
    """

    def aggregate_window_counts(counts: DataFrame) -> DataFrame:
        return counts.groupBy("zone_code", "window_start", "window_end").agg(
            F.sum("pings").alias("pings"), F.max("last_ping").alias("last_ping")
        )

    def process_batch(warehouse: Warehouse, pings: DataFrame, batch: Batch) -> None:
        earliest_start = col("hour") - interval_literal(
            RECENT_WINDOW - timedelta(hours=1)
        )
        window_counts = (
            pings.groupBy("zone_code", hour_start("event_time").alias("hour"))
            .agg(count("*").alias("pings"), F.max("event_time").alias("last_ping"))
            .withColumn(
                "window_start",
                explode(
                    sequence(
                        earliest_start, "hour", interval_literal(timedelta(hours=1))
                    )
                ),
            )
            .withColumn(
                "window_end", col("window_start") + interval_literal(RECENT_WINDOW)
            )
            .drop("hour")
        )
        merge_aggregates(
            warehouse.table(ROLLING_PING_COUNTS).current(),
            window_counts,
            aggregate_window_counts,
            batch,
        )

    return StreamJob(
        ROLLING_PING_COUNTS,
        lambda pings: filter_complete_pings(pings).select("zone_code", "event_time"),
        process_batch,
    )


def stream_hourly_zone_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the input pings as a stream and return the counts per zone and hour."""
    return hourly_zone_counts_job(data_dir).replay(spark, data_dir)


def stream_rolling_ping_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the input pings as a stream and return the rolling 24-hour counts."""
    return rolling_ping_counts_job().replay(spark, data_dir)
