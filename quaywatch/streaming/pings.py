"""Streaming jobs that deduplicate pings and track each vessel's latest position."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit

from quaywatch.functions.times import longer_than
from quaywatch.operators.joins import broadcast_if_small, with_terminal_name
from quaywatch.operators.pings import PING_KEY, filter_complete_pings
from quaywatch.rules import LATENESS_THRESHOLD
from quaywatch.session import checkpointed
from quaywatch.sources.housekeeping import compact
from quaywatch.sources.inputs import read_table
from quaywatch.sources.merging import (
    prune_to_matching_folders,
    merge_into,
    prune_to_matching_partitions,
)
from quaywatch.sources.partitions import by_month_and_day
from quaywatch.sources.schemas import TERMINALS, TableSpec
from quaywatch.sources.tables import Batch
from quaywatch.sources.warehouse import Warehouse
from quaywatch.streaming.runner import StreamJob

UNIQUE_PINGS = TableSpec(
    "unique_pings",
    "vessel_id STRING, event_time TIMESTAMP_NTZ, ingest_seq BIGINT, vessel_name STRING, zone_code STRING,"
    " lat DECIMAL(9,6), lon DECIMAL(9,6), copies BIGINT",
    by_month_and_day("event_time"),
)
LIVE_FLEET = TableSpec(
    "live_fleet",
    "vessel_id STRING, vessel_name STRING, zone_code STRING, terminal STRING, lat DECIMAL(9,6), lon DECIMAL(9,6),"
    " first_seen TIMESTAMP_NTZ, last_seen TIMESTAMP_NTZ, pings BIGINT",
)


def ping_deduplication_job() -> StreamJob:
    """Build a streaming job that deduplicates pings, keeping the last ingested copy and a count of copies.

    Spark's streaming ``dropDuplicates`` would keep the first copy, so each batch is upserted
    instead, rewriting only the directories that contain a matching ping key.
    """

    def deduplicate(pings: DataFrame) -> DataFrame:
        latest_record = expr(
            "max_by(struct(ingest_seq, vessel_name, zone_code, lat, lon), ingest_seq) AS kept"
        )
        aggregated_pings = pings.groupBy(PING_KEY).agg(
            latest_record, F.sum("copies").alias("copies")
        )
        return aggregated_pings.select("vessel_id", "event_time", "kept.*", "copies")

    def upsert(warehouse: Warehouse, pings: DataFrame, batch: Batch) -> None:
        table = warehouse.table(UNIQUE_PINGS)
        snapshot = table.current()
        if batch.is_in(snapshot):
            return
        if snapshot.writes:
            batch_keys = broadcast_if_small(
                checkpointed(pings.select(PING_KEY).distinct())
            )
            snapshot = prune_to_matching_folders(
                prune_to_matching_partitions(snapshot, batch_keys),
                lambda df: df.join(batch_keys, PING_KEY, "left_semi"),
            )
        table.swap(
            snapshot,
            deduplicate(
                snapshot.read().unionByName(pings.withColumn("copies", lit(1)))
            ),
            batch.mark,
        )
        compact(table)

    return StreamJob(
        UNIQUE_PINGS,
        lambda pings: filter_complete_pings(pings).drop("landed_at"),
        upsert,
    )


def live_fleet_job(data_dir: str) -> StreamJob:
    """Build a streaming job that tracks each vessel's latest position, with terminal names from ``data_dir``.

    State is one row per vessel, so it is kept in Spark's state store, and each batch emits only the vessels
    that changed. Pings with an event time well after their ingestion time are dropped as clock errors.
    """

    def get_latest_positions(pings: DataFrame) -> DataFrame:
        return (
            filter_complete_pings(pings)
            .filter(~longer_than("landed_at", "event_time", LATENESS_THRESHOLD))
            .groupBy("vessel_id")
            .agg(
                expr(
                    "max(struct(event_time AS last_seen, ingest_seq, vessel_name, zone_code, lat, lon)) AS newest"
                ),
                F.min("event_time").alias("first_seen"),
                count("*").alias("pings"),
            )
            .select("vessel_id", "newest.*", "first_seen", "pings")
        )

    def upsert(warehouse: Warehouse, vessels: DataFrame, batch: Batch) -> None:
        enriched_vessels = with_terminal_name(
            vessels, read_table(warehouse.spark, data_dir, TERMINALS)
        )
        merge_into(
            warehouse.table(LIVE_FLEET).current(),
            enriched_vessels,
            ["vessel_id"],
            marks=batch.mark,
        )

    return StreamJob(LIVE_FLEET, get_latest_positions, upsert, output_mode="update")


def stream_dedup_pings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the input pings as a stream and return the deduplicated table."""
    return ping_deduplication_job().replay(spark, data_dir)


def stream_live_fleet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the input pings as a stream and return the latest record for each vessel."""
    return live_fleet_job(data_dir).replay(spark, data_dir)
