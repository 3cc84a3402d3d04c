"""Continuous ingestion of the raw feed into staging."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from quaywatch.operators.messages import (
    get_accepted_pings,
    get_rejected_messages,
    validate_messages,
)
from quaywatch.session import cached, run_in_parallel
from quaywatch.sources.housekeeping import compact
from quaywatch.sources.schemas import MESSAGES, PINGS
from quaywatch.sources.sites import Site, read_site
from quaywatch.sources.tables import Batch
from quaywatch.sources.warehouse import STAGING, Warehouse
from quaywatch.streaming.runner import StreamJob


def feed_ingestion_job(site_dir: str, zero_is_position: bool = False) -> StreamJob:
    """Build a streaming job that stages accepted messages and quarantines the rest.

    The site tables are reloaded for every micro-batch, so changes apply without a restart.
    """

    def process_batch(warehouse: Warehouse, messages: DataFrame, batch: Batch) -> None:
        site = read_site(warehouse.spark, site_dir)
        with cached(
            validate_messages(
                messages, site.coverage_boxes, site.service_vessels, zero_is_position
            )
        ) as validated_messages:
            run_in_parallel(
                warehouse.spark,
                partial(
                    warehouse.staging.append_once,
                    get_accepted_pings(validated_messages, site.geofences),
                    batch,
                ),
                partial(
                    warehouse.quarantine.append_once,
                    get_rejected_messages(validated_messages),
                    batch,
                ),
            )
        compact(warehouse.quarantine)

    return StreamJob(
        STAGING,
        lambda feed: feed.select("msg_seq", "received_at", "payload"),
        process_batch,
        source=MESSAGES,
    )


def build_ping_stream(feed: DataFrame, site: Site) -> DataFrame:
    """Return a stream of the pings that ingestion would stage, so other jobs can consume the raw feed directly.

    Unlike the ingestion job, it only picks up site configuration changes on restart.
    """
    validated_messages = validate_messages(
        feed, site.coverage_boxes, site.service_vessels, site.zero_is_position
    )
    return get_accepted_pings(validated_messages, site.geofences).drop("from_feed")


def ingest_feed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the input messages as a stream into an empty staging table and return its rows."""
    staged_pings = feed_ingestion_job(data_dir).replay(
        spark, data_dir, with_partitions=True
    )
    return staged_pings.select(*PINGS.columns, "event_month").drop("landed_at")
