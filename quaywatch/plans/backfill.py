"""Batch backfill of archived feed messages, using the same validation rules as live ingestion."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from quaywatch.operators.messages import (
    get_accepted_pings,
    get_rejected_messages,
    validate_messages,
)
from quaywatch.plans.delivery import load_delivery
from quaywatch.session import cached, run_in_parallel
from quaywatch.sources.inputs import read_table, read_tables
from quaywatch.sources.merging import insert_missing, prune_to_matching_partitions
from quaywatch.sources.schemas import (
    COVERAGE_BOXES,
    MESSAGES,
    REVISED_COVERAGE_BOXES,
    REVISED_SERVICE_VESSELS,
    SERVICE_VESSELS,
)
from quaywatch.sources.sites import Site, read_site
from quaywatch.sources.warehouse import CLEANED_MESSAGES, STAGING, Warehouse


def backfill(warehouse: Warehouse, messages: DataFrame, site: Site) -> None:
    """Stage valid messages and quarantine the rest, skipping any that are already loaded."""
    with cached(
        validate_messages(
            messages, site.coverage_boxes, site.service_vessels, site.zero_is_position
        )
    ) as validated:
        run_in_parallel(
            warehouse.spark,
            partial(_stage_accepted, warehouse, validated, site),
            partial(_quarantine_rejected, warehouse, validated),
        )


def revalidate_quarantine(warehouse: Warehouse, site: Site) -> None:
    """Revalidate quarantined messages after a site configuration change and move those that now pass to staging."""
    quarantine_snapshot = warehouse.quarantine.current()
    messages = quarantine_snapshot.read().drop("reason")
    with cached(
        validate_messages(
            messages, site.coverage_boxes, site.service_vessels, site.zero_is_position
        )
    ) as validated:
        _stage_accepted(warehouse, validated, site)
        warehouse.quarantine.swap(quarantine_snapshot, get_rejected_messages(validated))


def ingest_feed_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the delivered pings, backfill the messages and count existing and added rows per month and zone."""
    warehouse = Warehouse.scratch(spark)
    load_delivery(warehouse, data_dir, STAGING)
    backfill(
        warehouse, read_table(spark, data_dir, MESSAGES), read_site(spark, data_dir)
    )
    return (
        warehouse.staging.read(with_partitions=True)
        .groupBy("event_month", "zone_code")
        .agg(
            expr("count_if(from_feed IS NOT TRUE) AS rows_before"),
            expr("count_if(from_feed) AS rows_added"),
        )
    )


def message_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine messages that fail validation and return them with their rejection reason and raw payload."""
    warehouse = Warehouse.scratch(spark)
    _quarantine_rejected(
        warehouse,
        validate_messages(
            *read_tables(spark, data_dir, MESSAGES, COVERAGE_BOXES, SERVICE_VESSELS)
        ),
    )
    return warehouse.quarantine.read().select("msg_seq", "reason", "payload")


def replay_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feed, replay rejected messages with the revised coverage and exclusion list, and return each outcome."""
    warehouse = Warehouse.scratch(spark)
    site = read_site(spark, data_dir)
    backfill(warehouse, read_table(spark, data_dir, MESSAGES), site)
    rejected = warehouse.quarantine.read().selectExpr("msg_seq", "reason AS old_reason")
    revised_tables = read_tables(
        spark, data_dir, REVISED_COVERAGE_BOXES, REVISED_SERVICE_VESSELS
    )
    version_before_replay = warehouse.staging.current().version
    revalidate_quarantine(warehouse, Site(*revised_tables, site.geofences))
    still_rejected = warehouse.quarantine.read().selectExpr(
        "msg_seq", "reason AS new_reason"
    )
    newly_staged = warehouse.staging.current().since(version_before_replay).read()
    pings = newly_staged.selectExpr(
        "ingest_seq AS msg_seq", "vessel_id", "zone_code", "lat", "lon", "event_time"
    )
    return rejected.join(still_rejected, "msg_seq", "left").join(
        pings, "msg_seq", "left"
    )


def _stage_accepted(warehouse: Warehouse, screened: DataFrame, site: Site) -> None:
    """Insert accepted pings into staging, skipping messages that were already loaded.

    Cleanup records a message before deleting it from staging, so the staging snapshot must be taken first.
    """
    staging_snapshot = warehouse.staging.current()
    pings = get_accepted_pings(screened, site.geofences)
    purged_messages = prune_to_matching_partitions(
        warehouse.table(CLEANED_MESSAGES).current(), pings
    ).read()
    insert_missing(
        staging_snapshot,
        pings.join(purged_messages, CLEANED_MESSAGES.columns, "left_anti"),
        ["ingest_seq", "from_feed"],
    )


def _quarantine_rejected(warehouse: Warehouse, screened: DataFrame) -> None:
    insert_missing(
        warehouse.quarantine.current(), get_rejected_messages(screened), ["msg_seq"]
    )
