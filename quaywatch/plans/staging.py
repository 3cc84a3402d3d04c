"""Clean and deduplicate the staging table, and extract time ranges from it."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from quaywatch.functions.times import timestamp_literal
from quaywatch.operators.joins import skew_join, broadcast_if_small
from quaywatch.operators.pings import (
    PING_KEY,
    clean_pings,
    filter_complete_pings,
    find_false_positions,
    is_usable,
    build_tracks,
)
from quaywatch.plans.delivery import load_delivery, create_scratch_warehouse
from quaywatch.plans.incremental import update_segments
from quaywatch.session import cached, checkpointed
from quaywatch.sources.housekeeping import compact
from quaywatch.sources.inputs import read_pings_between, read_table
from quaywatch.sources.merging import prune_to_matching_folders
from quaywatch.sources.partitions import by_month_and_day, month_of
from quaywatch.sources.schemas import PINGS, TableSpec
from quaywatch.sources.tables import Snapshot
from quaywatch.sources.warehouse import CLEANED_MESSAGES, STAGING, Warehouse

FALSE_POSITIONS = TableSpec(
    "false_positions",
    "ingest_seq BIGINT, vessel_id STRING, event_time TIMESTAMP_NTZ, lat DECIMAL(9,6), lon DECIMAL(9,6), reason STRING",
)
PLAUSIBLE_PINGS = TableSpec(
    "plausible_pings", PINGS.schema, by_month_and_day("event_time")
)

DEFAULT_PERIOD = (datetime(2026, 2, 25, 12), datetime(2026, 3, 4, 12))


def clean_staging(warehouse: Warehouse, keep_anonymous: bool = False) -> None:
    """Deduplicate staging and delete incomplete pings; ``keep_anonymous`` retains those missing only a vessel ID.

    Duplicates share an event time and thus a day partition, so only partitions with new rows since the last
    cleanup are scanned, and only the affected directories are rewritten. Safe to run concurrently with ingestion.
    """
    snapshot = warehouse.staging.current()
    increment = snapshot.since(snapshot.marks.get("cleaned_version", 0))
    metadata = {"cleaned_version": snapshot.version}
    if not increment.writes:
        return
    to_rewrite = snapshot.only(increment.partitions)
    if to_rewrite != increment:
        to_rewrite = prune_to_matching_folders(
            to_rewrite,
            partial(
                _find_cleanup_candidates,
                new_pings=increment.read(),
                keep_anonymous=keep_anonymous,
            ),
        )
    if to_rewrite.writes:
        _record_superseded_messages(warehouse, to_rewrite)
        warehouse.staging.tidy(
            to_rewrite, clean_pings(to_rewrite.read(), keep_anonymous), metadata
        )
    else:
        warehouse.staging.set_marks(snapshot, metadata)
    compact(warehouse.staging)


def condense_staging(
    warehouse: Warehouse,
    staging_snapshot: Snapshot,
    *parallel_tasks: Callable[[Snapshot], object],
) -> Snapshot:
    """Update the zone segments from a staging snapshot, which need not be cleaned, and return their snapshot."""
    return update_segments(warehouse, staging_snapshot, build_tracks, *parallel_tasks)


def split_by_ingest_time(
    pings: DataFrame, cutoffs: Sequence[datetime]
) -> Iterator[DataFrame]:
    """Split historical pings into staging batches by ``landed_at``: one per cutoff (exclusive), then the remainder."""
    remaining = pings.withColumn("from_feed", lit(False))
    for cutoff in map(timestamp_literal, sorted(cutoffs)):
        yield remaining.filter(col("landed_at") < cutoff)
        remaining = remaining.filter(col("landed_at") >= cutoff)
    yield remaining


def remove_false_positions(warehouse: Warehouse, pings: DataFrame) -> None:
    """Publish the tracks without invalid positions and GPS bounces, and the rejected pings with their reason."""
    rejected_table = warehouse.table(FALSE_POSITIONS)
    with cached(build_tracks(pings)) as track_pings:
        rejected_table.publish(find_false_positions(track_pings))
        warehouse.table(PLAUSIBLE_PINGS).publish(
            track_pings.join(rejected_table.read(), PING_KEY, "left_anti")
        )


def staging_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean staging in a scratch warehouse and return the remaining pings."""
    warehouse = create_scratch_warehouse(spark, data_dir, STAGING)
    clean_staging(warehouse)
    return warehouse.staging.read().select(PINGS.columns)


def staging_period_extract(
    spark: SparkSession,
    data_dir: str,
    period: tuple[datetime, datetime] = DEFAULT_PERIOD,
) -> DataFrame:
    """Stage the input pings and read back ``period`` (end exclusive) using partition pruning."""
    start, end = period
    warehouse = Warehouse.scratch(spark)
    load_delivery(warehouse, data_dir, STAGING)
    pings = read_pings_between(spark, warehouse.location, start, end).filter(
        col("event_time") < timestamp_literal(end)
    )
    return pings.drop("landed_at", "from_feed").withColumn(
        "event_month", expr(month_of("event_time"))
    )


def gps_bounce_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the tracks without their false positions and return the rejected pings."""
    warehouse = Warehouse.scratch(spark)
    remove_false_positions(warehouse, read_table(spark, data_dir, PINGS))
    return warehouse.table(FALSE_POSITIONS).read()


def _find_cleanup_candidates(
    pings: DataFrame, new_pings: DataFrame, keep_anonymous: bool
) -> DataFrame:
    """Return the unusable rows of ``pings``, plus all rows with a duplicated key that appears in ``new_pings``."""
    new_keys = broadcast_if_small(
        checkpointed(filter_complete_pings(new_pings).select(PING_KEY).distinct())
    )
    matched_pings = skew_join(
        filter_complete_pings(pings), new_keys, PING_KEY, "left_semi"
    )
    duplicate_keys = matched_pings.groupBy(PING_KEY).count().filter("count > 1")
    return pings.filter(~is_usable(keep_anonymous)).unionByName(
        skew_join(matched_pings, duplicate_keys, PING_KEY, "left_semi")
    )


def _record_superseded_messages(warehouse: Warehouse, snapshot: Snapshot) -> None:
    """Record superseded feed messages before their pings are deleted. Only another feed ping can supersede one."""
    if all(write.attached for write in snapshot.writes):
        return
    feed_pings = snapshot.read().filter("from_feed").select("ingest_seq", *PING_KEY)
    latest_per_key = feed_pings.groupBy(PING_KEY).agg(
        F.max("ingest_seq").alias("newest"), count("*").alias("copies")
    )
    audit_table = warehouse.table(CLEANED_MESSAGES)
    audit_table.append(
        skew_join(
            feed_pings, latest_per_key.filter("copies > 1"), PING_KEY, "inner"
        ).filter("ingest_seq < newest")
    )
    compact(audit_table)
