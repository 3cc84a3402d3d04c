"""Raw feed reports: message parsing, position classification and outage detection."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, expr, to_date, try_divide

from quaywatch.functions.times import (
    cycle_start,
    interval_literal,
    longer_than,
    seconds_between,
)
from quaywatch.operators.boxes import with_containing_boxes, with_zone
from quaywatch.operators.joins import broadcast_if_small
from quaywatch.operators.messages import decode
from quaywatch.operators.timeline import with_neighbours
from quaywatch.rules import LIVE_FENCES, POSITION_REPORT
from quaywatch.session import checkpointed
from quaywatch.sources.inputs import read_table
from quaywatch.sources.recordings import read_messages
from quaywatch.sources.schemas import COVERAGE_BOXES, GEOFENCES, PINGS, SERVICE_VESSELS

OUTAGE_THRESHOLD = timedelta(minutes=20)
BURST_WINDOW = timedelta(minutes=5)


def parse_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each message into typed columns. Payloads that are not JSON objects yield nulls."""
    return decode(read_messages(spark, data_dir)).drop("received_at", "payload")


def subscription_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return position reports inside the subscribed bounding boxes, with the first matching box and match count."""
    messages = decode(read_messages(spark, data_dir), "message_type", "lat", "lon")
    position_reports = messages.filter(col("message_type") == POSITION_REPORT)
    return (
        with_containing_boxes(
            position_reports, read_table(spark, data_dir, COVERAGE_BOXES), "boxes"
        )
        .filter("size(boxes) > 0")
        .selectExpr(
            "msg_seq",
            "get(boxes, 0).box_id AS box_id",
            "size(boxes) AS box_count",
            "lat",
            "lon",
        )
    )


def geofence_classify(
    spark: SparkSession, data_dir: str, fence_set: str = LIVE_FENCES
) -> DataFrame:
    """Assign a zone to each reported position, with the selected geofence and the number of matching geofences."""
    positions = decode(read_messages(spark, data_dir), "lat", "lon").filter(
        "lat IS NOT NULL AND lon IS NOT NULL"
    )
    return with_zone(
        positions, read_table(spark, data_dir, GEOFENCES), fence_set
    ).selectExpr(
        "msg_seq",
        "zone_code",
        "get(fences, 0).fence_id AS fence_id",
        "size(fences) AS fences_matched",
    )


def service_vessel_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each excluded service vessel's share of the feed and how many of its pings still reached staging."""
    messages = read_messages(spark, data_dir)
    message_stats = (
        decode(messages, "vessel_id")
        .groupBy("vessel_id")
        .agg(
            count("*").alias("messages"),
            F.min("received_at").alias("first_received"),
            F.max("received_at").alias("last_received"),
        )
    )
    staged_counts = (
        read_table(spark, data_dir, PINGS)
        .groupBy("vessel_id")
        .agg(count("*").alias("staged_pings"))
    )
    feed_pct = try_divide(col("messages") * 100.0, messages.agg(count("*")).scalar())
    return (
        read_table(spark, data_dir, SERVICE_VESSELS)
        .join(message_stats, "vessel_id", "left")
        .join(staged_counts, "vessel_id", "left")
        .fillna(0, ["messages", "staged_pings"])
        .withColumn("feed_pct", feed_pct)
        .select(
            "vessel_id",
            "kind",
            "messages",
            "first_received",
            "last_received",
            "feed_pct",
            "staged_pings",
        )
    )


def feed_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect feed-wide gaps longer than 20 minutes and count the messages in the burst after each one."""
    # Bucket by time slot: an outage cannot fit within one slot, and a burst spans at most two.
    messages = read_messages(spark, data_dir).withColumn(
        "slot", cycle_start("received_at", BURST_WINDOW)
    )
    slot_bounds = messages.groupBy("slot").agg(
        F.min("received_at").alias("first"), F.max("received_at").alias("last")
    )
    follows_outage = longer_than("previous.last", "first", OUTAGE_THRESHOLD)
    gaps = with_neighbours(
        slot_bounds,
        [],
        ["slot"],
        to_date("slot"),
        previous=["last"],
        where=follows_outage,
    ).select(
        expr("previous.last AS gap_start"),
        expr("first AS gap_end"),
        explode(array("slot", col("slot") + interval_literal(BURST_WINDOW))).alias(
            "slot"
        ),
    )
    return (
        messages.join(broadcast_if_small(checkpointed(gaps)), "slot")
        .filter(
            expr("received_at >= gap_end")
            & (expr("received_at - gap_end") < interval_literal(BURST_WINDOW))
        )
        .withColumn(
            "gap_minutes", seconds_between("gap_start", "gap_end").cast("double") / 60
        )
        .groupBy("gap_start", "gap_end", "gap_minutes")
        .agg(count("*").alias("burst_messages"))
    )
