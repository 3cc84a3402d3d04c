"""Streaming jobs that raise alerts and retract those invalidated by late-arriving pings."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, to_date, when

from quaywatch.functions.times import (
    as_utc,
    timestamp_literal,
    interval_literal,
    longer_than,
    utc_now,
)
from quaywatch.functions.zones import at_terminal
from quaywatch.operators.joins import skew_join, broadcast_if_small
from quaywatch.operators.timeline import with_neighbours
from quaywatch.operators.visits import visits
from quaywatch.plans.incremental import recompute_changed_vessels
from quaywatch.rules import OVERSTAY_THRESHOLD, SIGNAL_GAP_THRESHOLD
from quaywatch.session import checkpointed
from quaywatch.sources.inputs import PINGS_AS_OF
from quaywatch.sources.merging import prune_to_matching_partitions
from quaywatch.sources.partitions import (
    by_month_and_day,
    filter_day_partitions,
    collect_partition_names,
)
from quaywatch.sources.schemas import TableSpec
from quaywatch.sources.tables import Snapshot
from quaywatch.sources.warehouse import Warehouse
from quaywatch.streaming.ping_log import PING_LOG, build_tracking_job
from quaywatch.streaming.runner import StreamJob

VISIT_OVERSTAYS = TableSpec(
    "visit_overstays",
    "vessel_id STRING, arrival TIMESTAMP_NTZ, zone_code STRING, alert_time TIMESTAMP_NTZ, last_seen TIMESTAMP_NTZ,"
    " resolved BOOLEAN",
    by_month_and_day("arrival"),
)
SIGNAL_LOSSES = TableSpec(
    "signal_losses",
    "vessel_id STRING, last_ping TIMESTAMP_NTZ, zone_code STRING, lost_at TIMESTAMP_NTZ, recovered_at TIMESTAMP_NTZ,"
    " in_port BOOLEAN",
    by_month_and_day("last_ping"),
)


def overstay_alert_job() -> StreamJob:
    """Build a streaming job that raises one alert per visit, at the first ping past the overstay threshold."""
    return build_tracking_job(VISIT_OVERSTAYS, update_overstays)


def signal_loss_alert_job(clock: Callable[[], datetime] = utc_now) -> StreamJob:
    """Build a streaming job that reports signal loss (no pings for over a day as of ``clock``) and recovery."""
    return build_tracking_job(
        SIGNAL_LOSSES, lambda warehouse, state: update_signal_losses(warehouse, clock())
    )


def update_overstays(warehouse: Warehouse, state: Warehouse) -> None:
    """Incrementally update the overstay alerts from the ping log and zone segments in ``state``."""
    existing_alerts = warehouse.table(VISIT_OVERSTAYS).current()
    ping_log = state.table(PING_LOG).current()
    processed_revision = state.zone_pieces.current().version_seen_by(existing_alerts)
    compute_alerts = partial(
        _detect_overstays,
        log=ping_log,
        raised=existing_alerts,
        raised_at_revision=processed_revision,
    )
    recompute_changed_vessels(
        existing_alerts.table, ["vessel_id", "arrival"], state, compute_alerts
    )


def update_signal_losses(warehouse: Warehouse, now: datetime) -> None:
    """Update signal losses as of ``now`` for vessels with new pings and those affected only by elapsed time.

    Spark triggers no micro-batches while the feed is idle; in that case, call this between runs of the stream.
    """
    state = warehouse.state_of(SIGNAL_LOSSES)
    table = warehouse.table(SIGNAL_LOSSES)
    now = as_utc(now)
    segments = state.zone_pieces.current()
    start_time, end_time = sorted(
        [
            datetime.fromisoformat(table.current().marks.get("clock", now.isoformat())),
            now,
        ]
    )
    times_out_in_range = col("last_time").between(
        timestamp_literal(start_time - SIGNAL_GAP_THRESHOLD),
        timestamp_literal(end_time - SIGNAL_GAP_THRESHOLD),
    )
    starts_in_range = col("first_time").between(
        timestamp_literal(start_time), timestamp_literal(end_time)
    )
    pruned_segments = segments.only(
        filter_day_partitions(
            segments.partitions,
            (start_time - SIGNAL_GAP_THRESHOLD).date(),
            end_time.date(),
        )
    )
    affected_segments = pruned_segments.read().filter(
        times_out_in_range | starts_in_range
    )
    recompute_changed_vessels(
        table,
        ["vessel_id", "last_ping"],
        state,
        partial(_detect_signal_losses, now=now),
        affected_segments,
        {"clock": now.isoformat()},
    )


def stream_overstay_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the input pings as a stream and return the final overstay alerts."""
    return overstay_alert_job().replay(spark, data_dir)


def stream_signal_loss(
    spark: SparkSession, data_dir: str, as_of: datetime = PINGS_AS_OF
) -> DataFrame:
    """Replay the input pings as a stream and return the signal losses up to ``as_of``."""
    return signal_loss_alert_job(lambda: as_of).replay(spark, data_dir)


def _detect_signal_losses(pieces: DataFrame, now: datetime) -> DataFrame:
    """Find signal gaps. A segment lies within one day, so a longer gap can only start at its last ping."""
    exceeds_gap_threshold = longer_than(
        "last_time",
        coalesce("following.first_time", timestamp_literal(now)),
        SIGNAL_GAP_THRESHOLD,
    )
    started_segments = pieces.filter(col("first_time") <= timestamp_literal(now))
    return with_neighbours(
        started_segments,
        ["vessel_id"],
        ["first_time"],
        col("day"),
        where=exceeds_gap_threshold,
    ).select(
        "vessel_id",
        expr("last_time AS last_ping"),
        "zone_code",
        (col("last_time") + interval_literal(SIGNAL_GAP_THRESHOLD)).alias("lost_at"),
        expr("following.first_time AS recovered_at"),
        coalesce(at_terminal(), lit(False)).alias("in_port"),
    )


def _detect_overstays(
    pieces: DataFrame, log: Snapshot, raised: Snapshot, raised_at_revision: int
) -> DataFrame:
    """Return overstay alerts for the visits built from the zone segments in ``pieces``.

    The first ping after a visit's deadline either starts a segment or falls inside the segment spanning the
    deadline. Only the latter needs a ping log lookup, which is not repeated while the segment is unchanged.
    """
    deadline = col("run_start") + interval_literal(OVERSTAY_THRESHOLD)
    spans_deadline = (col("first_time") <= deadline) & (col("last_time") > deadline)
    overstays = checkpointed(
        visits(
            pieces,
            next_piece_time=F.min(
                when(col("first_time") > deadline, col("first_time"))
            ),
            spanning_revision=F.max(when(spans_deadline, col("revision"))),
        )
        .withColumn("deadline", col("arrival") + interval_literal(OVERSTAY_THRESHOLD))
        .filter("last_seen > deadline")
    )
    existing_alerts = (
        prune_to_matching_partitions(raised, overstays)
        .read()
        .select("vessel_id", "arrival", "alert_time")
    )
    overstays = overstays.join(existing_alerts, ["vessel_id", "arrival"], "left")
    pending_lookups = overstays.filter(
        f"spanning_revision > if(alert_time IS NULL, 0, {raised_at_revision})"
    )
    return overstays.join(
        _find_first_ping_after(pending_lookups, log), ["vessel_id", "deadline"], "left"
    ).selectExpr(
        "vessel_id",
        "arrival",
        "zone_code",
        "if(spanning_revision IS NULL, next_piece_time, coalesce(next_ping_time, alert_time)) AS alert_time",
        "last_seen",
        "departure IS NOT NULL AS resolved",
    )


def _find_first_ping_after(deadlines: DataFrame, log: Snapshot) -> DataFrame:
    """Find each vessel's first same-day ping after its ``deadline``, reading only those days' log partitions."""
    pruned_log = log.only(
        collect_partition_names(
            deadlines.selectExpr("deadline AS event_time"), PING_LOG
        )
    )
    lookup_keys = broadcast_if_small(
        deadlines.selectExpr("vessel_id", "deadline", "to_date(deadline) AS day")
    )
    return (
        skew_join(
            pruned_log.read().withColumn("day", to_date("event_time")),
            lookup_keys,
            ["day", "vessel_id"],
            "inner",
        )
        .filter("event_time > deadline")
        .groupBy("vessel_id", "deadline")
        .agg(F.min("event_time").alias("next_ping_time"))
    )
