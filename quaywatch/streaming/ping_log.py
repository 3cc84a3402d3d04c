"""State for the vessel tracking streams: a log of all received pings and the zone segments derived from it."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame

from quaywatch.operators.pings import filter_complete_pings, deduplicate_pings
from quaywatch.plans.incremental import update_segments
from quaywatch.session import run_in_parallel
from quaywatch.sources.housekeeping import compact
from quaywatch.sources.partitions import by_month_and_day
from quaywatch.sources.schemas import TableSpec
from quaywatch.sources.tables import Batch
from quaywatch.sources.warehouse import Warehouse
from quaywatch.streaming.runner import StreamJob

# Duplicate pings are retained so that the log stays append-only.
PING_LOG = TableSpec(
    "ping_log",
    "ingest_seq BIGINT, vessel_id STRING, event_time TIMESTAMP_NTZ, zone_code STRING",
    by_month_and_day("event_time"),
)


def build_tracking_job(
    target_spec: TableSpec, *steps: Callable[[Warehouse, Warehouse], object]
) -> StreamJob:
    """Build a streaming job that maintains the ping log and zone segments in the state warehouse of ``target_spec``.

    After each batch, ``steps`` run in parallel. Each receives the main warehouse and the state warehouse.
    """

    def process_batch(warehouse: Warehouse, pings: DataFrame, batch: Batch) -> None:
        state = warehouse.state_of(target_spec)
        ping_log = state.table(PING_LOG)
        ping_log.append_once(pings, batch)
        update_segments(state, ping_log.current(), deduplicate_pings)
        compact(ping_log)
        run_in_parallel(
            warehouse.spark, *(partial(step, warehouse, state) for step in steps)
        )

    return StreamJob(
        target_spec,
        lambda pings: filter_complete_pings(pings).select(PING_LOG.columns),
        process_batch,
    )
