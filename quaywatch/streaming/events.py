"""Streaming jobs for arrival and departure events and the terminal occupancy derived from them."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, from_json, lit

from quaywatch.functions.times import cycle_start, hours_between, month_start
from quaywatch.operators.running import with_running_total
from quaywatch.operators.visits import visits
from quaywatch.plans.incremental import recompute_changed_vessels, read_signed_changes
from quaywatch.rules import REFRESH_INTERVAL
from quaywatch.session import checkpointed
from quaywatch.sources.partitions import by_month_and_day, partition_name
from quaywatch.sources.schemas import TableSpec
from quaywatch.sources.tables import Snapshot
from quaywatch.sources.warehouse import Warehouse
from quaywatch.streaming.ping_log import build_tracking_job
from quaywatch.streaming.runner import StreamJob

CALL_EVENTS = TableSpec(
    "call_events",
    "vessel_id STRING, event_time TIMESTAMP_NTZ, event_kind STRING, zone_code STRING, stay_hours DOUBLE",
    by_month_and_day("event_time"),
)
TERMINAL_OCCUPANCY = TableSpec(
    "terminal_occupancy",
    "zone_code STRING, cycle_start TIMESTAMP_NTZ, arrivals BIGINT, departures BIGINT, in_port BIGINT",
    by_month_and_day("cycle_start"),
)
_EVENT_KEY = ["vessel_id", "event_time", "event_kind"]


def call_events_job() -> StreamJob:
    """Build a streaming job that emits 'ARRIVED' and 'DEPARTED' events and retracts any invalidated by late pings."""
    return build_tracking_job(CALL_EVENTS, update_call_events)


def terminal_occupancy_job() -> StreamJob:
    """Build a streaming job that counts arrivals, departures and vessels in port per terminal and five-minute cycle."""

    def update_events_and_occupancy(warehouse: Warehouse, state: Warehouse) -> None:
        update_occupancy(warehouse, update_call_events(state, state))

    return build_tracking_job(TERMINAL_OCCUPANCY, update_events_and_occupancy)


def update_call_events(warehouse: Warehouse, state: Warehouse) -> Snapshot:
    """Incrementally update the call events from the zone segments in ``state`` and return the latest snapshot."""
    events_table = warehouse.table(CALL_EVENTS)
    recompute_changed_vessels(events_table, _EVENT_KEY, state, _build_visit_events)
    return events_table.current()


def update_occupancy(warehouse: Warehouse, events: Snapshot) -> None:
    """Apply event changes to the per-cycle counts and recompute occupancy from the earliest changed day.

    Commit metadata stores each terminal's final occupancy. Working backwards from it avoids reading earlier days.
    """
    table = warehouse.table(TERMINAL_OCCUPANCY)
    snapshot = table.current()
    if snapshot.has_marks(events.mark):
        return
    event_deltas = read_signed_changes(events, snapshot).select(
        "zone_code",
        cycle_start("event_time", REFRESH_INTERVAL).alias("cycle_start"),
        expr("if(event_kind = 'ARRIVED', sign, 0) AS arrivals"),
        expr("if(event_kind = 'DEPARTED', sign, 0) AS departures"),
    )
    cycle_deltas = checkpointed(_aggregate_cycle_counts(event_deltas))
    net_arrivals = expr("arrivals - departures")
    occupancy_by_zone = dict(snapshot.marks.get("in_port", {}))
    stale_partitions = set()
    terminal_deltas = cycle_deltas.groupBy("zone_code").agg(
        F.sum(net_arrivals), F.min(partition_name(table.spec))
    )
    for zone, delta, first_partition in terminal_deltas.collect():
        occupancy_by_zone[zone] = occupancy_by_zone.get(zone, 0) + delta
        stale_partitions |= {
            partition
            for partition in snapshot.partitions
            if partition >= first_partition
        }

    to_replace = snapshot.only(stale_partitions)
    cycle_counts = _aggregate_cycle_counts(
        to_replace.read().drop("in_port").union(cycle_deltas)
    )
    final_occupancy = from_json(
        lit(json.dumps(occupancy_by_zone)), "MAP<STRING, BIGINT>"
    )[col("zone_code")]
    occupancy = with_running_total(
        cycle_counts,
        ["zone_code"],
        "cycle_start",
        month_start("cycle_start"),
        net_arrivals,
    )
    occupancy = occupancy.withColumn(
        "in_port", final_occupancy - expr("total - running")
    )
    table.swap(to_replace, occupancy, {**events.mark, "in_port": occupancy_by_zone})


def stream_call_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the input pings as a stream and return the final arrival and departure events."""
    return call_events_job().replay(spark, data_dir)


def stream_terminal_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the input pings as a stream and return occupancy for each cycle with an arrival or departure."""
    return terminal_occupancy_job().replay(spark, data_dir)


def _build_visit_events(pieces: DataFrame) -> DataFrame:
    unpivot_expr = "stack(2, arrival, 'ARRIVED', NULL, departure, 'DEPARTED', stay) AS (event_time, event_kind, stay_hours)"
    visits_with_duration = visits(pieces).withColumn(
        "stay", hours_between("arrival", "departure")
    )
    return visits_with_duration.selectExpr(
        "vessel_id", "zone_code", unpivot_expr
    ).filter("event_time IS NOT NULL")


def _aggregate_cycle_counts(cycle_counts: DataFrame) -> DataFrame:
    agg_exprs = (F.sum(column).alias(column) for column in ("arrivals", "departures"))
    return (
        cycle_counts.groupBy("zone_code", "cycle_start")
        .agg(*agg_exprs)
        .filter("arrivals != 0 OR departures != 0")
    )
