"""Check that the number of rows read and written for a small batch is independent of the stored history size."""

from concurrent.futures import ThreadPoolExecutor
from uuid import uuid4

import pytest

from quaywatch.plans.indicators import update_dashboard
from quaywatch.plans.refresh import refresh
from quaywatch.plans.visits import update_visits
from quaywatch.rules import OPEN_SEA as SEA
from quaywatch.sources.schemas import PINGS
from quaywatch.sources.tables import Batch
from quaywatch.sources.warehouse import Warehouse
from quaywatch.streaming.alerts import overstay_alert_job, signal_loss_alert_job
from quaywatch.streaming.events import call_events_job, terminal_occupancy_job
from quaywatch.streaming.pings import ping_deduplication_job
from tests.made_up import at, make_ping
from tests.support import create_df, append_to_staging

NUM_VESSELS = 40
ROUND_TRIP_HOURS = 31 * 24
ROUND_TRIP = [
    (0, SEA),
    (1, "A"),
    (50, "A"),
    (51, SEA),
    (52, "B"),
    (53, "B"),
    (54, SEA),
    (55, "A"),
]


def history(num_round_trips):
    """Generate pings for the same monthly round trip for every vessel. The latest trip starts at hour 0."""
    return [
        make_ping(0, hours - trip * ROUND_TRIP_HOURS, zone, str(vessel))
        for trip in range(num_round_trips)
        for hours, zone in ROUND_TRIP
        for vessel in range(NUM_VESSELS)
    ]


# Covers a departure, an arrival, a duplicate ping, a late-arriving ping and a new vessel.
BATCH = [
    make_ping(1, 56),
    make_ping(2, 57, SEA),
    make_ping(3, 57, "B", "2"),
    make_ping(4, 55, "A", "3"),
    make_ping(5, 2, SEA, "4"),
    make_ping(6, 57, "A", "new"),
]


def run_monitor_cycle(warehouse, pings, number):
    append_to_staging(warehouse, pings)
    refresh(warehouse, at(56 + number))
    update_dashboard(warehouse, at(56 + number))
    update_visits(warehouse)


def make_micro_batch_step(job_factory):
    def run_micro_batch(warehouse, pings, number):
        job = job_factory(at(56 + number))
        job.update(
            warehouse,
            job.prepare(create_df(warehouse.spark, PINGS.schema, pings)),
            Batch("test", number),
        )

    return run_micro_batch


STEPS = {
    "refresh": run_monitor_cycle,
    "unique pings": make_micro_batch_step(lambda now: ping_deduplication_job()),
    "call events": make_micro_batch_step(lambda now: call_events_job()),
    "occupancy": make_micro_batch_step(lambda now: terminal_occupancy_job()),
    "overstays": make_micro_batch_step(lambda now: overstay_alert_job()),
    "signal losses": make_micro_batch_step(
        lambda now: signal_loss_alert_job(lambda: now)
    ),
}


def measure_row_io(spark, step, num_round_trips):
    """Load the history, then return (rows read, rows written) from Spark's metrics for processing BATCH."""
    warehouse = Warehouse.scratch(spark)
    sc = spark.sparkContext
    job_group = uuid4().hex
    step(warehouse, history(num_round_trips), 0)
    sc.setJobGroup(job_group, "one small batch")
    step(warehouse, BATCH, 1)
    sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    stage_ids = {
        sid
        for job_id in tracker.getJobIdsForGroup(job_group)
        for sid in tracker.getJobInfo(job_id).stageIds
    }
    stages = [
        status_store.lastStageAttempt(sid)
        for sid in stage_ids
        if tracker.getStageInfo(sid)
    ]
    return sum(stage.inputRecords() for stage in stages), sum(
        stage.outputRecords() for stage in stages
    )


@pytest.mark.parametrize("name", STEPS)
def test_batch_row_io_is_independent_of_history_size(spark, name):
    with ThreadPoolExecutor(2) as pool:
        short_history_io, long_history_io = pool.map(
            lambda n: measure_row_io(spark, STEPS[name], n), (2, 20)
        )
    assert min(short_history_io) > 0
    assert long_history_io == pytest.approx(short_history_io, rel=0.1)
