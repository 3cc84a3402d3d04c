"""Tests that final streaming results are independent of arrival order, batch size, failures and restarts."""

from concurrent.futures import ThreadPoolExecutor
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from quaywatch.sources.inputs import PINGS_AS_OF, stream_parquet
from quaywatch.sources.schemas import PINGS
from quaywatch.sources.tables import Batch
from quaywatch.sources.warehouse import Warehouse
from quaywatch.streaming.alerts import (
    SIGNAL_LOSSES,
    overstay_alert_job,
    update_signal_losses,
    signal_loss_alert_job,
)
from quaywatch.streaming.counts import hourly_zone_counts_job, rolling_ping_counts_job
from quaywatch.streaming.events import call_events_job, terminal_occupancy_job
from quaywatch.streaming.pings import live_fleet_job, ping_deduplication_job
from quaywatch.streaming.tracking import vessel_tracking_job
from tests.made_up import (
    TERMINALS,
    at,
    generate_edge_case_pings,
    make_track,
    generate_ping_batches,
)
from tests.streaming.faults import inject_failure_after_batch
from tests.support import (
    create_arrow_table,
    assert_same_rows,
    run_sql_definition,
    create_df,
    write_input_tables,
)

NUM_BATCHES = 4


def make_advancing_clock():
    """Return a fake clock that initially lags event time and reaches ``PINGS_AS_OF`` on the last batch."""
    timestamps = iter([at(30), at(70), at(90), at(140)])
    return lambda: next(timestamps, PINGS_AS_OF)


JOBS = {
    "stream_dedup_pings": lambda data_dir: ping_deduplication_job(),
    "stream_call_events": lambda data_dir: call_events_job(),
    "stream_signal_loss": lambda data_dir: signal_loss_alert_job(
        make_advancing_clock()
    ),
    "stream_overstay_alerts": lambda data_dir: overstay_alert_job(),
    "stream_live_fleet": live_fleet_job,
    "stream_terminal_occupancy": lambda data_dir: terminal_occupancy_job(),
    "stream_hourly_zone_counts": hourly_zone_counts_job,
    "stream_rolling_ping_counts": lambda data_dir: rolling_ping_counts_job(),
}


@pytest.fixture(scope="module")
def batches():
    """Return a week of mostly on-time ping batches, with edge-case pings randomly distributed among them."""
    rng = Random(9)
    ping_batches = generate_ping_batches(NUM_BATCHES)
    for row in generate_edge_case_pings(rng):
        rng.choice(ping_batches).append(row._replace(ingest_seq=row.ingest_seq + 10**6))
    return ping_batches


@pytest.fixture(scope="module")
def delivery(batches, tmp_path_factory):
    pings = [row for batch in batches for row in batch]
    return write_input_tables(
        tmp_path_factory.mktemp("delivery"), ais_pings=pings, terminals=TERMINALS
    )


@pytest.fixture(scope="module")
def outcomes(request, spark, batches, delivery, tmp_path_factory):
    """Run the selected streaming jobs concurrently against one warehouse, as in production."""
    source_dir = tmp_path_factory.mktemp("source")
    warehouse = Warehouse.scratch(spark)
    for batch_id, batch in enumerate(batches):
        pq.write_table(
            create_arrow_table(PINGS.schema, batch), source_dir / f"{batch_id}.parquet"
        )

    def run_with_restart(name):
        job = JOBS[name](delivery)
        stream_df = stream_parquet(spark, str(source_dir), PINGS, max_files=1)
        with pytest.raises(StreamingQueryException, match="Outage"):
            inject_failure_after_batch(job, 1).start(
                stream_df, warehouse
            ).awaitTermination()
        assert not warehouse.table(job.result).read().isEmpty()
        job.start(stream_df, warehouse).awaitTermination()
        return warehouse.table(job.result).read()

    selected_jobs = [
        item.callspec.params["name"]
        for item in request.session.items
        if "outcomes" in item.fixturenames
    ]
    with ThreadPoolExecutor(len(selected_jobs)) as pool:
        return {name: pool.submit(run_with_restart, name) for name in selected_jobs}


@pytest.mark.parametrize("name", JOBS)
def test_restarted_stream_matches_sql_definition(outcomes, delivery, name):
    assert_same_rows(outcomes[name].result(), run_sql_definition(delivery, name))


def test_vessel_tracking_job_updates_all_four_tables_from_shared_log(
    spark, warehouse, batches, delivery
):
    job = vessel_tracking_job(lambda: PINGS_AS_OF)
    for batch_id, pings in enumerate(
        [batches[0] + batches[2], batches[1] + batches[3]]
    ):
        job.update(
            warehouse,
            job.prepare(create_df(spark, PINGS.schema, pings)),
            Batch("test", batch_id),
        )
    for name in (
        "stream_call_events",
        "stream_terminal_occupancy",
        "stream_overstay_alerts",
        "stream_signal_loss",
    ):
        assert_same_rows(
            warehouse.table(JOBS[name](delivery).result).read(),
            run_sql_definition(delivery, name),
        )


def test_signal_loss_is_reported_on_timeout_and_retracted_by_late_ping(
    spark, warehouse
):
    losses_table = warehouse.table(SIGNAL_LOSSES)

    def process_ping(batch_id, event_hour, clock_hour):
        job = signal_loss_alert_job(lambda: at(clock_hour))
        job.update(
            warehouse,
            job.prepare(create_df(spark, PINGS.schema, make_track((event_hour, "A")))),
            Batch("test", batch_id),
        )

    process_ping(0, event_hour=0, clock_hour=24)
    assert losses_table.read().isEmpty()
    update_signal_losses(warehouse, at(25))
    assert_same_rows(losses_table.read(), [("1", at(0), "A", at(24), None, True)])
    process_ping(1, event_hour=20, clock_hour=26)
    assert losses_table.read().isEmpty()
