"""Tests for feed ingestion and monitoring. All recorded messages are synthetic."""

import time
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from quaywatch.plans.publishing import DASHBOARD
from quaywatch.sources.inputs import CALLS_AS_OF, stream_parquet
from quaywatch.sources.recordings import stream_recordings
from quaywatch.sources.schemas import MESSAGES
from quaywatch.streaming.ingest import feed_ingestion_job
from quaywatch.streaming.monitoring import Monitor, live_monitoring_service
from tests.made_up import START, at, generate_edge_case_tables, payload
from tests.streaming.faults import inject_failure_after_batch
from tests.support import (
    Outage,
    assert_same_rows,
    run_sql_definition,
    inject_publish_failure,
    to_sorted_rows,
    write_input_tables,
)

SHORT_INTERVAL = timedelta(seconds=0.5)
TIMEOUT_SECONDS = 300


def run_until_dashboard_shows(monitor, condition):
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(monitor.run)
        deadline = time.monotonic() + TIMEOUT_SECONDS
        try:
            while monitor.warehouse.table(DASHBOARD).read().filter(condition).isEmpty():
                assert not future.done() and time.monotonic() < deadline
                time.sleep(1)
        finally:
            monitor.stop()
    future.result()


def test_ingestion_resumes_partially_written_batch_without_loss_or_duplicates(
    spark, warehouse, awkward, tmp_path
):
    source_dir = tmp_path / "feed"
    messages = pq.read_table(f"{awkward}/ais_messages.parquet")
    source_dir.mkdir()
    job = feed_ingestion_job(awkward)
    stream_df = stream_parquet(spark, str(source_dir), MESSAGES, max_files=1)
    pq.write_table(messages[:100], source_dir / "first.parquet")
    pq.write_table(messages[100:200], source_dir / "second.parquet")
    with inject_publish_failure("message_quarantine", after=1), pytest.raises(
        StreamingQueryException, match="Outage"
    ):
        job.start(stream_df, warehouse, str(tmp_path / "state")).awaitTermination()
    pq.write_table(messages[200:], source_dir / "third.parquet")
    job.start(stream_df, warehouse, str(tmp_path / "state")).awaitTermination()

    expected_staging, expected_quarantine = (
        run_sql_definition(awkward, name)
        for name in ("ingest_feed_stream", "message_quarantine")
    )
    assert_same_rows(
        warehouse.staging.read(with_partitions=True).select(
            expected_staging.column_names
        ),
        expected_staging,
    )
    assert_same_rows(
        warehouse.quarantine.read().select(expected_quarantine.column_names),
        expected_quarantine,
    )


def test_batches_from_different_streams_are_not_treated_as_duplicates(
    spark, warehouse, awkward, tmp_path
):
    for station in ("east", "west"):
        (tmp_path / station).mkdir()
        (tmp_path / station / "1774670700.jsonl").write_text(payload(ShipName=station))
        stream_df = stream_recordings(spark, str(tmp_path / station))
        feed_ingestion_job(awkward).start(
            stream_df, warehouse, str(tmp_path / f"{station}-state")
        ).awaitTermination()
    assert_same_rows(
        warehouse.staging.read().select("vessel_name"), [("east",), ("west",)]
    )


def test_monitor_restarts_ingestion_and_refreshes_dashboard(
    spark, warehouse, awkward, tmp_path
):
    source_dir = tmp_path / "feed"
    source_dir.mkdir()
    for closed_at, vessel in ((1774670700, 100), (1774670760, 101)):
        (source_dir / f"{closed_at}.jsonl").write_text(payload(MMSI=vessel))
    stream_df = stream_recordings(spark, str(source_dir), max_files=1)
    job = feed_ingestion_job(awkward)
    monitor = Monitor(
        warehouse,
        stream_df,
        inject_failure_after_batch(job, 0),
        lambda: at(1),
        SHORT_INTERVAL,
        SHORT_INTERVAL,
        SHORT_INTERVAL,
    )
    run_until_dashboard_shows(monitor, "open_calls = 2")
    assert warehouse.staging.read().count() == 2
    assert not spark.streams.active


def test_first_dashboard_version_includes_message_backlog(
    spark, warehouse, awkward, tmp_path
):
    source_dir = tmp_path / "feed"
    source_dir.mkdir()
    (source_dir / "1774670700.jsonl").write_text(payload())
    stream_df = stream_recordings(spark, str(source_dir))
    monitor = Monitor(
        warehouse,
        stream_df,
        feed_ingestion_job(awkward),
        cycle=timedelta(hours=1),
        retry_after=SHORT_INTERVAL,
    )
    run_until_dashboard_shows(monitor, "open_calls = 1")
    assert warehouse.table(DASHBOARD).current().version == 1


def test_catch_up_matches_chained_sql_definitions(spark, awkward, tmp_path):
    tables = generate_edge_case_tables()
    ingest_seq_offset = 10**9
    accepted_rows = to_sorted_rows(run_sql_definition(awkward, "ingest_feed_stream"))
    tables["ais_pings"] += [
        (ingest_seq_offset + row[0], *row[1:-1], START) for row in accepted_rows
    ]
    ingested_dir = write_input_tables(tmp_path / "ingested", **tables)
    calls = to_sorted_rows(run_sql_definition(ingested_dir, "refreshed_calls"))
    tables["port_calls"] = [
        (call_id, *call[1:-1]) for call_id, call in enumerate(calls)
    ]
    tables["terminals"] = to_sorted_rows(
        run_sql_definition(ingested_dir, "terminal_insert_missing").drop_columns(
            "is_new"
        )
    )
    expected = run_sql_definition(
        write_input_tables(tmp_path / "refreshed", **tables), "dashboard_snapshot"
    )
    assert_same_rows(live_monitoring_service(spark, awkward, CALLS_AS_OF), expected)


def test_monitor_raises_after_max_consecutive_failures(
    spark, warehouse, awkward, tmp_path, caplog
):
    stream_df = stream_recordings(spark, str(tmp_path))
    monitor = Monitor(
        warehouse,
        stream_df,
        feed_ingestion_job(awkward),
        retry_after=SHORT_INTERVAL,
        max_failures_in_a_row=2,
    )
    with inject_publish_failure("ais_pings"), pytest.raises(Outage):
        monitor.catch_up()
    assert caplog.messages == ["attempt 1 of 2 failed", "attempt 2 of 2 failed"]
