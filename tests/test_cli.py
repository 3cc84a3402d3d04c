"""End-to-end CLI tests covering the warehouse lifecycle. All recorded messages are synthetic."""

import pyarrow.parquet as pq
import pytest

from quaywatch.cli import main
from quaywatch.cli.arguments import build_parser
from quaywatch.plans.archive import ARCHIVE
from quaywatch.sources.warehouse import Warehouse
from tests.made_up import at, format_feed_time, payload, make_ping
from tests.support import assert_same_rows, write_input_tables

AT_SEA = {"latitude": 44.39, "longitude": 8.77}
AT_VOLTRI = {"latitude": 44.42, "longitude": 8.77}
LISTED_TUG = 247539300
NOW = at(12).isoformat()


@pytest.fixture(scope="module")
def feed(tmp_path_factory):
    feed_dir = tmp_path_factory.mktemp("warehouse") / "feed"
    feed_dir.mkdir()
    positions_by_hour = {0: AT_SEA, 2: AT_VOLTRI, 8: AT_VOLTRI, 9: AT_SEA}
    lines = [
        payload(time_utc=format_feed_time(at(hours)), **position)
        for hours, position in positions_by_hour.items()
    ]
    (feed_dir / "1769770800.jsonl").write_text(
        "\n".join([*lines, payload(MMSI=LISTED_TUG, **AT_VOLTRI), "oops"])
    )
    return str(feed_dir)


@pytest.fixture(scope="module")
def location(spark, feed):
    warehouse_dir = feed.removesuffix("/feed")
    main(["load-site", warehouse_dir])
    main(["bootstrap", warehouse_dir])
    main(["ingest", warehouse_dir, "--source", feed])
    main(["backfill", warehouse_dir, "--source", feed])
    main(["refresh", warehouse_dir, "--as-of", NOW, "--visits"])
    return warehouse_dir


@pytest.fixture
def result_of(location, tmp_path_factory):
    def run_command(command, *args):
        output_dir = tmp_path_factory.mktemp("result") / command
        main([command, location, *args, "--output", str(output_dir)])
        return pq.read_table(output_dir)

    return run_command


def test_pipeline_publishes_stays_from_recorded_messages(result_of):
    stays = result_of(
        "sql",
        "SELECT vessel_name, terminal, stay_hours FROM call_stays JOIN visits USING (arrival, stay_hours)",
    )
    assert_same_rows(stays, [("ALBA", "PSA Genova Pra", 6.0)])


def test_backfill_does_not_duplicate_streamed_messages(result_of):
    assert_same_rows(
        result_of("sql", "SELECT reason FROM message_quarantine"),
        [("service_vessel",), ("malformed",)],
    )


def test_reports_run_against_warehouse(result_of):
    queue = result_of("query", "anchorage_queue_now", "--as-of", NOW)
    assert_same_rows(
        queue.select(["wait_hours", "previous_zone_code"]), [(3.0, "GENOVA_VOLTRI")]
    )


def test_feed_reports_read_recordings(result_of):
    audit_rows = result_of("query", "service_vessel_audit").to_pylist()
    assert [row["vessel_id"] for row in audit_rows if row["messages"]] == [
        str(LISTED_TUG)
    ]


def test_result_is_printed_when_output_is_omitted(location, capsys):
    main(["dashboard", location, "--as-of", NOW])
    assert "PSA Genova Pra" in capsys.readouterr().out


@pytest.mark.parametrize(
    "job, statement, expected",
    [
        (
            "call-events",
            "SELECT event_kind FROM call_events",
            [("ARRIVED",), ("DEPARTED",)],
        ),
        ("live-fleet", "SELECT vessel_id, pings FROM live_fleet", [("100", 4)]),
    ],
)
def test_stream_updates_live_tables_from_raw_feed(
    location, feed, result_of, job, statement, expected
):
    main(["stream", location, job, "--source", feed])
    assert_same_rows(result_of("sql", statement), expected)


def test_predict_uses_model_saved_by_train(location, result_of):
    main(["train", location, "stay", "--as-of", NOW])
    predictions = result_of("predict", "stay", "--since", at(0).isoformat())
    assert predictions["predicted_hours"].to_pylist() == [pytest.approx(6, rel=0.01)]


def test_audit_reports_no_violations_after_refresh(result_of):
    assert set(result_of("audit")["violations"].to_pylist()) == {0}


def test_distinct_vessels_are_estimated_from_staging(result_of):
    estimates = result_of("count-vessels").select(
        ["zone_code", "pings", "approx_vessels"]
    )
    assert_same_rows(estimates, [("GENOVA_VOLTRI", 2, 1), ("OPEN_SEA", 2, 1)] * 3)


def test_expired_folders_are_listed_but_not_deleted(location, capsys):
    main(["retired", location, "--keep-versions", "1"])
    folders = capsys.readouterr().out.split()
    assert folders and all(pq.read_table(folder).num_rows for folder in folders)


def test_backlog_load_and_maintenance_commands_run_end_to_end(spark, feed, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    external_dir = write_input_tables(
        tmp_path / "outside",
        ais_pings=[
            make_ping(1, 0, "VADO_GATEWAY", str(LISTED_TUG)),
            make_ping(2, 0, vessel=None),
        ],
        call_imports=[("100", "VADO_GATEWAY", at(-9), at(-8))],
    )
    for command, *args in [
        ["load-site"],
        ["process-feed", "--source", feed],
        ["replay-quarantine"],
        [
            "replay-cycles",
            "--source",
            f"{external_dir}/ais_pings.parquet",
            "--cutoffs",
            "2026-01-01",
            "--as-of",
            NOW,
        ],
        ["import-calls", "--source", f"{external_dir}/call_imports.parquet"],
        ["purge"],
        ["clean", "--bounces"],
        ["relabel", "--fence-set", "live", "--dry-run"],
        ["adopt-geofences", "--valid-from", "2026-01-30", "--as-of", NOW],
        ["roll-over", "--as-of", NOW],
        ["report-losses"],
        ["archive", "--first-month", "2026-01-01"],
    ]:
        main([command, warehouse.location, *args])
    assert_same_rows(
        warehouse.calls.read().select("vessel_id", "arrival"),
        [("100", at(-9)), ("100", at(2))],
    )
    assert warehouse.table(ARCHIVE).read().count() == 4


def test_timestamp_arguments_accept_utc_offset():
    assert build_parser().parse_args(
        ["refresh", "anywhere", "--as-of", "2026-01-30T01:00+01:00"]
    ).as_of == at(0)
