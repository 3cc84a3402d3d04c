import gzip
import re
from datetime import datetime
from importlib.resources import files

import pytest

from quaywatch.operators.boxes import with_containing_boxes, with_zone
from quaywatch.plans.delivery import load_delivery
from quaywatch.rules import LIVE_FENCES, OPEN_SEA
from quaywatch.sources.inputs import read_pings_between
from quaywatch.sources.recordings import read_messages, read_recordings
from quaywatch.sources.schemas import (
    COVERAGE_BOXES,
    GEOFENCES,
    SERVICE_VESSELS,
    TERMINALS,
)
from quaywatch.sources.sites import SITE_TABLES, read_ligurian_table, read_csv_table
from quaywatch.sources.warehouse import STAGING
from tests.support import assert_same_rows, create_df, write_input_tables


def test_time_range_read_prunes_partitions(spark, warehouse, awkward):
    load_delivery(warehouse, awkward, STAGING)
    partitions_by_range = {
        (datetime(2026, 2, 28, 12), datetime(2026, 3, 1, 12)): {
            "2026-02-28",
            "2026-03-01",
        },
        (datetime(1970, 1, 1), datetime(1970, 1, 1)): {"1970-01"},
        (datetime(2045, 10, 2), datetime(2050, 1, 1)): {"2045-10"},
        (datetime(2030, 1, 1), datetime(2031, 1, 1)): set(),
    }
    for time_range, partitions in partitions_by_range.items():
        pings_df = read_pings_between(spark, warehouse.location, *time_range)
        assert {
            re.findall(r"event_\w+=([\d-]+)", path)[-1]
            for path in pings_df.inputFiles()
        } <= partitions
        assert_same_rows(pings_df, read_pings_between(spark, awkward, *time_range))


def test_msg_seq_is_derived_from_file_name_and_line_number(spark, tmp_path):
    (tmp_path / "1774670700.jsonl").write_bytes("first\r\n\nthïrd".encode())
    (tmp_path / "1774670760.jsonl.gz").write_bytes(gzip.compress(b"packed\n"))
    (tmp_path / "1774670820.jsonl").touch()
    (tmp_path / "recording.jsonl.part").write_text("still being written")
    assert_same_rows(
        read_recordings(spark, str(tmp_path)),
        [
            (1774670700_000000000, datetime(2026, 3, 28, 4, 5), "first"),
            (1774670700_000000002, datetime(2026, 3, 28, 4, 5), "thïrd"),
            (1774670760_000000000, datetime(2026, 3, 28, 4, 6), "packed"),
        ],
    )


def test_msg_seq_is_stable_when_recording_is_split_across_partitions(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 500)
    (tmp_path / "1774670700.jsonl").write_text("\n".join(map(str, range(1000))))
    messages_df = read_recordings(session, str(tmp_path)).select("msg_seq", "payload")
    assert_same_rows(
        messages_df, [(1774670700_000000000 + line, str(line)) for line in range(1000)]
    )


def test_completed_recording_with_invalid_file_name_raises(spark, tmp_path):
    (tmp_path / "messages-2026-03-28.jsonl").write_text("{}")
    with pytest.raises(Exception, match="messages-2026-03-28.jsonl"):
        read_recordings(spark, str(tmp_path)).count()


def test_read_messages_unions_message_table_and_recordings(spark, tmp_path):
    data_dir = write_input_tables(
        tmp_path, ais_messages=[(1, datetime(2026, 3, 28), "delivered")]
    )
    (tmp_path / "feed").mkdir()
    (tmp_path / "feed" / "1774670700.jsonl").write_text("recorded")
    assert_same_rows(
        read_messages(spark, data_dir).select("payload"),
        [("delivered",), ("recorded",)],
    )


def test_built_in_site_assigns_zones_with_inclusive_boundaries(spark):
    expected = [
        (44.410, 8.800, "GENOVA_VOLTRI", 1),
        (44.4099999, 8.800, OPEN_SEA, 1),
        (44.285, 8.430, "VADO_GATEWAY", 1),
        (44.400, 8.890, "GENOVA_SAMPIERDARENA", 1),
        (44.300, 8.600, OPEN_SEA, 0),
    ]
    points_df = create_df(
        spark, "lat DOUBLE, lon DOUBLE", [row[:2] for row in expected]
    )
    labelled_df = with_zone(
        points_df, read_ligurian_table(spark, GEOFENCES), LIVE_FENCES
    )
    coverage_df = with_containing_boxes(
        labelled_df, read_ligurian_table(spark, COVERAGE_BOXES), "areas"
    )
    assert_same_rows(
        coverage_df.selectExpr("lat", "lon", "zone_code", "size(areas)"), expected
    )
    assert (
        read_ligurian_table(spark, SERVICE_VESSELS)
        .select("vessel_id")
        .distinct()
        .count()
        == 22
    )


@pytest.mark.parametrize("spec", [*SITE_TABLES, TERMINALS], ids=lambda spec: spec.name)
def test_built_in_csv_files_load_as_custom_site(spark, spec):
    csv_df = read_csv_table(spark, str(files("quaywatch.sources") / "liguria"), spec)
    assert_same_rows(csv_df, read_ligurian_table(spark, spec))


@pytest.mark.parametrize(
    "text",
    [
        "box_id,lat_min,lat_max,lon_min,lon_max\n1,44.1,4x.2,8,9",
        "box_id,lat_min,lon_min,lat_max,lon_max\n1,44,8,45,9",
    ],
    ids=["mistyped number", "columns in another order"],
)
def test_malformed_site_csv_raises(spark, tmp_path, text):
    (tmp_path / "coverage_boxes.csv").write_text(text)
    with pytest.raises(Exception, match="coverage_boxes.csv"):
        read_csv_table(spark, str(tmp_path), COVERAGE_BOXES).collect()
