from datetime import date, datetime
from decimal import Decimal

import pytest

from quaywatch.plans.archive import archive_pings, describe_archive, provision_months
from quaywatch.plans.audit import CALL_FINDINGS, KEY_FINDINGS, audit
from quaywatch.plans.calendar import CALENDAR, fill_calendar
from quaywatch.plans.corrections import CORRECTED_VISITS, correct_visits, store_visits
from quaywatch.plans.dimensions import upsert_vessels
from quaywatch.plans.publishing import DASHBOARD, publish_dashboard
from quaywatch.plans.purge import purge_vessels
from quaywatch.plans.refresh import update_facts
from quaywatch.plans.relabel import relabel_staging
from quaywatch.plans.staging import PLAUSIBLE_PINGS, remove_false_positions
from quaywatch.rules import OPEN_SEA
from quaywatch.sources.inputs import CALLS_AS_OF, read_table
from quaywatch.sources.schemas import GEOFENCES, PINGS
from tests import brute_force
from tests.made_up import at, make_ping, generate_ping_batches
from tests.support import (
    Outage,
    assert_same_rows,
    run_sql_definition,
    inject_publish_failure,
    create_df,
    append_to_staging,
    write_input_tables,
)


def test_late_ping_does_not_overwrite_newer_vessel_name(spark, warehouse):
    upsert_vessels(
        warehouse,
        create_df(spark, PINGS.schema, [make_ping(1, 10, vessel_name=None)]),
        at(11),
    )
    upsert_vessels(
        warehouse,
        create_df(spark, PINGS.schema, [make_ping(2, 5), make_ping(3, 5, vessel="2")]),
        at(12),
    )
    vessels_df = warehouse.vessels.read().select(
        "vessel_id", "vessel_name", "registered_at"
    )
    assert_same_rows(vessels_df, [("1", None, at(11)), ("2", "ALBA", at(12))])


def test_purge_leaves_no_orphan_calls_on_failure_and_is_not_undone_by_refresh(
    spark, warehouse
):
    append_to_staging(
        warehouse,
        [
            make_ping(1, 0),
            make_ping(2, 0, vessel="tug"),
            make_ping(3, 30, vessel="tug"),
            make_ping(4, 0, vessel=None),
        ],
    )
    update_facts(warehouse, at(50))
    purge_ids_df = create_df(spark, "vessel_id STRING", [("tug",)])
    with inject_publish_failure("port_calls"), pytest.raises(Outage):
        purge_vessels(warehouse, purge_ids_df)
    assert warehouse.vessels.read().count() == 2

    purge_vessels(warehouse, purge_ids_df)
    update_facts(warehouse, at(51))
    assert_same_rows(warehouse.staging.read().select("ingest_seq"), [(1,), (4,)])
    for table in (warehouse.calls, warehouse.vessels):
        assert_same_rows(table.read().select("vessel_id"), [("1",)])


def test_correction_is_applied_exactly_once_across_retries(spark, warehouse):
    first_batch, late_batch, last_batch = generate_ping_batches(batches=3)
    pings_df = create_df(
        spark, PINGS.schema, first_batch + late_batch[:200] + last_batch
    )
    late_pings_df = create_df(spark, PINGS.schema, late_batch[:200])
    store_visits(warehouse, create_df(spark, PINGS.schema, first_batch + last_batch))
    with inject_publish_failure(CORRECTED_VISITS.name), pytest.raises(Outage):
        correct_visits(warehouse, pings_df, late_pings_df, 1)
    changes_df, rerun_changes_df = (
        correct_visits(warehouse, pings_df, late_pings_df, 1) for _ in range(2)
    )

    assert {row.change_type for row in changes_df.collect()} == {
        "added",
        "removed",
        "changed",
    }
    assert_same_rows(rerun_changes_df, changes_df)
    assert correct_visits(warehouse, pings_df, late_pings_df, 2).isEmpty()
    assert_same_rows(
        warehouse.table(CORRECTED_VISITS).read(),
        brute_force.visits(first_batch + late_batch[:200] + last_batch),
    )


def test_failed_publish_preserves_previous_dashboard(warehouse, awkward):
    publish_dashboard(warehouse, awkward, CALLS_AS_OF)
    with inject_publish_failure(DASHBOARD.name), pytest.raises(Outage):
        publish_dashboard(warehouse, awkward, at(0))
    snapshot = warehouse.table(DASHBOARD).current()
    assert snapshot.marks["as_of"] == CALLS_AS_OF.isoformat()
    assert_same_rows(snapshot.read(), run_sql_definition(awkward, "dashboard_snapshot"))


def test_relabelling_keeps_previous_version_readable(spark, warehouse, awkward):
    append_to_staging(
        warehouse,
        [make_ping(1, 0), make_ping(2, 1, lat=Decimal(50)), make_ping(3, 2, lat=None)],
    )
    relabel_staging(warehouse, read_table(spark, awkward, GEOFENCES))
    old_df, new_df = (
        warehouse.staging.at(version).read().select("ingest_seq", "zone_code")
        for version in (1, 2)
    )
    assert_same_rows(old_df, [(1, "A"), (2, "A"), (3, "A")])
    assert_same_rows(new_df, [(1, "C"), (2, OPEN_SEA), (3, "A")])


def test_relabelling_rejects_empty_geofence_set(spark, warehouse, awkward):
    append_to_staging(warehouse, [make_ping(1, 0)])
    with pytest.raises(ValueError, match="no geofence"):
        relabel_staging(warehouse, read_table(spark, awkward, GEOFENCES), "mistyped")
    assert warehouse.staging.current().version == 1


def test_removing_false_position_keeps_valid_ping_with_same_ingest_seq(
    spark, warehouse
):
    pings = [make_ping(1, 0, lat=Decimal(0)), make_ping(1, 0, vessel="2")]
    remove_false_positions(warehouse, create_df(spark, PINGS.schema, pings))
    assert_same_rows(warehouse.table(PLAUSIBLE_PINGS).read(), pings[1:])


def test_removing_false_position_does_not_restore_superseded_duplicate(
    spark, warehouse
):
    pings = [
        make_ping(1, 0),
        make_ping(2, 1),
        make_ping(3, 1, lat=Decimal(40)),
        make_ping(4, 2),
        make_ping(5, 2),
    ]
    remove_false_positions(warehouse, create_df(spark, PINGS.schema, pings))
    assert_same_rows(warehouse.table(PLAUSIBLE_PINGS).read(), [pings[0], pings[4]])


def test_archive_adds_monthly_partitions_without_duplicating_rows(spark, warehouse):
    pings_df = create_df(
        spark, PINGS.schema, [make_ping(1, 0), make_ping(2, 48), make_ping(3, None)]
    )
    for as_of in (datetime(2025, 12, 31), datetime(2026, 1, 1)):
        provision_months(warehouse, date(2025, 12, 15), as_of)
        archive_pings(warehouse, pings_df)
    counts_df = describe_archive(warehouse).select("partition_name", "row_count")
    assert_same_rows(
        counts_df,
        [("default", 1), ("y2025_m12", 0), ("y2026_m01", 1), ("y2026_m02", 1)],
    )


def test_calendar_is_extended_without_duplicate_dates(warehouse):
    fill_calendar(warehouse, date(2024, 2, 28), date(2024, 3, 1))
    fill_calendar(warehouse, date(2024, 2, 29), date(2024, 3, 2))
    assert_same_rows(
        warehouse.table(CALENDAR).read().select("cal_day", "day_name", "is_weekend"),
        [
            (28, "Wednesday", False),
            (29, "Thursday ", False),
            (1, "Friday   ", False),
            (2, "Saturday ", True),
        ],
    )


def test_audit_records_invalid_calls_and_key_violations(warehouse, tmp_path):
    invalid_data_dir = write_input_tables(
        tmp_path / "broken",
        vessels=[("1", None, None), (None, None, None)],
        terminals=[("A", None, None), ("A", None, None)],
        port_calls=[(1, "1", "a", at(0), at(1)), (2, "1", "A", at(2), at(2))],
    )
    audit(warehouse, invalid_data_dir)
    assert_same_rows(
        warehouse.table(CALL_FINDINGS).read(),
        [("unknown_terminal", 1, "1"), ("bad_interval", 2, "1")],
    )
    assert_same_rows(
        warehouse.table(KEY_FINDINGS).read(),
        [
            ("vessels", '{"vessel_id":null}', "null", 1),
            ("terminals", '{"zone_code":"A"}', "repeated", 2),
        ],
    )
