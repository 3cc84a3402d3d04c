from unittest import mock

import pytest

from quaywatch import reports
from quaywatch.plans.imports import import_calls
from quaywatch.plans.incremental import HistoryTails
from quaywatch.plans.publishing import CALL_STAYS, TERMINAL_COMPARISON
from quaywatch.plans.refresh import (
    refresh,
    replay_cycles,
    update_facts,
    warehouse_refresh,
)
from quaywatch.plans.staging import clean_staging, condense_staging
from quaywatch.plans.visits import VISITS, update_visits
from quaywatch.rules import OPEN_SEA as SEA
from quaywatch.rules import STATUS_DEPARTED, STATUS_IN_PORT, UNKNOWN_CITY
from quaywatch.sources.schemas import CALL_IMPORTS, PINGS
from tests import brute_force
from tests.made_up import at, make_ping, make_track, generate_ping_batches
from tests.support import (
    Outage,
    assert_same_rows,
    run_sql_definition,
    inject_publish_failure,
    create_df,
    to_sorted_rows,
    append_to_staging,
)

NOW = at(200)


def read_calls(warehouse):
    return warehouse.calls.read().select(
        "vessel_id", "arrival", "zone_code", "departure"
    )


@pytest.mark.parametrize("delivery", ["small", "awkward"])
def test_single_refresh_matches_sql_definition_and_assigns_unique_call_ids(
    request, spark, delivery
):
    data_dir = request.getfixturevalue(delivery)
    calls = to_sorted_rows(warehouse_refresh(spark, data_dir))
    assert len({call[0] for call in calls} - {None}) == len(calls)
    calls_without_new_ids = [
        (None if call[-1] else call[0], *call[1:]) for call in calls
    ]
    assert_same_rows(
        calls_without_new_ids, run_sql_definition(data_dir, "refreshed_calls")
    )


def test_incremental_refresh_matches_full_recompute(spark, warehouse):
    staged_pings, expected_calls = [], []
    for batch_index, batch in enumerate(generate_ping_batches(batches=6)):
        append_to_staging(warehouse, batch)
        staged_pings += batch
        if batch_index == 3:
            report_df = reports.port_visits(spark, warehouse.location).select(
                read_calls(warehouse).columns
            )
            assert_same_rows(report_df, brute_force.visits(staged_pings))
            clean_staging(warehouse)
        update_facts(warehouse, NOW)
        expected_calls = brute_force.refreshed_calls(expected_calls, staged_pings)
        assert_same_rows(read_calls(warehouse), expected_calls)
        if batch_index % 2:
            update_visits(warehouse)
    visits_df = warehouse.table(VISITS).read()
    assert_same_rows(
        visits_df.select(read_calls(warehouse).columns),
        brute_force.visits(staged_pings),
    )
    assert_same_rows(
        visits_df.drop("first_run"), reports.port_visits(spark, warehouse.location)
    )
    latest_names = [
        (vessel, pings[-1].vessel_name)
        for vessel, pings in brute_force.group_pings_by_vessel(staged_pings).items()
    ]
    assert_same_rows(
        warehouse.vessels.read().select("vessel_id", "vessel_name"), latest_names
    )
    assert warehouse.calls.read().select("call_id").distinct().count() == len(
        expected_calls
    )


def test_refresh_recovers_from_failure_at_each_step(warehouse):
    append_to_staging(
        warehouse,
        make_track((0, "WRONG"), (0, "A"), (2, "A"), (3, SEA), (100, "B"), (None, "C")),
    )
    for table in (warehouse.vessels, warehouse.terminals, warehouse.calls):
        table.create()
    with inject_publish_failure("ais_pings"), inject_publish_failure(
        "vessels"
    ), inject_publish_failure("zone_pieces"):
        with pytest.raises(Outage):
            refresh(warehouse, NOW)
    for failing_tables in (["vessels", "terminals"], ["terminals"], ["port_calls"]):
        with inject_publish_failure(failing_tables[0]), inject_publish_failure(
            failing_tables[-1]
        ), pytest.raises(Outage):
            refresh(warehouse, NOW)
        assert read_calls(warehouse).isEmpty()
    with inject_publish_failure(CALL_STAYS.name), pytest.raises(Outage):
        refresh(warehouse, NOW)
    calls = to_sorted_rows(warehouse.calls.read())

    refresh(warehouse, NOW)

    assert_same_rows(warehouse.calls.read(), calls)
    assert_same_rows(
        warehouse.staging.read().select("ingest_seq"), [(2,), (3,), (4,), (5,), (6,)]
    )
    assert_same_rows(
        warehouse.terminals.read(), [(code, code, UNKNOWN_CITY) for code in "ABC"]
    )
    assert_same_rows(warehouse.table(TERMINAL_COMPARISON).read(), [("A", 1, 2.0)])
    assert_same_rows(
        warehouse.table(CALL_STAYS)
        .read()
        .select("vessel_name", "terminal", "stay_hours", "overstay", "status"),
        [
            ("ALBA", "A", 2.0, False, STATUS_DEPARTED),
            ("ALBA", "B", 100.0, True, STATUS_IN_PORT),
        ],
    )


def test_replay_resumes_after_failure_without_retracting_arrivals(spark, warehouse):
    pings_df = create_df(
        spark,
        PINGS.schema,
        [make_ping(1, 10), make_ping(2, 20, SEA), make_ping(3, 8, landed_at=at(50))],
    )
    with inject_publish_failure("port_calls", after=2), pytest.raises(Outage):
        replay_cycles(warehouse, pings_df, [at(50)], NOW)
    replay_cycles(warehouse, pings_df, [at(50)], NOW)
    calls_df = warehouse.calls.read().select(
        "arrival", "departure", "added_in_run", "closed_in_run"
    )
    assert_same_rows(calls_df, [(at(8), at(10), 2, 2), (at(10), None, 1, None)])
    assert warehouse.staging.read().count() == 3


def test_call_imported_between_runs_is_closed_using_historical_pings(spark, warehouse):
    append_to_staging(warehouse, make_track((0, "A"), (2, "A"), (3, SEA), (50, SEA)))
    update_facts(warehouse, NOW)
    import_calls(
        warehouse, create_df(spark, CALL_IMPORTS.schema, [("1", "A", at(-5), None)])
    )
    update_facts(warehouse, NOW)
    assert_same_rows(
        read_calls(warehouse), [("1", at(-5), "A", at(2)), ("1", at(0), "A", at(2))]
    )


def test_only_affected_history_tails_are_recomputed(warehouse):
    history = [(0, "A"), (30, SEA), (50, "B")]
    append_to_staging(
        warehouse,
        [
            row
            for vessel in ("quiet", "punctual", "late")
            for row in make_track(*history, vessel=vessel)
        ],
    )
    far_future_hour = 170_000
    append_to_staging(warehouse, [make_ping(9, far_future_hour, SEA, "punctual")])
    processed_version = condense_staging(warehouse, warehouse.staging.current()).version
    append_to_staging(
        warehouse, [make_ping(10, 51, SEA, "punctual"), make_ping(11, 1, SEA, "late")]
    )
    condense_staging(warehouse, warehouse.staging.current())
    tails_df = HistoryTails.changed_after(warehouse, processed_version).history()
    recomputed_hours = {
        "punctual": (30, 50, 51, far_future_hour),
        "late": (0, 1, 30, 50),
    }
    expected = [
        (vessel, at(hours))
        for vessel, times in recomputed_hours.items()
        for hours in times
    ]
    assert_same_rows(tails_df.select("vessel_id", "first_time"), expected)


def test_cleanup_rewrites_only_changed_days_and_handles_concurrent_appends(warehouse):
    append_to_staging(warehouse, [make_ping(1, 0), make_ping(2, 30)])
    original_tidy = warehouse.staging.tidy

    def append_then_tidy(*args):
        append_to_staging(warehouse, [make_ping(3, 30)])
        original_tidy(*args)

    with mock.patch.object(warehouse.staging, "tidy", append_then_tidy):
        clean_staging(warehouse)
    files_before = set(warehouse.staging.read().inputFiles())
    clean_staging(warehouse)
    version = warehouse.staging.current().version
    clean_staging(warehouse)

    assert_same_rows(warehouse.staging.read().select("ingest_seq"), [(1,), (3,)])
    assert len(files_before & set(warehouse.staging.read().inputFiles())) == 1
    assert warehouse.staging.current().version == version
