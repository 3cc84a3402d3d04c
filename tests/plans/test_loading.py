from dataclasses import replace

import pytest

from quaywatch.plans.backfill import backfill, revalidate_quarantine
from quaywatch.plans.bootstrap import bootstrap, describe_tables
from quaywatch.plans.delivery import create_scratch_warehouse
from quaywatch.plans.imports import import_calls, read_quarantined_imports
from quaywatch.plans.staging import clean_staging
from quaywatch.plans.views import register_views
from quaywatch.rules import UNKNOWN_CITY
from quaywatch.sources.inputs import CALLS_AS_OF, read_table
from quaywatch.sources.schemas import CALL_IMPORTS, GEOFENCES, MESSAGES
from quaywatch.sources.sites import read_site
from quaywatch.sources.tables import discover_tables
from tests.made_up import (
    START,
    TERMINALS,
    generate_edge_case_tables,
    payload,
    make_ping,
)
from tests.support import (
    Outage,
    assert_same_rows,
    run_sql_definition,
    inject_publish_failure,
    create_df,
    to_sorted_rows,
    append_to_staging,
    write_input_tables,
)


@pytest.fixture
def messages(spark):
    """Return synthetic messages: a duplicate pair, one from a listed service vessel, and a malformed one."""
    payloads = [payload(), payload(), payload(MMSI=103), "oops"]
    return create_df(
        spark,
        MESSAGES.schema,
        [(seq, START, text) for seq, text in enumerate(payloads, 1)],
    )


def test_bootstrap_is_idempotent_and_exposes_views(spark, warehouse, awkward, tmp_path):
    def bootstrap_and_get_versions():
        bootstrap(warehouse, read_table(spark, awkward, GEOFENCES), delivery=awkward)
        return {
            name: table.current().version
            for name, table in discover_tables(spark, warehouse.location).items()
        }

    assert bootstrap_and_get_versions() == bootstrap_and_get_versions()
    assert_same_rows(
        describe_tables(warehouse), run_sql_definition(awkward, "warehouse_bootstrap")
    )

    register_views(spark, warehouse.location, CALLS_AS_OF)
    seeded_tables = {
        **generate_edge_case_tables(),
        "terminals": [*TERMINALS, ("NEW", "NEW", UNKNOWN_CITY)],
    }
    seeded_dir = write_input_tables(tmp_path / "seeded", **seeded_tables)
    for view in (
        "present_now",
        "overstay_alerts",
        "anchorage_from_calls",
        "terminal_comparison",
    ):
        assert_same_rows(spark.table(view), run_sql_definition(seeded_dir, view))
    assert_same_rows(
        spark.table("call_stays"),
        run_sql_definition(seeded_dir, "kpi_snapshot_refresh"),
    )


def test_backfill_stores_each_message_exactly_once_across_retries(
    spark, warehouse, awkward, messages
):
    site = read_site(spark, awkward)
    append_to_staging(warehouse, [make_ping(1, 0)])
    with inject_publish_failure("message_quarantine"), pytest.raises(Outage):
        backfill(warehouse, messages, site)
    for _ in range(2):
        backfill(warehouse, messages, site)
    assert_same_rows(
        warehouse.staging.read().select("ingest_seq", "from_feed"),
        [(1, False), (1, True), (2, True)],
    )
    assert_same_rows(
        warehouse.quarantine.read().select("msg_seq", "reason"),
        [(3, "service_vessel"), (4, "malformed")],
    )


def test_backfill_does_not_reingest_messages_removed_by_cleanup(
    spark, warehouse, awkward, messages
):
    site = read_site(spark, awkward)
    append_to_staging(warehouse, [make_ping(9, 0, vessel="100")])
    with inject_publish_failure("message_quarantine"), pytest.raises(Outage):
        backfill(warehouse, messages, site)
    with inject_publish_failure("cleaned_messages"), pytest.raises(Outage):
        clean_staging(warehouse)
    clean_staging(warehouse)
    backfill(warehouse, messages, site)
    assert_same_rows(
        warehouse.staging.read().select("ingest_seq", "from_feed"), [(2, True)]
    )


def test_revalidation_moves_newly_valid_messages_from_quarantine_to_staging(
    spark, warehouse, awkward, messages
):
    site = read_site(spark, awkward)
    backfill(warehouse, messages, site)
    site_without_service_vessels = replace(
        site, service_vessels=site.service_vessels.limit(0)
    )
    with inject_publish_failure("message_quarantine"), pytest.raises(Outage):
        revalidate_quarantine(warehouse, site_without_service_vessels)
    revalidate_quarantine(warehouse, site_without_service_vessels)
    assert_same_rows(warehouse.staging.read().select("ingest_seq"), [(1,), (2,), (3,)])
    assert_same_rows(warehouse.quarantine.read().select("payload"), [("oops",)])


def test_import_loads_or_quarantines_each_row_exactly_once_across_retries(
    spark, awkward
):
    warehouse = create_scratch_warehouse(spark, awkward)
    imports_df = read_table(spark, awkward, CALL_IMPORTS)
    existing_calls = to_sorted_rows(warehouse.calls.read())
    with inject_publish_failure("port_calls"), pytest.raises(Outage):
        import_calls(warehouse, imports_df)
    for _ in range(2):
        import_calls(warehouse, imports_df)

    calls = to_sorted_rows(warehouse.calls.read())
    expected_results = to_sorted_rows(run_sql_definition(awkward, "load_calls_checked"))
    assert set(existing_calls) <= set(calls)
    assert len({call[0] for call in calls}) == len(calls)
    assert_same_rows(
        [call[1:5] for call in calls if call not in existing_calls],
        [row[:4] for row in expected_results if row[5] == "loaded"],
    )
    assert_same_rows(
        read_quarantined_imports(warehouse),
        [row for row in expected_results if row[5] != "loaded"],
    )
