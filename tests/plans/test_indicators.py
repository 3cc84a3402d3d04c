from datetime import datetime
from decimal import Decimal
from threading import Event
from unittest import mock

import pytest

from quaywatch import reports
from quaywatch.plans.bootstrap import load_site
from quaywatch.plans.indicators import ARRIVALS_TREND, VESSEL_MAP, update_dashboard
from quaywatch.plans.publishing import CALL_STAYS, DASHBOARD, TERMINAL_COMPARISON
from quaywatch.plans.purge import purge_vessels
from quaywatch.plans.refresh import refresh
from quaywatch.plans.restatement import adopt_geofences
from quaywatch.plans.rollover import roll_over
from quaywatch.plans.staging import condense_staging
from quaywatch.plans.views import register_views
from quaywatch.plans.visits import (
    RETRACTED_VISITS,
    VISITS,
    replay_visits,
    update_visits,
    read_visit_history,
)
from quaywatch.reports.dashboard import compute_dashboard_metrics
from quaywatch.reports.stays import call_stays
from quaywatch.rules import OPEN_SEA as SEA
from quaywatch.sources.housekeeping import compact
from quaywatch.sources.inputs import read_pings_between, read_table
from quaywatch.sources.partitions import DEFAULT_PARTITION_PATH, get_partition_months
from quaywatch.sources.schemas import GEOFENCES, PINGS
from tests import brute_force
from tests.made_up import at, make_ping, make_track
from tests.support import (
    Outage,
    assert_same_rows,
    inject_publish_failure,
    create_df,
    to_sorted_rows,
    append_to_staging,
)


def assert_published_matches_full_recompute(warehouse, as_of):
    spark = warehouse.spark
    folder = warehouse.location
    update_dashboard(warehouse, as_of)
    assert_same_rows(
        warehouse.table(CALL_STAYS).read(), call_stays(spark, folder, as_of)
    )
    assert_same_rows(
        warehouse.table(TERMINAL_COMPARISON).read(),
        reports.terminal_comparison(spark, folder),
    )
    assert_same_rows(
        warehouse.table(ARRIVALS_TREND).read(), reports.arrivals_trend(spark, folder)
    )
    assert_same_rows(
        warehouse.table(DASHBOARD).read(),
        compute_dashboard_metrics(spark, folder, as_of),
    )


def test_published_tables_and_views_follow_calls_names_purges_and_the_clock(
    spark, warehouse, awkward
):
    voyage = [
        (-2000, "A"),
        (-1999, "A"),
        (-1998, SEA),
        (0, "B"),
        (1, "B"),
        (2, SEA),
        (3, "C"),
    ]
    append_to_staging(
        warehouse,
        [row for vessel in "123" for row in make_track(*voyage, vessel=vessel)],
    )
    refresh(warehouse, at(4))
    register_views(spark, warehouse.location, at(4))
    assert warehouse.table(VESSEL_MAP).read().count() == 3

    append_to_staging(
        warehouse,
        [
            make_ping(10, 5, "C"),
            make_ping(11, 6, SEA),
            make_ping(12, 7, "A", "2", vessel_name="RENAMED"),
        ],
    )
    with inject_publish_failure(CALL_STAYS.name), pytest.raises(Outage):
        refresh(warehouse, at(8))
    refresh(warehouse, at(8), renames=False)
    assert (
        warehouse.table(CALL_STAYS)
        .read()
        .filter("vessel_id = '2' AND vessel_name = 'ALBA'")
        .count()
        == 2
    )
    refresh(warehouse, at(8))
    assert_published_matches_full_recompute(warehouse, at(8))

    compact(warehouse.calls, max_writes=1)
    load_site(warehouse, lambda spec: read_table(spark, awkward, spec))
    purge_vessels(warehouse, create_df(spark, "vessel_id STRING", [("3",)]))
    with mock.patch("quaywatch.plans.indicators.MAX_WRITES_PER_PARTITION", 1):
        refresh(warehouse, at(30))
    assert_published_matches_full_recompute(warehouse, at(30))
    assert_same_rows(
        warehouse.table(VESSEL_MAP).read().select("vessel_name"), [("RENAMED",)]
    )
    assert_same_rows(
        spark.table("present_now").select("vessel_id", "elapsed_hours"),
        [("2", 27.0), ("2", 23.0)],
    )


def test_adopting_boxes_drops_false_calls_keeps_ids_and_can_be_repeated(
    spark, warehouse, awkward
):
    quay = {"lat": Decimal("10.5"), "lon": Decimal("-0.5")}
    beside = {"lat": Decimal("10.5"), "lon": Decimal("0.2")}
    append_to_staging(
        warehouse,
        [
            make_ping(1, 0, **quay),
            make_ping(2, 1, **quay),
            make_ping(3, 2, **beside),
            make_ping(4, 0, vessel="tug", **beside),
        ],
    )
    refresh(warehouse, at(3))
    (call_id,) = (
        warehouse.calls.read().filter("vessel_id = '1'").select("call_id").first()
    )
    arguments = (
        warehouse,
        read_table(spark, awkward, GEOFENCES),
        "revised",
        at(0),
        at(4),
    )
    with inject_publish_failure(CALL_STAYS.name), pytest.raises(Outage):
        adopt_geofences(*arguments)
    restated = to_sorted_rows(warehouse.calls.read())
    adopt_geofences(*arguments)
    assert_same_rows(warehouse.calls.read(), restated)
    assert [call[:5] for call in restated] == [(call_id, "1", "A", at(0), at(1))]
    assert_published_matches_full_recompute(warehouse, at(4))


def test_pings_in_the_default_partition_are_cleaned_refreshed_read_and_moved_in_time(
    spark, warehouse
):
    in_march, wrong_clock = 31 * 24, 170_000
    pings = make_track(
        (0, "A"),
        (in_march, SEA),
        (wrong_clock, "A"),
        (wrong_clock, "B"),
        (in_march + 1, "C"),
    )
    roll_over(warehouse, at(0))
    append_to_staging(warehouse, pings[:3])
    refresh(warehouse, at(1))
    append_to_staging(warehouse, pings[3:])
    assert get_partition_months(
        warehouse.staging.current().partitions - {DEFAULT_PARTITION_PATH}
    ) == {"2026-01"}
    assert (
        read_pings_between(
            spark, warehouse.location, at(in_march), at(in_march + 1)
        ).count()
        == 2
    )
    assert reports.port_visits(spark, warehouse.location).count() == len(
        brute_force.visits(pings)
    )

    refresh(warehouse, datetime(2026, 2, 1))
    assert get_partition_months(
        warehouse.staging.current().partitions - {DEFAULT_PARTITION_PATH}
    ) == {"2026-01", "2026-03"}
    staged = warehouse.staging.read(with_partitions=True).select(
        "ingest_seq", "event_month"
    )
    assert_same_rows(
        staged, [(1, "2026-01"), (2, "2026-03"), (4, "2045-06"), (5, "2026-03")]
    )
    assert_same_rows(
        warehouse.zone_pieces.read().select("zone_code"),
        [("A",), (SEA,), ("B",), ("C",)],
    )


def test_a_visit_is_retracted_once_although_the_run_stopped(spark, warehouse):
    pings = create_df(
        spark,
        PINGS.schema,
        [
            *make_track((-99, "B"), (-50, SEA), (10, "A")),
            make_ping(4, 8, landed_at=at(50)),
        ],
    )
    with inject_publish_failure(VISITS.name, after=1), pytest.raises(Outage):
        replay_visits(warehouse, pings, [at(50)])
    for _ in range(2):
        replay_visits(warehouse, pings, [at(50)])
    assert warehouse.table(RETRACTED_VISITS).read().count() == 1
    assert_same_rows(
        read_visit_history(warehouse).select(
            "arrival", "visit_no", "first_run", "last_run", "retracted"
        ),
        [(at(-99), 1, 1, 2, False), (at(8), 2, 2, 2, False), (at(10), 2, 1, 1, True)],
    )


def test_later_runs_are_prepared_beside_an_update_that_never_sees_their_pings(
    spark, warehouse
):
    late = [make_ping(4, 8, landed_at=at(50)), make_ping(5, 6, landed_at=at(60))]
    pings = create_df(
        spark, PINGS.schema, [*make_track((-99, "B"), (-50, SEA), (10, "A")), *late]
    )
    second_run_condensed = Event()

    def condense(warehouse, staged):
        if condense_staging(warehouse, staged).version == 2:
            second_run_condensed.set()

    def stop(*_):
        assert second_run_condensed.wait(120)
        raise Outage(VISITS.name)

    with mock.patch.multiple(
        "quaywatch.plans.visits", condense_staging=condense, update_visits=stop
    ):
        with pytest.raises(Outage):
            replay_visits(warehouse, pings, [at(50), at(60), at(70)])
    assert warehouse.staging.read().count() == 5
    replay_visits(warehouse, pings, [at(50), at(60), at(70)])
    assert_same_rows(
        read_visit_history(warehouse).select(
            "arrival", "pings", "first_run", "last_run", "retracted"
        ),
        [
            (at(-99), 1, 1, 4, False),
            (at(10), 1, 1, 1, True),
            (at(8), 2, 2, 2, True),
            (at(6), 3, 3, 4, False),
        ],
    )
