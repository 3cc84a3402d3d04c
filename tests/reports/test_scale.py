"""Tests that the reports' physical plans will scale on a cluster."""

import re
from concurrent.futures import ThreadPoolExecutor
from decimal import Decimal
from random import Random

import pytest

from quaywatch import reports
from quaywatch.rules import OPEN_SEA
from tests.made_up import Call, at, generate_edge_case_tables, make_ping
from tests.support import get_final_plan, write_input_tables

ROWS = 36_000
SHUFFLE_PARTITIONS = 40

# Smaller shuffles carry aggregated data, where skew does not matter.
LARGE_SHUFFLE_BYTES = 150_000

# Reports that sort rows within each vessel or terminal.
ORDERING_REPORTS = [
    "congestion_episodes",
    "detect_arrivals",
    "hourly_terminal_occupancy",
    "landing_quality_profile",
    "last_seen_before_open_sea",
    "merge_split_visits",
    "overlapping_calls",
    "port_visits",
    "terminal_flows",
    "terminal_wait_ranking",
    "turnaround_breakdown",
    "vessel_daily_routes",
    "vessel_name_history",
    "vessel_signal_quality",
]


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def get_shuffle_partition_bytes(df):
    """Yield the partition sizes in bytes for each shuffle stage of an executed query."""
    stages = (
        df._jdf.queryExecution()
        .executedPlan()
        .context()
        .stageCache()
        .values()
        .iterator()
    )
    while stages.hasNext():
        stage = stages.next()
        if (
            stage.nodeName() == "ShuffleQueryStage"
            and stage.isMaterialized()
            and stage.mapStats().isDefined()
        ):
            yield list(stage.mapStats().get().bytesByPartitionId())


@pytest.fixture(scope="module")
def lopsided(tmp_path_factory):
    """Write skewed inputs: one vessel has a third of the pings and calls, and another third of the pings are duplicates."""
    rng = Random(13)
    zones = ["A", "A", "B", "C", OPEN_SEA, OPEN_SEA]
    pings = []
    calls = []
    for seq in range(ROWS):
        vessel = "restless" if seq % 3 == 0 else str(rng.randrange(300))
        hours = rng.uniform(-2400, 0)
        overrides = {
            "vessel_name": rng.choice("XYZ"),
            "lat": Decimal(rng.randrange(10**6)) / 10**5,
        }
        pings.append(
            make_ping(seq, 0)
            if seq % 3 == 1
            else make_ping(seq, hours, rng.choice(zones), vessel, **overrides)
        )
        calls.append(
            Call(
                seq, vessel, rng.choice(zones), at(hours), at(hours + rng.uniform(0, 9))
            )
        )
    tables = {**generate_edge_case_tables(), "ais_pings": pings, "port_calls": calls}
    return write_input_tables(tmp_path_factory.mktemp("lopsided"), **tables)


@pytest.fixture(scope="module")
def finished(spark, lopsided):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", SHUFFLE_PARTITIONS)

    def run_report(name):
        report_df = getattr(reports, name)(session, lopsided)
        return get_final_plan(report_df), list(get_shuffle_partition_bytes(report_df))

    with ThreadPoolExecutor(4) as pool:
        return dict(zip(ORDERING_REPORTS, pool.map(run_report, ORDERING_REPORTS)))


@pytest.mark.parametrize("name", ORDERING_REPORTS)
def test_hot_keys_do_not_skew_shuffle_partitions(finished, name):
    large_shuffles = [
        sizes for sizes in finished[name][1] if sum(sizes) > LARGE_SHUFFLE_BYTES
    ]
    assert (
        large_shuffles
        and max(max(sizes) / sum(sizes) for sizes in large_shuffles) < 0.15
    )


@pytest.mark.parametrize("name", ORDERING_REPORTS)
def test_large_table_is_scanned_once_per_sort_order(finished, name):
    assert finished[name][0].count("FileScan") == (
        2 if name == "landing_quality_profile" else 1
    )


def test_port_visits_uses_one_more_shuffle_than_detect_arrivals(finished):
    assert (len(finished["detect_arrivals"][1]), len(finished["port_visits"][1])) == (
        3,
        4,
    )


@pytest.mark.parametrize("name", reports.__all__)
def test_reports_avoid_cross_joins_and_row_wise_python_udfs(spark, awkward, name):
    plan = get_physical_plan(getattr(reports, name)(spark, awkward))
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", plan
    )


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, awkward):
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", 2000)
    plan = get_physical_plan(reports.ping_count_24h(session, awkward))
    assert "GreaterThan(event_time,2026-03-26" in plan
    assert "vessel_name" not in plan


def test_filter_on_decoded_fields_does_not_reparse_payload(spark, awkward):
    filtered_df = reports.subscription_filter(spark, awkward)
    parsed_df = reports.parse_messages(spark, awkward)
    assert get_physical_plan(filtered_df).count("from_json") == get_physical_plan(
        parsed_df
    ).count("from_json")
