from decimal import Decimal
from itertools import pairwise
from random import Random
from unittest import mock

import pytest

from quaywatch import models
from quaywatch.operators.graphs import DAMPING
from quaywatch.rules import OPEN_SEA
from quaywatch.session import checkpointed
from tests import brute_force
from tests.made_up import (
    TERMINALS,
    generate_edge_case_tables,
    make_bounding_box,
    make_ping,
)
from tests.support import assert_same_rows, get_final_plan, write_input_tables


def make_stationary_pings(vessel, lat, lon, days=4):
    position = {"lat": Decimal(lat), "lon": Decimal(lon)}
    return [
        make_ping(0, 24 * day + hour, vessel=vessel, **position)
        for day in range(days)
        for hour in range(3)
    ]


def test_berth_centroids_converge_to_quay_positions(spark, tmp_path):
    rng = Random(10)
    quays = [(10.00, -0.30), (10.02, -0.20), (10.01, -0.10), (10.03, 0.10)]

    def add_jitter(degrees):
        return round(Decimal(rng.gauss(degrees, 0.0002)), 6)

    pings = [
        make_ping(seq, seq, lat=add_jitter(lat), lon=add_jitter(lon))
        for seq, (lat, lon) in enumerate(quays * 50)
    ]
    centroids = models.berth_clusters(
        spark, write_input_tables(tmp_path, ais_pings=pings, terminals=TERMINALS)
    )
    actual = centroids.selectExpr(
        "cluster_no", "round(centre_lat, 3)", "round(centre_lon, 3)", "pings"
    )
    assert_same_rows(
        actual, [(cluster_no, *quay, 50) for cluster_no, quay in enumerate(quays, 1)]
    )


def test_single_outlier_ping_displaces_only_one_centroid(spark, tmp_path):
    berth_lons = [Decimal(lon) for lon in ("8.740", "8.745", "8.750", "8.755")]
    pings = [
        make_ping(seq, seq, lat=Decimal("44.42"), lon=lon)
        for seq, lon in enumerate(berth_lons * 500)
    ]
    pings.append(make_ping(-1, -1, lat=Decimal(0), lon=Decimal(0)))
    centroids = models.berth_clusters(
        spark, write_input_tables(tmp_path, ais_pings=pings, terminals=TERMINALS)
    )
    assert_same_rows(
        centroids.select("centre_lat"), [(0.0,), (44.42,), (44.42,), (44.42,)]
    )


def test_clustering_plans_avoid_sort_aggregates_and_decimal_sums(spark, awkward):
    plans = []

    def capture_plan_and_checkpoint(df):
        plans.append(get_final_plan(df))
        return checkpointed(df)

    with mock.patch(
        "quaywatch.models.berths.checkpointed", capture_plan_and_checkpoint
    ):
        models.berth_clusters(spark, awkward)
    weighted_sums = [
        line
        for plan in plans
        for line in plan.splitlines()
        if "partial_sum" in line and "count#" in line
    ]
    assert weighted_sums and not any("decimal" in line for line in weighted_sums)
    assert not any("SortAggregate" in plan for plan in plans)


def test_berth_centroids_are_independent_of_partitioning(spark, awkward):
    def compute_centroids(num_partitions):
        session = spark.newSession()
        session.conf.set("spark.sql.shuffle.partitions", num_partitions)
        session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
        return sorted(
            models.berth_clusters(session, awkward).drop("squared_error").collect()
        )

    assert compute_centroids(1) == compute_centroids(7)


def test_cluster_counts_and_errors_match_nearest_centroid_assignment(spark, awkward):
    centroids = sorted(models.berth_clusters(spark, awkward).collect())
    pings = [
        row
        for track in brute_force.group_pings_by_vessel(
            generate_edge_case_tables()["ais_pings"]
        ).values()
        for row in track
    ]

    def squared_distance(row, centroid):
        return (float(row.lat) - centroid.centre_lat) ** 2 + (
            float(row.lon) - centroid.centre_lon
        ) ** 2

    assert {centroid.zone_code for centroid in centroids} == {"A", "B", "C"}
    for centroid in centroids:
        zone_centroids = [
            other for other in centroids if other.zone_code == centroid.zone_code
        ]
        zone_pings = [row for row in pings if row.zone_code == centroid.zone_code]
        cluster_pings = [
            row
            for row in zone_pings
            if min(zone_centroids, key=lambda c: squared_distance(row, c)) is centroid
        ]
        assert (centroid.pings, centroid.terminal_pings) == (
            len(cluster_pings),
            len(zone_pings),
        )
        assert centroid.squared_error == pytest.approx(
            sum(squared_distance(row, centroid) for row in cluster_pings)
        )


def test_hub_scores_satisfy_page_rank_equation(spark, awkward):
    calls = [
        call
        for call in generate_edge_case_tables()["port_calls"]
        if call.zone_code != OPEN_SEA
    ]
    calls.sort(key=lambda call: (call.vessel_id, call.arrival))
    transitions = [
        (a.zone_code, b.zone_code)
        for a, b in pairwise(calls)
        if a.vessel_id == b.vessel_id
    ]
    moves = [(source, target) for source, target in transitions if source != target]
    hubs = {
        hub.zone_code: hub for hub in models.terminal_hub_rank(spark, awkward).collect()
    }

    assert hubs.keys() == {call.zone_code for call in calls}
    for zone_code, hub in hubs.items():
        source_hubs = [hubs[source] for source, target in moves if target == zone_code]
        incoming_score = sum(
            source_hub.hub_score / source_hub.moves_out for source_hub in source_hubs
        )
        assert (hub.moves_in, hub.moves_out) == (
            len(source_hubs),
            sum(source == zone_code for source, _ in moves),
        )
        assert hub.hub_score == pytest.approx(
            (1 - DAMPING) / len(hubs) + DAMPING * incoming_score
        )


def test_proposed_geofence_changes_only_to_include_cargo_berths_and_exclude_service_vessels(
    spark, tmp_path
):
    pings = [
        *make_stationary_pings("inside", "10.0805", "1.0505"),
        *make_stationary_pings("just outside", "10.1025", "1.0605"),
        *make_stationary_pings("far at anchor", "10.5005", "1.0505"),
        *make_stationary_pings("passing once", "10.0105", "1.0905", days=1),
        *make_stationary_pings("listed tug", "10.0105", "1.0105"),
        *make_stationary_pings("labelled tug", "10.0205", "1.0105"),
    ]
    used_box = make_bounding_box("10", "10.1", "1", "1.1")
    unused_box = make_bounding_box("20", "20.1", "1", "1.1")
    data_dir = write_input_tables(
        tmp_path,
        ais_pings=pings,
        geofences=[(1, "live", "A", *used_box), (2, "live", "B", *unused_box)],
        service_vessels=[("listed tug", None, None)],
        vessel_labels=[("labelled tug", True), ("inside", False)],
    )
    proposal = models.propose_geofences(spark, data_dir)
    assert_same_rows(
        proposal.select(
            "fence_id",
            "zone_code",
            "lat_min",
            "lat_max",
            "lon_min",
            "lon_max",
            "gained_pings",
        ),
        [
            (3, "A", *make_bounding_box("10.079", "10.104", "1.049", "1.1"), 8),
            (4, "B", *unused_box, 0),
        ],
    )
