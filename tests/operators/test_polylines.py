from decimal import Decimal
from itertools import groupby, pairwise
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quaywatch.operators.polylines import douglas_peucker, simplify_tracks
from quaywatch.reports import simplify_routes
from quaywatch.sources.schemas import PINGS
from tests import brute_force
from tests.made_up import Ping, make_ping
from tests.support import create_df, to_sorted_rows, run_sql

TOLERANCE = 0.001


def assert_shape_preserved(points, kept_indices, tolerance):
    assert kept_indices[0] == 0 and kept_indices[-1] == len(points) - 1
    for start, end in pairwise(kept_indices):
        for point in points[start:end]:
            assert brute_force.distance_to_segment(
                point, points[start], points[end]
            ) <= tolerance * (1 + 1e-9)


def position(row):
    return float(row.lon), float(row.lat)


@settings(database=None, deadline=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.tuples(st.integers(-6, 6), st.integers(-6, 6)), min_size=1),
        min_size=1,
        max_size=5,
    )
)
def test_batch_simplification_preserves_each_polyline_shape(lines):
    x, y = np.array([point for line in lines for point in line], dtype=float).T
    start_offsets = np.cumsum([0, *map(len, lines[:-1])])
    for line, keep_mask in zip(
        lines, np.split(douglas_peucker(x, y, start_offsets, 2), start_offsets[1:])
    ):
        assert_shape_preserved(line, np.flatnonzero(keep_mask), 2)


@pytest.mark.parametrize("delivery", ["small", "awkward"])
def test_simplified_routes_preserve_shape_and_match_reference_point_count(
    request, spark, delivery
):
    data_dir = request.getfixturevalue(delivery)
    kept_seqs = {row.ingest_seq for row in simplify_routes(spark, data_dir).collect()}
    expected_count = 0
    for track in brute_force.group_pings_by_vessel(
        map(Ping._make, to_sorted_rows(run_sql(data_dir, "FROM ais_pings")))
    ).values():
        for _, group in groupby(track, lambda row: row.event_time.date()):
            daily_pings = list(group)
            points = [position(row) for row in daily_pings]
            assert_shape_preserved(
                points,
                [i for i, row in enumerate(daily_pings) if row.ingest_seq in kept_seqs],
                TOLERANCE,
            )
            expected_count += len(brute_force.douglas_peucker(points, TOLERANCE))
    assert len(kept_seqs) == pytest.approx(expected_count, rel=0.01)


def test_simplifies_track_spanning_multiple_arrow_batches(spark):
    session, rng = spark.newSession(), Random(8)
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    pings = [
        make_ping(
            i, i / 10, lon=Decimal(i) / 500, lat=Decimal(rng.randrange(15)) / 10000
        )
        for i in range(200)
    ]
    simplified_df = simplify_tracks(create_df(session, PINGS.schema, pings), TOLERANCE)
    kept_seqs = sorted(row.ingest_seq for row in simplified_df.collect())
    assert_shape_preserved([position(row) for row in pings], kept_seqs, TOLERANCE)
    assert len(kept_seqs) == len(set(kept_seqs)) < len(pings) / 2
