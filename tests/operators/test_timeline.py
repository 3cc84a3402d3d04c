from collections import Counter
from datetime import timedelta
from itertools import groupby
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lag, lead, struct, to_date

from quaywatch.operators.timeline import (
    build_counted_segments,
    build_daily_segments,
    merge_segments_into_runs,
    with_quantile_slices,
    with_neighbours,
)
from tests.made_up import at
from tests.support import assert_same_rows, get_final_plan, create_df


@pytest.fixture(scope="module")
def events():
    """Return events sorted by key and time, with timelines ranging from a single row to many rows per day."""
    rng = Random(3)
    return [
        (key, at(hour), rng.choice(["x", "x", "x", "y", None]))
        for key, count in enumerate([1, 2, 5, 30, 400])
        for hour in sorted(rng.sample(range(500), count))
    ]


@pytest.fixture(scope="module")
def rows(spark, events):
    unordered_df = create_df(
        spark,
        "key INT, time TIMESTAMP_NTZ, label STRING",
        Random(4).sample(events, len(events)),
    )
    return unordered_df.withColumn("day", to_date("time"))


@pytest.mark.parametrize(
    "condition", [None, "previous.label = following.label", "previous IS NULL"]
)
def test_neighbours_match_lag_and_lead_over_unsliced_window(rows, condition):
    key_window = Window.partitionBy("key").orderBy("time")
    row_struct = struct("time", "label")
    expected_df = rows.withColumns(
        {
            "previous": lag(row_struct).over(key_window),
            "following": lead(row_struct).over(key_window),
        }
    )
    predicate = expr(condition) if condition else None
    actual_df = with_neighbours(
        rows, ["key"], ["time"], to_date("time"), ["label"], ["label"], predicate
    )
    assert_same_rows(actual_df, expected_df.filter(condition or "true"))


def test_counted_segments_match_daily_segments(rows):
    daily_df = build_daily_segments(
        rows, "key", "label", "time", "time", size=F.count("*")
    )
    counted_df = build_counted_segments(rows, "key", ["label"], "time", count="size")
    assert counted_df.dtypes == daily_df.dtypes
    assert_same_rows(counted_df, daily_df)


def test_segments_are_merged_into_maximal_runs(rows, events):
    runs_df = merge_segments_into_runs(
        build_counted_segments(rows, "key", ["label"], "time", "size"),
        "key",
        "label",
        size=F.sum("size"),
    )
    groups = [
        list(group) for _, group in groupby(events, lambda event: (event[0], event[2]))
    ]
    expected = [(*group[0], group[-1][1], len(group)) for group in groups]
    assert_same_rows(
        runs_df.select("key", "first_time", "label", "last_time", "size"), expected
    )


def test_next_run_start_is_computed_without_sort_aggregate(rows):
    runs_df = merge_segments_into_runs(
        build_counted_segments(rows, "key", ["label"], "time", "size"), "key", "label"
    )
    next_start = lead("first_time").over(
        Window.partitionBy("key").orderBy("first_time")
    )
    actual_df = runs_df.select("key", "last_time", "following.first_time")
    assert_same_rows(actual_df, runs_df.select("key", "last_time", next_start))
    assert "SortAggregate" not in get_final_plan(actual_df)


def test_time_gap_splits_runs_within_and_across_days(rows, events):
    max_gap = timedelta(hours=2)
    runs_df = merge_segments_into_runs(
        build_daily_segments(rows, "key", "label", "time", "time", max_gap),
        "key",
        "label",
        max_gap,
    )
    expected_starts = [
        event
        for previous, event in zip([None, *events], events)
        if previous is None
        or previous[::2] != event[::2]
        or event[1] - previous[1] > max_gap
    ]
    assert_same_rows(runs_df.select("key", "first_time", "label"), expected_starts)


def test_quantile_slices_are_ordered_and_small_for_skewed_values(spark):
    values = [(i**5,) for i in range(-1000, 4000)]
    sliced_rows = sorted(
        with_quantile_slices(
            create_df(spark, "seq BIGINT", values), "seq", "slice"
        ).collect()
    )
    slice_ids = [row.slice for row in sliced_rows]
    assert slice_ids == sorted(slice_ids)
    assert max(Counter(slice_ids).values()) < len(values) / 16
