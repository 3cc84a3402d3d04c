"""Skew-resistant lag/lead and gaps-and-islands operators that avoid sorting a whole key in one task.

A window over ``vessel_id`` would send every ping of a hot key to one task. These operators
split each timeline into slices (usually days) and process each slice first. Only the first and
last row of each slice are then shuffled together to be linked across slices, so the largest window
partition is one slice, or two rows per slice of one key. Results match those of a plain window.
Timestamps have one-second precision, so a vessel has at most 86,400 pings per day after deduplication.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import timedelta

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    expr,
    first,
    isnotnull,
    isnull,
    max_by,
    min_by,
    struct,
    to_date,
    when,
)

from quaywatch.functions.times import longer_than

# For non-temporal sort columns: the input partitions each quantile sketch covers, and the slices it produces.
PARTITIONS_PER_SKETCH = 512
SLICES_PER_SKETCH = 128


def with_neighbours(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    slice_by: Column,
    previous: Sequence[str] = (),
    following: Sequence[str] = (),
    where: Column | None = None,
) -> DataFrame:
    """Add the structs ``previous`` and ``following``: the lag and lead of the named columns within each key.

    Both also hold the first ``order_by`` column and are null if there is no adjacent row. ``slice_by``
    must be non-null and non-decreasing in ``order_by`` order. ``where`` filters the result and may
    reference both structs; passing it here drops most rows before the second shuffle.
    """
    linked = _link_neighbours(
        rows.withColumn("_slice", slice_by),
        keys,
        order_by,
        "_slice",
        previous,
        following,
        where,
    )
    return linked.drop("_slice", "_lane")


def with_quantile_slices(rows: DataFrame, input_col: str, output_col: str) -> DataFrame:
    """Add a slice number for a non-temporal sort column by bucketing ``input_col`` into approximate quantiles.

    Runs one pass over the column to sketch its quantiles. Each group of input partitions gets its own
    sketch, so no single task merges them all and the number of slices scales with the table.
    """
    percentiles = ", ".join(
        f"{step / SLICES_PER_SKETCH}D" for step in range(1, SLICES_PER_SKETCH)
    )
    sketches = rows.groupBy(
        expr(f"spark_partition_id() DIV {PARTITIONS_PER_SKETCH}")
    ).agg(
        expr(
            f"percentile_approx(double({input_col}), array({percentiles}), {4 * SLICES_PER_SKETCH}) AS bounds"
        )
    )
    bounds = {bound for sketch in sketches.collect() for bound in sketch.bounds}
    splits = [-math.inf, *sorted(bounds or {0.0}), math.inf]
    return Bucketizer(
        splits=splits, inputCol=input_col, outputCol=output_col
    ).transform(rows)


def build_daily_segments(
    rows: DataFrame,
    key: str,
    label: str,
    start: str,
    end: str,
    max_gap: timedelta | None = None,
    **measures: Column,
) -> DataFrame:
    """Collapse consecutive rows with the same label into one *segment*, within each key and day.

    Rows span ``start`` to ``end`` (the same column for point events), must not overlap, and have their
    start date as ``day``. Label comparison is null-safe, and a gap over ``max_gap`` also ends
    a segment. Returns the key, ``day``, the label, ``first_time``, ``last_time`` and ``measures``.
    """
    day_window = Window.partitionBy(key, "day").orderBy(start)
    previous = F.lag(struct(label, col(end).alias("last_time"))).over(day_window)
    return (
        rows.withColumn("previous", previous)
        .withColumn("run_start", _run_start(day_window, label, start, max_gap))
        .groupBy(key, "day", "run_start", label)
        .agg(
            F.max(end).alias("last_time"),
            *(value.alias(name) for name, value in measures.items()),
        )
        .withColumnRenamed("run_start", "first_time")
    )


def build_counted_segments(
    rows: DataFrame, key: str, labels: Sequence[str], time_col: str, count: str
) -> DataFrame:
    """Like :func:`build_daily_segments`, for point events. The only measure is a row count, named by ``count``.

    The count is derived from each segment's first and last row numbers, so interior rows are dropped early.
    """
    day_window = f"OVER (PARTITION BY {key}, day ORDER BY {time_col})"

    def build_label_change_sql(offset_func: str) -> str:
        return " OR ".join(
            f"{offset_func}({label}) {day_window} IS DISTINCT FROM {label}"
            for label in labels
        )

    return (
        rows.selectExpr(key, f"to_date({time_col}) AS day", *labels, time_col)
        .selectExpr(
            "*",
            f"row_number() {day_window} AS place",
            f"lag({time_col}) {day_window} IS NULL OR {build_label_change_sql('lag')} AS opens",
            f"lead({time_col}) {day_window} IS NULL OR {build_label_change_sql('lead')} AS closes",
        )
        .filter("opens OR closes")
        .selectExpr(
            "*",
            f"if(closes, {time_col}, lead({time_col}) {day_window}) AS last_time",
            f"if(closes, 1L, lead(place) {day_window} - place + 1L) AS {count}",
        )
        .filter("opens")
        .selectExpr(
            key, "day", f"{time_col} AS first_time", *labels, "last_time", count
        )
    )


def merge_segments_into_runs(
    segments: DataFrame,
    key: str,
    label: str,
    max_gap: timedelta | None = None,
    **measures: Column,
) -> DataFrame:
    """Merge the output of :func:`build_daily_segments` across days into maximal *runs*.

    Returns the key, the label, ``first_time``, ``last_time``, the structs ``previous`` and
    ``following`` with the label and nearest timestamp of the adjacent runs, and ``measures``. Measures
    aggregate a run's segments and may reference each segment's ``previous`` and ``run_start``.
    """
    return _with_following(
        _merge_segments(segments, key, label, max_gap, **measures), label
    ).drop("_lane")


def build_numbered_runs(
    segments: DataFrame,
    key: str,
    label: str,
    condition: Column,
    output_col: str,
    **measures: Column,
) -> DataFrame:
    """Like :func:`merge_segments_into_runs`, but keep and number only runs whose label satisfies ``condition``.

    ``output_col`` starts at 1 for each key. A day's first segment stores the count of matching runs strictly inside
    that day, so runs at day boundaries can be numbered in the cross-slice window and interior runs by offset from them.
    """
    day_window = Window.partitionBy(key, "day").orderBy("first_time")
    is_first, is_last = (
        isnull(offset_func("first_time").over(day_window))
        for offset_func in (F.lag, F.lead)
    )
    interior_run_count = count_if("_inner").over(
        day_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    segments = segments.withColumns(
        {"_first": is_first, "_inner": condition & ~is_first & ~is_last}
    )
    segments = segments.withColumn(
        "_inner", when(col("_first"), interior_run_count).otherwise(0)
    )
    runs = _merge_segments(
        segments, key, label, None, _inner=F.sum("_inner"), **measures
    )

    match_flag = when(condition, 1).otherwise(0)
    cross_slice_window = Window.partitionBy(key, "_lane").orderBy("first_time")
    end_day_window = Window.partitionBy(key, to_date("last_time")).orderBy("first_time")
    return (
        runs.withColumn(
            "_earlier",
            F.sum(match_flag + col("_inner")).over(cross_slice_window)
            - match_flag
            - col("_inner"),
        )
        .withColumn(
            output_col,
            first("_earlier").over(end_day_window)
            + F.sum(match_flag).over(end_day_window),
        )
        .filter(condition)
        .transform(_with_following, label)
        .drop("_lane", "_inner", "_earlier")
    )


def _merge_segments(
    segments: DataFrame,
    key: str,
    label: str,
    max_gap: timedelta | None,
    **measures: Column,
) -> DataFrame:
    """Merge segments into runs, with the next run's start as ``following`` and its label as ``_next_label``.

    A struct would force a sort-based aggregation. As a separate column, the label is pruned when no caller reads it.
    """
    linked = _link_neighbours(
        segments,
        [key],
        ["first_time"],
        "day",
        [label, "last_time"],
        [label],
        where=None,
    )
    cross_slice_window = Window.partitionBy(key, "_lane").orderBy("first_time")
    return (
        linked.withColumn(
            "run_start", _run_start(cross_slice_window, label, "first_time", max_gap)
        )
        .groupBy(key, "_lane", "run_start", label)
        .agg(
            F.max("last_time").alias("last_time"),
            min_by("previous", "first_time").dropFields("first_time").alias("previous"),
            max_by("following.first_time", "first_time").alias("following"),
            max_by(f"following.{label}", "first_time").alias("_next_label"),
            *(value.alias(name) for name, value in measures.items()),
        )
        .withColumnRenamed("run_start", "first_time")
    )


def _with_following(runs: DataFrame, label: str) -> DataFrame:
    following = struct(
        col("following").alias("first_time"), col("_next_label").alias(label)
    )
    return runs.withColumn("following", when(isnotnull("following"), following)).drop(
        "_next_label"
    )


def _link_neighbours(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    slice_col: str,
    previous: Sequence[str],
    following: Sequence[str],
    where: Column | None,
) -> DataFrame:
    """Compute lag and lead within slices, then across slice boundaries.

    Adds the partition key ``_lane``: null for the first and last row of each slice, so that a key's
    boundary rows share one window partition, and the slice value for all other rows.
    """
    lag = F.lag(struct(order_by[0], *previous))
    lead = F.lead(struct(order_by[0], *following))
    slice_window = Window.partitionBy(*keys, slice_col).orderBy(*order_by)
    cross_slice_window = Window.partitionBy(*keys, "_lane").orderBy(*order_by)
    is_boundary = expr("previous IS NULL OR following IS NULL")

    rows = rows.withColumns(
        {"previous": lag.over(slice_window), "following": lead.over(slice_window)}
    )
    if where is not None:
        rows = rows.filter(is_boundary | where)
    rows = rows.withColumn("_lane", when(~is_boundary, col(slice_col))).withColumns(
        {
            "previous": coalesce("previous", lag.over(cross_slice_window)),
            "following": coalesce("following", lead.over(cross_slice_window)),
        }
    )
    return rows if where is None else rows.filter(where)


def _run_start(
    window: WindowSpec, label: str, start: str, max_gap: timedelta | None
) -> Column:
    """Return the start time of the row's run. A label change or a gap over ``max_gap`` starts a new run."""
    is_new_run = expr(f"previous IS NULL OR previous.{label} IS DISTINCT FROM {label}")
    if max_gap is not None:
        is_new_run = is_new_run | longer_than("previous.last_time", start, max_gap)
    return F.max(when(is_new_run, col(start))).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
