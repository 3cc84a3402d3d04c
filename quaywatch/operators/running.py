"""Running totals, ranks and exact quantiles over groups too large for one task.

Each operator aggregates within slices of a group, then merges in the prefix aggregate of earlier slices.
Only the first row of each slice is sorted across the whole group, and the input is read once.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    first,
    greatest,
    isnull,
    lit,
    pmod,
    row_number,
    struct,
    to_date,
    when,
    xxhash64,
)

from quaywatch.operators.joins import skew_join

# Values are bucketed on a logarithmic scale, which suits durations from seconds to decades.
BUCKETS_PER_DOUBLING = 32

# Number of hash buckets used to assign unique IDs.
NUMBERING_BUCKETS = 4096

_CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)
_PRECEDING_FRAME = (Window.unboundedPreceding, -1)
_UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)


def with_running_total(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: str,
    slice_by: Column,
    amount: Column,
) -> DataFrame:
    """Add ``running``, the sum of ``amount`` up to and including the row, and the group's ``total``.

    ``slice_by`` must be non-null and non-decreasing in ``order_by`` order.
    """
    slice_window = Window.partitionBy(*keys, "_slice").orderBy(order_by)
    rows = rows.withColumn("_slice", slice_by).withColumn(
        "running", F.sum(amount).over(slice_window.rowsBetween(*_CUMULATIVE_FRAME))
    )
    return (
        _with_slice_prefix_aggregate(rows, keys, order_by, amount, F.sum)
        .withColumns(
            {
                "running": expr("running + coalesce(_carry.before, 0)"),
                "total": expr("_carry.total"),
            }
        )
        .drop("_carry")
    )


def with_preceding_max(
    rows: DataFrame, keys: Sequence[str], time_col: str, value_col: str, output_col: str
) -> DataFrame:
    """Add ``output_col``, the maximum ``value_col`` among the group's rows with a strictly earlier timestamp."""
    daily_preceding_max = expr(
        f"max({value_col}) OVER (PARTITION BY {', '.join(keys)}, _slice ORDER BY {time_col}"
        " RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)"
    )
    rows = rows.withColumn("_slice", to_date(time_col)).withColumn(
        output_col, daily_preceding_max
    )
    with_prefix_max = _with_slice_prefix_aggregate(
        rows, keys, time_col, col(value_col), F.max
    )
    return with_prefix_max.withColumn(
        output_col, greatest(output_col, "_carry.before")
    ).drop("_carry")


def with_unique_id(
    rows: DataFrame, output_col: str, keys: Sequence[str], after: Column
) -> DataFrame:
    """Assign unique, non-consecutive IDs greater than ``after``. IDs are deterministic across task retries."""
    row_index = (
        row_number().over(Window.partitionBy("_pile").orderBy(*keys)).cast("bigint") - 1
    )
    return (
        rows.withColumn("_pile", pmod(xxhash64(*keys), lit(NUMBERING_BUCKETS)))
        .withColumn(
            output_col, after + row_index * NUMBERING_BUCKETS + expr("_pile + 1")
        )
        .drop("_pile")
    )


def with_descending_rank(rows: DataFrame, value_col: str, output_col: str) -> DataFrame:
    """Add a rank: 1 plus the number of rows with a greater ``value_col``, so ties share a rank."""
    ranks = compute_distribution(rows, [], value_col).selectExpr(
        value_col, f"total - running + 1 AS {output_col}"
    )
    return skew_join(rows, ranks, value_col)


def compute_distribution(
    rows: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Compute the exact cumulative distribution of a non-null numeric column in each group.

    Returns one row per distinct value with its ``occurrences``, the inclusive cumulative count
    (``running``) and the group size (``total``).
    """
    return accumulate_counts(
        rows.groupBy(*keys, value_col).agg(expr("count(*) AS occurrences")),
        keys,
        value_col,
    )


def accumulate_counts(
    counts: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Like :func:`compute_distribution`, for pre-aggregated ``occurrences``. Nulls are kept but not counted."""
    log_bucket = expr(
        f"coalesce(floor(signum({value_col}) * log2(1 + abs(double({value_col}))) * {BUCKETS_PER_DOUBLING}), 0)"
    )
    return with_running_total(
        counts,
        keys,
        value_col,
        log_bucket,
        expr(f"if({value_col} IS NULL, 0, occurrences)"),
    )


def quantile(value_col: str, numerator: int, denominator: int) -> Column:
    """Aggregate :func:`compute_distribution` output to the nearest-rank quantile at ``numerator / denominator``."""
    return expr(
        f"min({value_col}) FILTER (WHERE running * {denominator} >= total * {numerator})"
    )


def median(value_col: str) -> Column:
    """Aggregate :func:`compute_distribution` output to the median, averaging the middle two for an even count."""
    return (
        quantile(value_col, 1, 2)
        + expr(f"min({value_col}) FILTER (WHERE running * 2 > total)")
    ) / 2


def _with_slice_prefix_aggregate(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: str,
    value: Column,
    agg_func: Callable[..., Column],
) -> DataFrame:
    """Add the struct ``_carry``: ``value`` aggregated over earlier slices (``before``) and all slices (``total``).

    The first row of each slice has a null ``_lane``, which puts the slice aggregates in one window partition
    per group. Its result is then propagated to the slice's other rows, which stay partitioned by slice.
    """
    slice_window = Window.partitionBy(*keys, "_slice")
    ordered_window = slice_window.orderBy(order_by)
    cross_slice_window = Window.partitionBy(*keys, "_lane").orderBy("_slice")
    cross_slice_agg = agg_func(expr("if(_lane IS NULL, _figure, NULL)"))
    prefix_and_total = struct(
        cross_slice_agg.over(cross_slice_window.rowsBetween(*_PRECEDING_FRAME)).alias(
            "before"
        ),
        cross_slice_agg.over(cross_slice_window.rowsBetween(*_UNBOUNDED_FRAME)).alias(
            "total"
        ),
    )
    return (
        rows.withColumn(
            "_figure",
            agg_func(value).over(ordered_window.rowsBetween(*_UNBOUNDED_FRAME)),
        )
        .withColumn("_lane", when(row_number().over(ordered_window) > 1, col("_slice")))
        .withColumn("_carry", when(isnull("_lane"), prefix_and_total))
        .withColumn("_carry", first("_carry", ignorenulls=True).over(slice_window))
        .drop("_slice", "_lane", "_figure")
    )
