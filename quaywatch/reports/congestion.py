"""Terminal occupancy and congestion reports, computed with a sweep line over arrivals and departures."""

from __future__ import annotations

from datetime import datetime
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lead, least, to_date

from quaywatch.functions.times import (
    SECONDS_PER_HOUR,
    hour_start,
    seconds_to_hours,
    hours_between,
    timestamp_literal,
    seconds_between,
)
from quaywatch.operators.calls import (
    compute_occupancy_changes,
    filter_positive_duration_calls,
    split_calls_by_week,
)
from quaywatch.operators.timeline import build_daily_segments, merge_segments_into_runs
from quaywatch.sources.inputs import CALLS_AS_OF, read_table
from quaywatch.sources.schemas import CALLS

# A terminal is congested above this multiple of its mean occupancy, rounded up to whole calls.
CONGESTION_FACTOR = Fraction(5, 4)


def hourly_terminal_occupancy(
    spark: SparkSession, data_dir: str, as_of: datetime = CALLS_AS_OF
) -> DataFrame:
    """Return the call count, occupied hours and peak concurrent calls per terminal and clock hour."""
    calls = read_table(spark, data_dir, CALLS).withColumn(
        "departure", least("departure", timestamp_literal(as_of))
    )
    week_window = Window.partitionBy("zone_code", "week").orderBy("hour")
    hourly_changes = _aggregate_hourly_changes(
        split_calls_by_week(filter_positive_duration_calls(calls))
    ).withColumns(
        {
            "load_after": F.sum("change").over(week_window),
            "hours_to_next": hours_between("hour", lead("hour").over(week_window)).cast(
                "int"
            ),
        }
    )
    # Offset 0 is the hour with the changes; later offsets forward-fill its closing occupancy into hours without events.
    offset_expr = (
        "explode(sequence(0, if(load_after > 0, hours_to_next - 1, 0))) AS offset"
    )
    filled_hours = hourly_changes.selectExpr(
        "*", "load_after - change AS load_before", offset_expr
    )
    occupied_seconds = expr(
        f"if(offset = 0, load_before * {SECONDS_PER_HOUR} + added_seconds, load_after * {SECONDS_PER_HOUR})"
    )
    return filled_hours.select(
        "zone_code",
        expr("hour + INTERVAL 1 HOUR * offset AS hour_start"),
        expr("if(offset = 0, load_before + added_calls, load_after) AS calls_present"),
        seconds_to_hours(occupied_seconds).alias("occupied_hours"),
        expr("if(offset = 0, load_before + added_peak, load_after) AS peak_calls"),
    ).filter("calls_present > 0")


def congestion_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return periods when a terminal's occupancy exceeded its congestion threshold, using completed calls only."""
    changes = compute_occupancy_changes(
        filter_positive_duration_calls(read_table(spark, data_dir, CALLS))
    ).withColumn("day", to_date("moment"))
    intraday_change = F.sum("change").over(
        Window.partitionBy("zone_code", "day").orderBy("moment")
    )
    # Both sides have the same join keys. A full join is never broadcast, so downstream windows reuse its shuffle.
    flagged_changes = (
        changes.join(_compute_daily_baselines(changes), ["zone_code", "day"], "full")
        .withColumn("peak_load", col("load_at_midnight") + intraday_change)
        .withColumn("congested", expr("peak_load > load_limit"))
    )
    load_aggs = {"load_limit": F.max("load_limit"), "peak_load": F.max("peak_load")}
    segments = build_daily_segments(
        flagged_changes, "zone_code", "congested", "moment", "moment", **load_aggs
    )
    return (
        merge_segments_into_runs(segments, "zone_code", "congested", **load_aggs)
        .filter("congested")
        .selectExpr(
            "zone_code",
            "first_time AS episode_start",
            "following.first_time AS episode_end",
            *load_aggs,
        )
        .withColumn("episode_hours", hours_between("episode_start", "episode_end"))
    )


def _aggregate_hourly_changes(call_segments: DataFrame) -> DataFrame:
    """Aggregate arrivals and departures into hourly deltas relative to each hour's opening occupancy."""
    hour_window = Window.partitionBy("hour", "zone_code", "week").orderBy("moment")
    changes = (
        compute_occupancy_changes(call_segments, "week")
        .withColumn("hour", hour_start("moment"))
        .withColumn("so_far", F.sum("change").over(hour_window))
    )
    remaining_seconds = seconds_between("moment", expr("hour + INTERVAL 1 HOUR"))
    # A change exactly on the hour applies first, so the carried-over occupancy is never counted without it.
    return changes.groupBy("zone_code", "week", "hour").agg(
        F.sum("change").alias("change"),
        F.sum(col("change") * remaining_seconds).alias("added_seconds"),
        expr("sum(if(moment = hour, change, arrivals)) AS added_calls"),
        expr("greatest(max(so_far), if(min(moment) > hour, 0, NULL)) AS added_peak"),
    )


def _compute_daily_baselines(changes: DataFrame) -> DataFrame:
    """Return ``load_at_midnight`` per terminal and ``day``, with the terminal's congestion threshold ``load_limit``.

    The threshold uses integer ceiling division so that an exact multiple is not rounded up.
    """
    # Total stay duration equals the sum of departure times minus the sum of arrival times.
    daily_totals = changes.groupBy("zone_code", "day").agg(
        F.sum("change").alias("net"),
        F.sum(
            col("change")
            * seconds_between("moment", timestamp_literal(datetime(1970, 1, 1)))
        ).alias("seconds"),
        F.min("moment").alias("first"),
        F.max("moment").alias("last"),
    )
    terminal_window = Window.partitionBy("zone_code")
    span_seconds = seconds_between(
        F.min("first").over(terminal_window), F.max("last").over(terminal_window)
    )
    return daily_totals.withColumns(
        {
            "load_at_midnight": F.sum("net").over(terminal_window.orderBy("day"))
            - col("net"),
            "occupied": F.sum("seconds").over(terminal_window)
            * CONGESTION_FACTOR.numerator,
            "span": span_seconds * CONGESTION_FACTOR.denominator,
        }
    ).selectExpr(
        "zone_code",
        "day",
        "load_at_midnight",
        "occupied DIV span + if(occupied % span > 0, 1, 0) AS load_limit",
    )
