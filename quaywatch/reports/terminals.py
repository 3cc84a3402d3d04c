"""Terminal reports: call counts, stay durations, arrival patterns and moves between terminals."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    coalesce,
    count,
    count_distinct,
    count_if,
    expr,
    isnull,
    lit,
)

from quaywatch.functions.times import (
    cycle_start,
    longer_than,
    mean_hours,
    month_start,
    rounded_hours_between,
    seconds_between,
    round_to_two_decimals,
)
from quaywatch.operators.calls import (
    get_completed_calls,
    get_terminal_moves,
    stay_end,
    filter_terminal_calls,
)
from quaywatch.operators.joins import with_city, with_terminal_name
from quaywatch.rules import (
    REFRESH_INTERVAL,
    LONG_OVERSTAY_THRESHOLD,
    OVERSTAY_THRESHOLD,
)
from quaywatch.sources.inputs import CALLS_AS_OF, read_table, read_tables
from quaywatch.sources.schemas import CALLS, TERMINALS

HOURS_PER_WEEK = 168


def terminal_comparison(
    spark: SparkSession, data_dir: str, exact: bool = True
) -> DataFrame:
    """Return the distinct vessel count and mean stay of completed calls per terminal.

    If ``exact`` is false, the vessel count is approximate, which avoids shuffling vessel IDs.
    """
    vessel_count = (
        count_distinct("vessel_id") if exact else approx_count_distinct("vessel_id")
    )
    return (
        get_completed_calls(read_table(spark, data_dir, CALLS))
        .groupBy("zone_code")
        .agg(
            vessel_count.alias("vessel_count"),
            mean_hours("stay_seconds").alias("mean_stay_hours"),
        )
    )


def terminal_scorecard(
    spark: SparkSession, data_dir: str, as_of: datetime = CALLS_AS_OF
) -> DataFrame:
    """Return the call count, mean stay and long overstay count per terminal display name.

    The mean uses the rounded durations as displayed, and includes the elapsed time of open calls.
    """
    calls, terminals = read_tables(spark, data_dir, CALLS, TERMINALS)
    zone_totals = calls.groupBy("zone_code").agg(
        count("*").alias("calls"),
        F.sum(rounded_hours_between("arrival", stay_end(as_of))).alias("stay_hours"),
        count_if(
            longer_than("arrival", stay_end(as_of), LONG_OVERSTAY_THRESHOLD)
        ).alias("overstays"),
    )
    return (
        with_terminal_name(zone_totals, terminals)
        .groupBy("terminal")
        .agg(
            F.sum("calls").alias("calls"),
            round_to_two_decimals(F.sum("stay_hours") / F.sum("calls")).alias(
                "mean_stay_hours"
            ),
            F.sum("overstays").alias("overstays"),
        )
    )


def calls_by_terminal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total, completed and open calls per zone."""
    return (
        read_table(spark, data_dir, CALLS)
        .groupBy("zone_code")
        .agg(
            count("*").alias("total_calls"),
            count("departure").alias("completed_calls"),
            count_if(isnull("departure")).alias("open_calls"),
        )
    )


def compute_terminal_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each terminal's call counts with the vessel count and mean stay of its completed calls."""
    return (
        filter_terminal_calls(calls_by_terminal(spark, data_dir))
        .join(terminal_comparison(spark, data_dir), "zone_code", "left")
        .selectExpr(
            "zone_code",
            "total_calls",
            "open_calls",
            "coalesce(vessel_count, 0) AS closed_vessels",
            "mean_stay_hours",
        )
    )


def arrivals_per_cycle(
    spark: SparkSession, data_dir: str, cycle: timedelta = REFRESH_INTERVAL
) -> DataFrame:
    """Count arrivals per terminal and ``cycle``, omitting empty cycles. The default gives the load per refresh."""
    return (
        filter_terminal_calls(read_table(spark, data_dir, CALLS))
        .groupBy("zone_code", cycle_start("arrival", cycle).alias("cycle_start"))
        .agg(count("*").alias("arrivals"))
    )


def arrivals_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count arrivals per terminal in hourly buckets."""
    return arrivals_per_cycle(spark, data_dir, timedelta(hours=1)).withColumnRenamed(
        "cycle_start", "hour_start"
    )


def weekly_arrival_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each terminal's arrival count and mean stay for all 168 hours of the week, flagging peak hours."""
    hourly_stats = (
        filter_terminal_calls(read_table(spark, data_dir, CALLS))
        .groupBy("zone_code", expr("weekday(arrival) * 24 + hour(arrival) AS slot"))
        .agg(
            count("*").alias("arrivals"),
            mean_hours(seconds_between("arrival", "departure")).alias("stay"),
        )
    )
    terminal_stats = hourly_stats.groupBy("zone_code").agg(
        F.sum("arrivals").alias("total"),
        F.max("arrivals").alias("peak"),
        expr(
            "map_from_entries(collect_list(struct(slot, struct(arrivals, stay)))) AS slots"
        ),
    )
    return terminal_stats.selectExpr(
        "*", f"explode(sequence(0, {HOURS_PER_WEEK - 1})) AS slot"
    ).selectExpr(
        "zone_code",
        "int(slot DIV 24 + 1) AS iso_weekday",
        "slot % 24 AS hour_of_day",
        "slot >= 5 * 24 AS is_weekend",
        "coalesce(slots[slot].arrivals, 0) AS arrivals",
        "100D * coalesce(slots[slot].arrivals, 0) / total AS share_pct",
        "slots[slot].stay AS mean_stay_hours",
        "slots[slot].arrivals <=> peak AS is_peak",
    )


def monthly_port_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up completed calls per month at terminal, city and overall level."""
    calls, terminals = read_tables(spark, data_dir, CALLS, TERMINALS)
    stays = with_city(get_completed_calls(calls), terminals).withColumn(
        "month_start", month_start("arrival")
    )
    group_cols = ["month_start", "city", "zone_code"]
    level = expr(
        "CASE grouping(city) + grouping(zone_code) WHEN 0 THEN 'terminal' WHEN 1 THEN 'city' ELSE 'all' END"
    )
    report = stays.groupingSets(
        [group_cols, group_cols[:2], group_cols[:1]], *group_cols
    ).agg(
        level.alias("report_level"),
        count("*").alias("calls"),
        count_distinct("vessel_id").alias("vessel_count"),
        mean_hours("stay_seconds").alias("mean_stay_hours"),
        count_if(longer_than("arrival", "departure", OVERSTAY_THRESHOLD)).alias(
            "overstays"
        ),
    )
    previous_month_window = (
        Window.partitionBy("report_level", "city", "zone_code")
        .orderBy(expr("year(month_start) * 12 + month(month_start)"))
        .rangeBetween(-1, -1)
    )
    return report.select(
        "month_start",
        "report_level",
        "city",
        "zone_code",
        "calls",
        "vessel_count",
        "mean_stay_hours",
        "overstays",
        coalesce(F.sum("calls").over(previous_month_window), lit(0)).alias(
            "previous_month_calls"
        ),
    )


def terminal_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the move count and mean transit time per origin and destination terminal."""
    flows = (
        get_terminal_moves(read_table(spark, data_dir, CALLS))
        .groupBy("from_zone_code", "to_zone_code")
        .agg(
            count("*").alias("moves"),
            count_distinct("vessel_id").alias("vessel_count"),
            mean_hours(
                expr("CASE WHEN transit_seconds >= 0 THEN transit_seconds END")
            ).alias("mean_transit_hours"),
        )
    )
    return flows.selectExpr(
        "from_zone_code",
        "to_zone_code",
        "moves",
        "vessel_count",
        "100D * moves / sum(moves) OVER (PARTITION BY from_zone_code) AS share_pct",
        "mean_transit_hours",
    )
