"""Dashboard summary table covering vessel presence, calls handled, arrivals and congestion."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr

from quaywatch.functions.times import mean_hours, seconds_between, within_last
from quaywatch.functions.zones import at_terminal
from quaywatch.operators.pings import deduplicate_pings, get_latest_ping_per_vessel
from quaywatch.reports.presence import percent_of_total, read_recent_pings
from quaywatch.rules import RECENT_WINDOW
from quaywatch.sources.inputs import CALLS_AS_OF, read_table
from quaywatch.sources.schemas import CALLS, TERMINALS

_COUNT_COLUMNS = [
    "pings_24h",
    "vessels_on_map",
    "total_calls",
    "completed_calls",
    "open_calls",
    "arrivals_24h",
]


def compute_dashboard_metrics(
    spark: SparkSession, data_dir: str, as_of: datetime = CALLS_AS_OF
) -> DataFrame:
    """Compute the dashboard metrics for every registered terminal at ``as_of``."""
    calls = read_table(spark, data_dir, CALLS)
    totals = calls.groupBy("zone_code").agg(
        count("*").alias("total_calls"),
        count("departure").alias("completed_calls"),
        mean_hours(seconds_between("arrival", "departure")).alias("mean_stay_hours"),
    )
    return assemble_dashboard(spark, data_dir, as_of, totals, calls)


def assemble_dashboard(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime,
    totals: DataFrame,
    recent_calls: DataFrame,
) -> DataFrame:
    """Build the :func:`compute_dashboard_metrics` result from precomputed all-time call ``totals`` per zone.

    ``recent_calls`` must cover at least the last 24 hours.
    """
    recent_pings = read_recent_pings(spark, data_dir, as_of)
    ping_counts = (
        deduplicate_pings(recent_pings)
        .groupBy("zone_code")
        .agg(count("*").alias("pings_24h"))
    )
    vessel_counts = (
        get_latest_ping_per_vessel(recent_pings)
        .groupBy("zone_code")
        .agg(count("*").alias("vessels_on_map"))
    )
    recent_arrivals = recent_calls.filter(within_last("arrival", RECENT_WINDOW, as_of))
    return (
        read_table(spark, data_dir, TERMINALS)
        .filter(at_terminal())
        .join(ping_counts, "zone_code", "left")
        .join(vessel_counts, "zone_code", "left")
        .join(
            recent_arrivals.groupBy("zone_code").agg(count("*").alias("arrivals_24h")),
            "zone_code",
            "left",
        )
        .join(
            totals.withColumn("open_calls", expr("total_calls - completed_calls")),
            "zone_code",
            "left",
        )
        .fillna(0, _COUNT_COLUMNS)
        .select("zone_code", "description", *_COUNT_COLUMNS, "mean_stay_hours")
        .withColumn("occupancy_pct", percent_of_total("open_calls"))
    )
