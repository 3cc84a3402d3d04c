"""Approximate reports built on mergeable sketches, for metrics too expensive to compute exactly on every run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr, percentile_approx, to_date

from quaywatch.functions.times import seconds_to_hours, month_start
from quaywatch.operators.calls import get_completed_calls
from quaywatch.sources.inputs import read_table
from quaywatch.sources.schemas import CALLS, PINGS

# The relative rank error of quantile estimates is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000

# A frequent-items sketch of this size has a count error below 0.2% of a day's pings. A 1.5% threshold
# therefore reports every vessel above 2% and none below 1%, so at most 100 vessels qualify.
TRACKED_VESSELS = 1500
FLOODING_SHARE = 0.015
MAX_FLOODING_VESSELS = 100


def approx_stay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p90 and p99 stay durations per terminal, by month and overall (null ``month_start``)."""
    percentiles = percentile_approx(
        seconds_to_hours("stay_seconds"), [0.5, 0.9, 0.99], QUANTILE_ACCURACY
    )
    return (
        get_completed_calls(read_table(spark, data_dir, CALLS))
        .withColumn("month_start", month_start("arrival"))
        .groupingSets(
            [["zone_code", "month_start"], ["zone_code"]], "zone_code", "month_start"
        )
        .agg(count("*").alias("calls"), percentiles.alias("p"))
        .selectExpr(
            "zone_code",
            "month_start",
            "calls",
            "p[0] AS p50_hours",
            "p[1] AS p90_hours",
            "p[2] AS p99_hours",
        )
    )


def approx_top_transmitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter vessels by ping count per landing day. Only one sketch per day and task is shuffled."""
    return (
        read_table(spark, data_dir, PINGS)
        .filter("vessel_id IS NOT NULL")
        .groupBy(to_date("landed_at").alias("landing_day"))
        .agg(
            count("*").alias("day_pings"),
            expr(
                f"approx_top_k(vessel_id, {MAX_FLOODING_VESSELS}, {TRACKED_VESSELS}) AS top"
            ),
        )
        .selectExpr(
            "landing_day", "day_pings", "inline(top) AS (vessel_id, approx_pings)"
        )
        .filter(f"approx_pings >= day_pings * {FLOODING_SHARE}")
        .select("landing_day", "vessel_id", "day_pings", "approx_pings")
    )
