"""Forecast each terminal's daily arrivals as a weekly rate multiplied by a weekday profile."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, to_date

from quaywatch.operators.calls import filter_terminal_calls
from quaywatch.session import checkpointed
from quaywatch.sources.inputs import read_table
from quaywatch.sources.schemas import CALLS

FORECAST_START = date(2026, 1, 4)
FORECAST_DAYS = 28
BASELINE_WEEKS = 8

# Half-life of the exponential decay used to weight past weeks in the fit.
HALF_LIFE_WEEKS = 13

# Prior strength, in arrivals, for shrinking a terminal's weekday profile towards the coast-wide profile.
PROFILE_PRIOR = 70

# Prior strength, in arrivals, for shrinking a terminal's recent rate towards its long-run rate. Low-volume
# terminals rely on their full history, while high-volume terminals have enough data to track recent weeks.
RATE_PRIOR = 1000


def daily_arrivals(calls: DataFrame) -> DataFrame:
    """Count ``arrivals`` per terminal and ``day``. Days without arrivals are omitted."""
    grouped_calls = filter_terminal_calls(calls).groupBy(
        "zone_code", to_date("arrival").alias("day")
    )
    return grouped_calls.agg(count("*").alias("arrivals"))


def fit_weekly_cycle(daily_counts: DataFrame, start_date: date) -> DataFrame:
    """Estimate arrivals per terminal and ``weekday`` from ``start_date`` onwards, with a recent-mean baseline.

    Arrivals are modelled as Poisson, with the rate and profile estimated by their posterior means. Days
    without arrivals count as zero from a terminal's first week onwards.
    """
    decay = 0.5 ** (1 / HALF_LIFE_WEEKS)
    history = daily_counts.filter(col("day") < start_date).selectExpr(
        "zone_code",
        "arrivals",
        "weekday(day) AS weekday",
        f"(datediff(DATE '{start_date}', day) - 1) DIV 7 AS age",
    )
    weekday_stats = history.groupBy("zone_code", "weekday").agg(
        expr(f"sum(arrivals * CAST(pow({decay}, age) AS DECIMAL(10,9))) AS weighted"),
        expr(f"sum(if(age < {BASELINE_WEEKS}, arrivals, 0)) AS recent"),
        expr("max(age) + 1 AS weeks"),
    )
    terminal_stats = weekday_stats.groupBy("zone_code").agg(
        expr("double(sum(weighted)) AS terminal_weighted"),
        expr(f"(1 - pow({decay}, max(weeks))) / (1 - {decay}) AS weighted_weeks"),
        expr("sum(recent) AS terminal_recent"),
        expr(f"least(max(weeks), {BASELINE_WEEKS}) AS recent_weeks"),
    )
    weekday_grid = (
        terminal_stats.withColumn("weekday", expr("explode(sequence(0, 6))"))
        .join(weekday_stats, ["zone_code", "weekday"], "left")
        .fillna(0, ["weighted", "recent"])
    )
    global_share = "double(sum(weighted) OVER (PARTITION BY weekday) + 1) / (sum(weighted) OVER () + 7)"
    weekday_share = f"(weighted + {PROFILE_PRIOR} * {global_share}) / (terminal_weighted + {PROFILE_PRIOR})"
    long_run_rate = "(terminal_weighted / weighted_weeks)"
    weekly_rate = f"{long_run_rate} * (terminal_recent + {RATE_PRIOR}) / ({long_run_rate} * recent_weeks + {RATE_PRIOR})"
    return weekday_grid.selectExpr(
        "zone_code",
        "weekday",
        f"recent / {BASELINE_WEEKS} AS baseline_arrivals",
        f"{weekly_rate} * {weekday_share} AS forecast_arrivals",
    )


def forecast_terminal_arrivals(
    spark: SparkSession,
    data_dir: str,
    start_date: date = FORECAST_START,
    horizon_days: int = FORECAST_DAYS,
) -> DataFrame:
    """Forecast ``horizon_days`` days using arrivals before ``start_date``, alongside the baseline and actuals."""
    daily_counts = checkpointed(daily_arrivals(read_table(spark, data_dir, CALLS)))
    return (
        fit_weekly_cycle(daily_counts, start_date)
        .withColumn(
            "day",
            expr(
                f"explode(sequence(DATE '{start_date}', date_add(DATE '{start_date}', {horizon_days - 1})))"
            ),
        )
        .filter("weekday(day) = weekday")
        .join(daily_counts, ["zone_code", "day"], "left")
        .selectExpr(
            "zone_code",
            "day AS forecast_day",
            "coalesce(arrivals, 0) AS actual_arrivals",
            "baseline_arrivals",
            "forecast_arrivals",
        )
    )
