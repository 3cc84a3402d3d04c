"""Detection of vessels that behave like harbour service craft rather than cargo traffic."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from quaywatch.functions.times import seconds_to_hours
from quaywatch.operators.calls import get_completed_calls
from quaywatch.operators.joins import skew_join, with_city, with_vessel_name
from quaywatch.operators.running import compute_distribution, median
from quaywatch.sources.inputs import read_tables
from quaywatch.sources.schemas import CALLS, SERVICE_VESSELS, TERMINALS, VESSELS

# Service vessels make frequent, short calls, nearly always in the same port.
MIN_CALLS = 20
MIN_HOME_PERCENT = 90
MAX_MEDIAN_STAY = timedelta(hours=8)


def service_vessel_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return vessels that make many short calls in one port but are not on the exclusion list."""
    calls, terminals, service_vessels, vessels = read_tables(
        spark, data_dir, CALLS, TERMINALS, SERVICE_VESSELS, VESSELS
    )
    candidate_calls = skew_join(
        get_completed_calls(calls), service_vessels, "vessel_id", "left_anti"
    )
    stays = with_city(candidate_calls, terminals).filter("city IS NOT NULL")
    local_vessels = (
        stays.groupBy("vessel_id", "city")
        .count()
        .groupBy("vessel_id")
        .agg(
            expr("min_by(city, struct(-count, city)) AS home_city"),
            F.sum("count").alias("calls"),
            F.max("count").alias("home_calls"),
        )
        .filter(
            f"calls >= {MIN_CALLS} AND home_calls * 100 >= calls * {MIN_HOME_PERCENT}"
        )
    )
    candidates = (
        compute_distribution(
            skew_join(stays, local_vessels, "vessel_id", "inner"),
            local_vessels.columns,
            "stay_seconds",
        )
        .groupBy(local_vessels.columns)
        .agg(median("stay_seconds").alias("median_seconds"))
        .filter(col("median_seconds") <= MAX_MEDIAN_STAY.total_seconds())
    )
    return with_vessel_name(
        candidates.withColumn("median_stay_hours", seconds_to_hours("median_seconds")),
        vessels,
    ).select(
        "vessel_id",
        "vessel_name",
        "home_city",
        "calls",
        "home_calls",
        "median_stay_hours",
    )
