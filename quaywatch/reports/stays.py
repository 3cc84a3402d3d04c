"""Call duration reports: stays, overstays, outliers and overlapping calls."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, greatest, isnull, least, lit, when

from quaywatch.functions.times import (
    seconds_to_hours,
    hours_between,
    longer_than,
    rounded_hours_between,
)
from quaywatch.operators.calls import (
    get_completed_calls,
    stay_end,
    filter_terminal_calls,
)
from quaywatch.operators.joins import (
    broadcast_if_small,
    with_terminal_name,
    with_vessel_name,
)
from quaywatch.operators.running import (
    compute_distribution,
    with_preceding_max,
    quantile,
    with_descending_rank,
)
from quaywatch.rules import (
    LONG_OVERSTAY_THRESHOLD,
    OVERSTAY_THRESHOLD,
    STATUS_DEPARTED,
    STATUS_IN_PORT,
)
from quaywatch.session import checkpointed
from quaywatch.sources.inputs import CALLS_AS_OF, read_table, read_tables
from quaywatch.sources.schemas import CALLS, TERMINALS, VESSELS

# Tukey's outer fence: a stay is an outlier if it is more than this many interquartile ranges above Q3.
OUTLIER_IQR_MULTIPLIER = 3


def call_stays(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = CALLS_AS_OF,
    limit: timedelta = OVERSTAY_THRESHOLD,
) -> DataFrame:
    """Return every terminal call with its stay duration so far, status and overstay flag."""
    return enrich_calls_with_stays(
        *read_tables(spark, data_dir, CALLS, VESSELS, TERMINALS), as_of, limit
    )


def enrich_calls_with_stays(
    calls: DataFrame,
    vessels: DataFrame,
    terminals: DataFrame,
    as_of: datetime,
    limit: timedelta = OVERSTAY_THRESHOLD,
) -> DataFrame:
    """Build the :func:`call_stays` result from the given DataFrames."""
    return with_terminal_name(
        with_vessel_name(filter_terminal_calls(calls), vessels), terminals
    ).select(
        "call_id",
        "vessel_id",
        "vessel_name",
        "terminal",
        "arrival",
        "departure",
        hours_between("arrival", stay_end(as_of)).alias("stay_hours"),
        longer_than("arrival", stay_end(as_of), limit).alias("overstay"),
        when(isnull("departure"), STATUS_IN_PORT)
        .otherwise(STATUS_DEPARTED)
        .alias("status"),
    )


def overstay_alerts(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = CALLS_AS_OF,
    limit: timedelta = OVERSTAY_THRESHOLD,
) -> DataFrame:
    """Return open calls whose stay exceeds ``limit``."""
    alerts = call_stays(spark, data_dir, as_of, limit).filter(
        "overstay AND departure IS NULL"
    )
    return alerts.drop("departure", "overstay", "status")


def stay_report(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = CALLS_AS_OF,
    limit: timedelta = LONG_OVERSTAY_THRESHOLD,
) -> DataFrame:
    """Return every stored call, in any zone, with its rounded stay duration so far and a flag for exceeding ``limit``."""
    calls, vessels, terminals = read_tables(spark, data_dir, CALLS, VESSELS, TERMINALS)
    return with_terminal_name(
        with_vessel_name(_with_stay_metrics(calls, as_of, limit), vessels), terminals
    ).select(
        "call_id",
        "vessel_id",
        "vessel_name",
        "terminal",
        "arrival",
        "departure",
        "stay_hours",
        "overstay",
    )


def overstay_history(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = CALLS_AS_OF,
    limit: timedelta = LONG_OVERSTAY_THRESHOLD,
) -> DataFrame:
    """Return all open or completed calls whose stay exceeds ``limit``, ranked longest first."""
    calls, vessels, terminals = read_tables(spark, data_dir, CALLS, VESSELS, TERMINALS)
    overstays = _with_stay_metrics(calls, as_of, limit).filter("overstay")
    ranked_overstays = with_descending_rank(overstays, "stay_hours", "stay_rank")
    return with_terminal_name(
        with_vessel_name(ranked_overstays, vessels), terminals
    ).select(
        "call_id",
        "vessel_name",
        "terminal",
        "arrival",
        "departure",
        "stay_hours",
        "stay_rank",
    )


def stay_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return completed calls whose stay exceeds their terminal's IQR outlier threshold, using exact quartiles."""
    stays = get_completed_calls(read_table(spark, data_dir, CALLS))
    outlier_thresholds = checkpointed(
        compute_distribution(stays, ["zone_code"], "stay_seconds")
        .groupBy("zone_code")
        .agg(
            quantile("stay_seconds", 1, 4).alias("q1"),
            quantile("stay_seconds", 3, 4).alias("q3"),
        )
        .withColumn("fence", expr(f"q3 + {OUTLIER_IQR_MULTIPLIER} * (q3 - q1)"))
    )
    return (
        stays.join(broadcast_if_small(outlier_thresholds), "zone_code")
        .filter("stay_seconds > fence")
        .select(
            "call_id",
            "vessel_id",
            "zone_code",
            seconds_to_hours("stay_seconds").alias("stay_hours"),
            seconds_to_hours("q1").alias("q1_hours"),
            seconds_to_hours("q3").alias("q3_hours"),
            seconds_to_hours("fence").alias("limit_hours"),
        )
    )


def overlapping_calls(
    spark: SparkSession, data_dir: str, as_of: datetime = CALLS_AS_OF
) -> DataFrame:
    """Return calls that start before an earlier call of the same vessel ends, which double-counts stay time.

    The ``blocker`` is the earlier call with the latest end time, with ties broken by longest stay.
    A running maximum finds it without a self-join.
    """
    calls = (
        filter_terminal_calls(read_table(spark, data_dir, CALLS))
        .withColumn("ends", stay_end(as_of))
        .withColumn(
            "call",
            expr(
                "struct(ends, ends - arrival AS stay, -call_id AS negated_id, zone_code)"
            ),
        )
    )
    overlap_hours = hours_between("arrival", least("ends", "blocker.ends"))
    return (
        with_preceding_max(calls, ["vessel_id"], "arrival", "call", "blocker")
        .filter("blocker.ends > arrival")
        .select(
            "call_id",
            "vessel_id",
            "arrival",
            expr("-blocker.negated_id AS blocker_call_id"),
            expr("blocker.zone_code = zone_code AS same_terminal"),
            greatest(overlap_hours, lit(0.0)).alias("overlap_hours"),
        )
    )


def _with_stay_metrics(
    calls: DataFrame, as_of: datetime, limit: timedelta
) -> DataFrame:
    """Add ``stay_hours``, rounded to two decimals, and an ``overstay`` flag based on the unrounded duration."""
    end_time = stay_end(as_of)
    return calls.withColumns(
        {
            "stay_hours": rounded_hours_between("arrival", end_time),
            "overstay": longer_than("arrival", end_time, limit),
        }
    )
