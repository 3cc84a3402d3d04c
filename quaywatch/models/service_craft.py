"""Classify vessels as harbour service craft or cargo traffic from their call patterns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, log1p, to_date, when

from quaywatch.functions.times import hours_between
from quaywatch.models.linear import fit_logistic
from quaywatch.operators.joins import with_city
from quaywatch.session import checkpointed
from quaywatch.sources.inputs import read_tables
from quaywatch.sources.schemas import CALLS, TERMINALS, VESSEL_LABELS

# Vessels whose id ends in one of these digits are held out of training for model evaluation.
HOLDOUT_DIGITS = ("0", "1", "2")

# Features aggregated from a vessel's per-port totals: call frequency, port distribution and stay duration.
CALL_FEATURES = {
    "log_calls": "ln(sum(calls))",
    "log_calls_per_week": "ln(sum(calls) / (datediff(max(last_day), min(first_day)) / 7 + 1))",
    "log_ports": "ln(count(*))",
    "home_share": "max(calls) / (sum(calls) + 1)",
    "mean_log_stay": "coalesce(try_divide(double(sum(log_stay)), sum(stays)), 0)",
}


def resolve_labels(labels: DataFrame) -> DataFrame:
    """Return one ``known_label`` per labelled vessel, or null if its labels conflict or are all null."""
    resolved_label = expr(
        "CASE WHEN min(is_service) = max(is_service) THEN min(is_service) END AS known_label"
    )
    return labels.groupBy("vessel_id").agg(resolved_label)


def build_call_features(calls: DataFrame, terminals: DataFrame) -> DataFrame:
    """Compute one row of :data:`CALL_FEATURES` per vessel."""
    stay_hours = when(
        expr("departure > arrival"), hours_between("arrival", "departure")
    )
    log_stay = log1p(stay_hours).cast("decimal(8,5)")
    return (
        with_city(calls, terminals)
        .groupBy("vessel_id", "city")
        .agg(
            count("*").alias("calls"),
            count(log_stay).alias("stays"),
            F.sum(log_stay).alias("log_stay"),
            to_date(F.min("arrival")).alias("first_day"),
            to_date(F.max("arrival")).alias("last_day"),
        )
        .groupBy("vessel_id")
        .agg(
            *(
                expr(feature_sql).alias(name)
                for name, feature_sql in CALL_FEATURES.items()
            )
        )
    )


def classify_service_vessels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on labelled vessels and predict the service craft probability of every vessel with calls."""
    calls, terminals, labels = read_tables(
        spark, data_dir, CALLS, TERMINALS, VESSEL_LABELS
    )
    vessels = checkpointed(
        build_call_features(calls, terminals)
        .join(resolve_labels(labels), "vessel_id", "left")
        .withColumn("held_out", expr("right(vessel_id, 1)").isin(*HOLDOUT_DIGITS))
    )
    model = fit_logistic(
        vessels.filter("known_label IS NOT NULL AND NOT held_out"),
        list(CALL_FEATURES),
        col("known_label"),
    )
    return vessels.select(
        "vessel_id",
        "known_label",
        "held_out",
        model.probability().alias("service_score"),
    )
