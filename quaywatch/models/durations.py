"""Predict stay and wait durations from the vessel, terminal and start time.

Each vessel, terminal, weekday and hour is target-encoded as an *effect*: the deviation of its past log
durations from the global mean, shrunk toward zero for small samples. A regression then combines
the four effects. Levels unseen in training have zero effect, so every row gets a prediction.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import asdict
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, exp, expr, isnotnull, log

from quaywatch.functions.times import hours_between, timestamp_literal, longer_than
from quaywatch.models.linear import LinearModel, fit_least_squares, fit_logistic
from quaywatch.operators.calls import filter_terminal_calls
from quaywatch.operators.joins import broadcast_if_small
from quaywatch.operators.visits import detect_waits
from quaywatch.reports.visits import read_zone_segments
from quaywatch.rules import OVERSTAY_THRESHOLD, SIGNAL_GAP_THRESHOLD
from quaywatch.session import checkpointed
from quaywatch.sources.inputs import read_table
from quaywatch.sources.schemas import CALLS, TableSpec
from quaywatch.sources.tables import Table
from quaywatch.sources.warehouse import Warehouse

# A saved model is a table of effects, which grows with the fleet, with the regression in its ``marks`` metadata.
_EFFECTS_SCHEMA = "factor STRING, level STRING, examples BIGINT, deviation DOUBLE"
STAY_MODEL = TableSpec("stay_model", _EFFECTS_SCHEMA)
OVERSTAY_MODEL = TableSpec("overstay_model", _EFFECTS_SCHEMA)
WAIT_MODEL = TableSpec("wait_model", _EFFECTS_SCHEMA)

FACTORS = {
    "vessel": "vessel_id",
    "terminal": "zone_code",
    "weekday": "weekday(start)",
    "hour": "hour(start)",
}

# Smoothing prior: each level gets this many pseudo-observations at the global mean.
PRIOR_EXAMPLES = 3

# Clip log durations at this many standard deviations: calls closed by a much later visit are data errors.
CLIP_DEVIATIONS = 3

# Train/test split dates for the standard dataset.
CALLS_SPLIT = datetime(2025, 12, 1)
WAITS_SPLIT = datetime(2026, 3, 9)


def call_periods(calls: DataFrame) -> DataFrame:
    """Convert terminal calls to *periods*, the model input: a vessel and zone with a ``start`` and ``end``."""
    return filter_terminal_calls(calls).withColumnsRenamed(
        {"arrival": "start", "departure": "end"}
    )


def wait_periods(segments: DataFrame) -> DataFrame:
    """Return periods for the waits during which a vessel stayed in signal range until it entered a terminal."""
    return (
        detect_waits(segments, max_silence=SIGNAL_GAP_THRESHOLD)
        .filter(
            isnotnull("next_zone_code")
            & ~longer_than("last_heard", "wait_end", SIGNAL_GAP_THRESHOLD)
        )
        .selectExpr(
            "vessel_id",
            "next_zone_code AS zone_code",
            "wait_start AS start",
            "wait_end AS end",
        )
    )


def filter_starting_from(periods: DataFrame, cutoff: datetime) -> DataFrame:
    """Return the periods that start at or after ``cutoff``."""
    return periods.filter(col("start") >= timestamp_literal(cutoff))


def train_duration(model: Table, periods: DataFrame, until: datetime) -> None:
    """Train and publish a duration model using the periods that ended before ``until``."""
    _train_and_publish(
        model,
        periods,
        until,
        lambda df: fit_least_squares(df, list(FACTORS), col("log_hours")),
    )


def train_exceedance(
    model: Table,
    periods: DataFrame,
    until: datetime,
    limit: timedelta = OVERSTAY_THRESHOLD,
) -> None:
    """Train and publish a model of the probability that a period lasts longer than ``limit``."""
    _train_and_publish(
        model,
        periods,
        until,
        lambda df: fit_logistic(df, list(FACTORS), longer_than("start", "end", limit)),
    )


def with_predicted_hours(model: Table, periods: DataFrame) -> DataFrame:
    """Add ``predicted_hours`` using a saved duration model. The ``end`` column is not required."""
    features_df, regression = _load_model_and_features(model, periods)
    return features_df.select(
        *periods.columns, exp(regression.value()).alias("predicted_hours")
    )


def with_exceedance_risk(model: Table, periods: DataFrame) -> DataFrame:
    """Add ``risk`` using a saved exceedance model. The ``end`` column is not required."""
    features_df, regression = _load_model_and_features(model, periods)
    return features_df.select(*periods.columns, regression.probability().alias("risk"))


def predict_stay_hours(
    spark: SparkSession, data_dir: str, split: datetime = CALLS_SPLIT
) -> DataFrame:
    """Train on the calls completed before ``split`` and predict the stay duration of every later arrival."""
    calls = call_periods(read_table(spark, data_dir, CALLS))
    model = Warehouse.scratch(spark).table(STAY_MODEL)
    train_duration(model, calls, split)
    predictions = with_predicted_hours(model, filter_starting_from(calls, split))
    return predictions.select(
        "call_id",
        hours_between("start", "end").alias("actual_hours"),
        "predicted_hours",
    )


def predict_overstay_risk(
    spark: SparkSession, data_dir: str, split: datetime = CALLS_SPLIT
) -> DataFrame:
    """Train on the calls completed before ``split`` and predict the overstay risk of every later arrival."""
    calls = call_periods(read_table(spark, data_dir, CALLS))
    model = Warehouse.scratch(spark).table(OVERSTAY_MODEL)
    train_exceedance(model, calls, split)
    predictions = with_exceedance_risk(model, filter_starting_from(calls, split))
    return predictions.select(
        "call_id",
        longer_than("start", "end", OVERSTAY_THRESHOLD).alias("overstay"),
        "risk",
    )


def predict_anchorage_wait(
    spark: SparkSession, data_dir: str, split: datetime = WAITS_SPLIT
) -> DataFrame:
    """Train on the waits that ended before ``split`` and predict the duration of every later wait."""
    periods = checkpointed(wait_periods(read_zone_segments(spark, data_dir)))
    model = Warehouse.scratch(spark).table(WAIT_MODEL)
    train_duration(model, periods, split)
    return with_predicted_hours(model, filter_starting_from(periods, split)).select(
        "vessel_id",
        col("start").alias("wait_start"),
        "zone_code",
        hours_between("start", "end").alias("actual_hours"),
        "predicted_hours",
    )


def _train_and_publish(
    model: Table,
    periods: DataFrame,
    until: datetime,
    fit: Callable[[DataFrame], LinearModel],
) -> None:
    # Sum logarithms as decimals so that the effects do not depend on partitioning.
    completed_periods = periods.filter(
        expr("end > start") & (col("end") < timestamp_literal(until))
    ).withColumn("log_hours", log(hours_between("start", "end")).cast("decimal(8,5)"))
    mean, stddev = completed_periods.selectExpr(
        "coalesce(avg(log_hours), 0)", "coalesce(round(stddev_pop(log_hours), 2), 0)"
    ).first()
    max_deviation = CLIP_DEVIATIONS * stddev
    examples = completed_periods.withColumn(
        "own_deviation",
        expr(
            f"CAST(least(greatest(log_hours - ({mean:f}), -{max_deviation}), {max_deviation}) AS DECIMAL(8,5))"
        ),
    ).withColumn("log_hours", col("own_deviation") + mean)

    stack_args = ", ".join(
        f"'{factor}', string({level_sql})" for factor, level_sql in FACTORS.items()
    )
    effects = checkpointed(
        examples.selectExpr(
            "own_deviation", f"stack({len(FACTORS)}, {stack_args}) AS (factor, level)"
        )
        .groupBy("factor", "level")
        .agg(
            count("*").alias("examples"),
            expr("double(sum(own_deviation)) AS deviation"),
        )
    )
    regression = fit(
        _with_factor_effects(examples, broadcast_if_small(effects), leave_own_out=True)
    )
    model.publish(
        effects, {"regression": asdict(regression), "trained_until": until.isoformat()}
    )


def _load_model_and_features(
    model: Table, periods: DataFrame
) -> tuple[DataFrame, LinearModel]:
    snapshot = model.current()
    if "regression" not in snapshot.marks:
        raise LookupError(f"{model.spec.name} has not been trained")
    return _with_factor_effects(
        periods, snapshot.read(), leave_own_out=False
    ), LinearModel(**snapshot.marks["regression"])


def _with_factor_effects(
    periods: DataFrame, effects: DataFrame, leave_own_out: bool
) -> DataFrame:
    """Add an effect column per factor. Training rows use leave-one-out encoding to avoid target leakage."""
    excluded_deviation, excluded_count = (
        ("own_deviation", 1) if leave_own_out else ("0", 0)
    )
    effect = expr(
        f"coalesce((deviation - {excluded_deviation}) / (examples - {excluded_count} + {PRIOR_EXAMPLES}), 0)"
    )
    for factor, level_sql in FACTORS.items():
        factor_effects = effects.filter(col("factor") == factor)
        joined = periods.join(
            factor_effects, expr(f"string({level_sql}) = level"), "left"
        )
        periods = joined.select(*periods.columns, effect.alias(factor))
    return periods
