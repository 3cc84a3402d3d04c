"""Linear and logistic regressions, fitted by MLlib and applied as plain column expressions.

Rows are first binned by their rounded features into weighted examples. The input is therefore
scanned once, regardless of the number of iterations, and every row still contributes to the fit.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, exp, expr, lit

from quaywatch.session import checkpointed

# Features are logarithms or proportions, so this bin width is well below the noise level.
FEATURE_STEP = 0.02

# A small ridge penalty keeps the coefficients finite for constant, collinear or perfectly separating features.
RIDGE_PENALTY = 1e-3

# Distributed floating-point sums vary slightly between runs; weights are rounded well above that error.
WEIGHT_DECIMALS = 6


@dataclass(frozen=True)
class LinearModel:
    """An intercept and a weight for each feature column."""

    intercept: float
    weights: dict[str, float] = field(default_factory=dict)

    def value(self) -> Column:
        """Return the linear predictor: the intercept plus the weighted sum of the features."""
        return sum(
            (col(name) * weight for name, weight in self.weights.items()),
            lit(self.intercept),
        )

    def probability(self) -> Column:
        """Convert the linear predictor from log-odds to a probability."""
        return 1 / (1 + exp(-self.value()))


def fit_least_squares(
    df: DataFrame, features: Sequence[str], target: Column
) -> LinearModel:
    """Fit a decimal target. A constant target gives an intercept-only model, with intercept 0 for empty input."""
    examples = _aggregate_examples(df, features, target)
    min_label, max_label = examples.selectExpr("min(label)", "max(label)").first()
    return (
        LinearModel(min_label or 0.0)
        if min_label == max_label
        else _fit(examples, features, "gaussian")
    )


def fit_logistic(
    df: DataFrame, features: Sequence[str], outcome: Column
) -> LinearModel:
    """Fit a boolean outcome. A constant positive rate gives an intercept-only model of the smoothed log-odds."""
    examples = _aggregate_examples(df, features, outcome.cast("int"))
    label_varies, positives, negatives = examples.selectExpr(
        "min(label) < max(label)",
        "round(sum(weight * label))",
        "round(sum(weight * (1 - label)))",
    ).first()
    return (
        _fit(examples, features, "binomial")
        if label_varies
        else LinearModel(math.log1p(positives or 0) - math.log1p(negatives or 0))
    )


def _aggregate_examples(
    df: DataFrame, features: Sequence[str], label: Column
) -> DataFrame:
    """Group rows by rounded features, with the row count as ``weight`` and the mean target as ``label``."""
    binned_features = (
        expr(f"rint({feature} / {FEATURE_STEP}D) * {FEATURE_STEP}D AS {feature}")
        for feature in features
    )
    bins = df.groupBy(*binned_features).agg(
        count("*").alias("weight"), F.sum(label).cast("double").alias("total")
    )
    vector = array_to_vector(array(*features)).alias("features")
    return checkpointed(bins.select(vector, "weight", expr("total / weight AS label")))


def _fit(examples: DataFrame, features: Sequence[str], family: str) -> LinearModel:
    regression = GeneralizedLinearRegression(
        family=family, weightCol="weight", regParam=RIDGE_PENALTY, tol=1e-3
    )
    model = regression.fit(examples)
    weights = {
        name: round(float(weight), WEIGHT_DECIMALS)
        for name, weight in zip(features, model.coefficients)
    }
    return LinearModel(round(model.intercept, WEIGHT_DECIMALS), weights)
