"""Linear models trained with MLlib and scored as native column expressions."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_RIDGE = 1e-3
# Partial sums are merged in nondeterministic order. Rounding the weights removes the resulting
# floating-point noise, so that predictions are reproducible.
_WEIGHT_DECIMALS = 6


def fit_linear(
    train_df: DataFrame,
    features: Sequence[str],
    label: Column,
    weight: Column | None = None,
) -> Column:
    """Fit a ridge regression and return its prediction column, or zero if ``train_df`` is empty."""
    samples = _to_training_data(
        train_df, features, label, F.lit(1.0) if weight is None else weight
    )
    if samples.isEmpty():
        return F.lit(0.0)
    model = LinearRegression(regParam=_RIDGE, solver="normal", weightCol="weight").fit(
        samples
    )
    return _linear_combination(model.intercept, model.coefficients, features)


def fit_logistic(
    train_df: DataFrame, features: Sequence[str], label: Column
) -> Column | None:
    """Fit a logistic regression and return its probability column; None if a class is missing."""
    samples = _to_training_data(train_df, features, label, F.lit(1.0))
    if tuple(samples.agg(F.min("label"), F.max("label")).first()) != (0, 1):
        return None
    model = LogisticRegression(regParam=_RIDGE, tol=1e-4).fit(samples)
    return 1 / (
        1 + F.exp(-_linear_combination(model.intercept, model.coefficients, features))
    )


def _to_training_data(
    df: DataFrame, features: Sequence[str], label: Column, weight: Column
) -> DataFrame:
    return df.select(
        array_to_vector(F.array(*features)).alias("features"),
        label.cast("double").alias("label"),
        weight.alias("weight"),
    )


def _linear_combination(
    intercept: float, weights: Sequence[float], features: Sequence[str]
) -> Column:
    total = F.lit(round(intercept, _WEIGHT_DECIMALS))
    for weight, name in zip(weights, features):
        total += round(float(weight), _WEIGHT_DECIMALS) * F.col(name)
    return total
