"""Shared feature preprocessing, training and scoring helpers for the supervised models."""

from collections.abc import Mapping

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statmarts.functions.numbers import ColumnOrName

# Birth years are sometimes missing or off by a century; those ages are imputed with the baseline.
PLAUSIBLE_AGES = (16, 50)
BASELINE_AGE = 28

# Smoothing pseudo-count: the number of at-bats or outs at the prior rate added to every record.
PRIOR_TRIALS = 200


def non_negative_count(count: ColumnOrName) -> Column:
    """Replace unknown (null or negative) counts with 0."""
    return F.greatest(count, F.lit(0))


def clamp(value: ColumnOrName, low: float, high: float) -> Column:
    """Clamp a value to the range ``[low, high]``, returning ``low`` for nulls."""
    return F.least(F.greatest(value, F.lit(low)), F.lit(high))


def smoothed_rate(
    count: ColumnOrName, trials: ColumnOrName, prior_rate: float
) -> Column:
    """Shrink a rate toward ``prior_rate`` to reduce noise from small samples."""
    rate = (non_negative_count(count) + PRIOR_TRIALS * prior_rate) / (
        non_negative_count(trials) + PRIOR_TRIALS
    )
    return clamp(rate, 0, 1)


def centered_age() -> Column:
    """Return the player's age in ``yearid`` minus the baseline, or 0 if missing or implausible."""
    age = F.col("yearid") - F.col("birthyear")
    return F.when(age.between(*PLAUSIBLE_AGES), age - BASELINE_AGE).otherwise(0)


def fit_linear_predictor(
    estimator: LinearRegression | LogisticRegression,
    train_df: DataFrame,
    features: Mapping[str, Column],
    label: Column,
    weight: Column | float = 1.0,
) -> Column | None:
    """Fit a linear model and return its score expression, or ``None`` if ``train_df`` is empty.

    Scoring with a column expression keeps predictions in codegen and avoids building feature vectors.
    """
    feature_columns = [feature.cast("double") for feature in features.values()]
    examples = train_df.select(
        array_to_vector(F.array(*feature_columns)).alias("features"),
        label.cast("double").alias("label"),
        F.lit(weight).alias("weight"),
    )
    if train_df.isEmpty():
        return None
    model = estimator.setWeightCol("weight").fit(examples)
    weighted_terms = (
        float(coef) * feature
        for coef, feature in zip(model.coefficients.toArray(), feature_columns)
    )
    return sum(weighted_terms, F.lit(model.intercept))
