"""Shared helpers for the supervised models: fit on the training set and score all wells."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    exp,
    greatest,
    least,
    lit,
    xxhash64,
)

from wellbook.functions.numbers import finite_or_null, null_to_zero

log = logging.getLogger(__name__)

HOLDOUT_MODULUS = 5


def is_held_out() -> Column:
    """Return whether a well is in the holdout set, which is scored but never used for training."""
    numeric_id = coalesce(col("idpozo").try_cast("bigint"), xxhash64("idpozo"))
    return numeric_id % HOLDOUT_MODULUS == 0


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp a value to ``[low, high]``, treating null and non-finite values as 0."""
    return least(
        greatest(null_to_zero(finite_or_null(value.cast("double"))), lit(low)),
        lit(high),
    )


def linear_estimate(
    wells: DataFrame, features: Sequence[str], label: Column, prior: float
) -> Column:
    """Fit a ridge regression on the training wells and return its prediction as an expression."""
    training_df, count, _ = _prepare_training_data(wells, features, label)
    if not count:
        log.warning(
            "There is no labelled training well, so every estimate is %s", prior
        )
        return lit(prior)
    model = LinearRegression(regParam=1 / count, solver="normal").fit(training_df)
    return _linear_term(features, model.coefficients, model.intercept)


def probability_estimate(
    wells: DataFrame, features: Sequence[str], label: Column
) -> Column:
    """Fit a logistic regression on the training wells and return its probability expression."""
    training_df, count, positive_rate = _prepare_training_data(wells, features, label)
    if positive_rate in (None, 0, 1):
        log.warning(
            "The %d training wells do not show both outcomes, so no model is fitted",
            count,
        )
        return lit(((positive_rate or 0) * count + 1) / (count + 2))
    model = LogisticRegression(regParam=1 / count, maxIter=30, tol=1e-4).fit(
        training_df
    )
    return 1 / (1 + exp(-_linear_term(features, model.coefficients, model.intercept)))


def _prepare_training_data(
    wells: DataFrame, features: Sequence[str], label: Column
) -> tuple[DataFrame, int, float | None]:
    """Return the labelled training set as MLlib input, with its row count and mean label."""
    labelled = wells.withColumn("label", finite_or_null(label.cast("double")))
    training_df = labelled.filter(~is_held_out() & col("label").isNotNull())
    count, mean_label = training_df.agg(F.count("*"), avg("label")).first()
    assembled = VectorAssembler(
        inputCols=list(features), outputCol="features"
    ).transform(training_df)
    return assembled.select("features", "label"), count, mean_label


def _linear_term(
    features: Sequence[str], weights: Sequence[float], intercept: float
) -> Column:
    terms = (
        col(name) * float(weight)
        for name, weight in zip(features, weights, strict=True)
    )
    return sum(terms, lit(float(intercept)))
