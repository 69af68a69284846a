"""Logistic regression that returns the fitted model as a column expression."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Coefficients are rounded because their last digits depend on the order in which tasks finish.
_DECIMALS = 6
# The L2 penalty has the weight of this many rows, so it only matters for small inputs.
_PENALTY_ROWS = 5.0
_MAX_LOG_ODDS = 10.0


def fit_probability(train_df: DataFrame, features: Sequence[str], label: str) -> Column:
    """Fit a model on ``features`` and return an expression for the probability of a true ``label``.

    The result is strictly between 0 and 1. If either class is missing, it falls back to the
    smoothed positive rate. ``train_df`` is scanned several times.
    """
    n_rows, n_positives = train_df.agg(F.count("*"), F.count_if(label)).first()
    if n_positives in (0, n_rows):
        return F.lit((n_positives + 1) / (n_rows + 2))

    examples = VectorAssembler(
        inputCols=list(features), outputCol="features"
    ).transform(train_df)
    estimator = LogisticRegression(
        regParam=_PENALTY_ROWS / n_rows, maxIter=50, tol=1e-5
    )
    model = estimator.fit(
        examples.select("features", F.col(label).cast("double").alias("label"))
    )

    log_odds = F.lit(round(model.intercept, _DECIMALS))
    for name, coefficient in zip(features, model.coefficients.toArray(), strict=True):
        log_odds += F.col(name) * round(float(coefficient), _DECIMALS)
    clipped_log_odds = F.greatest(
        F.lit(-_MAX_LOG_ODDS), F.least(log_odds, F.lit(_MAX_LOG_ODDS))
    )
    return 1 / (1 + F.exp(-clipped_log_odds))
