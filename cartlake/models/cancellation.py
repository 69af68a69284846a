"""Order cancellation risk model."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartlake.feeds import ORDERS
from cartlake.functions.counts import status_flag
from cartlake.functions.times import hour_of_day, midnight
from cartlake.models import TRAINING_END
from cartlake.models.logistic import fit_probability
from cartlake.operators.cleaning import filter_timestamped, filter_finite_amounts
from cartlake.operators.skew import SaltedRows
from cartlake.session import materialize
from cartlake.sources.extract import Extract

_FOLDS = 5
_SCORING_FOLD = -1
# Smoothing strength: a user's or product's cancellation rate gets half weight at this many orders.
_PRIOR_ORDERS = 20
_DAY_PARTS = ("night", "morning", "afternoon")


def predict_cancellation_risk(orders: DataFrame, cutoff: date) -> DataFrame:
    """Train on orders before ``cutoff`` and predict ``cancel_probability`` for the rest.

    The model is a logistic regression on the amount, the time of day, and the out-of-fold
    cancellation rates of the user and product. A scored order's status is only passed through.
    """
    is_training = F.col("timestamp") < midnight(cutoff)
    is_cancelled = status_flag("status", "cancelled")
    fold = F.when(is_training, F.pmod(F.hash("order_id"), _FOLDS)).otherwise(
        _SCORING_FOLD
    )
    day_part = F.floor(hour_of_day("timestamp") / 6)
    examples = materialize(
        filter_timestamped(filter_finite_amounts(orders)).select(
            "order_id",
            "user_id",
            "product_id",
            is_cancelled.alias("is_cancelled"),
            F.when(is_training, is_cancelled).alias("label"),
            fold.alias("fold"),
            F.log1p("amount").alias("log_amount"),
            *[
                (day_part == i).cast("double").alias(name)
                for i, name in enumerate(_DAY_PARTS)
            ],
        )
    )
    n_labelled, n_cancelled = examples.agg(
        F.count("label"), F.count_if("label")
    ).first()
    overall_rate = (n_cancelled + 1) / (n_labelled + 2)
    for key in ("user_id", "product_id"):
        examples = materialize(_target_encode(examples, key, overall_rate))

    features = ["log_amount", *_DAY_PARTS, "user_id_record", "product_id_record"]
    probability = fit_probability(
        examples.where(F.col("fold") != _SCORING_FOLD), features, "label"
    )
    holdout = examples.where(F.col("fold") == _SCORING_FOLD)
    return holdout.select(
        "order_id", "is_cancelled", probability.alias("cancel_probability")
    )


def _target_encode(examples: DataFrame, key: str, overall_rate: float) -> DataFrame:
    """Replace ``key`` with its smoothed out-of-fold log odds of cancellation.

    Excluding an order's own fold prevents target leakage.
    """

    def sum_out_of_fold(name: str) -> Column:
        return F.sum(name).over(Window.partitionBy(key)) - F.col(name)

    fold_counts = examples.groupBy(key, "fold").agg(
        F.count("label").alias("orders"), F.count_if("label").alias("cancelled")
    )
    cancelled = sum_out_of_fold("cancelled") + _PRIOR_ORDERS * overall_rate
    completed = sum_out_of_fold("orders") + _PRIOR_ORDERS - cancelled
    encodings = fold_counts.select(
        key, "fold", F.log(cancelled / completed).alias(f"{key}_record")
    )
    return (
        SaltedRows(examples, [key, "fold"], spread_by="order_id")
        .join(encodings)
        .drop(key)
    )


def cancellation_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the extract's last four weeks of orders with a model trained on the earlier weeks."""
    return predict_cancellation_risk(
        Extract(spark, data_dir).clean(ORDERS), TRAINING_END
    )
