"""Repeat purchase prediction, used to target buyers at risk of churning."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlake.feeds import ORDERS, SESSIONS
from cartlake.functions.times import DAY, to_micros, micros_between, midnight, utc_date
from cartlake.models import TRAINING_END
from cartlake.models.logistic import fit_probability
from cartlake.operators.cleaning import filter_timestamped
from cartlake.operators.frames import union_all
from cartlake.session import materialize
from cartlake.sources.extract import Extract


def predict_reorder_probability(
    orders: DataFrame,
    views: DataFrame,
    cutoff: date,
    horizon: timedelta = timedelta(days=28),
) -> DataFrame:
    """Predict each existing buyer's ``probability`` of ordering within ``horizon`` of ``cutoff``.

    The model is trained on a snapshot from one horizon earlier, so all its labels are known by the
    cutoff. ``ordered_again`` holds the actual outcome, for evaluation.
    """
    events = union_all(
        [
            filter_timestamped(orders).select(
                "user_id", "timestamp", F.col("timestamp").alias("ordered_at")
            ),
            filter_timestamped(views).select("user_id", "timestamp"),
        ]
    )
    daily_activity = materialize(
        events.groupBy("user_id", utc_date("timestamp").alias("day")).agg(
            F.max("timestamp").alias("seen_at"), F.max("ordered_at").alias("ordered_at")
        )
    )
    train_df = materialize(
        _build_buyer_snapshot(cutoff - horizon, daily_activity, horizon)
    )
    probability = fit_probability(
        train_df, list(_build_features(cutoff, horizon)), "ordered_again"
    )
    return _build_buyer_snapshot(cutoff, daily_activity, horizon).select(
        "user_id", "last_order_at", "ordered_again", probability.alias("probability")
    )


def _build_buyer_snapshot(
    as_of: date, daily_activity: DataFrame, horizon: timedelta
) -> DataFrame:
    """Build point-in-time features and the label for each user who ordered before ``as_of``."""
    in_horizon = (F.col("day") >= as_of) & (F.col("day") < as_of + horizon)
    buyers = daily_activity.groupBy("user_id").agg(
        _latest_before(as_of, "ordered_at").alias("last_order_at"),
        F.bool_or(in_horizon & F.isnotnull("ordered_at")).alias("ordered_again"),
        *[
            F.log1p(feature).alias(name)
            for name, feature in _build_features(as_of, horizon).items()
        ],
    )
    return buyers.where(F.isnotnull("last_order_at"))


def _build_features(as_of: date, horizon: timedelta) -> dict[str, Column]:
    """Build recency and exponentially decayed frequency features over the full history."""

    def days_since(event_col: str) -> Column:
        return micros_between(
            _latest_before(as_of, event_col), midnight(as_of)
        ) / to_micros(DAY)

    def decayed_day_count(event_col: str, half_life: timedelta) -> Column:
        age = F.datediff(F.lit(as_of), "day")
        weight = F.when(
            (age > 0) & F.isnotnull(event_col), F.pow(0.5, age / (half_life / DAY))
        )
        # Sum as decimals so the result does not depend on row order.
        return F.sum(weight.otherwise(0).cast("decimal(8, 7)"))

    return {
        "days_since_order": days_since("ordered_at"),
        "days_since_seen": days_since("seen_at"),
        "recent_order_days": decayed_day_count("ordered_at", horizon / 2),
        "recent_active_days": decayed_day_count("seen_at", horizon / 2),
        "order_days": decayed_day_count("ordered_at", 1.5 * horizon),
        "active_days": decayed_day_count("seen_at", 1.5 * horizon),
    }


def _latest_before(as_of: date, event_col: str) -> Column:
    return F.max(F.when(F.col("day") < as_of, F.col(event_col)))


def repeat_purchase_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict repeat purchases in the extract's last four weeks, alongside actual outcomes."""
    extract = Extract(spark, data_dir)
    return predict_reorder_probability(
        extract.clean(ORDERS), extract.clean(SESSIONS), TRAINING_END
    )
