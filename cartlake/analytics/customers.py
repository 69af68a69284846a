"""Customer RFM scoring and cohort retention."""

from datetime import date
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartlake.analytics import DEFAULT_REPORTING_DATE
from cartlake.feeds import ORDERS
from cartlake.functions.money import sum_money, as_cents, money_to_double
from cartlake.functions.times import utc_date
from cartlake.operators.cleaning import (
    filter_before_date,
    filter_timestamped,
    filter_finite_amounts,
)
from cartlake.operators.frames import group_count
from cartlake.operators.quantiles import column_quantiles
from cartlake.session import materialize
from cartlake.sources.extract import Extract


def compute_rfm_scores(orders: DataFrame, as_of: date, levels: int = 5) -> DataFrame:
    """Score each buyer from 1 to ``levels`` on recency, frequency and spend before ``as_of``.

    A score is ``1 + floor(levels * worse / buyers)``, where ``worse`` counts the buyers ranked
    strictly lower. That equals 1 plus the number of quantile cutoffs the buyer exceeds, so
    comparing against a few cutoffs avoids three global sorts.
    """
    buyers = materialize(
        filter_before_date(filter_finite_amounts(orders), as_of)
        .groupBy("user_id")
        .agg(
            F.datediff(F.lit(as_of), utc_date(F.max("timestamp"))).alias(
                "recency_days"
            ),
            F.count("*").alias("frequency"),
            money_to_double(sum_money(as_cents("amount"))).alias("monetary"),
        )
    )
    metrics = {
        "r_score": -F.col("recency_days"),
        "f_score": F.col("frequency"),
        "m_score": F.col("monetary"),
    }
    cutoffs = column_quantiles(
        buyers, metrics, [Fraction(level, levels) for level in range(1, levels)]
    )

    def compute_score(name: str) -> Column:
        return sum(
            [(metrics[name] > cutoff).cast("int") for cutoff in cutoffs[name]], F.lit(1)
        )

    return buyers.withColumns({name: compute_score(name) for name in metrics})


def compute_weekly_retention(orders: DataFrame) -> DataFrame:
    """Compute weekly buyer retention, with cohorts defined by the week of the first order."""
    user_weeks = (
        filter_timestamped(orders)
        .select("user_id", utc_date("timestamp", "week").alias("week"))
        .distinct()
    )
    user_weeks = user_weeks.withColumn(
        "cohort_week", F.min("week").over(Window.partitionBy("user_id"))
    )
    weeks_since = (
        (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_since")
    )
    cohort_size = F.max("active_users").over(Window.partitionBy("cohort_week"))
    return (
        group_count(user_weeks, "cohort_week", weeks_since, name="active_users")
        .withColumn("cohort_size", cohort_size)
        .withColumn("retention", F.col("active_users") / F.col("cohort_size"))
    )


def user_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each buyer's RFM scores as of the default reporting date."""
    return compute_rfm_scores(
        Extract(spark, data_dir).clean(ORDERS), DEFAULT_REPORTING_DATE
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the retention of each weekly buyer cohort in the extract."""
    return compute_weekly_retention(Extract(spark, data_dir).clean(ORDERS))
