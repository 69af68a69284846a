"""Approximate aggregations using fixed-size sketches, for metrics costly to compute exactly."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlake.feeds import ORDERS, SESSIONS
from cartlake.functions.times import utc_date
from cartlake.operators.cleaning import filter_timestamped, filter_finite_amounts
from cartlake.operators.frames import union_all
from cartlake.session import materialize, shuffle_partitions
from cartlake.sources.extract import Extract

# 2^14 registers give a standard error of 0.8% in at most 16 kB.
_HLL_REGISTER_BITS = 14
# The quantile rank error is at most 1/2000 of the row count.
_QUANTILE_ACCURACY = 2000
# A sketch of this size has a count error under 0.02% of its rows, and a user outside its top k
# accounts for at most another 0.02%. _COUNT_ERROR covers both.
_MAX_TRACKED_USERS = 20_000
_MAX_TOP_USERS = 5_000
_COUNT_ERROR = 0.0005


def active_users(
    orders: DataFrame, views: DataFrame, periods: Sequence[int] = (1, 7, 28)
) -> DataFrame:
    """Count events per UTC date and estimate active users in rolling windows of ``periods`` days.

    Events are scanned once into daily HyperLogLog sketches, which are merged for longer windows.
    """
    # Ids are hashed first because the sketch would skip an empty string.
    user_hash = F.xxhash64("user_id").alias("user")
    events = union_all(
        filter_timestamped(df).select("timestamp", user_hash) for df in (orders, views)
    )
    daily_sketches = events.groupBy(utc_date("timestamp").alias("day")).agg(
        F.count("*").alias("events"),
        F.hll_sketch_agg("user", _HLL_REGISTER_BITS).alias("users"),
    )

    def when_in_period(period: int, name: str) -> Column:
        return F.when(F.col("age") < period, F.col(name))

    estimates = [
        F.hll_sketch_estimate(F.hll_union_agg(when_in_period(period, "users"))).alias(
            f"users_{period}d"
        )
        for period in periods
    ]
    return (
        daily_sketches.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.lit(max(periods) - 1)))
        )
        .groupBy(F.date_add("day", "age").alias("activity_date"))
        .agg(F.sum(when_in_period(1, "events")).alias("event_count"), *estimates)
        .where(F.isnotnull("event_count"))
    )


def estimate_amount_quantiles(
    orders: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute approximate amount percentiles per product, with the exact count, min and max."""
    fractions = [pct / 100 for pct in percentiles]
    estimates = F.percentile_approx("amount", fractions, _QUANTILE_ACCURACY)
    return (
        filter_finite_amounts(orders)
        .groupBy("product_id")
        .agg(
            F.count("*").alias("order_count"),
            F.min("amount").alias("min_amount"),
            F.max("amount").alias("max_amount"),
            *[
                estimates[index].alias(f"p{pct}")
                for index, pct in enumerate(percentiles)
            ],
        )
    )


def find_heavy_users(df: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Find all users with at least ``min_share`` of the rows, in one scan without shuffling rows.

    Each task builds a frequent-items sketch. The sketches are merged in groups, so that no task
    has to merge them all, and the top-k counts are then summed across groups.
    """
    merge_group = F.pmod(F.spark_partition_id(), shuffle_partitions(df.sparkSession))
    top_users = F.expr(f"approx_top_k(user_id, {_MAX_TOP_USERS}, {_MAX_TRACKED_USERS})")
    groups = materialize(
        df.where(F.isnotnull("user_id"))
        .select("user_id", merge_group.alias("merge_group"))
        .groupBy("merge_group")
        .agg(top_users.alias("leaders"), F.count("*").alias("rows"))
    )
    return (
        groups.select(F.inline("leaders"))
        .groupBy(F.col("item").alias("user_id"))
        .agg(F.sum("count").alias("estimated_rows"))
        .withColumn("total_rows", groups.agg(F.sum("rows")).scalar())
        .where(
            F.col("estimated_rows") >= F.col("total_rows") * (min_share - _COUNT_ERROR)
        )
    )


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, 7-day and 28-day active users for the extract."""
    extract = Extract(spark, data_dir)
    return active_users(extract.clean(ORDERS), extract.clean(SESSIONS))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of each product's order amounts."""
    return estimate_amount_quantiles(Extract(spark, data_dir).clean(ORDERS))


def approx_heavy_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which users account for at least 0.5% of the raw page views."""
    return find_heavy_users(Extract(spark, data_dir).bronze[SESSIONS].read())
