"""Revenue and traffic over time, for dashboards.

Revenue includes cancelled orders and excludes orders without a timestamp or a finite amount.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlake.feeds import ORDERS, SESSIONS
from cartlake.functions.counts import conditional_count, status_flag
from cartlake.functions.money import sum_money, as_money, sum_amounts, money_to_double
from cartlake.functions.times import day_of_week, hour_of_day, utc_date
from cartlake.operators.cleaning import filter_timestamped, filter_finite_amounts
from cartlake.operators.frames import union_all
from cartlake.sources.extract import Extract


def compute_daily_revenue(orders: DataFrame) -> DataFrame:
    """Compute orders, buyers and revenue per UTC date, with 7-day rolling and lagged revenue."""
    delivered_amount = F.when(status_flag("status", "delivered"), F.col("amount"))
    daily_totals = (
        filter_timestamped(filter_finite_amounts(orders))
        .groupBy(utc_date("timestamp").alias("day"))
        .agg(
            F.count("*").alias("order_count"),
            F.count_distinct("user_id").alias("buyers"),
            conditional_count("status", "cancelled").alias("cancelled_count"),
            sum_amounts("amount").alias("revenue"),
            sum_amounts(delivered_amount).alias("delivered_revenue"),
        )
    )

    def get_lagged_value(lag_days: int, name: str) -> Column:
        return F.max(F.when(F.col("age") == lag_days, F.col(name)))

    # Explode each day to the dates whose lookback includes it, to avoid a single-partition window.
    return (
        daily_totals.withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(7))))
        .groupBy(F.date_add("day", "age").alias("order_date"))
        .agg(
            *[
                get_lagged_value(0, name).alias(name)
                for name in daily_totals.drop("day").columns
            ],
            sum_amounts(F.when(F.col("age") < 7, F.col("revenue"))).alias("revenue_7d"),
            get_lagged_value(7, "revenue").alias("revenue_week_before"),
        )
        .where(F.isnotnull("order_count"))
    )


def compute_revenue_cube(orders: DataFrame) -> DataFrame:
    """Compute a cube of orders, exact distinct buyers and revenue by month, product and status.

    A null dimension means "all". The cube expands each order into eight grouping sets, so amounts
    are converted first.
    """
    facts = filter_timestamped(filter_finite_amounts(orders)).select(
        utc_date("timestamp", "month").alias("order_month"),
        "product_id",
        "status",
        "user_id",
        as_money("amount").alias("amount"),
    )
    return facts.cube("order_month", "product_id", "status").agg(
        F.count("*").alias("order_count"),
        F.count_distinct("user_id").alias("buyers"),
        money_to_double(sum_money("amount")).alias("revenue"),
    )


def compute_activity_by_hour_of_week(orders: DataFrame, views: DataFrame) -> DataFrame:
    """Count views, orders and cancellations for each of the 168 UTC hours of the week."""
    hour_of_week = day_of_week("timestamp") * 24 + hour_of_day("timestamp")
    events = union_all(
        [
            filter_timestamped(views).select(
                hour_of_week.alias("cell"), F.lit(True).alias("view")
            ),
            filter_timestamped(orders).select(hour_of_week.alias("cell"), "status"),
            orders.sparkSession.range(7 * 24, numPartitions=1).toDF("cell"),
        ]
    )
    counts = events.groupBy("cell").agg(
        F.count("view").alias("view_count"),
        F.count("status").alias("order_count"),
        conditional_count("status", "cancelled").alias("cancelled_count"),
    )
    return counts.select(
        F.floor(F.col("cell") / 24).cast("int").alias("day_of_week"),
        F.pmod("cell", 24).cast("int").alias("hour_of_day"),
        "view_count",
        "order_count",
        "cancelled_count",
        F.try_divide("order_count", "view_count").alias("orders_per_view"),
    )


def daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders, buyers and revenue for each day in the extract."""
    return compute_daily_revenue(Extract(spark, data_dir).clean(ORDERS))


def revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the extract's totals and subtotals by month, product and status."""
    return compute_revenue_cube(Extract(spark, data_dir).clean(ORDERS))


def order_time_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the extract's traffic and orders by weekday and hour."""
    extract = Extract(spark, data_dir)
    return compute_activity_by_hour_of_week(
        extract.clean(ORDERS), extract.clean(SESSIONS)
    )
