"""Detect amount outliers and likely duplicates among orders that pass validation."""

from datetime import timedelta
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlake.feeds import ORDERS
from cartlake.functions.money import MONEY_TYPE, as_cents, make_money, money_to_double
from cartlake.functions.times import SECOND, to_micros, micros_between, is_within
from cartlake.operators.cleaning import filter_timestamped, filter_finite_amounts
from cartlake.operators.quantiles import exact_quantiles
from cartlake.operators.sequences import Sequences
from cartlake.operators.skew import SaltedRows
from cartlake.sources.extract import Extract


def find_amount_outliers(orders: DataFrame, iqr_multiplier: int = 3) -> DataFrame:
    """Find orders with amounts over ``iqr_multiplier`` IQRs outside their product's quartiles.

    Quartiles are robust to the outliers themselves, such as amounts sent in cents.
    """
    amounts = filter_finite_amounts(orders).select(
        "order_id", "product_id", F.round("amount", 2).alias("amount")
    )
    quartiles = {"q1": Fraction(1, 4), "q3": Fraction(3, 4)}

    def compute_bound(quartile: str, opposite: str) -> Column:
        components = [
            as_cents(quartile)[field]
            + (as_cents(quartile)[field] - as_cents(opposite)[field]) * iqr_multiplier
            for field in MONEY_TYPE.names
        ]
        return money_to_double(make_money(*components))

    bounds = exact_quantiles(amounts, ["product_id"], "amount", quartiles).withColumns(
        {"lowest": compute_bound("q1", "q3"), "highest": compute_bound("q3", "q1")}
    )
    amount = F.col("amount")
    side = F.when(amount > F.col("highest"), "high").when(
        amount < F.col("lowest"), "low"
    )
    return (
        SaltedRows(amounts, ["product_id"], spread_by="order_id")
        .join(bounds)
        .select("order_id", "product_id", "amount", "q1", "q3", side.alias("side"))
        .where(F.isnotnull("side"))
    )


def find_repeated_orders(
    orders: DataFrame, max_gap: timedelta = timedelta(minutes=10)
) -> DataFrame:
    """Find orders that follow one with the same buyer, product and amount within ``max_gap``."""
    match_keys = ["user_id", "product_id", "amount"]
    candidates = filter_timestamped(filter_finite_amounts(orders)).select(
        *match_keys, "timestamp", "order_id"
    )
    return (
        Sequences.of(candidates, match_keys, ["timestamp", "order_id"])
        .with_previous(previous_order_id="order_id", previous_time="timestamp")
        .rows()
        .where(is_within("previous_time", "timestamp", max_gap))
        .select(
            "order_id",
            "previous_order_id",
            *match_keys,
            (micros_between("previous_time", "timestamp") / to_micros(SECOND)).alias(
                "gap_seconds"
            ),
        )
    )


def order_amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders in the extract whose amount is an outlier for their product."""
    orders = Extract(spark, data_dir).stored_clean(
        ORDERS, without=["user_id", "timestamp"]
    )
    return find_amount_outliers(orders)


def double_order_suspects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders in the extract that are likely duplicates submitted under different ids."""
    orders = Extract(spark, data_dir).stored_clean(ORDERS, without=["status"])
    return find_repeated_orders(orders)
