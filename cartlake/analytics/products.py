"""Product revenue rankings. Amounts are rounded to cents and then summed exactly."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlake.feeds import ORDERS
from cartlake.functions.money import (
    MONEY_TYPE,
    sum_money,
    as_cents,
    make_money,
    money_to_double,
)
from cartlake.functions.times import utc_date
from cartlake.operators.cleaning import filter_timestamped, filter_finite_amounts
from cartlake.operators.frames import top_per_key
from cartlake.operators.sequences import Sequences
from cartlake.operators.skew import broadcast_if_small
from cartlake.session import materialize
from cartlake.sources.extract import Extract


def _revenue_sort_key() -> Column:
    """Build a sort key that orders by the ``revenue`` money struct descending, then product id."""
    return F.struct(
        (-money_to_double("revenue")).alias("value"),
        (-F.col("revenue.exact")).alias("exact"),
        "product_id",
    )


def get_monthly_top_products(orders: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each UTC month's top products by revenue, with their share and previous month's rank.

    Avoids ranking every product in a month. The top products come from a group limit, and their
    previous ranks come from counting the products that sorted ahead of them.
    """
    sales = materialize(
        filter_timestamped(filter_finite_amounts(orders))
        .groupBy(utc_date("timestamp", "month").alias("order_month"), "product_id")
        .agg(
            F.count("*").alias("order_count"),
            sum_money(as_cents("amount")).alias("revenue"),
        )
    )
    top_products = top_per_key(sales, ["order_month"], [_revenue_sort_key()], top_n)

    keys = ["order_month", "product_id"]
    previous_month = sales.select(
        F.add_months("order_month", 1).alias("order_month"),
        "product_id",
        _revenue_sort_key().alias("standing"),
    )
    previous_sort_keys = materialize(
        previous_month.join(top_products, keys, "left_semi")
    )
    previous_ranks = (
        previous_month.select("order_month", F.col("standing").alias("rival"))
        .join(broadcast_if_small(previous_sort_keys), "order_month")
        .where(F.col("rival") <= F.col("standing"))
        .groupBy(*keys)
        .agg(F.count("*").cast("int").alias("previous_place"))
    )
    monthly_totals = sales.groupBy("order_month").agg(
        money_to_double(sum_money("revenue")).alias("total")
    )
    return (
        top_products.join(monthly_totals, "order_month")
        .join(previous_ranks, keys, "left")
        .select(
            "order_month",
            "place",
            "product_id",
            "order_count",
            money_to_double("revenue").alias("revenue"),
            F.try_divide(money_to_double("revenue"), "total").alias("revenue_share"),
            "previous_place",
        )
    )


def assign_abc_classes(
    orders: DataFrame, a_pct: int = 80, b_pct: int = 95
) -> DataFrame:
    """Rank all products by revenue and assign ABC classes by cumulative revenue share.

    A product is in class A if higher-ranked products account for less than ``a_pct`` percent of
    total revenue, in B if they account for less than ``b_pct`` percent, and otherwise in C.
    """
    products = materialize(
        filter_finite_amounts(orders)
        .groupBy("product_id")
        .agg(sum_money(as_cents("amount")).alias("revenue"))
    )
    ranked = Sequences.of(
        products.withColumn("standing", _revenue_sort_key()), [], ["standing"]
    )
    revenue_fields = {field: f"revenue.{field}" for field in MONEY_TYPE.names}
    ranked = ranked.with_running_sum(place=F.lit(1), **revenue_fields)
    ranked = ranked.rows().withColumn(
        "total", products.agg(sum_money("revenue")).scalar()
    )
    running_total = make_money(*map(F.col, revenue_fields))

    def is_prior_share_below(pct: int) -> Column:
        differences = [
            F.col(f"total.{field}") * pct - (F.col(field) - F.col(revenue_col)) * 100
            for field, revenue_col in revenue_fields.items()
        ]
        return money_to_double(make_money(*differences)) > 0

    abc_class = (
        F.when(is_prior_share_below(a_pct), "A")
        .when(is_prior_share_below(b_pct), "B")
        .otherwise("C")
    )
    return ranked.select(
        "product_id",
        money_to_double("revenue").alias("revenue"),
        "place",
        F.try_divide(money_to_double(running_total), money_to_double("total")).alias(
            "cumulative_share"
        ),
        abc_class.alias("abc_class"),
    )


def top_products_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by revenue for each month in the extract."""
    return get_monthly_top_products(Extract(spark, data_dir).clean(ORDERS))


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ordered product with its rank, cumulative revenue share and ABC class."""
    return assign_abc_classes(Extract(spark, data_dir).clean(ORDERS))
