"""Reports derived from stock movements: balances, stockouts, cover, ageing and reconciliation."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartlake.analytics import DEFAULT_REPORTING_DATE
from cartlake.feeds import INVENTORY, ORDERS
from cartlake.functions.stock import RECEIPT_TYPES, SALE_TYPE, stock_change, units
from cartlake.functions.times import midnight, utc_date
from cartlake.operators.cleaning import filter_before_date, filter_timestamped
from cartlake.operators.frames import group_count, join_summaries
from cartlake.operators.sequences import Sequences
from cartlake.session import materialize
from cartlake.sources.extract import Extract

_STOCK_KEYS = ("product_id", "warehouse_id")


def build_stock_ledger(movements: DataFrame) -> DataFrame:
    """Compute movement totals and the closing balance per product, warehouse and UTC date.

    The running balance is computed over daily totals, so window partitions have at most one row
    per day, even for skewed products.
    """
    daily_totals = (
        filter_timestamped(movements)
        .groupBy(*_STOCK_KEYS, utc_date("timestamp").alias("stock_date"))
        .agg(
            F.sum(units("restock")).alias("restocked"),
            F.sum(units(SALE_TYPE)).alias("sold"),
            F.sum(units("return")).alias("returned"),
            F.sum(units("adjustment")).alias("adjusted"),
            F.sum(stock_change()).alias("change"),
        )
    )
    balance = F.sum("change").over(
        Window.partitionBy(*_STOCK_KEYS).orderBy("stock_date")
    )
    return daily_totals.withColumn("closing_balance", balance).drop("change")


def find_stockouts(movements: DataFrame) -> DataFrame:
    """Find runs of consecutive out-of-stock ledger days, each ending on the next in-stock date."""
    date_window = Window.partitionBy(*_STOCK_KEYS).orderBy("stock_date")
    in_stock = F.col("closing_balance") > 0
    ledger = build_stock_ledger(movements).withColumns(
        {
            "run": F.count_if(in_stock).over(date_window),
            "next_date": F.lead("stock_date").over(date_window),
        }
    )
    start = F.min("stock_date")
    end = F.max_by("next_date", "stock_date")
    return (
        ledger.where(~in_stock)
        .groupBy(*_STOCK_KEYS, "run")
        .agg(
            start.alias("start_date"),
            end.alias("end_date"),
            F.datediff(end, start).alias("days_out"),
            F.min("closing_balance").alias("lowest_balance"),
        )
        .drop("run")
    )


def compute_stock_cover(
    orders: DataFrame, movements: DataFrame, as_of: date
) -> DataFrame:
    """Compute each product's demand, stock and days of cover at the trailing 28-day sales rate."""
    lookback = timedelta(days=28)
    is_recent = F.col("timestamp") >= midnight(as_of - lookback)
    demand = group_count(
        filter_before_date(orders, as_of), "product_id", name="total_orders"
    )
    supply = (
        filter_before_date(movements, as_of)
        .groupBy("product_id")
        .agg(
            F.count_distinct("warehouse_id").alias("warehouses"),
            F.sum(stock_change()).alias("on_hand"),
            F.sum(F.when(is_recent, units(SALE_TYPE))).alias("sold_28d"),
        )
    )
    cover = F.try_divide(F.greatest("on_hand", F.lit(0)) * lookback.days, "sold_28d")
    return (
        join_summaries(demand, supply, "product_id")
        .fillna(0)
        .withColumn("days_of_cover", cover)
    )


def reconcile_sales(orders: DataFrame, movements: DataFrame) -> DataFrame:
    """Reconcile non-cancelled orders with warehouse sale events per product and week."""
    week = utc_date("timestamp", "week").alias("week_start")
    non_cancelled_orders = filter_timestamped(
        orders.where(F.col("status") != "cancelled")
    )
    order_counts = group_count(
        non_cancelled_orders, "product_id", week, name="order_count"
    )
    warehouse_sales = (
        filter_timestamped(movements.where(F.col("action") == SALE_TYPE))
        .groupBy("product_id", week)
        .agg(F.count("*").alias("sale_events"), F.sum("quantity").alias("units_sold"))
    )
    presence = (
        F.when(F.col("sale_events") == 0, "orders_only")
        .when(F.col("order_count") == 0, "stock_only")
        .otherwise("both")
    )
    return (
        join_summaries(order_counts, warehouse_sales, "product_id", "week_start")
        .fillna(0)
        .withColumn("difference", F.col("order_count") - F.col("sale_events"))
        .withColumn("presence", presence)
    )


def find_unsold_receipts(movements: DataFrame, as_of: date) -> DataFrame:
    """Find the restocks and returns with units remaining on ``as_of`` under FIFO allocation.

    Sales are aggregated into one negative row with a null timestamp, which sorts before the
    receipts. The running sum then determines how many units of each receipt remain.
    """
    is_receipt = F.col("action").isin(*RECEIPT_TYPES)
    entries = materialize(
        filter_before_date(
            movements.where(is_receipt | (F.col("action") == SALE_TYPE)), as_of
        )
        .groupBy(
            *_STOCK_KEYS,
            F.when(is_receipt, F.col("timestamp")).alias("received_at"),
            F.when(is_receipt, F.col("event_id")).alias("event_id"),
        )
        .agg(F.sum(stock_change()).alias("change"))
    )
    return (
        Sequences.of(entries, _STOCK_KEYS, ["received_at", "event_id"])
        .with_running_sum(balance="change")
        .rows()
        .where(F.col("balance") > 0)
        .select(
            "event_id",
            *_STOCK_KEYS,
            "received_at",
            F.least("change", "balance").alias("units_left"),
            F.datediff(F.lit(as_of), utc_date("received_at")).alias("age_days"),
        )
    )


def daily_stock_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily stock ledger for the extract."""
    return build_stock_ledger(Extract(spark, data_dir).clean(INVENTORY))


def stockout_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stockout periods and their durations per product and warehouse."""
    return find_stockouts(Extract(spark, data_dir).clean(INVENTORY))


def product_stock_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's days of stock cover as of the default reporting date."""
    extract = Extract(spark, data_dir)
    return compute_stock_cover(
        extract.clean(ORDERS), extract.clean(INVENTORY), DEFAULT_REPORTING_DATE
    )


def orders_vs_stock_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the extract's orders with its warehouse sale events."""
    extract = Extract(spark, data_dir)
    return reconcile_sales(extract.clean(ORDERS), extract.clean(INVENTORY))


def stock_ageing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unsold stock and its age as of the default reporting date."""
    return find_unsold_receipts(
        Extract(spark, data_dir).clean(INVENTORY), DEFAULT_REPORTING_DATE
    )
