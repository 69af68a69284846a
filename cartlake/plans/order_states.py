"""Track current order state and status history. Producers resend an order id on status changes."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cartlake.feeds import BRONZE_ARRIVAL_ORDER, LINEAGE_FIELDS, ORDERS
from cartlake.functions.times import HOUR, to_micros, micros_between
from cartlake.operators.cleaning import (
    filter_timestamped,
    dedup_by_key,
    filter_valid_events,
)
from cartlake.operators.decoding import to_bronze
from cartlake.operators.quantiles import exact_quantiles
from cartlake.operators.sequences import Sequences
from cartlake.plans.merge import merge_outcome, require_history
from cartlake.session import materialize
from cartlake.sources.changelog import ChangeLog
from cartlake.sources.extract import Extract
from cartlake.sources.lake import Lake

# Sort key for the versions of an order. A null timestamp sorts as the oldest.
_VERSION_ORDER = ("timestamp", "from_topic", *BRONZE_ARRIVAL_ORDER)


class CurrentOrders:
    """The latest valid version of each order. Invalid records are ignored, even if newer."""

    def __init__(self, lake: Lake):
        self.lake = lake
        schema = StructType([*ORDERS.clean_schema, *LINEAGE_FIELDS])
        schema = schema.add("from_topic", "boolean").add("outcome", "string")
        path = lake.path("merged", "current_orders")
        self.table = ChangeLog(lake, path, schema, ["order_id"])

    def load_history(self, bronze: DataFrame) -> None:
        """Run the initial load from bronze, unless a previous run completed it."""
        if not self.table.has_starting_rows():
            latest_versions = _get_latest_versions(bronze, from_topic=False)
            self.table.start_from(latest_versions.withColumn("outcome", F.lit("kept")))

    def merge(self, messages: DataFrame) -> None:
        """Upsert new orders and strictly newer versions of existing orders in a single commit."""
        require_history(self.table.has_starting_rows())
        decoded = to_bronze(messages, ORDERS, now=F.col("msg_timestamp"))
        incoming = self.lake.stage(
            "current_orders", _get_latest_versions(decoded, True)
        )
        version = self.table.latest_version()
        existing = self.table.lookup(incoming.select("order_id"), version).select(
            "order_id", F.struct(*_VERSION_ORDER).alias("stored"), "outcome"
        )
        is_newer = F.isnull("stored") | (F.struct(*_VERSION_ORDER) > F.col("stored"))
        changes = incoming.join(existing, "order_id", "left").where(is_newer)
        self.table.commit(version + 1, changes.withColumn("outcome", merge_outcome()))

    def read(self) -> DataFrame:
        return self.table.read().select(*ORDERS.columns, "outcome")


def _get_latest_versions(bronze: DataFrame, from_topic: bool) -> DataFrame:
    versions = filter_valid_events(bronze, ORDERS).withColumn(
        "from_topic", F.lit(from_topic)
    )
    return dedup_by_key(
        versions, ["order_id"], [F.desc(name) for name in _VERSION_ORDER]
    )


def status_periods(bronze: DataFrame) -> DataFrame:
    """Return an SCD Type 2 history with one row per period that an order spent in a status."""
    periods = _status_changes(bronze).with_running_sum(version=F.lit(1))
    periods = periods.with_next(valid_to="timestamp").rows()
    return periods.select(
        "order_id",
        F.col("version").cast("int"),
        "status",
        F.col("timestamp").alias("valid_from"),
        "valid_to",
        F.isnull("valid_to").alias("is_current"),
    )


def time_between_statuses(bronze: DataFrame) -> DataFrame:
    """Return the count and the median and p95 duration in hours per direct status transition."""
    changes = (
        _status_changes(bronze).with_next(to_status="status", until="timestamp").rows()
    )
    transitions = changes.where(F.isnotnull("to_status")).select(
        F.col("status").alias("from_status"),
        "to_status",
        (micros_between("timestamp", "until") / to_micros(HOUR)).alias("hours"),
    )
    quantiles = {"median_hours": Fraction(1, 2), "p95_hours": Fraction(95, 100)}
    keys = ["from_status", "to_status"]
    return exact_quantiles(
        transitions, keys, "hours", quantiles, counts={"moves": F.lit(True)}
    )


def _status_changes(bronze: DataFrame) -> Sequences:
    """Return each order's valid, timestamped events whose status differs from the previous one."""
    valid_events = filter_timestamped(filter_valid_events(bronze, ORDERS))
    status_events = dedup_by_key(
        valid_events, ["order_id", "timestamp"], BRONZE_ARRIVAL_ORDER
    )
    status_events = materialize(status_events.select("order_id", "status", "timestamp"))
    return (
        Sequences.of(status_events, ["order_id"], ["timestamp"])
        .with_previous(previous_status="status")
        .where(~F.equal_null("status", "previous_status"))
    )


def upsert_current_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each order's latest state, upsert the pending order messages and return the table."""
    extract = Extract(spark, data_dir)
    orders = CurrentOrders(Lake.scratch(spark))
    orders.load_history(extract.bronze[ORDERS].read())
    orders.merge(extract.topics[ORDERS].read())
    return orders.read()


def order_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each order's status history with validity periods."""
    periods = status_periods(Extract(spark, data_dir).bronze[ORDERS].read())
    return Lake.scratch(spark).store("reports", "order_status_history", periods)


def order_fulfilment_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the median and p95 duration of each status transition in the order history."""
    return time_between_statuses(Extract(spark, data_dir).bronze[ORDERS].read())
