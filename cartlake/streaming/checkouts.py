"""Streaming attribution of orders to the checkout view that preceded them."""

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlake.feeds import ORDERS, SESSIONS, Feed
from cartlake.functions.times import epoch_days_around, epoch_day
from cartlake.operators.cleaning import filter_timestamped, filter_valid_events
from cartlake.operators.frames import union_all
from cartlake.operators.sequences import asof_join
from cartlake.sources.changelog import EVENT_DAY
from cartlake.sources.lake import Lake
from cartlake.streaming.live import UpsertTable

_OFFSET_COLUMNS = ("msg_partition", "msg_offset")
_COMMON_SCHEMA = (
    f"{EVENT_DAY} int, msg_partition int, msg_offset bigint, user_id string"
)
_CHECKOUT_SCHEMA = (
    f"{_COMMON_SCHEMA}, timestamp timestamp, session_id string, device string"
)
_ORDER_SCHEMA = f"{_CHECKOUT_SCHEMA}, order_id string, checkout_timestamp timestamp"
_ORDER_COLUMNS = (EVENT_DAY, *_OFFSET_COLUMNS, "user_id", "timestamp", "order_id")


class CheckoutOrders(UpsertTable):
    """Valid, timestamped order messages with the user's latest checkout view within ``lookback``.

    A stream-stream outer join would need a watermark and so drop late messages. Instead, both
    sides are persisted. Each micro-batch matches its own orders and rematches the stored orders
    for the users and days affected by its checkouts.
    """

    name = "checkout_orders"
    feeds = (ORDERS, SESSIONS)
    lookback = timedelta(minutes=30)

    def __init__(self, lake: Lake):
        super().__init__(lake)
        self.checkouts = self.change_log("checkouts", _CHECKOUT_SCHEMA, _OFFSET_COLUMNS)
        self.orders = self.change_log("orders", _ORDER_SCHEMA, _OFFSET_COLUMNS)

    def transform(self, messages: Mapping[Feed, DataFrame]) -> DataFrame:
        orders = filter_valid_events(messages[ORDERS], ORDERS)
        views = filter_valid_events(messages[SESSIONS], SESSIONS)
        events = filter_timestamped(
            union_all([orders, views.where(F.col("page_viewed") == "checkout")])
        )
        return events.withColumn(EVENT_DAY, epoch_day("timestamp")).select(
            *_ORDER_COLUMNS, "session_id", "device"
        )

    def apply(self, batch: DataFrame, version: int) -> None:
        batch = self.stage("messages", batch)
        orders = batch.where(F.isnotnull("order_id"))
        checkouts = batch.where(F.isnull("order_id"))
        self.checkouts.commit(version, checkouts)
        if version > 0:
            affected_orders = self.orders.lookup(
                self._user_days(checkouts), version - 1
            )
            orders = self.stage("orders", union_all([orders, affected_orders]))
            checkouts_in_range = self.checkouts.lookup(self._user_days(orders), version)
            checkouts = self.stage("checkouts", checkouts_in_range)

        candidates = checkouts.select(
            "user_id",
            F.col("timestamp").alias("checkout_timestamp"),
            F.struct(*_OFFSET_COLUMNS).alias("checkout_position"),
            "session_id",
            "device",
        )
        orders = orders.select(*_ORDER_COLUMNS)
        matched = asof_join(
            orders, candidates, "user_id", "checkout_timestamp", self.lookback
        )
        self.orders.commit(version, matched)

    def read(self) -> DataFrame:
        return self.orders.read().select(
            *_OFFSET_COLUMNS,
            "order_id",
            "user_id",
            F.col("timestamp").alias("order_timestamp"),
            "session_id",
            "device",
            "checkout_timestamp",
        )

    def _user_days(self, events: DataFrame) -> DataFrame:
        """Return the (user, day) lookup keys that cover all possible matches for ``events``."""
        days = F.explode(epoch_days_around("timestamp", self.lookback))
        return events.select("user_id", days.alias(EVENT_DAY))


def stream_checkout_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the pending orders and page views and return each order with its checkout view."""
    return CheckoutOrders.run_on_extract(spark, data_dir)
