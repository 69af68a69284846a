"""Running totals over a feed's clean events: hourly revenue and stock levels."""

from abc import abstractmethod
from collections.abc import Mapping, Sequence
from datetime import timedelta
from typing import ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlake.feeds import INVENTORY, ORDERS, Feed
from cartlake.functions.counts import fill_default, status_flag
from cartlake.functions.money import (
    MONEY_TYPE,
    sum_money,
    as_money,
    is_finite,
    money_to_double,
)
from cartlake.functions.stock import stock_change
from cartlake.functions.times import (
    HOUR,
    epoch_day,
    to_micros,
    micros_between,
    slot_start,
)
from cartlake.operators.cleaning import dedup_by_arrival, filter_valid_events
from cartlake.operators.frames import union_all
from cartlake.session import materialize
from cartlake.sources.changelog import DELETED, EVENT_DAY
from cartlake.sources.extract import Extract
from cartlake.sources.lake import Lake
from cartlake.sources.tables import Table
from cartlake.streaming.live import UpsertTable
from cartlake.streaming.state import clean_changes

_TIME_SCHEMA = """
    product_id string, warehouse_id string, is_opening boolean, event_id string,
    last_movement_at timestamp
"""


class RunningTotals(UpsertTable):
    """Totals per ``group`` that count every clean event of one feed exactly once.

    Each micro-batch adds its new events to the stored totals of their groups. If it supersedes an
    event that was already counted, the old event is looked up by id and retracted.

    Attributes:
        counter: The event count column of ``schema``. A group is deleted when its count is 0.
    """

    group: ClassVar[Sequence[str]]
    schema: ClassVar[str]
    counter: ClassVar[str]

    def __init__(self, lake: Lake):
        super().__init__(lake)
        (self.feed,) = self.feeds
        schema = self.feed.clean_schema.add("msg_timestamp", "timestamp")
        self.events = self.change_log(
            "events", schema.add("overturns", "boolean"), [self.feed.key]
        )
        self.totals = self.change_log("totals", self.schema, self.group)

    @abstractmethod
    def contributions(self, events: DataFrame, sign: int = 1) -> DataFrame:
        """Return each event's delta as a row of ``schema``. A ``sign`` of -1 retracts the event."""

    @abstractmethod
    def sums(self) -> list[Column]:
        """Return the aggregate expressions that combine rows of ``schema`` into one."""

    def transform(self, messages: Mapping[Feed, DataFrame]) -> DataFrame:
        return clean_changes(messages[self.feed], self.feed)

    def apply(self, batch: DataFrame, version: int) -> None:
        self.events.commit(version, batch)
        changes = self.events.changes(version)
        retracted = self.events.lookup(
            changes.where("overturns").select(self.feed.key), version - 1
        )
        if version > 0:
            retracted = self.stage("replaced", retracted)
        totals = self.updated_totals(changes.where(~F.col(DELETED)), retracted, version)
        self.totals.commit(
            version, totals.withColumn(DELETED, F.col(self.counter) == 0)
        )

    def updated_totals(
        self, added: DataFrame, retracted: DataFrame, version: int
    ) -> DataFrame:
        """Return the new totals of the groups with added or retracted events."""
        deltas = union_all(
            [self.contributions(added), self.contributions(retracted, -1)]
        )
        return self.combine(
            deltas, self.totals.lookup(deltas.select(*self.group), version - 1)
        )

    def combine(self, *dfs: DataFrame) -> DataFrame:
        return union_all(dfs).groupBy(*self.group).agg(*self.sums())


class HourlyRevenue(RunningTotals):
    """Order counts and revenue per product and event-time hour.

    An order is counted if its event time is within ``tolerance`` of its broker timestamp. This
    depends only on the order, whereas a watermark would vary with batch boundaries and clock skew.
    All other orders, including those with no event time, are quarantined in ``set_aside``.
    """

    name = "hourly_revenue"
    feeds = (ORDERS,)
    tolerance = timedelta(hours=24)
    group = (EVENT_DAY, "hour_start", "product_id")
    counter = "order_count"
    schema = f"""
        {EVENT_DAY} int, hour_start timestamp, product_id string,
        order_count bigint, cancelled_count bigint, revenue {MONEY_TYPE.simpleString()}
    """

    def __init__(self, lake: Lake):
        super().__init__(lake)
        schema = ORDERS.clean_schema.add("msg_timestamp", "timestamp")
        self.set_aside = self.change_log("set_aside", schema, [ORDERS.key])

    def apply(self, batch: DataFrame, version: int) -> None:
        super().apply(batch, version)
        orders = self.events.changes(version).where(
            ~self._on_time() | F.col("overturns")
        )
        self.set_aside.commit(
            version, orders.withColumn(DELETED, F.col(DELETED) | self._on_time())
        )

    def contributions(self, events: DataFrame, sign: int = 1) -> DataFrame:
        return events.where(self._on_time()).select(
            epoch_day("timestamp").alias(EVENT_DAY),
            slot_start("timestamp", HOUR).alias("hour_start"),
            "product_id",
            F.lit(sign).alias("order_count"),
            (sign * status_flag("status", "cancelled").cast("long")).alias(
                "cancelled_count"
            ),
            as_money(F.when(is_finite("amount"), sign * F.col("amount"))).alias(
                "revenue"
            ),
        )

    def sums(self) -> list[Column]:
        return [
            F.sum("order_count").alias("order_count"),
            F.sum("cancelled_count").alias("cancelled_count"),
            sum_money("revenue").alias("revenue"),
        ]

    def read(self) -> DataFrame:
        totals = self.totals.read().drop(EVENT_DAY)
        return totals.withColumn("revenue", fill_default(money_to_double("revenue")))

    def _on_time(self) -> Column:
        delay = micros_between("timestamp", "msg_timestamp")
        return fill_default(F.abs(delay) <= to_micros(self.tolerance), False)


class StockLevels(RunningTotals):
    """Stock per product and warehouse: the ingested history plus each new movement, counted once.

    A maximum timestamp cannot be retracted by subtraction. Movement timestamps are therefore also
    stored by product, and are read only for groups whose latest movement is superseded.

    Args:
        history: The bronze table that provides the opening stock. Defaults to the lake's inventory
            table. It is read once, before the first micro-batch.
    """

    name = "stock_levels"
    feeds = (INVENTORY,)
    group = ("product_id", "warehouse_id")
    counter = "movements"
    schema = """
        product_id string, warehouse_id string,
        movements bigint, on_hand bigint, last_movement_at timestamp
    """

    def __init__(self, lake: Lake, history: Table | None = None):
        super().__init__(lake)
        self.history = history or lake.bronze[INVENTORY]
        self.times = self.change_log(
            "times", _TIME_SCHEMA, [*self.group, "is_opening", "event_id"]
        )
        self.opening_ids = Table(
            self.spark, lake.path("live", self.name, "opening_ids")
        )

    def load_opening_stock(self) -> None:
        """Snapshot the current history as the opening stock, unless an earlier run already did."""
        if self.totals.has_starting_rows():
            return
        deduped = dedup_by_arrival(self.history.read(), INVENTORY)
        deduped = materialize(deduped.select(*INVENTORY.columns))
        self.opening_ids.overwrite_in_place(deduped.select(INVENTORY.key))
        opening_stock = materialize(
            self.combine(self.contributions(filter_valid_events(deduped, INVENTORY)))
        )
        opening_key_columns = {"is_opening": F.lit(True), "event_id": F.lit("")}
        self.times.start_from(opening_stock.withColumns(opening_key_columns))
        self.totals.start_from(opening_stock)

    def transform(self, messages: Mapping[Feed, DataFrame]) -> DataFrame:
        """Seed the query's state with the historical ids, so that no batch has to rescan them.

        All other columns of the seed rows are null, so they sort before any message with the same
        id. They also fail validation, so they add nothing to the opening stock.
        """
        self.load_opening_stock()
        reader = self.spark.readStream.schema(f"{INVENTORY.key} string")
        historical_ids = reader.parquet(self.opening_ids.path)
        return clean_changes(
            union_all([messages[INVENTORY], historical_ids]), INVENTORY
        )

    def contributions(self, events: DataFrame, sign: int = 1) -> DataFrame:
        return events.select(
            *self.group,
            F.lit(sign).alias("movements"),
            (sign * stock_change()).alias("on_hand"),
            F.col("timestamp").alias("last_movement_at"),
        )

    def updated_totals(
        self, added: DataFrame, retracted: DataFrame, version: int
    ) -> DataFrame:
        deleted = retracted.join(added, [*self.group, "event_id"], "left_anti")
        time_changes = union_all([added, deleted.withColumn(DELETED, F.lit(True))])
        time_changes = time_changes.withColumnRenamed("timestamp", "last_movement_at")
        self.times.commit(version, time_changes.withColumn("is_opening", F.lit(False)))

        totals = super().updated_totals(added, retracted, version)
        join_keys = [*self.group, "last_movement_at"]
        retracted_times = self.contributions(retracted).join(
            self.contributions(added), join_keys, "anti"
        )
        if retracted_times.isEmpty():
            return totals
        totals = self.stage("totals", totals)
        stale_totals, valid_totals = (
            totals.join(retracted_times, join_keys, how) for how in ("semi", "anti")
        )
        remaining_times = self.times.lookup(stale_totals.select(*self.group), version)
        return self.combine(
            valid_totals, stale_totals.drop("last_movement_at"), remaining_times
        )

    def sums(self) -> list[Column]:
        return [
            F.sum("movements").alias("movements"),
            F.sum("on_hand").alias("on_hand"),
            F.max("last_movement_at").alias("last_movement_at"),
        ]

    def read(self) -> DataFrame:
        out_of_stock = (F.col("on_hand") <= 0).alias("out_of_stock")
        return self.totals.read().select(
            *self.group, "movements", "on_hand", out_of_stock, "last_movement_at"
        )


def stream_hourly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the pending orders and return hourly totals per product."""
    return HourlyRevenue.run_on_extract(spark, data_dir)


def stream_stock_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load opening stock from the history, stream the pending movements and return stock levels."""
    extract = Extract(spark, data_dir)
    return StockLevels(Lake.scratch(spark), extract.bronze[INVENTORY]).run(
        extract.topics
    )
