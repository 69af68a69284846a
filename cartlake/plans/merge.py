"""Merge new orders into existing tables incrementally, with the same result as a full rebuild."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cartlake.errors import CartlakeError
from cartlake.feeds import MESSAGE_ARRIVAL_ORDER, ORDERS, Feed
from cartlake.functions.counts import fill_default
from cartlake.functions.times import utc_date
from cartlake.operators.cleaning import dedup_by_arrival, is_valid, filter_valid_events
from cartlake.operators.decoding import decode_messages
from cartlake.operators.frames import as_schema, literal_frame, union_all
from cartlake.operators.marts import order_facts
from cartlake.session import materialize
from cartlake.sources.bucketed import BucketedTable
from cartlake.sources.changelog import ChangeLog
from cartlake.sources.extract import Extract
from cartlake.sources.lake import Lake

_DAY_SCHEMA = "day_name string, order_day date, orders bigint, cancelled bigint"


def get_earliest_payloads(messages: DataFrame, feed: Feed) -> DataFrame:
    """Return the payload of the earliest message for each id, whether or not it is valid."""
    deduped = dedup_by_arrival(
        decode_messages(messages, feed), feed, MESSAGE_ARRIVAL_ORDER
    )
    return deduped.select(*feed.columns)


def merge_outcome() -> Column:
    """Derive an upserted row's ``outcome`` from its existing one, which is null for a new row.

    Outcomes are relative to the initial load: ``kept`` if unchanged, ``updated`` if changed since,
    or ``inserted`` if the row was not part of it.
    """
    return F.when(F.col("outcome").isin("kept", "updated"), "updated").otherwise(
        "inserted"
    )


def unseen(incoming: DataFrame, seen_ids: ChangeLog, version: int) -> DataFrame:
    """Return the staged ``incoming`` rows whose id is not in ``seen_ids`` as of ``version``."""
    duplicates = seen_ids.lookup(incoming.select(*seen_ids.key), version)
    return incoming.join(duplicates, seen_ids.key, "left_anti")


def require_history(is_loaded: bool) -> None:
    if not is_loaded:
        raise CartlakeError("the history must be loaded before messages are merged")


class MergedSilver:
    """An incrementally merged silver table, with an ``origin`` column of ``history`` or ``new``.

    Only the first record for each id counts, so merges are insert-only. Ids whose first record was
    invalid are tracked in a separate table, so later duplicates are dropped as in a full rebuild.
    Both tables are bucketed by id, so a merge shuffles only the incoming rows.
    """

    def __init__(self, lake: Lake, feed: Feed):
        self.lake = lake
        self.feed = feed

        def make_table(name: str, schema: StructType) -> BucketedTable:
            return BucketedTable(
                lake, lake.path("merged", name), schema, [feed.key], feed.key
            )

        self.table = make_table(feed.name, feed.clean_schema.add("origin", "string"))
        self.rejected_ids = make_table(
            f"{feed.name}_rejected_ids", as_schema(f"{feed.key} string")
        )

    def load_history(self, bronze: DataFrame) -> None:
        """Run the initial load from bronze, unless a previous run completed it."""
        if not self.rejected_ids.is_complete():
            deduped = materialize(
                dedup_by_arrival(bronze, self.feed).select(*self.feed.columns)
            )
            self.table.write(self._accepted(deduped, "history"))
            self.rejected_ids.write(self._rejected(deduped))

    def merge(self, messages: DataFrame) -> None:
        """Insert the records whose id is not yet in either table.

        Each id is written to exactly one of the two tables and skipped on later runs, so the merge
        is idempotent and can be retried after a failure at any point.
        """
        require_history(self.rejected_ids.is_complete())
        new_records = materialize(
            self.unseen(get_earliest_payloads(messages, self.feed))
        )
        self.table.append(self._accepted(new_records, "new"))
        self.rejected_ids.append(self._rejected(new_records))

    def unseen(self, incoming: DataFrame) -> DataFrame:
        """Return the incoming rows whose id has not already been accepted or rejected."""
        key = self.feed.key
        incoming = self.lake.stage(f"merged_{self.feed.name}", incoming)
        existing_ids = union_all(
            table.read()
            .select(key)
            .join(table.aligned(incoming.select(key)), key, "left_semi")
            for table in (self.table, self.rejected_ids)
        )
        return incoming.join(existing_ids, key, "left_anti")

    def read(self) -> DataFrame:
        return self.table.read()

    def _accepted(self, records: DataFrame, origin: str) -> DataFrame:
        valid_events = filter_valid_events(records, self.feed)
        return valid_events.select(*self.feed.columns, F.lit(origin).alias("origin"))

    def _rejected(self, records: DataFrame) -> DataFrame:
        return records.where(~is_valid(self.feed)).select(self.feed.key)


class DailyFactOrders:
    """The order fact table, partitioned by UTC ``order_day``, supporting late-arriving orders.

    Two state tables track the first record per order (only the id for the initial load) and the
    daily counts. A merge commits new records first and counts last, under the same version, so a
    later merge can detect and complete an interrupted one.
    """

    def __init__(self, lake: Lake):
        self.lake = lake
        schema = _daily_facts(
            literal_frame(lake.spark, [], ORDERS.payload_schema)
        ).schema
        self.table = lake.table("merged", "fact_orders", schema)
        state_dir = lake.path("merged", "fact_orders_state")
        self.arrivals = ChangeLog(
            lake, f"{state_dir}/arrivals", ORDERS.payload_schema, [ORDERS.key]
        )
        self.days = ChangeLog(lake, f"{state_dir}/days", _DAY_SCHEMA, ["day_name"])

    def load_history(self, bronze: DataFrame) -> None:
        """Run the initial load from bronze, unless a previous run completed it."""
        if not self.days.has_starting_rows():
            deduped = materialize(
                dedup_by_arrival(bronze, ORDERS).select(*ORDERS.columns)
            )
            self.arrivals.start_from(deduped.select(ORDERS.key))
            self.table.overwrite(_daily_facts(deduped), partition_by="order_day")
            self.days.start_from(_count_per_day(_daily_facts(deduped)))

    def merge(self, messages: DataFrame) -> DataFrame:
        """Read and overwrite only partitions with new orders, and return counts for every day."""
        require_history(self.days.has_starting_rows())
        base_version = self.days.latest_version()
        version = self.arrivals.latest_version() + 1
        incoming = self.lake.stage(
            "fact_orders", get_earliest_payloads(messages, ORDERS)
        )
        self.arrivals.commit(version, unseen(incoming, self.arrivals, version - 1))
        for pending_version in range(base_version + 1, version + 1):
            self._add_facts(pending_version)

        before = self.days.read(base_version).select(
            "day_name", F.col("orders").alias("rows_before")
        )
        daily_counts = self.days.read(version).join(before, "day_name", "left")
        return daily_counts.select(
            "order_day",
            fill_default("rows_before").alias("rows_before"),
            F.col("orders").alias("rows_after"),
            F.col("cancelled").alias("cancelled_after"),
            (F.col("orders") > fill_default("rows_before")).alias("rewritten"),
        )

    def read(self) -> DataFrame:
        return self.table.read()

    def _add_facts(self, version: int) -> None:
        new_facts = _daily_facts(self.arrivals.changes(version))
        deltas = materialize(_count_per_day(new_facts))
        if days := [day for (day,) in deltas.select("order_day").collect()]:
            is_affected = F.col("order_day").isin(days) | (
                F.isnull("order_day") & (None in days)
            )
            # An interrupted run may already have written some of the new orders.
            existing = (
                self.read().where(is_affected).join(new_facts, ORDERS.key, "left_anti")
            )
            self.table.replace_partitions(
                existing.unionByName(new_facts), partition_by="order_day"
            )
        counts = deltas.unionByName(
            self.days.lookup(deltas.select("day_name"), version - 1)
        )
        sum_exprs = [F.sum(name).alias(name) for name in ("orders", "cancelled")]
        self.days.commit(
            version, counts.groupBy("day_name", "order_day").agg(*sum_exprs)
        )


def _daily_facts(orders: DataFrame) -> DataFrame:
    facts = order_facts(filter_valid_events(orders, ORDERS), "timestamp")
    return facts.withColumn("order_day", utc_date("order_timestamp"))


def _count_per_day(facts: DataFrame) -> DataFrame:
    """Count total and cancelled orders per day.

    ``day_name`` provides a non-null key for orders with a null ``order_day``.
    """
    day_name = F.coalesce(F.col("order_day").cast("string"), F.lit("undated")).alias(
        "day_name"
    )
    return facts.groupBy(day_name, "order_day").agg(
        F.count("*").alias("orders"), F.count_if("is_cancelled").alias("cancelled")
    )


def merge_silver_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the cleaned order history, merge the pending order messages and return the table."""
    extract = Extract(spark, data_dir)
    orders = MergedSilver(Lake.scratch(spark), ORDERS)
    orders.load_history(extract.bronze[ORDERS].read())
    orders.merge(extract.topics[ORDERS].read())
    return orders.read()


def backfill_fact_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the partitioned fact table, merge pending order messages and return a per-day report."""
    extract = Extract(spark, data_dir)
    facts = DailyFactOrders(Lake.scratch(spark))
    facts.load_history(extract.bronze[ORDERS].read())
    return facts.merge(extract.topics[ORDERS].read())
