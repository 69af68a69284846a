"""Streaming enrichment of orders with user and product attributes from the gold tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from cartlake.feeds import ORDERS, Feed
from cartlake.functions.counts import fill_default
from cartlake.operators.cleaning import is_valid
from cartlake.operators.skew import SaltedRows, broadcast_if_small
from cartlake.plans.gold import DIM_PRODUCTS, DIM_USERS, store_marts
from cartlake.sources.extract import Extract
from cartlake.sources.lake import Lake
from cartlake.streaming.live import AppendOnlyTable

MAX_BROADCAST_KEYS = 500_000

# The join key of each gold table, followed by the attributes to look up.
_LOOKUPS = {
    DIM_USERS: ("user_id", "total_orders", "avg_order_value", "most_used_device"),
    DIM_PRODUCTS: ("product_id", "cancellation_rate_pct"),
}


class EnrichedOrders(AppendOnlyTable):
    """Every valid order message, including retries, joined to the user and product dimensions.

    Both dimensions grow over time, so each micro-batch first filters them to its own keys without
    shuffling them. The result is broadcast if its row count is small enough; otherwise the join
    salts the hot user and product keys. A gold build takes effect in the next micro-batch.
    """

    name = "enriched_orders"
    feeds = (ORDERS,)
    schema = """
        msg_partition int, msg_offset bigint, order_id string, user_id string, product_id string,
        amount double, is_new_user boolean, past_orders bigint, avg_order_value double,
        most_used_device string, cancellation_rate_pct double
    """

    def transform(self, messages: Mapping[Feed, DataFrame]) -> DataFrame:
        orders = messages[ORDERS].where(is_valid(ORDERS))
        return orders.select(
            *[name for name in self.table.schema.names if name in orders.columns]
        )

    def sink(self, stream: DataFrame) -> DataStreamWriter:
        def process_batch(batch: DataFrame, batch_id: int) -> None:
            self.table.append_batch(self.enrich(self.stage("orders", batch)), batch_id)

        return stream.writeStream.foreachBatch(process_batch)

    def enrich(self, orders: DataFrame) -> DataFrame:
        """Add user and product attributes to staged orders."""
        enriched = orders
        for mart, (key, *attributes) in _LOOKUPS.items():
            batch_keys = broadcast_if_small(
                orders.select(key).distinct(), MAX_BROADCAST_KEYS
            )
            dimension = self.lake.gold(mart.name).read().select(key, *attributes)
            lookup = self.stage(mart.name, dimension.join(batch_keys, key, "left_semi"))
            if lookup.count() <= MAX_BROADCAST_KEYS:
                enriched = enriched.join(F.broadcast(lookup), key, "left")
            else:
                enriched = SaltedRows(enriched, [key], spread_by="msg_offset").join(
                    lookup, "left"
                )
        return (
            enriched.withColumn("is_new_user", F.isnull("total_orders"))
            .withColumn("past_orders", fill_default("total_orders"))
            .select(*self.table.schema.names)
        )


def stream_enriched_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dimension tables from history, then enrich and return the pending orders."""
    extract = Extract(spark, data_dir)
    lake = Lake.scratch(spark)
    store_marts(lake, extract, DIM_USERS, DIM_PRODUCTS)
    return EnrichedOrders(lake).run(extract.topics)
