"""Exactly-once ingestion of topics into append-only bronze tables, with no cleaning applied."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cartlake.feeds import INVENTORY, ORDERS, SESSIONS, Feed
from cartlake.functions.counts import fill_default
from cartlake.operators.decoding import to_bronze
from cartlake.operators.frames import group_count, transform_per_feed
from cartlake.session import materialize
from cartlake.sources.added_fields import added_fields
from cartlake.sources.extract import Extract
from cartlake.sources.lake import Lake
from cartlake.sources.tables import read_layer
from cartlake.sources.topics import Topic, Topics
from cartlake.streaming.runner import run_streams, start_stream


def ingest_name(feed: Feed) -> str:
    return f"bronze_{feed.name}"


def start_ingest(
    topic: Topic,
    lake: Lake,
    feed: Feed,
    every: str | None = None,
    landed_at: Column | None = None,
) -> StreamingQuery:
    """Start or resume one feed's ingestion query, which is stateless and needs no shuffle.

    The sink logs the files of each micro-batch, so files from an interrupted batch stay invisible
    and the retry writes each message exactly once. Fields added to the table through schema
    evolution are also decoded.

    Args:
        every: The trigger interval; see :func:`~cartlake.streaming.runner.start_stream`.
        landed_at: The value to use for ``ingestion_timestamp`` instead of the current time.
    """
    stream = to_bronze(topic.read_stream(), feed, landed_at, added_fields(lake, feed))
    return start_stream(
        lake.bronze[feed].append_stream(stream), lake, ingest_name(feed), every
    )


def run_ingests(
    topics: Topics,
    lake: Lake,
    every: str | None = None,
    landed_at: Column | None = None,
) -> None:
    """Ingest ``topics`` concurrently. Pass a single topic to restart only its query."""
    query_factories = {
        feed.name: partial(start_ingest, topic, lake, feed, every, landed_at)
        for feed, topic in topics.items()
    }
    run_streams("ingest", query_factories)


def catch_up(topic: Topic, lake: Lake, feed: Feed) -> DataFrame:
    """Resume ingestion until the topic is drained, then audit the table per topic partition.

    ``total_rows`` equals ``distinct_offsets`` if every message was ingested exactly once.
    """
    table = lake.bronze[feed]
    baseline = materialize(
        group_count(table.read_if_exists(), "kafka_partition", name="earlier")
    )
    run_ingests({feed: topic}, lake)
    totals = (
        table.read()
        .groupBy("kafka_partition")
        .agg(
            F.count("*").alias("total_rows"),
            F.count_distinct("kafka_offset").alias("distinct_offsets"),
            F.max("kafka_offset").alias("max_offset"),
        )
    )
    rows_added = (F.col("total_rows") - fill_default("earlier")).alias("rows_added")
    audit = totals.join(baseline, "kafka_partition", "left")
    return materialize(audit.select("kafka_partition", rows_added, *totals.columns[1:]))


def landed_per_partition(bronze: DataFrame, feed: Feed) -> DataFrame:
    """Return the row count, null id count and offset range for each topic partition."""
    return bronze.groupBy("kafka_partition").agg(
        F.count("*").alias("row_count"),
        F.count_if(F.isnull(feed.key)).alias("null_id_rows"),
        F.min("kafka_offset").alias("min_offset"),
        F.max("kafka_offset").alias("max_offset"),
    )


def ingest_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the pending orders into an empty bronze table and return it."""
    return _ingest_one(Extract(spark, data_dir), ORDERS)


def ingest_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the pending page views into an empty bronze table and return it."""
    return _ingest_one(Extract(spark, data_dir), SESSIONS)


def ingest_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the pending stock movements into an empty bronze table and return it."""
    return _ingest_one(Extract(spark, data_dir), INVENTORY)


def _ingest_one(extract: Extract, feed: Feed) -> DataFrame:
    lake = Lake.scratch(extract.spark)
    run_ingests({feed: extract.topics[feed]}, lake)
    return lake.bronze[feed].read()


def ingest_all_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all three topics concurrently and return ingestion statistics per partition."""
    lake = Lake.scratch(spark)
    run_ingests(Extract(spark, data_dir).topics, lake)
    return transform_per_feed(landed_per_partition, read_layer(lake.bronze))
