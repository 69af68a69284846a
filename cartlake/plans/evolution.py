"""Schema evolution: keep ingesting into existing bronze tables after producers add fields."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlake.feeds import FEEDS, INVENTORY, ORDERS, SESSIONS, Feed
from cartlake.operators.frames import transform_per_feed
from cartlake.session import run_concurrently
from cartlake.sources.added_fields import get_evolved_bronze, widen_bronze
from cartlake.sources.extract import Extract
from cartlake.sources.lake import Lake
from cartlake.sources.topics import Topics
from cartlake.streaming.ingest import run_ingests

NEWER_SENDER_FIELDS = {
    ORDERS: "coupon_code string",
    SESSIONS: "app struct<build: int, beta: boolean>",
    INVENTORY: "bins array<int>, scanned boolean",
}


def create_bronze_lake(extract: Extract, *feeds: Feed) -> Lake:
    """Create a scratch lake with copies of an extract's bronze tables."""
    lake = Lake.scratch(extract.spark)
    history = {feed: extract.bronze[feed].read() for feed in feeds}
    steps = {
        feed.name: partial(lake.bronze[feed].overwrite, history[feed]) for feed in feeds
    }
    run_concurrently(lake.spark, "bronze copy", steps)
    return lake


def ingest_with_schema_evolution(
    topics: Topics, lake: Lake, new_fields: Mapping[Feed, str]
) -> dict[Feed, DataFrame]:
    """Add ``new_fields`` to the bronze schemas, ingest the topics and return all rows per feed."""
    for feed, fields_ddl in new_fields.items():
        widen_bronze(lake, feed, fields_ddl)
    run_ingests(topics, lake)
    return {feed: get_evolved_bronze(lake, feed).read() for feed in topics}


def evolve_bronze_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest pending messages into the evolved bronze tables and return each row's new columns."""
    extract = Extract(spark, data_dir)
    lake = create_bronze_lake(extract, *FEEDS)
    tables = ingest_with_schema_evolution(extract.topics, lake, NEWER_SENDER_FIELDS)
    records = transform_per_feed(
        lambda df, feed: df.withColumnRenamed(feed.key, "record_id"), tables
    )
    return records.select(
        "feed",
        "record_id",
        "kafka_partition",
        "kafka_offset",
        "coupon_code",
        F.col("app.build").alias("app_build"),
        F.col("app.beta").alias("app_beta"),
        "bins",
        "scanned",
    )
