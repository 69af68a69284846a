"""Staging views that expose the silver layer to SQL users and the gold tables."""

from pyspark.sql import DataFrame, SparkSession

from cartlake.descriptions import describe
from cartlake.feeds import INVENTORY, ORDERS, SESSIONS, Feed
from cartlake.plans.silver import create_silver_lake
from cartlake.sources.catalog import materialize_view
from cartlake.sources.lake import Lake


def staging_name(feed: Feed) -> str:
    return f"stg_{feed.name}"


def staging_columns(feed: Feed) -> dict[str, str]:
    """Map silver columns to view columns, prefixing only ``timestamp`` with the event name."""
    column_mapping = {name: name for name in feed.silver_schema.names}
    return column_mapping | {"timestamp": f"{feed.event_name}_timestamp"}


def publish_staging_view(lake: Lake, feed: Feed) -> DataFrame:
    """Publish the feed's staging view. It reads silver by path, so it reflects every rebuild."""
    select_list = ", ".join(
        f"`{name}` AS {alias}" for name, alias in staging_columns(feed).items()
    )
    lake.create_database()
    return materialize_view(
        lake.spark,
        lake.qualified(staging_name(feed)),
        f"SELECT {select_list} FROM {lake.silver[feed].sql_path}",
        describe(staging_name(feed), list(staging_columns(feed).values())),
    )


def stg_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the silver order table and return the ``stg_orders`` view over it."""
    return publish_staging_view(create_silver_lake(spark, data_dir, ORDERS), ORDERS)


def stg_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the silver page view table and return the ``stg_sessions`` view over it."""
    return publish_staging_view(create_silver_lake(spark, data_dir, SESSIONS), SESSIONS)


def stg_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the silver stock movement table and return the ``stg_inventory`` view over it."""
    return publish_staging_view(
        create_silver_lake(spark, data_dir, INVENTORY), INVENTORY
    )
