"""End-to-end pipeline: ingest topics into bronze, build silver and gold, and run quality checks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlake.plans.gold import DIM_USERS, build_models, check_models
from cartlake.plans.silver import refresh_layer
from cartlake.sources.extract import Extract
from cartlake.sources.lake import Lake
from cartlake.sources.topics import Topics
from cartlake.streaming.ingest import run_ingests


def run_all_layers(topics: Topics, lake: Lake) -> DataFrame:
    """Ingest all available messages, rebuild silver and gold, and return the check results.

    The broker timestamp is used as the ingestion time, so deduplication order does not depend on
    batch boundaries or restarts. A rerun ingests only new messages.
    """
    run_ingests(topics, lake, landed_at=F.col("msg_timestamp"))
    refresh_layer(lake.bronze, lake)
    build_models(lake)
    return check_models(lake)


def topics_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline on the pending messages in an empty lake and return the user summary."""
    lake = Lake.scratch(spark)
    run_all_layers(Extract(spark, data_dir).topics, lake)
    return spark.table(lake.qualified(DIM_USERS.name))
