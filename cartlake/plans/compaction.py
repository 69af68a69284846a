"""Compaction of the small files that streaming micro-batches write to bronze tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlake.feeds import SESSIONS, Feed
from cartlake.functions.counts import fill_default
from cartlake.functions.times import utc_date
from cartlake.session import default_settings
from cartlake.sources.extract import Extract
from cartlake.sources.lake import Lake


def compact_bronze(
    bronze: DataFrame, feed: Feed, lake: Lake, target_size: str = "512m"
) -> DataFrame:
    """Write a compacted copy of a bronze table to ``compacted/<feed>``, partitioned by date.

    Args:
        target_size: The target amount of shuffle data per file. Larger dates get multiple files.

    Returns:
        The compacted table: the same rows, plus the ``ingestion_date`` partition column.
    """
    df = bronze.withColumn("ingestion_date", utc_date("ingestion_timestamp"))
    target_table = lake.table("compacted", feed.name, df.schema)
    file_size_conf = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": target_size}
    with default_settings(lake.spark, file_size_conf):
        target_table.overwrite(df, partition_by="ingestion_date")
    return target_table.read()


def compact_bronze_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the raw page views and return control totals and file counts per ingestion date."""
    bronze = Extract(spark, data_dir).bronze[SESSIONS].read()
    compacted = compact_bronze(bronze, SESSIONS, Lake.scratch(spark))
    totals = compacted.groupBy("ingestion_date").agg(
        F.count("*").alias("row_count"),
        F.count_distinct("session_id").alias("distinct_ids"),
        fill_default(F.sum("duration_seconds")).alias("total_seconds"),
    )
    file_counts = compacted.groupBy("ingestion_date").agg(
        F.count_distinct("_metadata.file_name").alias("file_count")
    )
    return totals.join(file_counts, "ingestion_date")
