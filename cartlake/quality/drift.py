"""Schema drift detection: compare message payloads with the declared schemas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlake.feeds import Feed
from cartlake.functions.codec import decode_utf8, infer_json_field_types
from cartlake.operators.frames import transform_per_feed
from cartlake.sources.extract import Extract


def observed_fields(messages: DataFrame, feed: Feed) -> DataFrame:
    """Summarize each top-level field and JSON type observed in a topic.

    Reports the message count, the first and last time seen, and whether the field is declared.
    """
    fields = F.explode(infer_json_field_types(decode_utf8("msg_value")))
    return (
        messages.select(fields.alias("field_name", "json_type"), "msg_timestamp")
        .groupBy("field_name", "json_type")
        .agg(
            F.count("*").alias("messages"),
            F.min("msg_timestamp").alias("first_seen"),
            F.max("msg_timestamp").alias("last_seen"),
        )
        .withColumn("declared", F.col("field_name").isin(feed.columns))
    )


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fields and types observed in the messages available in each topic."""
    return transform_per_feed(observed_fields, Extract(spark, data_dir).messages())
