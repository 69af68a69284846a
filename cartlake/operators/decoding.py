"""Decoding and encoding of topic messages, shared by batch and streaming jobs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cartlake.feeds import LINEAGE_COLUMNS, Feed
from cartlake.functions.codec import (
    decode_utf8,
    encode_json,
    parse_fields_independently,
    parse_json,
)
from cartlake.functions.times import format_event_time


def flatten_payload(df: DataFrame, payload: Column) -> DataFrame:
    """Add the fields of the ``payload`` struct as columns. A null struct yields null columns.

    A generator is used to block predicate pushdown. With a plain projection, Spark would inline
    the whole parse expression into every downstream filter on a field.
    """
    return df.select(F.inline(F.array(payload)), "*")


def decode_messages(messages: DataFrame, feed: Feed) -> DataFrame:
    """Add the feed's payload columns to each message. No message is dropped."""
    return flatten_payload(
        messages, parse_json(decode_utf8("msg_value"), feed.payload_schema)
    )


def with_lineage(messages: DataFrame) -> DataFrame:
    """Rename the message partition and offset columns to match the bronze schema."""
    return messages.withColumnsRenamed(
        {"msg_partition": "kafka_partition", "msg_offset": "kafka_offset"}
    )


def with_audit_timestamp(
    df: DataFrame, name: str, now: Column | None = None
) -> DataFrame:
    """Add a processing timestamp, by default one wall-clock value per run or micro-batch."""
    return df.withColumn(name, F.current_timestamp() if now is None else now)


def to_bronze(
    messages: DataFrame,
    feed: Feed,
    now: Column | None = None,
    extra_fields: StructType | None = None,
) -> DataFrame:
    """Convert each message to a bronze row with its payload, lineage and ingestion timestamp.

    Args:
        extra_fields: Additional top-level payload fields to parse and append as columns.
    """
    df = with_audit_timestamp(
        with_lineage(decode_messages(messages, feed)), "ingestion_timestamp", now
    )
    if not extra_fields:
        return df.select(*feed.columns, *LINEAGE_COLUMNS)
    df = flatten_payload(
        df, parse_fields_independently(decode_utf8("msg_value"), extra_fields)
    )
    return df.select(*feed.columns, *LINEAGE_COLUMNS, *extra_fields.names)


def encode_events(events: DataFrame, feed: Feed) -> DataFrame:
    """Serialize cleaned events to ``msg_value`` bytes in the feed's wire format."""
    formatted = events.withColumn("timestamp", format_event_time("timestamp"))
    return formatted.select(encode_json(*feed.columns).alias("msg_value"))
