from pyspark.sql import functions as F
from pyspark.sql.streaming.listener import SourceProgress

from cartlake import FolderTopic, KafkaTopic
from cartlake.operators.frames import as_schema
from cartlake.sources.topics import MESSAGE_SCHEMA, from_kafka
from tests.support.compare import assert_same_rows
from tests.support.shop import at, make_dataframe


def test_publish_assigns_consecutive_offsets_per_partition(spark, lake):
    topic = FolderTopic(spark, lake.path("topic"))
    messages = spark.range(4, numPartitions=2).select(F.lit(b"{}").alias("msg_value"))
    topic.publish(messages)
    topic.publish(messages)
    expected_offsets = [
        (partition, offset) for partition in range(2) for offset in range(4)
    ]
    assert_same_rows(
        topic.read().select("msg_partition", "msg_offset"), expected_offsets
    )


def test_from_kafka_maps_records_to_message_schema(spark):
    schema = "key binary, value binary, partition int, offset long, timestamp timestamp"
    messages = from_kafka(
        make_dataframe(spark, schema, [(None, b"{}", 2, 9, at("2026-01-07"))])
    )
    assert messages.schema == as_schema(MESSAGE_SCHEMA)
    assert_same_rows(messages, [(9, 2, at("2026-01-07"), b"{}")])


def test_kafka_options_and_backlog(spark):
    # The broker address is a placeholder and is never contacted.
    topic = KafkaTopic(spark, "broker:9092", "orders", {"maxOffsetsPerTrigger": "5"})
    assert topic.source_options("latest") == {
        "kafka.bootstrap.servers": "broker:9092",
        "subscribe": "orders",
        "startingOffsets": "latest",
        "maxOffsetsPerTrigger": "5",
    }
    progress = SourceProgress.fromJson(
        {
            "description": "KafkaV2[Subscribe[orders]]",
            "startOffset": None,
            "endOffset": {"orders": {"0": 5}},
            "latestOffset": {"orders": {"0": 12, "1": 3}},
            "numInputRows": 5,
            "inputRowsPerSecond": 1.0,
            "processedRowsPerSecond": 1.0,
        }
    )
    assert topic.backlog(progress, consumed=5, at=at("2026-01-07")) == 10
