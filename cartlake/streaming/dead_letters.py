"""Dead-letter table for raw payloads with no decodable id, which bronze stores only as nulls."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlake.feeds import FEEDS, Feed
from cartlake.functions.codec import decode_utf8, is_json_object
from cartlake.functions.counts import fill_default
from cartlake.operators.frames import transform_per_feed
from cartlake.streaming.live import AppendOnlyTable


def dead_letters(messages: DataFrame, feed: Feed) -> DataFrame:
    """Return the decoded messages that have no id, with their raw payload and failure reason."""
    size_bytes = fill_default(F.octet_length("msg_value")).cast("long")
    reason = (
        F.when(size_bytes == 0, "empty")
        .when(is_json_object(decode_utf8("msg_value")), "missing_id")
        .otherwise("not_object")
    )
    return messages.where(F.isnull(feed.key)).select(
        "msg_partition",
        "msg_offset",
        size_bytes.alias("size_bytes"),
        reason.alias("reason"),
        "msg_timestamp",
        "msg_value",
    )


class DeadLetters(AppendOnlyTable):
    """Messages from all topics that have no decodable id, retained for inspection and replay."""

    name = "dead_letters"
    feeds = FEEDS
    schema = """
        feed string, msg_partition int, msg_offset bigint, size_bytes bigint, reason string,
        msg_timestamp timestamp, msg_value binary
    """

    def transform(self, messages: Mapping[Feed, DataFrame]) -> DataFrame:
        return transform_per_feed(dead_letters, messages)


def dead_letter_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the dead letters from the pending messages and return them without their payloads."""
    return DeadLetters.run_on_extract(spark, data_dir).drop(
        "msg_timestamp", "msg_value"
    )
