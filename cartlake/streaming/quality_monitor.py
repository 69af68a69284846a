"""Hourly counts of bad messages in all topics, for quickly detecting a broken producer."""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlake.feeds import FEEDS, Feed
from cartlake.functions.counts import conditional_count
from cartlake.functions.times import HOUR, parse_event_time, slot_start
from cartlake.operators.cleaning import is_valid
from cartlake.operators.frames import group_count, transform_per_feed
from cartlake.sources.lake import Lake
from cartlake.streaming.live import UpsertTable

log = logging.getLogger(__name__)

_FAULTS = ("null_id", "invalid", "undated")
_SCHEMA = """
    feed string, hour_start timestamp, messages bigint,
    null_id bigint, invalid bigint, undated bigint, alert boolean
"""


def message_faults(messages: DataFrame, feed: Feed) -> DataFrame:
    """Return each decoded message's arrival hour and most severe ``fault`` (null if none)."""
    fault = (
        F.when(F.isnull(feed.key), "null_id")
        .when(~is_valid(feed), "invalid")
        .when(parse_event_time("timestamp").isNull(), "undated")
    )
    return messages.select(
        slot_start("msg_timestamp", HOUR).alias("hour_start"), fault.alias("fault")
    )


class QualityMonitor(UpsertTable):
    """Fault counts per feed and hour, with an alert when the rejection rate exceeds the limit."""

    name = "quality_monitor"
    feeds = FEEDS
    max_rejected_pct = 5

    def __init__(self, lake: Lake):
        super().__init__(lake)
        self.hours = self.change_log("hours", _SCHEMA, ["feed", "hour_start"])

    def transform(self, messages: Mapping[Feed, DataFrame]) -> DataFrame:
        hourly_counts = (
            transform_per_feed(message_faults, messages)
            .groupBy("feed", "hour_start")
            .agg(
                F.count("*").alias("messages"),
                *[conditional_count("fault", fault).alias(fault) for fault in _FAULTS],
            )
        )
        rejected = F.col("null_id") + F.col("invalid")
        return hourly_counts.withColumn(
            "alert", rejected * 100 > F.col("messages") * self.max_rejected_pct
        )

    def apply(self, batch: DataFrame, version: int) -> None:
        self.hours.commit(version, batch)
        alerts = self.hours.changes(version).where("alert")
        for feed, hour_count in group_count(alerts, "feed").collect():
            log.warning(
                "%s: too many bad messages in %d of the hours just updated",
                feed,
                hour_count,
            )

    def read(self) -> DataFrame:
        return self.hours.read()


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor the pending messages of all topics and return the hourly counts and alerts."""
    return QualityMonitor.run_on_extract(spark, data_dir)
