"""Streaming view and visitor counts per page over a sliding window."""

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlake.feeds import SESSIONS, Feed
from cartlake.functions.times import epoch_day, to_micros, shift_time, slot_start
from cartlake.operators.cleaning import filter_timestamped, filter_valid_events
from cartlake.sources.changelog import EVENT_DAY
from cartlake.sources.lake import Lake
from cartlake.streaming.live import UpsertTable
from cartlake.streaming.state import BATCH_MARKER, batch_mark

# A view falls into several adjacent windows, which share a state row to reduce state size.
_WINDOWS_PER_BLOCK = 8

_GROUP_KEYS = (EVENT_DAY, "window_start", "page_viewed")
_SCHEMA = f"""
    {EVENT_DAY} int, window_start timestamp, page_viewed string,
    view_count bigint, user_count bigint
"""


class PageTraffic(UpsertTable):
    """Exact distinct counts of views and users per page and event-time window.

    Distinct counts are not additive, but counts of first occurrences are. The stateful query emits
    each view and each user once per window and page, and each batch adds those to the counts.
    """

    name = "page_traffic"
    feeds = (SESSIONS,)
    length = timedelta(hours=1)
    slide = timedelta(minutes=15)

    def __init__(self, lake: Lake):
        super().__init__(lake)
        self.counts = self.change_log("counts", _SCHEMA, _GROUP_KEYS)

    def transform(self, messages: Mapping[Feed, DataFrame]) -> DataFrame:
        current_marker = batch_mark()
        views = filter_timestamped(
            filter_valid_events(messages[SESSIONS], SESSIONS)
        ).withColumn(BATCH_MARKER, current_marker)
        window = F.window("timestamp", _interval(self.length), _interval(self.slide))
        stacked_ids = F.stack(
            F.lit(2), F.lit(False), "session_id", F.lit(True), "user_id"
        )
        occurrences = views.select(
            window, "page_viewed", BATCH_MARKER, stacked_ids.alias("is_user", "id")
        )

        def window_start_if_first_seen(window_index: int) -> Column:
            start = shift_time("block", window_index * self.slide)
            markers = F.when(F.col("window.start") == start, F.col(BATCH_MARKER))
            return F.when(
                (F.min(markers) == current_marker) & (F.max(markers) == current_marker),
                start,
            )

        block_start = slot_start("window.start", _WINDOWS_PER_BLOCK * self.slide)
        new_windows = F.array(
            *map(window_start_if_first_seen, range(_WINDOWS_PER_BLOCK))
        )
        return (
            occurrences.withColumn("block", block_start)
            .groupBy("block", "page_viewed", "is_user", "id")
            .agg(new_windows.alias("new_windows"))
            .select(
                F.explode("new_windows").alias("window_start"), "page_viewed", "is_user"
            )
            .where(F.isnotnull("window_start"))
        )

    def apply(self, batch: DataFrame, version: int) -> None:
        deltas = (
            batch.withColumn(EVENT_DAY, epoch_day("window_start"))
            .groupBy(*_GROUP_KEYS)
            .agg(
                F.count_if(~F.col("is_user")).alias("view_count"),
                F.count_if("is_user").alias("user_count"),
            )
        )
        deltas = self.stage("added", deltas)
        previous = self.counts.lookup(deltas.select(*_GROUP_KEYS), version - 1)
        sums = [F.sum(name).alias(name) for name in ("view_count", "user_count")]
        self.counts.commit(
            version, deltas.unionByName(previous).groupBy(*_GROUP_KEYS).agg(*sums)
        )

    def read(self) -> DataFrame:
        return self.counts.read().drop(EVENT_DAY)


def _interval(duration: timedelta) -> str:
    return f"{to_micros(duration)} microseconds"


def stream_page_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the pending page views and return sliding-window counts per page."""
    return PageTraffic.run_on_extract(spark, data_dir)
