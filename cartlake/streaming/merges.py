"""Incremental merges that pass only unprocessed messages to their target tables."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlake.operators.frames import transform_per_feed
from cartlake.sources.lake import Lake
from cartlake.sources.topics import Topics
from cartlake.streaming.runner import run_streams, start_stream


def merge_new_messages(
    merge: Callable[..., object],
    topics: Topics,
    lake: Lake,
    name: str,
    every: str | None = None,
) -> None:
    """Call ``merge`` with each topic's messages since the last run under this ``name``.

    An interrupted micro-batch is replayed, which is safe for every merge in this library.

    Args:
        merge: Takes one DataFrame of messages per topic, in the order of ``topics``.
    """
    streams = {feed: topic.read_stream() for feed, topic in topics.items()}

    def merge_batch(batch: DataFrame, _: int) -> None:
        merge(
            *[batch.where(F.col("feed") == feed.name).drop("feed") for feed in topics]
        )

    writer = transform_per_feed(
        lambda messages, _: messages, streams
    ).writeStream.foreachBatch(merge_batch)
    run_streams(
        "merge", {name: partial(start_stream, writer, lake, f"merge_{name}", every)}
    )
