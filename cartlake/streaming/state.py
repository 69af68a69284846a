"""Stateful deduplication over a stream's entire history.

These are streaming aggregations in update mode. Unlike ``dropDuplicates`` they pre-aggregate
duplicates before the shuffle, so a hot key does not cause skew. Their state is looked up by key,
so the cost of a micro-batch does not grow with the history.
"""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlake.feeds import MESSAGE_ARRIVAL_ORDER, Feed
from cartlake.functions.times import parse_event_time
from cartlake.operators.cleaning import is_valid
from cartlake.sources.changelog import DELETED

BATCH_MARKER = "batch_mark"


def batch_mark() -> Column:
    """Return a numeric marker that is constant within a micro-batch and unique across batches.

    Aggregates use it to distinguish new rows from old. Markers are only compared for equality and
    are salted on every query start, so a clock that moves backwards or repeats is harmless.
    """
    return F.xxhash64(F.current_timestamp(), F.lit(uuid.uuid4().hex))


def first_seen_in_this_batch() -> Column:
    """Return an aggregate that is true if the group had no rows in any earlier micro-batch."""
    return F.min(BATCH_MARKER) == F.max(BATCH_MARKER)


def clean_changes(messages: DataFrame, feed: Feed) -> DataFrame:
    """Return the change stream that keeps a table in sync with the deduplicated, valid events.

    Partitions are consumed at different rates, so the earliest record for an id can arrive after
    a later duplicate has been emitted. The superseding row then has ``overturns`` set, and
    ``DELETED`` too if the earliest record is invalid. Rows also include their ``msg_timestamp``.
    """
    record = F.struct(
        *MESSAGE_ARRIVAL_ORDER,
        BATCH_MARKER,
        *[name for name in feed.columns if name != feed.key]
    )
    current_marker = batch_mark()
    earliest = (
        messages.where(F.isnotnull(feed.key))
        .withColumn(BATCH_MARKER, current_marker)
        .groupBy(feed.key)
        .agg(
            F.min(record).alias("copy"),
            (~first_seen_in_this_batch()).alias("overturns"),
        )
        .where(F.col("copy")[BATCH_MARKER] == current_marker)
        .select(feed.key, "copy.*", "overturns")
    )
    return (
        earliest.where(is_valid(feed) | F.col("overturns"))
        .withColumns(
            {DELETED: ~is_valid(feed), "timestamp": parse_event_time("timestamp")}
        )
        .select(*feed.columns, "msg_timestamp", "overturns", DELETED)
    )
