"""Persisted progress metrics for every ingest micro-batch, used to detect growing consumer lag."""

import logging
import threading
from datetime import datetime, timedelta
from uuid import UUID

from pyspark.sql import DataFrame
from pyspark.sql.streaming.listener import (
    QueryProgressEvent,
    QueryStartedEvent,
    QueryTerminatedEvent,
    StreamingQueryListener,
    StreamingQueryProgress,
)

from cartlake.feeds import Feed
from cartlake.operators.frames import as_schema, literal_frame, union_all
from cartlake.sources.lake import Lake
from cartlake.sources.topics import Topic, Topics
from cartlake.streaming.ingest import ingest_name, run_ingests

log = logging.getLogger(__name__)

_LISTENER_TIMEOUT_SECONDS = 300
_SCHEMA = """
    feed string, batch_id bigint, started_at timestamp, input_rows bigint, duration_ms bigint,
    rows_per_second double, backlog_messages bigint, falling_behind boolean
"""


class ProgressRecorder:
    """Appends a row per completed micro-batch of one ingest to ``progress/<feed>``.

    Create it before the ingest starts. ``backlog_messages`` is the number of unconsumed messages
    after the batch, and ``falling_behind`` is true if that number grew since the previous batch.
    """

    def __init__(self, topic: Topic, lake: Lake, feed: Feed):
        self.topic = topic
        self.feed = feed
        self.table = lake.table("progress", feed.name, as_schema(_SCHEMA))
        self._landed = lake.bronze[feed].read_if_exists().count()
        self._backlog: int | None = None

    def record(self, progress: StreamingQueryProgress) -> None:
        row = self._measure(progress)
        self.table.append(literal_frame(self.table.spark, [row], self.table.schema))

    def _measure(self, progress: StreamingQueryProgress) -> tuple:
        started_at = datetime.fromisoformat(progress.timestamp)
        ended_at = started_at + timedelta(milliseconds=progress.batchDuration)
        self._landed += progress.numInputRows
        backlog = self.topic.backlog(progress.sources[0], self._landed, ended_at)
        falling_behind = self._backlog is not None and backlog > self._backlog
        self._backlog = backlog
        return (
            self.feed.name,
            progress.batchId,
            started_at,
            progress.numInputRows,
            progress.batchDuration,
            progress.processedRowsPerSecond,
            backlog,
            falling_behind,
        )


class _IngestListener(StreamingQueryListener):
    """Routes the progress of each completed micro-batch to its recorder by query name."""

    def __init__(self, recorders: dict[str, ProgressRecorder]):
        self.recorders = recorders
        self.ended: dict[UUID, threading.Event] = {}

    def onQueryStarted(self, event: QueryStartedEvent) -> None:
        if event.name in self.recorders:
            self.ended[event.runId] = threading.Event()

    def onQueryProgress(self, event: QueryProgressEvent) -> None:
        if (
            event.progress.runId in self.ended
            and "addBatch" in event.progress.durationMs
        ):
            self.recorders[event.progress.name].record(event.progress)

    def onQueryTerminated(self, event: QueryTerminatedEvent) -> None:
        if event.runId in self.ended:
            self.ended[event.runId].set()

    def await_last_events(self) -> None:
        """Wait for each query's termination event.

        Events are asynchronous but ordered, so by then all of the query's batches are recorded.
        """
        if not all(
            terminated.wait(_LISTENER_TIMEOUT_SECONDS)
            for terminated in self.ended.values()
        ):
            log.warning(
                "the last micro-batches may be missing from the progress record"
            )


def run_recorded_ingests(
    topics: Topics, lake: Lake, every: str | None = None
) -> DataFrame:
    """Run the ingests while recording their progress, and return all metrics recorded so far."""
    recorders = {
        lake.qualified(ingest_name(feed)): ProgressRecorder(topic, lake, feed)
        for feed, topic in topics.items()
    }
    listener = _IngestListener(recorders)
    lake.spark.streams.addListener(listener)
    try:
        run_ingests(topics, lake, every)
    finally:
        listener.await_last_events()
        lake.spark.streams.removeListener(listener)
    return union_all(recorder.table.read_if_exists() for recorder in recorders.values())
