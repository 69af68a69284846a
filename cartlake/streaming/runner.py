"""Helpers to start, monitor and stop streaming queries."""

import logging
from collections.abc import Callable, Mapping
from contextlib import suppress

from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from cartlake.errors import StepsFailed
from cartlake.sources.lake import Lake

log = logging.getLogger(__name__)

_POLL_SECONDS = 5


def start_stream(
    writer: DataStreamWriter, lake: Lake, name: str, every: str | None = None
) -> StreamingQuery:
    """Start a query with a dedicated checkpoint, resuming from it if it exists.

    Args:
        every: The trigger interval, such as ``"10 seconds"``, for a query that runs until it is
            stopped. If omitted, the query processes the available data and terminates.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = writer.trigger(**trigger).option(
        "checkpointLocation", lake.checkpoint(name)
    )
    return writer.queryName(lake.qualified(name)).start()


def run_streams(
    job: str, start_fns: Mapping[str, Callable[[], StreamingQuery]]
) -> None:
    """Start independent queries and wait for all to terminate. An interrupt stops them all.

    Raises:
        StepsFailed: Lists the failed queries. Each is logged as it fails; the others keep running.
    """
    running: dict[str, StreamingQuery] = {}
    failures: dict[str, Exception] = {}

    def record_failure(name: str, error: Exception) -> None:
        log.error("%s of %s failed: %s", job, name, error)
        failures[name] = error

    try:
        for name, start_fn in start_fns.items():
            try:
                running[name] = start_fn()
            except Exception as error:
                record_failure(name, error)
        while running:
            _poll_termination(next(iter(running.values())))
            terminated = [name for name, query in running.items() if not query.isActive]
            for name in terminated:
                if error := running.pop(name).exception():
                    record_failure(name, error)
    finally:
        for query in running.values():
            query.stop()
    if failures:
        raise StepsFailed(job, failures)


def _poll_termination(query: StreamingQuery) -> None:
    with suppress(StreamingQueryException):
        query.awaitTermination(_POLL_SECONDS)
