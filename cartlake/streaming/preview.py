"""Live preview of a topic, for inspecting what its producers are sending."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from cartlake.feeds import Feed
from cartlake.functions.codec import decode_utf8, encode_json
from cartlake.operators.decoding import decode_messages
from cartlake.session import scratch_path
from cartlake.sources.topics import Topic


def print_rows(batch: DataFrame) -> None:
    """Print every row in full as a line of JSON.

    Rows are fetched one partition at a time. Spark's console sink would collect the whole batch
    and then truncate the output.
    """
    for (line,) in batch.select(
        decode_utf8(encode_json(*batch.columns))
    ).toLocalIterator():
        print(line, flush=True)


def start_preview(
    topic: Topic, feed: Feed, show: Callable[[DataFrame], None] = print_rows
) -> StreamingQuery:
    """Show the decoded payload of each new message until the query is stopped.

    The backlog is skipped and no table is written. The checkpoint is temporary, so every preview
    starts from the end of the topic.
    """
    payloads = decode_messages(topic.tail_stream(), feed).select(*feed.columns)
    writer = payloads.writeStream.foreachBatch(lambda batch, _: show(batch))
    return writer.start(
        checkpointLocation=scratch_path(payloads.sparkSession, "preview")
    )
