"""Base classes for tables that are updated by streaming directly from the topics."""

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from functools import partial
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from cartlake.feeds import Feed
from cartlake.operators.decoding import decode_messages
from cartlake.operators.frames import as_schema
from cartlake.session import default_settings
from cartlake.sources.catalog import materialize_table
from cartlake.sources.changelog import ChangeLog
from cartlake.sources.extract import Extract
from cartlake.sources.lake import Lake
from cartlake.sources.tables import Table
from cartlake.sources.topics import Topics
from cartlake.streaming.runner import run_streams, start_stream

# These tables accept arbitrarily late data, so state is never evicted and must be kept on disk.
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class LiveTable(ABC):
    """A table stored under ``live/<name>`` and maintained by one checkpointed streaming query."""

    name: ClassVar[str]
    feeds: ClassVar[Sequence[Feed]]

    def __init__(self, lake: Lake):
        self.lake = lake
        self.spark = lake.spark

    @abstractmethod
    def transform(self, messages: Mapping[Feed, DataFrame]) -> DataFrame:
        """Build the streaming query from a stream of decoded messages for each of ``feeds``."""

    @abstractmethod
    def sink(self, stream: DataFrame) -> DataStreamWriter:
        """Return the writer that stores the query's output."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the result as of the last completed micro-batch."""

    def start(self, topics: Topics, every: str | None = None) -> StreamingQuery:
        """Start or resume the query. Without ``every`` it stops once the topics are drained."""
        messages = {
            feed: decode_messages(topics[feed].read_stream(), feed)
            for feed in self.feeds
        }
        writer = self.sink(self.transform(messages))
        with default_settings(self.spark, _ROCKSDB_STATE_CONF):
            return start_stream(writer, self.lake, self.name, every)

    def run(self, topics: Topics, every: str | None = None) -> DataFrame:
        """Run the query until it terminates and return the result."""
        run_streams("live update", {self.name: partial(self.start, topics, every)})
        return self.read()

    def publish_snapshot(self) -> DataFrame:
        """Copy the current result to the catalog table ``snapshot_<name>``, for SQL users."""
        self.lake.create_database()
        return materialize_table(self.read(), self.lake.table("snapshot", self.name))

    def stage(self, suffix: str, df: DataFrame) -> DataFrame:
        """Stage a DataFrame for reuse in a micro-batch, overwriting the previous batch's data."""
        return self.lake.stage(f"{self.name}_{suffix}", df)

    @classmethod
    def run_on_extract(cls, spark: SparkSession, data_dir: str) -> DataFrame:
        """Process an extract's pending messages in a scratch lake and return the result."""
        return cls(Lake.scratch(spark)).run(Extract(spark, data_dir).topics)


class AppendOnlyTable(LiveTable):
    """A live table whose rows never change once they are written."""

    schema: ClassVar[str]

    @property
    def table(self) -> Table:
        return self.lake.streamed("live", self.name, as_schema(self.schema))

    def sink(self, stream: DataFrame) -> DataStreamWriter:
        return self.table.append_stream(stream)

    def read(self) -> DataFrame:
        return self.table.read_if_exists()


class UpsertTable(LiveTable):
    """A live table updated by upserts. Micro-batch ``n`` becomes commit ``n`` of its change logs.

    Spark replays an interrupted micro-batch. ``apply`` depends only on commit ``n - 1`` and on its
    own writes in the current batch, so the replay is idempotent.
    """

    @abstractmethod
    def apply(self, batch: DataFrame, version: int) -> None:
        """Commit the changes from one micro-batch of the query's output."""

    def sink(self, stream: DataFrame) -> DataStreamWriter:
        return stream.writeStream.outputMode("update").foreachBatch(self.apply)

    def change_log(
        self, log_name: str, schema: StructType | str, key: Sequence[str]
    ) -> ChangeLog:
        return ChangeLog(
            self.lake, self.lake.path("live", self.name, log_name), schema, key
        )
