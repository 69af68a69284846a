"""Message topics backed by Kafka or by a Parquet directory that emulates it."""

import json
import re
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import datetime
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.listener import SourceProgress

from cartlake.feeds import Feed
from cartlake.sources.paths import exists

MESSAGE_SCHEMA = (
    "msg_offset bigint, msg_partition int, msg_timestamp timestamp, msg_value binary"
)


class Topic(Protocol):
    """A partitioned log of keyless messages, always read with ``MESSAGE_SCHEMA``."""

    def read(self) -> DataFrame:
        """Read all messages currently in the topic as a batch."""

    def read_stream(self) -> DataFrame:
        """Stream messages from the earliest offset."""

    def tail_stream(self) -> DataFrame:
        """Stream only new messages, starting from the latest offset."""

    def publish(self, messages: DataFrame) -> None:
        """Publish the ``msg_value`` of each row, without a key."""

    def backlog(self, progress: SourceProgress, consumed: int, at: datetime) -> int:
        """Return the consumer lag at time ``at``, given ``progress`` and the ``consumed`` count."""


Topics = Mapping[Feed, Topic]


def read_topics(topics: Topics) -> dict[Feed, DataFrame]:
    return {feed: topic.read() for feed, topic in topics.items()}


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. The session needs the ``spark-sql-kafka`` package.

    Attributes:
        options: Passed to the connector, for instance ``maxOffsetsPerTrigger``.
    """

    spark: SparkSession
    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict)

    def read(self) -> DataFrame:
        return from_kafka(
            self.spark.read.load(format="kafka", **self.source_options("earliest"))
        )

    def read_stream(self) -> DataFrame:
        return self._stream_from("earliest")

    def tail_stream(self) -> DataFrame:
        return self._stream_from("latest")

    def publish(self, messages: DataFrame) -> None:
        values = messages.select(F.col("msg_value").alias("value"))
        values.write.save(format="kafka", topic=self.name, **self._connection())

    def backlog(self, progress: SourceProgress, consumed: int, at: datetime) -> int:
        offsets = json.loads(progress.json)
        latest = offsets["latestOffset"][self.name]
        processed = offsets["endOffset"][self.name]
        return sum(
            offset - processed.get(partition, 0) for partition, offset in latest.items()
        )

    def source_options(self, starting_offsets: str) -> dict[str, str]:
        return {
            "subscribe": self.name,
            "startingOffsets": starting_offsets,
            **self._connection(),
        }

    def _connection(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **self.options}

    def _stream_from(self, starting_offsets: str) -> DataFrame:
        options = self.source_options(starting_offsets)
        return from_kafka(self.spark.readStream.load(format="kafka", **options))


def from_kafka(records: DataFrame) -> DataFrame:
    """Rename the Kafka connector's columns to match ``MESSAGE_SCHEMA``."""
    columns = ("offset", "partition", "timestamp", "value")
    return records.select(*[F.col(name).alias(f"msg_{name}") for name in columns])


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by a single Parquet file or an append-only Parquet directory.

    Attributes:
        options: Passed to the file source, for instance ``maxBytesPerTrigger``.
    """

    spark: SparkSession
    path: str
    options: Mapping[str, str] = field(default_factory=dict)

    def read(self) -> DataFrame:
        return self.spark.read.schema(MESSAGE_SCHEMA).parquet(self.path)

    def read_stream(self) -> DataFrame:
        if not exists(self.spark, self.path):
            raise FileNotFoundError(f"there is no topic at {self.path}")
        # The file source treats a plain path as a directory. A glob can also match a single file.
        glob = re.sub(r"([^/]+)/*$", r"{\1}", self.path)
        return (
            self.spark.readStream.schema(MESSAGE_SCHEMA)
            .options(**self.options)
            .parquet(glob)
        )

    def tail_stream(self) -> DataFrame:
        end_offset = self._end_offset(F.col("msg_partition"))
        return self.read_stream().where(
            end_offset.isNull() | (F.col("msg_offset") > end_offset)
        )

    def publish(self, messages: DataFrame) -> None:
        """Append the messages. Each task writes to one topic partition, after its last offset."""
        partition = F.spark_partition_id()
        # The lower 33 bits of this id are the row index within a task.
        row_index = F.monotonically_increasing_id().bitwiseAND(2**33 - 1)
        next_offset = F.coalesce(self._end_offset(partition) + 1, F.lit(0))
        messages.select(
            (next_offset + row_index).alias("msg_offset"),
            partition.alias("msg_partition"),
            F.current_timestamp().alias("msg_timestamp"),
            "msg_value",
        ).write.mode("append").parquet(self.path)

    def backlog(self, progress: SourceProgress, consumed: int, at: datetime) -> int:
        published = self.read().where(F.col("_metadata.file_modification_time") <= at)
        return max(published.count() - consumed, 0)

    def _end_offset(self, partition: Column) -> Column:
        """Return the highest offset in ``partition`` at call time, or null if it is empty."""
        offsets = {}
        if exists(self.spark, self.path):
            offsets = dict(
                self.read().groupBy("msg_partition").max("msg_offset").collect()
            )
        offset_map = F.map_from_arrays(
            F.lit(list(offsets)), F.lit(list(offsets.values()))
        )
        return offset_map.cast("map<int, bigint>")[partition]
