"""A read-only extract of the shop's raw data in a single directory."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from cartlake.feeds import FEEDS, Feed
from cartlake.operators.cleaning import clean
from cartlake.session import materialize
from cartlake.sources.tables import Layer, Table, read_layer
from cartlake.sources.topics import FolderTopic, Topics, read_topics


@dataclass(frozen=True)
class Extract:
    """Bronze history and pending messages, stored as sibling Parquet files or directories.

    Each feed has a ``bronze_<feed>.parquet`` and an ``<event>_messages.parquet``, such as
    ``bronze_orders.parquet`` and ``order_messages.parquet``. Every job has a ``(spark, data_dir)``
    entry point that runs it on an extract, writing only to a scratch lake.
    """

    spark: SparkSession
    folder: str

    @property
    def bronze(self) -> Layer:
        return {
            feed: Table(
                self.spark, self._path(f"bronze_{feed.name}"), schema=feed.bronze_schema
            )
            for feed in FEEDS
        }

    @property
    def topics(self) -> Topics:
        return {
            feed: FolderTopic(self.spark, self._path(f"{feed.event_name}_messages"))
            for feed in FEEDS
        }

    def raw_rows(self) -> dict[Feed, DataFrame]:
        """Read each feed's raw bronze history."""
        return read_layer(self.bronze)

    def messages(self) -> dict[Feed, DataFrame]:
        """Read each feed's pending messages as a batch."""
        return read_topics(self.topics)

    def clean(self, feed: Feed) -> DataFrame:
        """Return the feed's cleaned history as a lazy DataFrame, for jobs that read it once."""
        return clean(self.bronze[feed].read(), feed)

    def stored_clean(self, feed: Feed, without: Sequence[str] = ()) -> DataFrame:
        """Materialize the feed's cleaned history, for jobs that read it several times.

        Spark cannot prune columns from a checkpoint, so list unused columns in ``without``.
        """
        return materialize(self.clean(feed).drop(*without))

    def _path(self, name: str) -> str:
        return f"{self.folder.rstrip('/')}/{name}.parquet"
