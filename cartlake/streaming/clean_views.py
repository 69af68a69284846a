"""The silver page view table, updated incrementally instead of rebuilt daily."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from cartlake.feeds import SESSIONS, Feed
from cartlake.sources.lake import Lake
from cartlake.streaming.live import UpsertTable
from cartlake.streaming.state import clean_changes


class LiveSilverSessions(UpsertTable):
    """One row per page view whose earliest message is valid."""

    name = "silver_sessions"
    feeds = (SESSIONS,)

    def __init__(self, lake: Lake):
        super().__init__(lake)
        self.views = self.change_log("views", SESSIONS.clean_schema, [SESSIONS.key])

    def transform(self, messages: Mapping[Feed, DataFrame]) -> DataFrame:
        return clean_changes(messages[SESSIONS], SESSIONS)

    def apply(self, batch: DataFrame, version: int) -> None:
        self.views.commit(version, batch)

    def read(self) -> DataFrame:
        return self.views.read()


def stream_silver_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the pending page views as a stream and return the resulting table."""
    return LiveSilverSessions.run_on_extract(spark, data_dir)
