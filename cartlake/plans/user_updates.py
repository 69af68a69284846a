"""Update the user summary incrementally from new messages, without re-aggregating the history."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlake.feeds import ORDERS, SESSIONS, Feed
from cartlake.functions.money import MONEY_TYPE, sum_money
from cartlake.operators.cleaning import dedup_by_arrival, is_valid
from cartlake.operators.frames import union_all
from cartlake.operators.marts import (
    USER_COLUMNS,
    USER_COUNTERS,
    user_totals,
    with_user_figures,
)
from cartlake.plans.merge import (
    get_earliest_payloads,
    merge_outcome,
    require_history,
    unseen,
)
from cartlake.session import materialize, run_concurrently
from cartlake.sources.changelog import ChangeLog
from cartlake.sources.extract import Extract
from cartlake.sources.lake import Lake

_SCHEMA = f"""
    user_id string, total_spent double, avg_order_value double, avg_session_duration double,
    most_used_device string, outcome string, spent {MONEY_TYPE.simpleString()},
    {", ".join(f"{counter} bigint" for counter in USER_COUNTERS)}
"""


class UpdatedUsers:
    """The user summary, stored with the additive sums and counts needed for incremental updates.

    State tables track the ids seen in each feed for deduplication. An update commits the ids first
    and the summary last, under the same version, and reads ids only up to the summary's version.
    An interrupted update therefore has no effect and is safe to retry.
    """

    def __init__(self, lake: Lake):
        self.lake = lake
        base_dir = lake.path("merged", "dim_users")
        self.table = ChangeLog(lake, f"{base_dir}/users", _SCHEMA, ["user_id"])
        self.ids = {
            feed: ChangeLog(
                lake, f"{base_dir}/{feed.name}", f"{feed.key} string", [feed.key]
            )
            for feed in (ORDERS, SESSIONS)
        }

    def load_history(
        self, bronze_orders: DataFrame, bronze_sessions: DataFrame
    ) -> None:
        """Run the initial load from bronze, unless a previous run completed it."""
        if not self.table.has_starting_rows():
            totals = self._totals(self._record_history, bronze_orders, bronze_sessions)
            self.table.start_from(
                with_user_figures(totals).withColumn("outcome", F.lit("kept"))
            )

    def merge(self, order_messages: DataFrame, session_messages: DataFrame) -> None:
        """Add events with new ids to the totals, upserting only the affected users."""
        require_history(self.table.has_starting_rows())
        version = self.table.latest_version() + 1
        deltas = self._totals(
            partial(self._record_new, version), order_messages, session_messages
        )
        deltas = self.lake.stage("dim_users_added", deltas)
        existing = self.table.lookup(deltas.select("user_id"), version - 1)
        totals = (
            union_all([deltas, existing])
            .groupBy("user_id")
            .agg(
                sum_money("spent").alias("spent"),
                *[F.sum(counter).alias(counter) for counter in USER_COUNTERS],
                F.max("outcome").alias("outcome"),
            )
            .withColumn("outcome", merge_outcome())
        )
        self.table.commit(version, with_user_figures(totals))

    def read(self) -> DataFrame:
        return self.table.read().select(*USER_COLUMNS, "outcome")

    def _totals(
        self,
        record_ids: Callable[[Feed, DataFrame], DataFrame],
        orders: DataFrame,
        sessions: DataFrame,
    ) -> DataFrame:
        """Record the ids of both feeds concurrently and aggregate the new valid events per user."""
        inputs = {ORDERS: orders, SESSIONS: sessions}
        steps = {
            feed.name: partial(record_ids, feed, df) for feed, df in inputs.items()
        }
        new_events = run_concurrently(self.lake.spark, "user update", steps)
        return user_totals(
            *[new_events[feed.name].where(is_valid(feed)) for feed in inputs]
        )

    def _record_history(self, feed: Feed, bronze: DataFrame) -> DataFrame:
        deduped = materialize(
            dedup_by_arrival(bronze, feed).select(*feed.columns).drop("timestamp")
        )
        self.ids[feed].start_from(deduped)
        return deduped

    def _record_new(self, version: int, feed: Feed, messages: DataFrame) -> DataFrame:
        incoming = get_earliest_payloads(messages, feed).drop("timestamp")
        incoming = self.lake.stage(f"dim_users_{feed.name}", incoming)
        new_events = materialize(unseen(incoming, self.ids[feed], version - 1))
        self.ids[feed].commit(version, new_events)
        return new_events


def update_dim_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the user summary from bronze, merge the pending messages and return the result."""
    extract = Extract(spark, data_dir)
    users = UpdatedUsers(Lake.scratch(spark))
    users.load_history(extract.bronze[ORDERS].read(), extract.bronze[SESSIONS].read())
    users.merge(extract.topics[ORDERS].read(), extract.topics[SESSIONS].read())
    return users.read()
