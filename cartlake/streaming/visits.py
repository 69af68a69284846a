"""Streaming sessionization into visits, which are extended and merged as late page views arrive."""

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlake.feeds import SESSIONS, Feed
from cartlake.functions.counts import fill_default
from cartlake.functions.times import epoch_days_around, epoch_day, is_within
from cartlake.operators.cleaning import filter_timestamped, filter_valid_events
from cartlake.operators.frames import union_all
from cartlake.operators.visits import VISIT_GAP, activity_spans, assign_visits
from cartlake.sources.changelog import DELETED, EVENT_DAY
from cartlake.sources.lake import Lake
from cartlake.streaming.live import UpsertTable
from cartlake.streaming.state import BATCH_MARKER, batch_mark, first_seen_in_this_batch

# Visits are partitioned by start day, so a lookup for a view reads only nearby days. Longer visits
# could match a view from any day, so they share a sentinel partition that every lookup reads.
_LONG_VISIT = timedelta(hours=6)
_LONG_VISIT_PARTITION = -(2**31)

_VISIT_SCHEMA = f"""
    {EVENT_DAY} int, user_id string, visit_start timestamp, visit_end timestamp,
    view_count bigint, sightings bigint
"""
_OCCURRENCE_COLUMNS = ("user_id", "session_id", "timestamp")
_OCCURRENCE_SCHEMA = "user_id string, session_id string, timestamp timestamp"


class LiveVisits(UpsertTable):
    """Each user's visits, including open ones, with their distinct view counts.

    Spark's session windows require a watermark and do not support distinct counts. Instead, each
    micro-batch merges its views into the adjacent stored visits and never rereads earlier views,
    even for a shared account whose visit never ends.

    This requires additive counts, so a visit counts occurrences (``sightings``): distinct (view,
    timestamp) pairs. The few views with multiple timestamps are stored in ``retimed``, and their
    extra occurrences within a visit are subtracted to get the view count.
    """

    name = "user_visits"
    feeds = (SESSIONS,)

    def __init__(self, lake: Lake):
        super().__init__(lake)
        self.visits = self.change_log(
            "visits", _VISIT_SCHEMA, ["user_id", "visit_start"]
        )
        self.retimed = self.change_log(
            "retimed_views", _OCCURRENCE_SCHEMA, _OCCURRENCE_COLUMNS
        )

    def transform(self, messages: Mapping[Feed, DataFrame]) -> DataFrame:
        """Keep state per (view, timestamp) pair, plus one row per view under a null timestamp.

        When a view first gets a second timestamp, all earlier batches have the same original one.
        One of them has the minimum or maximum batch marker, so ``known_times`` is guaranteed to
        include the original timestamp.
        """
        views = filter_timestamped(filter_valid_events(messages[SESSIONS], SESSIONS))
        views = views.withColumns(
            {BATCH_MARKER: batch_mark(), "sent_time": F.col("timestamp")}
        )
        known_times = F.array(
            F.min_by("sent_time", BATCH_MARKER), F.max_by("sent_time", BATCH_MARKER)
        )
        return (
            views.withColumn("timestamp", F.explode(F.array("timestamp", F.lit(None))))
            .groupBy(*_OCCURRENCE_COLUMNS)
            .agg(
                first_seen_in_this_batch().alias("is_new"),
                F.when(F.min("sent_time") < F.max("sent_time"), known_times).alias(
                    "known_times"
                ),
            )
        )

    def apply(self, batch: DataFrame, version: int) -> None:
        batch = self.stage("views", batch)
        new_occurrences = batch.where(
            F.isnotnull("timestamp") & F.col("is_new")
        ).select(*_OCCURRENCE_COLUMNS)
        duplicate_views = batch.where(F.isnotnull("known_times"))
        known_duplicates = duplicate_views.withColumn(
            "timestamp", F.explode("known_times")
        ).select(*_OCCURRENCE_COLUMNS)
        new_duplicates = new_occurrences.join(
            duplicate_views, ["user_id", "session_id"], "left_semi"
        )
        self.retimed.commit(
            version, known_duplicates.unionByName(new_duplicates).distinct()
        )

        spans = activity_spans(new_occurrences, F.count("*").alias("sightings"))
        nearby_visits = self._stored_visits_near(new_occurrences, version - 1)
        spans = self.stage("spans", assign_visits(union_all([spans, nearby_visits])))
        self.visits.commit(
            version,
            union_all([self._merged(spans, version), _merged_visit_tombstones(spans)]),
        )

    def read(self) -> DataFrame:
        return self.visits.read().select(
            "user_id", "visit_start", "visit_end", "view_count"
        )

    def _stored_visits_near(self, views: DataFrame, version: int) -> DataFrame:
        """Return nearby stored visits as spans. Unlike new spans, they have an ``event_day``."""
        days = epoch_days_around("timestamp", _LONG_VISIT + VISIT_GAP)
        day = F.explode(F.array_append(days, _LONG_VISIT_PARTITION))
        stored_visits = self.visits.lookup(
            views.select("user_id", day.alias(EVENT_DAY)), version
        )
        return stored_visits.withColumnsRenamed(
            {"visit_start": "start", "visit_end": "end"}
        )

    def _merged(self, spans: DataFrame, version: int) -> DataFrame:
        """Aggregate spans into visits and return those that contain a new span."""
        visits = (
            spans.groupBy("user_id", "visit_start")
            .agg(
                F.max("end").alias("visit_end"),
                F.sum("sightings").alias("sightings"),
                F.bool_or(F.isnull(EVENT_DAY)).alias("has_changed"),
            )
            .where("has_changed")
        )
        duplicate_views = self.retimed.lookup(spans.select("user_id"), version)
        return (
            visits.join(
                _count_duplicate_views(visits, duplicate_views),
                ["user_id", "visit_start"],
                "left",
            )
            .withColumn("view_count", F.col("sightings") - fill_default("repeats"))
            .withColumn(EVENT_DAY, _partition_day())
        )


def _partition_day() -> Column:
    is_short = is_within("visit_start", "visit_end", _LONG_VISIT)
    return F.when(is_short, epoch_day("visit_start")).otherwise(_LONG_VISIT_PARTITION)


def _merged_visit_tombstones(spans: DataFrame) -> DataFrame:
    """Return tombstones for stored visits that were merged into a visit with an earlier start."""
    merged_visits = spans.where(
        F.isnotnull(EVENT_DAY) & (F.col("start") != F.col("visit_start"))
    )
    return merged_visits.select(
        EVENT_DAY,
        "user_id",
        F.col("start").alias("visit_start"),
        F.lit(True).alias(DELETED),
    )


def _count_duplicate_views(visits: DataFrame, duplicate_views: DataFrame) -> DataFrame:
    """Count, per visit, the extra occurrences of views that appear with multiple timestamps."""
    days = F.explode(F.sequence(epoch_day("visit_start"), epoch_day("visit_end")))
    return (
        duplicate_views.withColumn("day", epoch_day("timestamp"))
        .join(visits.withColumn("day", days), ["user_id", "day"])
        .where(F.col("timestamp").between(F.col("visit_start"), F.col("visit_end")))
        .groupBy("user_id", "visit_start")
        .agg((F.count("*") - F.count_distinct("session_id")).alias("repeats"))
    )


def stream_user_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the pending page views and return the sessionized visits."""
    return LiveVisits.run_on_extract(spark, data_dir)
