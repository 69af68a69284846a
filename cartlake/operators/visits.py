"""Sessionization of page views into visits, based on an inactivity gap."""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from cartlake.functions.times import slot_start, is_within

VISIT_GAP = timedelta(minutes=30)
VIEW_ORDER = ("timestamp", "session_id")


def assign_visits(
    spans: DataFrame, gap: timedelta = VISIT_GAP, order: str = "start"
) -> DataFrame:
    """Add ``visit_start`` to activity spans with columns ``user_id``, ``start`` and ``end``.

    Spans that overlap or are at most ``gap`` apart belong to the same visit. One task processes all
    of a user's spans, so pass pre-aggregated rows such as :func:`activity_spans`, not raw views.

    Args:
        order: A column that sorts a user's spans by start time.
    """
    user_window = Window.partitionBy("user_id").orderBy(order)
    prev_max_end = F.max("end").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    new_visit_start = F.when(is_within(prev_max_end, "start", gap), None).otherwise(
        F.col("start")
    )
    return spans.withColumn("visit_start", new_visit_start).withColumn(
        "visit_start", F.max("visit_start").over(user_window)
    )


def activity_spans(
    views: DataFrame,
    *aggregates: Column,
    gap: timedelta = VISIT_GAP,
    slot: str | None = None,
) -> DataFrame:
    """Aggregate timestamped views into one ``start`` to ``end`` span per user and time slot.

    Slots are tumbling windows of length ``gap``, so a slot's views always belong to the same visit.
    This bounds the output however active a user is: at most 48 rows a day for a 30-minute gap.

    Args:
        slot: A column with each view's precomputed slot. It is kept in the output.
    """
    grouped = views.groupBy(
        "user_id", slot or slot_start("timestamp", gap).alias("_slot")
    )
    bounds = F.min("timestamp").alias("start"), F.max("timestamp").alias("end")
    return grouped.agg(*bounds, *aggregates).drop("_slot")


def group_by_visit(
    views: DataFrame,
    *aggregates: Column,
    gap: timedelta = VISIT_GAP,
    slot: str | None = None,
    across_slots: Callable[[DataFrame], DataFrame] = lambda spans: spans,
) -> GroupedData:
    """Compute ``aggregates`` per time slot and group them by ``user_id`` and ``visit_start``.

    Args:
        slot: A column with each view's precomputed slot, so that an existing sort can be reused.
        across_slots: A transform that adds columns derived from a user's other slots to each span.
    """
    spans = across_slots(activity_spans(views, *aggregates, gap=gap, slot=slot))
    return assign_visits(spans, gap, order=slot or "start").groupBy(
        "user_id", "visit_start"
    )
