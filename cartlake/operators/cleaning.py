"""Validation and deduplication of raw events."""

import operator
from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlake.feeds import BRONZE_ARRIVAL_ORDER, Feed
from cartlake.functions import ColumnOrName
from cartlake.functions.money import is_finite, to_double
from cartlake.functions.times import midnight, parse_event_time
from cartlake.operators.frames import top_per_key


def dedup_by_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Keep the first row per key by ``order``, deduplicating map-side before the shuffle."""
    return top_per_key(df, keys, order, 1, name="_place").drop("_place")


def require_not_null(columns: Sequence[str]) -> Column:
    """Return true where all columns are non-null. Empty strings and NaN count as non-null."""
    return reduce(operator.and_, [F.col(name).isNotNull() for name in columns])


def require_positive(column: str) -> Column:
    """Return true where the column is greater than zero, including NaN and Infinity."""
    return to_double(column) > 0


def require_in(column: str, values: Sequence[str]) -> Column:
    """Return true where the column is in ``values``. Matching is case- and whitespace-sensitive."""
    return F.col(column).isin(*values)


def validation_rules(feed: Feed) -> dict[str, Column]:
    """Return the feed's validation predicates in evaluation order, keyed by failure reason."""
    return {
        "null_id": require_not_null([feed.key]),
        "missing_field": require_not_null(
            [*feed.required, feed.measure, feed.category]
        ),
        "not_positive": require_positive(feed.measure),
        "not_allowed": require_in(feed.category, feed.allowed),
    }


def is_valid(feed: Feed) -> Column:
    """Return whether a row passes all of the feed's rules; never null. Ignores the timestamp."""
    return reduce(operator.and_, validation_rules(feed).values())


def first_failed_rule(feed: Feed) -> Column:
    """Return the name of the first rule that a row fails, or null for a valid row."""
    return F.coalesce(
        *[F.when(~rule, name) for name, rule in validation_rules(feed).items()]
    )


def dedup_by_arrival(
    raw: DataFrame, feed: Feed, arrival_order: Sequence[str] = BRONZE_ARRIVAL_ORDER
) -> DataFrame:
    """Keep the first record to arrive for each non-null id, whether or not it is valid."""
    return dedup_by_key(
        raw.where(require_not_null([feed.key])), [feed.key], arrival_order
    )


def filter_valid_events(raw: DataFrame, feed: Feed) -> DataFrame:
    """Return the valid rows with the event time parsed, without deduplicating.

    The parse is wrapped in a generator so that predicate pushdown does not evaluate it again.
    """
    event_time = F.explode(F.array(parse_event_time("timestamp")))
    return raw.where(is_valid(feed)).withColumn("timestamp", event_time)


def drop_lineage(df: DataFrame, feed: Feed) -> DataFrame:
    """Keep only the payload columns."""
    return df.select(*feed.columns)


def clean(bronze: DataFrame, feed: Feed) -> DataFrame:
    """Deduplicate by id, keeping the first record to arrive only if it is valid.

    The first record for an id is authoritative and is never replaced. If it is invalid, the id
    is dropped even if a later duplicate is valid.
    """
    # Validate and parse before deduplicating, so that the shuffle moves a boolean and a timestamp
    # instead of strings, and only the columns that are used downstream.
    event_time = parse_event_time("timestamp")
    flagged = bronze.withColumns({"valid": is_valid(feed), "timestamp": event_time})
    return drop_lineage(dedup_by_arrival(flagged, feed).where("valid"), feed)


def filter_timestamped(events: DataFrame) -> DataFrame:
    """Keep events with a non-null timestamp."""
    return events.where(F.isnotnull("timestamp"))


def filter_finite_amounts(orders: DataFrame) -> DataFrame:
    """Keep orders with a finite amount. Validation does not reject NaN or Infinity."""
    return orders.where(is_finite("amount"))


def filter_before_date(events: DataFrame, cutoff_date: date) -> DataFrame:
    """Keep events with a timestamp before the start of ``cutoff_date`` in UTC."""
    return events.where(F.col("timestamp") < midnight(cutoff_date))
