"""Flags and counts for categorical columns."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from cartlake.functions import ColumnOrName, as_column
from cartlake.functions.money import rounded_ratio


def fill_default(column: ColumnOrName, default: object = 0) -> Column:
    """Replace nulls in the column with ``default``."""
    return F.coalesce(column, F.lit(default))


def status_flag(column: ColumnOrName, value: str) -> Column:
    """Check whether the column equals ``value``, returning false for nulls."""
    return as_column(column).eqNullSafe(value)


def conditional_count(column: ColumnOrName, value: str) -> Column:
    """Count the rows in a group where the column equals ``value``."""
    return F.count_if(status_flag(column, value))


def rate_pct(count: ColumnOrName, total: ColumnOrName) -> Column:
    """Return ``count`` as a percentage of ``total``, rounded half up to two decimals."""
    return rounded_ratio(as_column(count) * 100, total)


def most_frequent(counts: Mapping[str, ColumnOrName]) -> Column:
    """Return the most frequent value, breaking ties by name, or null if no count is positive.

    Unlike ``mode``, per-value counters support codegen and can be updated incrementally.
    """
    candidates = [
        F.when(
            as_column(count) > 0,
            F.struct(-as_column(count), F.lit(value).alias("value")),
        )
        for value, count in counts.items()
    ]
    return F.array_min(F.array(*candidates))["value"]
