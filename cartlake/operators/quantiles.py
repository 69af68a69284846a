"""Exact quantiles for arbitrarily large groups."""

import operator
from collections.abc import Mapping, Sequence
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartlake.functions.counts import fill_default
from cartlake.operators.cleaning import require_not_null
from cartlake.operators.frames import group_count, union_all

# Bands are log-scale histogram buckets, each about 0.1% wider than the previous one.
_BANDS_PER_LOG_UNIT = 1024


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, Fraction],
    counts: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return the non-null value at rank ``ceil(q * n)`` per key for each named quantile ``q``.

    Spark's ``percentile`` collects a whole group in one task. This function instead counts rows
    per distinct value and aggregates those counts into narrow bands. The cumulative band counts
    locate each target rank, so only the distinct values in the matching bands are sorted.

    Args:
        keys: Grouping columns, which must not be null.
        value_col: A numeric column without NaN or infinities.
        counts: Named predicates on ``value_col``. Each adds a column counting the matching rows.
    """
    counts = counts or {}
    histogram = _banded_histogram(df, keys, value_col)
    key_window = Window.partitionBy(*keys)
    bands = (
        histogram.groupBy(*keys, "band")
        .agg(
            F.sum("size").alias("size"),
            *[
                F.sum(F.when(cond, F.col("rows"))).alias(name)
                for name, cond in counts.items()
            ],
        )
        .withColumn("total", F.sum("size").over(key_window))
        .withColumn(
            "below", F.sum("size").over(key_window.orderBy("band")) - F.col("size")
        )
    )

    target_bands = bands.where(
        reduce(operator.or_, map(_contains_rank, quantiles.values()))
    )
    cumulative_in_band = F.sum("size").over(
        Window.partitionBy(*keys, "band").orderBy(value_col)
    )
    quantile_cols = [
        F.when(_contains_rank(q), F.col(value_col)).alias(name)
        for name, q in quantiles.items()
    ]
    quantile_values = (
        histogram.join(
            target_bands.select(*keys, "band", "below", "total"), [*keys, "band"]
        )
        .withColumn("below", F.col("below") + cumulative_in_band - F.col("size"))
        .select(*keys, *quantile_cols)
    )
    return (
        union_all([quantile_values, bands.select(*keys, *counts)])
        .groupBy(*keys)
        .agg(
            *[fill_default(F.sum(name)).alias(name) for name in counts],
            *[F.max(name).alias(name) for name in quantiles],
        )
    )


def column_quantiles(
    df: DataFrame, columns: Mapping[str, Column], quantiles: Sequence[Fraction]
) -> dict[str, list[float | None]]:
    """Return exact quantiles of each named expression over all rows, None if it has no values."""
    values = df.select(
        *[column.cast("double").alias(name) for name, column in columns.items()]
    )
    unpivoted = values.unpivot([], list(columns), "name", "value")
    named_quantiles = {f"quantile_{index}": q for index, q in enumerate(quantiles)}
    rows = exact_quantiles(unpivoted, ["name"], "value", named_quantiles).collect()
    return {name: [None] * len(quantiles) for name in columns} | {
        name: q for name, *q in rows
    }


def _banded_histogram(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return the ``band``, row count (``rows``) and non-null count (``size``) per key and value."""
    value = F.col(value_col).cast("double")
    band = F.floor(F.signum(value) * F.log1p(F.abs(value)) * _BANDS_PER_LOG_UNIT)
    non_null_count = F.when(F.isnotnull(value_col), F.col("rows")).otherwise(0)
    # Spark infers this filter only on join branches. Applying it here lets all branches share a scan.
    value_counts = group_count(
        df.where(require_not_null(keys)), *keys, value_col, name="rows"
    )
    return value_counts.withColumns(
        {"band": fill_default(band), "size": non_null_count}
    )


def _contains_rank(q: Fraction) -> Column:
    """Return whether rank ``ceil(q * total)`` is in the range ``(below, below + size]``."""
    scaled_rank = F.col("total") * q.numerator
    lower = F.col("below")
    upper = F.col("below") + F.col("size")
    return (lower * q.denominator < scaled_rank) & (
        scaled_rank <= upper * q.denominator
    )
