"""Bronze table inspection: read checks, latest rows and column profiling."""

import logging
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlake.feeds import BRONZE_ARRIVAL_ORDER, ORDERS, Feed
from cartlake.functions.money import is_finite, to_double
from cartlake.operators.frames import (
    group_count,
    literal_frame,
    transform_per_feed,
    row_count,
    union_all,
)
from cartlake.session import run_concurrently
from cartlake.sources.extract import Extract
from cartlake.sources.tables import Layer, Table

log = logging.getLogger(__name__)

_LAYER_SCHEMA = (
    "table_name string, row_count bigint, "
    "column_count int, column_names string, column_types string"
)


def layer_report(spark: SparkSession, layer: Layer) -> DataFrame:
    """Return the row count and stored schema of each table in the layer.

    Raises:
        StepsFailed: If any table cannot be read. The error lists every such table.
    """

    def describe_table(name: str, table: Table) -> tuple[str, int, int, str, str]:
        df = table.read_as_stored()
        column_names, column_types = zip(*df.dtypes, strict=True)
        return (
            name,
            df.count(),
            len(column_names),
            ", ".join(column_names),
            ", ".join(column_types),
        )

    steps = {
        feed.name: partial(describe_table, feed.name, table)
        for feed, table in layer.items()
    }
    summaries = run_concurrently(spark, "table verification", steps)
    return literal_frame(spark, summaries.values(), _LAYER_SCHEMA)


def latest_ingested(bronze: DataFrame, n: int = 10) -> DataFrame:
    """Return the ``n`` most recently ingested rows, ranked from 1, with the total row count.

    Also logs the table's schema.
    """
    log.info("schema of the bronze table:\n%s", bronze.schema.treeString())
    latest_df = bronze.orderBy(*map(F.desc, BRONZE_ARRIVAL_ORDER)).limit(n)
    sortable_row = F.struct(
        *BRONZE_ARRIVAL_ORDER, F.struct(*bronze.columns).alias("row")
    )
    sorted_df = latest_df.agg(
        F.sort_array(F.collect_list(sortable_row), asc=False)["row"].alias("rows")
    )
    return sorted_df.select(F.posexplode("rows").alias("position", "row")).select(
        (F.col("position") + 1).alias("place"),
        "row.*",
        row_count(bronze).scalar().alias("total_rows"),
    )


def column_profile(bronze: DataFrame, feed: Feed) -> DataFrame:
    """Profile each payload column: null count, exact distinct count, and length or range stats.

    Each column is scanned and aggregated separately, so a task holds only one column's value
    counts. A combined aggregation would hold the values of all columns, each with an aggregation
    buffer for every metric.
    """

    def profile_column(name: str) -> DataFrame:
        blank_count = max_length = min_value = max_value = F.lit(None)
        if name == feed.measure:
            finite_value = F.when(is_finite(to_double(name)), to_double(name))
            min_value = F.min(finite_value)
            max_value = F.max(finite_value)
        else:
            blank_count = count_rows_where(F.trim(name) == "")
            max_length = F.max(F.length(name))
        return group_count(bronze, name).select(
            F.lit(name).alias("column_name"),
            F.zeroifnull(F.sum("n")).alias("row_count"),
            count_rows_where(F.isnull(name)).alias("null_count"),
            F.count(name).alias("distinct_count"),
            blank_count.cast("long").alias("blank_count"),
            max_length.cast("int").alias("max_length"),
            min_value.cast("double").alias("min_number"),
            max_value.cast("double").alias("max_number"),
        )

    def count_rows_where(condition: Column) -> Column:
        return F.zeroifnull(F.sum(F.when(condition, F.col("n"))))

    return union_all(map(profile_column, feed.columns))


def verify_bronze_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that every bronze table is readable, and return its row count and schema."""
    return layer_report(spark, Extract(spark, data_dir).bronze)


def latest_bronze_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most recently ingested raw orders."""
    return latest_ingested(Extract(spark, data_dir).bronze[ORDERS].read_as_stored())


def bronze_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the payload columns of every bronze table."""
    return transform_per_feed(column_profile, Extract(spark, data_dir).raw_rows())
