"""Small general-purpose DataFrame helpers."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from cartlake.feeds import Feed
from cartlake.functions import ColumnOrName


def as_schema(schema: StructType | str) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def literal_frame(
    spark: SparkSession, rows: Iterable[Sequence[object]], schema: StructType | str
) -> DataFrame:
    """Build a small or empty DataFrame from literals, so reading it needs no Python workers."""
    structs = F.array(*[F.struct(*map(F.lit, row)) for row in rows])
    single_row_df = spark.range(1, numPartitions=1)
    return single_row_df.select(F.inline(structs.cast(ArrayType(as_schema(schema)))))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def transform_per_feed(
    transform: Callable[[DataFrame, Feed], DataFrame],
    dfs_by_feed: Mapping[Feed, DataFrame],
) -> DataFrame:
    """Apply ``transform`` to each feed's rows and union the results, adding a ``feed`` column."""
    return union_all(
        transform(df, feed).select(F.lit(feed.name).alias("feed"), "*")
        for feed, df in dfs_by_feed.items()
    )


def row_count(df: DataFrame) -> DataFrame:
    """Return the row count as a single-row DataFrame, without triggering an action."""
    return df.agg(F.count("*").alias("row_count"))


def count_each(*dfs: DataFrame) -> list[int]:
    """Count the rows of each DataFrame in a single query, using the first one's session."""
    counts = union_all(
        row_count(df).select(F.lit(index).alias("place"), "row_count")
        for index, df in enumerate(dfs)
    )
    # When Spark counts from Parquet footers, empty files yield null instead of 0.
    return [count or 0 for _, count in sorted(counts.collect())]


def group_count(df: DataFrame, *keys: ColumnOrName, name: str = "n") -> DataFrame:
    """Return the row count per key in the column ``name``."""
    return df.groupBy(*keys).agg(F.count("*").alias(name))


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    n: int,
    name: str = "place",
) -> DataFrame:
    """Return the top ``n`` rows per key by ``order``, with a 1-based row number in ``name``.

    Spark plans this as a window group limit that also runs before the shuffle, so even a hot key
    shuffles at most ``n`` rows per input partition.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(name, row_number).where(F.col(name) <= n)


def join_summaries(left: DataFrame, right: DataFrame, *keys: str) -> DataFrame:
    """Full outer join two aggregated DataFrames on ``keys``.

    Each side has one row per key and is already partitioned by it, so the join cannot be skewed
    and needs no extra shuffle.
    """
    return left.join(right, list(keys), "full")
