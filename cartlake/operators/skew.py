"""Hot key detection and salted joins for skewed data."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlake.operators.frames import group_count
from cartlake.session import shuffle_partitions

# Keys with fewer rows than this are not worth splitting, regardless of their share of the data.
MIN_HOT_ROWS = 20_000

_PROBE_ROWS_PER_HOT_KEY = 100
_SALT = "_salt"


def salt_bucket_count(spark: SparkSession) -> int:
    """Return the number of salt buckets: several per shuffle partition, so they hash evenly."""
    return 4 * shuffle_partitions(spark)


def build_hot_key_predicate(df: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a predicate matching the hot keys of ``df``, or None if there are none.

    A key is hot if it alone would fill half of an average shuffle partition, so there are at most
    twice as many hot keys as partitions. They are estimated from a random sample of ``df``, which
    should be cheap to read. The estimate affects only partitioning, never query results.
    """
    key_hash = F.xxhash64(*keys)
    fraction = min(1.0, _PROBE_ROWS_PER_HOT_KEY / MIN_HOT_ROWS)
    counts = group_count(
        df.select(*keys).sample(fraction, seed=0), key_hash.alias("key")
    )
    avg_partition_rows = counts.agg(F.sum("n")).scalar() / shuffle_partitions(
        df.sparkSession
    )
    hot = counts.where(
        F.col("n") >= F.greatest(avg_partition_rows / 2, F.lit(MIN_HOT_ROWS * fraction))
    )
    hot_hashes = [row.key for row in hot.collect()]
    return key_hash.isin(hot_hashes) if hot_hashes else None


def split_hot_keys(
    df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``df`` into ordinary-key and hot-key rows. The latter is None if no key is hot."""
    is_hot = build_hot_key_predicate(df, keys)
    return (df, None) if is_hot is None else (df.where(~is_hot), df.where(is_hot))


class SaltedRows:
    """A DataFrame salted so that joins on ``keys`` spread each hot key across tasks.

    Hot-key rows are salted by the hash of ``spread_by``, and only the hot keys of the other side
    are replicated to every salt bucket. Spark's AQE skew join handling does not apply when the
    other side comes directly from an aggregation, as per-key summaries do.
    """

    def __init__(self, df: DataFrame, keys: Sequence[str], spread_by: str):
        self._rows = df
        self._keys = list(keys)
        self._salts = None
        is_hot = build_hot_key_predicate(df, keys)
        if is_hot is not None:
            self._salts = F.when(is_hot, salt_bucket_count(df.sparkSession)).otherwise(
                1
            )
            self._rows = df.withColumn(_SALT, F.pmod(F.hash(spread_by), self._salts))
            self._keys.append(_SALT)

    def join(self, other: DataFrame, how: str = "inner") -> DataFrame:
        """Inner or left join with a DataFrame that has few rows per key."""
        if self._salts is None:
            return self._rows.join(other, self._keys, how)
        replicated = other.withColumn(
            _SALT, F.explode(F.sequence(F.lit(0), self._salts - 1))
        )
        return self._rows.join(replicated, self._keys, how).drop(_SALT)

    @contextmanager
    def shuffled_once(self) -> Iterator[None]:
        """Repartition by join key and cache, so joins in this context shuffle only the other side.

        Cached partitions lost with an executor are recomputed from lineage.
        """
        original_df = self._rows
        self._rows = original_df.repartition(*self._keys).persist()
        try:
            # Spark uses a cache's partitioning only after the cache has been populated.
            self._rows.count()
            yield
        finally:
            self._rows.unpersist()
            self._rows = original_df


def broadcast_if_small(df: DataFrame, max_rows: int = 100_000) -> DataFrame:
    """Add a broadcast hint to a narrow, materialized DataFrame of at most ``max_rows`` rows.

    A larger DataFrame is returned unchanged, and Spark shuffles it and splits skewed partitions.
    """
    return F.broadcast(df) if df.count() <= max_rows else df
