"""Skew-aware window functions that split hot keys across tasks."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartlake.functions import ColumnOrName, as_column
from cartlake.functions.times import is_within
from cartlake.operators.frames import union_all
from cartlake.operators.skew import salt_bucket_count, split_hot_keys
from cartlake.session import materialize

_CHUNK = "_chunk"
_CARRY_IN = "_carried"


@dataclass(frozen=True)
class _Scan:
    """A running aggregate (prefix scan) that can be resumed from a single carry-in value.

    Attributes:
        fold: The aggregate function applied over the running window frame.
        summarize: The same aggregate for a whole chunk, given each row's value and sort key.
        includes_current: Whether the window frame includes the current row.
        backwards: Whether to scan in descending order.
    """

    fold: Callable[[Column], Column]
    summarize: Callable[[Column, Column], Column]
    includes_current: bool
    backwards: bool = False

    def run(
        self,
        df: DataFrame,
        values: Mapping[str, Column],
        keys: Sequence[str],
        order: Sequence[str],
    ) -> DataFrame:
        """Add the running aggregate of each of the named ``values``, using a standard window."""
        direction = F.desc if self.backwards else F.asc
        window = Window.partitionBy(*keys).orderBy(*map(direction, order))
        frame = window.rowsBetween(
            Window.unboundedPreceding, 0 if self.includes_current else -1
        )
        return df.withColumns(
            {name: self.fold(values[name]).over(frame) for name in values}
        )


_PREVIOUS = _Scan(F.last, F.max_by, includes_current=False)
_NEXT = _Scan(F.last, F.min_by, includes_current=False, backwards=True)
_RUNNING_SUM = _Scan(F.sum, lambda value, _: F.sum(value), includes_current=True)
_LAST_KNOWN = _Scan(
    partial(F.last, ignorenulls=True),
    lambda value, sort_key: F.max_by(value, F.when(value.isNotNull(), sort_key)),
    includes_current=True,
)


@dataclass(frozen=True)
class Sequences:
    """Rows ordered within each key, with skew-aware window operations.

    Ordinary keys use a standard window, and consecutive operations share one shuffle. Hot keys are
    range-partitioned into evenly sized chunks. Each chunk is its own window partition, seeded with
    a carry-in row that holds the aggregate of all preceding chunks. Chunk boundaries are sampled
    from the data, so they work even if all of a key's rows have the same timestamp.

    Each ``with_`` method takes ``name=value`` pairs and adds a column for each.
    """

    keys: Sequence[str]
    order: Sequence[str]
    ordinary: DataFrame | None
    hot: DataFrame | None

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> "Sequences":
        """Build sequences sorted ascending by ``order``, which should be unique within a key.

        Without keys, all rows form one sequence. ``df`` is read several times.
        """
        ordinary, hot = split_hot_keys(df, keys) if keys else (None, df)
        return cls(keys, order, ordinary, hot)

    def split_by(self, **periods: Column) -> list["Sequences"]:
        """Split into one sequence per key and period, returned in groups with disjoint keys.

        An ordinary key's periods stay in one partition, so aggregating that group by key needs no
        second shuffle. A hot key's periods are distributed across partitions, and only periods
        that are themselves hot are chunked. Call this before any window operation.
        """
        keys, groups = [*self.keys, *periods], []
        if self.ordinary is not None:
            colocated = self.ordinary.repartition(*self.keys).withColumns(periods)
            groups.append(replace(self, keys=keys, ordinary=colocated, hot=None))
        if self.hot is not None:
            groups.append(self.of(self.hot.withColumns(periods), keys, self.order))
        return groups

    def with_previous(self, **values: ColumnOrName) -> "Sequences":
        """Add the previous row's value (lag), or null for the first row."""
        return self._scan(_PREVIOUS, values)

    def with_next(self, **values: ColumnOrName) -> "Sequences":
        """Add the next row's value (lead), or null for the last row."""
        return self._scan(_NEXT, values)

    def with_running_sum(self, **values: ColumnOrName) -> "Sequences":
        """Add the cumulative sum up to and including the current row."""
        return self._scan(_RUNNING_SUM, values)

    def with_last_known(self, **values: ColumnOrName) -> "Sequences":
        """Add the last non-null value up to and including the current row (forward fill)."""
        return self._scan(_LAST_KNOWN, values)

    def where(self, condition: Column) -> "Sequences":
        """Filter rows, so that later window operations see only those matching ``condition``."""
        ordinary = None if self.ordinary is None else self.ordinary.where(condition)
        hot = None if self.hot is None else self.hot.where(condition)
        return replace(self, ordinary=ordinary, hot=hot)

    def rows(self) -> DataFrame:
        """Return all rows, including the columns added so far."""
        dfs = [df for df in (self.ordinary, self.hot) if df is not None]
        return union_all(dfs).drop(_CHUNK)

    def _scan(self, scan: _Scan, values: dict[str, ColumnOrName]) -> "Sequences":
        inputs = {name: as_column(value) for name, value in values.items()}
        ordinary, hot = self.ordinary, self.hot
        if ordinary is not None:
            ordinary = scan.run(ordinary, inputs, self.keys, self.order)
        if hot is not None:
            # Materialize: the chunks are read twice and their sampled boundaries must not change.
            chunks = materialize(self._in_chunks(hot).withColumns(inputs))
            hot = self._scan_chunks(scan, chunks, inputs)
        return replace(self, ordinary=ordinary, hot=hot)

    def _in_chunks(self, hot: DataFrame) -> DataFrame:
        if _CHUNK in hot.columns:
            return hot
        num_chunks = salt_bucket_count(hot.sparkSession)
        partitioned = hot.repartitionByRange(num_chunks, *self.keys, *self.order)
        return partitioned.withColumn(_CHUNK, F.spark_partition_id())

    def _scan_chunks(
        self, scan: _Scan, df: DataFrame, names: Iterable[str]
    ) -> DataFrame:
        columns = {name: F.col(name) for name in names}
        chunk_keys = [*self.keys, _CHUNK]
        sort_key = F.struct(*self.order)
        chunk_aggs = df.groupBy(*chunk_keys).agg(
            *[
                scan.summarize(column, sort_key).alias(name)
                for name, column in columns.items()
            ]
        )
        carry = replace(scan, includes_current=False).run(
            chunk_aggs, columns, self.keys, [_CHUNK]
        )

        carry_order = F.lit(1 if scan.backwards else -1)
        seeded = union_all(
            [
                df.withColumn(_CARRY_IN, F.lit(0)),
                carry.withColumn(_CARRY_IN, carry_order),
            ]
        )
        scanned = scan.run(seeded, columns, chunk_keys, [_CARRY_IN, *self.order])
        return scanned.where(F.col(_CARRY_IN) == 0).drop(_CARRY_IN)


def asof_join(
    events: DataFrame,
    candidates: DataFrame,
    key: str,
    candidate_time: str,
    lookback: timedelta,
) -> DataFrame:
    """Join each event to the latest candidate with the same key at or before its ``timestamp``.

    Both sides are unioned into one timeline per key, which avoids join fan-out and yields exactly
    one row per event. Candidate columns are null for unmatched events. Null timestamps never match.

    Args:
        candidates: Timestamp ties are broken by comparing columns in order; the greatest row wins.
        candidate_time: The name of the candidates' timestamp column.
        lookback: The maximum age of a candidate relative to the event, inclusive.
    """
    event = F.struct(*events.drop(key, "timestamp").columns).alias("event")
    candidate = F.struct(*candidates.drop(key).columns).alias("candidate")
    timeline = union_all(
        [
            events.select(key, "timestamp", event),
            candidates.select(key, F.col(candidate_time).alias("timestamp"), candidate),
        ]
    )
    # On equal timestamps, candidates precede events because their null event column sorts first.
    sequences = Sequences.of(timeline, [key], ["timestamp", "event", "candidate"])
    matched = (
        sequences.with_last_known(match="candidate").rows().where(F.isnotnull("event"))
    )
    within_lookback = is_within(F.col("match")[candidate_time], "timestamp", lookback)
    return (
        matched.withColumn("match", F.when(within_lookback, F.col("match")))
        .select(key, "timestamp", "event.*", "match.*")
        .select(*events.columns, *candidates.drop(key).columns)
    )
