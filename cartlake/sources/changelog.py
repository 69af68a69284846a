"""Merge-on-read upserts for plain Parquet, which has no ``MERGE``: snapshots and change batches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cartlake.errors import CartlakeError
from cartlake.operators.cleaning import dedup_by_key
from cartlake.operators.frames import as_schema, literal_frame, union_all
from cartlake.sources.bucketed import BucketedTable
from cartlake.sources.lake import Lake
from cartlake.sources.paths import is_complete, last_glob_match
from cartlake.sources.tables import Table

DELETED = "_deleted"
EVENT_DAY = "event_day"
SNAPSHOT_EVERY = 32

_VERSION = "_version"
_MAX_VALUES_IN_FILTER = 2000


class ChangeLog:
    """A versioned table with a non-null ``key``. A single writer commits batches numbered from 0.

    Earlier versions stay readable, so a job that derives version ``n`` from version ``n - 1`` can
    be retried after a failure without double counting. Snapshots are bucketed by the key.
    All files are sorted by ``event_day`` if present, otherwise by the first key column.
    """

    def __init__(
        self, lake: Lake, path: str, schema: StructType | str, key: Sequence[str]
    ):
        self.lake = lake
        self.spark = lake.spark
        self.path = path
        self.schema = as_schema(schema)
        self.key = list(key)
        self._stored = (
            StructType([*self.schema]).add(DELETED, "boolean").add(_VERSION, "long")
        )
        self._sort_by = EVENT_DAY if EVENT_DAY in self.schema.names else self.key[0]

    def start_from(self, df: DataFrame) -> None:
        """Write the initial snapshot (version -1), which precedes the first batch."""
        self._snapshot(0).write(self._as_stored(df, -1))

    def has_starting_rows(self) -> bool:
        return self._snapshot(0).is_complete() or self.latest_version() >= 0

    def latest_version(self) -> int:
        snapshot_path = last_glob_match(self.spark, f"{self.path}/snapshots/*")
        version = int(snapshot_path.rpartition("/")[2]) if snapshot_path else 0
        while is_complete(self.spark, self._batch_folder(version)):
            version += 1
        return version - 1

    def read(self, version: int | None = None) -> DataFrame:
        """Read the table as of ``version``, which defaults to the latest."""
        parts = self._current(self.latest_version() if version is None else version)
        return union_all(parts).select(*self.schema.names)

    def lookup(self, keys: DataFrame, version: int) -> DataFrame:
        """Semi-join the table as of ``version`` with ``keys``, on all columns of ``keys``.

        A small set of lookup keys is pushed down as a filter for bucket pruning and data skipping.
        Lookup keys that match one version of a row must also match its later versions.
        """
        snapshot, changes = self._parts(version)
        if version < 0 and not snapshot.is_complete():
            return changes.select(*self.schema.names)
        predicate = F.lit(True)
        if self._sort_by in keys.columns:
            values = (
                keys.select(self._sort_by).distinct().take(_MAX_VALUES_IN_FILTER + 1)
            )
            if len(values) <= _MAX_VALUES_IN_FILTER:
                predicate = F.col(self._sort_by).isin([value for (value,) in values])
        if set(keys.columns) == set(self.key):
            keys = snapshot.aligned(keys.distinct())
        else:
            # Spark only splits a skewed join if the lookup keys are not already partitioned by key.
            keys = keys.distinct().hint("rebalance")
        parts = [part.where(predicate) for part in (snapshot.read(), changes)]
        matches = union_all(
            part.join(keys, keys.columns, "left_semi") for part in parts
        )
        return self._latest(matches).select(*self.schema.names)

    def changes(self, version: int) -> DataFrame:
        """Return the rows of one batch, including their ``DELETED`` flag."""
        return self._batches(version, version).drop(_VERSION)

    def commit(self, version: int, df: DataFrame) -> None:
        """Upsert ``df``, setting missing columns to null. Rows flagged ``DELETED`` are deletes."""
        if is_complete(self.spark, self._batch_folder(version + 1)):
            raise CartlakeError(
                f"{self.path} has moved past version {version}; use a new location"
            )
        if (
            version
            and version % SNAPSHOT_EVERY == 0
            and not self._snapshot(version).is_complete()
        ):
            self._snapshot(version).write(*self._current(version - 1))
            self._snapshot(version - 2 * SNAPSHOT_EVERY).unregister()
        batch = self._as_stored(df, version).sortWithinPartitions(self._sort_by)
        Table(self.spark, self._batch_folder(version)).overwrite_in_place(batch)

    def _current(self, version: int) -> tuple[DataFrame, DataFrame]:
        """Return the rows upserted since the snapshot and the unchanged snapshot rows."""
        snapshot, changes = self._parts(version)
        changed_keys = snapshot.aligned(changes.select(*self.key))
        is_single_batch = version % SNAPSHOT_EVERY == 0
        upserts = (
            changes.where(~F.col(DELETED)) if is_single_batch else self._latest(changes)
        )
        return upserts, snapshot.read().join(changed_keys, self.key, "left_anti")

    def _parts(self, version: int) -> tuple[BucketedTable, DataFrame]:
        first = max(version, 0) // SNAPSHOT_EVERY * SNAPSHOT_EVERY
        return self._snapshot(first), self._batches(first, version)

    def _latest(self, df: DataFrame) -> DataFrame:
        return dedup_by_key(df, self.key, [F.desc(_VERSION)]).where(~F.col(DELETED))

    def _snapshot(self, before_version: int) -> BucketedTable:
        folder = f"{self.path}/snapshots/{before_version:010d}"
        return BucketedTable(self.lake, folder, self._stored, self.key, self._sort_by)

    def _batch_folder(self, version: int) -> str:
        return f"{self.path}/changes/{version:010d}"

    def _batches(self, first: int, last: int) -> DataFrame:
        if last < first:
            return literal_frame(self.spark, [], self._stored).limit(0)
        folders = map(self._batch_folder, range(first, last + 1))
        return self.spark.read.schema(self._stored).parquet(*folders)

    def _as_stored(self, df: DataFrame, version: int) -> DataFrame:
        df = union_all([self._batches(0, -1), df.withColumn(_VERSION, F.lit(version))])
        df = df.fillna({DELETED: False})
        return df.select(
            *[F.col(field.name).cast(field.dataType) for field in self._stored]
        )
