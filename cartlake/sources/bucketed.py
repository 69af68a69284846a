"""Parquet tables bucketed by key, so that joins on that key avoid shuffling the table."""

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from cartlake.operators.frames import literal_frame
from cartlake.session import shuffle_partitions
from cartlake.sources import paths
from cartlake.sources.catalog import sql_string, unregister_table
from cartlake.sources.lake import Lake
from cartlake.sources.tables import MARK_SUCCESS


@dataclass(frozen=True)
class BucketedTable:
    """A single-writer Spark bucketed table.

    The bucket count is set to the session's shuffle partition count on the first write. It is
    encoded in the directory name, so later sessions can recover it without a persistent metastore.

    Attributes:
        sort_by: The column that files are sorted by, which enables data skipping for filters on it.
    """

    lake: Lake
    path: str
    schema: StructType
    key: Sequence[str]
    sort_by: str

    def is_complete(self) -> bool:
        return paths.is_complete(self.lake.spark, self._folder())

    def read(self) -> DataFrame:
        """Read the table, or return an empty DataFrame if no write has completed yet."""
        if not self.is_complete():
            return literal_frame(self.lake.spark, [], self.schema).limit(0)
        return self.lake.spark.table(self._registered())

    def aligned(self, df: DataFrame) -> DataFrame:
        """Co-partition ``df`` with this table and hint it as the shuffle hash join build side."""
        return df.repartition(self._buckets(), *self.key).hint("shuffle_hash")

    def write(self, df: DataFrame, bucketed_df: DataFrame | None = None) -> None:
        """Overwrite the table with ``df`` plus ``bucketed_df``, if given.

        ``bucketed_df`` is already partitioned by bucket, so it is not shuffled.
        """
        df = df.select(*self.schema.names).repartition(self._buckets(), *self.key)
        df = df if bucketed_df is None else df.unionByName(bucketed_df)
        self.lake.create_database()
        self.unregister()
        writer = df.write.bucketBy(self._buckets(), *self.key).sortBy(self.sort_by)
        writer.saveAsTable(
            self._name(), "parquet", "overwrite", path=self._folder(), **MARK_SUCCESS
        )

    def append(self, df: DataFrame) -> None:
        df = df.select(*self.schema.names).repartition(self._buckets(), *self.key)
        df.write.insertInto(self._registered())

    def unregister(self) -> None:
        """Drop the catalog entry but keep the data files. The next read registers it again."""
        unregister_table(self.lake.spark, self._name())

    def _registered(self) -> str:
        spark, name = self.lake.spark, self._name()
        if spark.catalog.tableExists(name):
            spark.catalog.refreshTable(name)
        else:
            self.lake.create_database()
            spark.sql(
                f"CREATE TABLE IF NOT EXISTS {name} ({self.schema.toDDL()}) USING parquet"
                f" CLUSTERED BY ({', '.join(self.key)}) SORTED BY ({self.sort_by})"
                f" INTO {self._buckets()} BUCKETS LOCATION {sql_string(self._folder())}"
            )
        return name

    def _name(self) -> str:
        digest = hashlib.sha256(self._folder().encode()).hexdigest()
        return self.lake.qualified(f"bucketed_{digest[:16]}")

    def _folder(self) -> str:
        return f"{self.path}/buckets-{self._buckets()}"

    def _buckets(self) -> int:
        existing_dir = paths.last_glob_match(self.lake.spark, f"{self.path}/buckets-*")
        return (
            int(existing_dir.rpartition("-")[2])
            if existing_dir
            else shuffle_partitions(self.lake.spark)
        )
