"""The storage layout of a lakehouse under one root directory."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cartlake.feeds import FEEDS
from cartlake.session import scratch_path
from cartlake.sources.catalog import create_database
from cartlake.sources.tables import Layer, Table


@dataclass(frozen=True)
class Lake:
    """The table and checkpoint locations of a lakehouse.

    Attributes:
        root: An absolute path or URI that all executors can reach.
        database: The catalog database in which tables and views are published.
        table_format: The format of the tables, such as ``parquet`` or ``delta``.
    """

    spark: SparkSession
    root: str
    database: str = "cartlake"
    table_format: str = "parquet"

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Lake":
        """Return an empty lake in the shared checkpoint directory, with its own database."""
        root = scratch_path(spark, "cartlake")
        return cls(spark, root, database=root.rpartition("/")[2])

    @property
    def bronze(self) -> Layer:
        return {
            feed: self.streamed("bronze", feed.name, feed.bronze_schema)
            for feed in FEEDS
        }

    @property
    def silver(self) -> Layer:
        return {
            feed: self.table("silver", feed.name, feed.silver_schema) for feed in FEEDS
        }

    def gold(self, model: str) -> Table:
        path = self.path("gold", model)
        return Table(self.spark, path, self.table_format, name=self.qualified(model))

    def table(self, zone: str, name: str, schema: StructType | None = None) -> Table:
        """Return the table at ``<root>/<zone>/<name>``, with catalog name ``<zone>_<name>``."""
        path = self.path(zone, name)
        catalog_name = self.qualified(f"{zone}_{name}")
        return Table(self.spark, path, self.table_format, schema, catalog_name)

    def streamed(self, zone: str, name: str, schema: StructType) -> Table:
        """Like :meth:`table`, but for a table that a streaming query appends to."""
        return replace(self.table(zone, name, schema), streamed=True)

    def stage(self, name: str, df: DataFrame) -> DataFrame:
        """Stage ``df`` for reuse within a recurring job, overwriting the previous run's data.

        Unlike a cached DataFrame, the copy survives executor loss, has size statistics for join
        planning, and is planned with adaptive query execution, which stateful streams disable.
        """
        staging_table = Table(self.spark, self.path("staged", name), schema=df.schema)
        staging_table.overwrite_in_place(df)
        return staging_table.read()

    def store(self, zone: str, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table with ``df`` and read it back."""
        table = self.table(zone, name, df.schema)
        table.overwrite(df)
        return table.read()

    def checkpoint(self, stream_name: str) -> str:
        return self.path("checkpoints", stream_name)

    def path(self, *parts: str) -> str:
        return "/".join([self.root.rstrip("/"), *parts])

    def qualified(self, name: str) -> str:
        return f"{self.database}.{name}"

    def create_database(self) -> None:
        create_database(self.spark, self.database, self.path("catalog"))
