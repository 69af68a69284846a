"""Path-based tables, in any format for which the session has a data source."""

import uuid
from collections.abc import Mapping
from dataclasses import dataclass, replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from cartlake.feeds import Feed
from cartlake.operators.frames import literal_frame
from cartlake.session import clone_session
from cartlake.sources import paths

# Readers rely on the _SUCCESS marker, which may be disabled in a cluster's defaults.
MARK_SUCCESS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}

# File formats with no transaction log. Others, such as Delta, manage their own commits.
_PLAIN_FORMATS = ("parquet", "orc", "json", "csv", "avro")

# Only the DataSource V2 Parquet reader takes counts from footers. The default V1 reader scans rows.
_AGGREGATE_PUSHDOWN_CONF = {
    "spark.sql.sources.useV1SourceList": "",
    "spark.sql.parquet.aggregatePushdown": "true",
}


@dataclass(frozen=True)
class Table:
    """A table identified by its storage path.

    Attributes:
        schema: The declared schema, which lets Parquet reads skip schema inference.
        name: The table's qualified name in the catalog, if registered.
        streamed: Whether a stream appends to it, which may add a subdirectory per micro-batch.
    """

    spark: SparkSession
    path: str
    table_format: str = "parquet"
    schema: StructType | None = None
    name: str | None = None
    streamed: bool = False

    @property
    def sql_path(self) -> str:
        """The SQL identifier for querying the table by path, without a catalog entry."""
        return f"{self.table_format}.`{self.path.replace('`', '``')}`"

    @property
    def is_plain(self) -> bool:
        return self.table_format in _PLAIN_FORMATS

    def exists(self) -> bool:
        return paths.exists(self.spark, self.path)

    def read(self) -> DataFrame:
        """Read the table's current rows."""
        if self.schema is not None and self.table_format == "parquet":
            return self._reader().schema(self.schema).load(self.path)
        return self.read_as_stored()

    def read_for_counting(self) -> DataFrame:
        """Read with aggregate pushdown, so ``count_each`` only needs a Parquet table's footers."""
        if self.table_format != "parquet":
            return self.read()
        return replace(
            self, spark=clone_session(self.spark, _AGGREGATE_PUSHDOWN_CONF)
        ).read()

    def read_if_exists(self) -> DataFrame:
        """Read the table, or return an empty DataFrame with its schema if it does not exist."""
        return (
            self.read() if self.exists() else literal_frame(self.spark, [], self.schema)
        )

    def read_as_stored(self, **options: str) -> DataFrame:
        """Read the table with the schema found in storage, ignoring the declared schema."""
        return self._reader().load(self.path, **options)

    def overwrite(self, df: DataFrame, partition_by: str | None = None) -> None:
        """Overwrite all rows, leaving the table unchanged if the write fails."""
        if self.is_plain:
            staging_table = self.beside("drafts")
            staging_table.overwrite_in_place(df, partition_by)
            self.swap_in(staging_table)
        else:
            self.overwrite_in_place(df, partition_by)

    def overwrite_in_place(
        self, df: DataFrame, partition_by: str | None = None
    ) -> None:
        """Replace all rows using Spark's overwrite mode, which drops the old files first."""
        self._save(
            self._writer(df, partition_by), "overwrite", partitionOverwriteMode="static"
        )

    def swap_in(self, staging_table: "Table") -> None:
        """Back up this table (see :meth:`replaced_versions`) and move ``staging_table`` into place.

        Between the two renames a reader gets an error, never partial data. Object stores rename by
        copying, so use a format such as Delta there.
        """
        backup_id = f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
        backup_path = f"{self.beside('replaced').path}/{backup_id}"
        if self.exists():
            paths.move(self.spark, self.path, backup_path)
        try:
            paths.move(self.spark, staging_table.path, self.path)
        finally:
            if not self.exists() and paths.exists(self.spark, backup_path):
                paths.move(self.spark, backup_path, self.path)
        self._refresh()

    def replaced_versions(self) -> list["Table"]:
        """Return the backups from earlier rebuilds that are still in storage, oldest first."""
        backup_paths = paths.matches(
            self.spark, f"{self.beside('replaced').path}/[0-9]*"
        )
        return [replace(self, path=path, name=None) for path in backup_paths]

    def beside(self, purpose: str) -> "Table":
        """Return a table with the same schema and format under a hidden sibling directory."""
        parent, _, basename = paths.to_absolute_uri(self.spark, self.path).rpartition(
            "/"
        )
        return replace(self, path=f"{parent}/_{purpose}/{basename}", name=None)

    def replace_partitions(self, df: DataFrame, partition_by: str) -> None:
        """Overwrite only the partitions present in ``df`` (dynamic partition overwrite)."""
        self._save(
            self._writer(df, partition_by),
            "overwrite",
            partitionOverwriteMode="dynamic",
        )

    def append(self, df: DataFrame) -> None:
        self._save(self._writer(df), "append")

    def append_stream(self, stream: DataFrame) -> DataStreamWriter:
        """Return a writer that appends each micro-batch exactly once. It must be the only writer.

        Spark's file sink would hide rows previously written by a batch job, so tables with such
        rows use :meth:`append_batch` instead.
        """
        if self.is_plain and paths.is_complete(self.spark, self.path):
            return stream.writeStream.foreachBatch(self.append_batch)
        writer = stream.writeStream.format(self.table_format).outputMode("append")
        return writer.option("path", self.path)

    def append_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Append a micro-batch idempotently from within ``foreachBatch``."""
        query_id = self.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        if self.is_plain:
            batch_path = f"{self.path}/batch-{query_id}-{batch_id:010d}"
            replace(self, path=batch_path).overwrite_in_place(batch)
        else:
            self._save(
                self._writer(batch),
                "append",
                txnAppId=query_id,
                txnVersion=str(batch_id),
            )

    def _reader(self) -> DataFrameReader:
        reader = self.spark.read.format(self.table_format)
        return reader.option("recursiveFileLookup", self.streamed and self.is_plain)

    def _writer(
        self, df: DataFrame, partition_by: str | None = None
    ) -> DataFrameWriter:
        if partition_by is None:
            return df.write.format(self.table_format)
        # Rebalancing gives small partitions one file each and spreads large ones over many tasks.
        rebalanced = df.hint("rebalance", partition_by)
        return rebalanced.write.format(self.table_format).partitionBy(partition_by)

    def _save(self, writer: DataFrameWriter, mode: str, **options: str) -> None:
        writer.save(self.path, mode=mode, **options, **MARK_SUCCESS)
        self._refresh()

    def _refresh(self) -> None:
        if self.name and self.spark.catalog.tableExists(self.name):
            self.spark.catalog.refreshTable(self.name)


Layer = Mapping[Feed, Table]


def read_layer(layer: Layer) -> dict[Feed, DataFrame]:
    return {feed: table.read() for feed, table in layer.items()}
