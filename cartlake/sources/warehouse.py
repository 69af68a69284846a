"""JDBC access to an external SQL warehouse."""

import logging
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import partial
from urllib.parse import urlparse

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlake.errors import CartlakeError, ChecksFailed
from cartlake.functions.money import is_finite
from cartlake.session import run_concurrently, is_local_mode, scratch_path

log = logging.getLogger(__name__)

URL_SETTING = "spark.cartlake.warehouse.url"


@dataclass(frozen=True)
class Warehouse:
    """A database whose JDBC driver is on Spark's classpath.

    Attributes:
        properties: Connection properties and Spark JDBC options, such as ``user``.
        max_connections: The maximum number of concurrent write tasks per table.
    """

    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    max_connections: int = 32

    @classmethod
    def from_settings(cls, spark: SparkSession) -> "Warehouse":
        """The warehouse at ``spark.cartlake.warehouse.url``.

        A local session without that setting gets a new embedded Derby database to try things
        out with. No other process can see it.
        """
        if url := spark.conf.get(URL_SETTING, None):
            return cls(spark, url)
        if not is_local_mode(spark):
            raise CartlakeError(
                f"set {URL_SETTING} to a database that all executors can reach"
            )
        db_path = urlparse(scratch_path(spark, "warehouse")).path
        log.warning(
            "%s is not set; loading an embedded database at %s", URL_SETTING, db_path
        )
        spark._jvm.System.setProperty("derby.stream.error.file", f"{db_path}.log")
        with cls(spark, f"jdbc:derby:{db_path};create=true")._connection():
            return cls(spark, f"jdbc:derby:{db_path}")

    def read(self, name: str) -> DataFrame:
        return self.spark.read.jdbc(self.url, name, properties=dict(self.properties))

    def replace_tables(self, tables: Mapping[str, DataFrame]) -> dict[str, int]:
        """Atomically replace the given tables and return their row counts.

        The executors load a staging table for each. Once all are complete, a single transaction
        swaps them in, so dashboards never see a mix of old and new data. This requires a database
        with transactional DDL, such as PostgreSQL.
        """
        steps = {name: partial(self._stage, name, df) for name, df in tables.items()}
        row_counts = run_concurrently(self.spark, "warehouse load", steps)
        existing_tables = self._table_names()
        with self._transaction() as execute:
            for name in tables:
                if name.lower() in existing_tables:
                    execute(f"DROP TABLE {name}")
                execute(self._rename_statement(_staging_name(name), name))
        return row_counts

    def _stage(self, name: str, df: DataFrame, max_attempts: int = 3) -> int:
        """Load ``df`` into the staging table, retrying if the row counts differ.

        A task that commits just before its executor is lost is rerun and inserts duplicates.
        Counting the rows in the database detects this, and the table is then reloaded.
        """
        expected = df.count()
        options = {"batchsize": "10000", "numPartitions": str(self.max_connections)}
        for _ in range(max_attempts):
            writer = nullify_non_finite(df).write
            writer.jdbc(
                self.url,
                _staging_name(name),
                "overwrite",
                options | {**self.properties},
            )
            actual = self.read(
                f"(SELECT COUNT(*) AS n FROM {_staging_name(name)}) t"
            ).first()[0]
            if actual == expected:
                return actual
            log.warning("%s: staged %d rows instead of %d", name, actual, expected)
        raise ChecksFailed(f"{name}: staged {actual} rows instead of {expected}")

    def _rename_statement(self, old_name: str, new_name: str) -> str:
        if self.url.startswith("jdbc:derby:"):
            return f"RENAME TABLE {old_name} TO {new_name}"
        return f"ALTER TABLE {old_name} RENAME TO {new_name}"

    def _table_names(self) -> set[str]:
        names = set()
        with self._connection() as connection:
            result_set = connection.getMetaData().getTables(
                None, connection.getSchema(), "%", None
            )
            while result_set.next():
                names.add(result_set.getString("TABLE_NAME").lower())
        return names

    @contextmanager
    def _transaction(self) -> Iterator[Callable[[str], object]]:
        with self._connection() as connection:
            connection.setAutoCommit(False)
            try:
                yield connection.createStatement().executeUpdate
                connection.commit()
            except BaseException:
                connection.rollback()
                raise

    @contextmanager
    def _connection(self) -> Iterator[JavaObject]:
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for key, value in self.properties.items():
            properties.setProperty(key, value)
        connection = java.sql.DriverManager.getConnection(self.url, properties)
        try:
            yield connection
        finally:
            connection.close()


def nullify_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinite values, which many databases reject, with nulls.

    The original values are recorded in an added ``non_finite`` column, e.g. ``amount=NaN``.
    """
    double_cols = [name for name, data_type in df.dtypes if data_type == "double"]
    labels = [
        F.when(~is_finite(name), F.concat(F.lit(f"{name}="), name))
        for name in double_cols
    ]
    labeled = df.withColumn(
        "non_finite", F.nullif(F.concat_ws(", ", *labels), F.lit(""))
    )
    return labeled.withColumns(
        {name: F.when(is_finite(name), F.col(name)) for name in double_cols}
    )


def _staging_name(name: str) -> str:
    return f"{name}_staging"
