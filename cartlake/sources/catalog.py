"""Register tables and views in the Spark catalog so they can be queried with SQL."""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from cartlake.errors import CartlakeError
from cartlake.sources import paths
from cartlake.sources.tables import Table


@dataclass(frozen=True)
class Description:
    """Comments for a table or view and its columns, as shown by ``DESCRIBE``."""

    summary: str = ""
    columns: Mapping[str, str] = field(default_factory=dict)


EMPTY_DESCRIPTION = Description()


def sql_string(text: str) -> str:
    """Escape and quote ``text`` as a SQL string literal."""
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"


def create_database(spark: SparkSession, name: str, location: str) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name} LOCATION {sql_string(location)}")


def register_table(table: Table, description: Description = EMPTY_DESCRIPTION) -> None:
    """Register a directory as an external table with its declared schema. No data is copied.

    An existing entry is replaced if its location, format, schema or description differs.

    Raises:
        CartlakeError: If the name belongs to a view or a managed table. Dropping a managed table
            would also delete its data.
    """
    spark = table.spark
    schema = _with_comments(table.schema or table.read().schema, description.columns)
    if spark.catalog.tableExists(table.name):
        location = paths.to_absolute_uri(spark, table.path)
        if _get_catalog_entry(spark, table.name) == (
            location,
            table.table_format,
            schema,
            description.summary,
        ):
            spark.catalog.refreshTable(table.name)
            return
        unregister_table(spark, table.name)
    spark.catalog.createTable(
        table.name, table.path, table.table_format, schema, description.summary
    )


def unregister_table(spark: SparkSession, name: str) -> None:
    """Drop an external table from the catalog if it exists, keeping its data files."""
    if spark.catalog.tableExists(name):
        if spark.catalog.getTable(name).tableType != "EXTERNAL":
            raise CartlakeError(
                f"{name} exists and is no external table; use another database"
            )
        spark.sql(f"DROP TABLE {name}")


def materialize_table(
    df: DataFrame, table: Table, description: Description = EMPTY_DESCRIPTION
) -> DataFrame:
    """Overwrite the table with ``df``, register it in the catalog and return the stored rows."""
    table.overwrite(df)
    register_table(replace(table, schema=df.schema), description)
    _register_unqualified_name(table.spark, table.name)
    return table.spark.table(table.name)


def materialize_view(
    spark: SparkSession, name: str, query: str, description: Description
) -> DataFrame:
    """Create or replace a persistent view for ``query``. No data is stored.

    ``description`` must provide a comment for every column.
    """
    columns = [
        f"{column} COMMENT {sql_string(comment)}"
        for column, comment in description.columns.items()
    ]
    spark.sql(
        f"CREATE OR REPLACE VIEW {name} ({', '.join(columns)})"
        f" COMMENT {sql_string(description.summary)} AS {query}"
    )
    _register_unqualified_name(spark, name)
    return spark.table(name)


def _with_comments(schema: StructType, comments: Mapping[str, str]) -> StructType:
    metadata = {name: {"comment": comment} for name, comment in comments.items()}
    return StructType(
        [
            StructField(
                column.name, column.dataType, metadata=metadata.get(column.name)
            )
            for column in schema
        ]
    )


def _get_catalog_entry(
    spark: SparkSession, name: str
) -> tuple[str | None, str | None, StructType, str]:
    """Return the table's location, format, schema and comment from the catalog."""
    details = {
        row[0]: row[1] for row in spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()
    }
    schema = spark.table(name).schema
    return (
        details.get("Location"),
        details.get("Provider"),
        schema,
        details.get("Comment", ""),
    )


def _register_unqualified_name(spark: SparkSession, name: str) -> None:
    """Create a temp view so this session can query ``name`` without the database prefix."""
    spark.sql(
        f"CREATE OR REPLACE TEMP VIEW {name.rpartition('.')[2]} AS SELECT * FROM {name}"
    )
