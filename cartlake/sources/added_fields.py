"""Additive schema evolution for bronze tables, without rewriting existing files.

Fields added by newer producers are stored in the lake as the schema of an empty table. Ingestion
jobs decode them from their next start, and Parquet reads them as null from older files.
"""

from dataclasses import replace

from pyspark.sql.types import StructType

from cartlake.errors import CartlakeError
from cartlake.feeds import Feed
from cartlake.operators.frames import as_schema, literal_frame
from cartlake.sources.lake import Lake
from cartlake.sources.tables import Table
from cartlake.sources.topics import MESSAGE_SCHEMA


def added_fields(lake: Lake, feed: Feed) -> StructType:
    """Return the fields added to the feed's bronze table beyond the nine base columns."""
    schema_table = _record(lake, feed)
    return (
        schema_table.read_as_stored().schema if schema_table.exists() else StructType()
    )


def get_evolved_bronze(lake: Lake, feed: Feed) -> Table:
    """Return the feed's bronze table with the evolved schema, which covers old and new rows."""
    schema = StructType([*feed.bronze_schema, *added_fields(lake, feed)])
    return replace(lake.bronze[feed], schema=schema)


def widen_bronze(lake: Lake, feed: Feed, fields: StructType | str) -> None:
    """Extend the base bronze schema with ``fields``, which must include previously added fields.

    Raises:
        CartlakeError: If the change would drop a stored column, change its type or duplicate a
            column name.
    """
    requested_fields = as_schema(fields).toNullable()
    existing_fields = added_fields(lake, feed)
    names = [
        field.name.lower()
        for field in (
            *feed.bronze_schema,
            *as_schema(MESSAGE_SCHEMA),
            *requested_fields,
        )
    ]
    if duplicate_names := sorted({name for name in names if names.count(name) > 1}):
        raise CartlakeError(
            f"{feed.name} cannot declare {', '.join(duplicate_names)} again"
        )
    types = {field.name: field.dataType for field in requested_fields}
    if incompatible_names := [
        field.name
        for field in existing_fields
        if types.get(field.name) != field.dataType
    ]:
        raise CartlakeError(
            f"this would drop or retype {', '.join(incompatible_names)} of {feed.name}"
        )
    if len(requested_fields) > len(existing_fields):
        _record(lake, feed).overwrite(literal_frame(lake.spark, [], requested_fields))


def _record(lake: Lake, feed: Feed) -> Table:
    return Table(lake.spark, lake.path("added_fields", feed.name))
