"""JSON serialization and deserialization of topic messages."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, StringType, StructField, StructType

from cartlake.functions import ColumnOrName, as_column

_CORRUPT_RECORD_COLUMN = "_corrupt_record"

# Matches numbers that Spark may have normalized when parsing them into a string field. Integers
# are left unchanged, except that -0 loses its sign.
_NORMALIZED_NUMBER_PATTERN = (
    r"""^(?:0|-?\d++\.\d++(?:E-?\d++)?|"(?:NaN|-?Infinity)")$"""
)

_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_BARE_VALUE_PATTERN = r'[^\s"\[\]{},]++'
_MAX_NESTING = 8


def decode_utf8(value: ColumnOrName) -> Column:
    """Decode message bytes as UTF-8. Invalid bytes never raise an error."""
    return as_column(value).cast("string")


def is_json_object(text: Column) -> Column:
    """Check for a well-formed JSON object. Unquoted NaN and Infinity count as numbers."""
    return F.from_json(text, "map<string, string>").isNotNull()


def parse_json(text: Column, schema: StructType) -> Column:
    """Parse a JSON object into a struct without raising on malformed input.

    A type mismatch nulls only the affected field; input that is not an object nulls all fields.
    Spark returns partial results for a message truncated inside a nested value, so the few
    records it flags as corrupt are parsed again to distinguish the two cases.
    String fields keep numbers in their original format, and arrays or objects as compact JSON.
    """
    parsed = F.from_json(
        text,
        StructType([*schema.fields, StructField(_CORRUPT_RECORD_COLUMN, StringType())]),
        {"columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN},
    )

    def extract_if_well_formed(row: Column) -> Column:
        fields = F.struct(
            *[
                _restore_raw_value(row[field.name], field, text).alias(field.name)
                for field in schema
            ]
        )
        return F.when(
            row[_CORRUPT_RECORD_COLUMN].isNull() | is_json_object(text), fields
        )

    # Bind the struct to a lambda variable so Spark parses the JSON once, not once per reference.
    return F.transform(F.array(parsed), extract_if_well_formed)[0]


def parse_fields_independently(text: Column, schema: StructType) -> Column:
    """Parse each field separately so a type mismatch at any depth cannot affect other fields."""

    def parse_field(raw: Column, field: StructField) -> Column:
        if isinstance(field.dataType, AtomicType):
            return raw[field.name].try_cast(field.dataType).alias(field.name)
        return F.from_json(raw[field.name], field.dataType).alias(field.name)

    raw_fields = F.array(F.from_json(text, "map<string, string>"))
    return F.transform(
        raw_fields, lambda raw: F.struct(*[parse_field(raw, field) for field in schema])
    )[0]


def _restore_raw_value(value: Column, field: StructField, text: Column) -> Column:
    """Undo Spark's number normalization, which would make the IDs 1.5 and 1.50 collide.

    Only the rare values that look normalized are looked up in the raw message's top-level fields.
    If an earlier field is nested deeper than ``_MAX_NESTING``, the normalized value is kept.
    """
    if not isinstance(field.dataType, StringType):
        return value
    nested = "(?!)"
    for _ in range(_MAX_NESTING):
        nested = rf'[\[{{](?:[^"\[\]{{}}]++|{_STRING_PATTERN}|{nested})*+[\]}}]'
    name = f'"{re.escape(field.name)}"'
    other_member = rf"(?!{name}){_STRING_PATTERN}\s*+:\s*+(?:{_STRING_PATTERN}|{nested}|{_BARE_VALUE_PATTERN})\s*+,\s*+"
    pattern = rf"^\s*+\{{\s*+(?:{other_member})*+{name}\s*+:\s*+({_BARE_VALUE_PATTERN})"
    raw_value = F.get(F.regexp_extract_all(text, F.lit(pattern)), 0)
    return F.coalesce(F.when(value.rlike(_NORMALIZED_NUMBER_PATTERN), raw_value), value)


def encode_json(*columns: ColumnOrName) -> Column:
    """Serialize the columns as a UTF-8 JSON object, preserving order and null fields."""
    return F.to_json(F.struct(*columns), {"ignoreNullFields": "false"}).cast("binary")


def infer_json_field_types(text: Column) -> Column:
    """Map each top-level field of a JSON object to its JSON type. Return null for other input."""

    def to_json_type(name: Column, sql_type: Column) -> Column:
        # Integers that overflow 64 bits are parsed as decimals or doubles, so check the raw
        # value to distinguish them from floats.
        raw_value = F.from_json(text, "map<string, string>")[name]
        may_be_integer = (sql_type == "DOUBLE") | sql_type.endswith(",0)")
        return (
            F.when(sql_type == "STRING", "string")
            .when(sql_type == "BIGINT", "integer")
            .when(sql_type.isNull() | (sql_type == "VOID"), "null")
            .when(sql_type == "BOOLEAN", "boolean")
            .when(sql_type.startswith("OBJECT"), "object")
            .when(sql_type.startswith("ARRAY"), "array")
            .when(may_be_integer & raw_value.rlike(r"^-?\d+$"), "integer")
            .otherwise("float")
        )

    fields = F.from_json(text, "map<string, variant>")
    sql_types = F.transform_values(fields, lambda _, value: F.schema_of_variant(value))
    return F.transform_values(sql_types, to_json_type)
