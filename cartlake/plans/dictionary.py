"""Build a data dictionary from the catalog metadata of each published table and view."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlake.descriptions import DESCRIPTIONS
from cartlake.operators.frames import row_count, union_all
from cartlake.plans.delivery import register_silver
from cartlake.plans.gold import create_gold_lake
from cartlake.sources.lake import Lake


def data_dictionary(lake: Lake) -> DataFrame:
    """Return one row per published model and column, with all metadata read from the catalog."""
    return union_all(_describe_model(lake, model) for model in DESCRIPTIONS)


def _describe_model(lake: Lake, model: str) -> DataFrame:
    table_name = lake.qualified(model)
    table_info = lake.spark.catalog.getTable(table_name)
    df = lake.spark.table(table_name)
    column_structs = [
        F.struct(
            F.lit(ordinal).alias("ordinal"),
            F.lit(field.name).alias("column_name"),
            F.lit(field.dataType.simpleString()).alias("data_type"),
            F.lit(field.metadata.get("comment"))
            .cast("string")
            .alias("column_description"),
        )
        for ordinal, field in enumerate(df.schema, start=1)
    ]
    column_metadata = row_count(df).select(
        "row_count", F.inline(F.array(*column_structs))
    )
    return column_metadata.select(
        F.lit(model).alias("model"),
        F.lit("view" if table_info.tableType == "VIEW" else "table").alias(
            "materialization"
        ),
        "ordinal",
        "column_name",
        "data_type",
        "row_count",
        F.lit(table_info.description).cast("string").alias("model_description"),
        "column_description",
    )


def document_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the silver tables, staging views and gold tables, and return the data dictionary."""
    lake = create_gold_lake(spark, data_dir)
    register_silver(lake)
    return data_dictionary(lake)
