from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from cartlake import Lake
from cartlake.errors import CartlakeError
from cartlake.sources import paths
from cartlake.sources.catalog import Description, materialize_table, register_table
from tests.support.faults import InjectedFailure, failing


def test_failed_write_preserves_data_and_catalog_entry(spark, lake):
    lake.create_database()
    table = lake.gold("numbers")
    materialize_table(spark.range(100), table)
    failing_expr = F.when(F.col("id") == 49, F.raise_error("disk full")).otherwise(
        "fine"
    )
    with pytest.raises(Exception, match="disk full"):
        materialize_table(spark.range(50).withColumn("new", failing_expr), table)
    with failing(paths, "move", when=lambda _, source, __: "_drafts" in source):
        with pytest.raises(InjectedFailure):
            table.overwrite(spark.range(1))
    assert table.read().columns == ["id"]
    assert table.read().count() == spark.table(table.name).count() == 100

    assert materialize_table(table.read().where("id < 7"), table).count() == 7
    assert [version.read().count() for version in table.replaced_versions()] == [100]


def test_register_table_points_catalog_entry_to_new_location(spark, lake):
    lake.create_database()
    other_lake = replace(Lake.scratch(spark), database=lake.database)
    for table, df in (
        (lake.gold("t"), spark.range(3)),
        (other_lake.gold("t"), spark.range(5)),
    ):
        table.overwrite(df)
        register_table(table, Description("It's described.", {"id": "A number."}))
        assert spark.table(table.name).count() == df.count()
    assert lake.gold("t").read().count() == 3
    assert spark.catalog.getTable(table.name).description == "It's described."

    with failing(type(spark.catalog), "createTable", when=lambda *_: True):
        register_table(table, Description("It's described.", {"id": "A number."}))


def test_managed_table_is_not_dropped_on_name_conflict(spark, lake):
    lake.create_database()
    table = lake.gold("taken")
    spark.range(2).write.saveAsTable(table.name)
    with pytest.raises(CartlakeError, match="is no external table"):
        materialize_table(spark.range(9), table)
    assert spark.table(table.name).count() == 2
