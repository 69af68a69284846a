"""Test warehouse loads against an embedded database running in the test JVM."""

import pytest
from pyspark.sql import functions as F

from cartlake.errors import StepsFailed
from cartlake.sources.warehouse import Warehouse
from tests.support.compare import assert_same_rows
from tests.support.faults import InjectedFailure, failing
from tests.support.shop import NAN, make_dataframe


@pytest.fixture(scope="module")
def warehouse(spark):
    return Warehouse.from_settings(spark)


def load(spark, amount):
    df = make_dataframe(
        spark, "id string, amount double", [("é" * 2000, amount), (None, None)]
    )
    return {"first_table": df, "second_table": df}


def test_load_replaces_tables_and_records_non_finite_values(spark, warehouse):
    warehouse.replace_tables(load(spark, 1.5))
    assert warehouse.replace_tables(load(spark, NAN)) == {
        "first_table": 2,
        "second_table": 2,
    }
    expected = [("é" * 2000, None, "amount=NaN"), (None, None, None)]
    assert_same_rows(warehouse.read("second_table"), expected)


def test_failed_load_leaves_all_tables_unchanged(spark, warehouse):
    warehouse.replace_tables(load(spark, 1.5))

    failing_df = spark.range(1).select(
        F.raise_error("disk full").cast("int").alias("id")
    )
    with pytest.raises(StepsFailed, match="second_table"):
        warehouse.replace_tables(load(spark, 2.5) | {"second_table": failing_df})
    with (
        failing(
            Warehouse,
            "_rename_statement",
            when=lambda _, __, new_name: new_name == "second_table",
        ),
        pytest.raises(InjectedFailure),
    ):
        warehouse.replace_tables(load(spark, 2.5))

    for name in ("first_table", "second_table"):
        assert_same_rows(warehouse.read(name).select("amount"), [(1.5,), (None,)])
