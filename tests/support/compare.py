"""Helpers for comparing a job's output with its SQL specification."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame

from cartlake.sql_specs import sql_spec, with_definitions


def run_sql(query: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(path.stem)
        return connection.sql(query).to_arrow_table()


def select(query: str, data_dir: str) -> list[tuple]:
    """Run a query that may reference any SQL specification and return its rows in order."""
    return _to_tuples(run_sql(with_definitions(query), data_dir))


def to_table(df: DataFrame) -> pa.Table:
    """Convert ``df`` to Arrow with naive UTC timestamps, regardless of the system time zone."""
    table = df.toArrow()
    types = [
        pa.timestamp("us") if pa.types.is_timestamp(t) else t
        for t in table.schema.types
    ]
    return table.cast(pa.schema(zip(table.column_names, types, strict=True)))


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect all rows as tuples in a deterministic order."""
    return sort_rows(
        _to_tuples(result if isinstance(result, pa.Table) else to_table(result))
    )


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*[column.to_pylist() for column in table.columns], strict=True))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort by non-float values first so that floating-point error does not affect the order."""

    def sort_key(row: tuple) -> tuple[list, str]:
        non_floats = [
            value for value in row if value is not None and not isinstance(value, float)
        ]
        return [(type(value).__name__, value) for value in non_floats], repr(row)

    return sorted(rows, key=sort_key)


def values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-12)
    return actual == expected


def assert_same_rows(actual: DataFrame | pa.Table, expected: Iterable[tuple]) -> None:
    actual_rows = collect_sorted_rows(actual)
    expected_rows = sort_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=False):
        pairs = zip(actual_row, expected_row, strict=True)
        assert all(
            values_match(*pair) for pair in pairs
        ), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_matches_sql(
    df: DataFrame, query: str, data_dir: str, ignored_columns: Sequence[str] = ()
) -> None:
    """Assert that ``df`` and the query result have the same columns (name, order, type) and rows."""
    actual = to_table(df.drop(*ignored_columns))
    expected = run_sql(query, data_dir)
    assert actual.column_names == expected.column_names, actual.column_names
    assert actual.schema.types == expected.schema.types, (
        actual.schema,
        expected.schema,
    )
    assert_same_rows(actual, collect_sorted_rows(expected))


def assert_matches_spec(
    df: DataFrame, spec_name: str, data_dir: str, ignored_columns: Sequence[str] = ()
) -> None:
    assert_matches_sql(df, sql_spec(spec_name), data_dir, ignored_columns)


def shuffled_scans(df: DataFrame) -> list[str]:
    """Return the paths of Parquet scans that ``df`` shuffles before any join reduces their rows."""

    def find_shuffled_paths(node: JavaObject, is_shuffled: bool) -> list[str]:
        name = node.nodeName()
        if name.startswith("Scan parquet"):
            return (
                [node.relation().location().rootPaths().mkString(" ")]
                if is_shuffled
                else []
            )
        is_shuffled = name == "Exchange" or (is_shuffled and "Join" not in name)
        children = [node.children().apply(n) for n in range(node.children().size())]
        return [
            path
            for child in children
            for path in find_shuffled_paths(child, is_shuffled)
        ]

    return find_shuffled_paths(df._jdf.queryExecution().executedPlan(), False)
