"""Reference SQL queries that the tests compare job output against.

Each ``sql/<job>.sql`` next to a job's code is a straightforward DuckDB query that defines the
expected output for an extract whose six tables are views. One spec may select from another.
"""

import re
from functools import cache
from pathlib import Path


@cache
def spec_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def sql_spec(name: str) -> str:
    """Return the named spec as a runnable query, including its dependencies."""
    return with_definitions(spec_files()[name].read_text())


def with_definitions(statement: str) -> str:
    """Prepend a CTE for every spec that ``statement`` depends on, directly or transitively."""
    ctes: dict[str, str] = {}

    def collect_dependencies(sql: str) -> None:
        for name in re.findall(r"\b(?:FROM|JOIN) (\w+)", sql):
            if name in spec_files() and name not in ctes:
                dependency_sql = spec_files()[name].read_text()
                collect_dependencies(dependency_sql)
                ctes[name] = dependency_sql

    collect_dependencies(statement)
    clauses = ",\n".join(f"{name} AS (\n{sql})" for name, sql in ctes.items())
    return f"WITH {clauses}\nSELECT * FROM (\n{statement})" if ctes else statement
