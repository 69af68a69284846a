"""Declarative column-level data quality checks."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlake.errors import ChecksFailed
from cartlake.functions.counts import fill_default
from cartlake.operators.frames import group_count, union_all


@dataclass(frozen=True)
class Rule:
    """A data quality rule, evaluated on one column's value counts among candidate rows."""

    column: str
    name: ClassVar[str]

    def suspect(self) -> Column:
        """Return a predicate for the candidate rows, those that may violate the rule."""
        raise NotImplementedError

    def failures(self, row_count: Column) -> Column:
        """Return the failure count for a value that occurs in ``row_count`` candidate rows."""
        raise NotImplementedError

    def violations(self, df: DataFrame) -> DataFrame:
        """Return each ``value`` that violates the rule, with its row count ``n``."""
        counts = group_count(
            df.where(self.suspect()), F.col(self.column).alias("value")
        )
        return counts.where(self.failures(F.col("n")) > 0)


@dataclass(frozen=True)
class Unique(Rule):
    """Fails once for each non-null value that occurs more than once."""

    name = "unique"

    def suspect(self) -> Column:
        return F.col(self.column).isNotNull()

    def failures(self, row_count: Column) -> Column:
        return (row_count > 1).cast("long")


@dataclass(frozen=True)
class NotNull(Rule):
    """Fails once for each null row."""

    name = "not_null"

    def suspect(self) -> Column:
        return F.col(self.column).isNull()

    def failures(self, row_count: Column) -> Column:
        return row_count


@dataclass(frozen=True)
class AcceptedValues(Rule):
    """Fails once for each distinct value not in ``values``. Nulls pass."""

    values: tuple[str, ...]
    name = "accepted_values"

    def suspect(self) -> Column:
        return ~F.col(self.column).isin(*self.values)

    def failures(self, row_count: Column) -> Column:
        return F.lit(1)


def run_checks(
    models: Mapping[str, DataFrame], rules: Mapping[str, Sequence[Rule]]
) -> DataFrame:
    """Evaluate the rules and return ``model, column_name, rule, failures, passed`` for each."""
    results = union_all(
        _check_model(models[model], model_rules).select(
            F.lit(model).alias("model"), "*"
        )
        for model, model_rules in rules.items()
    )
    return results.withColumn("passed", F.col("failures") == 0)


def format_failed_checks(results: DataFrame) -> list[str]:
    """Return one message per failed check in the results of :func:`run_checks`."""
    return sorted(
        f"{row.model}.{row.column_name} {row.rule}: {row.failures} failures"
        for row in results.where(~F.col("passed")).collect()
    )


def raise_if_failed(results: DataFrame) -> None:
    if messages := format_failed_checks(results):
        raise ChecksFailed("\n".join(messages))


def _check_model(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Evaluate all rules for one model in a single scan and a single shuffle."""
    candidate_structs = [
        F.when(
            rule.suspect(),
            F.struct(
                F.lit(index).alias("index"),
                F.col(rule.column).cast("string").alias("value"),
            ),
        )
        for index, rule in enumerate(rules)
    ]
    candidates = df.select(F.inline(F.array(*candidate_structs))).where(
        F.col("index").isNotNull()
    )

    def build_result(index: int, rule: Rule) -> Column:
        failures = F.sum(F.when(F.col("index") == index, rule.failures(F.col("n"))))
        return F.struct(
            F.lit(rule.column).alias("column_name"),
            F.lit(rule.name).alias("rule"),
            fill_default(failures).alias("failures"),
        )

    results = F.array(*[build_result(index, rule) for index, rule in enumerate(rules)])
    summary = group_count(candidates, "index", "value").agg(results.alias("outcomes"))
    return summary.select(F.inline("outcomes"))
