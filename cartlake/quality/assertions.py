"""Data quality checks that validate each bronze table against its feed's declared rules."""

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlake.feeds import LINEAGE_COLUMNS, Feed
from cartlake.operators.checks import (
    AcceptedValues,
    NotNull,
    Rule,
    Unique,
    format_failed_checks,
    run_checks,
)
from cartlake.operators.frames import transform_per_feed
from cartlake.plans.gold import MODEL_RULES
from cartlake.plans.staging import staging_name
from cartlake.session import materialize
from cartlake.sources.extract import Extract

log = logging.getLogger(__name__)


def get_quality_rules(feed: Feed) -> Sequence[Rule]:
    """Return the data quality rules declared for the feed's staging model."""
    return MODEL_RULES[staging_name(feed)]


def repeated_ids(bronze: DataFrame, feed: Feed) -> DataFrame:
    """Return each duplicated ID with its row count."""
    return Unique(feed.key).violations(bronze)


def null_fields(bronze: DataFrame, feed: Feed) -> DataFrame:
    """Return one row per not-null violation, with the column name and lineage columns."""
    rules = [rule for rule in get_quality_rules(feed) if isinstance(rule, NotNull)]
    null_columns = F.explode(
        F.array(*[F.when(rule.suspect(), rule.column) for rule in rules])
    )
    return bronze.select(null_columns.alias("column_name"), *LINEAGE_COLUMNS).where(
        F.isnotnull("column_name")
    )


def unlisted_values(bronze: DataFrame, feed: Feed) -> DataFrame:
    """Count rows for each status, device or action outside the feed's accepted values."""
    violations_df = AcceptedValues(feed.category, feed.allowed).violations(bronze)
    return violations_df.select(F.lit(feed.category).alias("column_name"), "*")


def run_quality_gate(bronze: Mapping[Feed, DataFrame]) -> DataFrame:
    """Run all quality checks on the bronze tables and log the overall result.

    Raw data is expected to contain violations, so a failed gate logs a warning instead of raising.
    """
    results_df = materialize(
        run_checks(
            {f"bronze_{feed.name}": df for feed, df in bronze.items()},
            {f"bronze_{feed.name}": get_quality_rules(feed) for feed in bronze},
        )
    )
    if failed_checks := format_failed_checks(results_df):
        log.warning("bronze quality gate: FAILED\n%s", "\n".join(failed_checks))
    else:
        log.info("bronze quality gate: PASSED")
    return results_df


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duplicated IDs in each bronze table."""
    return transform_per_feed(repeated_ids, Extract(spark, data_dir).raw_rows())


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the not-null violations in each bronze table."""
    return transform_per_feed(null_fields, Extract(spark, data_dir).raw_rows())


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the accepted-values violations in each bronze table."""
    return transform_per_feed(unlisted_values, Extract(spark, data_dir).raw_rows())


def bronze_quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the result of each quality check on the bronze tables."""
    return run_quality_gate(Extract(spark, data_dir).raw_rows())
