"""Build the gold layer from silver and run data quality checks on it."""

import logging
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlake.descriptions import describe
from cartlake.errors import StepsFailed
from cartlake.feeds import FEEDS, ORDERS, SESSIONS, Feed
from cartlake.functions.counts import fill_default
from cartlake.operators.checks import (
    AcceptedValues,
    NotNull,
    Rule,
    Unique,
    raise_if_failed,
    run_checks,
)
from cartlake.operators.frames import union_all
from cartlake.operators.marts import order_facts, product_summary, user_summary
from cartlake.plans.silver import create_silver_lake
from cartlake.plans.staging import publish_staging_view, staging_columns, staging_name
from cartlake.session import try_run_concurrently, run_concurrently
from cartlake.sources.catalog import materialize_table, register_table
from cartlake.sources.extract import Extract
from cartlake.sources.lake import Lake

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Mart:
    """A gold table built by applying ``compute`` to the staging views of ``feeds``."""

    name: str
    feeds: tuple[Feed, ...]
    compute: Callable[..., DataFrame]

    @property
    def views(self) -> list[str]:
        return [staging_name(feed) for feed in self.feeds]

    def store(self, lake: Lake, *inputs: DataFrame) -> DataFrame:
        """Fully overwrite the mart's table and return it."""
        lake.create_database()
        df = self.compute(*inputs)
        return materialize_table(
            df, lake.gold(self.name), describe(self.name, df.columns)
        )


FACT_ORDERS = Mart("fact_orders", (ORDERS,), order_facts)
DIM_PRODUCTS = Mart("dim_products", (ORDERS,), product_summary)
DIM_USERS = Mart("dim_users", (ORDERS, SESSIONS), user_summary)
MARTS = (FACT_ORDERS, DIM_PRODUCTS, DIM_USERS)

MODELS = (*[staging_name(feed) for feed in FEEDS], *[mart.name for mart in MARTS])

# Constraints that downstream consumers of each model can rely on.
MODEL_RULES: Mapping[str, Sequence[Rule]] = {
    "stg_orders": (
        Unique("order_id"),
        NotNull("order_id"),
        NotNull("user_id"),
        NotNull("amount"),
        AcceptedValues("status", ORDERS.allowed),
    ),
    "stg_sessions": (Unique("session_id"), NotNull("session_id"), NotNull("user_id")),
    "stg_inventory": (Unique("event_id"), NotNull("event_id"), NotNull("product_id")),
    "fact_orders": (Unique("order_id"), NotNull("order_id")),
    "dim_products": (Unique("product_id"), NotNull("product_id")),
    "dim_users": (Unique("user_id"), NotNull("user_id")),
}


def build_models(lake: Lake) -> None:
    """Publish the staging views, then rebuild the gold tables from them concurrently.

    Raises:
        StepsFailed: If any model fails, once all other buildable models are built. A table whose
            upstream view failed is skipped and keeps its existing data.
    """
    failures, skipped = try_build_models(lake, FEEDS, MARTS)
    if failures:
        raise StepsFailed("gold build", failures, skipped)
    log.info("built %s in %s", ", ".join(MODELS), lake.database)


def try_build_models(
    lake: Lake, feeds: Sequence[Feed], marts: Sequence[Mart]
) -> tuple[dict[str, Exception], list[str]]:
    """Build the staging views of ``feeds``, then each mart whose upstream views were all built.

    Returns:
        The exceptions by model name, and the names of the skipped marts.
    """
    view_steps = {
        staging_name(feed): partial(publish_staging_view, lake, feed) for feed in feeds
    }
    views, failed_views = try_run_concurrently(lake.spark, view_steps)
    mart_steps = {
        mart.name: partial(mart.store, lake, *[views[name] for name in mart.views])
        for mart in marts
        if all(name in views for name in mart.views)
    }
    _, failed_marts = try_run_concurrently(lake.spark, mart_steps)
    return failed_views | failed_marts, [
        mart.name for mart in marts if mart.name not in mart_steps
    ]


def register_models(lake: Lake) -> None:
    """Re-register previously built models, for catalogs that do not persist across sessions."""
    for feed in FEEDS:
        publish_staging_view(lake, feed)
    for mart in MARTS:
        table = lake.gold(mart.name)
        register_table(table, describe(mart.name, table.read().columns))


def reconcile_models(lake: Lake) -> DataFrame:
    """Return each published model's row and order counts. Order counts must match across models."""

    def count_orders(df: DataFrame) -> Column:
        if "order_id" in df.columns:
            return F.count("*")
        if "total_orders" in df.columns:
            return fill_default(F.sum("total_orders"))
        return F.lit(None).cast("long")

    def summarize_model(name: str) -> DataFrame:
        df = lake.spark.table(lake.qualified(name))
        is_view = lake.spark.catalog.getTable(lake.qualified(name)).tableType == "VIEW"
        return df.agg(
            F.lit(name).alias("model"),
            F.lit("view" if is_view else "table").alias("materialization"),
            F.count("*").alias("row_count"),
            count_orders(df).alias("orders_covered"),
        )

    return union_all(summarize_model(name) for name in MODELS)


def check_models(
    lake: Lake, rules: Mapping[str, Sequence[Rule]] = MODEL_RULES
) -> DataFrame:
    """Run all data quality checks on the published models, then write and return the results.

    Raises:
        ChecksFailed: If any check fails. The full results are written to ``reports/model_checks``
            either way.
    """
    models = {name: lake.spark.table(lake.qualified(name)) for name in rules}
    results = lake.store("reports", "model_checks", run_checks(models, rules))
    raise_if_failed(results)
    return results


def create_gold_lake(spark: SparkSession, data_dir: str) -> Lake:
    """Create a scratch lake with an extract's silver tables and all downstream models."""
    lake = create_silver_lake(spark, data_dir, *FEEDS)
    build_models(lake)
    return lake


def store_marts(lake: Lake, extract: Extract, *marts: Mart) -> list[DataFrame]:
    """Build the given gold tables directly from an extract, without writing silver tables."""
    staged = {}
    for feed, mart_count in Counter(
        feed for mart in marts for feed in mart.feeds
    ).items():
        events = extract.clean(feed) if mart_count == 1 else extract.stored_clean(feed)
        staged[feed] = events.withColumnsRenamed(staging_columns(feed))
    steps = {
        mart.name: partial(mart.store, lake, *map(staged.get, mart.feeds))
        for mart in marts
    }
    return list(run_concurrently(lake.spark, "gold build", steps).values())


def fact_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the order fact table."""
    return store_marts(Lake.scratch(spark), Extract(spark, data_dir), FACT_ORDERS)[0]


def dim_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the product summary."""
    return store_marts(Lake.scratch(spark), Extract(spark, data_dir), DIM_PRODUCTS)[0]


def dim_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the user summary."""
    return store_marts(Lake.scratch(spark), Extract(spark, data_dir), DIM_USERS)[0]


def build_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all six models and return the reconciliation report."""
    return reconcile_models(create_gold_lake(spark, data_dir))


def run_model_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all six models and return the result of each data quality check."""
    return check_models(create_gold_lake(spark, data_dir))
