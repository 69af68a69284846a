"""Row-by-row comparison tests for every job that has a SQL specification."""

import importlib
import pkgutil

import pytest

from cartlake.sql_specs import spec_files
from tests.support.compare import assert_matches_spec

# Columns that the SQL specifications cannot express, keyed by job name prefix.
UNSPECIFIED = {
    "ingest_": "ingestion_timestamp",
    "silver_": "processed_timestamp",
    "stg_": "processed_timestamp",
    "publish_": "message",
    "export_": "file_count",
    "compact_": "file_count",
}

# Jobs that build the medallion layers, or need months of history or a realistic product catalogue.
JOBS_ON_REALISTIC_ROWS = [
    "cohort_retention",
    "daily_revenue",
    "dim_products",
    "dim_users",
    "erase_dormant_users",
    "evolve_bronze_schema",
    "fact_orders",
    "feed_volume_alerts",
    "ingest_inventory",
    "ingest_orders",
    "ingest_sessions",
    "payload_schema_drift",
    "product_families",
    "purchase_funnel",
    "silver_inventory",
    "silver_orders",
    "silver_sessions",
    "stockout_periods",
    "top_products_monthly",
]

# Jobs that return rows even for empty input, or that write and read back empty results.
JOBS_ON_EMPTY_TABLES = [
    "backfill_fact_orders",
    "bronze_column_profile",
    "bronze_quality_gate",
    "build_gold",
    "compact_bronze_sessions",
    "erase_dormant_users",
    "evolve_bronze_schema",
    "merge_silver_orders",
    "order_time_heatmap",
    "stream_enriched_orders",
    "stream_stock_levels",
    "topics_to_gold",
    "update_dim_users",
    "upsert_current_orders",
    "user_rfm_scores",
    "verify_bronze_tables",
]


def discover_jobs_with_specs():
    package_dirs = {path.parents[1] for path in spec_files().values()}
    modules = [
        module
        for package_dir in package_dirs
        for module in pkgutil.iter_modules(
            [str(package_dir)], f"cartlake.{package_dir.name}."
        )
    ]
    namespaces = [vars(importlib.import_module(module.name)) for module in modules]
    spec_names = sorted(spec_files())
    return {
        name: ns[name]
        for name in spec_names
        for ns in namespaces
        if callable(ns.get(name))
    }


JOBS = discover_jobs_with_specs()


def assert_job_matches_spec(spark, name, data_dir):
    ignored_columns = [
        column for prefix, column in UNSPECIFIED.items() if name.startswith(prefix)
    ]
    assert_matches_spec(JOBS[name](spark, data_dir), name, data_dir, ignored_columns)


def test_every_spec_has_matching_job():
    shared_specs = {
        name for name, path in spec_files().items() if path.parts[-3] == "operators"
    }
    assert JOBS.keys() == spec_files().keys() - shared_specs


@pytest.mark.parametrize("name", JOBS_ON_REALISTIC_ROWS)
def test_job_matches_spec_on_realistic_data(spark, name, sample_dir):
    assert_job_matches_spec(spark, name, sample_dir)


@pytest.mark.usefixtures("split_small_groups")
@pytest.mark.parametrize("name", JOBS)
def test_job_matches_spec_on_edge_cases_with_hot_keys(spark, name, odd_dir):
    assert_job_matches_spec(spark, name, odd_dir)
