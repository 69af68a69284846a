import pytest

from cartlake import FEEDS, INVENTORY, ORDERS, Extract
from cartlake.errors import ChecksFailed, StepsFailed
from cartlake.plans import gold, silver
from cartlake.plans.compaction import compact_bronze
from cartlake.plans.end_to_end import run_all_layers
from tests.support.compare import assert_same_rows, collect_sorted_rows


@pytest.fixture
def silver_lake(spark, odd_dir):
    return silver.create_silver_lake(spark, odd_dir, *FEEDS)


def test_build_models_skips_table_when_upstream_view_fails(spark, odd_dir):
    lake = silver.create_silver_lake(spark, odd_dir, ORDERS, INVENTORY)
    with pytest.raises(StepsFailed) as exc_info:
        gold.build_models(lake)
    assert (list(exc_info.value.failures), exc_info.value.skipped) == (
        ["stg_sessions"],
        ["dim_users"],
    )
    assert lake.gold("fact_orders").exists() and not lake.gold("dim_users").exists()


def test_check_models_runs_all_checks_before_raising(silver_lake):
    orders = silver_lake.silver[ORDERS]
    orders.append(orders.read().limit(1))
    gold.build_models(silver_lake)
    with pytest.raises(ChecksFailed):
        gold.check_models(silver_lake)

    results_df = silver_lake.table("reports", "model_checks").read()
    assert results_df.count() == 17
    failed_df = results_df.where("NOT passed").select("model", "rule", "failures")
    assert_same_rows(
        failed_df, [("stg_orders", "unique", 1), ("fact_orders", "unique", 1)]
    )


def test_compaction_preserves_rows_and_writes_one_file_per_date(spark, lake, odd_dir):
    bronze_df = Extract(spark, odd_dir).bronze[ORDERS].read()
    compacted_df = compact_bronze(bronze_df.repartition(10), ORDERS, lake)
    assert_same_rows(
        compacted_df.drop("ingestion_date"), collect_sorted_rows(bronze_df)
    )
    assert (
        len(compacted_df.inputFiles())
        == compacted_df.select("ingestion_date").distinct().count()
    )
