"""Tests for physical plan properties that determine job scalability."""

import pytest

from cartlake import FEEDS, ORDERS, Extract
from cartlake.analytics import journeys, revenue, stock
from cartlake.operators.cleaning import filter_timestamped, filter_valid_events
from cartlake.operators.decoding import decode_messages, to_bronze
from cartlake.quality import freshness, inspection, rejections
from tests.support.compare import assert_same_rows
from tests.support.shop import NAN


@pytest.fixture
def extract(spark, sample_dir):
    return Extract(spark, sample_dir)


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    return explain


def test_bronze_ingestion_does_not_shuffle(extract, plan_of):
    assert "Exchange" not in plan_of(to_bronze(extract.topics[ORDERS].read(), ORDERS))


def test_filters_do_not_duplicate_json_or_timestamp_parsing(extract, plan_of):
    decoded_df = decode_messages(extract.topics[ORDERS].read(), ORDERS)
    plan = plan_of(filter_timestamped(filter_valid_events(decoded_df, ORDERS)))
    assert plan.count("from_json(StructField") == 1
    assert plan.count("try_cast(CASE") == 1


def test_cleaning_deduplicates_map_side_before_single_shuffle(extract, plan_of):
    after_shuffle, before_shuffle = plan_of(extract.clean(ORDERS)).split("Exchange")
    assert "row_number(), 1, Partial" in before_shuffle
    assert "row_number(), 1, Final" in after_shuffle


def test_exact_quantiles_scan_input_once(spark, sample_dir, plan_of):
    report_df = freshness.arrival_delay_report(spark, sample_dir)
    report_df.collect()
    final_plan, _ = plan_of(report_df).split("== Initial Plan ==")
    assert final_plan.count("FileScan") == len(FEEDS)


def test_latest_rows_query_avoids_global_sort(spark, sample_dir, plan_of):
    assert "TakeOrderedAndProject" in plan_of(
        inspection.latest_bronze_orders(spark, sample_dir)
    )


def test_profile_scans_and_aggregates_each_column_separately(spark, tmp_path, plan_of):
    rows = [
        ("a", "u", None, 0.0, " ", "é"),
        ("a", "u", None, -0.0, " ", "é"),
        ("b", "U", None, NAN, "", None),
        (None, "u ", None, NAN, "placed", "noon"),
        ("c", None, None, 2.5, "placed", "noon"),
    ]
    path = str(tmp_path / "orders")
    spark.createDataFrame(rows, ORDERS.payload_schema).write.parquet(path)
    profile_df = inspection.column_profile(spark.read.parquet(path), ORDERS)

    plan = plan_of(profile_df, "formatted")
    assert "Expand" not in plan
    assert [line for line in plan.splitlines() if line.startswith("ReadSchema")] == [
        f"ReadSchema: struct<{field.simpleString()}>" for field in ORDERS.payload_schema
    ]
    expected = [
        ("order_id", 5, 1, 3, 0, 1, None, None),
        ("user_id", 5, 1, 3, 0, 2, None, None),
        ("product_id", 5, 5, 0, 0, None, None, None),
        ("amount", 5, 0, 3, None, None, 0.0, 2.5),
        ("status", 5, 0, 3, 3, 6, None, None),
        ("timestamp", 5, 1, 2, 0, 4, None, None),
    ]
    assert_same_rows(profile_df, expected)


@pytest.mark.parametrize(
    "job",
    [
        freshness.arrival_delay_report,
        freshness.feed_volume_alerts,
        journeys.abandoned_carts,
        journeys.user_visits,
        rejections.conflicting_copies,
        revenue.daily_revenue,
        revenue.order_time_heatmap,
        stock.stockout_periods,
    ],
)
def test_reports_use_only_distributed_jvm_operators(spark, sample_dir, plan_of, job):
    plan = plan_of(job(spark, sample_dir))
    for forbidden_operator in (
        "SinglePartition",
        "CartesianProduct",
        "NestedLoopJoin",
        "Python",
    ):
        assert forbidden_operator not in plan
