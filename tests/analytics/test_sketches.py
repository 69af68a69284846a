"""Compare sketch-based estimates with exact results."""

import math
from collections import defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from cartlake.analytics import sketches
from tests.support.compare import collect_sorted_rows, select


def test_active_users_on_edge_case_data(spark, odd_dir):
    events_by_day = defaultdict(list)
    for day, user in select(
        "SELECT timestamp::DATE, user_id FROM clean_orders"
        " UNION ALL SELECT timestamp::DATE, user_id FROM clean_views",
        odd_dir,
    ):
        events_by_day[day].append(user)

    actual = collect_sorted_rows(sketches.approx_active_users(spark, odd_dir))
    assert {day for day, *_ in actual} == events_by_day.keys() - {None}
    for day, event_count, *estimates in actual:
        exact_counts = [
            len(
                {
                    user
                    for offset in range(period)
                    for user in events_by_day[day - timedelta(days=offset)]
                }
            )
            for period in (1, 7, 28)
        ]
        assert (event_count, estimates) == (len(events_by_day[day]), exact_counts)


def test_active_users_when_cardinality_exceeds_sketch_size(spark):
    """Each of ten days has 50,000 users, of whom 10,000 are new."""
    day = F.floor(F.col("id") / 50_000)
    events_df = spark.range(500_000).select(
        (F.col("id") - day * 40_000).cast("string").alias("user_id"),
        F.timestamp_seconds(day * 86_400).alias("timestamp"),
    )
    *_, (_, event_count, *estimates) = collect_sorted_rows(
        sketches.active_users(events_df, events_df)
    )
    assert event_count == 100_000
    assert estimates == pytest.approx([50_000, 110_000, 140_000], rel=0.05)


def test_amount_quantile_rank_error_is_within_half_a_percent(spark, sample_dir):
    amounts_by_product = dict(
        select(
            "SELECT product_id, list(amount ORDER BY amount) FROM clean_orders"
            " WHERE isfinite(amount) GROUP BY product_id",
            sample_dir,
        )
    )
    actual = collect_sorted_rows(sketches.approx_amount_quantiles(spark, sample_dir))
    assert len(actual) == len(amounts_by_product)
    for product, count, min_amount, max_amount, *estimates in actual:
        amounts = amounts_by_product[product]
        assert (count, min_amount, max_amount) == (
            len(amounts),
            amounts[0],
            amounts[-1],
        )
        for q, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            min_rank = math.floor((q - 0.005) * count)
            max_rank = math.ceil((q + 0.005) * count)
            assert (
                amounts[max(min_rank, 1) - 1]
                <= estimate
                <= amounts[min(max_rank, count) - 1]
            )


@pytest.mark.usefixtures("fixed_shuffles")
def test_finds_heavy_hitters_when_cardinality_far_exceeds_sketch_size(spark):
    bucket = F.pmod(F.col("id"), 1000)
    user = (
        F.when(bucket < 300, "guest")
        .when(bucket < 305, "")
        .when(bucket < 308, "just too light")
        .otherwise(F.col("id").cast("string"))
    )
    users_df = spark.range(400_000).select(user.alias("user_id"))
    null_users_df = spark.range(5000).select(F.lit(None).cast("string"))
    assert collect_sorted_rows(
        sketches.find_heavy_users(users_df.union(null_users_df))
    ) == [
        ("", pytest.approx(2000, abs=400), 400_000),
        ("guest", pytest.approx(120_000, abs=400), 400_000),
    ]
