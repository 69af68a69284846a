"""Compare models with simple baselines on held-out weeks and check for data leakage."""

import math
from collections import Counter, defaultdict
from datetime import date, timedelta
from statistics import mean

import numpy as np
import pytest
from pyspark.sql import functions as F

from cartlake import INVENTORY, ORDERS, SESSIONS, Extract
from cartlake.functions.times import midnight
from cartlake.models import FORECAST_START, TRAINING_END
from cartlake.models.automated_traffic import compute_automation_scores
from cartlake.models.cancellation import cancellation_model, predict_cancellation_risk
from cartlake.models.demand import (
    demand_forecast,
    forecast_sales,
    compute_restock_needs,
)
from cartlake.models.recommendations import product_recommendations, recommend
from cartlake.models.repeat_purchase import (
    predict_reorder_probability,
    repeat_purchase_model,
)
from cartlake.models.segments import segment_users, user_segments
from cartlake.operators.cleaning import filter_before_date
from tests.support.compare import assert_same_rows, collect_sorted_rows, select
from tests.support.shop import NAN, at, make_dataframe


@pytest.fixture(scope="module")
def extract(spark, sample_dir):
    return Extract(spark, sample_dir)


def log_loss(outcomes):
    return -mean(math.log(prob if label else 1 - prob) for label, prob in outcomes)


def area_under_curve(outcomes):
    positives = [score for label, score in outcomes if label]
    negatives = [score for label, score in outcomes if not label]
    return mean((p > n) + (p == n) / 2 for p in positives for n in negatives)


def test_cancellation_risk_beats_base_rate_without_label_leakage(spark, extract):
    predictions = collect_sorted_rows(cancellation_model(spark, extract.folder))
    ((base_rate, holdout_count),) = select(
        f"SELECT avg((status = 'cancelled')::INTEGER) FILTER (timestamp < '{TRAINING_END}'),"
        f" count(*) FILTER (timestamp >= '{TRAINING_END}')"
        " FROM clean_orders WHERE isfinite(amount)",
        extract.folder,
    )
    assert len(predictions) == holdout_count
    assert log_loss(row[1:] for row in predictions) < log_loss(
        (row[1], base_rate) for row in predictions
    )

    status = F.when(F.col("timestamp") < midnight(TRAINING_END), F.col("status"))
    relabeled_df = extract.clean(ORDERS).withColumn(
        "status", status.otherwise("cancelled")
    )
    rescored_df = predict_cancellation_risk(
        relabeled_df.repartition(3), TRAINING_END
    ).drop("is_cancelled")
    assert_same_rows(rescored_df, [(order, prob) for order, _, prob in predictions])


def test_cancellation_risk_with_no_cancellations_in_training_data(spark):
    orders = [
        ("old", "u", "p", 1.0, "placed", at("2026-01-01")),
        ("new", "unseen", "unseen", 1e300, "cancelled", at("2026-03-01")),
        ("unpriced", "u", "p", NAN, "placed", at("2026-03-01")),
        ("undated", "u", "p", 1.0, "placed", None),
    ]
    scored_df = predict_cancellation_risk(
        make_dataframe(spark, ORDERS.clean_schema, orders), TRAINING_END
    )
    assert_same_rows(scored_df, [("new", True, 1 / 3)])


def test_reorder_probability_ranks_as_well_as_recency_without_leakage(spark, extract):
    predictions = collect_sorted_rows(repeat_purchase_model(spark, extract.folder))
    ground_truth = select(
        f"SELECT user_id, max(timestamp) FILTER (timestamp < '{TRAINING_END}') AS last_order_at,"
        f" bool_or(timestamp::DATE - DATE '{TRAINING_END}' BETWEEN 0 AND 27)"
        " FROM clean_orders GROUP BY user_id HAVING last_order_at IS NOT NULL",
        extract.folder,
    )
    assert [row[:3] for row in predictions] == sorted(ground_truth)
    model_auc = area_under_curve(
        [(reordered, prob) for _, _, reordered, prob in predictions]
    )
    assert model_auc >= area_under_curve(
        [(reordered, last_order_at) for _, last_order_at, reordered, _ in predictions]
    )
    assert abs(mean(prob - reordered for _, _, reordered, prob in predictions)) < 0.1

    training_dfs = [
        filter_before_date(extract.clean(feed), TRAINING_END)
        for feed in (ORDERS, SESSIONS)
    ]
    rescored_df = predict_reorder_probability(*training_dfs, TRAINING_END).select(
        "user_id", "probability"
    )
    assert_same_rows(rescored_df, [(user, prob) for user, _, _, prob in predictions])


def test_old_orders_increase_reorder_probability(spark, extract):
    # Two synthetic buyers who differ only in orders more than three months old.
    order_ages = {"once": [10], "formerly often": [10, *range(95, 125)]}
    rows = [
        (
            f"{user}{age}",
            user,
            "p",
            1.0,
            "placed",
            at(str(TRAINING_END)) - timedelta(days=age),
        )
        for user, ages in order_ages.items()
        for age in ages
    ]
    orders_df = extract.clean(ORDERS).union(
        make_dataframe(spark, ORDERS.clean_schema, rows)
    )
    scored_df = predict_reorder_probability(
        orders_df, extract.clean(SESSIONS), TRAINING_END
    )
    prob_by_user = dict(scored_df.select("user_id", "probability").collect())
    assert prob_by_user["formerly often"] > prob_by_user["once"]


def test_identical_users_share_one_segment(spark):
    schema = (
        "user_id string, total_orders long, total_spent double,"
        " total_sessions long, avg_session_duration double"
    )
    rows = [("a", 1, 0.1, 0, None), ("b", 1, 0.1, 0, None), ("c", 1, NAN, 0, None)]
    assert_same_rows(
        segment_users(make_dataframe(spark, schema, rows)),
        [("a", 1, 0, 0), ("b", 1, 0, 0)],
    )


def test_recommendation_hit_rate_beats_best_seller_baseline(spark, extract):
    past_purchases = defaultdict(set)
    holdout_purchases = defaultdict(set)
    recommendations = defaultdict(list)
    for user, product, is_past in select(
        f"SELECT user_id, product_id, timestamp < '{TRAINING_END}' FROM clean_orders"
        " WHERE timestamp IS NOT NULL",
        extract.folder,
    ):
        (past_purchases if is_past else holdout_purchases)[user].add(product)
    for user, *entry in collect_sorted_rows(
        product_recommendations(spark, extract.folder)
    ):
        recommendations[user].append(entry)
    buyer_counts = Counter(
        product for products in past_purchases.values() for product in products
    )
    best_sellers = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )

    assert recommendations.keys() == past_purchases.keys()
    hits = best_seller_hits = 0
    for user, entries in recommendations.items():
        ranks, products, scores = zip(*entries, strict=True)
        candidates = [
            product for product in best_sellers if product not in past_purchases[user]
        ]
        assert ranks == tuple(range(1, 11)) and list(scores) == sorted(
            scores, reverse=True
        )
        assert len(set(products) & set(candidates)) == 10
        hits += not holdout_purchases[user].isdisjoint(products)
        best_seller_hits += not holdout_purchases[user].isdisjoint(candidates[:10])
    assert hits > 1.1 * best_seller_hits


@pytest.mark.usefixtures("split_small_groups")
def test_recommends_remaining_products_when_user_bought_nearly_all(spark):
    purchases = [("guest", f"p{n:02}") for n in range(40)] + [
        ("u", "x"),
        ("v", "y"),
        ("v", "y"),
    ]
    rows = [
        (f"o{n}", *pair, 1.0, "placed", at("2026-01-01"))
        for n, pair in enumerate(purchases)
    ]
    recommendations_df = recommend(
        make_dataframe(spark, ORDERS.clean_schema, rows), TRAINING_END
    )
    guest_df = recommendations_df.where("user_id = 'guest'").select(
        "place", "product_id"
    )
    assert_same_rows(guest_df, [(1, "x"), (2, "y")])


def test_co_purchases_count_regardless_of_time_gap_or_basket_size(spark):
    hobby = [f"hobby{n:02}" for n in range(30)]
    staples = [f"staple{n:02}" for n in range(30)]
    baskets = {f"fan{n}": hobby for n in range(3)} | {
        f"other{n}": staples for n in range(4)
    }
    rows = [
        (
            user + product,
            user,
            product,
            1.0,
            "placed",
            at("2026-01-01") + timedelta(days=day),
        )
        for user, products in (baskets | {"beginner": hobby[:1]}).items()
        for day, product in enumerate(products)
    ]
    recommendations_df = recommend(
        make_dataframe(spark, ORDERS.clean_schema, rows), TRAINING_END, places=29
    )
    assert_same_rows(
        recommendations_df.where("user_id = 'beginner'").select("product_id"),
        zip(hobby[1:]),
    )


def test_forecast_beats_seasonal_naive_and_zero_baselines(spark, extract):
    sales = select(
        "SELECT product_id, timestamp::DATE, sum(quantity)::BIGINT FROM clean_movements"
        " WHERE action = 'sale' AND timestamp IS NOT NULL GROUP BY ALL",
        extract.folder,
    )
    units_sold = Counter({(product, day): units for product, day, units in sales})
    rows = collect_sorted_rows(demand_forecast(spark, extract.folder))
    assert len(rows) == 14 * len(
        {product for product, day in units_sold if day < FORECAST_START}
    )

    squared_errors = Counter()
    for product, day, actual, forecast in rows:
        assert actual == units_sold[product, day] and forecast >= 0
        last_week = FORECAST_START + timedelta(days=(day - FORECAST_START).days % 7 - 7)
        predictions = {
            "model": forecast,
            "repeat": units_sold[product, last_week],
            "zero": 0,
        }
        for name, prediction in predictions.items():
            squared_errors[name] += (prediction - actual) ** 2
    assert squared_errors["model"] < min(
        squared_errors["repeat"], squared_errors["zero"]
    )


def test_forecast_is_robust_to_outlier_quantity(spark):
    start = date(2026, 3, 9)
    daily_units = {age: 5 if age > 0 else 900 for age in range(-14, 300)} | {
        40: 2**31 - 1
    }
    rows = [
        (f"e{age}", "p", "w", units, "sale", at(str(start)) - timedelta(days=age))
        for age, units in daily_units.items()
    ]
    forecast_df = forecast_sales(
        make_dataframe(spark, INVENTORY.clean_schema, rows), start
    )
    assert [row[2:] for row in collect_sorted_rows(forecast_df)] == [
        (900, pytest.approx(5, rel=0.05))
    ] * 14


def test_forecast_preserves_bulk_and_weekly_demand_among_low_volume_products(spark):
    today = at("2026-03-09")
    sales = [(f"p{n}", age, 1) for n in range(200) for age in range(-13, 101)]
    sales += [("bulk", age, 500) for age in range(-13, 101)]
    sales += [("weekly", age, 70) for age in range(-13, 101) if age % 7 == 3]
    rows = [
        (f"{p}{age}", p, "w", n, "sale", today - timedelta(days=age))
        for p, age, n in sales
    ]
    rows.append(("in", "bulk", "w", 50_100, "restock", today - timedelta(days=200)))
    movements_df = make_dataframe(spark, INVENTORY.clean_schema, rows)

    forecast = collect_sorted_rows(forecast_sales(movements_df, today.date()))
    assert len(forecast) == 202 * 14 and all(
        actual == units for *_, actual, units in forecast
    )
    restock_df = compute_restock_needs(movements_df, today.date()).where(
        "product_id = 'bulk'"
    )
    assert_same_rows(restock_df, [("bulk", 7000.0, 100, 7000 + 167 - 100)])


def test_best_seller_forecast_keeps_recurring_bulk_sales_and_ignores_outliers(spark):
    today = at("2026-03-09")
    quantities = {"mixed": [1] * 100 + [500], "retail": [1] * 100}
    sales = [
        (p, age, n)
        for p in quantities
        for age in range(-13, 115)
        for n in quantities[p]
    ]
    # Simulate mistyped quantities: three on one day and one on another.
    for age, units in [(9, 2**31 - 1), (9, 2**30 - 1), (9, 2**29 - 1), (40, 2**31 - 1)]:
        sales[sales.index(("retail", age, 1))] = ("retail", age, units)
    rows = [
        (f"e{n}", product, "w", units, "sale", today - timedelta(days=age))
        for n, (product, age, units) in enumerate(sales)
    ]
    movements_df = spark.createDataFrame(rows, INVENTORY.clean_schema)

    forecast_df = forecast_sales(movements_df, today.date()).drop("forecast_date")
    assert_same_rows(forecast_df, [("mixed", 600, 600.0), ("retail", 100, 100.0)] * 14)
    restock_df = compute_restock_needs(movements_df, today.date()).where(
        "product_id = 'mixed'"
    )
    assert_same_rows(restock_df, [("mixed", 8400.0, -600 * 114, 8400 + 183)])


def test_restocking_covers_forecast_and_safety_stock(spark):
    today = at("2026-03-23")
    stock = {"plenty": 1000, "short": 30, "oversold": -5}
    movements = [
        (product, 7, "sale", age) for product in stock for age in range(1, 101)
    ]
    movements += [
        (product, 700 + units, "restock", 200) for product, units in stock.items()
    ]
    movements += [("never sold", 5, "restock", 1), ("short", 9000, "restock", -1)]
    rows = [
        (f"e{n}", product, "w", units, action, today - timedelta(days=age))
        for n, (product, units, action, age) in enumerate(movements)
    ]
    restock_df = compute_restock_needs(
        make_dataframe(spark, INVENTORY.clean_schema, rows), today.date(), lead_days=7
    )
    assert_same_rows(
        restock_df, [("short", 49.0, 30, 49 + 14 - 30), ("oversold", 49.0, -5, 49 + 14)]
    )


def test_flags_crawler_but_not_active_customers(spark, extract):
    # Add a synthetic crawler and a view with a null timestamp to the sample data.
    timestamps = [at("2026-01-07") + timedelta(seconds=3 * n) for n in range(300)]
    synthetic_views = [
        (f"c{n}", "crawler", "product_detail", 2, "desktop", t)
        for n, t in enumerate(timestamps)
    ]
    synthetic_views.append(("once", "one brief view", "home", 1, "mobile", None))
    views_df = extract.stored_clean(SESSIONS).union(
        make_dataframe(spark, SESSIONS.clean_schema, synthetic_views)
    )
    scores_df = compute_automation_scores(views_df, extract.clean(ORDERS))
    accounts = {row.user_id: row for row in scores_df.collect()}

    assert len(accounts) == len(select("SELECT * FROM dim_users", extract.folder)) + 2
    assert all(0 <= account.score <= 1 for account in accounts.values())
    assert (
        accounts["crawler"].is_automated and not accounts["one brief view"].is_automated
    )
    assert not any(
        account.is_automated for account in accounts.values() if account.order_count
    )
