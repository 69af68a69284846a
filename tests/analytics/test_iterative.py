"""Compare the iterative reports with plain-Python reference implementations."""

from collections import Counter, defaultdict
from itertools import pairwise

import pytest

from cartlake import ORDERS
from cartlake.analytics.affinity import product_rank
from cartlake.analytics.pages import page_conversion_odds
from tests.support.compare import assert_same_rows, select
from tests.support.shop import make_bronze_rows, write_extract

pytestmark = pytest.mark.usefixtures("split_small_groups")


def expected_ranks(data_dir):
    orders = select(
        "SELECT user_id, product_id FROM clean_orders WHERE timestamp IS NOT NULL"
        " ORDER BY user_id, timestamp, order_id",
        data_dir,
    )
    edges = defaultdict(Counter)
    for (user, prev_product), (next_user, next_product) in pairwise(orders):
        if user == next_user and prev_product != next_product:
            edges[prev_product][next_product] += 1

    products = {product for _, product in orders}
    scores = dict.fromkeys(products, 1 / len(products))
    for _ in range(20):
        dangling_mass = sum(scores[product] for product in products - edges.keys())
        updated = dict.fromkeys(products, (0.15 + 0.85 * dangling_mass) / len(products))
        for source, targets in edges.items():
            for target, weight in targets.items():
                updated[target] += 0.85 * scores[source] * weight / targets.total()
        scores = updated
    incoming = sum(edges.values(), Counter())
    return [(product, incoming[product], scores[product]) for product in products]


def test_product_rank(spark, odd_dir):
    assert_same_rows(product_rank(spark, odd_dir), expected_ranks(odd_dir))


def test_product_rank_with_dangling_and_isolated_nodes(spark, tmp_path):
    products_by_user = {
        "u": ["a", "a", "b", "end"],
        "v": ["b", "a", ""],
        "w": ["alone"],
    }
    orders = [
        (f"{user}{n}", user, product, 1.0, "placed", "2026-01-01")
        for user, products in products_by_user.items()
        for n, product in enumerate(products)
    ]
    data_dir = write_extract(tmp_path, {ORDERS: make_bronze_rows(orders)})
    assert_same_rows(product_rank(spark, data_dir), expected_ranks(data_dir))


def test_page_conversion_odds(spark, odd_dir):
    transitions = select("SELECT * FROM page_transitions", odd_dir)
    view_counts, probabilities = Counter(), {"order_confirmation": 1.0}
    for page, _, transition_count, _ in transitions:
        view_counts[page] += transition_count
    for _ in range(20):
        updated = defaultdict(float)
        for page, next_page, _, share in transitions:
            updated[page] += share * probabilities.get(next_page, 0)
        probabilities = updated | {"order_confirmation": 1.0}

    expected = [
        (page, count, probabilities[page]) for page, count in view_counts.items()
    ]
    assert_same_rows(page_conversion_odds(spark, odd_dir), expected)
