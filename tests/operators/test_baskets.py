import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from cartlake.operators.baskets import count_common_buyers, find_top_pair_candidates
from tests.support.compare import assert_same_rows
from tests.support.shop import make_dataframe


def most_similar(pairs):
    ranked = sorted(
        (-n_common / (n_a + n_b - n_common), b, a) for a, b, n_a, n_b, n_common in pairs
    )
    return {a: b for _, b, a in reversed(ranked)}


@pytest.mark.usefixtures("split_small_groups")
@pytest.mark.parametrize(
    ("at_least", "block_size"),
    [(2, 100), (3, 12), (2, 2)],
    ids=["no wide basket", "a few wide baskets", "more wide baskets than mask bits"],
)
def test_common_buyer_counts_match_set_intersections(spark, at_least, block_size):
    rng = random.Random(11)
    buyers = {f"p{n:02}": set() for n in range(60)}
    for user, basket_size in enumerate(
        [60, 45, 30, 25, 20] + [rng.randrange(1, 7) for _ in range(110)]
    ):
        for product in rng.sample(list(buyers), basket_size):
            buyers[product].add(f"u{user}")
    rows = [(user, product) for product, users in buyers.items() for user in users]
    purchases_df = make_dataframe(spark, "user_id string, product_id string", rows)

    expected = [
        (a, b, len(buyers[a]), len(buyers[b]), len(buyers[a] & buyers[b]))
        for a, b in combinations(buyers, 2)
        if len(buyers[a] & buyers[b]) >= at_least
    ]
    assert_same_rows(count_common_buyers(purchases_df, at_least, block_size), expected)

    reversed_pairs = [
        (b, a, n_b, n_a, n_common) for a, b, n_a, n_b, n_common in expected
    ]
    actual = find_top_pair_candidates(purchases_df, at_least, block_size).collect()
    assert most_similar(actual) == most_similar(expected + reversed_pairs)


def test_counts_wide_basket_without_pair_explosion(spark):
    """Enumerating all pairs of the guest's 200,000 products would produce 20 billion rows."""
    guest_df = spark.range(200_000).select(F.lit("guest"), F.col("id").cast("string"))
    customer_df = make_dataframe(
        spark, "user_id string, product_id string", [("u", "1"), ("u", "2")]
    )
    assert_same_rows(
        count_common_buyers(customer_df.union(guest_df), at_least=2),
        [("1", "2", 2, 2, 2)],
    )


def test_two_full_catalog_baskets_yield_two_candidates_per_product(spark):
    products_df = spark.range(20_000).select(
        F.format_string("p%05d", "id").alias("product_id")
    )
    purchases_df = products_df.withColumn(
        "user_id", F.explode(F.lit(["guest", "kiosk"]))
    )
    candidate_counts_df = (
        find_top_pair_candidates(purchases_df, at_least=2).groupBy("product_b").count()
    )
    assert_same_rows(candidate_counts_df, [("p00000", 20_000), ("p00001", 20_000)])
