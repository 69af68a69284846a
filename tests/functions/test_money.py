import random
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from cartlake.functions import money
from cartlake.functions.counts import most_frequent, rate_pct
from tests.support.compare import assert_same_rows, collect_sorted_rows
from tests.support.shop import INFINITY, NAN, make_dataframe


def sums_and_means(spark, groups):
    rows = [(name, amount) for name, amounts in groups.items() for amount in amounts]
    total = money.sum_money(money.as_money("amount"))
    amounts = make_dataframe(spark, "name string, amount double", rows).groupBy("name")
    return amounts.agg(
        money.money_to_double(total), money.rounded_avg(total, F.count("*"))
    )


def test_sums_and_means_match_decimal_arithmetic(spark):
    rng = random.Random(1)
    groups = {
        f"{n:03}": [
            rng.randrange(1, 4000) / rng.choice([100, 200]) for _ in range(n % 5 + 1)
        ]
        for n in range(300)
    }
    expected = []
    for name, amounts in groups.items():
        total = sum(Decimal(repr(amount)) for amount in amounts)
        mean = (total / len(amounts)).quantize(Decimal("0.01"), ROUND_HALF_UP)
        expected.append((name, float(total), float(mean)))
    assert collect_sorted_rows(sums_and_means(spark, groups)) == expected


def test_aggregates_amounts_not_representable_as_decimals(spark):
    groups = {
        "tie": [1.0, 1.01],
        "just below a tie": [1.004999999999999],
        "nan": [1.0, INFINITY, NAN],
        "infinite": [1.0, INFINITY],
        "huge": [1e300, 1e300],
        "large": [5e17, 1.0],
        "tiny": [1e-30],
        "tie beside a small amount": [0.0000005, 4.0299995],
        "tie beside a tiny amount": [1e-30, 4.03],
        "beyond the decimals together": [9e14] * 200_000,
    }
    expected = [
        ("tie", 2.01, 1.01),
        ("just below a tie", 1.004999999999999, 1.0),
        ("nan", NAN, NAN),
        ("infinite", INFINITY, INFINITY),
        ("huge", 2e300, 1e300),
        ("large", 5e17, 2.5e17),
        ("tiny", 1e-30, 0.0),
        ("tie beside a small amount", 4.03, 2.02),
        ("tie beside a tiny amount", 4.03, 2.02),
        ("beyond the decimals together", 1.8e20, 9e14),
    ]
    assert_same_rows(sums_and_means(spark, groups), expected)


def test_sum_stays_exact_when_extreme_amounts_cancel_out(spark):
    amounts_df = make_dataframe(
        spark, "amount double", [(0.1,), (1e300,), (0.2,), (-1e300,)]
    )
    money_exprs = (money.as_money("amount"), money.as_cents("amount"))
    totals = [money.money_to_double(money.sum_money(expr)) for expr in money_exprs]
    assert collect_sorted_rows(amounts_df.agg(*totals)) == [(0.3, 0.3)]


def test_cents_round_half_up_on_the_decimal_representation(spark):
    amounts_df = make_dataframe(spark, "amount double", [(1.005,), (2.675,), (0.004,)])
    cents_df = amounts_df.select(money.money_to_double(money.as_cents("amount")))
    assert_same_rows(cents_df, [(1.01,), (2.68,), (0.0,)])


def test_rates_round_half_away_from_zero(spark):
    counts_df = make_dataframe(
        spark, "part long, whole long", [(1, 3), (1, 32), (-1, 32), (0, 5), (0, 0)]
    )
    expected = [(33.33,), (3.13,), (-3.13,), (0.0,), (None,)]
    assert_same_rows(counts_df.select(rate_pct("part", "whole")), expected)


def test_most_frequent_breaks_ties_by_name(spark):
    counts_df = make_dataframe(
        spark, "t long, m long", [(2, 1), (1, 1), (0, 0), (None, None)]
    )
    actual_df = counts_df.select("t", most_frequent({"tablet": "t", "mobile": "m"}))
    assert_same_rows(actual_df, [(2, "tablet"), (1, "mobile"), (0, None), (None, None)])
