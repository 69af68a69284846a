import math
import random
from fractions import Fraction

from pyspark.sql import functions as F

from cartlake.operators.quantiles import column_quantiles, exact_quantiles
from tests.support.compare import assert_same_rows
from tests.support.shop import make_dataframe

QUANTILES = {"low": Fraction(1, 100), "median": Fraction(1, 2), "top": Fraction(1)}


def test_exact_quantiles_match_nearest_rank_reference(spark):
    rng = random.Random(5)
    groups = {
        "one": [3.0],
        "none": [None, None],
        "tied": [0.0] * 50 + [None, -0.0, 1.0],
        "dense": [1e6 + rng.random() for _ in range(200)],
        "wide": [rng.choice([-1, 1]) * 10 ** rng.uniform(-9, 300) for _ in range(200)],
    }
    rows = [(key, value) for key, values in groups.items() for value in values]
    df = make_dataframe(spark, "key string, value double", rows)
    result_df = exact_quantiles(
        df, ["key"], "value", QUANTILES, {"nulls": F.isnull("value")}
    )

    expected = []
    for key, group in groups.items():
        sorted_values = sorted(value for value in group if value is not None)
        ranks = [math.ceil(q * len(sorted_values)) for q in QUANTILES.values()]
        quantile_values = [
            sorted_values[rank - 1] if sorted_values else None for rank in ranks
        ]
        expected.append((key, group.count(None), *quantile_values))
    assert_same_rows(result_df, expected)


def test_column_quantiles_are_none_for_all_null_column(spark):
    df = make_dataframe(spark, "a int, b int", [(1, None), (2, None), (9, None)])
    columns = {"a": F.col("a"), "b": F.col("b")}
    assert column_quantiles(df, columns, [Fraction(1, 2)]) == {"a": [2.0], "b": [None]}
