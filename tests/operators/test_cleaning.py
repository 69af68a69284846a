from cartlake import ORDERS
from cartlake.operators.cleaning import clean, first_failed_rule
from tests.support.compare import assert_same_rows
from tests.support.shop import NAN, at, make_dataframe, make_bronze_rows


def order(order_id, amount=10.0, status="placed", user="u", time="2026-01-07"):
    return order_id, user, "p", amount, status, time


def test_clean_deduplicates_before_validating(spark):
    rows = make_bronze_rows(
        [order("a", 10.0), order("a", 20.0), order("b", -1.0), order("b", 20.0)]
    )
    cleaned_df = clean(make_dataframe(spark, ORDERS.bronze_schema, rows), ORDERS)
    assert_same_rows(cleaned_df.select("order_id", "amount"), [("a", 10.0)])


def test_deduplication_orders_by_time_then_partition_then_offset(spark):
    early, late = at("2026-01-01"), at("2026-01-02")
    rows = [
        (*order("a", 1.0), 0, 0, late),
        (*order("a", 2.0), 2, 0, early),
        (*order("a", 3.0), 1, 9, early),
        (*order("a", 4.0), 1, 8, early),
    ]
    cleaned_df = clean(make_dataframe(spark, ORDERS.bronze_schema, rows), ORDERS)
    assert_same_rows(cleaned_df.select("amount"), [(4.0,)])


def test_first_failed_rule_returns_rule_name(spark):
    expected_rules = {
        order(None, amount=0.0): "null_id",
        order("no user", user=None, amount=0.0): "missing_field",
        order("no status", status=None): "missing_field",
        order("zero", amount=0.0, status="lost"): "not_positive",
        order("upper case", status="PLACED"): "not_allowed",
        order("empty user", user=""): None,
        order("not a number", amount=NAN): None,
        order("bad time", time="n/a"): None,
    }
    result_df = make_dataframe(spark, ORDERS.payload_schema, expected_rules).select(
        "order_id", first_failed_rule(ORDERS)
    )
    assert_same_rows(
        result_df, [(row[0], rule) for row, rule in expected_rules.items()]
    )
