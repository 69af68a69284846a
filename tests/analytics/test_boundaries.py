"""Boundary cases with hand-written expected results, as a job and its SQL could share a bug."""

from datetime import date

from cartlake import INVENTORY, ORDERS, SESSIONS
from cartlake.analytics import customers, journeys, products, stock, suspect_orders
from tests.support.compare import assert_same_rows
from tests.support.shop import at, make_dataframe


def orders(spark, *rows):
    """Build an orders DataFrame from (user, product, amount, time) tuples."""
    events = [(f"o{n}", *row[:3], "placed", at(row[3])) for n, row in enumerate(rows)]
    return make_dataframe(spark, ORDERS.clean_schema, events)


def views(spark, *rows):
    """Build a page views DataFrame from (user, page, time of day) tuples."""
    events = [
        (f"v{n}", user, page, 5, "mobile", at(f"2026-01-07T{time}"))
        for n, (user, page, time) in enumerate(rows)
    ]
    return make_dataframe(spark, SESSIONS.clean_schema, events)


def movements(spark, *rows):
    """Build an inventory movements DataFrame from (action, quantity) tuples, one per day."""
    events = [
        (f"e{day}", "p", "w", quantity, action, at(f"2026-01-{day:02}"))
        for day, (action, quantity) in enumerate(rows, start=1)
    ]
    return make_dataframe(spark, INVENTORY.clean_schema, events)


def test_gap_of_exactly_thirty_minutes_does_not_split_visit(spark):
    views_df = views(
        spark, ("u", "a", "10:00"), ("u", "b", "10:30"), ("u", "c", "11:00:00.000001")
    )
    visits = journeys.summarize_visits(views_df).select(
        "entry_page", "exit_page", "view_count"
    )
    assert_same_rows(visits, [("a", "b", 2), ("c", "c", 1)])


def test_funnel_steps_count_only_in_order_and_within_one_visit(spark):
    views_df = views(
        spark,
        *[("in order", page, "10:00") for page in ("b", "a", "x", "b")],
        *[("reversed", page, "10:00") for page in ("b", "a")],
        ("came back", "a", "10:00"),
        ("came back", "b", "12:00"),
    )
    funnel = journeys.compute_funnel_by_device(views_df, pages=["a", "b"])
    assert_same_rows(
        funnel, [("mobile", 1, "a", 3, 3 / 4), ("mobile", 2, "b", 1, 1 / 3)]
    )


def test_cart_is_not_abandoned_if_order_follows_view_within_one_day(spark):
    order_times = {
        "too early": "2026-01-07T09:59:59",
        "at once": "2026-01-07T10:00",
        "just in time": "2026-01-08T10:00",
        "too late": "2026-01-08T10:00:01",
    }
    abandoned = journeys.find_abandoned_carts(
        orders(spark, *[(user, "p", 1.0, time) for user, time in order_times.items()]),
        views(spark, *[(user, "cart", "10:00") for user in order_times]),
    )
    assert_same_rows(abandoned.select("user_id"), [("too early",), ("too late",)])


def test_abc_class_upper_bounds_are_inclusive(spark):
    revenues = {"first": 0.8, "second": 0.15, "third": 0.05}
    orders_df = orders(
        spark, *[("u", name, amount, "2026-01-07") for name, amount in revenues.items()]
    )
    classes = products.assign_abc_classes(orders_df).select(
        "product_id", "cumulative_share", "abc_class"
    )
    assert_same_rows(
        classes, [("first", 0.8, "A"), ("second", 0.95, "B"), ("third", 1.0, "C")]
    )


def test_amount_equal_to_iqr_bound_is_not_an_outlier(spark):
    amounts = [1.1] * 4 + [1.2] * 4 + [0.79, 0.8, 1.504, 1.505]
    orders_df = orders(spark, *[("u", "p", amount, "2026-01-07") for amount in amounts])
    outliers = suspect_orders.find_amount_outliers(orders_df).select(
        "amount", "q1", "q3", "side"
    )
    assert_same_rows(outliers, [(0.79, 1.1, 1.2, "low"), (1.51, 1.1, 1.2, "high")])


def test_equal_spend_gets_equal_scores(spark):
    spend = [("a", 0.1), ("a", 0.2), ("b", 0.3), ("c", 5.0), ("d", 6.0), ("e", 7.0)]
    orders_df = orders(
        spark, *[(user, "p", amount, "2026-01-07") for user, amount in spend]
    )
    scores = customers.compute_rfm_scores(orders_df, date(2026, 1, 8)).select(
        "user_id", "m_score"
    )
    assert_same_rows(scores, [("a", 1), ("b", 1), ("c", 3), ("d", 4), ("e", 5)])


def test_sales_consume_receipts_fifo_including_later_receipts(spark):
    movements_df = movements(
        spark,
        ("sale", 7),
        ("restock", 5),
        ("adjustment", 99),
        ("return", 4),
        ("restock", 3),
    )
    unsold_receipts = stock.find_unsold_receipts(movements_df, date(2026, 1, 10))
    assert_same_rows(unsold_receipts.select("units_left", "age_days"), [(2, 6), (3, 5)])
    stockouts = stock.find_stockouts(movements_df).drop("product_id", "warehouse_id")
    assert_same_rows(stockouts, [(date(2026, 1, 1), date(2026, 1, 4), 3, -7)])
