"""Registry of named reports, computed from the tables stored in a lake."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from cartlake.analytics import (
    affinity,
    customers,
    journeys,
    pages,
    products,
    revenue,
    sketches,
    stock,
    suspect_orders,
)
from cartlake.feeds import INVENTORY, ORDERS, SESSIONS, Feed
from cartlake.models import (
    automated_traffic,
    cancellation,
    demand,
    recommendations,
    repeat_purchase,
    segments,
)
from cartlake.operators.frames import transform_per_feed
from cartlake.plans import order_states
from cartlake.plans.gold import DIM_USERS
from cartlake.quality import (
    assertions,
    drift,
    freshness,
    inspection,
    offsets,
    rejections,
)
from cartlake.sources.lake import Lake
from cartlake.sources.tables import read_layer
from cartlake.sources.topics import Topics, read_topics


@dataclass(frozen=True)
class Inputs:
    """The data sources available to a report.

    Attributes:
        as_of: The reference date for report lookback periods and the training cutoff for models.
    """

    lake: Lake
    topics: Topics
    as_of: date

    @property
    def messages(self) -> dict[Feed, DataFrame]:
        return read_topics(self.topics)

    @property
    def bronze(self) -> dict[Feed, DataFrame]:
        return read_layer(self.lake.bronze)

    @property
    def orders(self) -> DataFrame:
        return self.lake.silver[ORDERS].read()

    @property
    def views(self) -> DataFrame:
        return self.lake.silver[SESSIONS].read()

    @property
    def movements(self) -> DataFrame:
        return self.lake.silver[INVENTORY].read()

    @property
    def users(self) -> DataFrame:
        return self.lake.gold(DIM_USERS.name).read()


REPORTS: dict[str, Callable[[Inputs], DataFrame]] = {
    # Raw data quality
    "check_unique": lambda i: transform_per_feed(assertions.repeated_ids, i.bronze),
    "check_not_null": lambda i: transform_per_feed(assertions.null_fields, i.bronze),
    "check_accepted_values": lambda i: transform_per_feed(
        assertions.unlisted_values, i.bronze
    ),
    "bronze_quality_gate": lambda i: assertions.run_quality_gate(i.bronze),
    "bronze_column_profile": lambda i: transform_per_feed(
        inspection.column_profile, i.bronze
    ),
    "daily_cleaning_audit": lambda i: transform_per_feed(
        rejections.cleaning_by_day, i.bronze
    ),
    "conflicting_copies": lambda i: transform_per_feed(
        rejections.disagreeing_ids, i.bronze
    ),
    "recoverable_rows": lambda i: transform_per_feed(
        rejections.valid_copies_of_lost_ids, i.bronze
    ),
    "payload_schema_drift": lambda i: transform_per_feed(
        drift.observed_fields, i.messages
    ),
    "offset_continuity": lambda i: offsets.offset_gaps(i.bronze),
    "consumer_lag": lambda i: offsets.unread_messages(i.bronze, i.messages),
    "arrival_delay_report": lambda i: freshness.arrival_delays(i.bronze),
    "feed_volume_alerts": lambda i: freshness.hourly_volume(i.bronze),
    # Orders
    "order_status_history": lambda i: order_states.status_periods(i.bronze[ORDERS]),
    "order_fulfilment_times": lambda i: order_states.time_between_statuses(
        i.bronze[ORDERS]
    ),
    "daily_revenue": lambda i: revenue.compute_daily_revenue(i.orders),
    "revenue_cube": lambda i: revenue.compute_revenue_cube(i.orders),
    "order_time_heatmap": lambda i: revenue.compute_activity_by_hour_of_week(
        i.orders, i.views
    ),
    "top_products_monthly": lambda i: products.get_monthly_top_products(i.orders),
    "product_abc_classes": lambda i: products.assign_abc_classes(i.orders),
    "user_rfm_scores": lambda i: customers.compute_rfm_scores(i.orders, i.as_of),
    "cohort_retention": lambda i: customers.compute_weekly_retention(i.orders),
    "co_purchase_pairs": lambda i: affinity.compute_product_pair_lift(i.orders),
    "product_families": lambda i: affinity.cluster_products_by_buyers(i.orders),
    "product_rank": lambda i: affinity.compute_product_pagerank(i.orders),
    "order_amount_outliers": lambda i: suspect_orders.find_amount_outliers(i.orders),
    "double_order_suspects": lambda i: suspect_orders.find_repeated_orders(i.orders),
    # Clickstream
    "page_engagement": lambda i: pages.compute_page_engagement(i.views),
    "page_transitions": lambda i: pages.count_page_transitions(i.views),
    "page_conversion_odds": lambda i: pages.compute_reach_probability(i.views),
    "user_visits": lambda i: journeys.summarize_visits(i.views),
    "purchase_funnel": lambda i: journeys.compute_funnel_by_device(i.views),
    "order_attribution": lambda i: journeys.find_last_view_before_order(
        i.orders, i.views
    ),
    "abandoned_carts": lambda i: journeys.find_abandoned_carts(i.orders, i.views),
    # Inventory
    "daily_stock_balance": lambda i: stock.build_stock_ledger(i.movements),
    "stockout_periods": lambda i: stock.find_stockouts(i.movements),
    "product_stock_cover": lambda i: stock.compute_stock_cover(
        i.orders, i.movements, i.as_of
    ),
    "orders_vs_stock_sales": lambda i: stock.reconcile_sales(i.orders, i.movements),
    "stock_ageing": lambda i: stock.find_unsold_receipts(i.movements, i.as_of),
    # Estimates and models
    "approx_active_users": lambda i: sketches.active_users(i.orders, i.views),
    "approx_amount_quantiles": lambda i: sketches.estimate_amount_quantiles(i.orders),
    "approx_heavy_users": lambda i: sketches.find_heavy_users(i.bronze[SESSIONS]),
    "cancellation_model": lambda i: cancellation.predict_cancellation_risk(
        i.orders, i.as_of
    ),
    "repeat_purchase_model": lambda i: repeat_purchase.predict_reorder_probability(
        i.orders, i.views, i.as_of
    ),
    "user_segments": lambda i: segments.segment_users(i.users),
    "product_recommendations": lambda i: recommendations.recommend(i.orders, i.as_of),
    "demand_forecast": lambda i: demand.forecast_sales(i.movements, i.as_of),
    "restock_suggestions": lambda i: demand.compute_restock_needs(i.movements, i.as_of),
    "automated_traffic_scores": lambda i: automated_traffic.compute_automation_scores(
        i.views, i.orders
    ),
}


def store_report(name: str, inputs: Inputs) -> DataFrame:
    """Compute the named report, overwrite ``reports/<name>`` and return the stored rows."""
    return inputs.lake.store("reports", name, REPORTS[name](inputs))
