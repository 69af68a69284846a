"""Descriptions of the published tables, views and columns, shown to SQL users in the catalog."""

from collections.abc import Sequence

from cartlake.sources.catalog import Description

_ORDER_COLUMN_DOCS = {
    "order_id": "Identifies the order across all copies of its message.",
    "user_id": "The buyer.",
    "product_id": "The product that was ordered.",
    "amount": "What the order is worth. Above zero, but it may be NaN or infinite.",
    "status": "The status in the order's first message. Later updates are not applied.",
}
_VIEW_COLUMN_DOCS = {
    "session_id": "Identifies one page view, not a whole visit.",
    "user_id": "The viewer.",
    "page_viewed": "The page's name, exactly as it was sent.",
    "duration_seconds": "How long the page stayed open.",
    "device": "The kind of device: mobile, desktop or tablet.",
}
_MOVEMENT_COLUMN_DOCS = {
    "event_id": "Identifies the stock movement across all copies of its message.",
    "product_id": "The product that was moved.",
    "warehouse_id": "The warehouse that booked the movement.",
    "quantity": "The units moved. Positive whichever way they went.",
    "action": "Why they moved: restock, sale, return or adjustment.",
}
_EVENT_TIME_DOC = (
    "When it happened by the sender's clock. Null if that was missing or unreadable."
)
_PROCESSED_COLUMN_DOCS = {
    "processed_timestamp": "When the silver table was last rebuilt."
}

DESCRIPTIONS = {
    "silver_orders": Description(
        "Clean orders: the first arrival of each id, if it was valid.",
        _ORDER_COLUMN_DOCS | {"timestamp": _EVENT_TIME_DOC} | _PROCESSED_COLUMN_DOCS,
    ),
    "silver_sessions": Description(
        "Clean page views: the first arrival of each id, if it was valid.",
        _VIEW_COLUMN_DOCS | {"timestamp": _EVENT_TIME_DOC} | _PROCESSED_COLUMN_DOCS,
    ),
    "silver_inventory": Description(
        "Clean stock movements: the first arrival of each id, if it was valid.",
        _MOVEMENT_COLUMN_DOCS | {"timestamp": _EVENT_TIME_DOC} | _PROCESSED_COLUMN_DOCS,
    ),
    "stg_orders": Description(
        "The current clean orders, under the column names that models and reports use.",
        _ORDER_COLUMN_DOCS
        | {"order_timestamp": _EVENT_TIME_DOC}
        | _PROCESSED_COLUMN_DOCS,
    ),
    "stg_sessions": Description(
        "The current clean page views, under the column names that models and reports use.",
        _VIEW_COLUMN_DOCS
        | {"session_timestamp": _EVENT_TIME_DOC}
        | _PROCESSED_COLUMN_DOCS,
    ),
    "stg_inventory": Description(
        "The current clean stock movements, under the column names that models and reports use.",
        _MOVEMENT_COLUMN_DOCS
        | {"inventory_timestamp": _EVENT_TIME_DOC}
        | _PROCESSED_COLUMN_DOCS,
    ),
    "fact_orders": Description(
        "One row per clean order, with its place in the UTC calendar and its outcome.",
        _ORDER_COLUMN_DOCS
        | {
            "order_timestamp": _EVENT_TIME_DOC,
            "order_date": "The start of the order's day.",
            "order_month": "The start of the order's month.",
            "order_hour": "The hour of the day, 0 to 23.",
            "order_day_of_week": "The weekday, from Sunday as 0 to Saturday as 6.",
            "is_completed": "Whether the status is delivered.",
            "is_cancelled": "Whether the status is cancelled.",
        },
    ),
    "dim_products": Description(
        "One row per product that has been ordered, with its revenue and cancellations.",
        {
            "product_id": "Identifies the product. Ids that differ in case or spaces are distinct.",
            "total_orders": "Its clean orders of any status.",
            "total_revenue": "The unrounded sum of their amounts, cancelled orders included.",
            "avg_order_value": "Their mean amount, rounded half up to two decimals.",
            "delivered_count": "How many of them are delivered.",
            "cancelled_count": "How many of them are cancelled.",
            "cancellation_rate_pct": "Cancelled orders per hundred orders.",
        },
    ),
    "dim_users": Description(
        "One row per user who has ordered or viewed a page, with their buying and browsing.",
        {
            "user_id": "Identifies the user. Ids that differ in case or spaces are distinct.",
            "total_orders": "Their clean orders of any status.",
            "total_spent": "The unrounded sum of those orders' amounts, 0 without any.",
            "avg_order_value": "The mean amount to two decimals. Null without orders.",
            "total_sessions": "Their clean page views.",
            "avg_session_duration": "The mean seconds per view. Null without views.",
            "most_used_device": "The device with most views. Ties go to the first by name.",
        },
    ),
}


def describe(model: str, columns: Sequence[str]) -> Description:
    """Return a model's description in ``columns`` order. Every column must be documented."""
    description = DESCRIPTIONS[model]
    return Description(
        description.summary, {name: description.columns[name] for name in columns}
    )
