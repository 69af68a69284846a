"""Stock movement expressions. Quantities are always positive; the action determines the sign."""

from pyspark.sql import Column
from pyspark.sql import functions as F

RECEIPT_TYPES = ("restock", "return")
SALE_TYPE = "sale"


def units(*actions: str) -> Column:
    """Return the movement's quantity if its action is in ``actions``, otherwise 0."""
    return F.when(
        F.col("action").isin(*actions), F.col("quantity").cast("long")
    ).otherwise(0)


def stock_change() -> Column:
    """Return the signed change in stock. Adjustments have no direction and count as 0."""
    return units(*RECEIPT_TYPES) - units(SALE_TYPE)
