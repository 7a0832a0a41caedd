"""Domain values of the store and the columns derived from them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Allowed order statuses, in their lifecycle order.
ORDER_STATUSES = ("pending", "processing", "shipped", "delivered", "cancelled")

# Allowed payment methods.
PAYMENT_METHODS = ("cash", "card", "bank_transfer", "online")

# Coarse grouping of order statuses used by the status report.
STATUS_GROUPS = {
    "delivered": "Completed",
    "cancelled": "Not Completed",
    "pending": "In Progress",
    "processing": "In Progress",
    "shipped": "In Transit",
}

# Stock level below which a product is shown as low on stock.
LOW_STOCK_BELOW = 10


def status_group(status: Column) -> Column:
    """Coarse group of an order status; NULL for any other value."""
    expr = None
    for value, group in STATUS_GROUPS.items():
        expr = F.when(status == value, group) if expr is None else expr.when(status == value, group)
    return expr


def availability_status(stock: Column) -> Column:
    """``Low Stock`` below the threshold, otherwise ``In Stock`` (NULL stock included)."""
    return F.when(stock < LOW_STOCK_BELOW, F.lit("Low Stock")).otherwise(F.lit("In Stock"))
