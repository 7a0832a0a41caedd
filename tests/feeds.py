"""Building small feeds and store tables for rule tests.

All names, emails, phones and addresses here are made up for the tests.
"""

from __future__ import annotations

from datetime import datetime, timezone
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from storeloom.plans import specs

FEED_COLUMNS = {
    "customers": ["id", "name", "email", "phone", "address", "created_at"],
    "products": ["id", "title", "description", "category", "brand", "price", "discount_percentage", "stock_quantity",
                 "rating", "availability_status", "minimum_order_quantity", "created_at", "updated_at"],
    "orders": ["id", "customer_id", "order_date", "status", "total_amount"],
    "order_items": ["id", "order_id", "product_id", "quantity", "unit_price", "discount_percentage"],
    "payments": ["id", "order_id", "amount", "payment_date", "method"],
}

DEFAULTS = {
    "customers": {"name": "Ada Example", "phone": "555-0100", "address": '{"city": "Testville"}',
                  "created_at": "2025-01-02T03:04:05"},
    "products": {"description": "a thing", "category": "tools", "brand": "Acme", "price": "10.00",
                 "discount_percentage": "0", "stock_quantity": "50", "rating": "4.5", "availability_status": "In Stock",
                 "minimum_order_quantity": "1", "created_at": "2025-01-01T00:00:00", "updated_at": "2025-01-01T00:00:00"},
    "orders": {"order_date": "2025-03-01T10:00:00", "status": "pending", "total_amount": "50.00"},
    "order_items": {"quantity": "1", "unit_price": "10.00", "discount_percentage": "0"},
    "payments": {"amount": "10.00", "payment_date": "2025-03-02T10:00:00", "method": "card"},
}

T0 = datetime(2024, 1, 1, tzinfo=timezone.utc)


def feed(spark: SparkSession, table: str, rows: list[dict]) -> DataFrame:
    """A feed with the given rows in order (``line_no`` 1, 2, ...); missing fields take defaults."""
    cols = FEED_COLUMNS[table]
    data = []
    for i, row in enumerate(rows, start=1):
        full = {**DEFAULTS[table], **row}
        data.append((i, *[full.get(c) for c in cols]))
    schema = "line_no bigint, " + ", ".join(f"{c} string" for c in cols)
    return spark.createDataFrame(data, schema)


def stored(spark: SparkSession, table: str, rows: list[dict]) -> DataFrame:
    spec = specs.SPECS[table]
    filled = []
    for row in rows:
        base = {"created_at": T0, "updated_at": T0, "order_date": T0, "payment_date": T0, "name": "Stored One",
                "title": "Stored Thing", "category": "tools", "price": Decimal("1.00"),
                "discount_percentage": Decimal("0.00"), "stock_quantity": 5, "status": "pending",
                "total_amount": Decimal("0.00"), "quantity": 1, "unit_price": Decimal("1.00"),
                "amount": Decimal("1.00"), "method": "card", "customer_id": 1, "order_id": 1, "product_id": 1}
        full = {**base, **row}
        filled.append(tuple(full.get(f.name) for f in spec.schema.fields))
    return spark.createDataFrame(filled, spec.schema)
