"""Names and locations of the store's datasets.

A *folder* holds one Parquet dataset per table, named ``<table>.parquet``:
the five raw feeds (every field text, plus ``line_no``, the row's position in
the delivered file) and the five stored tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Logical table -> dataset holding the raw feed for it.
FEED_TABLES = {
    "customers": "customer_feed",
    "products": "product_feed",
    "orders": "order_feed",
    "order_items": "order_item_feed",
    "payments": "payment_feed",
}

# Logical table -> dataset holding the stored rows.
STORE_TABLES = {
    "customers": "shop_customers",
    "products": "shop_products",
    "orders": "shop_orders",
    "order_items": "shop_order_items",
    "payments": "shop_payments",
}

# Load order: parents before children.
LOAD_ORDER = ("customers", "products", "orders", "order_items", "payments")

# The feeds that decide the fates of a feed's lines, in load order and with itself.
LOADED_WITH = {
    "customers": ("customers",),
    "products": ("products",),
    "orders": ("customers", "orders"),
    "order_items": ("customers", "products", "orders", "order_items"),
    "payments": ("customers", "orders", "payments"),
}


def dataset_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_dataset(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``."""
    return spark.read.parquet(dataset_path(folder, name))


def read_feed(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """The raw feed of a logical table (``customers``, ``orders``, ...)."""
    return read_dataset(spark, folder, FEED_TABLES[table])


def read_store_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """The stored rows of a logical table."""
    return read_dataset(spark, folder, STORE_TABLES[table])


def store_layout(folder: str) -> dict[str, list[str]]:
    """Paths of the five stored tables in a folder, to make a store of."""
    return {table: [dataset_path(folder, name)] for table, name in STORE_TABLES.items()}
