"""Bringing stored products up to date from the product feed.

A load only maps feed rows with a known title to the stored product. Here such a
row also gives the product its values, if it is valid and newer than the product.

Only files that hold an updated product are written anew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeloom.functions.status import availability_status
from storeloom.plans import feeds, loads, specs
from storeloom.sources.store import Store

UPDATED = ("description", "category", "brand", "price", "discount_percentage", "stock_quantity", "rating",
           "minimum_order_quantity", "updated_at")


def latest_values(feed: DataFrame, stored: DataFrame) -> DataFrame:
    """``id`` and ``new``, the newest valid values that the feed has for each stored product with newer ones.

    Columns of ``stored`` that products don't have, such as where a row is kept, are passed on.
    Of rows for one product, that with the latest ``updated_at`` counts, then the last one.
    """
    known = loads.classify_products(feed, stored, 1).where((F.col("outcome") == loads.EXISTING) & F.col("_own").isNull())
    typed = feeds.parse_product_feed(known.withColumn("id", F.col("product_id").cast("string"))).where("updated_at IS NOT NULL")
    newest = typed.groupBy("id").agg(F.max_by(F.struct(*UPDATED), F.struct("updated_at", "line_no")).alias("new"))
    place = [c for c in stored.columns if c not in specs.PRODUCTS.schema.names]
    return (newest.join(stored.select("id", F.col("updated_at").alias("_stored_at"), *place), "id")
            .where(F.col("new.updated_at") > F.col("_stored_at")).drop("_stored_at"))


def merge(products: DataFrame, updates: DataFrame) -> DataFrame:
    """The products with the values of ``updates`` where there are any, and availability to match."""
    joined = products.join(updates, "id", "left")
    new = {name: F.col(f"new.{name}") for name in UPDATED} | {"availability_status": availability_status(F.col("new.stock_quantity"))}
    return specs.conform(joined.withColumns({
        name: F.when(F.col("new").isNotNull(), value).otherwise(F.col(name)) for name, value in new.items()}), specs.PRODUCTS)


def update_products(feed: DataFrame, store: Store) -> int:
    """Apply the feed to the store's products; the number of products that changed."""
    version = store.latest()
    stored, folder = store.located("products", version), store.new_folder("products")
    latest_values(feed, stored).write.parquet(f"{folder}/updates")
    updates = store.spark.read.parquet(f"{folder}/updates")
    number = updates.count()
    if number:
        store.commit(version, {"products": store.merged("products", version, updates, merge, f"{folder}/merged")})
    return number
