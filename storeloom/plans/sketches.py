"""Approximate reports built on mergeable sketches.

HyperLogLog (``approx_count_distinct``) and the quantile summary of
``percentile_approx`` are merged the same way whatever the partitioning, so
the answers do not depend on how the input is split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeloom.functions.calendar import month_start
from storeloom.functions.money import round_money
from storeloom.functions.text import normalize_lower
from storeloom.plans.sales import sale_orders

# Relative standard error of the HyperLogLog sketches. Monthly customer counts
# are reported within 5% and feed email counts within 3%, which leaves room for
# the rare error of several standard errors.
DISTINCT_RSD = 0.01
QUANTILE_ACCURACY = 10_000


def approx_distinct_customers_by_month(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Approximate distinct buying customers per UTC month (relative standard error 1%)."""
    return (sale_orders(orders, items).groupBy(month_start(F.col("order_date")).alias("month"))
            .agg(F.approx_count_distinct("customer_id", DISTINCT_RSD).cast("bigint").alias("customers")))


def approx_order_value_quantiles(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Per UTC month: exact order count and approximate median, p90 and p99 of order value."""
    values = sale_orders(orders, items).select(month_start(F.col("order_date")).alias("month"),
                                               round_money(F.col("revenue")).cast("double").alias("value"))
    q = F.percentile_approx("value", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (values.groupBy("month").agg(F.count(F.lit(1)).alias("order_count"), q.alias("q"))
            .select("month", "order_count", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99")))


def approx_top_products(items: DataFrame, share: float = 0.01) -> DataFrame:
    """Products on at least ``share`` of all order lines, with their line counts.

    Counting per product is a partial aggregation, so even a product on a
    tenth of all lines costs one small row per map task; the counts are exact.
    The total line count is one scalar action.
    """
    total = items.count()
    per_product = items.groupBy("product_id").agg(F.count(F.lit(1)).cast("bigint").alias("line_count"))
    return per_product.where(F.col("line_count") >= F.lit(share * total))


def approx_distinct_feed_emails(customer_feed: DataFrame, stored_customers: DataFrame) -> DataFrame:
    """Approximate distinct normalised feed emails, and how many of them are stored."""
    emails = (customer_feed.select(normalize_lower(F.col("email")).alias("email"))
              .where(F.col("email").isNotNull() & (F.col("email") != "")))
    stored = (stored_customers.select(normalize_lower(F.col("email")).alias("email")).distinct()
              .withColumn("_stored", F.lit(True)))
    flagged = emails.join(stored, "email", "left")
    return flagged.agg(
        F.approx_count_distinct("email", DISTINCT_RSD).cast("bigint").alias("feed_emails"),
        F.approx_count_distinct(F.when(F.col("_stored"), F.col("email")), DISTINCT_RSD).cast("bigint")
        .alias("stored_matches"))
