"""Sales reports over the stored tables.

Revenue is net line revenue, ``quantity * unit_price * (1 - discount / 100)``,
summed exactly and rounded once to cents at the end, halves away from zero.
A *sale line* is an order line whose order exists and is not cancelled.

The reports share two building blocks that shrink the data before any join
with a dimension:

* ``sale_orders``: lines summed per order id (partial aggregation on the
  line side), then joined 1:1 with the non-cancelled orders. Everything keyed
  by customer, day, week or month starts here.
* ``sale_product_totals``: sale lines summed per product (a product on a
  large share of all lines collapses in the map-side aggregate), for
  everything keyed by product, category or brand.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storeloom.functions.calendar import month_start, months_between_starts, utc_date, week_start
from storeloom.functions.money import line_revenue, round_money
from storeloom.functions.status import status_group

CANCELLED = "cancelled"


def open_orders(orders: DataFrame) -> DataFrame:
    """Orders that count for revenue: every status but cancelled."""
    return orders.where(F.col("status") != CANCELLED)


def sale_orders(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Non-cancelled orders having lines: ``order_id, customer_id, order_date, status, revenue, units``.

    ``revenue`` is the exact (unrounded) sum of the order's line revenue.
    """
    per_order = items.groupBy("order_id").agg(F.sum(line_revenue()).alias("revenue"),
                                              F.sum("quantity").alias("units"))
    o = open_orders(orders).select(F.col("id").alias("order_id"), "customer_id", "order_date", "status")
    return o.join(per_order, "order_id")


def sale_lines(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Order lines whose order exists and is not cancelled."""
    keep = open_orders(orders).select(F.col("id").alias("order_id"))
    return items.join(keep, "order_id", "left_semi")


def sale_product_totals(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Per product id with sale lines: exact ``revenue``, ``units`` and ``order_count``."""
    return sale_lines(orders, items).groupBy("product_id").agg(
        F.sum(line_revenue()).alias("revenue"), F.sum("quantity").alias("units"),
        F.count_distinct("order_id").alias("order_count"))


def _with_previous(df: DataFrame, order_col: str, partition: list[str] | None = None) -> DataFrame:
    """Add rounded previous revenue and the rounded change of exact revenues (gaps skipped)."""
    w = Window.orderBy(order_col) if not partition else Window.partitionBy(*partition).orderBy(order_col)
    prev = F.lag("revenue").over(w)
    return (df.withColumn("_prev", prev)
            .withColumn("previous_month_revenue", round_money(F.col("_prev")))
            .withColumn("revenue_change", round_money(F.col("revenue") - F.col("_prev")))
            .withColumn("revenue", round_money(F.col("revenue")))
            .drop("_prev"))


# ------------------------------------------------------------------------------------------
# the four reports of the sales document


def revenue_by_category(products: DataFrame, orders: DataFrame, items: DataFrame) -> DataFrame:
    """``(category, total_revenue)`` over sale lines with a known product, largest first."""
    per_product = sale_product_totals(orders, items)
    joined = per_product.join(products.select(F.col("id").alias("product_id"), "category"), "product_id")
    return (joined.groupBy("category").agg(round_money(F.sum("revenue")).alias("total_revenue"))
            .orderBy(F.col("total_revenue").desc(), F.col("category").asc()))


def customer_totals(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Per customer id with sale lines: exact revenue, order count, first and last order date."""
    return sale_orders(orders, items).groupBy("customer_id").agg(
        F.sum("revenue").alias("revenue"), F.count(F.lit(1)).alias("order_count"),
        F.min("order_date").alias("first_order_date"), F.max("order_date").alias("last_order_date"))


def top_customers(customers: DataFrame, orders: DataFrame, items: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` stored customers with the highest net spend; ties go to the smaller id."""
    spend = customer_totals(orders, items).select("customer_id", round_money(F.col("revenue")).alias("total_spend"))
    named = spend.join(customers.select(F.col("id").alias("customer_id"), "name", "email"), "customer_id")
    return (named.orderBy(F.col("total_spend").desc(), F.col("customer_id").asc()).limit(k)
            .select("customer_id", "name", "email", "total_spend"))


def orders_by_status(orders: DataFrame) -> DataFrame:
    """``(status, order_count, status_group)`` over all orders, most frequent first."""
    return (orders.groupBy("status").agg(F.count(F.lit(1)).alias("order_count"))
            .withColumn("status_group", status_group(F.col("status")))
            .orderBy(F.col("order_count").desc(), F.col("status").asc()))


def monthly_revenue(orders: DataFrame, items: DataFrame, zone: str | None = None) -> DataFrame:
    """Net revenue per calendar month with the previous month's revenue and the change.

    Months are cut in UTC, or in ``zone`` (``+05:00``, a region id) when given.
    Months without sales are absent; the previous month is the nearest earlier
    month in the result. The unpartitioned window runs on one row per month.
    """
    monthly = (sale_orders(orders, items)
               .groupBy(month_start(F.col("order_date"), zone).alias("month"))
               .agg(F.sum("revenue").alias("revenue")))
    return _with_previous(monthly, "month").orderBy("month").select(
        "month", "revenue", "previous_month_revenue", "revenue_change")


# ------------------------------------------------------------------------------------------
# further analytics


def order_period_revenue(orders: DataFrame, items: DataFrame, period: Column, name: str) -> DataFrame:
    """``(name, order_count, revenue)`` per period of the order date, over sale orders."""
    return (sale_orders(orders, items).groupBy(period.alias(name))
            .agg(F.count(F.lit(1)).alias("order_count"), round_money(F.sum("revenue")).alias("revenue")))


def weekly_revenue(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Per Monday-to-Sunday UTC week: orders with sale lines and revenue."""
    return order_period_revenue(orders, items, week_start(F.col("order_date")), "week_start").select(
        "week_start", "order_count", "revenue")


def daily_revenue(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Per UTC calendar day: orders with sale lines and revenue."""
    return order_period_revenue(orders, items, utc_date(F.col("order_date")), "day").select(
        "day", "order_count", "revenue")


def monthly_order_value(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Per month: orders with sale lines, revenue and average order value."""
    monthly = (sale_orders(orders, items).groupBy(month_start(F.col("order_date")).alias("month"))
               .agg(F.count(F.lit(1)).alias("order_count"), F.sum("revenue").alias("revenue")))
    avg = F.col("revenue").cast("decimal(28,6)") / F.col("order_count").cast("decimal(20,0)")
    return monthly.select("month", "order_count", round_money(F.col("revenue")).alias("revenue"),
                          round_money(avg).alias("avg_order_value"))


def category_month_totals(products: DataFrame, orders: DataFrame, items: DataFrame) -> DataFrame:
    """Exact revenue per category and UTC month over sale lines with a known product.

    Lines are first summed per (product, month), so the join with products
    sees one row per product and month rather than one per line.
    """
    months = open_orders(orders).select(F.col("id").alias("order_id"),
                                        month_start(F.col("order_date")).alias("month"))
    per_product_month = (items.join(months, "order_id")
                         .groupBy("product_id", "month").agg(F.sum(line_revenue()).alias("revenue")))
    joined = per_product_month.join(products.select(F.col("id").alias("product_id"), "category"), "product_id")
    return joined.groupBy("category", "month").agg(F.sum("revenue").alias("revenue"))


def revenue_by_category_month(products: DataFrame, orders: DataFrame, items: DataFrame) -> DataFrame:
    return category_month_totals(products, orders, items).select(
        "category", "month", round_money(F.col("revenue")).alias("revenue"))


def category_monthly_change(products: DataFrame, orders: DataFrame, items: DataFrame) -> DataFrame:
    """Month-over-month change within each category (window per category over its months)."""
    return _with_previous(category_month_totals(products, orders, items), "month", ["category"]).select(
        "category", "month", "revenue", "previous_month_revenue", "revenue_change")


def revenue_by_brand(products: DataFrame, orders: DataFrame, items: DataFrame) -> DataFrame:
    """Revenue and units per brand; products without a brand form one NULL group."""
    joined = sale_product_totals(orders, items).join(
        products.select(F.col("id").alias("product_id"), "brand"), "product_id")
    return joined.groupBy("brand").agg(round_money(F.sum("revenue")).alias("revenue"),
                                       F.sum("units").cast("bigint").alias("units"))


def category_revenue_share(products: DataFrame, orders: DataFrame, items: DataFrame) -> DataFrame:
    """Each category's revenue and share of all counted revenue (window over one row per category)."""
    per_category = (sale_product_totals(orders, items)
                    .join(products.select(F.col("id").alias("product_id"), "category"), "product_id")
                    .groupBy("category").agg(F.sum("revenue").alias("revenue")))
    total = F.sum("revenue").over(Window.partitionBy())
    return per_category.select("category", round_money(F.col("revenue")).alias("revenue"),
                               (F.col("revenue").cast("double") / total.cast("double")).alias("share"))


def customer_spend(customers: DataFrame, orders: DataFrame, items: DataFrame) -> DataFrame:
    """Spend, order count and first/last order date per stored customer with sales."""
    totals = customer_totals(orders, items)
    return totals.join(customers.select(F.col("id").alias("customer_id"), "name", "email"), "customer_id").select(
        "customer_id", "name", "email", F.col("order_count").cast("bigint"),
        round_money(F.col("revenue")).alias("total_spend"), "first_order_date", "last_order_date")


def product_sales(products: DataFrame, orders: DataFrame, items: DataFrame) -> DataFrame:
    """Units, distinct orders and revenue per stored product with sale lines."""
    totals = sale_product_totals(orders, items)
    return totals.join(products.select(F.col("id").alias("product_id"), "title", "category"), "product_id").select(
        "product_id", "title", "category", F.col("units").cast("bigint"), F.col("order_count").cast("bigint"),
        round_money(F.col("revenue")).alias("revenue"))


def top_products(products: DataFrame, orders: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` products with the highest revenue, ranked; ties go to the smaller id.

    ``orderBy().limit()`` is a distributed top-k; ranks are numbered on the
    ``k`` rows that remain.
    """
    ranked = (product_sales(products, orders, items)
              .orderBy(F.col("revenue").desc(), F.col("product_id").asc()).limit(k))
    w = Window.orderBy(F.col("revenue").desc(), F.col("product_id").asc())
    return ranked.select(F.row_number().over(w).alias("rank"), "product_id", "title", "category", "revenue")


def top_customers_per_month(customers: DataFrame, orders: DataFrame, items: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` highest-spending customers of each UTC month.

    The rank filter lets Spark keep only the top ``k`` per month in each map
    task before the shuffle, so a month's buyers never meet in one task.
    """
    spend = (sale_orders(orders, items)
             .groupBy(month_start(F.col("order_date")).alias("month"), "customer_id")
             .agg(round_money(F.sum("revenue")).alias("spend")))
    w = Window.partitionBy("month").orderBy(F.col("spend").desc(), F.col("customer_id").asc())
    top = spend.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    named = top.join(customers.select(F.col("id").alias("customer_id"), "name", "email"), "customer_id", "left")
    return named.select("month", "rank", "customer_id", "name", "email", "spend")


def customer_cohorts(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Customers and revenue per first-purchase month and months since it.

    The cohort month is an aggregate per customer joined back (not a window
    per customer), so a customer with a large share of orders stays spread.
    """
    so = sale_orders(orders, items).select("customer_id", month_start(F.col("order_date")).alias("month"),
                                           "revenue")
    cohorts = so.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    with_cohort = so.join(cohorts, "customer_id")
    return (with_cohort.withColumn("month_offset", months_between_starts(F.col("month"), F.col("cohort_month")))
            .groupBy("cohort_month", "month_offset")
            .agg(F.count_distinct("customer_id").alias("customers"), round_money(F.sum("revenue")).alias("revenue")))


def monthly_orders_by_status(orders: DataFrame) -> DataFrame:
    """Orders per UTC month and status, all orders."""
    return orders.groupBy(month_start(F.col("order_date")).alias("month"), "status").agg(
        F.count(F.lit(1)).alias("order_count"))


def payment_method_mix(payments: DataFrame) -> DataFrame:
    """Payments count and exact amount per UTC month of payment and method."""
    return payments.groupBy(month_start(F.col("payment_date")).alias("month"), "method").agg(
        F.count(F.lit(1)).alias("payment_count"), F.sum("amount").cast("decimal(38,2)").alias("amount"))


def payment_reconciliation(orders: DataFrame, items: DataFrame, payments: DataFrame) -> DataFrame:
    """Per order, any status: rounded line total, amount paid, payment count and balance."""
    totals = items.groupBy("order_id").agg(round_money(F.sum(line_revenue())).alias("order_total"))
    paid = payments.groupBy("order_id").agg(F.sum("amount").alias("paid"), F.count(F.lit(1)).alias("payment_count"))
    zero = F.lit(0).cast("decimal(38,2)")
    out = (orders.select(F.col("id").alias("order_id"), "status")
           .join(totals, "order_id", "left").join(paid, "order_id", "left"))
    order_total = F.coalesce(F.col("order_total"), zero)
    paid_amount = F.coalesce(F.col("paid"), zero).cast("decimal(38,2)")
    return out.select("order_id", "status", order_total.alias("order_total"), paid_amount.alias("paid_amount"),
                      F.coalesce(F.col("payment_count"), F.lit(0)).cast("bigint").alias("payment_count"),
                      (order_total - paid_amount).cast("decimal(38,2)").alias("balance"))


def unpaid_orders(orders: DataFrame, items: DataFrame, payments: DataFrame) -> DataFrame:
    """Non-cancelled orders without any payment, with their rounded line total (0.00 without lines)."""
    unpaid = open_orders(orders).join(payments.select(F.col("order_id").alias("id")), "id", "left_anti")
    totals = items.groupBy("order_id").agg(round_money(F.sum(line_revenue())).alias("order_total"))
    return (unpaid.select(F.col("id").alias("order_id"), "customer_id", "order_date", "status")
            .join(totals, "order_id", "left")
            .withColumn("order_total", F.coalesce(F.col("order_total"), F.lit(0).cast("decimal(38,2)"))))


def orders_without_items(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Orders no order line refers to, any status, as stored."""
    return (orders.join(items.select(F.col("order_id").alias("id")), "id", "left_anti")
            .select(F.col("id").alias("order_id"), "customer_id", "order_date", "status", "total_amount"))


LATE_PAYMENT_SECONDS = 7 * 24 * 3600


def late_payments(orders: DataFrame, payments: DataFrame, after_seconds: int = LATE_PAYMENT_SECONDS) -> DataFrame:
    """Payments made more than ``after_seconds`` after their order was placed."""
    o = orders.select(F.col("id").alias("order_id"), "status", "order_date")
    delay_micros = F.unix_micros(F.col("payment_date")) - F.unix_micros(F.col("order_date"))
    return (payments.join(o, "order_id")
            .where(delay_micros > F.lit(after_seconds * 1_000_000).cast("bigint"))
            .select(F.col("id").alias("payment_id"), "order_id", "status", "order_date", "payment_date",
                    F.floor(delay_micros / 1_000_000).cast("bigint").alias("delay_seconds")))
