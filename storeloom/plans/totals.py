"""Order totals computed from order lines, and rewriting the stored totals.

Two roundings exist and can differ by cents: the store's total rounds the
exact sum of line revenue once; an invoice rounds every line, then sums.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeloom.functions.money import line_revenue, round_money
from storeloom.plans import specs


def exact_order_totals(items: DataFrame) -> DataFrame:
    """``(order_id, revenue)``: unrounded sum of line revenue per order id, any status."""
    return items.groupBy("order_id").agg(F.sum(line_revenue()).alias("revenue"))


def order_totals(items: DataFrame) -> DataFrame:
    """``(order_id, order_total)`` rounded once, for every order id that has lines."""
    return exact_order_totals(items).select("order_id", round_money(F.col("revenue")).alias("order_total"))


def invoice_totals(items: DataFrame) -> DataFrame:
    """``(order_id, invoice_total)``: each line rounded to cents, then summed."""
    return items.groupBy("order_id").agg(
        F.sum(round_money(line_revenue())).cast("decimal(38,2)").alias("invoice_total"))


def rounding_mismatch_orders(items: DataFrame) -> DataFrame:
    """Orders whose rounded-once total differs from the invoice-style total, in one pass."""
    both = items.groupBy("order_id").agg(
        round_money(F.sum(line_revenue())).alias("order_total"),
        F.sum(round_money(line_revenue())).cast("decimal(38,2)").alias("invoice_total"))
    return (both.where(F.col("order_total") != F.col("invoice_total"))
            .withColumn("difference", (F.col("invoice_total") - F.col("order_total")).cast("decimal(38,2)")))


def _storable(totals: DataFrame) -> DataFrame:
    """``order_totals``, where a total too large for the stored column is an error that names the order."""
    too_large = F.concat(F.lit("total of order "), F.col("order_id"), F.lit(" is too large: "), F.col("order_total"))
    return totals.withColumn("order_total", F.when(
        F.col("order_total") >= 10 ** (specs.MONEY.precision - specs.MONEY.scale), F.raise_error(too_large).cast("decimal(38,2)"))
        .otherwise(F.col("order_total")))


def recompute_order_totals(orders: DataFrame, items: DataFrame) -> DataFrame:
    """The orders table with ``total_amount`` replaced by the rounded line total where lines exist.

    Orders without lines keep their stored total; the row count is unchanged. A
    total too large for the column is an error that names the order.
    """
    totals = _storable(order_totals(items)).select(F.col("order_id").alias("id"), "order_total")
    return with_totals(orders, totals)


def changed_totals(orders: DataFrame, new_items: DataFrame, earlier_items: DataFrame | None = None) -> DataFrame:
    """``id`` and ``order_total`` of the orders with ``new_items`` whose stored total is no longer right.

    ``orders`` has ``id``, ``total_amount`` and what else the result is to have.

    ``earlier_items`` holds all other lines. Those outside the new lines' range of orders are not even read where
    files tell their ranges, and the rest is summed in the same pass as the new lines.
    """
    lines = new_items.withColumn("_new", F.lit(True))
    if earlier_items is not None:
        lowest, highest = new_items.agg(F.min("order_id"), F.max("order_id")).first()
        in_range = earlier_items.where(F.col("order_id").between(F.lit(lowest), F.lit(highest)))
        lines = lines.unionByName(in_range.withColumn("_new", F.lit(False)))
    sums = lines.groupBy("order_id").agg(F.sum(line_revenue()).alias("revenue"), F.max("_new").alias("_new")).where("_new")
    totals = _storable(sums.select(F.col("order_id"), round_money(F.col("revenue")).alias("order_total")))
    stored_as = totals.select(F.col("order_id").alias("id"), F.col("order_total").cast(specs.MONEY))
    return (stored_as.join(orders, "id")
            .where(~F.col("total_amount").eqNullSafe(F.col("order_total"))).drop("total_amount"))


def with_totals(orders: DataFrame, totals: DataFrame) -> DataFrame:
    """The orders table with the ``order_total`` of ``totals`` where it has the order's ``id``."""
    updated = orders.join(totals, "id", "left").withColumn("total_amount", F.coalesce("order_total", "total_amount"))
    return specs.conform(updated, specs.ORDERS)


def stored_total_drift(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Orders with lines whose stored total differs from the rounded line total."""
    totals = order_totals(items)
    joined = orders.join(totals, orders["id"] == totals["order_id"], "inner")
    return (joined.where(F.col("total_amount") != F.col("order_total"))
            .select(F.col("id").alias("order_id"), "status", F.col("total_amount").alias("stored_total"),
                    F.col("order_total").alias("computed_total"),
                    (F.col("total_amount") - F.col("order_total")).cast("decimal(38,2)").alias("difference")))
