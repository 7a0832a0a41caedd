"""Approximate jobs stay within their stated error of the exact answers."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from storeloom import jobs
from storeloom.functions.calendar import month_start
from storeloom.functions.money import round_money
from storeloom.plans import sales, sketches
from storeloom.plans.statements import statement
from storeloom.sources.tables import read_store_table
from tests.compare import duck_rows, spark_rows


def test_distinct_customers_by_month_within_five_percent(spark, sf_dir, duck):
    got = dict(spark_rows(jobs.approx_distinct_customers_by_month(spark, sf_dir)))
    _, exact = duck_rows(duck, statement("approx_distinct_customers_by_month"))
    exact = dict(exact)
    assert set(got) == set(exact)
    for month, n in exact.items():
        assert abs(got[month] - n) <= 0.05 * n, (month, got[month], n)


def test_distinct_customers_by_month_ignores_partitioning(spark, sf_dir):
    orders = read_store_table(spark, sf_dir, "orders")
    items = read_store_table(spark, sf_dir, "order_items")
    a = sorted(sketches.approx_distinct_customers_by_month(orders, items).collect())
    b = sorted(sketches.approx_distinct_customers_by_month(orders.repartition(5), items.repartition(3)).collect())
    assert a == b


def test_distinct_feed_emails_within_three_percent(spark, sf_dir, duck):
    got = spark_rows(jobs.approx_distinct_feed_emails(spark, sf_dir))[0]
    _, exact = duck_rows(duck, statement("approx_distinct_feed_emails"))
    for g, e in zip(got, exact[0]):
        assert abs(g - e) <= 0.03 * e, (got, exact)


def test_order_value_quantiles_within_rank_tolerance(spark, sf_dir, duck):
    orders = read_store_table(spark, sf_dir, "orders")
    items = read_store_table(spark, sf_dir, "order_items")
    values = (sales.sale_orders(orders, items)
              .select(month_start(F.col("order_date")).alias("month"),
                      round_money(F.col("revenue")).cast("double").alias("v"))
              .groupBy("month").agg(F.sort_array(F.collect_list("v")).alias("vs")).collect())
    exact = {r["month"]: r["vs"] for r in values}
    got = jobs.approx_order_value_quantiles(spark, sf_dir).collect()
    assert {r["month"] for r in got} == set(exact)
    for r in got:
        vs = exact[r["month"]]
        n = len(vs)
        assert r["order_count"] == n
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            lo = max(1, math.floor(q * n - 0.01 * n))
            hi = min(n, math.ceil(q * n + 0.01 * n))
            assert r[name] in vs[lo - 1:hi], (r["month"], name, r[name], vs[lo - 1], vs[hi - 1])


def test_heavy_hitters(spark, sf_dir, duck):
    got = dict(spark_rows(jobs.approx_top_products(spark, sf_dir)))
    _, exact = duck_rows(duck, statement("approx_top_products"))
    total = read_store_table(spark, sf_dir, "order_items").count()
    all_counts = dict(spark_rows(read_store_table(spark, sf_dir, "order_items").groupBy("product_id").count()))
    for product, n in dict(exact).items():
        assert product in got and abs(got[product] - n) <= 0.001 * total
    for product in got:
        assert all_counts[product] >= 0.005 * total
