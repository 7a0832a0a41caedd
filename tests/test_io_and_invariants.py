"""Written outputs, CSV round trips, stream restarts and invariants of the loads."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from storeloom import jobs
from storeloom.plans import etl, feeds, loads, store_ops
from storeloom.session import new_run_dir
from storeloom.sources.csv_io import read_csv_feed, read_csv_text, write_csv
from storeloom.sources.tables import read_feed, read_store_table, store_layout
from storeloom.streaming import loads as stream_loads
from tests.compare import spark_rows


def test_loads_do_not_depend_on_partitioning(spark, small_dir):
    feed = read_feed(spark, small_dir, "customers")
    store = read_store_table(spark, small_dir, "customers")
    a = spark_rows(loads.fates(loads.classify_customers(feed.coalesce(1), store, 1), "customers"))
    b = spark_rows(loads.fates(loads.classify_customers(feed.repartition(7), store.repartition(3), 1), "customers"))
    assert sorted(a, key=str) == sorted(b, key=str)


def test_run_writes_store_rejects_and_reconciles(spark, small_dir):
    store = jobs.new_store(spark, small_dir, "test-run")
    result = etl.run_etl(feeds.feeds_from_folder(spark, small_dir), store)
    counts = {r["source_table"]: r for r in result.counts().collect()}
    for table, r in counts.items():
        assert r["inserted"] + r["existing"] + r["rejected"] == r["total_rows"]
        if table not in ("customers", "products"):
            assert r["existing"] == 0
    # stored tables grew by the inserted rows; ids stay unique
    for table in ("customers", "products", "order_items", "payments"):
        before = read_store_table(spark, small_dir, table).count()
        after = store.read(table)
        assert after.count() == before + counts[table]["inserted"]
        assert after.select("id").distinct().count() == after.count()
    orders = store.read("orders")
    assert orders.count() == read_store_table(spark, small_dir, "orders").count() + counts["orders"]["inserted"]
    items = store.read("order_items")
    # every order with lines carries its recomputed total; orders without lines are untouched
    totals = jobs.totals.order_totals(items)
    mismatched = orders.join(totals, orders["id"] == totals["order_id"]).where(
        F.col("total_amount") != F.col("order_total"))
    assert mismatched.count() == 0
    # no stored line points at a missing order or product
    assert items.join(orders.select(F.col("id").alias("order_id")), "order_id", "left_anti").count() == 0
    # the reject log file holds exactly the rejected rows, raw text unchanged
    log = read_csv_text(spark, result.reject_log_path, list(etl.REJECT_LOG_COLUMNS))
    from_file = sorted(spark_rows(log.withColumn("line_no", F.col("line_no").cast("bigint"))), key=str)
    assert from_file == sorted(spark_rows(result.rejects()), key=str)
    assert len(from_file) == sum(r["rejected"] for r in counts.values())


def test_second_run_reuses_customers_and_products(spark, small_dir):
    store = jobs.new_store(spark, small_dir, "test-rerun")
    etl.run_etl(feeds.feeds_from_folder(spark, small_dir), store)
    second = etl.run_etl(feeds.feeds_from_folder(spark, small_dir), store)
    counts = {r["source_table"]: r for r in second.counts().collect()}
    assert counts["customers"]["inserted"] == 0
    assert counts["products"]["inserted"] == 0
    assert counts["orders"]["inserted"] > 0


def test_exported_orders_read_back_as_stored(spark, small_dir):
    path = f"{new_run_dir(spark, 'test-export')}/orders"
    stored = read_store_table(spark, small_dir, "orders")
    write_csv(store_ops.orders_as_feed_text(stored), path)
    back = read_csv_text(spark, path, ["id", "customer_id", "order_date", "status", "total_amount"])
    parsed = feeds.parse_order_feed(back.withColumn("line_no", F.lit(0).cast("bigint")))
    want = stored.select("id", "customer_id", F.date_trunc("second", "order_date").alias("order_date"), "status",
                         "total_amount")
    got = parsed.select("id", "customer_id", "order_date", "status", "total_amount")
    assert sorted(spark_rows(got), key=str) == sorted(spark_rows(want), key=str)


def test_exported_customers_read_back_as_stored(spark, small_dir):
    path = f"{new_run_dir(spark, 'test-export')}/customers"
    stored = read_store_table(spark, small_dir, "customers")
    write_csv(store_ops.customers_as_feed_text(stored), path)
    back = read_csv_text(spark, path, ["id", "name", "email", "phone", "address", "created_at"])
    parsed = feeds.parse_customer_feed(back.withColumn("line_no", F.lit(0).cast("bigint")))
    got = parsed.select("id", "email", "created_at", "address_valid")
    want = stored.select("id", "email", F.date_trunc("second", "created_at").alias("created_at"),
                         F.when(F.col("address").isNotNull(), F.lit(True)).alias("address_valid"))
    assert sorted(spark_rows(got), key=str) == sorted(spark_rows(want), key=str)


def test_purge_writes_new_versions(spark, small_dir):
    orders, items, payments = (read_store_table(spark, small_dir, t) for t in ("orders", "order_items", "payments"))
    out = new_run_dir(spark, "test-purge")
    plan = store_ops.purge_cancelled_orders(spark, orders, items, payments, out)
    deleted = {r["order_id"] for r in plan.where(F.col("outcome") == "deleted").collect()}
    blocked = {r["order_id"] for r in plan.where(F.col("outcome") == "blocked").collect()}
    new_orders = {r["id"] for r in spark.read.parquet(f"{out}/orders").collect()}
    assert not (deleted & new_orders) and blocked <= new_orders
    assert len(new_orders) == orders.count() - len(deleted)
    new_items = spark.read.parquet(f"{out}/order_items")
    assert new_items.where(F.col("order_id").isin(list(deleted) or [-1])).count() == 0
    assert new_items.count() == items.count() - sum(r["lines_deleted"] for r in plan.collect())


def arrive(feed, run_dir, number, first, last):
    lines = feed.where(F.col("line_no").between(first, last))
    lines.coalesce(1).write.parquet(f"{run_dir}/arrivals/chunk-{number}")


def arrivals(feed, run_dir):
    stream = feed.sparkSession.readStream.schema(feed.schema).option("maxFilesPerTrigger", 1)
    return stream.parquet(f"{run_dir}/arrivals/chunk-*")


def test_stream_load_restarts_without_repeating_lines(spark, small_dir):
    feed = read_feed(spark, small_dir, "customers")
    store = read_store_table(spark, small_dir, "customers")
    run_dir = new_run_dir(spark, "test-stream-restart")
    first_half = feed.where(F.col("line_no") <= 130)
    arrive(feed, run_dir, 0, 0, 65)
    arrive(feed, run_dir, 1, 66, 130)
    raw = [c for c in feed.columns if c != "line_no"]
    classify = stream_loads.customer_classifier(store)
    args = ("customers", classify, loads.customer_rows, 1000, f"{run_dir}/out", f"{run_dir}/checkpoint", raw)
    stream_loads.stream_load(arrivals(feed, run_dir), *args)
    assert stream_loads.classified_output(spark, f"{run_dir}/out").count() == first_half.count()
    # more lines arrive; a new query over the same checkpoint picks up only those
    arrive(feed, run_dir, 2, 131, 200)
    arrive(feed, run_dir, 3, 201, 10**9)
    stream_loads.stream_load(arrivals(feed, run_dir), *args)
    streamed = stream_loads.classified_output(spark, f"{run_dir}/out")
    assert streamed.count() == feed.count()
    batch = loads.classify_customers(feed, store, 1000)
    assert sorted(spark_rows(loads.fates(streamed, "customers")), key=str) == \
        sorted(spark_rows(loads.fates(batch, "customers")), key=str)
    stored_rows = spark.read.parquet(f"{run_dir}/out/stored")
    assert stored_rows.count() == batch.where(F.col("outcome") == "inserted").count()


def test_later_customers_are_compared_with_keys_and_not_with_texts(spark, small_dir):
    feed = read_feed(spark, small_dir, "customers")
    store = read_store_table(spark, small_dir, "customers").limit(0)
    classify = stream_loads.customer_classifier(store)
    first = classify(feed, 1, None)
    again = feed.withColumn("line_no", F.col("line_no") + 10**6)
    keys = first.drop("line_no", *(c for c in feed.columns))
    reasons = classify(again, 10**6, keys).select("rejection_reason").distinct().collect()
    assert [r[0] for r in reasons] == [loads.EXACT_DUPLICATE]


def test_empty_feeds_write_nothing(spark, small_dir):
    empty = {t: f.limit(0) for t, f in feeds.feeds_from_folder(spark, small_dir).items()}
    store = jobs.new_store(spark, small_dir, "test-empty")
    result = etl.run_etl(empty, store)
    assert store.latest().tables == store_layout(small_dir)
    assert result.reject_log_path is None
    for r in result.counts().collect():
        assert (r["total_rows"], r["inserted"], r["existing"], r["rejected"]) == (0, 0, 0, 0)


def test_stream_load_refuses_lines_out_of_order(spark, small_dir):
    import pytest
    from pyspark.errors import StreamingQueryException

    feed = read_feed(spark, small_dir, "orders")
    run_dir = new_run_dir(spark, "test-stream-order")
    # later lines are delivered first, then earlier ones
    arrive(feed, run_dir, 0, 501, 10**9)
    arrive(feed, run_dir, 1, 0, 500)
    cmap = spark.createDataFrame([], "raw_id bigint, customer_id bigint")
    raw = [c for c in feed.columns if c != "line_no"]
    with pytest.raises(StreamingQueryException, match="not after line"):
        stream_loads.stream_load(arrivals(feed, run_dir), "orders",
                                 stream_loads.order_classifier(cmap), loads.order_rows, 1, f"{run_dir}/out",
                                 f"{run_dir}/checkpoint", raw, needs_history=False)
