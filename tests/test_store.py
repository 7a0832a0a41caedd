"""The store: commits, loads that stop and go on, retried orphans and updated products, on small made-up feeds."""

from __future__ import annotations

from datetime import datetime, timezone
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from storeloom import jobs
from storeloom.plans import etl, feeds, product_updates
from storeloom.plans.totals import recompute_order_totals
from storeloom.session import new_run_dir
from storeloom.sources.csv_io import read_csv_text
from storeloom.sources.store import Store
from storeloom.sources.tables import LOAD_ORDER, read_feed, store_layout
from tests.compare import spark_rows
from tests.feeds import feed, stored


def rows_of(store, table):
    return sorted(spark_rows(store.read(table)), key=str)


def make_store(spark, tables):
    place = new_run_dir(spark, "test-store")
    for table in LOAD_ORDER:
        stored(spark, table, tables.get(table, [])).write.parquet(f"{place}/first/{table}")
    return Store.create(spark, place, {table: [f"{place}/first/{table}"] for table in LOAD_ORDER})


def test_commits_are_whole_and_never_lost(spark, small_dir):
    store = jobs.new_store(spark, small_dir, "test-commits")
    first = store.latest()
    assert first.tables == store_layout(small_dir)
    store.commit(first, {"orders": ["elsewhere"]})
    with pytest.raises(FileExistsError):
        store.commit(first, {"orders": ["lost"]})
    found = Store(spark, store.place + "/").latest()
    assert (found.number, found.tables["orders"], found.tables["payments"]) == (2, ["elsewhere"], first.tables["payments"])
    with pytest.raises(FileNotFoundError):
        Store(spark, store.place + "/nothing").latest()
    with pytest.raises(FileExistsError):
        Store.create(spark, store.place, first.tables)


@pytest.mark.parametrize("stop_at", ["products", "order_items", "totals", "payments"])
def test_a_stopped_load_is_finished_as_if_it_had_never_stopped(spark, small_dir, monkeypatch, stop_at):
    fed = feeds.feeds_from_folder(spark, small_dir)
    whole, store = (jobs.new_store(spark, small_dir, name) for name in ("test-whole", "test-stopped"))
    now = datetime(2027, 1, 1, tzinfo=timezone.utc)
    etl.run_etl(fed, whole, now)

    def stop(*_):
        raise RuntimeError("stopped")

    if stop_at == "totals":
        monkeypatch.setattr(etl, "changed_totals", stop)
        broken = fed
    else:
        # Fails while the lines are being written.
        broken = fed | {stop_at: fed[stop_at].withColumn("id", F.when(F.col("line_no") > 5, F.raise_error(F.lit("stopped")))
                                                         .otherwise(F.col("id")))}
    with pytest.raises(Exception, match="stopped"):
        etl.run_etl(broken, store, now)
    monkeypatch.undo()
    decided = list(store.latest().ledger.decided)
    assert decided == list(LOAD_ORDER[:LOAD_ORDER.index("payments" if stop_at == "totals" else stop_at)])
    assert jobs.report_store(spark, store.place).count() > 10
    resumed = etl.resume_etl(fed, Store(spark, store.place), now)
    assert resumed.decided_now == [table for table in LOAD_ORDER if table not in decided]
    for table in LOAD_ORDER:
        assert rows_of(store, table) == rows_of(whole, table)
    version = store.latest().number
    assert etl.resume_etl(fed, store, now).decided_now == [] and store.latest().number == version
    assert spark_rows(resumed.counts()) == spark_rows(etl.resume_etl(fed, whole).counts())


def test_reject_log_of_a_failed_load(spark, small_dir, monkeypatch):
    paths = []
    write = etl.write_reject_log
    monkeypatch.setattr(etl, "write_reject_log", lambda log, path: paths.append(path) or write(log, path))
    fed = feeds.feeds_from_folder(spark, small_dir)
    with pytest.raises(Exception, match="too many"):
        etl.run_etl(fed | {"payments": fed["payments"].withColumn("id", F.raise_error(F.lit("too many")))},
                    jobs.new_store(spark, small_dir, "test-log"))
    logged = read_csv_text(spark, paths[0], list(etl.REJECT_LOG_COLUMNS))
    assert {row[0] for row in logged.select("source_table").distinct().collect()} == set(LOAD_ORDER[:4])


def test_report_of_a_store_found_by_its_place(spark, small_dir):
    lines = jobs.load_and_report(spark, small_dir)
    assert lines.columns == ["section", "line", "text"]
    fed = {table: frame.limit(0) for table, frame in feeds.feeds_from_folder(spark, small_dir).items()}
    store = jobs.new_store(spark, small_dir, "test-unchanged")
    etl.run_etl(fed, store)
    assert spark_rows(jobs.report_store(spark, store.place)) == spark_rows(jobs.sales_report(spark, small_dir))
    assert spark_rows(lines) != spark_rows(jobs.sales_report(spark, small_dir))


def test_an_order_total_too_large_names_its_order(spark):
    store = make_store(spark, {"customers": [{"id": 1, "email": "a@x.test"}], "products": [{"id": 5, "title": "Lamp"}]})
    fed = {"customers": feed(spark, "customers", [{"id": "1", "email": "a@x.test"}]),
           "products": feed(spark, "products", [{"id": "2", "title": "Lamp"}]),
           "orders": feed(spark, "orders", [{"id": "3", "customer_id": "1"}]),
           "order_items": feed(spark, "order_items", [{"order_id": "3", "product_id": "2", "quantity": "2000000000", "unit_price": "99999999"}]),
           "payments": feed(spark, "payments", [{"order_id": "3"}])}
    with pytest.raises(Exception, match="total of order 1 is too large"):
        etl.run_etl(fed, store)
    assert store.read("order_items").count() == 1 and store.read("payments").count() == 0
    assert store.read("orders").first().total_amount == Decimal("0.00")


def test_totals_are_kept_up_with_new_lines_alone(spark, small_dir):
    fed = feeds.feeds_from_folder(spark, small_dir)
    store = jobs.new_store(spark, small_dir, "test-totals")
    for _ in range(2):
        before = store.latest()
        etl.run_etl(fed, store)
        orders, items = store.read("orders"), store.read("order_items")
        assert sorted(spark_rows(orders), key=str) == sorted(spark_rows(recompute_order_totals(orders, items)), key=str)
        assert store.latest().totalled == store.latest().tables["order_items"]
    # The second load only adds orders and lines of their own, so the files of earlier orders stay.
    assert set(store.read("orders", before).inputFiles()) < set(orders.inputFiles())


def test_orphans_are_loaded_once_their_parents_are_found(spark):
    """Raw customer 2 and product 8 are rejected at first, but share email and title with rows that get stored."""
    long_phone = "1" * 21
    store = make_store(spark, {})
    fed = {
        "customers": feed(spark, "customers", [{"id": "2", "email": "a@x.test", "phone": long_phone}, {"id": "1", "email": "a@x.test"},
                                               {"id": "3", "email": "nobody"}]),
        "products": feed(spark, "products", [{"id": "8", "title": "Lamp", "price": "free"}, {"id": "9", "title": "Lamp"}]),
        "orders": feed(spark, "orders", [{"id": "20", "customer_id": "2"}, {"id": "21", "customer_id": "1"}, {"id": "21", "customer_id": "2"},
                                         {"id": "22", "customer_id": "3"}, {"id": "20", "customer_id": "2", "status": "shipped"}]),
        "order_items": feed(spark, "order_items", [
            {"order_id": "21", "product_id": "9", "unit_price": "5"}, {"order_id": "21", "product_id": "8"},
            {"order_id": "20", "product_id": "8", "unit_price": "7"}, {"order_id": "20", "product_id": "9"}, {"order_id": "22", "product_id": "9"}]),
        "payments": feed(spark, "payments", [{"order_id": "20"}, {"order_id": "20"}, {"order_id": "22"}, {"order_id": "21"}]),
    }
    etl.run_etl(fed, store)
    found = sorted((row.source_table, row.line_no, row.outcome, row.stored_id, row.rejection_reason)
                   for row in etl.retry_orphans(fed, store).collect())
    missing = "order_id 22 does not exist or was rejected (orphan FK)"
    double = "constraint violated: unique (order_id, product_id)"
    assert found == [
        ("order_items", 2, "rejected", None, double), ("order_items", 3, "inserted", 2, None), ("order_items", 4, "rejected", None, double),
        ("order_items", 5, "rejected", None, missing),
        ("orders", 1, "inserted", 2, None), ("orders", 3, "inserted", 3, None),
        ("orders", 4, "rejected", None, "customer_id 3 does not exist or was rejected (orphan FK)"), ("orders", 5, "inserted", 4, None),
        ("payments", 1, "inserted", 2, None), ("payments", 2, "rejected", None, "duplicate payment row"), ("payments", 3, "rejected", None, missing)]
    # Raw order 20 maps to its later line; 21 stays with the order of the first run.
    assert {row.id: row.order_id for row in store.read("order_items").collect()} == {1: 1, 2: 4}
    assert {row.id: row.total_amount for row in store.read("orders").collect()} == {
        1: Decimal("5.00"), 2: Decimal("0.00"), 3: Decimal("0.00"), 4: Decimal("7.00")}
    before = {table: rows_of(store, table) for table in LOAD_ORDER}
    again = etl.retry_orphans(fed, store)
    assert {row.outcome for row in again.collect()} == {"rejected"} and again.count() == 3
    assert {table: rows_of(store, table) for table in LOAD_ORDER} == before


def test_products_take_newer_valid_values(spark):
    old, new = "2023-05-05T00:00:00", "2025-05-05T00:00:00"
    store = make_store(spark, {"products": [{"id": 1, "title": "Lamp"}, {"id": 2, "title": " Lamp"}, {"id": 3, "title": "Mug"},
                                            {"id": 4, "title": "Pot"}, {"id": 5, "title": "Pan"}]})
    given = feed(spark, "products", [
        {"id": "1", "title": "Lamp ", "price": "9", "updated_at": new, "stock_quantity": "9", "brand": " ", "rating": None, "description": None},
        {"id": "2", "title": "Lamp", "price": "8", "updated_at": "2025-01-01T00:00:00"},
        {"id": "3", "title": "Mug", "price": "7", "updated_at": old}, {"id": "4", "title": "Pot", "price": "-7", "updated_at": new},
        {"id": "5", "title": "Pan", "price": "6", "updated_at": new}, {"id": "5", "title": "Pan", "price": "5", "updated_at": new},
        {"id": "6", "title": "Pan", "price": "4", "updated_at": "junk"}, {"id": "7", "title": "New", "updated_at": new}])
    before = {row.id: row for row in store.read("products").collect()}
    assert product_updates.update_products(given, store) == 2
    after = {row.id: row for row in store.read("products").collect()}
    assert [after[i] == before[i] for i in range(1, 6)] == [True, False, True, True, False]
    lamp = after[2]
    assert (lamp.title, lamp.price, lamp.brand, lamp.rating, lamp.description, lamp.availability_status) == (
        " Lamp", Decimal("9.00"), None, None, None, "Low Stock")
    assert after[5].price == Decimal("5.00") and after[5].created_at == before[5].created_at
    assert product_updates.update_products(given, store) == 0 and store.latest().number == 2


def test_files_without_updated_products_stay(spark, small_dir):
    place = new_run_dir(spark, "test-files")
    spark.read.parquet(store_layout(small_dir)["products"][0]).repartitionByRange(8, "id").write.parquet(f"{place}/given products")
    store = Store.create(spark, place, store_layout(small_dir) | {"products": [f"{place}/given products"]})
    files = store.read("products").inputFiles()
    given = read_feed(spark, small_dir, "products")
    last = product_updates.latest_values(given, store.read("products")).orderBy(F.desc("id")).first()
    assert last is not None
    title = store.read("products").where(F.col("id") == last.id).first().title
    assert product_updates.update_products(given.where(F.trim("title") == title.strip()), store) == 1
    kept = set(files) & set(store.read("products").inputFiles())
    assert len(kept) == len(files) - 1 and store.read("products").count() == sum(1 for _ in rows_of(store, "products"))
