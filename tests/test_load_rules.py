"""The load rules, case by case, on small hand-built feeds."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from storeloom.plans import loads, sales
from storeloom.plans.totals import changed_totals, invoice_totals, order_totals
from tests.feeds import feed, stored

LONG_PHONE = "+1 (555) 010-0199 ext. 1234"


def fates(df, id_col):
    return [(r["outcome"], r[id_col], r["rejection_reason"]) for r in df.orderBy("line_no").collect()]


@pytest.fixture
def no_customers(spark):
    return stored(spark, "customers", [])


def test_first_valid_row_claims_the_email(spark, no_customers):
    rows = [{"id": "1", "email": "a@x.test", "phone": LONG_PHONE}, {"id": "2", "email": "a@x.test"},
            {"id": "3", "email": "a@x.test", "name": "Other"}, {"id": "4", "email": "a@x.test", "phone": LONG_PHONE}]
    got = fates(loads.classify_customers(feed(spark, "customers", rows), no_customers, 100), "customer_id")
    assert got == [("rejected", None, f"phone exceeds VARCHAR(20) limit: '{LONG_PHONE}'"),
                   ("inserted", 100, None),
                   ("rejected", None, "duplicate email (violates UNIQUE constraint)"),
                   ("rejected", None, "duplicate email (violates UNIQUE constraint)")]


def test_stored_email_beats_phone_and_normalises(spark):
    store = stored(spark, "customers", [{"id": 7, "email": "known@x.test"}])
    # made-up padded, upper-case email with a no-break space and a tab
    rows = [{"id": "1", "email": "\u00a0KNOWN@x.test\t", "phone": LONG_PHONE}]
    got = fates(loads.classify_customers(feed(spark, "customers", rows), store, 8), "customer_id")
    assert got == [("existing", 7, None)]


def test_phone_boundary_and_required_fields(spark, no_customers):
    rows = [{"id": "1", "email": "p20@x.test", "phone": "1" * 20}, {"id": "2", "email": "p21@x.test", "phone": "1" * 21},
            {"id": "3", "name": "  ", "email": "b@x.test"}, {"id": "4", "email": None},
            {"id": "5", "email": "no-at.x.test"}, {"id": "6", "email": "j@x.test", "address": "{'city': 'Q'}"},
            {"id": "7", "email": "t@x.test", "created_at": "junk"}, {"id": "8", "email": "n@x.test", "name": "N" * 101}]
    got = fates(loads.classify_customers(feed(spark, "customers", rows), no_customers, 1), "customer_id")
    assert got == [("inserted", 1, None), ("rejected", None, f"phone exceeds VARCHAR(20) limit: '{'1' * 21}'"),
                   ("rejected", None, "missing required field: name"),
                   ("rejected", None, "missing required field: email"),
                   ("rejected", None, "invalid email format"),
                   ("rejected", None, "constraint violated: address"),
                   ("rejected", None, "constraint violated: created_at"),
                   ("rejected", None, "constraint violated: name")]


def test_exact_duplicates_compare_nulls_equal(spark, no_customers):
    rows = [{"id": "1", "email": "d@x.test", "phone": None}, {"id": "1", "email": "d@x.test", "phone": None},
            {"id": "1", "email": "d@x.test", "phone": "1"}]
    got = fates(loads.classify_customers(feed(spark, "customers", rows), no_customers, 1), "customer_id")
    assert got == [("inserted", 1, None), ("rejected", None, "exact duplicate row"),
                   ("rejected", None, "duplicate email (violates UNIQUE constraint)")]


def test_repeated_address_keys_are_still_json(spark, no_customers):
    rows = [{"id": "1", "email": "k@x.test", "address": '{"country": "US", "city": "Q", "country": "US"}'}]
    got = fates(loads.classify_customers(feed(spark, "customers", rows), no_customers, 1), "customer_id")
    assert got == [("inserted", 1, None)]


def test_stored_title_beats_price_and_stock_boundary(spark):
    store = stored(spark, "products", [{"id": 3, "title": "Lamp"}, {"id": 9, "title": "Lamp"}])
    rows = [{"id": "1", "title": " Lamp ", "price": "-1"}, {"id": "2", "title": "A", "stock_quantity": "9"},
            {"id": "3", "title": "B", "stock_quantity": "10"}, {"id": "4", "title": "C", "stock_quantity": None},
            {"id": "5", "title": "D", "price": "free"}, {"id": "6", "title": "E", "price": None},
            {"id": "7", "title": "F", "price": "-1.00"}, {"id": "8", "title": "G", "price": "0.00", "brand": ""},
            {"id": "9", "title": "H", "rating": "9.00"}, {"id": "10", "title": "A", "stock_quantity": "12"}]
    classified = loads.classify_products(feed(spark, "products", rows), store, 10)
    assert fates(classified, "product_id") == [
        ("existing", 9, None), ("inserted", 10, None), ("inserted", 11, None),
        ("rejected", None, "constraint violated: stock_quantity"),
        ("rejected", None, "price missing or non-numeric (raw: 'free')"),
        ("rejected", None, "price missing or non-numeric (raw: 'nan')"),
        ("rejected", None, "negative price violates CHECK constraint"),
        ("inserted", 12, None), ("rejected", None, "constraint violated: rating"), ("inserted", 13, None)]
    rows_out = {r["id"]: r for r in loads.product_rows(classified, loads.utc_now()).collect()}
    assert rows_out[10]["availability_status"] == "Low Stock"
    assert rows_out[11]["availability_status"] == "In Stock"
    assert rows_out[12]["brand"] is None and rows_out[12]["price"] == Decimal("0.00")


def _customer_map(spark, pairs):
    return spark.createDataFrame(pairs, "raw_id bigint, customer_id bigint")


def test_order_rules_in_order(spark):
    cmap = _customer_map(spark, [(11, 501)])
    rows = [{"id": "1", "customer_id": "99", "status": "lost"}, {"id": "2", "customer_id": None},
            {"id": "3", "customer_id": "abc"}, {"id": "4", "customer_id": "99"},
            {"id": "5", "customer_id": " 11.0", "status": " SHIPPED "}, {"id": "6", "customer_id": "11", "status": None},
            {"id": "7", "customer_id": "11", "order_date": "junk"}, {"id": "8", "customer_id": "2.7"}]
    got = loads.order_fates(loads.classify_orders(feed(spark, "orders", rows), cmap, 40)).orderBy("line_no").collect()
    assert [(r["outcome"], r["order_id"], r["rejection_reason"]) for r in got] == [
        ("rejected", None, "invalid status value: 'lost'"),
        ("rejected", None, "missing required field: customer_id"),
        ("rejected", None, "customer_id not numeric:'abc'"),
        ("rejected", None, "customer_id 99 does not exist or was rejected (orphan FK)"),
        ("inserted", 40, None),
        ("rejected", None, "invalid status value: 'nan'"),
        ("rejected", None, "constraint violated: order_date"),
        ("rejected", None, "customer_id not numeric:'2.7'")]
    inserted = got[4]
    assert (inserted["customer_id"], inserted["status"], inserted["total_amount"]) == (501, "shipped", Decimal("0.00"))


def test_repeated_raw_order_id_maps_to_the_later_line(spark):
    cmap = _customer_map(spark, [(11, 501)])
    rows = [{"id": "7", "customer_id": "11"}, {"id": "7", "customer_id": "11", "status": "delivered"}]
    classified = loads.classify_orders(feed(spark, "orders", rows), cmap, 1)
    assert [r["order_id"] for r in classified.orderBy("line_no").collect()] == [1, 2]
    assert [tuple(r) for r in loads.raw_id_key_map(classified, "orders").collect()] == [(7, 2)]


def test_order_item_rules_in_order(spark):
    omap = spark.createDataFrame([(1, 10), (2, 20)], "raw_id bigint, order_id bigint")
    pmap = spark.createDataFrame([(5, 50), (6, 60)], "raw_id bigint, product_id bigint")
    rows = [{"order_id": "1", "product_id": "5", "quantity": "two"}, {"order_id": "1", "product_id": "5", "quantity": "0"},
            {"order_id": "abc", "product_id": "5"}, {"order_id": "9", "product_id": "5"},
            {"order_id": "1", "product_id": None}, {"order_id": "1", "product_id": "5", "quantity": "3.0"},
            {"order_id": "1", "product_id": "5"}, {"order_id": "1", "product_id": "6", "discount_percentage": "150"},
            {"order_id": None, "product_id": "6"}, {"order_id": "2", "product_id": "6", "unit_price": None},
            {"order_id": "2", "product_id": "6", "quantity": "2.7"}]
    got = fates(loads.classify_order_items(feed(spark, "order_items", rows), omap, pmap, 1000), "order_item_id")
    assert got == [
        ("rejected", None, "quantity not an integer: 'two'"),
        ("rejected", None, "quantity must be > 0  (CHECK constraint)"),
        ("rejected", None, "order_id or product_id is not numeric"),
        ("rejected", None, "order_id 9 does not exist or was rejected (orphan FK)"),
        ("rejected", None, "product_id nan does not exist or was rejected (orphan FK)"),
        ("inserted", 1000, None),
        ("rejected", None, "constraint violated: unique (order_id, product_id)"),
        ("rejected", None, "constraint violated: discount_percentage"),
        ("rejected", None, "order_id nan does not exist or was rejected (orphan FK)"),
        ("rejected", None, "constraint violated: unit_price"),
        ("rejected", None, "quantity not an integer: '2.7'")]


def test_payment_rules_in_order(spark):
    omap = spark.createDataFrame([(1, 10)], "raw_id bigint, order_id bigint")
    rows = [{"order_id": "1", "amount": "0"}, {"order_id": "1", "amount": "0"},
            {"order_id": "1", "method": "Card"}, {"order_id": "1", "method": "card"},
            {"order_id": "1", "method": "card"}, {"order_id": "1", "amount": "n/a"},
            {"order_id": "1", "method": "cheque"}, {"order_id": "abc"}, {"order_id": "-1"},
            {"order_id": "1", "payment_date": "junk"}, {"order_id": "1.0", "method": "card", "amount": "10"}]
    got = fates(loads.classify_payments(feed(spark, "payments", rows), omap, 1), "payment_id")
    assert got == [
        ("rejected", None, "amount must be > 0 (CHECK constraint)"),
        ("rejected", None, "amount must be > 0 (CHECK constraint)"),
        ("inserted", 1, None), ("inserted", 2, None),
        ("rejected", None, "duplicate payment row"),
        ("rejected", None, "amount missing or non-numeric (raw: 'n/a')"),
        ("rejected", None, "invalid payment method: 'cheque'"),
        ("rejected", None, "order_id not numeric:'abc'"),
        ("rejected", None, "order_id -1 does not exist or was rejected (orphan FK)"),
        ("rejected", None, "constraint violated: payment_date"),
        ("rejected", None, "duplicate payment row")]
    methods = [r["method"] for r in loads.payment_fates(
        loads.classify_payments(feed(spark, "payments", rows), omap, 1)).orderBy("line_no").collect()]
    assert methods[2:4] == ["card", "card"]


def test_rejection_cascades_to_children(spark, no_customers):
    customers = loads.classify_customers(feed(spark, "customers", [{"id": "1", "name": ""}]), no_customers, 1)
    cmap = loads.raw_id_key_map(customers, "customers")
    orders = loads.classify_orders(feed(spark, "orders", [{"id": "5", "customer_id": "1"}]), cmap, 1)
    omap = loads.raw_id_key_map(orders, "orders")
    pmap = spark.createDataFrame([(3, 30)], "raw_id bigint, product_id bigint")
    items = loads.classify_order_items(feed(spark, "order_items", [{"id": "1", "order_id": "5", "product_id": "3"}]),
                                       omap, pmap, 1)
    pays = loads.classify_payments(feed(spark, "payments", [{"id": "1", "order_id": "5"}]), omap, 1)
    assert [r["rejection_reason"] for r in orders.collect()] == [
        "customer_id 1 does not exist or was rejected (orphan FK)"]
    assert [r["rejection_reason"] for r in items.collect()] == ["order_id 5 does not exist or was rejected (orphan FK)"]
    assert [r["rejection_reason"] for r in pays.collect()] == ["order_id 5 does not exist or was rejected (orphan FK)"]


def test_rounding_order_and_month_rules(spark):
    items = stored(spark, "order_items", [
        {"id": 1, "order_id": 1, "product_id": 1, "quantity": 1, "unit_price": Decimal("0.05"),
         "discount_percentage": Decimal("50.00")},
        {"id": 2, "order_id": 1, "product_id": 2, "quantity": 1, "unit_price": Decimal("0.05"),
         "discount_percentage": Decimal("50.00")}])
    assert order_totals(items).collect()[0]["order_total"] == Decimal("0.05")
    assert invoice_totals(items).collect()[0]["invoice_total"] == Decimal("0.06")


def test_month_gap_and_business_zone(spark):
    from datetime import datetime, timezone
    orders = stored(spark, "orders", [
        {"id": 1, "order_date": datetime(2025, 1, 10, tzinfo=timezone.utc)},
        {"id": 2, "order_date": datetime(2025, 3, 10, tzinfo=timezone.utc)},
        {"id": 3, "order_date": datetime(2025, 7, 31, 20, 0, tzinfo=timezone.utc)}])
    items = stored(spark, "order_items", [
        {"id": i, "order_id": i, "product_id": 1, "quantity": 1, "unit_price": Decimal(p)}
        for i, p in ((1, "10.00"), (2, "15.00"), (3, "7.00"))])
    utc = [(str(r["month"]), r["previous_month_revenue"]) for r in sales.monthly_revenue(orders, items).collect()]
    assert utc == [("2025-01-01", None), ("2025-03-01", Decimal("10.00")), ("2025-07-01", Decimal("15.00"))]
    local = [str(r["month"]) for r in sales.monthly_revenue(orders, items, zone="+05:00").collect()]
    assert local == ["2025-01-01", "2025-03-01", "2025-08-01"]


def test_empty_feed_gives_empty_key_map(spark, no_customers):
    classified = loads.classify_customers(feed(spark, "customers", []), no_customers, 1)
    assert classified.count() == 0
    assert loads.raw_id_key_map(classified, "customers").count() == 0
    counts = loads.outcome_counts(classified, "customers").collect()[0]
    assert (counts["total_rows"], counts["inserted"], counts["existing"], counts["rejected"]) == (0, 0, 0, 0)


def test_classified_orders_keep_raw_text_only_where_it_is_needed(spark):
    rows = [{"id": "1", "customer_id": "5", "total_amount": "9"}, {"id": "2", "customer_id": "6", "total_amount": "9"}]
    cmap = spark.createDataFrame([(5, 50)], "raw_id bigint, customer_id bigint")
    inserted, orphan = loads.classify_orders(feed(spark, "orders", rows), cmap, 1).orderBy("line_no").collect()
    assert (inserted["outcome"], inserted["id"], inserted["order_date"], inserted["total_amount"]) == ("inserted", "1", None, None)
    assert (orphan["outcome"], orphan["customer_id"], orphan["total_amount"], orphan["_status"]) == ("rejected", "6", "9", None)


def test_changed_totals_sum_earlier_lines_of_the_same_orders(spark):
    orders = spark.createDataFrame([(1, 5), (2, 0), (3, 7), (4, 30)], "id bigint, total_amount int").withColumn(
        "total_amount", F.col("total_amount").cast("decimal(10,2)"))

    def lines(*rows):
        frame = spark.createDataFrame(list(rows), "order_id bigint, quantity int, unit_price int")
        return frame.select("order_id", "quantity", F.col("unit_price").cast("decimal(10,2)").alias("unit_price"),
                            F.lit(0).cast("decimal(5,2)").alias("discount_percentage"))

    # Order 3 has a wrong total, but no new line; that of order 4 is right already.
    changed = changed_totals(orders, lines((2, 1, 10), (4, 2, 10)), lines((1, 1, 1), (2, 3, 10), (3, 1, 1), (4, 1, 10)))
    assert [(r["id"], int(r["order_total"])) for r in changed.collect()] == [(2, 40)]


def test_changed_totals_tell_where_orders_are_kept(spark):
    orders = spark.sql("SELECT 1L AS id, CAST(0 AS decimal(10,2)) AS total_amount, 5L AS _file")
    lines = spark.sql("SELECT 1L AS order_id, 2 AS quantity, CAST(3 AS decimal(10,2)) AS unit_price, CAST(0 AS decimal(5,2)) AS discount_percentage")
    changed = changed_totals(orders, lines).first()
    assert (changed["id"], int(changed["order_total"]), changed["_file"]) == (1, 6, 5)
