"""Jobs that write or sample: table declarations, the report document, the payment basis sample."""

from __future__ import annotations

import math
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from storeloom import jobs
from storeloom.plans import report, store_ops
from storeloom.plans.statements import statement
from storeloom.session import new_run_dir
from storeloom.sources.tables import read_store_table
from tests.compare import duck_rows, spark_rows

NOT_NULL = {
    "customers": {"id", "name", "email", "created_at"},
    "products": {"id", "title", "category", "price", "discount_percentage", "stock_quantity", "created_at",
                 "updated_at"},
    "orders": {"id", "customer_id", "order_date", "status", "total_amount"},
    "order_items": {"id", "order_id", "product_id", "quantity", "unit_price", "discount_percentage"},
    "payments": {"id", "order_id", "amount", "payment_date", "method"},
}


def test_declared_columns_follow_the_stored_tables(spark, sf_dir):
    rows = jobs.create_store_tables(spark, sf_dir).collect()
    tables = ["customers", "products", "orders", "order_items", "payments"]
    assert [r["table_name"] for r in rows] == sorted([r["table_name"] for r in rows], key=tables.index)
    for table in tables:
        stored = read_store_table(spark, sf_dir, table).schema
        mine = [r for r in rows if r["table_name"] == table]
        assert [r["column_name"] for r in mine] == stored.names
        assert [r["position"] for r in mine] == list(range(1, len(stored.names) + 1))
        assert [r["data_type"] for r in mine] == [f.dataType.simpleString() for f in stored.fields]
        assert {r["column_name"] for r in mine if not r["nullable"]} == NOT_NULL[table]


def test_declared_tables_are_written_empty(spark, sf_dir):
    out = new_run_dir(spark, "test-create")
    stored = {t: read_store_table(spark, sf_dir, t) for t in NOT_NULL}
    store_ops.create_store_tables(spark, stored, out)
    for table in NOT_NULL:
        written = spark.read.parquet(f"{out}/{table}")
        assert written.count() == 0
        assert written.schema.names == stored[table].schema.names
    kinds = {r["kind"] for r in spark.read.parquet(f"{out}/_constraints").collect()}
    assert {"primary_key", "unique", "foreign_key", "default", "check"} <= kinds


def test_sales_report_document(spark, sf_dir, duck):
    lines = jobs.sales_report(spark, sf_dir).orderBy("line").collect()
    assert [r["line"] for r in lines] == list(range(1, len(lines) + 1))
    texts = [r["text"] for r in lines]
    sections = {}
    for r in lines:
        sections.setdefault(r["section"], []).append(r["text"])
    assert list(sections) == [1, 2, 3, 4]
    for i, (title, name) in enumerate(zip(report.SECTION_TITLES,
                                          ["revenue_by_category", "top_customers", "orders_by_status",
                                           "monthly_revenue"]), start=1):
        body = sections[i]
        cols, want = duck_rows(duck, statement(name))
        assert body[0] == f"# {title}"
        assert body[1] == ",".join(cols)
        assert body[-1] == ""
        assert len(body) == len(want) + 3
        for text, row in zip(body[2:-1], want):
            fields = text.split(",")
            assert len(fields) == len(cols)
            for field, value in zip(fields, row):
                if value is None:
                    assert field == ""
                elif isinstance(value, float):
                    assert field == f"{value:.2f}", (text, row)
                elif name == "monthly_revenue":
                    assert field == f"{value} 00:00:00+00:00"
                else:
                    assert field == str(value)
    assert texts[0] == "# Revenue by Category"


def test_sales_report_is_written_as_one_file(spark, sf_dir):
    stored = {t: read_store_table(spark, sf_dir, t) for t in ("customers", "products", "orders", "order_items")}
    lines = report.sales_report_lines(stored["customers"], stored["products"], stored["orders"],
                                      stored["order_items"])
    path = f"{new_run_dir(spark, 'test-report')}/report.csv"
    for _ in range(2):
        report.write_sales_report(spark, lines, path)
        with open(path.removeprefix("file:"), encoding="utf-8") as fh:
            written = fh.read().split("\n")
        assert written[:-1] == [r["text"] for r in lines.orderBy("line").collect()]


def test_payment_basis_sample(spark, sf_dir):
    orders = read_store_table(spark, sf_dir, "orders")
    sample = jobs.payment_basis_sample(spark, sf_dir)
    kept = {r["order_id"]: r["status"] for r in sample.collect()}
    open_ids = {r["id"] for r in orders.where(F.col("status") != "cancelled").select("id").collect()}
    assert open_ids <= set(kept)
    cancelled = orders.where(F.col("status") == "cancelled").count()
    kept_cancelled = sum(1 for s in kept.values() if s == "cancelled")
    assert abs(kept_cancelled - 0.3 * cancelled) <= 4 * math.sqrt(0.21 * cancelled)
    again = store_ops.payment_basis_sample(orders.repartition(7))
    assert sorted(spark_rows(again)) == sorted(spark_rows(sample))


def test_appended_rows_keep_the_constraints(spark, small_dir, tmp_path):
    """The customers are made up for the test."""
    stored = read_store_table(spark, small_dir, "customers")
    schema = "position int, name string, email string, phone string, address string"
    now = datetime(2027, 1, 1, tzinfo=timezone.utc)

    def append(rows, name):
        return store_ops.append_rows(spark.createDataFrame(rows, schema), stored, "customers", now, "position",
                                     str(tmp_path / name))

    after = append([(2, "B", "b@new.example", None, None), (1, "A", "a@new.example", "1", "{}")], "good")
    last = stored.agg(F.max("id")).first()[0]
    assert [(r.id, r.name, r.phone) for r in after.where(F.col("id") > last).orderBy("id").collect()] == [
        (last + 1, "A", "1"), (last + 2, "B", None)]
    known = stored.first().email
    for rows in ([(1, "A", known, None, None)], [(1, None, "c@new.example", None, None)],
                 [(1, "A", "d@new.example", None, None), (2, "B", "d@new.example", None, None)]):
        with pytest.raises(ValueError):
            append(rows, "bad")
    assert not (tmp_path / "bad").exists()
