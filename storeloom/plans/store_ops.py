"""Store maintenance: declaring tables, auditing constraints, deletes and exports."""

from __future__ import annotations

from datetime import datetime, timezone
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeloom.functions.calendar import utc_text
from storeloom.functions.status import availability_status
from storeloom.operators.keys import assign_ids, next_id
from storeloom.operators.constraints import column_rule_counts, foreign_key_violations, unique_violations
from storeloom.operators.mutations import delete_cascade, reference_counts, split_blocked
from storeloom.operators.ordering import materialize
from storeloom.operators.sampling import stratified_keep
from storeloom.plans import specs
from storeloom.sources.csv_io import write_csv
from storeloom.sources.tables import LOAD_ORDER


def declared_columns(spark: SparkSession, stored: dict[str, DataFrame]) -> DataFrame:
    """One row per column of the five stored tables: name, position, Spark type and nullability.

    Names, order and types come from the stored tables; nullability from the specs.
    """
    rows = []
    for table in LOAD_ORDER:
        spec = specs.SPECS[table]
        not_null = set(spec.not_null())
        for position, fld in enumerate(stored[table].schema.fields, start=1):
            rows.append((table, fld.name, position, fld.dataType.simpleString(), fld.name not in not_null))
    return spark.createDataFrame(rows, "table_name string, column_name string, position int, data_type string, "
                                       "nullable boolean")


def constraint_records(spark: SparkSession) -> DataFrame:
    """Primary, unique and foreign keys, defaults and checks of every table, as rows."""
    rows = []
    for table in LOAD_ORDER:
        spec = specs.SPECS[table]
        rows.append((table, "primary_key", ",".join(spec.primary_key), None))
        rows.extend((table, "unique", ",".join(cols), None) for cols in spec.unique)
        rows.extend((table, "foreign_key", fk.column, f"{fk.parent}.id on delete {fk.on_delete}")
                    for fk in spec.foreign_keys)
        rows.extend((table, "default", col, str(value)) for col, value in spec.defaults.items())
        rows.extend((table, "check", col, condition) for col, condition in specs.CHECKS.get(table, {}).items())
        rows.extend((table, "max_length", col, str(n)) for col, n in spec.max_length.items())
    return spark.createDataFrame(rows, "table_name string, kind string, columns string, detail string")


def create_store_tables(spark: SparkSession, stored: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Write the five empty typed tables and their constraint records; return their columns."""
    for table in LOAD_ORDER:
        spec = specs.SPECS[table]
        spark.createDataFrame([], spec.schema).write.mode("errorifexists").parquet(f"{out_dir}/{table}")
    constraint_records(spark).coalesce(1).write.mode("errorifexists").parquet(f"{out_dir}/_constraints")
    return declared_columns(spark, stored)


def stored_constraint_audit(stored: dict[str, DataFrame]) -> DataFrame:
    """Violations of every declared constraint of the five stored tables (zeros included)."""
    parts = []
    for table in LOAD_ORDER:
        spec = specs.SPECS[table]
        df = stored[table]
        rules = [(f"not_null:{c}", F.col(c).isNull()) for c in spec.not_null()]
        rules += [(f"check:{c}", ~cond) for c, cond in spec.checks().items()]
        rules += [(f"length:{c}", F.length(c) > n) for c, n in spec.max_length.items()]
        parts.append(column_rule_counts(df, rules).withColumn("table_name", F.lit(table)))
        for cols in [spec.primary_key, *spec.unique]:
            parts.append(unique_violations(df, cols, f"unique:{','.join(cols)}").withColumn("table_name", F.lit(table)))
        for fk in spec.foreign_keys:
            parts.append(foreign_key_violations(df, fk.column, stored[fk.parent], "id", f"fk:{fk.column}")
                         .withColumn("table_name", F.lit(table)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("table_name", "rule", "violations")


def deletion_blockers(stored: dict[str, DataFrame]) -> DataFrame:
    """For every customer, product and order: rows whose foreign key forbids deleting it.

    Order lines go with their order, so they never block it.
    """
    parts = [
        ("customers", stored["customers"], stored["orders"], "customer_id"),
        ("products", stored["products"], stored["order_items"], "product_id"),
        ("orders", stored["orders"], stored["payments"], "order_id"),
    ]
    out = None
    for name, parent, child, fk in parts:
        counts = reference_counts(parent, "id", child, fk).select(
            F.lit(name).alias("table_name"), "id", "referencing_rows",
            (F.col("referencing_rows") == 0).alias("deletable"))
        out = counts if out is None else out.unionByName(counts)
    return out


PURGE_BEFORE = datetime(2025, 7, 1, tzinfo=timezone.utc)


def purge_plan(orders: DataFrame, items: DataFrame, payments: DataFrame,
               before: datetime = PURGE_BEFORE) -> DataFrame:
    """Cancelled orders dated before ``before``: ``deleted``, or ``blocked`` when they have payments."""
    candidates = orders.where((F.col("status") == "cancelled") & (F.col("order_date") < F.lit(before))).select(
        F.col("id").alias("order_id"))
    decided = split_blocked(candidates, "order_id", payments, "order_id")
    lines = items.groupBy("order_id").agg(F.count(F.lit(1)).alias("_lines"))
    return decided.join(lines, "order_id", "left").select(
        "order_id", F.when(F.col("blocked"), "blocked").otherwise("deleted").alias("outcome"),
        F.when(F.col("blocked"), F.lit(0)).otherwise(F.coalesce(F.col("_lines"), F.lit(0))).cast("bigint")
        .alias("lines_deleted"))


def purge_cancelled_orders(spark: SparkSession, orders: DataFrame, items: DataFrame, payments: DataFrame,
                           out_dir: str, before: datetime = PURGE_BEFORE) -> DataFrame:
    """Delete old unpaid cancelled orders with their lines; write the new orders and lines versions.

    The plan is written first, so the new versions and the returned outcome
    agree even if a source changes afterwards.
    """
    plan_path = f"{out_dir}/purge_plan"
    purge_plan(orders, items, payments, before).write.mode("errorifexists").parquet(plan_path)
    plan = spark.read.parquet(plan_path)
    deleted = plan.where(F.col("outcome") == "deleted").select("order_id")
    orders.join(deleted.select(F.col("order_id").alias("id")), "id", "left_anti") \
        .write.mode("errorifexists").parquet(f"{out_dir}/orders")
    delete_cascade(items, "order_id", deleted, "order_id").write.mode("errorifexists").parquet(
        f"{out_dir}/order_items")
    return plan


def insert_rows(rows: DataFrame, stored: DataFrame, table: str, now: datetime, order_col: str) -> DataFrame:
    """New stored rows from literal ``rows``: defaults for omitted columns, ids after the stored ones.

    Ids follow ``order_col``, the rows' input order, and continue after the
    highest stored id.
    """
    spec = specs.SPECS[table]
    filled = specs.apply_defaults(rows.drop("id"), spec, now)
    numbered = assign_ids(filled, order_col, next_id(stored), "id")
    return specs.conform(numbered, spec)


def append_rows(rows: DataFrame, stored: DataFrame, table: str, now: datetime, order_col: str, out_dir: str) -> DataFrame:
    """The table with literal ``rows`` appended; they are written to ``out_dir``, and none if one breaks a constraint."""
    spec = specs.SPECS[table]
    new = materialize(insert_rows(rows, stored, table, now, order_col))
    broken = [F.col(name).isNull() for name in spec.not_null()]
    broken += [F.char_length(name) > length for name, length in spec.max_length.items()]
    broken += [~condition for condition in spec.checks().values()]
    if new.where(reduce(or_, (F.coalesce(condition, F.lit(False)) for condition in broken))).count():
        raise ValueError(f"new rows of {table} break its constraints")
    for columns in spec.unique:
        keys = new.select(*columns)
        if keys.distinct().count() < keys.count() or not stored.join(keys, list(columns), "left_semi").isEmpty():
            raise ValueError(f"new rows of {table} repeat {', '.join(columns)}")
    new.write.mode("errorifexists").parquet(f"{out_dir}/{table}")
    return stored.select(new.columns).unionByName(stored.sparkSession.read.schema(new.schema).parquet(f"{out_dir}/{table}"))


def refresh_availability(products: DataFrame) -> DataFrame:
    """Stock-derived availability next to the stored one; NULL stored status counts as changed."""
    derived = availability_status(F.col("stock_quantity"))
    return products.select(F.col("id").alias("product_id"), "stock_quantity",
                           F.col("availability_status").alias("stored_status"), derived.alias("derived_status"),
                           (~F.coalesce(F.col("availability_status") == derived, F.lit(False))).alias("changed"))


def payment_basis_sample(orders: DataFrame, seed: int = 42, cancelled_fraction: float = 0.3) -> DataFrame:
    """All non-cancelled orders and about ``cancelled_fraction`` of cancelled ones, by order-id hash."""
    keep = stratified_keep(F.col("status"), F.col("id"), {"cancelled": cancelled_fraction}, seed)
    return orders.where(keep).select(F.col("id").alias("order_id"), "status", "order_date", "total_amount")


def as_feed_text(stored: DataFrame, table: str) -> DataFrame:
    """A stored table in its raw feed's text form, columns in the table's order.

    Integers in decimal, money and percentages with their fixed decimals and no
    separators, timestamps as ``YYYY-MM-DDTHH:MM:SS`` in UTC (fraction dropped),
    text as stored, NULL as NULL. Reading the text back with the feed's reading
    rules returns the stored values. The stored address already is JSON object
    text and is exported as stored.
    """
    spec = specs.SPECS[table]
    cols = []
    for fld in spec.schema.fields:
        c = F.col(fld.name)
        kind = fld.dataType.simpleString()
        if kind == "timestamp":
            c = utc_text(c)
        elif kind != "string":
            c = c.cast(fld.dataType).cast("string")
        cols.append(c.alias(fld.name))
    return stored.select(*cols)


def customers_as_feed_text(customers: DataFrame) -> DataFrame:
    """Stored customers in the raw customer feed's text form."""
    return as_feed_text(customers, "customers")


def orders_as_feed_text(orders: DataFrame) -> DataFrame:
    """Stored orders in the raw order feed's text form."""
    return as_feed_text(orders, "orders")


def export_csv(text: DataFrame, out_dir: str) -> DataFrame:
    """Write a text frame as a headered CSV folder and return it."""
    write_csv(text, out_dir)
    return text
