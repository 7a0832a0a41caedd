"""Typed views of the raw feeds, and checks that run on feeds before loading.

Each ``parse_*`` keeps every feed row and turns its text into typed columns
with the reading rules of ``storeloom.functions.parse``; nothing is rejected
here, unreadable values become NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeloom.functions.parse import (is_json_object, json_string_field, parse_decimal, parse_integer,
                                       parse_timestamp)
from storeloom.functions.text import blank_to_null, is_blank, normalize_lower, strip_space
from storeloom.operators.ordering import max_before
from storeloom.sources.tables import FEED_TABLES, STORE_TABLES, read_dataset, read_feed

# How each feed column is read: "bigint"/"int" integers, "decimal(p,s)",
# "timestamp", "json" (address text) or "text".
FEED_COLUMN_TYPES = {
    "customers": {"id": "bigint", "name": "text", "email": "text", "phone": "text", "address": "json",
                  "created_at": "timestamp"},
    "products": {"id": "bigint", "title": "text", "description": "text", "category": "text", "brand": "text",
                 "price": "decimal(10,2)", "discount_percentage": "decimal(5,2)", "stock_quantity": "int",
                 "rating": "decimal(3,2)", "availability_status": "text", "minimum_order_quantity": "int",
                 "created_at": "timestamp", "updated_at": "timestamp"},
    "orders": {"id": "bigint", "customer_id": "bigint", "order_date": "timestamp", "status": "text",
               "total_amount": "decimal(10,2)"},
    "order_items": {"id": "bigint", "order_id": "bigint", "product_id": "bigint", "quantity": "int",
                    "unit_price": "decimal(10,2)", "discount_percentage": "decimal(5,2)"},
    "payments": {"id": "bigint", "order_id": "bigint", "amount": "decimal(10,2)", "payment_date": "timestamp",
                 "method": "text"},
}


def read_as(c, kind: str):
    """Typed reading of a text column by its kind in ``FEED_COLUMN_TYPES``."""
    if kind in ("bigint", "int"):
        return parse_integer(c, kind)
    if kind.startswith("decimal"):
        precision, scale = (int(x) for x in kind[len("decimal("):-1].split(","))
        return parse_decimal(c, precision, scale)
    if kind == "timestamp":
        return parse_timestamp(c)
    if kind == "json":
        return is_json_object(c)
    return c


def parse_customer_feed(feed: DataFrame) -> DataFrame:
    """Typed customer feed: trimmed lower-case email, untrimmed name, address validity."""
    return feed.select(
        "line_no", parse_integer(F.col("id")).alias("id"), F.col("name"),
        normalize_lower(F.col("email")).alias("email"), F.col("phone"),
        is_json_object(F.col("address")).alias("address_valid"),
        parse_timestamp(F.col("created_at")).alias("created_at"))


def parse_product_feed(feed: DataFrame) -> DataFrame:
    """Typed product feed: trimmed title, blank brand as NULL, numbers and timestamps."""
    return feed.select(
        "line_no", parse_integer(F.col("id")).alias("id"), strip_space(F.col("title")).alias("title"),
        "description", "category", blank_to_null(F.col("brand")).alias("brand"),
        parse_decimal(F.col("price"), 10, 2).alias("price"),
        parse_decimal(F.col("discount_percentage"), 5, 2).alias("discount_percentage"),
        parse_integer(F.col("stock_quantity"), "int").alias("stock_quantity"),
        parse_decimal(F.col("rating"), 3, 2).alias("rating"), "availability_status",
        parse_integer(F.col("minimum_order_quantity"), "int").alias("minimum_order_quantity"),
        parse_timestamp(F.col("created_at")).alias("created_at"),
        parse_timestamp(F.col("updated_at")).alias("updated_at"))


def parse_order_feed(feed: DataFrame) -> DataFrame:
    """Typed order feed: integer ids, UTC order date, trimmed lower-case status."""
    return feed.select(
        "line_no", parse_integer(F.col("id")).alias("id"),
        parse_integer(F.col("customer_id")).alias("customer_id"),
        parse_timestamp(F.col("order_date")).alias("order_date"),
        normalize_lower(F.col("status")).alias("status"),
        parse_decimal(F.col("total_amount"), 10, 2).alias("total_amount"))


def parse_order_item_feed(feed: DataFrame) -> DataFrame:
    """Typed order-line feed; repeated lines stay repeated."""
    return feed.select(
        "line_no", parse_integer(F.col("id")).alias("id"), parse_integer(F.col("order_id")).alias("order_id"),
        parse_integer(F.col("product_id")).alias("product_id"),
        parse_integer(F.col("quantity"), "int").alias("quantity"),
        parse_decimal(F.col("unit_price"), 10, 2).alias("unit_price"),
        parse_decimal(F.col("discount_percentage"), 5, 2).alias("discount_percentage"))


def parse_payment_feed(feed: DataFrame) -> DataFrame:
    """Typed payment feed: integer ids, decimal amount, UTC date, trimmed lower-case method."""
    return feed.select(
        "line_no", parse_integer(F.col("id")).alias("id"), parse_integer(F.col("order_id")).alias("order_id"),
        parse_decimal(F.col("amount"), 10, 2).alias("amount"),
        parse_timestamp(F.col("payment_date")).alias("payment_date"),
        normalize_lower(F.col("method")).alias("method"))


def feed_address_fields(feed: DataFrame) -> DataFrame:
    """Fields of each valid JSON-object address; rows with a missing or invalid address are absent."""
    fields = {"street": "street", "city": "city", "state": "state", "postal_code": "postalCode",
              "country": "country"}
    return (feed.where(is_json_object(F.col("address")))
            .select("line_no", *[json_string_field(F.col("address"), key).alias(name) for name, key in fields.items()]))


def feed_quality_profile(feeds: dict[str, DataFrame]) -> DataFrame:
    """Per feed and column: rows, NULLs, blanks and non-blank values that do not read as their type.

    One aggregate pass per feed; the counts are then unpivoted into rows.
    """
    parts = []
    for table, feed in feeds.items():
        kinds = FEED_COLUMN_TYPES[table]
        aggs = [F.count(F.lit(1)).alias("total_rows")]
        for col_name, kind in kinds.items():
            c = F.col(col_name)
            aggs.append(F.count_if(c.isNull()).alias(f"{col_name}__null"))
            aggs.append(F.count_if(c.isNotNull() & is_blank(c)).alias(f"{col_name}__blank"))
            if kind == "text":
                unreadable = F.lit(0).cast("bigint")
            elif kind == "json":
                unreadable = F.count_if(~is_blank(c) & ~is_json_object(c))
            else:
                unreadable = F.count_if(~is_blank(c) & read_as(c, kind).isNull())
            aggs.append(unreadable.alias(f"{col_name}__bad"))
        counts = feed.agg(*aggs)
        rows = F.explode(F.array(*[
            F.struct(F.lit(i).alias("position"), F.lit(col_name).alias("column_name"),
                     F.col(f"{col_name}__null").alias("null_count"),
                     F.col(f"{col_name}__blank").alias("blank_count"),
                     F.col(f"{col_name}__bad").cast("bigint").alias("unparsable_count"))
            for i, col_name in enumerate(kinds)]))
        parts.append(counts.select(F.lit(FEED_TABLES[table]).alias("feed"), "total_rows", rows.alias("r")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("feed", "r.column_name", "total_rows", "r.null_count", "r.blank_count",
                      "r.unparsable_count")


def repeated_raw_ids(feeds: dict[str, DataFrame]) -> DataFrame:
    """Raw ids on more than one feed line, with the number of distinct row contents among them.

    A narrow pass counts lines per trimmed id; only the lines of ids that
    repeat (a small share) are then compared by content. Both passes are
    aggregations with a map-side partial step, so a heavily repeated id does
    not land its rows in one task.
    """
    parts = []
    for table, feed in feeds.items():
        content = [c for c in feed.columns if c != "line_no"]
        keyed = feed.withColumn("_raw_id", strip_space(F.col("id"))).where(F.col("_raw_id").isNotNull())
        repeated = (keyed.groupBy("_raw_id").agg(F.count(F.lit(1)).alias("line_count"))
                    .where(F.col("line_count") > 1))
        lines = keyed.join(repeated.select("_raw_id"), "_raw_id", "left_semi")
        contents = (lines.groupBy("_raw_id", *content).agg(F.lit(1).alias("_one"))
                    .groupBy("_raw_id").agg(F.count(F.lit(1)).alias("distinct_rows")))
        per_id = repeated.join(contents, "_raw_id")
        parts.append(per_id.select(F.lit(FEED_TABLES[table]).alias("feed"), F.col("_raw_id").alias("raw_id"),
                                   F.col("line_count").cast("bigint"), F.col("distinct_rows").cast("bigint")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def feed_email_conflicts(customer_feed: DataFrame, stored_customers: DataFrame) -> DataFrame:
    """Normalised emails on several feed lines or already stored, before loading."""
    emails = (customer_feed.select(normalize_lower(F.col("email")).alias("email"), "name")
              .where(F.col("email") != ""))
    per_email = emails.groupBy("email").agg(F.count(F.lit(1)).alias("feed_lines"),
                                            F.count_distinct("name").alias("distinct_names"))
    stored = (stored_customers.select(normalize_lower(F.col("email")).alias("email"), "id")
              .groupBy("email").agg(F.max("id").alias("stored_id")))
    return (per_email.join(stored, "email", "left")
            .where((F.col("feed_lines") > 1) | F.col("stored_id").isNotNull())
            .select("email", F.col("feed_lines").cast("bigint"), F.col("distinct_names").cast("bigint"),
                    "stored_id"))


LATE_AFTER_SECONDS = 7 * 24 * 3600


def late_order_lines(order_feed: DataFrame, late_after_seconds: int = LATE_AFTER_SECONDS) -> DataFrame:
    """Order feed lines dated more than ``late_after_seconds`` before the latest earlier order date."""
    dated = order_feed.select("line_no", parse_timestamp(F.col("order_date")).alias("order_date"))
    with_max = max_before(dated, "line_no", "order_date", "max_seen")
    lateness = F.unix_micros(F.col("max_seen")) - F.unix_micros(F.col("order_date"))
    return (with_max.where(lateness > F.lit(late_after_seconds * 1_000_000).cast("bigint"))
            .select("line_no", "order_date", "max_seen",
                    F.floor(lateness / 1_000_000).cast("bigint").alias("lateness_seconds")))


def feeds_from_folder(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return {table: read_feed(spark, folder, table) for table in FEED_TABLES}


def stored_from_folder(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return {table: read_dataset(spark, folder, name) for table, name in STORE_TABLES.items()}
