"""Column helpers: reading rules, JSON, calendar buckets, defaults and seed inserts."""

from __future__ import annotations

import json
from datetime import date, datetime, timezone
from decimal import Decimal

from pyspark.sql import functions as F

from storeloom.functions.calendar import month_start, utc_text, week_start
from storeloom.functions.parse import (address_json, is_json_object, json_string_field, parse_decimal, parse_integer,
                                       parse_timestamp)
from storeloom.functions.text import normalize_lower, strip_space
from storeloom.plans import specs, store_ops
from tests.feeds import stored


def one_col(spark, values):
    return spark.createDataFrame([(v,) for v in values], "s string")


def test_integer_reading(spark):
    values = ["12", "12.0", " -1 ", "2.7", "abc", "+3", "", None, "99999999999999999999", " 7\t"]
    got = [r[0] for r in one_col(spark, values).select(parse_integer(F.col("s"))).collect()]
    assert got == [12, 12, -1, None, None, None, None, None, None, 7]


def test_decimal_reading(spark):
    values = ["1.005", "-12.50", "1,299.00", "free", "150", "0.00", "99999999.995", ".5", None]
    got = [r[0] for r in one_col(spark, values).select(parse_decimal(F.col("s"))).collect()]
    assert got == [Decimal("1.01"), Decimal("-12.50"), None, None, Decimal("150.00"), Decimal("0.00"), None,
                   Decimal("0.50"), None]


def test_timestamp_reading_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        values = ["2025-01-01T10:00:00", "2025-01-01 10:00:00.000", "junk", "2025-02-30T00:00:00", None]
        rows = one_col(spark, values).select(F.unix_seconds(parse_timestamp(F.col("s")))).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert [r[0] for r in rows] == [1735725600, 1735725600, None, None, None]


def test_unicode_trimming_and_lower_case(spark):
    # made-up padded email with a no-break space, a tab and an ideographic space
    got = one_col(spark, ["  Mixed.Case@Example.TEST\t　"]).select(
        normalize_lower(F.col("s")), F.length(strip_space(F.col("s")))).first()
    assert got[0] == "mixed.case@example.test" and got[1] == len("Mixed.Case@Example.TEST")


def test_json_objects_and_fields(spark):
    texts = ['{"street": "1 Main", "postalCode": 12345}', "{'street': '1 Main'}", '{"street": "1 Ma',
             '[1, 2]', '{"street": "2 Side", "street": "2 Side"}', None]
    df = one_col(spark, texts).select(is_json_object(F.col("s")).alias("ok"),
                                      json_string_field(F.col("s"), "street").alias("street"),
                                      json_string_field(F.col("s"), "postalCode").alias("postal"))
    rows = [tuple(r) for r in df.collect()]
    assert rows == [(True, "1 Main", None), (False, None, None), (False, None, None), (False, None, None),
                    (True, "2 Side", None), (None, None, None)]


def test_address_encoding_round_trips(spark):
    df = spark.createDataFrame([("1 Main", "Testville", "TS", "00001", "US")], "a string, b string, c string, d string, e string")
    text = df.select(address_json(*[F.col(c) for c in "abcde"])).first()[0]
    assert json.loads(text) == {"street": "1 Main", "city": "Testville", "state": "TS", "postalCode": "00001",
                                "country": "US"}


def test_calendar_buckets_and_text(spark):
    ts = datetime(2025, 8, 31, 23, 30, 15, tzinfo=timezone.utc)
    df = spark.createDataFrame([(ts,)], "t timestamp")
    r = df.select(month_start(F.col("t")), month_start(F.col("t"), "+05:00"), week_start(F.col("t")),
                  utc_text(F.col("t"))).first()
    assert tuple(r) == (date(2025, 8, 1), date(2025, 9, 1), date(2025, 8, 25), "2025-08-31T23:30:15")


def test_defaults_fill_only_omitted_columns(spark):
    now = datetime(2025, 5, 5, 12, 0, tzinfo=timezone.utc)
    rows = spark.createDataFrame([(1, "Mug", "kitchen", Decimal("3.00"), None)],
                                 "pos bigint, title string, category string, price decimal(10,2), brand string")
    existing = stored(spark, "products", [{"id": 41, "title": "Old"}])
    out = store_ops.insert_rows(rows, existing, "products", now, "pos").first()
    assert out["id"] == 42
    assert out["stock_quantity"] == 0 and out["discount_percentage"] == Decimal("0.00")
    assert out["availability_status"] == "In Stock" and out["minimum_order_quantity"] == 1
    assert out["brand"] is None and out["rating"] is None
    assert out["created_at"] == datetime(2025, 5, 5, 12, 0)
    assert specs.apply_defaults(rows, specs.PRODUCTS, now).columns[:5] == rows.columns


def test_text_after_a_json_object_makes_it_invalid(spark):
    texts = {'{"a":1}': True, '{"a":1} x': False, '{"a":1}}': False, '{"a":1} {"b":2}': False, '{"a":1},{"b":2}': False,
             '{"a":1,"a":2}': True, "{'a':1}": False, ' {"a":"]"} ': True, "[1]": False, "": False}
    found = one_col(spark, list(texts)).select("s", is_json_object(F.col("s")).alias("ok")).collect()
    assert {row.s: row.ok for row in found} == texts
