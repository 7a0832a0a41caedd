"""Ordered operators against brute-force Python versions on random inputs."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from storeloom.operators.dedup import content_keys, first_claim, first_in_place, mark_repeats
from storeloom.operators.ordering import join_numbered, max_before, number_in_order, packed_rows, sort_packed

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

rows_strategy = st.lists(
    st.tuples(st.integers(1, 10**6), st.sampled_from(["a", "b", None]), st.integers(0, 3), st.booleans(),
              st.one_of(st.none(), st.integers(0, 50))),
    min_size=0, max_size=40, unique_by=lambda r: r[0])

SCHEMA = "line_no bigint, k string, v int, ok boolean, x int"


@SETTINGS
@given(rows=rows_strategy, width=st.sampled_from([1, 4, 1 << 16]))
def test_number_in_order(spark, rows, width):
    df = spark.createDataFrame(rows, SCHEMA)
    got = {r["line_no"]: r["n"] for r in number_in_order(df, "line_no", 100, "n", F.col("ok"), width).collect()}
    expected, n = {}, 100
    for line, _, _, ok, _ in sorted(rows):
        expected[line] = n if ok else None
        n += 1 if ok else 0
    assert got == expected


@SETTINGS
@given(rows=rows_strategy, width=st.sampled_from([1, 4, 1 << 16]))
def test_join_numbered(spark, rows, width):
    df = spark.createDataFrame(rows, SCHEMA)
    joined = join_numbered(df.select("line_no", "k"), df.select("line_no", "ok"), "line_no", 100, "n", F.col("ok"), width)
    assert joined.columns == ["line_no", "k", "ok", "n"]
    expected, n = [], 100
    for line, k, _, ok, _ in sorted(rows):
        expected.append((line, k, ok, n if ok else None))
        n += 1 if ok else 0
    assert sorted(tuple(r) for r in joined.collect()) == expected


@SETTINGS
@given(rows=rows_strategy, width=st.sampled_from([1, 4, 1 << 16]))
def test_sort_packed(spark, rows, width):
    df = spark.createDataFrame(rows, SCHEMA).repartition(3)
    assert [tuple(r) for r in sort_packed(df, "line_no", width).collect()] == sorted(rows, key=lambda r: r[0])


def test_decisions_are_small_when_they_move(spark):
    decided = spark.range(60_000).select(F.col("id").alias("line_no"), (F.col("id") * 7 % 60_000).alias("stored_id"), (F.col("id") % 3 == 0).alias("ok"))
    joined = join_numbered(decided.select("line_no"), decided, "line_no", 1, "n", F.col("ok"))
    assert joined._jdf.queryExecution().optimizedPlan().toString().count("_rows#") >= 4
    packed = packed_rows(decided.repartition(2, "stored_id"), "line_no", 1 << 16, "ok")
    assert packed.agg(F.sum("_selected")).first()[0] == 20_000
    assert packed.agg(F.sum(F.length("_rows"))).first()[0] < 60_000 * 5


def test_rows_are_small_when_they_move(spark):
    text = F.concat(F.lit("made-up text of line "), F.col("id"))
    rows = spark.range(60_000).select(F.col("id").alias("line_no"), text.alias("a"), text.alias("b"))
    for moved in (sort_packed(rows, "line_no"), join_numbered(rows, rows.select("line_no"), "line_no", 1, "n")):
        assert "_rows#" in moved._jdf.queryExecution().executedPlan().toString()
    packed = packed_rows(rows, "line_no", 1 << 14).agg(F.sum(F.length("_rows"))).first()[0]
    assert packed < 60_000 * 8


@SETTINGS
@given(rows=rows_strategy)
def test_first_in_place(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    got = {r["line_no"]: r["c"] for r in first_in_place(df, ["k", "v"], "line_no", F.col("ok"), "c").collect()}
    assert got == {line: min(o[0] for o in rows if o[1:4] == (k, v, True)) if ok else None for line, k, v, ok, _ in rows}


@SETTINGS
@given(rows=rows_strategy, width=st.sampled_from([1, 3, 1 << 16]))
def test_max_before(spark, rows, width):
    df = spark.createDataFrame(rows, SCHEMA)
    got = {r["line_no"]: r["m"] for r in max_before(df, "line_no", "x", "m", width).collect()}
    expected, best = {}, None
    for line, _, _, _, x in sorted(rows):
        expected[line] = best
        if x is not None:
            best = x if best is None else max(best, x)
    assert got == expected


@SETTINGS
@given(rows=rows_strategy)
def test_mark_repeats(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA).select("line_no", *content_keys(["k", "v"]))
    got = {r["line_no"]: r["rep"] for r in mark_repeats(df, "line_no", "rep").collect()}
    seen, expected = set(), {}
    for line, k, v, _, _ in sorted(rows):
        expected[line] = (k, v) in seen
        seen.add((k, v))
    assert got == expected


@SETTINGS
@given(rows=rows_strategy, earlier=st.lists(st.sampled_from(["a", "b"]), max_size=2, unique=True))
def test_first_claim(spark, rows, earlier):
    df = spark.createDataFrame(rows, SCHEMA)
    claimed = spark.createDataFrame([(e,) for e in earlier], "k string") if earlier else None
    got = {r["line_no"]: r["c"] for r in first_claim(df, ["k"], "line_no", F.col("ok"), "c", claimed).collect()}
    firsts = {e: 0 for e in earlier}
    for line, k, _, ok, _ in sorted(rows):
        if k is not None and ok and k not in firsts:
            firsts[k] = line
    expected = {line: (firsts.get(k) if k is not None else None) for line, k, _, _, _ in rows}
    assert got == expected
