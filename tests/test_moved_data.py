"""How much the loads write and move: line numbers, key maps and reject logs."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from storeloom import jobs
from storeloom.operators import keys
from storeloom.sources.files import write_table


def test_line_numbers_take_little_room(spark, tmp_path):
    write_table(spark.range(1, 400_001, numPartitions=1), f"{tmp_path}/lines")
    assert sum(file.stat().st_size for file in (tmp_path / "lines").glob("*.parquet")) < 40_000


def test_small_key_maps_go_to_the_rows(spark, monkeypatch):
    key_map = spark.range(3).select(F.col("id").alias("raw_id"), (F.col("id") + 10).alias("product_id"))

    def plan():
        found = keys.resolve(spark.range(5), "id", keys.sent_whole(key_map), "raw_id", "product_id", "stored")
        assert sorted(found.where("stored IS NOT NULL").select("id", "stored").collect()) == [(0, 10), (1, 11), (2, 12)]
        return found._jdf.queryExecution().optimizedPlan().toString()

    assert "strategy=broadcast" in plan()
    monkeypatch.setattr(keys, "SENT_ROWS", 2)
    assert "strategy=broadcast" not in plan()


def test_reject_log_is_read_from_the_decided_lines(spark, sf_dir):
    log = jobs.reject_log(spark, sf_dir)
    assert "ExistingRDD" not in log._jdf.queryExecution().executedPlan().toString()
    assert log.where("rejection_reason IS NULL").isEmpty() and not log.isEmpty()


def test_reason_counts_write_only_what_other_feeds_refer_to(spark, sf_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(jobs, "new_run_dir", lambda _, name: f"{tmp_path}/{name}")
    assert {r["source_table"] for r in jobs.reject_reason_counts(spark, sf_dir).collect()} >= {"order_items", "payments"}
    assert sorted(os.listdir(tmp_path / "classify-feeds")) == ["customers", "orders", "products"]
