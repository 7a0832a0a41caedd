"""Running sales counters over streams, kept as complete result tables.

The aggregation state lives in Spark's state store under the query's
checkpoint, so a restarted query continues the counts without counting a
batch twice. No watermark is set: a line may arrive long after its order's
month and is still counted. Every trigger writes the whole (small) result
table under ``batch_id=<n>``; the latest batch holds the current result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeloom.functions.calendar import month_start
from storeloom.functions.money import line_revenue, round_money
from storeloom.functions.status import status_group
from storeloom.plans.sales import open_orders


def _run_complete(aggregated: DataFrame, shape, out_dir: str, checkpoint_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        shape(batch).write.mode("overwrite").parquet(f"{out_dir}/batch_id={batch_id}")

    query = (aggregated.writeStream.outputMode("complete").foreachBatch(write)
             .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start())
    query.awaitTermination()
    return query


def latest_result(spark: SparkSession, out_dir: str) -> DataFrame:
    """The result table written by the latest trigger."""
    written = spark.read.parquet(out_dir)
    last = written.agg(F.max("batch_id")).first()[0]
    return written.where(F.col("batch_id") == last).drop("batch_id")


def running_monthly_revenue(lines: DataFrame, orders: DataFrame, out_dir: str, checkpoint_dir: str):
    """Net revenue per UTC month of the order date as order lines stream in (orders are static)."""
    months = open_orders(orders).select(F.col("id").alias("order_id"), month_start(F.col("order_date")).alias("month"))
    aggregated = (lines.join(months, "order_id").groupBy("month")
                  .agg(F.sum(line_revenue()).alias("revenue")))

    def shape(batch: DataFrame) -> DataFrame:
        return batch.select("month", round_money(F.col("revenue")).alias("revenue"))

    return _run_complete(aggregated, shape, out_dir, checkpoint_dir)


def running_status_counts(orders: DataFrame, out_dir: str, checkpoint_dir: str):
    """Orders per status with the coarse status group, as orders stream in."""
    aggregated = orders.groupBy("status").agg(F.count(F.lit(1)).alias("order_count"))

    def shape(batch: DataFrame) -> DataFrame:
        return batch.select("status", "order_count", status_group(F.col("status")).alias("status_group"))

    return _run_complete(aggregated, shape, out_dir, checkpoint_dir)
