"""Loading feeds as they arrive, with the same outcomes as a load of the whole feed.

Each micro-batch is classified by the batch load's rules, given what the
earlier batches decided: the raw lines already seen (exact repeats), the
emails or payments already inserted (first valid row wins across batches)
and the number of ids already issued. That state is the batches' own
output: every batch writes its classified rows under ``batch_id=<n>``, and
batch ``n`` reads the output of batches ``< n``. A batch that is run again
after a failure overwrites its own folder, so each line is decided, appended
and rejected exactly once; the stream's checkpoint makes a restart resume
with the first batch not yet committed.

Batches must arrive in line order; a batch holding a line older than one
already processed is refused.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from storeloom.operators.dedup import CONTENT, content_keys
from storeloom.plans import loads
from storeloom.sources.csv_io import CSV_OPTIONS
from storeloom.sources.files import write_table

Classifier = Callable[[DataFrame, int, DataFrame | None], DataFrame]


def _read_before(spark: SparkSession, path: str, batch_id: int) -> DataFrame | None:
    if batch_id == 0:
        return None
    try:
        done = spark.read.parquet(path)
    except AnalysisException:
        return None
    return done.where(F.col("batch_id") < batch_id)


def stream_load(batches: DataFrame, table: str, classify: Classifier, rows: Callable[[DataFrame], DataFrame],
                first_id: int, out_dir: str, checkpoint_dir: str, raw_columns: list[str],
                needs_history: bool = True):
    """Run a load over a stream of feed lines until the input available now is consumed.

    ``classify(batch, first_id, earlier)`` decides a batch given the
    classified output of earlier batches (None for the first batch, or when
    ``needs_history`` is false because the rules look at no earlier line);
    ``rows`` shapes the inserted rows to store. Writes, per batch: classified
    rows, stored rows, rejects and a one-row progress record (last line, last
    id issued), each under ``<kind>/batch_id=<n>``; the next batch reads the
    progress records, not the history, to continue the ids.
    """
    id_col = loads.ID_COLUMNS[table]

    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        start, earlier = first_id, None
        progress = _read_before(spark, f"{out_dir}/progress", batch_id)
        if progress is not None:
            last = progress.agg(F.max("last_line").alias("line"), F.max("last_id").alias("id")).first()
            if last["line"] is not None:
                first_line = batch.agg(F.min("line_no")).first()[0]
                if first_line is not None and first_line <= last["line"]:
                    raise ValueError(f"batch {batch_id} holds line {first_line}, not after line {last['line']}")
                start = first_id if last["id"] is None else int(last["id"]) + 1
                if needs_history:
                    earlier = _read_before(spark, f"{out_dir}/classified", batch_id)
        classified = classify(batch, start, earlier)
        path = f"{out_dir}/classified/batch_id={batch_id}"
        write_table(classified, path, "overwrite")
        done = spark.read.parquet(path)
        write_table(rows(done), f"{out_dir}/stored/batch_id={batch_id}", "overwrite")
        loads.rejects(done, table, raw_columns).write.mode("overwrite").options(**CSV_OPTIONS).csv(
            f"{out_dir}/rejects/batch_id={batch_id}")
        issued = F.max(F.when(F.col("outcome") == loads.INSERTED, F.col(id_col)))
        (done.agg(F.max("line_no").alias("last_line"), issued.alias("last_id"))
         .select(F.col("last_line").cast("bigint"), F.coalesce(F.col("last_id"), F.lit(start - 1)).cast("bigint")
                 .alias("last_id"))
         .write.mode("overwrite").parquet(f"{out_dir}/progress/batch_id={batch_id}"))

    query = (batches.writeStream.foreachBatch(process)
             .option("checkpointLocation", checkpoint_dir)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return query


def classified_output(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every line decided so far by a stream load."""
    return spark.read.parquet(f"{out_dir}/classified")


def customer_classifier(stored_customers: DataFrame) -> Classifier:
    def classify(batch: DataFrame, first_id: int, earlier: DataFrame | None) -> DataFrame:
        raw = [c for c in batch.columns if c != "line_no"]
        lines = None if earlier is None else earlier.select(*CONTENT)
        emails = None if earlier is None else earlier.where(F.col("outcome") == loads.INSERTED).select("_email")
        classified = loads.classify_customers(batch, stored_customers, first_id, lines, emails)
        # Later batches compare their lines with these keys, and need not read the text of all earlier lines for that.
        return classified.select("*", *content_keys(raw))
    return classify


def order_classifier(customer_map: DataFrame) -> Classifier:
    def classify(batch: DataFrame, first_id: int, earlier: DataFrame | None) -> DataFrame:
        return loads.classify_orders(batch, customer_map, first_id)
    return classify


def payment_classifier(order_map: DataFrame) -> Classifier:
    def classify(batch: DataFrame, first_id: int, earlier: DataFrame | None) -> DataFrame:
        paid = (None if earlier is None else
                earlier.where(F.col("outcome") == loads.INSERTED).select(*loads.PAYMENT_KEY))
        return loads.classify_payments(batch, order_map, first_id, paid)
    return classify

