"""CSV in the feeds' format: headered UTF-8, comma-separated, embedded quotes doubled.

Reading keeps every field as text and records each row's position in the
delivered file as ``line_no``, which the "first row wins" rules follow.
Writing produces a folder of headered part files (one per task), so a large
output is written in parallel rather than through one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storeloom.operators.ordering import materialize
from storeloom.sources.files import write_table

# Spark trims white space around written fields unless told not to; raw
# values (padded emails, statuses) must survive a round trip unchanged.
CSV_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "encoding": "UTF-8",
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def _file_order(path: Column) -> Column:
    """A sort key that takes the numbers in a path as numbers: ``part-2`` comes before ``part-10``."""
    parts = F.regexp_extract_all(path, F.lit("([0-9]+|[^0-9]+)"), F.lit(1))
    return F.transform(parts, lambda part: F.when(part.rlike("^[0-9]"), F.lpad(part, 255, "0")).otherwise(part))


def _split_lines(spark: SparkSession, path: str) -> DataFrame:
    """The files' physical lines with ``split``, a number for each part of a file that one task reads."""
    lines = spark.read.option("lineSep", "\n").text(path)
    return lines.select("value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
                        F.xxhash64("_metadata.file_path", "_metadata.file_block_start").alias("split"))


def _number_records(batches: Iterator[pa.RecordBatch], begin_inside: frozenset[int]) -> Iterator[pa.RecordBatch]:
    """Number the records that begin in each split, and find the lines that are whole records.

    Lines arrive as ``value`` and ``split``, as they stand in the files; ``begin_inside`` has the splits that begin within
    a quoted field. A line has the number of the record that it belongs to, 0 if that began in an earlier split.
    """
    split, inside, records, place = None, False, 0, 0
    for batch in batches:
        value, splits = batch.column(0), batch.column(1).to_numpy()
        quotes = pc.count_substring(value, '"').to_numpy(zero_copy_only=False)
        blank = pc.is_in(value, pa.array(["", "\r"])).to_numpy(zero_copy_only=False)
        edges = [0, *(np.flatnonzero(np.diff(splits)) + 1).tolist(), len(batch)]
        for begin, end in zip(edges[:-1], edges[1:]):
            if begin == end:
                continue
            if splits[begin] != split:
                split, inside, records, place = splits[begin], int(splits[begin]) in begin_inside, 0, 0
            within = (np.cumsum(quotes[begin:end]) + inside) % 2 == 1
            began_within = np.append(inside, within[:-1])
            starts = ~began_within & ~blank[begin:end]
            numbers = records + np.cumsum(starts)
            # Blank lines between records are none.
            used = starts | began_within
            yield pa.RecordBatch.from_arrays(
                [column.filter(pa.array(used)) for column in (
                    value.slice(begin, end - begin), batch.column(1).slice(begin, end - begin), pa.array(numbers),
                    pa.array(place + np.arange(end - begin)), pa.array(starts & ~within))],
                names=["value", "split", "record", "place", "whole"])
            inside, records, place = bool(within[-1]), int(numbers[-1]), place + end - begin


def read_csv_feed(spark: SparkSession, path: str, columns: list[str], work_dir: str) -> DataFrame:
    """Headered CSV files as text columns plus ``line_no``, the record's 1-based position over the files.

    Quoted fields may hold separators, doubled quotes and line breaks; text comes
    back unchanged, and an empty field, quoted or not, is NULL. Blank lines between
    records are passed over. Files follow each other by name, numbers in names by size.

    Large files are read by many tasks. Whether a task's part begins inside a
    quoted field depends on all quotes before it, so these are counted first, and
    added up over the parts. The lines are then numbered and written to ``work_dir``.
    Only records of several lines are put together by a shuffle.
    """
    lines = _split_lines(spark, path)
    quotes = F.char_length("value") - F.char_length(F.replace("value", F.lit('"')))
    in_file = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    splits = materialize(lines.groupBy("file", "block", "split").agg(F.sum(quotes).alias("quotes")).withColumn(
        "quotes", F.sum("quotes").over(in_file)))
    # At most one number for each part of a file, so 8 bytes for spark.sql.files.maxPartitionBytes of text.
    inside = spark.sparkContext.broadcast(frozenset(row.split for row in splits.where("quotes % 2 = 1").select("split").collect()))
    write_table(lines.select("value", "split").mapInArrow(
        lambda batches: _number_records(batches, inside.value),
        "value string, split long, record long, place long, whole boolean"), f"{work_dir}/lines")
    numbered = spark.read.parquet(f"{work_dir}/lines")

    # The first record of each file is its header.
    by_file = Window.orderBy(_file_order(F.col("file")), "file")
    by_split = Window.orderBy(_file_order(F.col("file")), "file", "block")
    records = splits.join(numbered.groupBy("split").agg(F.max("record").alias("records")), "split", "left")
    before = materialize(records.select(
        "split", F.row_number().over(by_split).alias("nth"), F.dense_rank().over(by_file).alias("headers"),
        F.coalesce(F.sum("records").over(by_split.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"),
        F.coalesce(F.sum("records").over(in_file), F.lit(0)).alias("before_in_file")))
    # As few rows as there are parts, so the lines stay where they are.
    placed = numbered.join(F.broadcast(before), "split").where("before_in_file + record > 1").withColumn(
        "line_no", F.col("before") + F.col("record") - F.col("headers"))
    parts = placed.where("NOT whole").groupBy("line_no").agg(F.array_sort(F.collect_list(F.struct("nth", "place", "value"))).alias("parts"))
    joined = parts.select("line_no", F.array_join("parts.value", "\n").alias("text"))
    texts = placed.where("whole").select("line_no", F.col("value").alias("text")).unionByName(joined)

    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    fields = F.from_csv(F.regexp_replace("text", "\r$", ""), F.lit(schema.simpleString()), {**CSV_OPTIONS, "multiLine": "true"})
    return texts.select("line_no", fields.alias("fields")).select(
        "line_no", *(F.nullif(F.col(f"fields.{c}"), F.lit("")).alias(c) for c in columns))


def write_csv(df: DataFrame, path: str, compression: str = "none") -> None:
    """Write a headered CSV folder; NULL is an empty field, an empty string is ``""``."""
    df.write.mode("errorifexists").options(**CSV_OPTIONS).csv(path, compression=compression)


def read_csv_text(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read back a CSV folder written by ``write_csv`` as text columns."""
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    return spark.read.options(**CSV_OPTIONS).schema(schema).csv(path)
