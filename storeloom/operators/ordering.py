"""Operators over rows in a global order, without a single-partition window.

Rows carry a unique numeric ordering column (``line_no``: the position in the
delivered file). The order is cut into fixed-width buckets of that column, and
the buckets into blocks of as many buckets. Prefixes are taken over the blocks,
over the buckets of each block, and over the rows of each bucket, so no window
sorts more than ``bucket_width`` rows until there are more blocks than that.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storeloom.session import ensure_checkpoint_dir

BUCKET_WIDTH = 1 << 16
# Bytes of rows that a task gathers before it compresses them.
PACKED_BYTES = 1 << 25


def _bucket(order_col: str, width: int) -> Column:
    return F.floor(F.col(order_col) / F.lit(width))


def _before(per_bucket: DataFrame, value: str, total: Callable[[str], Column], combine: Callable[[str, str], Column],
            out_col: str, width: int) -> DataFrame:
    """``_bucket`` and the ``total`` of ``value`` over all earlier buckets, NULL where there are none."""
    blocks = per_bucket.withColumn("_block", _bucket("_bucket", width))
    earlier = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    per_block = blocks.groupBy("_block").agg(total(value).alias(value)).select("_block", total(value).over(earlier).alias("_outside"))
    in_block = Window.partitionBy("_block").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    both = blocks.withColumn("_inside", total(value).over(in_block)).join(per_block, "_block")
    return both.select("_bucket", combine("_outside", "_inside").alias(out_col))


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage with a reliable checkpoint.

    The checkpoint lands in the session's shared checkpoint folder, so a lost
    executor re-reads it instead of recomputing the plan behind it.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def _selected(where: Column | None) -> Column:
    return F.lit(True) if where is None else F.coalesce(where, F.lit(False))


def _selected_before(counted: DataFrame, bucket_width: int) -> DataFrame:
    """For each ``_bucket``, ``_before``: the sum of ``_selected`` over all earlier ones."""
    counts = counted.groupBy("_bucket").agg(F.sum("_selected").alias("_rows"))
    return _before(counts, "_rows", F.sum, lambda a, b: F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0)), "_before", bucket_width)


def number_in_order(df: DataFrame, order_col: str, first_value: int, out_col: str,
                    where: Column | None = None, bucket_width: int = BUCKET_WIDTH) -> DataFrame:
    """Add ``out_col`` = ``first_value``, ``first_value + 1``, ... in ``order_col`` order.

    Only rows where ``where`` holds are numbered (the others get NULL), so the
    numbering is dense over the selected rows. The input is read twice (bucket
    counts, then ranks), so it is materialised first rather than computed twice;
    pass only the columns that are needed.
    """
    in_bucket = (Window.partitionBy("_bucket").orderBy(order_col)
                 .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    bucketed = materialize(df).withColumns({"_bucket": _bucket(order_col, bucket_width), "_selected": _selected(where).cast("int")})
    ranked = bucketed.join(_selected_before(bucketed, bucket_width), "_bucket").withColumn("_rank", F.sum("_selected").over(in_bucket))
    number = (F.lit(first_value) + F.col("_before") + F.col("_rank") - 1).cast("bigint")
    return (ranked.withColumn(out_col, F.when(F.col("_selected") == 1, number))
            .drop("_bucket", "_before", "_rank", "_selected"))


def packed_rows(rows: DataFrame, order_col: str, bucket_width: int, counted: str | None = None) -> DataFrame:
    """``_bucket`` and ``_rows``: the rows of a bucket that a task holds, sorted, as one compressed Parquet table.

    With ``counted``, a boolean column, ``_selected`` is the number of these rows where it is true.
    """
    encodings = {f.name: "DELTA_BYTE_ARRAY" if isinstance(f.dataType, T.StringType) else "DELTA_BINARY_PACKED"
                 for f in rows.schema if isinstance(f.dataType, (T.StringType, T.LongType, T.IntegerType))}

    def pack(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(held)
        places = table[order_col].to_numpy()
        order = np.argsort(places, kind="stable")
        found, starts = np.unique(places[order] // bucket_width, return_index=True)
        table, packs = table.take(pa.array(order)), []
        for begin, end in zip(starts, [*starts[1:], len(order)]):
            pack = pa.BufferOutputStream()
            pq.write_table(table.slice(begin, end - begin), pack, compression="zstd", use_dictionary=False, write_statistics=False,
                           store_schema=False, column_encoding=encodings)
            packs.append(pack.getvalue().to_pybytes())
        columns = {"_bucket": pa.array(found, pa.int64()), "_rows": pa.array(packs, pa.binary())}
        if counted:
            columns["_selected"] = pa.array(np.add.reduceat(table[counted].to_numpy().astype(np.int64), starts))
        return pa.RecordBatch.from_pydict(columns)

    def pack_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            if batch.num_rows:
                held.append(batch)
                size += batch.nbytes
            if size >= PACKED_BYTES:
                yield pack(held)
                held, size = [], 0
        if held:
            yield pack(held)

    return rows.mapInArrow(pack_all, "_bucket long, _rows binary" + (", _selected long" if counted else ""))


def _unpacked(packs: pa.ChunkedArray) -> pa.Table:
    return pa.concat_tables(pq.read_table(pa.BufferReader(pack), use_threads=False) for pack in packs.to_pylist())


def sort_packed(rows: DataFrame, order_col: str, bucket_width: int = BUCKET_WIDTH) -> DataFrame:
    """The rows sorted by ``order_col`` over all partitions, as by ``orderBy``, but moved as compressed tables."""
    ranges = packed_rows(rows, order_col, bucket_width).repartitionByRange("_bucket")
    return ranges.groupBy("_bucket").applyInArrow(lambda packs: _unpacked(packs["_rows"]).sort_by(order_col), rows.schema)


def join_numbered(rows: DataFrame, df: DataFrame, order_col: str, first_value: int, out_col: str,
                  where: Column | None = None, bucket_width: int = BUCKET_WIDTH) -> DataFrame:
    """``rows`` joined on ``order_col`` with ``df``, which is numbered as by ``number_in_order``.

    ``df`` has the ``order_col`` of each of the rows. Both sides move once, by bucket, as compressed tables.
    ``df`` is also kept in that form, since it is read twice. A task holds one bucket of both at a time.
    """
    decided = materialize(packed_rows(df.withColumn("_selected", _selected(where)), order_col, bucket_width, "_selected"))
    packed = packed_rows(rows, order_col, bucket_width).join(_selected_before(decided, bucket_width), "_bucket")
    # New columns, since both sides come from the same rows.
    decided = decided.toDF(*decided.columns)
    columns = [*rows.columns, *(c for c in df.columns if c != order_col), out_col]

    def join_bucket(left: pa.Table, right: pa.Table) -> pa.Table:
        right = _unpacked(right["_rows"]).sort_by(order_col)
        chosen = right["_selected"].to_numpy()
        numbers = first_value - 1 + left["_before"][0].as_py() + np.cumsum(chosen)
        right = right.drop(["_selected"]).append_column(out_col, pa.array(numbers, pa.int64(), mask=~chosen))
        return _unpacked(left["_rows"]).join(right, order_col, join_type="inner", use_threads=False).sort_by(order_col).select(columns)

    schema = T.StructType([*rows.schema, *(f for f in df.schema if f.name != order_col), T.StructField(out_col, T.LongType())])
    return packed.groupBy("_bucket").cogroup(decided.groupBy("_bucket")).applyInArrow(join_bucket, schema)


def max_before(df: DataFrame, order_col: str, value_col: str, out_col: str,
               bucket_width: int = BUCKET_WIDTH) -> DataFrame:
    """Add ``out_col`` = max of ``value_col`` over all rows earlier in ``order_col`` order.

    NULL values never set the maximum; the first row (or one with only NULLs
    before it) gets NULL.
    """
    bucketed = df.withColumn("_bucket", _bucket(order_col, bucket_width))
    per_bucket = bucketed.groupBy("_bucket").agg(F.max(value_col).alias("_bucket_max"))
    prior = _before(per_bucket, "_bucket_max", F.max, F.greatest, "_prior_max", bucket_width)
    in_bucket = (Window.partitionBy("_bucket").orderBy(order_col)
                 .rowsBetween(Window.unboundedPreceding, -1))
    scanned = bucketed.withColumn("_local_max", F.max(value_col).over(in_bucket))
    return (scanned.join(prior, "_bucket")
            .withColumn(out_col, F.greatest("_prior_max", "_local_max"))
            .drop("_bucket", "_prior_max", "_local_max"))
