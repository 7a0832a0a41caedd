"""Order-dependent deduplication.

Both operators aggregate once and join the few keys that several rows share back
to the rows. A key (or group of identical rows) that holds a large share of all
rows collapses in the map-side partial aggregation, and adaptive execution sends
the shared keys to all tasks if they are few, or splits hot ones if not. The
input is read twice, so pass rows that are cheap to read: an ordering column and
keys, not whole records.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CONTENT = ("_content", "_content_check")


def content_keys(cols: Sequence[str]) -> list[Column]:
    """Two independent 64-bit hashes of a row's content, NULLs included: rows are equal if both are."""
    # Spark's hash passes over NULLs, so it also gets where they stand.
    parts = [*(F.col(c).isNull() for c in cols), *(F.col(c) for c in cols)]
    return [F.xxhash64(F.lit(seed), *parts).alias(name) for seed, name in enumerate(CONTENT)]


def mark_repeats(df: DataFrame, order_col: str, out_col: str, earlier: DataFrame | None = None) -> DataFrame:
    """Add boolean ``out_col``: a row with the same ``CONTENT`` keys comes earlier.

    ``order_col`` must be unique. ``earlier`` optionally holds the content keys of
    rows that all precede ``df``.
    """
    places = df.select(*CONTENT, F.col(order_col).alias("_first"))
    if earlier is not None:
        places = places.unionByName(earlier.select(*CONTENT, F.lit(None).cast("bigint").alias("_first")))
    shared = (places.groupBy(*CONTENT).agg(F.min("_first").alias("_first"), F.count("*").alias("_rows"),
                                           F.count_if(F.col("_first").isNull()).alias("_before")).where("_rows > 1"))
    repeats = (F.col("_before") > 0) | (F.col("_first") < F.col(order_col))
    return (df.join(shared, list(CONTENT), "left").withColumn(out_col, F.coalesce(repeats, F.lit(False)))
            .drop("_first", "_rows", "_before"))


def first_claim(df: DataFrame, key_cols: Sequence[str], order_col: str, eligible: Column,
                out_col: str, earlier_claims: DataFrame | None = None) -> DataFrame:
    """Add ``out_col`` = the earliest ``order_col`` among *eligible* rows sharing the key.

    This is "the first row that passes every rule claims the key": later rows
    with the key are duplicates of the claiming row, earlier ones are not. Rows
    with a NULL key part never claim and never see a claim. ``earlier_claims``
    optionally lists keys already claimed before every row of ``df``; their
    claim is reported as ``order_col`` value 0.
    """
    claims = df.select(*key_cols, F.when(eligible, F.col(order_col)).alias("_line"))
    if earlier_claims is not None:
        claims = claims.unionByName(earlier_claims.select(*key_cols, F.lit(0).cast("bigint").alias("_line")))
    shared = (claims.dropna(subset=list(key_cols)).groupBy(*key_cols)
              .agg(F.min("_line").alias("_shared_claim"), F.count("*").alias("_rows")).where("_rows > 1").drop("_rows"))
    # A key that only one row holds is claimed by that row if it is eligible.
    complete = ~F.greatest(*(F.col(key).isNull() for key in key_cols), F.lit(False))
    return (df.join(shared, list(key_cols), "left")
            .withColumn(out_col, F.coalesce("_shared_claim", F.when(complete & eligible, F.col(order_col))))
            .drop("_shared_claim"))


def first_in_place(df: DataFrame, key_cols: Sequence[str], order_col: str, eligible: Column, out_col: str) -> DataFrame:
    """``first_claim`` for *eligible* rows only (others get NULL), without moving rows that are together already.

    Use it after a join on one of the key columns: rows that share a key are then in the same task, and need only be sorted.
    """
    first = F.min(F.when(eligible, F.col(order_col))).over(Window.partitionBy(*key_cols))
    return df.withColumn(out_col, F.when(eligible, first))
