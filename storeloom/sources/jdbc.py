"""Reading and appending store tables over JDBC.

Reads are split on a numeric key into ranges read in parallel (one query per
partition); appends go in batches, one transaction per task, so a JDBC
append is not atomic as a whole: append into a staging table and move the
rows with the database's own statement when that matters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, url: str, table: str, properties: dict[str, str],
               partition_column: str | None = None, lower: int | None = None, upper: int | None = None,
               partitions: int = 1) -> DataFrame:
    """Read a table (or a parenthesised query) in ``partitions`` key ranges of ``partition_column``."""
    if partition_column is None:
        return spark.read.jdbc(url, table, properties=properties)
    return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower, upperBound=upper,
                           numPartitions=partitions, properties=properties)


def append_table(df: DataFrame, url: str, table: str, properties: dict[str, str], batch_size: int = 10_000) -> None:
    """Append rows with explicit ids (the target must accept them) in batched inserts."""
    df.write.option("batchsize", batch_size).jdbc(url, table, mode="append", properties=properties)
