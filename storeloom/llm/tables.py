"""Reading corpus tables, saving intermediate results, and adding columns computed from Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from storeloom.session import new_run_dir
from storeloom.sources.tables import read_dataset


def documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ``documents`` table of a folder."""
    return read_dataset(spark, folder, "documents")


def save(df: DataFrame, name: str) -> DataFrame:
    """Write a result once under the cluster's shared folder and read it back.

    Later steps then start from files that survive the loss of an executor.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def saved_for_now(df: DataFrame, name: str) -> Iterator[DataFrame]:
    """Like ``save``, for a result that only the statements of the ``with`` block read; its files then go."""
    spark = df.sparkSession
    path = new_run_dir(spark, name)
    df.write.parquet(path)
    yield spark.read.schema(df.schema).parquet(path)
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def text_key() -> F.Column:
    """Tells apart rows that share a ``doc_id``; rows with the same id and text are one document."""
    return F.xxhash64("text")


def compute_columns(df: DataFrame, keep: list[str], fields: str,
                    compute: Callable[[pa.RecordBatch], list[pa.Array]]) -> DataFrame:
    """The columns in ``keep`` and those of ``fields`` (DDL), which ``compute`` makes for each Arrow batch.

    A kept column that shares its name with a new one (in any letter case) is replaced.
    """
    added = StructType.fromDDL(fields)
    taken = {name.lower() for name in added.names}
    keep = [name for name in keep if name.lower() not in taken]
    positions = [df.columns.index(name) for name in keep]
    schema = StructType([*(df.schema[i] for i in positions), *added])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*(batch.column(i) for i in positions), *compute(batch)],
                                             names=schema.names)

    return df.mapInArrow(run, schema)
