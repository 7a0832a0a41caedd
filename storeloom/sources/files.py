"""Files on the cluster's shared storage: tables, and small texts that are written whole or not at all.

A text is written under a passing name and then renamed. Renaming needs storage
on which it is atomic, as it is for Spark's own streaming checkpoints.
"""

from __future__ import annotations

from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession


def _on_storage(spark: SparkSession, path: str):
    """Hadoop's classes, ``path`` as one of its paths, and the file system that holds it."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    target = hadoop.Path(path)
    return hadoop, target, target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def write_table(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write ``df`` as Parquet, compressed by zstd, with numbers as differences from the row before.

    Loads write every line at least once, in line order, where line numbers and new ids hardly take any room that way.
    """
    df.write.mode(mode).option("parquet.writer.version", "PARQUET_2_0").parquet(path, compression="zstd")


def write_file(spark: SparkSession, path: str, text: str, replace: bool = False) -> None:
    """Write ``text`` as UTF-8. An existing file is an error (``FileExistsError``) unless ``replace`` is true."""
    hadoop, target, storage = _on_storage(spark, path)
    passing = hadoop.Path(target.getParent(), f".{uuid4().hex}")
    stream = storage.create(passing, False)
    stream.write(text.encode())
    stream.close()
    rename = getattr(hadoop, "Options$Rename")
    how = spark.sparkContext._gateway.new_array(rename, 1)
    how[0] = rename.OVERWRITE if replace else rename.NONE
    context = hadoop.FileContext.getFileContext(target.toUri(), spark.sparkContext._jsc.hadoopConfiguration())
    try:
        context.rename(passing, storage.makeQualified(target), how)
    except Py4JJavaError as error:
        storage.delete(passing, False)
        if error.java_exception.getClass().getSimpleName() == "FileAlreadyExistsException":
            raise FileExistsError(path) from None
        raise


def read_file(spark: SparkSession, path: str) -> str:
    _, target, storage = _on_storage(spark, path)
    stream = storage.open(target)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def file_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the files in a folder, in no order, without those still being written."""
    _, pattern, storage = _on_storage(spark, f"{folder}/[!.]*")
    return [found.getPath().getName() for found in storage.globStatus(pattern) or []]
