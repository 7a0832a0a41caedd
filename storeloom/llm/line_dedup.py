"""Removal of repeated lines, judged by overlapping windows of three lines.

Single lines repeat by chance, three in a row hardly do. Every run of three
consecutive lines is hashed, windows that occur more than once in the corpus
are found by one aggregation, and all occurrences but the first give up their
lines; overlapping windows merge by the line positions that they cover. A text
of fewer than three lines is one window, equal only to texts of the same lines.

Lines are compared without surrounding spaces. Defined results: a null text
stays null; windows of blank lines never count as repeated; rows with the same
``doc_id`` and text are one document and get the same result; the order of
documents is by ``doc_id``, null first, then by a hash of the text. Other
columns are carried along; input columns named like a result column are
replaced by it. Very long texts are split once, in time in proportion to their lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storeloom.llm.spans import with_value
from storeloom.llm.tables import text_key

WINDOW = 3


def _lines() -> Column:
    return F.split("text", "\n", -1)


def _text_windows(lines: Column) -> Column:
    """Every window of a text: its first line, two hashes, and whether any of its lines is filled."""
    def hashes(seed: int) -> Column:
        return F.transform(lines, lambda line: F.when(line != "", F.xxhash64(F.lit(seed), line)))

    def windows(one: Column, two: Column) -> Column:
        def combined(own: Column, first: Column) -> Column:
            # A blank line counts as 0, a line that a short text doesn't have as -1.
            return F.xxhash64(*(F.coalesce(F.get(own, first + i), F.when(F.size(own) > i, 0).otherwise(-1).cast("long"))
                                for i in range(WINDOW)))

        return F.transform(F.sequence(F.lit(0), F.greatest(F.size(one) - WINDOW, F.lit(0))), lambda first: F.struct(
            first.alias("first"), combined(one, first).alias("hash"), combined(two, first).alias("check"),
            F.coalesce(*(F.get(one, first + i) for i in range(WINDOW))).isNotNull().alias("filled")))

    return with_value(hashes(0), lambda one: with_value(hashes(1), lambda two: windows(one, two)))


def _windows(docs: DataFrame) -> DataFrame:
    """One row per window: two hashes of its lines, and ``place``: document, text and first line."""
    lines = F.transform(_lines(), lambda line: F.trim(line))
    return (docs.where("text IS NOT NULL")
            .select("doc_id", text_key().alias("key"), F.explode(with_value(lines, _text_windows)).alias("window"))
            .where("window.filled")
            .select("window.hash", "window.check", F.struct("doc_id", "key", "window.first").alias("place")))


def repeated_lines(docs: DataFrame) -> DataFrame:
    """The lines that each document loses: ``doc_id``, ``key`` (of the text) and their positions in ``covered``.

    Of a text shorter than a window, the positions go past its end.
    """
    windows = _windows(docs)
    repeated = (windows.groupBy("hash", "check").agg(F.min("place").alias("origin"), F.count("*").alias("number"))
                .where("number > 1").drop("number"))
    return (windows.join(repeated, ["hash", "check"]).where(~F.col("place").eqNullSafe(F.col("origin")))
            .groupBy("place.doc_id", "place.key").agg(F.collect_set("place.first").alias("starts"))
            .select("doc_id", "key", F.array_distinct(F.flatten(F.transform("starts", lambda first: F.array(
                *(first + i for i in range(WINDOW)))))).alias("covered")))


def remove_repeated_lines(docs: DataFrame) -> DataFrame:
    """The documents without repeated lines, and how many lines each had (``n_lines``) and lost (``n_removed_lines``)."""
    counts = ("n_lines", "n_removed_lines")
    covered = repeated_lines(docs).select(F.col("doc_id").alias("of_doc"), F.col("key").alias("of_key"), "covered")
    rows = docs.select("doc_id", "text", text_key().alias("key"), F.struct(
        *(name for name in docs.columns if name.lower() not in counts)).alias("row"))
    joined = rows.join(covered, F.col("doc_id").eqNullSafe(F.col("of_doc")) & (F.col("key") == F.col("of_key")), "left")
    places = F.sequence(F.lit(0), F.size(_lines()) - 1)
    joined = joined.withColumn("covered", F.when(F.col("covered").isNotNull(), F.array_intersect("covered", places)))
    kept = with_value(_lines(), lambda own: F.array_join(
        F.transform(F.array_except(places, "covered"), lambda i: F.get(own, i)), "\n"))
    return joined.select(
        F.col("row").withField("text", F.when(F.col("covered").isNull(), F.col("text")).otherwise(kept)).alias("row"),
        F.coalesce(F.size(_lines()), F.lit(0)).cast("long").alias(counts[0]),
        F.coalesce(F.size("covered"), F.lit(0)).cast("long").alias(counts[1])).select("row.*", *counts)
