"""Search of training documents for passages of a benchmark, by winnowing.

A document is hit wherever ``SPAN`` consecutive terms of it also stand in a row
in an item. Terms are runs of letters, digits and non-ASCII characters, with A to
Z in lower case. An item of fewer terms counts as a whole.

Fingerprints. Of every ``SPAN - GRAM + 1`` consecutive grams of ``GRAM`` terms the
one with the least hash is kept. Equal spans keep equal grams, so a document and an
item that share a span also share a fingerprint inside it, although only about
two grams in seven are kept.

Join. The items' fingerprints set bits in a filter of fixed size that is sent to
all tasks. Only fingerprints of documents that pass it leave their task, each with
the terms around it, and Spark joins them with those of the items. A benchmark
that fills the filter costs time, and changes no result.

Extension. From a shared fingerprint, equal terms are followed in both
directions. What is at least ``SPAN`` terms long is a hit; hits merge where they
touch. Terms are compared by 64-bit hashes.

Defined results: a null text, or one without terms, holds nothing, and such an
item occurs nowhere; repeated rows get equal results; an item without an id hits
terms but is not listed; an empty table of documents gives an empty result, an
empty benchmark no hits; other input columns are ignored. Very long texts are
searched whole, in a chunk of their own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storeloom.llm.tables import compute_columns, save, text_key
from storeloom.llm.words import sliding_minimum, terms, texts, window_hashes, word_hashes

SPAN = 10
GRAM = 5
AROUND = SPAN - GRAM

# The filter holds 2 ** FILTER_BITS bits, 16 MB.
FILTER_BITS = 27

# Texts of about so many terms together are searched at once.
CHUNK_TERMS = 200_000

# Signs that no term holds. They stand around texts, differently in documents and items, so that no extension passes them.
_DOCUMENT_EDGE, _ITEM_EDGE = b"\x00", b"\x01"

_PRINT = "print:long,place:int,before:array<long>,after:array<long>"


def winnow(grams: np.ndarray, window: int = SPAN - GRAM + 1) -> np.ndarray:
    """Places of the hashes that are the least of some ``window`` consecutive ones."""
    if len(grams) < window:
        return np.empty(0, np.int64)
    least = np.zeros(len(grams) + window - 1, np.uint64)
    least[window - 1:len(grams)] = sliding_minimum(grams, window)
    return np.flatnonzero(~sliding_minimum(~least, window) == grams)


def _whole(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hashes of runs of ``width`` terms, other than those of fingerprints."""
    return window_hashes(hashes, width, 1)


def _around(hashes: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The terms before and after the grams at ``places``, the nearest first; one row each."""
    steps = np.arange(AROUND)
    return hashes[places[:, None] - 1 - steps], hashes[places[:, None] + GRAM + steps]


def _lists(rows: np.ndarray) -> pa.Array:
    ends = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(rows.ravel().view(np.int64)))


def item_prints(items: DataFrame) -> DataFrame:
    """Fingerprints of all items with the terms around them; ``width`` is the length of an item shorter than a span."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edge = [_ITEM_EDGE] * AROUND
        for batch in batches:
            for item_id, data in zip(batch.column(0).to_pylist(), texts(batch.column(1))):
                own = terms(data)
                if not own:
                    continue
                hashes = word_hashes([*edge, *own, *edge, *edge])
                inner = hashes[AROUND:AROUND + len(own)]
                if len(own) < SPAN:
                    prints, width, places = _whole(inner, len(own)), len(own), np.array([AROUND])
                else:
                    grams = window_hashes(inner, GRAM)
                    places, width = winnow(grams), 0
                    prints, places = grams[places], places + AROUND
                before, after = _around(hashes, places)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([item_id] * len(places), pa.int64()), pa.array(prints.view(np.int64)),
                     pa.array([width] * len(places), pa.int32()), _lists(before), _lists(after)],
                    names=["item_id", "print", "width", "item_before", "item_after"])

    return items.select(F.col("item_id").cast("long"), "text").mapInArrow(
        run, "item_id long, print long, width int, item_before array<long>, item_after array<long>").distinct()


def _filter_of(prints: DataFrame) -> np.ndarray:
    """The filter as 64-bit words, of which at most 2 ** (FILTER_BITS - 6) are not 0."""
    bit = F.shiftrightunsigned("print", 64 - FILTER_BITS)
    words = (prints.select(F.shiftrightunsigned(bit, 6).alias("word"), F.expr("1L").alias("one"), (bit % 64).cast("int").alias("bit"))
             .groupBy("word").agg(F.bit_or(F.expr("shiftleft(one, bit)")).alias("bits")).toArrow())
    found = np.zeros(2 ** (FILTER_BITS - 6), np.uint64)
    found[words.column("word").to_numpy()] = words.column("bits").to_numpy().view(np.uint64)
    return found


def _passing(prints: np.ndarray, bits: np.ndarray) -> np.ndarray:
    bit = prints >> np.uint64(64 - FILTER_BITS)
    return bits[bit >> np.uint64(6)] >> (bit & np.uint64(63)) & np.uint64(1) > 0


def document_prints(docs: DataFrame, bits: np.ndarray, widths: list[int]) -> DataFrame:
    """``doc_id``, ``key`` (of the text), ``n_words`` and in ``prints`` the fingerprints that pass the filter.

    ``widths`` lists the lengths of items shorter than a span.
    """
    shared = docs.sparkSession.sparkContext.broadcast(bits)

    def search(documents: list[list[bytes]]) -> tuple[np.ndarray, pa.Array]:
        words = [_DOCUMENT_EDGE] * AROUND
        for own in documents:
            words += own
            words.append(_DOCUMENT_EDGE)
        hashes = word_hashes(words + [_DOCUMENT_EDGE] * (SPAN - 1))
        sizes = np.array([len(own) for own in documents])
        begins = AROUND + np.cumsum(sizes + 1) - sizes - 1
        grams = window_hashes(hashes, GRAM)
        found = [(grams, winnow(grams))]
        for width in widths:
            prints = _whole(hashes, width)
            found.append((prints, np.arange(len(prints))))
        found = [(prints[places], places) for prints, places in found]
        prints, places = (np.concatenate(column) for column in zip(*found))
        passing = _passing(prints, shared.value) & (places >= AROUND) & (places < len(words))
        prints, places = prints[passing], places[passing]
        order = np.argsort(places, kind="stable")
        prints, places = prints[order], places[order]
        before, after = _around(hashes, places)
        own = np.searchsorted(begins, places, side="right") - 1
        rows = pa.StructArray.from_arrays(
            [pa.array(prints.view(np.int64)), pa.array((places - begins[own]).astype(np.int32)), _lists(before), _lists(after)],
            names=["print", "place", "before", "after"])
        ends = np.append(0, np.cumsum(np.bincount(own, minlength=len(documents)))).astype(np.int32)
        return sizes, pa.ListArray.from_arrays(pa.array(ends), rows)

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        chunks, waiting, held = [], [], 0
        for data in texts(batch.column("text")):
            waiting.append(terms(data))
            held += len(waiting[-1])
            if held >= CHUNK_TERMS:
                chunks.append(search(waiting))
                waiting, held = [], 0
        if waiting or not chunks:
            chunks.append(search(waiting))
        sizes, prints = zip(*chunks)
        return [pa.array(np.concatenate(sizes).astype(np.int64)), pa.concat_arrays(prints)]

    return compute_columns(docs.select("doc_id", text_key().alias("key"), "text"), ["doc_id", "key"],
                           f"n_words long, prints array<struct<{_PRINT}>>", compute)


def _equal_ahead(one: str, other: str) -> Column:
    """How many terms of two lists are equal before the first difference."""
    difference = F.array_position(F.zip_with(one, other, lambda a, b: a == b), F.lit(False))
    return F.when(difference > 0, difference - 1).otherwise(AROUND)


def find_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``doc_id``, ``n_words``, ``hits`` (``start`` and ``end`` of each run of words hit) and ``item_ids``."""
    wanted = save(item_prints(items), "benchmark-prints")
    widths = [row.width for row in wanted.where("width > 0").select("width").distinct().collect()]
    found = save(document_prints(docs, _filter_of(wanted), widths), "document-prints")

    # Spark sends the items' prints to all tasks if their table is small, and deals both sides by print if not.
    pairs = found.select("doc_id", "key", F.explode("prints").alias("found")).select("doc_id", "key", "found.*").join(wanted, "print")
    start = F.when(F.col("width") > 0, F.col("place")).otherwise(F.col("place") - _equal_ahead("before", "item_before"))
    end = F.when(F.col("width") > 0, F.col("place") + F.col("width")).otherwise(
        F.col("place") + GRAM + _equal_ahead("after", "item_after"))
    pairs = save(pairs.select("doc_id", "key", "item_id", "width", start.cast("int").alias("start"), end.cast("int").alias("end"))
                 .where(f"width > 0 OR end - start >= {SPAN}").drop("width").distinct(), "benchmark-hits")

    own = ["doc_id", "key"]
    in_order = Window.partitionBy(*own).orderBy("start", "end")
    so_far = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    spans = (pairs.select(*own, "start", "end").distinct()
             .withColumn("begins", F.coalesce(F.col("start") > so_far, F.lit(True)).cast("int"))
             .withColumn("run", F.sum("begins").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
             .groupBy(*own, "run").agg(F.min("start").alias("start"), F.max("end").alias("end"))
             .groupBy(*own).agg(F.array_sort(F.collect_list(F.struct("start", "end"))).alias("hits")))
    listed = pairs.groupBy(*own).agg(F.array_sort(F.collect_set("item_id")).alias("item_ids"))

    def of_document(frame: DataFrame, number: int) -> tuple[DataFrame, Column]:
        frame = frame.withColumnsRenamed({"doc_id": f"id_{number}", "key": f"key_{number}"})
        return frame, F.col("doc_id").eqNullSafe(F.col(f"id_{number}")) & F.col("key").eqNullSafe(F.col(f"key_{number}"))

    return (found.select(*own, "n_words").join(*of_document(spans, 1), "left").join(*of_document(listed, 2), "left")
            .select("doc_id", "n_words", F.coalesce("hits", F.array().cast("array<struct<start:int,end:int>>")).alias("hits"),
                    F.coalesce("item_ids", F.array().cast("array<bigint>")).alias("item_ids")))
