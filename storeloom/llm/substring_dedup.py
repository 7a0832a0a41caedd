"""Removal of word sequences that occur earlier in the corpus.

A window is a run of ``WINDOW`` consecutive words of one document. Windows with
equal words must meet in one task, yet sending each window by itself would
multiply the corpus. Consecutive windows mostly share their minimiser, the
smallest hash among the short word runs inside them, so they travel together as
one packed string to the bucket of that minimiser, where equal windows meet.

Both ends keep only the first occurrence of a window and report every later one
at once. A passage that many documents share therefore reaches its bucket once
per chunk of documents, and a bucket holds distinct windows, not copies.

Windows are told apart by two independent 64-bit hashes of their words.

Defined results: a null or empty text has no words; documents of fewer than
``WINDOW`` words lose none; rows with the same ``doc_id`` and text are one
document and get the same result; texts that share a ``doc_id`` come in the
order of a hash; a null ``doc_id`` comes first; extra input columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeloom.llm.tables import compute_columns, text_key
from storeloom.llm.words import mix, sliding_minimum, texts, window_hashes, word_hashes

WINDOW = 20
MINIMISER = 4
CHUNK_WORDS = 1_000_000
NO_ID = -(2 ** 63)
BUCKETS_PER_PARTITION = 4

_PACKED = "bucket int, id array<long>, key array<long>, start array<int>, n_words array<int>, packed binary"


class Windows:
    """Columns describing windows: two hashes, and the document and word at which each begins."""

    def __init__(self, *columns: np.ndarray):
        self.columns = columns

    def __len__(self) -> int:
        return len(self.columns[0])

    def take(self, where: np.ndarray) -> Windows:
        return Windows(*(column[where] for column in self.columns))

    @staticmethod
    def concat(parts: list[Windows]) -> Windows:
        return Windows(*(np.concatenate(column) for column in zip(*(part.columns for part in parts))))

    def repeats(self) -> np.ndarray:
        """Which windows have an equal one that begins earlier."""
        order = np.argsort(self.columns[0])
        sorted_hash = self.columns[0][order]
        same = np.zeros(len(order) + 1, bool)
        same[1:-1] = sorted_hash[1:] == sorted_hash[:-1]
        candidates = order[same[1:] | same[:-1]]
        later = np.zeros(len(order), bool)
        if len(candidates):
            first, second, ids, keys, starts = self.take(candidates).columns
            rank = np.lexsort((starts, keys, ids, second, first))
            first, second, ids, keys, starts = self.take(candidates[rank]).columns
            begins = np.ones(len(rank), bool)
            begins[1:] = (first[1:] != first[:-1]) | (second[1:] != second[:-1])
            lead = np.flatnonzero(begins)[np.cumsum(begins) - 1]
            later[candidates[rank]] = (ids != ids[lead]) | (keys != keys[lead]) | (starts != starts[lead])
        return later

    def spans(self) -> pa.RecordBatch | None:
        """The words that these windows cover, as one row per unbroken run."""
        if not len(self):
            return None
        _, _, ids, keys, starts = self.columns
        order = np.lexsort((starts, keys, ids))
        ids, keys, starts = ids[order], keys[order], starts[order]
        breaks = np.ones(len(order), bool)
        breaks[1:] = (ids[1:] != ids[:-1]) | (keys[1:] != keys[:-1]) | (starts[1:] > starts[:-1] + 1)
        firsts = np.flatnonzero(breaks)
        lasts = np.append(firsts[1:], len(order)) - 1
        return _spans(ids[firsts], keys[firsts], starts[firsts], starts[lasts])


def _spans(ids: np.ndarray, keys: np.ndarray, first: np.ndarray, last: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(ids), pa.array(keys), pa.array(first, pa.int32()),
                                       pa.array(last, pa.int32())], names=["id", "key", "first", "last"])


def _repeated(windows: Windows) -> pa.RecordBatch | None:
    return windows.take(windows.repeats()).spans()


def _windows(words: list[bytes], ids: np.ndarray, keys: np.ndarray, starts: np.ndarray,
             lengths: np.ndarray, width: int) -> tuple[Windows, np.ndarray, np.ndarray]:
    """Windows of runs of words that stand one after another in ``words``; also their places and the word hashes."""
    hashes = word_hashes(words)
    begins = np.cumsum(lengths) - lengths
    run = np.repeat(np.arange(len(lengths)), lengths)
    places = np.flatnonzero(np.arange(len(words)) + width <= (begins + lengths)[run])
    run = run[places]
    return Windows(window_hashes(hashes, width)[places] if len(places) else np.empty(0, np.uint64),
                   window_hashes(hashes, width, 1)[places] if len(places) else np.empty(0, np.uint64),
                   ids[run], keys[run], starts[run] + places - begins[run]), places, hashes


def _pack(rows: list[tuple[int, int, list[bytes]]], buckets: int, width: int) -> Iterator[pa.RecordBatch]:
    """Rows for the shuffle from a chunk of documents: packed windows, and runs already known to repeat."""
    words = [word for _, _, own in rows for word in own]
    ids, keys = (np.array([row[i] for row in rows], np.int64) for i in (0, 1))
    lengths = np.array([len(own) for _, _, own in rows], np.int64)
    windows, places, hashes = _windows(words, ids, keys, np.zeros(len(rows), np.int64), lengths, width)
    if not len(windows):
        return
    later = windows.repeats()
    if (known := windows.take(later).spans()) is not None:
        # Known repeats pass through the shuffle as rows without words; their bucket only spreads them.
        count, ends = len(known), np.arange(len(known) + 1)
        runs = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), known.column(i)) for i in range(4)]
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(count) % buckets, pa.int32()), *runs,
                                          pa.nulls(count, pa.binary())],
                                         names=["bucket", "id", "key", "start", "n_words", "packed"])
    smallest = sliding_minimum(window_hashes(hashes, MINIMISER), width - MINIMISER + 1)[places]
    fresh = np.flatnonzero(~later)
    breaks = np.ones(len(fresh), bool)
    breaks[1:] = (np.diff(places[fresh]) != 1) | (np.diff(smallest[fresh]) != 0)
    document = np.searchsorted(np.cumsum(lengths), places[fresh], side="right")
    breaks[1:] |= np.diff(document) != 0
    firsts = np.flatnonzero(breaks)
    lasts = np.append(firsts[1:], len(fresh)) - 1
    bucket = (mix(smallest[fresh[firsts]]) % np.uint64(buckets)).astype(np.int32)
    order = np.argsort(bucket, kind="stable")
    bucket, firsts, lasts = bucket[order], fresh[firsts[order]], fresh[lasts[order]]
    _, _, run_ids, run_keys, run_starts = windows.take(firsts).columns
    begin, end = places[firsts], places[lasts] + width
    edges = np.append(np.flatnonzero(np.append(True, np.diff(bucket) != 0)), len(bucket))
    squeeze = zstandard.ZstdCompressor(level=1).compress
    packed = [squeeze(b"\n".join(b" ".join(words[i:j]) for i, j in zip(begin[a:b].tolist(), end[a:b].tolist())))
              for a, b in zip(edges[:-1].tolist(), edges[1:].tolist())]
    offsets = pa.array(edges, pa.int32())
    yield pa.RecordBatch.from_arrays(
        [pa.array(bucket[edges[:-1]]), *(pa.ListArray.from_arrays(offsets, pa.array(column, kind)) for column, kind in
                                         ((run_ids, pa.int64()), (run_keys, pa.int64()), (run_starts, pa.int32()),
                                          (end - begin, pa.int32()))), pa.array(packed, pa.binary())],
        names=["bucket", "id", "key", "start", "n_words", "packed"])


def repeated_spans(docs: DataFrame, width: int = WINDOW) -> DataFrame:
    """Runs of windows that occur earlier: ``id``, ``key`` (of the text), ``first`` and ``last`` window.

    Each task packs chunks of about a million words. Spark sorts the packed rows by
    bucket, on disk if need be, and a task keeps the distinct windows of one bucket
    at a time. There are ``BUCKETS_PER_PARTITION`` for each of ``spark.sql.shuffle.partitions``.
    """
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    buckets = BUCKETS_PER_PARTITION * partitions

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, held = [], 0
        for batch in batches:
            for key_id, key, data in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(),
                                         texts(batch.column(2))):
                words = data.split()
                if len(words) >= width:
                    rows.append((key_id, key, words))
                    held += len(words)
                if held >= CHUNK_WORDS:
                    yield from _pack(rows, buckets, width)
                    rows, held = [], 0
        if rows:
            yield from _pack(rows, buckets, width)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor().decompress
        parts, held, distinct, open_bucket = [], 0, 0, None
        for batch in batches:
            for row, bucket in enumerate(batch.column(0).to_pylist()):
                if bucket != open_bucket:
                    if parts and (spans := _repeated(Windows.concat(parts))) is not None:
                        yield spans
                    parts, held, distinct, open_bucket = [], 0, 0, bucket
                ids, keys, starts, lengths = (batch.column(i)[row].values.to_numpy() for i in (1, 2, 3, 4))
                packed = batch.column(5)[row].as_py()
                if packed is None:
                    yield _spans(ids, keys, starts, lengths)
                    continue
                found, _, _ = _windows(unpack(packed).split(), ids, keys, starts.astype(np.int64), lengths, width)
                parts.append(found)
                held += len(found)
                if held > distinct + CHUNK_WORDS:
                    windows = Windows.concat(parts)
                    later = windows.repeats()
                    if (spans := windows.take(later).spans()) is not None:
                        yield spans
                    parts = [windows.take(~later)]
                    held = distinct = len(parts[0])
        if parts and (spans := _repeated(Windows.concat(parts))) is not None:
            yield spans

    return (docs.select(F.coalesce("doc_id", F.lit(NO_ID)), text_key(), "text")
            .mapInArrow(pack, _PACKED)
            .repartition(partitions, "bucket")
            .sortWithinPartitions("bucket")
            .mapInArrow(merge, "id long, key long, first int, last int"))


def remove_repeats(docs: DataFrame, width: int = WINDOW) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed`` and the remaining words (``kept``), joined by single spaces."""
    spans = (repeated_spans(docs, width).groupBy("id", "key")
             .agg(F.collect_list("first").alias("first"), F.collect_list("last").alias("last")))
    marked = (docs.select("doc_id", "text", F.coalesce("doc_id", F.lit(NO_ID)).alias("id"), text_key().alias("key"))
              .join(spans, ["id", "key"], "left").select("doc_id", "text", "first", "last"))

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        sizes, removed, kept = [], [], []
        for row, data in enumerate(texts(batch.column("text"))):
            words = data.split()
            first, last = batch.column("first")[row], batch.column("last")[row]
            sizes.append(len(words))
            if first.is_valid:
                edges = np.zeros(len(words) + 1, np.int64)
                np.add.at(edges, first.values.to_numpy(), 1)
                np.add.at(edges, last.values.to_numpy() + width, -1)
                gone = np.cumsum(edges[:-1]) > 0
                words = [words[i] for i in np.flatnonzero(~gone).tolist()]
            removed.append(sizes[-1] - len(words))
            kept.append(b" ".join(words).decode())
        return [pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())]

    return compute_columns(marked, ["doc_id"], "n_words long, n_removed long, kept string", compute)
