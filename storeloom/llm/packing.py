"""Packing of tokenised documents into sequences of fixed length.

Documents of equal length are interchangeable, so the plan needs only the
number of pieces of each length: a table of at most ``CAPACITY`` rows, whatever
the corpus' size. Bin completion works on it: the longest open length gets the
filling that wastes least, found by branch and bound over the shorter lengths,
and that filling repeats as often as its lengths last. Pieces then take their
places by their rank among equals, and carry their token ids along.

Defined results: a null or empty text is one piece holding only the end token;
repeated rows are packed each by itself; an empty table gives no pieces; other
input columns are ignored. Very long texts are encoded whole, then cut.
"""

from __future__ import annotations

import base64
import os
import re
from bisect import bisect_right
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.taskcontext import TaskContext
from tokenizers import Tokenizer

from storeloom.llm.tables import compute_columns, save
from storeloom.llm.words import texts

CAPACITY = 2048
END_TOKEN = 0

# The tokenizer's definition, its rank file for the faster encoder, and the special token and splitting pattern that
# the latter needs.
DEFINITION, RANKS = "byte_bpe_50k.json", "byte_bpe_50k.tiktoken"
SPECIAL_TOKENS = {"<|endoftext|>": 50256}
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# The faster encoder fails on some hundred thousand white-space characters in a row.
LONG_SPACE = 50_000

# Ranks of up to so many tasks and lengths are sent to all executors, so that token ids aren't shuffled.
MOST_SENT_RANKS = 1_000_000

_PIECE = "doc_id long, piece int, start long, length long, ids binary"


class Vocabulary(NamedTuple):
    """The contents of a tokenizer's two files."""

    definition: str
    ranks: bytes

    @classmethod
    def read(cls, folder: str) -> Vocabulary:
        with open(os.path.join(folder, DEFINITION), encoding="utf-8") as file, open(os.path.join(folder, RANKS), "rb") as ranks:
            return cls(file.read(), ranks.read())


@cache
def _encoding(ranks: bytes) -> tiktoken.Encoding:
    merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("corpus", pat_str=SPLIT_PATTERN, mergeable_ranks=merges, special_tokens=SPECIAL_TOKENS)


@cache
def _tokenizer(definition: str) -> Tokenizer:
    return Tokenizer.from_str(definition)


def encode(vocabulary: Vocabulary, data: bytes) -> np.ndarray:
    """Token ids of a text, closed by the end token; a special token's text becomes that token."""
    encoding, text = _encoding(vocabulary.ranks), data.decode()
    if len(text) >= LONG_SPACE and re.search(rf"\s{{{LONG_SPACE}}}", text):
        ids = _tokenizer(vocabulary.definition).encode(text, add_special_tokens=False).ids
    elif any(token in text for token in SPECIAL_TOKENS):
        ids = encoding.encode(text, allowed_special="all")
    else:
        ids = encoding.encode_ordinary(text)
    return np.array([*ids, END_TOKEN], "<u4")


def cut(length: int, capacity: int = CAPACITY) -> list[tuple[int, int]]:
    """Start and length of a document's pieces; of a document that is cut, only the first may be short."""
    edges = sorted({0, *range(length, 0, -capacity)})
    return [(a, b - a) for a, b in zip(edges, edges[1:])]


def tokenised_pieces(docs: DataFrame, vocabulary: Vocabulary, capacity: int = CAPACITY) -> DataFrame:
    """Pieces of all documents, numbered within each task and length (``part``, ``nth``)."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, seen = TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
        for batch in batches:
            rows = []
            for doc_id, data in zip(batch.column(0).to_pylist(), texts(batch.column(1))):
                ids = encode(shared.value, data)
                for piece, (start, length) in enumerate(cut(len(ids), capacity)):
                    rows.append((doc_id, piece, start, length, ids[start:start + length].tobytes(), part,
                                 int(seen[length])))
                    seen[length] += 1
            if rows:
                kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int32(), pa.int64())
                yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(zip(*rows), kinds)],
                                                 names=["doc_id", "piece", "start", "length", "ids", "part", "nth"])

    return docs.select("doc_id", "text").mapInArrow(run, f"{_PIECE}, part int, nth long")


def best_filling(room: int, counts: dict[int, int], lengths: list[int]) -> dict[int, int]:
    """The pieces that leave least of ``room`` empty, as a number for each length.

    Branches take the longest piece that fits, as often as it fits, first; the
    first branch is therefore best fit. If that leaves room, every branch gets a
    bound: the totals that its shorter pieces can reach. Only branches that can
    still reach the least waste are entered. A filling in which one longer piece
    could stand for some of the pieces is dominated, and never taken, as the
    branch with the longer piece comes first and wastes no more.
    """
    lengths = lengths[:bisect_right(lengths, room)]
    filling, left = {}, room
    for length in reversed(lengths):
        if number := min(counts[length], left // length):
            filling[length] = number
            left -= number * length
            if not left:
                return filling
    # Bit t of reachable[i] is set if pieces of the first i lengths can total t.
    reachable, within = [1], (1 << room + 1) - 1
    for length in lengths:
        totals, number, step = reachable[-1], min(counts[length], room // length), 1
        while number:
            step = min(step, number)
            totals |= totals << step * length
            number, step = number - step, 2 * step
        reachable.append(totals & within)
    filling, total = {}, reachable[-1].bit_length() - 1
    for length, shorter in zip(reversed(lengths), reversed(reachable[:-1])):
        number = min(counts[length], total // length)
        while not shorter >> total - number * length & 1:
            number -= 1
        if number:
            filling[length] = number
            total -= number * length
    return filling


def plan_sequences(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, dict[int, int]]]:
    """Fillings and how often each is used, so that every counted piece has a place."""
    counts, plan = dict(counts), []
    lengths = sorted(counts)
    while lengths:
        longest = lengths[-1]
        counts[longest] -= 1
        open_lengths = lengths if counts[longest] else lengths[:-1]
        filling = best_filling(capacity - longest, counts, open_lengths)
        counts[longest] += 1
        filling[longest] = filling.get(longest, 0) + 1
        times = min(counts[length] // number for length, number in filling.items())
        plan.append((times, filling))
        for length, number in filling.items():
            counts[length] -= times * number
        lengths = [length for length in lengths if counts[length]]
    return plan


def _places(plan: list[tuple[int, dict[int, int]]]) -> np.ndarray:
    """For each length and filling: length, first rank, number per sequence, first sequence, offset; sorted."""
    rows, used, sequence = [], {}, 0
    for times, filling in plan:
        offset = 0
        for length, number in sorted(filling.items(), reverse=True):
            rows.append((length, used.get(length, 0), number, sequence, offset))
            used[length] = used.get(length, 0) + times * number
            offset += length * number
        sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def pack(docs: DataFrame, tokenizer_dir: str | None = None, capacity: int = CAPACITY) -> DataFrame:
    """Every piece with its token ids and its place: ``sequence_id`` and ``offset`` in that sequence.

    ``ids`` holds ``length`` little-endian 32-bit integers; the ids of a sequence are those of its pieces by ``offset``.
    ``tokenizer_dir`` holds the vocabulary and defaults to ``$TOKENIZER_DIR``.
    """
    vocabulary = Vocabulary.read(tokenizer_dir or os.environ["TOKENIZER_DIR"])
    pieces = save(tokenised_pieces(docs, vocabulary, capacity), "token-pieces")
    per_task = pieces.groupBy("part", "length").agg(F.count("*").alias("number"))
    totals = per_task.groupBy("length").agg(F.sum("number").alias("number"), F.count("*").alias("tasks")).collect()
    counts = {row.length: row.number for row in totals}
    places = _places(plan_sequences(counts, capacity))
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = per_task.select("part", "length", F.coalesce(F.sum("number").over(earlier), F.lit(0)).alias("before"))
    if sum(row.tasks for row in totals) <= MOST_SENT_RANKS:
        before = F.broadcast(before)
    ranked = pieces.join(before, ["part", "length"]).withColumn("rank", F.col("before") + F.col("nth"))

    def place(batch: pa.RecordBatch) -> list[pa.Array]:
        length, rank = (batch.column(name).to_numpy() for name in ("length", "rank"))
        slot = np.searchsorted(places[:, 0] * 2 ** 48 + places[:, 1], length * 2 ** 48 + rank, side="right") - 1
        _, first, number, sequence, offset = places[slot].T
        return [pa.array(sequence + (rank - first) // number), pa.array(offset + (rank - first) % number * length)]

    return compute_columns(ranked, ["doc_id", "piece", "start", "length", "ids"],
                           "sequence_id long, offset long", place)
