"""Stretches of text that repeat themselves at once: ``again and again and again and again and``.

A run is a stretch of consecutive words with a smallest period ``q`` (words ``q``
apart are equal) that holds at least ``LEAST_PERIODS`` periods and
``LEAST_LENGTH`` words, and that no neighbouring word extends.

Seeds. The words of a run, moved on by its period, overlap themselves for at
least three periods. Every run therefore holds a k-gram that comes again one
period later, also if ``k`` is as long as the period. Periods are taken in bands
up to 4, 8, 16, ... words, each with k-grams of the band's greatest period. Such a
gram can't come again sooner within a run, so a gram's next place in the same
text is the only one to look at, however often the gram occurs.

Extension. On the diagonal of one lag, seeds of a run stand side by side. Going
through the seeds of a lag in order, the furthest word covered so far tells which
ones belong to a run that is already being followed; only others begin a new one.

Grams are named by numbers given to equal words, not by hashes, so no other text
is taken for a repeat. A text costs time in proportion to its length, times the
logarithm of its longest repeat.

Defined results: a null or empty text has no words and no runs; repeated rows get
equal results; an empty table gives an empty result; other input columns are
ignored. A very long text is searched whole, in a chunk of its own, and needs
memory in proportion to its words.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from storeloom.llm.tables import compute_columns
from storeloom.llm.words import texts

LEAST_PERIODS = 4
LEAST_LENGTH = 6
SHORTEST_GRAM = 4

# Texts of about so many words together are searched at once.
CHUNK_WORDS = 200_000

_FIELDS = "n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed string"


def _seeds(words: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """Places of grams that come again, the lag to their next place, and the gram's length.

    ``words`` holds a number for each word.
    """
    # names[i] stands for the gram at i; it is -1 if no other place has that gram.
    names, width, places = words, 1, np.arange(len(words))
    while len(places):
        places = places[places + 2 * width <= len(words)]
        second = names[places + width]
        places, second = places[second >= 0], second[second >= 0]
        pairs = names[places] * len(words) + second
        order = np.argsort(pairs, kind="stable")
        places, pairs = places[order], pairs[order]
        same = pairs[1:] == pairs[:-1]
        width *= 2
        if width >= SHORTEST_GRAM:
            lags = places[1:] - places[:-1]
            shortest = width // 2 + 1 if width > SHORTEST_GRAM else 1
            seeds = same & (lags >= shortest) & (lags <= width)
            yield places[:-1][seeds], lags[seeds], width
        shared = np.append(False, same) | np.append(same, False) if len(places) else np.empty(0, bool)
        names = np.full(len(words), -1)
        names[places[shared]] = np.cumsum(np.append(False, ~same))[shared] if len(places) else 0
        places = np.sort(places[shared])


def find_runs(words: np.ndarray) -> np.ndarray:
    """Start, length and period of every run, one row each, by start and period.

    ``words`` holds a number below its own length for each word, the same for equal words.
    """
    found = [np.empty((0, 3), np.int64)]
    for places, lags, width in _seeds(words):
        order = np.lexsort((places, lags))
        places, lags = places[order], lags[order]
        covered = places + lags + width
        begins = np.ones(len(places), bool)
        # A seed one word behind the last one of its lag only moves the covered end by that word.
        begins[1:] = (lags[1:] != lags[:-1]) | (covered[1:] != covered[:-1] + 1)
        first = np.flatnonzero(begins)
        last = np.append(first[1:], len(places))[:len(first)] - 1
        found.append(np.column_stack([places[first], covered[last] - places[first], lags[first]]))
    runs = np.concatenate(found)
    runs = runs[runs[:, 1] >= np.maximum(LEAST_LENGTH, LEAST_PERIODS * runs[:, 2])]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _repeated(runs: np.ndarray, n_words: int) -> np.ndarray:
    """Which words stand in a run behind its first period."""
    edges = np.zeros(n_words + 1, np.int64)
    np.add.at(edges, runs[:, 0] + runs[:, 2], 1)
    np.add.at(edges, runs[:, 0] + runs[:, 1], -1)
    return np.cumsum(edges[:-1]) > 0


def _search(documents: list[list[bytes]]) -> Iterator[tuple[int, list[dict[str, int]], str]]:
    """For each text its number of words, its runs and its collapsed words."""
    number, numbers = count(), []
    for words in documents:
        # Words of different texts get different numbers, so no gram is shared between texts.
        known = defaultdict(number.__next__)
        numbers.append(np.fromiter(map(known.__getitem__, words), np.int64, len(words)))
    runs = find_runs(np.concatenate(numbers))
    ends = np.cumsum([len(words) for words in documents])
    edges = np.searchsorted(runs[:, 0], np.append(0, ends))
    for words, end, a, b in zip(documents, ends.tolist(), edges[:-1].tolist(), edges[1:].tolist()):
        own = []
        kept = words
        if a < b:
            found = runs[a:b] - np.array([end - len(words), 0, 0])
            own = [{"start": start, "length": length, "period": period} for start, length, period in found.tolist()]
            kept = [words[i] for i in np.flatnonzero(~_repeated(found, len(words))).tolist()]
        yield len(words), own, b" ".join(kept).decode()


def collapse_runs(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_words``, ``runs`` (start word, length, period) and ``collapsed``.

    ``collapsed`` holds the words, joined by single spaces, without those that only repeat a run's first period.
    """
    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        rows, waiting, held = [], [], 0
        for data in texts(batch.column("text")):
            waiting.append(data.split())
            held += len(waiting[-1])
            if held >= CHUNK_WORDS:
                rows += _search(waiting)
                waiting, held = [], 0
        if waiting:
            rows += _search(waiting)
        columns = zip(*rows) if rows else [()] * 3
        run = pa.struct([(name, pa.int64()) for name in ("start", "length", "period")])
        return [pa.array(column, kind) for column, kind in zip(columns, (pa.int64(), pa.list_(run), pa.string()))]

    return compute_columns(docs.select("doc_id", "text"), ["doc_id"], _FIELDS, compute)
