"""Ranked search by words: the best documents for each of a set of queries.

A document scores for every query term that it holds: more for rare terms, for
frequent use and in short texts. Numbers are whole, so equal scores are exactly
equal and ties are decided by ``doc_id``.

Each task holds the postings of its documents as one list for each term, sorted by
impact, and answers all queries from them without random access. The lists of a
query's terms are read in step, from the highest impact down. What was read gives
each document a lower bound; the next impacts of the lists in which it was not
seen yet give it an upper bound. Reading goes on until every document that can
still be among the best has equal bounds, so members, ties and scores are final. A
task's earlier documents set a score that later ones have to reach, so most lists
are left after a few reads. Spark then ranks the best of all tasks.

Counts of documents and terms cover all documents. Queries are taken in blocks of
about ``BLOCK_CHARACTERS`` so that what tasks hold of them is bounded; every block
is answered from all documents.

Defined results: a null text, or one without terms, is no document and, as a
query, finds nothing; repeated documents are ranked one by one; a null ``doc_id``
comes before others of the same score; queries with the same id and text are one,
and those that only share an id are answered one by one; empty tables give an
empty result; other input columns are ignored. Very long texts are read whole.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storeloom.llm.tables import compute_columns, save
from storeloom.llm.words import terms, texts

TOP = 10
BLOCK_CHARACTERS = 8_000_000
FIRST_READ = 32

# Stands for a null document id.
NO_ID = -(2 ** 63)


def _postings(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """Each document's number of terms, and how often it holds each term of ``vocabulary``."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        number_of, sizes, held, often = shared.value.get, [], [], []
        for data in texts(batch.column("text")):
            own = terms(data)
            numbers = np.fromiter(map(number_of, own, repeat(-1)), np.int32, len(own))
            found, times = np.unique(numbers[numbers >= 0], return_counts=True)
            sizes.append(len(own))
            held.append(found)
            often.append(times)
        return [pa.array(sizes, pa.int64()), pa.array(held, pa.list_(pa.int32())), pa.array(often, pa.list_(pa.int64()))]

    return compute_columns(docs.select("doc_id", "text"), ["doc_id"],
                           "n_terms long, term array<int>, times array<long>", compute).where("n_terms > 0")


def term_weights(documents: int, holding: np.ndarray) -> np.ndarray:
    """Weights of terms that ``holding`` of so many ``documents`` hold."""
    return np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * own + 1))) for own in holding.tolist()], np.int64)


def impacts(times: np.ndarray, n_terms: np.ndarray, documents: int, all_terms: int) -> np.ndarray:
    """What a term of weight 1 adds to the score of documents of ``n_terms`` terms that hold it so many ``times``."""
    length = 25 + 75 * n_terms * documents // all_terms
    return 1_000_000_000 * times // (1000 * times + 8 * length)


class Shard:
    """Documents' postings as one list for each term, the highest impact first."""

    def __init__(self, size: int, document: np.ndarray, term: np.ndarray, impact: np.ndarray):
        order = np.lexsort((-impact, term))
        self.size, self.document, self.impact = size, document[order], impact[order]
        self.begins = np.searchsorted(term[order], np.arange(term.max(initial=-1) + 2))

    def best(self, query: list[tuple[int, int]], top: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents that can be among the ``top`` and score at least ``least``, and their scores.

        ``query`` lists terms with their weights.
        """
        lists = [(self.document[a:b], self.impact[a:b] * weight) for term, weight in query if term + 1 < len(self.begins)
                 for a, b in [self.begins[term:term + 2].tolist()] if a < b]
        ahead = np.array([gains[0] for _, gains in lists], np.int64)
        lower, at, step = np.zeros(self.size, np.int64), 0, FIRST_READ
        rivals, seen = np.arange(self.size), np.zeros((len(lists), self.size), bool)
        while ahead.sum() >= least or at:
            for number, (found, gains) in enumerate(lists):
                if at < len(found):
                    lower[found[at:at + step]] += gains[at:at + step]
                    seen[number, found[at:at + step]] = True
                    ahead[number] = gains[at + step] if at + step < len(found) else 0
            at, step = at + step, 2 * step
            reached = lower[rivals]
            open_gains = ahead @ ~seen[:, rivals]
            if len(rivals) > top:
                least = max(least, int(np.partition(reached, -top)[-top]))
            possible = reached + open_gains >= least
            rivals, reached = rivals[possible], reached[possible]
            if not open_gains[possible].any():
                return rivals, reached
        return rivals[:0], lower[:0]


def _search_tasks(postings: DataFrame, queries: list[list[tuple[int, int]]], documents: int, all_terms: int, top: int) -> DataFrame:
    """Each task's best documents for every query: ``query`` (its number), ``doc_id`` and ``score``."""
    shared = postings.sparkSession.sparkContext.broadcast(queries)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.empty(0, np.int64), np.empty(0, np.int64))] * len(shared.value)
        for batch in batches:
            ids, n_terms = (batch.column(i).to_numpy() for i in (0, 1))
            held = batch.column(2)
            document = np.repeat(np.arange(len(ids)), held.value_lengths().to_numpy())
            impact = impacts(batch.column(3).flatten().to_numpy(), n_terms[document], documents, all_terms)
            shard = Shard(len(ids), document, held.flatten().to_numpy(), impact)
            for number, query in enumerate(shared.value):
                own_ids, own_scores = best[number]
                # Without enough documents so far, any score above 0 counts.
                found, scores = shard.best(query, top, int(own_scores[-1]) if len(own_scores) == top else 1)
                if len(found):
                    own_ids, own_scores = np.append(own_ids, ids[found]), np.append(own_scores, scores)
                    order = np.lexsort((own_ids, -own_scores))[:top]
                    best[number] = own_ids[order], own_scores[order]
        for number, (own_ids, own_scores) in enumerate(best):
            if len(own_ids):
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(own_ids), number, np.int32)), pa.array(own_ids),
                                                  pa.array(own_scores)], names=["query", "doc_id", "score"])

    return postings.select(F.coalesce("doc_id", F.lit(NO_ID)), "n_terms", "term", "times").mapInArrow(
        run, "query int, doc_id long, score long")


def _search_block(docs: DataFrame, items: DataFrame, top: int) -> DataFrame:
    rows = [(row.item_id, Counter(terms(row.text.encode()))) for row in items.collect()]
    vocabulary = {term: number for number, term in enumerate(sorted({term for _, own in rows for term in own}))}
    postings = save(_postings(docs, vocabulary), "postings")
    documents, all_terms = postings.agg(F.count("*"), F.sum("n_terms")).first()
    holding = np.zeros(len(vocabulary), np.int64)
    for term, number in postings.select(F.explode("term").alias("term")).groupBy("term").count().toLocalIterator():
        holding[term] = number
    weights = term_weights(documents, holding)
    queries = [[(vocabulary[term], int(weights[vocabulary[term]]) * times) for term, times in own.items()
                if weights[vocabulary[term]] > 0] for _, own in rows]
    found = _search_tasks(postings, queries, documents, all_terms or 1, top)
    in_order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    ranked = found.withColumn("rank", F.row_number().over(in_order)).where(F.col("rank") <= top)
    names = docs.sparkSession.createDataFrame([(number, item_id) for number, (item_id, _) in enumerate(rows)],
                                              "query int, item_id long")
    # One row for each query of a block, whose size is bounded.
    return ranked.join(F.broadcast(names), "query").select(
        "item_id", "rank", F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), "score")


def search(docs: DataFrame, items: DataFrame, top: int = TOP, block_characters: int = BLOCK_CHARACTERS) -> DataFrame:
    """The ``top`` documents for each of ``items`` (``item_id``, ``text``): ``item_id``, ``rank``, ``doc_id`` and ``score``."""
    items = save(items.where("text IS NOT NULL").select(F.col("item_id").cast("long").alias("item_id"), "text").distinct(),
                 "search-queries")
    characters = items.agg(F.sum(F.char_length("text"))).first()[0] or 0
    blocks = max(1, -(-characters // block_characters))
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    found = _search_block(docs, items.where(block == 0), top)
    for number in range(1, blocks):
        found = found.unionByName(_search_block(docs, items.where(block == number), top))
    return found
