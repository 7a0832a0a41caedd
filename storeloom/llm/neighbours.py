"""Approximate nearest neighbours with a robust-pruned graph per shard.

Vectors are dealt to shards of bounded size. Within a shard each vector points
to a few others: a greedy search from a central vector proposes neighbours, and
of those pointing the same way only the closest stays (an edge is dropped if a
kept neighbour is closer to its end by the factor ``RELAXATION``), which leaves
long and short edges. Every block of queries walks every shard's graph with a
beam, and the shards' best are merged and measured in double precision.

Equal vectors count once in the graph. Of their ids the smallest are kept, as
many as a query can return, so a crowd of copies costs no more than one vector.

Defined results: vectors that are null, empty, zero or hold null or non-finite
components take no part; vectors of different length are never neighbours;
rows that repeat an id and vector count once; ties go to the smaller id; a
query with fewer candidates than asked for gets all of them; other input
columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storeloom.llm.tables import save

NEAREST = 10
SHARD_VECTORS = 10_000
QUERY_BLOCK = 2_000
DEGREE = 32
BEAM = 64
RELAXATION = 1.2
STEP = 500

_GRAPH = "shard int, size int, n long, vectors binary, edges binary, ids array<array<long>>"


def _squared(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Squared distances of each row's point to that row's others; missing others are marked by the caller."""
    gap = others - points[:, None, :]
    return np.einsum("bcd,bcd->bc", gap, gap)


def beam_search(vectors: np.ndarray, edges: np.ndarray, start: int, queries: np.ndarray,
                beam: int = BEAM) -> tuple[np.ndarray, np.ndarray]:
    """The nearest vectors that a walk over the graph meets, for all queries at once: rows (-1: none) and distances."""
    count = len(queries)
    rows, far = np.full((count, beam), -1), np.full((count, beam), np.inf, np.float32)
    rows[:, 0], far[:, 0] = start, _squared(queries, np.broadcast_to(vectors[start], (count, 1, vectors.shape[1])))[:, 0]
    done = rows < 0
    active = np.arange(count)
    while len(active):
        nearest = np.where(done[active], np.inf, far[active]).argmin(1)
        done[active, nearest] = True
        found = edges[rows[active, nearest]]
        distance = _squared(queries[active], vectors[found])
        seen = (found[:, :, None] == rows[active][:, None, :]).any(2) | (found < 0)
        distance[seen] = np.inf
        all_rows, all_far = np.hstack([rows[active], found]), np.hstack([far[active], distance])
        keep = np.argsort(all_far, axis=1, kind="stable")[:, :beam]
        rows[active], far[active] = (np.take_along_axis(values, keep, 1) for values in (all_rows, all_far))
        done[active] = np.take_along_axis(np.hstack([done[active], seen]), keep, 1) | ~np.isfinite(far[active])
        active = active[~done[active].all(1)]
    return np.where(np.isfinite(far), rows, -1), far


def robust_prune(vectors: np.ndarray, points: np.ndarray, found: np.ndarray, degree: int = DEGREE,
                 relaxation: float = RELAXATION) -> np.ndarray:
    """For each point up to ``degree`` neighbours out of its candidates (-1: none) that lie in different directions."""
    distance = _squared(vectors[points], vectors[found])
    order = np.sort(found, axis=1)
    distance[(found < 0) | (found == points[:, None])] = np.inf
    by_distance = np.argsort(distance, axis=1, kind="stable")
    found, distance = (np.take_along_axis(values, by_distance, 1) for values in (found, distance))
    if (order[:, 1:] == order[:, :-1]).any():
        # Repeated candidates stand side by side, being equally far, unless others are as far; one choice ends all.
        distance[:, 1:][(found[:, 1:] == found[:, :-1])] = np.inf
    kept = np.full((len(points), degree), -1)
    lines = np.arange(len(points))
    for place in range(degree):
        best = distance.argmin(1)
        alive = np.isfinite(distance[lines, best])
        if not alive.any():
            break
        chosen = found[lines, best]
        kept[alive, place] = chosen[alive]
        between = _squared(vectors[chosen], vectors[found])
        distance[relaxation ** 2 * between <= distance] = np.inf
        distance[lines, best] = np.inf
    return kept


def build_graph(vectors: np.ndarray, degree: int = DEGREE, beam: int = BEAM, seed: int = 0) -> tuple[np.ndarray, int]:
    """Edges of each vector (-1: none) and the vector where searches start."""
    count, random = len(vectors), np.random.default_rng(seed)
    middle = vectors.mean(0)
    start = int(((vectors - middle) ** 2).sum(1).argmin())
    edges = np.full((count, degree), -1)
    order = random.permutation(count)
    order = np.append(start, order[order != start])
    # The graph grows from the start: each group searches among those before it, then they point back.
    done = 1
    while done < count:
        points = order[done:done + min(STEP, max(8, done // 2))]
        done += len(points)
        found, _ = beam_search(vectors, edges, start, vectors[points], beam)
        peers = random.choice(points, (len(points), min(len(points), 8)))
        edges[points] = robust_prune(vectors, points, np.hstack([found, peers]), degree)
        ends, begins = edges[points].ravel(), np.repeat(points, degree)
        begins, ends = begins[ends >= 0], ends[ends >= 0]
        by_end = np.argsort(ends, kind="stable")
        begins, ends = begins[by_end], ends[by_end]
        targets, first, number = np.unique(ends, return_index=True, return_counts=True)
        back = np.full((len(targets), min(int(number.max()), 2 * degree)), -1)
        place = np.arange(len(ends)) - np.repeat(first, number)
        fits = place < back.shape[1]
        back[np.repeat(np.arange(len(targets)), number)[fits], place[fits]] = begins[fits]
        edges[targets] = robust_prune(vectors, targets, np.hstack([edges[targets], back]), degree)
    return edges, start


def _usable(vector: str) -> Column:
    def finite(value: Column) -> Column:
        return value.isNotNull() & ~F.isnan(value) & (F.abs(value) < float("inf"))

    return (F.size(vector) > 0) & F.forall(vector, finite) & F.exists(vector, lambda value: value != 0)


def build_shards(vectors: DataFrame, nearest: int = NEAREST, shard_vectors: int = SHARD_VECTORS) -> DataFrame:
    """One graph per shard, over the distinct ``embedding`` values of ``vectors`` (``vec_id``, ``embedding``)."""
    smallest = Window.partitionBy("embedding").orderBy("vec_id")
    distinct = save(vectors.select("vec_id", "embedding").withColumn("place", F.dense_rank().over(smallest))
                    .where(F.col("place") <= nearest + 1).groupBy("embedding")
                    .agg(F.sort_array(F.collect_set("vec_id")).alias("ids")), "distinct-vectors")
    shards = max(1, -(-distinct.count() // shard_vectors))

    def build(table: pa.Table) -> pa.Table:
        size, shard = table.column("size")[0].as_py(), table.column("shard")[0].as_py()
        points = table.column("embedding").combine_chunks().flatten().to_numpy().astype(np.float32).reshape(-1, size)
        edges, start = build_graph(points)
        # The start goes first, so that the graph needs no other mark for it.
        order = np.append(start, np.delete(np.arange(len(points)), start))
        new = np.append(np.argsort(order), -1)
        ids = table.column("ids").combine_chunks().take(pa.array(order))
        return pa.table({"shard": pa.array([shard], pa.int32()), "size": pa.array([size], pa.int32()),
                         "n": pa.array([len(points)], pa.int64()),
                         "vectors": pa.array([points[order].tobytes()], pa.binary()),
                         "edges": pa.array([new[edges[order]].astype(np.int32).tobytes()], pa.binary()),
                         "ids": pa.array([ids.to_pylist()], pa.list_(pa.list_(pa.int64())))})

    dealt = distinct.select(F.size("embedding").alias("size"), F.pmod(F.xxhash64("embedding"), F.lit(shards))
                            .cast("int").alias("shard"), "embedding", "ids")
    # Graphs take long to build. By ranges each shard gets a task of its own; hashing would deal several to one task.
    by_shard = dealt.repartitionByRange(2 * shards, "shard")
    return save(by_shard.groupBy("shard", "size").applyInArrow(build, _GRAPH), "vector-graphs")


def _search(batches: Iterator[pa.RecordBatch], nearest: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(len(batch)):
            size = batch.column("size")[row].as_py()
            vectors = np.frombuffer(batch.column("vectors")[row].as_buffer(), np.float32).reshape(-1, size)
            edges = np.frombuffer(batch.column("edges")[row].as_buffer(), np.int32).reshape(len(vectors), -1)
            queries = batch.column("queries")[row].values
            wanted = queries.field("embedding").flatten().to_numpy().reshape(-1, size)
            query_ids, ids = queries.field("vec_id").to_pylist(), batch.column("ids")[row].values
            rows, _ = beam_search(vectors, edges, 0, wanted.astype(np.float32))
            out = []
            for query_id, query, found in zip(query_ids, wanted.astype(np.float64), rows[:, :2 * nearest]):
                found = found[found >= 0]
                distance = np.sqrt(((vectors[found].astype(np.float64) - query) ** 2).sum(1))
                near = sorted((score, vec_id) for score, place in zip(distance.tolist(), found.tolist())
                              for vec_id in ids[place].as_py() if vec_id != query_id)[:nearest]
                out += [(query_id, vec_id, score) for score, vec_id in near]
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*out)],
                                                 names=["query_id", "vec_id", "score"])


def search(embeddings: DataFrame, queries: DataFrame, nearest: int = NEAREST,
           shard_vectors: int = SHARD_VECTORS) -> DataFrame:
    """The ``nearest`` vectors found for each query: ``query_id``, ``rank`` from 1, ``vec_id`` and distance ``score``.

    Both inputs have ``vec_id`` and ``embedding``; a query's own id is no result.
    """
    graphs = build_shards(embeddings.where(F.col("vec_id").isNotNull() & _usable("embedding")), nearest, shard_vectors)
    asked = queries.where(F.col("vec_id").isNotNull() & _usable("embedding")).select("vec_id", "embedding").distinct()
    blocks = max(1, -(-asked.count() // QUERY_BLOCK))
    blocked = (asked.groupBy(F.size("embedding").alias("size"), F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).alias("block"))
               .agg(F.collect_list(F.struct("vec_id", "embedding")).alias("queries")))
    # Each block of queries meets each shard.
    pairs = blocked.join(graphs.select("size", "shard"), "size")
    found = graphs.join(pairs, ["size", "shard"]).mapInArrow(
        lambda batches: _search(batches, nearest), "query_id long, vec_id long, score double")
    closest = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return (found.withColumn("rank", closest).where(F.col("rank") <= nearest)
            .select("query_id", "rank", "vec_id", "score"))
