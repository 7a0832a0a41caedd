"""Exact Jaccard join of documents on word shingles, as a metric-space join.

Two documents link if their shingle sets have a Jaccard similarity of at least
``PERCENT``. Documents with equal sets are one node from the start.

Regions. Almost all pairs of documents are equally far apart, so distances to a
few pivot documents would not divide a corpus. A region is therefore made for
every shingle that stands among the rarest of two or more nodes. A node keeps at
least 85 percent of its shingles in common with a partner, so if it is
replicated to the regions of its rarest 15 percent and ``k`` more, it meets the
partner in ``k`` of them; nodes with fewer shared regions have no partner.
Rarity is known from a sample; it shifts the cost, never the result.

Pivots. The most ordinary node of each region is its pivot. All others are
compared with it, and links to pivots are merged into components, which settles
nearly all of a group of near copies without comparing its members in pairs.

Windows. Only nodes of one region that are still in different components are
compared further, and only if the triangle inequality over their distances to
the pivot, and a bound from their bitmaps, allow a link.

Defined results: null texts and texts without words have no shingles and no
links; texts of fewer words than a shingle are one shingle; repeated rows and
copies share a component; a null ``doc_id`` never names a component unless all
its documents have none; other input columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storeloom.llm.components import connected_components
from storeloom.llm.tables import compute_columns, save, saved_for_now, text_key
from storeloom.llm.words import texts, window_hashes, word_hashes

SHINGLE_WORDS = 4
PERCENT = 85
SAMPLE_DOCUMENTS = 5_000
FREQUENT_SHINGLES = 500_000
# One more region for each so many shingles; linked documents then share that many.
SHINGLES_PER_REGION = 30

# A list of so many texts to fetch, of about 40 bytes each, is sent to all tasks; a longer one is shuffled.
BROADCAST_ROWS = 1_000_000


def shingles(data: bytes, width: int = SHINGLE_WORDS) -> np.ndarray:
    """Distinct hashes of a text's shingles, A to Z in lower case, sorted."""
    hashes = word_hashes(data.lower().split())
    return np.unique(window_hashes(hashes, min(width, len(hashes)) or 1)).view(np.int64)


def _frequent(docs: DataFrame, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Shingles that several documents of a bounded sample share, sorted, and in how many."""
    share = min(1.0, SAMPLE_DOCUMENTS / max(1, docs.count()))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values, number = np.unique(np.concatenate([np.empty(0, np.int64), *(
                shingles(data, width) for data in texts(batch.column(0)))]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(values), pa.array(number)], names=["shingle", "number"])

    sums = (docs.select("text").sample(share, seed=2).mapInArrow(count, "shingle long, number long")
            .groupBy("shingle").agg(F.sum("number").alias("number")).where("number > 2")
            .orderBy(F.desc("number"), "shingle").limit(FREQUENT_SHINGLES)).toArrow()
    found, number = (sums.column(name).to_numpy() for name in ("shingle", "number"))
    order = np.argsort(found)
    return found[order], number[order]


def parity_bitmap(own: np.ndarray) -> np.ndarray:
    """Bits that each shingle flips, at least one per shingle, as 64-bit words; their number is a power of two."""
    size = 64 << max(0, (len(own) - 1) // 64).bit_length()
    flips = np.bincount(own.view(np.uint64) % np.uint64(size), minlength=size) % 2
    return np.packbits(flips.astype(bool)).view(np.int64)


def describe(docs: DataFrame, percent: int = PERCENT, width: int = SHINGLE_WORDS) -> DataFrame:
    """Per document: ``n_shingles``, ``digest`` (of its set), ``rarest`` shingles, ``bitmap``, and ``unusual``,
    the number of shingles that aren't frequent."""
    frequent = docs.sparkSession.sparkContext.broadcast(_frequent(docs, width))

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        known, number = frequent.value
        rows = []
        for data in texts(batch.column("text")):
            own = shingles(data, width)
            at = np.minimum(np.searchsorted(known, own), max(0, len(known) - 1))
            often = np.where(known[at] == own, number[at], 0) if len(known) else np.zeros(len(own), np.int64)
            needed = -(-percent * len(own) // 100)
            rarest = own[np.lexsort((own, often))][:len(own) - needed + 1 + len(own) // SHINGLES_PER_REGION]
            rows.append((len(own), xxhash.xxh3_128_digest(own.tobytes()) if len(own) else None, rarest,
                         parity_bitmap(own), int((often == 0).sum())))
        columns = zip(*rows) if rows else [()] * 5
        kinds = (pa.int64(), pa.binary(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.int64())
        return [pa.array(column, kind) for column, kind in zip(columns, kinds)]

    source = docs.select("doc_id", text_key().alias("key"), "text")
    return compute_columns(source, ["doc_id", "key"],
                           "n_shingles long, digest binary, rarest array<long>, bitmap array<long>, unusual long", compute)


def _halved(bitmap: Column) -> Column:
    """The bitmap of half the size for the same set."""
    half = F.shiftright(F.size(bitmap), 1)
    return F.zip_with(F.slice(bitmap, 1, half), F.slice(bitmap, half + 1, half), lambda a, b: a.bitwiseXOR(b))


def _apart(a: str, b: str) -> Column:
    """Bits in which two bitmaps differ: at most as many as the shingles that only one of the sets has.

    Sets that can link have bitmaps of equal size or of half the size; null for others.
    """
    a, b = F.col(a), F.col(b)
    first = F.when(F.size(a) == 2 * F.size(b), _halved(a)).otherwise(a)
    second = F.when(F.size(b) == 2 * F.size(a), _halved(b)).otherwise(b)
    return F.aggregate(F.zip_with(first, second, lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0),
                       lambda total, bits: total + bits)


def _most_apart(percent: int, n: str, other_n: str) -> Column:
    """How many shingles only one of two linked sets of ``n`` and ``other_n`` shingles can have."""
    return (F.col(n) + F.col(other_n)) * F.lit((100 - percent) / (100 + percent)) + 1e-6


def _links(pairs: DataFrame, nodes: DataFrame, docs: DataFrame, percent: int, width: int) -> DataFrame:
    """The pairs ``a``–``b`` whose sets are similar enough, from whole sets made anew from the nodes' texts."""
    wanted = pairs.select(F.col("a").alias("node")).unionByName(pairs.select(F.col("b").alias("node"))).distinct()
    source = save(nodes.join(wanted, "node").select("node", F.col("source.doc_id").alias("of_doc"),
                                                    F.col("source.key").alias("of_key")), "set-sources")
    if source.count() <= BROADCAST_ROWS:
        source = F.broadcast(source)
    rows = docs.select("doc_id", text_key().alias("key"), "text").join(
        source, F.col("doc_id").eqNullSafe(F.col("of_doc")) & (F.col("key") == F.col("of_key"))).select("node", "text")
    sets = save(compute_columns(rows, ["node"], "set array<long>", lambda batch: [
        pa.array([shingles(data, width) for data in texts(batch.column("text"))], pa.list_(pa.int64()))]), "whole-sets")
    common = F.size(F.array_intersect("one.set", "two.set"))
    # Both sides keep their column names, so that Spark deals the sets by node once and reads them twice.
    return save(pairs.join(sets.alias("one"), F.col("a") == F.col("one.node"))
                .join(sets.alias("two"), F.col("b") == F.col("two.node"))
                .where(100 * common >= percent * (F.size("one.set") + F.size("two.set") - common))
                .select("a", "b").distinct(), "similar-pairs")


def group_similar(docs: DataFrame, percent: int = PERCENT, width: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id``, ``key`` (of the text), ``n_shingles`` and ``component``.

    Linked documents have the same component; those without shingles have none.
    """
    with saved_for_now(describe(docs, percent, width), "shingle-sets") as sets:
        described = save(sets.select("doc_id", "key", "n_shingles", "digest"), "document-digests")
        distinct_sets = sets.where("digest IS NOT NULL").groupBy("digest").agg(
            F.first("n_shingles").alias("n"), F.first("rarest").alias("rarest"), F.first("bitmap").alias("bitmap"),
            F.first("unusual").alias("unusual"), F.min(F.struct("doc_id", "key")).alias("source")).withColumn(
            "node", F.monotonically_increasing_id())
        with saved_for_now(distinct_sets, "distinct-sets") as with_regions:
            nodes = save(with_regions.drop("rarest"), "shingle-nodes")
            placed = with_regions.select("node", F.explode("rarest").alias("region"))
            shared = placed.groupBy("region").agg(F.count("*").alias("number")).where("number > 1").select("region")
            placed = save(placed.join(shared, "region"), "shared-regions")
    # A partner may be smaller by the least similarity, and then needs fewer regions.
    least = 1 + F.floor(F.col("n") * percent / 100 / SHINGLES_PER_REGION)
    # Counting in a window deals the placements by node once, for the count and the join.
    placed = save(placed.withColumn("regions", F.count("*").over(Window.partitionBy("node")))
                  .join(nodes.select("node", "n", "unusual"), "node").where(F.col("regions") >= least)
                  .select("node", "region", "unusual"), "region-members")
    pivots = placed.groupBy("region").agg(F.min(F.struct("unusual", "node")).alias("pivot"), F.count("*").alias("number")).where(
        "number > 1").select("region", F.col("pivot.node").alias("pivot"), "number")
    members = save(placed.drop("unusual").join(pivots, "region"), "pivot-members")

    traits = nodes.select("node", "n", "bitmap")
    to_measure = members.where("node != pivot").select(F.col("node").alias("a"), F.col("pivot").alias("b")).distinct()
    distances = save(to_measure.join(traits.alias("one"), F.col("a") == F.col("one.node"))
                     .join(traits.alias("two"), F.col("b") == F.col("two.node")).select(
        F.col("a").alias("node"), F.col("b").alias("pivot"), _apart("one.bitmap", "two.bitmap").alias("distance"),
        _most_apart(percent, "one.n", "two.n").alias("most"),
        F.least(F.size("one.bitmap"), F.size("two.bitmap")).alias("scale")), "pivot-distances")
    to_pivot = distances.where("distance <= most").select(F.col("node").alias("a"), F.col("pivot").alias("b"))
    links = _links(to_pivot, nodes, docs, percent, width)
    components = connected_components(links)

    placed = (members.where("number > 2").join(components, "node", "left")
              .withColumn("component", F.coalesce("component", "node")))
    mixed = placed.groupBy("region").agg(F.min("component").alias("low"), F.max("component").alias("high")).where(
        "low != high").select("region")
    # Bitmaps come last: the joins before them then move narrow rows.
    open_members = save(placed.join(mixed, "region").where("node != pivot")
                        .join(distances.select("node", "pivot", "distance", "scale"), ["node", "pivot"]).join(traits, "node")
                        .select("region", "node", "component", "n", "bitmap", "distance", "scale"), "open-members")
    most = _most_apart(percent, "one.n", "two.n")
    # Distances to the pivot compare only if they were taken from bitmaps of one size.
    in_window = F.coalesce((F.col("one.scale") != F.col("two.scale"))
                           | (F.abs(F.col("one.distance") - F.col("two.distance")) <= most), F.lit(True))
    # Both sides keep their column names, so that Spark deals them by region once and reads them twice.
    pairs = save(open_members.alias("one").join(open_members.alias("two"), (F.col("one.region") == F.col("two.region"))
                                                & (F.col("one.component") < F.col("two.component")) & in_window
                                                & (_apart("one.bitmap", "two.bitmap") <= most))
                 .select(F.col("one.node").alias("a"), F.col("two.node").alias("b")).distinct(), "window-pairs")
    components = save(connected_components(links.unionByName(_links(pairs, nodes, docs, percent, width))),
                      "similar-components")
    names = nodes.select("digest", "node").join(components, "node", "left").select(
        "digest", F.coalesce("component", "node").alias("component"))
    return described.join(names, "digest", "left").drop("digest")


def join_similar(docs: DataFrame, percent: int = PERCENT, width: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``, the smallest ``doc_id`` that links lead to."""
    rows = group_similar(docs, percent, width)
    names = rows.where("component IS NOT NULL").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return rows.join(names, "component", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def keep_first(docs: DataFrame, percent: int = PERCENT, width: int = SHINGLE_WORDS) -> DataFrame:
    """One document of each group of similar ones, that with the smallest ``doc_id``, with its own columns.

    Documents without words stay. Rows that repeat a kept document's id and text go.
    """
    rows = group_similar(docs, percent, width).groupBy("component", "doc_id", "key").agg(F.count("*").alias("copies"))
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "key", "copies")
    kept = (rows.where("component IS NOT NULL").groupBy("component").agg(F.min(order).alias("first")).select("first.*")
            .unionByName(rows.where("component IS NULL").select(order.alias("first")).select("first.*"))
            .select(F.col("doc_id").alias("kept_id"), F.col("key").alias("kept_key"), "copies"))
    found = docs.select(F.struct("*").alias("row"), "doc_id", text_key().alias("key")).join(
        kept, F.col("doc_id").eqNullSafe(F.col("kept_id")) & (F.col("key") == F.col("kept_key")))
    once = found.where("copies > 1").dropDuplicates(["doc_id", "key"])
    return found.where("copies = 1").unionByName(once).select("row.*")
