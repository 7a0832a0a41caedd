"""Mixing of sources to target weights.

Targets come from water-filling: the corpus' words are shared out by weight, a
source stops at ``MAX_EPOCHS`` times its own words, and what it leaves is
shared among the others by weight until no source is above its limit. A target
of 2.4 epochs means two whole repetitions of every document and a seeded sample
of documents holding 0.4 of the source's words.

The sample is drawn within strata of documents of similar length: each takes
documents in the order of a seeded hash until its share is reached, give or
take half a document. The stratum with the most words goes last and makes up
for the others' errors. No step sorts or gathers a source.

Defined results: a null or empty text has size 0 and is never taken; a null
source is a source of its own, ordered last; repeated rows stand for one longer
document and are taken together; an empty table gives an empty result; other
input columns are carried along by ``mix`` and ignored by ``plan_mix``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storeloom.llm.tables import save

MAX_EPOCHS = 3
WEIGHTS = (1, 2, 3)
WORD = r"[^\x20\x09-\x0D]+"

# Bits of the sampling hash, and how many of them name a cell of a stratum.
HASH_BITS, CELL_BITS = 63, 14


def _sampling_hash(seed: int) -> Column:
    return F.xxhash64(F.lit(seed), "doc_id", "text").bitwiseAND(F.lit(2 ** HASH_BITS - 1))


def source_targets(sizes: DataFrame, max_epochs: int = MAX_EPOCHS, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """One row per source with its ``source_size`` and ``target`` in words.

    ``weights`` are dealt to the sources in code point order, again and again.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    cycle = F.array(*map(F.lit, weights))
    sources = save(
        sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
        .withColumn("weight", cycle[(F.row_number().over(by_name) - 1) % len(weights)].cast("double"))
        .withColumn("limit", F.col("source_size") * float(max_epochs)), "source-sizes")
    # Words per unit of weight; it only rises as sources reach their limits.
    level, full = 0.0, -1
    while True:
        at_limit = F.col("limit") <= F.col("weight") * level
        total, used, open_weight, now_full = sources.agg(
            F.sum("source_size"), F.sum(F.when(at_limit, F.col("limit")).otherwise(0.0)),
            F.sum(F.when(at_limit, 0.0).otherwise(F.col("weight"))), F.count(F.when(at_limit, 1))).first()
        if not open_weight or now_full == full:
            break
        level, full = (total - used) / open_weight, now_full
    return sources.select("source", "source_size", F.least("limit", F.col("weight") * level).alias("target"))


def _sample_limits(sized: DataFrame, quotas: DataFrame) -> DataFrame:
    """Below which hash a stratum's documents belong to the sample: ``limit_hash``, and the words it then misses.

    The hash range of each stratum is cut into cells; only the documents of the
    cell where the quota is reached are looked at one by one.
    """
    stratum, cell = ["of_source", "of_stratum"], F.shiftright("hash", HASH_BITS - CELL_BITS).alias("cell")
    same = F.col("source").eqNullSafe(F.col("of_source")) & (F.col("stratum") == F.col("of_stratum"))
    documents = sized.join(quotas, same).select(*stratum, "quota", "hash", cell, "size")

    def reached(parts: DataFrame, order: str) -> DataFrame:
        earlier = Window.partitionBy(*stratum).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
        return (parts.withColumn("before", F.col("before") + F.coalesce(F.sum("size").over(earlier), F.lit(0)))
                .where("before <= quota AND quota < before + size"))

    cells = documents.groupBy(*stratum, "quota", "cell").agg(F.sum("size").alias("size"), F.lit(0).alias("before"))
    edge = reached(cells, "cell").select(*(F.col(name).alias(f"edge_{name}") for name in (*stratum, "cell")), "before")
    inside = (documents.join(edge, F.col("of_source").eqNullSafe(F.col("edge_of_source"))
                             & (F.col("of_stratum") == F.col("edge_of_stratum")) & (F.col("cell") == F.col("edge_cell")))
              .groupBy(*stratum, "quota", "hash", "before").agg(F.sum("size").alias("size")))
    missing = F.col("quota") - F.col("before")
    taken = missing * 2 > F.col("size")
    return reached(inside, "hash").select(
        *stratum, (F.col("hash") + taken.cast("long")).alias("limit_hash"),
        F.when(taken, missing - F.col("size")).otherwise(missing).alias("missing"))


def _sample(sized: DataFrame) -> DataFrame:
    """The limits of all strata; the largest stratum of each source also takes what the others miss."""
    by_size = Window.partitionBy("source").orderBy(F.desc("words"), "stratum")
    strata = save(sized.where("size > 0 AND share > 0").groupBy("source", "stratum")
                  .agg(F.sum("size").alias("words"), F.first("share").alias("share"))
                  .withColumn("last", F.row_number().over(by_size) == 1)
                  .select(F.col("source").alias("of_source"), F.col("stratum").alias("of_stratum"), "words", "last",
                          (F.col("words") * F.col("share")).alias("quota")), "mix-strata")
    others = save(_sample_limits(sized, strata.where("NOT last")), "mix-limits")
    errors = others.groupBy(F.col("of_source").alias("error_source")).agg(F.sum("missing").alias("missing"))
    quota = F.greatest(F.lit(0.0), F.col("quota") + F.coalesce("missing", F.lit(0.0)))
    # A quota of all words is reached by none, so it stays just below.
    last = (strata.where("last").join(errors, F.col("of_source").eqNullSafe(F.col("error_source")), "left")
            .select("of_source", "of_stratum", F.least(quota, F.col("words") - 1e-3).alias("quota")))
    return others.unionByName(_sample_limits(sized, last))


def plan_mix(docs: DataFrame, seed: int = 0, max_epochs: int = MAX_EPOCHS,
             weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """How often the mix takes each document: ``doc_id``, ``source``, ``hash``, ``size``, ``source_size``,
    ``target`` and ``copies``."""
    sizes = save(docs.select("doc_id", "source", _sampling_hash(seed).alias("hash"),
                             F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")),
                 "document-sizes")
    targets = source_targets(sizes, max_epochs, weights).withColumnRenamed("source", "target_source")
    epochs = F.col("target") / F.greatest("source_size", F.lit(1))
    sized = (sizes.join(targets, F.col("source").eqNullSafe(F.col("target_source"))).drop("target_source")
             .withColumn("whole", F.floor(epochs + 1e-9))
             .withColumn("share", F.greatest(epochs - F.col("whole"), F.lit(0.0)))
             .withColumn("stratum", F.floor(F.log2(F.greatest("size", F.lit(1)))).cast("int")))
    limits = _sample(sized)
    extra = F.coalesce(F.col("hash") < F.col("limit_hash"), F.lit(False)).cast("long")
    return (sized.join(limits, F.col("source").eqNullSafe(F.col("of_source"))
                       & (F.col("stratum") == F.col("of_stratum")), "left")
            .select("doc_id", "source", "hash", "size", "source_size", "target",
                    F.when(F.col("size") > 0, F.col("whole") + extra).otherwise(0).alias("copies")))


def mix(docs: DataFrame, seed: int = 0, max_epochs: int = MAX_EPOCHS, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """The mixed corpus: every document as often as the mix takes it, with its own columns."""
    copies = (plan_mix(docs, seed, max_epochs, weights).where("copies > 0")
              .groupBy(F.col("hash").alias("mix_hash")).agg(F.max("copies").alias("mix_copies")))
    rows = docs.select(F.struct("*").alias("row"), _sampling_hash(seed).alias("mix_hash"))
    return (rows.join(copies, "mix_hash").select("row", F.explode(F.sequence(F.lit(1), F.col("mix_copies").cast("int"))))
            .select("row.*"))
