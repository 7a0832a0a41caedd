"""Corpus jobs: each takes a session and the folder of tables, and returns one row per document or vector."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storeloom.llm import (
    decontamination,
    jaccard_join,
    language,
    lexical_search,
    line_dedup,
    mixing,
    neighbours,
    packing,
    periodic_runs,
    personal_data,
    quality,
    secrets,
    spans,
    substring_dedup,
)
from storeloom.llm.tables import documents
from storeloom.sources.tables import read_dataset


def judge_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Text measures of every document and whether the quality rules keep it."""
    return quality.judge(documents(spark, folder).select("doc_id", "text"), ["doc_id"])


def remove_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words removed from every document as part of earlier passages, and a digest of the rest."""
    return substring_dedup.remove_repeats(documents(spark, folder)).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's size, its source's size and target, and the words that the mix takes of it."""
    return mixing.plan_mix(documents(spark, folder)).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def pack_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pieces of every tokenised document, a digest of their ids, and their places in sequences of 2048 tokens."""
    return packing.pack(documents(spark, folder)).select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's predicted language; a third of the documents, held out, is never learnt from."""
    docs = documents(spark, folder).select("doc_id", "text", "lang", F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False)).alias("held_out"))
    model = language.train(docs.where("NOT held_out"))
    return language.identify(docs.select("doc_id", "held_out", "text"), ["doc_id", "held_out"], model)


def remove_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines of three-line passages, or of whole shorter texts, that occur earlier."""
    return line_dedup.remove_repeated_lines(documents(spark, folder).select("doc_id", "text"))


def find_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of secrets in every document."""
    found = secrets.find_secrets(documents(spark, folder))
    base = {rule.kind: F.col(rule.kind) for rule in secrets.BASE_RULES}
    return found.select(
        "doc_id", *(F.size(column).cast("long").alias(f"n_{kind}") for kind, column in base.items()),
        F.sha2(spans.listed(base, by_kind=False), 256).alias("base_sha256"),
        spans.listed({rule.kind: F.col(rule.kind) for rule in secrets.RULES}, by_kind=False).alias("spans"))


def find_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    found = personal_data.find_personal_data(documents(spark, folder))
    base = {kind: F.col(kind) for kind in personal_data.BASE_KINDS}
    return found.select(
        "doc_id", *(F.size(column).cast("long").alias(f"n_{kind}") for kind, column in base.items()),
        F.sha2(spans.listed(base, by_kind=True), 256).alias("base_sha256"),
        spans.listed(base | {personal_data.OTHER: F.col(personal_data.OTHER)}, by_kind=True).alias("spans"))


def find_nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector."""
    embeddings = read_dataset(spark, folder, "embeddings").select("vec_id", "embedding")
    return neighbours.search(embeddings, embeddings.where("vec_id % 100 = 0"))


def join_similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's number of shingles and the group of similar documents that it belongs to."""
    return jaccard_join.join_similar(documents(spark, folder))


def search_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that share the most telling words with each benchmark item."""
    return lexical_search.search(documents(spark, folder), read_dataset(spark, folder, "benchmark"))


def find_benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document stand in passages of benchmark items, and a digest of those items' ids."""
    found = decontamination.find_leaks(documents(spark, folder), read_dataset(spark, folder, "benchmark"))
    n_hit = F.aggregate("hits", F.lit(0).cast("long"), lambda total, hit: total + hit["end"] - hit["start"])
    names = F.array_sort(F.transform("item_ids", lambda item: item.cast("string")))
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.array_join(names, ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))


def describe_periodic_runs(docs: DataFrame) -> DataFrame:
    """Each document's number of runs, its run of most periods, and digests of all runs and of the collapsed text."""
    def more_periods(best: Column, run: Column) -> Column:
        # Runs come by start and period, so the first of equal ones stays.
        more = best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"])
        return F.when(more, run).otherwise(best)

    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    run = "struct<start:bigint,length:bigint,period:bigint>"
    found = periodic_runs.collapse_runs(docs).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), F.aggregate("runs", F.lit(None).cast(run), more_periods).alias("best"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
    return found.select("doc_id", "n_runs", "best.*", F.expr("1000 * best.length DIV best.period").alias("exponent_milli"),
                        "runs_sha256", "collapsed_sha256")
