"""Search for personal data, bootstrapped from what patterns find.

Emails, addresses, card and phone numbers have a known form. Other identifiers
have none, but stand in the same places: after "call me on" or "member no:".
The known ones are seeds. The two words before a seed form a lexical pattern;
patterns and the identifiers that follow them form a graph. Scores go back and
forth over it: a pattern is as good as the identifiers that it introduces, an
identifier as good as the patterns that introduce it, until no score changes by
more than ``SETTLED``. Identifiers of unknown form whose score passes
``LEAST_SCORE`` are reported as kind ``other``, and count as known from then on.
A pattern that introduces fewer known than unknown identifiers is judged by the
known ones alone, so that guesses can't confirm each other.

Defined results: a null text is empty and holds nothing; rows with the same
``doc_id`` and text get equal results; an empty table gives an empty result;
other input columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storeloom.llm import spans
from storeloom.llm.tables import save, text_key

LEAST_SCORE = 0.8
LEAST_SEEDS = 3.0
LEAST_SHARE = 0.5
SETTLED = 0.001
PATTERN_WORDS = 2

# Possessive repeats and the look-behind keep matching linear in the text's length.
EMAIL = r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
ADDRESS = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?+[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
# A word of at least six letters, digits and hyphens; it counts if four or more are digits.
IDENTIFIER = r"(?<![A-Za-z0-9-])(?=[A-Za-z-]*+[0-9])[A-Za-z0-9-]{6,}+"

BASE_KINDS = ("email", "ip", "card", "phone")
OTHER = "other"

_BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _passes_luhn(digits: Column) -> Column:
    """From the right, every second digit counts double (less 9 if over 9); the sum ends in 0."""
    backwards = F.transform(F.split(F.reverse(digits), ""), lambda digit, i: digit.cast("int") * (1 + i % 2))
    return F.aggregate(backwards, F.lit(0), lambda total, value: total + value - F.when(value > 9, 9).otherwise(0)) % 10 == 0


def _known(text: Column) -> dict[str, Column]:
    """Spans of each base kind."""
    def valid_card(span: Column) -> Column:
        digits = _digits(span["text"])
        return F.when(F.length(digits).between(13, 19), _passes_luhn(digits)).otherwise(False)

    return {
        "email": spans.find(text, EMAIL, PATTERN_WORDS),
        "ip": F.filter(spans.find(text, ADDRESS, PATTERN_WORDS), lambda span: span["text"].rlike(
            rf"^{_BYTE}(?:\.{_BYTE}){{3}}$")),
        "card": F.filter(spans.find(text, CARD, PATTERN_WORDS), valid_card),
        "phone": F.filter(spans.find(text, PHONE, PATTERN_WORDS), lambda span: F.length(_digits(span["text"])).between(9, 15)),
    }


def _unknown(text: Column) -> Column:
    return F.filter(spans.find(text, IDENTIFIER, PATTERN_WORDS), lambda span: F.length(_digits(span["text"])) >= 4)


def _apart(unknown: Column, known: Column) -> Column:
    """The ``unknown`` spans that overlap no ``known`` one, by going through both in order once."""
    def listed(found: Column, is_known: bool) -> Column:
        return F.transform(found, lambda span: F.struct(
            span["start"].alias("start"), F.lit(not is_known).alias("open"), span["end"].alias("end"), span.alias("span")))

    def alone(in_order: Column) -> Column:
        known_ends = F.transform(in_order, lambda row: F.when(row["open"], 0).otherwise(row["end"]))

        def kept(ends: Column) -> Column:
            def is_alone(row: Column, i: Column) -> Column:
                # Unknown spans don't overlap each other, so only the next row can begin inside this one.
                behind = F.get(in_order, i + 1)
                return row["open"] & (F.get(ends, i) <= row["start"]) & F.coalesce(behind["start"] >= row["end"], F.lit(True))

            return F.transform(F.filter(in_order, is_alone), lambda row: row["span"])

        return spans.with_value(spans.running(known_ends, F.greatest), kept)

    return spans.with_value(F.array_sort(F.concat(listed(known, True), listed(unknown, False))), alone)


def score_identifiers(edges: DataFrame, least_score: float = LEAST_SCORE) -> DataFrame:
    """Scores of the identifiers in ``edges`` (``pattern``, ``identifier``, ``seed`` 1 or 0), seeds left out."""
    edges = save(edges.groupBy("pattern", "identifier").agg(F.max("seed").cast("double").alias("score"),
                                                            F.max("seed").alias("seed")), "pattern-graph")
    known = F.col("score") >= least_score
    support = F.when(F.avg(known.cast("int")) >= LEAST_SHARE, F.sum("score")).otherwise(
        F.sum(F.when(known, F.col("score")).otherwise(0.0)))
    scored, change = edges, 1.0
    # Scores only ever rise and stay below 1, so they settle.
    while change > SETTLED:
        # One more identifier of score 0 keeps rare patterns from a perfect score.
        patterns = (scored.groupBy("pattern").agg((support / (F.count("*") + 1)).alias("trust"), support.alias("seeds"))
                    .where(F.col("seeds") >= LEAST_SEEDS).select("pattern", "trust"))
        doubt = F.exp(F.sum(F.log(1 - F.col("trust"))))
        identifiers = edges.where("seed = 0").join(patterns, "pattern").groupBy("identifier").agg((1 - doubt).alias("found"))
        score = F.when(F.col("seed") == 1, 1.0).otherwise(F.coalesce("found", F.lit(0.0)))
        scored = save(scored.join(identifiers, "identifier", "left").select(
            "pattern", "identifier", "seed", score.alias("score"), (score - F.col("score")).alias("change")), "pattern-scores")
        change = scored.agg(F.max("change")).first()[0] or 0.0
    return scored.where("seed = 0").groupBy("identifier").agg(F.max("score").alias("score"))


def find_personal_data(docs: DataFrame, least_score: float = LEAST_SCORE) -> DataFrame:
    """``doc_id`` and a column of spans for each base kind and for ``other`` identifiers."""
    text = F.coalesce("text", F.lit(""))
    found = docs.select("doc_id", text_key().alias("key"), *(column.alias(kind) for kind, column in _known(text).items()),
                        _unknown(text).alias("unknown"))
    known = F.concat(*BASE_KINDS)
    found = save(found.withColumn("unknown", _apart(F.col("unknown"), known)), "known-identifiers")

    def edges(column: Column, seed: int) -> DataFrame:
        return found.select(F.explode(column).alias("span")).select(
            F.nullif(F.lower("span.before"), F.lit("")).alias("pattern"), F.col("span.text").alias("identifier"),
            F.lit(seed).alias("seed")).where("pattern IS NOT NULL")

    accepted = score_identifiers(edges(known, 1).unionByName(edges(F.col("unknown"), 0)), least_score).where(
        F.col("score") >= least_score).select("identifier")
    others = (found.select(F.col("doc_id").alias("of_doc"), F.col("key").alias("of_key"), F.explode("unknown").alias("span"))
              .join(accepted, F.col("span.text") == F.col("identifier"))
              .groupBy("of_doc", "of_key").agg(F.collect_set("span").alias(OTHER)))
    return (found.join(others, F.col("doc_id").eqNullSafe(F.col("of_doc")) & (F.col("key") == F.col("of_key")), "left")
            .select("doc_id", *BASE_KINDS, F.coalesce(OTHER, spans.no_spans()).alias(OTHER)))
