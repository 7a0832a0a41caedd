"""Search for secrets with a trigram index.

From each rule's pattern follow trigrams that every match must contain. The
index lists the documents holding each of them; intersecting the lists leaves
the few documents on which the pattern itself has to run. A rule whose pattern
prescribes no trigram runs on every text.

The index ignores letter case. Defined results: a null text is empty and holds
nothing; repeated rows get equal results; an empty table gives an empty result;
other input columns are ignored.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storeloom.llm import spans
from storeloom.llm.tables import text_key

MOST_STRINGS = 12

ASSIGNED = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""

# A key reaches to its END line or, if that is missing, to the end of its base64 text. Line ends may be escaped.
PRIVATE_KEY = (r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"
               r"(?:[^-]*+(?:-{1,4}+[^-]++)*+-----END [A-Z ]{0,20}PRIVATE KEY-----"
               r"|(?:(?:\s|\\[rn])*+[A-Za-z0-9+/=]{20,}+)*+(?:(?:\s|\\[rn])++[A-Za-z0-9+/=]++)?+)")


@dataclass(frozen=True)
class Rule:
    """A kind of secret: its pattern, and the least length of the pattern's second group if it has one."""

    kind: str
    pattern: str
    least_value: int = 0


# The first three are the base kinds; the others have telling prefixes.
BASE_RULES = (
    Rule("assign", ASSIGNED, least_value=6),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)
PREFIX_RULES = (
    Rule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("google", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("stripe", r"[rs]k_live_[A-Za-z0-9]{16,}"),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
    Rule("private_key", PRIVATE_KEY),
)
RULES = BASE_RULES + PREFIX_RULES


def _strings(node: tuple) -> set[str] | None:
    """All strings that a part of a parsed pattern can match; none if there are many."""
    kind, value = str(node[0]), node[1]
    if kind == "LITERAL":
        return {chr(value).lower()}
    if kind == "IN" and all(str(item[0]) == "LITERAL" for item in value):
        return {chr(item[1]).lower() for item in value}
    if kind == "SUBPATTERN":
        return _joined(value[3])
    if kind == "BRANCH":
        options = [_joined(option) for option in value[1]]
        return None if None in options else set().union(*options)
    if kind == "MAX_REPEAT" and value[1] == 1:
        once = _joined(value[2])
        return None if once is None else once | {""} if value[0] == 0 else once
    return None


def _joined(parts: list[tuple]) -> set[str] | None:
    found = {""}
    for part in parts:
        own = _strings(part)
        if own is None or len(own) * len(found) > MOST_STRINGS:
            return None
        found = {a + b for a, b in product(found, own)}
    return found


def trigram_query(pattern: str) -> list[set[str]]:
    """Sets of trigrams of which every text with a match holds at least one whole set; none if nothing is mandatory."""
    best: list[set[str]] = []
    run = {""}

    def close() -> None:
        nonlocal best, run
        grams = [{text[i:i + 3] for i in range(len(text) - 2)} for text in run]
        if all(grams) and min(map(len, grams)) > min(map(len, best), default=0):
            best = grams
        run = {""}

    for part in re._parser.parse(pattern):
        own = _strings(part)
        if own is None or len(own) * len(run) > MOST_STRINGS:
            close()
        if own is not None:
            run = {a + b for a, b in product(run, own)}
    close()
    return best


def build_index(docs: DataFrame, grams: list[str]) -> DataFrame:
    """The postings: one row for each of ``grams`` and document (``doc_id``, ``key`` of the text) that holds it."""
    folded = docs.select("doc_id", text_key().alias("key"), F.lower("text").alias("folded"))
    held = F.array_compact(F.array(*(F.when(F.contains("folded", F.lit(gram)), F.lit(gram)) for gram in grams)))
    return folded.select("doc_id", "key", F.explode(held).alias("gram"))


def candidates(docs: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """Documents in which rules with mandatory trigrams may match: ``doc_id``, ``key`` and the kinds in ``possible``."""
    wanted = [(rule.kind, option, gram, len(grams)) for rule in rules
              for option, grams in enumerate(trigram_query(rule.pattern)) for gram in sorted(grams)]
    terms = docs.sparkSession.createDataFrame(wanted, "kind string, option int, gram string, needed int")
    index = build_index(docs, sorted({term[2] for term in wanted}))
    # The terms are those of the rules, so their number doesn't depend on the documents.
    return (index.join(F.broadcast(terms), "gram")
            .groupBy("doc_id", "key", "kind", "option", "needed").agg(F.count_distinct("gram").alias("held"))
            .where("held = needed").groupBy("doc_id", "key").agg(F.collect_set("kind").alias("possible")))


def _verified(text: Column, rule: Rule) -> Column:
    found = spans.find(text, rule.pattern)
    if not rule.least_value:
        return found
    return F.filter(found, lambda span: F.char_length(
        F.regexp_extract(span["text"], rule.pattern, 2)) >= rule.least_value)


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``doc_id`` and, for each rule, a column of its kind with the spans found (start, end, text)."""
    indexed = tuple(rule for rule in rules if trigram_query(rule.pattern))
    possible = candidates(docs, indexed).select(F.col("doc_id").alias("of_doc"), F.col("key").alias("of_key"), "possible")
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), text_key().alias("key")).join(
        possible, F.col("doc_id").eqNullSafe(F.col("of_doc")) & (F.col("key") == F.col("of_key")), "left")

    def column(rule: Rule) -> Column:
        found = _verified(F.col("text"), rule)
        if rule in indexed:
            found = F.when(F.array_contains("possible", rule.kind), found).otherwise(spans.no_spans())
        return found.alias(rule.kind)

    return rows.select("doc_id", *map(column, rules))
