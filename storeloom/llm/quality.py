"""Quality rules, applied as a cascade that tries the most rewarding rule first.

Each rule looks at one text and may reject it. On a sample, every rule's time
per text and share of rejected texts are measured; rules then run in the order
of rejections per second, and a text that one rule rejects is spared the rest.
The order changes the cost only: a text is kept if no rule rejects it.

Defined results: a null or empty text has no words and fails the base rule; a
repeated row gets the same verdict as its twin; an empty table gives an empty
result; input columns named like a result column are replaced by it.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeloom.llm.tables import compute_columns
from storeloom.llm.words import covered_words, texts, window_hashes, word_hashes

REPEAT_WINDOW = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
SAMPLE_TEXTS = 2000

METRICS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"

_SYMBOLS = b"#*$%&|<>"


@dataclass(frozen=True)
class Text:
    """One text as bytes and words, shared by the rules."""

    data: bytes
    words: list[bytes]


@dataclass(frozen=True)
class Rule:
    """A named check; ``rejects`` tells whether a text with at least one word fails it."""

    name: str
    rejects: Callable[[Text], bool]


def count_symbols(data: bytes) -> int:
    return len(data) - len(data.translate(None, _SYMBOLS))


def count_repeated_lines(data: bytes) -> int:
    """Lines holding a word that equal an earlier line."""
    lines = [line for line in data.split(b"\n") if line.split()]
    return len(lines) - len(set(lines))


def count_repeated_words(words: list[bytes], width: int = REPEAT_WINDOW) -> int:
    """Words inside windows of ``width`` words that occur at least twice in the text."""
    windows = window_hashes(word_hashes(words), width)
    if len(windows) < 2:
        return 0
    _, first, counts = np.unique(windows, return_inverse=True, return_counts=True)
    return int(covered_words(np.flatnonzero(counts[first] > 1), width, len(words)).sum())


def _many_symbols(text: Text) -> bool:
    return count_symbols(text.data) > 0.2 * len(text.words)


def _odd_word_length(text: Text) -> bool:
    mean = len(b"".join(text.words).decode()) / len(text.words)
    return not 2.5 <= mean <= 12


def _capitals(text: Text) -> bool:
    characters = text.data.decode()
    return sum(map(str.isupper, characters)) > 0.4 * len(characters)


def _exclamations(text: Text) -> bool:
    return text.data.count(b"!") + text.data.count(b"?") > 0.7 * len(text.words)


def _few_letters(text: Text) -> bool:
    plain = sum(map(bytes.isdigit, text.words))
    return plain > 0.5 * len(text.words)


def _repeated_lines(text: Text) -> bool:
    lines = text.data.count(b"\n") + 1
    return lines > 3 and count_repeated_lines(text.data) > 0.5 * lines


RULES = (
    Rule("symbols", _many_symbols),
    Rule("word_length", _odd_word_length),
    Rule("capitals", _capitals),
    Rule("exclamations", _exclamations),
    Rule("digits", _few_letters),
    Rule("repeated_lines", _repeated_lines),
)


def order_rules(docs: DataFrame, rules: tuple[Rule, ...] = RULES, sample_texts: int = SAMPLE_TEXTS) -> tuple[Rule, ...]:
    """The rules by rejections per second, as measured on about ``sample_texts`` texts.

    Texts stay on the executors; only each rule's two sums come back.
    """
    share = min(1.0, sample_texts / max(1, docs.count()))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rejected, seconds = np.zeros(len(rules)), np.zeros(len(rules))
        for batch in batches:
            for data in texts(batch.column(0)):
                if words := data.split():
                    for i, rule in enumerate(rules):
                        began = time.perf_counter()
                        rejected[i] += rule.rejects(Text(data, words))
                        seconds[i] += time.perf_counter() - began
        yield pa.RecordBatch.from_arrays([pa.array(range(len(rules)), pa.int32()), pa.array(rejected),
                                          pa.array(seconds)], names=["rule", "rejected", "seconds"])

    sums = (docs.select("text").sample(share, seed=1)
            .mapInArrow(measure, "rule int, rejected double, seconds double")
            .groupBy("rule").agg(F.sum("rejected"), F.sum("seconds")).collect())
    gain = {rule: rejected / (seconds + 1e-9) for rule, rejected, seconds in sums}
    return tuple(rules[i] for i in sorted(range(len(rules)), key=lambda i: (-gain.get(i, 0.0), i)))


def judge(docs: DataFrame, keep: list[str], rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Measure and judge every text: the columns in ``keep``, the metrics, ``base_failed`` and ``kept``.

    ``base_failed`` marks texts under 20 words or with over 30 percent of their
    words in repeated windows. ``kept`` is false for these and for texts that a
    rule of the cascade rejects.
    """
    cascade = order_rules(docs, rules)

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        metrics, failed, kept = [], [], []
        for data in texts(batch.column("text")):
            words = data.split()
            n_words, joined = len(words), b"".join(words)
            repeated = count_repeated_words(words)
            metrics.append((n_words, len(joined.decode()), count_symbols(data), count_repeated_lines(data), repeated))
            failed.append(n_words < MIN_WORDS or 100 * repeated > MAX_REPEATED_PERCENT * n_words)
            kept.append(not failed[-1] and not any(rule.rejects(Text(data, words)) for rule in cascade))
        columns = zip(*metrics) if metrics else [()] * 5
        return [*(pa.array(column, pa.int64()) for column in columns), pa.array(failed, pa.bool_()),
                pa.array(kept, pa.bool_())]

    return compute_columns(docs, keep, f"{METRICS}, base_failed boolean, kept boolean", compute)


def keep_good(docs: DataFrame) -> DataFrame:
    """The documents that pass all rules, with their own columns."""
    judged = judge(docs.select(F.struct("*").alias("row"), "text"), ["row", "text"])
    return judged.where("kept").select("row.*")
