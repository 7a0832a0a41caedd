"""Language identification with interpolated Kneser-Ney models of characters.

Each language's model gives the probability of a letter after the letters
before it; the language whose model finds a text least surprising per letter
wins. Models of all languages share sorted arrays of n-gram hashes, each with a
row of log probabilities, so one binary search serves every language.

Models are trained on about ``TRAINING_TEXTS`` labelled texts for each label.
Part of them is held back to calibrate the score and to learn how surprising a
text of each language may be before its label is not ``accepted``. A language
with fewer than ``LEAST_TEXTS`` texts needs them all for its model; its label is
always accepted.

Defined results: a null text, or one without letters, is ``und`` with score 0;
so is every text if nothing is labelled. Rows without a label or ``doc_id`` are
not learnt from. Repeated rows get equal results; other columns are ignored.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeloom.llm.tables import compute_columns
from storeloom.llm.words import mix, texts, window_hashes

ORDER = 4
TRAINING_TEXTS = 1000
LEAST_TEXTS = 50
UNKNOWN = "und"
SPACE = 32

# Letters of a text that are judged at once.
PIECE_LETTERS = 100_000


@cache
def _letters() -> np.ndarray:
    return np.fromiter(map(str.isalpha, map(chr, range(0x110000))), bool, 0x110000)


def letter_codes(data: bytes) -> np.ndarray:
    """Lower-case letters of a text as code points, with one space for whatever stands between them."""
    codes = np.frombuffer(data.decode().lower().encode("utf-32-le"), np.uint32)
    letters = _letters()[codes]
    if not letters.any():
        return codes[:0]
    after_letter = np.append(True, letters[:-1])
    return np.append(np.uint32(SPACE), np.where(letters, codes, np.uint32(SPACE))[letters | after_letter])


@dataclass
class Level:
    """N-grams of one length: their hashes, sorted, and log probabilities; the same for their contexts' weights."""

    hashes: np.ndarray
    log_probability: np.ndarray
    contexts: np.ndarray
    log_weight: np.ndarray


@dataclass
class Model:
    """Levels from single letters up, one column per language, and each language's calibration."""

    languages: list[str]
    levels: list[Level]
    log_unseen: np.ndarray
    sharpness: float
    limits: np.ndarray

    def entropies(self, data: bytes) -> np.ndarray | None:
        """Nats per letter under each language's model; none for a text without letters."""
        codes = letter_codes(data)
        if not len(codes):
            return None
        hashes = mix(codes.astype(np.uint64) + np.uint64(1))
        # Each piece begins with the letters that the last one ended with, as contexts.
        pieces = range(1, len(codes), PIECE_LETTERS)
        total = sum(self._surprise(hashes[max(0, start - len(self.levels) + 1):start + PIECE_LETTERS],
                                   min(start, len(self.levels) - 1)) for start in pieces)
        return total / (len(codes) - 1)

    def _surprise(self, hashes: np.ndarray, start: int) -> np.ndarray:
        """Nats of the letters from ``start`` on under each language's model."""
        total = np.zeros(len(self.languages))
        ends = np.arange(start, len(hashes))
        weight = np.zeros((len(ends), len(self.languages)))
        for length in range(len(self.levels), 0, -1):
            level, long_enough = self.levels[length - 1], ends >= length - 1
            found = np.zeros(len(ends), bool)
            grams = window_hashes(hashes, length)
            at = _find(level.hashes, grams[ends[long_enough] - length + 1])
            found[long_enough] = at >= 0
            total += weight[found].sum(0) + level.log_probability[at[at >= 0]].sum(0)
            if length > 1:
                contexts = window_hashes(hashes, length - 1)
                missed = long_enough & ~found
                known = _find(level.contexts, contexts[ends[missed] - length + 1])
                weight[np.flatnonzero(missed)[known >= 0]] += level.log_weight[known[known >= 0]]
            ends, weight = ends[~found], weight[~found]
        return -(total + weight.sum(0) + len(ends) * self.log_unseen)

    def predict(self, data: bytes) -> tuple[str, float, bool]:
        """Language, score, and whether the text is as predictable as that language's texts are."""
        entropies = self.entropies(data) if self.languages else None
        if entropies is None:
            return UNKNOWN, 0.0, False
        best = int(np.argmin(entropies))
        score = 1 / np.exp(self.sharpness * (entropies[best] - entropies)).sum()
        return self.languages[best], float(score), bool(entropies[best] <= self.limits[best])


def _find(sorted_hashes: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Positions of hashes in a sorted array, -1 where missing."""
    if not len(sorted_hashes):
        return np.full(len(wanted), -1)
    at = np.minimum(np.searchsorted(sorted_hashes, wanted), len(sorted_hashes) - 1)
    return np.where(sorted_hashes[at] == wanted, at, -1)


def _hash_grams(grams: list[str]) -> np.ndarray:
    """Hashes of equally long strings, as ``Model.entropies`` makes them."""
    if not grams or not grams[0]:
        return np.zeros(len(grams), np.uint64)
    codes = np.frombuffer("".join(grams).encode("utf-32-le"), np.uint32)
    width = len(grams[0])
    return window_hashes(mix(codes.astype(np.uint64) + np.uint64(1)), width)[::width]


def fit(counts: dict[str, dict[str, int]], order: int = ORDER) -> Model:
    """Models from each language's counts of ``order``-letter strings, not yet calibrated."""
    languages = sorted(counts)
    if not languages:
        return Model([], [], np.empty(0), 1.0, np.empty(0))
    # By length: how often a string occurs, or for shorter ones, after how many different letters.
    tables = [{order: counts[language]} for language in languages]
    for table in tables:
        for length in range(order - 1, 0, -1):
            table[length] = Counter(gram[1:] for gram in table[length + 1])
    alphabet = len({gram for table in tables for gram in table[1]}) + 1
    levels, shorter = [], defaultdict(lambda: np.full(len(languages), 1 / alphabet))
    for length in range(1, order + 1):
        grams = sorted({gram for table in tables for gram in table[length]})
        contexts = sorted({gram[:-1] for gram in grams})
        row, context_row = ({gram: i for i, gram in enumerate(names)} for names in (grams, contexts))
        above, weight = np.zeros((len(grams), len(languages))), np.ones((len(contexts), len(languages)))
        for column, table in enumerate(tables):
            own = table[length]
            places = np.array([row[gram] for gram in own], np.int64)
            number = np.fromiter(own.values(), float, len(own))
            context = np.array([context_row[gram[:-1]] for gram in own], np.int64)
            once, twice = (number == 1).sum(), (number == 2).sum()
            discount = once / (once + 2 * twice) if once and twice else 0.5
            total = np.bincount(context, number, len(contexts))
            kinds = np.bincount(context, minlength=len(contexts))
            above[places, column] = (number - discount) / total[context]
            weight[total > 0, column] = (discount * kinds / np.maximum(total, 1))[total > 0]
        probability = above + weight[[context_row[gram[:-1]] for gram in grams]] * np.array(
            [shorter[gram[1:]] for gram in grams])
        shorter = dict(zip(grams, probability))
        by_hash, context_hash = _hash_grams(grams), _hash_grams(contexts)
        ranks, context_ranks = np.argsort(by_hash), np.argsort(context_hash)
        levels.append(Level(by_hash[ranks], np.log(probability[ranks]), context_hash[context_ranks],
                            np.log(weight[context_ranks])))
    unseen = levels[0].log_weight[0] - np.log(alphabet)
    return Model(languages, levels, unseen, 1.0, np.full(len(languages), np.inf))


def _calibrate(model: Model, samples: list[tuple[str, list[float]]]) -> None:
    """Set the score's sharpness to the likeliest of a grid, and each language's limit above nearly all its texts."""
    samples = [(model.languages.index(language), entropies) for language, entropies in samples
               if language in model.languages]
    if not samples:
        return
    truth, entropies = np.array([s[0] for s in samples]), np.array([s[1] for s in samples])
    excess = entropies - entropies[np.arange(len(truth)), truth][:, None]
    model.sharpness = min((2.0 ** power for power in range(-2, 7)),
                          key=lambda sharpness: np.log(np.exp(-sharpness * excess).sum(1)).mean())
    for column in range(len(model.languages)):
        if (truth == column).any():
            model.limits[column] = 1.1 * np.quantile(entropies[truth == column, column], 0.99)


def train(labelled: DataFrame, order: int = ORDER, training_texts: int = TRAINING_TEXTS) -> Model:
    """Learn from ``text`` and ``lang``, using about ``training_texts`` texts per language, drawn by ``doc_id``."""
    labelled = labelled.where("doc_id IS NOT NULL AND text IS NOT NULL AND lang IS NOT NULL").select(
        "doc_id", "text", "lang")
    sizes = labelled.groupBy("lang").agg(F.count("*").alias("texts"))
    drawn = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) * F.col("texts") < F.lit(1_000_000 * training_texts)
    sample = labelled.join(F.broadcast(sizes), "lang").where(drawn).select("lang", "text", (
        (F.col("texts") >= LEAST_TEXTS) & (F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(5)) == 0)).alias("held_back"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, Counter] = defaultdict(Counter)
        for batch in batches:
            for language, data in zip(batch.column(0).to_pylist(), texts(batch.column(1))):
                letters = letter_codes(data).tobytes().decode("utf-32-le")
                found[language].update(letters[i:i + order] for i in range(len(letters) - order + 1))
        for language, grams in found.items():
            yield pa.RecordBatch.from_arrays([pa.array([language] * len(grams), pa.string()),
                                              pa.array(grams.keys(), pa.string()),
                                              pa.array(grams.values(), pa.int64())], names=["lang", "gram", "number"])

    counts: dict[str, dict[str, int]] = defaultdict(dict)
    grams = (sample.where("NOT held_back").select("lang", "text")
             .mapInArrow(count, "lang string, gram string, number long").groupBy("lang", "gram").agg(F.sum("number")))
    for language, gram, number in grams.toLocalIterator():
        counts[language][gram] = number
    model = fit(counts, order)
    if model.languages:
        def measure(batch: pa.RecordBatch) -> list[pa.Array]:
            return [pa.array([model.entropies(data) for data in texts(batch.column("text"))],
                             pa.list_(pa.float64()))]

        held_back = compute_columns(sample.where("held_back"), ["lang"], "entropies array<double>", measure)
        _calibrate(model, [(row.lang, row.entropies) for row in held_back.where("entropies IS NOT NULL").collect()])
    return model


def identify(docs: DataFrame, keep: list[str], model: Model) -> DataFrame:
    """The columns in ``keep`` with ``lang_pred``, ``score`` (0 to 1) and ``accepted``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        found = [shared.value.predict(data) for data in texts(batch.column("text"))]
        return [pa.array([row[i] for row in found], kind)
                for i, kind in enumerate((pa.string(), pa.float64(), pa.bool_()))]

    return compute_columns(docs, keep, "lang_pred string, score double, accepted boolean", compute)
