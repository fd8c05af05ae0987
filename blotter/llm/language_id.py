"""The language of a text by a sparse linear classifier over character n-grams.

A text is lower-cased, everything but letters becomes a space, and runs of one to
``LONGEST`` characters are hashed to ``FEATURES`` numbers. A feature's value is its share of
the text's n-grams times its inverse document frequency, counted over all labelled
texts. A multinomial logistic regression with elastic-net penalties learns from a
bounded sample of them by following the regularised leader: most weights stay exactly
zero. A part of the sample that it doesn't learn from then sets the temperature at
which its probabilities fit best.

The sample has at most ``MAX_TEXTS`` texts for each language, none longer than
``LONGEST_SAMPLED`` characters and none twice. Everything else covers all texts whole; long
ones are read in slices, at about 8 bytes a character.

Null texts and texts without a letter have the language ``und`` and the score 0, as have
all texts if there was nothing to learn from. Labelled texts that are null, have no
letter or have no language don't count.
"""

from __future__ import annotations

import math
import sys
import unicodedata
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.llm.words import arrow_udf, map_arrow
from blotter.storage import stored

UNKNOWN = "und"
LONGEST = 3
BITS = 16
FEATURES = 1 << BITS
#: What the learner may read, by language.
MAX_TEXTS = 1_000
LONGEST_SAMPLED = 50_000
#: Every so many texts of the sample one is kept for the temperature.
HELD_BACK = 5
EPOCHS = 5
#: Step size and its slow start, and the penalties on weights and on their squares.
ALPHA, BETA, L1, L2 = 0.5, 1.0, 0.02, 0.01
#: Brings feature values of common texts near a length of one.
SCALE = 10.0
#: Characters whose n-grams are handled at once in a task.
CHUNK = 1 << 19
SPACE = 32


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Every code point's lower-case letter, or a space if it is none."""
    table = np.full(sys.maxunicode + 1, SPACE, np.uint32)
    for code in range(sys.maxunicode + 1):
        if unicodedata.category(chr(code))[0] in "LM":
            table[code] = ord(chr(code).lower()[0])
    return table


def _grams(letters: np.ndarray, start: int, end: int) -> np.ndarray:
    """Features of the n-grams that start from ``start`` to ``end``, one row for each length.

    Those that start with two spaces, or are a space, have the number ``FEATURES``.
    """
    own = letters[start : end + LONGEST - 1]
    own = np.append(own, np.full(end - start + LONGEST - 1 - len(own), SPACE, np.uint32))
    n = end - start
    found, mixed = np.empty((LONGEST, n), np.int32), np.zeros(n, np.uint32)
    nothing = own[:n] == SPACE
    for length in range(LONGEST):
        mixed = (mixed ^ own[length : length + n]) * np.uint32(0x9E3779B1)
        mixed ^= mixed >> np.uint32(15)
        found[length] = np.where(nothing, FEATURES, mixed & np.uint32(FEATURES - 1))
        if not length:
            nothing = nothing & (own[1 : n + 1] == SPACE)
    return found


def _groups(texts: pa.Array):
    """Texts in order, in lists of about ``CHUNK`` characters."""
    group, size = [], 0
    for text in texts:
        group.append(text.as_py())
        size += len(group[-1])
        if size >= CHUNK:
            yield group
            group, size = [], 0
    if group:
        yield group


def _laid_out(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The letters of all texts in a row, each between two spaces, and where each starts."""
    letters = _letters()[np.frombuffer("".join(f" {text} " for text in texts).encode("utf-32-le", "surrogatepass"), np.uint32)]
    return letters, np.cumsum([0, *(len(text) + 2 for text in texts)])


def _counted(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The features of a text and how often each occurs."""
    letters, _ = _laid_out([text])
    counts = np.zeros(FEATURES + 1, np.int64)
    for start in range(0, len(letters), CHUNK):
        counts += np.bincount(_grams(letters, start, min(start + CHUNK, len(letters))).ravel(), minlength=FEATURES + 1)
    found = np.flatnonzero(counts[:FEATURES])
    return found, counts[found]


def _document_frequencies(batches):
    total = np.zeros(FEATURES + 1, np.int64)
    for batch in batches:
        for text in batch["text"].to_pylist():
            letters, _ = _laid_out([text])
            seen = np.zeros(FEATURES + 1, bool)
            for start in range(0, len(letters), CHUNK):
                seen[_grams(letters, start, min(start + CHUNK, len(letters)))] = True
            total += seen
    found = np.flatnonzero(total[:FEATURES])
    yield pa.RecordBatch.from_arrays([pa.array(found.astype(np.int32)), pa.array(total[found])], names=["feature", "texts"])


def _sampled(batches):
    for batch in batches:
        found = [_counted(text) for text in batch["text"].to_pylist()]
        columns = [pa.array([own[i] for own in found], pa.list_(pa.int32())) for i in (0, 1)]
        yield pa.RecordBatch.from_arrays([batch["lang"], batch["draw"], *columns], names=["lang", "draw", "features", "counts"])


@dataclass
class Model:
    """What tells languages apart; ``weights`` has a row for each feature and a last one of zeros."""

    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray
    temperature: float


class Learner:
    """Multinomial logistic regression that follows the regularised leader, one text at a time."""

    def __init__(self, n_languages: int):
        self.z = np.zeros((FEATURES + 1, n_languages))
        self.n = np.zeros((FEATURES + 1, n_languages))

    def weights(self, at=slice(None)) -> np.ndarray:
        """Weights of features; the last feature, the bias, has no penalty on its size."""
        z = self.z[at]
        return -np.sign(z) * np.maximum(np.abs(z) - L1, 0) / ((BETA + np.sqrt(self.n[at])) / ALPHA + L2)

    def learn(self, at: np.ndarray, values: np.ndarray, language: int) -> None:
        weights = self.weights(at)
        error = softmax(values @ weights)
        error[language] -= 1
        slope = values[:, None] * error
        n = self.n[at]
        more = n + slope**2
        self.z[at] += slope - (np.sqrt(more) - np.sqrt(n)) / ALPHA * weights
        self.n[at] = more


def softmax(odds: np.ndarray) -> np.ndarray:
    raised = np.exp(odds - odds.max(axis=-1, keepdims=True))
    return raised / raised.sum(axis=-1, keepdims=True)


def best_temperature(odds: np.ndarray, languages: np.ndarray) -> float:
    """The divisor of the odds at which the true languages are likeliest."""

    def loss(power: float) -> float:
        return -np.log(softmax(odds / math.exp(power))[np.arange(len(odds)), languages] + 1e-12).mean()

    return math.exp(min(np.linspace(-3, 3, 121), key=loss)) if len(odds) else 1.0


def fit(labelled: DataFrame, text: str = "text", lang: str = "lang") -> Model:
    """Learn from labelled texts."""
    rows = labelled.where(F.col(text).rlike(r"\p{L}") & F.col(lang).isNotNull()).select(F.col(text).alias("text"), F.col(lang).alias("lang"))
    sizes = {row.lang: row["count"] for row in rows.groupBy("lang").count().collect()}
    names, n_texts = sorted(sizes), sum(sizes.values())
    if not names:
        return Model([], np.zeros((FEATURES + 1, 0), np.float32), np.zeros(0), 1.0)
    counted = map_arrow(rows.select("text"), _document_frequencies, "feature int, texts long").groupBy("feature").agg(F.sum("texts").alias("texts")).toArrow()
    inverse = np.zeros(FEATURES)
    inverse[counted["feature"].to_numpy()] = np.log((1 + n_texts) / (1 + counted["texts"].to_numpy())) + 1

    # Draws of 31 bits that take about twice the texts needed; copies share a draw and count once.
    draw = F.xxhash64("text").bitwiseAND(F.lit((1 << 31) - 1))
    limits = F.create_map(*[F.lit(x) for name in names for x in (name, int(min(1.0, 2 * MAX_TEXTS / sizes[name]) * (1 << 31)))])
    drawn = rows.where(F.length("text") <= LONGEST_SAMPLED).where(draw < limits[F.col("lang")]).withColumn("draw", draw).dropDuplicates(["lang", "draw"])
    first = Window.partitionBy("lang").orderBy("draw")
    chosen = stored(drawn, "language_sample").withColumn("place", F.row_number().over(first)).where(F.col("place") <= MAX_TEXTS)
    sample = map_arrow(chosen.select("lang", "text", "draw"), _sampled, "lang string, draw long, features array<int>, counts array<int>").toArrow().sort_by([("draw", "ascending"), ("lang", "ascending")])
    return _learned(sample, inverse, names)


def _learned(sample: pa.Table, inverse: np.ndarray, names: list[str]) -> Model:
    """A model of the sampled texts, its temperature set by those held back."""
    texts = []
    for lang, at, counts in zip(*(sample[name] for name in ("lang", "features", "counts")), strict=True):
        at, counts = at.values.to_numpy(), counts.values.to_numpy()
        values = SCALE * counts / counts.sum() * inverse[at]
        texts.append((np.append(at, FEATURES), np.append(values, 1.0), names.index(lang.as_py())))
    learner = Learner(len(names))
    kept = [text for i, text in enumerate(texts) if i % HELD_BACK]
    for _ in range(EPOCHS):
        for at, values, language in kept:
            learner.learn(at, values, language)
    weights = learner.weights()
    odds = np.array([values @ weights[at] for at, values, _ in texts[::HELD_BACK]])
    temperature = best_temperature(odds, np.array([language for *_, language in texts[::HELD_BACK]], np.int64))
    weights[:FEATURES] *= SCALE * inverse[:, None]
    bias = weights[FEATURES].copy()
    weights[FEATURES] = 0
    return Model(names, weights.astype(np.float32), bias, temperature)


def _odds(texts: list[str], model: Model) -> np.ndarray:
    letters, edges = _laid_out(texts)
    sums, counts = np.zeros((len(texts), len(model.languages))), np.zeros(len(texts))
    for start in range(0, len(letters), CHUNK):
        end = min(start + CHUNK, len(letters))
        grams = _grams(letters, start, end)
        first, last = edges.searchsorted(start, "right") - 1, edges.searchsorted(end)
        borders = np.maximum(edges[first:last] - start, 0)
        sums[first:last] += np.add.reduceat(sum(model.weights.take(own, axis=0) for own in grams), borders, axis=0)
        counts[first:last] += np.add.reduceat((grams < FEATURES).sum(0), borders)
    return sums / np.maximum(counts, 1)[:, None] + model.bias


def language(text: Column, model: Model) -> Column:
    """A struct of each text's likeliest ``lang`` and its ``score``, the probability given to it."""
    unknown = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"))
    if not model.languages:
        return unknown
    shared = SparkSession.active().sparkContext.broadcast(model)

    @arrow_udf("struct<lang: string, score: double>")
    def likeliest(texts: pa.Array) -> pa.Array:
        own = shared.value
        names, scores = [], []
        for group in _groups(texts):
            chances = softmax(_odds(group, own) / own.temperature)
            names += [own.languages[i] for i in chances.argmax(axis=1)]
            scores += chances.max(axis=1).tolist()
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())], names=["lang", "score"])

    return F.when(text.rlike(r"\p{L}"), likeliest(F.coalesce(text, F.lit("")))).otherwise(unknown)
