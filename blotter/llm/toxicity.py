"""Toxicity scores learned from many weak voters.

Voters come from the data and from form. A bounded sample of labelled documents
shows which words, and which beginnings of words, occur almost only in toxic
texts; each is a lexicon voter. Pattern voters look at form: several different
lexicon terms in one text, shouting, or none of all that.

A generative label model, which starts from the labels and then goes by the votes alone,
estimates how often each voter fires on toxic and on clean texts. Voters that repeat each other (a word and its own
beginning) are found by the correlation left once the label is known, and share
one vote. The model's posterior for each text, not the label, then trains a
linear classifier over the votes, which scores every document.

Only texts are inputs of a score. Repeated rows score alike, and a long text takes about ten
times its size in one task. Null and empty texts fire no lexicon voter and get
the lowest score. Without toxic examples the classifier knows no terms and gives
every text the same low score.
"""

from __future__ import annotations

import math
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.llm.words import arrow_udf, map_arrow, utf8

#: Labelled documents used for fitting, at most, by label.
MAX_TOXIC, MAX_CLEAN = 5_000, 10_000
#: Lexicon voters, at most, and what a term needs to become one; precision is for equally many texts of either label.
MAX_TERMS = 400
MIN_TOXIC_DOCS = 4
MIN_PRECISION = 0.99
PREFIXES = (4, 5, 6)
PATTERNS = ("one_term", "two_terms", "three_terms", "shouting")
PUNCTUATION = ".,;:!?\"'()[]{}*#$%&|<>-_"
#: Words whose voters a worker remembers.
REMEMBERED = 1 << 19


def terms(word: bytes) -> list[str]:
    """The word, marked as whole, and its beginnings."""
    plain = word.decode(errors="replace").lower().strip(PUNCTUATION)
    return [f"{plain}."] * bool(plain) + [plain[:size] for size in PREFIXES if len(plain) > size]


class _Voters(dict):
    """Lexicon voters by word, found out when a word is first seen."""

    def __init__(self, lexicon: list[str]):
        self.places = {term: i for i, term in enumerate(lexicon)}

    def __missing__(self, word: bytes) -> tuple[int, ...]:
        found = tuple(self.places[term] for term in terms(word) if term in self.places)
        if len(self) < REMEMBERED:
            self[word] = found
        return found


def votes(text: bytes, voters: _Voters) -> list[int]:
    """The voters that fire on a text: lexicon terms first, then ``PATTERNS``."""
    fired = list(filter(None, map(voters.__getitem__, set(text.lower().split()))))
    n, shouts = len(voters.places), text.count(b"!!") * 5 > text.count(b" ") + 1
    forms = [len(fired) >= 1, len(fired) >= 2, len(fired) >= 3, shouts]
    return sorted(set().union(*fired)) + [n + i for i, form in enumerate(forms) if form]


@dataclass
class Classifier:
    """Weights of the lexicon and pattern voters."""

    lexicon: list[str]
    weights: np.ndarray
    bias: float


def _term_counts(batches):
    for batch in batches:
        counts = Counter(), Counter()
        for text, toxic in zip(batch["text"].to_pylist(), batch["toxic"].to_pylist(), strict=True):
            counts[toxic].update({term for word in set(text.lower().split()) for term in terms(word)})
        found = list(counts[0] | counts[1])
        columns = [pa.array([counts[label][term] for term in found], pa.int64()) for label in (0, 1)]
        yield pa.RecordBatch.from_arrays([pa.array(found, pa.string()), *columns], names=["term", "clean", "toxic"])


def label_model(fired: np.ndarray, start: np.ndarray, rounds: int = 15) -> np.ndarray:
    """Posterior probability of label 1 per row of a 0/1 vote matrix.

    ``start`` is a first guess per row. In each round the voters' firing rates
    under either label are estimated from the posterior, and the correlation that
    the label leaves between voters says how many of them say the same.
    """
    posterior = np.clip(start.astype(float), 0.05, 0.95)
    for _ in range(rounds):
        weight = np.stack([1 - posterior, posterior])
        rates = (weight @ fired + 0.1) / (weight.sum(1, keepdims=True) + 1.0)
        residual = fired - posterior[:, None] * rates[1] - (1 - posterior[:, None]) * rates[0]
        spread = residual.T @ residual / len(fired)
        scale = np.sqrt(np.diag(spread)) + 1e-9
        repeats = np.clip(spread / scale / scale[:, None], 0, 1)
        share = 1 / np.maximum((repeats * (repeats > 0.2)).sum(0), 1)
        on, off = np.log(rates[1] / rates[0]), np.log((1 - rates[1]) / (1 - rates[0]))
        prior = math.log((posterior.sum() + 0.5) / ((1 - posterior).sum() + 0.5))
        odds = prior + fired @ (share * (on - off)) + (share * off).sum()
        posterior = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return posterior


def _linear(fired: np.ndarray, target: np.ndarray, decay: float = 1e-3, rounds: int = 400) -> tuple[np.ndarray, float]:
    """Logistic regression on probabilities, by accelerated gradient steps."""
    inputs = np.hstack([fired, np.ones((len(fired), 1))])
    weights = ahead = np.zeros(inputs.shape[1])
    step = 4 / max((inputs**2).sum(1).mean() * 4, 1)
    for i in range(rounds):
        error = 1 / (1 + np.exp(-np.clip(inputs @ ahead, -30, 30))) - target
        slope = inputs.T @ error / len(target) + decay * np.append(ahead[:-1], 0)
        moved = ahead - step * slope
        ahead, weights = moved + i / (i + 3) * (moved - weights), moved
    return weights[:-1], float(weights[-1])


def fit(docs: DataFrame, labels: DataFrame, text: str = "text", key: str = "doc_id") -> Classifier:
    """Learn from ``labels`` (key, ``toxic`` 0/1), using at most ``MAX_TOXIC`` and ``MAX_CLEAN`` of them."""
    answers = (
        labels.where("toxic in (0, 1)").groupBy(F.col(key).alias("id")).agg(F.min("toxic").alias("toxic"), F.max("toxic").alias("high")).where("toxic = high")
    )
    order = F.xxhash64("id")
    sample = answers.where("toxic = 1").orderBy(order).limit(MAX_TOXIC).union(answers.where("toxic = 0").orderBy(order).limit(MAX_CLEAN))
    rows = docs.select(F.col(key).alias("id"), utf8(text).alias("text")).join(F.broadcast(sample.select("id", F.col("toxic").cast("int"))), "id")
    totals = {row["toxic"]: row["count"] for row in sample.groupBy("toxic").count().collect()}
    toxic_rate = (F.col("toxic") + 0.0) / max(totals.get(1, 0), 1)
    clean_rate = (F.col("clean") + 0.2) / max(totals.get(0, 0), 1)
    counts = map_arrow(rows.select("text", "toxic"), _term_counts, "term string, clean long, toxic long")
    lexicon = [
        row["term"]
        for row in counts.groupBy("term")
        .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
        .where((F.col("toxic") >= MIN_TOXIC_DOCS) & (toxic_rate / (toxic_rate + clean_rate) >= MIN_PRECISION))
        .orderBy(F.desc("toxic"), "clean", "term")
        .limit(MAX_TERMS)
        .collect()
    ]

    n = len(lexicon) + len(PATTERNS)

    def fired(batches):
        voters = _Voters(lexicon)
        for batch in batches:
            found = [votes(value, voters) for value in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.list_(pa.int32())), batch["toxic"]], names=["fired", "toxic"])

    votes_cast = map_arrow(rows.select("text", "toxic"), fired, "fired array<int>, toxic int").toPandas()
    if not lexicon or not len(votes_cast):
        return Classifier([], np.zeros(len(PATTERNS)), -3.0)
    matrix = np.zeros((len(votes_cast), n))
    for i, own in enumerate(votes_cast["fired"]):
        matrix[i, own] = 1
    weights, bias = _linear(matrix, label_model(matrix, votes_cast["toxic"].to_numpy()))
    return Classifier(lexicon, weights, bias)


def toxicity(text: Column | str, classifier: Classifier) -> Column:
    """A score from 0 to 1 for each text; higher means likelier toxic."""

    @arrow_udf("double")
    def scores(texts: pa.Array) -> pa.Array:
        voters, weights = _Voters(classifier.lexicon), classifier.weights
        odds = [classifier.bias + float(weights[votes(value, voters)].sum()) for value in texts.to_pylist()]
        return pa.array(1 / (1 + np.exp(-np.clip(np.array(odds), -30, 30))), pa.float64())

    return scores(utf8(text))
