"""Quality rules whose cut-offs keep a promised share of good documents.

Every text gets plain measures (words, symbols, repeated lines and words,
exclamation marks, capitals). Texts that are too short or mostly repetition
fail outright. For the rest, each measure is divided by a nominal limit and the
largest of these ratios is the document's ``badness``.

How much badness is too much is decided per stratum on labelled documents.
For each candidate cut-off the good documents above it are counted; the exact
binomial tail says how likely so few would be if the true rate of false
rejection were ``MAX_FALSE_REJECTION``. The error budget ``ERROR`` is shared
equally by all cut-offs of all strata (Bonferroni), so with probability
``1 - ERROR`` every accepted cut-off keeps the promise. Of these, the one that
rejects most bad documents net of good ones is used, and among equals the mildest. A stratum with
too few labels to prove anything has no cut-off and keeps its documents.

Null and empty texts have no words and fail. Documents labelled twice with
different answers don't count. A null stratum is a stratum of its own; strata should be
few, such as languages, since their cut-offs are part of the plan. Repeated rows are judged
each, and an empty table stays empty. Columns named ``quality`` and ``kept`` are replaced. A
long text takes about 20 times its size in one task.
"""

from __future__ import annotations

import math

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm.line_dedup import CONTINUATION
from blotter.llm.words import arrow_udf, utf8

SYMBOLS = b"#*$%&|<>"
MIN_WORDS = 20
WINDOW = 8
MAX_REPEATED_PERCENT = 30
MAX_FALSE_REJECTION = 0.02
ERROR = 0.05
#: Candidate cut-offs for the largest ratio of a measure to its nominal limit.
CUTOFFS = (0.5, 0.75, 1.0, 1.5, 2.0, 3.0, 4.0, 6.0)

MEASURES = {
    "n_words": "long",
    "word_chars": "long",
    "n_symbols": "long",
    "n_dup_lines": "long",
    "n_repeat_words": "long",
    "n_lines": "long",
    "n_marks": "long",
    "n_capitals": "long",
}
QUALITY = f"struct<{', '.join(f'{name}: {kind}' for name, kind in MEASURES.items())}>"


def _repeated_words(words: list[bytes]) -> int:
    """Words that lie in a window of ``WINDOW`` words found twice or more."""
    windows = list(zip(*(words[i:] for i in range(WINDOW)), strict=False))
    if len(set(windows)) == len(windows):
        return 0
    seen, repeated = set(), set()
    for window in windows:
        (repeated if window in seen else seen).add(window)
    covered = end = 0
    for start, window in enumerate(windows):
        if window in repeated:
            covered += start + WINDOW - max(start, end)
            end = start + WINDOW
    return covered


def _measure(text: bytes) -> tuple[int, ...]:
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (
        len(words),
        len(b"".join(words).translate(None, CONTINUATION)),
        len(text) - len(text.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
        _repeated_words(words),
        len(lines),
        text.count(b"!"),
        len(text) - len(text.translate(None, b"ABCDEFGHIJKLMNOPQRSTUVWXYZ")),
    )


def _measures(texts: pa.Array) -> pa.Array:
    rows = [_measure(text) for text in texts.to_pylist()]
    columns = zip(*rows, strict=True) if rows else [()] * len(MEASURES)
    return pa.StructArray.from_arrays([pa.array(column, pa.int64()) for column in columns], names=list(MEASURES))


def measured(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the struct ``quality``: all measures, ``base_failed`` and ``badness``."""
    m = {name: F.col(f"quality.{name}") for name in MEASURES}
    words, lines = F.greatest(m["n_words"], F.lit(1)), F.greatest(m["n_lines"], F.lit(1))
    ratios = (
        m["n_symbols"] / words / 0.1,
        m["n_marks"] / words / 0.2,
        m["n_dup_lines"] / lines / 0.3,
        m["n_repeat_words"] / words / 0.2,
        m["n_capitals"] / F.greatest(m["word_chars"], F.lit(1)) / 0.3,
    )
    failed = (m["n_words"] < MIN_WORDS) | (100 * m["n_repeat_words"] > MAX_REPEATED_PERCENT * m["n_words"])
    return docs.withColumn("quality", arrow_udf(QUALITY)(_measures)(utf8(docs[text]))).withColumn(
        "quality", F.struct("quality.*", failed.alias("base_failed"), F.greatest(*ratios).alias("badness"))
    )


def binomial_tail(successes: int, trials: int, rate: float) -> float:
    """Probability of at most ``successes`` in ``trials`` draws that succeed at ``rate``."""
    total = 0.0
    for k in range(successes + 1):
        ways = math.lgamma(trials + 1) - math.lgamma(k + 1) - math.lgamma(trials - k + 1)
        total += math.exp(ways + k * math.log(rate) + (trials - k) * math.log1p(-rate))
        if k > trials * rate and total > 0.5:
            break
    return min(total, 1.0)


def controlled_cutoffs(scored: DataFrame, max_false_rejection: float = MAX_FALSE_REJECTION, error: float = ERROR) -> dict:
    """Cut-off by stratum, from rows of ``stratum``, ``badness`` and ``good`` (boolean)."""
    above = [
        F.count_if((F.col("good") == wanted) & (F.col("badness") > cutoff)).alias(f"{name}{i}")
        for i, cutoff in enumerate(CUTOFFS)
        for name, wanted in (("good", True), ("bad", False))
    ]
    counts = scored.groupBy("stratum").agg(F.count_if("good").alias("all_good"), *above).collect()
    allowed = error / max(1, len(counts) * len(CUTOFFS))
    chosen = {}
    for row in counts:
        safe = [
            (row[f"bad{i}"] - row[f"good{i}"], cutoff)
            for i, cutoff in enumerate(CUTOFFS)
            if row["all_good"] and binomial_tail(row[f"good{i}"], row["all_good"], max_false_rejection) <= allowed
        ]
        if safe:
            chosen[row["stratum"]] = max(safe)[1]
    return chosen


def judged(docs: DataFrame, labels: DataFrame, text: str = "text", key: str = "doc_id", stratum: str = "lang") -> DataFrame:
    """``docs`` with the struct ``quality`` and ``kept``; ``labels`` has the key and ``quality`` 1 (good) or 0."""
    answers = (
        labels.where(F.col("quality").isNotNull())
        .groupBy(F.col(key).alias("id"))
        .agg(F.min("quality").alias("low"), F.max("quality").alias("high"))
        .where("low = high")
        .select("id", (F.col("low") == 1).alias("good"))
    )
    own = measured(docs.select(F.col(key).alias("id"), F.col(stratum).alias("stratum"), F.col(text).alias("text")), "text")
    scored = own.where("not quality.base_failed").select("id", "stratum", "quality.badness").join(answers, "id")
    cutoffs = controlled_cutoffs(scored)
    cutoff = F.lit(float("inf"))
    for value, limit in cutoffs.items():
        cutoff = F.when(docs[stratum].eqNullSafe(F.lit(value)), limit).otherwise(cutoff)
    marked = measured(docs, text)
    return marked.withColumn("kept", ~F.col("quality.base_failed") & (F.col("quality.badness") <= cutoff))
