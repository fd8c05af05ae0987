"""Measures against direct counts; cut-offs keep their promise and need enough labels."""

import math
import random
from fractions import Fraction

from pyspark.sql import functions as F

from blotter.llm.quality_rules import CUTOFFS, ERROR, MAX_FALSE_REJECTION, binomial_tail, controlled_cutoffs, judged, measured


def brute(text):
    words = (text or "").encode().split()
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    repeated = {i + k for i, window in enumerate(windows) if windows.count(window) > 1 for k in range(8)}
    lines = [line for line in (text or "").encode().split(b"\n") if line.split()]
    return len(words), sum(len(w.decode()) for w in words), sum((text or "").count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(repeated)


def test_measures(odd_docs):
    short = odd_docs.where("length(text) < 5000 or text is null")
    for row in measured(short).collect():
        q = row.quality
        assert (q.n_words, q.word_chars, q.n_symbols, q.n_dup_lines, q.n_repeat_words) == brute(row.text)
        assert q.base_failed == (q.n_words < 20 or 100 * q.n_repeat_words > 30 * q.n_words)


def test_binomial_tail():
    assert abs(binomial_tail(0, 100, 0.02) - 0.98**100) < 1e-12
    assert abs(binomial_tail(2, 10, 0.5) - 56 / 1024) < 1e-12


def test_cutoff_needs_labels_and_spares_good_rows(spark):
    draw = random.Random(2)
    rows = [("big", draw.random() * 0.9, True) for _ in range(2000)] + [("big", 5.0, False)] * 50
    rows += [("small", draw.random() * 0.9, True) for _ in range(50)] + [("small", 5.0, False)] * 5
    found = controlled_cutoffs(spark.createDataFrame(rows, "stratum string, badness double, good boolean"))
    assert found == {"big": 4.0}


def test_cutoffs_equal_exact_tests_of_each(spark):
    """Every cut-off of every stratum is tried with exact fractions, and the best that holds is taken."""
    draw = random.Random(3)
    rows = [(name, round(draw.expovariate(rate), 3), draw.random() < good) for name, rate, good in (("a", 3, 0.9), ("b", 5, 0.7), (None, 9, 0.8)) for _ in range(900)]
    rows += [(name, draw.uniform(2, 7), False) for name in ("a", "b", None) for _ in range(80)]
    wanted = {}
    for name in ("a", "b", None):
        good, bad = ([badness for own, badness, fine in rows if own == name and fine is wanted_label] for wanted_label in (True, False))
        safe = []
        for cutoff in CUTOFFS:
            lost = sum(badness > cutoff for badness in good)
            rate = Fraction(MAX_FALSE_REJECTION)
            tail = sum(math.comb(len(good), k) * rate**k * (1 - rate) ** (len(good) - k) for k in range(lost + 1))
            if tail <= ERROR / (3 * len(CUTOFFS)):
                safe.append((sum(badness > cutoff for badness in bad) - lost, cutoff))
        if safe:
            wanted[name] = max(safe)[1]
    assert wanted and controlled_cutoffs(spark.createDataFrame(rows, "stratum string, badness double, good boolean")) == wanted


def test_verdicts_on_odd_rows(spark, odd_docs):
    labels = spark.createDataFrame([(1, 1), (1, 0), (None, 1), (6, None)], "doc_id long, quality int")
    found = judged(odd_docs, labels)
    assert found.columns == [*odd_docs.columns, "quality", "kept"]
    assert found.count() == odd_docs.count()
    assert found.where(F.col("quality.base_failed") & F.col("kept")).count() == 0
    assert judged(odd_docs.limit(0), labels.limit(0)).collect() == []
