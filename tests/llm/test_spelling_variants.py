"""Counts, near words and forms against comparing all pairs of words."""

import random
import re
from collections import Counter

import pytest

from blotter.llm import spelling_variants as sv


def near(a, b):
    """Whether one inserted, deleted or replaced character turns a into b."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def brute(counts, ratio=5):
    out = {}
    for word, n in counts.items():
        own = [(-counts[other], other) for other in counts if near(word, other)]
        form = min(own) if own and -min(own)[0] >= ratio * n else None
        out[word] = (n, len(own), form and form[1], form and -form[0])
    roots = {}
    for word in out:
        root = word
        while out[root][2]:
            root = out[root][2]
        roots[word] = root
    return sorted((word, *own, roots[word]) for word, own in out.items())


def check(spark, counts):
    found = sv.spelling_variants(spark.createDataFrame(list(counts.items()), "word string, n long").repartition(3))
    assert found.columns == ["word", "n", "n_near", "form", "form_n", "root"]
    assert sorted(map(tuple, found.collect())) == brute(counts)
    return found


def slips(draw, word, letters="abcé"):
    at, char = draw.randrange(len(word)), draw.choice(letters)
    return draw.choice([word[:at] + word[at + 1 :], word[:at] + char + word[at:], word[:at] + char + word[at + 1 :]])


def made_up_words(draw, n, letters="abcé"):
    words = {}
    for _ in range(n):
        word, count = "".join(draw.choices(letters, k=draw.randint(7, 14))), 10 ** draw.randint(2, 6)
        for _ in range(draw.randint(1, 6)):
            words.setdefault(word, count)
            word, count = slips(draw, word), max(5, count // draw.choice([1, 5, 8]))
    return {word: count for word, count in words.items() if len(word) >= 6}


def test_equals_all_pairs(spark):
    counts = made_up_words(random.Random(1), 250)
    counts |= {"x" * 4000: 50, "x" * 4001: 5, "x" * 3999 + "y": 5, "aaaaaa": 9, "aaaaaaa": 9, "aaaaaaaa": 45}
    assert max(len(row[2] and row[-1] or "") for row in check(spark, counts).collect()) > 6


def test_many_words_under_one_key(spark, monkeypatch):
    monkeypatch.setattr(sv, "BLOCK", 16)
    monkeypatch.setattr(sv, "GROUP_ROWS", 500)
    draw = random.Random(2)
    check(spark, {"begin" + "".join(draw.choices("abcdefgh", k=3)) + "end": draw.choice([5, 6, 40]) for _ in range(300)})


def test_no_words(spark):
    check(spark, {})
    check(spark, {"single": 5})


@pytest.mark.parametrize("counted", [500_000, 3])
def test_word_counts(spark, odd_docs, monkeypatch, counted):
    monkeypatch.setattr(sv, "COUNTED", counted)
    wanted = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), run) for row in odd_docs.collect() for run in re.findall("[A-Za-zÀ-ÿ]+", row.text or ""))
    found = sv.word_counts(odd_docs, min_chars=4, min_count=2).collect()
    assert {row.word: row.n for row in found} == {word: n for word, n in wanted.items() if len(word) >= 4 and n >= 2}
    assert len(found) > 5
