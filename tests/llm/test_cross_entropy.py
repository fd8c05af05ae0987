"""Texts like the target score lower than others; losses are exact; odd rows have defined scores."""

import math
import random
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from blotter.llm import cross_entropy
from blotter.llm.cross_entropy import PRIOR, cross_entropy_difference
from blotter.llm.words import map_arrow


def test_separates_unseen_texts(spark):
    draw = random.Random(4)

    def text(words):
        return " ".join(draw.choice(words) for _ in range(60))

    target, other = [f"t{i}" for i in range(80)], [f"o{i}" for i in range(80)]
    rows = [(i, text(target if i % 4 == 0 else other), i % 4 == 0) for i in range(600)]
    df = spark.createDataFrame(rows, "doc_id long, text string, like boolean")
    found = cross_entropy_difference(df.withColumn("target", F.when(F.col("doc_id") < 400, F.col("like"))))
    unseen = found.where("doc_id >= 400").join(df, "doc_id").groupBy("like").agg(F.min("difference").alias("low"), F.max("difference").alias("high"))
    ranges = {row.like: row for row in unseen.collect()}
    assert ranges[True].high < ranges[False].low


def expected_losses(rows):
    """Both losses a word of every text, from plain counts of its words and pairs."""
    texts = {key: (text.split(), target) for key, text, target in rows}
    size = len({word for words, _ in texts.values() for word in words})
    found = {key: [] for key in texts}
    for counted in ((True,), (True, False)):
        chosen = [words for words, target in texts.values() if target in counted]
        singles = Counter(word for words in chosen for word in words)
        pairs = Counter(pair for words in chosen for pair in zip(words, words[1:], strict=False))
        total = sum(singles.values()) + size
        for key, (words, _) in texts.items():
            loss = 0.0
            for before, word in zip([None, *words], words, strict=False):
                context = singles[before] if before else 0
                loss -= math.log((pairs[before, word] + PRIOR * (singles[word] + 1) / total) / (context + PRIOR))
            found[key].append(loss / len(words))
    return found


@pytest.mark.parametrize("heavy", [cross_entropy.HEAVY, 3])
def test_every_word_and_pair_has_its_own_count(spark, monkeypatch, heavy):
    monkeypatch.setattr(cross_entropy, "BUCKET_WORDS", 20_000)
    monkeypatch.setattr(cross_entropy, "HEAVY", heavy)
    draw = random.Random(5)
    rows = []
    for i in range(500):
        words = [f"w{int(draw.paretovariate(0.4)) % 400_000}" for _ in range(draw.randint(1, 400))]
        rows.append((i, " ".join(words), draw.choice([True, False, False, None])))
    expected = expected_losses(rows)
    found = cross_entropy_difference(spark.createDataFrame(rows, "doc_id long, text string, target boolean").repartition(3)).collect()
    assert len(found) == len(rows)
    for row in found:
        assert [row.target_loss, row.background_loss] == pytest.approx(expected[row.doc_id], abs=1e-9)


def test_no_bucket_overflows_with_one_more_frequent_word(spark, monkeypatch):
    """One word more is common than those whose pairs go to every task."""
    monkeypatch.setattr(cross_entropy, "BUCKET_WORDS", 100)
    monkeypatch.setattr(cross_entropy, "HEAVY", 50)
    draw, words = random.Random(6), [f"w{i}" for i in range(cross_entropy.FREQUENT + 1)] * 150
    draw.shuffle(words)
    rows = [(i, bytearray(" ".join(words[i * 500 : i * 500 + 500]).encode()), 1) for i in range(len(words) // 500 + 1)]
    texts = spark.createDataFrame(rows, "key long, text binary, mark int")
    common, n_words = cross_entropy._common(texts)
    fields = [("bucket", pa.int64()), ("chunk", pa.int64()), ("rows", pa.int64()), ("data", pa.binary()), ("keys", pa.list_(pa.int64()))]
    deal = cross_entropy._deal(spark.sparkContext.broadcast(common), n_words // 100 + 1, pa.schema(fields))
    dealt = map_arrow(texts, deal, "bucket long, chunk long, rows long, data binary, keys array<long>").where("keys is null")
    assert len(common.heavy) == 1 and 150 < dealt.agg(F.sum("rows")).first()[0]
    assert dealt.groupBy("bucket").agg(F.sum("rows").alias("rows")).agg(F.max("rows")).first()[0] < 200


def test_odd_rows(odd_docs):
    marked = odd_docs.withColumn("target", F.lit(False))
    found = cross_entropy_difference(marked).collect()
    lengths = Counter((row.doc_id, len((row.text or "").encode().split())) for row in odd_docs.collect())
    assert Counter((row.doc_id, row.n_words) for row in found) == lengths
    assert all(row.difference == 0 for row in found if not row.n_words)
    assert cross_entropy_difference(marked.limit(0)).collect() == []
