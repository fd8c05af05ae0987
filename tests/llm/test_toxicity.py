"""Held-out accuracy on made-up texts with made-up insults."""

import random

from blotter.llm.toxicity import fit, toxicity


def test_held_out_texts(spark, odd_docs):
    draw = random.Random(8)
    plain, insults = [f"plain{i}" for i in range(500)], ["blorgo", "snarfle", "drumbo", "quelzo"]

    def row(i):
        toxic = int(i % 5 == 0)
        words = draw.choices(plain, k=50)
        for _ in range(toxic * draw.randint(1, 3)):
            words.insert(draw.randrange(50), draw.choice(insults) + draw.choice(["", "ing", "heit", "s,"]))
        return i, " ".join(words), toxic

    docs = spark.createDataFrame([row(i) for i in range(1500)], "doc_id long, text string, toxic int")
    classifier = fit(docs.select("doc_id", "text"), docs.where("doc_id < 900").select("doc_id", "toxic"))
    scored = docs.where("doc_id >= 900").select("toxic", toxicity("text", classifier).alias("score")).collect()
    assert sum((r.score >= 0.7) == r.toxic for r in scored) >= 0.98 * len(scored)
    odd = odd_docs.select(toxicity("text", classifier).alias("score")).collect()
    assert all(0 <= r.score < 0.7 for r in odd)


def test_no_labels(odd_docs, spark):
    classifier = fit(odd_docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert len({r.score for r in odd_docs.select(toxicity("text", classifier).alias("score")).collect()}) == 1
