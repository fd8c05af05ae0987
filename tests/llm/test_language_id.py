"""Held-out accuracy on made-up languages, odd texts, and slices against whole texts."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from blotter.llm import language_id
from blotter.llm.language_id import Model, fit, language

#: Made-up languages: each builds its words from syllables, some of which they share.
SYLLABLES = {"aa": "ka to mi re sa nu", "bb": "sch ein ge ung re sa", "cc": "ção nh ei ou to mi", "dd": "вра со ни та ре му"}


def text_in(lang, draw, n_words):
    return " ".join("".join(draw.choices(SYLLABLES[lang].split(), k=draw.randint(1, 4))) for _ in range(n_words)).capitalize() + "."


@pytest.fixture(scope="module")
def model(spark):
    draw = random.Random(5)
    rows = [(text_in(lang, draw, draw.randint(3, 60)), lang) for lang in SYLLABLES for _ in range(60 if lang == "dd" else 150)]
    rows += [(None, "aa"), ("", "bb"), ("123 !", "zz"), ("no language", None)] + [rows[0]] * 300
    return fit(spark.createDataFrame(rows, "text string, lang string").repartition(4))


def test_held_out_accuracy(spark, model):
    draw = random.Random(6)
    assert model.languages == sorted(SYLLABLES)
    assert (model.weights != 0).mean() < 0.1
    rows = [(text_in(lang, draw, n), lang) for lang in SYLLABLES for n in range(4, 54)]
    found = spark.createDataFrame(rows, "text string, lang string").select("lang", language(F.col("text"), model).alias("own")).collect()
    assert np.mean([row.lang == row.own.lang for row in found]) >= 0.98
    assert all(0.25 <= row.own.score <= 1 for row in found)


def test_odd_texts(spark, odd_texts, model):
    rows = [(i, text) for i, text in enumerate([*odd_texts, "42 ... ²", "ß", "漢字"])]
    found = spark.createDataFrame(rows, "i long, text string").select("i", "text", language(F.col("text"), model).alias("own")).collect()
    assert len(found) == len(rows)
    for row in found:
        if any(char.isalpha() for char in row.text or ""):
            assert row.own.lang in model.languages and 0 <= row.own.score <= 1
        else:
            assert (row.own.lang, row.own.score) == ("und", 0.0)


def test_nothing_to_learn_from(spark):
    df = spark.createDataFrame([("some text", None)], "text string, lang string")
    assert df.select(language(F.col("text"), fit(df)).alias("own")).first().own.asDict() == {"lang": "und", "score": 0.0}
    assert df.limit(0).select(language(F.col("text"), fit(df.limit(0)))).collect() == []


def test_slices_equal_whole_texts(monkeypatch):
    draw = np.random.default_rng(1)
    weights = draw.normal(size=(language_id.FEATURES + 1, 3)).astype(np.float32)
    weights[-1] = 0
    model = Model(["a", "b", "c"], weights, np.zeros(3), 1.0)
    texts = ["short", "", "  many   spaces ", "Ein längerer Text, der über mehrere Schnitte geht. " * 9, "x"]
    whole = language_id._odds(texts, model)
    assert np.allclose(whole[3], language_id._odds([texts[3]], model)[0])
    found = language_id._counted(texts[3])
    monkeypatch.setattr(language_id, "CHUNK", 7)
    assert np.allclose(language_id._odds(texts, model), whole)
    assert all(map(np.array_equal, language_id._counted(texts[3]), found))
