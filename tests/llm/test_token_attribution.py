"""Section counts against placing each token by hand."""

import pytest
from pyspark.sql import functions as F

from blotter.llm.token_attribution import attribute, section_tokens


def test_lines_add_up_to_the_whole(odd_docs, vocabulary, tokenizer):
    for rule in ("first", "share"):
        for row in odd_docs.select("text", section_tokens(F.col("text"), vocabulary, rule=rule).alias("t")).collect():
            assert row.t.n_tokens == len(tokenizer.encode_ordinary(row.text or ""))
            assert sum(s.tokens for s in row.t.sections) == pytest.approx(row.t.n_tokens)
            assert "".join(row.text[s.start : s.end] for s in row.t.sections) == (row.text or "") if row.text else not row.t.sections


def test_very_long_white_space(vocabulary):
    """Texts on which the tokenizer library runs out of stack."""
    text = "start\n" + " " * 2_000_000 + "\nend"
    total, lines = attribute(text, None, vocabulary, "first")
    assert [line[:2] for line in lines] == [(0, 6), (6, 2_000_007), (2_000_007, len(text))]
    assert sum(line[2] for line in lines) == total and total > 5


def test_tokens_across_a_border(spark, vocabulary, tokenizer):
    text = "naïve heading and body"
    tokens = [tokenizer.decode_single_token_bytes(i) for i in tokenizer.encode_ordinary(text)]
    cut = 9
    border, at, first, share = len(text[:cut].encode()), 0, 0, 0.0
    for token in tokens:
        first += at < border
        share += min(max(border - at, 0), len(token)) / len(token)
        at += len(token)
    df = spark.createDataFrame([(text, [(0, cut), (cut, len(text))])], "text string, spans array<struct<start: int, end: int>>")
    for rule, wanted in (("first", first), ("share", share)):
        found = df.select(section_tokens(F.col("text"), vocabulary, F.col("spans"), rule).alias("t")).first().t
        assert [s.tokens for s in found.sections] == pytest.approx([wanted, len(tokens) - wanted])
