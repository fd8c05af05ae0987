"""Encoding equals the tokenizer library's on odd and random texts; decoding gives the text back."""

import base64
import random

import tiktoken
from pyspark.sql import functions as F

from blotter.llm import byte_bpe


def test_ids_equal_the_library_and_decode_to_the_text(odd_docs, vocabulary, tokenizer):
    ids = odd_docs.select("text", byte_bpe.encode(F.col("text"), vocabulary).alias("ids"))
    for row in ids.select("*", byte_bpe.decode(F.col("ids"), vocabulary).cast("string").alias("back")).collect():
        assert row.ids == tokenizer.encode_ordinary(row.text or "")
        assert row.back == (row.text or "")


def ids_of(texts, vocabulary):
    return [memoryview(ids).cast("i").tolist() for ids in byte_bpe.codec(vocabulary).encode(texts)]


def test_random_texts(vocabulary, tokenizer):
    parts = ["a", "the", "'s", "'re", " ", "  ", "\n", "\t", "\x85", "\x1c", "\u3000", "\xa0", "é", "漢", "1", "²", "!", "...", "😀", "ing", "_"]
    draw = random.Random(3)
    texts = ["".join(draw.choices(parts, k=draw.randint(0, 12))) for _ in range(3000)]
    assert ids_of(texts, vocabulary) == [tokenizer.encode_ordinary(text) for text in texts]


def test_long_pre_tokens(vocabulary, tokenizer):
    texts = ["".join(random.Random(5).choices("abcdeing", k=200_000)), "a" * 100_001, "-=" * 30_000, "month" * 200_000, "st" * 20_000]
    assert ids_of(texts, vocabulary) == [tokenizer.encode_ordinary(text) for text in texts]


def test_two_million_spaces(vocabulary):
    """The library itself runs out of stack on this text."""
    ids, ending = ids_of([" " * 2_000_000, " x"], vocabulary)
    tokens = byte_bpe.token_bytes(vocabulary).take(ids).to_pylist()
    assert b"".join(tokens) == b" " * 2_000_000
    assert ids_of([" " * 2_000_001 + "x"], vocabulary) == [ids + ending]


def test_long_and_short_pre_tokens_merge_alike(vocabulary, tokenizer, monkeypatch):
    monkeypatch.setattr(byte_bpe, "LONG", 2)
    draw = random.Random(7)
    texts = ["".join(draw.choices(["month", "st", "the", "ab", "a", "éà", "tion", "--"], k=draw.randint(1, 60))) for _ in range(500)]
    assert ids_of(texts, vocabulary) == [tokenizer.encode_ordinary(text) for text in texts]


def test_merged_token_that_joins_at_a_lower_rank():
    """In this made-up vocabulary ``aba`` ranks below ``ab``, so the first merge changes the next one's turn."""
    tokens = [bytes([byte]) for byte in range(256)] + [b"aba", b"ab", b"abab"]
    made_up = b"\n".join(base64.b64encode(token) + b" %d" % rank for rank, token in enumerate(tokens))
    reference = tiktoken.Encoding("made up", pat_str=r"\w+", mergeable_ranks={token: rank for rank, token in enumerate(tokens)}, special_tokens={})
    texts = ["ababab", "abababab", "babaabab", "aababbab"]
    assert ids_of(texts, made_up) == [reference.encode_ordinary(text) for text in texts]


def test_empty_table(odd_docs, vocabulary):
    assert odd_docs.limit(0).select(byte_bpe.encode(F.col("text"), vocabulary).alias("ids")).collect() == []


def test_round_trip_equals_encoding_then_decoding(odd_docs, vocabulary, tokenizer):
    coded = odd_docs.select("text", byte_bpe.round_trip(F.col("text"), vocabulary).alias("coded"))
    for row in coded.collect():
        assert row.coded.ids == tokenizer.encode_ordinary(row.text or "")
        assert bytes(row.coded.decoded).decode() == (row.text or "")
