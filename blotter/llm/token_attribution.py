"""Token counts of a document's sections from one encoding of the whole text.

Encoding sections one by one miscounts, since a token may cross their border. So
each text is encoded whole, the bytes of its tokens give every token's place, and
an interval join of the sorted token and section spans counts the tokens of each
section. Tokens that cross a border go by one of two rules: ``first`` gives such a
token to the section that holds its first byte, ``share`` splits it by the bytes
that lie in each.

Sections are spans of characters and may leave gaps, but must not overlap. Without
given sections, each line with its line feed is one. Null and empty texts have
no tokens and no sections.

Texts with very long runs of white space, which the tokenizer library can't cut, are
encoded by ``byte_bpe``, with the same tokens. A long text takes about 50 bytes of memory a
character.
"""

from __future__ import annotations

import base64
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from blotter.llm.byte_bpe import token_ids
from blotter.llm.words import arrow_udf

RULES = ("first", "share")
#: How these vocabularies cut a text into pre-tokens.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: White space on which the tokenizer library may run out of stack.
LONG_SPACE = re.compile(r"\s{10000}")


@lru_cache(maxsize=2)
def _encoder(vocabulary: bytes):
    """The encoder and the number of bytes of each token."""
    import tiktoken

    ranks = {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in vocabulary.splitlines() if line)}
    lengths = np.zeros(max(ranks.values()) + 1, np.int64)
    for token, rank in ranks.items():
        lengths[rank] = len(token)
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}), lengths


def attribute(text: str, spans: list[tuple[int, int]] | None, vocabulary: bytes, rule: str) -> tuple[int, list[tuple[int, int, float]]]:
    """All tokens of a text, and start, end and tokens of each span of characters."""
    encoder, lengths = _encoder(vocabulary)
    ids = token_ids(pa.array([text]), vocabulary).values if LONG_SPACE.search(text) else encoder.encode_ordinary(text)
    ends = np.cumsum(lengths[ids])
    size = np.fromiter(map(len, map(str.encode, text)), np.int64, len(text)) if not text.isascii() else np.ones(len(text), np.int64)
    at = np.concatenate([[0], np.cumsum(size)])
    if spans is None:
        breaks = [0, *(i + 1 for i, char in enumerate(text) if char == "\n")]
        spans = list(zip(breaks, [*breaks[1:], len(text)], strict=True))
        if spans[-1][0] == spans[-1][1]:
            spans.pop()
    starts, stops = (at[np.clip(np.array([span[i] for span in spans], np.int64), 0, len(text))] for i in (0, 1))
    if rule == "first":
        begins = np.concatenate([[0], ends[:-1]])
        counts = np.searchsorted(begins, stops) - np.searchsorted(begins, starts)
    else:
        known, number = np.concatenate([[0], ends]), np.arange(len(ends) + 1)
        counts = np.interp(stops, known, number) - np.interp(starts, known, number)
    return len(ends), [(*span, float(count)) for span, count in zip(spans, counts, strict=True)]


def section_tokens(text: Column, vocabulary: bytes, sections: Column | None = None, rule: str = "first") -> Column:
    """A struct of ``n_tokens`` and ``sections``: start, end and tokens of each.

    ``sections`` is an array of structs ``start`` and ``end`` in characters.
    """
    if rule not in RULES:
        raise ValueError(f"rule must be one of {RULES}")

    @arrow_udf("struct<n_tokens: long, sections: array<struct<start: int, end: int, tokens: double>>>")
    def counted(texts: pa.Array, spans: pa.Array) -> pa.Array:
        totals, begins, stops, tokens, offsets = [], [], [], [], [0]
        for value, own in zip(texts.to_pylist(), spans.to_pylist(), strict=True):
            given = None if own is None else [(span["start"], span["end"]) for span in own]
            total, found = attribute(value, given, vocabulary, rule) if value else (0, [])
            totals.append(total)
            offsets.append(offsets[-1] + len(found))
            for start, end, count in found:
                begins.append(start)
                stops.append(end)
                tokens.append(count)
        parts = pa.StructArray.from_arrays(
            [pa.array(begins, pa.int32()), pa.array(stops, pa.int32()), pa.array(tokens, pa.float64())], names=["start", "end", "tokens"]
        )
        lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), parts)
        return pa.StructArray.from_arrays([pa.array(totals, pa.int64()), lists], names=["n_tokens", "sections"])

    none = F.lit(None).cast("array<struct<start: int, end: int>>")
    return counted(F.coalesce(text, F.lit("")), none if sections is None else sections)
