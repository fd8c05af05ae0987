"""Byte-level BPE encoding and decoding with a bitmap-indexed rank queue.

``encode`` turns a text column into token ids, ``decode`` turns ids back into
bytes; both give what the usual encoders of such rank files give, without
special tokens. ``round_trip`` does both in one Python worker, which takes half the
memory of two.

The bytes of pre-tokens form a linked list. Every adjacent pair whose joined bytes
are a token waits in the bucket of that token's rank. A two-level bitmap marks
the buckets in use, so finding the lowest set bit twice gives the next rank, and
all positions of its bucket merge. Entries whose pair has changed since are
skipped when they surface. A merge costs the same however long a pre-token is, so a
megabyte without a space takes seconds, whatever it holds.

Pre-tokens don't touch each other, so one queue serves all common ones of many texts at
once and merges whole buckets. Those of more than ``LONG`` bytes have a queue of their own,
which merges one position at a time and takes about 200 bytes of memory for each of theirs.

Texts repeat most of their words, so the ids of about ``REMEMBERED`` stretches between
single spaces and pre-tokens are remembered. Beyond that, and with each batch of
rows, memory starts afresh, so idle Python workers hold little.

Null and empty texts have no tokens; null ids decode to no bytes.
"""

from __future__ import annotations

import base64
import heapq
import re
import sys
import unicodedata
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from blotter.llm.words import arrow_udf

#: Stretches and pre-tokens whose ids a worker keeps, about 200 bytes each, and their greatest length.
REMEMBERED = 400_000
LONGEST_REMEMBERED = 100
#: Bytes of a pre-token from which it is merged on its own.
LONG = 1_000
#: Characters encoded at once in a task; a longer text is encoded alone.
GROUP_CHARS = 1_500_000
#: A single space between two other characters always starts a pre-token.
STRETCHES = re.compile(r"(?<=\S)(?= \S)")
#: Ranks per word of the lower bitmap level, as a power of two.
WORD_BITS = 8
LOW_BITS = (1 << WORD_BITS) - 1
#: White space as Unicode defines it.
WHITE_SPACE = "\t\n\v\f\r \x85\xa0  -     　"


def _category(initial: str) -> str:
    """A character-class body with every code point of a general category."""
    ranges, start = [], None
    for code in range(sys.maxunicode + 2):
        inside = code <= sys.maxunicode and unicodedata.category(chr(code))[0] == initial
        if inside and start is None:
            start = code
        elif not inside and start is not None:
            ranges.append(f"\\U{start:08x}-\\U{code - 1:08x}")
            start = None
    return "".join(ranges)


@lru_cache(maxsize=1)
def split_pattern() -> re.Pattern:
    """Contractions, then letters, numbers or signs with one leading space, then white space."""
    letter, number, space = _category("L"), _category("N"), WHITE_SPACE
    return re.compile(
        f"'(?:[stmd]|re|ve|ll)| ?[{letter}]+| ?[{number}]+| ?[^{space}{letter}{number}]+"
        f"|[{space}]+(?![^{space}])|[{space}]+"
    )


def read_ranks(vocabulary: bytes) -> dict[bytes, int]:
    pairs = (line.split() for line in vocabulary.splitlines() if line)
    return {base64.b64decode(token): int(rank) for token, rank in pairs}


class RankQueue:
    """Positions waiting by merge rank, lowest rank first.

    ``buckets`` holds the positions of each rank, ``words`` a bit for each bucket in
    use and ``top`` a bit for each word that isn't zero.
    """

    def __init__(self, n_ranks: int):
        self.buckets: dict[int, list[np.ndarray]] = {}
        self.words = [0] * ((n_ranks >> WORD_BITS) + 1)
        self.top = 0

    def push(self, ranks: np.ndarray, positions: np.ndarray) -> None:
        order = ranks.argsort(kind="stable")
        ranks, positions = ranks[order], positions[order]
        edges = np.flatnonzero(np.diff(ranks, prepend=-1, append=-1))
        for rank, start, end in zip(ranks[edges[:-1]].tolist(), edges.tolist(), edges[1:].tolist(), strict=False):
            bucket = self.buckets.get(rank)
            if bucket is None:
                self.buckets[rank] = [positions[start:end]]
                self.words[rank >> WORD_BITS] |= 1 << (rank & LOW_BITS)
                self.top |= 1 << (rank >> WORD_BITS)
            else:
                bucket.append(positions[start:end])

    def pop(self) -> tuple[int, np.ndarray]:
        """The lowest rank in use and its positions from left to right."""
        word = (self.top & -self.top).bit_length() - 1
        bits = self.words[word]
        rank = (word << WORD_BITS) + (bits & -bits).bit_length() - 1
        self.words[word] = bits & (bits - 1)
        if not self.words[word]:
            self.top &= self.top - 1
        return rank, np.sort(np.concatenate(self.buckets.pop(rank)))


class Joins(dict):
    """Rank of the token that a pair makes, or None, looked up once for each pair that comes up."""

    def __init__(self, pairs: np.ndarray, joined: np.ndarray):
        self.pairs, self.joined = pairs, joined

    def __missing__(self, pair: int) -> int | None:
        at = self.pairs.searchsorted(pair)
        found = self[pair] = int(self.joined[at]) if self.pairs[at] == pair and at < len(self.pairs) - 1 else None
        return found


class Codec:
    """One vocabulary in one Python worker."""

    def __init__(self, vocabulary: bytes):
        self.ranks = read_ranks(vocabulary)
        self.pattern = split_pattern()
        self.none = max(self.ranks.values()) + 1
        self.byte_ids = np.array([self.ranks[bytes([byte])] for byte in range(256)], np.int32)
        joins = {}
        for token, rank in self.ranks.items():
            for cut in range(1, len(token)):
                left, right = self.ranks.get(token[:cut]), self.ranks.get(token[cut:])
                if left is not None and right is not None:
                    joins[left * (self.none + 1) + right] = rank
        # The last key is larger than any pair's, so that every search ends at a key.
        self.pairs = np.array([*sorted(joins), (self.none + 1) ** 2])
        self.joined = np.array([*(joins[pair] for pair in self.pairs[:-1].tolist()), self.none], np.int32)
        left, right = np.divmod(self.pairs[:-1], self.none + 1)
        #: Tokens that can join a neighbour at a lower rank than their own.
        self.early = {int(token) for side in (left, right) for token in side[self.joined[:-1] < side]}
        #: Ids of stretches and of pre-tokens: a pre-token standing alone is a stretch with the same ids.
        self.known: dict[str, bytes] = {}

    def _join_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the token that each pair of tokens makes, ``none`` if there is no such token."""
        wanted = left.astype(np.int64) * (self.none + 1) + right
        at = self.pairs.searchsorted(wanted)
        return np.where(self.pairs[at] == wanted, self.joined[at], np.int32(self.none))

    def merge(self, pieces: list[bytes]) -> list[bytes]:
        """Token ids of pre-tokens, each as packed 32-bit integers.

        The pre-tokens lie one after another in a single linked list, with a
        position that joins nothing before, between and after them.
        """
        none = self.none
        borders = np.cumsum([0] + [len(piece) + 1 for piece in pieces])
        ids = self.byte_ids[np.frombuffer(b"\0".join([b"", *pieces, b""]), np.uint8)]
        ids[borders] = none
        after, before = np.arange(1, len(ids) + 1, dtype=np.int32), np.arange(-1, len(ids) - 1, dtype=np.int32)
        rank_at = np.append(self._join_ranks(ids[:-1], ids[1:]), np.int32(none))
        queue = RankQueue(none)
        waiting = np.flatnonzero(rank_at < none)
        queue.push(rank_at[waiting], waiting)
        while queue.top:
            rank, at = queue.pop()
            at = at[rank_at[at] == rank]
            if len(at) > 1:
                at = self._independent(rank, at, after, borders, queue)
            elif not len(at):
                continue
            gone = after[at]
            end = after[gone]
            ids[at], ids[gone] = rank, none
            after[at], before[end] = end, at
            rank_at[at], rank_at[gone] = -1, none
            left = before[at]
            changed = np.concatenate([at, left[rank_at[left] >= 0]])
            ranks = rank_at[changed] = self._join_ranks(ids[changed], ids[after[changed]])
            found = ranks < none
            queue.push(ranks[found], changed[found])
        alive = ids < none
        ends = (4 * np.cumsum(alive)[borders]).tolist()
        packed = ids[alive].tobytes()
        return [packed[start:end] for start, end in zip(ends, ends[1:], strict=False)]

    def _independent(self, rank: int, at: np.ndarray, after: np.ndarray, borders: np.ndarray, queue: RankQueue) -> np.ndarray:
        """Those of a rank's positions that can merge at once, as if one by one from the left."""
        if rank in self.early:
            # The merged token may join its neighbour before the next position's turn: one for each pre-token.
            owner = borders.searchsorted(at)
            first = np.append(True, owner[1:] != owner[:-1])
            later = at[~first]
            queue.push(np.full(len(later), rank), later)
            return at[first]
        overlaps = np.append(False, after[at[:-1]] == at[1:])
        if not overlaps.any():
            return at
        number = np.arange(len(at))
        start = np.maximum.accumulate(np.where(overlaps, 0, number))
        return at[(number - start) % 2 == 0]

    def merge_long(self, piece: bytes) -> bytes:
        """Token ids of one long pre-token, as packed 32-bit integers.

        Each bucket of the queue is a heap of positions, so that the leftmost comes first.
        """
        none, width, joins = self.none, self.none + 1, Joins(self.pairs, self.joined)
        ids = [*self.byte_ids[np.frombuffer(piece, np.uint8)].tolist(), none]
        n = len(piece)
        after, before = list(range(1, n + 2)), list(range(-1, n))
        buckets: dict[int, list[int]] = {}
        words, top = [0] * ((none >> WORD_BITS) + 1), 0

        for at in range(n):
            rank = joins[ids[at] * width + ids[at + 1]]
            if rank is not None:
                buckets.setdefault(rank, []).append(at)
        for rank in buckets:
            words[rank >> WORD_BITS] |= 1 << (rank & LOW_BITS)
            top |= 1 << (rank >> WORD_BITS)
        while top:
            word = (top & -top).bit_length() - 1
            bits = words[word]
            rank = (word << WORD_BITS) + (bits & -bits).bit_length() - 1
            bucket, lowest = buckets[rank], rank
            # Go on with this bucket until it is empty or a lower rank comes up.
            while bucket and lowest == rank:
                at = heapq.heappop(bucket)
                gone = after[at]
                if ids[at] == none or joins[ids[at] * width + ids[gone]] != rank:
                    continue
                end = after[gone]
                ids[at], ids[gone] = rank, none
                after[at] = end
                if end <= n:
                    before[end] = at
                for left, right in ((before[at], at), (at, end)):
                    if left < 0 or right >= n:
                        continue
                    new = joins[ids[left] * width + ids[right]]
                    if new is None:
                        continue
                    waiting = buckets.setdefault(new, [])
                    heapq.heappush(waiting, left)
                    words[new >> WORD_BITS] |= 1 << (new & LOW_BITS)
                    top |= 1 << (new >> WORD_BITS)
                    lowest = min(lowest, new)
            if not bucket:
                words[word] &= ~(1 << (rank & LOW_BITS))
                if not words[word]:
                    top &= ~(1 << word)
        return np.array([token for token in ids if token != none], np.int32).tobytes()

    def _learn(self, stretches: set[str]) -> list[str]:
        """Encode stretches of text that aren't known yet; returns what is too long to remember."""
        pieces, cut = set(), {}
        for stretch in stretches:
            own = self.pattern.findall(stretch)
            pieces.update(own)
            if len(own) != 1:
                cut[stretch] = own
        unmerged, long = [], []
        for piece in pieces.difference(self.known):
            own = piece.encode()
            rank = self.ranks.get(own)
            if rank is not None:
                self.known[piece] = rank.to_bytes(4, sys.byteorder)
            elif len(own) <= LONG:
                unmerged.append(piece)
            else:
                self.known[piece] = self.merge_long(own)
                long.append(piece)
        self.known.update(zip(unmerged, self.merge([piece.encode() for piece in unmerged]), strict=True))
        for stretch, own in cut.items():
            self.known[stretch] = b"".join(map(self.known.__getitem__, own))
        return [part for parts in (unmerged, long, cut) for part in parts if len(part) > LONGEST_REMEMBERED]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of whole texts, each as packed 32-bit integers."""
        stretches = [STRETCHES.split(text) for text in texts]
        new = set().union(*stretches).difference(self.known)
        too_long = self._learn(new) if new else []
        out = [b"".join(map(self.known.__getitem__, own)) for own in stretches]
        if len(self.known) > REMEMBERED:
            self.known.clear()
        for part in too_long:
            self.known.pop(part, None)
        return out


def _groups(texts: pa.Array):
    """The texts in order, in lists of about ``GROUP_CHARS`` characters."""
    group, size = [], 0
    for text in texts:
        group.append(text.as_py() or "")
        size += len(group[-1])
        if size >= GROUP_CHARS:
            yield group
            group, size = [], 0
    yield group


@lru_cache(maxsize=2)
def codec(vocabulary: bytes) -> Codec:
    return Codec(vocabulary)


@lru_cache(maxsize=2)
def token_bytes(vocabulary: bytes) -> pa.Array:
    """The bytes of each token, by id."""
    tokens = {rank: token for token, rank in read_ranks(vocabulary).items()}
    return pa.array([tokens.get(rank, b"") for rank in range(max(tokens) + 1)], pa.binary())


def token_ids(texts: pa.Array, vocabulary: bytes) -> pa.Array:
    """Token ids of each text, as a list array."""
    own = codec(vocabulary)
    packed = [ids for group in _groups(texts) for ids in own.encode(group)]
    own.known.clear()
    ends = np.cumsum([0] + [len(ids) // 4 for ids in packed], dtype=np.int32)
    values = np.frombuffer(b"".join(packed), dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(values))


def _bytes(lists: pa.Array, vocabulary: bytes) -> pa.Array:
    tokens = token_bytes(vocabulary).take(lists.flatten())
    starts = np.frombuffer(tokens.buffers()[1], np.int32, len(tokens) + 1) if len(tokens) else np.zeros(1, np.int32)
    ends = np.cumsum([0, *lists.value_lengths().fill_null(0).to_pylist()])
    return pa.Array.from_buffers(pa.binary(), len(lists), [None, pa.py_buffer(starts[ends].tobytes()), tokens.buffers()[2] or pa.py_buffer(b"")])


def encode(text: Column, vocabulary: bytes) -> Column:
    """Token ids (array of int) of a text column, by the ranks of a vocabulary file."""
    # Unless marked so, a plan that uses the ids twice would encode every text twice.
    return arrow_udf("array<int>")(lambda texts: token_ids(texts, vocabulary)).asNondeterministic()(text)


def decode(ids: Column, vocabulary: bytes) -> Column:
    """The bytes that token ids stand for; cast to string for UTF-8 text."""
    return arrow_udf("binary")(lambda lists: _bytes(lists, vocabulary))(ids)


def round_trip(text: Column, vocabulary: bytes) -> Column:
    """A struct of a text's token ``ids`` and ``decoded``, the bytes that these stand for."""

    def coded(texts: pa.Array) -> pa.Array:
        ids = token_ids(texts, vocabulary)
        return pa.StructArray.from_arrays([ids, _bytes(ids, vocabulary)], names=["ids", "decoded"])

    return arrow_udf("struct<ids: array<int>, decoded: binary>")(coded).asNondeterministic()(text)
