"""Words that differ by one typing slip, grouped under their common spelling.

Two words are near if one inserted, deleted or replaced character turns one into the
other. Words lie as padded rows of code points in matrices, and blocks of rows are
compared with each other: two words are near exactly if their common beginning and
common end together are at least one character short of the longer word.

Only words that share all but a few neighbouring characters meet. A word is cut in
parts of up to ``PART`` characters, and for each part everything outside it is a key; a slip
lies in one part, so both words have that part's key. A pair is reported for the part
where its common beginning ends and for no other. Keys with more than ``BLOCK`` words are
dealt over several blocks, and each pair of blocks is compared on its own.

Counting collapses a word to one row per task before anything moves, so frequent words
cost no more than others. Null and empty texts have no words. Equal counts are decided
by code-point order.
"""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm.words import map_arrow, map_groups
from blotter.storage import stored

#: Words are runs of ASCII letters and of the letters of Western European languages.
RUNS = re.compile("[A-Za-z\u00C0-\u00FF]+")
#: Characters of a word that one key leaves out, and the most keys that a long word is given.
PART, MOST_PARTS = 3, 8
#: Words of a key that are compared with each other in one place.
BLOCK = 512
#: Different words that a task counts before it hands them on.
COUNTED = 100_000
#: Keyed words for each group of a shuffle, and matrix cells compared at once.
GROUP_ROWS = 100_000
CELLS = 1 << 22


def _count(batches):
    counts: Counter = Counter()

    def found() -> pa.RecordBatch:
        lowered: Counter = Counter()
        for word, n in counts.items():
            lowered[word.encode().lower()] += n
        counts.clear()
        return pa.RecordBatch.from_arrays([pa.array(lowered.keys(), pa.binary()).cast(pa.string()), pa.array(lowered.values(), pa.int64())], names=["word", "n"])

    for batch in batches:
        for text in batch["text"]:
            counts.update(map(re.Match.group, RUNS.finditer(text.as_py())))
            if len(counts) > COUNTED:
                yield found()
    yield found()


def word_counts(docs: DataFrame, text: str = "text", min_chars: int = 6, min_count: int = 5) -> DataFrame:
    """``word`` (A-Z lower-cased) and ``n``, its occurrences in all texts, for words with enough of both."""
    texts = docs.where(F.col(text).isNotNull()).select(F.col(text).alias("text"))
    counted = map_arrow(texts, _count, "word string, n long").where(F.length("word") >= min_chars)
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def _cuts(size: int) -> list[int]:
    """Where the parts of a word of ``size`` characters begin, and its end."""
    parts = min(math.ceil(size / PART), MOST_PARTS)
    return [size * part // parts for part in range(parts + 1)]


def _keys(word: str):
    """For each part: the size of the shorter word of a pair, the part's number and the key of what is outside it."""
    for size in (len(word), len(word) - 1):
        cuts = _cuts(size)
        for part, (start, end) in enumerate(zip(cuts, cuts[1:], strict=False)):
            outside = f"{size} {part} {word[:start]} {word[len(word) - size + end :]}"
            yield size, part, xxhash.xxh3_64_intdigest(outside.encode()) - (1 << 63)


def _keyed(batches):
    for batch in batches:
        rows = [(i, *own) for i, word in enumerate(batch["word"]) for own in _keys(word.as_py())]
        if rows:
            at, size, part, key = map(np.array, zip(*rows, strict=True))
            own = batch.take(pa.array(at))
            columns = [own["word"], own["n"], pa.array(size, pa.int32()), pa.array(part, pa.int32()), pa.array(key, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=["word", "n", "size", "part", "key"])


def _matrix(words: list[str], width: int) -> np.ndarray:
    """Code points of each word in a row, padded with zeros."""
    return np.array(words, f"<U{width}").view(np.uint32).reshape(len(words), width)


def _common(matrix: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """How many characters the rows ``left`` and ``right`` share before the first difference."""
    step = max(1, CELLS // matrix.shape[1])
    parts = [(matrix[left[at : at + step]] != matrix[right[at : at + step]]).argmax(axis=1) for at in range(0, len(left), step)]
    return np.concatenate(parts)


def _near_rows(words: list[str], size: int, part: np.ndarray, tile: np.ndarray, block: np.ndarray, mixed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of near words among rows sorted by tile, the shorter word having ``size`` characters."""
    starts, ends = _matrix(words, size + 1), _matrix([word[::-1] for word in words], size + 1)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    cuts = np.array(_cuts(size))
    last = np.searchsorted(tile, tile, "right")
    pairs, rows, shift = [], np.arange(len(words)), 1
    # The rows are compared with themselves one further down each time, as long as a tile goes on.
    while len(rows := rows[rows + shift < last[rows]]):
        left, right = rows, rows + shift
        wanted = (np.minimum(lengths[left], lengths[right]) == size) & (~mixed[left] | (block[left] != block[right]))
        left, right = left[wanted], right[wanted]
        if len(left):
            before, after = _common(starts, left, right), _common(ends, left, right)
            near = before + after >= np.maximum(lengths[left], lengths[right]) - 1
            near &= np.minimum(cuts.searchsorted(before, "right") - 1, len(cuts) - 2) == part[left]
            pairs.append((left[near], right[near]))
        shift += 1
    if not pairs:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return np.concatenate([left for left, _ in pairs]), np.concatenate([right for _, right in pairs])


def _compared(table: pa.Table) -> pa.Table:
    """Near words of a group of tiles, each pair both ways round."""
    size, part, key, low, high, block = (table[name].to_numpy() for name in ("size", "part", "key", "low", "high", "block"))
    order = np.lexsort((high, low, key, size))
    found = []
    edges = np.flatnonzero(np.diff(size[order], prepend=-1, append=-1))
    changed = np.zeros(len(order), bool)
    for column in (key, low, high):
        changed |= np.diff(column[order], prepend=column[order[:1]]) != 0
    tile = np.cumsum(changed)
    for start, end in zip(edges, edges[1:], strict=False):
        rows = order[start:end]
        words = table["word"].take(pa.array(rows)).to_pylist()
        left, right = _near_rows(words, int(size[rows[0]]), part[rows], tile[start:end], block[rows], low[rows] != high[rows])
        found += [np.stack([rows[left], rows[right]]), np.stack([rows[right], rows[left]])]
    one, other = np.concatenate(found, axis=1)
    near = table.take(pa.array(other))
    return pa.table([table["word"].take(pa.array(one)), near["word"], near["n"]], names=["word", "near", "near_n"])


def near_words(words: DataFrame) -> DataFrame:
    """``word``, ``near`` and ``near_n`` for every two of the different ``words`` (word, n) that one slip tells apart."""
    keyed = stored(map_arrow(words.select("word", "n"), _keyed, "word string, n long, size int, part int, key long"), "keyed_words")
    # Few keys have so many words; written down first, they can go to the others' tasks instead of the other way round.
    sizes = stored(keyed.groupBy("key").agg(F.count("*").alias("words")).where(F.col("words") > BLOCK), "large_keys")
    blocks = F.coalesce(F.ceil(F.col("words") / BLOCK), F.lit(1))
    dealt = (
        keyed.join(sizes, "key", "left")
        .withColumn("block", F.pmod(F.xxhash64("word"), blocks).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), (blocks - 1).cast("int"))))
        .select("word", "n", "size", "part", "key", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    )
    groups = keyed.count() // GROUP_ROWS + 1
    return map_groups(dealt.withColumn("group", F.pmod(F.xxhash64("key", "low", "high"), F.lit(groups))), "group", _compared, "word string, near string, near_n long")


def _roots(hung: DataFrame) -> DataFrame:
    """``word`` and the ``root`` its forms lead to, from ``word`` and ``form``; each round doubles the steps taken."""
    roots = stored(hung.select("word", F.col("form").alias("root")), "spelling_roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = stored(roots.join(further, "root", "left").select("word", "root", "next"), "spelling_roots")
        if joined.where("next is not null").isEmpty():
            return roots
        roots = joined.select("word", F.coalesce("next", "root").alias("root"))


def spelling_variants(words: DataFrame, ratio: int = 5) -> DataFrame:
    """``word``, ``n``, ``n_near``, ``form``, ``form_n`` and ``root`` for every row of ``words`` (word, n).

    ``form`` is the most frequent near word if it is at least ``ratio`` times as frequent;
    ``root`` is where following forms ends, the word itself if it has none.
    """
    words = stored(words.select("word", "n"), "counted_words")
    best = F.min(F.struct((-F.col("near_n")).alias("rank"), "near")).alias("best")
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best)
    is_form = -F.col("best.rank") >= ratio * F.col("n")
    formed = stored(
        words.join(near, "word", "left").select(
            "word",
            "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(is_form, F.col("best.near")).alias("form"),
            F.when(is_form, -F.col("best.rank")).alias("form_n"),
        ),
        "spelling_forms",
    )
    return formed.join(_roots(formed.where("form is not null")), "word", "left").withColumn("root", F.coalesce("root", "word"))
