"""Benchmark passages inside training documents, found by spaced-seed hashing.

Words are runs of letters and digits, lower-cased. A seed is a fixed mask over
consecutive words; it hashes the words at its ``1`` positions and ignores those
at its ``0`` positions, so a replaced word under a ``0`` changes nothing. Every
position of every document and benchmark item is hashed by every seed, and
equal hashes put an item next to the document's words at that offset.

Hashes travel alone, without the words around them. Hits are gathered by text, item and
offset, so a copied passage is one candidate however long it is, and each is then
verified there. A matching word adds one, another word takes
two away, and the best stretch of the aligned words must reach ``MIN_SCORE``; an
item is also found if ``MIN_SHARE`` of its words match. Wherever the other words of such
an item are, one of the seeds misses them all.

Items with fewer than ``SPAN`` words have seeds of their own length, each of which
leaves out a third of the words, and are found if all words but one match. With fewer
than ``LEAST_TOLERANT`` words all must, as little more than a common phrase is left.
The shortest may be common phrases as they are; ``item_words`` tells them apart.

Null and empty texts hold no passages. Repeated rows give one result per
distinct id and item. Other columns don't matter. A long text or item takes about 100
bytes of memory a word in one task.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.storage import stored

#: Which of several consecutive words each seed reads. The short ones fit between replaced words wherever a fifth is replaced.
SEEDS = ("110110101101", "111010011011", "110010111", "1111011", "11000100111")
#: Words of the shortest items of which a fifth may be replaced, and of those that may have one replaced.
SPAN = 12
LEAST_TOLERANT = 6
MIN_SCORE = 12
MIN_SHARE = 0.8
#: Hashed item positions that go to every task at once; about 60 bytes each in memory.
BROADCAST_ROWS = 1_000_000


def _words(text: str) -> Column:
    return F.array_remove(F.split(F.lower(F.coalesce(F.col(text), F.lit(""))), r"[^\p{L}\p{N}]+"), "")


def _seeded(df: DataFrame, masks: list[str]) -> DataFrame:
    """One row per position and mask, with the mask's hash, for rows with a ``words`` array; the words stay behind."""
    # The outer form keeps the planner from cutting every text twice, once to test for words.
    placed = df.select("*", F.posexplode_outer("words").alias("at", "_word")).where(F.size("words") >= F.col("at") + min(map(len, masks)))
    hashes = [
        F.when(
            F.size("words") >= F.col("at") + len(mask),
            F.xxhash64(F.lit(mask), *[F.get("words", F.col("at") + i) for i, read in enumerate(mask) if read == "1"]),
        )
        for mask in masks
    ]
    kept = [name for name in df.columns if name != "words"]
    return placed.select(*kept, "at", F.explode(F.array(*hashes)).alias("hash")).where("hash is not null")


def _own_masks(size: int) -> list[str]:
    """Masks over all words of a short item: any single word is left out by one of them."""
    if size < LEAST_TOLERANT:
        return ["1" * size]
    return ["".join("0" if i % 3 == left_out else "1" for i in range(size)) for left_out in range(3)]


def _seeded_items(items: DataFrame) -> tuple[DataFrame, list[str]]:
    """Hashed positions of all items, and the masks used: the seeds, and those of each length of short items."""
    size = F.size("words")
    sizes = [row.n for row in items.where((size > 0) & (size < SPAN)).select(size.alias("n")).distinct().orderBy("n").collect()]
    own = {n: _own_masks(n) for n in sizes}
    parts = [_seeded(items.where(size >= SPAN), list(SEEDS)), *[_seeded(items.where(size == n), masks) for n, masks in own.items()]]
    return reduce(DataFrame.union, parts), [*SEEDS, *[mask for masks in own.values() for mask in masks]]


def _best_stretch(equal: Column) -> Column:
    """The largest sum over a stretch of the array: 1 for a match, -2 for another word."""
    start = F.struct(F.lit(0).alias("here"), F.lit(0).alias("best"))

    def step(state: Column, same: Column) -> Column:
        here = F.greatest(F.lit(0), state["here"] + F.when(same, 1).otherwise(-2))
        return F.struct(here.alias("here"), F.greatest(state["best"], here).alias("best"))

    return F.aggregate(equal, start, step, lambda state: state["best"])


def _candidates(texts: DataFrame, items: DataFrame) -> DataFrame:
    """``text_hash`` and ``places``, the items (``item_hash``, ``n`` words) that may lie in the text and their offsets."""
    hashed, masks = _seeded_items(items.select("item_hash", F.size("words").alias("n"), "words").distinct())
    seeds = stored(hashed.withColumnRenamed("at", "item_at"), "seeds")
    # A large benchmark goes out in slices of bounded size, each with its own pass.
    slices = max(1, math.ceil(seeds.count() / BROADCAST_ROWS))
    tokens = texts.select("text_hash", _words("text").alias("words"))
    hits = [
        _seeded(tokens, masks)
        .join(F.broadcast(seeds.where(F.pmod(F.xxhash64("hash"), F.lit(slices)) == part)), "hash")
        .select("text_hash", "item_hash", "n", (F.col("at") - F.col("item_at")).alias("offset"))
        .distinct()
        for part in range(slices)
    ]
    places = F.collect_set(F.struct("item_hash", "n", "offset")).alias("places")
    return stored(reduce(DataFrame.union, hits).groupBy("text_hash").agg(places), "benchmark_hits")


def _overlaps(texts: DataFrame, items: DataFrame) -> DataFrame:
    """For every candidate, how well the item's words match the text's at that offset."""
    found = texts.join(_candidates(texts, items), "text_hash").select("doc", _words("text").alias("words"), F.explode("places").alias("place"))
    offset, size = F.col("place.offset"), F.col("place.n")
    aligned = F.when(offset >= 0, F.slice("words", offset + 1, size)).otherwise(
        F.concat(F.array_repeat(F.lit(""), -offset), F.slice("words", F.lit(1), F.greatest(size + offset, F.lit(0))))
    )
    placed = found.select("doc", "place.item_hash", aligned.alias("aligned")).join(items.withColumnRenamed("words", "item_words"), "item_hash")
    equal = F.zip_with("aligned", "item_words", lambda ours, theirs: F.coalesce(ours == theirs, F.lit(False)))
    return placed.select("doc", "item", F.size("item_words").alias("item_words"), equal.alias("equal")).select(
        "doc", "item", "item_words", F.size(F.filter("equal", lambda same: same)).alias("matched_words"), _best_stretch(F.col("equal")).alias("score")
    )


def benchmark_overlaps(
    docs: DataFrame, benchmark: DataFrame, text: str = "text", key: str = "doc_id", item_text: str = "text", item_key: str = "item_id"
) -> DataFrame:
    """``key``, ``item_key``, ``matched_words`` and ``item_words`` of every passage found, one row per pair."""
    items = benchmark.select(F.col(item_key).alias("item"), _words(item_text).alias("words")).distinct()
    items = items.select("item", F.xxhash64("words").alias("item_hash"), "words")
    found = _overlaps(docs.select(F.col(key).alias("doc"), F.xxhash64(text).alias("text_hash"), F.col(text).alias("text")), items)
    needed = F.when(F.col("item_words") < LEAST_TOLERANT, F.col("item_words"))
    needed = needed.when(F.col("item_words") < SPAN, F.col("item_words") - 1).otherwise(MIN_SHARE * F.col("item_words"))
    return (
        found.groupBy("doc", "item", "item_words")
        .agg(F.max("matched_words").alias("matched_words"), F.max("score").alias("score"))
        .where((F.col("score") >= MIN_SCORE) | (F.col("matched_words") >= needed))
        .groupBy("doc", "item")
        .agg(F.max("matched_words").alias("matched_words"), F.max("item_words").alias("item_words"))
        .select(F.col("doc").alias(key), F.col("item").alias(item_key), "matched_words", "item_words")
    )
