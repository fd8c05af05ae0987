"""How much a text reads like a target corpus rather than like all text.

Two bigram models, one of the target and one of the background, share one
vocabulary: all words of the texts. Every word and every pair of neighbouring
words has its own count, however many there are. Words are told apart by 63-bit
hashes and pairs by the hashes of both words.

A word's probability after another mixes the pair's frequency with the word's own
frequency, equally in both models. Each word's loss under the target model less
its loss under the background model is averaged over the text: the lower, the
more the text is like the target.

Counts meet the texts in a shuffle. Each pair goes, with its text's number, to the
bucket of one of its words; there it is counted and its loss is known. Buckets
grow in number with the corpus, not in size. The most frequent words would
overfill theirs, so their counts, and those of pairs of two of them, go to every
task instead, and such a pair goes to the bucket of its rarer word or to none. Other
words with more than ``HEAVY`` occurrences are dealt by pair: each pair has its own bucket, and
only the word's own count goes to every task.

Null and empty texts have no words and a difference of zero. A corpus without
target rows has a uniform target model. Repeated rows count and are scored each; an
empty table gives an empty result. Of the input only the text, the key and the target are
read. A long text takes about 100 bytes of memory a word in one task.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm.words import map_arrow, map_groups, utf8
from blotter.storage import stored

#: Words whose counts go to every task.
FREQUENT = 1024
#: Weight of a word's own frequency, in observations.
PRIOR = 8.0
#: Words handled at once in a task, and words of all texts for each bucket.
CHUNK = 1_000_000
BUCKET_WORDS = 2_000_000
#: Occurrences from which a word doesn't have one bucket to itself.
HEAVY = 500_000
#: Set in every hash, so that smaller numbers are free for frequent words and text ends.
HASHED = np.uint64(1 << 63)
MIX = np.uint64(0x9E3779B97F4A7C15)
#: What a bucket's word is next to: a frequent word before it, one after it (from AFTER on), or an end of the text.
AFTER, START, END = FREQUENT, 2 * FREQUENT, 2 * FREQUENT + 1


@dataclass
class Common:
    """What every task knows; the first axis of all counts is the model (target, background)."""

    hashes: np.ndarray
    singles: np.ndarray
    pairs: np.ndarray
    #: Words of each model plus the size of the vocabulary.
    mass: np.ndarray
    #: Hashes and counts of the words that are dealt by pair.
    heavy: np.ndarray
    heavy_singles: np.ndarray

    def heavy_places(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of the words are dealt by pair, and their places in ``heavy``."""
        if not len(self.heavy):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        at = np.minimum(np.searchsorted(self.heavy, words), len(self.heavy) - 1)
        found = np.flatnonzero(self.heavy[at] == words)
        return found, at[found]

    def numbers(self, words: np.ndarray) -> np.ndarray:
        """Hashes of words, frequent ones replaced by their number."""
        if not len(self.hashes):
            return words
        at = np.minimum(np.searchsorted(self.hashes, words), len(self.hashes) - 1)
        return np.where(self.hashes[at] == words, at.astype(np.uint64), words)


def _hashed(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the texts' words one after another, and each text's number of words."""
    lengths, parts = np.zeros(len(texts), np.int64), [np.zeros(0, np.uint64)]
    for i, text in enumerate(texts):
        words = text.lower().split()
        lengths[i] = len(words)
        parts.append(np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)))
    return np.concatenate(parts) | HASHED, lengths


def _chunks(batches):
    """Slices of the batches with about ``CHUNK`` words each."""
    for batch in batches:
        sizes = np.cumsum([len(text.as_py()) // 6 for text in batch["text"]]) // CHUNK
        edges = [0, *(np.flatnonzero(np.diff(sizes)) + 1).tolist(), batch.num_rows]
        for start, end in zip(edges, edges[1:], strict=False):
            if end > start:
                yield batch.slice(start, end - start)


def _models(marks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which words count for the target and for the background; a text's mark is 2, 1 or, if it doesn't count, 0."""
    return marks == 2, marks > 0


def _count_words(batches):
    for part in _chunks(batches):
        words, lengths = _hashed(part["text"].to_pylist())
        found, at = np.unique(words, return_inverse=True)
        marks = np.repeat(part["mark"].to_numpy(zero_copy_only=False), lengths)
        counts = [np.bincount(at[chosen], minlength=len(found)) for chosen in _models(marks)]
        yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), *map(pa.array, counts)], names=["word", "target", "background"])


def _neighbours(words: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The word before each one, or START, and the places of the texts' last words."""
    ends = np.cumsum(lengths)
    before = np.roll(words, 1)
    before[(ends - lengths)[lengths > 0]] = START
    return before, ends[lengths > 0] - 1


def _count_common_pairs(shared):
    def run(batches):
        counts = np.zeros((2, FREQUENT * FREQUENT), np.int64)
        for part in _chunks(batches):
            words, lengths = _hashed(part["text"].to_pylist())
            words = shared.value.numbers(words)
            before, _ = _neighbours(words, lengths)
            marks = np.repeat(part["mark"].to_numpy(zero_copy_only=False), lengths)
            both = (words < FREQUENT) & (before < FREQUENT)
            pairs = (before[both] * np.uint64(FREQUENT) + words[both]).astype(np.int64)
            for model, chosen in enumerate(_models(marks[both])):
                counts[model] += np.bincount(pairs[chosen], minlength=FREQUENT * FREQUENT)
        seen = np.flatnonzero(counts[1])
        yield pa.RecordBatch.from_arrays([pa.array(seen), *(pa.array(own[seen]) for own in counts)], names=["pair", "target", "background"])

    return run


def _common(texts: DataFrame) -> tuple[Common, int]:
    """Counts of the frequent words and their pairs, and the number of words in all texts that count."""
    sums = F.sum("target").alias("target"), F.sum("background").alias("background")
    counted = map_arrow(texts.select("text", "mark"), _count_words, "word long, target long, background long")
    words = stored(counted.groupBy("word").agg(*sums), "word_counts")
    total = words.agg(F.count("*").alias("size"), *sums).first()
    top = sorted((row.word % (1 << 64), row.target, row.background) for row in words.orderBy(F.desc("background"), "word").limit(FREQUENT).collect())
    singles = np.zeros((2, FREQUENT), np.int64)
    singles[:, : len(top)] = np.array([row[1:] for row in top], np.int64).reshape(-1, 2).T
    # At most one word for every ``HEAVY`` words of text.
    heavy = sorted({(row.word % (1 << 64), row.target, row.background) for row in words.where(F.col("background") > HEAVY).collect()} - set(top))
    heavy_singles = np.array([row[1:] for row in heavy], np.int64).reshape(-1, 2).T
    mass = np.array([(total.target or 0) + total.size, (total.background or 0) + total.size], np.float64)
    hashes, heavy_hashes = (np.array([row[0] for row in rows], np.uint64) for rows in (top, heavy))
    common = Common(hashes, singles, np.zeros((2, 0), np.int64), mass, heavy_hashes, heavy_singles)
    shared = texts.sparkSession.sparkContext.broadcast(common)
    found = map_arrow(texts.select("text", "mark"), _count_common_pairs(shared), "pair long, target long, background long").groupBy("pair").agg(*sums).toArrow()
    common.pairs = np.zeros((2, FREQUENT * FREQUENT), np.int64)
    for model, name in enumerate(("target", "background")):
        common.pairs[model, found["pair"].to_numpy()] = found[name].to_numpy()
    return common, total.background or 0


def _packed(*columns: np.ndarray) -> bytes:
    """Columns of equal length, all first bytes before all second ones, compressed."""
    planes = [np.ascontiguousarray(column).view(np.uint8).reshape(len(column), -1).T.tobytes() for column in columns]
    return pa.compress(b"".join(planes), "zstd", asbytes=True)


def _unpacked(packed: bytes, rows: int, *types) -> list[np.ndarray]:
    types = [np.dtype(own) for own in types]
    data, at, columns = pa.decompress(packed, rows * sum(own.itemsize for own in types), "zstd", asbytes=True), 0, []
    for own in types:
        planes = np.frombuffer(data, np.uint8, rows * own.itemsize, at).reshape(own.itemsize, rows)
        columns.append(np.ascontiguousarray(planes.T).view(own).ravel())
        at += rows * own.itemsize
    return columns


def _deal(shared, buckets: int, schema: pa.Schema):
    """Per chunk: its texts with the losses known already, and the other pairs by bucket."""

    def run(batches):
        common, task = shared.value, TaskContext.get().partitionId()
        for number, part in enumerate(_chunks(batches)):
            chunk = (task << 32) + number
            hashes, lengths = _hashed(part["text"].to_pylist())
            words = common.numbers(hashes)
            before, last = _neighbours(words, lengths)
            owner = np.repeat(np.arange(len(lengths), dtype=np.uint32), lengths)
            frequent = words < FREQUENT
            known = np.flatnonzero(frequent & (before <= START))
            own, previous = words[known].astype(np.int64), before[known].astype(np.int64)
            context = np.flatnonzero(frequent)
            context = context[~np.isin(context, last)]
            sums = []
            for model in (0, 1):
                seen = np.where(previous == START, 0, common.pairs[model][np.where(previous == START, 0, previous) * FREQUENT + own])
                rate = PRIOR * (common.singles[model] + 1) / common.mass[model]
                total = np.bincount(owner[known], -np.log(seen + rate[own]), len(lengths))
                total += np.bincount(owner[context], np.log(common.singles[model] + PRIOR)[words[context].astype(np.int64)], len(lengths))
                sums.append(total + np.log(PRIOR) * (lengths > 0))
            rare, led = np.flatnonzero(~frequent), np.flatnonzero(frequent & (before >= HASHED))
            last = last[~frequent[last]]
            keys = np.concatenate([words[rare], before[led], words[last]])
            others = np.concatenate([before[rare], words[led] + np.uint64(AFTER), np.full(len(last), END, np.uint64)])
            marked = owner * np.uint32(4) + np.repeat(part["mark"].to_numpy(zero_copy_only=False), lengths).astype(np.uint32)
            texts = np.concatenate([marked[rare], marked[led], marked[last]])
            dealt, (heavy, _) = keys.copy(), common.heavy_places(keys)
            dealt[heavy] = (keys[heavy] ^ others[heavy] * MIX) * MIX | HASHED
            order = np.argsort(dealt, kind="stable")
            keys, others, texts, dealt = keys[order], others[order], texts[order], dealt[order]
            # Buckets are ranges of the hash, so what is sorted by it lies bucket by bucket.
            bucket = ((dealt - HASHED) >> np.uint64(31)) * np.uint64(buckets) >> np.uint64(32)
            edges = [0, *(np.flatnonzero(np.diff(bucket)) + 1).tolist(), len(keys)]
            rows = [(chunk % buckets, chunk, len(lengths), _packed(lengths, *sums), part["key"].to_pylist())]
            for start, end in zip(edges, edges[1:], strict=False):
                if end > start:
                    rows.append((int(bucket[start]), chunk, end - start, _packed(keys[start:end], others[start:end], texts[start:end]), None))
            yield pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(zip(*rows, strict=True), schema, strict=True)], schema=schema)

    return run


def _bucket_losses(common: Common, keys: np.ndarray, others: np.ndarray, marks: np.ndarray) -> list[np.ndarray]:
    """What each row of a bucket adds to its text's loss under both models."""
    order = np.lexsort((others, keys))
    keys, others, marks = keys[order], others[order], marks[order]
    new_key = np.diff(keys, prepend=keys[:1]) != 0
    key = np.cumsum(new_key)
    pair = np.cumsum(new_key | (np.diff(others, prepend=others[:1]) != 0))
    after = (others >= AFTER) & (others < START)
    end, start = others == END, others == START
    heavy, places = common.heavy_places(keys)
    losses = []
    for model, chosen in enumerate(_models(marks)):
        singles = np.bincount(key[chosen & ~after & ~end], minlength=key[-1] + 1)[key]
        singles[heavy] = common.heavy_singles[model][places]
        seen = np.where(start, 0, np.bincount(pair[chosen], minlength=pair[-1] + 1)[pair])
        own = singles.copy()
        own[after] = common.singles[model][(others[after] - np.uint64(AFTER)).astype(np.int64)]
        context = np.log(singles + PRIOR)
        loss = np.where(after, 0.0, context) - np.log(seen + PRIOR * (own + 1) / common.mass[model])
        found = np.empty(len(order))
        found[order] = np.where(end, -context, loss)
        losses.append(found)
    return losses


def _score(shared, schema: pa.Schema):
    """Per bucket: what its pairs add to the losses of each chunk's texts."""

    def run(table: pa.Table) -> pa.Table:
        rows = list(zip(*(table[name].to_pylist() for name in schema.names), strict=True))
        out = [row for row in rows if row[4] is not None]
        dealt = [(row, _unpacked(row[3], row[2], np.uint64, np.uint64, np.uint32)) for row in rows if row[4] is None]
        if dealt:
            keys, others, texts = (np.concatenate([columns[i] for _, columns in dealt]) for i in range(3))
            losses, at = _bucket_losses(shared.value, keys, others, texts % 4), 0
            for row, (_, _, own) in dealt:
                places, index = np.unique(own // 4, return_inverse=True)
                sums = [np.bincount(index, loss[at : at + row[2]]) for loss in losses]
                out.append((row[0], row[1], len(places), _packed(places, *sums), None))
                at += row[2]
        return pa.table([pa.array(column, field.type) for column, field in zip(zip(*out, strict=True), schema, strict=True)], schema=schema)

    return run


def _total(schema: pa.Schema):
    """Per chunk: its texts' losses a word."""

    def run(table: pa.Table) -> pa.Table:
        rows = list(zip(*(table[name].to_pylist() for name in ("rows", "data", "keys")), strict=True))
        n, data, keys = next(row for row in rows if row[2] is not None)
        lengths, *sums = _unpacked(data, n, np.int64, np.float64, np.float64)
        for n, data, home in rows:
            if home is None:
                places, *more = _unpacked(data, n, np.uint32, np.float64, np.float64)
                for total, own in zip(sums, more, strict=True):
                    total[places] += own
        target, background = (total / np.maximum(lengths, 1) for total in sums)
        return pa.table([pa.array(keys, schema.field(0).type), *map(pa.array, (lengths, target, background, target - background))], schema=schema)

    return run


def cross_entropy_difference(docs: DataFrame, text: str = "text", key: str = "doc_id", target: str = "target") -> DataFrame:
    """Per row ``key``, n_words, target_loss, background_loss and their difference per word.

    Rows with a true ``target`` count for both models, those with a false one for
    the background only; rows where it is null are scored but not counted.
    """
    mark = F.when(F.col(target), 2).when(~F.col(target), 1).otherwise(0)
    # Stored rows keep their order, so a repeated task numbers its texts as before.
    texts = stored(docs.select(F.col(key).alias("key"), utf8(text).alias("text"), mark.alias("mark")), "marked_texts")
    common, n_words = _common(texts)
    shared = texts.sparkSession.sparkContext.broadcast(common)
    kind = texts.schema["key"].dataType
    name = kind.simpleString()
    dealt = f"bucket long, chunk long, rows long, data binary, keys array<{name}>"
    scored = f"key {name}, n_words long, target_loss double, background_loss double, difference double"
    key_type = texts.select("key").limit(0).toArrow().schema.field("key").type
    fields = [("bucket", pa.int64()), ("chunk", pa.int64()), ("rows", pa.int64()), ("data", pa.binary()), ("keys", pa.list_(key_type))]
    losses = [("n_words", pa.int64()), ("target_loss", pa.float64()), ("background_loss", pa.float64()), ("difference", pa.float64())]
    blocks = map_arrow(texts, _deal(shared, n_words // BUCKET_WORDS + 1, pa.schema(fields)), dealt)
    sums = map_groups(blocks, "bucket", _score(shared, pa.schema(fields)), dealt)
    return map_groups(sums, "chunk", _total(pa.schema([("key", key_type), *losses])), scored).withColumnRenamed("key", key)
