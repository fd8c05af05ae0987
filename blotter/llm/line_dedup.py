"""Lines that several documents share, kept only where they first occur.

Every line is known by a digest of 128 bits. Digests go, with their document's id, to
one of many ranges; texts stay where they are. In each range a first Bloom filter takes
the digests seen at all and a second one those seen again. Only digests that the second
filter holds are shuffled once more, where equal ones confirm or clear them and the
smallest document keeps its line. Ranges grow in number with the corpus, not in size, so
the filters suspect the same small share of other lines at every size.

A line that many documents of one batch hold is known to repeat at once. Of such a line
each batch sends one digest to its range and the others past it, so a line that most
documents share doesn't gather anywhere.

A line's key is the line without ASCII white space at its ends and with A-Z
lower-cased. Keys under ``min_chars`` code points always stay. A null or empty
text is one empty line. Rows that share a document id are one document; those
without an id are never the first occurrence if another document has the line.
An empty table stays empty. A long text takes about ten times its size in one task.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm.words import arrow_udf, map_arrow, map_groups, utf8
from blotter.storage import stored

SPACES = b" \t\n\x0b\x0c\r"
#: Bytes that continue a code point in UTF-8.
CONTINUATION = bytes(range(0x80, 0xC0))
#: Characters of text for each range, bits of either filter for each digest, and bits set by each.
RANGE_CHARS = 50_000_000
BITS_PER_LINE = 16
PROBES = 3
#: Digests that enter the filters at once.
BLOCK = 1 << 16
#: What a digest stands for: one document of a batch, one of several, or the batch itself.
ONCE, REPEATED, MARK = 0, 1, 2


def _keys(text: bytes, min_chars: int) -> list[bytes]:
    """Keys of all lines of a text, those too short to compare as None."""
    found = [line.strip(SPACES).lower() for line in text.split(b"\n")]
    return [key if len(key) >= min_chars and len(key.translate(None, CONTINUATION)) >= min_chars else None for key in found]


def _digested(min_chars: int):
    """Per batch: the digests of each document's lines, marked by whether other documents of the batch have them."""

    def run(batches):
        for batch in batches:
            ids, digests = [], []
            for i, text in enumerate(batch["text"]):
                own = {key for key in _keys(text.as_py(), min_chars) if key is not None}
                ids.append(np.full(len(own), i))
                digests += map(xxhash.xxh3_128_digest, own)
            high, low = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2).T
            _, first, at, counts = np.unique(low, return_index=True, return_inverse=True, return_counts=True)
            marks = first[counts > 1]
            rows = np.concatenate([np.arange(len(low)), marks])
            state = np.concatenate([np.where(counts[at] > 1, REPEATED, ONCE), np.full(len(marks), MARK)])
            owner = np.concatenate([np.zeros(0, np.int64), *ids])[rows]
            columns = [batch["id"].take(pa.array(owner)), pa.array(high[rows]), pa.array(low[rows]), pa.array(state, pa.int32())]
            yield pa.RecordBatch.from_arrays(columns, names=["id", "high", "low", "state"])

    return run


class RepeatFilter:
    """Two Bloom filters: hashes seen at all, and hashes seen again."""

    def __init__(self, lines: int):
        self.mask = np.uint64((1 << max(10, (BITS_PER_LINE * lines - 1).bit_length())) - 1)
        self.seen, self.again = (np.zeros((int(self.mask) + 1) // 8, np.uint8) for _ in range(2))

    def _places(self, hashes: np.ndarray) -> np.ndarray:
        hashes = hashes.view(np.uint64)
        step = hashes >> np.uint64(32) | np.uint64(1)
        return ((hashes[:, None] + np.arange(PROBES, dtype=np.uint64) * step[:, None]) & self.mask).astype(np.int64)

    @staticmethod
    def _holds(bits: np.ndarray, at: np.ndarray) -> np.ndarray:
        return ((bits[at >> 3] >> (at & 7)) & 1).all(axis=1)

    @staticmethod
    def _add(bits: np.ndarray, at: np.ndarray) -> None:
        np.bitwise_or.at(bits, at >> 3, (1 << (at & 7)).astype(np.uint8))

    def add(self, hashes: np.ndarray) -> None:
        for start in range(0, len(hashes), BLOCK):
            own, counts = np.unique(hashes[start : start + BLOCK], return_counts=True)
            at = self._places(own)
            self._add(self.again, at[(counts > 1) | self._holds(self.seen, at)])
            self._add(self.seen, at)

    def repeated(self, hashes: np.ndarray) -> np.ndarray:
        """Whether each hash was, or seems to have been, seen again."""
        parts = [self._holds(self.again, self._places(hashes[start : start + BLOCK])) for start in range(0, len(hashes), BLOCK)]
        return np.concatenate([np.zeros(0, bool), *parts])


def _suspects(table: pa.Table) -> pa.Table:
    """Per range: the documents' digests that seem to repeat."""
    low, state = table["low"].to_numpy(), table["state"].to_numpy()
    tested = state != REPEATED
    lines = RepeatFilter(int(tested.sum()))
    # A mark stands for several documents.
    lines.add(np.concatenate([low[tested], low[state == MARK]]))
    kept = state == REPEATED
    kept[state == ONCE] = lines.repeated(low[state == ONCE])
    return table.select(["id", "high", "low"]).take(pa.array(np.flatnonzero(kept)))


def suspected_lines(docs: DataFrame, text: str = "text", key: str = "doc_id", min_chars: int = 10) -> DataFrame:
    """``id``, ``high`` and ``low``, documents and line digests that seem to occur in other documents too."""
    rows = docs.select(F.col(key).alias("id"), utf8(text).alias("text"))
    schema = rows.select("id").schema
    digests = map_arrow(rows, _digested(min_chars), schema.add("high", "long").add("low", "long").add("state", "integer"))
    ranges = (docs.agg(F.sum(F.length(text))).first()[0] or 0) // RANGE_CHARS + 1
    # Lines known to repeat only pass through, so they are dealt evenly.
    dealt = F.when(F.col("state") == REPEATED, F.xxhash64("id", "low")).otherwise(F.col("low"))
    found = map_groups(digests.withColumn("range", F.pmod(dealt, F.lit(ranges))), "range", _suspects, rows.select("id").schema.add("high", "long").add("low", "long"))
    return stored(found, "line_suspects")


def repeated_lines(docs: DataFrame, text: str = "text", key: str = "doc_id", min_chars: int = 10) -> DataFrame:
    """``id`` and ``lines``: per document, the digests of lines that an earlier document holds too."""
    suspects = suspected_lines(docs, text, key, min_chars)
    holders = suspects.groupBy("high", "low").agg(
        F.min("id").alias("first"), F.max("id").alias("last"), F.max(F.col("id").isNull()).alias("unnamed")
    )
    # Most documents may hold a line: with these digests written down, the planner can split its side of the join.
    confirmed = stored(holders.where("first < last or unnamed and first is not null").select("high", "low", "first"), "repeated_lines")
    later = suspects.join(confirmed, ["high", "low"]).where(~F.col("id").eqNullSafe(F.col("first")))
    return later.groupBy("id").agg(F.collect_set(F.struct("high", "low")).alias("lines"))


def _keep(min_chars: int):
    @arrow_udf("struct<text: string, n_lines: long, n_dropped: long>")
    def kept(texts: pa.Array, drops: pa.Array) -> pa.Array:
        out, counts, dropped = [], [], []
        for text, drop in zip(texts, drops, strict=True):
            lines = left = text.as_py().split(b"\n")
            if drop.is_valid:
                digests = np.stack([drop.values.field(name).to_numpy() for name in ("high", "low")], axis=1).tobytes()
                gone = {digests[at : at + 16] for at in range(0, len(digests), 16)}
                keys = _keys(text.as_py(), min_chars)
                left = [line for line, own in zip(lines, keys, strict=True) if own is None or xxhash.xxh3_128_digest(own) not in gone]
            out.append(b"\n".join(left))
            counts.append(len(lines))
            dropped.append(len(lines) - len(left))
        return pa.StructArray.from_arrays(
            [pa.array(out, pa.binary()).cast(pa.string()), pa.array(counts, pa.int64()), pa.array(dropped, pa.int64())],
            names=["text", "n_lines", "n_dropped"],
        )

    return kept


def drop_repeated_lines(docs: DataFrame, text: str = "text", key: str = "doc_id", min_chars: int = 10) -> DataFrame:
    """``docs`` with its ``text`` reduced, and a struct ``lines`` (n_lines before, n_dropped), which replaces a column of that name."""
    own = docs.select(F.struct(*docs.columns).alias("row"), F.col(key).alias("own_id"))
    joined = own.join(repeated_lines(docs, text, key, min_chars), F.col("own_id").eqNullSafe(F.col("id")), "left")
    reduced = joined.select("row", _keep(min_chars)(utf8(F.col("row")[text]), F.col("lines")).alias("kept"))
    columns = [F.col("kept.text").alias(text) if name == text else F.col("row")[name].alias(name) for name in docs.columns if name != "lines"]
    return reduced.select(*columns, F.struct("kept.n_lines", "kept.n_dropped").alias("lines"))
