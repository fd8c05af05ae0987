"""Near-duplicate documents by SimHash fingerprints and pivot distance tables.

A document's fingerprint has 64 bits; each is the majority of that bit over the
hashes of its word shingles. Two documents are linked when their fingerprints
differ in at most ``max_bits`` bits, and a component is everything reachable
over links.

Equal fingerprints collapse to one row first, so a page copied a million times
costs one row from there on. For each distinct fingerprint the Hamming
distances to ``N_PIVOTS`` reference fingerprints are computed once. Those
distances can't differ by more than two fingerprints do, so a pair whose
largest coordinate difference exceeds ``max_bits`` is discarded, and the bits of
the survivors are counted. Fingerprints meet as candidates only where some of their
bit blocks agree, as they do for every linked pair; no pair is missed and none is
tried without a shared key. A larger corpus has longer keys, so that few unrelated
fingerprints share one.

Thousands of near copies would have millions of links among them. A component only
needs enough of them to hold together: within a key, a fingerprint that is linked
already isn't compared again, so links grow with the documents and not with their
pairs. Keys with more than ``BLOCK`` fingerprints are dealt over pairs of blocks.

Null and empty texts have the fingerprint zero and are linked like any other.
Repeated rows share their fingerprint and component; a null id counts as no id
when the smallest is taken. An empty table gives an empty result. Of the input only the
text and the key are read. A long text takes about 100 bytes of memory a word.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.llm.words import arrow_udf, map_groups, utf8
from blotter.storage import stored

HASH_SEED = 42
N_PIVOTS = 16
#: Distances (0 to 64) packed into one long.
PER_LONG = 8
#: Fingerprints that one key may have on average before keys get longer.
CROWD = 8
#: Fingerprints of a key that meet in one place, and those that are compared pair by pair.
BLOCK = 16_384
SMALL_KEY = 16
#: Keyed fingerprints for each group of a shuffle.
GROUP_ROWS = 200_000


def _text_fingerprint(text: bytes, width: int) -> int:
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts = ends - lengths
    last = max(len(words) - width, 0)
    spans = zip(starts[: last + 1].tolist(), ends[min(width, len(words)) - 1 :].tolist(), strict=True)
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[start:end], HASH_SEED) for start, end in spans], dtype=">u8")
    ones = np.zeros(64, dtype=np.int64)
    for part in range(0, len(hashes), 65_536):
        ones += np.unpackbits(hashes[part : part + 65_536].view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big", signed=True)


def fingerprint(text: Column | str, width: int) -> Column:
    """The 64-bit SimHash (a signed long) of a text's ``width``-word shingles."""

    @arrow_udf("long")
    def fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array([_text_fingerprint(value, width) for value in texts.to_pylist()], pa.int64())

    return fingerprints(utf8(text))


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def _pivot_tables(bits: Column) -> list[Column]:
    """Hamming distances to the reference fingerprints, ``PER_LONG`` to a long."""
    distances = [
        F.bit_count(bits.bitwiseXOR(F.lit(_signed(xxhash.xxh64_intdigest(f"pivot {i}"))))).cast("long")
        for i in range(N_PIVOTS)
    ]
    tables = []
    for first in range(0, N_PIVOTS, PER_LONG):
        table = F.lit(0).cast("long")
        for place, distance in enumerate(distances[first : first + PER_LONG]):
            table = table.bitwiseOR(F.shiftleft(distance, 8 * place))
        tables.append(table)
    return tables


def _bands(max_bits: int, fingerprints: int) -> list[int]:
    """Masks of bit blocks, of which fingerprints ``max_bits`` apart agree on one.

    Of ``max_bits + n`` blocks, ``n`` always agree. ``n`` is 2 or, for so many fingerprints
    that they would crowd the keys, more.
    """
    shared = 2
    while fingerprints >> (64 * shared // (max_bits + shared)) > CROWD and shared < 5:
        shared += 1
    edges = [round(i * 64 / (max_bits + shared)) for i in range(max_bits + shared + 1)]
    blocks = [((1 << high) - 1) ^ ((1 << low) - 1) for low, high in zip(edges, edges[1:], strict=False)]
    return [_signed(sum(chosen)) for chosen in combinations(blocks, shared)]


def _first_links(bits: np.ndarray, pivots: np.ndarray, max_bits: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Links that join all of one key's fingerprints that are connected, one for each that joins."""
    order = pivots[:, 0].argsort(kind="stable")
    bits, pivots = bits[order], pivots[order]
    # Linked fingerprints are at most ``max_bits`` apart in this order's coordinate too.
    first = pivots[:, 0].searchsorted(pivots[:, 0] - max_bits)
    last = pivots[:, 0].searchsorted(pivots[:, 0] + max_bits, "right")
    waiting, links = np.ones(len(bits), bool), []
    for start in range(len(bits)):
        reached = [start] if waiting[start] else []
        waiting[start] = False
        while reached:
            i = reached.pop()
            near = first[i] + np.flatnonzero(waiting[first[i] : last[i]])
            near = near[(np.abs(pivots[near] - pivots[i]) <= max_bits).all(axis=1)]
            near = near[np.bitwise_count(bits[near] ^ bits[i]) <= max_bits]
            if len(near):
                waiting[near] = False
                reached += near.tolist()
                links.append((np.full(len(near), order[i]), order[near]))
    return links


def _pair_links(bits: np.ndarray, pivots: np.ndarray, last: np.ndarray, max_bits: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """All links within small keys; ``last`` is where each row's key ends."""
    rows, shift, links = np.arange(len(bits)), 1, []
    while len(rows := rows[rows + shift < last[rows]]):
        near = rows[(np.abs(pivots[rows] - pivots[rows + shift]) <= max_bits).all(axis=1)]
        near = near[np.bitwise_count(bits[near] ^ bits[near + shift]) <= max_bits]
        links.append((near, near + shift))
        shift += 1
    return links


def _spanning(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Places of links (a, b) that hold everything together that all of them do."""
    root: dict[int, int] = {}

    def top(node: int) -> int:
        while (above := root.get(node, node)) != node:
            root[node] = root.get(above, above)
            node = above
        return node

    kept = []
    for i, (one, other) in enumerate(zip(a.tolist(), b.tolist(), strict=True)):
        one, other = top(one), top(other)
        if one != other:
            root[one] = other
            kept.append(i)
    return np.array(kept, np.int64)


def _links(max_bits: int):
    """Per group of keys: enough links to connect all linked fingerprints that share one of them."""

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by([(name, "ascending") for name in ("key", "low", "high")])
        own = {name: table[name].to_numpy() for name in ("fingerprint", "key", "low", "high")}
        bits = own["fingerprint"].view(np.uint64)
        tables = np.stack([table[f"pivots{i}"].to_numpy() for i in range(N_PIVOTS // PER_LONG)], axis=1)
        pivots = np.ascontiguousarray(tables).view(np.int8).reshape(len(bits), N_PIVOTS)
        new = np.zeros(len(bits), bool)
        for name in ("key", "low", "high"):
            new[1:] |= own[name][1:] != own[name][:-1]
        edges = np.append(0, np.flatnonzero(new))
        ends = np.append(edges[1:], len(bits))
        last = np.repeat(ends, ends - edges)
        large = ends - edges > SMALL_KEY
        links = _pair_links(bits, pivots, np.where(np.repeat(large, ends - edges), 0, last), max_bits)
        for start, end in zip(edges[large].tolist(), ends[large].tolist(), strict=True):
            links += [(start + a, start + b) for a, b in _first_links(bits[start:end], pivots[start:end], max_bits)]
        a, b = (np.concatenate([np.zeros(0, np.int64), *(link[i] for link in links)]) for i in (0, 1))
        a, b = own["fingerprint"][a], own["fingerprint"][b]
        kept = _spanning(a, b)
        return pa.table([pa.array(np.minimum(a[kept], b[kept])), pa.array(np.maximum(a[kept], b[kept]))], names=["a", "b"])

    return run


def linked_fingerprints(fingerprints: DataFrame, max_bits: int) -> DataFrame:
    """Pairs ``a < b`` at most ``max_bits`` bits apart that connect all such pairs of the distinct values of ``fingerprint``.

    A pair may come up several times.
    """
    n = fingerprints.count()
    masks = _bands(max_bits, n)
    tables = [table.alias(f"pivots{i}") for i, table in enumerate(_pivot_tables(F.col("fingerprint")))]
    keys = F.array(*[F.xxhash64(F.lit(i), F.col("fingerprint").bitwiseAND(F.lit(mask))) for i, mask in enumerate(masks)])
    keyed = fingerprints.select("fingerprint", *tables, F.explode(keys).alias("key"))
    # Few keys have so many fingerprints; written down first, they can go to the others' tasks instead of the other way round.
    sizes = stored(keyed.groupBy("key").agg(F.count("*").alias("size")).where(F.col("size") > BLOCK), "large_keys")
    blocks = F.coalesce(F.ceil(F.col("size") / BLOCK), F.lit(1))
    dealt = (
        keyed.join(sizes, "key", "left")
        .withColumn("block", F.pmod(F.xxhash64("fingerprint"), blocks).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), (blocks - 1).cast("int"))))
        .withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})
        .drop("size", "block", "other")
    )
    groups = n * len(masks) // GROUP_ROWS + 1
    return map_groups(dealt.withColumn("group", F.pmod(F.xxhash64("key", "low", "high"), F.lit(groups))), "group", _links(max_bits), "a long, b long")


def _shape(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def component_roots(edges: DataFrame) -> DataFrame:
    """``node`` and the smallest node of its component, ``root``, for the nodes of ``edges`` (a, b).

    Each round hangs every node's larger neighbours, then every node itself, on
    its smallest neighbour, until only stars are left. Rounds grow with the
    logarithm of a component's size, and each is stored in the shared folder.
    """
    edges = stored(edges.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "links")
    shape = _shape(edges)
    while True:
        both = edges.union(edges.select("b", "a"))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        large = both.where("b > a").join(lowest, "a").select(F.col("low").alias("a"), "b").where("a < b").distinct()
        lowest = large.groupBy("b").agg(F.min("a").alias("low"))
        hung = large.join(lowest, "b").select(F.col("low").alias("a"), F.col("a").alias("b")).where("a < b")
        edges = stored(hung.union(lowest.select(F.col("low").alias("a"), "b")).distinct(), "links")
        before, shape = shape, _shape(edges)
        if shape == before:
            break
    stars = edges.select(F.col("b").alias("node"), F.col("a").alias("root"))
    return stars.union(edges.select("a", "a").distinct())


def near_duplicates(docs: DataFrame, text: str = "text", key: str = "doc_id", width: int = 5, max_bits: int = 3) -> DataFrame:
    """``key``, ``fingerprint`` (long) and ``component_id``, the smallest key reachable, per row."""
    own = stored(docs.select(F.col(key).alias("key"), fingerprint(text, width).alias("fingerprint")), "fingerprints")
    distinct = stored(own.groupBy("fingerprint").agg(F.min("key").alias("first_key")), "distinct_fingerprints")
    roots = component_roots(linked_fingerprints(distinct, max_bits))
    members = distinct.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint")
    merged = members.join(members.groupBy("root").agg(F.min("first_key").alias("component_key")), "root")
    classes = distinct.join(merged.select("fingerprint", "component_key"), "fingerprint", "left").select(
        "fingerprint", F.coalesce("component_key", "first_key").alias("component_id")
    )
    # A fingerprint may have a third of all rows: with the classes written down, the planner can split its side of the join.
    return own.join(stored(classes, "fingerprint_classes"), "fingerprint").select(F.col("key").alias(key), "fingerprint", "component_id")
