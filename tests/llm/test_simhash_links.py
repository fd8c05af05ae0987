"""Fingerprints and components against comparing all pairs."""

import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from blotter.llm import simhash_links
from blotter.llm.simhash_links import linked_fingerprints, near_duplicates


def brute_fingerprint(text, width):
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i : i + width]) for i in range(max(1, len(words) - width + 1))]
    hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def brute_components(ids, prints, max_bits):
    root = list(range(len(ids)))
    for i in range(len(ids)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= max_bits:
                old, new = root[i], root[j]
                root = [new if r == old else r for r in root]
    smallest = {}
    for r, key in zip(root, ids, strict=True):
        if key is not None:
            smallest[r] = min(smallest.get(r, key), key)
    return [smallest.get(r) for r in root]


def check(df, width, max_bits):
    rows = df.select("doc_id", "text").collect()
    prints = [brute_fingerprint(row.text, width) for row in rows]
    wanted = sorted(zip([str(row.doc_id) for row in rows], prints, map(str, brute_components([r.doc_id for r in rows], prints, max_bits)), strict=True))
    found = near_duplicates(df, width=width, max_bits=max_bits).collect()
    assert sorted((str(r.doc_id), r.fingerprint % 2**64, str(r.component_id)) for r in found) == wanted
    return wanted


def test_odd_texts(odd_docs):
    check(odd_docs, 4, 4)


def test_chains_of_near_copies(spark):
    draw = random.Random(7)
    texts = []
    for _ in range(12):
        words = [f"w{draw.randint(0, 400)}" for _ in range(draw.randint(60, 300))]
        for _ in range(draw.randint(1, 8)):
            words[draw.randrange(len(words))] = f"w{draw.randint(0, 400)}"
            texts.append(" ".join(words))
    draw.shuffle(texts)
    found = check(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), 4, 4)
    assert 1 < len({component for *_, component in found}) < len(texts)


def components(links):
    group = {}
    for a, b in links:
        one, other = group.setdefault(a, {a}), group.setdefault(b, {b})
        if one is not other:
            one |= other
            group.update(dict.fromkeys(other, one))
    return {frozenset(own) for own in group.values()}


@pytest.mark.parametrize("block", [simhash_links.BLOCK, 100])
def test_thousands_of_near_copies(spark, monkeypatch, block):
    """Links grow with the fingerprints, not with their pairs, and connect what all pairs connect."""
    monkeypatch.setattr(simhash_links, "BLOCK", block)
    draw = random.Random(9)
    prints = {draw.getrandbits(64) for _ in range(300)}
    for centre, n in ((draw.getrandbits(64), 1500), (draw.getrandbits(64), 40)):
        copies = set()
        while len(copies) < n:
            copies.add(centre ^ sum({1 << draw.randrange(64) for _ in range(draw.randint(0, 3))}))
        prints |= copies
    prints = sorted(prints)
    values = np.array(prints, np.uint64)
    pairs = [(prints[i], prints[j]) for i in range(len(prints)) for j in np.flatnonzero(np.bitwise_count(values[:i] ^ values[i]) <= 4).tolist()]
    df = spark.createDataFrame([(own - (own >> 63 << 64),) for own in prints], "fingerprint long")
    found = {(row.a % 2**64, row.b % 2**64) for row in linked_fingerprints(df, 4).collect()}
    assert found <= {*pairs, *((b, a) for a, b in pairs)} and len(pairs) > 200_000
    assert components(found) == components(pairs)
    assert len(found) < 15 * len(prints)


@pytest.mark.parametrize("fingerprints", [1000, 10**9, 10**11])
def test_linked_fingerprints_share_a_key_at_every_size(fingerprints):
    masks, draw = simhash_links._bands(4, fingerprints), random.Random(fingerprints)
    for _ in range(2000):
        differing = sum({1 << draw.randrange(64) for _ in range(4)})
        assert any(not differing & mask % 2**64 for mask in masks)


def test_empty_table(odd_docs):
    assert near_duplicates(odd_docs.where(F.lit(False))).count() == 0
