"""Shards are contiguous in order, near equal in bytes and gapless."""

import zlib

from blotter.llm.sharding import byte_shards


def check(docs, n_shards):
    found = byte_shards(docs, n_shards).collect()
    rows = docs.collect()
    sizes = [len((row.text or "").encode()) + 8 for row in rows]
    assert sorted((str(r.doc_id), r.size, r.digest) for r in found) == sorted(
        (str(row.doc_id), size, zlib.crc32((row.text or "").encode())) for row, size in zip(rows, sizes, strict=True)
    )
    placed = sorted(found, key=lambda r: (r.shard, r.slot))
    order = [-1 if r.doc_id is None else r.doc_id for r in placed]
    assert order == sorted(order)
    for shard in range(n_shards):
        own = [r for r in placed if r.shard == shard]
        assert [r.slot for r in own] == list(range(len(own)))
        assert abs(sum(r.size for r in own) - sum(sizes) / n_shards) <= max(sizes)


def test_odd_texts(odd_docs):
    check(odd_docs, 3)


def test_many_rows_with_one_key(spark):
    rows = [(5 if i % 3 == 0 else i, "word " * (i % 50)) for i in range(2000)]
    check(spark.createDataFrame(rows, "doc_id long, text string"), 24)


def test_empty_table(odd_docs):
    assert byte_shards(odd_docs.limit(0), 4).collect() == []
