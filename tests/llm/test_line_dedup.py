"""Line dedup against a plain count of keys over all documents."""

import pytest
from pyspark.sql import functions as F

from blotter.llm import line_dedup
from blotter.llm.line_dedup import SPACES, drop_repeated_lines


def key_of(line):
    return line.encode().strip(SPACES).lower()


def brute(rows, min_chars=10):
    holders = {}
    for key, text in rows:
        for line in (text or "").split("\n"):
            holders.setdefault(key_of(line), set()).add(key)
    out = []
    for key, text in rows:
        lines, kept = (text or "").split("\n"), []
        for line in lines:
            own = holders[key_of(line)]
            first = min((h for h in own if h is not None), default=key)
            if len(key_of(line).decode()) < min_chars or len(own) < 2 or key == first:
                kept.append(line)
        out.append((str(key), "\n".join(kept), len(lines), len(lines) - len(kept)))
    return sorted(out)


def test_equals_plain_count(odd_docs):
    found = drop_repeated_lines(odd_docs)
    assert found.columns == ["doc_id", "text", "lang", "n_lines", "lines"]
    wanted = brute([(row.doc_id, row.text) for row in odd_docs.collect()])
    assert sorted((str(r.doc_id), r.text, r.lines.n_lines, r.lines.n_dropped) for r in found.collect()) == wanted
    assert any(dropped for *_, dropped in wanted)


@pytest.mark.parametrize("range_chars", [line_dedup.RANGE_CHARS, 1000])
def test_lines_shared_by_most_documents(spark, monkeypatch, range_chars):
    monkeypatch.setattr(line_dedup, "RANGE_CHARS", range_chars)
    rows = [(i, "\n".join([f"own line number {i}", "the footer that all of them carry", f"shared by a few {i % 7}"])) for i in range(300)]
    found = drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string").repartition(6))
    assert sorted((str(r.doc_id), r.text, r.lines.n_lines, r.lines.n_dropped) for r in found.collect()) == brute(rows)


def test_few_lines_are_suspected_wrongly_at_any_size(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "RANGE_CHARS", 200_000)
    for n in (1_000, 10_000):
        lines = F.transform(F.sequence(F.lit(1), F.lit(20)), lambda i: F.concat(F.lit("only here: "), F.col("id") * 20 + i))
        docs = spark.range(n).select(F.col("id").alias("doc_id"), F.concat_ws("\n", lines).alias("text"))
        assert line_dedup.suspected_lines(docs).count() < 0.05 * 20 * n


def test_empty_table(odd_docs):
    assert drop_repeated_lines(odd_docs.limit(0)).collect() == []
