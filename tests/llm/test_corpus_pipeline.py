"""All five stages on odd documents, with columns whose names the operators use themselves."""

import random

import pytest

import corpus_pipeline

DRAW = random.Random(8)
SHARED = "This footer stands below most of the documents of this site"
ITEM = [f"item{i}" for i in range(20)]


def prose(n):
    return " ".join(f"word{DRAW.randint(0, 5000)}" for _ in range(n))


GOOD = {i: prose(80) for i in range(1, 7)}
COPIED = prose(120)
#: Made-up documents by id; some share an id or a line, some are copies, two hold a benchmark item.
TEXTS = [
    *[(i, f"{text}\n{SHARED}") for i, text in GOOD.items()],
    (7, "yes of course, " + prose(60)),
    (10, COPIED),
    (11, COPIED),
    (12, COPIED.replace(" ", "  ")),
    (13, COPIED),
    (13, COPIED),
    (20, prose(40) + " " + " ".join(ITEM) + " " + prose(40)),
    (21, prose(40) + " " + " ".join("other" if i in (3, 9, 15) else word for i, word in enumerate(ITEM)) + " " + prose(40)),
    (30, None),
    (31, ""),
    (32, "too short"),
    (33, "the same words again and again " * 50),
    (None, prose(70)),
    (None, prose(70)),
]
EXTRA = ["quality", "kept", "lines", "row", "_keys", "count", "hash"]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    rows = [(key, text, "en", f"source {i}", len(text or ""), *[f"{name} {i}" for name in EXTRA]) for i, (key, text) in enumerate(TEXTS)]
    schema = "doc_id long, text string, lang string, source string, n_chars int, " + ", ".join(f"`{name}` string" for name in EXTRA)
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(0, "yes"), (1, " ".join(ITEM)), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    spark.createDataFrame([(1, 1, 0), (33, 0, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def test_survivors_of_each_stage(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    columns, survivors = docs.columns, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, tables), "tested_stage")
        assert docs.columns == columns
        rows = docs.collect()
        survivors.append(sorted((row.doc_id for row in rows), key=str))
        for row in rows:
            number = row.source.removeprefix("source ")
            assert [row[name] for name in EXTRA] == [f"{name} {number}" for name in EXTRA]
            assert row.n_chars == len(row.text)
    good = [1, 2, 3, 4, 5, 6, 7]
    assert survivors[0] == survivors[1] == sorted([*good, 10, 11, 12, 13, 13, 20, 21, None, None], key=str)
    # Line dedup has emptied 11 and both rows of 13, copies in one line: they are a group of their own.
    assert survivors[2] == sorted([*good, 10, 11, 20, 21, None, None], key=str)
    assert survivors[3] == sorted([*good, 10, 11, None, None], key=str)
    texts = {row.doc_id: row.text for row in docs.collect()}
    assert texts[10] == COPIED and texts[11] == ""
    assert texts[1] == f"{GOOD[1]}\n{SHARED}" and texts[2] == GOOD[2]


def test_tokens_of_what_is_left(spark, tables):
    found = corpus_pipeline.run(spark, tables).collect()
    assert sorted((row.doc_id for row in found), key=str) == sorted([1, 2, 3, 4, 5, 6, 7, 10, 11, None, None], key=str)
    assert all(row.exact and row.n_tokens == len(row.ids) and (row.n_tokens > 50) == (row.doc_id != 11) for row in found)


def test_repeated_rows_leave_one(spark, tables):
    rows = [(1, GOOD[1], "en", source, 3) for source in ("a", "b", "b")] + [(1, GOOD[2], "en", "a", 3), (None, GOOD[3], None, None, None)] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int")
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, tables).collect()
    assert sorted((str(row.doc_id), row.text) for row in kept) == sorted([("1", GOOD[1]), ("1", GOOD[2]), ("None", GOOD[3])])


def test_empty_table(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, tables)
    assert docs.collect() == []
