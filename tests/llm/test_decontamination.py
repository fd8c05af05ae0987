"""Copied passages are found, also with replaced words; other texts are not."""

import random
from itertools import combinations

import pytest

from blotter.llm import decontamination
from blotter.llm.decontamination import SEEDS, benchmark_overlaps

DRAW = random.Random(11)
ITEMS = [" ".join(f"term{DRAW.randint(0, 3000)}" for _ in range(n)) for n in (15, 25, 40, 60, 8)]


def around(passage):
    filler = [f"fill{DRAW.randint(0, 3000)}" for _ in range(80)]
    return " ".join(filler[:40]) + "\n" + passage + ". " + " ".join(filler[40:])


def replaced(text, places):
    return " ".join("other" if i in places else word for i, word in enumerate(text.split()))


def test_passages_found(spark, odd_texts):
    docs = {
        0: around(ITEMS[0].upper()),
        1: around(replaced(ITEMS[2], {5, 17, 30})),
        2: ITEMS[1] + " and " + ITEMS[3],
        3: around("nothing of the kind"),
        4: around(" ".join(ITEMS[3].split()[20:45])),
        5: around(ITEMS[4]),
        6: " ".join(ITEMS[2].split()[10:]) + " tail",
    }
    rows = list(docs.items()) + [(100 + i, text) for i, text in enumerate(odd_texts)] + [(None, ITEMS[1])]
    benchmark = spark.createDataFrame([*enumerate(ITEMS), (9, None), (10, "")], "item_id long, text string")
    found = benchmark_overlaps(spark.createDataFrame(rows, "doc_id long, text string"), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(0, 0), (1, 2), (2, 1), (2, 3), (4, 3), (5, 4), (6, 2), (None, 1)}
    assert len(found) == 8
    assert next(r for r in found if r.doc_id == 1).matched_words == 37


def test_empty_tables(spark, odd_docs):
    benchmark = spark.createDataFrame([(0, ITEMS[0])], "item_id long, text string")
    assert benchmark_overlaps(odd_docs.limit(0), benchmark).collect() == []
    assert benchmark_overlaps(odd_docs, benchmark.limit(0)).collect() == []


@pytest.mark.parametrize("n", range(12, 26))
def test_a_seed_fits_wherever_a_fifth_is_replaced(n):
    read = [sum(1 << i for i, own in enumerate(mask) if own == "1") << at for mask in SEEDS for at in range(n - len(mask) + 1)]
    for places in combinations(range(n), n // 5):
        gone = sum(1 << i for i in places)
        assert any(not own & gone for own in read), places


def test_short_passages_with_replaced_words(spark):
    missed_by_long_seeds = [
        places
        for places in combinations(range(15), 3)
        if all(any(mask[i - at] == "1" for i in places if 0 <= i - at < 12) for mask in SEEDS[:2] for at in range(4))
    ]
    docs = [(i, around(replaced(ITEMS[0], places))) for i, places in enumerate(missed_by_long_seeds)]
    benchmark = spark.createDataFrame([(0, ITEMS[0])], "item_id long, text string")
    found = benchmark_overlaps(spark.createDataFrame(docs, "doc_id long, text string"), benchmark).collect()
    assert docs and {(r.doc_id, r.matched_words) for r in found} == {(i, 12) for i, _ in docs}


def test_short_items(spark):
    """From six words on one may be replaced, wherever it is; below that none."""
    items = {n: " ".join(f"short{n}x{i}" for i in range(n)) for n in range(1, 12)}
    docs, wanted = [], set()
    for n, item in items.items():
        for gone in [set(), *({i} for i in range(n)), {0, n - 1}]:
            docs.append((len(docs), around(replaced(item, gone))))
            if len(gone) <= (n >= 6):
                wanted.add((docs[-1][0], n, n - len(gone), n))
    docs.append((1000, items[11]))
    benchmark = spark.createDataFrame(list(items.items()), "item_id long, text string")
    found = benchmark_overlaps(spark.createDataFrame(docs, "doc_id long, text string"), benchmark).collect()
    assert {(r.doc_id, r.item_id, r.matched_words, r.item_words) for r in found} == wanted | {(1000, 11, 11, 11)}


def test_very_long_items(spark):
    draw = random.Random(4)
    item = [f"w{draw.randint(0, 20_000)}" for _ in range(50_000)]
    docs = [(0, " ".join(["before", *item, "after"])), (1, around(" ".join(item[30_000:30_040]))), (2, around("nothing")), (2, " ".join(reversed(item)))]
    benchmark = spark.createDataFrame([(7, " ".join(item)), (8, " ".join(item))], "item_id long, text string")
    found = benchmark_overlaps(spark.createDataFrame(docs, "doc_id long, text string"), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(0, 7), (0, 8), (1, 7), (1, 8)}
    assert {r.matched_words for r in found if r.doc_id == 0} == {50_000}


def test_against_trying_every_offset(spark, monkeypatch):
    """Every passage that fits somewhere is found, in several passes over the documents too."""
    monkeypatch.setattr(decontamination, "BROADCAST_ROWS", 700)
    draw = random.Random(12)
    items = [[f"t{draw.randint(0, 30)}" for _ in range(draw.choice([7, 14, 20, 33]))] for _ in range(25)]
    docs = []
    for _ in range(60):
        passage = [f"t{draw.randint(0, 30)}" if draw.random() < 0.12 else word for word in draw.choice(items)]
        docs.append([f"t{draw.randint(0, 30)}" for _ in range(20)] + passage + [f"t{draw.randint(0, 30)}" for _ in range(9)])

    def fits(doc, item):
        """Whether the item matches at some offset, by the share of its words alone."""
        needed = 0.8 * len(item) if len(item) >= 12 else len(item) - 1
        return any(sum(a == b for a, b in zip(doc[at:], item, strict=False)) >= needed for at in range(len(doc)))

    rows = [(i, " ".join(words)) for i, words in enumerate(docs)]
    benchmark = spark.createDataFrame([(i, " ".join(words)) for i, words in enumerate(items)], "item_id long, text string")
    found = benchmark_overlaps(spark.createDataFrame(rows, "doc_id long, text string"), benchmark).collect()
    wanted = {(i, j) for i, doc in enumerate(docs) for j, item in enumerate(items) if fits(doc, item)}
    assert len(wanted) > 30 and wanted <= {(r.doc_id, r.item_id) for r in found}
