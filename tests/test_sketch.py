import random

from blotter.operators.sketch import approx_top_values


def test_heavy_hitters_within_bound(spark):
    rng = random.Random(5)
    # One hot value with a third of the rows, a skewed middle and a long tail.
    values = ["HOT"] * 20000 + [f"mid{rng.randint(0, 30)}" for _ in range(25000)] + \
        [f"tail{rng.randint(0, 50000)}" for _ in range(15000)]
    rng.shuffle(values)
    df = spark.createDataFrame([(v,) for v in values], "k string").repartition(6)
    n = len(values)
    true = {}
    for v in values:
        true[v] = true.get(v, 0) + 1
    k = 10
    top = approx_top_values(df, "k", k=k).collect()
    t = sorted(true.values(), reverse=True)[k - 1]
    got = {r.k for r in top}
    assert len(top) <= k
    for v, c in true.items():
        if c > t + 0.002 * n:
            assert v in got
        if c < t - 0.002 * n:
            assert v not in got
    for r in top:
        assert abs(r.approx_count - true[r.k]) <= 0.001 * n


def test_nulls_ignored(spark):
    df = spark.createDataFrame([(None,)] * 5 + [("a",)] * 2, "k string")
    assert [r.k for r in approx_top_values(df, "k").collect()] == ["a"]
