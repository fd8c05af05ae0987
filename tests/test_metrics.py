import random

import pytest
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.sql import functions as F

from blotter.operators.auc import binned_auc, exact_auc
from blotter.operators.metrics import classification_metrics, confusion_matrix, evaluate_scores

# Confusion cells (tn, fp, fn, tp) with their accuracy, F1, precision and recall to four places.
GOLDENS = [
    ((1163, 141, 385, 240), (0.7273, 0.7059, 0.7120, 0.7273)),
    ((1170, 134, 188, 437), (0.8331, 0.8310, 0.8304, 0.8331)),
    ((1161, 143, 186, 439), (0.8294, 0.8278, 0.8270, 0.8294)),
    ((112832, 1525, 42130, 2189), (0.7249, 0.6293, 0.6894, 0.7249)),
]


@pytest.mark.parametrize("cells,expected", GOLDENS)
def test_metric_goldens(spark, cells, expected):
    df = spark.createDataFrame([("m", *cells)], "model_name string, tn long, fp long, fn long, tp long")
    r = classification_metrics(df).first()
    got = (r.accuracy, r.f1, r.precision, r.recall)
    assert all(abs(a - b) < 5e-5 for a, b in zip(got, expected)), got


def _expand(spark, cells):
    tn, fp, fn, tp = cells
    rows = [(0, 0.0)] * tn + [(0, 1.0)] * fp + [(1, 0.0)] * fn + [(1, 1.0)] * tp
    return spark.createDataFrame(rows, "label int, prediction double").withColumn("model_name", F.lit("m"))


def test_parity_with_mllib_evaluator(spark):
    df = _expand(spark, (1163, 141, 385, 240)).withColumn("label_d", F.col("label").cast("double"))
    cells = confusion_matrix(df)
    r = classification_metrics(cells).first()
    ev = MulticlassClassificationEvaluator(labelCol="label_d", predictionCol="prediction")
    for metric, mine in [("accuracy", r.accuracy), ("f1", r.f1), ("weightedPrecision", r.precision),
                         ("weightedRecall", r.recall)]:
        assert abs(ev.evaluate(df, {ev.metricName: metric}) - mine) < 1e-12
    assert r.recall == pytest.approx(r.accuracy)


def test_no_positive_predictions_stay_finite(spark):
    df = _expand(spark, (10, 0, 5, 0))
    r = classification_metrics(confusion_matrix(df)).first()
    assert (r.fp, r.tp) == (0, 0)
    assert r.precision == pytest.approx(10 / 15 * 10 / 15)


def brute_auc(pairs):
    pos = [s for s, y in pairs if y == 1]
    neg = [s for s, y in pairs if y == 0]
    if not pos or not neg:
        return None
    u = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return u / (len(pos) * len(neg))


def test_exact_auc_matches_brute_force_across_partitions(spark):
    rng = random.Random(7)
    rows = []
    for g in ["a", "b", "c", None]:
        for _ in range(rng.randint(50, 400)):
            y = rng.random() < 0.4
            s = round(rng.random() * 0.6 + (0.3 if y else 0.0), 2)  # many ties
            rows.append((g, int(y), s))
    rows.append(("one_class", 1, 0.3))
    rows.append(("one_class", 1, 0.4))
    df = spark.createDataFrame(rows, "g string, label int, probability double").repartition(7)
    got = {r.g: r.auc for r in exact_auc(df, ["g"]).collect()}
    for g in ["a", "b", "c", None]:
        assert got[g] == pytest.approx(brute_auc([(s, y) for gg, y, s in rows if gg == g]), abs=1e-12)
    assert got["one_class"] is None


def test_exact_auc_spanning_many_tasks(spark):
    rng = random.Random(3)
    rows = [(int(y), rng.random()) for y in (rng.random() < 0.3 for _ in range(3000))]
    df = spark.createDataFrame(rows, "label int, probability double")
    spark.conf.set("spark.sql.shuffle.partitions", "37")
    try:
        got = exact_auc(df).first().auc
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert got == pytest.approx(brute_auc([(s, y) for y, s in rows]), abs=1e-12)


def test_constant_scores_give_half(spark):
    df = spark.createDataFrame([(0, 0.25), (1, 0.25), (1, 0.25)], "label int, probability double")
    assert exact_auc(df).first().auc == pytest.approx(0.5)


def test_binned_auc_close_to_exact(spark):
    rng = random.Random(11)
    rows = []
    for _ in range(20000):
        y = rng.random() < 0.35
        rows.append(("m", int(y), rng.betavariate(2 + 2 * y, 3)))
    df = spark.createDataFrame(rows, "model_name string, label int, probability double")
    exact = exact_auc(df, ["model_name"]).first().auc
    binned = binned_auc(df, ["model_name"], num_bins=1000).first().auc
    assert abs(exact - binned) < 0.005
    coarse = binned_auc(df, ["model_name"], num_bins=10).first().auc
    assert coarse != exact


def test_evaluate_scores_row(spark):
    df = spark.createDataFrame(
        [("m", 0, 0.1, 0.0), ("m", 1, 0.9, 1.0), ("m", 1, 0.4, 0.0), ("m", 0, 0.6, 1.0)],
        "model_name string, label int, probability double, prediction double",
    )
    r = evaluate_scores(df).first()
    assert (r.tn, r.fp, r.fn, r.tp) == (1, 1, 1, 1)
    assert r.auc == pytest.approx(0.75) and r.accuracy == pytest.approx(0.5)


def test_area_of_counted_rows(spark):
    rows = spark.createDataFrame([(0, 0.2, 5), (1, 0.2, 1), (1, 0.7, 3), (0, 0.9, 2)], "label int, probability double, n long")
    every = rows.withColumn("_i", F.explode(F.sequence(F.lit(1), F.col("n").cast("int"))))
    assert exact_auc(rows, count_col="n").first().auc == exact_auc(every).first().auc != exact_auc(rows).first().auc
