"""Splits don't depend on how the input is cut into tasks, and big counts don't overflow."""

import random

from blotter.operators.auc import _rank_sum_auc, binned_auc, exact_auc
from blotter.plans.encoding import train_test_split
from blotter.plans.modelling import prepared_incidents
from blotter.plans.tuning import tune_forest
from blotter.streaming.jobs import streaming_revision_upsert, streaming_type_counts


def test_split_survives_other_file_splits(spark, sf01):
    def assignment():
        return sorted(map(tuple, train_test_split(spark, sf01).collect()))

    before = assignment()
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "200k")
    try:
        assert assignment() == before
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)


def test_search_sees_a_changed_table(spark, sf001):
    prepared = prepared_incidents(spark, sf001)
    first, changed = (tune_forest(spark, rows, grid=[(2, 2)], folds=2) for rows in (prepared, prepared.where("hour < 12")))
    assert 0 < changed.scored_rows < first.scored_rows


def test_area_with_billions_of_rows(spark):
    n = 4_000_000_000
    counts = spark.createDataFrame([("m", 0.2, 0, n), ("m", 0.8, n, 0)], "model string, _score double, _pos long, _neg long")
    assert _rank_sum_auc(counts, ["model"], "auc").first().auc == 1.0


def test_binned_area_with_few_heavy_scores(spark):
    draw = random.Random(1)
    rows = []
    for i in range(20_000):
        label = draw.randint(0, 1)
        heavy = i % 20 != 0
        rows.append((label, 0.5 + (draw.randint(0, 9) + 10 * label * (draw.random() < 0.9)) * 1e-6 if heavy else draw.random()))
    df = spark.createDataFrame(rows, "label int, probability double")
    assert abs(binned_auc(df).first().auc - exact_auc(df).first().auc) < 0.005


def test_streaming_jobs_go_on_in_the_same_folder(spark, sf001, tmp_path):
    for job in (streaming_type_counts, streaming_revision_upsert):
        out = str(tmp_path / job.__name__)
        first = sorted(map(str, job(spark, f"file://{sf001}", out_dir=out).collect()))
        assert first and sorted(map(str, job(spark, f"file://{sf001}", out_dir=out).collect())) == first
