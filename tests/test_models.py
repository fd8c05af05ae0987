import pytest
from pyspark.sql import functions as F

from blotter.plans import modelling as M
from blotter.plans import tuning as TU
from blotter.plans.backtest import backtest


@pytest.fixture(scope="module")
def comparison(spark, sf001):
    return M.compare_classifiers(spark, M.prepared_incidents(spark, sf001))


def test_comparison_laws(comparison):
    rows = {r.model: r for r in comparison.comparison.collect()}
    assert set(rows) == {"linear", "forest", "boosted"}
    assert sum(r.is_best for r in rows.values()) == 1
    best = max(rows.values(), key=lambda r: r.auc)
    assert best.is_best
    for r in rows.values():
        assert r.train_rows + r.test_rows == comparison.train_rows + comparison.test_rows
        assert r.tn + r.fp + r.fn + r.tp == r.scored_rows <= r.test_rows
        assert r.recall == pytest.approx(r.accuracy)
        for v in (r.auc, r.accuracy, r.f1, r.precision, r.recall):
            assert 0.0 <= v <= 1.0
    assert rows["forest"].auc > 0.7


def test_importances(comparison):
    imp = {r.feature: (r.importance, r["rank"]) for r in comparison.importances.collect()}
    assert set(imp) == {"district", "category_index", "hour", "domestic_index"}
    assert sum(v for v, _ in imp.values()) == pytest.approx(1.0)
    assert imp["category_index"][1] == 1
    assert sorted(r for _, r in imp.values()) == [1, 2, 3, 4]


def test_scores_are_probabilities(spark, sf001):
    out = M.score_rows(spark, sf001)
    r = out.agg(F.min("probability"), F.max("probability"),
                F.count_if((F.col("probability") > 0.5) != (F.col("prediction") == 1.0))).first()
    assert 0.0 <= r[0] <= r[1] <= 1.0 and r[2] == 0


def test_scoring_moves_no_test_rows(spark, sf001):
    assert "Exchange" not in M.score_rows(spark, sf001)._jdf.queryExecution().executedPlan().toString()


def test_small_grid_search(spark, sf001):
    prepared = M.prepared_incidents(spark, sf001)
    result = TU.tune_forest(spark, prepared, grid=[(5, 2), (10, 3)], folds=3)
    folds = result.search.fold_scores.collect()
    assert len(folds) == 6 and {r.fold for r in folds} == {0, 1, 2}
    assert len(result.means) == 2
    assert result.best[:2] in [(5, 2), (10, 3)]
    assert 0.0 <= result.holdout_auc <= 1.0


def test_keyed_folds_cover_every_row_once(spark, sf001):
    rows = M.prepared_incidents(spark, sf001)
    folded = TU.assign_folds(rows, 3, 42, "fold", key=["record_id"])
    counts = {r.fold: r["count"] for r in folded.groupBy("fold").count().collect()}
    assert set(counts) == {0, 1, 2} and sum(counts.values()) == rows.count()
    again = TU.assign_folds(rows.repartition(5), 3, 42, "fold", key=["record_id"])
    assert sorted(map(tuple, folded.select("record_id", "fold").collect())) == \
        sorted(map(tuple, again.select("record_id", "fold").collect()))


def test_more_rows_get_more_fit_partitions(monkeypatch):
    assert M.fit_partitions(0) == M.fit_partitions(10_000) == M.LEAST_FIT_PARTITIONS
    assert M.fit_partitions(10**9) == 2 * M.fit_partitions(10**9 // 2) > M.LEAST_FIT_PARTITIONS


def copied(prepared, times):
    """The first rows of a table, each ``times`` over with a row key of its own."""
    few = prepared.orderBy("record_id", M.fx.ROW_KEY).limit(100)
    copies = few.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.lit(times))))
    return copies.withColumn(M.fx.ROW_KEY, F.xxhash64(M.fx.ROW_KEY, "_copy")).drop("_copy").cache()


def test_fits_take_equal_rows_together_and_count_them_all(spark, sf001, monkeypatch):
    monkeypatch.setattr(M, "FIT_POINTS", 200)
    split = M.encode_split(copied(M.prepared_incidents(spark, sf001), 50))
    try:
        points = split.train.agg(F.count("*"), F.sum(M.WEIGHT), F.max(M.WEIGHT)).first()
        assert points[0] <= 200 + 100 < split.train_rows == points[1]
        assert points[2] <= -(-split.train_rows // 200)
    finally:
        split.release()


def test_boosted_trees_are_the_same_from_points_as_from_rows(spark, sf001, monkeypatch):
    rows = copied(M.prepared_incidents(spark, sf001), 20)
    stages = M.fx.fit_features(rows)
    spec = M.ModelSpec("boosted", "boosted", dict(maxIter=3, maxDepth=3, maxBins=64, seed=42))
    found = []
    for most in (10**6, 100):
        monkeypatch.setattr(M, "FIT_POINTS", most)
        model = spec.build(64).setWeightCol(M.WEIGHT).fit(M.encoded_points(stages, rows, rows.count()))
        scored = M.positive_probability(model.transform(stages.transform(rows)))
        found.append([row.p_arrest for row in scored.orderBy("record_id", M.fx.ROW_KEY).collect()])
    assert found[0] == pytest.approx(found[1])


def test_search_scores_equal_rows_once(spark, sf001, monkeypatch, tmp_path):
    monkeypatch.setattr(TU, "run_dir", lambda *_: str(tmp_path))
    rows = copied(M.prepared_incidents(spark, sf001), 50)
    assert len(TU.cross_validate_forest(rows, [(3, 2)]).fold_scores.collect()) == 3
    stored = spark.read.parquet(str(tmp_path / "scores"))
    assert stored.count() <= 3 * 100 and stored.agg(F.sum("rows")).first()[0] == rows.count()


def learned_from(monkeypatch):
    """How many rows each dictionary fit is given from now on."""
    seen, fit = [], M.fx.fit_features
    monkeypatch.setattr(M.fx, "fit_features", lambda rows, *a: seen.append(rows.count()) or fit(rows, *a))
    return seen


def test_search_and_refit_learn_from_different_rows_only(spark, sf001, monkeypatch):
    seen = learned_from(monkeypatch)
    TU.tune_forest(spark, copied(M.prepared_incidents(spark, sf001), 50), [(3, 2)], folds=2)
    assert len(seen) == 3 and max(seen) <= 100


def test_search_fits_take_few_partitions(spark, sf001, monkeypatch):
    found, encoded = [], TU.encoded_points

    def counted(*args):
        points = encoded(*args)
        found.append(points.rdd.getNumPartitions())
        return points

    monkeypatch.setattr(TU, "encoded_points", counted)
    TU.cross_validate_forest(M.prepared_incidents(spark, sf001), [(2, 2)], folds=2)
    assert len(found) == 2 and max(found) < M.LEAST_FIT_PARTITIONS


def test_refit_scores_equal_test_rows_once(spark, sf001, monkeypatch):
    scored, exact_auc = [], TU.exact_auc
    monkeypatch.setattr(TU, "exact_auc", lambda df, *a, **b: scored.append(df.count()) or exact_auc(df, *a, **b))
    result = TU.tune_forest(spark, copied(M.prepared_incidents(spark, sf001), 50), [(3, 2)], folds=2)
    assert scored[-1] <= 100 < result.scored_rows


def test_search_starts_with_the_longest_fits(spark, sf001, monkeypatch):
    started, forest = [], TU.forest
    monkeypatch.setattr(TU, "forest", lambda trees, depth, *a, **b: started.append((trees, depth)) or forest(trees, depth, *a, **b))
    TU.cross_validate_forest(M.prepared_incidents(spark, sf001), [(2, 2), (2, 3), (4, 3)], folds=2, parallelism=1)
    assert started == [(4, 3), (2, 3), (2, 2)] * 2


def test_search_keeps_points_alike_together(spark, sf001):
    rows = M.prepared_incidents(spark, sf001)
    points = M.encoded_points(M.fx.fit_features(rows), rows, rows.count(), TU.POINT_ORDER)
    try:
        for part in points.select(*TU.POINT_ORDER).rdd.glom().collect():
            assert part == sorted(part)
    finally:
        points.unpersist()


def test_training_split_keeps_different_rows_only(spark, sf001, monkeypatch):
    seen, rows = learned_from(monkeypatch), copied(M.prepared_incidents(spark, sf001), 50)
    split = M.encode_train(rows)
    split.release()
    train, _ = M.fx.train_test_split(rows, persist=False)
    assert seen[0] <= 100 < split.train_rows == train.count()


def test_a_split_reads_its_source_once(spark, sf001):
    seen = spark.sparkContext.accumulator(0)

    def count(hour):
        seen.add(1)
        return hour

    rows = M.prepared_incidents(spark, sf001)
    split = M.encode_split(rows.withColumn("hour", F.udf(count, "int").asNondeterministic()("hour")))
    split.release()
    assert seen.value == rows.count()


def test_backtest_fits_equal_rows_together(spark, sf001, monkeypatch):
    fitted, spread = [], M.spread
    monkeypatch.setattr(M, "FIT_POINTS", 200)
    monkeypatch.setattr(M, "spread", lambda df, rows: fitted.append(df.count()) or spread(df, rows))
    rows = copied(M.prepared_incidents(spark, sf001), 50).withColumn("year", F.lit(2019) + F.col("hour") % 2)
    spec = M.ModelSpec("forest", "forest", dict(numTrees=3, maxDepth=3, maxBins=64, seed=42))
    row = backtest(spark, rows, [2020], spec).first()
    assert row.train_rows + row.test_rows == rows.count() and fitted[0] <= 200 + 100 < row.train_rows


def test_the_same_forest_however_the_rows_are_split(spark, sf001, monkeypatch):
    monkeypatch.setattr(M, "FIT_ROWS", 100)
    rows = M.prepared_incidents(spark, sf001)
    encoded = M.fx.fit_features(rows).transform(rows)
    forest = M.ModelSpec("forest", "forest", dict(numTrees=5, maxDepth=4, maxBins=64, seed=42)).build(64)
    n = rows.count()
    fits = [M.spread(own, n) for own in (encoded, encoded.repartition(7), encoded.coalesce(1))]
    assert {own.rdd.getNumPartitions() for own in fits} == {M.fit_partitions(n)} and M.fit_partitions(n) > M.LEAST_FIT_PARTITIONS
    assert len({forest.fit(own).toDebugString.split("\n", 1)[1] for own in fits}) == 1


def test_backtest_sees_only_earlier_years(spark, sf001):
    spec = M.ModelSpec("forest", "forest", dict(numTrees=5, maxDepth=4, maxBins=64, seed=42))
    prepared = M.prepared_incidents(spark, sf001).cache()
    found = {row.test_year: row for row in backtest(spark, prepared, range(2020, 2026), spec).collect()}
    sizes = {row.year: row["count"] for row in prepared.groupBy("year").count().collect()}
    for year, row in found.items():
        assert row.train_rows == sum(n for other, n in sizes.items() if other < year)
        assert row.scored_rows <= row.test_rows == sizes[year]
        assert 0 <= row.auc <= 1 and 0 <= row.accuracy <= 1
    assert len(found) == 6
    changed = prepared.where("year < 2023").unionByName(prepared.where("year >= 2023").withColumn("label", 1 - F.col("label")))
    again = backtest(spark, changed, range(2020, 2024), spec).collect()
    assert [row for row in again if row.test_year < 2023] == [row for year, row in found.items() if year < 2023]


def test_backtest_without_anything_to_learn(spark, sf001):
    prepared = M.prepared_incidents(spark, sf001)
    one_outcome = backtest(spark, prepared.where("label = 0 or year >= 2021"), [2010, 2021, 2099]).collect()
    assert [(row.test_year, row.auc, row.accuracy) for row in one_outcome] == [(2021, None, None)]
    assert backtest(spark, prepared.limit(0)).collect() == []
