from pyspark.ml import Pipeline
from pyspark.sql import functions as F

from blotter.operators import features as fx


def test_dictionary_rule(spark):
    df = spark.createDataFrame([("b",), ("a",), ("c",), ("c",), (None,)], "v string")
    d = {r.value: (r.frequency, r["index"]) for r in fx.learn_dictionary(df, "v").collect()}
    assert d == {"c": (2, 0.0), "a": (1, 1.0), "b": (1, 2.0)}
    model = Pipeline(stages=fx.indexers([("v", "i")])).fit(df)
    assert list(model.stages[0].labels) == ["c", "a", "b"]
    assert model.transform(df).count() == 4  # the null row is skipped


def test_counted_rows_teach_the_same_dictionaries(spark):
    seen = [("a", "true", 2), ("b", "false", 3), ("c", "false", 1), ("a", "false", 1)]
    counted = spark.createDataFrame(seen, "primary_type string, domestic_str string, rows long")
    rows = counted.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("rows").cast("int"))))
    found, wanted = fx.fit_features(counted, "rows"), fx.fit_features(rows)
    assert [list(m.labels) for m in found.stages[:2]] == [list(m.labels) for m in wanted.stages[:2]] == [["a", "b", "c"], ["false", "true"]]


def test_unseen_values_are_skipped(spark):
    train = spark.createDataFrame([("a", "true"), ("b", "false")], "primary_type string, domestic_str string")
    test = spark.createDataFrame([("a", "true"), ("z", "true")], "primary_type string, domestic_str string")
    model = Pipeline(stages=fx.indexers()).fit(train)
    assert [r.primary_type for r in model.transform(test).collect()] == ["a"]


def test_split_is_disjoint_complete_and_repeatable(spark, sf01):
    from blotter.plans.modelling import prepared_incidents

    rows = prepared_incidents(spark, sf01)
    n = rows.count()
    a = fx.random_split(rows).groupBy("is_train").count().collect()
    b = fx.random_split(rows).groupBy("is_train").count().collect()
    assert sorted(a) == sorted(b)
    train, test = fx.train_test_split(rows)
    try:
        assert train.count() + test.count() == n
        share = train.count() / n
        assert abs(share - 0.8) <= 4 * (0.16 / n) ** 0.5
        assert train.join(test, on=[*rows.columns], how="left_semi").count() <= rows.count() - rows.distinct().count()
    finally:
        train.unpersist()
        test.unpersist()


def test_features_array(spark, sf001):
    from blotter.plans.encoding import assemble_features

    out = assemble_features(spark, sf001)
    r = out.first()
    assert len(r.features) == 4 and all(isinstance(x, float) for x in r.features)


def test_keyed_split_survives_repartitioning(spark, sf01):
    from blotter.plans.modelling import prepared_incidents

    rows = prepared_incidents(spark, sf01).select("record_id")
    a = fx.random_split(rows, key=["record_id"])
    b = fx.random_split(rows.repartition(7), key=["record_id"])
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
