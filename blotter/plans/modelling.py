"""Arrest-model jobs: encode, fit, score, evaluate and compare classifiers.

The training job prepares incidents, splits them 80/20 at random (seed
42), learns the category dictionaries on the training rows only, and fits
a regularised logistic regression, a random forest and gradient-boosted
trees on the same four features. The feature stages are fitted once per
split and the encoded train and test sets are persisted while the three
models fit, instead of re-learning dictionaries for every model. Test rows
with a category never seen in training are not scored, so ``scored_rows``
may be below the test size.

Tree learners need at least as many bins as the largest categorical
feature has values; when the dictionary outgrows the requested bins they
are raised to its size (a larger bin count only refines numeric splits).

Rows that agree in all inputs and the label are one point to a learner, weighted by
their number, so a fit costs no more with ten times the rows. A forest draws its
bootstrap samples from points; ``fit_points`` keeps these light enough for that.
"""

from __future__ import annotations

import logging
import math
import os
import time
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.ml.classification import GBTClassifier, LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blotter.operators import features as fx
from blotter.operators.auc import exact_auc
from blotter.operators.metrics import classification_metrics, confusion_matrix
from blotter.operators.prepare import PREPARED_COLUMNS, REQUIRED_FOR_MODEL, prepare_incidents
from blotter.storage import run_dir, shared_dir
from blotter.tables import read_incidents

log = logging.getLogger(__name__)

MODEL_NAMES = ("linear", "forest", "boosted")


@dataclass
class ModelSpec:
    """A classifier and its settings in the training job."""

    name: str
    kind: str
    params: dict = field(default_factory=dict)

    def build(self, category_count: int):
        p = dict(self.params)
        common = dict(featuresCol="features", labelCol="label")
        if self.kind == "linear":
            return LogisticRegression(**common, **p)
        p["maxBins"] = max(int(p.get("maxBins", 32)), category_count)
        if self.kind == "forest":
            return RandomForestClassifier(**common, **p)
        if self.kind == "boosted":
            return GBTClassifier(**common, **p)
        raise ValueError(f"unknown model kind {self.kind!r}")


def default_models() -> list[ModelSpec]:
    """Linear: 100 iterations, L2 0.01. Forest: 100 trees, depth 5. Boosted: 50 rounds, depth 5."""
    return [
        ModelSpec("linear", "linear", dict(maxIter=100, regParam=0.01, elasticNetParam=0.0, standardization=True)),
        ModelSpec(
            "forest",
            "forest",
            dict(
                numTrees=100, maxDepth=5, maxBins=64, seed=42, impurity="gini", bootstrap=True,
                cacheNodeIds=True, maxMemoryInMB=512,
            ),
        ),
        ModelSpec("boosted", "boosted", dict(maxIter=50, maxDepth=5, maxBins=64, seed=42, stepSize=0.1, lossType="logistic")),
    ]


def positive_probability(df: DataFrame, prob_col: str = "probability", out_col: str = "p_arrest") -> DataFrame:
    """Append the predicted probability of the positive class and the 0.5-threshold class."""
    p = vector_to_array(F.col(prob_col), "float64")[1]
    return df.withColumn(out_col, p).withColumn("predicted", (F.col(out_col) > 0.5).cast("double"))


@dataclass
class EncodedSplit:
    """Train and test rows encoded with dictionaries learned on train."""

    train: DataFrame  # weighted points that stand for all training rows
    test: DataFrame
    train_rows: int
    test_rows: int | None  # None if they weren't counted
    category_count: int
    feature_model: object

    def release(self) -> None:
        self.train.unpersist()
        self.test.unpersist()


#: Rows of a partition that models are fitted on, and the fewest partitions, which keep small fits busy.
FIT_ROWS = 500_000
LEAST_FIT_PARTITIONS = 8


def fit_partitions(rows: int) -> int:
    """Partitions for fitting on so many rows, the same on any cluster."""
    return max(LEAST_FIT_PARTITIONS, math.ceil(rows / FIT_ROWS))


def dealt(df: DataFrame, partitions: int) -> DataFrame:
    """``df`` in so many partitions for iterative fitting.

    Tree learners draw their samples by partition and place, so rows with a key are
    dealt and ordered by it: the same rows then fit the same model on any cluster.
    """
    if fx.ROW_KEY in df.columns:
        return df.repartition(partitions, fx.ROW_KEY).sortWithinPartitions(fx.ROW_KEY)
    return df.repartition(partitions)


def spread(df: DataFrame, rows: int) -> DataFrame:
    """Deal ``df``, which has about ``rows`` rows, over as many partitions as these call for."""
    return dealt(df, fit_partitions(rows))


#: Up to so many rows, each is a point of its own; more rows are fitted as about so many lots of equal rows.
FIT_POINTS = 50_000
WEIGHT = "_weight"


def row_kinds(rows: DataFrame) -> DataFrame:
    """The different rows, by inputs and label, and how many there are of each."""
    return rows.groupBy(*REQUIRED_FOR_MODEL).agg(F.count(F.lit(1)).alias("rows"))


def stored_kinds(rows: DataFrame, *parts: str) -> DataFrame:
    """``row_kinds`` within each of ``parts``, persisted.

    There are no more than the model's categories and hours can make up, so few partitions
    hold them. Kinds lie together, so that grouping them further moves nothing.
    """
    kinds = rows.groupBy(*REQUIRED_FOR_MODEL, *parts).agg(F.count(F.lit(1)).alias("rows"))
    return kinds.repartition(LEAST_FIT_PARTITIONS, *REQUIRED_FOR_MODEL).persist(StorageLevel.MEMORY_AND_DISK)


def fit_points(train: DataFrame, rows: int, kinds: DataFrame | None = None) -> DataFrame:
    """Training rows as weighted points; ``rows`` is their number, ``kinds`` their ``row_kinds`` if already counted.

    Rows equal in inputs and label are dealt into lots of one size, the last of each
    kind smaller. Every row counts in full, so sums over points are those over rows. Only
    a bootstrap sample notices lots: it draws all rows of one together.
    """
    size = math.ceil(rows / FIT_POINTS)
    if size <= 1:
        return train.withColumn(WEIGHT, F.lit(1.0))
    kinds = row_kinds(train) if kinds is None else kinds
    lots = kinds.withColumn("_start", F.explode(F.sequence(F.lit(0).cast("long"), F.col("rows") - 1, F.lit(size).cast("long"))))
    return lots.select(
        *REQUIRED_FOR_MODEL,
        F.least(F.lit(size), F.col("rows") - F.col("_start")).cast("double").alias(WEIGHT),
        F.xxhash64(*REQUIRED_FOR_MODEL, "_start").alias(fx.ROW_KEY),
    )


def encoded_points(
    stages, train: DataFrame, rows: int, order: Sequence[str] = (), partitions: int | None = None, kinds: DataFrame | None = None
) -> DataFrame:
    """The points of ``train``, encoded, dealt out for fitting and put in ``order`` within each partition."""
    encoded = stages.transform(fit_points(train, rows, kinds))
    points = dealt(encoded, partitions) if partitions else spread(encoded, min(rows, FIT_POINTS))
    if order:
        points = points.sortWithinPartitions(*order, *[c for c in points.columns if c == fx.ROW_KEY])
    return points.persist(StorageLevel.MEMORY_AND_DISK)


def model_rows(prepared: DataFrame) -> DataFrame:
    """What fitting and scoring need of prepared rows, persisted: a split of them reads the source once, not once a set."""
    wanted = ("record_id", *REQUIRED_FOR_MODEL, fx.ROW_KEY)
    return prepared.select(*[c for c in wanted if c in prepared.columns]).persist(StorageLevel.MEMORY_AND_DISK)


def encode_split(prepared: DataFrame, weights=(0.8, 0.2), seed: int = 42) -> EncodedSplit:
    """Split prepared rows, learn dictionaries on train, encode and persist both sets."""
    rows = model_rows(prepared)
    train, test = fx.train_test_split(rows, weights, seed, persist=False)
    train_rows, test_rows = train.count(), test.count()
    log.info("train rows %d, test rows %d", train_rows, test_rows)
    model = fx.fit_features(train)
    enc_train = encoded_points(model, train, train_rows)
    enc_test = spread(model.transform(test), test_rows).persist(StorageLevel.MEMORY_AND_DISK)
    enc_train.count()
    enc_test.count()
    rows.unpersist()
    return EncodedSplit(enc_train, enc_test, train_rows, test_rows, fx.category_count(model), model)


def encode_train(prepared: DataFrame, weights=(0.8, 0.2), seed: int = 42) -> EncodedSplit:
    """The split of ``encode_split`` for jobs that score test rows once or never: these aren't stored, moved or counted.

    Of the training rows only the different ones and their numbers are kept.
    """
    train, test = fx.train_test_split(prepared, weights, seed, persist=False)
    kinds = stored_kinds(train)
    train_rows = kinds.agg(F.coalesce(F.sum("rows"), F.lit(0))).first()[0]
    model = fx.fit_features(kinds, "rows")
    enc_train = encoded_points(model, train, train_rows, kinds=kinds)
    enc_train.count()
    kinds.unpersist()
    return EncodedSplit(enc_train, model.transform(test), train_rows, None, fx.category_count(model), model)


def prepared_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Model-ready rows, each with a key made of its file and its place in it."""
    incidents = read_incidents(spark, tables_dir).withColumn(fx.ROW_KEY, F.xxhash64("_metadata.file_name", "_metadata.row_index"))
    return prepare_incidents(incidents, keep=(*PREPARED_COLUMNS, fx.ROW_KEY))


@dataclass
class FittedModel:
    spec: ModelSpec
    model: object
    fit_seconds: float
    scored: DataFrame  # test rows with p_arrest and predicted


def fit_model(spec: ModelSpec, split: EncodedSplit) -> FittedModel:
    shared_dir(split.train.sparkSession)  # tree learners checkpoint node ids there
    estimator = spec.build(split.category_count).setWeightCol(WEIGHT)
    start = time.perf_counter()
    model = estimator.fit(split.train)
    seconds = time.perf_counter() - start
    log.info("fitted %s in %.1fs", spec.name, seconds)
    scored = positive_probability(model.transform(split.test))
    return FittedModel(spec, model, seconds, scored)


def store_scores(scored: DataFrame, path: str, number: int) -> None:
    """Write one model's narrow scores, so that its rows and the model can be let go."""
    scored.write.parquet(os.path.join(path, f"part={number}"))


def stored_scores(parts: list[DataFrame], path: str) -> DataFrame:
    """Write each model's narrow scores once and read them back as one table.

    A plan that scores with several fitted models ships every model to every
    task of the stage that unions them; writing each model's scores in its
    own small job, then reading the files, keeps each task to one model and
    cuts the lineage before the grouped evaluation.
    """
    for i, part in enumerate(parts):
        store_scores(part, path, i)
    return parts[0].sparkSession.read.schema(parts[0].schema).parquet(path)


def holdout_metrics(scored: DataFrame, group_cols=("model",)) -> list:
    """Exact AUC plus accuracy, weighted F1/precision/recall and cells, one row per group.

    The scores are materialised once (narrow columns, spilling to disk) and
    both the confusion aggregate and the ROC job read them.
    """
    group_cols = list(group_cols)
    narrow = scored.select(*group_cols, "label", "p_arrest", "predicted").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        cells = confusion_matrix(narrow, group_cols, "label", "predicted")
        metrics = classification_metrics(cells, group_cols)
        aucs = exact_auc(narrow, group_cols, "p_arrest", "label", "auc")
        return metrics.join(aucs, on=group_cols, how="left").collect()
    finally:
        narrow.unpersist()


def _single_model_row(spark: SparkSession, fitted: FittedModel, split: EncodedSplit, extra: dict, schema: T.StructType):
    scored = fitted.scored.withColumn("model", F.lit(fitted.spec.name))
    m = holdout_metrics(scored)[0]
    row = dict(
        train_rows=split.train_rows,
        scored_rows=int(m["scored_rows"]),
        test_auc=m["auc"],
        test_accuracy=float(m["accuracy"]),
        **extra,
    )
    return spark.createDataFrame([tuple(row[f.name] for f in schema.fields)], schema)


def _fit_one(spark: SparkSession, tables_dir: str, name: str, encode=encode_split) -> tuple[FittedModel, EncodedSplit]:
    split = encode(prepared_incidents(spark, tables_dir))
    spec = next(s for s in default_models() if s.name == name)
    return fit_model(spec, split), split


LINEAR_SCHEMA = T.StructType(
    [
        T.StructField("train_rows", T.LongType()),
        T.StructField("scored_rows", T.LongType()),
        T.StructField("intercept", T.DoubleType()),
        T.StructField("coefficients", T.ArrayType(T.DoubleType())),
        T.StructField("test_auc", T.DoubleType()),
        T.StructField("test_accuracy", T.DoubleType()),
    ]
)

TREES_SCHEMA = T.StructType(
    [
        T.StructField("train_rows", T.LongType()),
        T.StructField("scored_rows", T.LongType()),
        T.StructField("num_trees", T.IntegerType()),
        T.StructField("test_auc", T.DoubleType()),
        T.StructField("test_accuracy", T.DoubleType()),
    ]
)


def logistic_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit the linear model; report its coefficients and test scores."""
    fitted, split = _fit_one(spark, tables_dir, "linear")
    try:
        extra = dict(
            intercept=float(fitted.model.intercept),
            coefficients=[float(c) for c in fitted.model.coefficients.toArray()],
        )
        return _single_model_row(spark, fitted, split, extra, LINEAR_SCHEMA)
    finally:
        split.release()


def random_forest(spark: SparkSession, tables_dir: str) -> DataFrame:
    fitted, split = _fit_one(spark, tables_dir, "forest")
    try:
        return _single_model_row(spark, fitted, split, dict(num_trees=fitted.model.getNumTrees), TREES_SCHEMA)
    finally:
        split.release()


def gradient_boosted_trees(spark: SparkSession, tables_dir: str) -> DataFrame:
    fitted, split = _fit_one(spark, tables_dir, "boosted")
    try:
        return _single_model_row(spark, fitted, split, dict(num_trees=fitted.model.getNumTrees), TREES_SCHEMA)
    finally:
        split.release()


def score_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test rows scored by the forest: record_id, label, probability, prediction.

    The training points are released after fitting; the returned frame scores
    the test rows lazily where the source is read, without a shuffle.
    """
    fitted, split = _fit_one(spark, tables_dir, "forest", encode_train)
    split.release()
    return fitted.scored.select(
        "record_id", "label", F.col("p_arrest").alias("probability"), F.col("predicted").alias("prediction")
    )


IMPORTANCE_SCHEMA = T.StructType(
    [
        T.StructField("feature", T.StringType()),
        T.StructField("importance", T.DoubleType()),
        T.StructField("rank", T.IntegerType()),
    ]
)


def importance_table(spark: SparkSession, forest_model, names=fx.FEATURE_NAMES) -> DataFrame:
    """The forest's feature importances, ranked (ties keep feature order)."""
    values = [float(v) for v in forest_model.featureImportances.toArray()]
    order = sorted(range(len(names)), key=lambda i: (-values[i], i))
    rank = {i: r + 1 for r, i in enumerate(order)}
    rows = [(names[i], values[i], rank[i]) for i in range(len(names))]
    return spark.createDataFrame(rows, IMPORTANCE_SCHEMA)


def feature_importances(spark: SparkSession, tables_dir: str) -> DataFrame:
    fitted, split = _fit_one(spark, tables_dir, "forest", encode_train)
    split.release()
    return importance_table(spark, fitted.model)


COMPARISON_SCHEMA = T.StructType(
    [
        T.StructField("model", T.StringType()),
        T.StructField("train_rows", T.LongType()),
        T.StructField("test_rows", T.LongType()),
        T.StructField("scored_rows", T.LongType()),
        T.StructField("auc", T.DoubleType()),
        T.StructField("accuracy", T.DoubleType()),
        T.StructField("f1", T.DoubleType()),
        T.StructField("precision", T.DoubleType()),
        T.StructField("recall", T.DoubleType()),
        T.StructField("tn", T.LongType()),
        T.StructField("fp", T.LongType()),
        T.StructField("fn", T.LongType()),
        T.StructField("tp", T.LongType()),
        T.StructField("fit_seconds", T.DoubleType()),
        T.StructField("is_best", T.BooleanType()),
    ]
)


@dataclass
class ComparisonResult:
    comparison: DataFrame
    importances: DataFrame
    train_rows: int
    test_rows: int


def compare_classifiers(spark: SparkSession, prepared: DataFrame, specs: list[ModelSpec] | None = None) -> ComparisonResult:
    """Fit every model on one split and tabulate test metrics side by side.

    All models' scored test rows are evaluated together, grouped by model,
    so the metrics cost one aggregate rather than one pass per metric.
    """
    specs = specs or default_models()
    split = encode_split(prepared)
    try:
        fitted = [fit_model(s, split) for s in specs]
        parts = [
            f.scored.select(F.lit(f.spec.name).alias("model"), "label", "p_arrest", "predicted") for f in fitted
        ]
        scored = stored_scores(parts, os.path.join(run_dir(spark, "model_comparison"), "scores"))
        metrics = {r["model"]: r for r in holdout_metrics(scored)}
        rows = []
        best_auc, best_name = None, None
        for f in fitted:  # first listed wins a tie
            auc = metrics[f.spec.name]["auc"]
            if auc is not None and (best_auc is None or auc > best_auc):
                best_auc, best_name = auc, f.spec.name
        for f in fitted:
            r = metrics[f.spec.name]
            rows.append(
                (
                    f.spec.name,
                    split.train_rows,
                    split.test_rows,
                    int(r["scored_rows"]),
                    r["auc"],
                    float(r["accuracy"]),
                    float(r["f1"]),
                    float(r["precision"]),
                    float(r["recall"]),
                    int(r["tn"]),
                    int(r["fp"]),
                    int(r["fn"]),
                    int(r["tp"]),
                    float(f.fit_seconds),
                    f.spec.name == best_name,
                )
            )
        forest = next((f.model for f in fitted if f.spec.kind == "forest"), None)
        importances = importance_table(spark, forest) if forest is not None else None
        return ComparisonResult(spark.createDataFrame(rows, COMPARISON_SCHEMA), importances, split.train_rows, split.test_rows)
    finally:
        split.release()


def arrest_model_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The comparison table; the forest's importances are stored beside it as ``feature_importances``."""
    result = compare_classifiers(spark, prepared_incidents(spark, tables_dir))
    path = os.path.join(run_dir(spark, "model_comparison"), "feature_importances")
    result.importances.write.parquet(path)
    log.info("feature importances: %s", path)
    return result.comparison
