"""Forest tuning: k-fold cross-validated grid search by ROC area.

The search runs on the training set only. Training rows draw a fold at
random (seed 42) and are counted by inputs, label and fold; all that follows works on these
counts, unless there are so few rows that each is a point of its own. For each held-out fold the dictionaries are learned on the
other folds (so each fold sees only its own categories), the encoded rows
are persisted as weighted points, and every grid setting fits a forest on them. Held-out
rows that agree in all inputs and the label are scored once and counted. A small
thread pool submits fits concurrently, as MLlib's own cross-validator does; the next
fold's fits start while the last ones of a fold still run. Each fit writes its
held-out scores and lets its model go, and a fold's rows go with its last fit. All scores are then evaluated in one grouped ROC job instead
of one job per model. The best setting (highest mean AUC, ties
to fewer trees, then shallower) is refitted on all training rows and scored
on the test set.
"""

from __future__ import annotations

import itertools
import logging
import os
import time
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blotter.functions.draws import uniform_draw
from blotter.operators import features as fx
from blotter.operators.auc import exact_auc
from blotter.operators.prepare import REQUIRED_FOR_MODEL
from blotter.plans.modelling import (
    WEIGHT,
    dealt,
    encoded_points,
    model_rows,
    positive_probability,
    prepared_incidents,
    store_scores,
    stored_kinds,
)
from blotter.storage import run_dir, shared_dir

log = logging.getLogger(__name__)

# The search space: tree counts and depths of the forest.
NUM_TREES = (50, 100, 200)
MAX_DEPTH = (3, 5, 10)

# Fits submitted at once: one fit alone waits for its slowest task at every level of its trees.
PARALLEL_FITS = 4

# Every partition gathers statistics for all nodes of all trees, so fits that run side by side take few partitions each.
SEARCH_PARTITIONS = 3


def param_grid(num_trees=NUM_TREES, max_depth=MAX_DEPTH) -> list[tuple[int, int]]:
    """Cartesian product of settings as (num_trees, max_depth)."""
    return list(itertools.product(num_trees, max_depth))


def forest(num_trees: int, max_depth: int, category_count: int, max_bins: int = 64, seed: int = 42):
    return RandomForestClassifier(
        featuresCol="features",
        labelCol="label",
        numTrees=num_trees,
        maxDepth=max_depth,
        maxBins=max(max_bins, category_count),
        seed=seed,
        cacheNodeIds=True,
        maxMemoryInMB=512,
    )


def assign_folds(train: DataFrame, folds: int = 3, seed: int = 42, col: str = "fold", key=None) -> DataFrame:
    """A random fold 0..folds-1 per row.

    Drawn from a hash of the ``key`` columns, or of the row key where the rows
    carry one, so that folds don't depend on the data layout; else ``rand(seed)``.
    """
    key = key or ([fx.ROW_KEY] if fx.ROW_KEY in train.columns else None)
    draw = uniform_draw(seed, "fold", *key) if key else F.rand(seed)
    return train.withColumn(col, F.least(F.floor(draw * folds), F.lit(folds - 1)).cast("int"))


@dataclass
class SearchResult:
    fold_scores: DataFrame  # num_trees, max_depth, fold, fold_auc
    search_seconds: float


FOLD_SCHEMA = T.StructType(
    [
        T.StructField("num_trees", T.IntegerType()),
        T.StructField("max_depth", T.IntegerType()),
        T.StructField("fold", T.IntegerType()),
        T.StructField("fold_auc", T.DoubleType()),
    ]
)


# Points alike follow each other into the same tree nodes, which makes deep trees about a third cheaper to grow.
POINT_ORDER = ("primary_type", "domestic_str", "district", "hour", "label")

HELD_OUT_SCHEMA = "num_trees int, max_depth int, fold int, label int, p_arrest double, rows long"


@dataclass
class Fold:
    """What the fits of one held-out fold share."""

    number: int
    points: DataFrame  # weighted points of all other folds
    held_out: DataFrame  # the different rows of this fold and their numbers
    category_count: int

    def release(self) -> None:
        self.points.unpersist()
        self.held_out.unpersist()


def _encode_fold(with_folds: DataFrame, kinds: DataFrame, k: int, sizes: dict) -> Fold:
    others = kinds.filter(F.col("_fold") != k).groupBy(*REQUIRED_FOR_MODEL).agg(F.sum("rows").alias("rows"))
    features = fx.fit_features(others, "rows")
    fit_rows = with_folds.filter(F.col("_fold") != k)
    points = encoded_points(
        features, fit_rows, sum(sizes.values()) - sizes.get(k, 0), POINT_ORDER, SEARCH_PARTITIONS, others
    )
    held_out = features.transform(kinds.filter(F.col("_fold") == k).drop("_fold"))
    return Fold(k, points, dealt(held_out, SEARCH_PARTITIONS).persist(StorageLevel.MEMORY_AND_DISK), fx.category_count(features))


def _fit_and_score(fold: Fold, setting: tuple[int, int], seed: int, path: str, number: int) -> None:
    """Fit one setting on the other folds and write its scores of the held-out one."""
    trees, depth = setting
    model = forest(trees, depth, fold.category_count, seed=seed).setWeightCol(WEIGHT).fit(fold.points)
    scored = positive_probability(model.transform(fold.held_out)).select(
        F.lit(trees).alias("num_trees"), F.lit(depth).alias("max_depth"), F.lit(fold.number).alias("fold"),
        F.col("label").cast("int").alias("label"), "p_arrest", "rows",
    )
    store_scores(scored, path, number)


def _search(
    with_folds: DataFrame, kinds: DataFrame, folds: int, sizes: dict, grid: list, seed: int, parallelism: int, path: str
) -> None:
    """Fit every setting once for each held-out fold and write all held-out scores."""
    # The longest fits of a fold come first, so that none of them is left to run alone at the end.
    grid = sorted(grid, key=lambda setting: setting[0] * setting[1], reverse=True)
    running = []
    pool = ThreadPoolExecutor(max_workers=max(1, parallelism))
    try:
        for k in range(folds):
            fold = _encode_fold(with_folds, kinds, k, sizes)
            fits = [pool.submit(_fit_and_score, fold, setting, seed, path, k * len(grid) + i) for i, setting in enumerate(grid)]
            running.append((fold, fits))
        for fold, fits in running:
            for fit in fits:
                fit.result()
            fold.release()
            log.info("fold %d fitted %d settings", fold.number, len(grid))
    finally:
        pool.shutdown(cancel_futures=True)
        for fold, _ in running:
            fold.release()


def cross_validate_forest(
    train: DataFrame,
    grid: list[tuple[int, int]] | None = None,
    folds: int = 3,
    seed: int = 42,
    parallelism: int = PARALLEL_FITS,
    key=None,
) -> SearchResult:
    """Held-out AUC of every setting on every fold, computed from ``train`` alone."""
    spark = train.sparkSession
    shared_dir(spark)  # node-id caches checkpoint into the shared folder
    grid = grid or param_grid()
    start = time.perf_counter()
    wanted = [c for c in train.columns if c in REQUIRED_FOR_MODEL or c == fx.ROW_KEY]
    with_folds = assign_folds(train, folds, seed, "_fold", key).select(*wanted, "_fold")
    kinds = stored_kinds(with_folds, "_fold")
    path = os.path.join(run_dir(spark, "forest_search"), "scores")
    try:
        sizes = {row["_fold"]: row["size"] for row in kinds.groupBy("_fold").agg(F.sum("rows").alias("size")).collect()}
        with_folds.persist(StorageLevel.MEMORY_AND_DISK)  # filled only if there are so few rows that each is a point
        _search(with_folds, kinds, folds, sizes, grid, seed, parallelism, path)
    finally:
        with_folds.unpersist()
        kinds.unpersist()
    scores = spark.read.schema(HELD_OUT_SCHEMA).parquet(path)
    aucs = exact_auc(scores, ["num_trees", "max_depth", "fold"], "p_arrest", "label", "fold_auc", count_col="rows")
    rows = [(r["num_trees"], r["max_depth"], r["fold"], r["fold_auc"]) for r in aucs.collect()]
    seconds = time.perf_counter() - start
    log.info("search of %d settings x %d folds took %.1fs", len(grid), folds, seconds)
    return SearchResult(spark.createDataFrame(rows, FOLD_SCHEMA), seconds)


def mean_scores(fold_scores: DataFrame) -> DataFrame:
    """Mean held-out AUC per setting."""
    return fold_scores.groupBy("num_trees", "max_depth").agg(F.avg("fold_auc").alias("mean_auc"))


def best_setting(means: DataFrame) -> DataFrame:
    """Highest mean AUC; ties to fewer trees, then shallower trees."""
    return means.orderBy(F.desc_nulls_last("mean_auc"), "num_trees", "max_depth").limit(1)


@dataclass
class TuningResult:
    search: SearchResult
    means: list  # (num_trees, max_depth, mean_auc)
    best: tuple[int, int, float]
    holdout_auc: float | None
    scored_rows: int


def tune_forest(spark: SparkSession, prepared: DataFrame, grid=None, folds: int = 3, seed: int = 42,
                parallelism: int = PARALLEL_FITS) -> TuningResult:
    """Search on train, refit the best setting on all train rows, score the test set.

    Callers who want several reports of one search keep the result.
    """
    rows = model_rows(prepared)
    train, test = fx.train_test_split(rows, (0.8, 0.2), seed, persist=False)
    try:
        search = cross_validate_forest(train, grid, folds, seed, parallelism)
        means = [(r["num_trees"], r["max_depth"], r["mean_auc"]) for r in mean_scores(search.fold_scores).collect()]
        means.sort(key=lambda m: (-(m[2] if m[2] is not None else float("-inf")), m[0], m[1]))
        best = means[0]
        kinds = stored_kinds(train)
        features = fx.fit_features(kinds, "rows")
        enc_train = encoded_points(features, train, kinds.agg(F.sum("rows")).first()[0], POINT_ORDER, None, kinds)
        try:
            model = forest(best[0], best[1], fx.category_count(features), seed=seed).setWeightCol(WEIGHT).fit(enc_train)
        finally:
            enc_train.unpersist()
            kinds.unpersist()
        test_kinds = stored_kinds(test)
        scored = positive_probability(model.transform(features.transform(test_kinds))).withColumn("_g", F.lit(0))
        scored = scored.select("_g", "label", "p_arrest", "rows").persist(StorageLevel.MEMORY_AND_DISK)
        try:
            auc_row = exact_auc(scored, ["_g"], "p_arrest", "label", "auc", count_col="rows").first()
            scored_rows = scored.agg(F.coalesce(F.sum("rows"), F.lit(0))).first()[0]
        finally:
            scored.unpersist()
            test_kinds.unpersist()
        return TuningResult(search, means, best, auc_row["auc"] if auc_row else None, scored_rows)
    finally:
        rows.unpersist()


def _tuned(spark: SparkSession, tables_dir: str) -> TuningResult:
    return tune_forest(spark, prepared_incidents(spark, tables_dir))


def cross_validate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out AUC of every setting and fold, from the training rows alone."""
    train, test = fx.train_test_split(prepared_incidents(spark, tables_dir), (0.8, 0.2), persist=False)
    return cross_validate_forest(train).fold_scores


def cv_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mean_scores(cross_validate(spark, tables_dir))


def best_params(spark: SparkSession, tables_dir: str) -> DataFrame:
    return best_setting(cv_results(spark, tables_dir))


HOLDOUT_SCHEMA = T.StructType(
    [
        T.StructField("num_trees", T.IntegerType()),
        T.StructField("max_depth", T.IntegerType()),
        T.StructField("scored_rows", T.LongType()),
        T.StructField("test_auc", T.DoubleType()),
    ]
)


def tuned_holdout_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    r = _tuned(spark, tables_dir)
    return spark.createDataFrame([(r.best[0], r.best[1], r.scored_rows, r.holdout_auc)], HOLDOUT_SCHEMA)


TUNING_SCHEMA = T.StructType(
    [
        T.StructField("num_trees", T.IntegerType()),
        T.StructField("max_depth", T.IntegerType()),
        T.StructField("mean_auc", T.DoubleType()),
        T.StructField("is_best", T.BooleanType()),
        T.StructField("holdout_auc", T.DoubleType()),
    ]
)


def forest_tuning(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nine settings with mean AUC; the best row carries the refitted test AUC."""
    r = _tuned(spark, tables_dir)
    best = (r.best[0], r.best[1])
    rows = [
        (t, d, auc, (t, d) == best, r.holdout_auc if (t, d) == best else None)
        for t, d, auc in r.means
    ]
    return spark.createDataFrame(rows, TUNING_SCHEMA)
