"""How the arrest model would have done in past years.

For each test year a forest learns from all earlier years and is tested on that
year, as if it had been trained on the last day before. The prepared rows are stored
once, by year; each fit reads only the years it may see. Scores of all years are
evaluated together.
"""

from __future__ import annotations

import logging
import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blotter.operators import features as fx
from blotter.plans.modelling import (
    WEIGHT,
    ModelSpec,
    default_models,
    encoded_points,
    holdout_metrics,
    positive_probability,
    prepared_incidents,
    store_scores,
)
from blotter.storage import run_dir, shared_dir

log = logging.getLogger(__name__)

TEST_YEARS = range(2020, 2026)
SCORED_SCHEMA = "test_year int, label int, p_arrest double, predicted double"

BACKTEST_SCHEMA = T.StructType(
    [
        T.StructField("test_year", T.IntegerType()),
        T.StructField("train_rows", T.LongType()),
        T.StructField("test_rows", T.LongType()),
        T.StructField("scored_rows", T.LongType()),
        T.StructField("auc", T.DoubleType()),
        T.StructField("accuracy", T.DoubleType()),
    ]
)


def _score_year(rows: DataFrame, year: int, train_rows: int, spec: ModelSpec, can_fit: bool, path: str) -> int:
    """Score one year by a model of the earlier ones; returns the number of rows scored."""
    train, test = rows.filter(F.col("year") < year), rows.filter(F.col("year") == year)
    stages = fx.fit_features(train)
    encoded_test = stages.transform(test)
    if not can_fit:
        return encoded_test.count()
    encoded = encoded_points(stages, train, train_rows)
    try:
        model = spec.build(fx.category_count(stages)).setWeightCol(WEIGHT).fit(encoded)
    finally:
        encoded.unpersist()
    scored = positive_probability(model.transform(encoded_test)).select(
        F.lit(year).alias("test_year"), F.col("label").cast("int").alias("label"), "p_arrest", "predicted"
    )
    store_scores(scored, path, year)
    return scored.sparkSession.read.schema(SCORED_SCHEMA).parquet(os.path.join(path, f"part={year}")).count()


def backtest(spark: SparkSession, prepared: DataFrame, years: Sequence[int] = TEST_YEARS, spec: ModelSpec | None = None) -> DataFrame:
    """One row for each of ``years`` that has rows itself and in earlier years.

    ``auc`` and ``accuracy`` are null where no row is scored or the earlier years have
    only one outcome; ``auc`` also where the scored rows have only one.
    """
    shared_dir(spark)  # tree learners checkpoint node ids there
    spec = spec or next(own for own in default_models() if own.name == "forest")
    root = run_dir(spark, "backtest")
    columns = ["year", "district", "primary_type", "hour", "domestic_str", "label"]
    kept = prepared.filter(F.col("year").isNotNull()).select(*columns, *[c for c in prepared.columns if c == fx.ROW_KEY])
    # Exports come roughly in order of date, so each task writes few years.
    kept.write.partitionBy("year").parquet(os.path.join(root, "rows"))
    rows = spark.read.schema(kept.schema).parquet(os.path.join(root, "rows"))
    sizes = {row.year: row for row in rows.groupBy("year").agg(F.count("*").alias("rows"), F.sum("label").alias("arrests")).collect()}
    path, out, fitted = os.path.join(root, "scores"), {}, False
    for year in years:
        earlier = [own for other, own in sizes.items() if other < year]
        if year not in sizes or not earlier:
            continue
        train_rows, arrests = sum(own.rows for own in earlier), sum(own.arrests for own in earlier)
        can_fit = 0 < arrests < train_rows
        scored_rows = _score_year(rows, year, train_rows, spec, can_fit, path)
        fitted |= can_fit
        out[year] = (year, train_rows, sizes[year].rows, scored_rows)
        log.info("tested %d after fitting on %d rows", year, train_rows)
    metrics = {}
    if fitted:
        table = spark.read.schema(SCORED_SCHEMA).parquet(path)
        metrics = {row["test_year"]: (row["auc"], float(row["accuracy"])) for row in holdout_metrics(table, ("test_year",))}
    return spark.createDataFrame([(*row, *metrics.get(year, (None, None))) for year, row in out.items()], BACKTEST_SCHEMA)


def arrest_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The forest of the training job, tested on each year from 2020 after fitting on all earlier ones."""
    return backtest(spark, prepared_incidents(spark, tables_dir))
