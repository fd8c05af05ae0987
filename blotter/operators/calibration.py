"""Scores corrected so that they can be read as probabilities.

Of the functions that never fall as the score rises, isotonic regression finds the one
closest to the true outcomes. Equal scores are added up first, so the fit sees a row for
each distinct score with its weight.
"""

from __future__ import annotations

import os
from functools import reduce
from urllib.parse import quote

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.storage import stored


def function_path(path: str, name: str | None) -> str:
    """Where ``calibration`` keeps a model's function under ``path``."""
    return os.path.join(path, "functions", quote(name, safe="") if name is not None else "__null__")


def calibration(scores: DataFrame, path: str) -> DataFrame:
    """Per model_name and probability: ``rows``, ``arrest_share`` among them and the ``calibrated`` score.

    There is one fit for each model. Each is saved under ``path``; ``corrected`` applies it.
    """
    known = scores.where(F.col("probability").isNotNull() & ~F.isnan("probability") & F.col("label").isin(0, 1))
    points = stored(known.groupBy("model_name", "probability").agg(F.count("*").alias("rows"), F.avg("label").alias("arrest_share")), "score_points")
    learner = IsotonicRegression(featuresCol="probability", labelCol="arrest_share", weightCol="weight", predictionCol="calibrated")
    parts = []
    for row in points.select("model_name").distinct().collect():
        own = points.where(F.col("model_name").eqNullSafe(F.lit(row.model_name))).withColumn("weight", F.col("rows").cast("double"))
        function = learner.fit(own)
        function.save(function_path(path, row.model_name))
        parts.append(function.transform(own).select("model_name", "probability", "rows", "arrest_share", "calibrated"))
    return reduce(DataFrame.unionAll, parts) if parts else points.withColumn("calibrated", F.lit(None).cast("double"))


def corrected(scores: DataFrame, path: str, name: str | None) -> DataFrame:
    """One model's later ``scores`` with the column ``calibrated``, by the function saved under ``path``."""
    return IsotonicRegressionModel.load(function_path(path, name)).transform(scores)
