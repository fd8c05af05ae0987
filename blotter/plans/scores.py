"""Jobs over model scores: confusion cells, metrics, ROC areas, comparison.

Each model's scores are rows of (model_name, record_id, label, probability,
prediction). Every job groups by model, so the number of models does not
limit scale and one model holding most rows is combined map-side.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.operators import auc as roc
from blotter.operators import metrics as m
from blotter.operators.calibration import calibration
from blotter.operators.versions import latest_version
from blotter.plans.records import write_table
from blotter.storage import run_dir
from blotter.tables import read_incidents, read_table


def _scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "scored_incidents")


def confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return m.confusion_matrix(_scores(spark, tables_dir))


def _metric(spark: SparkSession, tables_dir: str, name: str, expr) -> DataFrame:
    cells = m.confusion_matrix(_scores(spark, tables_dir))
    return cells.select("model_name", expr.alias(name))


def accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _metric(spark, tables_dir, "accuracy", m.accuracy_expr())


def weighted_precision(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _metric(spark, tables_dir, "precision", m.weighted_precision_expr())


def weighted_recall(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _metric(spark, tables_dir, "recall", m.weighted_recall_expr())


def weighted_f1(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _metric(spark, tables_dir, "f1", m.weighted_f1_expr())


def auc_roc(spark: SparkSession, tables_dir: str) -> DataFrame:
    return roc.exact_auc(_scores(spark, tables_dir), ["model_name"])


def binned_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    return roc.binned_auc(_scores(spark, tables_dir), ["model_name"], num_bins=1000)


def evaluate_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = m.evaluate_scores(_scores(spark, tables_dir))
    return out.select("model_name", "scored_rows", "auc", "accuracy", "f1", "precision", "recall")


def compare_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    return m.rank_by_auc(m.evaluate_scores(_scores(spark, tables_dir)))


def best_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    aucs = roc.exact_auc(_scores(spark, tables_dir), ["model_name"])
    return m.best_by_auc(aucs).select("model_name", "auc")


def threshold_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each model and possible threshold: hits, false alarms and the rates they give."""
    return roc.threshold_curve(_scores(spark, tables_dir), ["model_name"])


def calibrated_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each model and score, the arrest probability that the score stands for.

    The fitted function of each model is kept in the run's folder, for later scores.
    """
    return calibration(_scores(spark, tables_dir), run_dir(spark, "calibration"))


def metrics_by_district(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy and AUC per (model, district of the incident's current version)."""
    current = latest_version(read_incidents(spark, tables_dir)).select("record_id", "district")
    joined_scores = _scores(spark, tables_dir).join(current, on="record_id", how="left").select(
        "model_name", "district", "label", "probability", "prediction"
    )
    # Both the cells and the ROC job read the joined scores: store them once.
    scores = write_table(joined_scores, os.path.join(run_dir(spark, "district_scores"), "scores"))
    groups = ["model_name", "district"]
    cells = scores.groupBy(*groups).agg(
        F.count(F.lit(1)).alias("scored_rows"),
        F.count_if(F.col("prediction") == F.col("label").cast("double")).alias("_correct"),
    )
    aucs = roc.exact_auc(scores, groups)
    cells = cells.alias("c")
    aucs = aucs.alias("a")
    cond = [F.col(f"c.{g}").eqNullSafe(F.col(f"a.{g}")) for g in groups]
    joined = cells.join(aucs, on=cond, how="left")
    return joined.select(
        F.col("c.model_name").alias("model_name"),
        F.col("c.district").alias("district"),
        "scored_rows",
        (F.col("_correct") / F.col("scored_rows")).alias("accuracy"),
        F.col("a.auc").alias("auc"),
    )


# Reference statements in portable SQL over tables registered under their
# own names; the tests run them on DuckDB and compare.

_CELLS_SQL = """
SELECT model_name,
       COUNT(*) FILTER (WHERE label = 0 AND prediction = 0) AS tn,
       COUNT(*) FILTER (WHERE label = 0 AND prediction = 1) AS fp,
       COUNT(*) FILTER (WHERE label = 1 AND prediction = 0) AS fn,
       COUNT(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp
FROM scored_incidents GROUP BY model_name
"""

CONFUSION_MATRIX_SQL = _CELLS_SQL


def _div(num: str, den: str) -> str:
    return f"(CASE WHEN ({den}) = 0 THEN 0.0 ELSE ({num})::DOUBLE / ({den}) END)"


_N = "(tn + fp + fn + tp)"
_W0, _W1 = _div("tn + fp", _N), _div("tp + fn", _N)
_P0, _P1 = _div("tn", "tn + fn"), _div("tp", "tp + fp")
_R0, _R1 = _div("tn", "tn + fp"), _div("tp", "tp + fn")


def _f1(p: str, r: str) -> str:
    return f"(CASE WHEN {p} + {r} = 0 THEN 0.0 ELSE 2 * {p} * {r} / ({p} + {r}) END)"


ACCURACY_EXPR_SQL = _div("tn + tp", _N)
PRECISION_EXPR_SQL = f"({_W0} * {_P0} + {_W1} * {_P1})"
RECALL_EXPR_SQL = f"({_W0} * {_R0} + {_W1} * {_R1})"
F1_EXPR_SQL = f"({_W0} * {_f1(_P0, _R0)} + {_W1} * {_f1(_P1, _R1)})"

ACCURACY_SQL = f"SELECT model_name, {ACCURACY_EXPR_SQL} AS accuracy FROM ({_CELLS_SQL})"
WEIGHTED_PRECISION_SQL = f"SELECT model_name, {PRECISION_EXPR_SQL} AS precision FROM ({_CELLS_SQL})"
WEIGHTED_RECALL_SQL = f"SELECT model_name, {RECALL_EXPR_SQL} AS recall FROM ({_CELLS_SQL})"
WEIGHTED_F1_SQL = f"SELECT model_name, {F1_EXPR_SQL} AS f1 FROM ({_CELLS_SQL})"

# Exact ROC area by the rank-sum formula over distinct scores.
AUC_ROC_SQL = """
WITH d AS (
  SELECT model_name, probability AS s,
         COUNT(*) FILTER (WHERE label = 1) AS pos, COUNT(*) FILTER (WHERE label = 0) AS neg
  FROM scored_incidents GROUP BY model_name, probability
), c AS (
  SELECT *, COALESCE(SUM(neg) OVER (PARTITION BY model_name ORDER BY s
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS neg_below
  FROM d
)
SELECT model_name,
       CASE WHEN SUM(pos) > 0 AND SUM(neg) > 0
            THEN CAST(SUM(pos * (neg_below + neg / 2.0)) / (SUM(pos) * SUM(neg)) AS DOUBLE) END AS auc
FROM c GROUP BY model_name
"""

THRESHOLD_CURVE_SQL = """
WITH d AS (
  SELECT model_name, probability AS threshold,
         COUNT(*) FILTER (WHERE label = 1) AS pos, COUNT(*) FILTER (WHERE label = 0) AS neg
  FROM scored_incidents GROUP BY model_name, probability
), c AS (
  SELECT model_name, threshold,
         CAST(SUM(pos) OVER (PARTITION BY model_name ORDER BY threshold DESC) AS BIGINT) AS tp,
         CAST(SUM(neg) OVER (PARTITION BY model_name ORDER BY threshold DESC) AS BIGINT) AS fp,
         SUM(pos) OVER (PARTITION BY model_name) AS positives, SUM(neg) OVER (PARTITION BY model_name) AS negatives
  FROM d
)
SELECT model_name, threshold, tp, fp,
       CAST(tp / NULLIF(positives, 0) AS DOUBLE) AS recall,
       CAST(fp / NULLIF(negatives, 0) AS DOUBLE) AS false_positive_rate,
       CAST(tp / NULLIF(tp + fp, 0) AS DOUBLE) AS precision
FROM c
"""

EVALUATE_SCORES_SQL = f"""
SELECT c.model_name, CAST({_N} AS BIGINT) AS scored_rows, a.auc, {ACCURACY_EXPR_SQL} AS accuracy,
       {F1_EXPR_SQL} AS f1, {PRECISION_EXPR_SQL} AS precision, {RECALL_EXPR_SQL} AS recall
FROM ({_CELLS_SQL}) c LEFT JOIN ({AUC_ROC_SQL}) a ON c.model_name = a.model_name
"""

COMPARE_MODELS_SQL = f"""
SELECT c.model_name, CAST({_N} AS BIGINT) AS scored_rows, a.auc, {ACCURACY_EXPR_SQL} AS accuracy,
       {F1_EXPR_SQL} AS f1, {PRECISION_EXPR_SQL} AS precision, {RECALL_EXPR_SQL} AS recall,
       tn, fp, fn, tp,
       CAST(ROW_NUMBER() OVER (ORDER BY a.auc DESC NULLS LAST, c.model_name ASC NULLS LAST) AS INTEGER) AS auc_rank
FROM ({_CELLS_SQL}) c LEFT JOIN ({AUC_ROC_SQL}) a ON c.model_name = a.model_name
"""

BEST_MODEL_SQL = f"""
SELECT model_name, auc FROM ({AUC_ROC_SQL}) WHERE auc IS NOT NULL
ORDER BY auc DESC, model_name ASC LIMIT 1
"""
