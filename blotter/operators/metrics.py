"""Classification metrics per model, computed as Spark aggregates.

A single conditional-count aggregate yields the four confusion cells per
group (partial aggregation, so a model scoring most rows costs nothing
extra). Accuracy and the class-weighted precision, recall and F1 are
column expressions over those cells; the ROC area comes from
``blotter.operators.auc``. Weighted metrics follow the multiclass
evaluator's definitions: each per-class value is weighted by the share of
rows whose true label is that class, and any 0/0 counts as 0.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.operators.auc import exact_auc

CELLS = ("tn", "fp", "fn", "tp")


def confusion_matrix(
    df: DataFrame,
    group_cols: Sequence[str] = ("model_name",),
    label_col: str = "label",
    prediction_col: str = "prediction",
) -> DataFrame:
    """tn, fp, fn, tp per group; a missing cell is 0."""
    label = F.col(label_col).cast("double")
    pred = F.col(prediction_col).cast("double")
    return df.groupBy(*group_cols).agg(
        F.count_if((label == 0.0) & (pred == 0.0)).alias("tn"),
        F.count_if((label == 0.0) & (pred == 1.0)).alias("fp"),
        F.count_if((label == 1.0) & (pred == 0.0)).alias("fn"),
        F.count_if((label == 1.0) & (pred == 1.0)).alias("tp"),
    )


def _ratio(num: Column, den: Column) -> Column:
    """num / den as a double, 0 when den is 0."""
    return F.when(den == 0, F.lit(0.0)).otherwise(num.cast("double") / den)


def _cells():
    tn, fp, fn, tp = (F.col(c) for c in CELLS)
    n = tn + fp + fn + tp
    return tn, fp, fn, tp, n


def accuracy_expr() -> Column:
    tn, fp, fn, tp, n = _cells()
    return _ratio(tn + tp, n)


def _per_class():
    tn, fp, fn, tp, n = _cells()
    w1 = _ratio(tp + fn, n)
    w0 = _ratio(tn + fp, n)
    p0, p1 = _ratio(tn, tn + fn), _ratio(tp, tp + fp)
    r0, r1 = _ratio(tn, tn + fp), _ratio(tp, tp + fn)
    return w0, w1, p0, p1, r0, r1


def weighted_precision_expr() -> Column:
    w0, w1, p0, p1, _, _ = _per_class()
    return w0 * p0 + w1 * p1


def weighted_recall_expr() -> Column:
    w0, w1, _, _, r0, r1 = _per_class()
    return w0 * r0 + w1 * r1


def weighted_f1_expr() -> Column:
    w0, w1, p0, p1, r0, r1 = _per_class()

    def f1(p: Column, r: Column) -> Column:
        return F.when(p + r == 0, F.lit(0.0)).otherwise(2.0 * p * r / (p + r))

    return w0 * f1(p0, r0) + w1 * f1(p1, r1)


def classification_metrics(cells: DataFrame, group_cols: Sequence[str] = ("model_name",)) -> DataFrame:
    """Accuracy and class-weighted F1, precision and recall from confusion cells."""
    tn, fp, fn, tp, n = _cells()
    return cells.select(
        *group_cols,
        n.alias("scored_rows"),
        accuracy_expr().alias("accuracy"),
        weighted_f1_expr().alias("f1"),
        weighted_precision_expr().alias("precision"),
        weighted_recall_expr().alias("recall"),
        *CELLS,
    )


def evaluate_scores(
    df: DataFrame,
    group_cols: Sequence[str] = ("model_name",),
    label_col: str = "label",
    prediction_col: str = "prediction",
    score_col: str = "probability",
) -> DataFrame:
    """scored_rows, auc, accuracy, f1, precision, recall and the cells, per group."""
    group_cols = list(group_cols)
    cells = confusion_matrix(df, group_cols, label_col, prediction_col)
    metrics = classification_metrics(cells, group_cols)
    auc = exact_auc(df, group_cols, score_col, label_col, "auc")
    if not group_cols:
        # Both sides are single rows.
        metrics, auc = metrics.withColumn("_one", F.lit(1)), auc.withColumn("_one", F.lit(1))
        group_cols = ["_one"]
    m, a = metrics.alias("m"), auc.alias("a")
    cond = [F.col(f"m.{g}").eqNullSafe(F.col(f"a.{g}")) for g in group_cols]
    joined = m.join(a, on=cond, how="left")
    keys = [F.col(f"m.{g}").alias(g) for g in group_cols if g != "_one"]
    return joined.select(
        *keys, "scored_rows", F.col("a.auc").alias("auc"), "accuracy", "f1", "precision", "recall", *CELLS
    )


def rank_by_auc(df: DataFrame, key: str = "model_name", out_col: str = "auc_rank") -> DataFrame:
    """1 for the highest auc, ties by ``key`` ascending, null auc last.

    The input has one row per model, so the window holds one row per model.
    """
    order = Window.orderBy(F.desc_nulls_last("auc"), F.asc_nulls_last(key))
    return df.withColumn(out_col, F.row_number().over(order))


def best_by_auc(df: DataFrame, key: str = "model_name") -> DataFrame:
    """The row with the highest non-null auc, ties to the smaller ``key``."""
    return df.filter(F.col("auc").isNotNull()).orderBy(F.desc("auc"), F.asc_nulls_last(key)).limit(1)
