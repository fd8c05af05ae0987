"""Area under the ROC curve per group, exact or binned, fully distributed.

The exact area is the Mann-Whitney statistic: over all (positive, negative)
pairs, the share where the positive scores higher, ties counting one half.
With one row per distinct score holding ``pos`` and ``neg`` counts,

    U = sum over scores s of pos(s) * (neg(score < s) + neg(s) / 2)
    AUC = U / (P * N)

The obstacle at scale is ``neg(score < s)``, a running sum in score order.
A window ordered by score would put a whole group's scores in one task, so
instead the distinct scores are range-partitioned by (group, score): every
task holds a contiguous score range and sorts only that. Each task reports,
per group it touches, its positives, negatives and local U. Negatives in
earlier tasks of the same group - the only cross-task term - come from a
tiny table with one row per (group, task), so no step holds more than one
task's share of the data.

The binned area follows the evaluator default of reducing the curve to at
most ``num_bins`` points: rows are cut into equal-count bins by
approximate quantiles, and the same rank sum runs on the bins.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blotter.operators.running import running_totals


def _scored(df: DataFrame, group_cols: Sequence[str], score_col: str, label_col: str, count_col: str | None = None) -> DataFrame:
    """Groups, score, label and number of the rows that count."""
    rows = df.select(
        *group_cols,
        F.col(score_col).cast("double").alias("_score"),
        F.col(label_col).cast("double").alias("_label"),
        (F.col(count_col) if count_col else F.lit(1)).cast("long").alias("_rows"),
    )
    return rows.filter(F.col("_score").isNotNull() & ~F.isnan("_score") & F.col("_label").isin(0.0, 1.0))


def _score_counts(df: DataFrame, group_cols: Sequence[str], score_col: str, label_col: str, count_col: str | None = None) -> DataFrame:
    """One row per (group, distinct score) with positive and negative counts."""
    return _scored(df, group_cols, score_col, label_col, count_col).groupBy(*group_cols, "_score").agg(
        F.sum(F.when(F.col("_label") == 1.0, F.col("_rows")).otherwise(0)).alias("_pos"),
        F.sum(F.when(F.col("_label") == 0.0, F.col("_rows")).otherwise(0)).alias("_neg"),
    )


def _group_key_equal(keys: pd.DataFrame) -> np.ndarray:
    """True where a row's group equals the previous row's group (nulls equal)."""
    if keys.shape[1] == 0:
        eq = np.ones(len(keys), dtype=bool)
        if len(keys):
            eq[0] = False
        return eq
    prev = keys.shift(1)
    same = (keys == prev) | (keys.isna() & prev.isna())
    eq = same.all(axis=1).to_numpy()
    if len(eq):
        eq[0] = False
    return eq


def _task_rank_sums(group_cols: Sequence[str]):
    """Per task: positives, negatives and local U for each group it holds.

    The task's rows arrive sorted by (group, score) in Arrow batches. A group
    may span batches, so the open group's running totals carry over.
    """
    group_cols = list(group_cols)

    def run(batches):
        from pyspark import TaskContext

        task = TaskContext.get().partitionId()
        finished = []
        open_key = None
        open_pos, open_neg, open_u = 0, 0, 0.0
        for pdf in batches:
            if pdf.empty:
                continue
            keys = pdf[group_cols]
            pos = pdf["_pos"].to_numpy(dtype=np.int64)
            neg = pdf["_neg"].to_numpy(dtype=np.int64)
            same = _group_key_equal(keys)
            if open_key is not None:
                first = keys.iloc[0].tolist()
                same[0] = all(a == b or (pd.isna(a) and pd.isna(b)) for a, b in zip(first, open_key))
            starts = np.flatnonzero(~same)
            run_id = np.cumsum(~same)  # 0 marks rows that continue the open group
            frame = pd.DataFrame({"run": run_id, "pos": pos, "neg": neg})
            neg_before = frame.groupby("run", sort=False)["neg"].cumsum().to_numpy() - neg
            carry = np.where(run_id == 0, open_neg, 0)
            frame["u"] = pos * (neg_before + carry + neg / 2.0)
            sums = frame.groupby("run", sort=True)[["pos", "neg", "u"]].sum()
            for rid, p, n, u in zip(sums.index, sums["pos"], sums["neg"], sums["u"]):
                if rid == 0:
                    open_pos, open_neg, open_u = open_pos + int(p), open_neg + int(n), open_u + float(u)
                    continue
                if open_key is not None:
                    finished.append((*open_key, task, open_pos, open_neg, open_u))
                open_key = keys.iloc[starts[rid - 1]].tolist()
                open_pos, open_neg, open_u = int(p), int(n), float(u)
        if open_key is not None:
            finished.append((*open_key, task, open_pos, open_neg, open_u))
        if finished:
            yield pd.DataFrame(finished, columns=[*group_cols, "_task", "_pos", "_neg", "_u"])

    return run


def _rank_sum_auc(counts: DataFrame, group_cols: Sequence[str], out_col: str) -> DataFrame:
    """AUC per group from one row per (group, ordered value) with _pos/_neg counts."""
    group_cols = list(group_cols)
    ranged = counts.repartitionByRange(*group_cols, "_score").sortWithinPartitions(*group_cols, "_score")
    fields = [counts.schema[c] for c in group_cols] + [
        T.StructField("_task", T.IntegerType()),
        T.StructField("_pos", T.LongType()),
        T.StructField("_neg", T.LongType()),
        T.StructField("_u", T.DoubleType()),
    ]
    per_task = ranged.select(*group_cols, "_score", "_pos", "_neg").mapInPandas(
        _task_rank_sums(group_cols), T.StructType(fields)
    )
    # One row per (group, task): the window below is bounded by the task count.
    earlier = Window.partitionBy(*group_cols).orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    per_task = per_task.withColumn("_neg_before", F.coalesce(F.sum("_neg").over(earlier), F.lit(0)))
    totals = per_task.groupBy(*group_cols).agg(
        F.sum("_pos").alias("_P"),
        F.sum("_neg").alias("_N"),
        F.sum(F.col("_u") + F.col("_pos").cast("double") * F.col("_neg_before")).alias("_U"),
    )
    auc = F.when((F.col("_P") > 0) & (F.col("_N") > 0), F.col("_U") / (F.col("_P").cast("double") * F.col("_N")))
    return totals.select(*group_cols, auc.cast("double").alias(out_col))


def exact_auc(
    df: DataFrame,
    group_cols: Sequence[str] = (),
    score_col: str = "probability",
    label_col: str = "label",
    out_col: str = "auc",
    count_col: str | None = None,
) -> DataFrame:
    """Exact ROC area per group; null for a group lacking either label.

    Rows with a null or NaN score, or a label other than 0/1, are ignored. A row
    stands for as many equal ones as ``count_col`` says.
    """
    return _rank_sum_auc(_score_counts(df, group_cols, score_col, label_col, count_col), group_cols, out_col)


def threshold_curve(df: DataFrame, group_cols: Sequence[str], score_col: str = "probability", label_col: str = "label") -> DataFrame:
    """The points of each group's ROC and precision-recall curves, one for each distinct score.

    At a ``threshold`` all rows scored at least that high are called positive: ``tp`` of
    them rightly, ``fp`` wrongly. ``recall``, ``false_positive_rate`` and ``precision`` are
    null where their divisor is 0. Rows count as in ``exact_auc``.
    """
    counts = _score_counts(df, group_cols, score_col, label_col)
    points = running_totals(counts, group_cols, [F.col("_score").desc()], sums=["_pos", "_neg"])
    # One row for each group; Spark sends it to the points when its size allows.
    totals = counts.groupBy(*[F.col(g).alias(f"_of_{g}") for g in group_cols]).agg(F.sum("_pos").alias("_P"), F.sum("_neg").alias("_N"))
    joined = points.join(totals, [F.col(g).eqNullSafe(F.col(f"_of_{g}")) for g in group_cols])
    tp, fp = F.col("before__pos") + F.col("_pos"), F.col("before__neg") + F.col("_neg")
    return joined.select(*group_cols, F.col("_score").alias("threshold"), tp.alias("tp"), fp.alias("fp"), "_P", "_N").select(
        *group_cols,
        "threshold",
        "tp",
        "fp",
        F.try_divide("tp", "_P").alias("recall"),
        F.try_divide("fp", "_N").alias("false_positive_rate"),
        F.try_divide("tp", F.col("tp") + F.col("fp")).alias("precision"),
    )


# Cut points are searched in blocks of this size: first the blocks lying
# wholly below the score, then the positions inside the next block.
_BLOCK = 32


def _bin_of(cuts: Column, block_ends: Column, score: Column) -> Column:
    """Number of cuts below ``score`` (cuts ascending), in about 2 * sqrt(n) comparisons."""
    full = F.size(F.filter(block_ends, lambda c: c < score))
    block = F.slice(cuts, full * _BLOCK + 1, _BLOCK)
    return full * _BLOCK + F.size(F.filter(block, lambda c: c < score))


def binned_auc(
    df: DataFrame,
    group_cols: Sequence[str] = (),
    score_col: str = "probability",
    label_col: str = "label",
    out_col: str = "auc",
    num_bins: int = 1000,
    accuracy: int = 100_000,
) -> DataFrame:
    """ROC area per group with the curve reduced to at most ``num_bins`` points.

    Rows are cut into about equal-count bins at approximate quantiles (one
    bounded sketch per group), so a score that many rows share gets a bin of its
    own; each bin counts as one score level, so positive-negative pairs inside a
    bin count one half.
    """
    group_cols = list(group_cols)
    if not group_cols:
        keyed = df.withColumn("_all", F.lit(0))
        return binned_auc(keyed, ["_all"], score_col, label_col, out_col, num_bins, accuracy).drop("_all")
    counts = _score_counts(df, group_cols, score_col, label_col)
    probs = [i / num_bins for i in range(1, num_bins)]
    cuts = _scored(df, group_cols, score_col, label_col).groupBy(*group_cols).agg(
        F.array_distinct(F.percentile_approx("_score", probs, accuracy)).alias("_cuts")
    )
    cuts = cuts.withColumn("_ends", F.filter("_cuts", lambda c, i: (i + 1) % _BLOCK == 0))
    # One small row per group; Spark broadcasts it when its size allows.
    c, k = counts.alias("c"), cuts.alias("k")
    cond = [F.col(f"c.{g}").eqNullSafe(F.col(f"k.{g}")) for g in group_cols]
    binned = c.join(k, on=cond, how="inner").select(
        *(F.col(f"c.{g}").alias(g) for g in group_cols),
        _bin_of(F.col("k._cuts"), F.col("k._ends"), F.col("c._score")).cast("double").alias("_score"),
        F.col("c._pos").alias("_pos"),
        F.col("c._neg").alias("_neg"),
    )
    per_bin = binned.groupBy(*group_cols, "_score").agg(F.sum("_pos").alias("_pos"), F.sum("_neg").alias("_neg"))
    return _rank_sum_auc(per_bin, group_cols, out_col)


# Tasks run this module's per-partition functions without importing the
# package, so executors need no copy of it on their path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
