"""Top-k selection with a stable, explicit order.

Ties are broken by the remaining order keys so the result never depends on
partitioning. A global top-k is ``orderBy(...).limit(k)``, which Spark runs
as ``TakeOrderedAndProject``: each task keeps only its best k rows, so no
task ever sorts the whole input. The per-group variant filters
``row_number() <= k``; Spark plans that with a partial ``WindowGroupLimit``
before the shuffle, so each task ships at most k rows per group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows by ``order``, with a 1-based ``rank_col``."""
    top = df.orderBy(*order).limit(k)
    # The window sees at most k rows.
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def top_k_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column],
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """The first ``k`` rows by ``order`` within each group, ranked 1..k."""
    w = Window.partitionBy(*group_cols).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= k)


def preview(df: DataFrame, n: int = 5, order: Sequence[Column] | None = None) -> DataFrame:
    """The first ``n`` rows by ``order`` (all columns kept), for a quick look at a table.

    With an order this is a top-k, so each task keeps at most ``n`` rows.
    """
    if order is None:
        return df.limit(n)
    return df.orderBy(*order).limit(n)
