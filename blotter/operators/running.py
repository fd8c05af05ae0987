"""Running totals within groups, however large one group is.

A window ordered within a group puts the whole group in one task. Here the rows
are dealt over tasks by ranges of (group, order), so a group that holds most rows
is spread over many of them. Each range adds up its own rows; what the ranges
before it hold comes from a table with one row for each group and range.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.storage import stored

_RANGE = "_range"


def running_totals(
    df: DataFrame, groups: Sequence[str], order: Sequence[Column], sums: Sequence[str] = (), highest: Sequence[str] = ()
) -> DataFrame:
    """``df`` with ``before_X`` for each column X of ``sums`` and ``highest``.

    That is the sum (0 if none) or the largest value (null if none) of X over the
    group's rows that come earlier in ``order``. Null is a group of its own. Rows
    equal in ``order`` come in any order, so callers combine them first.
    """
    groups = list(groups)
    # The ranges depend on a sample of the rows, so they are written down before they are used twice.
    ranged = stored(df.repartitionByRange(*groups, *order).withColumn(_RANGE, F.spark_partition_id()), "running_totals")

    def until_here(window, name: str) -> Column:
        return F.coalesce(F.sum(name).over(window), F.lit(0)) if name in sums else F.max(name).over(window)

    names = [*sums, *highest]
    per_range = ranged.groupBy(*groups, _RANGE).agg(*[(F.sum(name) if name in sums else F.max(name)).alias(name) for name in names])
    ranges_before = Window.partitionBy(*groups).orderBy(_RANGE).rowsBetween(Window.unboundedPreceding, -1)
    earlier = per_range.select(
        *[F.col(group).alias(f"_of_{group}") for group in groups],
        F.col(_RANGE).alias("_of_range"),
        *[until_here(ranges_before, name).alias(f"_earlier_{name}") for name in names],
    )
    rows_before = Window.partitionBy(*groups, _RANGE).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumns({f"before_{name}": until_here(rows_before, name) for name in names})
    same = reduce(Column.__and__, [F.col(group).eqNullSafe(F.col(f"_of_{group}")) for group in groups], F.col(_RANGE) == F.col("_of_range"))
    joined = local.join(earlier, same)
    return joined.select(
        *df.columns,
        *[(F.col(f"before_{name}") + F.col(f"_earlier_{name}")).alias(f"before_{name}") for name in sums],
        *[F.greatest(f"before_{name}", f"_earlier_{name}").alias(f"before_{name}") for name in highest],
    )
