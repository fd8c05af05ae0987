"""Approximate most frequent values in one bounded-memory pass.

Spark's frequent-items sketch tracks at most ``tracked`` values in each task and merges
the tasks' sketches. An estimate is off by at most about 3.5 / ``tracked`` of all rows:
with the default, 0.00035 of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_top_values(df: DataFrame, key: str, k: int = 10, tracked: int = 10_000) -> DataFrame:
    """The ``k`` values of ``key`` with the largest approximate counts: key, approx_count; nulls are ignored."""
    values = df.select(F.col(key).alias("value")).where("value is not null")
    top = values.agg(F.expr(f"approx_top_k(value, {int(k)}, {int(tracked)})").alias("top"))
    return top.select(F.inline("top").alias(key, "approx_count"))
