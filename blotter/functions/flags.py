"""Flag conversions that keep nulls.

Both work whether the flag column is boolean or the text ``true``/``false``:
going through ``try_cast('boolean')`` avoids the error a direct text-to-int
cast raises under strict arithmetic.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def binary_label(flag: Column | str) -> Column:
    """1 for true, 0 for false, null for null."""
    return _col(flag).try_cast("boolean").cast("int")


def flag_text(flag: Column | str) -> Column:
    """Lower-case ``true``/``false`` text of a flag, null for null."""
    return F.lower(_col(flag).try_cast("boolean").cast("string"))
