"""Reproducible uniform draws from hashes.

A draw is a 64-bit hash of (seed, draw name, key columns) mapped to [0, 1).
It depends only on the row's key and the seed - never on partitioning, task
order or re-execution - so generated data and keyed splits are the same on
any cluster size and after any task retry.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MANTISSA = (1 << 53) - 1


def uniform_draw(seed: int, name: str, *keys: Column | str) -> Column:
    """A uniform [0, 1) value from a hash of (seed, draw name, keys)."""
    cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    h = F.xxhash64(F.lit(seed), F.lit(name), *cols)
    return h.bitwiseAND(F.lit(_MANTISSA)).cast("double") / float(1 << 53)
