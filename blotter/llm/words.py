"""What the text operators share: word boundaries, stored steps and vocabulary files.

A word is a run of anything but the six ASCII white-space characters
(space, tab, line feed, vertical tab, form feed, carriage return). Python's
``bytes.split()`` cuts at exactly those, so tasks work on UTF-8 bytes.
"""

from __future__ import annotations

import ctypes
import os
import tempfile
import zipfile
from functools import wraps
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_sent: set[str] = set()


def send_package() -> None:
    """Let the session's Python workers import this package, once per application.

    Code that workers import, unlike code pickled into each task, keeps what it
    remembers from one task to the next.
    """
    context = SparkSession.active().sparkContext
    package = Path(__file__).resolve().parents[1]
    if context.applicationId in _sent or not package.is_dir():
        return
    archive = os.path.join(tempfile.mkdtemp(prefix="package-"), f"{package.name}.zip")
    with zipfile.ZipFile(archive, "w") as out:
        for file in sorted(package.rglob("*.py")):
            out.write(file, file.relative_to(package.parent))
    context.addPyFile(archive)
    _sent.add(context.applicationId)


def release_memory() -> None:
    """Give freed memory back to the system, since Python workers stay alive between tasks."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only some C libraries keep freed memory
    if trim is not None:
        trim(0)


def _releasing(function):
    """``function`` that leaves its worker small."""

    @wraps(function)
    def run(*arguments):
        try:
            return function(*arguments)
        finally:
            release_memory()

    return run


def arrow_udf(returns: str):
    """``functions.arrow_udf`` for functions that use this package."""

    def wrap(function):
        send_package()
        return F.arrow_udf(_releasing(function), returns)

    return wrap


def map_arrow(df: DataFrame, function, schema) -> DataFrame:
    """``DataFrame.mapInArrow`` for functions that use this package."""
    send_package()

    def run(batches):
        yield from function(batches)
        release_memory()

    return df.mapInArrow(run, schema)


def map_groups(df: DataFrame, key: str, function, schema) -> DataFrame:
    """``GroupedData.applyInArrow`` for functions that use this package."""
    send_package()

    def run(table):
        return _releasing(function)(table)

    return df.groupBy(key).applyInArrow(run, schema)


def utf8(text: Column | str) -> Column:
    """The UTF-8 bytes of a text column, null as empty."""
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")).cast("binary")


def read_vocabulary(path: str) -> bytes:
    """A rank file of a byte-level BPE vocabulary: one base64 token and its rank per line."""
    with open(path, "rb") as file:
        return file.read()
