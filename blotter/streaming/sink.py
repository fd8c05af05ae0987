"""Streaming sources and an idempotent keyed sink without a table format.

Stateful streaming aggregates in update mode emit only the keys that
changed in a micro-batch. ``keyed_log`` stores each batch's output under its
own batch folder, overwriting that folder if the batch is replayed after a
failure, so a restart never duplicates a batch. The current table is the
latest row per key across batches (``read_latest``); a periodic compaction
(``compact``) rewrites it as a single snapshot without changing what readers see.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.storage import finished_folders, is_file
from blotter.tables import SCHEMAS, table_path

BATCH_COL = "_batch"


def stream_table(spark: SparkSession, tables_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A table of the tables folder read as a stream of arriving Parquet files.

    A table stored as one file is watched through its folder with a file-name
    filter; a table stored as a folder of files is watched directly.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = table_path(tables_dir, name)
    if not is_file(spark, path):
        return reader.parquet(path)
    folder = os.path.dirname(path) or "."
    return reader.option("pathGlobFilter", os.path.basename(path)).parquet(folder)


def keyed_log(path: str, transform: Callable[[DataFrame, int], DataFrame] | None = None):
    """A ``foreachBatch`` writer storing each batch in ``path/_batch=<id>``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        out = transform(batch, batch_id) if transform else batch
        out.write.mode("overwrite").parquet(os.path.join(path, f"{BATCH_COL}={batch_id}"))

    return write


def read_log(spark: SparkSession, path: str) -> DataFrame:
    """Every row written to a batch log, with its batch id."""
    return spark.read.parquet(path)


def read_latest(spark: SparkSession, path: str, keys: Sequence[str]) -> DataFrame:
    """The last written row of every key in a batch log."""
    log = read_log(spark, path)
    cols = [c for c in log.columns if c != BATCH_COL and c not in keys]
    latest = log.groupBy(*keys).agg(F.max(F.struct(F.col(BATCH_COL), *cols)).alias("_last"))
    return latest.select(*keys, *(F.col("_last")[c].alias(c) for c in cols))


def compact(spark: SparkSession, current: DataFrame, path: str) -> DataFrame:
    """Write the current rows as a new snapshot under ``path`` and return it read back.

    Readers then scan one snapshot instead of every batch folder of the log.
    """
    path = os.path.join(path, uuid.uuid4().hex)
    current.write.parquet(path)
    return spark.read.schema(current.schema).parquet(path)


def publish(table: DataFrame, path: str, batch_id: int) -> None:
    """Write ``table`` as the version of a batch under ``path``.

    A version counts from the moment its write is finished, so readers see the last
    whole version at any time. A replayed batch writes another folder with the same rows.
    """
    table.write.parquet(os.path.join(path, f"{batch_id:012d}-{uuid.uuid4().hex}"))


def read_version(spark: SparkSession, path: str, schema, before: int | None = None) -> DataFrame | None:
    """The latest version under ``path``, or the latest from before a batch; None if there is none."""
    names = [name for name in finished_folders(spark, path) if before is None or int(name.split("-")[0]) < before]
    return spark.read.schema(schema).parquet(os.path.join(path, names[-1])) if names else None


def run_available(writer, checkpoint: str):
    """Run a streaming query over everything available now, then stop."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    return query
