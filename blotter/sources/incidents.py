"""Loading incident records for modelling."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.operators.prepare import PREPARED_COLUMNS, prepare_incidents
from blotter.sources.export import parse_export_lines, valid_rows
from blotter.sources.synthetic import synthetic_incidents
from blotter.storage import path_exists
from blotter.tables import INCIDENT_SCHEMA

log = logging.getLogger(__name__)


class SourceMissing(FileNotFoundError):
    """The incident source does not exist."""


def load_incidents(
    spark: SparkSession,
    source: str | DataFrame,
    fallback: bool = False,
    n_synthetic: int = 10_000,
    seed: int = 42,
) -> DataFrame:
    """Prepared incident rows from ``source`` (a table or a Parquet path).

    A missing path raises ``SourceMissing`` naming it, unless ``fallback`` is
    set; then seeded synthetic incidents in the same columns are returned
    with a warning. Any other read failure propagates: falling back silently
    would train on invented data.
    """
    if isinstance(source, DataFrame):
        return prepare_incidents(source)
    if not path_exists(spark, source):
        if not fallback:
            raise SourceMissing(f"incident source not found: {source}")
        log.warning("incident source %s not found; using %d synthetic incidents", source, n_synthetic)
        synthetic = synthetic_incidents(spark, n_synthetic, seed).withColumnRenamed("incident_id", "record_id")
        return synthetic.select(*PREPARED_COLUMNS)
    return prepare_incidents(spark.read.schema(INCIDENT_SCHEMA).parquet(source))


def load_csv_incidents(spark: SparkSession, path: str) -> DataFrame:
    """Prepared incident rows from headed CSV export files (a file, folder or pattern-free path).

    Headings map to the incident columns as in the export ingest, and lines that
    break the schema are left out; ``plans.ingest.ingest_export`` also stores those.
    """
    if not path_exists(spark, path):
        raise SourceMissing(f"incident source not found: {path}")
    lines = spark.read.text(path).select(
        F.col("_metadata.file_name").alias("file_name"), F.lit(None).cast("int").alias("line_no"), F.col("value").alias("line")
    )
    return prepare_incidents(valid_rows(parse_export_lines(lines)))
