"""Ingest jobs: export lines to the incident table, prepared-row loading."""

from __future__ import annotations

import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.operators.prepare import prepare_incidents
from blotter.sources.export import parse_export_lines, quarantined, valid_rows
from blotter.sources.incidents import load_incidents as load_prepared
from blotter.storage import run_dir
from blotter.tables import read_table, table_path

log = logging.getLogger(__name__)


def ingest_export(lines: DataFrame, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Write valid rows and invalid lines as partitions of one table in ``out_dir``; return both.

    The parse runs once and every line is written once. ``_kind=valid`` holds the incident
    rows, ``_kind=invalid`` the lines set aside with their reasons and ``_kind=skip`` headers
    and blank lines.
    """
    parsed = parse_export_lines(lines)
    path = os.path.join(out_dir, "export_lines")
    # The text of a valid line is all in its typed columns.
    kept = parsed.withColumn("line", F.when(F.col("_kind") != "valid", F.col("line")))
    kept.write.partitionBy("_kind").parquet(path)
    classified = lines.sparkSession.read.schema(kept.schema).parquet(path)
    return valid_rows(classified), quarantined(classified)


def export_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = read_table(spark, tables_dir, "export_lines")
    good, bad = ingest_export(lines, run_dir(spark, "export_ingest"))
    return good


def load_csv_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Model-ready rows of the export files; broken lines go to the run's quarantine table."""
    return prepare_incidents(export_ingest(spark, tables_dir))


def load_incidents(spark: SparkSession, tables_dir: str, fallback: bool = False) -> DataFrame:
    return load_prepared(spark, table_path(tables_dir, "incident_reports"), fallback=fallback)
