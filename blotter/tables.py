"""Declared schemas of the incident tables and how to read them.

Reading with a declared schema skips schema inference and keeps column
types stable when a source file drifts. Every reader takes the folder that
holds the tables as an argument; nothing here names a fixed location.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The 22 columns of an incident record, in export order.
INCIDENT_SCHEMA = T.StructType(
    [
        T.StructField("record_id", T.LongType()),
        T.StructField("case_number", T.StringType()),
        T.StructField("date_text", T.StringType()),
        T.StructField("block", T.StringType()),
        T.StructField("iucr", T.StringType()),
        T.StructField("primary_type", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("location_description", T.StringType()),
        T.StructField("arrest", T.BooleanType()),
        T.StructField("domestic", T.BooleanType()),
        T.StructField("beat", T.IntegerType()),
        T.StructField("district", T.IntegerType()),
        T.StructField("ward", T.IntegerType()),
        T.StructField("community_area", T.IntegerType()),
        T.StructField("fbi_code", T.StringType()),
        T.StructField("x_coordinate", T.DoubleType()),
        T.StructField("y_coordinate", T.DoubleType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("updated_on", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("location", T.StringType()),
    ]
)

INCIDENT_COLUMNS = [f.name for f in INCIDENT_SCHEMA.fields]

REVISION_SCHEMA = T.StructType(
    [
        T.StructField("revision_id", T.LongType()),
        T.StructField("record_id", T.LongType()),
        T.StructField("revised_at", T.TimestampNTZType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("change_kind", T.StringType()),
        T.StructField("arrest", T.BooleanType()),
        T.StructField("domestic", T.BooleanType()),
        T.StructField("primary_type", T.StringType()),
        T.StructField("location_description", T.StringType()),
        T.StructField("district", T.IntegerType()),
    ]
)

EXPORT_LINE_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)

OFFENSE_CODE_SCHEMA = T.StructType(
    [
        T.StructField("iucr", T.StringType()),
        T.StructField("primary_type", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("fbi_code", T.StringType()),
        T.StructField("index_code", T.StringType()),
        T.StructField("active", T.BooleanType()),
    ]
)

SCORE_SCHEMA = T.StructType(
    [
        T.StructField("model_name", T.StringType()),
        T.StructField("record_id", T.LongType()),
        T.StructField("label", T.IntegerType()),
        T.StructField("probability", T.DoubleType()),
        T.StructField("prediction", T.DoubleType()),
    ]
)

SCHEMAS = {
    "incident_reports": INCIDENT_SCHEMA,
    "report_revisions": REVISION_SCHEMA,
    "export_lines": EXPORT_LINE_SCHEMA,
    "offense_codes": OFFENSE_CODE_SCHEMA,
    "scored_incidents": SCORE_SCHEMA,
}


def table_path(tables_dir: str, name: str) -> str:
    """Path of one table's Parquet data inside a tables folder."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read a named table with its declared schema (inferred for unknown names)."""
    reader = spark.read
    schema = SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(tables_dir, name))


def read_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "incident_reports")
