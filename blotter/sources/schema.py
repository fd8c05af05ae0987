"""A table's columns and types, as a table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_SCHEMA = T.StructType(
    [
        T.StructField("position", T.IntegerType(), False),
        T.StructField("column_name", T.StringType(), False),
        T.StructField("data_type", T.StringType(), False),
    ]
)


def table_schema(spark: SparkSession, df: DataFrame) -> DataFrame:
    """One row per column, in table order: 1-based position, name, simple type name.

    Only the schema is used; no rows are read.
    """
    rows = [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)]
    return spark.createDataFrame(rows, _SCHEMA)
