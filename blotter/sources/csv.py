"""Headed CSV files read as a table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def csv_scan(
    spark: SparkSession,
    paths: str | Sequence[str],
    schema: StructType | None = None,
    infer: bool = True,
) -> DataFrame:
    """Read headed CSV files; types are inferred from the data unless ``schema`` is given.

    Fields holding commas are double-quoted with doubled inner quotes, so the
    quote is also the escape character; without that a doubled quote followed
    by a comma would shift every later field. Inference costs an extra pass
    over the files, so production jobs pass the declared schema.
    """
    reader = spark.read.option("header", True).option("quote", '"').option("escape", '"')
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", infer)
    return reader.csv(list(paths) if not isinstance(paths, str) else paths)
