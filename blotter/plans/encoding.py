"""Feature-encoding jobs: dictionaries, unseen-value skipping, vectors, split.

All work on prepared incident rows (strict hour, 0/1 label, domestic text,
complete rows only).
"""

from __future__ import annotations

import logging

from pyspark.ml import Pipeline
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.operators import features as fx
from blotter.plans.descriptive import PREPARED_ROWS_SQL
from blotter.plans.modelling import prepared_incidents

log = logging.getLogger(__name__)

# Rows of this year or earlier train the dictionaries; later rows are new.
CUT_YEAR = 2022


def string_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both dictionaries as one table: input_column, value, frequency, index."""
    rows = prepared_incidents(spark, tables_dir)
    parts = [
        fx.learn_dictionary(rows, src).select(F.lit(src).alias("input_column"), "value", "frequency", "index")
        for src, _ in fx.INDEXED
    ]
    return parts[0].unionByName(parts[1])


def skip_unseen(spark: SparkSession, tables_dir: str, cut_year: int = CUT_YEAR) -> DataFrame:
    """Apply dictionaries learned on earlier years to later rows, dropping unseen values."""
    rows = prepared_incidents(spark, tables_dir)
    model = Pipeline(stages=fx.indexers()).fit(rows.filter(F.col("year") <= cut_year))
    later = model.transform(rows.filter(F.col("year") > cut_year))
    return later.select("record_id", "primary_type", "category_index", "domestic_index")


def assemble_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """record_id, label and the four-slot feature vector, dictionaries from all rows."""
    rows = prepared_incidents(spark, tables_dir)
    encoded = fx.fit_features(rows).transform(rows)
    return encoded.select("record_id", "label", fx.features_array().alias("features"))


def feature_encoding(spark: SparkSession, tables_dir: str, cut_year: int = CUT_YEAR) -> DataFrame:
    """Fit on earlier years, encode all rows, raw and encoded values side by side."""
    rows = prepared_incidents(spark, tables_dir)
    model = fx.fit_features(rows.filter(F.col("year") <= cut_year))
    return model.transform(rows).select(
        "record_id",
        "primary_type",
        "district",
        "hour",
        "domestic_str",
        "label",
        "category_index",
        "domestic_index",
        fx.features_array().alias("features"),
    )


def train_test_split(spark: SparkSession, tables_dir: str, train_weight: float = 0.8, seed: int = 42) -> DataFrame:
    """record_id and is_train for every prepared row.

    Both sets are persisted (memory, spilling to disk) so later fits reuse
    them, and their sizes are logged.
    """
    train, test = fx.train_test_split(prepared_incidents(spark, tables_dir), (train_weight, 1 - train_weight), seed)
    log.info("train rows %d, test rows %d", train.count(), test.count())
    return train.select("record_id", F.lit(True).alias("is_train")).unionByName(
        test.select("record_id", F.lit(False).alias("is_train"))
    )


# Reference statements in portable SQL over tables registered under their
# own names; the tests run them on DuckDB and compare.


def _dictionary_sql(column: str, where: str = "TRUE") -> str:
    return f"""
SELECT value, frequency, CAST(ROW_NUMBER() OVER (ORDER BY frequency DESC, value ASC) - 1 AS DOUBLE) AS idx
FROM (SELECT {column} AS value, COUNT(*) AS frequency FROM ({PREPARED_ROWS_SQL})
      WHERE {column} IS NOT NULL AND {where} GROUP BY {column})
"""


STRING_INDEX_SQL = f"""
SELECT 'primary_type' AS input_column, value, frequency, idx AS "index" FROM ({_dictionary_sql("primary_type")})
UNION ALL
SELECT 'domestic_str', value, frequency, idx FROM ({_dictionary_sql("domestic_str")})
"""

SKIP_UNSEEN_SQL = f"""
SELECT p.record_id, p.primary_type, c.idx AS category_index, d.idx AS domestic_index
FROM ({PREPARED_ROWS_SQL}) p
JOIN ({_dictionary_sql("primary_type", f"year <= {CUT_YEAR}")}) c ON p.primary_type = c.value
JOIN ({_dictionary_sql("domestic_str", f"year <= {CUT_YEAR}")}) d ON p.domestic_str = d.value
WHERE p.year > {CUT_YEAR}
"""

ASSEMBLE_FEATURES_SQL = f"""
SELECT p.record_id, p.label,
       [CAST(p.district AS DOUBLE), c.idx, CAST(p.hour AS DOUBLE), d.idx] AS features
FROM ({PREPARED_ROWS_SQL}) p
JOIN ({_dictionary_sql("primary_type")}) c ON p.primary_type = c.value
JOIN ({_dictionary_sql("domestic_str")}) d ON p.domestic_str = d.value
"""

FEATURE_ENCODING_SQL = f"""
SELECT p.record_id, p.primary_type, p.district, p.hour, p.domestic_str, p.label,
       c.idx AS category_index, d.idx AS domestic_index,
       [CAST(p.district AS DOUBLE), c.idx, CAST(p.hour AS DOUBLE), d.idx] AS features
FROM ({PREPARED_ROWS_SQL}) p
JOIN ({_dictionary_sql("primary_type", f"year <= {CUT_YEAR}")}) c ON p.primary_type = c.value
JOIN ({_dictionary_sql("domestic_str", f"year <= {CUT_YEAR}")}) d ON p.domestic_str = d.value
"""
