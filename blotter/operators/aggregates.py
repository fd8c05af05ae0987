"""Descriptive aggregates over incident rows.

Every aggregate here is a hash aggregate with a map-side partial step, so a
hot key (one category holding a large share of rows) is combined inside each
task before the shuffle and never concentrates raw rows in one task. Keys
are used exactly as stored: no trimming or case folding, and null is a
group of its own.

Two rate rules coexist on purpose: ``overall_rate`` divides by all rows,
null outcomes included, while the per-group rates divide by the rows whose
outcome is known.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions import binary_label, hour_of_day, month_of
from blotter.operators.topk import top_k, top_k_per_group


def _by_count_then_key(count_col: str, key: str):
    return [F.desc(count_col), F.asc_nulls_last(key)]


def row_count(df: DataFrame) -> DataFrame:
    """One row: ``rows``, the number of rows."""
    return df.agg(F.count(F.lit(1)).alias("rows"))


def counts_by(df: DataFrame, keys: Sequence[str], count_col: str = "count") -> DataFrame:
    """Rows per distinct combination of ``keys``, nulls as their own groups."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_col))


def top_categories(df: DataFrame, key: str = "primary_type", k: int = 10) -> DataFrame:
    """The ``k`` most frequent values of ``key``: key, count, rank."""
    return top_k(counts_by(df, [key]), _by_count_then_key("count", key), k)


def yearly_trend(df: DataFrame, year_col: str = "year") -> DataFrame:
    """Rows per year as stored, ascending, null first."""
    return counts_by(df, [year_col]).orderBy(F.asc_nulls_first(year_col))


def monthly_trend(df: DataFrame, text_col: str = "date_text") -> DataFrame:
    """Rows per month of occurrence (first day of the month); null when unparsable."""
    return counts_by(df.select(month_of(text_col).alias("month")), ["month"]).orderBy(
        F.asc_nulls_first("month")
    )


def hourly_type_counts(df: DataFrame, text_col: str = "date_text", key: str = "primary_type") -> DataFrame:
    """Rows per (hour of day, category): the cells of an hour-by-category heat map."""
    return counts_by(df.select(hour_of_day(text_col).alias("hour"), key), ["hour", key])


def outcome_counts(df: DataFrame, flag_col: str = "arrest") -> DataFrame:
    """Rows per outcome value (true, false, null)."""
    return counts_by(df, [flag_col])


def overall_rate(df: DataFrame, flag_col: str = "arrest") -> DataFrame:
    """positives / all rows (null outcomes count in the total), as fraction and percent."""
    flag = F.col(flag_col).try_cast("boolean")
    agg = df.agg(
        F.count_if(flag).alias("positives"),
        F.count(F.lit(1)).alias("total"),
    )
    rate = F.try_divide(F.col("positives").cast("double"), F.col("total"))
    return agg.select("positives", "total", rate.alias("rate"), (rate * 100.0).alias("rate_pct"))


def arrest_rates(df: DataFrame, keys: Sequence[str], flag_col: str = "arrest") -> DataFrame:
    """Per group: total rows, rows with the flag true, and the rate among known outcomes."""
    flag = F.col(flag_col).try_cast("boolean")
    agg = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(flag).alias("arrests"),
        F.count(flag).alias("_known"),
    )
    rate = F.try_divide(F.col("arrests").cast("double"), F.col("_known"))
    return agg.select(*keys, "total", "arrests", rate.alias("arrest_rate"))


def category_rates(df: DataFrame, key: str = "primary_type", flag_col: str = "arrest") -> DataFrame:
    """Per category: total rows and the mean 0/1 label over rows with a known outcome."""
    return df.groupBy(key).agg(
        F.count(F.lit(1)).alias("total"),
        F.avg(binary_label(flag_col)).alias("arrest_rate"),
    )


def rate_by_volume(df: DataFrame, key: str = "primary_type", flag_col: str = "arrest", k: int = 10) -> DataFrame:
    """The ``k`` largest categories with their arrest rate: key, total, arrest_rate, rank."""
    return top_k(category_rates(df, key, flag_col), _by_count_then_key("total", key), k)


def rate_ranking(
    df: DataFrame,
    key: str = "primary_type",
    flag_col: str = "arrest",
    min_total: int = 100,
    k: int = 15,
) -> DataFrame:
    """Highest-rate categories among those with at least ``min_total`` rows (inclusive)."""
    rates = category_rates(df, key, flag_col).filter(F.col("total") >= min_total)
    order = [F.desc_nulls_last("arrest_rate"), F.asc_nulls_last(key)]
    return top_k(rates, order, k)


def top_locations_per_district(
    df: DataFrame,
    group_col: str = "district",
    key: str = "location_description",
    k: int = 3,
) -> DataFrame:
    """The ``k`` most frequent places in each district: district, location, count, rank."""
    counts = counts_by(df, [group_col, key]).withColumnRenamed(key, "location")
    ranked = top_k_per_group(counts, [group_col], _by_count_then_key("count", "location"), k)
    return ranked.select(group_col, "location", "count", "rank")


# Location hotspots as the SQL an analyst writes against the registered view.
LOCATION_HOTSPOTS_SQL = """
WITH counts AS (
  SELECT `{key}` AS location, COUNT(*) AS total
  FROM `{view}`
  GROUP BY `{key}`
), top AS (
  SELECT location, total
  FROM counts
  ORDER BY total DESC, location ASC NULLS LAST
  LIMIT {k}
)
SELECT location, total,
       ROW_NUMBER() OVER (ORDER BY total DESC, location ASC NULLS LAST) AS rank
FROM top
"""


def sql_query(spark: SparkSession, df: DataFrame, sql: str, view: str = "crimes") -> DataFrame:
    """Register ``df`` as the temporary view ``view`` and run ``sql`` over it."""
    df.createOrReplaceTempView(view)
    return spark.sql(sql)


def location_hotspots(
    spark: SparkSession,
    df: DataFrame,
    key: str = "location_description",
    k: int = 10,
    view: str = "crimes",
) -> DataFrame:
    """The ``k`` most frequent places, stated in SQL over the view ``view``."""
    return sql_query(spark, df, LOCATION_HOTSPOTS_SQL.format(key=key, view=view, k=int(k)), view)
