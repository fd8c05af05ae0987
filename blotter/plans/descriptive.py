"""Descriptive jobs over the incident table, one function per question.

Each takes a session and the folder holding the tables. Incidents are read
with their declared schema; every row counts (repeats and later versions
included) and values are used as stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


from blotter.operators import aggregates as agg
from blotter.operators import prepare as prep
from blotter.plans.report import incident_report
from blotter.tables import INCIDENT_COLUMNS, read_incidents


def row_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return agg.row_count(read_incidents(spark, tables_dir))


def top_categories(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return agg.top_categories(read_incidents(spark, tables_dir), "primary_type", k)


def location_hotspots(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return agg.location_hotspots(spark, read_incidents(spark, tables_dir), "location_description", k)


def yearly_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return agg.yearly_trend(read_incidents(spark, tables_dir), "year")


def outcome_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return agg.outcome_counts(read_incidents(spark, tables_dir), "arrest")


def overall_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return agg.overall_rate(read_incidents(spark, tables_dir), "arrest")


def rate_by_volume(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return agg.rate_by_volume(read_incidents(spark, tables_dir), "primary_type", "arrest", k)


def rate_ranking(spark: SparkSession, tables_dir: str, min_total: int = 100, k: int = 15) -> DataFrame:
    return agg.rate_ranking(read_incidents(spark, tables_dir), "primary_type", "arrest", min_total, k)


def arrest_rate_by_district(spark: SparkSession, tables_dir: str) -> DataFrame:
    return agg.arrest_rates(read_incidents(spark, tables_dir), ["district"])


def arrest_rate_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = prep.with_hour(read_incidents(spark, tables_dir))
    return agg.arrest_rates(rows, ["hour"])


def arrest_rate_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return agg.arrest_rates(read_incidents(spark, tables_dir), ["year"])


def arrest_rate_by_beat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incident count and arrest rate per beat within each district."""
    return agg.arrest_rates(read_incidents(spark, tables_dir), ["district", "beat"])


def arrest_rate_by_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = agg.arrest_rates(read_incidents(spark, tables_dir), ["location_description"])
    return out.withColumnRenamed("location_description", "location")


def domestic_arrest_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return agg.arrest_rates(read_incidents(spark, tables_dir), ["primary_type", "domestic"])


def yearly_trend_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return agg.counts_by(read_incidents(spark, tables_dir), ["year", "primary_type"])


def top_locations_per_district(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    return agg.top_locations_per_district(read_incidents(spark, tables_dir), "district", "location_description", k)


def monthly_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return agg.monthly_trend(read_incidents(spark, tables_dir), "date_text")


def hourly_type_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return agg.hourly_type_counts(read_incidents(spark, tables_dir), "date_text", "primary_type")


def incident_analytics_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return incident_report(spark, read_incidents(spark, tables_dir))


def sql_over_incidents(spark: SparkSession, tables_dir: str, sql: str | None = None, view: str = "crimes") -> DataFrame:
    """Run caller SQL over the incidents registered as ``view``.

    Without SQL it runs a per-district count, a typical ad-hoc question.
    """
    if sql is None:
        sql = f"SELECT district, COUNT(*) AS incidents FROM `{view}` GROUP BY district"
    return agg.sql_query(spark, read_incidents(spark, tables_dir), sql, view)


# Row-level preparation steps, one column at a time.


def parse_timestamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = read_incidents(spark, tables_dir).select("record_id", "date_text")
    return prep.parse_timestamp(rows, "date_text", "occurred_at")


def hour_of_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = read_incidents(spark, tables_dir).select("record_id", "date_text")
    return prep.with_hour(rows).select("record_id", "hour")


def binary_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = read_incidents(spark, tables_dir).select("record_id", "arrest")
    return prep.with_label(rows).select("record_id", "label")


def flag_to_string(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = read_incidents(spark, tables_dir).select("record_id", "domestic")
    return prep.with_flag_text(rows).select("record_id", "domestic_str")


def drop_incomplete(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = read_incidents(spark, tables_dir)
    rows = prep.with_flag_text(prep.with_label(prep.with_hour(rows)))
    rows = prep.drop_incomplete(rows)
    return rows.select("record_id", "primary_type", "district", "hour", "domestic_str", "label")


def filter_positive(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prep.filter_positive(read_incidents(spark, tables_dir)).select(*INCIDENT_COLUMNS)


def prepare_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prep.prepare_incidents(read_incidents(spark, tables_dir))


def preview(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` prepared incidents by record id, raw and derived columns side by side."""
    from blotter.operators.topk import preview as first_rows

    rows = prep.prepare_incidents(read_incidents(spark, tables_dir), keep=None)
    cols = ["record_id", "date_text", "hour", "arrest", "label", "domestic", "domestic_str", "primary_type", "district"]
    return first_rows(rows.select(*cols), n, [F.asc(c) for c in cols])


def table_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    from blotter.sources.schema import table_schema as describe

    return describe(spark, read_incidents(spark, tables_dir))




# Reference statements of the same questions in portable SQL over tables
# registered under their own names. The tests run them on DuckDB and compare.

# Wall-clock time of a strictly formatted 12-hour incident date, else NULL.
STRICT_TIME_SQL = (
    "CASE WHEN regexp_full_match(date_text, "
    "'[0-9]{2}/[0-9]{2}/[0-9]{4} (0[1-9]|1[0-2]):[0-5][0-9]:[0-5][0-9] [AaPp][Mm]') "
    "THEN try_strptime(substr(date_text, 7, 4) || '-' || substr(date_text, 1, 2) || '-' "
    "|| substr(date_text, 4, 2) || ' ' || lpad(CAST(CAST(substr(date_text, 12, 2) AS INTEGER) % 12 "
    "+ CASE WHEN upper(substr(date_text, 21, 2)) = 'PM' THEN 12 ELSE 0 END AS VARCHAR), 2, '0') "
    "|| substr(date_text, 14, 6), '%Y-%m-%d %H:%M:%S') END"
)
STRICT_HOUR_SQL = f"CAST(hour({STRICT_TIME_SQL}) AS INTEGER)"

ROW_COUNT_SQL = "SELECT COUNT(*) AS rows FROM incident_reports"

TOP_CATEGORIES_SQL = """
SELECT primary_type, count,
       CAST(ROW_NUMBER() OVER (ORDER BY count DESC, primary_type ASC NULLS LAST) AS INTEGER) AS rank
FROM (SELECT primary_type, COUNT(*) AS count FROM incident_reports GROUP BY primary_type)
ORDER BY count DESC, primary_type ASC NULLS LAST
LIMIT 10
"""

LOCATION_HOTSPOTS_SQL = """
SELECT location, total,
       CAST(ROW_NUMBER() OVER (ORDER BY total DESC, location ASC NULLS LAST) AS INTEGER) AS rank
FROM (SELECT location_description AS location, COUNT(*) AS total
      FROM incident_reports GROUP BY location_description)
ORDER BY total DESC, location ASC NULLS LAST
LIMIT 10
"""

YEARLY_TREND_SQL = "SELECT year, COUNT(*) AS count FROM incident_reports GROUP BY year ORDER BY year NULLS FIRST"

OUTCOME_COUNTS_SQL = "SELECT arrest, COUNT(*) AS count FROM incident_reports GROUP BY arrest"

OVERALL_RATE_SQL = """
SELECT COUNT(*) FILTER (WHERE arrest) AS positives, COUNT(*) AS total,
       CASE WHEN COUNT(*) > 0 THEN (COUNT(*) FILTER (WHERE arrest))::DOUBLE / COUNT(*) END AS rate,
       CASE WHEN COUNT(*) > 0 THEN 100.0 * (COUNT(*) FILTER (WHERE arrest))::DOUBLE / COUNT(*) END AS rate_pct
FROM incident_reports
"""

_CATEGORY_RATES_SQL = """
SELECT primary_type, COUNT(*) AS total, AVG(CAST(arrest AS INTEGER)) AS arrest_rate
FROM incident_reports GROUP BY primary_type
"""

RATE_BY_VOLUME_SQL = f"""
SELECT primary_type, total, arrest_rate,
       CAST(ROW_NUMBER() OVER (ORDER BY total DESC, primary_type ASC NULLS LAST) AS INTEGER) AS rank
FROM ({_CATEGORY_RATES_SQL})
ORDER BY total DESC, primary_type ASC NULLS LAST
LIMIT 10
"""

RATE_RANKING_SQL = f"""
SELECT primary_type, total, arrest_rate,
       CAST(ROW_NUMBER() OVER (ORDER BY arrest_rate DESC NULLS LAST, primary_type ASC NULLS LAST) AS INTEGER) AS rank
FROM ({_CATEGORY_RATES_SQL}) WHERE total >= 100
ORDER BY arrest_rate DESC NULLS LAST, primary_type ASC NULLS LAST
LIMIT 15
"""


def _rates_sql(key_expr: str, key_name: str, source: str = "incident_reports") -> str:
    return f"""
SELECT {key_expr} AS {key_name}, COUNT(*) AS total,
       COUNT(*) FILTER (WHERE arrest) AS arrests,
       CASE WHEN COUNT(arrest) > 0 THEN (COUNT(*) FILTER (WHERE arrest))::DOUBLE / COUNT(arrest) END AS arrest_rate
FROM {source} GROUP BY {key_expr}
"""


ARREST_RATE_BY_DISTRICT_SQL = _rates_sql("district", "district")
ARREST_RATE_BY_HOUR_SQL = _rates_sql(STRICT_HOUR_SQL, "hour")
ARREST_RATE_BY_YEAR_SQL = _rates_sql("year", "year")
ARREST_RATE_BY_LOCATION_SQL = _rates_sql("location_description", "location")
ARREST_RATE_BY_BEAT_SQL = """
SELECT district, beat, COUNT(*) AS total, COUNT(*) FILTER (WHERE arrest) AS arrests,
       CASE WHEN COUNT(arrest) > 0 THEN (COUNT(*) FILTER (WHERE arrest))::DOUBLE / COUNT(arrest) END AS arrest_rate
FROM incident_reports GROUP BY district, beat
"""

DOMESTIC_ARREST_RATES_SQL = """
SELECT primary_type, domestic, COUNT(*) AS total,
       COUNT(*) FILTER (WHERE arrest) AS arrests,
       CASE WHEN COUNT(arrest) > 0 THEN (COUNT(*) FILTER (WHERE arrest))::DOUBLE / COUNT(arrest) END AS arrest_rate
FROM incident_reports GROUP BY primary_type, domestic
"""

YEARLY_TREND_BY_TYPE_SQL = """
SELECT year, primary_type, COUNT(*) AS count FROM incident_reports GROUP BY year, primary_type
"""

TOP_LOCATIONS_PER_DISTRICT_SQL = """
SELECT district, location, count, rank FROM (
  SELECT district, location, count,
         CAST(ROW_NUMBER() OVER (PARTITION BY district ORDER BY count DESC, location ASC NULLS LAST) AS INTEGER) AS rank
  FROM (SELECT district, location_description AS location, COUNT(*) AS count
        FROM incident_reports GROUP BY district, location_description)
) WHERE rank <= 3
"""

MONTHLY_TREND_SQL = f"""
SELECT CAST(date_trunc('month', {STRICT_TIME_SQL}) AS DATE) AS month, COUNT(*) AS count
FROM incident_reports GROUP BY 1 ORDER BY 1 NULLS FIRST
"""

HOURLY_TYPE_COUNTS_SQL = f"""
SELECT {STRICT_HOUR_SQL} AS hour, primary_type, COUNT(*) AS count
FROM incident_reports GROUP BY 1, 2
"""

PARSE_TIMESTAMP_SQL = f"SELECT record_id, date_text, {STRICT_TIME_SQL} AS occurred_at FROM incident_reports"

HOUR_OF_DAY_SQL = f"SELECT record_id, {STRICT_HOUR_SQL} AS hour FROM incident_reports"

BINARY_LABEL_SQL = "SELECT record_id, CAST(arrest AS INTEGER) AS label FROM incident_reports"

FLAG_TO_STRING_SQL = (
    "SELECT record_id, CASE WHEN domestic THEN 'true' WHEN NOT domestic THEN 'false' END AS domestic_str "
    "FROM incident_reports"
)

# Model-ready rows: derived hour, label and domestic text, complete rows only.
PREPARED_ROWS_SQL = f"""
SELECT record_id, primary_type, location_description, district, year, hour, domestic_str, label
FROM (
  SELECT *, {STRICT_HOUR_SQL} AS hour, CAST(arrest AS INTEGER) AS label,
         CASE WHEN domestic THEN 'true' WHEN NOT domestic THEN 'false' END AS domestic_str
  FROM incident_reports
)
WHERE district IS NOT NULL AND primary_type IS NOT NULL AND hour IS NOT NULL
  AND domestic_str IS NOT NULL AND label IS NOT NULL
"""

PREPARE_INCIDENTS_SQL = PREPARED_ROWS_SQL

DROP_INCOMPLETE_SQL = f"""
SELECT record_id, primary_type, district, hour, domestic_str, label FROM ({PREPARED_ROWS_SQL})
"""

FILTER_POSITIVE_SQL = "SELECT * FROM incident_reports WHERE arrest"

PREVIEW_SQL = f"""
SELECT record_id, date_text, hour, arrest, label, domestic, domestic_str, primary_type, district
FROM (
  SELECT *, {STRICT_HOUR_SQL} AS hour, CAST(arrest AS INTEGER) AS label,
         CASE WHEN domestic THEN 'true' WHEN NOT domestic THEN 'false' END AS domestic_str
  FROM incident_reports
)
WHERE district IS NOT NULL AND primary_type IS NOT NULL AND hour IS NOT NULL
  AND domestic_str IS NOT NULL AND label IS NOT NULL
ORDER BY record_id, date_text, hour, arrest, label, domestic, domestic_str, primary_type, district
LIMIT 5
"""

_REPORT_TYPES_SQL = """
SELECT primary_type AS key, COUNT(*) AS total, COUNT(*) FILTER (WHERE arrest) AS arrests,
       CASE WHEN COUNT(arrest) > 0 THEN (COUNT(*) FILTER (WHERE arrest))::DOUBLE / COUNT(arrest) END AS rate
FROM incident_reports GROUP BY primary_type
"""

INCIDENT_ANALYTICS_REPORT_SQL = f"""
WITH types AS ({_REPORT_TYPES_SQL}),
locs AS (SELECT location_description AS key, COUNT(*) AS total FROM incident_reports GROUP BY 1)
SELECT * FROM (
  SELECT 'top_types' AS section, key AS group_key, total, CAST(NULL AS BIGINT) AS arrests,
         CAST(NULL AS DOUBLE) AS arrest_rate,
         CAST(ROW_NUMBER() OVER (ORDER BY total DESC, key ASC NULLS LAST) AS INTEGER) AS rank
  FROM types ORDER BY total DESC, key ASC NULLS LAST LIMIT 10)
UNION ALL SELECT * FROM (
  SELECT 'top_locations', key, total, NULL, NULL,
         CAST(ROW_NUMBER() OVER (ORDER BY total DESC, key ASC NULLS LAST) AS INTEGER)
  FROM locs ORDER BY total DESC, key ASC NULLS LAST LIMIT 10)
UNION ALL
  SELECT 'yearly', CAST(year AS VARCHAR), COUNT(*), NULL, NULL, NULL FROM incident_reports GROUP BY year
UNION ALL
  SELECT 'outcomes', CASE WHEN arrest THEN 'true' WHEN NOT arrest THEN 'false' END, COUNT(*), NULL, NULL, NULL
  FROM incident_reports GROUP BY arrest
UNION ALL
  SELECT 'overall', NULL, COUNT(*), COUNT(*) FILTER (WHERE arrest),
         CASE WHEN COUNT(*) > 0 THEN (COUNT(*) FILTER (WHERE arrest))::DOUBLE / COUNT(*) END, NULL
  FROM incident_reports
UNION ALL SELECT * FROM (
  SELECT 'by_volume', key, total, arrests, rate,
         CAST(ROW_NUMBER() OVER (ORDER BY total DESC, key ASC NULLS LAST) AS INTEGER)
  FROM types ORDER BY total DESC, key ASC NULLS LAST LIMIT 10)
UNION ALL SELECT * FROM (
  SELECT 'by_rate', key, total, arrests, rate,
         CAST(ROW_NUMBER() OVER (ORDER BY rate DESC NULLS LAST, key ASC NULLS LAST) AS INTEGER)
  FROM types WHERE total >= 100 ORDER BY rate DESC NULLS LAST, key ASC NULLS LAST LIMIT 15)
"""
