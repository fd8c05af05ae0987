"""Record-level jobs: current versions, revision upserts, data quality.

Jobs that produce the current incident table write it to a fresh folder
under the session's shared folder and return it read back, so downstream
work starts from stored data rather than a long lineage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions import parse_incident_time
from blotter.operators.history import record_history
from blotter.plans.descriptive import STRICT_TIME_SQL
from blotter.operators.quality import offense_code_issues, revision_feed_checks, validation_counts
from blotter.operators.sketch import approx_top_values
from blotter.operators.versions import REVISED_FIELDS, apply_revisions, latest_version
from blotter.storage import run_dir
from blotter.tables import read_incidents, read_table


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return it read back."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def current_incidents(spark: SparkSession, incidents: DataFrame, path: str) -> DataFrame:
    """Write the latest version of every incident to ``path``."""
    return write_table(latest_version(incidents), path)


def latest_incident_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = run_dir(spark, "current_incidents")
    return current_incidents(spark, read_incidents(spark, tables_dir), path)


def merge_revisions(spark: SparkSession, base: DataFrame, revisions: DataFrame, path: str) -> DataFrame:
    """Write the base rows with the revision feed applied to ``path``."""
    return write_table(apply_revisions(base, revisions), path)


def revision_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    base = latest_version(read_incidents(spark, tables_dir))
    revisions = read_table(spark, tables_dir, "report_revisions")
    merged = merge_revisions(spark, base, revisions, run_dir(spark, "revised_incidents"))
    return merged.select("record_id", *REVISED_FIELDS, "last_revision_id")


def incident_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return validation_counts(read_incidents(spark, tables_dir), read_table(spark, tables_dir, "offense_codes"))


def offense_code_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return offense_code_issues(read_incidents(spark, tables_dir), read_table(spark, tables_dir, "offense_codes"))


def revision_feed_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revision_feed_checks(read_table(spark, tables_dir, "report_revisions"), read_incidents(spark, tables_dir))


def incident_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every state of every incident, written to a history table: reports can be taken as of any past moment."""
    base = latest_version(read_incidents(spark, tables_dir))
    history = record_history(base, read_table(spark, tables_dir, "report_revisions"))
    return write_table(history, run_dir(spark, "incident_history"))


def clean_incidents(incidents: DataFrame, codes: DataFrame) -> DataFrame:
    """Incidents with parsed time and one spelling of category, place and offence code.

    Texts lose surrounding spaces and become upper case, blank ones null; codes get
    their leading zeros back. Only a missing category is taken from the code list.
    """

    def tidy(name: str) -> Column:
        text = F.upper(F.trim(name))
        return F.when(text != "", text)

    code = tidy("iucr")
    padded = F.when(F.length(code) < 4, F.lpad(code, 4, "0")).otherwise(code)
    types = codes.groupBy(F.col("iucr").alias("_code")).agg(F.min("primary_type").alias("_type"))
    rows = incidents.withColumns({"occurred_at": parse_incident_time("date_text"), "iucr": padded})
    return rows.join(types, F.col("iucr") == F.col("_code"), "left").select(
        "record_id",
        "occurred_at",
        "iucr",
        F.coalesce(tidy("primary_type"), "_type").alias("primary_type"),
        tidy("location_description").alias("location_description"),
        "arrest",
        "domestic",
        "district",
        "beat",
        "year",
    )


def clean_incident_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The table that analyses start from: one cleaned row per incident, written to the shared folder."""
    current = latest_version(read_incidents(spark, tables_dir))
    return write_table(clean_incidents(current, read_table(spark, tables_dir, "offense_codes")), run_dir(spark, "clean_incidents"))


def approx_top_categories(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return approx_top_values(read_incidents(spark, tables_dir), "primary_type", k)


# Reference statements in portable SQL over tables registered under their
# own names; the tests run them on DuckDB and compare.

_UPDATED_SQL = STRICT_TIME_SQL.replace("date_text", "updated_on")
_TIE_COLUMNS = (
    "record_id, case_number, date_text, block, iucr, primary_type, description, location_description, "
    "arrest, domestic, beat, district, ward, community_area, fbi_code, x_coordinate, y_coordinate, year, "
    "updated_on, latitude, longitude, location"
)
_TIE_ORDER = ", ".join(f"{c.strip()} DESC NULLS LAST" for c in _TIE_COLUMNS.split(","))

LATEST_INCIDENT_VERSION_SQL = f"""
SELECT {_TIE_COLUMNS} FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY record_id
                               ORDER BY (_u IS NOT NULL) DESC, _u DESC NULLS LAST, {_TIE_ORDER}) AS _rn
  FROM (SELECT *, {_UPDATED_SQL} AS _u FROM incident_reports)
) WHERE _rn = 1
"""

REVISION_UPSERT_SQL = f"""
WITH base AS ({LATEST_INCIDENT_VERSION_SQL}),
rev AS (SELECT DISTINCT * FROM report_revisions),
eff AS (
  SELECT record_id,
         bool_or(lower(change_kind) = 'delete') AS deleted,
         arg_max(arrest, (revised_at, revision_id)) FILTER (WHERE lower(change_kind) = 'update' AND arrest IS NOT NULL) AS n_arrest,
         arg_max(domestic, (revised_at, revision_id)) FILTER (WHERE lower(change_kind) = 'update' AND domestic IS NOT NULL) AS n_domestic,
         arg_max(primary_type, (revised_at, revision_id)) FILTER (WHERE lower(change_kind) = 'update' AND primary_type IS NOT NULL) AS n_type,
         arg_max(location_description, (revised_at, revision_id)) FILTER (WHERE lower(change_kind) = 'update' AND location_description IS NOT NULL) AS n_loc,
         arg_max(district, (revised_at, revision_id)) FILTER (WHERE lower(change_kind) = 'update' AND district IS NOT NULL) AS n_district,
         arg_max(revision_id, (revised_at, revision_id)) FILTER (WHERE lower(change_kind) = 'update') AS last_revision_id
  FROM rev GROUP BY record_id
)
SELECT b.record_id, COALESCE(e.n_arrest, b.arrest) AS arrest, COALESCE(e.n_domestic, b.domestic) AS domestic,
       COALESCE(e.n_type, b.primary_type) AS primary_type,
       COALESCE(e.n_loc, b.location_description) AS location_description,
       COALESCE(e.n_district, b.district) AS district, e.last_revision_id
FROM base b LEFT JOIN eff e ON b.record_id = e.record_id
WHERE NOT COALESCE(e.deleted, false)
"""

CLEAN_INCIDENT_TABLE_SQL = f"""
WITH b AS (
  SELECT *, NULLIF(upper(trim(iucr)), '') AS code FROM ({LATEST_INCIDENT_VERSION_SQL})
), c AS (
  SELECT *, CASE WHEN length(code) < 4 THEN lpad(code, 4, '0') ELSE code END AS repaired FROM b
)
SELECT c.record_id, {STRICT_TIME_SQL} AS occurred_at, repaired AS iucr,
       COALESCE(NULLIF(upper(trim(c.primary_type)), ''),
                (SELECT min(o.primary_type) FROM offense_codes o WHERE o.iucr = c.repaired)) AS primary_type,
       NULLIF(upper(trim(location_description)), '') AS location_description, arrest, domestic, district, beat, year
FROM c
"""

_TIME_SQL = STRICT_TIME_SQL
INCIDENT_VALIDATION_SQL = f"""
WITH r AS (SELECT *, {_TIME_SQL} AS _ts FROM incident_reports),
t AS (SELECT COUNT(*) AS total FROM incident_reports),
c AS (
  SELECT 'bad_date' AS "check", COUNT(*) FILTER (WHERE _ts IS NULL) AS failing FROM r
  UNION ALL SELECT 'year_mismatch', COUNT(*) FILTER (WHERE _ts IS NOT NULL AND year(_ts) <> year) FROM r
  UNION ALL SELECT 'null_district', COUNT(*) FILTER (WHERE district IS NULL) FROM r
  UNION ALL SELECT 'null_arrest', COUNT(*) FILTER (WHERE arrest IS NULL) FROM r
  UNION ALL SELECT 'null_domestic', COUNT(*) FILTER (WHERE domestic IS NULL) FROM r
  UNION ALL SELECT 'no_position', COUNT(*) FILTER (WHERE latitude IS NULL OR longitude IS NULL
                                                   OR (latitude = 0 AND longitude = 0)) FROM r
  UNION ALL SELECT 'unknown_code', COUNT(*) FILTER (WHERE iucr IS NULL OR iucr NOT IN (SELECT iucr FROM offense_codes)) FROM r
  UNION ALL SELECT 'repeated_row', (SELECT COUNT(*) FROM incident_reports) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM incident_reports))
)
SELECT "check", CAST(failing AS BIGINT) AS failing, total, CASE WHEN total > 0 THEN failing::DOUBLE / total END AS share
FROM c, t
"""

OFFENSE_CODE_CHECK_SQL = """
SELECT p.iucr, p.primary_type,
       CASE WHEN o.iucr IS NULL THEN 'unknown_code' ELSE 'type_mismatch' END AS issue,
       p.rows, p.first_record_id
FROM (SELECT iucr, primary_type, COUNT(*) AS rows, MIN(record_id) AS first_record_id
      FROM incident_reports GROUP BY iucr, primary_type) p
LEFT JOIN offense_codes o ON p.iucr = o.iucr
WHERE o.iucr IS NULL OR p.primary_type IS DISTINCT FROM o.primary_type
"""

METRICS_BY_DISTRICT_SQL = f"""
WITH cur AS (SELECT record_id, district FROM ({LATEST_INCIDENT_VERSION_SQL})),
s AS (SELECT s.*, cur.district FROM scored_incidents s LEFT JOIN cur ON s.record_id = cur.record_id),
d AS (
  SELECT model_name, district, probability AS p,
         COUNT(*) FILTER (WHERE label = 1) AS pos, COUNT(*) FILTER (WHERE label = 0) AS neg
  FROM s GROUP BY 1, 2, 3
), c AS (
  SELECT *, COALESCE(SUM(neg) OVER (PARTITION BY model_name, district ORDER BY p
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS nb FROM d
), a AS (
  SELECT model_name, district,
         CASE WHEN SUM(pos) > 0 AND SUM(neg) > 0
              THEN CAST(SUM(pos * (nb + neg / 2.0)) / (SUM(pos) * SUM(neg)) AS DOUBLE) END AS auc
  FROM c GROUP BY 1, 2
), m AS (
  SELECT model_name, district, COUNT(*) AS scored_rows,
         COUNT(*) FILTER (WHERE prediction = label)::DOUBLE / COUNT(*) AS accuracy
  FROM s GROUP BY 1, 2
)
SELECT m.model_name, m.district, m.scored_rows, m.accuracy, a.auc
FROM m LEFT JOIN a ON m.model_name = a.model_name AND m.district IS NOT DISTINCT FROM a.district
"""

REVISION_FEED_QUALITY_SQL = """
WITH r AS (SELECT * FROM report_revisions),
fd AS (SELECT record_id, min((revised_at, revision_id)) AS first_delete
       FROM r WHERE lower(change_kind) = 'delete' GROUP BY record_id),
pt AS (SELECT record_id, revised_at, COUNT(DISTINCT revision_id) AS ids, COUNT(*) AS n
       FROM r GROUP BY record_id, revised_at),
c AS (
  SELECT 'redelivered' AS "check", COUNT(*) - COUNT(DISTINCT revision_id) AS failing FROM r
  UNION ALL SELECT 'unknown_record', COUNT(*) FILTER (WHERE record_id NOT IN (SELECT record_id FROM incident_reports)) FROM r
  UNION ALL SELECT 'late_arrival', COUNT(*) FILTER (WHERE received_at > revised_at + INTERVAL 1 DAY) FROM r
  UNION ALL SELECT 'same_time_conflict', COALESCE(SUM(n) FILTER (WHERE ids > 1), 0) FROM pt
  UNION ALL SELECT 'update_after_delete', COUNT(*) FROM r JOIN fd USING (record_id)
            WHERE lower(change_kind) = 'update' AND (revised_at, revision_id) > first_delete
)
SELECT "check", CAST(failing AS BIGINT) AS failing, (SELECT COUNT(*) FROM r) AS total,
       CASE WHEN (SELECT COUNT(*) FROM r) > 0 THEN failing::DOUBLE / (SELECT COUNT(*) FROM r) END AS share
FROM c
"""
