"""Typed incident rows from raw lines of CSV export files.

Export files arrive as lines (file_name, line_no, line). Each line is
cleaned (one trailing carriage return and a leading byte-order mark
removed), headers and blank lines are skipped, and the rest is split into
fields at commas outside double quotes, where a doubled quote inside a
quoted field stands for one quote. A line becomes an incident row only when
it has exactly 22 fields and every typed field holds a value of its type
(or is empty); anything else goes to quarantine with its reason.

Every step is a per-line column expression, so ingest is a narrow map over
the lines - no shuffle, no per-file grouping - and a stream of arriving
files can apply the same function to each micro-batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.tables import INCIDENT_SCHEMA

# Header names of an export file, in column order.
EXPORT_HEADER = (
    "ID,Case Number,Date,Block,IUCR,Primary Type,Description,Location Description,Arrest,Domestic,"
    "Beat,District,Ward,Community Area,FBI Code,X Coordinate,Y Coordinate,Year,Updated On,"
    "Latitude,Longitude,Location"
)

_INTEGER = r"^[+-]?[0-9]+\z"
_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

_INT_FIELDS = ("beat", "district", "ward", "community_area", "year")
_NUMBER_FIELDS = ("x_coordinate", "y_coordinate", "latitude", "longitude")
_FLAG_FIELDS = ("arrest", "domestic")

QUARANTINE_COLUMNS = ("file_name", "line_no", "line", "reason")


def clean_line(line: Column) -> Column:
    """The line without one trailing carriage return and a leading byte-order mark."""
    no_cr = F.regexp_replace(line, "\\r\\z", "")
    return F.regexp_replace(no_cr, "^\\x{FEFF}", "")


def _fields(text: Column) -> Column:
    """The line cut at commas outside quotes, in time linear in its length.

    Between the line's quotes, every second stretch lies outside quotes; there,
    commas become line feeds, which a line can't hold otherwise.
    """
    marked = F.transform(F.split(text, '"'), lambda part, i: F.when(i % 2 == 0, F.translate(part, ",", "\n")).otherwise(part))
    return F.split(F.array_join(marked, '"'), "\n", -1)


def _unquote(field: Column) -> Column:
    """Text of one field: outer quotes removed and doubled quotes undone; empty is null."""
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = F.replace(F.substring(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"'))
    text = F.when(quoted, inner).otherwise(field)
    return F.when(text != "", text)


def parse_export_lines(lines: DataFrame) -> DataFrame:
    """Classify every line: skipped (header or blank), valid or invalid with a reason.

    Output: file_name, line_no, line, _kind ('skip', 'valid', 'invalid'),
    reason, and the 22 typed incident columns (meaningful for valid lines).
    The split fields are unquoted once, as an array, before the checks read
    them, which keeps each generated projection small.
    """
    names = [f.name for f in INCIDENT_SCHEMA.fields]
    text = clean_line(F.col("line"))
    split = lines.select(
        "file_name", "line_no", "line", text.alias("_text"), _fields(text).alias("_raw")
    )
    fields = split.select(
        "file_name",
        "line_no",
        "line",
        "_text",
        F.size("_raw").alias("_n"),
        F.transform("_raw", _unquote).alias("_vals"),
    )
    values = {n: F.try_element_at(F.col("_vals"), F.lit(i + 1)) for i, n in enumerate(names)}

    reason = F.when(F.col("_n") != len(names), F.concat(F.lit("field_count:"), F.col("_n").cast("string")))
    rid = values["record_id"]
    reason = reason.when(rid.isNull() | ~rid.rlike(_INTEGER) | rid.try_cast("bigint").isNull(), F.lit("bad_id"))
    for n in _FLAG_FIELDS:
        reason = reason.when(values[n].isNull() | ~F.lower(values[n]).isin("true", "false"), F.lit(f"bad_flag:{n}"))
    for n in _INT_FIELDS:
        v = values[n]
        reason = reason.when(v.isNotNull() & (~v.rlike(_INTEGER) | v.try_cast("int").isNull()), F.lit(f"bad_integer:{n}"))
    for n in _NUMBER_FIELDS:
        v = values[n]
        reason = reason.when(v.isNotNull() & ~v.rlike(_NUMBER), F.lit(f"bad_number:{n}"))

    skip = (F.trim(F.col("_text")) == "") | (F.col("_text") == F.lit(EXPORT_HEADER))
    kind = F.when(skip, F.lit("skip")).when(reason.isNull(), F.lit("valid")).otherwise(F.lit("invalid"))

    typed = []
    for f in INCIDENT_SCHEMA.fields:
        v = values[f.name]
        if f.name in _FLAG_FIELDS:
            typed.append(F.lower(v).try_cast("boolean").alias(f.name))
        elif f.dataType.simpleString() == "string":
            typed.append(v.alias(f.name))
        else:
            typed.append(v.try_cast(f.dataType).alias(f.name))
    return fields.select(
        "file_name",
        "line_no",
        "line",
        kind.alias("_kind"),
        F.when(~skip, reason).alias("reason"),
        *typed,
    )


def valid_rows(parsed: DataFrame) -> DataFrame:
    """Valid lines as incident rows: file_name, line_no and the 22 typed columns."""
    names = [f.name for f in INCIDENT_SCHEMA.fields]
    return parsed.filter(F.col("_kind") == "valid").select("file_name", "line_no", *names)


def quarantined(parsed: DataFrame) -> DataFrame:
    """Invalid lines with their reason; skipped headers and blank lines are not here."""
    return parsed.filter(F.col("_kind") == "invalid").select(*QUARANTINE_COLUMNS)


def ingest_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid incident rows, quarantined lines) of export lines."""
    parsed = parse_export_lines(lines)
    return valid_rows(parsed), quarantined(parsed)
