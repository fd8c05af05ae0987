"""Row-level preparation of raw incidents for modelling.

All steps are narrow projections and filters, so Catalyst fuses them into
the scan's whole-stage code and pushes the null filters toward the source.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions import binary_label, flag_text, hour_of_day, parse_incident_time

# Model inputs and the label that must all be present before fitting.
REQUIRED_FOR_MODEL = ("district", "primary_type", "hour", "domestic_str", "label")

PREPARED_COLUMNS = (
    "record_id",
    "primary_type",
    "location_description",
    "district",
    "year",
    "hour",
    "domestic_str",
    "label",
)


def parse_timestamp(df: DataFrame, text_col: str = "date_text", out_col: str = "occurred_at") -> DataFrame:
    """Append the parsed wall-clock time of ``text_col`` (null when malformed)."""
    return df.withColumn(out_col, parse_incident_time(text_col))


def with_hour(df: DataFrame, text_col: str = "date_text", out_col: str = "hour") -> DataFrame:
    """Append the hour of day, 0-23, of the incident date text."""
    return df.withColumn(out_col, hour_of_day(text_col))


def with_label(df: DataFrame, flag_col: str = "arrest", out_col: str = "label") -> DataFrame:
    """Append the outcome flag as a 0/1 label, keeping nulls."""
    return df.withColumn(out_col, binary_label(flag_col))


def with_flag_text(df: DataFrame, flag_col: str = "domestic", out_col: str = "domestic_str") -> DataFrame:
    """Append a flag as the text ``true``/``false``, keeping nulls.

    A table that already carries ``out_col`` is returned unchanged.
    """
    if out_col in df.columns:
        return df
    return df.withColumn(out_col, flag_text(flag_col))


def drop_incomplete(df: DataFrame, required: Sequence[str] = REQUIRED_FOR_MODEL) -> DataFrame:
    """Drop rows with a null in any required column; blank text is kept.

    Written as plain ``IS NOT NULL`` predicates so that those on stored
    columns reach the Parquet scan as pushed filters.
    """
    keep = F.lit(True)
    for c in required:
        keep = keep & F.col(c).isNotNull()
    return df.filter(keep)


def filter_positive(df: DataFrame, flag_col: str = "arrest") -> DataFrame:
    """Keep rows whose flag is true; false and null are dropped."""
    return df.filter(F.col(flag_col).try_cast("boolean"))


def prepare_incidents(
    df: DataFrame,
    text_col: str = "date_text",
    outcome_col: str = "arrest",
    flag_col: str = "domestic",
    required: Sequence[str] = REQUIRED_FOR_MODEL,
    keep: Sequence[str] | None = PREPARED_COLUMNS,
) -> DataFrame:
    """Raw incident rows to model-ready rows.

    Derives ``hour`` (strict parse), ``label`` and ``domestic_str``, drops rows
    missing a model input or the label, and projects ``keep`` (all columns when
    None). Nothing depends on the session time zone or strict-arithmetic mode.
    """
    out = df.withColumns(
        {
            "hour": hour_of_day(text_col),
            "label": binary_label(outcome_col),
            "domestic_str": flag_text(flag_col),
        }
    )
    out = drop_incomplete(out, required)
    if keep is not None:
        out = out.select(*keep)
    return out
