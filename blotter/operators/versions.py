"""Current rows of versioned incident records.

The raw export holds several versions of some incidents; a revision feed
changes or deletes incidents afterwards. Both reductions are written as
order-insensitive aggregates - ``max`` over a struct whose leading fields
are the ordering key - so they need no per-record sort, combine map-side
before the shuffle (a record with very many versions or changes costs one
partial row per task), and give the same result whatever the arrival
order or number of redeliveries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions import parse_incident_time

# Incident fields a revision may change; a null value leaves the field as is.
REVISED_FIELDS = ("arrest", "domestic", "primary_type", "location_description", "district")


def latest_version(
    df: DataFrame,
    key: str = "record_id",
    updated_col: str = "updated_on",
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """One row per ``key``: the version with the latest update time.

    The update time is the strict 12-hour wall-clock text; versions whose
    time does not parse rank below all that do. Remaining ties are broken by
    the row's own values, so the result is deterministic and a second pass
    over the output returns it unchanged.
    """
    columns = list(columns or df.columns)
    ts = parse_incident_time(updated_col)
    order = F.struct(
        ts.isNotNull().alias("_parsed"),
        ts.alias("_ts"),
        F.struct(*columns).alias("_row"),
    )
    best = df.groupBy(key).agg(F.max(order).alias("_best"))
    return best.select(*(F.col("_best._row")[c].alias(c) for c in columns))


def revision_effects(
    revisions: DataFrame,
    key: str = "record_id",
    fields: Sequence[str] = REVISED_FIELDS,
) -> DataFrame:
    """Net effect of each record's revisions, applied in change order.

    Changes are ordered by (revised_at, revision_id); arrival order and
    duplicate deliveries do not matter. Because a delete cannot be undone (an
    update of an absent record is ignored), a record with any delete ends
    absent; otherwise every update applies, and each field takes the last
    non-null value written to it. Per record: ``_deleted``, the last value
    of each field (null if never written) and ``last_revision_id``.
    """
    is_update = F.lower(F.col("change_kind")) == F.lit("update")
    is_delete = F.lower(F.col("change_kind")) == F.lit("delete")
    aggs = [F.max(is_delete).alias("_deleted")]
    for f in fields:
        written = F.struct(F.col("revised_at"), F.col("revision_id"), F.col(f).alias("v"))
        aggs.append(F.max(F.when(is_update & F.col(f).isNotNull(), written)).alias(f"_last_{f}"))
    last_update = F.struct(F.col("revised_at"), F.col("revision_id"))
    aggs.append(F.max(F.when(is_update, last_update)).alias("_last_update"))
    out = revisions.groupBy(key).agg(*aggs)
    return out.select(
        key,
        F.coalesce(F.col("_deleted"), F.lit(False)).alias("_deleted"),
        *(F.col(f"_last_{f}.v").alias(f"_new_{f}") for f in fields),
        F.col("_last_update.revision_id").alias("last_revision_id"),
    )


def apply_revisions(
    base: DataFrame,
    revisions: DataFrame,
    key: str = "record_id",
    fields: Sequence[str] = REVISED_FIELDS,
) -> DataFrame:
    """Base rows with the revision feed applied; deleted records removed.

    Revisions of records missing from ``base`` are ignored. Output: the base
    columns with revised fields replaced, plus ``last_revision_id``.
    """
    effects = revision_effects(revisions, key, fields)
    merged = base.join(effects, on=key, how="left").filter(~F.coalesce(F.col("_deleted"), F.lit(False)))
    cols = []
    for c in base.columns:
        if c in fields:
            cols.append(F.coalesce(F.col(f"_new_{c}"), F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    return merged.select(*cols, "last_revision_id")
