"""Every state an incident went through, with the time each held."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.operators.versions import REVISED_FIELDS


def record_history(base: DataFrame, revisions: DataFrame, key: str = "record_id", fields: Sequence[str] = REVISED_FIELDS) -> DataFrame:
    """Per record and stretch of time without a change: ``version``, ``valid_from``, ``valid_to`` and the fields.

    Changes apply in the order (revised_at, revision_id), as in ``apply_revisions``; a null
    field leaves the value as it is, a delete ends the record and what follows it is
    ignored. Of changes made at one time only the last state counts, and a change to the
    same values starts nothing. ``valid_from`` is null for the base values, ``valid_to`` for
    values that still hold. Repeated deliveries and changes of unknown records don't matter.
    """
    kind = F.lower("change_kind")
    changes = revisions.where(kind.isin("update", "delete")).select(
        key, F.lit(1).alias("_step"), "revised_at", "revision_id", (kind == "delete").alias("_deleted"),
        *[F.when(kind == "update", F.col(name)).alias(name) for name in fields],
    )
    start = base.select(
        key, F.lit(0).alias("_step"), F.lit(None).cast("timestamp_ntz").alias("revised_at"), F.lit(None).cast("bigint").alias("revision_id"),
        F.lit(False).alias("_deleted"), *fields,
    )
    # Only changes of known records: everything of a record meets in one task anyway, to be put in order.
    own = Window.partitionBy(key)
    order = own.orderBy("_step", "revised_at", "revision_id")
    until_now = order.rowsBetween(Window.unboundedPreceding, 0)
    states = (
        start.unionByName(changes)
        .withColumn("_known", F.min("_step").over(own) == 0)
        .where("_known")
        .select(
            key, "_step", "revised_at", "revision_id", F.max("_deleted").over(until_now).alias("_gone"),
            *[F.last(name, ignorenulls=True).over(until_now).alias(name) for name in fields],
        )
    )
    moment, state = F.struct("_step", "revised_at"), F.struct("_gone", F.when(~F.col("_gone"), F.struct(*fields)))
    last_of_moment = states.withColumn("_next", F.lead(moment).over(order)).where(~moment.eqNullSafe(F.col("_next")))
    changed = last_of_moment.withColumn("_before", F.lag(state).over(order)).where(~state.eqNullSafe(F.col("_before")))
    return changed.select(
        key,
        F.row_number().over(order).alias("version"),
        F.col("revised_at").alias("valid_from"),
        F.lead("revised_at").over(order).alias("valid_to"),
        *fields,
        "_gone",
    ).where("not _gone").drop("_gone")
