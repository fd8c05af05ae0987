"""Data-quality checks over the raw incident export."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions import parse_incident_time

# The checks reported by ``validation_counts``, in report order.
CHECKS = (
    "bad_date",
    "year_mismatch",
    "null_district",
    "null_arrest",
    "null_domestic",
    "no_position",
    "unknown_code",
    "repeated_row",
)


def validation_counts(incidents: DataFrame, codes: DataFrame) -> DataFrame:
    """Rows failing each check: check, failing, total, share.

    One pass over the incidents counts the row-level checks; the offence
    code list is joined first by exact code (it is a short reference list,
    so the planner broadcasts it). Repeated rows need a second aggregate: a group
    of k equal rows adds k - 1. Rows are told apart by two hashes, 128 bits, so that
    these move and not the rows.
    """
    known = codes.select(F.col("iucr").alias("_code")).distinct().withColumn("_known", F.lit(True))
    rows = incidents.join(known, incidents["iucr"] == known["_code"], "left")
    ts = parse_incident_time("date_text")
    lat, lon = F.col("latitude"), F.col("longitude")
    checks = {
        "bad_date": ts.isNull(),
        "year_mismatch": ts.isNotNull() & (F.year(ts) != F.col("year")),
        "null_district": F.col("district").isNull(),
        "null_arrest": F.col("arrest").isNull(),
        "null_domestic": F.col("domestic").isNull(),
        "no_position": lat.isNull() | lon.isNull() | ((lat == 0) & (lon == 0)),
        "unknown_code": F.col("_known").isNull(),
    }
    counted = rows.agg(
        F.count(F.lit(1)).alias("total"),
        *(F.count_if(F.coalesce(cond, F.lit(False))).alias(name) for name, cond in checks.items()),
    )
    stack = ", ".join(f"'{name}', `{name}`" for name in checks)
    row_checks = counted.select(F.expr(f"stack({len(checks)}, {stack}) AS (check, failing)"), "total")

    # A hash passes over nulls, so where they are is hashed too.
    values = [*incidents.columns, *[F.col(name).isNull() for name in incidents.columns]]
    digests = [F.xxhash64(F.lit(seed), *values).alias(f"_digest{seed}") for seed in (1, 2)]
    groups = incidents.select(*digests).groupBy("_digest1", "_digest2").agg(F.count(F.lit(1)).alias("_k"))
    repeats = groups.agg(
        F.lit("repeated_row").alias("check"),
        F.coalesce(F.sum(F.col("_k") - 1), F.lit(0)).alias("failing"),
        F.coalesce(F.sum("_k"), F.lit(0)).alias("total"),
    )
    out = row_checks.unionByName(repeats)
    return out.select(
        "check",
        F.col("failing").cast("bigint").alias("failing"),
        F.col("total").cast("bigint").alias("total"),
        F.try_divide(F.col("failing").cast("double"), F.col("total")).alias("share"),
    )


def offense_code_issues(incidents: DataFrame, codes: DataFrame) -> DataFrame:
    """(iucr, primary_type) pairs that are unknown or disagree with the code list.

    Pairs are aggregated first (rows, smallest record_id), then matched by
    exact code text against the list; a null category never agrees.
    """
    pairs = incidents.groupBy("iucr", "primary_type").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("record_id").alias("first_record_id"),
    )
    ref = codes.select(F.col("iucr").alias("_code"), F.col("primary_type").alias("_type"))
    joined = pairs.join(ref, pairs["iucr"] == ref["_code"], "left")
    issue = F.when(F.col("_code").isNull(), F.lit("unknown_code")).when(
        ~F.col("primary_type").eqNullSafe(F.col("_type")), F.lit("type_mismatch")
    )
    return joined.select("iucr", "primary_type", issue.alias("issue"), "rows", "first_record_id").filter(
        F.col("issue").isNotNull()
    )


# The checks reported by ``revision_feed_checks``, in report order.
FEED_CHECKS = ("redelivered", "unknown_record", "late_arrival", "same_time_conflict", "update_after_delete")


def revision_feed_checks(revisions: DataFrame, incidents: DataFrame, late_after: str = "1 day") -> DataFrame:
    """Rows of the revision feed that need care when merging: check, failing, total, share.

    * ``redelivered``: copies beyond the first of a revision id.
    * ``unknown_record``: rows changing a record the incident table lacks.
    * ``late_arrival``: rows received more than ``late_after`` after the change.
    * ``same_time_conflict``: rows whose record has another revision id with
      the same change time, so only the id orders them.
    * ``update_after_delete``: updates ordered after the record's first delete,
      which the merge ignores.

    Each check is an aggregate or a key join; nothing is sorted per record.
    """
    kind = F.lower(F.col("change_kind"))
    rows = F.count(F.lit(1)).alias("total")

    def check(df: DataFrame, name: str, failing) -> DataFrame:
        return df.agg(F.lit(name).alias("check"), failing.cast("bigint").alias("failing"), rows)

    redelivered = check(revisions, "redelivered", F.count(F.lit(1)) - F.countDistinct("revision_id"))
    late = check(
        revisions,
        "late_arrival",
        F.count_if(F.col("received_at") > F.col("revised_at") + F.expr(f"INTERVAL {late_after}")),
    )
    known = incidents.select("record_id").distinct().withColumn("_known", F.lit(True))
    unknown = check(revisions.join(known, on="record_id", how="left"), "unknown_record", F.count_if(F.col("_known").isNull()))
    per_time = revisions.groupBy("record_id", "revised_at").agg(
        F.countDistinct("revision_id").alias("_ids"), F.count(F.lit(1)).alias("_rows")
    )
    same_time = per_time.agg(
        F.lit("same_time_conflict").alias("check"),
        F.coalesce(F.sum(F.when(F.col("_ids") > 1, F.col("_rows"))), F.lit(0)).cast("bigint").alias("failing"),
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("total"),
    )
    first_delete = revisions.filter(kind == "delete").groupBy("record_id").agg(
        F.min(F.struct("revised_at", "revision_id")).alias("_first_delete")
    )
    after = (kind == "update") & (F.struct("revised_at", "revision_id") > F.col("_first_delete"))
    after_delete = check(
        revisions.join(first_delete, on="record_id", how="left"), "update_after_delete", F.count_if(F.coalesce(after, F.lit(False)))
    )
    out = redelivered.unionByName(unknown).unionByName(late).unionByName(same_time).unionByName(after_delete)
    return out.select(
        "check",
        "failing",
        F.col("total").cast("bigint").alias("total"),
        F.try_divide(F.col("failing").cast("double"), F.col("total")).alias("share"),
    )
