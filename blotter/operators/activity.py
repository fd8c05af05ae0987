"""How much happened shortly before each event of a group.

Counts within a sliding time range follow from running totals: the events before
a moment less those before the start of its range. So every moment is looked up
once for itself and once for the start of each range, all in one running total.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.operators.running import running_totals

DAY = 86_400


def wall_seconds(at: Column | str) -> Column:
    """Seconds of a ``timestamp_ntz`` since 1970 on the same clock, without zones or daylight saving."""
    at = F.col(at) if isinstance(at, str) else at
    days = F.unix_date(at.cast("date")).cast("long")
    return days * DAY + F.hour(at) * 3600 + F.minute(at) * 60 + F.second(at)


def prior_activity(events: DataFrame, group: str, at: str, days: Sequence[int] = (7, 30)) -> DataFrame:
    """``events`` with ``prior_Nd`` for each of ``days``, and ``hours_since_last``.

    ``prior_Nd`` counts the group's events that happened earlier, by at most N times 24
    hours; ``hours_since_last`` is the time since the latest earlier one, null if there
    is none. Events of the same second don't count for each other. Rows without a group
    or a time are left out.
    """
    timed = events.where(F.col(group).isNotNull() & F.col(at).isNotNull()).withColumn("_second", wall_seconds(at))
    moments = timed.groupBy(group, "_second").agg(F.count(F.lit(1)).alias("_events"))
    back = F.explode(F.array(F.lit(0), *[F.lit(n * DAY) for n in days])).alias("_back")
    looked_up = moments.select(group, "_second", "_events", back).select(
        group,
        "_second",
        "_back",
        (F.col("_second") - F.col("_back")).alias("_moment"),
        F.when(F.col("_back") == 0, F.col("_events")).otherwise(0).alias("events"),
        F.when(F.col("_back") == 0, F.col("_second")).alias("last"),
    )
    # At the same moment, starts of ranges come before events, which they must not count.
    totals = running_totals(looked_up, [group], [F.col("_moment").asc(), F.col("_back").desc()], sums=["events"], highest=["last"])

    def before(seconds: int, column: str = "before_events") -> Column:
        return F.max(F.when(F.col("_back") == seconds, F.col(column)))

    counted = totals.groupBy(group, "_second").agg(
        *[(before(0) - before(n * DAY)).alias(f"prior_{n}d") for n in days],
        ((F.col("_second") - before(0, "before_last")) / 3600.0).alias("hours_since_last"),
    )
    return timed.join(counted, [group, "_second"]).select(*events.columns, *[f"prior_{n}d" for n in days], "hours_since_last")
