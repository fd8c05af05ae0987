"""The descriptive report: seven sections from one pass over the incidents.

Top categories, location hotspots, yearly counts, outcome counts, the
overall rate and the category rates by volume and by rate all derive from
group counts over four keys. Instead of seven scans, one ``GROUPING SETS``
aggregate over the ``crimes`` view computes every group in a single pass
(partial aggregation before the shuffle, so skewed keys cost nothing
extra). The small grouped result is checkpointed and each section is a
top-k or a projection of it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.operators.aggregates import sql_query
from blotter.operators.topk import top_k
from blotter.storage import checkpoint

# Every group the report needs, in one grouping-sets aggregate.
REPORT_GROUPS_SQL = """
SELECT
  CASE
    WHEN grouping(`primary_type`) = 0 THEN 'primary_type'
    WHEN grouping(`location_description`) = 0 THEN 'location'
    WHEN grouping(`year`) = 0 THEN 'year'
    WHEN grouping(`arrest`) = 0 THEN 'arrest'
    ELSE 'all'
  END AS dimension,
  `primary_type`, `location_description`, `year`, `arrest`,
  COUNT(*) AS total,
  COUNT_IF(`arrest`) AS arrests,
  COUNT(`arrest`) AS known
FROM `{view}`
GROUP BY GROUPING SETS ((`primary_type`), (`location_description`), (`year`), (`arrest`), ())
"""

SECTION_COLUMNS = ["section", "group_key", "total", "arrests", "arrest_rate", "rank"]


def _section(df: DataFrame, name: str, key, arrests=None, rate=None, rank=None) -> DataFrame:
    return df.select(
        F.lit(name).alias("section"),
        key.cast("string").alias("group_key"),
        F.col("total").cast("bigint").alias("total"),
        (arrests if arrests is not None else F.lit(None)).cast("bigint").alias("arrests"),
        (rate if rate is not None else F.lit(None)).cast("double").alias("arrest_rate"),
        (rank if rank is not None else F.lit(None)).cast("int").alias("rank"),
    )


def incident_report(
    spark: SparkSession,
    incidents: DataFrame,
    k_types: int = 10,
    k_locations: int = 10,
    k_volume: int = 10,
    k_rate: int = 15,
    min_total: int = 100,
    view: str = "crimes",
) -> DataFrame:
    """The seven-section descriptive report as one long table."""
    groups = checkpoint(sql_query(spark, incidents, REPORT_GROUPS_SQL.format(view=view), view))
    known_rate = F.try_divide(F.col("arrests").cast("double"), F.col("known"))

    types = groups.filter(F.col("dimension") == "primary_type").select(
        F.col("primary_type").alias("key"), "total", "arrests", known_rate.alias("rate")
    )
    by_count = [F.desc("total"), F.asc_nulls_last("key")]
    by_rate = [F.desc_nulls_last("rate"), F.asc_nulls_last("key")]

    locations = groups.filter(F.col("dimension") == "location").select(
        F.col("location_description").alias("key"), "total"
    )
    years = groups.filter(F.col("dimension") == "year")
    outcomes = groups.filter(F.col("dimension") == "arrest")
    overall = groups.filter(F.col("dimension") == "all")

    top_types = top_k(types, by_count, k_types)
    top_locations = top_k(locations, by_count, k_locations)
    by_volume = top_k(types, by_count, k_volume)
    ranked = top_k(types.filter(F.col("total") >= min_total), by_rate, k_rate)

    sections = [
        _section(top_types, "top_types", F.col("key"), rank=F.col("rank")),
        _section(top_locations, "top_locations", F.col("key"), rank=F.col("rank")),
        _section(years, "yearly", F.col("year")),
        _section(outcomes, "outcomes", F.col("arrest")),
        _section(
            overall,
            "overall",
            F.lit(None),
            arrests=F.col("arrests"),
            rate=F.try_divide(F.col("arrests").cast("double"), F.col("total")),
        ),
        _section(by_volume, "by_volume", F.col("key"), F.col("arrests"), F.col("rate"), F.col("rank")),
        _section(ranked, "by_rate", F.col("key"), F.col("arrests"), F.col("rate"), F.col("rank")),
    ]
    out = sections[0]
    for s in sections[1:]:
        out = out.unionByName(s)
    return out
