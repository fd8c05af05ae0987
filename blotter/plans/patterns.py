"""Where and when incidents gather: recent activity around each one, hot spots on the map, change over the years."""

from __future__ import annotations

import math
from itertools import product

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.functions import parse_incident_time
from blotter.operators.activity import DAY, prior_activity, wall_seconds
from blotter.operators.prepare import prepare_incidents
from blotter.plans.descriptive import PREPARE_INCIDENTS_SQL, STRICT_TIME_SQL
from blotter.storage import stored
from blotter.tables import read_incidents

#: Side of a map cell in feet.
CELL_FEET = 1_000
WEEK = 7 * DAY
MODEL_COLUMNS = ("district", "primary_type", "hour", "domestic_str", "label")


def recent_beat_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each incident, how many its beat had in the 7 and 30 days before, and the hours since the last.

    Repeats and later versions of an incident count once.
    """
    incidents = read_incidents(spark, tables_dir).select("record_id", "beat", parse_incident_time("date_text").alias("occurred_at"))
    return prior_activity(incidents.distinct(), "beat", "occurred_at").select(
        "record_id", "beat", "occurred_at", "prior_7d", "prior_30d", "hours_since_last"
    )


def hotspots(places: DataFrame, side: float = CELL_FEET) -> DataFrame:
    """Cells of a square grid over ``x_coordinate`` and ``y_coordinate``, each with its Getis-Ord Gi* score.

    ``incidents`` counts the cell's rows, ``nearby`` those of the cell and the eight around it.
    A high ``z_score`` marks a hot spot, a low one a cold spot. It is null if all cells are
    alike or all lie next to each other.
    """
    cell = [F.floor(F.col(f"{axis}_coordinate") / side).alias(f"cell_{axis}") for axis in "xy"]
    cells = stored(places.groupBy(*cell).agg(F.count("*").alias("incidents")), "map_cells")
    n, total, squares = cells.agg(F.count("*"), F.sum("incidents"), F.sum(F.col("incidents").cast("decimal(38,0)") ** 2)).first()
    # A cell adds to the sums of all nine cells around it; sums where no cell is are dropped.
    steps = F.array(*[F.struct(F.lit(x).alias("x"), F.lit(y).alias("y")) for x in (-1, 0, 1) for y in (-1, 0, 1)])
    itself = (F.col("step.x") == 0) & (F.col("step.y") == 0)
    around = (
        cells.withColumn("step", F.explode(steps))
        .groupBy((F.col("cell_x") + F.col("step.x")).alias("cell_x"), (F.col("cell_y") + F.col("step.y")).alias("cell_y"))
        .agg(F.max(F.when(itself, F.col("incidents"))).alias("incidents"), F.sum("incidents").alias("nearby"), F.count("*").alias("k"))
        .where("incidents is not null")
    )
    mean, spread = (total / n, math.sqrt(max(n * int(squares) - total**2, 0)) / n) if n else (0.0, 0.0)
    expected = F.lit(spread) * F.sqrt((n * F.col("k") - F.col("k") * F.col("k")) / F.lit(max(n - 1, 1)))
    return around.select("cell_x", "cell_y", "incidents", "nearby", F.try_divide(F.col("nearby") - F.col("k") * F.lit(mean), expected).alias("z_score"))


def hotspot_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where in the city incidents cluster beyond chance; repeats and versions at one place count once."""
    x, y = F.col("x_coordinate"), F.col("y_coordinate")
    placed = read_incidents(spark, tables_dir).where(x.isNotNull() & y.isNotNull() & ~((x == 0) & (y == 0)))
    return hotspots(placed.select("record_id", "x_coordinate", "y_coordinate").distinct())


def near_repeats(events: DataFrame, feet: float = 1_000, weeks: int = 8) -> DataFrame:
    """Per category and week: how many events follow another of the category within ``feet`` of it.

    ``events`` has ``record_id``, ``category``, ``occurred_at`` and both coordinates. Each event
    looks for later ones in its own and the next stretch of ``weeks``, in its own map cell
    and those around it; cells are as wide as the distance, so no other can hold one.
    """
    second, span = wall_seconds("occurred_at"), weeks * WEEK
    placed = stored(
        events.select(
            "record_id", "category", second.alias("second"), F.col("x_coordinate").alias("x"), F.col("y_coordinate").alias("y"),
            F.floor(F.col("x_coordinate") / feet).alias("cell_x"), F.floor(F.col("y_coordinate") / feet).alias("cell_y"),
            F.floor(second / span).alias("stretch"),
        ),
        "placed_events",
    )
    steps = F.array(*[F.struct(*[F.lit(n).alias(name) for n, name in zip(own, "xyt", strict=True)]) for own in product((-1, 0, 1), (-1, 0, 1), (0, 1))])
    looking = placed.withColumn("step", F.explode(steps)).select(
        "category",
        *[(F.col(name) + F.col(f"step.{axis}")).alias(name) for name, axis in (("cell_x", "x"), ("cell_y", "y"), ("stretch", "t"))],
        *[F.col(name).alias(f"first_{name}") for name in ("record_id", "second", "x", "y")],
    )
    gap = F.col("second") - F.col("first_second")
    apart = (F.col("x") - F.col("first_x")) ** 2 + (F.col("y") - F.col("first_y")) ** 2
    follow_ups = (
        looking.join(placed, ["category", "cell_x", "cell_y", "stretch"])
        .where((gap > 0) & (gap <= span) & (apart <= feet**2) & (F.col("record_id") != F.col("first_record_id")))
        .groupBy("category", F.ceil(gap / WEEK).cast("int").alias("week"))
        .agg(F.count("*").alias("follow_ups"))
    )
    categories = placed.groupBy("category").agg(F.count("*").alias("incidents"))
    every_week = categories.withColumn("week", F.explode(F.sequence(F.lit(1), F.lit(weeks))))
    return every_week.join(follow_ups, ["category", "week"], "left").select("category", "week", "incidents", F.coalesce("follow_ups", F.lit(0)).alias("follow_ups"))


def near_repeat_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether an incident raises the risk of another of its kind within 1,000 feet, week by week."""
    category, x, y = F.upper(F.trim("primary_type")), F.col("x_coordinate"), F.col("y_coordinate")
    timed = read_incidents(spark, tables_dir).select("record_id", category.alias("category"), parse_incident_time("date_text").alias("occurred_at"), x, y)
    return near_repeats(timed.where((F.col("category") != "") & F.col("occurred_at").isNotNull() & x.isNotNull() & y.isNotNull() & ~((x == 0) & (y == 0))).distinct())


def yearly_drift(prepared: DataFrame, columns=MODEL_COLUMNS) -> DataFrame:
    """How far each year's values of each of ``columns`` depart from those of all earlier years.

    ``divergence`` is the Jensen-Shannon divergence in bits, 0 for equal shares and 1 for no
    common value; ``unseen_rows`` have a value that no earlier year has.
    """
    values = F.explode(F.array(*[F.struct(F.lit(name).alias("feature"), F.col(name).cast("string").alias("value")) for name in columns]))
    counted = (
        prepared.where("year is not null").select("year", values.alias("own")).groupBy("year", "own.feature", "own.value").agg(F.count("*").alias("rows"))
    )
    # From here on there is a row for each year and value, not for each incident.
    earlier_years = Window.partitionBy("feature", "value").orderBy("year").rowsBetween(Window.unboundedPreceding, -1)
    seen = stored(counted.withColumn("earlier", F.coalesce(F.sum("rows").over(earlier_years), F.lit(0))), "yearly_values")
    before = Window.partitionBy("feature").orderBy("year").rowsBetween(Window.unboundedPreceding, -1)
    totals = seen.groupBy("year", "feature").agg(F.sum("rows").alias("year_rows")).withColumn("earlier_rows", F.sum("year_rows").over(before))
    p, q = F.col("earlier") / F.col("earlier_rows"), F.col("rows") / F.col("year_rows")
    middle = (p + q) / 2
    shared = F.when(F.col("earlier") > 0, p / 2 * F.log2(p / middle)).otherwise(0.0) + q / 2 * F.log2(q / middle)
    # Values that the year lacks add half their share of the earlier rows.
    lacking = (F.first("earlier_rows") - F.sum("earlier")) / F.first("earlier_rows") / 2
    drift = seen.join(totals.where("earlier_rows is not null"), ["year", "feature"]).groupBy("year", "feature")
    return drift.agg(
        F.first("earlier_rows").alias("earlier_rows"),
        F.first("year_rows").alias("year_rows"),
        F.sum(F.when(F.col("earlier") == 0, F.col("rows")).otherwise(0)).alias("unseen_rows"),
        F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.sum(shared) + lacking)).alias("divergence"),
    )


def feature_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When an arrest model needs retraining: the drift of its inputs and of the outcome by year."""
    return yearly_drift(prepare_incidents(read_incidents(spark, tables_dir)))


NEAR_REPEAT_CURVE_SQL = f"""
WITH i AS (
  SELECT DISTINCT record_id, upper(trim(primary_type)) AS category, {STRICT_TIME_SQL} AS t, x_coordinate AS x, y_coordinate AS y
  FROM incident_reports
), e AS (
  SELECT * FROM i WHERE category <> '' AND t IS NOT NULL AND x IS NOT NULL AND y IS NOT NULL AND NOT (x = 0 AND y = 0)
), f AS (
  SELECT a.category, CAST(ceil(date_diff('second', a.t, b.t) / 604800.0) AS INTEGER) AS week, COUNT(*) AS n
  FROM e a JOIN e b ON a.category = b.category AND a.record_id <> b.record_id AND b.t > a.t AND b.t <= a.t + INTERVAL 56 DAY
                       AND (a.x - b.x) ** 2 + (a.y - b.y) ** 2 <= 1000000
  GROUP BY 1, 2
), c AS (SELECT category, COUNT(*) AS incidents FROM e GROUP BY category)
SELECT c.category, CAST(w.week AS INTEGER) AS week, incidents, COALESCE(f.n, 0) AS follow_ups
FROM c CROSS JOIN range(1, 9) w(week) LEFT JOIN f ON f.category = c.category AND f.week = w.week
"""

HOTSPOT_MAP_SQL = """
WITH i AS (SELECT DISTINCT record_id, x_coordinate AS x, y_coordinate AS y FROM incident_reports
           WHERE x_coordinate IS NOT NULL AND y_coordinate IS NOT NULL AND NOT (x_coordinate = 0 AND y_coordinate = 0)),
c AS (SELECT CAST(floor(x / 1000) AS BIGINT) AS cell_x, CAST(floor(y / 1000) AS BIGINT) AS cell_y, COUNT(*) AS incidents FROM i GROUP BY 1, 2),
t AS (SELECT COUNT(*) AS n, AVG(incidents) AS m, STDDEV_POP(incidents) AS s FROM c),
a AS (SELECT a.cell_x, a.cell_y, a.incidents, CAST(SUM(b.incidents) AS BIGINT) AS nearby, COUNT(*) AS k
      FROM c a JOIN c b ON abs(a.cell_x - b.cell_x) <= 1 AND abs(a.cell_y - b.cell_y) <= 1 GROUP BY 1, 2, 3)
SELECT cell_x, cell_y, incidents, nearby,
       CASE WHEN n > 1 AND s > 0 AND n > k THEN (nearby - k * m) / (s * sqrt((n * k - k * k) / (n - 1.0))) END AS z_score
FROM a, t
"""

FEATURE_DRIFT_SQL = f"""
WITH p AS ({PREPARE_INCIDENTS_SQL}),
f AS (
  SELECT year, unnest([{", ".join(f"'{name}'" for name in MODEL_COLUMNS)}]) AS feature,
         unnest([{", ".join(f"CAST({name} AS VARCHAR)" for name in MODEL_COLUMNS)}]) AS value FROM p WHERE year IS NOT NULL
), y AS (SELECT DISTINCT year FROM f),
v AS (
  SELECT y.year, feature, value, COUNT(*) FILTER (WHERE f.year < y.year) AS a, COUNT(*) FILTER (WHERE f.year = y.year) AS b
  FROM y JOIN f ON f.year <= y.year GROUP BY 1, 2, 3
), s AS (SELECT *, SUM(a) OVER w AS n_a, SUM(b) OVER w AS n_b FROM v WINDOW w AS (PARTITION BY year, feature)),
q AS (SELECT *, a / n_a AS p, b / n_b AS q FROM s WHERE n_a > 0)
SELECT year, feature, CAST(n_a AS BIGINT) AS earlier_rows, CAST(n_b AS BIGINT) AS year_rows,
       CAST(COALESCE(SUM(b) FILTER (WHERE a = 0), 0) AS BIGINT) AS unseen_rows,
       SUM(CASE WHEN p > 0 THEN p / 2 * log2(2 * p / (p + q)) ELSE 0 END + CASE WHEN q > 0 THEN q / 2 * log2(2 * q / (p + q)) ELSE 0 END) AS divergence
FROM q GROUP BY year, feature, n_a, n_b
"""

RECENT_BEAT_ACTIVITY_SQL = f"""
WITH i AS (SELECT DISTINCT record_id, beat, {STRICT_TIME_SQL} AS occurred_at FROM incident_reports)
SELECT record_id, beat, occurred_at,
       COUNT(*) OVER (PARTITION BY beat ORDER BY occurred_at
                      RANGE BETWEEN INTERVAL 7 DAY PRECEDING AND INTERVAL 1 SECOND PRECEDING) AS prior_7d,
       COUNT(*) OVER (PARTITION BY beat ORDER BY occurred_at
                      RANGE BETWEEN INTERVAL 30 DAY PRECEDING AND INTERVAL 1 SECOND PRECEDING) AS prior_30d,
       date_diff('second', MAX(occurred_at) OVER (PARTITION BY beat ORDER BY occurred_at
                      RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 SECOND PRECEDING), occurred_at) / 3600.0 AS hours_since_last
FROM i WHERE beat IS NOT NULL AND occurred_at IS NOT NULL
"""
