"""Seeded synthetic incidents with a planted arrest signal.

Rows are generated by Spark from ``range(n)``: every random draw is a hash
of (seed, draw name, row id) mapped to [0, 1), so a row's values depend only
on its id and the seed - never on partitioning or task order - and any
number of executors generates the same table.

The law: category uniform over ten types, each with a base arrest rate;
district uniform on 1-25; hour uniform on 0-23; domestic with probability
0.15; location and year drawn from fixed weights (normalised). The arrest
probability is the category's base rate, plus 0.20 if domestic, minus 0.10
for hours 2-5, clamped to [0.01, 0.99].
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.draws import uniform_draw

# Incident categories and their base arrest rates.
BASE_RATES = (
    ("NARCOTICS", 0.85),
    ("PROSTITUTION", 0.80),
    ("WEAPONS VIOLATION", 0.60),
    ("BATTERY", 0.30),
    ("ASSAULT", 0.25),
    ("ROBBERY", 0.15),
    ("THEFT", 0.10),
    ("BURGLARY", 0.08),
    ("MOTOR VEHICLE THEFT", 0.06),
    ("CRIMINAL DAMAGE", 0.05),
)

# Kinds of place and their relative weights (they sum to 0.81; normalised on use).
LOCATION_WEIGHTS = (
    ("STREET", 0.31),
    ("RESIDENCE", 0.17),
    ("APARTMENT", 0.08),
    ("SIDEWALK", 0.06),
    ("OTHER", 0.04),
    ("PARKING LOT/GARAGE(NON.RESID.)", 0.03),
    ("SCHOOL", 0.03),
    ("ALLEY", 0.025),
    ("RESIDENCE-GARAGE", 0.02),
    ("SMALL RETAIL STORE", 0.018),
    ("RESTAURANT", 0.015),
    ("DEPARTMENT STORE", 0.012),
)

# Years 2020-2025 and their weights.
YEAR_WEIGHTS = ((2020, 0.05), (2021, 0.06), (2022, 0.10), (2023, 0.40), (2024, 0.25), (2025, 0.14))

DOMESTIC_SHARE = 0.15


def weighted_choice(u: Column, choices: Sequence[tuple[object, float]]) -> Column:
    """The choice whose normalised cumulative weight first exceeds ``u``."""
    total = float(sum(w for _, w in choices))
    expr = None
    acc = 0.0
    for i, (value, weight) in enumerate(choices):
        acc += weight / total
        if i == len(choices) - 1:
            expr = expr.otherwise(F.lit(value)) if expr is not None else F.lit(value)
        elif expr is None:
            expr = F.when(u < acc, F.lit(value))
        else:
            expr = expr.when(u < acc, F.lit(value))
    return expr


def synthetic_incidents(spark: SparkSession, n: int = 10_000, seed: int = 42) -> DataFrame:
    """``n`` labelled incidents: incident_id, category, place, district, year, hour, flags."""
    ids = spark.range(n).withColumnRenamed("id", "incident_id")
    draw = {name: uniform_draw(seed, name, "incident_id") for name in
            ("category", "location", "year", "district", "hour", "domestic", "arrest")}
    types = [t for t, _ in BASE_RATES]
    type_idx = F.floor(draw["category"] * len(types)).cast("int")
    category = F.element_at(F.array(*(F.lit(t) for t in types)), type_idx + 1)
    base = F.element_at(F.array(*(F.lit(r) for _, r in BASE_RATES)), type_idx + 1)
    hour = F.floor(draw["hour"] * 24).cast("int")
    domestic = draw["domestic"] < DOMESTIC_SHARE
    p = base + F.when(domestic, 0.20).otherwise(0.0) - F.when((hour >= 2) & (hour <= 5), 0.10).otherwise(0.0)
    p = F.least(F.lit(0.99), F.greatest(F.lit(0.01), p))
    arrest = draw["arrest"] < p
    return ids.select(
        "incident_id",
        category.alias("primary_type"),
        weighted_choice(draw["location"], LOCATION_WEIGHTS).alias("location_description"),
        (F.floor(draw["district"] * 25) + 1).cast("int").alias("district"),
        weighted_choice(draw["year"], YEAR_WEIGHTS).cast("int").alias("year"),
        hour.alias("hour"),
        domestic.alias("domestic"),
        F.lower(domestic.cast("string")).alias("domestic_str"),
        arrest.alias("arrest"),
        arrest.cast("int").alias("label"),
    )
