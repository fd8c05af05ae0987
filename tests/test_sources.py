import os

import pytest
from pyspark.sql import functions as F

from blotter.sources.csv import csv_scan
from blotter.sources.incidents import SourceMissing, load_incidents
from blotter.sources.synthetic import synthetic_incidents


def test_synthetic_is_partition_independent(spark):
    a = synthetic_incidents(spark, 2000, 42)
    b = synthetic_incidents(spark, 2000, 42).repartition(5)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


def test_synthetic_law(spark):
    df = synthetic_incidents(spark, 40000, 42)
    r = df.agg(
        F.avg(F.col("domestic").cast("int")).alias("dom"),
        F.min("district").alias("dmin"), F.max("district").alias("dmax"),
        F.min("hour").alias("hmin"), F.max("hour").alias("hmax"),
        F.countDistinct("primary_type").alias("types"),
    ).first()
    assert abs(r.dom - 0.15) < 0.01 and (r.dmin, r.dmax, r.hmin, r.hmax, r.types) == (1, 25, 0, 23, 10)
    rates = {x.primary_type: x.rate for x in df.filter(~F.col("domestic") & (F.col("hour") > 5))
             .groupBy("primary_type").agg(F.avg("label").alias("rate")).collect()}
    assert abs(rates["NARCOTICS"] - 0.85) < 0.04 and abs(rates["CRIMINAL DAMAGE"] - 0.05) < 0.03


def test_missing_source_raises_unless_fallback(spark, tmp_path):
    missing = str(tmp_path / "nowhere.parquet")
    with pytest.raises(SourceMissing, match="nowhere"):
        load_incidents(spark, missing)
    out = load_incidents(spark, missing, fallback=True)
    assert out.count() == 10000
    assert out.columns == ["record_id", "primary_type", "location_description", "district", "year", "hour",
                           "domestic_str", "label"]


def test_csv_scan_keeps_quoted_commas(spark, tmp_path):
    path = tmp_path / "x.csv"
    # Made-up rows for the test.
    path.write_text('ID,Location,District\n1,"SCHOOL, PUBLIC, BUILDING",3\n2,"A ""B"", C",4\n')
    rows = csv_scan(spark, str(path)).orderBy("ID").collect()
    assert [r.Location for r in rows] == ["SCHOOL, PUBLIC, BUILDING", 'A "B", C']
    assert [r.District for r in rows] == [3, 4]
