from pyspark.sql import functions as F

from blotter.operators import aggregates as agg
from blotter.operators.prepare import drop_incomplete, filter_positive, prepare_incidents
from blotter.plans.report import incident_report
from blotter.tables import INCIDENT_SCHEMA

from rowsutil import rows_of


def incidents(spark, rows):
    """Made-up incident rows: (primary_type, location_description, arrest, year, district)."""
    full = []
    for i, (ptype, loc, arrest, year, district) in enumerate(rows):
        full.append(
            (i, f"C{i}", "01/05/2020 12:30:00 PM", "001XX X ST", "0486", ptype, "D", loc, arrest, False,
             101, district, 1, 1, "08B", 1.0, 2.0, year, "01/06/2020 01:00:00 AM", 41.0, -87.0, "(41, -87)")
        )
    return spark.createDataFrame(full, INCIDENT_SCHEMA)


def test_two_rate_rules(spark):
    df = incidents(spark, [("A", "X", True, 2020, 1), ("A", "X", False, 2020, 1), ("A", "X", None, 2020, 1)])
    overall = agg.overall_rate(df).first()
    assert (overall.positives, overall.total) == (1, 3)
    assert abs(overall.rate - 1 / 3) < 1e-12 and abs(overall.rate_pct - 100 / 3) < 1e-9
    by_type = agg.rate_by_volume(df).first()
    assert by_type.total == 3 and by_type.arrest_rate == 0.5
    grouped = agg.arrest_rates(df, ["primary_type"]).first()
    assert (grouped.total, grouped.arrests, grouped.arrest_rate) == (3, 1, 0.5)


def test_empty_rate_is_null(spark):
    df = incidents(spark, []).limit(0)
    r = agg.overall_rate(df).first()
    assert r.total == 0 and r.rate is None and r.rate_pct is None


def test_support_threshold_is_inclusive(spark):
    rows = [("SMALL", "X", True, 2020, 1)] * 99 + [("BIG", "X", False, 2020, 1)] * 100
    out = agg.rate_ranking(incidents(spark, rows), min_total=100).collect()
    assert [r.primary_type for r in out] == ["BIG"]


def test_top_k_ties_keep_smaller_key_and_null_last(spark):
    rows = [("b", "X", True, 2020, 1)] * 2 + [("a", "X", True, 2020, 1)] * 2 + [(None, "X", True, 2020, 1)] * 2
    out = agg.top_categories(incidents(spark, rows), k=2).collect()
    assert [(r.primary_type, r["count"], r["rank"]) for r in out] == [("a", 2, 1), ("b", 2, 2)]


def test_keys_as_stored(spark):
    rows = [("LARCENY", "X", True, 2020, 1), ("larceny", "X", True, 2020, 1), ("LARCENY ", "X", True, 2020, 1)]
    out = agg.counts_by(incidents(spark, rows), ["primary_type"])
    assert out.count() == 3


def test_null_district_counted_then_dropped(spark):
    df = incidents(spark, [("A", "X", True, 2020, None), ("A", "X", True, 2020, 3)])
    assert {r.district for r in agg.arrest_rates(df, ["district"]).collect()} == {None, 3}
    assert [r.district for r in prepare_incidents(df).collect()] == [3]


def test_drop_incomplete_keeps_blank_and_repeats(spark):
    df = incidents(spark, [("", "X", True, 2020, 1), ("", "X", True, 2020, 1), (None, "X", True, 2020, 1)])
    prepared = drop_incomplete(prepare_incidents(df, keep=None))
    assert prepared.count() == 2


def test_filter_positive(spark):
    df = incidents(spark, [("A", "X", True, 2020, 1), ("A", "X", False, 2020, 1), ("A", "X", None, 2020, 1)])
    assert filter_positive(df).count() == 1


def test_top_locations_per_district(spark):
    rows = [("A", "S", True, 2020, 1)] * 3 + [("A", "R", True, 2020, 1)] * 2 + [("A", "Q", True, 2020, 1)] * 2 \
        + [("A", "P", True, 2020, 1)] + [("A", None, True, 2020, None)]
    out = agg.top_locations_per_district(incidents(spark, rows)).collect()
    got = sorted((r.district if r.district is not None else -1, r["rank"], r.location) for r in out)
    assert got == [(-1, 1, None), (1, 1, "S"), (1, 2, "Q"), (1, 3, "R")]


def test_report_sections_match_single_queries(spark, sf01):
    from blotter.tables import read_incidents

    df = read_incidents(spark, sf01)
    report = incident_report(spark, df)
    top = report.filter(F.col("section") == "top_types").select("group_key", "total", "rank")
    single = agg.top_categories(df).select("primary_type", "count", "rank")
    assert rows_of(top) == rows_of(single)
    by_rate = report.filter(F.col("section") == "by_rate").select("group_key", "total", "arrest_rate", "rank")
    assert rows_of(by_rate) == rows_of(agg.rate_ranking(df))
    assert report.filter(F.col("section") == "overall").count() == 1
