import datetime as dt

import pytest
from pyspark.sql import functions as F

from blotter.functions import hour_of_day, month_of, parse_incident_time

GOOD = [
    ("01/05/2020 12:00:00 AM", dt.datetime(2020, 1, 5, 0, 0, 0)),
    ("01/05/2020 12:30:00 PM", dt.datetime(2020, 1, 5, 12, 30, 0)),
    ("01/05/2020 01:00:00 pm", dt.datetime(2020, 1, 5, 13, 0, 0)),
    ("02/29/2020 11:59:59 Pm", dt.datetime(2020, 2, 29, 23, 59, 59)),
    ("03/08/2020 02:30:00 AM", dt.datetime(2020, 3, 8, 2, 30, 0)),
]
BAD = [
    None,
    "",
    "junk",
    "1/5/2020 1:00:00 PM",
    "01/05/2020 13:00:00 PM",
    "01/05/2020 00:10:00 AM",
    "02/30/2020 01:00:00 AM",
    "2020-01-05T10:00:00",
    " 01/05/2020 10:00:00 AM",
    "01/05/2020 10:00:00 AM ",
    "01/05/2020  10:00:00 AM",
    "01/05/2020 10:60:00 AM",
    "13/05/2020 10:00:00 AM",
]


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("zone", ["UTC", "America/Chicago", "Asia/Kolkata"])
def test_strict_parse_any_session(spark, ansi, zone):
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        texts = [t for t, _ in GOOD] + BAD
        df = spark.createDataFrame([(t,) for t in texts], "t string")
        got = df.select("t", parse_incident_time("t").alias("ts"), hour_of_day("t").alias("h")).collect()
        by_text = {r["t"]: (r["ts"], r["h"]) for r in got}
        for text, expected in GOOD:
            assert by_text[text] == (expected, expected.hour)
        for text in BAD:
            assert by_text[text] == (None, None)
    finally:
        spark.conf.set("spark.sql.ansi.enabled", "true")
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_parsed_type_has_no_zone(spark):
    df = spark.createDataFrame([("01/05/2020 12:00:00 AM",)], "t string")
    assert df.select(parse_incident_time("t")).schema[0].dataType.simpleString() == "timestamp_ntz"


def test_month(spark):
    df = spark.createDataFrame([("03/31/2021 11:00:00 PM",), ("bad",)], "t string")
    got = sorted(df.select(month_of("t").alias("m")).collect(), key=lambda r: (r.m is None, r.m))
    assert got[0].m == dt.date(2021, 3, 1) and got[1].m is None


def test_line_break_after_the_text_is_malformed(spark):
    rows = [("01/05/2020 12:30:00 PM",), ("01/05/2020 12:30:00 PM\n",), ("01/05/2020 12:30:00 PM\r",)]
    parsed = spark.createDataFrame(rows, "t string").select(parse_incident_time("t").alias("ts")).collect()
    assert [row.ts is None for row in parsed] == [False, True, True]
