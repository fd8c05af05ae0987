import datetime as dt
import random

from pyspark.sql import functions as F

from blotter.operators.versions import apply_revisions, latest_version
from blotter.tables import INCIDENT_SCHEMA, REVISION_SCHEMA

from rowsutil import rows_of


def incident(rid, updated, arrest=False, ptype="A", district=1):
    return (rid, "C", "01/05/2020 12:30:00 PM", "B", "0486", ptype, "D", "STREET", arrest, False,
            101, district, 1, 1, "08B", 1.0, 2.0, 2020, updated, 41.0, -87.0, "(41, -87)")


def test_latest_version_picks_latest_time_not_text(spark):
    rows = [
        incident(1, "12/31/2019 11:00:00 PM", arrest=False),
        incident(1, "01/02/2020 01:00:00 AM", arrest=True),  # later although smaller text
        incident(1, "junk", arrest=False),
        incident(2, "bad"),
        incident(2, "bad"),
    ]
    df = spark.createDataFrame(rows, INCIDENT_SCHEMA)
    out = {r.record_id: r for r in latest_version(df).collect()}
    assert len(out) == 2 and out[1].arrest is True
    again = latest_version(latest_version(df))
    assert rows_of(again) == rows_of(latest_version(df))


def revision(rev_id, rid, day, kind="update", **vals):
    revised = dt.datetime(2020, 1, day)
    return (rev_id, rid, revised, revised + dt.timedelta(days=30 - day), kind, vals.get("arrest"),
            vals.get("domestic"), vals.get("primary_type"), vals.get("location_description"), vals.get("district"))


def test_revisions_apply_in_change_order(spark):
    base = spark.createDataFrame(
        [incident(1, "01/01/2020 01:00:00 AM"), incident(2, "01/01/2020 01:00:00 AM"),
         incident(3, "01/01/2020 01:00:00 AM")],
        INCIDENT_SCHEMA,
    )
    revs = [
        revision(10, 1, 5, arrest=True, primary_type="B"),
        revision(11, 1, 3, primary_type="C", district=7),  # earlier change, arrives later
        revision(12, 2, 4, kind="delete"),
        revision(13, 2, 6, arrest=True),  # update after delete is ignored
        revision(14, 99, 2, arrest=True),  # unknown record
        revision(15, 3, 8),  # update with no values still counts as applied
    ]
    revs = revs + [revs[0]]  # one delivered twice
    expected = {
        (1, True, False, "B", "STREET", 7, 10),
        (3, False, False, "A", "STREET", 1, 15),
    }
    for seed in range(3):
        order = revs[:]
        random.Random(seed).shuffle(order)
        feed = spark.createDataFrame(order, REVISION_SCHEMA)
        out = apply_revisions(base, feed).select(
            "record_id", "arrest", "domestic", "primary_type", "location_description", "district", "last_revision_id"
        )
        assert {tuple(r) for r in out.collect()} == expected
