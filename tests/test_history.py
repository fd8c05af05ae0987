"""Record histories against replaying each record's changes one by one."""

import os
import random
from datetime import datetime, timedelta

import pytest

from blotter.operators.history import record_history
from blotter.operators.versions import REVISED_FIELDS, apply_revisions, latest_version
from blotter.tables import REVISION_SCHEMA, read_incidents, read_table

from rowsutil import rows_of


def replay(base, revisions):
    """Histories of all base records: plain loops over their changes in order."""
    out = []
    for key, *values in base:
        own = sorted({row for row in revisions if row.record_id == key}, key=lambda row: (row.revised_at, row.revision_id))
        states, current = [(None, tuple(values))], tuple(values)
        for row in own:
            if current is None:
                break
            if row.change_kind == "delete":
                current = None
            else:
                current = tuple(old if new is None else new for new, old in zip((row[name] for name in REVISED_FIELDS), current, strict=True))
            if states[-1][0] == row.revised_at:
                states.pop()
            states.append((row.revised_at, current))
        changed = [states[0], *[b for a, b in zip(states, states[1:], strict=False) if a[1] != b[1]]]
        for i, (start, state) in enumerate(changed):
            if state is not None:
                out.append((key, i + 1, start, changed[i + 1][0] if i + 1 < len(changed) else None, *state))
    return out


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_equals_replaying_the_tables(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    base = latest_version(read_incidents(spark, folder)).select("record_id", *REVISED_FIELDS).cache()
    revisions = read_table(spark, folder, "report_revisions")
    found = record_history(base, revisions).cache()
    changed = {row.record_id for row in revisions.select("record_id").distinct().collect()}
    rows = [tuple(row) for row in base.collect() if row.record_id in changed]
    assert sorted(map(repr, (tuple(row) for row in found.collect() if row.record_id in changed))) == sorted(map(repr, replay(rows, revisions.collect())))
    fields = ["record_id", *REVISED_FIELDS]
    assert rows_of(found.where("valid_to is null").select(*fields)) == rows_of(apply_revisions(base, revisions).select(*fields))


def test_a_record_with_most_changes(spark):
    draw, start = random.Random(4), datetime(2024, 1, 1)
    base = [(1, False, False, "THEFT", None, 1), (2, None, True, None, "STREET", None)]
    feed = []
    for i in range(400):
        at = start + timedelta(hours=draw.randint(0, 200))
        kind = "delete" if i == 399 else "update"
        values = [None] * 5 if kind == "delete" else [draw.choice([None, True, False]), None, draw.choice([None, "FRAUD"]), None, draw.choice([None, 1, 2])]
        feed.append((i, draw.choice([1, 1, 1, 2, 9]), at, at, kind, *values))
    revisions = spark.createDataFrame(feed + feed[::3], REVISION_SCHEMA)
    df = spark.createDataFrame(base, "record_id long, arrest boolean, domestic boolean, primary_type string, location_description string, district int")
    assert sorted(map(repr, map(tuple, record_history(df, revisions).collect()))) == sorted(map(repr, replay(base, revisions.collect())))
