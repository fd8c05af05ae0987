"""Running totals, activity before events and threshold curves against plain loops."""

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from blotter.operators.activity import prior_activity
from blotter.operators.auc import exact_auc, threshold_curve
from blotter.operators.running import running_totals


@pytest.fixture()
def many_ranges(spark):
    """Make every range of rows small, so that groups spread over many tasks."""
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "false")
    yield
    spark.conf.set(name, before)


def test_one_group_over_many_ranges(spark, many_ranges):
    draw = random.Random(1)
    rows = [("most" if i % 10 else draw.choice([None, "few"]), i, draw.randint(1, 9)) for i in range(2000)]
    found = running_totals(spark.createDataFrame(rows, "g string, at int, n int"), ["g"], [F.desc("at")], ["n"], ["at"]).collect()
    assert len(found) == len(rows)
    total, last = {}, {}
    for group, at, n in sorted(rows, key=lambda row: -row[1]):
        total[group, at], last[group, at] = total.get(group, 0), last.get(group)
        total[group], last[group] = total.get(group, 0) + n, max(at, last.get(group) or at)
    assert all((row.before_n, row.before_at) == (total[row.g, row.at], last[row.g, row.at]) for row in found)
    parts = spark.createDataFrame(rows, "g string, at int, n int").repartitionByRange("g", "at").filter("g = 'most'")
    assert parts.select(F.spark_partition_id()).distinct().count() > 3


def test_activity_in_a_beat_that_holds_most_events(spark, many_ranges):
    draw, start = random.Random(2), datetime(2022, 12, 20)
    events = [(i, 1 if i % 8 else draw.choice([2, None]), start + timedelta(hours=draw.randint(0, 2400))) for i in range(700)]
    events += [(700, 1, start + timedelta(days=7)), (701, 1, start), (702, 1, start + timedelta(days=30)), (703, 1, None), (704, 3, start)]
    found = {row.id: row for row in prior_activity(spark.createDataFrame(events, "id int, beat int, at timestamp_ntz"), "beat", "at").collect()}
    kept = [event for event in events if None not in event]
    assert found.keys() == {key for key, *_ in kept}
    for key, beat, at in kept:
        earlier = [at - other for _, own, other in kept if own == beat and other < at]
        within = [sum(gap <= timedelta(days=days) for gap in earlier) for days in (7, 30)]
        assert [found[key].prior_7d, found[key].prior_30d] == within
        assert found[key].hours_since_last == (pytest.approx(min(earlier).total_seconds() / 3600) if earlier else None)


def test_area_under_the_threshold_curve(spark, many_ranges):
    draw = random.Random(3)
    rows = [(name, round(draw.random(), digits), int(draw.random() < 0.4)) for name, digits in (("fine", 6), ("coarse", 1)) for _ in range(900)]
    rows += [("constant", 0.25, i % 2) for i in range(10)] + [("all_right", 0.5, 1)]
    df = spark.createDataFrame(rows, "model_name string, probability double, label int")
    points = {}
    for row in threshold_curve(df, ["model_name"]).orderBy(F.desc("threshold")).collect():
        points.setdefault(row.model_name, [(0.0, 0.0, 0, 0)]).append((row.false_positive_rate, row.recall, row.tp, row.fp))
    for row in exact_auc(df, ["model_name"]).collect():
        own = points[row.model_name]
        assert own[-1][2] + own[-1][3] == sum(name == row.model_name for name, *_ in rows)
        assert all(a[2] <= b[2] and a[3] <= b[3] for a, b in zip(own, own[1:], strict=False))
        if row.auc is None:
            assert own[-1][0] is None
        else:
            area = sum((b[0] - a[0]) * (a[1] + b[1]) / 2 for a, b in zip(own, own[1:], strict=False))
            assert area == pytest.approx(row.auc)
