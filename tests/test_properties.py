"""Property checks against brute-force versions on small generated inputs."""

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from blotter.operators.auc import exact_auc
from blotter.operators.prepare import prepare_incidents
from blotter.tables import read_incidents

from rowsutil import rows_of

scores = st.lists(
    st.tuples(st.sampled_from(["m1", "m2"]), st.integers(0, 1), st.sampled_from([0.0, 0.1, 0.25, 0.5, 0.75, 1.0])),
    min_size=1,
    max_size=60,
)


def brute(rows, group):
    pos = [s for g, y, s in rows if g == group and y == 1]
    neg = [s for g, y, s in rows if g == group and y == 0]
    if not pos or not neg:
        return None
    return sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg) / (len(pos) * len(neg))


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=scores, parts=st.integers(1, 5))
def test_exact_auc_equals_pair_count(spark, rows, parts):
    df = spark.createDataFrame(rows, "model_name string, label int, probability double").repartition(parts)
    got = {r.model_name: r.auc for r in exact_auc(df, ["model_name"]).collect()}
    for g in {g for g, _, _ in rows}:
        expected = brute(rows, g)
        assert (got[g] is None) if expected is None else got[g] == pytest.approx(expected, abs=1e-12)


@pytest.mark.parametrize("ansi,zone", [("false", "Asia/Kolkata"), ("true", "America/Chicago")])
def test_preparation_ignores_session_settings(spark, sf01, ansi, zone):
    baseline = rows_of(prepare_incidents(read_incidents(spark, sf01)))
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        assert rows_of(prepare_incidents(read_incidents(spark, sf01))) == baseline
    finally:
        spark.conf.set("spark.sql.ansi.enabled", "true")
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def _fold(base_rows, revisions):
    """Apply revisions one at a time in change order: the literal merge rule."""
    fields = ("arrest", "domestic", "primary_type", "location_description", "district")
    current = {rid: dict(zip(fields, vals), last=None) for rid, *vals in base_rows}
    seen = {}
    for rev in revisions:
        seen.setdefault(rev[0], rev)
    for rev_id, rid, revised, kind, *vals in sorted(seen.values(), key=lambda r: (r[2], r[0])):
        if kind == "delete":
            current.pop(rid, None)
        elif rid in current:
            for f, v in zip(fields, vals):
                if v is not None:
                    current[rid][f] = v
            current[rid]["last"] = rev_id
    return {(rid, *(row[f] for f in fields), row["last"]) for rid, row in current.items()}


revision_rows = st.lists(
    st.tuples(
        st.integers(1, 40),  # revision id
        st.integers(1, 6),  # record id
        st.integers(1, 5),  # change day
        st.sampled_from(["update", "update", "delete"]),
        st.sampled_from([None, True, False]),
        st.sampled_from([None, True, False]),
        st.sampled_from([None, "A", "B"]),
        st.sampled_from([None, "STREET", "PARK"]),
        st.sampled_from([None, 1, 2]),
    ),
    max_size=25,
).map(lambda rows: list({r[0]: r for r in rows}.values()))


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(revs=revision_rows, copies=st.integers(1, 2))
def test_revision_merge_equals_sequential_fold(spark, revs, copies):
    import datetime as dt

    from blotter.operators.versions import apply_revisions

    base_rows = [(rid, False, False, "A", "STREET", 1) for rid in (1, 2, 3, 4)]
    base = spark.createDataFrame(
        base_rows,
        "record_id long, arrest boolean, domestic boolean, primary_type string, location_description string, district int",
    )
    feed_rows = [
        (r[0], r[1], dt.datetime(2024, 1, r[2]), dt.datetime(2024, 2, 1), *r[3:]) for r in revs
    ] * copies
    feed = spark.createDataFrame(
        feed_rows,
        "revision_id long, record_id long, revised_at timestamp_ntz, received_at timestamp_ntz, change_kind string, "
        "arrest boolean, domestic boolean, primary_type string, location_description string, district int",
    )
    got = {tuple(r) for r in apply_revisions(base, feed).collect()}
    expected = _fold(base_rows, [(r[0], r[1], r[2], *r[3:]) for r in revs])
    assert got == expected


update_texts = st.sampled_from(
    ["01/02/2024 01:00:00 AM", "01/02/2024 01:00:00 PM", "12/31/2023 11:59:59 PM", "01/02/2024 12:00:00 PM", "junk"]
)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(st.tuples(st.integers(1, 4), update_texts, st.sampled_from([None, True, False])), max_size=20))
def test_latest_version_keeps_the_latest_parsed_time(spark, rows):
    import datetime as dt

    from blotter.operators.versions import latest_version

    def parsed(text):
        try:
            return dt.datetime.strptime(text, "%m/%d/%Y %I:%M:%S %p")
        except ValueError:
            return None

    df = spark.createDataFrame(rows, "record_id int, updated_on string, arrest boolean")
    got = {r.record_id: r for r in latest_version(df).collect()}
    assert set(got) == {rid for rid, _, _ in rows}
    for rid, row in got.items():
        versions = [(t, a) for r, t, a in rows if r == rid]
        best = max((parsed(t) is not None, parsed(t) or dt.datetime.min) for t, _ in versions)
        chosen = (parsed(row.updated_on) is not None, parsed(row.updated_on) or dt.datetime.min)
        assert chosen == best and (row.updated_on, row.arrest) in versions
