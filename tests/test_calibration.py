"""Calibrated scores against pooling neighbours by hand."""

import random

import pytest

from blotter.operators.calibration import calibration, corrected


def pooled(points):
    """Isotonic means of (score, rows, share): neighbours that fall are pooled until none does."""
    blocks = []
    for score, rows, share in sorted(points):
        blocks.append([[score], rows, share * rows])
        while len(blocks) > 1 and blocks[-2][2] / blocks[-2][1] > blocks[-1][2] / blocks[-1][1]:
            scores, n, total = blocks.pop()
            blocks[-1] = [blocks[-1][0] + scores, blocks[-1][1] + n, blocks[-1][2] + total]
    return {score: total / n for scores, n, total in blocks for score in scores}


def test_equals_pooling_by_hand(spark, tmp_path):
    draw, rows = random.Random(5), []
    for name in ("plain", "odd/name", None):
        for _ in range(600):
            score = round(draw.random(), 2)
            rows.append((name, score, int(draw.random() < score**2)))
    rows += [("constant", 0.25, i % 4 == 0) for i in range(8)]
    scores = spark.createDataFrame([(name, score, int(label)) for name, score, label in rows], "model_name string, probability double, label int")
    found = {}
    for row in calibration(scores, str(tmp_path)).collect():
        found.setdefault(row.model_name, []).append(row)
    assert found.keys() == {"plain", "odd/name", None, "constant"}
    for name, own in found.items():
        wanted = pooled([(row.probability, row.rows, row.arrest_share) for row in own])
        assert {row.probability: row.calibrated for row in own} == pytest.approx(wanted)
        assert sum(row.rows for row in own) == sum(other == name for other, *_ in rows)
    later = corrected(spark.createDataFrame([(0.9,), (0.1,)], "probability double"), str(tmp_path), "odd/name").collect()
    assert 0 <= later[1].calibrated < later[0].calibrated <= 1


def test_no_scores(spark, tmp_path):
    assert calibration(spark.createDataFrame([], "model_name string, probability double, label int"), str(tmp_path)).collect() == []
