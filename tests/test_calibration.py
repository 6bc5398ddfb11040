"""Learning the weights of the risk components, on made-up students."""

from __future__ import annotations

import random

import pytest

from tidewatch.operators import calibration

STUDENTS = ", ".join(f"{c} double" for c in calibration.COMPONENTS) + ", inactive boolean"


def score(components, weights) -> float:
    return min(max(round(sum(c * w for c, w in zip(components, weights)) * 100) / 100, 0.0), 100.0)


def pairwise_auc(students, weights) -> float:
    scores = [(score(s[:4], weights), s[4]) for s in students]
    pairs = [(a > b) + (a == b) / 2 for a, gone in scores if gone for b, stayed_away in scores if not stayed_away]
    return sum(pairs) / len(pairs)


def made_up_students(n: int, seed: int):
    """Only practice and notes tell who stays away, which the default weights play down."""
    r = random.Random(seed)
    rows = []
    for _ in range(n):
        a, p, t, k = r.choice([0.0, 50.0, 100.0]), r.choice([0.0, 20.0, 60.0, 100.0]), r.choice([0.0, 50.0, 100.0]), r.choice([0.0, 40.0, 100.0])
        rows.append((a, p, t, k, r.random() * 200 < p + k - 20))
    return rows


def test_auc_equals_a_count_over_pairs(spark):
    students = made_up_students(150, 1)
    weightings = [calibration.default_weights(), (1.0, 0.0, 0.0, 0.0), (0.1, 0.2, 0.3, 0.4)]
    groups = calibration.component_groups(spark.createDataFrame(students, STUDENTS))
    assert calibration.auc_by_weighting(groups, weightings) == pytest.approx([pairwise_auc(students, w) for w in weightings])


def test_learned_weights_beat_the_default(spark):
    train, test = made_up_students(400, 2), made_up_students(300, 3)
    row = calibration.recalibrate(spark.createDataFrame(train, STUDENTS), spark.createDataFrame(test, STUDENTS)).first()
    weights = tuple(row[:4])
    assert min(weights) >= 0 and sum(weights) == pytest.approx(1)
    assert pairwise_auc(train, weights) > pairwise_auc(train, calibration.default_weights())
    assert (row.students, row.inactive) == (300, sum(s[4] for s in test))
    assert row.fitted_auc == pytest.approx(pairwise_auc(test, weights)) and row.fitted_auc > row.default_auc


def test_without_pairs_the_default_stays(spark):
    everyone_active = spark.createDataFrame([(*s[:4], False) for s in made_up_students(5, 4)], STUDENTS)
    row = calibration.recalibrate(everyone_active, everyone_active.limit(0)).first()
    assert tuple(row[:4]) == calibration.default_weights() and tuple(row[4:]) == (0, 0, None, None)
