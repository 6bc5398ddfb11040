"""The risk formula on hand-built profiles with a fixed clock."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.builders import raw_inputs, roster_line
from tidewatch.operators.scoring import SCORE_COLUMNS, score_students
from tidewatch.plans.pipeline import EngagementRun
from tidewatch.sources.tables import RawInputs

AS_OF = dt.date(2026, 3, 4)
PROFILE_SCHEMA = (
    "student_id string, student_name string, campus_id string, parent_phone string, facilitator_email string, "
    "session_total_min double, practice_total_q double, attendance_days long, daily_session_series array<double>, "
    "daily_practice_series array<double>, daily_dates array<date>, latest_note_date date, latest_note_text string, _ord long"
)


def profile(spark, rows):
    """rows: (days, questions, series, note age or None)."""
    out = []
    for i, (days, q, series, age) in enumerate(rows):
        note = AS_OF - dt.timedelta(days=age) if age is not None else None
        out.append((f"S{i}", "n", "C1", "p", "e", 0.0, float(q), days, series, None, None, note, None, i))
    return spark.createDataFrame(out, PROFILE_SCHEMA)


# Invented students; the scores are worked out by hand from the formula:
# 35 (1 - days/14) + 30 (1 - questions/210) + 20, 10 or 0 for the trend + note age/2.
CASES = [
    (3, 42, [40.0, 35.0, 0.0, 0.0, 12.0], 6, 74.5, "HIGH", "declining"),
    (0, 0, [25.0, 0.0, 0.0, 0.0], None, 100.0, "CRITICAL", "declining"),
    (7, 105, [0.0, 20.0, 40.0, 60.0], 12, 38.5, "MEDIUM", "improving"),
    (14, 210, [30.0] * 6, 24, 12.0, "LOW", "stable"),
    (2, 21, [15.0], 3, 68.5, "HIGH", "stable"),
    (0, 0, None, 9, 79.5, "CRITICAL", "stable"),
    (21, 420, [50.0] * 12 + [10.0] * 3, -4, 20.0, "LOW", "declining"),
    (1, 10, [0.0, 0.0], None, 86.07, "CRITICAL", "stable"),
]


def test_scores_tiers_and_trends(spark):
    got = {r.student_id: r for r in score_students(profile(spark, [c[:4] for c in CASES]), AS_OF).collect()}
    for i, (*_, score, tier, trend) in enumerate(CASES):
        r = got[f"S{i}"]
        assert (r.risk_score, r.risk_level, r.trend_direction) == (score, tier, trend), (i, r)


def test_note_age_clamps(spark):
    got = {r.student_id: r.days_since_last_note for r in score_students(profile(spark, [
        (0, 0, None, None), (0, 0, None, 45), (0, 0, None, -3), (0, 0, None, 12)]), AS_OF).collect()}
    assert got == {"S0": 30.0, "S1": 30.0, "S2": 0.0, "S3": 12.0}


def test_attendance_rate_is_not_clamped(spark):
    r = score_students(profile(spark, [(28, 0, None, None)]), AS_OF).first()
    assert r.attendance_rate == 2.0 and r.attendance_component == 0.0


@pytest.mark.parametrize("score,tier", [(0, "LOW"), (24.99, "LOW"), (25, "MEDIUM"), (49.99, "MEDIUM"),
                                        (50, "HIGH"), (74.99, "HIGH"), (75, "CRITICAL"), (100, "CRITICAL")])
def test_tier_edges(spark, score, tier):
    from pyspark.sql import functions as F

    from tidewatch.operators.scoring import risk_level

    assert spark.range(1).select(risk_level(F.lit(float(score)))).first()[0] == tier


def test_short_series_overlap_and_long_series_middle_ignored(spark):
    rows = [(0, 0, [1.0, 2.0, 3.0, 4.0], None), (0, 0, [5.0] * 11 + [1.0] * 10 + [5.0] * 3, None)]
    got = {r.student_id: r.trend_direction for r in score_students(profile(spark, rows), AS_OF).collect()}
    # Four values: head = mean of all four (2.5), tail = mean of the last three (3.0).
    assert got == {"S0": "improving", "S1": "stable"}


def test_scores_need_no_full_series(spark):
    """A very active student scores the same from the ends of the series as from all of it."""
    busy = [(i, "S1", "2026-05-01", str(60 if i < 11 else i % 7 if i < 4990 else 5), "1") for i in range(5000)]
    others = [(6000 + i, f"S{2 + i % 5}", "2026-05-02", str(i * 7 % 50), "2") for i in range(40)]
    others += [(7000, None, "2026-05-02", "30", "2"), (7001, "S8", "2026-05-02", "9", "2"), (7002, "S8", "2026-05-02", "3", "2")]
    raw = raw_inputs(spark, [roster_line(i, f"S{i}") for i in range(1, 10)], busy + others, [(1, "S9", "2026-05-20", "Note")])
    raw = RawInputs(raw.roster, raw.metrics.repartition(5), raw.notes)
    columns = ["student_id", *SCORE_COLUMNS]
    ends = EngagementRun(spark, as_of=AS_OF, raw=raw).scored.select(columns)
    full = EngagementRun(spark, as_of=AS_OF, raw=raw, with_series=True).scored.select(columns)
    assert sorted(ends.collect()) == sorted(full.collect())
    got = {r.student_id: r.trend_direction for r in ends.collect()}
    assert got["S1"] == "declining" and got["S8"] == got["S9"] == "stable"
    plan = ends._jdf.queryExecution().executedPlan().toString()
    assert "daily_session_series" not in plan and "Window" not in plan
    final = plan.split("Initial Plan")[0]
    assert sum("Scan" in line and "session_attended_min" in line for line in final.splitlines()) == 1
