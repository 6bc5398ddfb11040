"""Forecast of absence, on lines made up for the tests and on the small tables."""

from __future__ import annotations

import datetime as dt

from tests.builders import raw_inputs, roster_line
from tidewatch.operators import forecast
from tidewatch.plans import jobs
from tidewatch.plans.history import disengagement_forecast
from tidewatch.plans.pipeline import EngagementRun

DAY = dt.date(2026, 5, 18)
LINES = "student_id string, metric_date date, session_attended_min double, loaded_at timestamp"


def line(student: str, offset: int | None, minutes: float = 30.0, loaded: int | None = None):
    """A line `offset` days from DAY, loaded at noon of the next day unless told otherwise."""
    day = None if offset is None else DAY + dt.timedelta(days=offset)
    load = dt.datetime(2026, 5, 18, 12, tzinfo=dt.timezone.utc) + dt.timedelta(days=(offset or 0) + 1 if loaded is None else loaded)
    return student, day, minutes, load


def test_weeks_count_days_known_at_the_time(spark):
    lines = [
        line("A", -3), line("A", -3, loaded=-1), line("A", -7), line("A", -8), line("A", -14), line("A", -15), line("A", 0),
        line("B", -1), line("B", -2, minutes=0.0), line("B", None), line("B", 6, loaded=30), line("B", 7),  # -1 is loaded too late
    ]
    rows = forecast.weeks_around(spark.createDataFrame(lines, LINES), [DAY, DAY - dt.timedelta(days=7)]).collect()
    got = {(r.student_id, (r.snapshot_date - DAY).days): (r.last_week, r.week_before, r.next_week) for r in rows}
    assert got == {("A", 0): (2, 2, 1), ("A", -7): (1, 1, 2), ("B", 0): (0, 0, 1), ("B", -7): (0, 0, 1)}


def test_forecast_beats_the_risk_score_on_a_week_it_has_not_seen(spark, small_dir):
    seen = EngagementRun(spark, small_dir).lines_with_id[0].where("session_attended_min > 0 AND metric_date BETWEEN '2026-05-18' AND '2026-05-24'")
    came = {r.student_id for r in seen.select("student_id").distinct().collect()}
    rows = [(r.risk_score, r.probability, r.student_id not in came) for r in jobs.disengagement_forecast(spark, small_dir, DAY).collect()]

    def auc(i: int) -> float:
        away, active = [r[i] for r in rows if r[2]], [r[i] for r in rows if not r[2]]
        return sum((a > b) + (a == b) / 2 for a in away for b in active) / (len(away) * len(active))

    share = sum(r[2] for r in rows) / len(rows)
    assert auc(1) >= auc(0)
    assert sum((r[1] - r[2]) ** 2 for r in rows) / len(rows) < share * (1 - share) / 2


def test_every_student_gets_a_probability_without_any_history(spark):
    run = EngagementRun(spark, raw=raw_inputs(spark, [roster_line(1, "S1"), roster_line(2, "S1"), roster_line(3, None)]))
    rows = disengagement_forecast(run, DAY).collect()
    assert len(rows) == 2 and all(0 <= r.probability <= 1 for r in rows)
    empty = EngagementRun(spark, raw=raw_inputs(spark, []))
    assert disengagement_forecast(empty, DAY).count() == 0
