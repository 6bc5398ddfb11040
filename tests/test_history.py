"""Snapshots over time and the folding of activity lines they rest on (all rows invented for the test)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tests.builders import raw_inputs, roster_line
from tidewatch.operators import activity, outcomes
from tidewatch.plans import history
from tidewatch.plans.pipeline import EngagementRun

DAY = dt.date(2026, 5, 11)
LINES = "_ord long, student_id string, metric_date date, session_attended_min double, practice_questions double"


def nodes(df) -> list[str]:
    """The steps of the plan, last one first."""
    return df._jdf.queryExecution().executedPlan().toString().split("\n")


def position(steps: list[str], name: str) -> int:
    return next((i for i, s in enumerate(steps) if name in s), len(steps))


def test_students_are_copied_to_snapshot_days_after_all_shuffles(spark):
    raw = raw_inputs(spark, [roster_line(1, "S1"), roster_line(2, "S2")], [(i, "S1", "2026-05-01", "30", "5") for i in range(1, 6)])
    days = [DAY + dt.timedelta(days=i) for i in range(7)]
    snapshots = history.snapshot_scores(EngagementRun(spark, raw=raw), days)
    steps = nodes(snapshots)
    assert position(steps, "Generate explode") < min(position(steps, "Exchange"), position(steps, "Join"))
    assert snapshots.count() == 14


def test_following_week_counts_days_once_and_shuffles_once(spark):
    on = lambda day: DAY + dt.timedelta(days=day)
    rows = [(1, "S1", on(0), 5.0, 0.0), (2, "S1", on(0), 9.0, 0.0), (3, "S1", on(7), 1.0, 0.0), (4, "S1", on(3), 0.0, 4.0),
            (5, "S2", on(-1), 5.0, 0.0), (6, "S2", None, 5.0, 0.0), (7, None, on(8), 5.0, 0.0)]
    weeks = outcomes.following_week(spark.createDataFrame(rows, LINES), [on(3), on(0)])
    assert sum("Exchange" in s for s in nodes(weeks)) == 1
    assert {tuple(r) for r in weeks.collect()} == {("S1", on(0), 1), ("S1", on(3), 1), (None, on(3), 1)}


def test_only_students_with_very_many_lines_are_folded_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(activity, "LINE_BLOCK", 10)
    monkeypatch.setattr(activity, "BUSY_LINES", 20, raising=False)
    rows = [(i, "busy" if i % 2 else f"S{i % 10}", DAY, float(i), 1.0) for i in range(100)]
    lines = spark.createDataFrame(rows, LINES)
    folded = activity.activity_ends(lines, 3, 2).collect()
    parts = activity.fold_lines(lines, 3, 2).groupBy("student_id").count().collect()
    assert {r.student_id: r["count"] for r in parts} == {"busy": 10, "S0": 1, "S2": 1, "S4": 1, "S6": 1, "S8": 1}
    ends = {r.student_id: (r.series_lines, r.series_head, r.series_tail) for r in folded}
    assert ends["busy"] == (50, [1.0, 3.0, 5.0], [97.0, 99.0]) and ends["S4"] == (10, [4.0, 14.0, 24.0], [84.0, 94.0])


def test_snapshots_of_busy_students_merge_their_blocks(spark, monkeypatch):
    known = lambda i: DAY + dt.timedelta(days=i % 3)
    lines = spark.createDataFrame([(i, "S1", DAY, float(i), 1.0, known(i)) for i in range(60)], LINES + ", known_on date")
    days = [known(i) for i in range(3)]
    fold = lambda: activity.fold_lines_by_day(lines, days, 4, 2).withColumn("day", F.lit(days[1])).select(
        *[activity.known_on(c, "day") for c in ("_totals", "_ends")]).select(*activity.folded_days(4, 2)).collect()
    whole = fold()
    monkeypatch.setattr(activity, "LINE_BLOCK", 7)
    monkeypatch.setattr(activity, "BUSY_LINES", 5)
    assert fold() == whole
    assert whole[0].series_head == [0.0, 1.0, 3.0, 4.0] and whole[0].series_tail == [57.0, 58.0] and whole[0].series_lines == 40


def test_every_snapshot_day_reads_the_same_lines_in_bulk_as_day_by_day(spark, monkeypatch):
    days = [DAY + dt.timedelta(days=i) for i in range(3)]
    rows = [(i, f"S{i % 7 % 3}", DAY, float(i * 7 % 11), float(i % 4), days[i * 5 % 3]) for i in range(90)] + [(90, "S9", DAY, 4.0, 1.0, days[2])]
    lines = spark.createDataFrame(rows, LINES + ", known_on date")
    students = spark.createDataFrame([("S0",), ("S1",), ("S2",), ("S9",), ("none",)], "student_id string")

    def bulk() -> dict:
        folded = students.join(activity.fold_lines_by_day(lines, days, 4, 2), "student_id", "left")
        return {(r.student_id, d.snapshot_date): tuple(d)[1:] for r in activity.by_day(folded, days, 4, 2).collect() for d in r["_days"]}

    def single(student: str, day: dt.date) -> tuple:
        known = [r for r in rows if r[1] == student and r[5] <= day]
        minutes, n = [r[3] for r in known], len(known)
        return sum(minutes), sum(r[4] for r in known), sum(m > 0 for m in minutes), n, sum(minutes[:4]) / min(max(n, 1), 4), sum(minutes[-2:]) / 2

    expected = {(s, d): single(s, d) for s in ("S0", "S1", "S2", "S9", "none") for d in days}
    assert bulk() == expected
    monkeypatch.setattr(activity, "LONG_SERIES", 5)
    assert bulk() == expected
