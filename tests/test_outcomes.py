"""Outcomes after a score and message checks, on small rows made up for the tests."""

from __future__ import annotations

import datetime as dt

from tidewatch.operators import outcomes

DAY = dt.date(2026, 5, 11)
METRICS = "student_id string, metric_date date, session_attended_min double"


def day(offset: int) -> dt.date:
    return DAY + dt.timedelta(days=offset)


def test_backtest_counts_students_without_attendance_in_the_following_week(spark):
    snapshots = spark.createDataFrame(
        [(DAY, "A", 90.0, "CRITICAL"), (DAY, "B", 80.0, "CRITICAL"), (DAY, "C", 10.0, "LOW"), (day(1), "A", 60.0, "HIGH")],
        "snapshot_date date, student_id string, risk_score double, risk_level string",
    )
    metrics = spark.createDataFrame(
        [
            ("A", day(-1), 30.0), ("A", day(7), 30.0),  # outside the first week; the second snapshot sees the later one
            ("B", day(0), 20.0), ("B", day(0), 20.0), ("B", day(6), 5.0), ("B", day(3), 0.0), ("B", None, 9.0),
            ("Z", day(2), 40.0),
        ],
        METRICS,
    )
    rows = outcomes.risk_backtest(snapshots, metrics, [DAY, day(1)]).collect()
    got = {(r.snapshot_date, r.risk_level): tuple(r)[2:] for r in rows}
    assert len(rows) == len(got) == 8
    assert got[DAY, "CRITICAL"] == (2, 1, 0.5, 1.0)
    assert got[DAY, "LOW"] == (1, 1, 1.0, 0.0)
    assert got[DAY, "HIGH"] == (0, 0, None, None)
    assert got[day(1), "HIGH"] == (1, 0, 0.0, 1.0)


def test_interventions_compare_the_weeks_around_the_contact(spark):
    scored = spark.createDataFrame(
        [("A", "C1", 90.0, "CRITICAL"), ("B", "C1", 60.0, "HIGH"), ("C", "C2", 55.0, "HIGH"), ("D", "C2", 30.0, "MEDIUM")],
        "student_id string, campus_id string, risk_score double, risk_level string",
    )
    metrics = spark.createDataFrame(
        [
            ("A", day(-7), 10.0), ("A", day(7), 10.0), ("A", day(13), 10.0), ("A", day(13), 10.0),
            ("B", day(-8), 10.0), ("B", day(-1), 10.0), ("B", day(3), 10.0), ("B", day(14), 10.0),
        ],
        METRICS,
    )
    notes = spark.createDataFrame(
        [("A", day(0), None), ("A", day(2), "Called"), ("B", day(7), "Late"), ("C", None, "No date")],
        "student_id string, note_date date, note_text string",
    )
    found = outcomes.intervention_outcomes(scored, metrics, notes, DAY)
    assert {r.student_id: tuple(r)[4:] for r in found.collect()} == {
        "A": (True, 1, 2, True), "B": (False, 1, 0, False), "C": (False, 0, 0, False),
    }
    rates = {tuple(r) for r in outcomes.intervention_rates(found).collect()}
    assert rates == {("C1", 2, 1, 0.5), ("C2", 1, 0, 0.0)}


def test_messages_are_held_to_the_rules_of_the_request(spark):
    texts = {
        "good": ("Missed four days. Please call!", "Hello, we would like to talk."),
        "score": ("One. Two.", "Your child's Risk Score is 80."),
        "arabic": ("غاب أربعة أيام. هل يمكن الاتصال؟", "مرحبا نود الحديث معكم"),
        "long": ("One. Two.", "word " * 100),
        "limit": ("One. Two.", "word " * 99),
        "decimals": ("Practised 3.5 questions a day... ?! Call.", "Hello"),
        "one": ("Only one sentence", "Hello"),
        "empty": ("One. Two.", " "),
    }
    rows = [(1, k, "llm", s, m) for k, (s, m) in texts.items()] + [(1, "template", "template", None, None)]
    routed = spark.createDataFrame(
        rows, "batch_id long, student_id string, generated_by string, facilitator_summary string, whatsapp_message string"
    )
    got = {r.student_id: (r.words, r.sentences, r.mentions_score, r.passed) for r in outcomes.review_messages(routed).collect()}
    assert got == {
        "good": (6, 2, False, True), "score": (6, 2, True, False), "arabic": (4, 2, False, True), "long": (100, 2, False, False),
        "limit": (99, 2, False, True), "decimals": (1, 2, False, True), "one": (1, 1, False, False), "empty": (0, 2, False, False),
    }
