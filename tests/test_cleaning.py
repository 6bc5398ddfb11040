"""Null tokens, placeholder IDs, lenient typing, dedupe and the audit table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tests.builders import raw_inputs, roster_line
from tidewatch.config import NULL_TOKENS
from tidewatch.operators import activity, cleaning
from tidewatch.plans.pipeline import EngagementRun


def test_null_tokens_exact_and_idempotent(spark):
    keep = [" ", "\t", "Null", "n/A", "NONE", " N/A", "0"]
    df = spark.createDataFrame([(i, v) for i, v in enumerate([*NULL_TOKENS, *keep])], "row_id long, v string")
    once = cleaning.null_tokens(df, ("v",))
    got = dict((r.row_id, r.v) for r in once.collect())
    assert all(got[i] is None for i in range(len(NULL_TOKENS)))
    assert [got[len(NULL_TOKENS) + i] for i in range(len(keep))] == keep
    twice = cleaning.null_tokens(once, ("v",))
    assert sorted(once.collect()) == sorted(twice.collect())


def test_placeholders_share_one_counter(spark):
    raw = raw_inputs(
        spark,
        roster=[
            roster_line(1, None),
            roster_line(2, "S2", campus="  "),
            roster_line(3, "\t", campus="N/A"),
            roster_line(4, " S4 ", campus="c001"),
        ],
        metrics=[(5, "-", "2026-05-01", "10", "1"), (9, "", "2026-05-01", "10", "1"), (7, "S2", "2026-05-01", "1", "1")],
        notes=[(2, None, "2026-05-01", "note")],
    )
    run = EngagementRun(spark, raw=raw)
    got = {(r.source, r.column, r.row_id): (r.raw_value, r.assigned) for r in run.clean.placeholders.collect()}
    assert got == {
        ("roster", "student_id", 1): (None, "UNKNOWN_001"),
        ("roster", "student_id", 3): ("\t", "UNKNOWN_002"),
        ("roster", "campus_id", 2): ("  ", "UNKNOWN_003"),
        ("roster", "campus_id", 3): ("N/A", "UNKNOWN_004"),
        ("metrics", "student_id", 5): ("-", "UNKNOWN_005"),
        ("metrics", "student_id", 9): ("", "UNKNOWN_006"),
        ("notes", "student_id", 2): (None, "UNKNOWN_007"),
    }
    roster = {r.student_id: r.campus_id for r in run.clean.roster.collect()}
    # Present IDs are kept exactly (no trimming, no case change).
    assert roster == {"UNKNOWN_001": "C001", "S2": "UNKNOWN_003", "UNKNOWN_002": "UNKNOWN_004", " S4 ": "c001"}
    events = run.quality_events.where(F.col("type") == "missing_id").collect()
    campus_event = [e for e in events if e.column == "campus_id" and e.row_id == 3][0]
    assert campus_event.student_id == "UNKNOWN_002"  # the line's repaired student ID


def test_placeholder_numbers_grow_past_three_digits(spark):
    roster = [roster_line(i, None) for i in range(1, 1206)]
    run = EngagementRun(spark, raw=raw_inputs(spark, roster))
    ids = {r.student_id for r in run.clean.roster.collect()}
    assert "UNKNOWN_007" in ids and "UNKNOWN_1205" in ids and len(ids) == 1205


def test_dates_parse_leniently_and_flag_bad_text(spark):
    cases = {
        "2026-5-3": dt.date(2026, 5, 3),
        "2026-05-03": dt.date(2026, 5, 3),
        "05/03/2026": None,
        "20260503": None,
        "2026-02-30": None,
        " 2026-05-03": None,
        "2026/13/45": None,
        "not-a-date": None,
    }
    metrics = [(i, "S1", text, "1", "1") for i, text in enumerate([*cases, None, "N/A"])]
    run = EngagementRun(spark, raw=raw_inputs(spark, [roster_line(100, "S1")], metrics))
    got = {r._ord: r.metric_date for r in run.typed_metrics.collect()}
    for i, want in enumerate(cases.values()):
        assert got[i] == want
    bad = {r.row_id for r in run.quality_events.where(F.col("type") == "bad_date").collect()}
    assert bad == {2, 3, 4, 5, 6, 7}  # null text and null tokens are not bad


def test_numbers_coerce_with_defect_classes(spark):
    texts = ["45.0", "1e2", "-5", "+7", ".5", "45", None, "NaN", "", " ", "inf", "1,5", "0x1A", "3d", "1_000", "ten", "45 min"]
    want_value = [45.0, 100.0, -5.0, 7.0, 0.5, 45.0] + [0.0] * 11
    want_status = ["ok"] * 6 + ["missing_numeric"] * 3 + ["type_mismatch"] * 8
    metrics = [(i, "S1", "2026-05-01", t, "1") for i, t in enumerate(texts)]
    raw = raw_inputs(spark, [roster_line(100, "S1")], metrics)
    tok = cleaning.tokenize_inputs(raw)
    rows = {r.row_id: r for r in cleaning.coerce_numeric(tok.metrics).where(F.col("column") == "session_attended_min").collect()}
    assert [rows[i].value for i in range(len(texts))] == want_value
    assert [rows[i].status for i in range(len(texts))] == want_status
    assert rows[7].raw_value == "NaN"  # reported as read


def test_dedupe_keeps_last_line_and_counts_ids_once(spark):
    roster = [
        roster_line(1, "S1", name="first"),
        roster_line(2, "S2"),
        roster_line(5, "S1", name="second", campus="C002"),
        roster_line(9, "S1", name="third"),
        roster_line(3, "s1", name="lower-case is another ID"),
    ]
    run = EngagementRun(spark, raw=raw_inputs(spark, roster))
    rows = {r.student_id: r for r in run.roster_only[1].collect()}
    assert rows["S1"].student_name == "third" and rows["S1"].copies == 3 and rows["S1"].row_id == 9
    assert rows["s1"].copies == 1
    dup = run.quality_events.where(F.col("type") == "duplicate_id").collect()
    assert [(d.student_id, d.row_id, d.raw_value) for d in dup] == [("S1", 9, "S1")]


def test_latest_note_prefers_dated_then_later_line(spark):
    notes = [
        (1, "S1", "2026-05-03", "early"),
        (2, "S1", "2026-05-07", "late a"),
        (3, "S1", "2026-05-07", "late b"),
        (4, "S1", None, "undated"),
        (5, "S2", None, "only undated 1"),
        (6, "S2", "bad", "only undated 2"),
        (7, "S3", "2026-06-30", "future"),
        (8, "S3", "2026-05-01", None),
        (9, "S4", "2026-05-01", "-"),
    ]
    run = EngagementRun(spark, raw=raw_inputs(spark, [roster_line(100, "S1")], notes=notes))
    got = {r.student_id: (r.latest_note_date, r.latest_note_text) for r in activity.latest_note(run.typed_notes).collect()}
    assert got["S1"] == (dt.date(2026, 5, 7), "late b")
    assert got["S2"] == (None, "only undated 2")
    assert got["S3"] == (dt.date(2026, 6, 30), "future")
    assert got["S4"] == (dt.date(2026, 5, 1), None)  # '-' is a null token


def test_series_follow_line_order_and_keep_undated(spark):
    metrics = [(3, "S1", "2026-05-03", "30", "3"), (1, "S1", "2026-05-05", "10", "1"), (2, "S1", None, "20", "2")]
    run = EngagementRun(spark, raw=raw_inputs(spark, [roster_line(100, "S1"), roster_line(101, "S9")], metrics))
    prof = {r.student_id: r for r in run.profile.collect()}
    s1 = prof["S1"]
    assert s1.daily_session_series == [10.0, 20.0, 30.0]
    assert s1.daily_dates == [dt.date(2026, 5, 5), None, dt.date(2026, 5, 3)]
    assert (s1.session_total_min, s1.practice_total_q, s1.attendance_days) == (60.0, 6.0, 3)
    s9 = prof["S9"]
    assert (s9.session_total_min, s9.attendance_days, s9.daily_session_series) == (0.0, 0, None)


def test_lines_without_events_are_dropped_before_events_are_built(spark):
    raw = raw_inputs(spark, [roster_line(1, "S1")], [(1, "S1", "2026-05-01", "30", "5"), (2, "S1", "bad", "x", "5"), (3, "S1", "2026-05-02", "30", None)])
    events = cleaning.metric_events(cleaning.clean_inputs(raw).metrics)
    plan = events._jdf.queryExecution().analyzed().toString().split("\n")
    assert "Filter" in plan[next(i for i, s in enumerate(plan) if "Generate explode" in s) + 1]
    assert {(r.row_id, r.type) for r in events.collect()} == {(2, "bad_date"), (2, "type_mismatch"), (3, "missing_numeric")}
