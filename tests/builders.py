"""Small raw tables built in memory for unit tests (all values invented for the tests)."""

from __future__ import annotations

import datetime as dt

from tidewatch.sources.tables import RawInputs

T0 = dt.datetime(2026, 5, 1, 6, 0, tzinfo=dt.timezone.utc)

ROSTER_SCHEMA = "row_id long, student_id string, student_name string, campus_id string, parent_phone string, facilitator_email string"
METRIC_SCHEMA = (
    "row_id long, source_file string, student_id string, metric_date string, session_attended_min string, "
    "practice_questions string, loaded_at timestamp"
)
NOTE_SCHEMA = "row_id long, source_file string, student_id string, note_date string, note_text string, loaded_at timestamp"


def raw_inputs(spark, roster, metrics=(), notes=()) -> RawInputs:
    """roster: (row_id, sid, name, campus, phone, email); metrics: (row_id, sid, date, min, q);
    notes: (row_id, sid, date, text). Files and load times are filled in."""
    m = [(r[0], "daily_metrics.csv", *r[1:], T0 + dt.timedelta(minutes=r[0])) for r in metrics]
    n = [(r[0], "facilitator_notes.csv", *r[1:], T0 + dt.timedelta(minutes=r[0])) for r in notes]
    return RawInputs(
        spark.createDataFrame(list(roster), ROSTER_SCHEMA),
        spark.createDataFrame(m, METRIC_SCHEMA),
        spark.createDataFrame(n, NOTE_SCHEMA),
    )


def roster_line(row_id, sid, campus="C001", name=None, phone="0500000000"):
    return (row_id, sid, name or f"Student {row_id}", campus, phone, f"fac.{(campus or 'x').lower()}@example.org")
