"""Call plans and parent messages, on small rows made up for the tests."""

from __future__ import annotations

import collections
import datetime as dt
import random

import pytest

from tidewatch.operators import contacts

MONDAY = dt.date(2026, 5, 25)


@pytest.mark.parametrize("days", [1, 4])
def test_calls_go_to_the_day_with_the_fewest_so_far(spark, days):
    r = random.Random(1)
    rows = []
    for f, (critical, high) in enumerate([(2, 5), (0, 9), (3, 0), (1, 14), (4, 30), (0, 1)]):
        for i in range(critical + high):
            score = r.choice([80.0, 90.0]) if i < critical else r.choice([55.0, 60.0, 65.0])
            email = r.choice([f"F{f}@x.org", f" f{f}@X.org\t"])
            rows.append((f"S{f}-{i}", email, "CRITICAL" if i < critical else "HIGH", score, 0))
    rows += [("N", None, "HIGH", 60.0, 0), ("B", " \t", "CRITICAL", 90.0, 0)]
    r.shuffle(rows)
    rows = [(*row[:4], i) for i, row in enumerate(rows)]
    want, calls = {"N": (None, None, None), "B": (None, None, None)}, collections.defaultdict(lambda: [0] * days)
    for student, email, tier, _, _ in sorted(rows, key=lambda x: (-x[3], x[4])):
        if student not in want:
            key = email.strip().lower()
            day = 0 if tier == "CRITICAL" else calls[key].index(min(calls[key]))
            calls[key][day] += 1
            want[student] = (key, MONDAY + dt.timedelta(days=day), calls[key][day])
    at_risk = spark.createDataFrame(rows, "student_id string, facilitator_email string, risk_level string, risk_score double, _ord long")
    got = contacts.contact_plan(at_risk, MONDAY, days).collect()
    assert len(got) == len(rows)
    assert {x.student_id: (x.facilitator, x.contact_date, x.position) for x in got} == want


def test_a_parent_gets_one_message_however_the_phone_is_written(spark):
    phones = {
        "A": "0501234567", "B": "050-123 4567", "C": "501234567", "D": " 0501234567\t", "E": "0501234568",
        "F": "abc", "G": None, "H": "1234567890", "I": "050123456", "J": "", "K": "٠٥٠١٢٣٤٥٦٧",
    }
    scores = {"A": 60.0, "B": 90.0, "C": 60.0, "D": 90.0}
    rows = [(s, "f@x.org", p, f"About {s}", scores.get(s, 50.0), i) for i, (s, p) in enumerate(phones.items())]
    enriched = spark.createDataFrame(
        rows, "student_id string, facilitator_email string, parent_phone string, whatsapp_message string, risk_score double, _ord long"
    )
    send, follow_up = contacts.parent_messages(enriched)
    assert {tuple(map(str, r)) for r in send.collect()} == {
        ("0501234567", "['B', 'D', 'A', 'C']", "About B"), ("0501234568", "['E']", "About E"),
    }
    assert {(r.student_id, r.parent_phone) for r in follow_up.collect()} == {(s, phones[s]) for s in "FGHIJK"}
