"""Reply validation, failure causes, routing, usage and the merge onto scored students.

All replies below are invented for the test.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from tidewatch.operators import enrichment as E

AT = dt.datetime(2026, 5, 25, 8, 0, tzinfo=dt.timezone.utc)


def item(sid, summary="sum", message="msg"):
    return {"student_id": sid, "facilitator_summary": summary, "whatsapp_message": message}


def body(items):
    return json.dumps({"students": items}, ensure_ascii=False)


def reply(reply_id, batch, attempt, ids, status="ok", stop="tool_use", text=None, tin=100, tout=50):
    ok = status == "ok"
    return (reply_id, batch, "C1", batch, attempt, ids, status, stop if ok else None, text if ok else None,
            tin if ok else None, tout if ok else None, AT)


def replies(spark):
    rows = [
        reply(1, 1, 1, ["A", "B"], text=body([item("A", "سلام"), item("B")])),  # valid
        reply(2, 2, 1, ["C"], stop="max_tokens", text=body([item("C")])[:20]),  # cut off
        reply(3, 3, 1, ["D"], text=json.dumps({"students": "D"})),  # wrong type
        reply(4, 4, 1, ["E", "F"], text=body([item("E"), {"student_id": "F", "facilitator_summary": "x"}])),
        reply(5, 5, 1, ["G", "H"], text=body([item("G"), item("Z")])),  # H omitted, Z not requested
        reply(6, 6, 1, ["I"], status="api_error"),
        reply(7, 6, 2, ["I"], text=body([item("I", "second try")])),
        reply(8, 7, 1, ["J"], status="timeout"),
        reply(9, 7, 2, ["J"], status="rate_limit"),
        reply(10, 8, 1, ["K"], text=json.dumps({"students": [{"student_id": 5, "facilitator_summary": "a", "whatsapp_message": "b"}]})),
        reply(11, 9, 1, ["L"], stop="end_turn", text="no block"),
        reply(12, 10, 1, ["M"], text=body([item("M", "old"), item("M", "new")])),
    ]
    rows.append(rows[0])  # logged twice
    return spark.createDataFrame(rows, E.REPLY_SCHEMA)


def staged(spark):
    checked = E.with_reply_checks(E.distinct_replies(replies(spark)))
    items = E.parse_responses(checked)
    failures = E.classify_failures(checked)
    routed = E.route_fallback(checked, items, failures)
    return checked, items, failures, routed


def test_failure_causes(spark):
    _, _, failures, _ = staged(spark)
    got = {r.batch_id: (r.attempts, r.succeeded, r.reason) for r in failures.collect()}
    assert got == {
        1: (1, True, None),
        2: (1, False, "malformed_response"),
        3: (1, False, "malformed_response"),
        4: (1, False, "malformed_response"),
        5: (1, True, None),
        6: (2, True, None),
        7: (2, False, "timeout"),
        8: (1, False, "malformed_response"),
        9: (1, False, "malformed_response"),
        10: (1, True, None),
    }


def test_items_of_valid_replies_only(spark):
    _, items, _, _ = staged(spark)
    got = sorted((r.reply_id, r.item, r.student_id, r.in_batch) for r in items.collect())
    assert got == [(1, 1, "A", True), (1, 2, "B", True), (5, 1, "G", True), (5, 2, "Z", False),
                   (7, 1, "I", True), (12, 1, "M", True), (12, 2, "M", True)]
    assert items.where(F.col("student_id") == "A").first().facilitator_summary == "سلام"


def test_routing_per_requested_student(spark):
    _, _, _, routed = staged(spark)
    got = {r.student_id: (r.generated_by, r.llm_error_reason, r.facilitator_summary) for r in routed.collect()}
    assert got["A"] == ("llm", None, "سلام")
    assert got["H"] == ("template", "malformed_response", None)
    assert got["I"] == ("llm", None, "second try")
    assert got["J"] == ("template", "timeout", None)
    assert got["M"] == ("llm", None, "new")  # the last item for a student wins
    assert "Z" not in got
    assert got["F"] == ("template", "malformed_response", None) and got["E"][0] == "template"


def test_usage_counts_found_lists(spark):
    checked, _, _, routed = staged(spark)
    u = E.enrichment_usage(checked, routed).first()
    # Found: replies 1, 3? no (wrong type), 4, 5, 7, 10, 12 -> six calls.
    assert u.api_calls_made == 6
    assert (u.input_tokens, u.output_tokens, u.total_tokens) == (600, 300, 900)
    assert u.fallbacks_triggered == sum(1 for r in routed.collect() if r.generated_by == "template")


def test_prompts_carry_only_allowed_fields(spark):
    rows = [("S1", "Secret Name", "C1", "0501", "x@example.org", "CRITICAL", 80.0, 0.1, 1.0, "declining", 30.0, "Contact parent immediately", 1, 0)]
    df = spark.createDataFrame(rows, "student_id string, student_name string, campus_id string, parent_phone string, "
                               "facilitator_email string, risk_level string, risk_score double, attendance_rate double, "
                               "avg_practice_questions double, trend_direction string, days_since_last_note double, "
                               "recommended_action string, position long, batch_no long")
    p = E.batch_prompts(df).first()
    assert p.student_ids == ["S1"]
    for secret in ("Secret Name", "0501", "x@example.org"):
        assert secret not in p.prompt
    data = json.loads(p.prompt.split("Students (JSON):\n", 1)[1])
    assert set(data[0]) == set(E.PROMPT_FIELDS)
