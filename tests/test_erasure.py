"""Erasing withdrawn students, on students and replies made up for the tests."""

from __future__ import annotations

import json

from tests.builders import raw_inputs, roster_line
from tidewatch.operators import erasure
from tidewatch.plans.erasure import LINE_TABLES, erase_students

REPLIES = (
    "reply_id long, batch_id long, campus_id string, batch_no int, attempt int, requested_ids array<string>, status string, "
    "stop_reason string, body string, input_tokens long, output_tokens long, received_at timestamp"
)


def reply(reply_id: int, ids: list[str], body: str | None):
    return (reply_id, reply_id, "C001", 0, 1, ids, "ok", "tool_use", body, 5, 7, None)


def body(*ids, **more) -> str:
    return json.dumps({"students": [{"student_id": i, "facilitator_summary": f"About {i}: é ع", "n": None} for i in ids], **more}, ensure_ascii=False)


CASES = [  # requested, body, and what is left of both once S1 has left
    (["S1", "S2"], body("S1", "S2", note=[1, {"a": "b"}]), ["S2"], body("S2", note=[1, {"a": "b"}])),
    (["S2"], body("S2", " s1 "), ["S2"], body("S2")),  # an item that nobody asked for
    ([" s1", "S3"], '{"students": [{"student_id": "S1"', ["S3"], None),  # cut off
    (["S1"], None, [], None),
    (["S1"], '{"students": "S1"}', [], None),
    (["S1"], body(), [], body()),
    (["S2", "S10"], body("S2", "S10"), ["S2", "S10"], body("S2", "S10")),
    (["S2"], "S1 is not in JSON", ["S2"], "S1 is not in JSON"),
    (["S2"], '{"students": ["S1", 5, {"student_id": null}]}', ["S2"], '{"students": ["S1", 5, {"student_id": null}]}'),
]


def parsed(text: str | None):
    try:
        return json.loads(text)
    except (TypeError, ValueError):
        return text


def test_replies_lose_ids_and_items_and_nothing_else(spark):
    replies = [reply(i, ids, text) for i, (ids, text, _, _) in enumerate(CASES)]
    replies.append(replies[0])  # logged twice
    gone = erasure.people(spark.createDataFrame([("s1\t",), (None,)], "student_id string"))
    cleared = erasure.clear_replies(spark.createDataFrame(replies, REPLIES), gone).collect()
    assert len(cleared) == len(CASES) + 1
    for r in cleared:
        ids, text, ids_left, text_left = CASES[r.reply_id]
        assert (r.requested_ids, parsed(r.body)) == (ids_left, parsed(text_left)), r
        assert r.changed == ((ids, text) != (ids_left, text_left))


def test_tables_and_outputs_hold_no_withdrawn_student(spark, tmp_path):
    given, cleared, again, published = (str(tmp_path / n) for n in ("given", "cleared", "again", "published"))
    raw = raw_inputs(
        spark,
        [roster_line(1, "S1"), roster_line(2, "S2"), roster_line(3, " s1"), roster_line(4, None)],
        [(1, "S1", "2026-05-10", "30", "1"), (2, "s1 ", "2026-05-11", "30", "1"), (3, "S2", "2026-05-11", "30", "1"), (4, None, "2026-05-11", "9", "1")],
        [(1, "S2", "2026-05-10", "Met S2."), (2, "S1", "2026-05-10", "Met S1.")],
    )
    for name, lines in zip(LINE_TABLES, (raw.roster, raw.metrics, raw.notes)):
        lines.write.parquet(f"{given}/{name}.parquet")
    spark.createDataFrame([reply(1, ["S1", "S2"], body("S1", "S2"))], REPLIES).write.parquet(f"{given}/model_replies.parquet")
    withdrawn = spark.createDataFrame([("S1",)], "student_id string")
    report = lambda df: {r.table_name: tuple(r)[1:] for r in df.collect()}
    assert report(erase_students(spark, given, withdrawn, cleared, published)) == {
        "roster_rows": (4, 2, 0), "metric_rows": (4, 2, 0), "note_rows": (2, 1, 0), "model_replies": (1, 0, 1),
    }
    assert {r.student_id for r in spark.read.parquet(f"{published}/enriched").collect()} == {"S2", "UNKNOWN_001"}
    assert all(row[1:] == (0, 0) for row in report(erase_students(spark, cleared, withdrawn, again, published)).values())
