"""Deliverables written to a fresh folder and read back (texts invented for the test)."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

from tidewatch.operators import reports
from tidewatch.plans import publish
from tidewatch.sources import sinks

OUTBOX = "student_id string, student_name string, parent_phone string, facilitator_email string, campus_id string, " \
         "risk_level string, whatsapp_message string, generated_by string"


def fresh() -> str:
    return tempfile.mkdtemp(prefix="sink-", dir="/tmp")


def test_outbox_csv_round_trip(spark):
    rows = [
        ("S1", "  Padded Name ", "0501234567", "a@example.org", "C1", "CRITICAL", 'He said "hi", then\nleft', "template"),
        ("S2", "Anaïs, Müller", "0599", None, None, "HIGH", "مرحبا", "llm"),
    ]
    df = spark.createDataFrame(rows, OUTBOX)
    path = os.path.join(fresh(), "outbox")
    sinks.write_csv(df, path)
    back = sinks.read_csv_text(spark, path, publish.OUTBOX_COLUMNS)
    assert sorted(back.collect()) == sorted(df.collect())
    text = "".join(open(os.path.join(path, f), encoding="utf-8").read() for f in sorted(os.listdir(path)) if f.endswith(".csv"))
    assert '"He said ""hi"", then\nleft"' in text and not text.startswith("﻿")


def test_dashboard_records_escape_closing_tags(spark):
    df = spark.createDataFrame([("S1", "x</script><script>alert(1)</script>", None)], "student_id string, whatsapp_message string, campus_id string")
    rec = sinks.dashboard_records(df, ("student_id", "whatsapp_message", "campus_id")).first().record
    assert "</" not in rec and "<\\/script>" in rec
    assert json.loads(rec) == {"student_id": "S1", "whatsapp_message": "x</script><script>alert(1)</script>", "campus_id": None}
    assert list(json.loads(rec)) == ["student_id", "whatsapp_message", "campus_id"]


def test_run_log_round_trip(spark):
    started = dt.datetime(2026, 5, 25, 6, 0, tzinfo=dt.timezone.utc)
    students = spark.createDataFrame([(1,), (2,)], "x int")
    usage = spark.createDataFrame([(3, 10, 20, 4)], "api_calls_made long, input_tokens long, output_tokens long, fallbacks_triggered long")
    quality = spark.createDataFrame([("bad_date", 2), ("missing_id", 1)], "type string, events long")
    log = reports.run_summary(started, students, usage, quality, ["boom"])
    back = publish.write_run_log(log, os.path.join(fresh(), "run_log")).first()
    assert back.students_processed == 2 and back.api_calls_made == 3
    assert (back.tokens_used.input, back.tokens_used.output) == (10, 20)
    assert back.errors_encountered == ["boom"] and back.fallbacks_triggered == 4
    assert [(w.type, w.events) for w in back.data_quality_warnings] == [("missing_id", 1), ("bad_date", 2)]


def test_campus_outputs_keep_campuses_sharing_a_key(spark):
    from tidewatch.operators.ranking import CAMPUS_COLUMNS

    schema = ", ".join(f"{c} {'bigint' if c == 'rank' else 'double' if c in ('risk_score', 'attendance_rate', 'avg_practice_questions', 'days_since_last_note') else 'string'}" for c in CAMPUS_COLUMNS)
    rows = [
        (1, "S1", "n", "C1 A", "e", 90.0, "CRITICAL", 0.0, 0.0, "stable", 30.0, "a", "s", "m", "template"),
        (1, "S2", "n", "C1/A", "e", 80.0, "CRITICAL", 0.0, 0.0, "stable", 30.0, "a", "s", "m", "template"),
        (2, "S3", "n", "C1/A", "e", 10.0, "LOW", 0.0, 0.0, "stable", 30.0, "a", None, None, None),
    ]
    df = spark.createDataFrame(rows, schema)
    path = os.path.join(fresh(), "campus")
    sinks.write_campus_outputs(df, path)
    assert os.listdir(path).count("path_key=C1_A") == 1
    back = sinks.read_campus_outputs(spark, path).select(*CAMPUS_COLUMNS)
    assert sorted(back.collect()) == sorted(df.collect())


def test_tiny_campuses_are_shared_among_writers(spark, monkeypatch):
    monkeypatch.setattr(sinks, "CAMPUS_CHUNK", 100)
    large = spark.range(1, 4001).selectExpr("id AS rank", "'C001' AS campus_id")
    tiny = spark.range(400).selectExpr("1L AS rank", "concat('UNKNOWN_', id) AS campus_id")
    path = os.path.join(fresh(), "campus")
    sinks.write_campus_outputs(large.union(tiny), path, partitions=8)
    files = [(d, f) for d, _, names in os.walk(path) for f in names if f.startswith("part-")]
    writers = [f.split("-")[1] for d, f in files if "UNKNOWN_" in d]
    assert len(writers) == 400 and max(map(writers.count, writers)) < 150
    in_order = [r.rank for d, f in sorted(files) if d.endswith("=C001") for r in spark.read.parquet(os.path.join(d, f)).collect()]
    assert in_order == list(range(1, 4001))


def test_listing_many_campuses_takes_few_tasks(spark, tmp_path):
    campuses = 4 * spark.sparkContext.defaultParallelism + 8
    spark.range(campuses).selectExpr("concat('C', id) AS path_key", "id AS rank").repartition(1).write.partitionBy("path_key").parquet(str(tmp_path / "campus"))
    tracker, setting = spark.sparkContext.statusTracker(), spark.conf.get(sinks.LISTING_TASKS)
    spark.sparkContext.setJobGroup("campus-listing", "reads campuses")
    rows = sinks.read_campus_outputs(spark, str(tmp_path / "campus"))
    stages = [tracker.getStageInfo(s) for j in tracker.getJobIdsForGroup("campus-listing") for s in tracker.getJobInfo(j).stageIds]
    spark.sparkContext.setJobGroup("other", "")
    assert stages and max(s.numTasks for s in stages) < campuses
    assert rows.count() == campuses and spark.conf.get(sinks.LISTING_TASKS) == setting
