"""Whole jobs over the smallest test tables: shapes, laws and stateful restarts."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tidewatch.plans import jobs
from tidewatch.plans.pipeline import EngagementRun


def test_engagement_run_returns_priority_list_and_writes_outputs(spark, tiny_dir):
    out = jobs.engagement_run(spark, tiny_dir)
    rows = out.collect()
    students = jobs.student_profile(spark, tiny_dir).count()
    assert len(rows) == students
    assert sorted(r["rank"] for r in rows) == list(range(1, students + 1))
    assert all(0 <= r.risk_score <= 100 for r in rows)


def test_publish_outputs_reports_read_back_counts(spark, tiny_dir):
    got = {r.output: r.rows for r in jobs.publish_outputs(spark, tiny_dir).collect()}
    scored = jobs.scored_students(spark, tiny_dir)
    n = scored.count()
    at_risk = scored.where(F.col("risk_level").isin("CRITICAL", "HIGH")).count()
    assert got["priority_list"] == n and got["dashboard_json_sink"] == n
    assert got["outbox_csv_sink"] == at_risk
    assert got["tier_distribution"] == 4 and got["quality_summary"] == 5 and got["run_log_sink"] == 1
    assert got["top_at_risk"] == min(10, n)
    assert got["campus_sink"] == scored.where(F.col("campus_id").isNotNull()).count()


def test_template_texts_name_no_one_in_parent_messages(spark, tiny_dir):
    t = jobs.template_enrichment(spark, tiny_dir)
    for r in t.where(F.col("risk_level").isin("CRITICAL", "HIGH")).collect():
        assert r.generated_by == "template" and r.llm_error_reason == "llm_disabled"
        assert r.student_id in r.facilitator_summary and str(r.risk_score) in r.facilitator_summary
        assert r.student_id not in r.whatsapp_message and str(r.risk_score) not in r.whatsapp_message
    assert t.where(~F.col("risk_level").isin("CRITICAL", "HIGH") & F.col("generated_by").isNotNull()).count() == 0


def test_scores_do_not_depend_on_partitioning(spark, tiny_dir):
    a = {r.student_id: r.risk_score for r in jobs.risk_score(spark, tiny_dir).collect()}
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = {r.student_id: r.risk_score for r in jobs.risk_score(spark, tiny_dir).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert a == b


def test_snapshot_of_last_day_equals_scores_over_lines_loaded_before(spark, tiny_dir):
    from tidewatch.plans import history
    from tidewatch.sources.tables import read_raw_inputs

    day = dt.date(2026, 5, 25)
    snap = {r.student_id: (r.risk_score, r.risk_level) for r in history.snapshot(spark, tiny_dir, day).collect()}
    raw = read_raw_inputs(spark, tiny_dir).loaded_before(dt.datetime(2026, 5, 25, tzinfo=dt.timezone.utc))
    direct = EngagementRun(spark, as_of=day, raw=raw).scored
    assert snap == {r.student_id: (r.risk_score, r.risk_level) for r in direct.collect()}


def test_tier_transitions_only_changed_students(spark, tiny_dir):
    rows = jobs.tier_transitions(spark, tiny_dir).collect()
    order = ["LOW", "MEDIUM", "HIGH", "CRITICAL"]
    for r in rows:
        assert r.tier_before != r.tier_after
        assert r.worsened == (order.index(r.tier_after) > order.index(r.tier_before))


def test_windowed_scores_ignore_lines_outside_the_window(spark, tiny_dir):
    w = {r.student_id: r.attendance_days for r in jobs.windowed_scores(spark, tiny_dir).collect()}
    full = {r.student_id: r.attendance_days for r in jobs.join_activity(spark, tiny_dir).collect()}
    assert set(w) == set(full) and all(w[k] <= full[k] for k in w)


def test_approximations_stay_close(spark, small_dir):
    run = EngagementRun(spark, small_dir)
    approx = {r.campus_id: r.active_students for r in jobs.approx_campus_active_students(spark, small_dir).collect()}
    m = run.typed_metrics.where(F.col("session_attended_min") > 0).select("student_id").distinct()
    exact = {r.campus_id: r.n for r in m.join(run.clean.roster.where(F.col("campus_id").isNotNull()), "student_id")
             .groupBy("campus_id").agg(F.count("*").alias("n")).collect()}
    assert set(approx) == set(exact)
    close = sum(1 for c in exact if abs(approx[c] - exact[c]) <= 0.05 * exact[c])
    assert close >= 0.95 * len(exact)
    q = jobs.approx_score_quantiles(spark, small_dir).collect()
    scores = {}
    for r in run.scored.where(F.col("campus_id").isNotNull()).select("campus_id", "risk_score").collect():
        scores.setdefault(r.campus_id, []).append(r.risk_score)
    import math

    for r in q:
        s = sorted(scores[r.campus_id])
        assert r.students == len(s)
        for p, v in ((0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(p * len(s))
            tol = max(1, math.ceil(0.01 * len(s)))
            ranks = [i + 1 for i, x in enumerate(s) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= tol


def test_one_pass_snapshots_equal_per_day_scores(spark, tiny_dir):
    from tidewatch.plans import history

    days = [dt.date(2026, 5, 12), dt.date(2026, 5, 19), dt.date(2026, 5, 25)]
    one_pass = history.snapshot_scores(EngagementRun(spark, tiny_dir), days)
    got = {(r.snapshot_date, r.student_id): (r.risk_score, r.risk_level) for r in one_pass.collect()}
    want = {}
    for d in days:
        for r in history.snapshot(spark, tiny_dir, d).collect():
            want[(r.snapshot_date, r.student_id)] = (r.risk_score, r.risk_level)
    assert got == want


def test_risk_history_lists_each_snapshot_in_day_order(spark, tiny_dir):
    from tidewatch.plans import history

    days = [dt.date(2026, 5, 20), dt.date(2026, 5, 12), dt.date(2026, 5, 25)]
    snaps = history.snapshot_scores(EngagementRun(spark, tiny_dir), days)
    hist = {r.student_id: r for r in history.student_risk_history(snaps).collect()}
    want = {}
    for r in snaps.collect():
        want.setdefault(r.student_id, []).append((r.snapshot_date, r.risk_score, r.risk_level))
    assert set(hist) == set(want)
    for sid, points in want.items():
        points.sort()
        h = hist[sid]
        assert list(zip(h.snapshot_dates, h.risk_scores, h.risk_levels)) == points


def test_profile_refresh_survives_a_stop_between_write_and_log(spark, tmp_path):
    from tests.builders import raw_inputs, roster_line
    from tests.oracle import spark_rows
    from tidewatch.plans import incremental

    raw = raw_inputs(spark, [roster_line(1, "S1"), roster_line(2, "S2")], [(1, "S1", "2026-05-01", "10", "1")])
    tables, store = str(tmp_path / "tables"), str(tmp_path / "store")
    for name, table in (("roster_rows", raw.roster), ("metric_rows", raw.metrics), ("note_rows", raw.notes)):
        table.write.parquet(f"{tables}/{name}.parquet")
    incremental.refresh_profile(spark, tables, store, stop_after=0)
    assert incremental.stored_profile(spark, store).where("session_total_min = 0").count() == 2
    # A stop between writing a day's activity and logging it leaves rows that don't count.
    facts = incremental._stores(spark, store)[1]
    facts._put(incremental._delta_profile(*incremental.cleaning.lines_with_id(raw)))
    for _ in range(2):
        incremental.refresh_profile(spark, tables, store)
        assert spark_rows(incremental.stored_profile(spark, store)) == spark_rows(jobs.student_profile(spark, tables))


def test_profile_refresh_takes_late_lines_and_new_students(spark, tmp_path):
    from tests.builders import raw_inputs, roster_line
    from tests.oracle import spark_rows
    from tidewatch.plans import incremental

    def save(roster, metrics):
        raw = raw_inputs(spark, roster, metrics)
        for name, table in (("roster_rows", raw.roster), ("metric_rows", raw.metrics), ("note_rows", raw.notes)):
            table.write.mode("overwrite").parquet(str(tmp_path / f"{name}.parquet"))

    day, store = "2026-05-01", str(tmp_path / "store")
    save([roster_line(1, "S1")], [(1, "S1", day, "10", "1"), (2, "S2", day, "7", "1")])
    incremental.refresh_profile(spark, str(tmp_path), store)
    # More lines of the same load day, and a student who was not on the roster before. The
    # stored steps hold what is new, not the whole table.
    save([roster_line(1, "S1"), roster_line(2, "S2")], [(1, "S1", day, "10", "1"), (2, "S2", day, "7", "1"), (3, "S1", day, "10", "2")])
    incremental.refresh_profile(spark, str(tmp_path), store)
    got = incremental.stored_profile(spark, store)
    assert {r.student_id: r.session_total_min for r in got.collect()} == {"S1": 20.0, "S2": 7.0}
    assert spark_rows(got) == spark_rows(jobs.student_profile(spark, str(tmp_path)))


def test_weekly_change_compares_neighbouring_weeks_only(spark):
    from tidewatch.operators import reports

    # Invented activity: weeks of 4 and 11 May, then none until 25 May.
    lines = [("S1", "2026-05-04"), ("S2", "2026-05-05"), ("S1", "2026-05-11"), ("S1", "2026-05-25")]
    metrics = spark.createDataFrame(lines, "student_id string, d string").selectExpr(
        "student_id", "cast(d as date) as metric_date", "10D as session_attended_min", "1D as practice_questions"
    )
    roster = spark.createDataFrame([("S1", "C1"), ("S2", "C1")], "student_id string, campus_id string")
    got = reports.campus_weekly_engagement(metrics, roster).orderBy("week_start").collect()
    assert [(r.active_students, r.active_change) for r in got] == [(2, None), (1, -1), (1, None)]
