"""Scores over time: a bounded activity window and point-in-time daily snapshots."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.config import TIERS
from tidewatch.functions import utc_date
from tidewatch.operators import activity, forecast, scoring
from tidewatch.plans.pipeline import EngagementRun
from tidewatch.sources.tables import read_raw_inputs
from tidewatch.workspace import stash


def windowed_scores(run: EngagementRun) -> DataFrame:
    """Scores counting only metric lines dated in the `window_days` days before as_of.

    For feeds holding long histories.
    """
    w = run.params.window_days
    lo = run.as_of - dt.timedelta(days=w)
    hi = run.as_of - dt.timedelta(days=1)
    metrics, notes = run.lines_with_id
    return run.score_lines(metrics.where(F.col("metric_date").between(F.lit(lo), F.lit(hi))), notes)


def _midnight_utc(day: dt.date) -> dt.datetime:
    return dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc)


def snapshot(spark: SparkSession, tables_dir: str, day: dt.date) -> DataFrame:
    """Scores as known at the start of `day` (UTC): only lines loaded before it."""
    raw = read_raw_inputs(spark, tables_dir).loaded_before(_midnight_utc(day))
    run = EngagementRun(spark, as_of=day, raw=raw)
    return run.scored.select(
        F.lit(day).alias("snapshot_date"), "student_id", "risk_score", "risk_level"
    )


def snapshot_components(run: EngagementRun, days: list[dt.date]) -> DataFrame:
    """The roster with all score columns as known at the start of each day in `days`
    (`snapshot_date`), in one pass over the fact lines.

    A line loaded (UTC) on day L is known to every snapshot day D > L. Lines are first
    gathered in one row per student, each with the first snapshot day that knows it
    (`known_on`), and the newest note date of every day. That row is copied to the snapshot
    days only after all joins.
    """
    p, days = run.params, sorted(set(days))
    known_on = F.coalesce(*[F.when(F.col("load_day") < F.lit(d), F.lit(d)) for d in days])
    metrics, notes = (
        lines.withColumn("load_day", utc_date("loaded_at")).where(F.col("load_day") < F.lit(days[-1])) for lines in run.lines_with_id
    )
    newest = [F.max(F.when(F.col("load_day") < F.lit(d), F.col("note_date"))) for d in days]
    students = (
        run.typed_roster.select("student_id", "campus_id")
        .join(activity.fold_lines_by_day(metrics.withColumn("known_on", known_on), days, p.trend_head, p.trend_tail), "student_id", "left")
        .join(notes.groupBy("student_id").agg(F.array(*newest).alias("_notes")), "student_id", "left")
    )
    seen = activity.by_day(students, days, p.trend_head, p.trend_tail).select("student_id", "campus_id", "_notes", F.explode("_days").alias("_day"))
    note_of = F.create_map(*[x for i, d in enumerate(days) for x in (F.lit(d), F.lit(i))])
    staged = seen.select("student_id", "campus_id", "_day.*", F.get("_notes", note_of[F.col("_day.snapshot_date")]).alias("latest_note_date"))
    trend = scoring.trend_from_means(F.col("series_lines") >= p.trend_tail, F.col("head_mean"), F.col("tail_mean"), p)
    return scoring.score_students(staged, F.col("snapshot_date"), p, trend_parts=trend).drop("series_lines", "head_mean", "tail_mean")


def snapshot_scores(run: EngagementRun, days: list[dt.date]) -> DataFrame:
    """Score and tier of every roster student as known at the start of each day in `days`."""
    return snapshot_components(run, days).select("snapshot_date", "student_id", "risk_score", "risk_level")


def daily_risk_snapshots(spark: SparkSession, tables_dir: str, days: list[dt.date], path: str) -> DataFrame:
    """Write one partition per snapshot day (dynamic overwrite: re-running some days
    replaces only those days) and return the requested days as read back."""
    run = EngagementRun(spark, tables_dir)
    (
        snapshot_scores(run, days)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("snapshot_date")
        .parquet(path)
    )
    wanted = [d.isoformat() for d in days]
    out = spark.read.parquet(path).where(F.col("snapshot_date").cast("string").isin(wanted))
    return out.select(F.col("snapshot_date").cast("date"), "student_id", "risk_score", "risk_level")


def tier_transitions(snapshots: DataFrame, before: dt.date, after: dt.date) -> DataFrame:
    """Students whose tier differs between two snapshot days, with both tiers and scores."""
    order = F.create_map(*[x for i, t in enumerate(reversed(TIERS)) for x in (F.lit(t), F.lit(i))])
    b = snapshots.where(F.col("snapshot_date") == F.lit(before)).select(
        "student_id", F.col("risk_level").alias("tier_before"), F.col("risk_score").alias("score_before")
    )
    a = snapshots.where(F.col("snapshot_date") == F.lit(after)).select(
        "student_id", F.col("risk_level").alias("tier_after"), F.col("risk_score").alias("score_after")
    )
    j = b.join(a, "student_id", "inner").where(F.col("tier_before") != F.col("tier_after"))
    return j.select(
        "student_id",
        "tier_before",
        "tier_after",
        "score_before",
        "score_after",
        (order[F.col("tier_after")] > order[F.col("tier_before")]).alias("worsened"),
    )


def student_risk_history(snapshots: DataFrame) -> DataFrame:
    """Per student, the daily snapshots as one series ordered by day (for trend charts).

    Each student has one entry per snapshot day, so the series is bounded by the number
    of days, not by activity.
    """
    point = F.struct(F.col("snapshot_date"), F.col("risk_score"), F.col("risk_level"))
    agg = snapshots.groupBy("student_id").agg(F.sort_array(F.collect_list(point)).alias("_p"))
    return agg.select(
        "student_id",
        F.transform("_p", lambda x: x["snapshot_date"]).alias("snapshot_dates"),
        F.transform("_p", lambda x: x["risk_score"]).alias("risk_scores"),
        F.transform("_p", lambda x: x["risk_level"]).alias("risk_levels"),
    )


def disengagement_forecast(run: EngagementRun, day: dt.date, weeks: int = 1) -> DataFrame:
    """Per roster student, the risk score as known at the start of `day` and the probability of
    no attendance in the week from then on.

    Learned from the `weeks` weeks before `day`, each of which needs two weeks of activity lines
    before it. Lines loaded from `day` on (UTC) play no part.
    """
    days = [day - dt.timedelta(weeks=i) for i in range(weeks + 1)]
    known = run.lines_with_id[0].where(F.col("loaded_at") < F.lit(_midnight_utc(day)))
    students = run.typed_roster.select("student_id", F.explode(F.array(*map(F.lit, days))).alias("snapshot_date"))
    habits = stash(students.join(forecast.weeks_around(known, days), ["student_id", "snapshot_date"], "left").fillna(0), "weeks")
    today = F.col("snapshot_date") == F.lit(day)
    model = forecast.fit_forecast(habits.where(~today).withColumn("inactive", F.col("next_week") == 0))
    scores = snapshot_scores(run, [day]).select("student_id", "risk_score")
    return scores.join(forecast.forecast(habits.where(today), model), "student_id")
