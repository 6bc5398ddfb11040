"""Named jobs: one function of (spark, tables_dir) per deliverable.

`tables_dir` holds the raw line tables (`roster_rows`, `metric_rows`, `note_rows`,
`model_replies`) as Parquet. Jobs that persist a table write it under the run's output
root (see `workspace`) and return the table as read back, which also cuts the lineage.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.config import AT_RISK_TIERS, DEFAULT_AS_OF
from tidewatch.operators import activity, audits, calibration, cleaning, contacts, enrichment, outcomes, ranking, reports, scoring
from tidewatch.plans import publish
from tidewatch.plans.pipeline import EngagementRun
from tidewatch.workspace import output_dir, run_dir, stash
from tidewatch.sources.sinks import write_table
from tidewatch.sources.tables import METRIC_COLUMNS, read_raw_inputs


def _run(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF, with_series: bool = False) -> EngagementRun:
    return EngagementRun(spark, tables_dir, as_of=as_of, with_series=with_series)


def _persist(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    return write_table(df, output_dir(spark, "tables", name))


def _persist_events(spark: SparkSession, events: DataFrame) -> DataFrame:
    """Replace the events of the given sources in the shared quality event table."""
    path = output_dir(spark, "tables", "quality_events")
    events = events.select(*cleaning.EVENT_COLUMNS)
    events.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("source").parquet(path)
    return spark.read.schema(events.schema).parquet(path).select(*cleaning.EVENT_COLUMNS)


# ------------------------------------------------------------------------ cleaning


def null_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Metric lines with every null token turned into null."""
    raw = read_raw_inputs(spark, tables_dir).metrics
    return cleaning.null_tokens(raw.select("row_id", *METRIC_COLUMNS), METRIC_COLUMNS)


def repair_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Placeholders assigned to missing student and campus IDs of the three inputs."""
    return _run(spark, tables_dir).clean.placeholders


def parse_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    tok = cleaning.tokenize_inputs(read_raw_inputs(spark, tables_dir))
    return cleaning.parse_dates(tok)


def coerce_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    tok = cleaning.tokenize_inputs(read_raw_inputs(spark, tables_dir))
    return cleaning.coerce_numeric(tok.metrics)


def dedupe_last(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _run(spark, tables_dir).roster_only[1]


def typed_roster(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean roster, written with its missing_id and duplicate_id events."""
    run = _run(spark, tables_dir)
    lines, deduped, placeholders = run.roster_only
    events = cleaning.missing_id_events(placeholders, lines).unionByName(cleaning.duplicate_events(deduped))
    _persist_events(spark, events)
    return _persist(spark, run.typed_roster, "typed_roster")


def typed_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = _run(spark, tables_dir)
    ev = run.quality_events.where(F.col("source") == "metrics")
    _persist_events(spark, ev)
    return _persist(spark, run.typed_metrics.select(*cleaning.TYPED_METRIC_COLUMNS), "typed_metrics")


def typed_notes(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = _run(spark, tables_dir)
    ev = run.quality_events.where(F.col("source") == "notes")
    _persist_events(spark, ev)
    return _persist(spark, run.typed_notes.select(*cleaning.TYPED_NOTE_COLUMNS), "typed_notes")


def quality_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _persist_events(spark, _run(spark, tables_dir).quality_events)


def quality_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _run(spark, tables_dir).quality_summary


# ------------------------------------------------------------------------ activity


def activity_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.activity_totals(_run(spark, tables_dir).typed_metrics)


def activity_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.activity_series(_run(spark, tables_dir).typed_metrics)


def latest_note(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.latest_note(_run(spark, tables_dir).typed_notes)


def join_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = _run(spark, tables_dir)
    j = activity.join_activity(run.typed_roster, activity.activity_summary(run.lines_with_id[0]))
    return j.select(*activity.ROSTER_COLUMNS, *activity.TOTAL_COLUMNS, *activity.SERIES_COLUMNS)


def join_latest_note(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = _run(spark, tables_dir)
    j = activity.join_latest_note(run.typed_roster, activity.latest_note(run.lines_with_id[1]))
    return j.select(*activity.ROSTER_COLUMNS, *activity.NOTE_COLUMNS)


def student_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile table (written), with the quality event table written alongside."""
    run = _run(spark, tables_dir)
    _persist_events(spark, run.quality_events)
    return _persist(spark, run.profile, "profile").select(*activity.PROFILE_COLUMNS)


# ------------------------------------------------------------------------ scoring


def activity_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _run(spark, tables_dir).scored.select("student_id", "attendance_rate", "avg_practice_questions")


def note_age(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return _run(spark, tables_dir, as_of).scored.select("student_id", "days_since_last_note")


def trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _run(spark, tables_dir).scored.select("student_id", "trend_component", "trend_direction")


def risk_components(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return _run(spark, tables_dir, as_of).scored.select(
        "student_id", "attendance_component", "practice_component", "notes_component"
    )


def risk_score(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return _run(spark, tables_dir, as_of).scored.select("student_id", "risk_score", "risk_level", "recommended_action")


SCORED_COLUMNS = (*activity.PROFILE_COLUMNS, *scoring.SCORE_COLUMNS)


def scored_students(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Scored table (written)."""
    run = _run(spark, tables_dir, as_of, with_series=True)
    return _persist(spark, run.scored, "scored").select(*SCORED_COLUMNS)


# ------------------------------------------------------------------------ enrichment

ENRICHED_COLUMNS = (*SCORED_COLUMNS, *enrichment.ENRICH_COLUMNS)


def at_risk(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return _run(spark, tables_dir, as_of, with_series=True).at_risk.select(*SCORED_COLUMNS)


def assign_batches(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return _run(spark, tables_dir, as_of).batches.select("student_id", "campus_id", "batch_no", "position")


def batch_prompts(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return _run(spark, tables_dir, as_of).prompts


def facilitator_workload(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Per facilitator: at-risk students, batches to review, generated vs template messages
    (text from the recorded replies)."""
    run = _run(spark, tables_dir, as_of)
    merged = enrichment.merge_messages(run.template_enriched, run.routed)
    return reports.facilitator_workload(merged, run.batches)


def model_call_plan(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return reports.model_call_plan(_run(spark, tables_dir, as_of).batches)


def template_messages(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return enrichment.template_messages(_run(spark, tables_dir, as_of).at_risk)


def template_enrichment(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return _run(spark, tables_dir, as_of, with_series=True).template_enriched.select(*ENRICHED_COLUMNS)


def parse_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _run(spark, tables_dir).reply_items


def classify_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _run(spark, tables_dir).failures


def route_fallback(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _run(spark, tables_dir).routed


def message_review(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Generated texts against the rules of the request; those that break one are written
    to the table `held_messages`."""
    reviewed = outcomes.review_messages(_run(spark, tables_dir).routed)
    _persist(spark, reviewed.where(~F.col("passed")), "held_messages")
    return reviewed.drop("facilitator_summary", "whatsapp_message")


def enrichment_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = _run(spark, tables_dir)
    return enrichment.enrichment_usage(run.checked_replies, run.routed)


def merge_messages(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    run = _run(spark, tables_dir, as_of, with_series=True)
    return enrichment.merge_messages(run.template_enriched, run.routed).select(*ENRICHED_COLUMNS)


# ------------------------------------------------------------------------ views


def priority_list(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Global priority list (written)."""
    run = _run(spark, tables_dir, as_of)
    return _persist(spark, run.priority.select(*ranking.PRIORITY_COLUMNS), "priority_list")


def campus_priority_list(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return _run(spark, tables_dir, as_of).campus_ranked().select(*ranking.CAMPUS_COLUMNS)


def top_at_risk(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return ranking.top_at_risk(_run(spark, tables_dir, as_of).scored)


def tier_exemplars(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return ranking.tier_exemplars(_run(spark, tables_dir, as_of).template_enriched)


def search_students(
    spark: SparkSession,
    tables_dir: str,
    as_of: dt.date = DEFAULT_AS_OF,
    campus: str | None = "C001",
    tier: str | None = None,
    query: str | None = "ar",
) -> DataFrame:
    run = _run(spark, tables_dir, as_of)
    return ranking.search_students(run.scored, campus, tier, query).select(*ranking.PRIORITY_COLUMNS)


def message_outbox(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return publish.message_outbox(_run(spark, tables_dir, as_of).template_enriched)


def contact_plan(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF, days: int = 4) -> DataFrame:
    """The week's calls (written); students without a facilitator address are also written to
    the table `unassigned_students`."""
    plan = _persist(spark, contacts.contact_plan(_run(spark, tables_dir, as_of).at_risk, as_of, days), "contact_plan")
    _persist(spark, plan.where("facilitator is null").select("student_id", "risk_level"), "unassigned_students")
    return plan


def parent_send_list(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """One message per parent phone (written); students whose parent has no usable phone are
    written to the table `parent_follow_up`."""
    enriched = _run(spark, tables_dir, as_of).template_enriched.where(F.col("risk_level").isin(*AT_RISK_TIERS))
    send, follow_up = contacts.parent_messages(stash(enriched.select(*publish.OUTBOX_COLUMNS, "risk_score", "_ord"), "outbox"))
    _persist(spark, follow_up, "parent_follow_up")
    return _persist(spark, send, "parent_send_list")


def score_breakdown(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return publish.score_breakdown(_run(spark, tables_dir, as_of).template_enriched)


def campus_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.campus_list(_run(spark, tables_dir).typed_roster)


def campus_path_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.campus_path_keys(reports.campus_list(_run(spark, tables_dir).typed_roster))


# ------------------------------------------------------------------------ reports


def tier_distribution(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return reports.tier_distribution(_run(spark, tables_dir, as_of).scored)


def campus_summary(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return reports.campus_summary(_run(spark, tables_dir, as_of).scored)


def overall_kpis(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return reports.overall_kpis(_run(spark, tables_dir, as_of).scored)


def facilitator_digest(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return reports.facilitator_digest(_run(spark, tables_dir, as_of).campus_ranked())


def run_summary(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    run = _run(spark, tables_dir, as_of)
    return publish.run_log(run, run.template_enriched, dt.datetime.now(dt.timezone.utc))


def campus_daily_engagement(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = _run(spark, tables_dir)
    return reports.campus_daily_engagement(run.lines_with_id[0], run.typed_roster)


def approx_campus_active_students(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = _run(spark, tables_dir)
    return reports.approx_campus_active_students(run.lines_with_id[0], run.typed_roster)


def approx_score_quantiles(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return reports.approx_score_quantiles(_run(spark, tables_dir, as_of).scored)


# ------------------------------------------------------------------------ audits


def quality_by_source_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = _run(spark, tables_dir)
    return audits.quality_by_source_file(run.typed_metrics, run.typed_notes)


def roster_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.roster_conflicts(_run(spark, tables_dir).roster_only[0])


def late_arrival_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.late_arrival_audit(_run(spark, tables_dir).typed_metrics)


def resent_metric_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.resent_metric_lines(read_raw_inputs(spark, tables_dir).metrics)


def unmatched_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = _run(spark, tables_dir)
    return audits.unmatched_activity(run.typed_metrics, run.typed_notes, run.clean.roster)


# ------------------------------------------------------------------------ sinks


def outbox_csv_sink(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    run = _run(spark, tables_dir, as_of)
    return publish.write_outbox(run.template_enriched, output_dir(spark, "outbox"))


def campus_sink(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    run = _run(spark, tables_dir, as_of)
    return publish.write_campus_lists(run.template_enriched, output_dir(spark, "campus"))


def dashboard_json_sink(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    run = _run(spark, tables_dir, as_of)
    return publish.write_dashboard(run.template_enriched, output_dir(spark, "dashboard"))


def run_log_sink(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    log = run_summary(spark, tables_dir, as_of)
    return publish.write_run_log(log, output_dir(spark, "run_log"))


def publish_outputs(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    run = _run(spark, tables_dir, as_of)
    started = dt.datetime.now(dt.timezone.utc)
    return publish.publish_outputs(run, run.template_enriched, output_dir(spark, "published"), started)


def engagement_run(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """The daily job with text generation off; returns the global priority list."""
    from tidewatch.plans.daily import run_daily

    return run_daily(spark, tables_dir, output_dir(spark, "daily"), as_of=as_of)


# ------------------------------------------------------------------------ history


def windowed_scores(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    from tidewatch.plans import history

    return history.windowed_scores(_run(spark, tables_dir, as_of)).select(
        "student_id", "attendance_days", "risk_score", "risk_level", "trend_direction"
    )


def daily_risk_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    from tidewatch.plans import history

    days = [dt.date(2026, 5, 12) + dt.timedelta(days=i) for i in range(14)]
    return history.daily_risk_snapshots(spark, tables_dir, days, output_dir(spark, "snapshots"))


def student_risk_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per student, the scores and tiers of the last two weeks' daily snapshots as series."""
    from tidewatch.plans import history

    days = [dt.date(2026, 5, 12) + dt.timedelta(days=i) for i in range(14)]
    return history.student_risk_history(history.snapshot_scores(_run(spark, tables_dir), days))


def risk_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the tiers of a week of daily snapshots foretold a week without attendance."""
    from tidewatch.plans import history

    run = _run(spark, tables_dir)
    days = [dt.date(2026, 5, 12) + dt.timedelta(days=i) for i in range(7)]
    return outcomes.risk_backtest(history.snapshot_scores(run, days), run.lines_with_id[0], days)


def intervention_outcomes(spark: SparkSession, tables_dir: str, day: dt.date = dt.date(2026, 5, 11)) -> DataFrame:
    """What became of students at risk on `day` (written, with the rates per campus)."""
    from tidewatch.plans import history

    run = _run(spark, tables_dir)
    scored = history.snapshot_scores(run, [day]).join(run.typed_roster.select("student_id", "campus_id"), "student_id")
    found = _persist(spark, outcomes.intervention_outcomes(scored, *run.lines_with_id, day), "intervention_outcomes")
    _persist(spark, outcomes.intervention_rates(found), "intervention_rates")
    return found


def weight_recalibration(
    spark: SparkSession, tables_dir: str, train_day: dt.date = dt.date(2026, 5, 11), test_day: dt.date = dt.date(2026, 5, 18)
) -> DataFrame:
    """Component weights that best foretold a week without attendance, tried on a later week."""
    from tidewatch.plans import history

    run, days = _run(spark, tables_dir), [train_day, test_day]
    known = history.snapshot_components(run, days).join(
        outcomes.following_week(run.lines_with_id[0], days), ["student_id", "snapshot_date"], "left"
    )
    rated = stash(known.select("snapshot_date", *calibration.COMPONENTS, F.col("active_days").isNull().alias("inactive")), "components")
    on = lambda day: rated.where(F.col("snapshot_date") == F.lit(day))
    return calibration.recalibrate(on(train_day), on(test_day), run.params)


def disengagement_forecast(spark: SparkSession, tables_dir: str, day: dt.date = dt.date(2026, 5, 18)) -> DataFrame:
    """How likely each student is to stay away in the week from `day` on, beside the risk score."""
    from tidewatch.plans import history

    return history.disengagement_forecast(_run(spark, tables_dir), day)


def campus_weekly_engagement(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = _run(spark, tables_dir)
    return reports.campus_weekly_engagement(run.lines_with_id[0], run.typed_roster)


def tier_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    from tidewatch.plans import history

    snaps = history.daily_risk_snapshots(
        spark, tables_dir, [dt.date(2026, 5, 18), dt.date(2026, 5, 25)], output_dir(spark, "transition_snapshots")
    )
    return history.tier_transitions(snaps, dt.date(2026, 5, 18), dt.date(2026, 5, 25))


# ------------------------------------------------------------------------ incremental and streaming


def roster_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Student dimension after an initial load and a twice-merged delta."""
    from tidewatch.plans import incremental

    store = run_dir(spark, "student_dimension")
    return incremental.roster_merge(spark, read_raw_inputs(spark, tables_dir).roster, store)


def profile_incremental_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored profile refreshed step by step, with a stop and a restart half way."""
    from tidewatch.plans import incremental

    store = run_dir(spark, "profile_refresh")
    incremental.refresh_profile(spark, tables_dir, store, stop_after=2)
    incremental.refresh_profile(spark, tables_dir, store)
    incremental.refresh_profile(spark, tables_dir, store)  # nothing left: changes nothing
    return incremental.stored_profile(spark, store)


def _arrival_waves(spark: SparkSession, table: DataFrame, landing: str):
    """Stage the lines as two waves of arriving files split at the middle load time."""
    from tidewatch.streaming.landing import stage_arrivals

    lo, hi = table.agg(F.min("loaded_at"), F.max("loaded_at")).first()
    mid = lo + (hi - lo) / 2 if lo is not None else None
    yield lambda: stage_arrivals(table, landing, before=mid)
    yield lambda: stage_arrivals(table, landing, after=mid)


def activity_stream_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Totals maintained by a streaming query over metric lines arriving in two waves,
    restarted from its checkpoint between them."""
    from tidewatch.streaming import activity_totals as stream

    base = run_dir(spark, "activity_stream")
    lines = read_raw_inputs(spark, tables_dir).metrics
    landing, table, ckpt = base + "/landing", base + "/totals", base + "/checkpoint"
    for stage in _arrival_waves(spark, lines, landing):
        stage()
        stream.totals_query(spark, landing, lines.schema, table, ckpt).awaitTermination()
    return stream.read_totals(spark, table)


def note_stream_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest notes maintained by a streaming query over note lines arriving in two
    waves, restarted from its checkpoint between them."""
    from tidewatch.streaming import latest_note as stream

    base = run_dir(spark, "note_stream")
    lines = read_raw_inputs(spark, tables_dir).notes
    landing, table, ckpt = base + "/landing", base + "/latest", base + "/checkpoint"
    for stage in _arrival_waves(spark, lines, landing):
        stage()
        stream.latest_note_query(spark, landing, lines.schema, table, ckpt).awaitTermination()
    return stream.read_latest_notes(spark, table)


def absence_alerts(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Alerts for students absent for a week, raised by a streaming query over metric lines
    arriving in two waves, restarted from its checkpoint between them."""
    from tidewatch.streaming import absence as stream

    base = run_dir(spark, "absence_stream")
    lines = read_raw_inputs(spark, tables_dir).metrics
    landing, table, ckpt = base + "/landing", base + "/alerts", base + "/checkpoint"
    for stage in _arrival_waves(spark, lines, landing):
        stage()
        stream.absence_query(spark, landing, lines.schema, table, ckpt).awaitTermination()
    return stream.read_alerts(spark, table, _run(spark, tables_dir).typed_roster, as_of)
