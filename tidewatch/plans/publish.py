"""Deliverables of a run: outbox, dashboard records, campus lists, reports and run log.

`publish_outputs` writes every deliverable from one enriched table. The enriched table is
written once first (a table in the shared folder), so each output is a cheap scan of it
rather than a re-run of cleaning and scoring -- and so the lineage stays short.
"""

from __future__ import annotations

import datetime as dt
import os
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.config import AT_RISK_TIERS
from tidewatch.functions import format_fixed
from tidewatch.operators import ranking, reports
from tidewatch.sources import sinks

OUTBOX_COLUMNS = (
    "student_id",
    "student_name",
    "parent_phone",
    "facilitator_email",
    "campus_id",
    "risk_level",
    "whatsapp_message",
    "generated_by",
)

DASHBOARD_COLUMNS = (
    "student_id",
    "student_name",
    "campus_id",
    "risk_score",
    "risk_level",
    "attendance_rate",
    "avg_practice_questions",
    "trend_direction",
    "days_since_last_note",
    "facilitator_summary",
    "whatsapp_message",
    "generated_by",
    "attendance_component",
    "practice_component",
    "trend_component",
    "notes_component",
)


def message_outbox(enriched: DataFrame) -> DataFrame:
    """CRITICAL and HIGH students with parent contact and message, values as stored."""
    return enriched.where(F.col("risk_level").isin(*AT_RISK_TIERS)).select(*OUTBOX_COLUMNS)


def score_breakdown(enriched: DataFrame) -> DataFrame:
    """Dashboard figures as display text, with default text for missing values."""

    def text(c: str, decimals: int, missing: str, suffix: str = "", scale: float = 1.0):
        x = F.col(c) * F.lit(scale) if scale != 1.0 else F.col(c)
        return F.when(F.col(c).isNull(), F.lit(missing)).otherwise(F.concat(format_fixed(x, decimals), F.lit(suffix)))

    dash = "—"
    return enriched.select(
        "student_id",
        text("risk_score", 1, "").alias("score_text"),
        text("risk_score", 2, dash).alias("total_score_text"),
        text("attendance_rate", 1, "", "%", 100.0).alias("attendance_text"),
        text("attendance_component", 1, dash).alias("attendance_component_text"),
        text("practice_component", 1, dash).alias("practice_component_text"),
        text("trend_component", 1, dash).alias("trend_component_text"),
        text("notes_component", 1, dash).alias("notes_component_text"),
        F.coalesce(F.col("facilitator_summary"), F.lit("(No facilitator summary available)")).alias(
            "facilitator_summary"
        ),
        F.coalesce(F.col("whatsapp_message"), F.lit("(No WhatsApp message available)")).alias("whatsapp_message"),
        F.coalesce(F.col("generated_by"), F.lit("")).alias("generated_by"),
    )


def run_log(run, enriched: DataFrame, started: dt.datetime, usage: DataFrame | None = None, errors=None) -> DataFrame:
    """One-row run log: counts only, no student IDs or raw values."""
    usage = usage if usage is not None else run.usage_without_model(enriched)
    return reports.run_summary(started, run.typed_roster, usage, run.quality_summary, errors)


def write_outbox(enriched: DataFrame, path: str) -> DataFrame:
    sinks.write_csv(message_outbox(enriched), path)
    return sinks.read_csv_text(enriched.sparkSession, path, OUTBOX_COLUMNS)


def write_campus_lists(enriched: DataFrame, path: str) -> DataFrame:
    ranked = ranking.campus_priority_list(enriched).select(*ranking.CAMPUS_COLUMNS)
    sinks.write_campus_outputs(ranked, path)
    return sinks.read_campus_outputs(enriched.sparkSession, path)


def write_dashboard(enriched: DataFrame, path: str) -> DataFrame:
    sinks.write_text_records(sinks.dashboard_records(enriched, DASHBOARD_COLUMNS), path)
    return sinks.read_text_records(enriched.sparkSession, path)


def write_run_log(log: DataFrame, path: str) -> DataFrame:
    sinks.write_json(log, path)
    return sinks.read_json(log.sparkSession, path, reports.RUN_LOG_SCHEMA)


def publish_outputs(
    run,
    enriched: DataFrame,
    out_dir: str,
    started: dt.datetime,
    usage: DataFrame | None = None,
    parallel_writes: int = 4,
    quality: DataFrame | None = None,
    materialize: bool = True,
) -> DataFrame:
    """Write every deliverable of a run and report each with its rows as read back.

    `enriched` must carry `_ord` (the surviving roster line) for tie-breaking; `quality`
    is the quality summary if already computed (else it is derived from the run). With
    `materialize` the enriched table is written first so every output scans it; pass False
    when it is already a cheap projection of a written table.
    """
    spark: SparkSession = enriched.sparkSession
    base = sinks.write_table(enriched, os.path.join(out_dir, "enriched")) if materialize else enriched
    usage = usage if usage is not None else run.usage_without_model(base)

    def at(name: str) -> str:
        return os.path.join(out_dir, name)

    writers = {
        "priority_list": lambda: sinks.write_table(
            ranking.priority_list(base).select(*ranking.PRIORITY_COLUMNS), at("priority_list")
        ),
        "campus_sink": lambda: write_campus_lists(base, at("campus")),
        "outbox_csv_sink": lambda: write_outbox(base, at("outbox")),
        "dashboard_json_sink": lambda: write_dashboard(base, at("dashboard")),
        "tier_distribution": lambda: sinks.write_table(reports.tier_distribution(base), at("tier_distribution")),
        "campus_summary": lambda: sinks.write_table(reports.campus_summary(base), at("campus_summary")),
        "top_at_risk": lambda: sinks.write_table(ranking.top_at_risk(base), at("top_at_risk")),
        "tier_exemplars": lambda: sinks.write_table(ranking.tier_exemplars(base), at("tier_exemplars")),
        "quality_summary": lambda: sinks.write_table(
            quality if quality is not None else run.quality_summary, at("quality_summary")
        ),
    }
    # The outputs are independent scans of the written enriched table: submit them as
    # concurrent Spark jobs so small outputs do not wait for each other.
    with ThreadPoolExecutor(max_workers=parallel_writes) as pool:
        futures = {name: pool.submit(fn) for name, fn in writers.items()}
        written: dict[str, DataFrame] = {name: f.result() for name, f in futures.items()}
    log = reports.run_summary(started, base, usage, written["quality_summary"])
    written["run_log_sink"] = write_run_log(log, at("run_log"))
    counts = None
    for name, df in written.items():
        c = df.agg(F.count(F.lit(1)).cast("long").alias("rows")).select(F.lit(name).alias("output"), "rows")
        counts = c if counts is None else counts.unionByName(c)
    return counts
