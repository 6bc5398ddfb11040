"""What came after: attendance that followed a score, and checks of drafted texts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewatch.config import AT_RISK_TIERS, TIERS


def active_days(typed_metrics: DataFrame) -> DataFrame:
    """The different (student_id, metric_date) with minutes above zero."""
    active = (F.col("session_attended_min") > 0) & F.col("metric_date").isNotNull()
    return typed_metrics.where(active).select("student_id", "metric_date").distinct()


def _within(column: str, day: Column | dt.date, first: int, last: int) -> Column:
    day = day if isinstance(day, Column) else F.lit(day)
    return F.col(column).between(F.date_add(day, first), F.date_add(day, last))


def following_week(typed_metrics: DataFrame, days: list[dt.date]) -> DataFrame:
    """Per (student_id, snapshot_date): the active days in the seven from that date on;
    students without any have no row.

    A week is a number with a bit per active day, so repeated lines are merged where they are
    read and a student is one small row.
    """
    days = sorted(set(days))
    bit = lambda d: F.when(_within("metric_date", d, 0, 6), F.call_function("shiftleft", F.lit(1), F.datediff("metric_date", F.lit(d))))
    active = typed_metrics.where((F.col("session_attended_min") > 0) & _within("metric_date", days[0], 0, (days[-1] - days[0]).days + 6))
    weeks = active.groupBy("student_id").agg(*[F.bit_or(bit(d)).alias(f"_{i}") for i, d in enumerate(days)])
    per_day = F.array(*[F.struct(F.lit(d).alias("snapshot_date"), F.bit_count(f"_{i}").cast("long").alias("active_days")) for i, d in enumerate(days)])
    return weeks.select("student_id", F.inline(per_day)).where(F.col("active_days") > 0)


def risk_backtest(snapshots: DataFrame, typed_metrics: DataFrame, days: list[dt.date]) -> DataFrame:
    """Per snapshot day and tier: students, and how many of them did not attend at all in
    the week that followed. A tier without students has a row too."""
    known = snapshots.join(following_week(typed_metrics, days), ["student_id", "snapshot_date"], "left")
    found = known.groupBy("snapshot_date", "risk_level").agg(
        F.count(F.lit(1)).alias("students"),
        F.count_if(F.col("active_days").isNull()).alias("inactive"),
        F.avg(F.coalesce("active_days", F.lit(0))).alias("avg_active_days"),
    )
    every = snapshots.sparkSession.createDataFrame(
        [(day, tier) for day in days for tier in TIERS], "snapshot_date date, risk_level string"
    )
    none = F.lit(0).cast("long")
    return every.join(found, ["snapshot_date", "risk_level"], "left").select(
        "snapshot_date",
        "risk_level",
        F.coalesce("students", none).alias("students"),
        F.coalesce("inactive", none).alias("inactive"),
        (F.col("inactive") / F.col("students")).alias("inactive_share"),
        "avg_active_days",
    )


def intervention_outcomes(scored: DataFrame, typed_metrics: DataFrame, typed_notes: DataFrame, day: dt.date) -> DataFrame:
    """Students at risk on `day`: whether a note was written about them in the week from
    then on, and their active days in the week before `day` and in the week after that one."""
    notes = typed_notes.where(_within("note_date", day, 0, 6)).select("student_id").distinct()
    attended = active_days(typed_metrics.where(_within("metric_date", day, -7, 13))).groupBy("student_id").agg(
        F.count_if(_within("metric_date", day, -7, -1)).alias("days_before"),
        F.count_if(_within("metric_date", day, 7, 13)).alias("days_after"),
    )
    flagged = scored.where(F.col("risk_level").isin(*AT_RISK_TIERS))
    known = flagged.join(notes.withColumn("contacted", F.lit(True)), "student_id", "left").join(attended, "student_id", "left")
    none = F.lit(0).cast("long")
    return known.select(
        "student_id",
        "campus_id",
        "risk_score",
        "risk_level",
        F.coalesce("contacted", F.lit(False)).alias("contacted"),
        F.coalesce("days_before", none).alias("days_before"),
        F.coalesce("days_after", none).alias("days_after"),
    ).withColumn("re_engaged", F.col("days_after") > F.col("days_before"))


def intervention_rates(outcomes: DataFrame) -> DataFrame:
    """Per campus: students at risk, those contacted, and their share."""
    rates = outcomes.groupBy("campus_id").agg(F.count(F.lit(1)).alias("at_risk"), F.count_if("contacted").alias("contacted"))
    return rates.withColumn("intervention_rate", F.col("contacted") / F.col("at_risk"))


# How a message would speak of a risk score, in the languages that parents are written to.
RISK_SCORE_PATTERN = r"(?iu)risk[\s-]*(score|level|rating)|score\s+de\s+risque|(درجة|مستوى|نسبة)\s+(الخطر|المخاطر|الخطورة)"
MESSAGE_WORD_LIMIT = 100
SUMMARY_SENTENCES = 2


def review_messages(routed: DataFrame) -> DataFrame:
    """Generated texts measured against the rules of the request: a parent message below
    100 words that names no risk score, and a summary of two sentences."""
    message = F.coalesce("whatsapp_message", F.lit(""))
    pieces = F.split(F.coalesce("facilitator_summary", F.lit("")), r"(?U)[.!?؟]+(?=\s|\z)")
    measured = routed.where(F.col("generated_by") == "llm").select(
        "batch_id",
        "student_id",
        F.regexp_count(message, F.lit(r"(?U)\S+")).cast("long").alias("words"),
        F.size(F.filter(pieces, lambda s: s.rlike(r"[\p{L}\p{Nd}]"))).cast("long").alias("sentences"),
        message.rlike(RISK_SCORE_PATTERN).alias("mentions_score"),
        "facilitator_summary",
        "whatsapp_message",
    )
    passed = (
        F.col("words").between(1, MESSAGE_WORD_LIMIT - 1) & (F.col("sentences") == SUMMARY_SENTENCES) & ~F.col("mentions_score")
    )
    return measured.withColumn("passed", passed)
