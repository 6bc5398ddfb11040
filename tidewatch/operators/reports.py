"""Summary tables of a run: tier mix, campus coverage, headline figures, quality counts.

All are hash aggregates with partial (map-side) and final phases; fixed-shape reports
(four tiers, five event types) left-join a literal frame so empty groups show as 0.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewatch.config import QUALITY_REMEDIES, TIERS
from tidewatch.functions import path_key, round_half_even
from tidewatch.operators.sequence import number_sorted


def _critical():
    return F.count_if(F.col("risk_level") == "CRITICAL").cast("long")


def _high():
    return F.count_if(F.col("risk_level") == "HIGH").cast("long")


def _coverage(total, critical, high):
    pct = (critical + high).cast("double") / total.cast("double") * F.lit(100.0)
    return F.when(total > 0, round_half_even(pct, 1)).otherwise(F.lit(0.0))


def tier_distribution(scored: DataFrame) -> DataFrame:
    """Four rows, CRITICAL..LOW: students per tier and their percent of all students."""
    spark = scored.sparkSession
    tiers = spark.createDataFrame([(t, i) for i, t in enumerate(TIERS)], "risk_level string, _i int")
    counts = scored.groupBy("risk_level").agg(F.count(F.lit(1)).alias("students"))
    j = tiers.join(counts, "risk_level", "left").withColumn(
        "students", F.coalesce(F.col("students"), F.lit(0)).cast("long")
    )
    total = F.sum("students").over(Window.partitionBy())  # four rows
    return j.select(
        "risk_level",
        "students",
        F.when(total > 0, F.col("students") / total * F.lit(100.0)).otherwise(F.lit(0.0)).alias("percent"),
        "_i",
    ).orderBy("_i").drop("_i")


def campus_summary(scored: DataFrame) -> DataFrame:
    """Per non-null campus: students, CRITICAL, HIGH and percent at risk (one decimal)."""
    agg = scored.where(F.col("campus_id").isNotNull()).groupBy("campus_id").agg(
        F.count(F.lit(1)).alias("total"), _critical().alias("critical"), _high().alias("high")
    )
    return agg.select(
        "campus_id",
        F.col("total").cast("long"),
        "critical",
        "high",
        _coverage(F.col("total"), F.col("critical"), F.col("high")).alias("coverage"),
    )


def overall_kpis(scored: DataFrame) -> DataFrame:
    """One row: students, CRITICAL, HIGH, percent at risk and distinct campuses."""
    agg = scored.agg(
        F.count(F.lit(1)).cast("long").alias("total"),
        _critical().alias("critical"),
        _high().alias("high"),
        F.count_distinct(F.col("campus_id")).cast("long").alias("campuses"),
    )
    return agg.select(
        "total",
        F.coalesce(F.col("critical"), F.lit(0)).cast("long").alias("critical"),
        F.coalesce(F.col("high"), F.lit(0)).cast("long").alias("high"),
        _coverage(F.col("total"), F.coalesce(F.col("critical"), F.lit(0)), F.coalesce(F.col("high"), F.lit(0))).alias(
            "coverage"
        ),
        "campuses",
    )


def campus_list(roster: DataFrame) -> DataFrame:
    """Distinct non-null campuses with their position in code-point order."""
    campuses = roster.where(F.col("campus_id").isNotNull()).select("campus_id").distinct()
    return number_sorted(campuses, [F.col("campus_id").asc()], out="position").select("position", "campus_id")


def campus_path_keys(campuses: DataFrame) -> DataFrame:
    return campuses.select("campus_id", path_key("campus_id").alias("path_key"))


def quality_summary(events: DataFrame) -> DataFrame:
    """Five rows: event count per type with the remedy applied (0 if none)."""
    spark = events.sparkSession
    types = spark.createDataFrame(
        [(t, r, i) for i, (t, r) in enumerate(QUALITY_REMEDIES)], "type string, remedy string, _i int"
    )
    counts = events.groupBy("type").agg(F.count(F.lit(1)).alias("events"))
    return (
        types.join(counts, "type", "left")
        .select("type", F.coalesce(F.col("events"), F.lit(0)).cast("long").alias("events"), "remedy", "_i")
        .orderBy("_i")
        .drop("_i")
    )


RUN_LOG_SCHEMA = T.StructType(
    [
        T.StructField("run_timestamp", T.TimestampType()),
        T.StructField("students_processed", T.LongType()),
        T.StructField("api_calls_made", T.LongType()),
        T.StructField(
            "tokens_used",
            T.StructType([T.StructField("input", T.LongType()), T.StructField("output", T.LongType())]),
        ),
        T.StructField("errors_encountered", T.ArrayType(T.StringType())),
        T.StructField("fallbacks_triggered", T.LongType()),
        T.StructField(
            "data_quality_warnings",
            T.ArrayType(T.StructType([T.StructField("type", T.StringType()), T.StructField("events", T.LongType())])),
        ),
    ]
)


def run_summary(
    run_timestamp: dt.datetime,
    students: DataFrame,
    usage: DataFrame,
    quality: DataFrame,
    errors: list[str] | None = None,
) -> DataFrame:
    """One-row run log (no student IDs or raw values): the usage row plus scalar subqueries.

    `students` has one row per profiled student; `usage` is one row with api_calls_made,
    input_tokens, output_tokens, fallbacks_triggered; `quality` is the quality summary.
    """
    n = students.agg(F.count(F.lit(1)).cast("long")).scalar()
    order = F.create_map(*[x for i, (t, _) in enumerate(QUALITY_REMEDIES) for x in (F.lit(t), F.lit(i))])
    # Five rows at most: one per event type.
    ordered = F.sort_array(F.collect_list(F.struct(order[F.col("type")].alias("_i"), F.col("type"), F.col("events"))))
    q = quality.agg(
        F.transform(ordered, lambda x: F.struct(x["type"].alias("type"), x["events"].cast("long").alias("events")))
    ).scalar()
    errs = F.array(*[F.lit(e) for e in (errors or [])]).cast("array<string>")
    return usage.select(
        F.lit(run_timestamp).cast("timestamp").alias("run_timestamp"),
        n.alias("students_processed"),
        F.col("api_calls_made").cast("long"),
        F.struct(F.col("input_tokens").cast("long").alias("input"), F.col("output_tokens").cast("long").alias("output")).alias(
            "tokens_used"
        ),
        errs.alias("errors_encountered"),
        F.col("fallbacks_triggered").cast("long"),
        q.alias("data_quality_warnings"),
    )


def model_call_plan(batches: DataFrame) -> DataFrame:
    """Per campus group: at-risk counts and the number of requests a run will make."""
    return batches.groupBy("campus_id").agg(
        _critical().alias("critical"),
        _high().alias("high"),
        F.count_distinct("batch_no").cast("long").alias("requests"),
    )


def facilitator_digest(campus_ranked: DataFrame) -> DataFrame:
    """Per facilitator address: at-risk counts and student IDs in campus, then rank, order."""
    at_risk = campus_ranked.where(
        F.col("risk_level").isin("CRITICAL", "HIGH") & F.col("facilitator_email").isNotNull()
    )
    line = F.struct(F.col("campus_id"), F.col("rank"), F.col("student_id"))
    agg = at_risk.groupBy("facilitator_email").agg(
        _critical().alias("critical"), _high().alias("high"), F.sort_array(F.collect_list(line)).alias("_s")
    )
    return agg.select(
        "facilitator_email", "critical", "high", F.transform("_s", lambda x: x["student_id"]).alias("student_ids")
    )


def campus_daily_engagement(typed_metrics: DataFrame, roster: DataFrame) -> DataFrame:
    """Per (campus, activity day): active students, total minutes and total questions."""
    dated = typed_metrics.where(F.col("metric_date").isNotNull()).select(
        "student_id", "metric_date", "session_attended_min", "practice_questions"
    )
    # Reduce lines to one row per (student, day) before the roster join.
    per_day = dated.groupBy("student_id", "metric_date").agg(
        F.sum("session_attended_min").alias("m"),
        F.sum("practice_questions").alias("q"),
        F.max(F.col("session_attended_min") > 0).alias("active"),
    )
    campuses = roster.where(F.col("campus_id").isNotNull()).select("student_id", "campus_id")
    j = per_day.join(campuses, "student_id", "inner")
    return j.groupBy("campus_id", "metric_date").agg(
        F.count_if(F.col("active")).cast("long").alias("active_students"),
        F.sum("m").cast("double").alias("total_minutes"),
        F.sum("q").cast("double").alias("total_questions"),
    )


def approx_campus_active_students(typed_metrics: DataFrame, roster: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per campus: approximate distinct students with any minutes > 0 (HyperLogLog++)."""
    active = typed_metrics.where(F.col("session_attended_min") > 0).select("student_id")
    # Students are deduplicated per partition before the join; the sketch merges per campus.
    active = active.groupBy("student_id").agg(F.lit(1).alias("_a")).drop("_a")
    campuses = roster.where(F.col("campus_id").isNotNull()).select("student_id", "campus_id")
    j = active.join(campuses, "student_id", "inner")
    return j.groupBy("campus_id").agg(
        F.greatest(F.approx_count_distinct("student_id", rsd), F.lit(1)).cast("long").alias("active_students")
    )


def approx_score_quantiles(scored: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per campus: exact student count, approximate median and 90th percentile of score."""
    agg = scored.where(F.col("campus_id").isNotNull()).groupBy("campus_id").agg(
        F.count(F.lit(1)).cast("long").alias("students"),
        F.percentile_approx("risk_score", [0.5, 0.9], accuracy).alias("_q"),
    )
    return agg.select("campus_id", "students", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


def campus_weekly_engagement(typed_metrics: DataFrame, roster: DataFrame) -> DataFrame:
    """Per campus and ISO week (Monday start): active students, minutes and questions, and
    the change in active students from the week before (null when the campus had none then)."""
    dated = typed_metrics.where(F.col("metric_date").isNotNull()).select(
        "student_id",
        F.date_trunc("week", F.col("metric_date")).cast("date").alias("week_start"),
        "session_attended_min",
        "practice_questions",
    )
    per_student = dated.groupBy("student_id", "week_start").agg(
        F.sum("session_attended_min").alias("m"),
        F.sum("practice_questions").alias("q"),
        F.max(F.col("session_attended_min") > 0).alias("active"),
    )
    campuses = roster.where(F.col("campus_id").isNotNull()).select("student_id", "campus_id")
    weekly = per_student.join(campuses, "student_id", "inner").groupBy("campus_id", "week_start").agg(
        F.count_if(F.col("active")).cast("long").alias("active_students"),
        F.sum("m").cast("double").alias("total_minutes"),
        F.sum("q").cast("double").alias("total_questions"),
    )
    # A campus has a few dozen weeks at most: a window per campus is small.
    w = Window.partitionBy("campus_id").orderBy("week_start")
    follows = F.datediff("week_start", F.lag("week_start").over(w)) == 7
    change = F.col("active_students") - F.lag("active_students").over(w)
    return weekly.withColumn("active_change", F.when(follows, change).cast("long"))


def facilitator_workload(merged: DataFrame, batches: DataFrame) -> DataFrame:
    """Per facilitator address: at-risk students, request batches their students fall in,
    and how many drafted messages came from the model versus templates."""
    at_risk = merged.where(F.col("risk_level").isin("CRITICAL", "HIGH") & F.col("facilitator_email").isNotNull())
    b = batches.select("student_id", F.col("campus_id").alias("_batch_campus"), "batch_no")
    j = at_risk.select("student_id", "facilitator_email", "generated_by").join(b, "student_id", "left")
    return j.groupBy("facilitator_email").agg(
        F.count(F.lit(1)).cast("long").alias("at_risk_students"),
        F.count_distinct(F.coalesce(F.col("_batch_campus"), F.lit("")), F.col("batch_no")).cast("long").alias("batches"),
        F.count_if(F.col("generated_by") == "llm").cast("long").alias("generated_messages"),
        F.count_if(F.col("generated_by") == "template").cast("long").alias("template_messages"),
    )
