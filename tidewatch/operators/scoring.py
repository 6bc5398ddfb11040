"""Explainable risk score: four components on a 0..100 scale, weighted and tiered.

Every step is a column expression (the trend included: array slices and a JVM lambda
fold), so scoring is a single narrow projection inside whole-stage code generation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewatch.config import DEFAULT_AS_OF, RECOMMENDED_ACTIONS, ScoringParams
from tidewatch.functions import clamp
from tidewatch.operators.activity import END_COLUMNS

SCORE_COLUMNS = (
    "attendance_rate",
    "avg_practice_questions",
    "days_since_last_note",
    "attendance_component",
    "practice_component",
    "trend_component",
    "notes_component",
    "risk_score",
    "trend_direction",
    "risk_level",
    "recommended_action",
)


def _mean(arr: Column, n: Column) -> Column:
    return F.aggregate(arr, F.lit(0.0), lambda acc, x: acc + x) / n


def trend(series: Column, p: ScoringParams = ScoringParams()) -> tuple[Column, Column]:
    """(component, direction) from a positional minutes series.

    Head = mean of the first min(head, n) values, tail = mean of the last `tail` values;
    fewer than `tail` values (or no series) is neutral.
    """
    n = F.size(series)
    enough = series.isNotNull() & (n >= p.trend_tail)
    hn = F.least(n, F.lit(p.trend_head))
    head = _mean(F.slice(series, F.lit(1), hn), hn)
    tail = _mean(F.slice(series, F.lit(-p.trend_tail), F.lit(p.trend_tail)), F.lit(p.trend_tail))
    return trend_from_means(enough, head, tail, p)


def trend_from_ends(lines: Column, head: Column, tail: Column, p: ScoringParams = ScoringParams()) -> tuple[Column, Column]:
    """(component, direction) from the number of lines and the first and last minutes."""
    enough = F.coalesce(lines, F.lit(0)) >= p.trend_tail
    return trend_from_means(enough, _mean(head, F.nullif(F.size(head), F.lit(0))), _mean(tail, F.lit(p.trend_tail)), p)


def trend_from_means(enough: Column, head: Column, tail: Column, p: ScoringParams = ScoringParams()) -> tuple[Column, Column]:
    """(component, direction) from the head and tail means; `enough` is false when the
    series is missing or shorter than the tail."""
    component = (
        F.when(~enough, F.lit(p.neutral_trend))
        .when(tail < head, F.lit(100.0))
        .otherwise(F.lit(0.0))
    )
    direction = (
        F.when(~enough, F.lit("stable"))
        .when(tail < head, F.lit("declining"))
        .when(tail > head, F.lit("improving"))
        .otherwise(F.lit("stable"))
    )
    return component, direction


def note_age(latest_note_date: Column, as_of: dt.date | Column, p: ScoringParams = ScoringParams()) -> Column:
    days = F.datediff(as_of if isinstance(as_of, Column) else F.lit(as_of), latest_note_date).cast("double")
    return clamp(F.coalesce(days, F.lit(float(p.note_age_cap))), 0.0, float(p.note_age_cap))


def risk_level(score: Column, p: ScoringParams = ScoringParams()) -> Column:
    return (
        F.when(score >= p.critical_floor, F.lit("CRITICAL"))
        .when(score >= p.high_floor, F.lit("HIGH"))
        .when(score >= p.medium_floor, F.lit("MEDIUM"))
        .otherwise(F.lit("LOW"))
    )


def recommended_action(level: Column) -> Column:
    expr = None
    for tier, action in RECOMMENDED_ACTIONS.items():
        expr = (F.when if expr is None else expr.when)(level == tier, F.lit(action))
    return expr


def weighted_score(attendance: Column, practice: Column, trend: Column, notes: Column) -> Column:
    """The risk score of the four component columns under the given weights."""
    raw = (
        F.col("attendance_component") * attendance
        + F.col("practice_component") * practice
        + F.col("trend_component") * trend
        + F.col("notes_component") * notes
    )
    # Two decimals the way NumPy rounds: scale, round half to even, unscale.
    return clamp(F.rint(raw * F.lit(100.0)) / F.lit(100.0), 0.0, 100.0)


def score_from_ends(profile: DataFrame, as_of: dt.date | Column = DEFAULT_AS_OF, p: ScoringParams = ScoringParams()) -> DataFrame:
    """`score_students` for a profile that holds the ends of each series (`scoring_profile`)."""
    ends = [F.col(c) for c in END_COLUMNS]
    return score_students(profile, as_of, p, trend_parts=trend_from_ends(*ends, p)).drop(*END_COLUMNS)


def score_students(
    profile: DataFrame,
    as_of: dt.date | Column = DEFAULT_AS_OF,
    p: ScoringParams = ScoringParams(),
    trend_parts: tuple[Column, Column] | None = None,
) -> DataFrame:
    """Add the eleven score columns to a profile; other columns are left as they are.

    `as_of` may be a date or a date column (one clock per row). `trend_parts`, if given,
    is (component, direction) computed elsewhere, for profiles that carry the head and
    tail means instead of the full series.
    """
    w = float(p.window_days)
    days = F.col("attendance_days")
    q = F.col("practice_total_q")
    trend_c, trend_dir = trend_parts if trend_parts is not None else trend(F.col("daily_session_series"), p)
    staged = profile.withColumns(
        {
            "attendance_rate": days / F.lit(w),
            "avg_practice_questions": q / F.lit(w),
            "days_since_last_note": note_age(F.col("latest_note_date"), as_of, p),
            "attendance_component": clamp((F.lit(1.0) - days / F.lit(w)) * F.lit(100.0), 0.0, 100.0),
            "practice_component": clamp(
                F.greatest(F.lit(1.0) - (q / F.lit(w)) / F.lit(p.practice_target), F.lit(0.0)) * F.lit(100.0),
                0.0,
                100.0,
            ),
            "trend_component": trend_c,
            "trend_direction": trend_dir,
        }
    )
    staged = staged.withColumn(
        "notes_component",
        clamp(F.col("days_since_last_note") / F.lit(float(p.note_age_cap)) * F.lit(100.0), 0.0, 100.0),
    )
    weights = map(F.lit, (p.w_attendance, p.w_practice, p.w_trend, p.w_notes))
    staged = staged.withColumn("risk_score", weighted_score(*weights))
    staged = staged.withColumn("risk_level", risk_level(F.col("risk_score"), p))
    staged = staged.withColumn("recommended_action", recommended_action(F.col("risk_level")))
    rest = [c for c in profile.columns if c not in SCORE_COLUMNS]
    return staged.select(*rest, *SCORE_COLUMNS)
