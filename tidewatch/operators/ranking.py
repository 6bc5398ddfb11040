"""Rankings of scored students: global and per-campus priority lists, top-k, batches.

Ranks are dense (1..n, no shared values): score descending, then the surviving roster
line (`_ord`) ascending. They are computed with `number_rows`, so neither the whole table
nor the largest campus is sorted inside one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.config import AT_RISK_TIERS, TIERS
from tidewatch.operators.sequence import number_rows

PRIORITY_COLUMNS = (
    "rank",
    "student_id",
    "student_name",
    "campus_id",
    "facilitator_email",
    "risk_score",
    "risk_level",
    "attendance_rate",
    "avg_practice_questions",
    "trend_direction",
    "days_since_last_note",
    "recommended_action",
)
MESSAGE_COLUMNS = ("facilitator_summary", "whatsapp_message", "generated_by")
CAMPUS_COLUMNS = (*PRIORITY_COLUMNS, *MESSAGE_COLUMNS)
TOP_COLUMNS = ("rank", "student_id", "student_name", "campus_id", "risk_score", "risk_level")


def priority_list(scored: DataFrame) -> DataFrame:
    """All students numbered 1..N by risk score (highest first)."""
    base = scored.select(*PRIORITY_COLUMNS[1:], "_ord")
    ranked = number_rows(base, keys=[("risk_score", True)], tiebreak="_ord", out="rank")
    return ranked.select(*PRIORITY_COLUMNS, "_ord")


def mask_messages(df: DataFrame) -> DataFrame:
    """Null the drafted-text columns outside CRITICAL and HIGH (idempotent)."""
    at_risk = F.col("risk_level").isin(*AT_RISK_TIERS)
    cols = [c for c in ("facilitator_summary", "whatsapp_message", "generated_by") if c in df.columns]
    return df.withColumns({c: F.when(at_risk, F.col(c)) for c in cols})


def campus_priority_list(enriched: DataFrame) -> DataFrame:
    """Per non-null campus, students numbered 1..n by score, drafted text only if at risk."""
    with_campus = mask_messages(enriched.where(F.col("campus_id").isNotNull())).select(*CAMPUS_COLUMNS[1:], "_ord")
    ranked = number_rows(
        with_campus, keys=[("risk_score", True)], tiebreak="_ord", partition_by=["campus_id"], out="rank"
    )
    return ranked.select(*CAMPUS_COLUMNS, "_ord")


def top_at_risk(scored: DataFrame, k: int = 10) -> DataFrame:
    """The k highest scores in priority order (a top-k, not a full sort)."""
    top = scored.orderBy(F.col("risk_score").desc_nulls_last(), F.col("_ord").asc()).limit(k)
    # At most k rows reach this window.
    from pyspark.sql import Window

    w = Window.orderBy(F.col("risk_score").desc_nulls_last(), F.col("_ord").asc())
    return top.select(F.row_number().over(w).cast("long").alias("rank"), *TOP_COLUMNS[1:])


EXEMPLAR_COLUMNS = (
    "risk_level",
    "student_id",
    "student_name",
    "campus_id",
    "risk_score",
    "attendance_rate",
    "avg_practice_questions",
    "trend_direction",
    "days_since_last_note",
    "facilitator_summary",
    "recommended_action",
)


def tier_exemplars(enriched: DataFrame) -> DataFrame:
    """Top scorer of each non-empty tier; null texts shown as 'N/A'."""
    payload = F.struct(*[F.col(c) for c in EXEMPLAR_COLUMNS[1:]])
    # Smallest (-score, _ord) = first in priority order; a partial aggregate per tier.
    key = F.struct((-F.col("risk_score")).alias("s"), F.col("_ord"))
    agg = enriched.groupBy("risk_level").agg(F.min_by(payload, key).alias("_top"))
    na = ("student_name", "campus_id", "facilitator_summary", "recommended_action")
    return agg.select(
        "risk_level",
        *[
            (F.coalesce(F.col(f"_top.{c}"), F.lit("N/A")) if c in na else F.col(f"_top.{c}")).alias(c)
            for c in EXEMPLAR_COLUMNS[1:]
        ],
    )


def search_students(
    scored: DataFrame,
    campus: str | None = None,
    tier: str | None = None,
    query: str | None = None,
) -> DataFrame:
    """Students passing every given filter, renumbered 1..n by score (null score as 0)."""
    cond = F.lit(True)
    if campus is not None:
        cond = cond & (F.col("campus_id") == F.lit(campus))
    if tier is not None:
        cond = cond & (F.col("risk_level") == F.lit(tier))
    if query is not None:
        cond = cond & F.coalesce(F.lower(F.col("student_name")).contains(query.lower()), F.lit(False))
    hits = scored.where(cond).select(*PRIORITY_COLUMNS[1:], "_ord")
    hits = hits.withColumn("_sort_score", F.coalesce(F.col("risk_score"), F.lit(0.0)))
    ranked = number_rows(hits, keys=[("_sort_score", True)], tiebreak="_ord", out="rank")
    return ranked.select(*PRIORITY_COLUMNS, "_ord")


def assign_batches(at_risk: DataFrame, batch_size: int = 10) -> DataFrame:
    """Per campus (null campus is a group too): CRITICAL first, then score descending, then
    roster line; position 1..n and batch_no = (position - 1) div batch_size."""
    tier_rank = F.when(F.col("risk_level") == TIERS[0], F.lit(0)).otherwise(F.lit(1))
    from tidewatch.operators.enrichment import PROMPT_FIELDS

    staged = at_risk.select("campus_id", "_ord", *PROMPT_FIELDS).withColumn("_tier_rank", tier_rank)
    ranked = number_rows(
        staged,
        keys=[("_tier_rank", False), ("risk_score", True)],
        tiebreak="_ord",
        partition_by=["campus_id"],
        out="position",
    )
    return ranked.withColumn(
        "batch_no", F.floor((F.col("position") - 1) / F.lit(batch_size)).cast("long")
    ).drop("_tier_rank")
