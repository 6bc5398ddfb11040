"""Drafted outreach text: templates, batch prompts, model outcomes and their routing.

Text generation runs per campus batch of ten at-risk students. Each attempt of a batch is
recorded as one *reply row* (the schema of `REPLY_SCHEMA`), whether it came from a live
client (`call_model`) or from an earlier run's log. Everything after the call -- reply
validation, failure causes, per-student routing, usage, and the merge onto the scored
table -- is a pure function of those rows, so a retried task or a second action never
calls the service again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewatch.config import (
    AT_RISK_TIERS,
    REASON_API_ERROR,
    REASON_DISABLED,
    REASON_MALFORMED,
    REASON_RATE_LIMIT,
    REASON_TIMEOUT,
)
from tidewatch.functions import format_fixed

REPLY_SCHEMA = T.StructType(
    [
        T.StructField("reply_id", T.LongType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("campus_id", T.StringType()),
        T.StructField("batch_no", T.IntegerType()),
        T.StructField("attempt", T.IntegerType()),
        T.StructField("requested_ids", T.ArrayType(T.StringType())),
        T.StructField("status", T.StringType()),
        T.StructField("stop_reason", T.StringType()),
        T.StructField("body", T.StringType()),
        T.StructField("input_tokens", T.LongType()),
        T.StructField("output_tokens", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

ENRICH_COLUMNS = ("facilitator_summary", "whatsapp_message", "generated_by", "llm_error_reason")

# Parent messages, one fixed text per tier; they name no student, score or ID.
PARENT_MESSAGES = {
    "CRITICAL": (
        "Hello, this is your child's learning center. We have noticed that your child has "
        "missed many sessions and practice activities recently, and we would like to talk "
        "with you as soon as possible about how we can help together. Please reply to this "
        "message or call us when you are available. Thank you!"
    ),
    "HIGH": (
        "Hello from your child's learning center! Your child's attendance and practice have "
        "slipped a little lately. We would love to work with you to help them get back on "
        "track, and a facilitator will reach out this week to check in. Thank you for your "
        "support!"
    ),
}

# Facilitator summary lead-in per tier; the figures follow in a fixed order.
SUMMARY_LEADS = {
    "CRITICAL": "URGENT - CRITICAL risk",
    "HIGH": "HIGH risk",
}
SUMMARY_BODY = (
    "%s: student %s has a risk score of %s, attendance of %s, %s practice questions per day "
    "on average, a %s activity trend and %s days since the last facilitator note. "
    "Recommended action: %s."
)


# --------------------------------------------------------------------------- templates


def template_figures(df: DataFrame) -> DataFrame:
    """Display figures used by the templates: whole-percent attendance, one-decimal
    practice, whole days."""
    pct = F.rint(F.col("attendance_rate") * F.lit(100.0)).cast("long")
    return df.withColumns(
        {
            "attendance_percent": F.concat(pct.cast("string"), F.lit("%")),
            "practice_text": format_fixed(F.col("avg_practice_questions"), 1),
            "days_text": F.col("days_since_last_note").cast("long").cast("string"),
        }
    )


def _by_tier(mapping: dict[str, Column | str]) -> Column:
    expr = None
    for tier, value in mapping.items():
        v = value if isinstance(value, Column) else F.lit(value)
        expr = (F.when if expr is None else expr.when)(F.col("risk_level") == tier, v)
    return expr


def template_summary() -> Column:
    def body(lead: str) -> Column:
        return F.format_string(
            SUMMARY_BODY,
            F.lit(lead),
            F.col("student_id"),
            F.col("risk_score").cast("string"),
            F.col("attendance_percent"),
            F.col("practice_text"),
            F.col("trend_direction"),
            F.col("days_text"),
            F.col("recommended_action"),
        )

    return _by_tier({tier: body(lead) for tier, lead in SUMMARY_LEADS.items()})


def template_message() -> Column:
    return _by_tier(PARENT_MESSAGES)


def template_messages(at_risk: DataFrame) -> DataFrame:
    """Per at-risk student: the template texts and their formatted figures."""
    f = template_figures(at_risk)
    return f.select(
        "student_id",
        "risk_level",
        "attendance_percent",
        "practice_text",
        "days_text",
        template_summary().alias("facilitator_summary"),
        template_message().alias("whatsapp_message"),
    )


def template_enrichment(scored: DataFrame) -> DataFrame:
    """Scored students plus template text for CRITICAL and HIGH (no external call)."""
    at_risk = F.col("risk_level").isin(*AT_RISK_TIERS)
    f = template_figures(scored)
    out = f.withColumns(
        {
            "facilitator_summary": F.when(at_risk, template_summary()),
            "whatsapp_message": F.when(at_risk, template_message()),
            "generated_by": F.when(at_risk, F.lit("template")),
            "llm_error_reason": F.when(at_risk, F.lit(REASON_DISABLED)),
        }
    )
    return out.select(*scored.columns, *ENRICH_COLUMNS)


def at_risk(scored: DataFrame) -> DataFrame:
    return scored.where(F.col("risk_level").isin(*AT_RISK_TIERS))


# --------------------------------------------------------------------------- prompts

PROMPT_FIELDS = (
    "student_id",
    "risk_level",
    "risk_score",
    "attendance_rate",
    "avg_practice_questions",
    "trend_direction",
    "days_since_last_note",
    "recommended_action",
)

PROMPT_HEADER = (
    "You help facilitators of a learning program reach students whose engagement is slipping.\n"
    "For every student listed below, write:\n"
    "1. facilitator_summary: two sentences for the facilitator, action-oriented, naming what to do next.\n"
    "2. whatsapp_message: a warm message to the student's parent, under 100 words, that never mentions "
    "scores, risk levels or numbers.\n"
    "Answer with one entry per student holding student_id, facilitator_summary and whatsapp_message.\n"
    "Students (JSON):\n"
)


def batch_prompts(batches: DataFrame) -> DataFrame:
    """One prompt per (campus_id, batch_no) with the eight allowed fields of each student.

    `batches` is the at-risk table with `position` and `batch_no` (see assign_batches).
    Names, phones and e-mails are never selected, so they cannot reach a prompt.
    """
    record = F.struct(F.col("position"), F.struct(*[F.col(c) for c in PROMPT_FIELDS]).alias("r"))
    grouped = batches.groupBy("campus_id", "batch_no").agg(F.sort_array(F.collect_list(record)).alias("_b"))
    students = F.transform("_b", lambda x: x["r"])
    return grouped.select(
        "campus_id",
        "batch_no",
        F.transform("_b", lambda x: x["r"]["student_id"]).alias("student_ids"),
        F.concat(F.lit(PROMPT_HEADER), F.to_json(students)).alias("prompt"),
    )


# --------------------------------------------------------------------------- replies


def distinct_replies(replies: DataFrame) -> DataFrame:
    """Attempt log with rows logged twice counted once (copies share their reply_id)."""
    return replies.dropDuplicates(["reply_id"])


def _schema_is(v: Column, prefix: str) -> Column:
    return F.coalesce(F.startswith(F.schema_of_variant(v), F.lit(prefix)), F.lit(False))


def with_reply_checks(replies: DataFrame) -> DataFrame:
    """Add `_found` (the student list is present), `_valid` (every item well-formed),
    `_items` (array<variant>) and `_cause` (failure cause of the attempt, or null)."""
    v = F.try_parse_json(F.col("body"))
    students = F.try_variant_get(v, "$.students", "variant")
    found = (
        (F.col("status") == "ok")
        & F.coalesce(F.col("stop_reason") == "tool_use", F.lit(False))
        & _schema_is(students, "ARRAY")
    )
    items = F.try_variant_get(v, "$.students", "array<variant>")

    def item_ok(x: Column) -> Column:
        ok = _schema_is(x, "OBJECT")
        for key in ("student_id", "facilitator_summary", "whatsapp_message"):
            ok = ok & F.coalesce(
                F.schema_of_variant(F.try_variant_get(x, f"$.{key}", "variant")) == "STRING", F.lit(False)
            )
        return ok

    staged = replies.withColumn("_found", found).withColumn(
        "_items", F.when(F.col("_found"), items)
    )
    staged = staged.withColumn(
        "_valid", F.col("_found") & F.coalesce(F.forall("_items", item_ok), F.lit(False))
    )
    cause = (
        F.when(F.col("status") == "timeout", F.lit(REASON_TIMEOUT))
        .when(F.col("status") == "rate_limit", F.lit(REASON_RATE_LIMIT))
        .when(F.col("status") == "api_error", F.lit(REASON_API_ERROR))
        .when(~F.col("_valid"), F.lit(REASON_MALFORMED))
    )
    return staged.withColumn("_cause", cause)


def parse_responses(checked: DataFrame) -> DataFrame:
    """One row per item of every valid reply, with whether the item was requested."""
    valid = checked.where(F.col("_valid"))
    exploded = valid.select(
        "reply_id", "batch_id", "attempt", "requested_ids", F.posexplode("_items").alias("_pos", "_it")
    )
    sid = F.variant_get(F.col("_it"), "$.student_id", "string")
    return exploded.select(
        "reply_id",
        "batch_id",
        "attempt",
        (F.col("_pos") + 1).cast("long").alias("item"),
        sid.alias("student_id"),
        F.variant_get(F.col("_it"), "$.facilitator_summary", "string").alias("facilitator_summary"),
        F.variant_get(F.col("_it"), "$.whatsapp_message", "string").alias("whatsapp_message"),
        F.coalesce(F.array_contains("requested_ids", sid), F.lit(False)).alias("in_batch"),
    )


def classify_failures(checked: DataFrame) -> DataFrame:
    """Per batch: attempts, whether its last attempt is valid, and otherwise the cause of
    its first attempt."""
    agg = checked.groupBy("batch_id").agg(
        F.max_by(F.struct("campus_id", "batch_no"), F.col("attempt")).alias("_k"),
        F.count_distinct("attempt").cast("long").alias("attempts"),
        F.max_by(F.col("_valid"), F.col("attempt")).alias("succeeded"),
        F.min_by(F.col("_cause"), F.col("attempt")).alias("_first_cause"),
        F.max_by(F.col("_cause"), F.col("attempt")).alias("_last_cause"),
    )
    return agg.select(
        "batch_id",
        F.col("_k.campus_id").alias("campus_id"),
        F.col("_k.batch_no").alias("batch_no"),
        "attempts",
        "succeeded",
        F.when(~F.col("succeeded"), F.coalesce("_first_cause", "_last_cause")).alias("reason"),
    )


def route_fallback(checked: DataFrame, items: DataFrame, failures: DataFrame) -> DataFrame:
    """Per requested student of each batch (from its last attempt): generated text when
    the batch succeeded and its reply holds an item for the student, else a template
    marker with the reason."""
    last = checked.groupBy("batch_id").agg(
        F.max_by(F.struct("reply_id", "requested_ids"), F.col("attempt")).alias("_l")
    )
    requested = last.select(
        "batch_id", F.col("_l.reply_id").alias("_reply"), F.explode("_l.requested_ids").alias("student_id")
    ).dropDuplicates(["batch_id", "student_id"])
    picked = (
        items.where(F.col("in_batch"))
        .groupBy("reply_id", "student_id")
        .agg(F.max_by(F.struct("facilitator_summary", "whatsapp_message"), F.col("item")).alias("_t"))
    )
    j = requested.join(
        picked, (requested["_reply"] == picked["reply_id"]) & (requested["student_id"] == picked["student_id"]), "left"
    ).drop(picked["student_id"])
    j = j.join(failures.select("batch_id", "succeeded", "reason"), "batch_id", "left")
    use_llm = F.coalesce(F.col("succeeded"), F.lit(False)) & F.col("_t").isNotNull()
    return j.select(
        "batch_id",
        "student_id",
        F.when(use_llm, F.lit("llm")).otherwise(F.lit("template")).alias("generated_by"),
        F.when(use_llm, F.lit(None).cast("string"))
        .when(F.col("succeeded"), F.lit(REASON_MALFORMED))
        .otherwise(F.col("reason"))
        .alias("llm_error_reason"),
        F.when(use_llm, F.col("_t.facilitator_summary")).alias("facilitator_summary"),
        F.when(use_llm, F.col("_t.whatsapp_message")).alias("whatsapp_message"),
    )


def enrichment_usage(checked: DataFrame, routed: DataFrame) -> DataFrame:
    """One row: calls whose student list was found, their tokens, and template fallbacks."""
    found = checked.where(F.col("_found"))
    fallbacks = routed.agg(F.count_if(F.col("generated_by") == "template").cast("long")).scalar()
    calls = found.agg(
        F.count(F.lit(1)).cast("long").alias("api_calls_made"),
        F.coalesce(F.sum(F.coalesce("input_tokens", F.lit(0))), F.lit(0)).cast("long").alias("input_tokens"),
        F.coalesce(F.sum(F.coalesce("output_tokens", F.lit(0))), F.lit(0)).cast("long").alias("output_tokens"),
    )
    return calls.select(
        "api_calls_made",
        "input_tokens",
        "output_tokens",
        (F.col("input_tokens") + F.col("output_tokens")).alias("total_tokens"),
        fallbacks.alias("fallbacks_triggered"),
    )


def merge_messages(template_enriched: DataFrame, routed: DataFrame) -> DataFrame:
    """Attach routed text to at-risk students: generated text wins (greatest batch_id),
    else the template with the routed reason (or 'llm_disabled'); below HIGH all null."""
    per_student = routed.groupBy("student_id").agg(
        F.max_by(
            F.struct("facilitator_summary", "whatsapp_message"),
            F.when(F.col("generated_by") == "llm", F.col("batch_id")),
        ).alias("_llm"),
        F.max(F.when(F.col("generated_by") == "llm", F.col("batch_id"))).alias("_llm_batch"),
        F.max_by(F.col("llm_error_reason"), F.when(F.col("generated_by") == "template", F.col("batch_id"))).alias(
            "_reason"
        ),
        F.max(F.when(F.col("generated_by") == "template", F.col("batch_id"))).alias("_tpl_batch"),
    )
    j = template_enriched.join(per_student, "student_id", "left")
    risky = F.col("risk_level").isin(*AT_RISK_TIERS)
    has_llm = risky & F.col("_llm_batch").isNotNull()
    out = j.withColumns(
        {
            "facilitator_summary": F.when(has_llm, F.col("_llm.facilitator_summary")).otherwise(
                F.col("facilitator_summary")
            ),
            "whatsapp_message": F.when(has_llm, F.col("_llm.whatsapp_message")).otherwise(F.col("whatsapp_message")),
            "generated_by": F.when(has_llm, F.lit("llm")).when(risky, F.lit("template")),
            "llm_error_reason": F.when(has_llm, F.lit(None).cast("string")).when(
                risky,
                F.when(F.col("_tpl_batch").isNotNull(), F.col("_reason")).otherwise(F.lit(REASON_DISABLED)),
            ),
        }
    )
    return out.select(*template_enriched.columns)
