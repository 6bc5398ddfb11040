"""The daily engagement pipeline as lazily built, shared DataFrame stages.

`EngagementRun` wires the operators together once per run; every stage is a DataFrame
property built on first use, so jobs that need only the roster never read the fact
tables, and Catalyst sees one plan per output (with exchange reuse between branches).
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.config import DEFAULT_AS_OF, EnrichmentParams, ScoringParams
from tidewatch.operators import activity, cleaning, enrichment, ranking, reports, scoring
from tidewatch.sources.tables import RawInputs, read_model_replies, read_raw_inputs


class EngagementRun:
    """Stages of one run over the raw inputs of `tables_dir` (or given raw frames)."""

    def __init__(
        self,
        spark: SparkSession,
        tables_dir: str | None = None,
        as_of: dt.date = DEFAULT_AS_OF,
        params: ScoringParams = ScoringParams(),
        enrich: EnrichmentParams = EnrichmentParams(),
        raw: RawInputs | None = None,
        with_series: bool = False,
    ):
        """`with_series` keeps the full activity series in the scored table and all that
        derives from it; without, no student's lines are gathered in one place."""
        self.spark = spark
        self.tables_dir = tables_dir
        self.as_of = as_of
        self.params = params
        self.enrich = enrich
        self._raw = raw
        self.with_series = with_series

    # ---------------------------------------------------------------- inputs
    @cached_property
    def raw(self) -> RawInputs:
        return self._raw if self._raw is not None else read_raw_inputs(self.spark, self.tables_dir)

    @cached_property
    def clean(self) -> cleaning.CleanInputs:
        return cleaning.clean_inputs(self.raw)

    @cached_property
    def roster_only(self) -> tuple[DataFrame, DataFrame, DataFrame]:
        """(repaired lines, deduped, placeholders) computed from the roster alone."""
        return cleaning.clean_roster(self.raw.roster)

    @property
    def typed_roster(self) -> DataFrame:
        return cleaning.typed_roster_from(self.roster_only[1])

    @property
    def typed_metrics(self) -> DataFrame:
        return self.clean.metrics

    @property
    def typed_notes(self) -> DataFrame:
        return self.clean.notes

    @cached_property
    def lines_with_id(self) -> tuple[DataFrame, DataFrame]:
        """(metric lines, note lines) that can match a roster student."""
        return cleaning.lines_with_id(self.raw)

    @cached_property
    def quality_events(self) -> DataFrame:
        return self.clean.quality_events()

    # ---------------------------------------------------------------- profile and score
    @cached_property
    def profile(self) -> DataFrame:
        return activity.student_profile(self.typed_roster, *self.lines_with_id)

    @cached_property
    def scored(self) -> DataFrame:
        if self.with_series:
            return scoring.score_students(self.profile, self.as_of, self.params)
        return self.score_lines(*self.lines_with_id)

    def score_lines(self, metrics: DataFrame, notes: DataFrame) -> DataFrame:
        """Scores of the roster's students by the given typed lines."""
        p = self.params
        ends = activity.scoring_profile(self.typed_roster, metrics, notes, p.trend_head, p.trend_tail)
        return scoring.score_from_ends(ends, self.as_of, p)

    @cached_property
    def template_enriched(self) -> DataFrame:
        return enrichment.template_enrichment(self.scored)

    @cached_property
    def at_risk(self) -> DataFrame:
        return enrichment.at_risk(self.scored)

    @cached_property
    def batches(self) -> DataFrame:
        return ranking.assign_batches(self.at_risk, self.enrich.batch_size)

    @cached_property
    def prompts(self) -> DataFrame:
        return enrichment.batch_prompts(self.batches)

    # ---------------------------------------------------------------- recorded replies
    @cached_property
    def replies(self) -> DataFrame:
        return enrichment.distinct_replies(read_model_replies(self.spark, self.tables_dir))

    @cached_property
    def checked_replies(self) -> DataFrame:
        return enrichment.with_reply_checks(self.replies)

    @cached_property
    def reply_items(self) -> DataFrame:
        return enrichment.parse_responses(self.checked_replies)

    @cached_property
    def failures(self) -> DataFrame:
        return enrichment.classify_failures(self.checked_replies)

    @cached_property
    def routed(self) -> DataFrame:
        return enrichment.route_fallback(self.checked_replies, self.reply_items, self.failures)

    # ---------------------------------------------------------------- views
    @cached_property
    def priority(self) -> DataFrame:
        return ranking.priority_list(self.scored)

    def campus_ranked(self, enriched: DataFrame | None = None) -> DataFrame:
        return ranking.campus_priority_list(enriched if enriched is not None else self.template_enriched)

    @cached_property
    def quality_summary(self) -> DataFrame:
        return reports.quality_summary(self.quality_events)

    def usage_without_model(self, enriched: DataFrame) -> DataFrame:
        """Usage of a run with text generation off: no calls, every at-risk row templated."""
        return enriched.agg(
            F.lit(0).cast("long").alias("api_calls_made"),
            F.lit(0).cast("long").alias("input_tokens"),
            F.lit(0).cast("long").alias("output_tokens"),
            F.count_if(F.col("generated_by") == "template").cast("long").alias("fallbacks_triggered"),
        )
