"""Parameters and fixed vocabularies of the engagement job."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

# Cell texts that mean "missing" in every raw column (matched exactly, case-sensitive).
NULL_TOKENS = (
    "", "N/A", "n/a", "NULL", "null", "-", "NA", "NaN", "nan", "-NaN", "-nan", "None", "<NA>",
    "#N/A", "#N/A N/A", "#NA", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
)

# Risk tiers from highest to lowest, with the action recommended for each.
TIERS = ("CRITICAL", "HIGH", "MEDIUM", "LOW")
AT_RISK_TIERS = ("CRITICAL", "HIGH")
RECOMMENDED_ACTIONS = {
    "CRITICAL": "Contact parent immediately",
    "HIGH": "Schedule check-in this week",
    "MEDIUM": "Monitor closely",
    "LOW": "On track",
}

# Quality event types, in report order, with the remedy each one received.
QUALITY_REMEDIES = (
    ("missing_id", "assigned placeholder"),
    ("bad_date", "set to null"),
    ("missing_numeric", "filled with 0"),
    ("type_mismatch", "filled with 0"),
    ("duplicate_id", "kept last row"),
)

# Failure causes recorded when generated text is not used.
REASON_TIMEOUT = "timeout"
REASON_RATE_LIMIT = "rate_limit"
REASON_API_ERROR = "max_retries_exceeded"
REASON_MALFORMED = "malformed_response"
REASON_DISABLED = "llm_disabled"

DEFAULT_AS_OF = dt.date(2026, 5, 25)


@dataclass(frozen=True)
class ScoringParams:
    """Knobs of the risk formula; the defaults are the production settings."""

    window_days: int = 14  # divisor of the rates, not a date filter
    practice_target: float = 15.0  # daily practice questions that count as fully engaged
    note_age_cap: int = 30  # days; also the age assumed when a student has no note
    neutral_trend: float = 50.0  # trend component when the series is too short
    trend_head: int = 11
    trend_tail: int = 3
    w_attendance: float = 0.35
    w_practice: float = 0.30
    w_trend: float = 0.20
    w_notes: float = 0.15
    medium_floor: float = 25.0
    high_floor: float = 50.0
    critical_floor: float = 75.0


@dataclass(frozen=True)
class EnrichmentParams:
    """Batching and client settings for drafted outreach text."""

    batch_size: int = 10
    model_enabled: bool = True
    max_tokens: int = 4096
    temperature: float = 0.3
    timeout_s: float = 30.0
