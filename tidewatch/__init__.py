"""tidewatch: student-engagement analytics as composable Spark DataFrame operators.

The library cleans raw roster, daily-activity and facilitator-note lines (keeping an
audit table of every repair), folds them into one profile per student, scores each
student's disengagement risk with an explainable formula, ranks students overall and
per campus, drafts outreach text in campus batches (through a pluggable text-generation
client, with templates as fallback) and publishes priority lists and summary tables.
"""

__version__ = "0.1.0"
