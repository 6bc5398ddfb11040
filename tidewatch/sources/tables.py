"""Readers of the raw line tables.

Each raw table keeps every CSV cell as text exactly as written, plus the line's position
(`row_id`) in source order. Readers select columns by name so Parquet scans prune the rest.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

ROSTER_COLUMNS = ("student_id", "student_name", "campus_id", "parent_phone", "facilitator_email")
METRIC_COLUMNS = ("student_id", "metric_date", "session_attended_min", "practice_questions")
NOTE_COLUMNS = ("student_id", "note_date", "note_text")


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


@dataclass(frozen=True)
class RawInputs:
    """The three raw line tables of one run."""

    roster: DataFrame  # row_id, ROSTER_COLUMNS
    metrics: DataFrame  # row_id, source_file, METRIC_COLUMNS, loaded_at
    notes: DataFrame  # row_id, source_file, NOTE_COLUMNS, loaded_at

    def loaded_before(self, cutoff) -> "RawInputs":
        """Only the fact lines loaded strictly before `cutoff` (a timestamp column or literal)."""
        from pyspark.sql import functions as F

        c = F.lit(cutoff) if not hasattr(cutoff, "_jc") else cutoff
        return RawInputs(
            self.roster,
            self.metrics.where(F.col("loaded_at") < c),
            self.notes.where(F.col("loaded_at") < c),
        )


def read_raw_inputs(spark: SparkSession, tables_dir: str) -> RawInputs:
    return RawInputs(
        read_table(spark, tables_dir, "roster_rows").select("row_id", *ROSTER_COLUMNS),
        read_table(spark, tables_dir, "metric_rows").select("row_id", "source_file", *METRIC_COLUMNS, "loaded_at"),
        read_table(spark, tables_dir, "note_rows").select("row_id", "source_file", *NOTE_COLUMNS, "loaded_at"),
    )


def read_model_replies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "model_replies")
