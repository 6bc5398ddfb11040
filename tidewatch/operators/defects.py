"""Controlled dirtying of clean tables, to test that cleaning repairs what it should.

Rows are picked by a seeded hash of their line number, so a run is repeatable and needs
no driver-side sampling; rates are therefore approximate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

JUNK_TEXTS = ("abc", "45 min", "1,5", "ten")  # unparseable measure texts


def _unit(seed: int, salt: str, row_id: str = "row_id") -> Column:
    """A repeatable pseudo-random number in [0, 1) per line."""
    return F.pmod(F.xxhash64(F.lit(seed), F.lit(salt), F.col(row_id)), F.lit(1_000_000)) / F.lit(1_000_000.0)


def inject_defects(
    roster: DataFrame,
    metrics: DataFrame,
    seed: int = 42,
    duplicate_rate: float = 0.03,
    blank_rate: float = 0.05,
    junk_rate: float = 0.02,
) -> tuple[DataFrame, DataFrame]:
    """(roster, metrics) with defects: some roster lines appended again with a suffixed
    name (new row_ids after the last line), one measure blanked in some metric lines and
    junk text in others. Inputs are text tables with `row_id`."""
    last = roster.agg(F.max("row_id")).scalar()
    dups = (
        roster.where(_unit(seed, "dup") < duplicate_rate)
        .withColumn("row_id", F.col("row_id") + last)
        .withColumn("student_name", F.concat(F.col("student_name"), F.lit(" (again)")))
    )
    dirty_roster = roster.unionByName(dups.select(*roster.columns))
    u_blank = _unit(seed, "blank")
    u_junk = _unit(seed, "junk")
    which = F.pmod(F.xxhash64(F.lit(seed), F.lit("col"), F.col("row_id")), F.lit(2))
    junk = F.element_at(F.array(*[F.lit(t) for t in JUNK_TEXTS]), (F.pmod(F.col("row_id"), F.lit(len(JUNK_TEXTS))) + 1).cast("int"))

    def dirty(c: str, idx: int) -> Column:
        return (
            F.when((u_blank < blank_rate) & (which == idx), F.lit(None).cast("string"))
            .when((u_blank >= blank_rate) & (u_junk < junk_rate) & (which == idx), junk)
            .otherwise(F.col(c))
        )

    dirty_metrics = metrics.withColumns(
        {"session_attended_min": dirty("session_attended_min", 0), "practice_questions": dirty("practice_questions", 1)}
    )
    return dirty_roster, dirty_metrics
