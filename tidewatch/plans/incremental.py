"""Incremental maintenance of the student dimension and the stored profile.

Both are change stores (see `store`): a step writes rows in proportion to what is new, and the
mark stored with it says which lines it includes, so a stopped run goes on where it ended.
"""

from __future__ import annotations

import datetime as dt
import json
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.functions import utc_date
from tidewatch.operators import activity, cleaning
from tidewatch.plans.store import ChangeStore, newest
from tidewatch.sources.tables import ROSTER_COLUMNS, read_raw_inputs

ROSTER_SCHEMA = ", ".join(f"{c} string" for c in ROSTER_COLUMNS) + ", _ord long"


# ------------------------------------------------------------------ student dimension


def student_dimension(spark: SparkSession, path: str) -> ChangeStore:
    """One row per student, from its roster line with the greatest `_ord`."""
    return ChangeStore(spark, path, newest("student_id", "_ord"))


def merge_roster(dimension: ChangeStore, lines: DataFrame) -> None:
    """Upsert repaired roster lines. Merging the same lines again changes nothing."""
    rows = lines.select(*ROSTER_COLUMNS, F.col("row_id").alias("_ord"))
    dimension.add(dimension.merge(rows))


def roster_merge(spark: SparkSession, raw_roster: DataFrame, store: str, threshold: int | None = None) -> DataFrame:
    """Load the roster lines up to `threshold` (row_id), then merge the later delta twice.

    Placeholders are numbered over the whole roster before the split, as in a full load.
    """
    lines, _, _ = cleaning.clean_roster(raw_roster)
    if threshold is None:
        lo, hi = raw_roster.agg(F.min("row_id"), F.max("row_id")).first()
        threshold = ((lo or 0) + (hi or 0)) // 2
    dimension, new = student_dimension(spark, store), F.col("row_id") > threshold
    for part in (~new, new, new):  # the second merge of the same delta must change nothing
        merge_roster(dimension, lines.where(part))
    return dimension.read(ROSTER_SCHEMA)


# ------------------------------------------------------------------ stored profile

NOTE_KEY = "_note_key"


LINES = "_lines"  # the student's metric lines, sorted by line
FACTS_SCHEMA = (
    "student_id string, session_total_min double, practice_total_q double, attendance_days long, "
    f"{LINES} array<struct<_ord: long, m: double, q: double, d: date>>, _n struct<note_date: date, note_text: string>, "
    f"{NOTE_KEY} struct<dated: boolean, d: date, o: long>"
)


def _delta_profile(metrics: DataFrame, notes: DataFrame) -> DataFrame:
    line = F.struct(
        F.col("_ord"),
        F.col("session_attended_min").alias("m"),
        F.col("practice_questions").alias("q"),
        F.col("metric_date").alias("d"),
    )
    acts = metrics.groupBy("student_id").agg(
        F.sum("session_attended_min").alias("session_total_min"),
        F.sum("practice_questions").alias("practice_total_q"),
        F.count_if(F.col("session_attended_min") > 0).cast("long").alias("attendance_days"),
        F.collect_list(line).alias(LINES),
    )
    key = F.struct(F.col("note_date").isNotNull().alias("dated"), F.col("note_date").alias("d"), F.col("_ord").alias("o"))
    latest = notes.groupBy("student_id").agg(
        F.max_by(F.struct(F.col("note_date"), F.col("note_text")), key).alias("_n"), F.max(key).alias(NOTE_KEY)
    )
    return acts.join(latest, "student_id", "full_outer")


def merge_facts(rows: DataFrame) -> DataFrame:
    """Fold partial profiles into one row per student ID.

    Lines are merged by line number, whatever order the load days arrive in.
    """
    return rows.groupBy("student_id").agg(
        *[F.sum(c).alias(c) for c in activity.TOTAL_COLUMNS],
        F.sort_array(F.flatten(F.collect_list(LINES))).alias(LINES),
        F.max_by("_n", NOTE_KEY).alias("_n"),
        F.max(NOTE_KEY).alias(NOTE_KEY),
    )


def _stores(spark: SparkSession, path: str) -> tuple[ChangeStore, ChangeStore]:
    """The roster (of a student's rows the one stored last counts) and the activity."""
    roster = ChangeStore(spark, os.path.join(path, "roster"), newest("student_id", "_step"))
    return roster, ChangeStore(spark, os.path.join(path, "facts"), merge_facts)


def refresh_roster(store: ChangeStore, roster: DataFrame) -> None:
    """Store the students that are new or differ from what is stored."""
    rows, known = roster.select(*ROSTER_COLUMNS, "_ord"), store.read(ROSTER_SCHEMA)
    same = [F.col(f"r.{c}").eqNullSafe(F.col(f"k.{c}")) for c in rows.columns]
    changed = rows.alias("r").join(known.alias("k"), same, "left_anti")
    store.add(changed.withColumn("_step", F.lit(store.state.commit + 1)))


def refresh_profile(
    spark: SparkSession, tables_dir: str, store: str, stop_after: int | None = None, days_at_once: int = 10
) -> None:
    """Bring the stored profile up to date with the raw tables.

    Lines are applied by load day (UTC), in order; the last line applied of each day is stored
    with its activity, in one step. Lines that arrive later on an applied day still count, and a
    stop in between simply redoes the step. A run that is behind takes `days_at_once` load days
    in a step. Of the roster, new and changed students are stored; activity of students who are
    not on it yet is kept for when they are. `stop_after` stops after that many steps (a
    planned interruption).
    """
    raw = read_raw_inputs(spark, tables_dir)
    roster, facts = _stores(spark, store)
    refresh_roster(roster, cleaning.typed_roster_from(cleaning.clean_roster(raw.roster)[1]))

    metrics, notes = cleaning.lines_with_id(raw)
    applied = json.loads(facts.state.mark or "{}")  # per load day: the last metric and note line
    day = utc_date("loaded_at").alias("day")
    last = lambda lines, name: lines.groupBy(day).agg(F.max("_ord").alias(name))
    days = last(metrics, "m").join(last(notes, "n"), "day", "full_outer").orderBy("day").collect()  # one row per load day
    found = [(d.day, applied.get(d.day.isoformat(), [-1, -1]), [-1 if x is None else x for x in (d.m, d.n)]) for d in days]
    due = [f for f in found if f[2][0] > f[1][0] or f[2][1] > f[1][1]]
    for step in [due[i : i + days_at_once] for i in range(0, len(due), days_at_once)][:stop_after]:
        fresh = [lines.where(_newer(step, i)) for i, lines in enumerate((metrics, notes))]
        applied |= {d.isoformat(): list(map(max, before, now)) for d, before, now in step}
        facts.add(_delta_profile(*fresh), json.dumps(applied))


def _newer(step: list[tuple[dt.date, list[int], list[int]]], kind: int) -> Column:
    """Lines loaded on the days of a step, after the last line applied of each day.

    Load-time ranges (not the derived day), so that the filter reaches the Parquet scan.
    """
    wanted = F.lit(False)
    for day, before, _ in step:
        start = dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc)
        in_day = (F.col("loaded_at") >= F.lit(start)) & (F.col("loaded_at") < F.lit(start + dt.timedelta(days=1)))
        wanted = wanted | (in_day & (F.col("_ord") > before[kind]))
    return wanted


def stored_profile(spark: SparkSession, store: str) -> DataFrame:
    """The stored roster's profile as of the last finished step."""
    roster, facts = (s.read(schema) for s, schema in zip(_stores(spark, store), (ROSTER_SCHEMA, FACTS_SCHEMA)))
    series = lambda field: F.when(F.size(LINES) > 0, F.transform(LINES, lambda x: x[field]))
    reduced = facts.select(
        "student_id",
        *activity.TOTAL_COLUMNS,
        series("m").alias("daily_session_series"),
        series("q").alias("daily_practice_series"),
        series("d").alias("daily_dates"),
        F.col("_n.note_date").alias("latest_note_date"),
        F.col("_n.note_text").alias("latest_note_text"),
    )
    return activity.join_activity(roster, reduced).select(*activity.PROFILE_COLUMNS)
