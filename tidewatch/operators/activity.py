"""Per-student reductions of the fact tables and their joins onto the roster.

Each fact table is reduced to one row per student *before* it meets the roster, so the
joins are one-to-one and a student with millions of lines (a shared lab login) is folded
by partial aggregation on the map side instead of being shuffled line by line into a join.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewatch.sources.tables import ROSTER_COLUMNS

TOTAL_COLUMNS = ("session_total_min", "practice_total_q", "attendance_days")
SERIES_COLUMNS = ("daily_session_series", "daily_practice_series", "daily_dates")
END_COLUMNS = ("series_lines", "series_head", "series_tail")
NOTE_COLUMNS = ("latest_note_date", "latest_note_text")
#: Width of a block of line numbers, and the lines from which a student's are cut into blocks.
LINE_BLOCK = 1 << 22
BUSY_LINES = 1 << 18
#: Lines of a student above which snapshots keep only the ends of each day's lines, and totals of the rest.
LONG_SERIES = 1 << 10
PROFILE_COLUMNS = (*ROSTER_COLUMNS, *TOTAL_COLUMNS, *SERIES_COLUMNS, *NOTE_COLUMNS)


def _totals_aggs():
    return [
        F.sum("session_attended_min").cast("double").alias("session_total_min"),
        F.sum("practice_questions").cast("double").alias("practice_total_q"),
        F.count_if(F.col("session_attended_min") > 0).cast("long").alias("attendance_days"),
    ]


def _series_agg():
    line = F.struct(
        F.col("_ord"),
        F.col("session_attended_min").alias("m"),
        F.col("practice_questions").alias("q"),
        F.col("metric_date").alias("d"),
    )
    return F.sort_array(F.collect_list(line)).alias("_lines")


def _series_from_lines():
    return [
        F.transform("_lines", lambda x: x["m"]).alias("daily_session_series"),
        F.transform("_lines", lambda x: x["q"]).alias("daily_practice_series"),
        F.transform("_lines", lambda x: x["d"]).alias("daily_dates"),
    ]


def activity_totals(typed_metrics: DataFrame) -> DataFrame:
    """Per student_id: total minutes, total questions and lines with minutes > 0."""
    return typed_metrics.groupBy("student_id").agg(*_totals_aggs())


def activity_series(typed_metrics: DataFrame) -> DataFrame:
    """Per student_id: minutes, questions and dates as aligned arrays in line order."""
    return typed_metrics.groupBy("student_id").agg(_series_agg()).select(
        "student_id", *_series_from_lines()
    )


def activity_summary(typed_metrics: DataFrame) -> DataFrame:
    """Totals and series in a single aggregation (one shuffle of the metric lines)."""
    return typed_metrics.groupBy("student_id").agg(*_totals_aggs(), _series_agg()).select(
        "student_id", *TOTAL_COLUMNS, *_series_from_lines()
    )


def _blocks(typed_metrics: DataFrame) -> DataFrame:
    """The lines with `_block`: a block of line numbers for students with very many lines, else 0.

    Few students can have that many, so their list is small enough to broadcast.
    """
    busy = typed_metrics.groupBy("student_id").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > BUSY_LINES)
    marked = typed_metrics.join(F.broadcast(busy), "student_id", "left")
    block = F.when(F.col("_n").isNotNull(), F.floor(F.col("_ord") / F.lit(LINE_BLOCK))).otherwise(F.lit(0))
    return marked.withColumn("_block", block).drop("_n")


def fold_lines(typed_metrics: DataFrame, head: int, tail: int) -> DataFrame:
    """Per student_id: totals, the number of lines, and the first `head` and last `tail` lines
    (`_head`, `_tail`).

    However many lines a student has, a row gathers at most those of one block of line numbers:
    students with very many lines have a row per block, all others one row.
    """
    line = F.struct("_ord", F.col("session_attended_min").alias("m"))
    return (
        _blocks(typed_metrics)
        .groupBy("student_id", "_block")
        .agg(*_totals_aggs(), F.count(F.lit(1)).alias("series_lines"), F.sort_array(F.collect_list(line)).alias("_lines"))
        .select("student_id", *TOTAL_COLUMNS, "series_lines", F.slice("_lines", 1, head).alias("_head"), _last("_lines", tail).alias("_tail"))
    )


def fold_lines_by_day(typed_metrics: DataFrame, days: list[dt.date], head: int, tail: int) -> DataFrame:
    """Per student_id, for lines with a date `known_on` that is one of `days`: `_ends`, lines in
    line order, among them the first `head` and last `tail` of each such day; and `_totals`, an
    array of the totals of the lines left out.

    Only long arrays of lines leave any out. `by_day` reads from both what was known on each day,
    `known_on` and `folded_days` what was known on one.
    """
    line = F.struct("_ord", F.col("session_attended_min").alias("m"), F.col("practice_questions").alias("q"), "known_on")
    lines_of = lambda day: F.filter("_lines", lambda x: x["known_on"] == day)
    per_day = F.transform(F.array(*map(F.lit, days)), lambda day: F.struct(day.alias("known_on"), lines_of(day).alias("lines")))
    inner = lambda lines: F.slice(lines, head + 1, F.greatest(F.size(lines) - (head + tail), F.lit(0)))
    left_out = F.transform("_days", lambda day: F.struct(day["known_on"].alias("known_on"), inner(day["lines"]).alias("lines")))
    totals = lambda day: F.struct(day["known_on"].alias("known_on"), *[t.alias(c) for c, t in _line_totals(day["lines"]).items()])
    ends = lambda lines: F.when(F.size(lines) <= head + tail, lines).otherwise(F.concat(F.slice(lines, 1, head), _last(lines, tail)))
    long = F.col("_days").isNotNull()
    return (
        _blocks(typed_metrics)
        .groupBy("student_id", "_block")
        .agg(F.sort_array(F.collect_list(line)).alias("_lines"))
        .select("student_id", "_lines", F.when(F.size("_lines") > LONG_SERIES, per_day).alias("_days"))
        .select(
            "student_id",
            F.when(long, F.transform(left_out, totals)).alias("_totals"),
            F.when(long, F.flatten(F.transform("_days", lambda day: ends(day["lines"])))).otherwise(F.col("_lines")).alias("_ends"),
        )
        .groupBy("student_id")
        .agg(F.flatten(F.collect_list("_totals")).alias("_totals"), F.sort_array(F.flatten(F.collect_list("_ends"))).alias("_ends"))
    )


def _line_totals(lines: Column) -> dict[str, Column]:
    """Totals of an array of lines as `fold_lines_by_day` gathers them, by column."""
    total = lambda c: F.aggregate(lines, F.lit(0.0), lambda acc, x: acc + x[c])
    attended = F.size(F.filter(lines, lambda x: x["m"] > 0)).cast("long")
    return dict(zip((*TOTAL_COLUMNS, "series_lines"), (total("m"), total("q"), attended, F.size(lines).cast("long"))))


def known_on(parts: str, day: str) -> Column:
    """Of an array with a date `known_on` in each element, those known on the day `day`."""
    return F.filter(F.coalesce(parts, F.array()), lambda x: x["known_on"] <= F.col(day)).alias(parts)


def folded_days(head: int, tail: int) -> list[Column]:
    """As `folded`, from the columns of `fold_lines_by_day`."""
    minutes = lambda lines: F.transform(lines, lambda x: x["m"])
    zero = {c: F.lit(0).cast("long") for c in ("attendance_days", "series_lines")}
    left_out = lambda c: F.aggregate("_totals", zero.get(c, F.lit(0.0)), lambda acc, x: acc + x[c])
    return [
        *[(t + left_out(c)).alias(c) for c, t in _line_totals(F.col("_ends")).items()],
        minutes(F.slice("_ends", 1, head)).alias("series_head"),
        minutes(_last("_ends", tail)).alias("series_tail"),
    ]


BY_DAY = "snapshot_date date, session_total_min double, practice_total_q double, attendance_days long, series_lines long, head_mean double, tail_mean double"


def by_day(folded: DataFrame, days: list[dt.date], head: int, tail: int) -> DataFrame:
    """Rows that hold the columns of `fold_lines_by_day`, with these replaced by `_days`: for each
    of the sorted `days` the totals of the lines known by then, their number, and the mean minutes
    of the first `head` and last `tail`.

    Every student has many days, each with its own view of the same lines: whole batches of
    students are summed at once, a day at a time.
    """
    names = [c for c in folded.columns if c not in ("_totals", "_ends")]
    dates = np.array(days, dtype="datetime64[D]")
    fields = [f.split()[0] for f in BY_DAY.split(", ")]

    def parts(column: pa.ListArray) -> tuple[np.ndarray, np.ndarray, Callable[[str], np.ndarray]]:
        """Of each element of the lists: its row, the first day that knows it, and its fields."""
        row = np.repeat(np.arange(len(column)), column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
        items = column.flatten()
        field = lambda name: items.field(name).to_numpy(zero_copy_only=False)
        return row, np.searchsorted(dates, field("known_on").astype("datetime64[D]")), field

    def view(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = batch.num_rows
            row, first, field = parts(batch.column("_ends"))
            m, q = field("m"), field("q")
            rest_row, rest_first, rest = parts(batch.column("_totals"))
            sums = np.zeros((6, n, len(dates)))
            for i in range(len(dates)):
                known, left_out = first <= i, rest_first <= i
                r, minutes = row[known], m[known]
                lines = np.bincount(r, minlength=n)
                own = (np.bincount(r, minutes, n), np.bincount(r, q[known], n), np.bincount(r, minutes > 0, n), lines)
                for j, total in enumerate(own):
                    sums[j, :, i] = total + np.bincount(rest_row[left_out], rest(fields[j + 1])[left_out], n)
                end = np.cumsum(lines)
                for k in range(head):  # one line after the other, so that sums round as they do in line order
                    some = lines > k
                    sums[4, some, i] += minutes[(end - lines)[some] + k]
                for k in range(tail, 0, -1):
                    some = lines >= k
                    sums[5, some, i] += minutes[end[some] - k]
                sums[4, :, i] /= np.clip(lines, 1, head)
                sums[5, :, i] /= tail
            flat = sums.reshape(6, -1)
            columns = [np.tile(dates, n), flat[0], flat[1], flat[2].astype("int64"), flat[3].astype("int64"), flat[4], flat[5]]
            offsets = pa.array(np.arange(n + 1) * len(dates), pa.int32())
            seen = pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays(list(map(pa.array, columns)), fields))
            yield pa.RecordBatch.from_arrays([*map(batch.column, names), seen], [*names, "_days"])

    kept = [f"`{c}` {folded.schema[c].dataType.simpleString()}" for c in names]
    return folded.mapInArrow(view, ", ".join([*kept, f"_days array<struct<{BY_DAY.replace(' ', ': ').replace(',: ', ', ')}>>"]))


def _last(lines: str | Column, n: int) -> Column:
    return F.slice(lines, F.greatest(F.size(lines) - (n - 1), F.lit(1)), F.lit(n))


def folded(head: int, tail: int) -> list[Column]:
    """Aggregates that merge rows of `fold_lines` into totals, `series_lines`, and the minutes
    of the first and last lines (`series_head`, `series_tail`)."""
    ends = lambda c: F.sort_array(F.flatten(F.collect_list(c)))
    minutes = lambda lines: F.transform(lines, lambda x: x["m"])
    return [
        *[F.sum(c).alias(c) for c in (*TOTAL_COLUMNS, "series_lines")],
        minutes(F.slice(ends("_head"), 1, head)).alias("series_head"),
        minutes(_last(ends("_tail"), tail)).alias("series_tail"),
    ]


def activity_ends(typed_metrics: DataFrame, head: int, tail: int) -> DataFrame:
    """Per student_id: totals and the ends of the series of minutes; see `folded`."""
    return fold_lines(typed_metrics, head, tail).groupBy("student_id").agg(*folded(head, tail))


def latest_note(typed_notes: DataFrame) -> DataFrame:
    """Per student_id: the newest note; same-day ties go to the later line, undated notes
    count only when the student has no dated one."""
    key = F.struct(F.col("note_date").isNotNull(), F.col("note_date"), F.col("_ord"))
    pick = F.max_by(F.struct(F.col("note_date"), F.col("note_text")), key)
    return typed_notes.groupBy("student_id").agg(pick.alias("_n")).select(
        "student_id",
        F.col("_n.note_date").alias("latest_note_date"),
        F.col("_n.note_text").alias("latest_note_text"),
    )


def join_activity(roster: DataFrame, activity: DataFrame, on: str | list[str] = "student_id") -> DataFrame:
    """Roster left-joined to per-student activity; totals default to 0, series stay null."""
    j = roster.join(activity, on, "left")
    return j.withColumns(
        {
            "session_total_min": F.coalesce(F.col("session_total_min"), F.lit(0.0)),
            "practice_total_q": F.coalesce(F.col("practice_total_q"), F.lit(0.0)),
            "attendance_days": F.coalesce(F.col("attendance_days"), F.lit(0).cast("long")),
        }
    )


def join_latest_note(roster: DataFrame, latest: DataFrame) -> DataFrame:
    """Roster left-joined to the latest note; both note columns null without one."""
    return roster.join(latest, "student_id", "left")


def student_profile(roster: DataFrame, typed_metrics: DataFrame, typed_notes: DataFrame) -> DataFrame:
    """One row per roster student: activity totals, series and latest note.

    `roster` must hold `_ord` (the surviving line's row_id); it is kept for tie-breaking.
    """
    prof = join_latest_note(join_activity(roster, activity_summary(typed_metrics)), latest_note(typed_notes))
    return prof.select(*PROFILE_COLUMNS, "_ord")


def scoring_profile(roster: DataFrame, typed_metrics: DataFrame, typed_notes: DataFrame, head: int, tail: int) -> DataFrame:
    """The profile with the ends of each student's series in place of the series: all that
    scores need, and of bounded size for students with any number of lines."""
    ends = join_activity(roster, activity_ends(typed_metrics, head, tail))
    return join_latest_note(ends, latest_note(typed_notes)).select(
        *ROSTER_COLUMNS, *TOTAL_COLUMNS, *END_COLUMNS, *NOTE_COLUMNS, "_ord"
    )
