"""Cleaning of the raw line tables into typed tables, with an audit row per repair.

Order of work, as the daily job needs it:

1. `null_tokens`: sentinel texts such as 'N/A' or '-' become null in every column.
2. `repair_ids`: missing student and campus IDs get placeholders `UNKNOWN_001`, ... from
   one counter shared by the roster (student, then campus), metrics and notes, in line
   order. Only the defective cells are shuffled; clean lines pass through untouched.
3. `parse_dates` / `coerce_numeric`: lenient typing; failures are nulled or zeroed.
4. `dedupe_last`: the roster keeps the last line per student.

Every repair is also reported as a row of the quality event table.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewatch.functions import is_blank_id, lenient_date, lenient_double, null_token, numeric_status
from tidewatch.operators.sequence import number_rows
from tidewatch.sources.tables import METRIC_COLUMNS, NOTE_COLUMNS, ROSTER_COLUMNS, RawInputs
from tidewatch.workspace import stash

EVENT_COLUMNS = ("type", "source", "column", "row_id", "student_id", "raw_value", "assigned")
MEASURES = ("session_attended_min", "practice_questions")

# Columns that may need a placeholder, in the order of the shared counter.
ID_CELLS = (
    ("roster", "student_id"),
    ("roster", "campus_id"),
    ("metrics", "student_id"),
    ("notes", "student_id"),
)


def _raw(c: str) -> str:
    return f"_raw_{c}"


def null_tokens(df: DataFrame, columns: tuple[str, ...], keep_raw: bool = False) -> DataFrame:
    """Null every cell of `columns` whose text is a null token; other columns pass through.

    With `keep_raw`, the text as read is kept next to each cleaned column as `_raw_<col>`
    so that audit rows can report it.
    """
    extra = [F.col(c).alias(_raw(c)) for c in columns] if keep_raw else []
    rest = [c for c in df.columns if c not in columns]
    return df.select(*rest, *[null_token(c).alias(c) for c in columns], *extra)


@dataclass(frozen=True)
class TokenizedInputs:
    roster: DataFrame
    metrics: DataFrame
    notes: DataFrame

    def table(self, source: str) -> DataFrame:
        return {"roster": self.roster, "metrics": self.metrics, "notes": self.notes}[source]


def tokenize_inputs(raw: RawInputs) -> TokenizedInputs:
    return TokenizedInputs(
        null_tokens(raw.roster, ROSTER_COLUMNS, keep_raw=True),
        null_tokens(raw.metrics, METRIC_COLUMNS, keep_raw=True),
        null_tokens(raw.notes, NOTE_COLUMNS, keep_raw=True),
    )


def repair_ids(tok: TokenizedInputs, upto: str = "notes", materialize: bool = True) -> DataFrame:
    """Placeholder assignment: one row per missing ID cell.

    Columns: source, column, row_id, raw_value (text as read), assigned. Numbering runs
    over the cells of ID_CELLS in order, then by row_id. `upto` stops after the last
    source a caller needs; the numbers of earlier sources do not depend on later ones.
    """
    last = max(i for i, (s, _) in enumerate(ID_CELLS) if s == upto)
    parts = []
    for idx, (source, column) in enumerate(ID_CELLS[: last + 1]):
        t = tok.table(source)
        parts.append(
            t.where(is_blank_id(column)).select(
                F.lit(source).alias("source"),
                F.lit(column).alias("column"),
                F.lit(idx).alias("_cell"),
                F.col("row_id"),
                F.col(_raw(column)).alias("raw_value"),
            )
        )
    cells = parts[0]
    for p in parts[1:]:
        cells = cells.unionByName(p)
    numbered = number_rows(cells, keys=[("_cell", False)], tiebreak="row_id", out="_n")
    placeholders = numbered.select(
        "source",
        "column",
        "row_id",
        "raw_value",
        F.format_string("UNKNOWN_%03d", F.col("_n")).alias("assigned"),
    )
    # Materialised once (a table in the shared folder): it holds only defective cells, and
    # every typed table and the audit join it, so the numbering plan is neither recomputed
    # per consumer nor copied into every downstream plan.
    return stash(placeholders, "placeholders") if materialize else placeholders


def _apply_placeholders(
    t: DataFrame, placeholders: DataFrame, source: str, columns: tuple[str, ...]
) -> DataFrame:
    """Replace missing ID cells of `t` by their placeholders.

    Lines without a missing ID skip the join entirely, so only defective lines move.
    """
    missing_any = F.lit(False)
    for c in columns:
        missing_any = missing_any | is_blank_id(c)
    good = t.where(~missing_any)
    bad = t.where(missing_any)
    for c in columns:
        ph = placeholders.where((F.col("source") == source) & (F.col("column") == c)).select(
            F.col("row_id").alias("_ph_row"), F.col("assigned").alias(f"_ph_{c}")
        )
        bad = bad.join(ph, bad["row_id"] == ph["_ph_row"], "left").drop("_ph_row")
        bad = bad.withColumn(c, F.coalesce(F.col(f"_ph_{c}"), F.col(c))).drop(f"_ph_{c}")
    return good.unionByName(bad.select(*good.columns))


def repaired_roster_lines(tok: TokenizedInputs, placeholders: DataFrame) -> DataFrame:
    """Roster lines after null tokens and ID repair (every line kept)."""
    return _apply_placeholders(tok.roster, placeholders, "roster", ("student_id", "campus_id"))


def dedupe_last(roster_lines: DataFrame) -> DataFrame:
    """One row per student_id from its line with the greatest row_id, plus `copies`.

    A partial/final aggregate: a student repeated many times never gathers its lines
    into one task.
    """
    payload = F.struct(*[F.col(c) for c in ROSTER_COLUMNS[1:]], F.col("row_id"))
    agg = roster_lines.groupBy("student_id").agg(
        F.max_by(payload, F.col("row_id")).alias("_last"),
        F.count(F.lit(1)).alias("copies"),
    )
    return agg.select(
        "student_id",
        *[F.col(f"_last.{c}").alias(c) for c in ROSTER_COLUMNS[1:]],
        F.col("_last.row_id").alias("row_id"),
        "copies",
    )


def typed_roster_from(deduped: DataFrame) -> DataFrame:
    return deduped.select(*ROSTER_COLUMNS, F.col("row_id").alias("_ord"))


def typed_metrics_from(tok: TokenizedInputs, placeholders: DataFrame) -> DataFrame:
    """Typed metric lines; internal columns (`_raw_*`, `_status_*`, `_id_repaired`) ride along."""
    m = _apply_placeholders(
        tok.metrics.withColumn("_id_repaired", is_blank_id("student_id")),
        placeholders,
        "metrics",
        ("student_id",),
    )
    out = m.select(
        F.col("row_id").alias("_ord"),
        "student_id",
        lenient_date("metric_date").alias("metric_date"),
        *[F.coalesce(lenient_double(c), F.lit(0.0)).alias(c) for c in MEASURES],
        "source_file",
        "loaded_at",
        "_id_repaired",
        F.col("metric_date").alias("_tok_metric_date"),
        *[numeric_status(c).alias(f"_status_{c}") for c in MEASURES],
        *[F.col(_raw(c)).alias(_raw(c)) for c in METRIC_COLUMNS],
    )
    return out


def typed_notes_from(tok: TokenizedInputs, placeholders: DataFrame) -> DataFrame:
    n = _apply_placeholders(
        tok.notes.withColumn("_id_repaired", is_blank_id("student_id")),
        placeholders,
        "notes",
        ("student_id",),
    )
    return n.select(
        F.col("row_id").alias("_ord"),
        "student_id",
        lenient_date("note_date").alias("note_date"),
        "note_text",
        "source_file",
        "loaded_at",
        "_id_repaired",
        F.col("note_date").alias("_tok_note_date"),
        F.col(_raw("student_id")).alias(_raw("student_id")),
        F.col(_raw("note_date")).alias(_raw("note_date")),
    )


TYPED_METRIC_COLUMNS = ("_ord", "student_id", "metric_date", "session_attended_min", "practice_questions")
TYPED_NOTE_COLUMNS = ("_ord", "student_id", "note_date", "note_text")
TYPED_ROSTER_COLUMNS = (*ROSTER_COLUMNS, "_ord")


def _event(
    df: DataFrame,
    type_: str,
    source: str,
    column: str,
    student_id: Column,
    raw_value: Column,
    assigned: Column | None = None,
    row_id: str = "_ord",
) -> DataFrame:
    return df.select(
        F.lit(type_).alias("type"),
        F.lit(source).alias("source"),
        F.lit(column).alias("column"),
        F.col(row_id).cast("long").alias("row_id"),
        student_id.alias("student_id"),
        raw_value.cast("string").alias("raw_value"),
        (assigned if assigned is not None else F.lit(None).cast("string")).alias("assigned"),
    )


def _line_events(
    typed: DataFrame, source: str, candidates: list[tuple[Column, str, str]], keep: tuple[str, ...] = ()
) -> DataFrame:
    """All events of one typed table in a single pass: each line builds an array of its
    candidate events (null where the condition fails), and the non-null ones are exploded.
    Lines without any event, nearly all of them, are dropped before an array is built.
    `keep` names line columns to carry along (such as the export file)."""
    structs = [
        F.when(
            cond,
            F.struct(
                F.lit(type_).alias("type"),
                F.lit(column).alias("column"),
                F.col(_raw(column)).cast("string").alias("raw_value"),
            ),
        )
        for cond, type_, column in candidates
    ]
    found = typed.where(reduce(Column.__or__, [cond for cond, _, _ in candidates])).select(
        F.col("_ord").cast("long").alias("row_id"),
        "student_id",
        *keep,
        F.explode(F.filter(F.array(*structs), lambda e: e.isNotNull())).alias("_e"),
    )
    return found.select(
        F.col("_e.type").alias("type"),
        F.lit(source).alias("source"),
        F.col("_e.column").alias("column"),
        "row_id",
        "student_id",
        F.col("_e.raw_value").alias("raw_value"),
        F.lit(None).cast("string").alias("assigned"),
        *keep,
    )


def _bad_date(column: str) -> Column:
    return F.col(f"_tok_{column}").isNotNull() & F.col(column).isNull()


def metric_events(typed_metrics: DataFrame, with_ids: bool = False, keep: tuple[str, ...] = ()) -> DataFrame:
    """bad_date, missing_numeric and type_mismatch events of the metric lines (and, with
    `with_ids`, their missing_id events, read from the repaired lines themselves)."""
    candidates = [(F.col("_id_repaired"), "missing_id", "student_id")] if with_ids else []
    candidates.append((_bad_date("metric_date"), "bad_date", "metric_date"))
    for c in MEASURES:
        for status in ("missing_numeric", "type_mismatch"):
            candidates.append((F.col(f"_status_{c}") == status, status, c))
    return _line_events(typed_metrics, "metrics", candidates, keep)


def note_events(typed_notes: DataFrame, with_ids: bool = False, keep: tuple[str, ...] = ()) -> DataFrame:
    candidates = [(F.col("_id_repaired"), "missing_id", "student_id")] if with_ids else []
    candidates.append((_bad_date("note_date"), "bad_date", "note_date"))
    return _line_events(typed_notes, "notes", candidates, keep)


def missing_id_events(placeholders: DataFrame, roster_lines: DataFrame) -> DataFrame:
    """missing_id rows; a repaired roster campus reports its line's (repaired) student_id."""
    campus = placeholders.where((F.col("source") == "roster") & (F.col("column") == "campus_id"))
    lines = roster_lines.select(F.col("row_id").alias("_line"), F.col("student_id").alias("_sid"))
    campus = campus.join(lines, campus["row_id"] == lines["_line"], "left")
    others = placeholders.where(~((F.col("source") == "roster") & (F.col("column") == "campus_id")))
    a = others.select(
        F.lit("missing_id").alias("type"), "source", "column", "row_id",
        F.col("assigned").alias("student_id"), "raw_value", "assigned",
    )
    b = campus.select(
        F.lit("missing_id").alias("type"), "source", "column", "row_id",
        F.col("_sid").alias("student_id"), "raw_value", "assigned",
    )
    return a.unionByName(b)


def duplicate_events(deduped: DataFrame) -> DataFrame:
    d = deduped.where(F.col("copies") > 1)
    return _event(d, "duplicate_id", "roster", "student_id", F.col("student_id"), F.col("student_id"), row_id="row_id")


@dataclass(frozen=True)
class CleanInputs:
    """Typed tables of one run plus the repair audit.

    `metrics` and `notes` carry internal columns; select TYPED_*_COLUMNS for output.
    """

    roster_lines: DataFrame
    deduped: DataFrame
    roster: DataFrame
    metrics: DataFrame
    notes: DataFrame
    placeholders: DataFrame

    def quality_events(self) -> DataFrame:
        ev = missing_id_events(self.placeholders, self.roster_lines)
        ev = ev.unionByName(metric_events(self.metrics))
        ev = ev.unionByName(note_events(self.notes))
        ev = ev.unionByName(duplicate_events(self.deduped))
        return ev.select(*EVENT_COLUMNS)


def clean_inputs(raw: RawInputs) -> CleanInputs:
    """Null tokens, ID repair, typing and roster dedupe of the three raw inputs."""
    tok = tokenize_inputs(raw)
    placeholders = repair_ids(tok)
    roster_lines = repaired_roster_lines(tok, placeholders)
    deduped = dedupe_last(roster_lines)
    return CleanInputs(
        roster_lines=roster_lines,
        deduped=deduped,
        roster=typed_roster_from(deduped),
        metrics=typed_metrics_from(tok, placeholders),
        notes=typed_notes_from(tok, placeholders),
        placeholders=placeholders,
    )


def lines_with_id(raw: RawInputs) -> tuple[DataFrame, DataFrame]:
    """Typed metric and note lines that name a student.

    A missing ID would get a placeholder that matches no roster student, so work that
    joins lines to the roster reads these and needs no ID repair.
    """
    m = null_tokens(raw.metrics, METRIC_COLUMNS).where(~is_blank_id("student_id"))
    n = null_tokens(raw.notes, NOTE_COLUMNS).where(~is_blank_id("student_id"))
    metrics = m.select(
        F.col("row_id").alias("_ord"),
        "student_id",
        lenient_date("metric_date").alias("metric_date"),
        *[F.coalesce(lenient_double(c), F.lit(0.0)).alias(c) for c in MEASURES],
        "loaded_at",
    )
    notes = n.select(
        F.col("row_id").alias("_ord"), "student_id", lenient_date("note_date").alias("note_date"), "note_text", "loaded_at"
    )
    return metrics, notes


def clean_roster(raw_roster: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Roster-only cleaning: (repaired lines, deduped rows, placeholders).

    Roster cells come first in the shared counter, so their placeholders never depend on
    the fact tables and the fact tables need not be read.
    """
    tok = TokenizedInputs(null_tokens(raw_roster, ROSTER_COLUMNS, keep_raw=True), None, None)
    placeholders = repair_ids(tok, upto="roster")
    lines = repaired_roster_lines(tok, placeholders)
    return lines, dedupe_last(lines), placeholders


def parse_dates(tok: TokenizedInputs) -> DataFrame:
    """One row per metric and note line: source, row_id, raw text, parsed date and bad flag."""
    parts = []
    for source, column in (("metrics", "metric_date"), ("notes", "note_date")):
        t = tok.table(source)
        parsed = lenient_date(F.col(column))
        parts.append(
            t.select(
                F.lit(source).alias("source"),
                F.col("row_id"),
                F.col(_raw(column)).alias("raw_value"),
                parsed.alias("parsed"),
                (F.col(column).isNotNull() & parsed.isNull()).alias("bad"),
            )
        )
    return parts[0].unionByName(parts[1])


def coerce_numeric(tok_metrics: DataFrame) -> DataFrame:
    """One row per metric line and measure: raw text, coerced value and defect status."""
    parts = []
    for c in MEASURES:
        parts.append(
            tok_metrics.select(
                F.col("row_id"),
                F.lit(c).alias("column"),
                F.col(_raw(c)).alias("raw_value"),
                F.coalesce(lenient_double(c), F.lit(0.0)).alias("value"),
                numeric_status(c).alias("status"),
            )
        )
    return parts[0].unionByName(parts[1])
