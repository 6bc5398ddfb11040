"""Alerts for students who have not attended for a week, while metric lines stream in.

On a day, a student's last attendance is the latest earlier day with minutes in a line loaded
before that day (UTC). Once that is more than `ABSENT_AFTER` days ago, the student is absent and
an alert is raised; it is never withdrawn, but notes the day on which the student is back.

Lines must arrive in the order of their load days. A line that comes after later days were
closed counts from the first day that is still open.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewatch.functions import is_blank_id, lenient_date, lenient_double, null_token, utc_date
from tidewatch.plans.store import ChangeStore
from tidewatch.workspace import stash

ABSENT_AFTER = 7
#: `days` holds the days attended, each with the day from which that is known.
SEEN_SCHEMA = "student_id string, days array<struct<known: date, attended: date>>, closed date"
TURN_SCHEMA = "student_id string, day date, last_attended date, batch long"
BEGINNING = dt.date(1970, 1, 1)


def merge_seen(rows: DataFrame) -> DataFrame:
    """One row per student. Of the days known by the last closed day only the latest counts from
    then on, so a student's row stays small however long they attend."""
    known_by_then = lambda d: d["known"] <= F.col("closed")
    last = F.array_max(
        F.transform(F.filter("days", known_by_then), lambda d: F.struct(d["attended"].alias("attended"), (-F.unix_date(d["known"])).alias("age")))
    )
    settled = F.array(F.struct(F.date_from_unix_date(-F.col("last.age")).alias("known"), F.col("last.attended").alias("attended")))
    still_open = F.array_distinct(F.filter("days", lambda d: ~known_by_then(d)))
    gathered = rows.groupBy("student_id").agg(F.flatten(F.collect_list("days")).alias("days"), F.max("closed").alias("closed"))
    return gathered.withColumn("last", last).select(
        "student_id", F.when(F.col("last").isNull(), still_open).otherwise(F.concat(settled, still_open)).alias("days"), "closed"
    )


def _store(spark: SparkSession, table: str) -> ChangeStore:
    return ChangeStore(spark, f"{table}/seen", merge_seen)


def _progress(store: ChangeStore) -> tuple[int, dt.date]:
    """The last batch stored, and the last day for which all alerts are."""
    mark = json.loads(store.state.mark or "{}")
    return mark.get("batch", -1), dt.date.fromisoformat(mark.get("closed", BEGINNING.isoformat()))


def turns(seen: DataFrame) -> DataFrame:
    """The days on which a student becomes absent (with the last attendance) or is back (null).

    `seen` has one row per student, which is read by itself: no task holds the days of many.
    """
    known = F.array_sort(F.array_distinct(F.transform("days", lambda d: d["known"])))
    latest = lambda among: F.array_max(F.transform(F.filter("days", among), lambda d: d["attended"]))
    span = lambda day, i: F.struct(
        day.alias("known"),
        latest(lambda d: d["known"] <= day).alias("last"),
        latest(lambda d: d["known"] < day).alias("before"),
        F.get(known, i + 1).alias("next"),
    )
    spans = seen.select("student_id", F.inline(F.transform(known, span)))
    first_absent = lambda last: F.date_add(last, ABSENT_AFTER + 1)
    was = F.coalesce(first_absent("before") < F.col("known"), F.lit(False))
    now = first_absent("last") <= F.col("known")
    later = ~now & (F.col("next").isNull() | (first_absent("last") < F.col("next")))
    turn = lambda day, last: F.struct(day.alias("day"), last.alias("last_attended"))
    found = F.array(
        F.when(now & ~was, turn(F.col("known"), F.col("last"))),
        F.when(was & ~now, turn(F.col("known"), F.lit(None).cast("date"))),
        F.when(later, turn(first_absent("last"), F.col("last"))),
    )
    return spans.select("student_id", F.inline(F.array_compact(found)))


def _between(after: dt.date, until: dt.date) -> Column:
    return (F.col("day") > F.lit(after)) & (F.col("day") <= F.lit(until))


def take_lines(lines: DataFrame, table: str, batch_id: int) -> None:
    """Add a micro-batch of metric lines and raise the alerts up to its last load day.

    Alerts are stored under the batch's number before the batch counts as taken: one that is
    replayed after a stop writes the same alerts to the same place.
    """
    spark = lines.sparkSession
    store = _store(spark, table)
    batch, closed = _progress(store)
    until = lines.agg(F.max(utc_date("loaded_at"))).first()[0]
    if batch_id <= batch or until is None:
        return
    until = max(until, closed)
    sid, attended = null_token("student_id"), lenient_date(null_token("metric_date"))
    known = F.greatest(F.date_add(utc_date("loaded_at"), 1), F.date_add(attended, 1), F.lit(closed + dt.timedelta(days=1)))
    fresh = stash(
        lines.where(~is_blank_id(sid) & (lenient_double(null_token("session_attended_min")) > 0) & attended.isNotNull())
        .groupBy(sid.alias("student_id"), attended.alias("attended"))
        .agg(F.min(known).alias("known"))
        .groupBy("student_id")
        .agg(F.collect_list(F.struct("known", "attended")).alias("days")),
        "attended",
    )
    seen = merge_seen(store.read(SEEN_SCHEMA).unionByName(fresh.withColumn("closed", F.lit(closed))))
    raised = turns(seen).where(_between(closed, until)).withColumn("batch", F.lit(batch_id).cast("long"))
    raised.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(f"{table}/turns")
    store.add(fresh.withColumn("closed", F.lit(until)), json.dumps({"batch": batch_id, "closed": until.isoformat()}))


def absence_query(spark: SparkSession, landing: str, schema, table: str, checkpoint: str):
    """Start (availableNow) the stream of metric lines from `landing` into the alerts of `table`.

    All that has arrived is one batch, so files of different load days may be read in any order.
    """
    return (
        spark.readStream.schema(schema)
        .parquet(landing)
        .writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(lambda lines, batch_id: take_lines(lines, table, batch_id))
        .trigger(availableNow=True)
        .start()
    )


def read_alerts(spark: SparkSession, table: str, roster: DataFrame, as_of: dt.date) -> DataFrame:
    """Alerts of the roster's students up to `as_of`. For days after the last load day, they
    follow from what is known so far."""
    store = _store(spark, table)
    batch, closed = _progress(store)
    coming = turns(store.read(SEEN_SCHEMA)).where(_between(closed, as_of))
    if batch >= 0:
        stored = spark.read.schema(TURN_SCHEMA).parquet(f"{table}/turns").where(F.col("batch") <= batch)
        coming = coming.unionByName(stored.where(_between(BEGINNING, as_of)).drop("batch"))
    back = F.lead("day").over(Window.partitionBy("student_id").orderBy("day"))
    alerts = coming.withColumn("returned_on", back).where(F.col("last_attended").isNotNull())
    return alerts.join(roster.select("student_id", "facilitator_email"), "student_id").select(
        "student_id", F.col("day").alias("alert_date"), "last_attended", "returned_on", "facilitator_email"
    )
