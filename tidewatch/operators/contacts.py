"""Who contacts whom, and when: the week's call plan and one message per parent phone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewatch.functions import is_blank_id
from tidewatch.operators.sequence import number_rows

PLAN_COLUMNS = ("student_id", "facilitator", "risk_level", "contact_date", "position")


def facilitator_key(email: Column) -> Column:
    """The address in lower case without surrounding white space; null where it is blank."""
    return F.when(~is_blank_id(email), F.lower(F.regexp_replace(email, r"(?U)^\s+|\s+$", "")))


def contact_plan(at_risk: DataFrame, first_day: dt.date, days: int = 4) -> DataFrame:
    """One row per at-risk student: the day of the call, and its place among the
    facilitator's calls of that day.

    A facilitator's students are taken by score, then roster line (`_ord`). CRITICAL ones are
    called on `first_day`. Each HIGH one gets the day with the fewest calls so far, the earliest
    of several. With `c` critical students this means that the other days are dealt in turn until
    each has `c` calls, and then all days in turn; so every row finds its day from its own
    rank and `c` alone. Students without a facilitator address get neither day nor position.
    """
    rows = at_risk.select("student_id", "risk_level", "risk_score", "_ord", facilitator_key(F.col("facilitator_email")).alias("facilitator"))
    known = rows.where("facilitator is not null")
    ranked = number_rows(known, keys=[("risk_level", False), ("risk_score", True)], tiebreak="_ord", partition_by=["facilitator"])
    critical = known.groupBy("facilitator").agg(F.count_if(F.col("risk_level") == "CRITICAL").alias("_c"))
    c, high = F.col("_c"), F.col("rank") - F.col("_c") - 1  # place among the HIGH ones, from 0
    others = max(days - 1, 1)
    filling, level = high < c * (days - 1), high - c * (days - 1)
    day = F.when(high < 0, 0).when(filling, high % others + 1).otherwise(level % days)
    place = F.when(high < 0, F.col("rank")).when(filling, F.floor(high / others) + 1).otherwise(c + F.floor(level / days) + 1)
    planned = ranked.join(critical, "facilitator").withColumns(
        {"contact_date": F.date_add(F.lit(first_day), day.cast("int")), "position": place.cast("long")}
    )
    return planned.select(*PLAN_COLUMNS).unionByName(
        rows.where("facilitator is null").select(*PLAN_COLUMNS[:3]), allowMissingColumns=True
    )


def phone_key(phone: Column) -> Column:
    """A phone as ten digits from 0, or null where it can't be read as such.

    White space and hyphens don't count, and nine digits have lost their leading 0.
    """
    digits = F.regexp_replace(phone, r"(?U)[\s-]", "")
    return F.when(digits.rlike(r"^0[0-9]{9}\z"), digits).when(digits.rlike(r"^[1-9][0-9]{8}\z"), F.concat(F.lit("0"), digits))


def parent_messages(enriched_at_risk: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(one message per usable phone, students to follow up by other means).

    A parent of several at-risk students gets the message of the one with the highest score
    (of equal ones, the first in the roster); all of them are listed in this order.
    """
    rows = enriched_at_risk.withColumn("phone", phone_key(F.col("parent_phone")))
    order = F.struct((-F.col("risk_score")).alias("s"), "_ord", "student_id")
    send = rows.where("phone is not null").groupBy("phone").agg(
        F.transform(F.sort_array(F.collect_list(order)), lambda x: x["student_id"]).alias("student_ids"),
        F.min_by("whatsapp_message", order).alias("whatsapp_message"),
    )
    return send, rows.where("phone is null").select("student_id", "facilitator_email", "parent_phone")
