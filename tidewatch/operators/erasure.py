"""Removing withdrawn students from line tables and recorded replies.

IDs are compared upper-cased and without surrounding white space, so that lines with a
mistyped ID go as well.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def person(student_id: Column | str) -> Column:
    """The form in which IDs are compared."""
    return F.upper(F.regexp_replace(student_id, r"(?U)^\s+|\s+$", ""))


def people(students: DataFrame) -> DataFrame:
    """The different students named in a `student_id` column, as one column `person`."""
    return students.select(person("student_id").alias("person")).where(F.col("person").isNotNull()).distinct()


def without_students(lines: DataFrame, withdrawn: DataFrame) -> DataFrame:
    """Lines of anyone but the `withdrawn` (see `people`); lines without an ID stay."""
    return lines.join(withdrawn, person("student_id") == F.col("person"), "left_anti")


def clear_replies(replies: DataFrame, withdrawn: DataFrame) -> DataFrame:
    """All replies, without the withdrawn students' IDs and items, and whether each `changed`.

    A body that is no JSON with an array `students` can't be cleared item by item: it becomes
    null if one of the withdrawn was requested. Bodies that lose nothing stay as they were written.
    """
    body = F.try_parse_json("body")
    items = F.try_variant_get(body, "$.students", "array<variant>")
    item_person = lambda item: person(F.try_variant_get(item, "$.student_id", "string"))
    none = F.array().cast("array<string>")
    named = F.concat(F.coalesce(F.transform("requested_ids", person), none), F.coalesce(F.transform(items, item_person), none))
    gone = (
        replies.select("reply_id", F.explode(named).alias("person"))
        .join(withdrawn, "person")
        .groupBy("reply_id")
        .agg(F.collect_set("person").alias("gone"))
    )
    stays = lambda who: ~F.coalesce(F.array_contains("gone", who), F.lit(False))
    kept = F.filter(items, lambda item: stays(item_person(item)))
    fields = F.try_variant_get(body, "$", "map<string,variant>")
    cleared = F.to_json(F.to_variant_object(F.transform_values(fields, lambda k, v: F.when(k == "students", F.to_variant_object(kept)).otherwise(v))))
    ids = F.filter("requested_ids", lambda i: stays(person(i)))
    lost_id = F.size(ids) < F.size("requested_ids")
    new_body = F.when(items.isNull(), F.when(~lost_id, F.col("body"))).when(F.size(kept) < F.size(items), cleared).otherwise(F.col("body"))
    found = replies.join(gone, "reply_id", "left")
    touched = F.col("gone").isNotNull()
    return found.select(
        *[
            {"requested_ids": F.when(touched, ids).otherwise(F.col(c)), "body": F.when(touched, new_body).otherwise(F.col(c))}.get(c, F.col(f"`{c}`")).alias(c)
            for c in replies.columns
        ],
        touched.alias("changed"),
    )
