"""Erasing withdrawn students from the stored tables and everything published from them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.config import DEFAULT_AS_OF
from tidewatch.operators import erasure
from tidewatch.plans import publish
from tidewatch.plans.pipeline import EngagementRun
from tidewatch.sources.tables import read_model_replies, read_table, table_path
from tidewatch.workspace import stash

LINE_TABLES = ("roster_rows", "metric_rows", "note_rows")


def erase_students(
    spark: SparkSession, tables_dir: str, withdrawn: DataFrame, cleared_dir: str, published_dir: str, as_of: dt.date = DEFAULT_AS_OF
) -> DataFrame:
    """Write the raw tables without the students in `withdrawn` (`student_id`) to `cleared_dir`,
    and publish all outputs anew from them; both replace what was there.

    Returns a row per table with what was removed. The tables in `tables_dir` are only read:
    retire them once readers use the cleared ones.
    """
    gone = erasure.people(withdrawn)  # not stored: the list names those to be forgotten
    report = []
    for name in LINE_TABLES:
        lines = read_table(spark, tables_dir, name)
        erasure.without_students(lines, gone).write.mode("overwrite").parquet(table_path(cleared_dir, name))
        before = lines.count()
        report.append((name, before, before - read_table(spark, cleared_dir, name).count(), 0))
    replies = stash(erasure.clear_replies(read_model_replies(spark, tables_dir), gone), "replies")
    replies.drop("changed").write.mode("overwrite").parquet(table_path(cleared_dir, "model_replies"))
    report.append(("model_replies", *replies.agg(F.count(F.lit(1)), F.lit(0), F.count_if("changed")).first()))

    run = EngagementRun(spark, cleared_dir, as_of=as_of)
    publish.publish_outputs(run, run.template_enriched, published_dir, dt.datetime.now(dt.timezone.utc))
    return spark.createDataFrame(report, "table_name string, rows_before long, rows_removed long, rows_changed long")
