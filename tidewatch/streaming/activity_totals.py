"""Per-student activity totals kept current while metric lines stream in.

A streaming aggregation holds the totals in the state store (checkpointed, so a
restarted query neither loses nor double-counts lines); each micro-batch upserts the
changed students into a versioned totals table through `foreachBatch`. A line with a
missing student ID is kept under its own line key and gets its placeholder when the
table is read, numbered by line order exactly as in a full cleaning run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.functions import is_blank_id, lenient_double, null_token
from tidewatch.operators.sequence import number_rows
from tidewatch.streaming.sink import latest_table, upsert_by_key

TABLE_SCHEMA = (
    "key string, student_id string, missing_row long, session_total_min double, practice_total_q double, attendance_days long"
)
TOTALS = ("session_total_min", "practice_total_q", "attendance_days")


def totals_query(spark: SparkSession, landing: str, schema, table: str, checkpoint: str, files_per_batch: int = 1000):
    """Start (availableNow) the streaming aggregation from `landing` into `table`."""
    lines = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(landing)
    sid = null_token("student_id")
    keyed = lines.select(
        F.when(is_blank_id(sid), F.lit(None)).otherwise(sid).alias("student_id"),
        F.when(is_blank_id(sid), F.col("row_id")).alias("missing_row"),
        *[F.coalesce(lenient_double(null_token(c)), F.lit(0.0)).alias(c) for c in ("session_attended_min", "practice_questions")],
    ).withColumn("key", F.to_json(F.struct("student_id", "missing_row")))
    agg = keyed.groupBy("key").agg(
        F.max("student_id").alias("student_id"),
        F.max("missing_row").alias("missing_row"),
        F.sum("session_attended_min").alias("session_total_min"),
        F.sum("practice_questions").alias("practice_total_q"),
        F.count_if(F.col("session_attended_min") > 0).cast("long").alias("attendance_days"),
    )
    return (
        agg.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda df, batch_id: upsert_by_key(df, table, "key", batch_id))
        .trigger(availableNow=True)
        .start()
    )


def read_totals(spark: SparkSession, table: str) -> DataFrame:
    """Current totals, with missing IDs replaced by placeholders in line order."""
    t = latest_table(spark, table, "key", TABLE_SCHEMA)
    missing = t.where(F.col("missing_row").isNotNull()).withColumn("_k", F.lit(0))
    numbered = number_rows(missing, keys=[("_k", False)], tiebreak="missing_row", out="_n")
    placeholders = numbered.select(F.format_string("UNKNOWN_%03d", F.col("_n")).alias("student_id"), *TOTALS)
    known = t.where(F.col("missing_row").isNull()).select("student_id", *TOTALS)
    return known.unionByName(placeholders)
