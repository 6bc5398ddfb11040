"""Each student's latest facilitator note, kept current while note lines stream in.

The newest note per student is a streaming aggregate (max by date, then line) held in
the checkpointed state store; changed students are upserted into a versioned table.
Lines without a student ID are left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.functions import is_blank_id, lenient_date, null_token
from tidewatch.streaming.sink import latest_table, upsert_by_key


def latest_note_query(spark: SparkSession, landing: str, schema, table: str, checkpoint: str, files_per_batch: int = 1000):
    lines = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(landing)
    sid = null_token("student_id")
    typed = lines.where(~is_blank_id(sid)).select(
        sid.alias("student_id"),
        lenient_date(null_token("note_date")).alias("note_date"),
        null_token("note_text").alias("note_text"),
        F.col("row_id"),
    )
    key = F.struct(F.col("note_date").isNotNull(), F.col("note_date"), F.col("row_id"))
    agg = typed.groupBy("student_id").agg(
        F.max_by(F.struct(F.col("note_date").alias("d"), F.col("note_text").alias("t")), key).alias("_n")
    )
    out = agg.select("student_id", F.col("_n.d").alias("latest_note_date"), F.col("_n.t").alias("latest_note_text"))
    return (
        out.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda df, batch_id: upsert_by_key(df, table, "student_id", batch_id))
        .trigger(availableNow=True)
        .start()
    )


def read_latest_notes(spark: SparkSession, table: str) -> DataFrame:
    return latest_table(spark, table, "student_id", "student_id string, latest_note_date date, latest_note_text string")
