"""Writers of the deliverables, each followed by a read-back of what was written.

Outputs live under one root folder (see `tidewatch.workspace`); every writer
replaces the earlier copy of its own output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewatch.functions import path_key

# Exact CSV dialect: header, '"' quoting with doubled inner quotes, no trimming, UTF-8.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def write_table(df: DataFrame, path: str, partition_by: str | None = None) -> DataFrame:
    """Write `df` as Parquet (replacing the earlier copy) and return the written table."""
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(partition_by)
    w.parquet(path)
    return df.sparkSession.read.parquet(path)


def write_csv(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


# Reading with a null marker that never occurs keeps a quoted empty field ("") as the empty
# string, while an unquoted empty field (how nulls are written) still reads as null.
READ_NULL_MARKER = "\u0000"


def read_csv_text(spark: SparkSession, path: str, columns: tuple[str, ...]) -> DataFrame:
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    return spark.read.options(**CSV_OPTIONS, multiLine="true", nullValue=READ_NULL_MARKER).schema(schema).csv(path)


#: Rows of a campus that are dealt to writers together.
CAMPUS_CHUNK = 1 << 12


def write_campus_outputs(ranked: DataFrame, path: str, partitions: int | None = None) -> None:
    """One folder per campus (named by its path key), rows in rank order.

    Every folder costs its writer a file, so writers share folders as well as rows. A campus
    has a place between 0 and 1 by the hash of its name; a large one has several, evenly
    spread and in rank order. Range partitioning on the place lets a very large campus span
    several writer tasks whose part files follow each other in rank order, and parts the many
    tiny campuses among all tasks.
    """
    spark = ranked.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sizes = ranked.groupBy("campus_id").agg(F.max("rank").alias("_size"))
    chunk = lambda rank: F.floor((F.col(rank) - 1) / F.lit(CAMPUS_CHUNK))
    start = F.pmod(F.xxhash64("campus_id"), F.lit(1 << 20)) / F.lit(1 << 20)
    keyed = ranked.join(sizes, "campus_id").select(
        *ranked.columns, path_key("campus_id").alias("path_key"), ((chunk("rank") + start) / (chunk("_size") + 1)).alias("_place")
    )
    (
        keyed.repartitionByRange(n, "_place", "path_key", "campus_id", "rank")
        .drop("_place")
        .sortWithinPartitions("path_key", "campus_id", "rank")
        .write.mode("overwrite")
        .partitionBy("path_key")
        .parquet(path)
    )


#: How Spark limits the tasks that list the folders of a table.
LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def read_campus_outputs(spark: SparkSession, path: str) -> DataFrame:
    """The rows of all campuses. A few tasks list the folders: by default each folder is a task
    of its own, which takes far longer to start than to run."""
    usual = spark.conf.get(LISTING_TASKS)
    spark.conf.set(LISTING_TASKS, min(int(usual), 4 * spark.sparkContext.defaultParallelism))
    try:
        return spark.read.parquet(path).drop("path_key")
    finally:
        spark.conf.set(LISTING_TASKS, usual)


def dashboard_records(df: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """One JSON object per row, keys in `columns` order, nulls written, '</' escaped."""
    record = F.to_json(F.struct(*[F.col(c) for c in columns]), {"ignoreNullFields": "false"})
    return df.select(F.col("student_id"), F.replace(record, F.lit("</"), F.lit("<\\/")).alias("record"))


def write_text_records(records: DataFrame, path: str) -> None:
    records.select("record").write.mode("overwrite").text(path)


def read_text_records(spark: SparkSession, path: str) -> DataFrame:
    lines = spark.read.text(path)
    return lines.select(F.get_json_object("value", "$.student_id").alias("student_id"), F.col("value").alias("record"))


def write_json(df: DataFrame, path: str) -> None:
    df.coalesce(1).write.mode("overwrite").json(path)  # a one-row log


def read_json(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).json(path)
