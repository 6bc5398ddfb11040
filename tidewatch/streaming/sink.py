"""A keyed table that micro-batches upsert into, writing only the keys that changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.plans.store import ChangeStore, newest


def _store(spark: SparkSession, path: str, key: str) -> ChangeStore:
    return ChangeStore(spark, path, newest(key, "_batch"))


def latest_table(spark: SparkSession, path: str, key: str, schema: str) -> DataFrame:
    """One row per key, as its last micro-batch left it; `schema` has the columns of the table."""
    return _store(spark, path, key).read(schema).drop("_batch")


def upsert_by_key(changes: DataFrame, path: str, key: str, batch_id: int) -> None:
    """Store a micro-batch. One that is replayed after a failure, but was stored, is skipped."""
    store = _store(changes.sparkSession, path, key)
    if int(store.state.mark or -1) < batch_id:
        store.add(changes.withColumn("_batch", F.lit(batch_id).cast("long")), str(batch_id))
