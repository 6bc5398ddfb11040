"""Gapless numbers within groups of any size."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewatch.llm.columns import attach


def number_in_groups(rows: DataFrame, groups: Sequence[str], order: Sequence[str], out: str, rows_per_task: int = 1_000_000) -> DataFrame:
    """Add `out`: 0, 1, 2, ... within each combination of `groups`.

    A group of more than `rows_per_task` rows is dealt over several tasks by a hash of
    `order`; counts per part give each part its first number. Rows are in `order` within
    a part. `rows` is read three times, so pass a stored table. The counts are broadcast:
    one row per group and per `rows_per_task` rows, so there must be thousands of groups
    at most.
    """
    largest = rows.groupBy(*groups).count().agg(F.max("count")).first()[0] or 0
    parts = math.ceil(largest / rows_per_task)
    part = F.pmod(F.xxhash64(*order), F.lit(parts)).cast("int") if parts > 1 else F.lit(0)
    dealt = rows.withColumn("_part", part)
    before = Window.partitionBy(*groups).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        dealt.groupBy(*groups, "_part")
        .agg(F.count(F.lit(1)).alias("_n"))
        .select(*groups, "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    )
    within = Window.partitionBy(*groups, "_part").orderBy(*order)
    return (
        attach(dealt, F.broadcast(starts), [*groups, "_part"], "inner")
        .withColumn(out, F.col("_start") + F.row_number().over(within) - 1)
        .drop("_part", "_start")
    )
