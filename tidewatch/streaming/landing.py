"""Staging of raw line tables as arriving files, for stream sources."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def stage_arrivals(lines: DataFrame, landing: str, before: dt.datetime | None = None, after: dt.datetime | None = None) -> None:
    """Append the lines loaded in [after, before) to `landing` as Parquet files, as many as
    the lines are stored in."""
    part = lines
    if after is not None:
        part = part.where(F.col("loaded_at") >= F.lit(after))
    if before is not None:
        part = part.where(F.col("loaded_at") < F.lit(before))
    part.write.mode("append").parquet(landing)
