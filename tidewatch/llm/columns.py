"""Small column and join helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
WHITE_SPACE = " \t\n\x0b\f\r"


def text_of(name: str = "text") -> Column:
    """The text column with null read as the empty string."""
    return F.coalesce(F.col(name), F.lit(""))


def ascii_lower(c: Column) -> Column:
    """Lower-case A-Z and leave every other letter alone (`lower` is quicker on pure ASCII)."""
    return F.when(F.length(c) == F.octet_length(c), F.lower(c)).otherwise(F.translate(c, UPPER, UPPER.lower()))


def without(df: DataFrame, *names: str) -> DataFrame:
    """`df` less the columns an operator is about to add, so that a clashing name is replaced."""
    taken = {n.lower() for n in names}
    return df.select(*[F.col(f"`{c}`") for c in df.columns if c.lower() not in taken])


def attach(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left") -> DataFrame:
    """Join on equal keys, where null equals null, keeping the key columns of `left`."""
    r = right.select(*[F.col(c).alias(f"_right_{c}" if c in keys else c) for c in right.columns])
    on = F.lit(True)
    for k in keys:
        on = on & F.col(k).eqNullSafe(F.col(f"_right_{k}"))
    return left.join(r, on, how).drop(*[f"_right_{k}" for k in keys])


def small_batches(docs: DataFrame) -> DataFrame:
    """`docs`, with the session set to hand rows to Python at most 8 MB at a time: a worker
    then needs little memory, however long the texts."""
    docs.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", 8 << 20)
    return docs
