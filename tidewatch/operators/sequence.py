"""Dense 1..n numbering of rows without funnelling a table through one task.

A plain `row_number()` over an unpartitioned (or hot-keyed) window sorts every row in a
single task. Here the order is a low-cardinality key (a score, a tier, a column index)
followed by a unique numeric tiebreak (a source line number). Rows are counted per
(group, key, tiebreak bucket); running offsets are taken over that small count table, and
each bucket is numbered by its own window task, which never holds more than
`bucket_width` rows whatever the skew of the group or the key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewatch.workspace import stash

DEFAULT_BUCKET_WIDTH = 1 << 20


def _sorted(name: str, descending: bool) -> Column:
    c = F.col(name)
    return c.desc_nulls_last() if descending else c.asc_nulls_last()


def _null_safe_on(left: DataFrame, right: DataFrame, cols: Sequence[str], prefix: str) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & left[c].eqNullSafe(right[prefix + c])
    return cond


def number_rows(
    df: DataFrame,
    keys: Sequence[tuple[str, bool]],
    tiebreak: str,
    partition_by: Sequence[str] = (),
    out: str = "rank",
    bucket_width: int = DEFAULT_BUCKET_WIDTH,
    materialize: bool = True,
) -> DataFrame:
    """Add `out` = 1..n within each `partition_by` group.

    Rows are ordered by `keys` (column name, descending?) with nulls last, then by the
    numeric `tiebreak` ascending, which must be unique within a group. Null group values
    form a group of their own.

    The input is read three times (counts, offsets, numbering). With `materialize` it is
    written once to the shared folder first, so an expensive upstream plan runs once
    and every branch sees exactly the same rows; callers should narrow it to the columns
    they need beforehand.
    """
    key_names = [k for k, _ in keys]
    part = list(partition_by)
    bucket = "_seq_bucket"
    d = df.withColumn(bucket, F.floor(F.col(tiebreak) / F.lit(bucket_width)))
    if materialize:
        d = stash(d, "numbering")
    grp = part + key_names + [bucket]

    counts = d.groupBy(*grp).agg(F.count(F.lit(1)).alias("_seq_n"))
    key_totals = counts.groupBy(*part, *key_names).agg(F.sum("_seq_n").alias("_seq_nk"))
    before = Window.unboundedPreceding
    w_key = Window.partitionBy(*part).orderBy(*[_sorted(k, desc) for k, desc in keys])
    key_off = key_totals.select(
        *part,
        *key_names,
        F.coalesce(F.sum("_seq_nk").over(w_key.rowsBetween(before, -1)), F.lit(0)).alias("_seq_ok"),
    )
    w_bucket = Window.partitionBy(*part, *key_names).orderBy(bucket).rowsBetween(before, -1)
    bucket_off = counts.select(
        *grp, F.coalesce(F.sum("_seq_n").over(w_bucket), F.lit(0)).alias("_seq_ob")
    )
    pk = "_k_"
    key_off_r = key_off.select(*[F.col(c).alias(pk + c) for c in part + key_names], "_seq_ok")
    offsets = bucket_off.join(
        key_off_r, _null_safe_on(bucket_off, key_off_r, part + key_names, pk), "inner"
    ).select(*[F.col(c).alias(pk + c) for c in grp], (F.col("_seq_ok") + F.col("_seq_ob")).alias("_seq_base"))

    joined = d.join(offsets, _null_safe_on(d, offsets, grp, pk), "inner").drop(*[pk + c for c in grp])
    w_row = Window.partitionBy(*grp).orderBy(F.col(tiebreak).asc())
    return joined.withColumn(
        out, (F.col("_seq_base") + F.row_number().over(w_row)).cast("long")
    ).drop("_seq_base", bucket)


def number_sorted(df: DataFrame, order: Sequence[Column], out: str = "position") -> DataFrame:
    """Add `out` = 1..n in the total order `order` (which must be a strict order).

    For keys of unbounded cardinality (text): a range-partitioned sort, materialised once
    (written to the shared folder) so that partition indexes are stable, then per-partition
    offsets (one small row per partition) are added to each row's index in its partition.
    """
    s = (
        df.orderBy(*order)
        .withColumn("_sq_p", F.spark_partition_id().cast("long"))
        .withColumn("_sq_m", F.monotonically_increasing_id())
    )
    s = stash(s, "sorted")
    local = F.col("_sq_m") - F.shiftleft(F.col("_sq_p"), 33)
    counts = s.groupBy("_sq_p").agg(F.count(F.lit(1)).alias("_sq_n"))
    w = Window.orderBy("_sq_p").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition of `s`: a bounded side, safe to broadcast.
    offsets = counts.select("_sq_p", F.coalesce(F.sum("_sq_n").over(w), F.lit(0)).alias("_sq_off"))
    return (
        s.join(F.broadcast(offsets), "_sq_p")
        .withColumn(out, (F.col("_sq_off") + local + 1).cast("long"))
        .drop("_sq_p", "_sq_m", "_sq_off")
    )
