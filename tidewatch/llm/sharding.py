"""Shards of near-equal size by histogram sort.

Rows are ordered by a key. The boundaries between shards are found by counting: bytes are
summed below evenly spaced probe keys, the gap that holds each wanted boundary is probed
again more finely, and so on until every boundary is within tolerance. Only then do rows
move, once, each to its shard. A key shared by many rows is cut between rows, so a hot
group never overfills a shard, while small groups of equal keys stay whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewatch.llm.columns import without
from tidewatch.llm.numbering import number_in_groups
from tidewatch.workspace import stash

KEY, ROW = "_shard_key", "_shard_row"


def _gap(key: int | None, lo: int, hi: int) -> Column:
    """Rows within a gap: of keys, or (where `key` is given) of the rows that share this key."""
    at = F.col(KEY if key is None else ROW)
    inside = (at >= F.lit(lo)) & (at < F.lit(hi))
    return inside if key is None else inside & (F.col(KEY) == F.lit(key))


def find_splitters(
    keyed: DataFrame, size: str, n_shards: int, tolerance: float, probes: int, group_share: float
) -> list[tuple[int, int]]:
    """The first `(key, row)` of shards 1, 2, ... so that the bytes below them are near-equal steps.

    A boundary is final when the bytes below it are within `tolerance` of a shard's mean
    size from the target, or no row is left to move across it, or it falls on a group of equal
    keys within `group_share` of a shard, which then stays whole. Each pass returns at most
    `n_shards * probes` sums to the driver, whatever the number of rows.
    """
    top = keyed.agg(F.max(ROW)).first()[0]
    if top is None:
        return []
    found: dict[int, tuple[int, int]] = {}
    total, gaps = None, {(None, 0, 1 << 62): (0, list(range(1, n_shards)))}  # gap: bytes below it, boundaries in it
    while gaps:
        which, cell = F.lit(None).cast("int"), F.lit(None).cast("long")
        for i, (key, lo, hi) in enumerate(gaps):
            step = -(-(hi - lo) // probes)
            inside = _gap(key, lo, hi)
            which = F.when(inside, F.lit(i)).otherwise(which)
            cell = F.when(inside, F.expr(f"({KEY if key is None else ROW} - {lo}L) div {step}L")).otherwise(cell)
        sums: dict[int, list] = {i: [] for i in range(len(gaps))}
        counted = keyed.select(which.alias("gap"), cell.alias("cell"), size).where("gap is not null")
        for r in counted.groupBy("gap", "cell").agg(F.sum(size).alias("b"), F.count(F.lit(1)).alias("n")).collect():
            sums[r.gap].append((r.cell, r.b, r.n))
        if total is None:
            total = sum(b for _, b, _ in sums[0])
        narrower: dict = {}
        for i, ((key, lo, hi), (below, wanted)) in enumerate(gaps.items()):
            step, at, cells = -(-(hi - lo) // probes), below, iter(sorted(sums[i]))
            c, b, n = next(cells)
            for k in wanted:
                target = total * k / n_shards
                while at + b < target and (after := next(cells, None)):
                    at, (c, b, n) = at + b, after
                start, end = lo + c * step, lo + (c + 1) * step
                first, last = target - at, at + b - target
                whole = key is None and step == 1 and b <= group_share * total / n_shards
                if min(abs(first), abs(last)) <= tolerance * total / n_shards or n == 1 or whole:
                    edge = start if abs(first) <= abs(last) else end
                    found[k] = (edge, 0) if key is None else (key, edge)
                elif step > 1:
                    narrower.setdefault((key, start, end), (at, []))[1].append(k)
                else:
                    narrower.setdefault((start, 0, top + 1), (at, []))[1].append(k)
        gaps = narrower
    return [found[k] for k in sorted(found)]


def shard_by_bytes(
    rows: DataFrame,
    key: Column,
    size: str,
    n_shards: int,
    tolerance: float = 0.001,
    probes: int = 1024,
    group_share: float = 0.01,
    rows_per_task: int = 1_000_000,
) -> DataFrame:
    """Add `shard` (0 to `n_shards` - 1) and `slot` (gapless from 0 within the shard).

    `key` is any column or expression; its hash orders the rows, so equal keys lie side by
    side. `size` names a column of whole numbers; null counts as 0. Shards hold near-equal
    sums of `size`: each boundary is off by at most `tolerance` of a shard or by the one row
    it falls on, or it lies beside a group of equal keys that holds up to `group_share` of a
    shard. Only larger groups are cut. Null keys are keys like any other, repeated rows are rows of their own, an
    empty table stays empty, and columns named `shard` or `slot` are replaced. `rows` is
    written once to the shared folder, so narrow it to what the shards should hold.
    """
    keyed = stash(
        without(rows, "shard", "slot").withColumns(
            {
                KEY: F.shiftrightunsigned(F.xxhash64(key), 2),
                ROW: F.monotonically_increasing_id(),
                "_shard_size": F.coalesce(F.col(size).cast("long"), F.lit(0)),
            }
        ),
        "shards",
    )
    shard = F.lit(0)
    for k, r in find_splitters(keyed, "_shard_size", n_shards, tolerance, probes, group_share):
        shard = shard + F.when((F.col(KEY) > k) | ((F.col(KEY) == k) & (F.col(ROW) >= r)), 1).otherwise(0)
    dealt = number_in_groups(keyed.withColumn("shard", shard), ["shard"], [KEY, ROW], "slot", rows_per_task)
    return dealt.drop(KEY, ROW, "_shard_size")
