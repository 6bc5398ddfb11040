"""A table that is kept current by writing only what changes.

Changes are stored as they come, each in a partition of its own, and merged when the table
is read. Partitions of similar size are merged on disk now and then, so that each is more than
twice the size of the next one: there are few of them, and a row is rewritten only as often as
the table doubles. Partitions that are no longer needed are overwritten by later
changes. A change counts once the log names it, so a step that stopped half way leaves
the table as it was and can simply be repeated.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LOG_SCHEMA = "commit long, partitions array<int>, sizes array<long>, mark string, turn int"
#: States that the log keeps; readers of an earlier one may finish meanwhile.
KEPT = 4


@dataclass(frozen=True)
class State:
    commit: int = 0
    partitions: tuple[int, ...] = ()  # oldest changes first
    sizes: tuple[int, ...] = ()  # their rows
    mark: str | None = None  # what the caller noted with the last change


def newest(key: str, order: str) -> Callable[[DataFrame], DataFrame]:
    """Merge rule: of rows with the same `key`, the one with the greatest `order` stays."""

    def merge(rows: DataFrame) -> DataFrame:
        last = rows.groupBy(key).agg(F.max_by(F.struct(*[c for c in rows.columns if c != key]), order).alias("_last"))
        return last.select(key, "_last.*").select(*rows.columns)

    return merge


class ChangeStore:
    """Changes to a table under `path`. `merge` reduces rows of several changes to the rows of
    the table; merging merged rows again must give the same."""

    def __init__(self, spark: SparkSession, path: str, merge: Callable[[DataFrame], DataFrame]):
        self.spark, self.path, self.merge = spark, path, merge

    @cached_property
    def _states(self) -> list[State]:
        """The logged states, oldest first. Only one process may write to a table at a time."""
        try:
            log = self.spark.read.schema(LOG_SCHEMA).parquet(f"{self.path}/log").collect()  # `KEPT` rows
        except AnalysisException:
            return [State()]
        return sorted((State(r.commit, tuple(r.partitions), tuple(r.sizes), r.mark) for r in log), key=lambda s: s.commit)

    @property
    def state(self) -> State:
        return self._states[-1]

    def _write(self, rows: DataFrame, path: str, by: str) -> None:
        rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(by).parquet(f"{self.path}/{path}")

    def _commit(self, state: State) -> None:
        row = (state.commit, list(state.partitions), list(state.sizes), state.mark, state.commit % KEPT)
        self._write(self.spark.createDataFrame([row], LOG_SCHEMA).coalesce(1), "log", "turn")
        self._states = [*self._states, state][-KEPT:]

    def _put(self, rows: DataFrame) -> tuple[int, int]:
        """Write rows to a partition that no logged state uses; returns it and their number."""
        used = {p for s in self._states for p in s.partitions}
        free, write = next(i for i in range(len(used) + 1) if i not in used), uuid.uuid4().hex
        self._write(rows.withColumns({"_write": F.lit(write), "partition": F.lit(free)}), "rows", "partition")
        try:  # writing no rows leaves what the partition held before
            stored = self.spark.read.parquet(f"{self.path}/rows").where((F.col("partition") == free) & (F.col("_write") == write))
        except AnalysisException:
            return free, 0
        return free, stored.count()

    def _rows(self, partitions: tuple[int, ...]) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/rows").where(F.col("partition").isin(*partitions)).drop("partition", "_write")

    def add(self, changes: DataFrame, mark: str | None = None) -> None:
        """Store changes, and `mark` with them, as one step."""
        before, (partition, n) = self.state, self._put(changes)
        parts, sizes = (before.partitions + (partition,), before.sizes + (n,)) if n else (before.partitions, before.sizes)
        self._commit(State(before.commit + 1, parts, sizes, mark))
        self._tidy()

    def _tidy(self) -> None:
        """Merge the newest partitions as far back as they are of similar size."""
        s = self.state
        first, total = len(s.sizes) - 1, sum(s.sizes[-1:])
        while first > 0 and s.sizes[first - 1] <= 2 * total:
            first -= 1
            total += s.sizes[first]
        if first < len(s.sizes) - 1:
            partition, n = self._put(self.merge(self._rows(s.partitions[first:])))
            self._commit(State(s.commit + 1, s.partitions[:first] + (partition,), s.sizes[:first] + (n,), s.mark))

    def read(self, schema: str) -> DataFrame:
        """The table as of the last step; empty, with columns as in `schema`, before any."""
        s = self.state
        return self.merge(self._rows(s.partitions)) if s.partitions else self.spark.createDataFrame([], schema)
