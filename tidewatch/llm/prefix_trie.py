"""The trie of conversation beginnings, as a table of nodes.

Conversations that share their first turns share a path from the root: what a model has
read of one need not be read again for the others. `build_trie` says, for every distinct
beginning, which conversations go through it and how many words they could share.

Conversations are sorted by the digests of their turns, so that those with an equal
beginning lie side by side. Between neighbours stands the number of first turns they have
in common. A beginning of d turns reaches as far to each side as these numbers stay at d or
more, which a sparse table of minima answers by binary search, for every beginning on its
own. The sorted rows are worked through in blocks. A beginning that touches the edge of its
block is put together from one row per block, so a beginning that most conversations share
costs no task more than its block.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewatch.llm.columns import text_of
from tidewatch.workspace import stash

#: Bytes that stand for a turn: the first half of a SHA-256 digest of its role and text.
DIGEST = 16
#: Turns and conversations in a block.
BLOCK = 1_000_000
WORD = r"[^\x20\x09-\x0D]+"
#: The id of all rows that have none.
NO_ID = -(1 << 63)

PART = (
    "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, "
    "words long, members array<long>, key binary, parent_key binary, block long, at_start boolean, at_end boolean"
)
MEASURES = ("n_convs", "n_children", "n_leaves", "saved_tokens")


class RunMinima:
    """Sparse table: the minima of all runs of 1, 2, 4, ... neighbouring values."""

    def __init__(self, values: np.ndarray):
        self.size, self.runs = len(values), [values]
        while (width := 1 << len(self.runs)) <= self.size:
            last = self.runs[-1]
            self.runs.append(np.minimum(last[: -width // 2], last[width // 2 :]))

    def right_end(self, start: np.ndarray, least: np.ndarray) -> np.ndarray:
        """For each start, where the values from there on first fall under `least`."""
        end = start.copy()
        for k in reversed(range(len(self.runs))):
            inside = np.flatnonzero(end <= self.size - (1 << k))
            end[inside[self.runs[k][end[inside]] >= least[inside]]] += 1 << k
        return end

    def left_end(self, end: np.ndarray, least: np.ndarray) -> np.ndarray:
        """For each end, where the unbroken values of `least` or more before it begin."""
        start = end.copy()
        for k in reversed(range(len(self.runs))):
            inside = np.flatnonzero(start >= 1 << k)
            start[inside[self.runs[k][start[inside] - (1 << k)] >= least[inside]]] -= 1 << k
        return start

    def over(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """The minimum of each non-empty range: that of two runs that cover it."""
        level, least = np.frexp(end - start)[1] - 1, np.empty(len(start), self.runs[0].dtype)
        for k in np.unique(level):
            at = level == k
            least[at] = np.minimum(self.runs[k][start[at]], self.runs[k][end[at] - (1 << k)])
        return least


def shared_turns(turns: np.ndarray, first: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """How many first turns each row has in common with the row before it; -1 for the first row."""
    least = np.minimum(lengths[1:], lengths[:-1])
    row = np.repeat(np.arange(len(least)), least)
    place = np.arange(len(row)) - np.repeat(np.cumsum(least) - least, least)
    differ = (turns[first[row] + place] != turns[first[row + 1] + place]).any(axis=1)
    shared = least.copy()
    np.minimum.at(shared, row[differ], place[differ])
    return np.concatenate([[-1], shared])


def path_keys(turns: np.ndarray) -> list[bytes]:
    """Digests of a path's beginnings, from the empty one on."""
    so_far = hashlib.sha256()
    keys = [so_far.digest()]
    for t in turns:
        so_far.update(t.tobytes())
        keys.append(so_far.digest())
    return keys


def block_nodes(conv: np.ndarray, turns: np.ndarray, words: np.ndarray, lengths: np.ndarray, block: int) -> pa.RecordBatch:
    """All beginnings found in a block of sorted conversations, in the columns of `PART`.

    A beginning that holds the first or the last row may go on in another block. It gets a
    `key`, and its counts are those of this block alone.
    """
    n = len(conv)
    first = np.concatenate([[0], np.cumsum(lengths)])
    shared = shared_turns(turns, first, lengths)
    minima = RunMinima(shared)

    # Candidates: for each row, the beginnings that the row before it doesn't have.
    new = lengths - shared
    at = np.cumsum(new) - new
    row = np.repeat(np.arange(n), new)
    depth = np.arange(len(row)) - at[row] + shared[row] + 1
    end = minima.right_end(row + 1, depth)
    above = np.flatnonzero(depth > 0)
    start_above = minima.left_end(row[above] + 1, depth[above] - 1) - 1
    parent = np.full(len(row), -1)
    parent[above] = at[start_above] + depth[above] - 2 - shared[start_above]

    said = np.concatenate([[0], np.cumsum(words)])  # words before each turn of the block
    before = said[first[row] + np.maximum(depth - 1, 0)]  # words before a beginning's last turn
    of_all = said[first[end]] - said[first[row]] - (end - row) * (before - said[first[row]])
    once = np.concatenate([[0], np.cumsum(said[first[1:]] - said[first[:-1] + np.maximum(shared, 0)])])
    of_nodes = once[end] - once[row + 1] + said[first[row + 1]] - before
    last_of_leaf = np.concatenate([shared[1:] < lengths[:-1], [True]])
    leaves = np.concatenate([[0], np.cumsum(last_of_leaf)])
    smallest = RunMinima(conv).over(row, end)

    # Equal conversations follow each other; the first of them holds the node where they end.
    repeats = shared == lengths
    repeats[1:] &= lengths[1:] == lengths[:-1]
    copies = np.diff(np.append(np.flatnonzero(~repeats), n))
    ending = np.zeros(len(row) + 1, np.int64)
    ending[1:][depth == lengths[row]] = copies

    at_start, at_end = row == 0, end == n
    key = np.full(len(row), None, object)
    for side, path in ((at_start, turns[: first[1]]), (at_end, turns[first[n - 1] :])):
        keys = path_keys(path)
        for i in np.flatnonzero(side):
            key[i] = keys[depth[i]]
    columns = {
        "conv_id": smallest,
        "depth": depth,
        "parent_conv_id": pa.array(smallest[parent], mask=parent < 0),
        "n_convs": end - row,
        "n_children": np.bincount(parent[above], minlength=len(row)),
        "n_leaves": leaves[end] - leaves[row],
        "saved_tokens": of_all - of_nodes,
        "words": np.where(depth > 0, np.append(words, 0)[first[row] + np.maximum(depth - 1, 0)], 0),
        "members": pa.ListArray.from_arrays(pa.array(np.cumsum(ending), pa.int32()), pa.array(conv)),
        "key": pa.array(key, pa.binary()),
        "parent_key": pa.array(np.where(parent < 0, None, key[parent]), pa.binary()),
        "block": np.full(len(row), block),
        "at_start": at_start,
        "at_end": at_end,
    }
    return pa.RecordBatch.from_pydict(columns)


def blocks_of(batches: Iterable[pa.RecordBatch], size: int) -> Iterator[pa.Table]:
    """Neighbouring batches put together until they hold `size` turns and conversations."""
    held, n = [], 0
    for batch in batches:
        held.append(batch)
        n += len(batch) + len(batch["words"].flatten())
        if n >= size:
            yield pa.Table.from_batches(held).combine_chunks()
            held, n = [], 0
    if n:
        yield pa.Table.from_batches(held).combine_chunks()


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per conversation: `conv_id`, `path` (the joined digests of its turns) and the
    `words` of each turn."""
    role, text = text_of("role"), text_of("text")
    digest = F.substring(F.sha2(F.concat(F.length(role).cast("string"), F.lit(" "), role, text).cast("binary"), 256), 1, 2 * DIGEST)
    turn = F.struct("turn", digest.alias("digest"), F.regexp_count(text, F.lit(WORD)).alias("words"))
    rows = turns.select(F.coalesce("conv_id", F.lit(NO_ID)).alias("conv_id"), turn.alias("turn"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.coalesce("conv_id", F.lit(NO_ID)).alias("conv_id")), allowMissingColumns=True)
    return (
        rows.groupBy("conv_id")
        .agg(F.array_sort(F.collect_list("turn")).alias("turns"))
        .select(
            "conv_id",
            F.unhex(F.array_join(F.transform("turns", lambda t: t["digest"]), "")).alias("path"),
            F.transform("turns", lambda t: t["words"]).alias("words"),
        )
    )


def join_blocks(parts: DataFrame) -> DataFrame:
    """Beginnings that touch the edge of a block, put together from their blocks.

    What two blocks both counted counts once: a beginning that goes on from an earlier block
    was counted there as a child and with its words, and the last conversation of a block is
    no end of a path if the next block goes on with it.
    """
    along = Window.partitionBy("key").orderBy("block")
    down_first = Window.partitionBy("block", "at_start").orderBy(F.desc("depth"))
    down_last = Window.partitionBy("block", "at_end").orderBy(F.desc("depth"))
    again = F.col("at_start") & F.col("_again")
    return (
        parts.where(F.col("key").isNotNull())
        .withColumns({"_again": F.lag("block").over(along).isNotNull(), "_goes_on": F.lead("block").over(along).isNotNull()})
        .withColumns(
            {
                "_words_again": F.when(F.col("at_start"), F.sum(F.when(again, F.col("words")).otherwise(0)).over(down_first)).otherwise(0),
                "_child_again": F.when(F.col("at_start"), F.coalesce(F.lag(again.cast("int")).over(down_first), F.lit(0))).otherwise(0),
                "_leaf_goes_on": F.when(F.col("at_end"), F.first(F.col("_goes_on").cast("int")).over(down_last)).otherwise(0),
            }
        )
        .groupBy("key")
        .agg(
            F.min("conv_id").alias("conv_id"),
            F.first("depth").alias("depth"),
            F.first("parent_key").alias("parent_key"),
            F.sum("n_convs").alias("n_convs"),
            F.sum(F.col("n_children") - F.col("_child_again")).alias("n_children"),
            F.sum(F.col("n_leaves") - F.col("_leaf_goes_on")).alias("n_leaves"),
            F.sum(F.col("saved_tokens") + F.col("_words_again")).alias("saved_tokens"),
        )
    )


def build_trie(turns: DataFrame, conversations: DataFrame | None = None, block: int = BLOCK) -> tuple[DataFrame, DataFrame]:
    """The nodes of the trie, and the conversations that end at each.

    `turns` has `conv_id`, `turn` (the order within a conversation, null first), `role` and
    `text`; other columns are ignored. `conversations` may list further ids in `conv_id`, of
    conversations without turns. Two turns are the same if role and text are; null counts as
    empty. Turns with an equal number come in the order of their digests. Rows without a
    `conv_id` form one conversation, with the smallest possible id. An empty table has no nodes.

    A node is a distinct beginning of `depth` turns; the root has none and holds all
    conversations. Nodes: `conv_id` (the smallest id in the node; with `depth` it names the
    node), `depth`, `parent_conv_id` (null for the root), `n_convs`, `n_children`,
    `n_leaves` (nodes without children from here on down) and `saved_tokens` (words that
    need no second reading when conversations share this node and those below it).

    Ends: `conv_id, depth, members`: ids of conversations that end at a node, ascending. A
    node where very many end has several rows, whose lists follow each other.

    One conversation's digests must fit in a task; its texts are never gathered.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId()
        for i, rows in enumerate(blocks_of(batches, block)):
            paths, words = rows["path"].combine_chunks(), rows["words"].combine_chunks()
            lengths = np.diff(words.offsets.to_numpy()).astype(np.int64)
            digests = np.frombuffer(b"".join(paths.to_pylist()), np.uint64).reshape(-1, DIGEST // 8)
            found = block_nodes(rows["conv_id"].to_numpy(), digests, words.flatten().to_numpy().astype(np.int64), lengths, task << 32 | i)
            for at in range(0, len(found), 50_000):
                yield found.slice(at, 50_000)

    ranked = conversation_paths(turns, conversations).repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
    parts = stash(ranked.mapInArrow(find, PART), "trie")
    whole, measures = F.col("key").isNull(), [F.col(c) for c in MEASURES]
    joined = stash(join_blocks(parts), "trie-edges")  # a path or two per block
    above = joined.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent_conv_id"))
    inner = parts.where(whole & F.col("parent_key").isNull()).select("conv_id", "depth", "parent_conv_id", *measures)
    below = parts.where(whole & F.col("parent_key").isNotNull()).drop("parent_conv_id").join(above, "parent_key")
    edges = joined.join(above, "parent_key", "left")
    nodes = inner
    for more in (below, edges):
        nodes = nodes.unionByName(more.select("conv_id", "depth", "parent_conv_id", *measures))
    ends = parts.where(F.size("members") > 0)
    pieces = ends.where(~whole).drop("conv_id").join(joined.select("key", "conv_id"), "key")
    return nodes, ends.where(whole).select("conv_id", "depth", "members").unionByName(pieces.select("conv_id", "depth", "members"))


def digest_members(ends: DataFrame) -> DataFrame:
    """`conv_id, depth, ends_sha256`: per node, the SHA-256 digest of its members' decimal ids,
    joined by commas. Lists are read one after the other, however many there are."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, so_far = None, None
        for batch in batches:
            done = []
            for conv, depth, ids in zip(*(batch[c].to_pylist() for c in ("conv_id", "depth", "ids"))):
                if (conv, depth) == node:
                    so_far.update(b",")
                else:
                    if node:
                        done.append((*node, so_far.hexdigest()))
                    node, so_far = (conv, depth), hashlib.sha256()
                so_far.update(ids.encode())
            if done:
                yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*done))), ["conv_id", "depth", "ends_sha256"])
        if node:
            yield pa.RecordBatch.from_arrays([pa.array([x]) for x in (*node, so_far.hexdigest())], ["conv_id", "depth", "ends_sha256"])

    lists = ends.select("conv_id", "depth", F.col("members")[0].alias("first"), F.array_join("members", ",").alias("ids"))
    dealt = lists.repartition("conv_id", "depth").sortWithinPartitions("conv_id", "depth", "first")
    return dealt.select("conv_id", "depth", "ids").mapInArrow(digest, "conv_id long, depth long, ends_sha256 string")


def trie_digest(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The nodes of `build_trie` with `ends_sha256`, a digest of the conversations ending there."""
    nodes, ends = build_trie(turns, conversations)
    return nodes.join(digest_members(ends), ["conv_id", "depth"], "left").fillna(hashlib.sha256(b"").hexdigest(), "ends_sha256")
