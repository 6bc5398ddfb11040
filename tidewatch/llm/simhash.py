"""Near-duplicate documents by SimHash fingerprints, joined through a binary trie.

A fingerprint is 64 majority votes over the hashes of a text's word shingles, so similar
texts differ in few bits. Two fingerprints link when at most `max_bits` differ. All such
links are found by walking a binary trie against itself: pairs of nodes go down together,
differing bits are added up on the way, and a pair is left as soon as it has too many.
Of two linked fingerprints, one half differs in at most half of the bits allowed. So there are
two tries, each led by one half, and few branches of a trie have to meet.
The first levels are walked once over counts per prefix; each remaining pair of subtries is
a task of its own. Tasks return a spanning forest of their links, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewatch.llm.columns import attach, small_batches, text_of, without
from tidewatch.llm.components import components
from tidewatch.workspace import stash

SEED = 42
TOP_BITS = 12
#: Pairs of trie nodes with this many pairs of fingerprints or fewer are compared outright.
SMALL = 128
BLOCK = 100_000
BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def fingerprint(text: bytes, shingle: int) -> int:
    """SimHash of UTF-8 text as a signed 64-bit integer; see `add_fingerprints`."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(len(w) + 1 for w in words))
    starts = [0, *ends]
    spans = zip(starts, ends[shingle - 1 :] or ends[-1:])
    hashes = np.array([xxhash.xxh64_intdigest(joined[a : b - 1], SEED) for a, b in spans], "<u8")
    octets = hashes.view(np.uint8).reshape(-1, 8)
    votes = np.concatenate([np.bincount(octets[:, i], minlength=256) @ BITS for i in range(8)])
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view("<i8")[0])


def add_fingerprints(docs: DataFrame, shingle: int = 4) -> DataFrame:
    """Add `fingerprint`, a 64-bit integer made from the whole of `text`.

    A-Z count as lower case and words are split at ASCII white space. Every run of
    `shingle` words, repeats included, votes with the bits of its XXH64 hash (seed 42); a
    bit is set when more than half of the votes are. A shorter text votes once, as a whole;
    a null, empty or blank one gets 0.
    """

    @F.arrow_udf("long")
    def make(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([fingerprint(t.as_py(), shingle) for t in batch], pa.int64())

    return small_batches(docs).withColumn("fingerprint", make(text_of().cast("binary")))


def unite(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merge the sets of each `a[i]` and `b[i]`; `parent` maps every member to its set's least."""
    while True:
        a, b = parent[a], parent[b]
        apart = a != b
        if not apart.any():
            return
        a, b = a[apart], b[apart]
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        while (parent[parent] != parent).any():
            parent[:] = parent[parent]


def spread(start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """All numbers of the ranges from `start` to `end`, one range after the other."""
    size = end - start
    return np.repeat(start - np.cumsum(size) + size, size) + np.arange(size.sum())


def linked_pairs(
    left: np.ndarray, right: np.ndarray | None, max_bits: int, lead_bits: int = 32
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of fingerprints differing in at most `max_bits` bits, in blocks.

    Pairs of nodes with over `lead_bits` differing bits in the leading half are left early;
    pairs of fingerprints like that may be missing.

    Both inputs are sorted unsigned 64-bit arrays; with `right` None, `left` meets itself.
    A trie node is a range of a sorted array, so the trie is never built.
    """
    one = right is None
    right = left if one else right
    ones: dict[tuple[int, int], np.ndarray] = {}

    def half(side: int, depth: int, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Where the branch with bit `depth` set begins in each range."""
        if (side, depth) not in ones:
            bit = (left, right)[side] >> np.uint64(63 - depth) & np.uint64(1)
            ones[side, depth] = np.append(0, np.cumsum(bit.astype(np.int64)))
        set_bits = ones[side, depth]
        return high - (set_bits[high] - set_bits[low])

    start = np.array([[0], [len(left)], [0], [len(right)], [0]])
    stack = [(0, start)]
    while stack:
        depth, nodes = stack.pop()
        if nodes.shape[1] > BLOCK:
            middle = nodes.shape[1] // 2
            stack += [(depth, nodes[:, :middle]), (depth, nodes[:, middle:])]
            continue
        n = (nodes[1] - nodes[0]) * (nodes[3] - nodes[2])
        small = (n <= SMALL) | (depth == 64)
        if small.any():
            a, a_end, b, b_end, _ = nodes[:, small]
            i, j, j_end = spread(a, a_end), np.repeat(b, a_end - a), np.repeat(b_end, a_end - a)
            while len(i):
                near = np.flatnonzero(np.bitwise_count(left[i] ^ right[j]) <= max_bits)
                if one:
                    near = near[i[near] < j[near]]
                if len(near):
                    yield i[near], j[near]
                j = j + 1
                more = j < j_end
                i, j, j_end = i[more], j[more], j_end[more]
        a, a_end, b, b_end, bits = nodes[:, ~small]
        if len(a):
            a_half, b_half = half(0, depth, a, a_end), half(1, depth, b, b_end)
            same = [(a, a_half, b, b_half, bits), (a_half, a_end, b_half, b_end, bits)]
            cross = [(a, a_half, b_half, b_end, bits + 1), (a_half, a_end, b, b_half, bits + 1)]
            below = np.concatenate([np.array(x) for x in same + cross], axis=1)
            allowed = max_bits if depth >= 32 else min(lead_bits, max_bits)
            live = (below[0] < below[1]) & (below[2] < below[3]) & (below[4] <= allowed)
            if one:
                live &= below[0] <= below[2]
            stack.append((depth + 1, below[:, live]))


def forest(left: np.ndarray, right: np.ndarray | None, max_bits: int, lead_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect what `linked_pairs` connects, one fewer than nodes at most."""
    both = left if right is None else np.concatenate([left, right])
    parent = np.arange(len(both))
    for i, j in linked_pairs(left, right, max_bits, lead_bits):
        unite(parent, i, j if right is None else j + len(left))
    child = np.flatnonzero(parent != np.arange(len(both)))
    return both[child], both[parent[child]]


def top_pairs(counts: np.ndarray, node_size: int, max_bits: int) -> tuple[np.ndarray, list[list[tuple[int, int]]]]:
    """The trie's first levels: the subtrie of each prefix, and the pairs `(pair, side)` it takes part in.

    `counts` has the fingerprints per prefix of TOP_BITS bits. A node over `node_size` is
    split while its prefix allows, so a crowded branch becomes many subtries.
    """
    nodes, stack = [], [(0, 0)]
    while stack:
        depth, prefix = stack.pop()
        span = 1 << (TOP_BITS - depth)
        held = counts[prefix * span : (prefix + 1) * span].sum()
        if held > node_size and depth < TOP_BITS:
            stack += [(depth + 1, 2 * prefix), (depth + 1, 2 * prefix + 1)]
        elif held:
            nodes.append((depth, prefix))
    node_of, pairs, n = np.full(len(counts), -1), [[] for _ in nodes], 0
    depth, prefix = np.array(nodes).reshape(-1, 2).T
    for i, (d, p) in enumerate(nodes):
        span = 1 << (TOP_BITS - d)
        node_of[p * span : (p + 1) * span] = i
        shared = np.minimum(depth[i:], d)
        differing = np.bitwise_count((prefix[i:] >> (depth[i:] - shared)) ^ (p >> (d - shared)))
        for j in i + np.flatnonzero(differing <= max_bits):
            pairs[i].append((n, 0))
            if j != i:
                pairs[j].append((n, 1))
            n += 1
    return node_of, pairs


def swap_halves(name: str) -> Column:
    return F.shiftleft(name, 32).bitwiseOR(F.shiftrightunsigned(name, 32)).alias(name)


def near_links(prints: DataFrame, max_bits: int = 4, tasks: int = 64, node_size: int = 500_000) -> DataFrame:
    """Links `a, b` between distinct 64-bit `fingerprint` values that connect all those
    within `max_bits` bits of each other, directly or through others.

    `prints` holds each fingerprint once.
    """
    first = lead_links(prints, max_bits, tasks, node_size)
    second = lead_links(prints.select(swap_halves("fingerprint")), max_bits, tasks, node_size)
    return first.union(second.select(swap_halves("a"), swap_halves("b")))


def lead_links(prints: DataFrame, max_bits: int, tasks: int, node_size: int) -> DataFrame:
    """The links of `near_links` whose leading 32 bits differ in at most half of `max_bits`.

    Subtries hold about a `tasks`-th of them, and no more than `node_size` where 12 bits of
    prefix can tell them apart. A fingerprint is then needed in 79 pairs of subtries at most
    (for 4 bits), however many there are.
    """
    prefix = F.shiftrightunsigned("fingerprint", 64 - TOP_BITS)
    counts = np.zeros(1 << TOP_BITS, np.int64)
    for r in prints.groupBy(prefix.alias("p")).count().collect():
        counts[r.p] = r["count"]
    node_of, pairs = top_pairs(counts, max(1, min(node_size, int(counts.sum()) // tasks)), max_bits // 2)
    flat = np.array([x for p in pairs for x in p]).reshape(-1, 2)
    size = np.array([len(p) for p in pairs], np.int64)
    start = np.cumsum(size) - size

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            f = batch["fingerprint"].to_numpy(zero_copy_only=False)
            node = node_of[f.view(np.uint64) >> np.uint64(64 - TOP_BITS)]
            n = size[node]
            at = spread(start[node], start[node] + n)
            yield pa.RecordBatch.from_arrays([pa.array(flat[at, 0]), pa.array(flat[at, 1]), pa.array(np.repeat(f, n))], ["pair", "side", "f"])

    def link(batches: pa.Table) -> pa.Table:
        f, side = (batches[c].to_numpy() for c in ("f", "side"))
        left, right = (np.sort(f[side == s].view(np.uint64)) for s in (0, 1))
        a, b = forest(left, right if len(right) else None, max_bits, max_bits // 2)
        return pa.table({"a": a.view(np.int64), "b": b.view(np.int64)})

    return (
        prints.select("fingerprint")
        .mapInArrow(deal, "pair long, side long, f long")
        .groupBy("pair")
        .applyInArrow(link, "a long, b long")
    )


def near_groups(docs: DataFrame, max_bits: int = 4) -> DataFrame:
    """Add `component_id`: the smallest `doc_id` a row reaches over links of near fingerprints.

    Needs `doc_id` and `fingerprint`. Rows with equal fingerprints always share a group;
    rows without a `doc_id` are grouped too, and a group made only of them has a null id.
    `docs` is written once to the shared folder. A column `component_id` is replaced.
    """
    docs = stash(without(docs, "component_id"), "fingerprints")
    prints = docs.groupBy("fingerprint").agg(F.min("doc_id").alias("_first"))
    roots = components(near_links(prints, max_bits))
    rooted = attach(prints, roots.select(F.col("node").alias("fingerprint"), "root"), ["fingerprint"])
    rooted = rooted.withColumn("root", F.coalesce("root", "fingerprint"))
    least = rooted.groupBy("root").agg(F.min("_first").alias("component_id"))
    groups = rooted.join(least, "root").select("fingerprint", "component_id")
    return attach(docs, groups, ["fingerprint"], "inner")


def drop_near_copies(docs: DataFrame, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """One row of each group of near-duplicates: the one with the smallest `doc_id`.

    Of several rows with that `doc_id`, one stays. Columns are those of `docs`.
    """
    same = F.xxhash64(text_of()).alias("_same")
    prints = add_fingerprints(docs.select("doc_id", "text", same), shingle).select("doc_id", "_same", "fingerprint")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_same")).alias("_first")
    groups = near_groups(prints, max_bits)
    kept = groups.groupBy("component_id", F.when(F.col("component_id").isNull(), F.col("fingerprint"))).agg(first)
    marked = docs.select(F.struct("*").alias("_doc"), "doc_id", same)
    # Both steps deal rows by document, so each text moves once.
    found = attach(marked, kept.select("_first.doc_id", "_first._same"), ["doc_id", "_same"], "left_semi")
    return found.dropDuplicates(["doc_id", "_same"]).select("_doc.*")
