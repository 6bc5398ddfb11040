"""Packing of tokenised documents into as few fixed-length sequences as possible.

Pieces of equal length are interchangeable, so the packing is worked out over the number
of pieces of each length, a table no larger than the sequence is long. Sequences are
planned by bin completion: take the longest piece left, search the fillings that go with
it, repeat the best one as often as pieces last, and search the last sequences together
where fewer might do. The pieces then take the planned places
by their number within their length, wherever they are stored.
"""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Iterator
from functools import lru_cache
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidewatch.llm.columns import small_batches, text_of, without
from tidewatch.llm.numbering import number_in_groups
from tidewatch.llm.word_table import WordTable
from tidewatch.workspace import stash

#: Small letters that the vocabulary's clean-up leaves as they are.
LETTERS = "a-zß-öø-ÿ"
#: A word of such letters and the marks that close it (an apostrophe may belong to either).
PLAIN = re.compile(f"([{LETTERS}]+)([!-&(-/:-@[-`{{-~]*)")


@lru_cache(maxsize=2)
def load(path: str) -> WordTable:
    """Ids of space-free words in UTF-8. `path` is a vocabulary that drops white space, so
    that a text's ids are those of its words in a row."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # one Spark task, one core
    tokenizer = Tokenizer.from_file(path)
    model = tokenizer.model
    beyond_ascii = filter(re.compile(f"[{LETTERS}]").match, map(chr, range(0x80, 0x100)))
    spelling = {ord(c): tokenizer.pre_tokenizer.pre_tokenize_str(c)[0][0] for c in beyond_ascii}

    def merged(part: str) -> bytes:
        ids = [token.id for token in model.tokenize(part.translate(spelling))]
        return struct.pack(f"<{len(ids)}I", *ids)

    marks = lru_cache(maxsize=10_000)(merged)

    def encode(words: list[bytes]) -> list[bytes]:
        # The letters of a plain word and its marks go straight to the merges, each on their
        # own, as the vocabulary would hand them on. That takes a fraction of the time.
        plain = [PLAIN.fullmatch(w.decode("utf-8", "replace")) for w in words]
        others = [w.decode("utf-8", "replace") for w, m in zip(words, plain) if not m]
        found = iter(tokenizer.encode_batch_fast(others, add_special_tokens=False))
        ids = []
        for word, m in zip(words, plain):
            if not m:
                ids.append(np.array(next(found).ids, "<u4").tobytes())
            elif m[2]:
                ids.append((table.known.get(word[: -len(m[2])]) or merged(m[1])) + marks(m[2]))
            else:
                ids.append(merged(m[1]))
        return ids

    table = WordTable(encode, most=900_000)
    return table


def split_words(text: bytes) -> list[bytes]:
    """Words between white space, with A-Z in lower case as the vocabulary has them. A special
    token counts only as it is written, and some accents (from U+0300 on, byte CC) join a small
    letter but not its capital, so texts that may hold either stay as they are."""
    return (text if b"<|" in text or b"\xcc" in text else text.lower()).split()


def cut_pieces(docs: DataFrame, vocabulary: str, length: int = 2048, end_id: int = 0) -> DataFrame:
    """Tokenise whole texts, end each with `end_id`, and cut only those over `length` ids.

    Returns `doc_id, piece, start, length, ids` (ids as little-endian unsigned 32-bit
    integers). A null or empty text is one piece holding the end id. Rows that repeat a
    `doc_id` are cut each on their own. `vocabulary` must be readable on every executor.
    """
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = load(vocabulary)
        for batch in batches:
            for at in range(0, len(batch), 128):  # a few texts at a time keep the word lists small
                part = batch.slice(at, 128)
                texts = [ids + end for ids in table.join(map(split_words, part["text"].to_pylist()))]
                pieces = [(d, i // (4 * length), i // 4, t[i : i + 4 * length]) for d, t in zip(part["doc_id"].to_pylist(), texts) for i in range(0, len(t), 4 * length)]
                doc, piece, start, ids = zip(*pieces)
                sizes = pa.array([len(x) // 4 for x in ids], pa.int64())
                columns = [pa.array(doc, pa.int64()), pa.array(piece, pa.int32()), pa.array(start, pa.int64()), sizes, pa.array(ids, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "piece", "start", "length", "ids"])
            pa.default_memory_pool().release_unused()

    texts = small_batches(docs).select(F.col("doc_id").cast("long"), text_of().cast("binary").alias("text"))
    return texts.mapInArrow(cut, "doc_id long, piece int, start long, length long, ids binary")


def fewest_sequences(left: np.ndarray) -> int:
    """A number of sequences below which the pieces can't fit.

    Pieces longer than half a sequence never meet. For every limit a, pieces of a up to half a
    sequence can only fill the room that pieces over half but not over the length less a leave.
    """
    room, n = len(left) - 1, np.arange(len(left))
    count, size = np.cumsum(left), np.cumsum(left * n)
    half = room // 2
    a = np.arange(1, half + 1)
    long = count[-1] - count[half]
    free = (count[room - a] - count[half]) * room - (size[room - a] - size[half])
    small = size[half] - size[a - 1]
    more = np.maximum(0, -(-(small - free) // room))
    return int(max(-(-size[-1] // room), long + more.max(initial=0)))


def fillings(left: np.ndarray, room: int, budget: Iterator[int]) -> Iterator[list[int]]:
    """Undominated sets of the pieces `left` that go into `room`, longest pieces first.

    A set is dominated if one of its pieces, two of them together, or none, can give way to a
    longer piece that still fits: whatever packing has the former, has the latter as well.
    """

    def dominated(chosen: list[int], space: int) -> bool:
        free = left[: room + 1].copy()
        for n in chosen:
            free[n] -= 1
        one = {0, *chosen}
        two = {x + y for i, x in enumerate(chosen) for y in chosen[:i]}
        return any(free[x + 1 : x + space + 1].any() for x in one) or any(free[x : x + space + 1].any() for x in two)

    stack: list[tuple[int, int, list[int]]] = [(room, room, [])]  # room, longest to try next, pieces so far
    while stack and next(budget, None) is not None:
        space, longest, chosen = stack.pop()
        open_to = np.flatnonzero(left[: min(space, longest) + 1])
        while len(open_to) and chosen.count(int(open_to[-1])) >= left[open_to[-1]]:
            open_to = open_to[:-1]
        if len(open_to):
            n = int(open_to[-1])
            stack += [(space, n - 1, chosen), (space - n, n, [*chosen, n])]
        elif not dominated(chosen, space):
            yield chosen


def repack(left: np.ndarray, most: int, budget: Iterator[int]) -> list[list[int]] | None:
    """Sequences for all pieces `left`, if there is a way with fewer than `most`.

    Bin completion: each level takes the longest piece left and tries the undominated fillings
    around it, best fit first. A branch is left when its sequences and the fewest that the
    remaining pieces need are no improvement.
    """
    left, bound, best = left.copy(), fewest_sequences(left), None

    def around_longest() -> Iterator[list[int]]:
        rest = left.copy()
        longest = int(np.flatnonzero(rest)[-1])
        rest[longest] -= 1
        return ([longest, *f] for f in fillings(rest, len(left) - 1 - longest, budget))

    levels, sequences = [around_longest()] if left.any() and bound < most else [], []
    while levels:
        if len(sequences) == len(levels):  # back from the level below
            np.add.at(left, sequences.pop(), 1)
        filling = next(levels[-1], None)
        if filling is None:
            levels.pop()
            continue
        np.subtract.at(left, filling, 1)
        sequences.append(filling)
        if not left.any():
            best, most = list(sequences), len(sequences)
            if most == bound:
                return best
        elif len(sequences) + fewest_sequences(left) < most:
            levels.append(around_longest())
    return best


def best_filling(left: np.ndarray, room: int, steps: int = 2000) -> list[int]:
    """Lengths of pieces that fill `room` best; `left[n]` pieces of length n remain.

    Branch and bound, longest pieces first, so the first filling is best fit and the
    incumbent. A branch is left when all pieces still open to it can't waste less than the
    incumbent does. After `steps` branches the incumbent is taken as it stands.
    """
    lengths = np.flatnonzero(left[: room + 1])
    reach = np.cumsum(lengths * left[lengths])  # ids in all pieces up to each length
    best, waste = [], room
    stack: list[tuple[int, int, list[int]]] = [(room, room, [])]  # room, longest to try next, pieces so far
    while stack and waste and steps:
        steps -= 1
        space, longest, chosen = stack.pop()
        i = int(np.searchsorted(lengths, min(space, longest), side="right")) - 1
        while i >= 0 and chosen.count(int(lengths[i])) >= left[lengths[i]]:
            i -= 1
        if i < 0 or space - reach[i] >= waste:
            continue
        n = int(lengths[i])
        stack += [(space, n - 1, chosen), (space - n, n, [*chosen, n])]
        if space - n < waste:
            best, waste = [*chosen, n], space - n
    return best


def fill_sequences(counts: np.ndarray) -> list[tuple[list[int], int]]:
    """Fillings and how often each is used: the longest piece left gets its best filling, which
    is repeated as often as pieces last."""
    left, plan = counts.copy(), []
    for longest in range(len(counts) - 1, 0, -1):
        while left[longest]:
            left[longest] -= 1
            filling = [longest, *best_filling(left, len(counts) - 1 - longest)]
            left[longest] += 1
            kinds, needed = np.unique(filling, return_counts=True)
            times = int((left[kinds] // needed).min())
            left[kinds] -= times * needed
            plan.append((filling, times))
    return plan


def plan_sequences(counts: np.ndarray, steps: int | None = 20_000, tail: int = 40) -> np.ndarray:
    """Places for `counts[n]` pieces of each length n, none over `len(counts) - 1`.

    Sequences are filled one by one. If that takes more than the proven least number, the last
    ones, where the misfits gather, are packed anew together: `tail` of them, for at most
    `steps` branches. With `steps=None` all sequences are searched to the end, so that the
    result is the fewest possible; that can take very long for more than some dozen pieces.

    Rows `(length, first, sequence, offset)`, sorted: pieces of this length numbered from
    `first` on, up to the next row's, go to `sequence`, `sequence` + 1, ... at `offset`.
    """
    plan = fill_sequences(counts)
    if sum(times for _, times in plan) > fewest_sequences(counts):
        again, last = np.zeros_like(counts), 0
        kept = list(plan)
        while kept and (steps is None or last + kept[-1][1] <= tail):
            filling, times = kept.pop()
            np.add.at(again, filling, times)
            last += times
        better = repack(again, last, count() if steps is None else iter(range(steps)))
        plan = plan if better is None else kept + [(f, 1) for f in better]
    used, sequence, places = np.zeros_like(counts), 0, []
    for filling, times in plan:
        offset = 0
        for n in filling:
            places.append((n, int(used[n]), sequence, offset))
            used[n] += times
            offset += n
        sequence += times
    return np.array(sorted(places), np.int64).reshape(-1, 4)


def place_pieces(pieces: DataFrame, length: int = 2048, steps: int | None = 20_000) -> DataFrame:
    """Add `sequence_id` and `offset` to pieces of 1 to `length` ids.

    Every piece gets a place; pieces of a sequence follow each other without gaps from 0.
    A piece of full length is a sequence as it stands and stays where it is stored.
    Needs `doc_id`, `piece`, `start` and `length`; other columns pass through. `pieces` is
    written once to the shared folder. Columns named like the new ones are replaced.
    `steps` bounds the search for fewer sequences; see `plan_sequences`.
    """
    pieces = stash(without(pieces, "sequence_id", "offset"), "pieces")
    counts = np.zeros(length + 1, np.int64)
    full = F.col("length") == length
    for r in pieces.where(~full).groupBy("length").count().collect():  # under `length` rows
        counts[r.length] = r["count"]
    places = plan_sequences(counts, steps)
    keys = places[:, 0] << 48 | places[:, 1]

    @F.arrow_udf("sequence_id long, offset long")
    def place(lengths: pa.Array, numbers: pa.Array) -> pa.Array:
        n, number = (x.to_numpy(zero_copy_only=False) for x in (lengths, numbers))
        at = np.searchsorted(keys, n << 48 | number, side="right") - 1
        sequence = places[at, 2] + number - places[at, 1]
        return pa.StructArray.from_arrays([pa.array(sequence), pa.array(places[at, 3])], ["sequence_id", "offset"])

    numbered = number_in_groups(pieces.where(~full), ["length"], ["doc_id", "piece"], "_number")
    packed = numbered.withColumn("_place", place("length", "_number")).select(*pieces.columns, "_place.*")
    # No sequence planned above has a number of the number of pieces or more.
    alone = F.lit(int(counts.sum())) + F.monotonically_increasing_id()
    return packed.unionByName(pieces.where(full).withColumns({"sequence_id": alone, "offset": F.lit(0).cast("long")}))
