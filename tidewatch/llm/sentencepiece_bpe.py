"""SentencePiece BPE encoding in vectorised merge rounds, and decoding.

Words of many texts are encoded together as one flat array of symbols. Each round finds
every word's best-ranked neighbouring pair, merges all its occurrences from the left at
once, and closes the gaps, until no pair is left to merge. The ids are those of the
sentencepiece library for models with byte fallback and identity normalisation.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.llm.columns import small_batches, text_of
from tidewatch.llm.word_table import WordTable

SPACE = "▁"
NONE = np.iinfo(np.int64).max
#: A symbol that is no piece of the vocabulary is its code point plus this.
CHAR = 1 << 22
WIDTH = 1 << 23
#: Longer words are first cut where no merge can happen.
LONG = 64


class MergeRounds:
    """Vectorised BPE with the pieces and scores of a sentencepiece model."""

    def __init__(self, model: sentencepiece.SentencePieceProcessor):
        pieces = {model.id_to_piece(i): i for i in range(model.get_piece_size())}
        special = lambda i: model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i)
        pieces = {p: i for p, i in pieces.items() if not special(i)}
        symbol = lambda s: pieces.get(s, CHAR + ord(s) if len(s) == 1 else None)
        self.bytes = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)], "<u4")
        self.symbol = np.arange(0x110000) + CHAR
        for p, i in pieces.items():
            if len(p) == 1:
                self.symbol[ord(p)] = i
        scores = np.array([model.get_score(i) for i in range(model.get_piece_size())])
        rank = np.unique(-scores, return_inverse=True)[1]
        pairs, touching = [], set()
        for piece, i in pieces.items():
            for cut in range(1, len(piece)):
                touching.add(ord(piece[cut - 1]) * WIDTH + ord(piece[cut]))
                left, right = symbol(piece[:cut]), symbol(piece[cut:])
                if left is not None and right is not None:
                    pairs.append((left * WIDTH + right, i))
        self.pairs, self.merged = np.array(sorted(pairs)).T
        self.touching = np.array(sorted(touching))
        self.rank = rank[self.merged]
        # After merging one of these pieces a pair of equal or better rank may appear beside
        # it, so its other occurrences in the word wait for their turn.
        self.one_by_one = np.zeros(len(rank), bool)
        for part in (self.pairs // WIDTH, self.pairs % WIDTH):
            piece = part < CHAR
            self.one_by_one[part[piece][self.rank[piece] <= rank[part[piece]]]] = True

    def _merge_of(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The piece that each pair merges into, and its rank (NONE: no merge)."""
        keys = left * WIDTH + right
        at = np.minimum(np.searchsorted(self.pairs, keys), len(self.pairs) - 1)
        return self.merged[at], np.where(self.pairs[at] == keys, self.rank[at], NONE)

    def _parts(self, flat: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Where a word starts, and where no piece holds two neighbours of a long word
        side by side: no merge crosses such a gap."""
        starts = np.zeros(len(flat), bool)
        starts[np.cumsum(sizes)[:-1]] = True
        at = np.flatnonzero(np.repeat(sizes > LONG, sizes) & ~starts)
        at = at[at > 0]
        starts[at[~np.isin(flat[at - 1] * WIDTH + flat[at], self.touching)]] = True
        starts[0] = True
        return starts

    def encode(self, words: list[str]) -> list[bytes]:
        """Ids of each word (none is empty); spaces included."""
        if not words:
            return []
        flat = np.frombuffer("".join(words).replace(" ", SPACE).encode("utf-32-le", "surrogatepass"), "<u4").astype(np.int64)
        sizes = np.array([len(w) for w in words])
        starts = self._parts(flat, sizes)
        word_of = np.repeat(np.arange(len(words)), sizes)[starts]
        part = np.cumsum(starts) - 1
        symbols = self.symbol[flat]
        into, rank = self._merge_of(symbols, np.append(symbols[1:], 0))
        rank[np.append(part[1:] != part[:-1], True)] = NONE
        done: list[tuple[np.ndarray, np.ndarray]] = []
        while len(symbols):
            first = np.flatnonzero(np.append(True, part[1:] != part[:-1]))
            best = np.repeat(np.minimum.reduceat(rank, first), np.diff(np.append(first, len(part))))
            over = best == NONE
            done.append((part[over], symbols[over]))
            hits = np.flatnonzero((rank == best) & ~over)
            if not len(hits):
                break
            # In a run of overlapping pairs every other one merges, from the left.
            index = np.arange(len(hits))
            run = np.maximum.accumulate(np.where(np.append(True, np.diff(hits) > 1), index, 0))
            first_hit = np.append(True, part[hits[1:]] != part[hits[:-1]])
            hits = hits[np.where(self.one_by_one[into[hits]], first_hit, (index - run) % 2 == 0)]
            symbols[hits] = into[hits]
            new = np.zeros(len(symbols), bool)
            new[hits] = True
            stay = ~over
            stay[hits + 1] = False
            symbols, part, into, rank, new = (x[stay] for x in (symbols, part, into, rank, new))
            # Only pairs beside a new symbol can have changed.
            changed = np.flatnonzero(new | np.append(new[1:], False))
            last = changed == len(symbols) - 1
            after = np.where(last, changed, changed + 1)
            into[changed], rank[changed] = self._merge_of(symbols[changed], symbols[after])
            rank[changed[last | (part[after] != part[changed])]] = NONE
        part, symbols = (np.concatenate(x) for x in zip(*done))
        order = np.argsort(part, kind="stable")
        return self._with_bytes(word_of[part[order]], symbols[order], len(words))

    def _with_bytes(self, owner: np.ndarray, symbols: np.ndarray, n: int) -> list[bytes]:
        """Ids per word, characters outside the vocabulary as the ids of their UTF-8 bytes."""
        code = symbols - CHAR
        width = np.where(code < 0x80, 1, np.where(code < 0x800, 2, np.where(code < 0x10000, 3, 4)))
        owner = np.repeat(owner, width)
        ids = np.repeat(symbols, width)
        start = np.cumsum(width) - width
        for i in np.flatnonzero(code >= 0):
            ids[start[i] : start[i] + width[i]] = self.bytes[list(chr(code[i]).encode("utf-8", "surrogatepass"))]
        ends = 4 * np.cumsum(np.bincount(owner, minlength=n))
        data = ids.astype("<u4").tobytes()
        return [data[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist())]


def split_words(text: str) -> list[str]:
    """Cut before each run of spaces, as no piece holds a space after another character.
    The model reads U+2581 as a space and adds one in front of the text."""
    if not text:
        return []
    text = text.replace(SPACE, " ")
    return re.findall(" +[^ ]*", " " + text) if "  " in text or text[0] == " " else [" " + w for w in text.split(" ")]


@lru_cache(maxsize=2)
def load(model_path: str) -> tuple[sentencepiece.SentencePieceProcessor, WordTable]:
    model = sentencepiece.SentencePieceProcessor(model_file=model_path)
    return model, WordTable(MergeRounds(model).encode)


def encode_texts(docs: DataFrame, model_path: str, text: str = "text") -> DataFrame:
    """Add `ids`: the text's token ids with begin and end ids, as little-endian unsigned
    32-bit integers in one binary value.

    Null and empty texts get the begin and end ids alone. Every row is encoded whole;
    other columns pass through, and a column named `ids` is replaced. `model_path` must be
    readable on every executor.
    """

    @F.arrow_udf("binary")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model, table = load(model_path)
        begin, end = (np.array([i], "<u4").tobytes() for i in (model.bos_id(), model.eos_id()))
        for batch in batches:
            # A few texts at a time keep the word lists small.
            parts = (batch.slice(i, 100).to_pylist() for i in range(0, len(batch), 100))
            ids = [begin + x + end for texts in parts for x in table.join(map(split_words, texts))]
            yield pa.array(ids, pa.binary())
            pa.default_memory_pool().release_unused()

    return small_batches(docs).withColumn("ids", encode(text_of(text)))


def decode_texts(docs: DataFrame, model_path: str, ids: str = "ids") -> DataFrame:
    """Add `decoded`: the text of each row's ids; null for null ids."""

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model, _ = load(model_path)
        for batch in batches:
            yield pa.array([model.decode(np.frombuffer(x.as_buffer(), "<u4").tolist()) if x.is_valid else None for x in batch], pa.string())

    return small_batches(docs).withColumn("decoded", decode(F.col(ids)))
