"""Quality filter: fixed limits on repetition and length, then boosted trees over statistics."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.llm.boosted_trees import Trees, fit
from tidewatch.llm.columns import small_batches, text_of, without

WINDOW = 8
SYMBOLS = b"#*$%&|<>"
WHITE_SPACE = b" \t\n\x0b\f\r"
CONTINUATION = bytes(range(0x80, 0xC0))
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_upper", "n_marks", "n_distinct_words")

#: Inputs of the model, and whether the chance of good quality may only fall (-1) with them.
FEATURES = {
    "log_words": 0,
    "word_length": 0,
    "symbols_per_word": -1,
    "repeated_lines": -1,
    "repeated_words": -1,
    "upper_share": -1,
    "marks_per_word": -1,
    "distinct_words": 0,
}


def repeated_words(words: list[bytes]) -> int:
    """Words inside runs of 8 words that occur twice or more, the first occurrence included."""
    n = len(words) - WINDOW + 1
    if n < 2:
        return 0
    seen: dict[bytes, int] = {}
    ids = np.array([seen.setdefault(w, len(seen)) for w in words])
    # Runs of 1, 2, 4 and then 8 words get a number each, equal for equal runs.
    for size in (1, 2, 4):
        pairs = ids[:-size] * (len(words) + 1) + ids[size:]
        distinct, ids = np.unique(pairs, return_inverse=True)
        if len(distinct) == len(pairs):
            return 0
    often = np.bincount(ids)[ids] > 1
    edge = np.zeros(len(words) + 1, np.int64)
    edge[:n] += often
    edge[WINDOW:] -= often
    return int((np.cumsum(edge) > 0).sum())


def count(text: bytes) -> tuple[int, ...]:
    """The statistics named in COUNTS of one UTF-8 text."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    less = lambda drop: len(text) - len(text.translate(None, drop))
    return (
        len(words),
        len(text.translate(None, WHITE_SPACE + CONTINUATION)),
        less(SYMBOLS),
        len(lines) - len(set(lines)),
        repeated_words(words),
        less(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
        less(b"!?.,:;"),
        len(set(words)),
    )


def features(counts: np.ndarray) -> np.ndarray:
    """Model inputs in the order of FEATURES from rows of COUNTS."""
    words, chars, symbols, dup_lines, repeats, upper, marks, distinct = counts.T.astype(float)
    n = np.maximum(words, 1)
    return np.stack(
        [np.log1p(words), chars / n, symbols / n, dup_lines, repeats / n, upper / np.maximum(chars, 1), marks / n, distinct / n], axis=1
    )


def measure(docs: DataFrame, model: Trees | None = None) -> DataFrame:
    """Add `_measured`, a struct of `counts` and `chance`; see `add_counts`. `chance` is the
    model's probability of good quality, null without a model.

    One function does both: a second one on its results would need a Python worker of its own
    beside the first, for every running task.
    """

    @F.arrow_udf(f"counts struct<{', '.join(f'{c}: long' for c in COUNTS)}>, chance double")
    def measured(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            rows = np.array([count(t.as_py()) for t in batch], np.int64).reshape(-1, len(COUNTS))
            counts = pa.StructArray.from_arrays([pa.array(c) for c in rows.T], COUNTS)
            chance = pa.array(model.probability(features(rows))) if model else pa.nulls(len(rows), pa.float64())
            yield pa.StructArray.from_arrays([counts, chance], ["counts", "chance"])

    return small_batches(docs).withColumn("_measured", measured(text_of().cast("binary")))


def add_counts(docs: DataFrame) -> DataFrame:
    """Add `counts`, a struct of the statistics in COUNTS over the whole text (null: none)."""
    return measure(docs).withColumn("counts", F.col("_measured.counts")).drop("_measured")


def fit_quality(docs: DataFrame, labels: DataFrame, most_labels: int = 20_000) -> Trees | None:
    """Boosted trees for `quality` (0 or 1) from labelled documents.

    Uses at most `most_labels` labelled documents, those with the smallest hashes of
    `doc_id`, so the fit does not depend on how the table is stored. Labels that are null
    count as missing. None if no label matches a document.
    """
    known = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(F.max("quality").alias("_good"))
    known = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_labels)
    # At most `most_labels` rows of two numbers, so sending them to every task is safe.
    rows = add_counts(docs.select("doc_id", "text").join(F.broadcast(known), "doc_id"))
    got = rows.select("doc_id", "_good", "counts.*").toPandas().sort_values("doc_id", kind="stable")
    if got.empty:
        return None
    return fit(features(got[list(COUNTS)].to_numpy()), got["_good"].to_numpy(float), np.array(list(FEATURES.values())))


def rate_quality(docs: DataFrame, model: Trees | None, cut: float = 0.5, min_words: int = 20, most_repeated: int = 30) -> DataFrame:
    """Add `counts`, `base_failed` and `kept`.

    `base_failed` marks fewer than `min_words` words, or more than `most_repeated` percent
    of them in repeated runs of 8. Others are kept when the model gives good quality a
    chance of at least `cut`; without a model, all of them. Null and empty texts fail.
    Columns with these names are replaced.
    """
    n, repeats = F.col("counts.n_words"), F.col("counts.n_repeat_words")
    good = F.col("_measured.chance") >= cut if model else F.lit(True)
    rated = measure(without(docs, "counts", "base_failed", "kept"), model).withColumn("counts", F.col("_measured.counts"))
    rated = rated.withColumn("base_failed", (n < min_words) | (100 * repeats > most_repeated * n))
    return rated.withColumn("kept", ~F.col("base_failed") & good).drop("_measured")
