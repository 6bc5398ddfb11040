"""Small document tables with odd rows, invented for the tests."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, source string, n_chars long, _text string, shard string"


def random_texts(n: int, seed: int = 5) -> list[str | None]:
    """Texts over a small vocabulary, with copies, near copies, nulls and blanks."""
    r = random.Random(seed)
    words = ["alpha", "Beta", "gamma,", "δέλτα", "naïve", "x" * 30, "end.", "日本", "#tag", "1999"]
    notice = "  Copyright notice: all rights reserved by the example company. "
    texts: list[str | None] = [None, "", " ", "\n\n", "one", "a b c", notice, "é" * 5000, "word " * 4000]
    while len(texts) < n:
        text = " ".join(r.choice(words) for _ in range(r.randint(1, 60)))
        text = "\n".join([text, *r.sample([notice, notice.upper(), "short", "", "\t"], r.randint(0, 3))])
        texts += [text] * r.choice([1, 1, 1, 2, 4]) + [text + " more"] * r.choice([0, 0, 1])
    return texts[:n]


def table(spark, texts, extra=()):
    """A documents table whose extra columns carry names that operators use themselves."""
    rows = [(i, t, "s", len(t or ""), "kept", "kept") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, *extra], SCHEMA)
