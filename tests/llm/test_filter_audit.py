"""The filter audit against filters applied one after the other."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import permutations

from tidewatch.llm import filter_audit

DOCS = "doc_id long, text string, source string, part string, fails string, n long"
LABELS = "doc_id long, quality int, toxic int"


def plain_audit(docs: list[tuple], labels: dict[int, tuple]) -> set[tuple]:
    """All orders applied to all documents, step by step."""
    first = {}
    for d, text, *_ in sorted(docs, key=lambda r: r[0]):
        first.setdefault(text or "", d)
    failed = {}
    for d, text, *_ in docs:
        t = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", t)
        tests = (len(words) < 50, 100 * len(set(words)) < 65 * len(words), 100 * len(re.findall("[A-Z]", t)) > 5 * len(t), re.search(r"[#$%&*|]", t), first[t] < d)
        failed[d] = {f for f, x in zip("ABCDE", tests) if x}
    rows = set()
    for part in {source or "" for _, _, source, *_ in docs}:
        own = [d for d, _, source, *_ in docs if (source or "") == part]
        steps, credit = [], Counter()
        for order in permutations("ABCDE"):
            left = own
            for step, f in enumerate(order, 1):
                gone = [d for d in left if f in failed[d]]
                left = [d for d in left if f not in failed[d]]
                credit[f] += len(gone)
                redundant = sum(f in failed[d] for d in own) - len(gone)
                lost = [sum(labels.get(d, (0, 0))[i] == 1 for d in gone) for i in (0, 1)]
                steps.append((part, "".join(order), step, len(left), len(gone), redundant, sum(failed[d] == {f} for d in own), *lost, f))
        rows |= {(*s[:-1], credit[s[-1]]) for s in steps}
    return rows


def invented_docs(n: int) -> list[tuple]:
    """Made-up texts that fail every mix of filters, with copies across sources."""
    r = random.Random(3)
    texts = [None, "", "\n", "#", "short Text"]
    for _ in range(n // 3):
        words = [r.choice("abcdefgh") * r.randint(1, r.choice([2, 30])) for _ in range(r.choice([49, 50, 80]))]
        texts.append(r.choice([str, str.title, str.upper])(" ".join(words)) + r.choice(["", "", " é|", "\x0b%"]))
    return [(i, r.choice(texts), r.choice(["web", "books", None, ""]), "x", "x", 0) for i in range(n)]


def test_every_step_of_every_order(spark):
    docs = invented_docs(400)
    r = random.Random(4)
    labels = {d: (r.choice([0, 1, None]), r.choice([0, 1])) for d, *_ in docs if d % 3}
    marks = spark.createDataFrame([(d, *m) for d, m in labels.items()] + [(10_000, 1, 1)], LABELS)
    got = filter_audit.audit(filter_audit.failure_patterns(spark.createDataFrame(docs, DOCS), marks)).collect()
    want = plain_audit(docs, labels)
    assert len(got) == len(want) == 3 * 600 and {tuple(r) for r in got} == want


def test_odd_tables(spark):
    labels = spark.createDataFrame([(1, 1, 0), (1, 0, 1), (None, 1, 1)], LABELS)
    assert filter_audit.audit(filter_audit.failure_patterns(spark.createDataFrame([], DOCS), labels)).count() == 0
    # Repeated rows: one of them is the original. A null id is the smallest.
    rows = [(1, "a", "s", "", "", 0)] * 3 + [(None, "b", "s", "", "", 0), (0, "b", "s", "", "", 0), (2, "word " * 100_000, "s", "", "", 0)]
    patterns = filter_audit.failure_patterns(spark.createDataFrame(rows, DOCS), labels)
    assert {tuple(r) for r in patterns.where("n > 0").collect()} == {("s", 1, 2, 1, 1), ("s", 17, 3, 2, 2), ("s", 2, 1, 0, 0)}


def test_two_filters_share_what_both_remove(spark):
    # Invented counts: 6 documents fail x alone, 4 fail both, 10 pass.
    patterns = spark.createDataFrame([("p", 1, 6, 0, 0), ("p", 3, 4, 4, 0), ("p", 0, 10, 9, 0)], "part string, fails int, n long, good long, toxic long")
    got = {(r.filter_order, r.step): (r.kept, r.removed, r.redundant, r.unique_fails, r.good_lost, r.shapley) for r in filter_audit.audit(patterns, "xy").collect()}
    assert got == {("xy", 1): (10, 10, 0, 6, 4, 16), ("xy", 2): (10, 0, 4, 0, 0, 4), ("yx", 1): (16, 4, 0, 0, 4, 4), ("yx", 2): (10, 6, 4, 6, 0, 16)}
