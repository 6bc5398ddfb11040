"""Search for credentials with a trigram index in front of the regular expressions.

Each rule's pattern is turned into a Boolean query over trigrams that any match must
contain. An index lists, for each trigram that some rule asks for, the documents holding
it; intersecting those postings leaves the few documents where a rule can match, and only
there does its pattern run. A rule without such trigrams is run on every document.
"""

from __future__ import annotations

import re
import re._parser as sre
from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewatch.llm.columns import ascii_lower, attach, text_of, without


@dataclass(frozen=True)
class Rule:
    """A kind of secret: matches of `pattern`, taken left to right without overlap, whose
    capture `group` has at least `min_chars` characters."""

    kind: str
    pattern: str
    group: int = 0
    min_chars: int = 1


#: Order matters: spans that start together are listed in this order.
RULES = (
    Rule(
        "assign",
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    Rule("access", r"AKIA[A-Z0-9]{14,}"),
    Rule("hex", r"[0-9a-f]{16,}"),
)


#: Alternatives, each a set of trigrams that must all occur. An empty set asks for nothing.
Query = frozenset[frozenset[str]]
ANYTHING: Query = frozenset([frozenset()])
#: Longer lists of alternatives are given up for weaker ones.
MOST = 100


def simplest(clauses: Iterable[frozenset[str]]) -> Query:
    """The clauses without those that ask for more than another one does."""
    kept: list[frozenset[str]] = []
    for c in sorted(set(clauses), key=len):
        if not any(k <= c for k in kept):
            kept.append(c)
    return frozenset(kept)


def holding(strings: Iterable[str]) -> Query:
    return simplest(frozenset(s[i : i + 3] for i in range(len(s) - 2)) for s in strings)


def both(a: Query, b: Query) -> Query:
    if len(a) * len(b) > MOST:
        return min((q for q in (a, b) if q != ANYTHING), key=len, default=ANYTHING)
    return simplest(x | y for x, y in product(a, b))


def part_query(op: int, value) -> tuple[set[str] | None, Query]:
    """What a part of a parsed pattern matches: all its strings in lower case if they are few, or
    else None, and the trigrams that every match holds."""
    if op is sre.LITERAL and value < 128:
        return {chr(value).lower()}, ANYTHING
    if op in (sre.AT, sre.ASSERT, sre.ASSERT_NOT):  # these match no characters
        return {""}, ANYTHING
    if op is sre.IN and len(value) <= 4 and all(o is sre.LITERAL and v < 128 for o, v in value):
        return {chr(v).lower() for _, v in value}, ANYTHING
    if op is sre.SUBPATTERN:
        return sequence_query(value[-1])
    if op is sre.BRANCH:
        found = [sequence_query(x) for x in value[1]]
        strings = None if any(s is None for s, _ in found) else set().union(*(s for s, _ in found))
        return strings, simplest(c for s, q in found for c in (q if s is None else holding(s)))
    if op in (sre.MAX_REPEAT, sre.MIN_REPEAT, sre.POSSESSIVE_REPEAT):
        least, most, inner = value
        strings, query = sequence_query(inner)
        if strings is not None and most == 1:
            return strings | {""} if least == 0 else strings, ANYTHING
        return None, ANYTHING if least == 0 else query if strings is None else holding(strings)
    return None, ANYTHING


def sequence_query(parts) -> tuple[set[str] | None, Query]:
    """`part_query` for parts that follow each other."""
    run, query, whole = {""}, ANYTHING, True
    for op, value in parts:
        strings, needed = part_query(op, value)
        if strings is not None and len(run) * len(strings) <= MOST:
            run = {a + b for a, b in product(run, strings)}
            continue
        query, whole = both(both(query, holding(run)), needed if strings is None else holding(strings)), False
        run = {""}
    return (run, ANYTHING) if whole else (None, both(query, holding(run)))


def trigram_query(rule: Rule) -> list[list[str]]:
    """Alternatives, each a list of trigrams that must all occur; empty if there are none to ask for."""
    try:
        strings, query = sequence_query(sre.parse(rule.pattern))
    except re.error:  # a pattern that only Spark's engine reads is run on every document
        return []
    query = query if strings is None else holding(strings)
    return [] if query == ANYTHING else sorted(map(sorted, query))


def trigram_index(docs: DataFrame, trigrams: list[str]) -> DataFrame:
    """Postings `trigram, doc_id, _text`: which texts (A-Z in lower case) hold which of `trigrams`."""
    held = F.filter(F.array(*map(F.lit, trigrams)), lambda t: F.contains(F.col("_lower"), t))
    return docs.select("doc_id", "_text", ascii_lower(F.col("text")).alias("_lower")).select(
        "doc_id", "_text", F.explode(held).alias("trigram")
    )


def candidates(postings: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """Per text with any: `_kinds`, the indexed rules all of whose trigrams it holds."""
    held = F.collect_set("trigram")
    can = [
        F.when(reduce(lambda a, b: a | b, (F.array_size(F.array_except(F.array(*map(F.lit, c)), "_held")) == 0 for c in q)), F.lit(r.kind))
        for r in rules
        if (q := trigram_query(r))
    ]
    return (
        postings.groupBy("doc_id", "_text")
        .agg(held.alias("_held"))
        .select("doc_id", "_text", F.array_compact(F.array(*can)).alias("_kinds"))
        .where(F.size("_kinds") > 0)
    )


def _spans(rule: Rule, order: int, text: Column) -> Column:
    """Matches as an array of `(start, order, end, kind)`: code points from 0, end exclusive.

    The text between matches and the matches themselves alternate, so a match starts where
    the pieces before it end.
    """
    sized = lambda group: F.transform(F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(group)), F.length)
    gaps = F.transform(F.split(text, rule.pattern, -1), F.length)
    matches = F.arrays_zip(gaps.alias("gap"), sized(0).alias("size"), sized(rule.group).alias("held"))
    place = F.aggregate(
        F.filter(matches, lambda m: m["size"].isNotNull()),
        F.struct(F.lit(0).alias("at"), F.expr("cast(array() as array<struct<start:int,order:int,end:int,kind:string>>)").alias("spans")),
        lambda s, m: F.struct(
            (s["at"] + m["gap"] + m["size"]).alias("at"),
            F.when(
                m["held"] >= rule.min_chars,
                F.array_append(
                    s["spans"],
                    F.struct(
                        (s["at"] + m["gap"]).alias("start"),
                        F.lit(order).alias("order"),
                        (s["at"] + m["gap"] + m["size"]).alias("end"),
                        F.lit(rule.kind).alias("kind"),
                    ),
                ),
            )
            .otherwise(s["spans"])
            .alias("spans"),
        ),
    )
    return place["spans"]


def scan_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Add `secrets`: an array of `(start, order, end, kind)` in order of start, then of rule.

    Positions are code points from 0, ends exclusive; spans of different kinds may overlap.
    Null text reads as empty and comes back so; texts without secrets get an empty array.
    Every row is scanned whole, repeated rows alike. A column named `secrets` is replaced.
    """
    docs = without(docs, "secrets").withColumn("text", text_of()).withColumn("_text", F.xxhash64("text"))
    trigrams = sorted({t for r in rules for clause in trigram_query(r) for t in clause})
    none = F.expr("cast(array() as array<struct<start:int,order:int,end:int,kind:string>>)")
    if trigrams:
        docs = attach(docs, candidates(trigram_index(docs, trigrams), rules), ["doc_id", "_text"])
    found = []
    for i, r in enumerate(rules):
        runs = F.col("text").rlike(r.pattern)
        if trigram_query(r):
            runs = F.coalesce(F.array_contains("_kinds", r.kind), F.lit(False)) & runs
        found.append(F.when(runs, _spans(r, i, F.col("text"))).otherwise(none))
    return docs.withColumn("secrets", F.array_sort(F.concat(*found))).drop("_text", "_kinds")


def mask_secrets(docs: DataFrame, mask: str = "[SECRET]") -> DataFrame:
    """Replace each found span of `text` by `mask` (overlapping spans by one), and drop `secrets`."""
    step = lambda s, x: F.when(
        x["start"] >= s["at"],
        F.struct(
            x["end"].alias("at"),
            F.concat(s["out"], F.substring("text", s["at"] + 1, x["start"] - s["at"]), F.lit(mask)).alias("out"),
        ),
    ).otherwise(F.struct(F.greatest(s["at"], x["end"]).alias("at"), s["out"].alias("out")))
    masked = F.aggregate(
        "secrets",
        F.struct(F.lit(0).alias("at"), F.lit("").alias("out")),
        step,
        lambda s: F.concat(s["out"], F.substring("text", s["at"] + 1, F.length("text"))),
    )
    return docs.withColumn("text", F.when(F.size("secrets") > 0, masked).otherwise(F.col("text"))).drop("secrets")
