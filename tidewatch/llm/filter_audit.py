"""How document filters interact: who removes what, in every order, and who deserves the credit.

A filter that looks strong may only remove what an earlier one would have removed anyway.
`audit` starts from how many documents fail which filters together, so it costs the same for
any corpus. Removal is seen as a game: a coalition of filters wins the documents that any
of them removes. The Hart-Mas-Colell potential of a coalition is the mean, over its members,
of what it wins and of the potential it has without that member. A filter's Shapley
value, its removals averaged over all orders, is the potential of all filters less that of
all others. What a filter removes at its place in an order is the difference between two
coalitions.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewatch.llm.columns import text_of

WORD = r"[^\x20\x09-\x0D]+"
#: Filters by their letter; E, repeated texts, needs the whole table.
FILTERS = "ABCDE"
#: Documents counted: all, those labelled good, those labelled toxic.
COUNTS = ("n", "good", "toxic")


def failures(text: Column) -> list[Column]:
    """Whether a text fails each filter that needs no other text: too short, too few different
    words, too many capitals, or any of `#$%&*|`."""
    words = F.regexp_extract_all(text, F.lit(WORD), F.lit(0))
    n = F.size(words)
    return [
        n < 50,
        100 * F.size(F.array_distinct(words)) < 65 * n,
        100 * F.regexp_count(text, F.lit("[A-Z]")) > 5 * F.length(text),
        text.rlike(r"[#$%&*|]"),
    ]


def failure_patterns(docs: DataFrame, labels: DataFrame, part: str = "source") -> DataFrame:
    """`part, fails, n, good, toxic`: documents per part and set of failed filters.

    `fails` has a bit for each of `FILTERS`, A the lowest. `docs` has `doc_id`, `text` and the
    column `part`; null texts and parts count as empty, other columns are ignored. A text fails
    E if a smaller `doc_id` has the same; null is the smallest, and of rows that repeat the
    smallest one passes. Of labels that repeat a `doc_id` the greatest counts.
    """
    bits = [F.when(failed, 1 << i).otherwise(0) for i, failed in enumerate(failures(F.col("_text")))]
    facts = docs.select("doc_id", text_of(part).cast("string").alias("part"), text_of().alias("_text")).select(
        "doc_id", "part", F.unhex(F.sha2(F.col("_text").cast("binary"), 256)).alias("digest"), sum(bits[1:], bits[0]).alias("fails")
    )
    is_one = lambda c: F.coalesce(F.max(F.when(F.col(c) == 1, 1)), F.lit(0)).alias(c)
    marks = labels.groupBy("doc_id").agg(is_one("quality"), is_one("toxic"))
    good, toxic = F.coalesce("quality", F.lit(0)).alias("good"), F.coalesce("toxic", F.lit(0)).alias("toxic")
    # Equal texts fail the same filters, so a row per text and part is enough from here on.
    texts = (
        facts.join(marks, "doc_id", "left")
        .select("part", "digest", "fails", good, toxic, F.struct("doc_id", good, toxic).alias("smallest"))
        .groupBy("digest", "part", "fails")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("good").alias("good"), F.sum("toxic").alias("toxic"), F.min("smallest").alias("smallest"))
    )
    same_text = Window.partitionBy("digest").orderBy("smallest", "part")
    original = F.struct("fails", F.lit(1).cast("long").alias("n"), F.col("smallest.good").cast("long").alias("good"), F.col("smallest.toxic").cast("long").alias("toxic"))
    repeated = (F.col("fails") + (1 << FILTERS.index("E"))).alias("fails")
    copies = F.struct(repeated, (F.col("n") - 1).alias("n"), (F.col("good") - F.col("smallest.good")).alias("good"), (F.col("toxic") - F.col("smallest.toxic")).alias("toxic"))
    split = F.when(F.row_number().over(same_text) == 1, F.array(original, copies)).otherwise(F.array(F.struct(repeated, *COUNTS)))
    return texts.select("part", split.alias("_split")).select("part", F.inline("_split")).groupBy("part", "fails").agg(*[F.sum(c).alias(c) for c in COUNTS])


def audit(patterns: DataFrame, filters: Sequence[str] = FILTERS) -> DataFrame:
    """One row per part, order of the filters and step, from `part, fails, n, good, toxic`.

    `filters` names each filter by one character, in the order of the bits of `fails`; there
    are 2**n coalitions and n! orders, so use few. Returns `part, filter_order, step` and
    counts of documents: `kept` after the step, `removed` by it, `redundant` (it fails here but
    is gone already), `unique_fails` (it fails this filter alone), `good_lost`, `toxic_lost`, and
    `shapley`: what the filter removes, summed over all orders. No patterns give no rows.
    """
    everyone, orders = (1 << len(filters)) - 1, math.factorial(len(filters))
    coalitions = range(everyone + 1)
    won_by = lambda c, s: F.sum(F.when(F.col("fails").bitwiseAND(F.lit(s)) != 0, F.col(c)).otherwise(0))
    games = patterns.groupBy("part").agg(F.sum("n").alias("total"), *[F.array(*[won_by(c, s) for s in coalitions]).alias(c) for c in COUNTS])
    # Potentials times the number of orders are whole numbers.
    games = games.withColumn("p0", F.lit(0).cast("long"))
    for size in range(1, len(filters) + 1):
        of_size = [s for s in coalitions if s.bit_count() == size]
        less_one = lambda s: " + ".join(f"p{s & ~(1 << i)}" for i in range(len(filters)) if s >> i & 1)
        games = games.withColumns({f"p{s}": F.expr(f"({orders} * n[{s}] + {less_one(s)}) div {size}") for s in of_size})
    shapley = F.array(*[F.col(f"p{everyone}") - F.col(f"p{everyone & ~(1 << i)}") for i in range(len(filters))])

    listed = F.array(*[F.lit("".join(p)) for p in permutations(filters)])
    place = lambda letter: F.position(letter, F.lit("".join(filters))) - 1
    bit = lambda letter: F.get(F.array(*[F.lit(1 << i) for i in range(len(filters))]), place(letter))
    steps = (
        games.select("part", "total", *COUNTS, shapley.alias("shapley"), F.explode(listed).alias("filter_order"))
        .select("*", F.posexplode(F.split("filter_order", "")).alias("_at", "_filter"))
        .withColumn("_bit", bit(F.col("_filter")))
        .withColumn("_before", F.aggregate(F.slice(F.split("filter_order", ""), F.lit(1), F.col("_at")), F.lit(0), lambda s, letter: s + bit(letter)))
    )
    removed = lambda c: F.get(c, F.col("_before") + F.col("_bit")) - F.get(c, F.col("_before"))
    return steps.select(
        "part",
        "filter_order",
        (F.col("_at") + 1).alias("step"),
        (F.col("total") - F.get("n", F.col("_before") + F.col("_bit"))).alias("kept"),
        removed("n").alias("removed"),
        (F.get("n", F.col("_bit")) - removed("n")).alias("redundant"),
        (F.get("n", F.lit(everyone)) - F.get("n", everyone - F.col("_bit"))).alias("unique_fails"),
        removed("good").alias("good_lost"),
        removed("toxic").alias("toxic_lost"),
        F.get("shapley", place(F.col("_filter"))).alias("shapley"),
    )
