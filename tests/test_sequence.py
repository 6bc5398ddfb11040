"""Dense numbering against a brute-force sort, with a hot group and null groups."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from tidewatch.operators.sequence import number_rows, number_sorted


def test_number_rows_matches_sorting(spark):
    rng = random.Random(7)
    rows = []
    for i in range(3000):
        group = "hot" if i % 3 else rng.choice(["a", "b", None])  # a third... most rows share one group
        rows.append((group, float(rng.choice([90.0, 52.5, 10.0, rng.randint(0, 100)])), i * 7 + rng.randint(0, 6)))
    df = spark.createDataFrame(rows, "g string, score double, ord long")
    got = number_rows(df, keys=[("score", True)], tiebreak="ord", partition_by=["g"], out="n", bucket_width=64)
    got = {(r.g, r.ord): r.n for r in got.collect()}
    want = {}
    for g in {r[0] for r in rows}:
        members = sorted((r for r in rows if r[0] == g), key=lambda r: (-r[1], r[2]))
        for pos, r in enumerate(members, 1):
            want[(g, r[2])] = pos
    assert got == want


def test_number_sorted_is_dense_and_ordered(spark):
    words = [f"w{i:05d}" for i in range(0, 2000, 3)]
    df = spark.createDataFrame([(w,) for w in reversed(words)], "w string").repartition(5)
    got = [(r.position, r.w) for r in number_sorted(df, [F.col("w").asc()]).orderBy("position").collect()]
    assert got == list(enumerate(sorted(words), 1))
