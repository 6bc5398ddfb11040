"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.workspace import stash


def _stars(links: DataFrame, downward: bool) -> DataFrame:
    """Hang the neighbours of each node on the smallest of them.

    Upward links go from every node to its larger neighbours, downward ones to its smaller.
    """
    if downward:
        seen = links
    else:
        seen = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    low = seen.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
    met = seen.join(low, "a")
    if downward:
        out = met.select(F.explode(F.array(F.struct("a", "low"), F.struct(F.col("b").alias("a"), "low"))).alias("x"))
        out = out.select("x.a", F.col("x.low").alias("b"))
    else:
        out = met.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return out.where("a <> b").distinct()


def components(links: DataFrame) -> DataFrame:
    """`node, root` for every node that has a link: `root` is the smallest node it reaches.

    `links` has two columns of one orderable type, in any order. Alternates between hanging
    larger and smaller neighbours on the local minimum until nothing changes; the rounds
    grow with the logarithm of the graph's size, and each is written to the shared folder.
    """
    a, b = links.columns
    links = stash(links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a <> b").distinct(), "links")
    before = None
    while True:
        links = stash(_stars(_stars(links, downward=False), downward=True), "components")
        state = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
                links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
            )
        before = state
