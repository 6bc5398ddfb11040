"""Exact duplicates among documents, compared as recipes of content-defined chunks.

A text is cut where its own content says so, each distinct chunk gets a verified
identifier, and two texts are equal when their lists of identifiers are equal. Chunk texts
are exchanged once, and repeated ones are merged before they move; everything after that
handles short lists of numbers, however long the documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewatch.llm.columns import ascii_lower, attach, text_of
from tidewatch.workspace import stash

#: After 1,000 characters a chunk ends at the first line feed, or where two characters are the
#: same as those four places before them, which depends on the last six characters alone and
#: happens in any script. At 8,000 characters it ends anyway.
CHUNK = r"(?s).{1000,7994}?(?:\n|(.)(.)..\1\2)|.{1,8000}"


def _chunk_hash(chunk: Column, bits: int) -> Column:
    return F.shiftrightunsigned(F.xxhash64(chunk), 64 - bits) if bits < 64 else F.xxhash64(chunk)


def add_recipes(docs: DataFrame, hash_bits: int = 64) -> DataFrame:
    """Add `recipe`, equal for two rows exactly when their `_plain` texts are equal.

    A chunk's identifier is its hash once all chunks with this hash have been found equal.
    Where a hash stands for different chunks, the recipe carries those chunks in full.
    """
    hashes = F.transform(F.regexp_extract_all("_plain", F.lit(CHUNK), F.lit(0)), lambda c: F.struct(_chunk_hash(c, hash_bits).alias("h"), c.alias("chunk")))
    clashing = (
        docs.select(F.explode(hashes).alias("_c"))
        .select("_c.*")
        .groupBy("h", "chunk")
        .agg(F.lit(1).alias("one"))
        .groupBy("h")
        .count()
        .where("count > 1")
        .select("h")
    )
    clashing = stash(clashing, "chunk-clashes")
    ids = docs.withColumn("recipe", F.transform(hashes, lambda x: x["h"]))
    if clashing.isEmpty():
        return ids.withColumn("_verbatim", F.lit(None).cast("array<string>"))
    chunks = docs.select("_plain", F.posexplode(hashes).alias("at", "_c")).select("_plain", "at", "_c.*")
    verbatim = chunks.join(clashing, "h").groupBy("_plain").agg(F.sort_array(F.collect_set(F.struct("at", "chunk"))).alias("_v"))
    return attach(ids, verbatim, ["_plain"]).withColumn("_verbatim", F.transform("_v", lambda x: x["chunk"])).drop("_v")


def dedup_exact(docs: DataFrame, hash_bits: int = 64) -> DataFrame:
    """One row per document: `doc_id, keep_id, group_size, kept, text_sha256`.

    Texts are equal when identical after lower-casing A-Z; null reads as empty. Of equal
    texts the row with the largest `doc_id` stays (`keep_id`; null only if no row of the
    group has one). `text_sha256` is the digest of the lower-cased text. Rows that repeat
    the kept `doc_id` are all marked as kept. Other columns are ignored.
    """
    plain = docs.select("doc_id", ascii_lower(text_of()).alias("_plain"))
    recipes = stash(
        add_recipes(plain, hash_bits).select("doc_id", "recipe", "_verbatim", F.sha2(F.col("_plain").cast("binary"), 256).alias("text_sha256")),
        "recipes",
    )
    groups = recipes.groupBy("recipe", "_verbatim").agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    return attach(recipes, groups, ["recipe", "_verbatim"]).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )
