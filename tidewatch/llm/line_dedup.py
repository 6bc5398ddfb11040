"""Removal of lines that many documents share: menus, notices, signatures.

Every document is split into lines, each long line is reduced to a hash of its normalised
text, documents are counted per hash, and lines over the threshold are dropped everywhere
but in one document. Only hashes are exchanged to find the lines; each text moves once,
when it meets the list of its dropped positions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.llm.columns import WHITE_SPACE, ascii_lower, attach, text_of, without
from tidewatch.workspace import stash


def dedup_lines(docs: DataFrame, min_chars: int = 40, min_docs: int = 5) -> DataFrame:
    """Drop widely repeated lines from `text`; adds `n_lines` (before) and `n_dropped`.

    Lines end at line feeds. They are compared without white space (ASCII) at either end
    and with A-Z in lower case. A line of at least `min_chars` code points found in at
    least `min_docs` documents stays only in the document with the largest `doc_id`
    holding it, there as often as it occurs. Shorter and rarer lines always stay, in
    order. Null text reads as one empty line and comes back as the empty string. Documents
    are told apart by `doc_id`: rows that repeat one, or have none, count as one document.
    Other columns are kept; columns named `n_lines` or `n_dropped` are replaced.
    """
    docs = without(docs, "n_lines", "n_dropped").withColumn("text", text_of())
    same = F.xxhash64("text")
    lines = (
        docs.select("doc_id", same.alias("_text"), F.posexplode(F.split("text", "\n", -1)).alias("_at", "_line"))
        .where(F.length("_line") >= min_chars)
        .withColumn("_line", F.btrim("_line", F.lit(WHITE_SPACE)))
        .where(F.length("_line") >= min_chars)
        .withColumn("_line", ascii_lower(F.col("_line")))
        # Two independent 64-bit hashes: one alone would mix up lines among billions.
        .select("doc_id", "_text", "_at", F.xxhash64("_line").alias("_h1"), F.xxhash64(F.lit(1), "_line").alias("_h2"))
    )
    lines = stash(lines, "line-hashes")
    common = (
        lines.groupBy("_h1", "_h2")
        .agg(F.countDistinct(F.coalesce("doc_id", F.lit(-1)), F.col("doc_id").isNull()).alias("_docs"), F.max("doc_id").alias("_keeper"))
        .where(F.col("_docs") >= min_docs)
        .select("_h1", "_h2", "_keeper")
    )
    # Stored, so that the join below is free to split a line found in very many documents.
    common = stash(common, "common-lines")
    drops = (
        lines.join(common, ["_h1", "_h2"])
        .where(~F.col("doc_id").eqNullSafe(F.col("_keeper")))
        .groupBy("doc_id", "_text")
        .agg(F.collect_set("_at").alias("_drops"))
    )
    marked = attach(docs.withColumn("_text", same), drops, ["doc_id", "_text"]).withColumn("_lines", F.split("text", "\n", -1))
    places = F.array_except(F.sequence(F.lit(0), F.size("_lines") - 1), F.col("_drops"))
    kept = F.transform(places, lambda at: F.get("_lines", at))
    return marked.withColumns(
        {
            "text": F.when(F.col("_drops").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")),
            "n_lines": F.size("_lines").cast("long"),
            "n_dropped": F.when(F.col("_drops").isNull(), 0).otherwise(F.size("_drops")).cast("long"),
        }
    ).drop("_text", "_drops", "_lines")
